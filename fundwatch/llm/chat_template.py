"""Lossless ChatML formatting and parsing using built-in Spark expressions.

A turn consists of ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. Every
``<|`` in a role or text is escaped, so content cannot inject a turn delimiter or any other special
token of that form.
"""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    replace,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    zip_with,
)

from fundwatch.llm.expressions import let, running_sums

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Applied in this order and undone in reverse. Roles also escape newlines to stay on one line.
_TEXT_ESCAPES = (("&", "&amp;"), ("<|", "&lt;|"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "&#10;"))

_SPANS_PER_BLOCK = 128


def escape(text: Column) -> Column:
    """Escape text so that it contains no special tokens."""
    return _apply_replacements(text, _TEXT_ESCAPES)


def unescape(escaped: Column) -> Column:
    """Restore an escaped text or role to its original value."""
    return _apply_replacements(
        escaped, ((entity, raw) for raw, entity in reversed(_ROLE_ESCAPES))
    )


def turn_header(role: Column) -> Column:
    """Build the header that precedes a turn's text."""
    return concat(lit(TURN_START), _apply_replacements(role, _ROLE_ESCAPES), lit("\n"))


def format_turns(turns: Column, loss_roles: Sequence[str]) -> Column:
    """Format an array of ``role, text`` structs as a ``n_turns, formatted, loss_spans`` struct.

    Loss spans are the code point ranges of ``formatted`` covering the text of ``loss_roles`` turns.
    """

    def render_turn(turn: Column) -> Column:
        body = escape(turn["text"])
        return struct(
            concat(turn_header(turn["role"]), body, lit(TURN_END)).alias("text"),
            when(turn["role"].isin(*loss_roles), length(body)).alias("learned"),
        )

    def build_span(turn_end: Column, loss_length: Column) -> Column:
        end = turn_end - len(TURN_END)
        return struct((end - loss_length).alias("start"), end.alias("end"))

    def assemble_chat(rendered_turns: Column) -> Column:
        end_offsets = running_sums(transform(rendered_turns["text"], length))
        spans = zip_with(end_offsets, rendered_turns["learned"], build_span)
        return struct(
            size(rendered_turns).cast("long").alias("n_turns"),
            array_join(rendered_turns["text"], "").alias("formatted"),
            F.filter(spans, lambda span: span["start"].isNotNull()).alias("loss_spans"),
        )

    return let(transform(turns, render_turn), assemble_chat)


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of ``role, text`` structs."""

    def parse_turn(turn: Column) -> Column:
        header, text = (split(turn, "\n", 2)[i] for i in (0, 1))
        role = substr(header, lit(len(TURN_START) + 1))
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    turns = F.filter(split(formatted, re.escape(TURN_END)), lambda turn: turn != "")
    return transform(turns, parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss spans, unescaped and concatenated without a separator.

    Seeking to a code point offset requires a linear scan. Extracting one substring per block of
    spans first avoids rescanning a long conversation from the start for every span.
    """

    def extract_block(spans: Column) -> Column:
        base = get(spans, 0)["start"]
        end = try_element_at(spans, lit(-1))["end"]

        def slice_spans(block_text: Column) -> Column:
            return transform(
                spans,
                lambda s: _slice_text(block_text, s["start"] - base, s["end"] - base),
            )

        return let(_slice_text(formatted, base, end), slice_spans)

    block_starts = sequence(lit(1), size(loss_spans) + 1, lit(_SPANS_PER_BLOCK))
    blocks = transform(
        block_starts, lambda start: F.slice(loss_spans, start, _SPANS_PER_BLOCK)
    )
    return array_join(
        transform(flatten(transform(blocks, extract_block)), unescape), ""
    )


def compute_chat_checksums(chats: DataFrame) -> DataFrame:
    """Compute checksums of the training content in each ``conv_id, formatted, loss_spans`` row.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.
    ``turns_sha256`` hashes every turn's role and text, each followed by a newline, and
    ``loss_sha256`` hashes the result of ``extract_loss_text``. Both are derived only from the
    formatted output, so they can be reconciled against the source log.
    """
    parsed_df = chats.select(
        "conv_id",
        parse_turns(col("formatted")).alias("turns"),
        extract_loss_text(col("formatted"), col("loss_spans")).alias("learned"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = transform("turns", lambda t: concat_ws("\n", t["role"], t["text"], lit("")))
    return parsed_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _slice_text(text: Column, start: Column, end: Column) -> Column:
    return substr(text, start + 1, end - start)


def _apply_replacements(
    text: Column, replacements: Iterable[tuple[str, str]]
) -> Column:
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text
