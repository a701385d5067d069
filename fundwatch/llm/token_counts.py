"""Build and query an index of token counts for every prefix of every text.

The *prefix index* is built once, without a shuffle, and can be stored like any table. Counting
tokens, truncating and comparing context lengths then become array lookups in Spark SQL, with no
re-tokenization. Token offsets are not sufficient: a truncated word is encoded differently from the
full word, and a longer prefix may even need fewer tokens than a shorter one.
"""

from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    element_at,
    get,
    greatest,
    inline,
    least,
    left,
    lit,
    size,
    struct,
)

from fundwatch.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    to_struct_array,
    utf8_bytes,
)
from fundwatch.llm.batches import apply_text_udf
from fundwatch.llm.bpe_prefixes import (
    PrefixCounter,
    validate_tokenizer_definition,
    joining_characters,
)
from fundwatch.llm.corpus import select_id_and_text
from fundwatch.llm.words import WHITE_SPACE, byte_in, split_words

_CHUNK_BYTES = 4 * 2**20
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_INDEX_TYPE = "struct<prefix_tokens: array<int>, budget_chars: array<int>>"


def index_prefixes(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Build the prefix index, returning ``doc_id, text, prefix_tokens, budget_chars`` per row.

    ``prefix_tokens[n]`` is the token count of the first n code points. No special tokens are
    added, but a special token that appears in the text counts as one token.
    ``budget_chars[n]`` is the length of the longest prefix with at most n tokens, for each n below
    the token count of the full text.

    Null texts are treated as empty and, like blank texts, have 0 tokens. Duplicate rows and null
    ids are kept. Texts of any length are fully indexed, at about five bytes per code point. The
    tokenizer file must pass ``validate_tokenizer_definition``; the driver reads and broadcasts it.
    """
    definition = Path(tokenizer_path).read_bytes()
    validate_tokenizer_definition(definition)
    # Workers reuse their copy of a broadcast across tasks, so its list caches the counter.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (definition, joining_characters(), [])
    )

    def build_index(texts: pa.Array) -> pa.Array:
        *counter_args, counter_cache = broadcast_state.value
        if not counter_cache:
            counter_cache.append(PrefixCounter(*counter_args))
        return _build_token_index(texts, counter_cache[0])

    index = apply_text_udf(build_index, _INDEX_TYPE, "text", _CHUNK_BYTES)
    return (
        select_id_and_text(docs)
        .withColumn("index", index)
        .select("doc_id", "text", "index.*")
    )


def token_count() -> Column:
    """Look up the full text's token count in a prefix index."""
    return element_at("prefix_tokens", -1).cast("long")


def prefix_token_count(n_chars: Column | int) -> Column:
    """Look up the token count of up to the first ``n_chars`` code points in a prefix index."""
    length = least(greatest(lit(n_chars), lit(0)), size("prefix_tokens") - 1)
    return get("prefix_tokens", length.cast("int")).cast("long")


def max_prefix_chars(budget: Column | int) -> Column:
    """Look up the length of the longest prefix within ``budget`` tokens in a prefix index.

    The length is in code points. A negative or null budget is treated as 0.
    """
    clamped_budget = least(greatest(lit(budget), lit(0)), size("budget_chars"))
    text_length = size("prefix_tokens") - 1
    return coalesce(get("budget_chars", clamped_budget.cast("int")), text_length).cast(
        "long"
    )


def truncate(index: DataFrame, budget: Column | int) -> DataFrame:
    """Truncate each text to its longest prefix within the token budget.

    Returns ``doc_id, text, n_tokens, truncated``. ``budget`` may be a column, such as the context
    length remaining after each row's prompt.
    """
    length = max_prefix_chars(budget)
    return index.select(
        "doc_id",
        left("text", length.cast("int")).alias("text"),
        prefix_token_count(length).alias("n_tokens"),
        (length < size("prefix_tokens") - 1).alias("truncated"),
    )


def budget_report(index: DataFrame, budgets: Sequence[int]) -> DataFrame:
    """Compute corpus-wide truncation statistics for each token budget in a single pass.

    Returns ``budget, n_truncated, kept_tokens, kept_chars, lost_chars``; no rows for empty input.
    """

    def build_stats(budget: int) -> Column:
        length = max_prefix_chars(budget)
        return struct(
            lit(budget).cast("long").alias("budget"),
            prefix_token_count(length).alias("kept_tokens"),
            length.alias("kept_chars"),
            (size("prefix_tokens") - 1 - length).alias("lost_chars"),
        )

    doc_stats = index.select(inline(array(*map(build_stats, set(budgets)))))
    return doc_stats.groupBy("budget").agg(
        count_if(col("lost_chars") > 0).alias("n_truncated"),
        *(
            F.sum(name).alias(name)
            for name in ("kept_tokens", "kept_chars", "lost_chars")
        ),
    )


def _build_token_index(texts: pa.Array, counter: PrefixCounter) -> pa.Array:
    """Build both index arrays from one cumulative count over a batch's concatenated texts."""
    sizes = pc.utf8_length(texts).to_numpy() + 1
    offsets = sizes_to_offsets(sizes)
    leading_bytes = utf8_bytes(texts)[0].tobytes().translate(None, _CONTINUATION_BYTES)
    in_word = np.insert(
        ~byte_in(leading_bytes, WHITE_SPACE), sizes_to_offsets(sizes - 1)[:-1], False
    )
    running_counts = np.zeros(offsets[-1], np.int32)
    running_counts[in_word] = _token_count_deltas(texts, counter)
    np.cumsum(running_counts, out=running_counts)

    # The suffix minimum of the counts is non-decreasing, so it can be binary searched by budget.
    token_offsets = np.append(running_counts[offsets[:-1]], running_counts[-1])
    suffix_min = np.minimum.accumulate(running_counts[::-1])[::-1]
    max_lengths = (
        np.searchsorted(
            suffix_min, np.arange(token_offsets[-1], dtype=np.int32), "right"
        )
        - 1
    )
    max_lengths -= np.repeat(offsets[:-1], np.diff(token_offsets))
    running_counts -= np.repeat(token_offsets[:-1], sizes)
    return to_struct_array(
        prefix_tokens=to_list_array(running_counts, offsets),
        budget_chars=to_list_array(max_lengths.astype(np.int32), token_offsets),
    )


def _token_count_deltas(texts: pa.Array, counter: PrefixCounter) -> np.ndarray:
    """Return the count delta at each non-whitespace code point, encoding distinct words once."""
    words = split_words(texts, WHITE_SPACE, lower=False)
    order = pc.sort_indices(words.vocabulary).to_numpy()
    distinct_words = words.vocabulary.take(order)
    counts = np.asarray(counter.counts(distinct_words.to_pylist()), np.int32)
    offsets = sizes_to_offsets(pc.utf8_length(distinct_words).to_numpy())
    deltas = np.diff(counts, prepend=np.int32(0))
    deltas[offsets[:-1]] = counts[offsets[:-1]]
    return (
        to_list_array(deltas, offsets)
        .take(np.argsort(order)[words.codes])
        .values.to_numpy()
    )
