"""Detect and redact credentials in text.

Three fixed regexes match the obvious cases. Each text is also parsed into assignments, constants
are propagated between variables, and each literal is scored by the most sensitive name it flows
into. For example, both literals are detected in ``a = "x9!k"; b = a + "Tq2"; db_password = b``.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from fundwatch.llm.arrays import merge_ranges
from fundwatch.llm.assignments import ASSIGNMENT_HINT, Assignment, parse_assignments
from fundwatch.llm.batches import apply_text_udf
from fundwatch.llm.corpus import select_id_and_text, sanitize_text

MIN_SCORE = 0.5
MASK = "[SECRET]"

# Maps each finding kind to its regex and the minimum length of the "value" group.
PATTERNS = {
    "assign": (
        r"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?"
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        8,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]{12,})", 16),
    "hex": (r"(?P<value>[0-9a-f]{32,})", 32),
}
LITERAL = "literal"

# Confidence that a snake_case name refers to a credential. The first matching pattern applies.
NAME_WEIGHTS = (
    (
        r"_(name|file|path|dir|url|type|id|count|length|size|field|label|hint|prompt|header)_$",
        0.0,
    ),
    (r"_(bos|eos|pad|unk|sep|cls|mask|next|start|end)_token_", 0.0),
    (r"(password|passwd|passphrase|secret|apikey)_|_(pwd|token|credentials?)_", 1.0),
    (r"_(api|access|private|signing|encryption|master|account|auth)_key_", 1.0),
    (r"_(pass|pw|auth|authorization|bearer|dsn|salt)_", 0.7),
    (r"_key_$", 0.5),
)

# Placeholder values that are not real credentials.
PLACEHOLDER = (
    r"(?i)null|none|nil|true|false|todo|example|redacted|change_?me|your[\w -]*|x+|\*+|\.+"
    r"|\$\w+|%\w+%|\$?\{.*\}|<.*>|\[.*\]"
)

_FINDINGS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, value_start: bigint, "
    "target: string, score: double>>"
)
_ARROW_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "value_start": pa.int64(),
            "target": pa.string(),
            "score": pa.float64(),
        }
    )
)
_MIN_SECRET_LENGTH = 4
_LONG_SECRET_LENGTH = 16


class Finding(NamedTuple):
    """A span in code points, end exclusive. The credential itself begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int
    target: str | None = None
    score: float = 1.0


class _Shape(NamedTuple):
    """Summary features of a value. Shapes are mergeable, so concatenated values are never built."""

    length: int = 0
    quoted: bool = False
    digits: bool = False
    symbols: bool = False
    spaces: bool = False

    @classmethod
    def of(cls, literal: str, quoted: bool) -> "_Shape":
        if re.fullmatch(PLACEHOLDER, literal):
            return cls()
        features = (
            bool(re.search(pattern, literal))
            for pattern in (r"\d", r"[^\w\s.?-]", r"\s")
        )
        return cls(len(literal), quoted, *features)

    def joined(self, other: "_Shape") -> "_Shape":
        length = min(self.length + other.length, _LONG_SECRET_LENGTH)
        return _Shape(
            length, *(left or right for left, right in zip(self[1:], other[1:]))
        )

    def plausibility(self) -> float:
        """Score how much the value resembles a credential, from 0 to 1.

        An unquoted word scores below 0.5 because prose also contains colons. A quoted string that
        meets the minimum length scores at least 0.5.
        """
        if self.length < _MIN_SECRET_LENGTH:
            return 0.0
        signals = self.quoted + self.digits + self.symbols - self.spaces
        score = 0.3 + 0.3 * signals + 0.1 * (self.length >= _LONG_SECRET_LENGTH)
        return min(1.0, max(score, 0.5 * self.quoted))


def scan_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return each row's ``doc_id`` and its ``findings``, sorted by start and then by kind.

    A finding has the fields of ``Finding``. Its kind is a key of ``PATTERNS``, or ``literal`` for
    a literal that scores at least ``min_score`` by flowing into the name ``target``. Findings of
    different kinds may overlap. Null or empty text has no findings.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_scan_texts(texts, min_score), _ARROW_FINDINGS_TYPE)

    return select_id_and_text(docs).select(
        "doc_id", apply_text_udf(scan_batch, _FINDINGS_TYPE, "text").alias("findings")
    )


def redact_secrets(
    docs: DataFrame, min_score: float = MIN_SCORE, mask: str = MASK
) -> DataFrame:
    """Return ``docs`` with each credential in ``text`` replaced by ``mask``.

    Variable names are preserved, as are all rows, all other columns and null texts.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        scanned = zip(texts, _scan_texts(texts, min_score))
        redacted = [
            _mask_findings(text.as_py(), spans, mask) if spans else None
            for text, spans in scanned
        ]
        return pa.array(redacted, pa.string())

    return docs.withColumn(
        "text",
        coalesce(apply_text_udf(redact_batch, "string", sanitize_text()), "text"),
    )


def score_credential_name(name: str) -> float:
    """Score how likely a variable or setting with this name holds a credential, from 0 to 1."""
    snake_name = re.sub(r"(?<=[a-z])(?=[A-Z])|[\W\d_]+", "_", f"_{name}_").lower()
    return next(
        (weight for pattern, weight in NAME_WEIGHTS if re.search(pattern, snake_name)),
        0.0,
    )


def _scan_texts(texts: pa.Array, min_score: float) -> list[list[Finding]]:
    def iter_matching_rows(pattern: str) -> Iterator[tuple[int, str]]:
        for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
            yield row, texts[row].as_py()

    findings_by_row = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in PATTERNS.items():
        for row, text in iter_matching_rows(pattern):
            findings_by_row[row] += [
                Finding(kind, *match.span(), match.start("value"))
                for match in re.finditer(pattern, text, re.ASCII)
                if len(match["value"]) >= min_length
            ]
    for row, text in iter_matching_rows(ASSIGNMENT_HINT):
        findings_by_row[row] += _find_sensitive_literals(text, min_score)
    return [
        sorted(findings, key=lambda finding: finding.start)
        for findings in findings_by_row
    ]


def _find_sensitive_literals(
    text: str, min_score: float, offset: int = 0
) -> Iterator[Finding]:
    """Yield a finding for each literal that scores at least ``min_score``.

    Shapes propagate forward along references and scores backward, so chains take linear time.
    Lower-scoring strings are scanned recursively, as they may embed a credential (for example,
    a connection string).
    """
    assignments = parse_assignments(text)
    best_targets = [
        (
            round(score_credential_name(assignment.name) * shape.plausibility(), 3),
            assignment.name,
        )
        for assignment, shape in zip(
            assignments, _infer_value_shapes(text, assignments)
        )
    ]
    for index, assignment in reversed(list(enumerate(assignments))):
        score, target = best_targets[index]
        for source in assignment.sources:
            best_targets[source] = max(best_targets[source], best_targets[index])
        for start, end in assignment.literals:
            if score >= min_score:
                yield Finding(
                    LITERAL, offset + start, offset + end, offset + start, target, score
                )
            elif assignment.quoted:
                yield from _find_sensitive_literals(
                    text[start:end], min_score, offset + start
                )


def _infer_value_shapes(text: str, assignments: list[Assignment]) -> list[_Shape]:
    shapes = []
    for assignment in assignments:
        shape = _Shape()
        for start, end in assignment.literals:
            shape = shape.joined(_Shape.of(text[start:end], assignment.quoted))
        for source in assignment.sources:
            shape = shape.joined(shapes[source])
        shapes.append(shape)
    return shapes


def _mask_findings(text: str, findings: list[Finding], mask: str) -> str:
    starts, ends = merge_ranges(*np.array([(f.value_start, f.end) for f in findings]).T)
    return mask.join(
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    )
