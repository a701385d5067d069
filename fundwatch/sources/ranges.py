"""Build SQL predicates that split a database table into partitions of roughly equal size.

A fixed stride between a column's min and max produces skew: a few outlier ids put nearly all rows
in one partition, and strings have no stride at all. Instead, the database counts rows between trial
split points, oversized ranges are split again, and adjacent ranges are coalesced up to the target
size. A range that remains oversized, such as the house account, is split on the next column.

The counts affect only the balance. The predicates cover every row exactly once, regardless of the
database's collation or of changes to the table before it is read.
"""

import math
from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

ALL_ROWS_PREDICATE = "1 = 1"

_COUNTS_PER_COLUMN = 6
_NUM_TRIAL_SPLITS = 48

# String split points use only printable characters that never need escaping.
_TEXT_ALPHABET = [chr(code) for code in range(32, 127) if chr(code) not in "'\\"]
_TEXT_PREFIX_LENGTH = 24


class _OrdinalCodec(NamedTuple):
    """Converts column values to integer ordinals, and ordinals to SQL literals."""

    number: Callable[[Any], int]
    literal: Callable[[int], str]


def _text_to_ordinal(text: str) -> int:
    number = 0
    for character in text[:_TEXT_PREFIX_LENGTH].ljust(_TEXT_PREFIX_LENGTH):
        number = number * len(_TEXT_ALPHABET) + max(
            bisect_right(_TEXT_ALPHABET, character) - 1, 0
        )
    return number


def _ordinal_to_text_literal(number: int) -> str:
    base = len(_TEXT_ALPHABET)
    characters = (
        _TEXT_ALPHABET[number // base**place % base]
        for place in range(_TEXT_PREFIX_LENGTH)
    )
    return f"'{''.join(characters)[::-1].rstrip()}'"


# Date literals use JDBC escape syntax, which every driver translates to its own dialect.
_TEXT_CODEC = _OrdinalCodec(_text_to_ordinal, _ordinal_to_text_literal)
_TIMESTAMP_CODEC = _OrdinalCodec(
    date.toordinal, lambda day: f"{{ts '{date.fromordinal(day)} 00:00:00'}}"
)
_CODECS_BY_TYPE = {
    IntegralType: _OrdinalCodec(int, str),
    DecimalType: _OrdinalCodec(math.floor, str),
    DateType: _OrdinalCodec(
        date.toordinal, lambda day: f"{{d '{date.fromordinal(day)}'}}"
    ),
    TimestampType: _TIMESTAMP_CODEC,
    TimestampNTZType: _TIMESTAMP_CODEC,
    StringType: _TEXT_CODEC,
}


class _RangeStats(NamedTuple):
    """Row count and min/max ordinals for the range from split point ``start`` to the next."""

    start: int | None
    rows: int
    lowest: int
    highest: int


@dataclass(frozen=True)
class RangePartitioner:
    """Partitions ``table``. ``ask`` runs SQL queries, each returning at most a few rows per partition."""

    table: str
    ask: Callable[[str], Sequence[Sequence]]

    def conditions(
        self,
        columns: Sequence[StructField],
        num_partitions: int,
        where: str = ALL_ROWS_PREDICATE,
        least_rows: int = 1,
    ) -> list[str]:
        """Return up to ``num_partitions`` predicates that partition the rows matching ``where``.

        Ranges use the first of ``columns``, and oversized ranges are split on the remaining ones.
        Nulls form their own range. The partition count is capped so that partitions average at
        least ``least_rows`` rows.
        """
        ranges = self._ranges(columns, num_partitions, where, least_rows)
        predicate_groups = [[] for _ in range(num_partitions)]
        sizes = [0] * num_partitions
        for row_count, predicate in sorted(ranges, reverse=True):
            smallest_index = sizes.index(min(sizes))
            predicate_groups[smallest_index].append(predicate)
            sizes[smallest_index] += row_count
        return [
            f"{where} AND ({' OR '.join(group)})" for group in predicate_groups if group
        ] or [where]

    def _ranges(
        self,
        columns: Sequence[StructField],
        num_partitions: int,
        where: str,
        least_rows: int = 1,
    ) -> list[tuple[int, str]]:
        """Return each range's row count and predicate, or an empty list if no split is made."""
        if num_partitions < 2 or not columns:
            return []
        column = columns[0].name
        remaining_columns = columns[1:]
        codecs = (
            codec
            for data_type, codec in _CODECS_BY_TYPE.items()
            if isinstance(columns[0].dataType, data_type)
        )
        if (codec := next(codecs, None)) is None:
            return self._ranges(remaining_columns, num_partitions, where, least_rows)

        null_count, buckets = self._counted(column, codec, [], where)
        total_rows = null_count + sum(bucket.rows for bucket in buckets)
        if total_rows < 2 * least_rows:
            return []
        target_rows = total_rows / min(num_partitions, total_rows // least_rows)
        for _ in range(_COUNTS_PER_COLUMN - 1):
            if not (split_points := _refine_split_points(buckets, target_rows / 2)):
                break
            null_count, buckets = self._counted(column, codec, split_points, where)

        buckets, ranges = _coalesce_ranges(buckets, target_rows), []
        predicates = [
            f"{column} IS NULL",
            *_build_range_predicates(column, codec, [b.start for b in buckets[1:]]),
        ]
        for row_count, predicate in zip(
            [null_count, *(bucket.rows for bucket in buckets), 0], predicates
        ):
            subranges = self._ranges(
                remaining_columns,
                round(row_count / target_rows),
                f"{where} AND {predicate}",
            )
            ranges += [
                (size, f"{predicate} AND {clause}") for size, clause in subranges
            ] or [(row_count, predicate)]
        return ranges

    def _counted(
        self, column: str, codec: _OrdinalCodec, split_points: list[int], where: str
    ) -> tuple[int, list[_RangeStats]]:
        """Query the null count and the statistics of each non-empty range between split points."""
        cases = "".join(
            f" WHEN {column} < {codec.literal(point)} THEN {i}"
            for i, point in enumerate(split_points)
        )
        histogram = self.ask(
            "SELECT slot, SUM(weight) AS n, MIN(item) AS lowest, MAX(item) AS highest FROM ("
            f"SELECT CASE WHEN {column} IS NULL THEN -1{cases} ELSE {len(split_points)} END AS slot,"
            # Sum a decimal because COUNT(*) is only 32 bits in some databases.
            f" CAST(1 AS DECIMAL(19)) AS weight, {column} AS item FROM {self.table} WHERE {where}"
            ") slots GROUP BY slot"
        )
        null_count, buckets = 0, []
        for bucket_id, row_count, *min_max in sorted(histogram):
            if bucket_id < 0:
                null_count = int(row_count)
            else:
                start = split_points[int(bucket_id) - 1] if buckets else None
                buckets.append(
                    _RangeStats(
                        start, int(row_count), *sorted(map(codec.number, min_max))
                    )
                )
        return null_count, buckets


def _refine_split_points(buckets: list[_RangeStats], max_rows: float) -> list[int]:
    """Return coalesced split points plus new ones in oversized ranges; empty if none can be split."""
    oversized = [
        bucket
        for bucket in buckets
        if bucket.rows > max_rows and bucket.lowest < bucket.highest
    ]
    if not oversized:
        return []
    num_splits = max(_NUM_TRIAL_SPLITS // len(oversized), 4)
    split_points = {
        bucket.start for bucket in _coalesce_ranges(buckets, max_rows / 2)[1:]
    }
    for bucket in oversized:
        width = bucket.highest - bucket.lowest
        split_points.update(
            bucket.highest - width * i // num_splits for i in range(num_splits)
        )
    return sorted(split_points)


def _coalesce_ranges(
    buckets: list[_RangeStats], target_rows: float
) -> list[_RangeStats]:
    """Merge adjacent ranges whose middle rows fall in the same partition of size ``target_rows``."""
    merged, row_offset = {}, 0
    for bucket in buckets:
        partition_id = (row_offset + bucket.rows / 2) // target_rows
        row_offset = row_offset + bucket.rows
        acc = merged.get(partition_id, bucket._replace(rows=0))
        merged[partition_id] = acc._replace(
            rows=acc.rows + bucket.rows, highest=bucket.highest
        )
    return list(merged.values())


def _build_range_predicates(
    column: str, codec: _OrdinalCodec, split_points: list[int]
) -> list[str]:
    """Build one predicate per range. A value's range ends at the first split point above it.

    The database collation may order string split points differently, so string predicates include
    every preceding split point as a lower bound.
    """
    literals = [codec.literal(point) for point in split_points]
    predicates = []
    for end in range(len(split_points) + 1):
        lower_bounds = literals[:end] if codec is _TEXT_CODEC else literals[:end][-1:]
        bounds = [f"{column} >= {point}" for point in lower_bounds]
        bounds += [f"{column} < {point}" for point in literals[end : end + 1]]
        predicates.append(" AND ".join(bounds) or f"{column} IS NOT NULL")
    return predicates
