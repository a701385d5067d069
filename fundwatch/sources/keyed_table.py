"""A merge-on-read table with one row per key, updated in numbered batches.

Parquet files are immutable, and overwriting a folder loses data if the job fails midway. Each
batch is therefore written to its own folder and becomes visible only once the write completes::

    <path>/batches-0-0      base snapshot as of batch 0
    <path>/batches-1-10     compacted upserts and deletes from batches 1 to 10
    <path>/batches-11-11    upserts and deletes from batch 11

Readers merge the delta folders into the base snapshot. Write cost is thus proportional to the rows
changed, partial writes are invisible, and replays are detected by batch id. Concurrent writers are
not supported.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    lit,
    max_by,
    month,
    year,
)
from pyspark.sql.types import BooleanType, IntegerType, StructType

from fundwatch.relational import empty_df, estimate_partitions, union_all
from fundwatch.sources.files import create_overwrite_writer
from fundwatch.sources.folders import list_child_names, is_complete

MAX_BROADCAST_KEYS = 500_000

_FOLDER_NAME = re.compile(r"batches-(\d+)-(\d+)")
_BATCH = "batch_id"
_REMOVED = "removed"
_MONTH = "month"


class _BatchRange(NamedTuple):
    """The inclusive range of batch ids in a folder. A range starting at 0 is a full snapshot."""

    first: int
    last: int


@dataclass(frozen=True)
class KeyedTable:
    """A table stored at ``path``, with unique, non-null ``keys``.

    If ``date_key`` names a key column, rows are partitioned by its month and lookups use partition
    pruning. Every ``fold_every`` batches are compacted into one folder, and those folders are
    compacted in turn, which keeps both folder count and write amplification logarithmic.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    date_key: str | None = None
    fold_every: int = 10

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later batches."""
        return self._current(self._live())

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows whose keys appear in ``lookup_df``.

        Keys are far smaller on disk than in memory, so the join strategy is chosen by row count.
        Small key sets are broadcast; larger ones are repartitioned for a shuffle hash join.
        """
        active_ranges = self._live()
        keys_df = lookup_df.select(*self.keys)
        if not active_ranges:
            return empty_df(self.spark, self.schema)
        stored_df = union_all(map(self._scan, active_ranges))
        if self.date_key:
            keys_df = keys_df.filter(
                self._month().isin(self._stored_months(active_ranges))
            )
            key_count, months = keys_df.agg(
                count("*"), collect_set(self._month())
            ).first()
            stored_df = stored_df.filter(col(_MONTH).isin(months))
        else:
            key_count = keys_df.count()
        if key_count <= MAX_BROADCAST_KEYS:
            keys_df = broadcast(keys_df)
        else:
            num_partitions = estimate_partitions(self.spark, key_count)
            stored_df = stored_df.repartition(num_partitions, *self.keys)
            keys_df = keys_df.repartition(num_partitions, *self.keys).hint(
                "shuffle_hash"
            )
        matched_df = stored_df.join(keys_df, list(self.keys), "left_semi")
        latest_df = matched_df if len(active_ranges) == 1 else self._newest(matched_df)
        return latest_df.filter(~col(_REMOVED)).select(*self.schema.names)

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows inserted or updated by the given ``upsert`` batch."""
        rows = self._scan(_BatchRange(batch_id, batch_id))
        return rows.filter(~col(_REMOVED)).select(*self.schema.names)

    def next_batch(self) -> int:
        """Return the id of the first batch that has not been committed."""
        active_ranges = self._live()
        return active_ranges[-1].last + 1 if active_ranges else 0

    def upsert(
        self, rows: DataFrame, remove_if: Column | None = None, arranged: bool = False
    ) -> None:
        """Upsert one row per key as the next batch, deleting keys where ``remove_if`` is true.

        Set ``arranged`` to skip the shuffle when rows are already range-partitioned by month.
        """
        batch_id = self.next_batch()
        self._write(rows, _BatchRange(batch_id, batch_id), remove_if, arranged)

        compaction_span = 1
        while batch_id > 0 and batch_id % (compaction_span * self.fold_every) == 0:
            compaction_span *= self.fold_every
        ranges_to_compact = [
            batches
            for batches in self._live()
            if batches.first > batch_id - compaction_span
        ]
        if len(ranges_to_compact) > 1:
            compacted_df = self._newest(union_all(map(self._scan, ranges_to_compact)))
            self._write(
                compacted_df,
                _BatchRange(ranges_to_compact[0].first, batch_id),
                col(_REMOVED),
            )

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows`` as the next batch."""
        self._write(rows, _BatchRange(0, self.next_batch()))

    def compact(self) -> None:
        """Rewrite the whole table as one folder, so that readers have nothing to merge."""
        active_ranges = self._live()
        if len(active_ranges) > 1:
            self._write(self.read(), _BatchRange(0, active_ranges[-1].last))

    def superseded_folders(self) -> list[str]:
        """List folders no new reader or replay needs. Cleanup is left to storage retention."""
        active_ranges = self._live()
        latest_batch_id = self.next_batch() - 1
        return [
            self._folder(b)
            for b in self._listed()
            if b not in active_ranges and b.last < latest_batch_id
        ]

    def _folder(self, batches: _BatchRange) -> str:
        return f"{self.path}/batches-{batches.first}-{batches.last}"

    def _listed(self) -> list[_BatchRange]:
        matches = map(_FOLDER_NAME.fullmatch, list_child_names(self.spark, self.path))
        return [_BatchRange(*map(int, match.groups())) for match in matches if match]

    def _live(self) -> list[_BatchRange]:
        """Return the minimal set of committed ranges that covers all batches, oldest first."""
        active_ranges = []
        for batches in sorted(self._listed(), key=lambda b: (-b.last, b.first)):
            is_contiguous = (
                not active_ranges or batches.last == active_ranges[0].first - 1
            )
            if is_contiguous and is_complete(self.spark, self._folder(batches)):
                active_ranges.insert(0, batches)
        if active_ranges and active_ranges[0].first > 0:
            raise FileNotFoundError(
                f"{self.path} lacks the folder of batch {active_ranges[0].first - 1}"
            )
        return active_ranges

    def _current(self, active_ranges: list[_BatchRange]) -> DataFrame:
        if not active_ranges:
            return empty_df(self.spark, self.schema)
        rows, *delta_dfs = map(self._scan, active_ranges)
        if delta_dfs:
            changes = union_all(delta_dfs)
            # Skip the join for month partitions with no changes.
            may_have_changed = lit(True)
            if self.date_key:
                may_have_changed = col(_MONTH).isin(
                    self._stored_months(active_ranges[1:])
                )
            unchanged_df = rows.filter(may_have_changed).join(
                changes, list(self.keys), "left_anti"
            )
            latest_df = changes if len(delta_dfs) == 1 else self._newest(changes)
            rows = union_all(
                [
                    rows.filter(~may_have_changed),
                    unchanged_df,
                    latest_df.filter(~col(_REMOVED)),
                ]
            )
        return rows.select(*self.schema.names)

    def _newest(self, changes: DataFrame) -> DataFrame:
        value_columns = [name for name in changes.columns if name not in self.keys]
        return changes.groupBy(*self.keys).agg(
            *[max_by(c, _BATCH).alias(c) for c in value_columns]
        )

    def _month(self) -> Column:
        return year(self.date_key) * 100 + month(self.date_key)

    def _stored_months(self, active_ranges: list[_BatchRange]) -> list[int]:
        names = {
            name
            for b in active_ranges
            for name in list_child_names(self.spark, self._folder(b))
        }
        return [
            int(name.partition("=")[2])
            for name in names
            if name.startswith(f"{_MONTH}=")
        ]

    def _scan(self, batches: _BatchRange) -> DataFrame:
        storage_schema = StructType(list(self.schema)).add(_REMOVED, BooleanType())
        if self.date_key:
            storage_schema = storage_schema.add(_MONTH, IntegerType())
        rows = self.spark.read.schema(storage_schema).parquet(self._folder(batches))
        return rows.withColumn(_BATCH, lit(batches.last))

    def _write(
        self,
        rows: DataFrame,
        batches: _BatchRange,
        remove_if: Column | None = None,
        arranged: bool = False,
    ) -> None:
        typed_columns = [col(field.name).cast(field.dataType) for field in self.schema]
        is_removed = lit(False) if remove_if is None else remove_if
        rows = rows.select(*typed_columns, is_removed.alias(_REMOVED))
        if batches.first == 0:
            rows = rows.filter(~col(_REMOVED))
        if self.date_key:
            rows = rows.withColumn(_MONTH, self._month())
        # Overwriting is safe: existing files can only be from a failed write of the same batches.
        folder = self._folder(batches)
        create_overwrite_writer(
            rows, folder, [_MONTH] if self.date_key else [], arranged
        ).parquet(folder)
