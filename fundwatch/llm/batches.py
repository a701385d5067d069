"""Run vectorised Python functions on whole texts in Spark tasks, using size-limited chunks."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from fundwatch.llm.arrays import slice_by_budget, utf8_bytes

CHUNK_BYTES = 2**20
CHUNK_ROWS = 4096

_MAX_BUFFERED_ROWS = 1_000_000
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def iter_chunk_slices(
    texts: pa.Array, max_bytes: int, max_rows: int
) -> Iterator[slice]:
    """Yield size-limited slices. Texts are never split; an oversized text gets its own slice."""
    sizes = np.diff(utf8_bytes(texts)[1])
    return slice_by_budget(np.maximum(sizes, max(max_bytes // max_rows, 1)), max_bytes)


def release_memory() -> None:
    """Release unused memory to the OS, since a Python worker outlives its task and may sit idle."""
    pa.default_memory_pool().release_unused()
    # This trims the C heap, where NumPy and the tokenizers allocate too.
    pa.system_memory_pool().release_unused()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to ``CHUNK_BYTES``, for tables with very large rows."""
    previous_limit = spark.conf.get(_BATCH_BYTES_CONFIG_KEY)
    spark.conf.set(_BATCH_BYTES_CONFIG_KEY, CHUNK_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, previous_limit)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str,
    max_bytes: int = CHUNK_BYTES,
    max_rows: int = CHUNK_ROWS,
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of a text column, which must not contain nulls."""

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk_slice in iter_chunk_slices(texts, max_bytes, max_rows):
                yield func(texts[chunk_slice])
        release_memory()

    # Marked nondeterministic only so the optimizer won't inline it into every filter on its result.
    return process_batches.asNondeterministic()(text)


def map_chunks(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
    max_bytes: int = CHUNK_BYTES,
    max_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, splitting batches by ``text`` size and row count."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in iter_chunk_slices(batch["text"], max_bytes, max_rows)
        )
        release_memory()

    return rows.mapInArrow(process_batches, schema)


def sum_by_key(
    rows: DataFrame, aggregate_chunk: Callable[[pa.RecordBatch], pa.Table], schema: str
) -> DataFrame:
    """Sum the per-chunk aggregates, grouped by the first column of ``schema``.

    Each task pre-aggregates its buffered rows before the shuffle, so hot keys do not cause skew.
    """
    partial_df = partial_sum_by_key(rows, aggregate_chunk, schema)
    key_col, *value_cols = partial_df.columns
    return partial_df.groupBy(key_col).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )


def partial_sum_by_key(
    rows: DataFrame,
    aggregate_chunk: Callable[[pa.RecordBatch], pa.Table],
    schema: str,
    n_keys: int = 1,
) -> DataFrame:
    """Partially sum the per-chunk aggregates by their first ``n_keys`` columns, without a shuffle."""

    def merge_partials(partials: list[pa.Table]) -> pa.Table:
        names = partials[0].column_names
        grouped = pa.concat_tables(partials).group_by(names[:n_keys], use_threads=False)
        return grouped.aggregate(
            [(name, "sum") for name in names[n_keys:]]
        ).rename_columns(names)

    def aggregate_partition(
        chunks: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in chunks:
            buffer.append(aggregate_chunk(chunk))
            if sum(map(len, buffer)) > _MAX_BUFFERED_ROWS:
                buffer = [merge_partials(buffer)]
                if 2 * len(buffer[0]) > _MAX_BUFFERED_ROWS:
                    yield from buffer.pop().to_batches(CHUNK_ROWS)
        if buffer:
            yield from merge_partials(buffer).to_batches(CHUNK_ROWS)

    return map_chunks(rows, aggregate_partition, schema)
