"""Shared streaming utilities for file ingestion and exactly-once micro-batch processing."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, coalesce, col, concat_ws, expr, when
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from fundwatch.sources.files import read_options
from fundwatch.sources.folders import read_text_file, write_text_file
from fundwatch.sources.keyed_table import KeyedTable
from fundwatch.sources.schemas import SCHEMAS

# By default, Spark skips files over a week older than the newest it has seen. Copied files keep
# their modification times, so they could be missed.
_MAX_FILE_AGE = "36500d"

# Default values for columns missing from a Parquet file, chosen never to occur in source data.
_MISSING_COLUMN_SENTINELS = {
    LongType: "-9182736455463728190",
    IntegerType: "-1928374655",
    DecimalType: "-9182736455.46372819",
    StringType: "'column absent from file 9182736455'",
    DateType: "'-91827-03-06'",
    TimestampNTZType: "'-91827-03-06 04:55:46'",
}


def read_file_stream(
    spark: SparkSession,
    input_path: str,
    table: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the files in ``input_path`` as a stream, using the source table's declared schema.

    A file missing a declared column fails its batch, which is retried on restart.
    """
    reader = spark.readStream.options(
        **read_options(file_format), maxFileAge=_MAX_FILE_AGE
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_format == "parquet":
        return _read_parquet_with_column_check(reader, input_path, table)
    return reader.load(input_path, file_format, SCHEMAS[table])


def start_table_stream(
    table: KeyedTable,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint: str,
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` for each micro-batch.

    Each call must write exactly one batch to ``table``, so that table and stream batch ids match.
    A micro-batch replayed after a failure between the write and the checkpoint commit is detected
    and skipped. Batch ids are specific to a checkpoint, so the table records the id of the stream
    that created it and rejects any other.

    Without a trigger ``interval`` such as ``"5 minutes"``, the query stops after processing all
    available files.
    """
    spark = table.spark
    stream_id_path = f"{table.path}/_stream_id"
    stored_stream_id = read_text_file(spark, stream_id_path)
    is_initialized = stored_stream_id or table.next_batch() > 0
    if is_initialized and (
        not stored_stream_id or stored_stream_id != _read_stream_id(spark, checkpoint)
    ):
        raise ValueError(f"{table.path} was not built with the checkpoint {checkpoint}")

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        next_batch_id = table.next_batch()
        if batch_id not in (next_batch_id, next_batch_id - 1):
            raise ValueError(
                f"{table.path} awaits batch {next_batch_id}, but {checkpoint} is at {batch_id}"
            )
        if next_batch_id == 0:
            write_text_file(spark, stream_id_path, _read_stream_id(spark, checkpoint))
        if batch_id == next_batch_id:
            process_batch(batch_df)
        elif output_mode != "append":
            # A streaming aggregation commits its state only when the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        process_batch_once
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def _read_stream_id(spark: SparkSession, checkpoint: str) -> str | None:
    """Return the query id from the checkpoint metadata, or None if no query has started there."""
    metadata = read_text_file(spark, f"{checkpoint}/metadata")
    return metadata and json.loads(metadata)["id"]


def _read_parquet_with_column_check(
    reader: DataStreamReader, input_path: str, table: str
) -> DataFrame:
    """Read Parquet with sentinel defaults to fail on missing columns, which Spark reads as null."""
    schema, missing_column_checks = StructType(), []
    for field in SCHEMAS[table]:
        sentinel = f"CAST({_MISSING_COLUMN_SENTINELS[type(field.dataType)]} AS {field.dataType.simpleString()})"
        schema.add(field.name, field.dataType, metadata={"EXISTS_DEFAULT": sentinel})
        missing_column_checks.append(
            when(col(field.name) == expr(sentinel), f"{table}.{field.name}")
        )
    error_message = concat_ws(
        " is missing from ", coalesce(*missing_column_checks), "_metadata.file_name"
    )
    df = reader.load(input_path, "parquet", schema)
    validated_df = df.filter(
        assert_true(coalesce(*missing_column_checks).isNull(), error_message).isNull()
    )
    return validated_df.select(
        *(col(name).alias(name, metadata={}) for name in schema.names)
    )
