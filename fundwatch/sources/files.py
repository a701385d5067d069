"""Read and write tables and reports as Parquet or CSV directories. Both round-trip losslessly."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import DecimalType, StructType

from fundwatch.functions.amounts import format_decimal
from fundwatch.session import map_concurrently, shuffle_partitions
from fundwatch.sources.folders import (
    list_child_names,
    is_complete,
    read_text_file,
    write_text_file,
)

FORMATS = ("parquet", "csv")

# Marker file recording whether a report's tables all come from one run, and its two values.
STATUS_FILE = "_STATUS"
COMPLETE = "complete\n"
INCOMPLETE = "incomplete\n"

# RFC 4180 quoting with a header. A null is an empty field and an empty string is "".
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Multiline CSV files are not splittable on read, so cap the size of each file.
CSV_ROWS_PER_FILE = 2_000_000

# Regardless of cluster defaults, overwrite the entire directory and write a _SUCCESS marker.
_STATIC_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def read_options(file_format: str) -> dict[str, str]:
    """Return the batch and streaming reader options for files written by ``write_table``."""
    _check_format(file_format)
    if file_format == "parquet":
        return {}
    return {
        **CSV_DIALECT,
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        # Empty fields are null anyway. Left at its default, this would also turn "" into null.
        "nullValue": uuid4().hex,
    }


def read_table(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: StructType | None = None,
) -> DataFrame:
    """Read a file or directory. CSV headers must match ``schema``; without one, CSV is strings."""
    return spark.read.load(path, file_format, schema, **read_options(file_format))


def create_overwrite_writer(
    table: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    pre_partitioned: bool = False,
) -> DataFrameWriter:
    """Create a writer that overwrites a table at ``path``, refusing to overwrite anything else.

    Each value of the ``partition_by`` columns gets a directory of evenly sized files. This needs
    a shuffle, unless the rows are ``pre_partitioned`` so that each task holds only a few values.
    """
    spark = table.sparkSession
    if not is_complete(spark, path):
        table_prefixes = (
            "part-",
            "_",
            ".part-",
            "._",
            *(f"{name}=" for name in partition_by),
        )
        unexpected = [
            name
            for name in list_child_names(spark, path)
            if not name.startswith(table_prefixes)
        ]
        if unexpected:
            raise FileExistsError(
                f"{path} is not a table's own folder: it holds {unexpected[0]}"
            )
    writer = table.write
    if partition_by:
        df = table if pre_partitioned else table.hint("rebalance", *partition_by)
        writer = df.write.partitionBy(*partition_by)
    return writer.mode("overwrite").options(**_STATIC_OVERWRITE_OPTIONS)


def write_table(table: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Write a table to a directory, overwriting any previous export, and read it back."""
    _check_format(file_format)
    if file_format == "parquet":
        create_overwrite_writer(table, path).parquet(path)
    else:
        writer = create_overwrite_writer(_format_plain_decimals(table), path).options(
            **CSV_DIALECT
        )
        writer.options(
            maxRecordsPerFile=CSV_ROWS_PER_FILE, timestampNTZFormat=CSV_TIME_FORMAT
        )
        writer.csv(path, lineSep="\n")
    return read_table(table.sparkSession, path, file_format, table.schema)


def write_report(
    tables: Mapping[str, DataFrame], folder: str, file_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Write the tables concurrently to ``folder/<name>`` and read them back."""

    def write(name: str) -> DataFrame:
        return write_table(tables[name], f"{folder}/{name}", file_format)

    spark = next(iter(tables.values())).sparkSession
    return dict(zip(tables, map_concurrently(spark, write, tables)))


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[None]:
    """Mark a report as incomplete while its tables are overwritten, and as complete on success.

    A failed or interrupted run leaves a mix of old and new tables that each appear complete.
    """
    write_text_file(spark, f"{folder}/{STATUS_FILE}", INCOMPLETE)
    yield
    write_text_file(spark, f"{folder}/{STATUS_FILE}", COMPLETE)


def is_published(spark: SparkSession, folder: str) -> bool:
    """Return whether a report's tables all come from one completed run. Check before sending it."""
    return read_text_file(spark, f"{folder}/{STATUS_FILE}") == COMPLETE


def overwrite_date_partitions(
    df: DataFrame,
    folder: str,
    date_column: str,
    dates: Iterable[date],
    order: Sequence[str],
) -> DataFrame:
    """Overwrite the given date partitions of a Parquet table with ``df`` and return the table.

    Other partitions are unchanged. Rows are range-partitioned by date and ``order``, so a typical
    date produces one file and a skewed date is split across many tasks.
    """
    spark = df.sparkSession
    existing_partitions = set(list_child_names(spark, folder))
    overwritten_dates = {
        day for day in dates if f"{date_column}={day}" in existing_partitions
    }

    def collect_dates(table: DataFrame) -> list[date]:
        return table.agg(collect_set(date_column)).first()[0]

    def truncate_partition(day: date) -> None:
        write_table(df.drop(date_column).limit(0), f"{folder}/{date_column}={day}")

    df = df.persist()
    try:
        partitioned_df = df.repartitionByRange(
            shuffle_partitions(spark), date_column, *order
        )
        writer = partitioned_df.sortWithinPartitions(
            date_column, *order
        ).write.partitionBy(date_column)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            folder
        )
        if overwritten_dates:
            # Dynamic overwrite skips partitions with no incoming rows, so truncate them explicitly.
            target_df = read_table(spark, folder, schema=df.schema)
            is_stale = col(date_column).isin(
                overwritten_dates.difference(collect_dates(df))
            )
            map_concurrently(
                spark, truncate_partition, collect_dates(target_df.filter(is_stale))
            )
    finally:
        df.unpersist()
    return read_table(spark, folder, schema=df.schema).select(*df.columns)


def _format_plain_decimals(table: DataFrame) -> DataFrame:
    """Format decimals in plain notation, since Spark's CSV writer would write zero as ``0E-8``."""
    return table.withColumns(
        {
            field.name: format_decimal(col(field.name))
            for field in table.schema
            if isinstance(field.dataType, DecimalType)
        }
    )


def _check_format(file_format: str) -> None:
    if file_format not in FORMATS:
        raise ValueError(f"file_format must be one of {FORMATS}, not {file_format!r}")
