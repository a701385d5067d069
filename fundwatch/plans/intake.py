"""Ingest exported price files into a typed table and quarantine invalid rows."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, struct, try_to_date, when

from fundwatch.functions.amounts import PRICE_TYPE, sum_amounts
from fundwatch.functions.dates import month_start, local_timestamp_literal
from fundwatch.relational import union_all
from fundwatch.sources.files import read_table, create_overwrite_writer
from fundwatch.sources.schemas import PRICE_COLUMNS, SCHEMAS, TEXT, schema_of

ACCEPTED = "accepted"
QUARANTINE = "quarantine"

# The pricing system's date format, and the patterns that raw values must match to be accepted.
EXPORT_DATE_FORMAT = "d/M/yyyy"
INTEGER_PATTERN = r"\A[+-]?\d+\z"
DATE_PATTERN = r"\A\d{1,2}/\d{1,2}/\d{4}\z"
DECIMAL_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,3})?\z"

_CORRUPT_RECORD_COLUMN = "malformed_line"


@dataclass(frozen=True)
class IngestionResult:
    """The accepted and quarantine tables, read back after ingestion."""

    accepted: DataFrame
    quarantine: DataFrame

    def counts(self) -> DataFrame:
        """Return ``row_count`` and ``nav_total`` by load month and outcome to verify the export."""
        df = union_all(
            [self.accepted.withColumn("outcome", lit(ACCEPTED)), self.quarantine]
        )
        load_month = month_start(col("loaded_at").cast("date")).alias("load_month")
        return df.groupBy(load_month, "outcome").agg(
            count("*").alias("row_count"), sum_amounts("nav").alias("nav_total")
        )


def load_price_files(
    spark: SparkSession,
    path: str,
    output: str,
    arrived_at: datetime,
    has_loaded_at: bool = True,
    multiline: bool = False,
) -> IngestionResult:
    """Load NAV CSV exports into ``output/table=accepted`` and ``output/table=quarantine``.

    The header must be ``fund_id,series,nav_date,nav``, followed by ``loaded_at`` if
    ``has_loaded_at`` is set. A header mismatch fails the load; an invalid value does not. Missing
    or unparseable load timestamps default to ``arrived_at``. ``multiline`` allows line breaks in
    quoted values, but prevents large files from being split across tasks.

    Accepted rows are partitioned by the month of ``nav_date``. Quarantined rows keep their raw
    text and an ``outcome`` identifying the first invalid field. Both tables are written in a
    single pass over the files, and a rerun overwrites both.
    """
    raw_columns = SCHEMAS["nav"].names if has_loaded_at else list(PRICE_COLUMNS)
    raw_df = _read_raw_csv(spark, path, raw_columns, multiline)
    is_accepted = col("outcome") == ACCEPTED
    parsed_df = _parse_rows(raw_df, raw_columns, arrived_at).withColumns(
        {
            "table": when(is_accepted, ACCEPTED).otherwise(QUARANTINE),
            "nav_month": when(is_accepted, month_start(col("nav_date"))),
        }
    )
    create_overwrite_writer(parsed_df, output, ["table", "nav_month"]).parquet(output)

    output_df = read_table(spark, output, schema=parsed_df.schema)
    nav_columns = SCHEMAS["nav"].names
    return IngestionResult(
        accepted=output_df.filter(col("table") == ACCEPTED).select(
            *nav_columns, "nav_month"
        ),
        quarantine=output_df.filter(col("table") == QUARANTINE).select(
            *nav_columns, "text", "outcome"
        ),
    )


def _read_raw_csv(
    spark: SparkSession, path: str, columns: list[str], multiline: bool
) -> DataFrame:
    return spark.read.csv(
        path,
        schema=schema_of(**dict.fromkeys([*columns, _CORRUPT_RECORD_COLUMN], TEXT)),
        header=True,
        enforceSchema=False,
        escape='"',
        charToEscapeQuoteEscaping='"',
        multiLine=multiline,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )


def _parse_rows(
    raw_df: DataFrame, columns: list[str], arrived_at: datetime
) -> DataFrame:
    def match_or_null(column: str, pattern: str) -> Column:
        return when(col(column).rlike(pattern), col(column))

    nav_date = try_to_date(match_or_null("nav_date", DATE_PATTERN), EXPORT_DATE_FORMAT)
    # A wrong field count (e.g. a truncated line or decimal comma) means nav may be incomplete.
    nav = when(
        col(_CORRUPT_RECORD_COLUMN).isNull(),
        match_or_null("nav", DECIMAL_PATTERN).try_cast(PRICE_TYPE),
    )
    timestamp_cols = (
        [col("loaded_at").try_cast("timestamp_ntz")] if "loaded_at" in columns else []
    )
    outcome = (
        when(col("fund_id").isNull(), "bad_fund")
        .when(col("series").isNull() | (col("series") == ""), "bad_series")
        .when(col("nav_date").isNull(), "bad_date")
        .when(col("nav").isNull(), "bad_nav")
        .otherwise(ACCEPTED)
    )
    return (
        raw_df.select(
            match_or_null("fund_id", INTEGER_PATTERN)
            .try_cast("bigint")
            .alias("fund_id"),
            "series",
            nav_date.alias("nav_date"),
            nav.alias("nav"),
            coalesce(*timestamp_cols, local_timestamp_literal(arrived_at)).alias(
                "loaded_at"
            ),
            struct(*columns, _CORRUPT_RECORD_COLUMN).alias("text"),
        )
        .withColumn("outcome", outcome)
        .withColumn("text", when(col("outcome") != ACCEPTED, col("text")))
    )
