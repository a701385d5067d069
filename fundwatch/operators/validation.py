"""Data quality profiling of the source tables, for review before relying on a report."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, expr, inline, lit, struct
from pyspark.sql.types import StringType, StructField

from fundwatch.relational import union_all


def source_validation(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and column with counts of nulls, blank strings and duplicate rows.

    ``surplus_rows`` is the table's row count minus its distinct row count. Each table is scanned
    once: identical rows are grouped first, and all counts are weighted by group size.
    """
    profiles = union_all(_profile_table(name, table) for name, table in tables.items())
    return profiles.select(
        "table_name",
        "column_name",
        "row_count",
        "null_count",
        "blank_count",
        "surplus_rows",
    )


def _profile_table(name: str, table: DataFrame) -> DataFrame:
    row_count = _count_rows_where("true")
    return (
        table.groupBy(*table.columns)
        .agg(count("*").alias("copies"))
        .agg(
            row_count.alias("row_count"),
            (row_count - count("*")).alias("surplus_rows"),
            array(*[_column_counts(field) for field in table.schema]).alias("columns"),
        )
        .select(
            lit(name).alias("table_name"),
            inline("columns"),
            "row_count",
            "surplus_rows",
        )
    )


def _column_counts(field: StructField) -> Column:
    is_blank = (
        f"trim(`{field.name}`) = ''"
        if isinstance(field.dataType, StringType)
        else "false"
    )
    return struct(
        lit(field.name).alias("column_name"),
        _count_rows_where(f"`{field.name}` IS NULL").alias("null_count"),
        _count_rows_where(is_blank).alias("blank_count"),
    )


def _count_rows_where(condition: str) -> Column:
    return expr(f"coalesce(sum(copies) FILTER (WHERE {condition}), 0)")
