"""Helpers for building small tables and for comparing results with DuckDB."""

import math
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType
from pyspark.sql.pandas.types import to_arrow_schema

from fundwatch.rules import PRICE_SERIES
from fundwatch.sources.folders import Scratch
from fundwatch.sources.schemas import SCHEMAS

OLD_TIMESTAMP = "2000-01-01 00:00"

_PARSERS = {
    DecimalType: lambda value: Decimal(str(value)),
    DateType: lambda value: date.fromisoformat(str(value)),
    TimestampNTZType: lambda value: datetime.fromisoformat(str(value)),
}


def day(text: str) -> date:
    return date.fromisoformat(text)


def dec(value) -> Decimal:
    return Decimal(str(value))


def arrow_table(name: str, rows) -> pa.Table:
    """Build an Arrow source table from dicts or tuples of leading column values.

    Omitted columns are null, except ``nav.loaded_at``, which defaults to ``OLD_TIMESTAMP``.
    """
    schema = SCHEMAS[name]
    records = []
    for row in rows:
        row_dict = row if isinstance(row, dict) else dict(zip(schema.names, row))
        record = (
            {"loaded_at": OLD_TIMESTAMP} | row_dict if name == "nav" else dict(row_dict)
        )
        for column, value in record.items():
            parse = _PARSERS.get(type(schema[column].dataType))
            record[column] = parse(value) if parse and value is not None else value
        records.append(record)
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_table(spark: SparkSession, name: str, rows) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), SCHEMAS[name])


def price_table(spark: SparkSession, rows) -> DataFrame:
    """Build a NAV DataFrame of unit prices from ``(fund_id, nav_date, nav[, loaded_at])`` rows."""
    return make_table(spark, "nav", as_nav_rows(rows))


def as_nav_rows(rows) -> list[tuple]:
    return [(fund_id, PRICE_SERIES, *rest) for fund_id, *rest in rows]


def write_tables(data_dir: Path, **rows_by_table) -> str:
    """Write all source tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, rows_by_table.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_multiset(table: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples."""
    return Counter(
        tuple(row) for row in (table.select(*columns) if columns else table).collect()
    )


def collect_by_key(table: DataFrame, key: str, *values: str) -> dict:
    """Collect one or more columns into a dict keyed by ``key``, which must be unique."""
    rows = table.select(key, *values).collect()
    values_by_key = {
        row[0]: row[1] if len(values) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return values_by_key


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each source table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_view(name)
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match the DuckDB query, ignoring row order and float rounding."""
    actual = result_df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for actual_value, expected_value in zip(
                actual[name].to_pylist(), expected[name].to_pylist()
            ):
                assert _values_match(
                    actual_value, expected_value
                ), f"{name}: {actual_value!r} instead of {expected_value!r}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override Spark session configuration within a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def saved_tables():
    """Capture intermediate tables saved within a ``with`` block as a list of Arrow tables."""
    tables, original_save = [], Scratch.save

    def save_and_capture(scratch: Scratch, table: DataFrame) -> DataFrame:
        saved_df = original_save(scratch, table)
        tables.append(
            pq.read_table(
                [file.removeprefix("file://") for file in saved_df.inputFiles()]
            )
        )
        return saved_df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Scratch, "save", save_and_capture)
        yield tables


def get_physical_plan(table: DataFrame) -> str:
    """Return the physical plan as text. This is the final plan if the DataFrame was collected."""
    with redirect_stdout(StringIO()) as stdout:
        table.explain()
    return stdout.getvalue()
