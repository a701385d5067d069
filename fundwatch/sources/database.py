"""Parallel JDBC reads of source tables from SQL databases."""

import re
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, convert_timezone, lit
from pyspark.sql.types import (
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from fundwatch.functions.codes import equals_exactly
from fundwatch.functions.dates import in_date_range
from fundwatch.rules import PRICE_SERIES
from fundwatch.sources.ranges import ALL_ROWS_PREDICATE, RangePartitioner
from fundwatch.sources.schemas import PRICE_COLUMNS, SCHEMAS, SchemaError, conform

DEFAULT_CONNECTIONS = 8
FETCH_ROWS = 10_000

# Reads are range-partitioned on the first available column; skewed ranges are split on the next.
PARTITION_COLUMN_CANDIDATES = (
    "nav_date dt_datmov id client_id account_code tax_id fund_id cod_isin fund_code fund_name"
).split()

_DRIVER_REGISTRY = "org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry"
_IDENTIFIER = re.compile(r"[A-Za-z_][\w$#]*(\.[A-Za-z_][\w$#]*)*")

Bound = int | date


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its Spark JDBC options, such as ``user`` and ``password``.

    ``connections`` limits concurrent connections per table. ``work_schema`` is a schema in which
    a job may create temporary staging tables; without one, access is read-only.
    Lists of more than ``max_listed_ids`` clients are filtered in Spark instead of pushed down.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False, hash=False)
    connections: int = DEFAULT_CONNECTIONS
    work_schema: str | None = None
    max_listed_ids: int | None = None

    def load(
        self, spark: SparkSession, predicates: list[str] | None = None, **options: str
    ) -> DataFrame:
        """Load the table or query specified by the additional JDBC ``options``.

        If SQL ``predicates`` are given, only matching rows are read, one statement per predicate.
        """
        jdbc_options = {"fetchsize": str(FETCH_ROWS), **self.options, **options}
        if predicates is None:
            return (
                spark.read.format("jdbc").options(url=self.url, **jdbc_options).load()
            )
        table = jdbc_options.pop("dbtable")
        df = spark.read.options(**jdbc_options).jdbc(
            self.url, table, predicates=predicates
        )
        return df.coalesce(self.connections)

    def execute(self, spark: SparkSession, statement: str) -> None:
        """Execute a SQL statement that returns no rows."""
        if driver := self.options.get("driver"):
            # DriverManager cannot see a driver in the job's JARs until Spark has registered it.
            getattr(spark._jvm, _DRIVER_REGISTRY).register(driver)
        properties = spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, str(value))
        connect = spark._jvm.java.sql.DriverManager.getConnection
        with closing(connect(self.url, properties)) as connection:
            connection.createStatement().execute(statement)

    @contextmanager
    def uploaded(self, ids: DataFrame) -> Iterator[str]:
        """Write the ``id`` column to an indexed staging table, yield its name, and drop it on exit.

        The executors write the rows, so a retried task may insert duplicate IDs.
        """
        spark = ids.sparkSession
        table_name = f"fundwatch_{uuid4().hex[:16]}"
        qualified_name = f"{_validate_identifier(self.work_schema)}.{table_name}"
        id_type = (
            "VARCHAR(255)"
            if isinstance(ids.schema[0].dataType, StringType)
            else "DECIMAL(19)"
        )
        self.execute(spark, f"CREATE TABLE {qualified_name} (id {id_type} NOT NULL)")
        try:
            jdbc_options = {**self.options, "numPartitions": str(self.connections)}
            ids.write.options(**jdbc_options).jdbc(self.url, qualified_name, "append")
            self.execute(
                spark, f"CREATE INDEX {table_name}_id ON {qualified_name} (id)"
            )
            yield qualified_name
        finally:
            self.execute(spark, f"DROP TABLE {qualified_name}")


@dataclass(frozen=True)
class DatabaseTable:
    """A source table in a SQL database.

    Reads are range-partitioned on ``split_column``, or else one of ``PARTITION_COLUMN_CANDIDATES``.
    The column may hold numbers, dates or strings, and the database is queried for boundaries that
    give equally sized partitions. Setting ``bounds`` for a ``split_column`` skips that query and
    spaces the boundaries evenly. Nulls and out-of-bounds values are still read exactly once.
    """

    database: Database
    table: str
    split_column: str | None = None
    bounds: tuple[Bound, Bound] | None = None
    source_names: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for name in filter(None, (self.table, self.split_column)):
            _validate_identifier(name)

    def dated(self, start: date, end: date) -> "DatabaseTable":
        """Return a copy of this nav table, partitioned evenly for a read of the given date range.

        Partitioning by date spreads a frequently reloaded fund across all connections.
        """
        column = self.source_names.get("nav_date", "nav_date")
        return replace(
            self, split_column=column, bounds=(start, end + timedelta(days=1))
        )

    def open(self, spark: SparkSession, declared_schema: StructType) -> "OpenTable":
        """Fetch the table's schema from the database."""
        source_schema = self.database.load(spark, dbtable=self.table).schema
        return OpenTable(
            spark, self, declared_schema, {f.name.lower(): f for f in source_schema}
        )

    def load(self, spark: SparkSession, declared_schema: StructType) -> DataFrame:
        """Load the table with its source column names. Subsequent filters are pushed down."""
        table = self.open(spark, declared_schema)
        if self.bounds is None:
            return table.rows(table.conditions())
        lower, upper = map(_format_bound, self.bounds)
        return table.rows(
            partitionColumn=table.split_columns()[0].name,
            lowerBound=lower,
            upperBound=upper,
            numPartitions=str(self.database.connections),
        )


@dataclass(frozen=True)
class OpenTable:
    """A table with a resolved schema. ``stored`` maps lowercase names to source columns."""

    spark: SparkSession
    place: DatabaseTable
    declared: StructType
    stored: Mapping[str, StructField]

    def column(self, name: str) -> StructField | None:
        """Resolve a declared name to its source column, validated for SQL, or None if missing."""
        source_field = self._find(name)
        return source_field and StructField(
            _validate_identifier(source_field.name), source_field.dataType
        )

    def split_columns(self) -> list[StructField]:
        """Return the available partition columns in order of preference."""
        preferred = self.place.split_column
        if preferred and preferred.lower() not in self.stored:
            raise SchemaError(
                f"{self.place.table} has no column {preferred} to be split by"
            )
        candidates = [
            preferred and self.stored[preferred.lower()],
            *map(self._find, PARTITION_COLUMN_CANDIDATES),
        ]
        return list(
            {
                c.name: c for c in candidates if c and _IDENTIFIER.fullmatch(c.name)
            }.values()
        )

    def conditions(
        self, where: str = ALL_ROWS_PREDICATE, least_rows: int = 1
    ) -> list[str]:
        """Build predicates that partition the rows matching ``where`` across the connections."""
        partitioner = RangePartitioner(self.place.table, self._ask)
        num_partitions = self.place.database.connections
        return partitioner.conditions(
            self.split_columns(), num_partitions, where, least_rows
        )

    def rows(self, predicates: list[str] | None = None, **options: str) -> DataFrame:
        """Read the rows matching ``predicates``, keeping the source column names."""
        options |= {"dbtable": self.place.table, "customSchema": self._whole_numbers()}
        return _restore_source_timestamps(
            self.place.database.load(self.spark, predicates, **options)
        )

    def distinct(self, column: StructField) -> DataFrame:
        """Read the distinct values of a column, range-partitioned on that column."""
        database = self.place.database
        table = self.place.table
        predicates = RangePartitioner(table, self._ask).conditions(
            [column], database.connections
        )
        subquery = f"(SELECT DISTINCT {column.name} FROM {table}) different"
        return database.load(self.spark, predicates, dbtable=subquery)

    def _ask(self, query: str) -> list[Row]:
        return self.place.database.load(self.spark, query=query).collect()

    def _find(self, name: str) -> StructField | None:
        return self.stored.get(self.place.source_names.get(name, name).lower())

    def _whole_numbers(self) -> str:
        """Build the JDBC ``customSchema`` for integer IDs and flags that are stored as decimals.

        They are read directly as their declared types, because casting them afterwards in Spark
        would prevent predicate pushdown.
        """
        return ", ".join(
            f"`{source_field.name}` {column.dataType.simpleString()}"
            for column in self.declared
            if isinstance(column.dataType, IntegralType)
            and (source_field := self._find(column.name))
            and isinstance(source_field.dataType, DecimalType)
        )


def read_unit_prices(
    spark: SparkSession,
    database: Database,
    table: str,
    start: date,
    end: date,
    source_names: Mapping[str, str] | None = None,
    series: str = PRICE_SERIES,
) -> DataFrame:
    """Read ``fund_id, nav_date, nav`` for each unit-price row dated ``start`` through ``end``.

    The date filter, series filter and four-column projection are pushed down. Partitioning by
    date rather than by fund spreads a frequently reloaded fund across all connections.
    """
    column_mapping = source_names or {}
    location = DatabaseTable(database, table, source_names=column_mapping).dated(
        start, end
    )
    return (
        conform(
            location.load(spark, SCHEMAS["nav"]), "nav", PRICE_COLUMNS, column_mapping
        )
        .filter(
            equals_exactly(col("series"), series)
            & in_date_range(col("nav_date"), start, end)
        )
        .drop("series")
    )


def _validate_identifier(name: str) -> str:
    if not _IDENTIFIER.fullmatch(name):
        raise ValueError(f"{name!r} is not a plain SQL table or column name")
    return name


def _format_bound(bound: Bound) -> str:
    if isinstance(bound, datetime):
        bound = bound.date()
    return str(bound if isinstance(bound, date) else int(bound))


def _restore_source_timestamps(table: DataFrame) -> DataFrame:
    """Preserve the database's wall-clock timestamps regardless of the session time zone.

    JDBC interprets them in the JVM time zone, so in a session zone further west, a date stored as
    midnight would shift to the previous day. If the zones differ, filters on these columns cannot
    be pushed down.
    """
    spark = table.sparkSession
    zone_cls = spark._jvm.java.time.ZoneId
    jvm_zone = zone_cls.systemDefault().normalized()
    session_zone = zone_cls.of(
        spark.conf.get("spark.sql.session.timeZone"), zone_cls.SHORT_IDS
    )
    if jvm_zone.equals(session_zone.normalized()):
        return table
    ts_cols = [f.name for f in table.schema if isinstance(f.dataType, TimestampType)]
    zone = lit(jvm_zone.getId())
    return table.withColumns(
        {n: convert_timezone(None, zone, col(f"`{n}`")) for n in ts_cols}
    )
