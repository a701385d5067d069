"""Push client ID filters down to source databases, for ID lists of any size.

The IDs stay in a DataFrame and are sent to the database in one of two ways:

- If the job can create tables (``Database.work_schema``), the executors write the IDs to a staging
  table and the database joins against it. The result is read in equally sized ranges.
- With read-only access, the executors format the IDs as ``IN`` lists. Spark's JDBC source gets its
  statements from the driver, so the lists pass through the driver in fixed-size pages.

In both cases the ID column is compared without a cast so that an index can be used, and a client
with very many rows is split across several connections.

When the list covers a large share of a table's clients, the lookups cost more than they save. Above
``Database.max_listed_ids``, the table is therefore scanned once, in ranges, and joined in Spark.
"""

from collections.abc import Collection, Iterator, Mapping
from contextlib import ExitStack, contextmanager, nullcontext
from functools import partial
from itertools import batched, chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)
from pyspark.sql.types import StringType, StructField

from fundwatch.relational import lookup
from fundwatch.session import map_concurrently
from fundwatch.sources.database import FETCH_ROWS, Database, DatabaseTable, OpenTable
from fundwatch.sources.folders import Scratch
from fundwatch.sources.schemas import SCHEMAS, conform

ClientIds = DataFrame | Collection[int]

# Largest IN list that all common databases accept.
IDS_PER_STATEMENT = 1000
STATEMENTS_PER_PAGE = 64


def fetch_client_rows(
    spark: SparkSession,
    tables: Mapping[str, DatabaseTable],
    clients: ClientIds,
    scratch: Scratch,
) -> dict[str, DataFrame]:
    """Copy the clients' rows from each table to ``scratch``, conformed to its declared schema.

    Client IDs are deduplicated and null IDs are ignored.
    """
    if not tables:
        return {}
    if not isinstance(clients, DataFrame):
        clients = spark.createDataFrame(
            [(int(client),) for client in clients], "client_id bigint"
        )
    ids = scratch.save(
        clients.select(col("client_id").cast("long")).dropna().distinct()
    )
    databases = {location.database for location in tables.values()}
    pushdown_dbs = {db for db in databases if _within_id_limit(db, ids)}

    def fetch_table(name: str) -> DataFrame:
        location = tables[name]
        table = location.open(spark, SCHEMAS[name])
        apply_schema = partial(conform, table=name, source_names=location.source_names)
        schema = apply_schema(table.rows()).schema
        column = table.column("client_id")
        if location.database not in pushdown_dbs:
            return scratch.save(apply_schema(_filter_in_spark(table, column, ids)))
        staging_context = nullcontext(numeric_ids[location.database])
        if isinstance(column.dataType, StringType):
            staging_context = _stage_ids(
                _resolve_stored_ids(table, column, ids), location.database, scratch
            )
        with staging_context as staged_ids:
            return scratch.save_all(
                map(apply_schema, _read_pages(table, column.name, staged_ids)), schema
            )

    with ExitStack() as stack:
        numeric_ids = {
            db: stack.enter_context(_stage_ids(ids, db, scratch)) for db in pushdown_dbs
        }
        return dict(zip(tables, map_concurrently(spark, fetch_table, tables)))


def _within_id_limit(database: Database, ids: DataFrame) -> bool:
    return database.max_listed_ids is None or ids.count() <= database.max_listed_ids


def _filter_in_spark(
    table: OpenTable, column: StructField, ids: DataFrame
) -> DataFrame:
    """Semi-join the raw rows to ``ids``, so other clients' malformed rows cannot fail the job."""
    df = table.rows(table.conditions())
    keyed_df = df.select(
        col(column.name).try_cast("long").alias("id"), struct("*").alias("row")
    )
    return lookup(keyed_df, ids.toDF("id"), "id", "left_semi").select("row.*")


def _read_pages(
    table: OpenTable, column: str, staged_ids: str | DataFrame
) -> Iterator[DataFrame]:
    """Yield the matching rows as one DataFrame per page of SQL statements."""

    def build_predicates(in_list: str) -> list[str]:
        return table.conditions(f"{column} IN ({in_list})", least_rows=FETCH_ROWS)

    in_lists = (
        [staged_ids]
        if isinstance(staged_ids, str)
        else (row[0] for row in staged_ids.toLocalIterator())
    )
    for page in batched(in_lists, STATEMENTS_PER_PAGE):
        predicates = []
        for batch in batched(page, table.place.database.connections):
            predicates += chain(*map_concurrently(table.spark, build_predicates, batch))
        yield table.rows(predicates)


def _resolve_stored_ids(
    table: OpenTable, column: StructField, ids: DataFrame
) -> DataFrame:
    """Find every representation of the IDs in a string column, including zero or space padding.

    Casting the column instead would force a full table scan for every statement.
    """
    stored_ids = table.distinct(column)
    numeric_id = stored_ids[0].try_cast("long")
    return stored_ids.join(ids.toDF("wanted"), numeric_id == col("wanted"), "left_semi")


@contextmanager
def _stage_ids(
    ids: DataFrame, database: Database, scratch: Scratch
) -> Iterator[str | DataFrame]:
    """Yield the ``IN`` operand: a subquery on the staging table, or a DataFrame of ID lists."""
    ids = ids.toDF("id")
    if database.work_schema:
        with database.uploaded(ids) as staging_table:
            yield f"SELECT id FROM {staging_table}"
    else:
        in_lists = scratch.save(_build_in_lists(ids))
        yield in_lists.repartition(in_lists.count() // STATEMENTS_PER_PAGE + 1)


def _build_in_lists(ids: DataFrame) -> DataFrame:
    """Batch sorted IDs into ``IN`` lists. String IDs are numeric too, so they need no escaping."""
    quote = lit("'" if isinstance(ids.schema[0].dataType, StringType) else "")
    row_id = monotonically_increasing_id()
    literals_df = ids.orderBy("id").select(
        concat(quote, col("id").cast("string"), quote).alias("literal"),
        call_function("div", row_id, lit(IDS_PER_STATEMENT)).alias("statement"),
    )
    in_list = array_join(sort_array(collect_list("literal")), ", ")
    return literals_df.groupBy("statement").agg(in_list.alias("ids")).select("ids")
