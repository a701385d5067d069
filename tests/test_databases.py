"""Tests for partitioned and filtered JDBC reads, using Derby embedded in the Spark JVM."""

import random
import re
import shutil
import subprocess
from collections import Counter
from contextlib import closing, contextmanager
from dataclasses import replace
from datetime import datetime
from uuid import uuid4

import pytest
from pyspark.sql.functions import col, lit, nullif, spark_partition_id

from fundwatch.operators.positions import POSITION_TABLES
from fundwatch.sources import client_rows
from fundwatch.sources.catalog import Sources
from fundwatch.sources.database import Database, DatabaseTable
from fundwatch.sources.folders import Scratch
from fundwatch.sources.schemas import SCHEMAS, SchemaError
from tests.awkward import EDGE_CASE_TEXTS
from tests.support import arrow_table, collect_multiset, make_table

RUN_TIME = datetime(2022, 3, 14, 17)
SQL_TYPES = {"string": "VARCHAR(3000)", "timestamp_ntz": "TIMESTAMP"}

# A fake vendor JDBC driver that rewrites the URL and delegates to Derby.
VENDOR_DRIVER = """
import java.sql.*;
import java.util.Properties;

public class VendorDriver implements Driver {
    public boolean acceptsURL(String url) { return url.startsWith("jdbc:vendor:"); }
    public Connection connect(String url, Properties info) throws SQLException {
        if (!acceptsURL(url)) return null;
        return DriverManager.getConnection(url.replace(":vendor:", ":derby:"), info);
    }
    public DriverPropertyInfo[] getPropertyInfo(String url, Properties info) { return null; }
    public int getMajorVersion() { return 1; }
    public int getMinorVersion() { return 0; }
    public boolean jdbcCompliant() { return false; }
    public java.util.logging.Logger getParentLogger() { return null; }
}
"""


def create_database(spark, url_attributes: str = "", **options) -> Database:
    url = f"jdbc:derby:memory:test{uuid4().hex}"
    spark._jvm.java.sql.DriverManager.getConnection(
        f"{url};create=true{url_attributes}"
    ).close()
    return Database(url, **options)


def create(
    spark, database: Database, name: str, rows, **type_overrides: str
) -> DatabaseTable:
    """Create and populate a source table. With ``type_overrides``, rows must be dicts using those types."""

    def to_sql_literal(value) -> str:
        if value is None or isinstance(value, int):
            return str(value).replace("None", "NULL")
        is_decimal = hasattr(value, "quantize")
        return f"{value:f}" if is_decimal else "'" + str(value).replace("'", "''") + "'"

    spark_types = {field.name: field.dataType.simpleString() for field in SCHEMAS[name]}
    column_types = {
        column: SQL_TYPES.get(dtype, dtype) for column, dtype in spark_types.items()
    } | type_overrides
    records = rows if type_overrides else arrow_table(name, rows).to_pylist()
    values = [
        f"({', '.join(to_sql_literal(row.get(column)) for column in column_types)})"
        for row in records
    ]
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(database.url)
    ) as connection:
        statement = connection.createStatement()
        statement.execute(
            f"CREATE TABLE {name} ({', '.join(map(' '.join, column_types.items()))})"
        )
        for offset in range(0, len(values), 40):
            statement.execute(
                f"INSERT INTO {name} VALUES {', '.join(values[offset : offset + 40])}"
            )
    return DatabaseTable(database, name)


@contextmanager
def recorded_reads():
    """Record the table, predicates and partition sizes of each read in the block that uses predicates."""
    reads, original_load = [], Database.load

    def load_and_record(database, spark, conditions=None, **options):
        df = original_load(database, spark, conditions, **options)
        if conditions:
            reads.append((options["dbtable"], conditions, partition_sizes(df)))
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Database, "load", load_and_record)
        yield reads


def partition_sizes(df) -> list[int]:
    return list(
        Counter(row[0] for row in df.select(spark_partition_id()).collect()).values()
    )


def list_user_tables(spark, database: Database) -> set[str]:
    query = "SELECT tablename FROM sys.systables WHERE CAST(tabletype AS CHAR) = 'T'"
    return {row[0].lower() for row in database.load(spark, query=query).collect()}


@pytest.mark.parametrize(
    "collation", ["", ";territory=pt_BR;collation=TERRITORY_BASED:PRIMARY"]
)
def test_registry_rows_are_read_once_in_balanced_tax_id_partitions(spark, collation):
    rng = random.Random(1)
    tax_ids = [
        f"{rng.randrange(10 ** rng.choice([6, 9, 14])):014d}" for _ in range(400)
    ]
    tax_ids += [
        None,
        None,
        "O'Brien",
        "12.345.678/0001-95",
        " 7",
        "7 ",
        "a",
        "B",
        "_",
        *EDGE_CASE_TEXTS,
    ]
    rows = [(tax_id, f"fund {n % 7}", n % 3, None) for n, tax_id in enumerate(tax_ids)]
    rows += rows[:20]
    db_table = create(
        spark, create_database(spark, collation, connections=4), "fund_registry", rows
    )
    with recorded_reads() as reads:
        registry_df = Sources(spark, {"fund_registry": db_table}).read("fund_registry")
    assert collect_multiset(registry_df) == Counter(rows)
    [(_, predicates, sizes)] = reads
    assert all("TAX_ID" in predicate for predicate in predicates)
    assert len(sizes) == 4 and max(sizes) < 0.4 * len(rows)


def test_rows_are_read_once_when_database_collation_differs(spark):
    rng = random.Random(1)
    rows = [("".join(rng.choices("aAbBzZ_-é9 ", k=3)), None, 1, 1) for _ in range(300)]
    database = create_database(
        spark, ";territory=pt_BR;collation=TERRITORY_BASED", connections=6
    )
    db_table = create(spark, database, "fund_registry", rows)
    assert collect_multiset(
        Sources(spark, {"fund_registry": db_table}).read("fund_registry")
    ) == Counter(rows)


def test_outlier_ids_and_hot_key_do_not_skew_partitions(spark):
    client_ids = [*range(1000, 1200), 2**40, -(2**62), None, *[1077] * 400]
    rows = [
        {"client_id": client_id, "cod_isin": f"BR{n:04d}"}
        for n, client_id in enumerate(client_ids)
    ]
    db_table = create(spark, create_database(spark, connections=6), "equity", rows)
    equity_df = Sources(spark, {"equity": db_table}).read("equity")
    assert collect_multiset(equity_df) == collect_multiset(
        make_table(spark, "equity", rows)
    )
    assert max(partition_sizes(equity_df)) < 0.3 * len(rows)


def test_schema_error_names_missing_split_column(spark):
    db_table = replace(
        create(spark, create_database(spark), "watchlist", []), split_column="absent"
    )
    with pytest.raises(SchemaError, match="absent"):
        Sources(spark, {"watchlist": db_table}).read("watchlist")


@pytest.mark.parametrize("work_schema", [None, "jobs"])
def test_large_client_filter_is_pushed_down_with_bounded_statement_size(
    spark, monkeypatch, work_schema
):
    monkeypatch.setattr(client_rows, "STATEMENTS_PER_PAGE", 2)
    monkeypatch.setattr(client_rows, "FETCH_ROWS", 20)
    database = create_database(spark, connections=3, work_schema=work_schema)
    client_ids = [1, 1, 4500, 4501, None, *[777] * 90]
    equity_rows = [
        {"client_id": client_id, "cod_isin": f"BR{n:02d}"}
        for n, client_id in enumerate(client_ids)
    ]
    raw_ids = [
        "7",
        "7",
        "007",
        " 7",
        "7 ",
        "+7",
        "4500",
        "4501",
        "seven",
        "7' OR ''='",
        None,
    ]
    lent_rows = [{"client_id": raw_id} for raw_id in raw_ids]
    db_tables = {
        "equity": create(spark, database, "equity", equity_rows),
        "lent": create(spark, database, "lent", lent_rows, client_id="VARCHAR(20)"),
    }
    requested_ids_df = spark.range(9002).select(
        nullif(col("id") % 4501, lit(0)).alias("client_id")
    )
    with Scratch(spark) as scratch, recorded_reads() as reads:
        filtered_dfs = Sources(spark, db_tables).read_for_clients(
            list(db_tables), requested_ids_df, scratch
        )
        assert collect_multiset(filtered_dfs["equity"], "client_id") == {
            (1,): 2,
            (4500,): 1,
            (777,): 90,
        }
        assert collect_multiset(filtered_dfs["lent"], "client_id") == {
            (7,): 6,
            (4500,): 1,
        }

    assert list_user_tables(spark, database) == {"equity", "lent"}
    assert (
        max(size for table, _, sizes in reads if table == "equity" for size in sizes)
        < 50
    )
    for _, predicates, _ in reads:
        ids_in_page = set(re.findall(r"\b\d+\b", " ".join(predicates)))
        assert len(ids_in_page) <= (10 if work_schema else 3000)
        assert not any("CAST" in sql or sql.count(", ") >= 1000 for sql in predicates)


@pytest.mark.parametrize("work_schema", [None, "jobs"])
def test_empty_client_list_returns_no_rows(spark, work_schema):
    db_table = create(
        spark, create_database(spark, work_schema=work_schema), "lent", [(1,)]
    )
    with Scratch(spark) as scratch:
        lent_df = Sources(spark, {"lent": db_table}).read_for_clients(
            ["lent"], [], scratch
        )["lent"]
        assert lent_df.collect() == [] and lent_df.columns == SCHEMAS["lent"].names


def test_read_only_login_does_not_reuse_staging_table_from_another_login(spark):
    writable_db = create_database(spark, connections=1, work_schema="jobs")
    read_only_db = replace(writable_db, work_schema=None)
    db_tables = {
        "lent": create(spark, read_only_db, "lent", [(1,), (2,)]),
        "equity": create(spark, writable_db, "equity", [(1,), (2,)]),
    }
    with Scratch(spark) as scratch, recorded_reads() as reads:
        filtered_dfs = Sources(spark, db_tables).read_for_clients(
            list(db_tables), [2], scratch
        )
        assert all(
            collect_multiset(df, "client_id") == {(2,): 1}
            for df in filtered_dfs.values()
        )
    uses_staging_table = {
        table: "FROM jobs." in predicates[0] for table, predicates, _ in reads
    }
    assert uses_staging_table == {"lent": False, "equity": True}


@pytest.mark.skipif(not shutil.which("javac"), reason="needs a Java compiler")
def test_upload_supports_jdbc_driver_from_added_jar(spark, tmp_path):
    (tmp_path / "VendorDriver.java").write_text(VENDOR_DRIVER)
    for command in ("javac VendorDriver.java", "jar cf vendor.jar VendorDriver.class"):
        subprocess.run(command.split(), cwd=tmp_path, check=True)
    spark.sql(f"ADD JAR '{tmp_path}/vendor.jar'")
    derby_db = create_database(spark)
    url = derby_db.url.replace(":derby:", ":vendor:")
    vendor_db = Database(url, {"driver": "VendorDriver"}, work_schema="jobs")
    with vendor_db.uploaded(spark.range(3)) as staging_table:
        assert collect_multiset(derby_db.load(spark, dbtable=staging_table)) == {
            (0,): 1,
            (1,): 1,
            (2,): 1,
        }
    assert list_user_tables(spark, derby_db) == set()


@pytest.mark.parametrize("max_listed_ids", [2, 3])
def test_client_list_over_limit_skips_pushdown_and_returns_same_rows(
    spark, max_listed_ids
):
    database = create_database(spark, connections=2, max_listed_ids=max_listed_ids)
    equity_rows = [
        {"client_id": client_id, "cod_isin": "BR01"} for client_id in (7, 7, 8, 9, None)
    ]
    lent_rows = [
        {"client_id": raw_id} for raw_id in ("7", "007", "8", "9 ", "seven", None)
    ]
    db_tables = {
        "equity": create(spark, database, "equity", equity_rows),
        "lent": create(spark, database, "lent", lent_rows, client_id="VARCHAR(20)"),
    }
    with Scratch(spark) as scratch, recorded_reads() as reads:
        filtered_dfs = Sources(spark, db_tables).read_for_clients(
            list(db_tables), [7, 7, 9, 10], scratch
        )
        assert collect_multiset(filtered_dfs["equity"]) == collect_multiset(
            make_table(spark, "equity", equity_rows[:2] + equity_rows[3:4])
        )
        assert collect_multiset(filtered_dfs["lent"], "client_id") == {(7,): 2, (9,): 1}
    has_in_clause = {
        " IN (" in sql
        for table, predicates, _ in reads
        if table in db_tables
        for sql in predicates
    }
    assert has_in_clause == {max_listed_ids == 3}
