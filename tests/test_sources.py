"""Tests for schema conformance, file and JDBC sources, and shared scratch storage."""

import re
from contextlib import closing
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from fundwatch.operators.positions import POSITION_TABLES, filter_by_clients
from fundwatch.operators.prices import daily_prices
from fundwatch.sources import folders
from fundwatch.sources.catalog import FileTable, Sources
from fundwatch.sources.database import Database, DatabaseTable, read_unit_prices
from fundwatch.sources.files import FORMATS, write_table
from fundwatch.sources.schemas import PRICE_COLUMNS, SCHEMAS, SchemaError, conform
from tests.awkward import EDGE_CASE_TEXTS
from tests.support import (
    collect_multiset,
    day,
    dec,
    make_table,
    get_physical_plan,
    settings,
)

SOURCE_NAMES = {"fund_id": "portfolio", "nav_date": "valued_on"}

DATABASE_ROWS = """
    (1, '@VCOTA', '2022-02-09', 1), (1, '@VCOTA', '2022-02-10', 2), (1, '@VCOTA', '2022-02-10', 2),
    (9, '@VCOTA', '2022-03-11', 1234567890.12345678), (9, '@VCOTA', '2022-03-12', 4),
    (NULL, '@VCOTA', '2022-02-20', NULL), (1, '@VCOTA', NULL, 5), (1, NULL, '2022-02-20', 6),
    (1, '@VCOTA ', '2022-02-10', 7), (1, '@vcota', '2022-02-10', 8)
"""


@pytest.fixture(scope="module")
def database_url(spark):
    """Create an embedded Derby database in the Spark JVM and return its JDBC URL."""
    url = f"jdbc:derby:memory:test{uuid4().hex}"
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    ) as connection:
        statement = connection.createStatement()
        statement.execute(
            "CREATE TABLE figures"
            " (portfolio INT, series VARCHAR(20), valued_on DATE, nav DECIMAL(18, 8))"
        )
        statement.execute(f"INSERT INTO figures VALUES {DATABASE_ROWS}")
        # Expose the same rows with the types that legacy systems use for IDs and dates.
        statement.execute(
            "CREATE VIEW old_figures (portfolio, series, valued_on, nav) AS SELECT"
            " CAST(portfolio AS DECIMAL(30, 10)), series, TIMESTAMP(valued_on, TIME('00:00:00')),"
            " nav FROM figures"
        )
    return url


def test_conform_matches_columns_by_name_and_casts_types(spark):
    source_df = spark.sql(
        "SELECT 'x' AS extra, '1.5' AS NAV, TIMESTAMP_NTZ '2022-03-11 00:00:00' AS valued_on,"
        " '@VCOTA' AS Series, CAST(7 AS DECIMAL(38, 10)) AS portfolio"
    )
    nav = conform(source_df, "nav", PRICE_COLUMNS, SOURCE_NAMES)
    assert nav.dtypes == [
        (f.name, f.dataType.simpleString()) for f in SCHEMAS["nav"][:4]
    ]
    assert collect_multiset(nav) == {(7, "@VCOTA", day("2022-03-11"), dec("1.5")): 1}


@pytest.mark.parametrize(
    "columns",
    ["'1' tax_id", "'1' tax_id, array(1) account_code", "1 tax_id, 1D account_code"],
)
def test_schema_error_identifies_missing_or_incompatible_column(spark, columns):
    with pytest.raises(SchemaError, match=r"fund_accounts\.account_code"):
        conform(spark.sql(f"SELECT {columns}"), "fund_accounts")


@pytest.mark.parametrize("value", ["'twelve'", "1.5"])
def test_cast_error_identifies_column(spark, value):
    watchlist = conform(spark.sql(f"SELECT {value} AS client_id"), "watchlist")
    with pytest.raises(PySparkException, match=r"watchlist\.client_id"):
        watchlist.collect()


@given(
    st.lists(
        st.none() | st.text("ab ,\"\\\r\n\t#'\0\ufeff\u2028"), min_size=60, max_size=60
    )
)
@example(
    [*EDGE_CASE_TEXTS, None, '"', '""', '"a"', "\r", "\n", '\\"', "\\N", "x" * 50_000]
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, texts):
    df = make_table(spark, "fund_registry", zip(texts, reversed(texts)))
    df = df.select("tax_id", "fund_name")
    assert collect_multiset(
        write_table(df, str(tmp_path_factory.mktemp("csv")), "csv")
    ) == collect_multiset(df)


def test_csv_sources_are_read_by_header_name(spark, awkward_dir, tmp_path):
    nav = Sources.in_folder(spark, awkward_dir).read("nav")
    write_table(nav.select(*reversed(nav.columns)), f"{tmp_path}/nav.csv", "csv")
    assert collect_multiset(
        Sources.in_folder(spark, str(tmp_path), "csv").read("nav")
    ) == collect_multiset(nav)
    text = "".join(part.read_text() for part in (tmp_path / "nav.csv").glob("part-*"))
    assert text.startswith("loaded_at,nav,nav_date,series,fund_id\n")
    assert ",0.00000000," in text


def test_reads_spreadsheet_csv_with_crlf_bom_and_multiline_fields(spark, tmp_path):
    text = 'note,Client_Id\r\n"two\r\nlines",7\r\n,8\r\n'
    (tmp_path / "watchlist.csv").write_bytes(text.encode("utf-8"))
    (tmp_path / "fund_accounts.csv").write_bytes(
        "tax_id,account_code\r\n01,2".encode("utf-8-sig")
    )
    sources = Sources.in_folder(spark, str(tmp_path), "csv")
    assert collect_multiset(sources.read("watchlist")) == {(7,): 1, (8,): 1}
    assert collect_multiset(sources.read("fund_accounts")) == {("01", 2): 1}


@pytest.mark.parametrize("file_format", FORMATS)
def test_export_overwrites_previous_export(spark, tmp_path, file_format):
    for clients in ([1, 2, 3], [4], []):
        watchlist = make_table(spark, "watchlist", [(client,) for client in clients])
        assert collect_multiset(
            write_table(watchlist, str(tmp_path), file_format)
        ) == collect_multiset(watchlist)


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize(
    "table, connections, date_limit",
    [
        ("figures", 1, "*LessThanOrEqual(VALUED_ON,2022-03-11)"),
        ("figures", 4, "*LessThanOrEqual(VALUED_ON,2022-03-11)"),
        ("old_figures", 4, "*LessThan(VALUED_ON,2022-03-12 00:00:00.0)"),
    ],
)
def test_jdbc_read_is_complete_and_pushes_down_filters(
    spark, database_url, table, connections, date_limit
):
    database = Database(database_url, connections=connections)
    start, end = day("2022-02-10"), day("2022-03-11")
    jvm_zone = spark._jvm.java.time.ZoneId.systemDefault().getId()
    for zone in ("America/Sao_Paulo", "Asia/Tokyo", jvm_zone):
        conf = {
            "spark.sql.session.timeZone": zone,
            "spark.sql.maxMetadataStringLength": "1000",
        }
        with settings(spark, conf):
            prices = read_unit_prices(spark, database, table, start, end, SOURCE_NAMES)
            assert collect_multiset(prices) == {
                (1, start, 2): 2,
                (9, end, dec("1234567890.12345678")): 1,
                (None, day("2022-02-20"), None): 1,
            }
            plan = get_physical_plan(prices)
        assert (
            f"numPartitions={connections}" in plan and "*EqualTo(SERIES,@VCOTA)" in plan
        )
    assert date_limit in plan


def test_client_list_filter_is_pushed_down_to_jdbc_with_decimal_ids(
    spark, database_url
):
    column_mapping = {"client_id": "portfolio"}
    location = DatabaseTable(
        Database(database_url), "old_figures", "portfolio", source_names=column_mapping
    )
    filtered_df = filter_by_clients(
        Sources(spark, {"watchlist": location}).read("watchlist"), [9, 12]
    )
    assert re.search(
        r"\*In\(PORTFOLIO, \[(9,12|12,9)\]\)", get_physical_plan(filtered_df)
    )
    assert collect_multiset(filtered_df) == {(9,): 2}


@pytest.mark.parametrize("table", ["figures", "old_figures"])
def test_jdbc_read_is_parallel_without_explicit_partition_column(
    spark, database_url, table
):
    location = DatabaseTable(
        Database(database_url, connections=4), table, None, None, SOURCE_NAMES
    )
    nav = Sources(spark, {"nav": location}).read("nav", PRICE_COLUMNS)
    assert (
        nav.select(spark_partition_id()).distinct().count() == 4 and nav.count() == 10
    )


def test_rejects_sql_injection_in_table_name(database_url):
    with pytest.raises(ValueError, match="plain SQL"):
        DatabaseTable(Database(database_url), "figures WHERE 1 = 1")


def test_config_supports_mixed_database_and_file_sources(
    spark, database_url, small_dir, tmp_path, monkeypatch
):
    # Use a dummy password; the embedded database accepts any value.
    monkeypatch.setenv("PRICES_PASSWORD", "made-up-password")
    config_path = tmp_path / "sources.toml"
    config_path.write_text(f"""
        [databases.prices]
        url = "{database_url}"
        options = {{ user = "app" }}
        options_from_env = {{ password = "PRICES_PASSWORD" }}
        connections = 3

        [tables.nav]
        database = "prices"
        table = "figures"
        split_column = "portfolio"
        source_names = {{ fund_id = "portfolio", nav_date = "valued_on" }}

        [tables.watchlist]
        path = "{small_dir}/watchlist.parquet"
        """)
    sources = Sources.from_config(spark, str(config_path))
    assert "made-up-password" not in repr(sources)
    assert sources.locations["watchlist"] == FileTable(f"{small_dir}/watchlist.parquet")
    nav = sources.read("nav", PRICE_COLUMNS)
    assert nav.count() == 10
    # The database treats '@VCOTA ' as equal to '@VCOTA', which would make the second price 7.
    prices = [row.nav for row in daily_prices(nav).orderBy("nav_date").collect()]
    assert prices == [1, 2, dec("1234567890.12345678"), 4]


def test_scratch_tables_use_shared_storage_and_are_deleted_on_exit(spark):
    materialized_df = folders.materialize(spark.range(3), "kept")
    with folders.Scratch(spark) as scratch:
        file = Path(
            scratch.save(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert (
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
        )
    assert not file.exists()
    assert materialized_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
