"""Tests for physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from fundwatch.operators import monitoring, positions, valuation
from fundwatch.operators.prices import latest_prices
from fundwatch.queries import estimates, jobs
from fundwatch.queries.index import all_queries
from fundwatch.queries.standard import AS_OF, table
from fundwatch.relational import lookup
from tests.support import get_physical_plan, settings

QUERIES = all_queries()
ITERATIVE_QUERIES = (
    "fund_identity_groups",
    "stale_price_reach",
    "holdings_look_through",
)

# Queries that build a single lazy plan without materializing intermediate tables.
SINGLE_PLAN_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__ not in (jobs.__name__, estimates.__name__)
    and name not in ITERATIVE_QUERIES
]

# Simulate large inputs: disable automatic broadcast joins and lower the skew threshold to a few KB.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.maxMetadataStringLength": "2000",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 997)
    return spark.range(60_000, numPartitions=8).withColumn("key", key)


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_plan_has_no_python_udf_cross_join_or_unpartitioned_window(
    spark, small_dir, name
):
    plan = get_physical_plan(QUERIES[name](spark, small_dir))
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoop", plan
    )
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


@pytest.mark.parametrize(
    "name, shuffles",
    [("month_end_navs", 1), ("twelve_month_returns", 2)],
)
def test_core_price_queries_scan_once_and_use_partial_aggregation(
    spark, small_dir, name, shuffles
):
    plan = get_physical_plan(QUERIES[name](spark, small_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)
    assert "partial_max" in plan


def test_nav_changes_pushes_down_filters_and_prunes_columns(spark, small_dir):
    plan = get_physical_plan(
        monitoring.nav_changes(table(spark, small_dir, "nav"), AS_OF)
    )
    assert "EqualTo(series,@VCOTA)" in plan
    assert (
        "GreaterThanOrEqual(nav_date,2022-02-10), LessThanOrEqual(nav_date,2022-03-11)"
        in plan
    )
    assert "loaded_at" not in plan


def test_client_list_filter_is_pushed_down(spark, small_dir):
    plan = get_physical_plan(
        positions.lent_positions(table(spark, small_dir, "lent"), ["7", 5, 7])
    )
    assert "In(client_id, [5,7])" in plan and "Exchange" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_uses_skew_join_between_aggregations(lopsided, how):
    lookup_df = lopsided.groupBy("key").agg(F.min("id").alias("first"))
    joined_df = lookup(lopsided, lookup_df, "key", how)
    totals = joined_df.groupBy("key").agg(
        F.count("*").alias("size"), *map(F.max, joined_df.columns)
    )
    assert sum(row.size for row in totals.collect()) == 60_000
    assert "skew=true" in get_physical_plan(totals)


def test_revaluation_uses_skew_join_for_widely_held_fund(spark, small_dir, lopsided):
    amount = col("id").cast("decimal(24,8)")
    holdings = lopsided.select(
        col("id").alias("client_id"),
        (col("key") + 1000003).cast("string").alias("fund_code"),
        amount.alias("qtdcotas"),
        amount.alias("valorcorrigido"),
    )
    snapshot = latest_prices(table(spark, small_dir, "nav"), AS_OF)
    status_counts = (
        valuation.holdings_revaluation(holdings, snapshot).groupBy("status").count()
    )
    assert sum(count for _, count in status_counts.collect()) == 60_000
    assert "skew=true" in get_physical_plan(status_counts)
