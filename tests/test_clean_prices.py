"""Tests for the cleaned price and quarantine tables against hand-calculated results."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from fundwatch.operators.repair import validate_prices, forward_fill_weekday_prices
from fundwatch.plans.clean_prices import publish_clean_prices
from fundwatch.sources.files import is_published
from tests.support import collect_multiset, collect_by_key, day, price_table


def test_spike_detection_is_exact_at_threshold_boundaries(spark):
    cases = {
        (97, 100, 97): [None, "spike", None],
        ("97.00000001", 100, 97): [None, None, None],
        (100, 110, "100.99999999"): [None, "spike", None],
        (100, 110, 101): [None, None, None],
        (100, 0, 110, -1, 100): [None, "not positive", "spike", "not positive", None],
        (100, 110, 100, 110): [None, "spike", "spike", None],
        (0, 110, 100): ["not positive", None, None],
    }
    rows = [
        (fund_id, f"2022-03-0{day_of_month}", price)
        for fund_id, prices in enumerate(cases)
        for day_of_month, price in enumerate(prices, 1)
    ]
    validated_df = validate_prices(price_table(spark, rows)).orderBy(
        "fund_id", "nav_date"
    )
    assert [row.reason for row in validated_df.collect()] == sum(cases.values(), [])


def test_forward_fill_uses_latest_load_and_covers_every_weekday(spark):
    rows = [
        (1, "2022-03-01", -5),
        (1, "2022-03-02", 900, "2022-03-02 18:00"),
        (1, "2022-03-02", 99, "2022-03-03 09:00"),
        (1, "2022-03-02", 100, "2022-03-03 09:00"),
        (1, "2022-03-02", None, "2022-03-04 09:00"),
        (1, "2022-03-03", 0),
        (1, "2022-03-06", 101),
        (2, "2022-03-08", 0),
    ]
    prices_df = forward_fill_weekday_prices(validate_prices(price_table(spark, rows)))
    assert collect_by_key(prices_df, "value_date", "nav", "source_date", "status") == {
        day("2022-03-02"): (100, day("2022-03-02"), "published"),
        day("2022-03-03"): (100, day("2022-03-02"), "replaced"),
        day("2022-03-04"): (100, day("2022-03-02"), "carried"),
        day("2022-03-07"): (101, day("2022-03-06"), "carried"),
        day("2022-03-08"): (101, day("2022-03-06"), "carried"),
    }


def test_forward_fill_is_limited_to_one_calendar_month(spark):
    nav_dates = ["2022-02-28", "2022-01-31", "2022-01-03", "2022-06-01"]
    rows = [(fund_id, nav_date, 1) for fund_id, nav_date in enumerate(nav_dates)] + [
        (2, "2022-04-01", 0)
    ]
    prices_df = forward_fill_weekday_prices(validate_prices(price_table(spark, rows)))
    last_dates_df = prices_df.groupBy("fund_id").agg(
        F.max("value_date").cast("string").alias("last")
    )
    assert collect_by_key(last_dates_df, "fund_id", "last") == dict(
        enumerate(["2022-03-31", "2022-02-28", "2022-02-03", "2022-06-01"])
    )


def test_rerun_overwrites_both_tables_only_on_success(spark, tmp_path):
    rows = [(1, "2022-03-01", 100), (1, "2022-03-02", 1000), (1, "2022-03-03", 100)]
    first_run = publish_clean_prices(
        price_table(spark, [*rows, (2, "2022-03-03", 5)]), str(tmp_path)
    )
    assert collect_multiset(first_run.quarantine) == {
        (1, day("2022-03-02"), 1000, 100, 100, "spike"): 1
    }

    corrected_df = price_table(
        spark, [*rows, (1, "2022-03-02", 100, "2022-03-09 12:00")]
    )
    second_run = publish_clean_prices(corrected_df, str(tmp_path))
    failing_df = corrected_df.withColumn(
        "nav", raise_error("unreadable").cast("decimal(18, 8)")
    )
    with pytest.raises(PySparkException, match="unreadable"):
        publish_clean_prices(failing_df, str(tmp_path))
    assert collect_multiset(second_run.prices, "fund_id", "nav", "status") == {
        (1, 100, "published"): 3
    }
    assert second_run.quarantine.isEmpty() and is_published(spark, str(tmp_path))
