"""Backfill the evening check for a range of run dates in a single pass over the prices.

Each weekday is reported on exactly once, by the next weekday's run. A price's run date can
therefore be derived from its own date, without a join to the list of runs.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    desc,
    explode,
    inline,
    last_day,
    lit,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from fundwatch import clock
from fundwatch.functions import dates
from fundwatch.functions.codes import id_to_code
from fundwatch.functions.moves import Percent, is_breach
from fundwatch.operators.monitoring import pairs_to_changes, nav_breaches
from fundwatch.operators.prices import (
    FUND_DAY_KEYS,
    day_pairs,
    expand_to_next_day,
    price_rows,
)
from fundwatch.rules import ALERT_THRESHOLD_PCT, FRESH_DATES, LOOK_BACK_MONTHS


def reporting_calendar(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return ``run_date, as_of, window_start, as_of_label`` for each weekday in the period."""
    run_date = col("run_date")
    as_of = col("as_of")
    return (
        spark.range((end - start).days + 1, numPartitions=1)
        .select(date_add(lit(start), col("id").cast("int")).alias("run_date"))
        .filter(dates.is_weekday(run_date))
        .withColumn("as_of", dates.report_date(run_date))
        .withColumn("window_start", add_months(as_of, -LOOK_BACK_MONTHS))
        .withColumn("as_of_label", dates.format_report_date(as_of))
    )


def calendar_coverage(nav: DataFrame, start: date, end: date) -> DataFrame:
    """Return ``reporting_calendar`` with ``priced_funds``: the number of funds priced on as_of."""
    priced_counts = (
        _explode_to_days(_priced_day_bitmasks(nav, *_report_date_bounds(start, end)))
        .groupBy("as_of")
        .agg(F.sum(col("days").bitwiseAND(1)).alias("priced_funds"))
    )
    calendar = reporting_calendar(nav.sparkSession, start, end)
    # Safe to broadcast: at most one row per day of the period.
    coverage = calendar.join(broadcast(priced_counts), "as_of", "left")
    return coverage.select(
        *calendar.columns, zeroifnull("priced_funds").alias("priced_funds")
    )


def alert_backfill(
    nav: DataFrame, start: date, end: date, threshold_pct: Percent = ALERT_THRESHOLD_PCT
) -> DataFrame:
    """Compute ``monitoring.nav_alerts`` for each run in the period, with ``run_date`` prepended."""
    pairs = day_pairs(nav, *_report_date_bounds(start, end))
    changes = pairs_to_changes(pairs.filter(_is_reported(col("nav_date"), start, end)))
    run_date = dates.next_weekday(col("nav_date")).alias("run_date")
    return nav_breaches(changes, threshold_pct).select(run_date, "*")


def stale_backfill(
    nav: DataFrame, start: date, end: date, fresh_dates: int = FRESH_DATES
) -> DataFrame:
    """Compute ``monitoring.stale_funds`` for each run, with ``run_date, as_of`` prepended.

    The prices are first aggregated to one row per fund and month. Each report date's last price
    dates are then derived from those rows, and only the stale ones are shuffled any further.
    """
    last_dates = _last_price_dates(nav, start, end)
    recency_rank = row_number().over(
        Window.partitionBy("as_of").orderBy(desc("nav_date"))
    )
    freshness_cutoffs = (
        last_dates.select("as_of", "nav_date")
        .distinct()
        .withColumn("recency", recency_rank)
        .filter(col("recency") == fresh_dates)
        .select("as_of", col("nav_date").alias("fresh_from"))
    )
    return (
        # Safe to broadcast: at most one row per report date.
        last_dates.join(broadcast(freshness_cutoffs), "as_of")
        .filter(col("nav_date") < col("fresh_from"))
        .select(
            dates.next_weekday(col("as_of")).alias("run_date"),
            "as_of",
            id_to_code(col("fund_id")).alias("fund_code"),
            "nav_date",
        )
    )


def alerts_as_known(
    nav: DataFrame, start: date, end: date, threshold_pct: Percent = ALERT_THRESHOLD_PCT
) -> DataFrame:
    """Compare point-in-time alerts as of each run's deadline with alerts based on current data.

    ``outcome`` is ``confirmed`` if both views alert, ``withdrawn`` if late-arriving data cleared
    the alert, and ``missed`` if the breach only appeared after the deadline.
    """
    first_as_of, last_as_of = _report_date_bounds(start, end)
    is_on_time = col("loaded_at") <= dates.evening_deadline(col("nav_date"))
    price_views = (
        expand_to_next_day(price_rows(nav, clock.previous_day(first_as_of), last_as_of))
        .filter(_is_reported(col("nav_date"), start, end))
        .groupBy(*FUND_DAY_KEYS)
        .agg(
            F.max(when(is_on_time, col("nav"))).alias("known_nav"),
            F.max(when(is_on_time, col("prev_nav"))).alias("known_prev"),
            F.max("nav").alias("final_nav"),
            F.max("prev_nav").alias("final_prev"),
        )
    )

    def has_alert(view: str) -> Column:
        price = col(f"{view}_nav")
        return is_breach(price, coalesce(col(f"{view}_prev"), price), threshold_pct)

    known_alert = has_alert("known")
    final_alert = has_alert("final")
    outcome = (
        when(known_alert & final_alert, "confirmed")
        .when(known_alert, "withdrawn")
        .otherwise("missed")
    )
    return price_views.filter(known_alert | final_alert).select(
        dates.next_weekday(col("nav_date")).alias("run_date"),
        col("nav_date").alias("as_of"),
        "fund_id",
        "known_nav",
        "final_nav",
        outcome.alias("outcome"),
    )


def _report_date_bounds(start: date, end: date) -> tuple[date, date]:
    """Return the first and last report dates of the period's runs, as bounds for the scan."""
    run_dates = clock.list_weekdays(start, end) or [start]
    return clock.report_date(run_dates[0]), clock.report_date(run_dates[-1])


def _is_reported(day: Column, start: date, end: date) -> Column:
    return dates.is_weekday(day) & dates.next_weekday(day).between(start, end)


def _priced_day_bitmasks(nav: DataFrame, start: date, end: date) -> DataFrame:
    """Return ``fund_id, month_end, days``, where bit n marks a price n days before month_end."""
    month_end = last_day("nav_date")
    day_bit = _shift_bits(
        "left", lit(1).cast("bigint"), datediff(month_end, "nav_date")
    )
    return (
        price_rows(nav, start, end)
        .groupBy("fund_id", month_end.alias("month_end"))
        .agg(bit_or(day_bit).alias("days"))
    )


def _explode_to_days(monthly_masks: DataFrame) -> DataFrame:
    """Explode months to daily ``fund_id, as_of, days`` rows, where bit 0 of ``days`` is as_of."""
    offset = col("back")
    day_offsets = explode(sequence(lit(0), dayofmonth("month_end") - 1))
    return monthly_masks.withColumn("back", day_offsets).select(
        "fund_id",
        date_sub("month_end", offset).alias("as_of"),
        _shift_bits("right", col("days"), offset).alias("days"),
    )


def _last_price_dates(nav: DataFrame, start: date, end: date) -> DataFrame:
    """Return ``fund_id, as_of, nav_date``: each fund's last price date in the month up to as_of.

    That window spans at most two calendar months, whose days fit in one 64-bit mask. The position
    of the lowest set bit is the age of the last price in days.
    """
    first_as_of, last_as_of = _report_date_bounds(start, end)
    day_mask, as_of = col("days"), col("as_of")
    next_month_end = last_day(date_add("month_end", 1))
    shifted_mask = _shift_bits("left", day_mask, dayofmonth(next_month_end))
    current_and_next_month = array(
        struct("month_end", "days"),
        struct(next_month_end.alias("month_end"), shifted_mask.alias("days")),
    )
    two_month_masks = (
        _priced_day_bitmasks(nav, clock.subtract_months(first_as_of, 1), last_as_of)
        .select("fund_id", inline(current_and_next_month))
        .groupBy("fund_id", "month_end")
        .agg(bit_or(day_mask).alias("days"))
    )
    age_days = bit_count(day_mask.bitwiseAND(-day_mask) - 1)
    return (
        _explode_to_days(two_month_masks)
        .filter(_is_reported(as_of, start, end) & (day_mask != 0))
        .select("fund_id", "as_of", date_sub(as_of, age_days).alias("nav_date"))
        .filter(col("nav_date") >= add_months(as_of, -1))
    )


def _shift_bits(direction: str, value: Column, num_bits: Column) -> Column:
    """Shift by a per-row number of bits. PySpark's own shift functions accept only a constant."""
    return call_function(f"shift{direction}", value, num_bits)
