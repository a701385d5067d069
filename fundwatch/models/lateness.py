"""Predict which prices will miss their evening report, so the back office can follow up early.

Lateness depends mostly on the fund, and rises on some days, such as Fridays and month-ends. The
model multiplies a rate per fund by a factor per day category. Both are ratios of counts, smoothed
towards the average where data is sparse, so fitting takes one pass over the prices and the
per-fund rates stay in a DataFrame.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    last_day,
    least,
    lit,
    weekday,
)
from pyspark.sql.types import IntegerType

from fundwatch.functions.dates import evening_deadline, next_weekday
from fundwatch.operators.prices import FUND_DAY_KEYS, price_rows
from fundwatch.sources.files import read_table, write_report
from fundwatch.sources.folders import Scratch
from fundwatch.sources.schemas import ID, REAL, schema_of

# Smoothing pseudo-counts: prices at the overall rate per fund, and late prices per day category.
FUND_PRIOR_PRICES = 10
DAY_PRIOR_LATE_PRICES = 20

DEFAULT_LATE_RATE = 0.5

_MODEL_TABLE_SCHEMAS = {
    "overall": schema_of(overall_rate=REAL),
    "funds": schema_of(fund_id=ID, fund_rate=REAL),
    "days": schema_of(day_kind=IntegerType(), day_factor=REAL),
}


def price_arrivals(nav: DataFrame) -> DataFrame:
    """Return ``fund_id, nav_date, is_late``; late means first loaded after the evening deadline."""
    is_late = F.min("loaded_at") > evening_deadline(col("nav_date"))
    return price_rows(nav).groupBy(*FUND_DAY_KEYS).agg(is_late.alias("is_late"))


@dataclass(frozen=True)
class LatenessModel:
    """A persisted model: the overall late rate, a rate per fund and a factor per day category."""

    overall: DataFrame
    funds: DataFrame
    days: DataFrame

    @classmethod
    def fit(cls, arrivals: DataFrame, path: str) -> "LatenessModel":
        """Fit on the output of ``price_arrivals``, save to ``path`` and return the saved model."""
        price_count = F.sum("prices")
        late_count = F.sum("late")
        with Scratch(arrivals.sparkSession) as scratch:
            counts = scratch.save(
                arrivals.groupBy("fund_id", _day_category()).agg(
                    count("*").alias("prices"), count_if("is_late").alias("late")
                )
            )
            rate = coalesce(late_count / price_count, lit(DEFAULT_LATE_RATE))
            overall = counts.agg(rate.alias("overall_rate"))
            prior_late = FUND_PRIOR_PRICES * overall.first().overall_rate
            fund_rate = (late_count + prior_late) / (price_count + FUND_PRIOR_PRICES)
            funds = counts.groupBy("fund_id").agg(fund_rate.alias("fund_rate"))

            # Ratio of observed to expected late prices, given the funds priced in each category.
            expected_late = F.sum(col("prices") * col("fund_rate"))
            factor = (late_count + DAY_PRIOR_LATE_PRICES) / (
                expected_late + DAY_PRIOR_LATE_PRICES
            )
            days = (
                counts.join(funds, "fund_id")
                .groupBy("day_kind")
                .agg(factor.alias("day_factor"))
            )
            write_report({"overall": overall, "funds": funds, "days": days}, path)
        return cls.load(arrivals.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LatenessModel":
        """Load the model that ``fit`` saved to ``path``."""
        return cls(
            *(
                read_table(spark, f"{path}/{n}", schema=s)
                for n, s in _MODEL_TABLE_SCHEMAS.items()
            )
        )

    def score(self, fund_days: DataFrame) -> DataFrame:
        """Add ``late_probability``. Requires only ``fund_id, nav_date``, so future dates work."""
        rate = coalesce(col("fund_rate"), self.overall.scalar())
        probability = least(rate * coalesce("day_factor", lit(1.0)), lit(1.0))
        return (
            fund_days.select("*", _day_category())
            .join(self.funds, "fund_id", "left")
            # Safe to broadcast: there are at most 14 day categories.
            .join(broadcast(self.days), "day_kind", "left")
            .select(*fund_days.columns, probability.alias("late_probability"))
        )


def _day_category() -> Column:
    """Return the day of the week (Monday = 0), plus 7 if no weekday remains in the month."""
    nav_date = col("nav_date")
    is_month_end = next_weekday(nav_date) > last_day(nav_date)
    return (weekday(nav_date) + is_month_end.cast("int") * 7).alias("day_kind")
