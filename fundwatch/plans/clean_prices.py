"""Publish the cleaned price table and a quarantine table of rejected prices."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from fundwatch.functions.moves import Percent
from fundwatch.operators.repair import validate_prices, forward_fill_weekday_prices
from fundwatch.rules import ALERT_THRESHOLD_PCT, LOOK_BACK_MONTHS
from fundwatch.sources.files import publishing, write_report
from fundwatch.sources.folders import Scratch


@dataclass(frozen=True)
class CleanPrices:
    """The published tables, read back. Quarantined spikes include their two comparison prices."""

    prices: DataFrame
    quarantine: DataFrame


def publish_clean_prices(
    nav: DataFrame,
    output: str,
    threshold_pct: Percent = ALERT_THRESHOLD_PCT,
    months: int = LOOK_BACK_MONTHS,
    file_format: str = "parquet",
) -> CleanPrices:
    """Write ``output/prices`` and ``output/quarantine``, overwriting any previous run.

    Validation results are materialized before either write, so both tables reflect the same read
    of ``nav``, and a source failure leaves the previously published tables intact.
    """
    with Scratch(nav.sparkSession) as scratch:
        validated = scratch.save(validate_prices(nav, threshold_pct))
        tables = {
            "prices": forward_fill_weekday_prices(validated, months),
            "quarantine": validated.filter("reason IS NOT NULL"),
        }
        with publishing(nav.sparkSession, output):
            return CleanPrices(**write_report(tables, output, file_format))
