"""Export price changes and returns, sorted for readability.

Operators return unordered rows. Sorting is the final step here, range-partitioned across tasks.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from fundwatch.functions.codes import code_to_id
from fundwatch.functions.moves import Percent
from fundwatch.operators import monitoring
from fundwatch.operators.returns import twelve_month_returns
from fundwatch.rules import FIRST_RETURN_YEAR
from fundwatch.sources.catalog import Sources
from fundwatch.sources.files import write_report, write_table
from fundwatch.sources.schemas import PRICE_COLUMNS


def export_changes(
    sources: Sources,
    as_of: date,
    output: str,
    threshold_pct: Percent = 0,
    file_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Write price changes of at least ``threshold_pct`` (default: all) in the look-back window.

    ``changes`` is sorted by fund and date. ``latest`` has each fund's latest change, newest first.
    """
    all_changes = monitoring.nav_changes(sources.read("nav", PRICE_COLUMNS), as_of)
    changes = monitoring.nav_breaches(all_changes, threshold_pct)
    fund_id = code_to_id(col("fund_code"))
    tables = {
        "changes": changes.orderBy(fund_id, "nav_date"),
        "latest": monitoring.latest_nav(changes).orderBy(desc("nav_date"), fund_id),
    }
    formatted_tables = {
        name: monitoring.format_navs(table) for name, table in tables.items()
    }
    return write_report(formatted_tables, output, file_format)


def export_returns(
    sources: Sources,
    output: str,
    min_year: int = FIRST_RETURN_YEAR,
    fund_ids: Collection[int] | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write twelve-month returns for ``fund_ids`` (default: all funds), sorted by start date."""
    returns = twelve_month_returns(
        sources.read("nav", PRICE_COLUMNS), fund_ids, min_year
    )
    return write_table(returns.orderBy("start_date", "fund_id"), output, file_format)
