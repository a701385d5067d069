"""Queries for the fund directory, enriched tables and cross-system fund code reconciliation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fundwatch.operators import directory, identity, monitoring, reconciliation
from fundwatch.operators.prices import latest_prices
from fundwatch.queries.definitions import DIRECTORY, EVENING, PRICE_LIST
from fundwatch.queries.standard import AS_OF, CODE_MAPPING, table, tables
from fundwatch.sources.folders import materialize

REGISTERS = ("fund_registry", "fund_accounts")

# The default mapping, plus a second fund mapped to a code that is already in use.
MERGING_CODE_MAPPING = CODE_MAPPING | {"1000555": "1000003"}


def visible_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tax ID and name of registered funds that have either visibility flag set."""
    return directory.visible_funds(table(spark, data_dir, "fund_registry"))


VISIBLE_FUNDS_SQL = f"WITH {DIRECTORY} SELECT * FROM shown"


def fund_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one name and one fund code for each visible tax ID that has an account."""
    return directory.fund_codes(*tables(spark, data_dir, *REGISTERS))


FUND_CODES_SQL = f"WITH {DIRECTORY} SELECT * FROM codes"


def fund_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directory of fund codes, tax IDs and names used by both reports."""
    return directory.fund_directory(*tables(spark, data_dir, *REGISTERS))


FUND_DIRECTORY_SQL = f"WITH {DIRECTORY} SELECT * FROM directory"


def remap_codes(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the price snapshot with each fund's original and remapped code."""
    prices = latest_prices(table(spark, data_dir, "nav"), as_of)
    with_source_code = prices.select(col("fund_code").alias("source_code"), "*")
    return directory.remap_codes(with_source_code, "fund_code", MERGING_CODE_MAPPING)


REMAP_CODES_SQL = f"""
WITH {EVENING}
SELECT l.fund_code AS source_code,
       CASE l.fund_code WHEN '1000418' THEN '1000926' WHEN '1000555' THEN '1000003'
            ELSE l.fund_code END AS fund_code,
       nav_date, nav
FROM latest l
"""


def enriched_alerts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return registered funds that moved 3% or more on the report date, with tax ID and name."""
    nav, *registry_tables = tables(spark, data_dir, "nav", *REGISTERS)
    alerts = monitoring.nav_alerts(monitoring.nav_changes(nav, as_of, months=0), as_of)
    return directory.enriched_alerts(
        alerts, directory.counted_directory(*registry_tables)
    )


ENRICHED_ALERTS_SQL = f"""
WITH {EVENING}, {DIRECTORY}
SELECT alerts.*, tax_id, fund_name FROM alerts JOIN directory USING (fund_code)
"""


def enriched_stale(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return registered stale funds, with tax ID and name."""
    nav, *registry_tables = tables(spark, data_dir, "nav", *REGISTERS)
    stale = monitoring.stale_funds(latest_prices(nav, as_of))
    return directory.enriched_stale(
        stale, directory.counted_directory(*registry_tables)
    )


ENRICHED_STALE_SQL = f"""
WITH {EVENING}, {DIRECTORY}
SELECT stale.*, tax_id, fund_name FROM stale JOIN directory USING (fund_code)
"""


def current_navs(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the morning price list: the latest price of each registered fund."""
    return _build_price_list(spark, data_dir, as_of, keep_unpriced=False)


CURRENT_NAVS_SQL = (
    f"WITH {PRICE_LIST} SELECT * FROM price_list WHERE current_nav IS NOT NULL"
)


def current_navs_with_unpriced(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the morning price list, including registered funds with no price in the last month."""
    return _build_price_list(spark, data_dir, as_of, keep_unpriced=True)


CURRENT_NAVS_WITH_UNPRICED_SQL = f"WITH {PRICE_LIST} SELECT * FROM price_list"


def fund_code_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Reconcile fund codes to explain missing or duplicate funds in the enriched tables."""
    nav, *registry_tables = tables(spark, data_dir, "nav", *REGISTERS)
    code_owners = directory.code_owners(*registry_tables)
    return reconciliation.fund_code_reconciliation(
        latest_prices(nav, as_of), code_owners
    )


FUND_CODE_RECONCILIATION_SQL = f"""
WITH {EVENING}, {DIRECTORY}
SELECT fund_code, max(nav_date) AS last_date,
       count(DISTINCT tax_id) AS tax_id_count, count(tax_id) AS entry_count,
       CASE WHEN tax_id_count = 0 THEN 'unmapped' WHEN last_date IS NULL THEN 'unpriced'
            WHEN tax_id_count > 1 THEN 'ambiguous' WHEN entry_count > 1 THEN 'repeated'
            ELSE 'matched' END AS status
FROM latest FULL JOIN directory USING (fund_code)
WHERE fund_code IS NOT NULL GROUP BY fund_code
"""


def remap_candidates(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Suggest missing code mappings by matching NAVs to the booked unit price of holdings."""
    nav, holdings, *registry_tables = tables(
        spark, data_dir, "nav", "holdings", *REGISTERS
    )
    code_owners = directory.code_owners(*registry_tables)
    prices = materialize(latest_prices(nav, as_of), "snapshot")
    return reconciliation.remap_candidates(prices, code_owners, holdings)


REMAP_CANDIDATES_SQL = f"""
WITH {EVENING}, {DIRECTORY},
unmapped AS (SELECT * FROM latest ANTI JOIN codes USING (fund_code)),
unpriced AS (
    SELECT fund_code, sum(qtdcotas) AS units, sum(valorcorrigido) AS booked_value
    FROM holdings SEMI JOIN codes USING (fund_code) ANTI JOIN latest USING (fund_code)
    WHERE qtdcotas > 0 AND valorcorrigido > 0 GROUP BY fund_code
)
SELECT unmapped.fund_code AS source_code, unpriced.fund_code AS target_code,
       nav, units, booked_value
FROM unmapped JOIN unpriced ON abs(booked_value - units::DOUBLE * nav) <= 1e-6 * booked_value
"""


def fund_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of tax IDs linked by shared account codes."""
    return identity.fund_identity_groups(table(spark, data_dir, "fund_accounts"))


FUND_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE
uses AS (
    SELECT DISTINCT tax_id, nullif(left(account_code::VARCHAR, -1), '') AS code
    FROM fund_accounts WHERE tax_id IS NOT NULL
),
linked(tax_id, other) AS (
    SELECT tax_id, tax_id FROM uses
    UNION
    SELECT linked.tax_id, b.tax_id
    FROM linked JOIN uses a ON a.tax_id = linked.other JOIN uses b USING (code)
)
SELECT tax_id, min(other) AS group_id, count(*) AS group_size FROM linked GROUP BY tax_id
"""


def _build_price_list(
    spark: SparkSession, data_dir: str, as_of: date, keep_unpriced: bool
) -> DataFrame:
    nav, *registry_tables = tables(spark, data_dir, "nav", *REGISTERS)
    entries = directory.counted_directory(*registry_tables)
    return directory.current_navs(
        latest_prices(nav, as_of), entries, CODE_MAPPING, keep_unpriced
    )
