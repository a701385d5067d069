"""Common table expressions and predicates shared by several ``..._SQL`` statements."""

PRICE_ROWS = """
price_rows AS (
    SELECT * FROM nav
    WHERE series = '@VCOTA' AND fund_id IS NOT NULL AND nav_date IS NOT NULL AND nav IS NOT NULL
)"""

PRICES = f"""{PRICE_ROWS},
prices AS (SELECT fund_id, nav_date, max(nav) AS nav FROM price_rows GROUP BY ALL)"""

# Prices deduplicated by fund and date, keeping the most recently loaded value.
CORRECTED = f"""{PRICE_ROWS},
corrected AS (
    SELECT fund_id, nav_date, first(nav ORDER BY loaded_at DESC, nav DESC) AS nav
    FROM price_rows GROUP BY ALL
)"""

# Each price joined to the fund's previous price, with no lookback limit.
STEPS = f"""{PRICES},
steps AS (
    SELECT p.*, e.nav_date AS prev_date, e.nav AS prev_nav
    FROM prices p ASOF JOIN prices e ON p.fund_id = e.fund_id AND p.nav_date > e.nav_date
)"""

# DuckDB divides decimals as doubles, so the label's tenths of a percent use integer arithmetic.
CHANGES = f"""{PRICES},
paired AS (
    SELECT p.fund_id::VARCHAR AS fund_code, p.nav_date, p.nav, coalesce(y.nav, p.nav) AS prev_nav
    FROM prices p LEFT JOIN prices y ON y.fund_id = p.fund_id AND y.nav_date = p.nav_date - 1
),
measured AS (
    SELECT *,
           (abs(nav::DECIMAL(28, 8) - prev_nav) * 100000000)::HUGEINT AS distance,
           (abs(nav::DECIMAL(28, 8)) * 100000000)::HUGEINT AS base,
           (2000 * distance + base) // nullif(2 * base, 0) AS tenths
    FROM paired
),
changes AS (
    SELECT fund_code, nav_date, nav, prev_nav,
           CASE WHEN nav = 0 THEN if(prev_nav = 0, '0.0%', '-100.0%')
                ELSE concat(if(prev_nav > nav, '-', '+'), tenths // 10, '.', tenths % 10, '%')
           END AS change_label
    FROM measured
)"""

IN_WINDOW = "nav_date BETWEEN DATE '2022-02-11' AND DATE '2022-03-11'"

BREACH = "abs(nav::DECIMAL(28, 8) - prev_nav) * 100 >= 3 * nav::DECIMAL(28, 8)"

# The price snapshot, alerts and stale funds for the default report date.
EVENING = f"""{CHANGES},
latest AS (
    SELECT * FROM changes WHERE {IN_WINDOW}
    QUALIFY row_number() OVER (PARTITION BY fund_code ORDER BY nav_date DESC) = 1
),
alerts AS (SELECT * FROM changes WHERE nav_date = DATE '2022-03-11' AND {BREACH}),
stale AS (
    SELECT fund_code, nav_date FROM latest QUALIFY dense_rank() OVER (ORDER BY nav_date DESC) > 2
)"""

DIRECTORY = """
shown AS (SELECT tax_id, fund_name FROM fund_registry WHERE portal_visible = 1 OR visible = 1),
codes AS (
    SELECT tax_id, max(fund_name) AS fund_name,
           nullif(left(max(account_code)::VARCHAR, -1), '') AS fund_code
    FROM shown JOIN fund_accounts USING (tax_id) GROUP BY tax_id
),
directory AS (
    SELECT tax_id, coalesce(codes.fund_name, '0') AS fund_name, fund_code
    FROM shown JOIN codes USING (tax_id)
)"""

# The morning price list, including unpriced entries.
PRICE_LIST = f"""{EVENING}, {DIRECTORY},
price_list AS (
    SELECT nav_date AS last_update, nav AS current_nav, tax_id, nullif(fund_name, '') AS fund_name
    FROM directory d
    LEFT JOIN latest l ON d.fund_code = if(l.fund_code = '1000418', '1000926', l.fund_code)
    WHERE tax_id <> ''
)"""

RUNS = """
runs AS (
    SELECT moment::DATE AS run_date,
           run_date - if(isodow(run_date) = 1, 3, 1) AS as_of,
           (as_of - INTERVAL 1 MONTH)::DATE AS window_start
    FROM generate_series(DATE '2020-01-01', DATE '2022-03-18', INTERVAL 1 DAY) AS days(moment)
    WHERE isodow(moment) <= 5
)"""

# Load deadline for a nav row: the start time of the evening report that covers its nav_date.
DEADLINE = "nav_date + CASE isodow(nav_date) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END + TIME '17:00:00'"

WATCHED = "client_id IN (SELECT client_id FROM watchlist)"

CURRENT_COLLATERAL = """
current_collateral AS (
    SELECT * FROM collateral WHERE client_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY client_id
        ORDER BY id DESC NULLS LAST, garantia_requerida DESC NULLS LAST,
                 garantia_depositada DESC NULLS LAST
    ) = 1
)"""

CURRENT_ITEMS = """
current_items AS (
    SELECT DISTINCT * FROM collateral_items i
    WHERE dataposicao = (
        SELECT max(dataposicao) FROM collateral_items WHERE client_id = i.client_id
    )
)"""
