"""Small synthetic source tables that combine all the edge cases the schemas allow.

Values are drawn from small pools to produce duplicate keys, tied timestamps and cyclic fund
holdings. Every nullable column contains some nulls, and some rows are exact duplicates.
"""

from datetime import date, datetime, time, timedelta
from decimal import Decimal
from random import Random

from pyspark.sql.types import DateType, DecimalType, StringType

from fundwatch.operators.positions import POSITION_TABLES
from fundwatch.sources.schemas import SCHEMAS

AS_OF = date(2022, 3, 11)

FUNDS = [0, 7, -4, 2**40 + 1, 1000003, 1000418, 1000555, 1000926, *range(20, 44)]
UNPRICED_FUNDS = [50, 51, 52]
CLIENTS = [*FUNDS[:14], 2**33, *range(100, 112)]

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  padded ",
    "a,b",
    'say "so"',
    "back\\",
    "two\nlines",
    "cr\r\nlf",
    "null",
]
EDGE_CASE_TEXTS += [
    "\u00e7\u00e3o",
    "c\u0327a\u0303o",
    "\uff5e",
    "\U0001f4c8",
    "Zeta",
    "alpha",
    "x" * 2000,
]

EDGE_CASE_PRICES = [
    "0",
    "-5",
    "0.00000001",
    "9999999999.99999999",
    "-9999999999.99999999",
]
EDGE_CASE_PRICES += ["97", "97.05", "99.75", "100", "103"]

VALUE_POOLS = {
    "client_id": CLIENTS,
    "id": [1, 2, 3, 2**35],
    "cod_isin": ["ZZA", "zza", "ZZA ", "ZZB", "ZZC", ""],
    "tipo_merc": ["VIS", "FRA", "OPC", "vis", "VIS "],
    "tipo": ["cash", "Cash", "unknown", ""],
    "fund_code": [*map(str, FUNDS + UNPRICED_FUNDS), "07", "7 ", "+7", "seven", ""],
    StringType: EDGE_CASE_TEXTS,
    DecimalType: [
        "0",
        "1",
        "100",
        "-3.5",
        "0.00000001",
        "12345.67891234",
        "99999999999.5",
    ],
    DateType: [AS_OF + timedelta(days=n) for n in (-400, -1, 0, 30, 31, 32, 365, 366)],
}


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all twelve source tables, keyed by table name."""
    rng = Random(seed)
    tables = {"nav": _generate_nav_rows(rng), **_generate_registry_rows(rng)}
    for name in POSITION_TABLES:
        pools = {
            f.name: VALUE_POOLS.get(f.name) or VALUE_POOLS[type(f.dataType)]
            for f in SCHEMAS[name]
        }
        tables[name] = [
            {c: rng.choice(pool) for c, pool in pools.items()} for _ in range(90)
        ]
    dirty_tables = {
        name: _inject_dirty_data(rng, rows) for name, rows in tables.items()
    }
    return dirty_tables | {
        "watchlist": [(client,) for client in [*rng.choices(CLIENTS, k=20), 999]]
    }


def _generate_nav_rows(rng: Random) -> list[dict]:
    rows = []
    for fund_id in FUNDS:
        last_date = AS_OF + timedelta(
            days=rng.choice([7, 7, 0, 0, -1, -2, -6, -28, -29, -45])
        )
        nav_dates = [
            last_date - timedelta(days=n)
            for n in range(75)
            if n == 0 or rng.random() < 0.9
        ]
        for month_end in (date(2019, 12, 31), date(2020, 2, 29), date(2021, 2, 28)):
            nav_dates += [
                month_end - timedelta(days=n) for n in range(4) if rng.random() < 0.6
            ]
        price = Decimal(100)
        for nav_date in sorted(nav_dates):
            if rng.random() < 0.6:
                price = round(price * Decimal(1 + rng.gauss(0, 0.01)), 8)
            for _ in range(rng.choice([1, 1, 1, 2, 3])):
                value = rng.choice(EDGE_CASE_PRICES) if rng.random() < 0.06 else price
                rows.append(_make_nav_row(rng, fund_id, "@VCOTA", nav_date, value))
            for series in ("@vcota", "@VCOTA ", "@PATLIQ", "@QTCOTAS", "", 'a,"b"\nc'):
                if rng.random() < 0.08:
                    rows.append(
                        _make_nav_row(rng, fund_id, series, nav_date, price * 50)
                    )
    return rows


def _make_nav_row(
    rng: Random, fund_id: int, series: str, nav_date: date, value
) -> dict:
    load_date = nav_date + timedelta(days=rng.choice([0, 0, 1, 1, 3, 40]))
    load_time = rng.choice(
        [time(0), time(2, 30), time(6, 55), time(17), time(17, 0, 0, 1)]
    )
    return dict(
        zip(
            SCHEMAS["nav"].names,
            (fund_id, series, nav_date, value, datetime.combine(load_date, load_time)),
        )
    )


def _generate_registry_rows(rng: Random) -> dict[str, list[dict]]:
    tax_ids = [
        "",
        " 1",
        "\uff5e",
        "\U0001f4c8",
        *(f"{number:014d}" for number in range(45)),
    ]
    fund_codes = FUNDS + UNPRICED_FUNDS
    account_codes = [
        5,
        -5,
        *(int(f"{code}{digit}") for code in fund_codes for digit in "19"),
    ]
    return {
        "fund_registry": [
            {
                "tax_id": rng.choice(tax_ids),
                "fund_name": rng.choice([*EDGE_CASE_TEXTS, None, None]),
                "portal_visible": rng.choice([0, 1, 1, 2]),
                "visible": rng.choice([0, 1, 2]),
            }
            for _ in range(90)
        ],
        "fund_accounts": [
            {"tax_id": rng.choice(tax_ids), "account_code": rng.choice(account_codes)}
            for _ in range(70)
        ],
    }


def _inject_dirty_data(rng: Random, rows: list[dict]) -> list[dict]:
    def should_keep_value(column: str) -> bool:
        return column == "loaded_at" or rng.random() > 0.04

    rows = [
        {column: v if should_keep_value(column) else None for column, v in row.items()}
        for row in rows
    ]
    rows += rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows
