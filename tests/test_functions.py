"""Tests for column expressions against exact arithmetic and standard library date calculations."""

import math
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import add_months, col, lit, struct

from fundwatch import clock
from fundwatch.functions import amounts, codes, dates, moves
from tests.support import dec, settings

MAX_PRICE = dec("9999999999.99999999")
MIN_POSITIVE_PRICE = dec("0.00000001")

prices = st.integers(-(10**18) + 1, 10**18 - 1).map(
    lambda unscaled: Decimal(unscaled).scaleb(-8)
)


def evaluate(spark, expression, arrow_type, **columns):
    """Evaluate the expression for each row. Input columns must share a length and Arrow type."""
    table = pa.table(
        {name: pa.array(values, arrow_type) for name, values in columns.items()}
    )
    return [row[0] for row in spark.createDataFrame(table).select(expression).collect()]


def exact_label(nav: Fraction, prev_nav: Fraction) -> str:
    if nav == 0:
        return "0.0%" if prev_nav == 0 else "-100.0%"
    tenths = math.floor(abs((nav - prev_nav) / nav) * 1000 + Fraction(1, 2))
    return f"{'-' if prev_nav > nav else '+'}{tenths // 10}.{tenths % 10}%"


@given(st.lists(st.tuples(prices, prices), min_size=100, max_size=100))
@example(
    [
        (dec(100), dec("99.75")),
        (dec(100), dec(97)),
        (dec(103), dec(100)),
        (dec(0), dec(0)),
    ]
)
@example(
    [
        (MIN_POSITIVE_PRICE, MAX_PRICE),
        (MIN_POSITIVE_PRICE, -MAX_PRICE),
        (-MAX_PRICE, MAX_PRICE),
        (dec(0), dec(-1)),
    ]
)
@example([(dec("9999999999.99998001"), dec("9994999999.99998002"))])
def test_change_label_and_breach_flag_match_exact_arithmetic(spark, pairs):
    nav, prev_nav = col("nav"), col("previous")
    expression = struct(
        moves.change_label(nav, prev_nav), moves.is_breach(nav, prev_nav, 3)
    )
    navs, prev_navs = zip(*pairs)
    actual = evaluate(
        spark, expression, pa.decimal128(18, 8), nav=navs, previous=prev_navs
    )
    fraction_pairs = [(Fraction(a), Fraction(b)) for a, b in pairs]
    assert actual == [
        (exact_label(a, b), abs(a - b) * 100 >= 3 * a) for a, b in fraction_pairs
    ]


def test_fractional_threshold_avoids_floating_point_error(spark):
    is_breach = moves.is_breach(col("nav"), col("previous"), 0.1)
    prev_navs = [dec("2.997"), dec("2.99700001")]
    actual = evaluate(
        spark, is_breach, pa.decimal128(18, 8), nav=[dec(3)] * 2, previous=prev_navs
    )
    assert actual == [True, False]


def test_percent_rounds_half_away_from_zero(spark):
    percent = moves.rounded_percent(col("part"), col("whole"), decimals=4)
    numerators = [
        dec("0.00005"),
        dec("-0.00005"),
        dec("0.00004999"),
        dec("-0.00004999"),
    ]
    actual = evaluate(
        spark, percent, pa.decimal128(18, 8), part=numerators, whole=[dec(100)] * 4
    )
    assert actual == [dec("0.0001"), dec("-0.0001"), 0, 0]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_currency_format_is_fixed_point_and_round_trips(spark, ansi):
    values = [dec(0), MIN_POSITIVE_PRICE, dec("-0.04"), dec("1234.5"), -MAX_PRICE, None]
    formatted = amounts.format_currency(col("nav"))
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        expression = struct(formatted, amounts.parse_currency(formatted))
        actual = evaluate(spark, expression, pa.decimal128(18, 8), nav=values)
    assert actual == [(None if v is None else f"R$ {v:.8f}", v) for v in values]


def test_valuation_tolerance_check_uses_full_decimal_precision(spark):
    price = col("price").cast(amounts.PRICE_TYPE)
    is_within_tolerance = amounts.is_value_within_tolerance(
        col("units"), price, col("booked"), lit(1)
    )
    actual = evaluate(
        spark,
        is_within_tolerance,
        pa.decimal128(38, 8),
        units=[dec(3), dec("1.00000001"), dec("1e25")],
        price=[dec("1.1"), dec("1.00000001"), dec(2)],
        booked=[dec("2.3"), dec("0.00000002"), dec("1e25")],
    )
    assert actual == [True, False, False]


def test_code_conversions_use_string_semantics(spark):
    raw_codes = ["7", "-7", "07", "7 ", "+7", "7.0", "", "seven", str(2**63), None]
    ids = evaluate(spark, codes.code_to_id(col("code")), pa.string(), code=raw_codes)
    assert ids == [7, -7, *[None] * 8]
    account = codes.strip_check_digit(col("number"))
    actual = evaluate(spark, account, pa.int64(), number=[251, 10, 9, None])
    assert actual == ["25", "1", None, None]


def test_date_expressions_match_python_reference(spark):
    start_date = date(1969, 12, 20)
    days = [
        start_date + timedelta(days=n) for n in [*range(1, 30), *range(18290, 18370)]
    ]
    date_col = col("day")
    expression = struct(
        dates.report_date(date_col),
        dates.evening_deadline(date_col),
        dates.weekdays_between(lit(start_date), date_col),
        add_months(date_col, -1),
    )
    for day, actual in zip(days, evaluate(spark, expression, pa.date32(), day=days)):
        next_weekday = clock.list_weekdays(
            day + timedelta(days=1), day + timedelta(days=3)
        )[0]
        weekdays_between = clock.list_weekdays(
            start_date + timedelta(days=1), clock.previous_day(day)
        )
        deadline = datetime.combine(next_weekday, time(17))
        month_ago = clock.subtract_months(day, 1)
        assert actual == (
            clock.report_date(day),
            deadline,
            len(weekdays_between),
            month_ago,
        )


def test_report_date_and_run_timestamp_format():
    sunday = date(2022, 3, 13)
    monday = date(2022, 3, 14)
    assert clock.report_date(sunday) == date(2022, 3, 12)
    assert clock.report_date(monday) == date(2022, 3, 11)
    assert clock.format_run_timestamp(datetime(2022, 3, 4, 6, 55)) == "04-03-2022_06-55"
