"""Column expressions to calculate and format price changes and check them against thresholds."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, rint, try_divide, when
from pyspark.sql.types import DecimalType

Percent = int | float | Decimal


def is_breach(nav: Column, other_nav: Column, threshold_pct: Percent) -> Column:
    """Check whether two prices differ by at least ``threshold_pct`` percent of ``nav``.

    The back office measures changes against the *current* price, so 97 to 100 breaches 3% and
    100 to 103 does not. The comparison is exact, and a zero or negative ``nav`` always breaches.
    """
    return F.abs(nav - other_nav) * 100 >= nav * lit(Decimal(str(threshold_pct)))


def is_spike(
    prev_nav: Column,
    nav: Column,
    next_nav: Column,
    threshold_pct: Percent,
    tolerance_pct: Percent,
) -> Column:
    """Check whether a price is an outlier between two positive prices that agree within tolerance."""
    is_outlier = is_breach(nav, prev_nav, threshold_pct) & is_breach(
        nav, next_nav, threshold_pct
    )
    return (
        (prev_nav > 0)
        & (next_nav > 0)
        & is_outlier
        & ~is_breach(prev_nav, next_nav, tolerance_pct)
    )


def change_label(nav: Column, prev_nav: Column) -> Column:
    """Format the change as a signed percentage of the current price, e.g. ``+2.9%`` or ``-0.0%``."""
    zero_nav_label = when(prev_nav == 0, "0.0%").otherwise("-100.0%")
    sign = when(prev_nav > nav, "-").otherwise("+")
    abs_pct = rounded_percent(F.abs(nav - prev_nav), F.abs(nav), decimals=1)
    return when(nav == 0, zero_nav_label).otherwise(
        concat(sign, abs_pct.cast("string"), lit("%"))
    )


def rounded_percent(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Return ``100 * numerator / denominator`` (denominator > 0), rounding half away from zero.

    Uses doubles unless the quotient is near a rounding tie or very large. Those cases use decimal
    arithmetic: adding half a rounding unit and subtracting the remainder makes the division exact.
    """
    scale_factor = 10**decimals
    result_type = DecimalType(24 + decimals, decimals)

    estimate = (
        numerator.cast("double") / denominator.cast("double") * (100 * scale_factor)
    )
    rounded = rint(estimate)
    is_estimate_safe = (F.abs(estimate - rounded) < 0.4999) & (F.abs(estimate) < 1e9)
    fast_pct = rounded.cast("int") * lit(Decimal(1).scaleb(-decimals))

    shifted = numerator * (200 * scale_factor) + when(
        numerator < 0, -denominator
    ).otherwise(denominator)
    exact_pct = (shifted - shifted % (denominator * 2)) / (
        denominator * (2 * scale_factor)
    )
    return when(is_estimate_safe, fast_pct.cast(result_type)).otherwise(
        exact_pct.cast(result_type)
    )


def relative_change(current: Column, previous: Column) -> Column:
    """Return ``(current - previous) / previous`` as a double, or null if ``previous`` is zero.

    The subtraction is done in decimal to preserve precision for small changes in large prices.
    """
    return try_divide((current - previous).cast("double"), previous.cast("double"))


def percent_change(current: Column, previous: Column) -> Column:
    """Return ``relative_change`` as a percentage."""
    return relative_change(current, previous) * 100


def move_pct(nav: Column, prev_nav: Column) -> Column:
    """Return the change as a percentage of the current price, consistent with ``is_breach``."""
    return try_divide((nav - prev_nav).cast("double") * 100, nav.cast("double"))
