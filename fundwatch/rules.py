"""Back-office business rules: defaults and formats shared by all jobs."""

from datetime import time
from decimal import Decimal

# Series codes in the nav table: unit price, net assets, units issued. Case and whitespace matter.
PRICE_SERIES = "@VCOTA"
NET_ASSETS_SERIES = "@PATLIQ"
UNITS_SERIES = "@QTCOTAS"

# Minimum day-over-day price change, in percent, that raises an alert.
ALERT_THRESHOLD_PCT = 3

# Price lookback window, in calendar months before the report date.
LOOK_BACK_MONTHS = 1

# A fund is fresh if its last price date is among the N most recent last price dates.
FRESH_DATES = 2

# First year for which returns are computed, and the substitute for a starting price of zero.
FIRST_RETURN_YEAR = 2020
ZERO_START_NAV = Decimal("0.00001")

# Weekday start times of the two reports, in the office's local time.
MORNING_RUN = time(6, 55)
EVENING_RUN = time(17, 0)

# Report formatting for missing fund names, prices, dates (Spark pattern) and run times (strftime).
MISSING_FUND_NAME = "0"
CURRENCY_PREFIX = "R$ "
DATE_LABEL_FORMAT = "dd/MM/yyyy"
RUN_STAMP_FORMAT = "%d-%m-%Y_%H-%M"
