"""Default parameters and shared source readers for the predefined queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from fundwatch.clock import subtract_months, report_date
from fundwatch.rules import LOOK_BACK_MONTHS
from fundwatch.sources.catalog import Sources

# Monday's evening run, which reports on Friday 2022-03-11.
RUN_TIME = datetime(2022, 3, 14, 17, 0)
AS_OF = report_date(RUN_TIME.date())
WINDOW_START = subtract_months(AS_OF, LOOK_BACK_MONTHS)

# Range of run dates covered by backfills.
FIRST_RUN_DATE = date(2020, 1, 1)
LAST_RUN_DATE = date(2022, 3, 18)

# Fund codes that differ between the registers and the price system.
CODE_MAPPING = {"1000418": "1000926"}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table from ``data_dir``, which is a directory or a ``.toml`` config file."""
    return Sources.at(spark, data_dir).read(name)


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several source tables and return them in the order given."""
    return list(Sources.at(spark, data_dir).read_all(names).values())
