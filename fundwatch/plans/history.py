"""History table of evening and on-demand price checks, partitioned by run timestamp."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fundwatch import clock
from fundwatch.functions.amounts import PRICE_TYPE
from fundwatch.functions.moves import Percent
from fundwatch.operators import monitoring
from fundwatch.relational import union_all
from fundwatch.rules import ALERT_THRESHOLD_PCT
from fundwatch.sources.files import read_table, write_table
from fundwatch.sources.folders import Scratch
from fundwatch.sources.schemas import DATE, TEXT, schema_of

HISTORY_SCHEMA = schema_of(
    run_stamp=TEXT,
    section=TEXT,
    fund_code=TEXT,
    as_of=DATE,
    nav_date=DATE,
    nav=PRICE_TYPE,
)


def record_run(
    nav: DataFrame,
    run_time: datetime,
    folder: str,
    threshold_pct: Percent = ALERT_THRESHOLD_PCT,
) -> None:
    """Write a run's ``alert`` and ``stale`` funds to its ``run_stamp`` partition.

    The run may fall on any day of the week. A rerun fully overwrites that partition, even if the
    result is empty, and leaves other partitions unchanged.
    """
    as_of = clock.report_date(run_time.date())
    with Scratch(nav.sparkSession) as scratch:
        snapshot = scratch.save(monitoring.latest_changes(nav, as_of))
        sections = {
            "alert": monitoring.nav_alerts(snapshot, as_of, threshold_pct),
            "stale": monitoring.stale_prices(snapshot),
        }
        results = union_all(
            funds.withColumns({"section": lit(name), "as_of": lit(as_of)})
            for name, funds in sections.items()
        )
        partition_path = f"{folder}/run_stamp={clock.format_run_timestamp(run_time)}"
        write_table(results.select(*HISTORY_SCHEMA.names[1:]), partition_path)


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read all recorded runs. Filtering on ``run_stamp`` enables partition pruning."""
    return read_table(spark, folder, schema=HISTORY_SCHEMA).select(
        *HISTORY_SCHEMA.names
    )
