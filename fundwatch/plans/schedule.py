"""Catch-up scheduling for weekday reports, with a persistent log of finished runs.

This module does not wait for scheduled times. Call ``run_due_reports`` from cron or an orchestrator
at any frequency: it skips logged runs, so the next call picks up any missed or interrupted ones.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from fundwatch import clock
from fundwatch.functions.moves import Percent
from fundwatch.operators.positions import POSITION_TABLES
from fundwatch.plans.reports import run_positions_report, run_variation_report
from fundwatch.relational import empty_df, single_row_df, union_all
from fundwatch.rules import ALERT_THRESHOLD_PCT, EVENING_RUN, MORNING_RUN
from fundwatch.sources.catalog import Sources
from fundwatch.sources.files import write_table
from fundwatch.sources.folders import list_child_names, is_complete
from fundwatch.sources.schemas import COUNT, DATE, TEXT, schema_of

logger = logging.getLogger(__name__)

START_TIMES = {"positions": MORNING_RUN, "variation": EVENING_RUN}

RUN_SCHEMA = schema_of(
    run_date=DATE,
    report=TEXT,
    run_stamp=TEXT,
    as_of=DATE,
    priced_funds=COUNT,
    stale_count=COUNT,
    alert_count=COUNT,
    position_rows=COUNT,
)


@dataclass(frozen=True, order=True)
class Run:
    """A single scheduled run of a report."""

    start: datetime
    report: str

    @property
    def name(self) -> str:
        """The run identifier used in log messages and the run log."""
        return f"{self.report}_{clock.format_run_timestamp(self.start)}"


@dataclass(frozen=True)
class ReportOptions:
    """Options shared by all runs in a schedule.

    ``stamped`` means the NAV table has a ``loaded_at`` column. A run then sees only prices loaded
    by its scheduled start, even if it executes later. The pricing system's own table lacks this
    column.
    """

    mapping: Mapping[str, str] = field(default_factory=dict)
    threshold_pct: Percent = ALERT_THRESHOLD_PCT
    file_format: str = "parquet"
    stamped: bool = True


class ScheduledRunsError(RuntimeError):
    """Raised when due runs fail. They are not added to the run log, so the next call retries."""

    def __init__(self, errors: Mapping[Run, Exception]):
        super().__init__(
            "; ".join(f"{run.name}: {error}" for run, error in errors.items())
        )
        self.errors = dict(errors)


def runs_between(start_date: date, until: datetime) -> list[Run]:
    """Return the runs scheduled from ``start_date`` to ``until`` inclusive, in time order."""
    runs = [
        Run(datetime.combine(day, start_time), report)
        for day in clock.list_weekdays(start_date, until.date())
        for report, start_time in START_TIMES.items()
    ]
    return sorted(run for run in runs if run.start <= until)


def run_due_reports(
    sources: Sources,
    start_date: date,
    until: datetime,
    output: str,
    options: ReportOptions = ReportOptions(),
) -> list[Run]:
    """Execute all unfinished runs due by ``until`` and return them.

    Each run rereads the sources and writes to ``output/<report>/<run timestamp>``. A failure does
    not block later runs; errors are logged, then raised together as ``ScheduledRunsError``.
    """
    finished, errors = [], {}
    for run in runs_between(start_date, until):
        log_entry_path = f"{_run_log_path(output)}/{run.name}"
        if is_complete(sources.spark, log_entry_path):
            continue
        try:
            metrics = _write_report(sources, run, f"{output}/{run.report}", options)
            write_table(
                single_row_df(sources.spark, RUN_SCHEMA, metrics), log_entry_path
            )
        except Exception as error:
            logger.exception("Run %s failed", run.name)
            errors[run] = error
        else:
            logger.info("Run %s finished", run.name)
            finished.append(run)
    if errors:
        raise ScheduledRunsError(errors)
    return finished


def read_finished_runs(spark: SparkSession, output: str) -> DataFrame:
    """Read the run log: one row per finished run, with its summary metrics."""
    paths = [
        f"{_run_log_path(output)}/{name}"
        for name in list_child_names(spark, _run_log_path(output))
    ]
    completed_paths = [path for path in paths if is_complete(spark, path)]
    if not completed_paths:
        return empty_df(spark, RUN_SCHEMA)
    return spark.read.schema(RUN_SCHEMA).parquet(*completed_paths)


def _run_log_path(output: str) -> str:
    return f"{output}/finished_runs"


def _write_report(
    sources: Sources, run: Run, folder: str, options: ReportOptions
) -> dict[str, object]:
    """Write the run's full report and return its run log entry."""
    run_date = run.start.date()
    run_timestamp = clock.format_run_timestamp(run.start)
    loaded_by = run.start if options.stamped else None
    common_kwargs = {"file_format": options.file_format, "loaded_by": loaded_by}
    if run.report == "positions":
        clients = sources.read("watchlist")
        report = run_positions_report(
            sources,
            run_date,
            clients,
            options.mapping,
            f"{folder}/{run_timestamp}",
            **common_kwargs,
        )
        positions = union_all(
            report.tables[name].select("client_id") for name in POSITION_TABLES
        )
        counts = {"position_rows": positions.count()}
    else:
        report = run_variation_report(
            sources, run.start, folder, options.threshold_pct, **common_kwargs
        )
        counts = {
            "stale_count": report.tables["stale_funds"].count(),
            "alert_count": report.tables["nav_alerts"].count(),
        }
    return counts | {
        "run_date": run_date,
        "report": run.report,
        "run_stamp": run_timestamp,
        "as_of": report.as_of,
        "priced_funds": report.priced_funds,
    }
