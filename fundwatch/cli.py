"""Command-line interface with one subcommand per job. Failed jobs exit with a non-zero status."""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from inspect import signature

from pyspark.sql import DataFrame

from fundwatch.functions.dates import in_date_range
from fundwatch.operators.positions import ClientIds
from fundwatch.operators.validation import source_validation
from fundwatch.plans import (
    backfill,
    clean_prices,
    daily_run,
    futures_history,
    history,
    intake,
    nav_store,
    price_lists,
    reports,
    schedule,
    snapshot,
)
from fundwatch.queries.index import all_queries
from fundwatch.rules import ALERT_THRESHOLD_PCT, FIRST_RETURN_YEAR
from fundwatch.session import build_session
from fundwatch.sources.catalog import Sources
from fundwatch.sources.files import FORMATS, write_table
from fundwatch.sources.schemas import PRICE_COLUMNS, SCHEMAS, SYSTEM_TABLES
from fundwatch.streaming import (
    alerts,
    changes,
    latest,
    load_monitor,
    returns,
    shortfalls,
)
from fundwatch.streaming.runner import read_file_stream

MAX_DISPLAY_ROWS = 100

# Maps each streaming job to (start function, streaming source table, required static tables).
STREAMS = {
    "changes": (changes.maintain_changes, "nav", ()),
    "alerts": (alerts.maintain_alerts, "nav", ("fund_registry", "fund_accounts")),
    "latest": (latest.maintain_latest, "nav", ()),
    "returns": (returns.maintain_returns, "nav", ()),
    "loads": (load_monitor.maintain_loads, "nav", ()),
    "shortfalls": (shortfalls.maintain_shortfalls, "collateral", ("watchlist",)),
}

# Maps each job that maintains a stored table to the function that opens it.
STORED_TABLES = {
    "changes": changes.changes_table,
    "alerts": alerts.alerts_table,
    "latest": latest.latest_table,
    "returns": returns.returns_table,
    "loads": load_monitor.loads_table,
    "shortfalls": shortfalls.shortfalls_table,
    "snapshot": snapshot.snapshot_table,
    "merge": nav_store.nav_store,
    "futures": futures_history.history_table,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fundwatch").setLevel(logging.INFO)
    spark = build_session(f"fundwatch {args.command}")
    args.run(Sources.at(spark, args.sources), args)


def build_parser() -> ArgumentParser:
    """Build the argument parser, using each handler's docstring as its subcommand help."""
    now = datetime.now()
    date_arg = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    datetime_arg = {
        "type": datetime.fromisoformat,
        "metavar": "YYYY-MM-DDTHH:MM",
        "default": now,
    }
    options = {
        "--output": {"required": True, "help": "folder to write to"},
        "--save": {
            "metavar": "FOLDER",
            "help": "write all rows here instead of showing the first",
        },
        "--format": {"choices": FORMATS, "default": "parquet"},
        "--at": datetime_arg | {"help": "office time of the run (default: now)"},
        "--as-of": date_arg | {"required": True, "help": "report date"},
        "--date": date_arg
        | {"help": "report date (default: that of the sample tables)"},
        "--start": date_arg | {"required": True, "help": "first run date"},
        "--end": date_arg | {"required": True, "help": "last run date"},
        "--since": date_arg
        | {"help": "load again from this day (default: after the last one loaded)"},
        "--threshold": {
            "type": _parse_percent,
            "default": ALERT_THRESHOLD_PCT,
            "help": "in percent",
        },
        "--min-move": {
            "type": _parse_percent,
            "default": 0,
            "help": "in percent (default: all prices)",
        },
        "--clients": {
            "type": int,
            "nargs": "+",
            "help": "client ids (default: the watchlist)",
        },
        "--funds": {"type": int, "nargs": "+", "help": "fund ids (default: all)"},
        "--first-year": {"type": int, "default": FIRST_RETURN_YEAR},
        "--map": {
            "type": _parse_code_pair,
            "nargs": "+",
            "default": [],
            "metavar": "OLD=NEW",
        },
        "--files": {"required": True, "help": "folder of the files to load"},
        "--unstamped": {
            "action": "store_false",
            "dest": "stamped",
            "help": "nav has no loaded_at",
        },
        "--checkpoint": {
            "required": True,
            "help": "shared folder for the stream's progress",
        },
        "--every": {
            "help": "such as '5 minutes' (default: stop when all files are read)"
        },
        "list": {"choices": ("alerts", "stale")},
        "table": {"choices": SCHEMAS},
        "job": {"choices": STREAMS},
        "stored": {"choices": STORED_TABLES},
        "name": {
            "choices": sorted(all_queries()),
            "metavar": "NAME",
            "help": "%(choices)s",
        },
    }
    commands = {
        "evening": (_run_evening, "--output --format --at --threshold"),
        "morning": (_run_morning, "--output --format --at --clients --map"),
        "daily": (_run_daily, "--output --format --at --threshold --clients --map"),
        "consolidate": (_run_consolidate, "--output --format --clients"),
        "catch-up": (
            _run_catch_up,
            "--output --format --start --at --threshold --map --unstamped",
        ),
        "history": (_run_history, "--output --at --threshold"),
        "backfill": (_run_backfill, "list --output --start --end --threshold"),
        "snapshot": (_run_snapshot, "--output --as-of"),
        "changes": (_run_changes, "--output --format --as-of --min-move"),
        "returns": (_run_returns, "--output --format --first-year --funds"),
        "validate": (_run_validate, "--save --format"),
        "export": (_run_export, "table --output --format"),
        "intake": (_run_intake, "--files --output --at --unstamped"),
        "merge": (_run_merge, "--output"),
        "repair": (_run_repair, "--output --format --threshold"),
        "futures": (_run_futures, "--output --since"),
        "stream": (
            _run_stream,
            "job --files --format --output --checkpoint --every --threshold",
        ),
        "compact": (_run_compact, "stored --output"),
        "query": (_run_query, "name --date --save --format"),
    }

    parser = ArgumentParser(
        "fundwatch", description="Fund price checks and position reports."
    )
    parser.add_argument(
        "--sources",
        default=".",
        help="folder of <table>.parquet files, or a .toml file",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, option_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in option_names.split():
            subparser.add_argument(option, **options[option])
    return parser


def _run_evening(sources: Sources, args: Namespace) -> None:
    """Write the evening report of price alerts and stale funds."""
    report = reports.run_variation_report(
        sources, args.at, args.output, args.threshold, args.format
    )
    _show(report.tables["report_summary"])


def _run_morning(sources: Sources, args: Namespace) -> None:
    """Write the morning report of current prices and client positions."""
    report = reports.run_positions_report(
        sources,
        args.at.date(),
        _resolve_clients(sources, args),
        dict(args.map),
        args.output,
        args.format,
    )
    _show(reports.control_totals(report.tables))


def _run_daily(sources: Sources, args: Namespace) -> None:
    """Write both reports from a single read of the sources and reconcile all input rows."""
    clients = _resolve_clients(sources, args)
    code_mapping = dict(args.map)
    run = daily_run.run_daily_reports(
        sources,
        args.at,
        clients,
        code_mapping,
        args.output,
        args.threshold,
        args.format,
    )
    _show(run.ledger.groupBy("table_name").sum("row_count", "control_total"))


def _run_consolidate(sources: Sources, args: Namespace) -> None:
    """Write a consolidated report of borrowed, lent and equity positions."""
    reports.run_consolidation_report(
        sources, _resolve_clients(sources, args), args.output, args.format
    )


def _run_catch_up(sources: Sources, args: Namespace) -> None:
    """Write every weekday report that is due and not yet finished."""
    options = schedule.ReportOptions(
        dict(args.map), args.threshold, args.format, args.stamped
    )
    schedule.run_due_reports(sources, args.start, args.at, args.output, options)


def _run_history(sources: Sources, args: Namespace) -> None:
    """Add one price check to the history table."""
    history.record_run(_read_prices(sources), args.at, args.output, args.threshold)


def _run_backfill(sources: Sources, args: Namespace) -> None:
    """Backfill alerts or stale fund lists for a range of run dates."""
    nav = _read_prices(sources)
    if args.list == "alerts":
        backfill.backfill_alerts(nav, args.start, args.end, args.output, args.threshold)
    else:
        backfill.backfill_stale_funds(nav, args.start, args.end, args.output)


def _run_snapshot(sources: Sources, args: Namespace) -> None:
    """Refresh the snapshot of latest prices as of a report date."""
    diff_df = snapshot.refresh_snapshot(_read_prices(sources), args.as_of, args.output)
    _show(diff_df.groupBy("action").count())


def _run_changes(sources: Sources, args: Namespace) -> None:
    """Write a month of day-over-day price changes."""
    price_lists.export_changes(
        sources, args.as_of, args.output, args.min_move, args.format
    )


def _run_returns(sources: Sources, args: Namespace) -> None:
    """Write twelve-month returns."""
    price_lists.export_returns(
        sources, args.output, args.first_year, args.funds, args.format
    )


def _run_validate(sources: Sources, args: Namespace) -> None:
    """Validate the source tables against their schemas and count nulls and duplicates."""
    _show_or_save(source_validation(sources.read_all(SYSTEM_TABLES)), args)


def _run_export(sources: Sources, args: Namespace) -> None:
    """Export a source table to files."""
    write_table(sources.read(args.table), args.output, args.format)


def _run_intake(sources: Sources, args: Namespace) -> None:
    """Ingest exported price files and quarantine invalid rows."""
    load_result = intake.load_price_files(
        sources.spark, args.files, args.output, args.at, args.stamped
    )
    _show(load_result.counts())


def _run_merge(sources: Sources, args: Namespace) -> None:
    """Merge the nav source into the cleaned nav table as a single batch."""
    nav_store.merge_load(sources.read("nav"), args.output)


def _run_repair(sources: Sources, args: Namespace) -> None:
    """Publish a repaired weekday price table and a quarantine table of rejected prices."""
    published = clean_prices.publish_clean_prices(
        sources.read("nav"), args.output, args.threshold, file_format=args.format
    )
    _show(published.quarantine.groupBy("reason").count())


def _run_futures(sources: Sources, args: Namespace) -> None:
    """Load new trading days into the stored history of futures positions."""
    loaded_dates = futures_history.trading_days(
        futures_history.history_table(sources.spark, args.output)
    )
    since = args.since or (
        loaded_dates[-1] + timedelta(days=1) if loaded_dates else None
    )
    futures = sources.read("futures")
    incremental_df = futures.filter(in_date_range(futures["dt_datmov"], since, None))
    futures_history.load_snapshots(incremental_df, args.output)


def _run_stream(sources: Sources, args: Namespace) -> None:
    """Run a streaming job that updates a stored table from incoming files."""
    start_query, source_table, static_tables = STREAMS[args.job]
    stream_df = read_file_stream(sources.spark, args.files, source_table, args.format)
    static_dfs = sources.read_all(static_tables).values()
    options = {"threshold_pct": args.threshold} if args.job == "alerts" else {}
    start_query(
        stream_df, *static_dfs, args.output, args.checkpoint, args.every, **options
    ).awaitTermination()


def _run_compact(sources: Sources, args: Namespace) -> None:
    """Compact a stored table into one directory for faster reads. Stop its job first."""
    STORED_TABLES[args.stored](sources.spark, args.output).compact()


def _run_query(sources: Sources, args: Namespace) -> None:
    """Run a predefined query."""
    query = all_queries()[args.name]
    if args.date and "as_of" not in signature(query).parameters:
        raise SystemExit(
            f"{args.name} is not about one report date, so it takes no --date"
        )
    query_kwargs = {"as_of": args.date} if args.date else {}
    _show_or_save(query(sources.spark, args.sources, **query_kwargs), args)


def _read_prices(sources: Sources) -> DataFrame:
    return sources.read("nav", PRICE_COLUMNS)


def _resolve_clients(sources: Sources, args: Namespace) -> ClientIds:
    return args.clients or sources.read("watchlist")


def _show(table: DataFrame) -> None:
    table.show(MAX_DISPLAY_ROWS, truncate=40)


def _show_or_save(table: DataFrame, args: Namespace) -> None:
    if args.save:
        write_table(table, args.save, args.format)
    else:
        _show(table)


def _parse_percent(text: str) -> int | float:
    number = float(text)
    if not 0 <= number < float("inf"):
        raise ArgumentTypeError(f"{text!r} is not a percentage")
    return int(number) if number.is_integer() else number


def _parse_code_pair(text: str) -> tuple[str, str]:
    old, _, new = text.partition("=")
    if not (old and new):
        raise ArgumentTypeError(f"{text!r} is not of the form OLD=NEW")
    return old, new
