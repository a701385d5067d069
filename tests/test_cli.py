"""Tests that each CLI command dispatches to its job with the given arguments."""

import pyarrow.parquet as pq
import pytest

from fundwatch.cli import main


@pytest.fixture
def run(spark, small_dir, tmp_path):
    def run_command(command: str):
        main(["--sources", small_dir, *command.format(out=tmp_path).split()])

    return run_command


@pytest.mark.parametrize(
    "line, written",
    [
        (
            "evening --at 2022-03-13T09:30 --threshold 2.5 --format csv",
            "13-03-2022_09-30/nav_alerts",
        ),
        (
            "morning --at 2022-03-14 --clients 1000777 --map 1000418=1000926",
            "current_navs",
        ),
        ("daily --at 2022-03-14T17:00 --clients 1000777 --format csv", "ledger"),
        ("consolidate", "consolidated"),
        ("repair --threshold 5", "quarantine"),
        (
            "catch-up --start 2022-03-14 --at 2022-03-14T12:00",
            "positions/14-03-2022_06-55/lent",
        ),
        ("history --at 2022-03-14T17:00", "run_stamp=14-03-2022_17-00"),
        ("backfill alerts --start 2022-03-14 --end 2022-03-14", "run_date=2022-03-14"),
        ("backfill stale --start 2022-03-14 --end 2022-03-14", "run_date=2022-03-14"),
        ("snapshot --as-of 2022-03-11", "batches-0-0"),
        ("merge", "batches-0-0/month=202203"),
        ("export lent --format csv", "."),
    ],
)
def test_command_writes_its_output(run, tmp_path, line, written):
    run(line + " --output {out}")
    assert list((tmp_path / written).glob("part-*"))


def test_futures_loads_only_dates_missing_from_history(run, tmp_path):
    for options in ("--since 2022-03-10", "", "--since 2022-03-09"):
        run(f"futures {options} --output {{out}}")
    assert {path.name for path in tmp_path.glob("batches-*")} == {
        "batches-0-0",
        "batches-1-1",
    }


def test_user_facing_reports_are_sorted(run, tmp_path):
    run("returns --first-year 2021 --funds 1000003 1000418 --output {out}/returns")
    returns = pq.read_table(tmp_path / "returns").to_pandas()
    assert (
        set(returns.fund_id) == {1000003, 1000418}
        and returns.start_date.min().year == 2021
    )
    assert returns.start_date.is_monotonic_increasing

    run("changes --as-of 2022-03-11 --output {out}")
    changes = pq.read_table(tmp_path / "changes").to_pandas()
    assert changes.set_index(["fund_code", "nav_date"]).index.is_monotonic_increasing
    assert (
        pq.read_table(tmp_path / "latest").to_pandas().nav_date.is_monotonic_decreasing
    )


def test_stream_reads_exported_files(run, tmp_path):
    run("export collateral --format csv --output {out}/inbox")
    run(
        "stream shortfalls --files {out}/inbox --format csv --output {out}/t --checkpoint {out}/c"
    )
    assert pq.read_table(tmp_path / "t" / "batches-0-0").num_rows > 0


def test_results_are_printed_or_saved(run, tmp_path, capsys):
    (tmp_path / "prices.csv").write_text(
        "fund_id,series,nav_date,nav\n1,@VCOTA,11/03/2022,\n"
    )
    run("intake --files {out}/prices.csv --unstamped --output {out}/nav")
    run("query report_summary")
    stdout = capsys.readouterr().out
    assert "bad_nav" in stdout and "11/03/2022" in stdout

    run("validate --save {out}/profile")
    assert pq.read_table(tmp_path / "profile").num_rows == 77


def test_query_supports_date_override_and_sources_config_file(
    spark, small_dir, tmp_path
):
    config = tmp_path / "sources.toml"
    config.write_text(f'[tables.nav]\npath = "{small_dir}/nav.parquet"')
    main(
        f"--sources {config} query latest_nav --date 2021-06-30 --save {tmp_path}/out".split()
    )
    assert (
        str(pq.read_table(tmp_path / "out").to_pandas().nav_date.max()) == "2021-06-30"
    )
    with pytest.raises(SystemExit, match="takes no --date"):
        main(f"--sources {config} query nav_gaps --date 2021-06-30".split())


def test_compact_merges_stored_batches(run, tmp_path):
    for command in (
        "snapshot --as-of 2022-03-10",
        "snapshot --as-of 2022-03-11",
        "compact snapshot",
    ):
        run(command + " --output {out}")
    assert pq.read_table(tmp_path / "batches-0-1").num_rows > 0


@pytest.mark.parametrize(
    "line", ["morning --map 12", "evening --threshold nan", "export nothing"]
)
def test_rejects_invalid_arguments(run, line):
    with pytest.raises(SystemExit):
        run(line + " --output {out}")
