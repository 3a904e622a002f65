"""Test CLI commands end to end using full command lines."""

from __future__ import annotations

import json
import os
import shlex
import signal
import threading
import time

import pytest

from tests.builders import (
    START,
    amount,
    at,
    candle,
    make_ticker_frame,
    to_epoch_millis,
    tick,
    write_data_folder,
)
from tickwright.cli.main import COMMANDS, main
from tickwright.schemas import (
    ALERT_RULES,
    DASHBOARD_PANELS,
    GROUP_TICKS,
    JOB_METRICS,
    OFFSET_COMMITS,
    STORED_CANDLES,
    TICKER_FRAMES,
    TICKS,
)


@pytest.fixture
def run(spark, store, tmp_path, capsys):
    """Return a command runner that expands placeholders such as ``STORE`` and ``TICKS``."""
    payloads = [
        json.dumps({"s": "AAA", "c": price, "E": to_epoch_millis(START)})
        for price in (5, 7)
    ]
    tables = {
        TICKER_FRAMES: [
            make_ticker_frame(*args) for args in enumerate([*payloads, "ping"])
        ],
        TICKS: [tick(1, START, 5), tick(2, START, 7, created_at=at(hours=1))],
        STORED_CANDLES[1]: [candle(1, at(days=-1), 4)],
        OFFSET_COMMITS: [
            dict(zip(OFFSET_COMMITS.columns, (commit_id, group, 0, 1, START)))
            for commit_id, group in enumerate("ab")
        ],
        ALERT_RULES: [
            {"rule_id": 1, "symbol": "AAA", "comparator": ">", "threshold": amount(4)}
        ],
    }
    data_dir = write_data_folder(tmp_path / "data", tables)
    substitutions = {
        "STORE": f"--store {store.root}",
        "FRAMES": "--frames DATA/ticker_frames.parquet",
        "TICKS": "--ticks DATA/ticks.parquet",
        "RULES": "--rules DATA/alert_rules.parquet",
        "OUTPUT": f"--output {tmp_path / 'output'}",
        "DAY": "--start 2025-03-09 --end 2025-03-10",
        "NOW": "--now 2025-03-09T03:05+01:00",
        "DATA": data_dir,
    }

    def run_command(line: str) -> str:
        for placeholder, replacement in substitutions.items():
            line = line.replace(placeholder, replacement)
        assert main(shlex.split(line)) == 0
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"usage: tickwright {command}" in capsys.readouterr().out


@pytest.mark.parametrize(
    "line", ["cycle", "cycle --store s --intervals 0", "report --name none"]
)
def test_rejects_invalid_options(line):
    with pytest.raises(SystemExit, match="2"):
        main(line.split())


@pytest.mark.parametrize(
    ("line", "figures"),
    [
        ("init STORE TICKS --candles 1=DATA/stored_candles_1min.parquet", {"ticks": 2}),
        ("cycle STORE TICKS NOW", {"stored_candles_5min": 1, "latest_prices": 1}),
        ("rebuild STORE TICKS --intervals 15", {"stored_candles_15min": 1}),
        ("backfill STORE TICKS DAY --interval 5", {"stored_candles_5min": 1}),
        ("merge-candles STORE TICKS --interval 1", {"stored_candles_1min": 1}),
        ("merge-candles STORE TICKS --interval 1 --keep-stored", {"conflicts": 0}),
        ("catch-up STORE TICKS", {"stored_candles_1min": 1}),
        ("repair STORE TICKS DAY", {"stored_candles_1min": 1}),
        ("latest STORE TICKS --merge", {"latest_prices": 1}),
        ("dashboard STORE TICKS NOW --symbol AAA", {"dashboard_panels": 9}),
        ("alerts STORE TICKS RULES", {"firing": 1}),
        ("validate STORE TICKS", {"bad_price": 0}),
        ("deduplicate STORE TICKS", {"deduplicated_ticks": 1}),
        ("archive STORE TICKS DAY", {"2025-03-09": 2}),
        ("expire STORE --before 2025-03-10", {"stored_candles_1min": 0}),
        ("export TICKS DAY OUTPUT", {"exported": 2}),
        ("encode TICKS OUTPUT", {"encoded": 2}),
        ("quarantine FRAMES OUTPUT", {"bad_json": 1}),
    ],
)
def test_scheduled_command_reports_expected_counts(run, line, figures):
    assert json.loads(run(line)).items() >= figures.items()


def test_archive_rejects_partial_day(run):
    with pytest.raises(ValueError, match="multiple of 1 day"):
        run("archive STORE TICKS --start 2025-03-09T01:00")


@pytest.mark.parametrize(
    "line",
    [
        "flow STORE FRAMES",
        "live-candles STORE TICKS",
        "live-prices STORE TICKS --source maxFilesPerTrigger=1",
        "live-statistics STORE TICKS",
        "live-alerts STORE TICKS RULES --feed-ended",
        "live-deduplicate STORE TICKS",
        "split-late STORE TICKS",
        "feed-sessions STORE TICKS",
    ],
)
def test_service_records_batch_metrics(run, store, line):
    run(f"{line} --once")
    metrics_spec = JOB_METRICS.named("job_metrics_" + line.split()[0].replace("-", "_"))
    assert store.read(metrics_spec).filter("rows_processed >= 2").count() > 0


def test_separate_commands_share_a_store(run, store):
    run("publish STORE FRAMES --symbol-list aaa,bbb --once")
    for command in ("consume", "topic-candles", "delivery-check"):
        run(f"{command} STORE --once")
    assert json.loads(run("replay STORE")) == {"ticks": 0}

    statement = "SELECT avg_price FROM stored_candles_5min"
    assert "|6.00000000|" in run(f"sql STORE --statement '{statement}'")
    assert "|AAA   |2 " in run(
        f"report --name price_stats_last_hour --data {store.root}"
    )
    lines = run(f"monitor FRAMES --data {store.root}").splitlines()
    totals = {"ticker_frames": "3", "ticks": "2", "stored_candles_1min": "MISSING"}
    totals["topic_end_offsets"] = "2"
    assert dict(line.split()[:2] for line in lines).items() >= totals.items()


def test_sql_leaves_no_temp_views_shadowing_catalog(spark, run):
    run("init STORE TICKS")
    assert "|2 " in run("sql STORE --statement 'SELECT count(*) FROM ticks'")
    assert spark.sql("SHOW VIEWS").filter("isTemporary").collect() == []


def test_scheduled_commands_default_to_store_tables(run):
    run("init STORE TICKS")
    assert json.loads(run("cycle STORE NOW"))["stored_candles_5min"] == 1
    assert json.loads(run("alerts STORE RULES")) == {"firing": 1}


def test_recent_only_option_produces_same_panels(run, store):
    run("init STORE TICKS")
    assert json.loads(run("cycle STORE NOW --recent-only"))["latest_prices"] == 1
    for now_option, expected_count in (("NOW", 9), ("--now 2025-03-20", 2)):
        results = []
        for option in ("", "--recent-only"):
            run(f"dashboard STORE {now_option} --symbol AAA {option}")
            results.append(sorted(store.table(DASHBOARD_PANELS).read().collect()))
        assert results[0] == results[1] and len(results[0]) == expected_count


def test_take_over_resumes_only_selected_consumer_group(run, store):
    run("publish STORE FRAMES --partitions 1 --once")
    run("take-over STORE --commits DATA/offset_commits.parquet --group a --once")
    assert store.read(GROUP_TICKS).select("group_name", "log_offset").collect() == [
        ("a", 1)
    ]


def test_encoded_ticks_can_be_restored(run, store, tmp_path):
    run("encode TICKS OUTPUT")
    run(f"restore STORE --lines {tmp_path / 'output'} --once")
    assert sorted(row.price for row in store.ticks.read().collect()) == [5, 7]


def test_panels_accept_symbol_and_time_range_filters(run):
    output = run("panels --data DATA --symbols AAA DAY --panel candle_")
    assert "candle_high" in output and "bin_20" not in output
    assert "AAA" not in run("panels --data DATA --symbols BBB")


def test_report_can_be_written(spark, run, tmp_path):
    run("report --name recent_symbol_ticks --symbol AAA --data DATA OUTPUT")
    assert spark.read.parquet(str(tmp_path / "output")).count() == 2
    with pytest.raises(ValueError, match="all symbols"):
        run("report --name minute_candles --symbol AAA --data DATA")


def test_service_stops_on_sigterm(spark, run):
    original_handler = signal.getsignal(signal.SIGTERM)

    def send_sigterm_when_ready() -> None:
        while signal.getsignal(signal.SIGTERM) is original_handler:
            time.sleep(0.1)
        os.kill(os.getpid(), signal.SIGTERM)

    threading.Thread(target=send_sigterm_when_ready, daemon=True).start()
    run("live-prices STORE TICKS")
    assert not spark.streams.active
    assert signal.getsignal(signal.SIGTERM) is original_handler
