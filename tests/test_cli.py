"""End-to-end tests of CLI operator workflows. All feed lines are synthetic."""

import pytest
from pyspark.sql.functions import col

from tapeline.catalog import REPORTS
from tapeline.cli import EXIT_REFUSED, _start_stream, main
from tapeline.jobs.tracker import INGESTION, MAINTENANCE
from tapeline.schema import TRADE
from tapeline.sources.warehouse import Warehouse
from tapeline.streaming.quotes import ENRICHED_QUOTES
from tests.support import (
    DAY,
    PREVIOUS_DAY,
    NEXT_DAY,
    as_csv,
    at,
    write_feed_file,
    create_table_df,
    quote,
    override_spark_conf,
    trade,
    make_unreadable,
    values,
)

TRADES = [trade("16:00:00", 9, day=PREVIOUS_DAY), trade("10:00:00", 10)]
QUOTES = [quote("10:00:01", 10, 11)]


@pytest.fixture
def run(warehouse):
    def run_command(*args):
        return main(
            [*map(str, args), "--warehouse", warehouse.root, "--today", NEXT_DAY]
        )

    return run_command


@pytest.fixture
def landing(tmp_path):
    return write_feed_file(
        tmp_path / "landing", f"csv/{DAY}/X.txt", map(as_csv, TRADES + QUOTES)
    )


def test_batch_pipeline_end_to_end(spark, warehouse, run, landing, tmp_path):
    assert run("analytics") == EXIT_REFUSED
    assert run("ingest", "--landing", landing) == 0
    assert run("analytics") == 0
    assert values(warehouse.analytical.read(), "trade_dt", "bid_pr_mv") == [(DAY, 1)]

    assert run("mark", "data_ingestion", "failed") == 0
    assert run("reload") == EXIT_REFUSED
    assert run("status", "--output", tmp_path / "status") == 0
    assert values(spark.read.parquet(str(tmp_path / "status")), "job_id", "status") == [
        (f"analytical_etl_{NEXT_DAY}", "success"),
        (f"data_ingestion_{NEXT_DAY}", "failed"),
    ]

    root = warehouse.root
    bars_path = str(tmp_path / "bars")
    assert (
        main(
            ["report", "stream_trade_bars", "--warehouse", root, "--output", bars_path]
        )
        == 0
    )
    assert values(spark.read.parquet(bars_path), "trade_dt", "close_pr") == [
        (PREVIOUS_DAY, 9),
        (DAY, 10),
    ]


def test_streaming_pipeline_end_to_end(warehouse, run, landing):
    assert run("stage", "--landing", landing) == 0
    assert run("follow", "events") == 0
    assert run("follow", "quotes") == 0
    assert values(warehouse.events(TRADE).read(), "trade_pr") == [9, 10]
    assert values(ENRICHED_QUOTES.table(warehouse).read(), "last_trade_pr") == [10]


def test_streams_started_before_staging_process_all_rows(
    spark, warehouse, run, landing
):
    warehouse.events(TRADE).replace_dates(create_table_df(spark, "trades", TRADES[:1]))
    expected = {
        "board": ("live_board.parquet/odd", 1),
        "quotes": ("live_quotes.parquet", 1),
        "alerts": ("live_alerts.parquet", 1),
        "bars": ("live_bars.parquet", 2),
        "averages": ("live_averages.parquet", 12),
        "bursts": ("live_bursts.parquet", 2),
    }
    queries = [_start_stream(warehouse, view, "1 second") for view in expected]
    # Merge into separate tables to avoid overwriting partitions that the alerts stream is reading.
    merge_warehouse = Warehouse(
        spark, f"{warehouse.root}/merged", {"staged_events": warehouse.staged.path}
    )
    queries.append(_start_stream(merge_warehouse, "events", "1 second"))
    try:
        assert run("stage", "--landing", landing) == 0
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    for table, count in expected.values():
        assert (
            values(spark.read.parquet(f"{warehouse.root}/{table}"), "symbol")
            == ["AAA"] * count
        )
    assert values(merge_warehouse.events(TRADE).read(), "trade_pr") == [9, 10]


@pytest.mark.parametrize("command", ["backfill", "restate", "merge", "compact"])
def test_maintenance_and_ingestion_are_mutually_exclusive(
    run, tracker, landing, command
):
    with tracker.running(INGESTION):
        assert run(command) == EXIT_REFUSED
    with tracker.running(MAINTENANCE):
        assert run("ingest", "--landing", landing) == EXIT_REFUSED


def test_single_date_reports(spark, warehouse, run, landing, tmp_path):
    assert run("ingest", "--landing", landing) == run("compact") == run("nightly") == 0
    market_sheet_df = spark.read.parquet(warehouse.path("market_sheet"))
    assert values(market_sheet_df, "close_pr", "direction", "bar_count") == [
        (10, "up", 3)
    ]

    report_args = [
        "report",
        "daily_close",
        "--warehouse",
        warehouse.root,
        "--date",
        DAY,
    ]
    with make_unreadable(warehouse.root, f"*/trade_dt={PREVIOUS_DAY}/*.parquet"):
        assert main([*report_args, "--output", f"{tmp_path}/closes"]) == 0
    assert values(spark.read.parquet(f"{tmp_path}/closes"), "close_pr") == [10]


def test_analytics_on_imported_tables_with_timezone_aware_timestamps(
    spark, warehouse, run, tmp_path
):
    timestamp_casts = {
        name: col(name).cast("timestamp") for name in ("event_tm", "arrival_tm")
    }
    with override_spark_conf(spark, {"spark.sql.session.timeZone": "UTC"}):
        for table, events in (("trades", TRADES), ("quotes", QUOTES)):
            for event in events:
                partition_dir = tmp_path / table / f"trade_dt={event['trade_dt']}"
                create_table_df(spark, table, [event]).withColumns(
                    timestamp_casts
                ).write.parquet(str(partition_dir))

    assert (
        run("import", "--trades", tmp_path / "trades", "--quotes", tmp_path / "quotes")
        == 0
    )
    assert run("analytics", "--table", "analytical_quotes", tmp_path / "elsewhere") == 0
    published_df = spark.read.parquet(str(tmp_path / "elsewhere"))
    assert values(published_df, "event_tm", "close_pr") == [(at("10:00:01"), 9)]


def test_every_report_is_listed_with_a_summary(capsys):
    assert main(["list"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, summary in lines if summary.endswith(".")] == sorted(REPORTS)


def test_report_rejects_unsupported_date_option(capsys):
    with pytest.raises(SystemExit):
        main(["report", "market_beta", "--warehouse", "anywhere", "--date", DAY])
    assert "takes no --date" in capsys.readouterr().err
