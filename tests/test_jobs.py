"""Batch job tests on the local filesystem: published output, idempotency and failure recovery.

All feed lines, including the corrupted ones, are synthetic.
"""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tapeline import plans
from tapeline.catalog import REPORTS
from tapeline.jobs.analytics import (
    backfill,
    dates_affected_by_staging,
    restate,
    run_analytics,
)
from tapeline.jobs.daily import run_daily
from tapeline.jobs.end_of_day import read_published_events, run_reload
from tapeline.jobs.ingestion import archive_feeds, quarantine_lines, run_ingestion
from tapeline.jobs.maintenance import compact, merge_staged
from tapeline.jobs.nightly import DAILY_REPORTS, MarketDay, publish_reports
from tapeline.jobs.tracker import (
    ANALYTICS,
    FAILED,
    INGESTION,
    RUNNING,
    SUCCESS,
    JobRefusedError,
)
from tapeline.jobs.validation import validate
from tapeline.schema import ANALYTICAL_QUOTE, QUOTE, TRADE
from tapeline.session import run_concurrently
from tapeline.sources.feeds import parse_archive, restore_landing
from tapeline.sources.folders import Folder
from tapeline.sources.tables import DatePartitionedTable
from tapeline.sources.warehouse import Warehouse
from tests.support import (
    DAY,
    PREVIOUS_DAY,
    NEXT_DAY,
    SMALL_SPLITS_CONF,
    as_csv,
    as_json,
    assert_same_rows,
    at,
    with_read_counter,
    data_files,
    write_feed_file,
    create_table_df,
    explain_plan,
    quote,
    override_spark_conf,
    staged,
    inject_failure,
    trade,
    make_unreadable,
    values,
    write_tables,
)

DERIVED_COLUMNS = (
    "last_trade_pr",
    "last_mov_avg_pr",
    "close_pr",
    "bid_pr_mv",
    "ask_pr_mv",
)


def write_trades_and_quotes(warehouse, trades, quotes):
    for event_type, rows in ((TRADE, trades), (QUOTE, quotes)):
        warehouse.events(event_type).replace_dates(
            create_table_df(warehouse.spark, event_type.table, rows)
        )


def write_staged_events(warehouse, events):
    staged_df = create_table_df(warehouse.spark, "staged_events", map(staged, events))
    staged_df.write.parquet(warehouse.staged.path, partitionBy="partition")


@pytest.fixture
def three_days(warehouse):
    """Return a warehouse with a trade followed by a quote on each of three consecutive dates."""
    price_by_day = {PREVIOUS_DAY: 10, DAY: 20, NEXT_DAY: 30}
    write_trades_and_quotes(
        warehouse,
        [
            trade("10:00:00", price, day=day, arrival="10:00:01")
            for day, price in price_by_day.items()
        ],
        [
            quote("11:00:00", price, price + 1, day=day)
            for day, price in price_by_day.items()
        ],
    )
    return warehouse


@pytest.fixture
def landing(tmp_path):
    csv_lines = [
        as_csv(trade("16:00:00", 9, day=PREVIOUS_DAY, arrival="16:00:01")),
        as_csv(trade("10:00:00", 99, arrival="10:00:01")),
        as_csv(trade("10:00:00", 5, arrival="10:00:01") | {"trade_dt": ""}),
        "",
    ]
    json_lines = [
        as_json(trade("10:00:00", 10, arrival="10:00:02")),
        as_json(quote("10:00:03", 10, 11, arrival="10:00:03")),
        "{cut",
    ]
    write_feed_file(tmp_path / "landing", f"csv/{DAY}/X.txt", csv_lines)
    return write_feed_file(tmp_path / "landing", f"json/{DAY}/X.txt", json_lines)


@pytest.fixture
def samples(spark, monkeypatch):
    """Record the columns of every query that samples its input and collects the result."""
    sampled_columns = []
    dataframe_cls = type(spark.range(0))

    def spy_on(action):
        def wrapper(df):
            if "Sample " in explain_plan(df):
                sampled_columns.append(df.columns)
            return action(df)

        return wrapper

    for name in ("collect", "toArrow"):
        monkeypatch.setattr(dataframe_cls, name, spy_on(getattr(dataframe_cls, name)))
    return sampled_columns


def test_ingestion_stages_every_line_and_publishes_latest_versions(
    warehouse, tracker, landing
):
    for _ in range(2):
        run_ingestion(warehouse, tracker, landing)
        assert values(warehouse.staged.read(), "partition") == list("BBQTTTT")
        assert values(
            read_published_events(warehouse), "rec_type", "trade_dt", "trade_pr"
        ) == [
            ("Q", DAY, None),
            ("T", PREVIOUS_DAY, 9),
            ("T", DAY, 10),
        ]
    assert {
        path.name[-1] for path in Path(warehouse.staged.path).glob("partition=*")
    } == set("TQB")
    rejected_df = warehouse.staged.read().filter("partition = 'B'")
    assert values(rejected_df, "raw_line", "reason") == [
        ("", "blank"),
        ("{cut", "malformed"),
    ]
    assert tracker.status(INGESTION) == SUCCESS


def test_daily_run_handles_missing_feed_format_and_event_type(
    warehouse, tracker, tmp_path
):
    landing_dir = write_feed_file(
        tmp_path, f"csv/{DAY}/X.txt", [as_csv(quote("10:00:00", 1, 2))]
    )
    run_daily(warehouse, tracker, landing_dir)
    assert values(warehouse.analytical.read(), "bid_pr", "last_trade_pr") == [(1, None)]


def test_refused_job_writes_nothing(warehouse, tracker, landing):
    tracker.record(INGESTION, RUNNING)
    with pytest.raises(JobRefusedError):
        run_ingestion(warehouse, tracker, landing)
    for job in (run_reload, run_analytics):
        with pytest.raises(JobRefusedError):
            job(warehouse, tracker)
    assert [path.name for path in Path(warehouse.root).iterdir()] == ["tracker"]


def test_daily_run_resumes_without_reingesting(warehouse, tracker, landing):
    with inject_failure(DatePartitionedTable, "replace_dates", after=2):
        run_daily(warehouse, tracker, landing)
    assert (tracker.status(INGESTION), tracker.status(ANALYTICS)) == (SUCCESS, FAILED)
    ingested_files = data_files(warehouse.events(QUOTE), DAY)

    run_daily(warehouse, tracker, landing)
    assert data_files(warehouse.events(QUOTE), DAY) == ingested_files
    assert values(warehouse.analytical.read(), *DERIVED_COLUMNS) == [(10, 10, 9, 1, 2)]
    assert tracker.status(ANALYTICS) == SUCCESS

    write_feed_file(
        landing,
        f"csv/{NEXT_DAY}/X.txt",
        [as_csv(trade("16:00:01", 8, day=PREVIOUS_DAY))],
    )
    run_daily(warehouse, tracker, landing)
    assert values(warehouse.analytical.read(), "close_pr") == [8]


def test_daily_run_sizes_listings_without_sampling(
    warehouse, tracker, landing, samples
):
    run_daily(warehouse, tracker, landing)
    assert samples == []
    assert values(warehouse.analytical.read(), *DERIVED_COLUMNS) == [(10, 10, 9, 1, 2)]


@pytest.mark.parametrize(("trades", "quotes"), [(50, 1), (1, 50)])
def test_backfill_splits_listing_skewed_by_trades_or_quotes(
    warehouse, samples, trades, quotes
):
    null_keys = {"symbol": None, "exchange": None}
    write_trades_and_quotes(
        warehouse,
        [trade("10:00:00", 5, seq=seq, **null_keys) for seq in range(trades)],
        [quote("11:00:00", 1, 2, **null_keys)] * quotes,
    )
    with override_spark_conf(warehouse.spark, SMALL_SPLITS_CONF):
        backfill(warehouse)
    assert ["cuts" in columns for columns in samples] == [True]
    assert values(warehouse.analytical.read(), *DERIVED_COLUMNS) == [
        (5, 5, None, None, None)
    ]


def test_backfill_processes_only_dates_with_quotes(spark, tmp_path):
    quotes = [quote(at("11:00:00"), 1, 2, day=day) for day in (DAY, DAY, "", None)]
    warehouse_dir = write_tables(
        tmp_path, trades=[trade("16:00:00", 9, day=PREVIOUS_DAY)], quotes=quotes
    )
    warehouse = Warehouse(spark, warehouse_dir)
    assert backfill(warehouse) == ["", DAY]
    assert values(warehouse.analytical.read(), "trade_dt", "close_pr") == [
        ("", None),
        (DAY, 9),
    ]


def test_reload_overwrites_date_partitions_per_table(three_days, tracker):
    tracker.record(INGESTION, SUCCESS)
    write_staged_events(
        three_days, [trade("12:00:00", 21), quote("12:00:00", 31, 32, day=NEXT_DAY)] * 2
    )
    with inject_failure(DatePartitionedTable, "replace_dates", after=1):
        run_reload(three_days, tracker)
    run_reload(three_days, tracker)
    assert values(three_days.events(TRADE).read(), "trade_pr") == [10, 21, 30]
    assert values(three_days.events(QUOTE).read(), "bid_pr") == [10, 20, 31]


def test_analytics_enriches_quotes_for_yesterday_by_default(warehouse, tracker):
    trades = [
        trade("15:00:00", 7, day=PREVIOUS_DAY),
        trade("16:30:00", 8, day=PREVIOUS_DAY),
        trade("10:00:00.2", 10, seq=5),
        trade("10:00:00.9", 20, exchange="Y"),
        trade("10:45:00", 40, exchange="Y"),
        trade("11:00:00", None),
    ]
    quotes = [
        quote("10:00:00.2", 9, 11, seq=4),
        quote("10:00:00.2", 9, 11, seq=5, arrival="10:00:02"),
        quote("10:00:00.2", 99, 99, seq=5, arrival="10:00:01"),
        quote("10:50:00", 9, None, seq=6),
        quote("11:00:01", 9, 11, seq=7),
        quote("11:00:01", 9, 11, seq=8, exchange="Z"),
        quote("11:00:01", 9, 11, seq=9, day=PREVIOUS_DAY),
    ]
    write_trades_and_quotes(warehouse, trades, quotes)
    tracker.record(INGESTION, SUCCESS)
    run_analytics(warehouse, tracker)
    assert values(warehouse.analytical.read(), "event_seq_nb", *DERIVED_COLUMNS) == [
        (4, None, None, 8, 1, 3),
        (5, 10, 15, 8, 1, 3),
        (6, 10, 15, 8, 1, None),
        (7, 10, 40, 8, 1, 3),
        (8, None, None, None, None, None),
    ]

    published_files = data_files(warehouse.analytical, DAY)
    run_analytics(warehouse, tracker, PREVIOUS_DAY)
    first_day_df = warehouse.analytical.read([PREVIOUS_DAY])
    assert values(first_day_df, "event_seq_nb", "close_pr") == [(9, None)]
    assert first_day_df.columns == ANALYTICAL_QUOTE.names
    assert data_files(warehouse.analytical, DAY) == published_files


def test_interrupted_backfill_resumes_with_unfinished_dates(three_days):
    # The second date is written, but not yet recorded as finished.
    with inject_failure(Folder, "write_new", after=1):
        backfill(three_days, quotes_per_step=1)
    backfilled_files = data_files(three_days.analytical, PREVIOUS_DAY)

    assert backfill(three_days) == [DAY, NEXT_DAY]
    assert data_files(three_days.analytical, PREVIOUS_DAY) == backfilled_files
    assert values(three_days.analytical.read(), "bid_pr", "close_pr") == [
        (10, None),
        (20, 10),
        (30, 20),
    ]


def test_rerunning_completed_backfill_refreshes_changed_dates(three_days):
    backfill(three_days)
    write_trades_and_quotes(three_days, [trade("10:00:00", 11, day=PREVIOUS_DAY)], [])
    assert backfill(three_days) == [PREVIOUS_DAY, DAY, NEXT_DAY]
    assert values(three_days.analytical.read(), "close_pr") == [None, 11, 20]


def test_nightly_reports_read_and_overwrite_only_required_partitions(spark, three_days):
    def read_report(name, *columns):
        return values(spark.read.parquet(three_days.path(name)), *columns)

    publish_reports(three_days, PREVIOUS_DAY)
    with make_unreadable(three_days.root, f"*/trade_dt={NEXT_DAY}/*.parquet"):
        with make_unreadable(
            three_days.root, f"quotes.parquet/trade_dt={PREVIOUS_DAY}/*.parquet"
        ):
            for _ in range(2):
                publish_reports(three_days, DAY)
    assert read_report("market_sheet", "close_pr", "place") == [(10, None), (20, 1)]

    write_trades_and_quotes(three_days, [trade("10:00:00", 10)], [])
    publish_reports(three_days, DAY, ["top_movers", "daily_close"])
    assert read_report("top_movers") == []
    assert read_report("market_sheet", "close_pr", "high_pr") == [(10, 10), (10, 20)]


def test_daily_reports_match_full_history_filtered_by_date(spark, awkward_dir):
    market_day = MarketDay(Warehouse(spark, awkward_dir), DAY)

    def assert_report_matches(name):
        expected = (
            REPORTS[name](spark, awkward_dir).filter(f"trade_dt = '{DAY}'").toArrow()
        )
        assert expected.num_rows, name
        assert_same_rows(DAILY_REPORTS[name](market_day).toArrow(), expected)

    run_concurrently(spark, assert_report_matches, DAILY_REPORTS)


def test_restored_feeds_preserve_byte_order_marks_and_share_one_directory(
    spark, tmp_path
):
    line = as_csv(trade("10:00:00", 1))
    bom = "\N{BYTE ORDER MARK}"
    raw_lines = [bom + line, line, "", bom + line, bom * 2 + line] * 8
    rows = [
        {
            "source_file": f"csv/{DAY}/{index}{'é' * 230}",
            "line_no": 1,
            "raw_line": raw_line,
        }
        for index, raw_line in enumerate(raw_lines)
    ]
    warehouse_dir = write_tables(tmp_path, csv_lines=rows)
    parsed = values(
        plans.parse_csv_lines(spark, warehouse_dir).drop("source_file", "line_no")
    )
    assert values(plans.normalize_feeds(spark, warehouse_dir)) == parsed
    assert len(list(Path(restore_landing(spark, warehouse_dir)).glob("csv/*"))) == 1


def test_corrected_close_restates_next_day_but_not_later_days(three_days):
    backfill(three_days)
    unaffected_files = data_files(three_days.analytical, NEXT_DAY)
    write_staged_events(
        three_days,
        [
            trade("10:00:00", 11, day=PREVIOUS_DAY),
            quote("12:00:00", 10, 11, day=PREVIOUS_DAY),
        ],
    )
    assert values(
        restate(three_days), "trade_dt", "change", "last_trade_pr", "close_pr"
    ) == [
        (PREVIOUS_DAY, "deleted", 10, None),
        (PREVIOUS_DAY, "inserted", 11, None),
        (DAY, "updated", 20, 11),
    ]
    assert values(three_days.analytical.read(), "close_pr") == [None, 11, 20]
    assert data_files(three_days.analytical, NEXT_DAY) == unaffected_files


def test_affected_dates_require_single_scan_of_staging(spark):
    events = [
        trade("10:00:00", 1, day=PREVIOUS_DAY),
        quote("10:00:00", 1, 2, day=NEXT_DAY),
    ]
    staged_df, read_counter = with_read_counter(
        create_table_df(spark, "staged_events", map(staged, events))
    )
    warehouse = SimpleNamespace(
        spark=spark, staged=SimpleNamespace(read=lambda: staged_df)
    )
    assert dates_affected_by_staging(warehouse) == [PREVIOUS_DAY, DAY, NEXT_DAY]
    assert read_counter.value == len(events)


def test_only_trades_with_valid_dates_affect_next_day(warehouse):
    invalid_dates = [
        "0000-01-01",
        "2024-02-30",
        "2024-3-5",
        "20240305",
        "9999-12-31",
        "N/A",
    ]
    trades = [
        trade(None, None, day=day, symbol=None)
        for day in (*invalid_dates, PREVIOUS_DAY, PREVIOUS_DAY, "", None)
    ]
    ignored_events = [
        trade(None, 1, day="2025-01-01", partition=code) for code in ("B", "t", None)
    ]
    write_staged_events(
        warehouse,
        [*trades, *ignored_events, quote(None, 1, 2, day=NEXT_DAY, rec_type="T")],
    )
    assert dates_affected_by_staging(warehouse) == sorted(
        [*invalid_dates, PREVIOUS_DAY, DAY, NEXT_DAY]
    )


def test_merge_preserves_unmatched_rows_and_recovers_from_failure(three_days):
    trades_table = three_days.events(TRADE)
    unaffected_files = data_files(trades_table, NEXT_DAY)
    write_staged_events(
        three_days,
        [
            trade("10:00:00", 99, day=PREVIOUS_DAY, arrival="10:00:00"),
            trade("10:00:00", 21, arrival="10:00:02"),
            trade("10:00:01", 22),
        ],
    )
    with inject_failure(DatePartitionedTable, "_publish"):
        merge_staged(three_days, three_days.staged.read())
    merge_staged(three_days, three_days.staged.read())
    assert values(trades_table.read(), "trade_pr") == [10, 21, 22, 30]
    assert values(three_days.events(QUOTE).read(), "bid_pr") == [10, 20, 30]
    assert data_files(trades_table, NEXT_DAY) == unaffected_files


def test_compaction_deduplicates_and_leaves_one_file_per_partition(three_days):
    trades_table = three_days.events(TRADE)
    resent_df = create_table_df(
        three_days.spark, "trades", [trade("10:00:00", 21, arrival="10:00:02")] * 4
    )
    resent_df.repartition(4).write.parquet(
        trades_table.path, "append", partitionBy="trade_dt"
    )
    compact(three_days)
    assert values(trades_table.read(), "trade_pr") == [10, 21, 30]
    assert len(list(Path(trades_table.path).rglob("*.parquet"))) == 3


def test_interrupted_compaction_resumes_without_leaving_duplicates(three_days):
    trades_table = three_days.events(TRADE)
    compact(three_days)
    unaffected_files = data_files(trades_table, PREVIOUS_DAY)
    resent_trades = [
        trade("10:00:00", 21, day=day, arrival="10:00:02") for day in (DAY, NEXT_DAY)
    ]
    create_table_df(three_days.spark, "trades", resent_trades).write.parquet(
        trades_table.path, "append", "trade_dt"
    )
    with inject_failure(DatePartitionedTable, "_publish", after=1):
        compact(three_days, rows_per_step=1)
    compacted_files = data_files(trades_table, DAY)

    compact(three_days)
    assert values(trades_table.read(), "trade_pr") == [10, 21, 21]
    assert (data_files(trades_table, PREVIOUS_DAY), data_files(trades_table, DAY)) == (
        unaffected_files,
        compacted_files,
    )
    assert len(list(Path(trades_table.path).rglob("*.parquet"))) == 3


def test_validation_routes_every_row_to_exactly_one_table(warehouse):
    valid_times = {"clock": "10:00:00", "arrival": "10:00:01"}
    write_trades_and_quotes(
        warehouse,
        [trade(trade_pr=10, **valid_times), trade(None, 0, day="N/A")],
        [
            quote(bid=10, ask=10, **valid_times),
            quote(bid=11, ask=10, bid_size=0, **valid_times),
        ],
    )
    report_df = validate(warehouse)
    assert values(warehouse.table("clean_trades").read(), "trade_pr") == [10]
    assert values(warehouse.table("clean_quotes").read(), "bid_pr") == [10]
    assert values(warehouse.table("rejected_events").read(), "rules") == [
        ["bad_date", "null_time", "bad_price"],
        ["bad_size", "crossed"],
    ]
    assert values(report_df.filter("rule = 'crossed'")) == [("Q", DAY, "crossed", 1, 2)]


def test_merging_late_arrivals_preserves_existing_partition_rows(
    three_days, tracker, tmp_path
):
    landing_dir = write_feed_file(
        tmp_path, f"csv/{NEXT_DAY}/X.txt", [as_csv(trade("16:00:00", 25))]
    )
    run_daily(three_days, tracker, landing_dir, merge=True)
    assert values(three_days.events(TRADE).read([DAY]), "trade_pr") == [20, 25]
    assert values(three_days.analytical.read(), "trade_dt", "close_pr") == [
        (DAY, 10),
        (NEXT_DAY, 25),
    ]


def test_archive_preserves_line_numbers_across_input_splits(spark, warehouse, tmp_path):
    lines_by_file = {
        f"csv/{DAY}/X 1+%.txt": ["x" * (index % 7) for index in range(2000)],
        f"csv/{NEXT_DAY}/X.txt": ["again", "", "again"],
    }
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        for name, lines in lines_by_file.items():
            archive_feeds(warehouse, write_feed_file(tmp_path / "landing", name, lines))
    assert values(warehouse.table("csv_lines").read()) == [
        (name, *line)
        for name, lines in lines_by_file.items()
        for line in enumerate(lines, start=1)
    ]


def test_quarantine_stores_each_rejected_line_once(spark, warehouse, landing):
    archive_feeds(
        warehouse, write_feed_file(landing, f"csv/{DAY}/Y.txt", ["garbage"] * 2)
    )
    for _ in range(2):
        quarantine_lines(warehouse, parse_archive(spark, warehouse.root))
    assert values(warehouse.table("rejected_lines").read()) == [
        ("csv", f"csv/{DAY}/X.txt", 4, "", "blank"),
        ("csv", f"csv/{DAY}/Y.txt", 1, "garbage", "malformed"),
        ("csv", f"csv/{DAY}/Y.txt", 2, "garbage", "malformed"),
        ("json", f"json/{DAY}/X.txt", 3, "{cut", "malformed"),
    ]
