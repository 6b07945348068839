"""Test streaming queries with restarts between batches, late data and duplicate rows.

All feed lines here, including the corrupted ones, are synthetic.
"""

import shutil
from dataclasses import replace
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tapeline.jobs.ingestion import run_ingestion
from tapeline.jobs.tracker import JobRefusedError
from tapeline.operators.versions import select_staged_events, select_staged_by_kind
from tapeline.schema import TRADE
from tapeline.sources.tables import Table
from tapeline.sources.warehouse import Warehouse
from tapeline.streaming.board import board_table, start_board
from tapeline.streaming.loading import start_upserts, start_staging
from tapeline.streaming.quotes import ENRICHED_QUOTES, move_alerts
from tapeline.streaming.runner import (
    REPLAY_BATCHES,
    checkpointed_writer,
    replay_as_stream,
)
from tapeline.streaming.trades import MOVING_AVERAGES, TRADE_BARS, TRADING_BURSTS
from tests.support import (
    DAY,
    PREVIOUS_DAY,
    NEXT_DAY,
    SMALL_SPLITS_CONF,
    TABLE_SCHEMAS,
    arrow_table,
    as_csv,
    as_json,
    at,
    with_read_counter,
    data_files,
    write_feed_file,
    create_table_df,
    quote,
    override_spark_conf,
    staged,
    trade,
    make_unreadable,
    values,
)

# Forces every batch to be treated as affecting too many listings to broadcast.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def create_market_events_df(spark, events):
    return select_staged_events(
        create_table_df(spark, "staged_events", map(staged, events))
    )


@pytest.fixture
def send(spark, tmp_path):
    """Provide a helper that adds a Parquet file to the input directory and returns its stream."""
    input_dir, file_ids = tmp_path / "input", count()
    input_dir.mkdir()

    def append_rows(table_name, rows):
        pq.write_table(
            arrow_table(table_name, rows), input_dir / f"{next(file_ids)}.parquet"
        )
        return Table(spark, str(input_dir), TABLE_SCHEMAS[table_name]).read_stream()

    return append_rows


@pytest.fixture
def follow(warehouse):
    """Provide a helper that resumes a view, processes all available input and reads its table."""

    def process_available(view, stream_df):
        view.follow(stream_df, warehouse).awaitTermination()
        return view.table(warehouse).read()

    return process_available


def test_each_feed_line_is_staged_exactly_once(warehouse, tracker, tmp_path):
    event = trade("10:00:00", 1)
    landing_dir = write_feed_file(
        tmp_path / "landing", f"csv/{DAY}/X.txt", [as_csv(event), "garbage"]
    )
    start_staging(warehouse, landing_dir).awaitTermination()
    write_feed_file(landing_dir, f"csv/{DAY}/X-retry.txt", [as_csv(event)])
    write_feed_file(
        landing_dir, f"json/{DAY}/Y.txt", [as_json(quote("10:00:00", 1, 2))]
    )
    for _ in range(2):
        start_staging(warehouse, landing_dir).awaitTermination()

    with pytest.raises(JobRefusedError, match="staged continuously"):
        run_ingestion(warehouse, tracker, landing_dir)
    assert values(warehouse.staged.read(), "partition", "raw_line") == [
        ("B", "garbage"),
        ("Q", None),
        ("T", None),
        ("T", None),
    ]


def test_upsert_ignores_late_arriving_older_version(warehouse, send):
    batches = [
        [
            trade("10:00:00", 2, arrival="10:00:02"),
            trade("11:00:00", 5, arrival="11:00:01"),
        ],
        [
            trade("10:00:00", 9, arrival="10:00:01"),
            trade("11:00:00", 6, arrival="18:00:00"),
        ],
    ]
    for events in batches:
        start_upserts(
            warehouse, send("staged_events", map(staged, events))
        ).awaitTermination()
    assert values(warehouse.events(TRADE).read(), "trade_pr") == [2, 6]


def test_board_state_persists_across_restart(warehouse, send):
    for events in (
        [quote("10:00:00", 5, 6)],
        [quote("09:00:00", 1, 2), trade("09:00:00", 3)],
    ):
        start_board(
            warehouse, send("staged_events", map(staged, events))
        ).awaitTermination()
    assert values(board_table(warehouse).read(), "bid_pr", "last_trade_pr") == [(5, 3)]


def test_correction_updates_or_deletes_bar(send, follow):
    originals = [
        trade("10:00:10", 5),
        trade("10:00:20", 9),
        trade("11:00:00", 7),
        trade("12:00:00", 8),
        trade("10:00:00", 3, day=PREVIOUS_DAY),
    ]
    corrections = [
        trade("10:00:20", 4, arrival="17:00:00"),
        trade("11:00:00", 0, arrival="17:00:00"),
        trade("10:00:00", None, day=PREVIOUS_DAY, arrival="17:00:00"),
    ]
    assert follow(TRADE_BARS, send("trades", originals)).count() == 4
    bars_df = follow(TRADE_BARS, send("trades", corrections))
    assert values(
        bars_df, "bar_start", "open_pr", "high_pr", "close_pr", "trade_count"
    ) == [
        (at("10:00:00"), 5, 5, 4, 2),
        (at("12:00:00"), 8, 8, 8, 1),
    ]


def test_late_trade_updates_six_windows_and_duplicate_is_ignored(
    warehouse, send, follow
):
    initial_trades = [
        trade("10:00:00", 10),
        trade("10:50:00", 50),
        trade("10:00:00", 1, day=PREVIOUS_DAY),
    ]
    follow(MOVING_AVERAGES, send("trades", initial_trades))
    previous_day_files = data_files(MOVING_AVERAGES.table(warehouse), PREVIOUS_DAY)
    averages_df = follow(
        MOVING_AVERAGES, send("trades", [trade("10:25:00", 20), initial_trades[0]])
    )
    windows = values(
        averages_df.filter(averages_df.trade_dt == DAY), "window_start", "mov_avg_pr"
    )
    assert [mean for _, mean in windows] == [*[10] * 5, 15, *[20] * 4, 35, *[50] * 5]
    assert (
        data_files(MOVING_AVERAGES.table(warehouse), PREVIOUS_DAY) == previous_day_files
    )


def test_late_trade_merges_two_bursts(send, follow):
    initial_df = follow(
        TRADING_BURSTS, send("trades", [trade("10:00:00", 1), trade("10:02:00", 3)])
    )
    assert values(initial_df, "trade_count") == [1, 1]
    late_trades = [trade("10:01:00", 2), trade("10:03:00.000001", 4)]
    merged_df = follow(TRADING_BURSTS, send("trades", late_trades))
    assert values(merged_df, "low_pr", "high_pr", "trade_count") == [
        (1, 3, 3),
        (4, 4, 1),
    ]


def test_late_trade_updates_quotes_in_next_30_minutes(send, follow):
    times = ["10:28:59", "10:29:00", "10:59:00", "10:59:00.000001"]
    for events in (
        [trade("09:59:00", 5), *(quote(time, 1, 2) for time in times)],
        [trade("10:29:00", 7)],
    ):
        stream_df = select_staged_events(send("staged_events", map(staged, events)))
        quotes_df = follow(ENRICHED_QUOTES, stream_df)
    assert [
        last_price for _, last_price in values(quotes_df, "event_tm", "last_trade_pr")
    ] == [5, 7, 7, None]


def test_batch_replay_is_idempotent(spark, warehouse):
    warehouse.events(TRADE).replace_dates(
        create_table_df(spark, "trades", [trade("16:00:00", 100, day=PREVIOUS_DAY)])
    )
    alerts = move_alerts(warehouse.events(TRADE))
    batches = [
        [quote("10:00:00", 102, 103), quote("10:00:01", "101.9999", 103)],
        [quote("09:00:00", 102, 103), quote("11:00:00", 97, 98)],
    ]
    for batch_id in (0, 1, 1):
        alerts.apply(
            warehouse, create_table_df(spark, "quotes", batches[batch_id]), batch_id
        )
    assert values(
        alerts.table(warehouse).read(), "direction", "first_tm", "quote_count"
    ) == [
        ("down", at("11:00:00"), 1),
        ("up", at("09:00:00"), 2),
    ]


def test_alerts_use_new_and_corrected_close_prices_without_restart(spark, warehouse):
    trades_table = warehouse.events(TRADE)
    trades_table.create()
    alerts = move_alerts(trades_table)
    for batch_id, close_price in enumerate([None, 100, 110]):
        if close_price:
            trades_table.replace_dates(
                create_table_df(
                    spark, "trades", [trade("16:00:00", close_price, day=PREVIOUS_DAY)]
                )
            )
        alerts.apply(
            warehouse,
            create_table_df(spark, "quotes", [quote("10:00:00", 105, 106)]),
            batch_id,
        )
    actual = values(
        alerts.table(warehouse).read(), "direction", "close_pr", "quote_count"
    )
    assert actual == [("down", 110, 1), ("up", 100, 1)]


@pytest.mark.parametrize("view", [TRADE_BARS, MOVING_AVERAGES, ENRICHED_QUOTES, None])
def test_late_row_does_not_read_or_rewrite_unaffected_hour_partitions(
    spark, warehouse, send, view
):
    def process_events(events):
        stream_df = send("staged_events", map(staged, events))
        if view is None:
            start_upserts(warehouse, stream_df).awaitTermination()
        else:
            view.follow(select_view_input(stream_df), warehouse).awaitTermination()

    def select_view_input(staged_df):
        if view is ENRICHED_QUOTES:
            return select_staged_events(staged_df)
        return select_staged_by_kind(staged_df, TRADE)

    initial_events = [trade("09:10:00", 1), trade("11:40:00", 2), trade("14:40:00", 3)]
    initial_events += [
        quote(time, 1, 2) for time in ("09:20:00", "12:05:00", "14:50:00")
    ]
    late_trade = trade("11:59:00", 4)
    process_events(initial_events)
    with make_unreadable(warehouse.root, "**/hour=*[94]/**/*.parquet"):
        process_events([late_trade])

    all_events_df = select_view_input(
        create_table_df(
            spark, "staged_events", map(staged, [*initial_events, late_trade])
        )
    )
    if view is None:
        assert values(warehouse.events(TRADE).read()) == values(all_events_df)
    else:
        expected = values(view.compute(all_events_df), *view.schema.names)
        assert values(view.table(warehouse).read()) == expected


def test_non_broadcast_batch_is_scanned_twice_without_reading_replaced_results(
    spark, warehouse
):
    initial_quotes = [
        quote(time, 1, 2, symbol=symbol)
        for time in ("10:10:00", "10:34:00")
        for symbol in "AB"
    ]
    ENRICHED_QUOTES.apply(
        warehouse,
        create_market_events_df(spark, [*initial_quotes, quote("14:10:00", 1, 2)]),
        0,
    )
    table = ENRICHED_QUOTES.table(warehouse)
    (replaced_file,) = Path(table.path).glob("*/hour=10/*.parquet")
    # Deliberately not a Parquet file.
    replaced_file.write_text("made up")

    batch_df, read_counter = with_read_counter(
        create_market_events_df(spark, [trade("10:05:00", 7, symbol="A")])
    )
    with override_spark_conf(spark, NO_BROADCAST_CONF), make_unreadable(
        warehouse.root, "**/hour=14/**/*.parquet"
    ):
        ENRICHED_QUOTES.apply(warehouse, batch_df, 1)
    assert read_counter.value == 2
    actual = values(table.read(), "symbol", "last_trade_pr")
    assert actual == [("A", 7), ("A", 7), ("AAA", None), ("B", None), ("B", None)]


def test_broadcast_batch_recomputes_only_affected_listings(spark, warehouse):
    def spy_compute(events_df):
        computed_symbols.append(set(values(events_df, "symbol")))
        return ENRICHED_QUOTES.compute(events_df)

    view = replace(ENRICHED_QUOTES, compute=spy_compute)
    computed_symbols = []
    for batch_id, symbols in enumerate(["AB", "A"]):
        quotes = [quote("10:00:00", 1, 2, symbol=symbol) for symbol in symbols]
        view.apply(warehouse, create_market_events_df(spark, quotes), batch_id)
    assert computed_symbols == [{"A", "B"}, {"A"}]


@pytest.mark.parametrize(
    "changes", [{}, NO_BROADCAST_CONF | SMALL_SPLITS_CONF], ids=["narrow", "wide"]
)
def test_edge_case_rows_produce_same_quotes_with_and_without_broadcast(
    spark, warehouse, changes
):
    null_listing = {"symbol": None, "exchange": None}
    batches = [
        [
            trade("09:45:00", 3, symbol="B"),
            quote("10:10:00", 1, 2, seq=1, symbol="B"),
            quote("10:40:00", 1, 2, seq=2, **null_listing),
            quote("11:40:00", 1, 2, seq=3, symbol=""),
            trade(at("09:50:00", PREVIOUS_DAY), 4),
            quote(at("10:10:00", PREVIOUS_DAY), 1, 2, seq=4),
            quote(at("00:05:00", NEXT_DAY), 1, 2, seq=5),
        ],
        [
            trade("10:35:00", 5, **null_listing),
            trade("23:50:00", 6),
            *[quote("10:20:00", 1, 2, seq=6)] * 20,
        ],
        [quote(None, 1, 2, seq=7), quote(at("10:00:00"), 1, 2, seq=8, day=None)],
        [],
    ]
    with override_spark_conf(spark, changes):
        for batch_id, events in enumerate(batches):
            ENRICHED_QUOTES.apply(
                warehouse, create_market_events_df(spark, events), batch_id
            )
    actual = values(
        ENRICHED_QUOTES.table(warehouse).read(), "event_seq_nb", "last_trade_pr"
    )
    assert actual == [(1, 3), (2, 5), (3, None), (4, 4), (5, 6), (6, None)]


def test_batch_replay_rebuilds_missing_output_partition(spark, warehouse):
    second_batch_df = create_table_df(spark, "trades", [trade("11:00:00", 2)])
    TRADE_BARS.apply(
        warehouse, create_table_df(spark, "trades", [trade("10:00:00", 1)]), 0
    )
    TRADE_BARS.apply(warehouse, second_batch_df, 1)
    table = TRADE_BARS.table(warehouse)
    # Simulate a crash between deleting the old partition and moving the new one into place.
    shutil.rmtree(Path(table.path, f"trade_dt={DAY}"))
    TRADE_BARS.apply(warehouse, second_batch_df, 1)
    assert values(table.read(), "close_pr") == [1, 2]


def test_replay_delivers_all_rows_in_multiple_batches(spark, warehouse, awkward_dir):
    trades_table = Warehouse(spark, awkward_dir).events(TRADE)
    batch_sizes = []
    writer = checkpointed_writer(
        replay_as_stream(trades_table), warehouse, "counting", every=None
    )
    writer.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    ).start().awaitTermination()
    assert len(batch_sizes) >= REPLAY_BATCHES
    assert sum(batch_sizes) == trades_table.read().count()
