"""Boundary-condition tests that compare reports with hand-computed results.

All feed lines, including the corrupted ones, are synthetic.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from math import log, sqrt

import pytest

from tapeline.catalog import REPORTS
from tests.support import (
    DAY,
    PREVIOUS_DAY,
    NEXT_DAY,
    as_csv,
    as_json,
    at,
    quote,
    staged,
    trade,
    values,
    write_tables,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


@pytest.fixture
def report(spark, tmp_path):
    """Return a report runner that collects the named columns, sorted, with times as strings."""

    def run_report(name, columns, **tables):
        df = REPORTS[name](spark, write_tables(tmp_path, **tables)).select(
            *columns.split()
        )
        return [
            tuple(
                str(cell.time()) if isinstance(cell, datetime) else cell for cell in row
            )
            for row in values(df)
        ]

    return run_report


def make_raw_line_rows(source_file, *lines):
    numbered_lines = enumerate(lines, 1)
    return [
        {"source_file": source_file, "line_no": n, "raw_line": text}
        for n, text in numbered_lines
    ]


def test_merged_tape_puts_null_times_first_and_trades_before_quotes(report):
    trades = [trade("10:00:00", 0), trade(None, 5), trade("10:00:01", None)]
    quotes = [
        quote("10:00:00", 1, 2),
        quote("10:00:02", None, 3),
        quote("10:00:02", None, 3),
    ]
    columns = "tape_pos rec_type last_trade_pr last_bid_pr last_ask_pr"
    assert report("merged_tape", columns, trades=trades, quotes=quotes) == [
        (1, "T", 5, None, None),
        (2, "T", 0, None, None),
        (3, "Q", 0, 1, 2),
        (4, "T", 0, 1, 2),
        (5, "Q", 0, 1, 3),
        (6, "Q", 0, 1, 3),
    ]


def test_last_trade_matches_on_equal_timestamp_and_sequence_number(report):
    trades = [trade(None, 1), trade("10:00:00", 2, seq=5), trade("10:00:00", 3, seq=5)]
    trades += [trade("10:00:01", None), trade("10:00:01", 9, exchange="Y")]
    sort_keys = [
        (None, 0),
        (None, 1),
        ("10:00:00", 4),
        ("10:00:00", 5),
        ("10:00:02", 6),
    ]
    quotes = [quote(time, 1, 2, seq=seq) for time, seq in sort_keys]
    columns = "event_seq_nb last_trade_pr trade_age_us"
    assert report("quote_last_trade", columns, trades=trades, quotes=quotes) == [
        (0, None, None),
        (1, 1, None),
        (4, 1, None),
        (5, 3, 0),
        (6, 3, 2 * MICROS_PER_SECOND),
    ]


def test_daily_close_uses_last_trade_regardless_of_price(report):
    trades = [
        trade("16:30:00", 9),
        trade("16:30:00", None, seq=2),
        trade(None, 7, seq=3),
    ]
    trades += [trade(None, price, exchange="Y") for price in (-1, 0)]
    assert report("daily_close", "exchange close_pr", trades=trades) == [
        ("X", None),
        ("Y", 0),
    ]


def test_quote_moves_use_last_positive_close(report):
    trades = [
        trade("16:00:00", 8, day="2024-02-20"),
        trade("16:00:00", 0, day=PREVIOUS_DAY),
    ]
    trades.append(trade("09:30:00", 9))
    quotes = [quote("10:00:00", 10, None), quote(None, 10, 11, day="20240301")]
    columns = "close_dt bid_pr_mv ask_pr_mv"
    actual = report("quote_moves_last_session", columns, trades=trades, quotes=quotes)
    assert actual == [(None, None, None), ("2024-02-20", 2, None)]


def test_point_in_time_reports_include_arrivals_at_cutoff(report):
    trades = [
        trade("15:00:00", 1, arrival="16:15:00"),
        trade("15:00:01", 2, arrival="16:15:00.000001"),
        trade("15:00:02", 3),
    ]
    columns = "known_close_pr final_close_pr late_rows restated"
    assert report("close_as_known", columns, staged_events=map(staged, trades)) == [
        (1, 3, 2, True)
    ]

    trades.append(trade("16:00:00", 7, day=PREVIOUS_DAY, arrival=at("16:15:00")))
    quotes = [quote("15:30:00", 8, 9, arrival="16:15:00"), quote("15:31:00", 1, 2)]
    columns = "last_trade_pr bid_pr_mv"
    assert report(
        "quote_analytics_as_known", columns, trades=trades, quotes=quotes
    ) == [(1, 1)]


def test_coverage_distinguishes_missing_from_invalid_prices(report):
    trades = [
        trade("16:00:00", 0, day=PREVIOUS_DAY),
        trade("10:00:00", 0),
        trade("11:00:00", "0.0001"),
    ]
    quotes = [quote(f"{hour}:30:00", 1, 2) for hour in ("09", "10", "11")]
    quotes.append(quote("12:00:00", 1, 2, symbol="B"))
    columns = "quote_count no_last_trade bad_last_trade no_close bad_close"
    assert report("analytics_coverage", columns, trades=trades, quotes=quotes) == [
        (4, 2, 1, 1, 3)
    ]


def test_backtest_trades_one_quote_after_signal_and_ends_flat(report):
    arrival_kwargs = {"arrival": "16:00:00"}
    ticks = [("09:59:00", 10), ("09:59:30", 12), ("10:01:30", 2)]
    trades = [trade(time, price, **arrival_kwargs) for time, price in ticks]
    bids = [9, 10, 14, 7, 5]
    quotes = [
        quote(f"10:0{n}:00", bid, bid + 1, **arrival_kwargs)
        for n, bid in enumerate(bids)
    ]
    # The strategy buys 1 at 11, sells 2 at 7 and buys 1 at 6. Equity curve: 0, -0.5, 3.5, -4.5, -3.
    columns = "quote_count shares_traded profit max_drawdown"
    actual = report("moving_average_backtest", columns, trades=trades, quotes=quotes)
    assert actual == [(5, 4, -3, 8)]


def test_job_start_decision_uses_last_written_status(report):
    def make_status_row(job, status, time="17:00:00", **extra_fields):
        return {
            "job_id": f"{job}_{DAY}",
            "status": status,
            "updated_time": at(time),
            **extra_fields,
        }

    stored = [
        make_status_row("data_ingestion", "running"),
        make_status_row("x_analytical_etl", "running"),
    ]
    stored += [
        make_status_row("y_data_ingestion", "Success"),
        make_status_row("other", "running"),
    ]
    changes = [make_status_row("data_ingestion", "failed", change_id=1)]
    changes.append(
        make_status_row("data_ingestion", "success", "14:00:00", change_id=2)
    )
    tables = {"job_status": stored, "job_status_changes": changes}
    assert report("job_start_gate", "prefix job status decision", **tables) == [
        ("", "analytical_etl", None, "start"),
        ("", "data_ingestion", "success", "start"),
        ("x_", "analytical_etl", "running", "already_running"),
        ("x_", "data_ingestion", None, "start"),
        ("y_", "analytical_etl", None, "needs_ingestion"),
        ("y_", "data_ingestion", "Success", "start"),
    ]


def test_only_valid_dates_with_trades_and_quotes_are_runnable(report):
    trades = [trade(None, 1, day=day) for day in (PREVIOUS_DAY, DAY, DAY, "2024-02-30")]
    quotes = [quote(None, 1, 2, day=day, symbol="aaa") for day in (DAY, "2024-02-30")]
    assert report("trade_date_inventory", "*", trades=trades, quotes=quotes) == [
        (PREVIOUS_DAY, 1, 0, 1, True, "2024-02-28", False, False),
        ("2024-02-30", 1, 1, 2, False, None, False, False),
        (DAY, 2, 1, 2, True, PREVIOUS_DAY, True, True),
    ]


def test_activity_rollup_deduplicates_event_versions(report):
    trades = [trade(None, 1), trade(None, 2)]
    quotes = [quote(None, 1, 2), quote(None, 1, 2, symbol="", exchange="Y")]
    assert report("activity_rollup", "*", trades=trades, quotes=quotes) == [
        ("date", DAY, None, 1, 2, 2, 2.0),
        ("date_exchange", DAY, "X", 1, 1, 1, 1.0),
        ("date_exchange", DAY, "Y", 0, 1, 1, None),
        ("exchange", None, "X", 1, 1, 1, 1.0),
        ("exchange", None, "Y", 0, 1, 1, None),
        ("total", None, None, 1, 2, 2, 2.0),
    ]


def test_listing_missed_days_count_only_exchange_trading_days(report):
    trades = [trade(None, 1, day=day) for day in ("2024-02-20", NEXT_DAY)]
    trades.append(trade(None, 1, symbol="aaa"))
    columns = "symbol active_days missed_days usual_symbol"
    actual = report("listing_directory", columns, trades=trades)
    assert actual == [("AAA", 2, 1, "AAA"), ("aaa", 1, 0, "AAA")]


def test_versions_are_numbered_by_arrival_and_then_by_price(report):
    versions = [(None, 5), ("10:00:01", 5), ("10:00:01", 5), ("10:00:01", 6)]
    events = [
        staged(trade("10:00:00", price, arrival=time)) for time, price in versions
    ]
    columns = "version_nb valid_to is_current kind"
    assert report("correction_history", columns, staged_events=events) == [
        (1, "10:00:01", False, "original"),
        (2, "10:00:01", False, "resend"),
        (3, None, True, "correction"),
    ]


def test_reconciliation_compares_latest_prices_and_ignores_arrival_times(report):
    stored = [trade(None, None), trade(None, 1, seq=2), trade(None, 1, seq=3)]
    incoming = [
        trade(None, None, arrival="10:00:00"),
        trade(None, 1, seq=2),
        trade(None, 2, seq=2),
    ]
    incoming += [trade(None, 1, seq=4), trade(None, 1, seq=5)]
    actual = report(
        "reconcile_staged_stored",
        "*",
        trades=stored,
        staged_events=map(staged, incoming),
    )
    assert actual == [("T", DAY, "X", 1, 1, 2, 1)]


def test_sequence_gaps_handle_sizes_from_one_to_beyond_int32(report):
    trades = [trade(None, 1, seq=seq) for seq in (-(2**31), 5, 5, 6, 8)]
    columns = "first_missing last_missing missing_count"
    actual = report(
        "sequence_gaps", columns, trades=trades, quotes=[quote(None, 1, 2, seq=7)]
    )
    assert actual == [(1 - 2**31, 4, 2**31 + 4), (7, 7, 1)]


def test_gap_of_exactly_five_minutes_is_not_an_outage(report):
    times = ["09:29:59", "09:35:00", "09:40:00.000001", "15:55:00", "16:10:00", None]
    actual = report(
        "exchange_outages", "silent_from silent_to", trades=[trade(t, 1) for t in times]
    )
    assert actual == [("09:35:00", "09:40:00.000001"), ("09:40:00.000001", "15:55:00")]


def test_latency_percentiles_use_nearest_rank_of_first_arrivals(report):
    arrivals = {
        delay: at("10:00:00") + timedelta(microseconds=delay) for delay in range(-1, 19)
    }
    trades = [
        trade("10:00:00", 1, seq=seq, arrival=time) for seq, time in arrivals.items()
    ]
    trades += [trade("10:00:00", 2, arrival="17:00:00"), trade("10:00:00", 1, seq=99)]
    assert report("arrival_latency", "*", trades=trades) == [
        (DAY, "X", "T", 20, 8, 17, 18, 18, 1)
    ]


def test_lateness_thresholds_are_exclusive(report):
    trades = [trade(time, 1, arrival="12:00:00") for time in ("11:00:00", "09:00:00")]
    late_event_times = [
        "11:00:00",
        "10:59:59",
        "10:59:00",
        "10:30:00",
        "10:29:59.999999",
    ]
    trades += [trade(time, 1, arrival="12:00:01") for time in late_event_times]
    actual = report("out_of_order_arrivals", "*", trades=trades)
    assert actual == [(DAY, "X", 7, 4, 3, 2, 1, 1800 * MICROS_PER_SECOND + 1)]


def test_peak_rate_excludes_message_at_window_start(report):
    arrivals = [
        "10:00:00",
        "10:00:01",
        "10:01:00",
        "10:01:00.999999",
        "11:00:00",
        "11:00:00",
        None,
    ]
    trades = [trade(None, 1, arrival=time) for time in arrivals]
    actual = report(
        "peak_message_rates", "window_s peak_count peak_end_tm", trades=trades
    )
    assert actual == [(1, 2, "10:01:00.999999"), (60, 3, "10:01:00.999999")]


def test_feed_file_reports(report):
    first, second = (
        trade("10:00:00", 5, seq=seq, arrival="10:00:01") for seq in (1, 2)
    )
    corrected = trade("10:00:00", 0, seq=2, arrival="10:00:02")
    malformed_line = as_csv(first).replace(",", ";")
    tables = {
        "csv_lines": make_raw_line_rows(
            f"csv/{DAY}/a", as_csv(first), as_csv(second), "", ""
        )
        + make_raw_line_rows(
            f"csv/{NEXT_DAY}/b",
            "",
            malformed_line,
            as_csv(corrected),
            as_csv(quote(None, 1, 2)),
        ),
        "json_lines": make_raw_line_rows(
            f"json/{DAY}/c", as_json(first), as_json(second), ""
        ),
    }
    assert report("feed_file_quality", "*", **tables) == [
        ("csv", f"csv/{DAY}/a", 4, 2, 0, 2, 0, 0, 1),
        ("csv", f"csv/{NEXT_DAY}/b", 4, 1, 1, 2, 1, 1, 1),
        ("json", f"json/{DAY}/c", 3, 2, 0, 1, 0, 0, 0),
    ]
    conflicts = report(
        "cross_feed_conflicts", "event_seq_nb csv_rows json_rows agree", **tables
    )
    assert conflicts == [(1, 1, 1, True), (2, 2, 1, False)]
    deliveries = report(
        "late_deliveries", "days_late line_count new_events known_events", **tables
    )
    assert deliveries == [(0, 4, 2, 0), (1, 2, 1, 1)]
    repaired = report("repair_bad_lines", "line_no repairs repaired_line", **tables)
    assert repaired == [(2, "semicolons", as_csv(first))]


def test_ohlc_bar_includes_start_and_excludes_end(report):
    trades = [trade("10:04:00", 3), trade("10:04:00", 2), trade("10:04:59.999999", 1)]
    trades += [trade("10:05:00", 9), trade("10:05:01", 0)]
    columns = "bar_minutes bar_start open_pr high_pr low_pr close_pr trade_count"
    assert report("ohlc_bars", columns, trades=trades) == [
        (1, "10:04:00", 2, 3, 1, 1, 3),
        (1, "10:05:00", 9, 9, 9, 9, 1),
        (5, "10:00:00", 2, 3, 1, 1, 3),
        (5, "10:05:00", 9, 9, 9, 9, 1),
        (30, "10:00:00", 2, 9, 1, 9, 4),
    ]


def test_minute_grid_interval_includes_end_and_excludes_start(report):
    trades = [trade("09:29:00", 1), trade("09:31:00", 2), trade("09:31:00.000001", 3)]
    grid = report(
        "minute_price_grid", "grid_tm last_trade_pr trade_count", trades=trades
    )
    assert grid[:3] == [("09:30:00", 1, 0), ("09:31:00", 2, 1), ("09:32:00", 3, 1)]
    assert (len(grid), grid[-1]) == (391, ("16:00:00", 3, 0))


def test_average_close_spans_five_sessions_regardless_of_date_gaps(report):
    trades = [
        trade("10:00:00", 2**month, day=f"2024-0{month}-01") for month in range(1, 7)
    ]
    summaries = report(
        "daily_price_summary", "prev_dt change_pr avg_close_5", trades=trades
    )
    assert (summaries[0], summaries[-1]) == (
        (None, None, 2),
        ("2024-05-01", 32, Decimal("24.8")),
    )


def test_top_movers_break_ties_by_symbol_and_limit_to_ten(report):
    closes = dict.fromkeys("ABCDEFGHIJK", 11) | {"flat": 10, "fell": 9}
    trades = [
        trade("16:00:00", 10, day=PREVIOUS_DAY, symbol=symbol) for symbol in closes
    ]
    trades += [
        trade("16:00:00", close, symbol=symbol) for symbol, close in closes.items()
    ]
    trades += [
        trade("16:00:00", 1, day="2024-02-28", symbol=""),
        trade("16:00:00", 9, symbol=""),
    ]
    assert report("top_movers", "direction place symbol", trades=trades) == [
        ("down", 1, "fell"),
        *(("up", rank, symbol) for rank, symbol in enumerate("ABCDEFGHIJ", 1)),
    ]


def test_quote_moving_average_bounds_are_inclusive_to_the_microsecond(report):
    ticks = {
        "09:59:59.999999": 99,
        "10:00:00": -1,
        "10:30:00": 4,
        "10:30:00.000001": 99,
    }
    trades = [trade(time, price, seq=9, exchange="Y") for time, price in ticks.items()]
    tables = {
        "trades": trades,
        "quotes": [quote("10:30:00", 1, 2), quote(None, 1, 2)] * 2,
    }
    actual = report("quote_time_moving_average", "trade_count mov_avg_pr", **tables)
    assert actual == [(0, None), (2, Decimal("1.5"))]


def test_crossovers_ignore_initial_direction_and_equal_averages(report):
    ticks = {"10:00:00": 10, "10:05:00": 4, "10:05:01": 22, "10:10:02": 4}
    trades = [trade(time, price) for time, price in ticks.items()]
    actual = report("moving_average_crossovers", "*", trades=trades)
    assert actual == [(DAY, "AAA", "10:10:02", "down", 4, 10)]


def test_move_of_exactly_five_percent_is_not_a_spike(report):
    next_ticks = {"at": ("10:30:00.9", 105), "over": ("10:30:00.9", "105.0001")}
    next_ticks |= {"too_late": ("10:30:01", 200), "same_second": ("10:00:00.9", 200)}
    trades = [trade("10:00:00", 100, symbol=symbol) for symbol in next_ticks]
    trades += [trade(*tick, symbol=symbol) for symbol, tick in next_ticks.items()]
    assert report("price_spike_alerts", "symbol base_pr", trades=trades) == [
        ("over", 100)
    ]


def test_volatility_uses_close_to_close_returns_of_traded_intervals(report):
    ticks = {"10:00:00": 99, "10:04:59.999999": 4, "10:05:00": 8, "15:00:00": 2}
    trades = [trade(time, price) for time, price in ticks.items()]
    (actual,) = report("realized_volatility", "*", trades=trades)
    assert actual[2:] == pytest.approx((2, sqrt(5) * log(2), log(4)))


def test_max_drawdown_picks_earliest_on_tie(report):
    trades = [
        trade(f"10:0{n}:00", price) for n, price in enumerate([5, 5, 3, 4, 5, 6, 4])
    ]
    trades.append(trade("10:00:00", 1, symbol="flat"))
    assert report("intraday_drawdown", "*", trades=trades) == [
        (DAY, "AAA", 2, 5, "10:00:00", "10:02:00", "10:04:00"),
        (DAY, "flat", 0, None, None, None, None),
    ]


def test_cancelled_trade_adds_no_volume(report):
    ticks = [
        ("10:29:59.999999", 1, 1),
        ("10:30:00", 2, 2),
        ("11:00:00", 9, 100),
        (None, 9, 100),
    ]
    trades = [trade(time, price, trade_size=size) for time, price, size in ticks] * 2
    trades.append(trade("11:00:00", 9, trade_size=0, arrival="12:00:00"))
    columns = "level bar_start trade_count volume turnover vwap_pr"
    assert report("volume_weighted_price", columns, sized_trades=trades) == [
        ("day", None, 2, 3, 5, Decimal("1.66666667")),
        ("interval", "10:00:00", 1, 1, 1, 1),
        ("interval", "10:30:00", 1, 2, 4, 2),
    ]


def test_exactly_seventy_percent_of_volume_completes_value_area(report):
    sizes_by_symbol = {
        "exact": [30, 40, 30],
        "greater": [22, 50, 28],
        "short": [31, 38, 31],
    }
    trades = [
        trade("10:00:00", level, seq=level, symbol=symbol, trade_size=size)
        for symbol, sizes in sizes_by_symbol.items()
        for level, size in enumerate(sizes, 1)
    ]
    columns = "symbol peak_pr area_low_pr area_high_pr area_volume"
    assert report("volume_value_area", columns, sized_trades=trades) == [
        ("exact", 2, 1, 2, 70),
        ("greater", 2, 2, 3, 78),
        ("short", 2, 1, 3, 100),
    ]


def test_prevailing_quote_strictly_precedes_trade(report):
    ticks = {"10:00:00": 12, "10:00:01": 10, "10:00:02": 10, "10:00:03": "10.0001"}
    trades = [trade(time, price) for time, price in ticks.items()]
    quotes = [quote("10:00:00", 9, 11), quote("10:00:01", 30, 20)]
    columns = "event_tm bid_pr side"
    assert report("trade_prevailing_quote", columns, trades=trades, quotes=quotes) == [
        ("10:00:00", None, "unknown"),
        ("10:00:01", 9, "sell"),
        ("10:00:02", 9, "sell"),
        ("10:00:03", 9, "buy"),
    ]


def test_realized_spread_uses_quote_exactly_five_minutes_later(report):
    bids = {"09:59:00": 9, "10:00:00": 50, "10:05:00": 10, "10:05:00.000001": 70}
    quotes = [quote(time, bid, bid + 2) for time, bid in bids.items()]
    trades = [trade("09:59:00", 99), trade("10:00:00", 13)]
    actual = report("execution_spreads", "*", trades=trades, quotes=quotes)
    assert actual == [(DAY, "AAA", "X", 1, 6, 4, 2)]


def test_time_weighted_spread_counts_only_session_time(report):
    quotes = [quote("08:00:00", 1, 14, -5, 13), quote("10:00:00", 1, 99)]
    quotes += [quote("10:00:00", 1, 1, 0, 0, seq=2), quote("16:00:00", 1, 99)]
    actual = report(
        "time_weighted_spread", "quoted_us avg_spread avg_depth", quotes=quotes
    )
    assert actual == [(6.5 * MICROS_PER_HOUR, pytest.approx(1), pytest.approx(1))]


def test_order_flow_at_unchanged_rising_and_falling_prices(report):
    quotes = [quote("10:00:00", 5, 6, 10, 20), quote("10:04:59.999999", 5, 6, 13, 21)]
    quotes += [quote("10:05:00", 6, 7, 100, 200), quote("10:06:00", 9, 9, -1, 1)]
    quotes.append(quote("10:10:00", 5, 6, 1000, 2000))
    assert report(
        "order_flow_imbalance", "bar_start imbalance mid_change", quotes=quotes
    ) == [
        ("10:00:00", 2, 0),
        ("10:05:00", 121, 1),
        ("10:10:00", -2100, -1),
    ]


def test_consolidated_book_handles_tied_locked_and_crossed_quotes(report):
    exchange_y_prices = {
        "10:00:00": (5, 7),
        "11:00:00": (6, 7),
        "12:00:00": (8, 9),
        "13:00:00": (4, 6),
    }
    quotes = [quote("09:00:00", 5, 6), quote("15:00:00", 1, 4)]
    quotes += [
        quote(time, *bid_ask, 7, 7, exchange="Y")
        for time, bid_ask in exchange_y_prices.items()
    ]
    columns = "event_tm best_bid_pr best_bid_size best_ask_pr best_ask_size"
    assert report("best_bid_offer", columns, quotes=quotes * 2) == [
        ("09:00:00", 5, 100, 6, 100),
        ("10:00:00", 5, 107, 6, 100),
        ("11:00:00", 6, 7, 6, 100),
        ("12:00:00", 8, 7, 6, 100),
        ("13:00:00", 5, 100, 6, 107),
        ("15:00:00", 4, 7, 4, 100),
    ]
    assert report("crossed_market_episodes", "*", quotes=quotes) == [
        (DAY, "AAA", "11:00:00", "13:00:00", 2, 2),
        (DAY, "AAA", "15:00:00", None, 1, 0),
    ]
    assert report("exchange_time_at_best", "*", quotes=quotes) == [
        (
            DAY,
            "AAA",
            "X",
            6.5 * MICROS_PER_HOUR,
            3.5 * MICROS_PER_HOUR,
            6.5 * MICROS_PER_HOUR,
            3.5 * MICROS_PER_HOUR,
        ),
        (
            DAY,
            "AAA",
            "Y",
            6 * MICROS_PER_HOUR,
            4 * MICROS_PER_HOUR,
            2 * MICROS_PER_HOUR,
            0,
        ),
    ]


def test_trade_throughs_include_quote_exactly_one_minute_old(report):
    trades = [trade(time, 8) for time in ("10:00:00", "10:01:00", "10:01:00.000001")]
    trades += [
        trade("10:00:30", 6),
        trade("10:00:31", 4),
        trade("10:00:32", 8, exchange="Y"),
    ]
    quotes = [quote("10:00:00", 5, 6, exchange="Y")]
    actual = report(
        "trade_throughs", "event_tm through_pr", trades=trades, quotes=quotes
    )
    assert actual == [("10:00:31", 1), ("10:01:00", 2)]


def test_comovement_and_beta_require_twelve_overlapping_returns(report):
    base_prices = [1, 2, 1, 4, 2, 8, 4, 2, 4, 1, 2, 8, 4]
    prices_by_symbol = {
        "A": base_prices,
        "B": [price**2 for price in base_prices],
        "short": [None, *base_prices[1:]],
    }
    quotes = [
        quote(
            at("09:30:00") + timedelta(minutes=30 * interval),
            price,
            price,
            symbol=symbol,
        )
        for symbol, prices in prices_by_symbol.items()
        for interval, price in enumerate(prices)
    ]
    groups = report("comovement_groups", "*", quotes=quotes)
    assert groups == [("A", "A", 2, 1), ("B", "A", 2, 1), ("short", "short", 1, 0)]
    betas = report("market_beta", "*", quotes=quotes)
    assert [row[0] for row in betas] == ["A", "B"]
    assert betas[1][1:] == pytest.approx((12, 0, 2, 1))
