"""Test that approximate reports match brute-force results within their stated error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta
from math import ceil, floor

import pytest

from tapeline import plans
from tapeline.plans.sketches import (
    distinct_counts,
    find_heavy_hitters,
    moving_median,
    spread_quantiles,
)
from tapeline.schema import EVENT_KEY
from tests.support import (
    DAY,
    group_rows,
    read_priced_trades,
    read_rows,
    read_two_sided_quotes,
    values,
)


def group_by_exchange_daily_and_overall(rows):
    overall = {
        (exchange, None): group
        for (exchange,), group in group_rows(rows, "exchange").items()
    }
    return group_rows(rows, "exchange", "trade_dt") | overall


def test_spread_quantiles(spark, data_dir):
    spreads = {
        key: sorted(
            float(20_000 * (q.ask_pr - q.bid_pr) / (q.ask_pr + q.bid_pr))
            for q in quotes
        )
        for key, quotes in group_by_exchange_daily_and_overall(
            read_two_sided_quotes(data_dir)
        ).items()
    }
    rows = plans.approx_spread_quantiles(spark, data_dir).collect()
    assert Counter((row.exchange, row.trade_dt) for row in rows) == dict.fromkeys(
        spreads, 5
    )
    for row in rows:
        exact_spreads = spreads[row.exchange, row.trade_dt]
        quantile = row.percentile / 100
        lower_bound = exact_spreads[
            max(floor((quantile - 0.005) * len(exact_spreads)), 1) - 1
        ]
        upper_bound = exact_spreads[
            min(ceil((quantile + 0.005) * len(exact_spreads)) + 1, len(exact_spreads))
            - 1
        ]
        assert row.quote_count == len(exact_spreads)
        assert lower_bound * (1 - 1e-6) <= row.spread_bps <= upper_bound * (1 + 1e-6)


def test_spread_quantiles_beyond_sketch_capacity(spark):
    quotes_df = spark.range(200_000).selectExpr(
        f"'{DAY}' AS trade_dt",
        "'X' AS exchange",
        "localtimestamp() AS event_tm",
        "CAST(10000 - id * 7919 % 200000 / 200 AS DECIMAL(18, 4)) AS bid_pr",
        "20000 - bid_pr AS ask_pr",
    )
    # The spreads are uniformly distributed from 0 to 2,000 basis points.
    for percentile, spread in values(
        spread_quantiles(quotes_df), "percentile", "spread_bps"
    ):
        assert spread == pytest.approx(20 * percentile, abs=0.005 * 2000)


def test_distinct_events(spark, data_dir):
    events = [
        row
        for row in read_rows(data_dir, "staged_events")
        if row.partition in ("T", "Q") and None not in (row.trade_dt, row.exchange)
    ]
    groups = group_by_exchange_daily_and_overall(events)
    rows = plans.approx_distinct_events(spark, data_dir).collect()
    assert Counter((row.exchange, row.trade_dt) for row in rows) == dict.fromkeys(
        groups, 1
    )
    for row in rows:
        group = groups[row.exchange, row.trade_dt]
        distinct_event_count = len(group_rows(group, "partition", *EVENT_KEY))
        distinct_symbol_count = len({event.symbol for event in group} - {None})
        assert row.row_count == len(group)
        assert row.approx_events == pytest.approx(distinct_event_count, rel=0.05, abs=2)
        assert row.approx_symbols == pytest.approx(
            distinct_symbol_count, rel=0.05, abs=2
        )


def test_distinct_estimates_ignore_duplicates_and_row_order(spark):
    events_df = spark.range(200_000).selectExpr(
        "'T' AS rec_type",
        f"'{DAY}' AS trade_dt",
        "string(id % 50000) AS symbol",
        "'X' AS exchange",
        "CAST(NULL AS TIMESTAMP_NTZ) AS event_tm",
        "int(id) AS event_seq_nb",
    )
    baseline = values(distinct_counts(events_df), "approx_events", "approx_symbols")
    actual_df = distinct_counts(events_df.union(events_df).repartition(3))
    assert values(actual_df, "approx_events", "approx_symbols") == baseline
    assert baseline[0] == pytest.approx((200_000, 50_000), rel=0.05)


def test_heavy_hitter_symbols(spark, data_dir):
    events_by_exchange = group_rows(
        read_rows(data_dir, "trades") + read_rows(data_dir, "quotes"), "exchange"
    )
    reported = group_rows(
        plans.approx_heavy_symbols(spark, data_dir).collect(), "exchange"
    )
    assert set(reported) <= set(events_by_exchange)
    for exchange, events in events_by_exchange.items():
        counts, total = Counter(event.symbol for event in events), len(events)
        required_symbols = {
            symbol for symbol, count in counts.items() if count >= 0.02 * total
        }
        assert required_symbols <= {row.symbol for row in reported[exchange]}
        for row in reported[exchange]:
            assert row.total_count == total
            assert counts[row.symbol] >= 0.018 * total
            assert abs(row.approx_count - counts[row.symbol]) <= 0.002 * total


def test_finds_heavy_hitter_beyond_sketch_capacity(spark):
    symbol_expr = "CASE WHEN id % 50 = 0 THEN 'heavy' WHEN id % 60 = 1 THEN 'light' ELSE string(id) END"
    events_df = spark.range(300_000).selectExpr(
        "'X' AS exchange", f"{symbol_expr} AS symbol"
    )
    actual = values(find_heavy_hitters(events_df), "symbol", "approx_count")
    assert actual == [("heavy", pytest.approx(6000, abs=0.002 * 300_000))]


def test_moving_median(spark, data_dir):
    prices_by_minute = defaultdict(list)
    for trade in read_priced_trades(data_dir):
        start = trade.event_tm.replace(second=0, microsecond=0)
        prices_by_minute[trade.trade_dt, trade.symbol, start].append(trade.trade_pr)
    rows = plans.approx_moving_median(spark, data_dir).collect()
    assert Counter(row[:3] for row in rows) == dict.fromkeys(prices_by_minute, 1)
    for day, symbol, start, count, median in rows:
        window = (
            prices_by_minute.get((day, symbol, start - timedelta(minutes=n)), [])
            for n in range(30)
        )
        prices = sorted(price for minute_prices in window for price in minute_prices)
        assert count == len(prices)
        assert median in prices[-(-49 * count // 100) - 1 : 51 * count // 100 + 1]


def test_moving_median_beyond_sketch_capacity(spark):
    trades_df = spark.range(200_000).selectExpr(
        f"'{DAY}' AS trade_dt",
        "'AAA' AS symbol",
        f"TIMESTAMP_NTZ '{DAY} 10:00:00' + make_dt_interval(0, 0, int(id DIV 5000)) AS event_tm",
        "CAST(id + 1 AS DECIMAL(18, 4)) AS trade_pr",
    )
    windows = values(
        moving_median(trades_df), "minute_start", "trade_count", "median_pr"
    )
    assert len(windows) == 40
    for minutes, (_, count, median) in enumerate(windows, start=1):
        assert float(median) == pytest.approx(
            5000 * minutes - count / 2, abs=0.01 * count
        )
