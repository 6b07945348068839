"""Test the two iterative price reports against pure Python reference implementations."""

import random
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from statistics import mean, variance

import pytest

from tapeline import plans
from tapeline.plans.prices.clipping import clip_outliers
from tapeline.plans.prices.range_bars import range_bars
from tests.support import (
    SMALL_SPLITS_CONF,
    at,
    create_table_df,
    group_rows,
    price,
    read_priced_trades,
    override_spark_conf,
    trade,
    values,
)

parametrize_partitioning = pytest.mark.parametrize(
    "changes", [{}, SMALL_SPLITS_CONF], ids=["whole", "split"]
)


def clip(prices):
    """Apply 3-sigma clipping; return iterations, kept and removed counts, and kept min/max/mean."""
    retained, iterations = list(prices), 0
    while len(retained) > 1:
        exact_prices = list(map(Fraction, retained))
        mean_price, threshold = mean(exact_prices), 9 * variance(exact_prices)
        inliers = [
            value
            for value in retained
            if (Fraction(value) - mean_price) ** 2 <= threshold
        ]
        if len(inliers) == len(retained):
            break
        retained, iterations = inliers, iterations + 1
    average = (sum(retained) / len(retained)).quantize(Decimal("1e-8"), ROUND_HALF_UP)
    return (
        iterations,
        len(retained),
        len(prices) - len(retained),
        min(retained),
        max(retained),
        average,
    )


@parametrize_partitioning
def test_clipped_bands(spark, data_dir, changes):
    groups = group_rows(read_priced_trades(data_dir), "trade_dt", "symbol")
    expected = [
        (*key, *clip([row.trade_pr for row in rows])) for key, rows in groups.items()
    ]
    with override_spark_conf(spark, changes):
        assert values(plans.clipped_price_bands(spark, data_dir)) == sorted(expected)


@parametrize_partitioning
def test_clipping_iterates_until_convergence(spark, changes):
    prices_by_symbol = {
        "ladder": [100 + cents / 100 for cents in range(60)]
        + [10**n for n in range(3, 14)],
        # Both extremes are exactly three standard deviations from the mean, so they are retained.
        "limit": [100] * 17 + [97, 103],
        "single": [5],
    }
    trades = [
        trade("10:00:00", value, symbol=symbol)
        for symbol in prices_by_symbol
        for value in prices_by_symbol[symbol]
    ]
    with override_spark_conf(spark, changes):
        bands = values(
            clip_outliers(create_table_df(spark, "trades", trades)).drop("trade_dt")
        )
    assert bands == [
        (symbol, *clip(list(map(price, prices))))
        for symbol, prices in prices_by_symbol.items()
    ]
    assert [band[1] for band in bands] == [11, 0, 0]


@parametrize_partitioning
@pytest.mark.parametrize("largest_step", [2, 40])
def test_range_bars_span_slices_and_arrow_batches(spark, changes, largest_step):
    rng, cents, prices = random.Random(4), 10_000, []
    for _ in range(6000):
        cents += rng.randint(-largest_step, largest_step)
        prices.append(price(cents / 100))
    times = (
        at("09:30:00") + timedelta(seconds=offset) for offset in range(len(prices))
    )
    trades_df = create_table_df(spark, "trades", map(trade, times, prices))

    def is_complete(bar):
        return 100 * (max(bar) - min(bar)) >= bar[0]

    bars = [prices[:1]]
    for value in prices[1:]:
        if is_complete(bars[-1]):
            bars.append([])
        bars[-1].append(value)
    expected = [
        (bar_number, bar[0], max(bar), min(bar), bar[-1], len(bar), is_complete(bar))
        for bar_number, bar in enumerate(bars, start=1)
    ]
    with override_spark_conf(
        spark, changes | {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    ):
        actual_df = range_bars(trades_df).drop(
            "trade_dt", "symbol", "start_tm", "end_tm"
        )
        assert values(actual_df) == expected
