"""Compute each symbol's normal daily price range by iterative sigma clipping.

Clipping runs on a histogram of distinct prices and uses integer arithmetic, so comparisons at the
bounds are exact. A normal-sized histogram is clipped in memory within a single task. An oversized
one stays distributed and takes one aggregation per iteration.
"""

from bisect import bisect_left, bisect_right
from decimal import Decimal
from itertools import accumulate
from math import isqrt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    lit,
    pandas_udf,
    shiftright,
    sort_array,
    struct,
    when,
)

from tapeline.functions.prices import from_ticks, is_priced_trade, mean_price, to_ticks
from tapeline.operators.slices import GROUP, slice_groups
from tapeline.schema import PRICE_SUM, SYMBOL_DAY
from tapeline.session import pickle_module_by_value
from tapeline.sources.scratch import materialize
from tapeline.sources.warehouse import read_table

pickle_module_by_value(__name__)

_CLIPPED_SCHEMA = (
    "passes int, kept long, removed long, low long, high long, total decimal(33,0)"
)

# A histogram with more distinct prices than this counts as oversized.
_MAX_BINS = 1_000_000

# Split ticks into high and low parts at this bit, so sums of products do not overflow a decimal.
_HALF_BITS = 30


def _clip_bounds(
    count: int, total: int, sum_squares: int, sigmas: int
) -> tuple[int, int]:
    """Return the inclusive integer bounds at ``sigmas`` sample standard deviations from the mean."""
    scaled_margin = isqrt(
        sigmas**2 * count * (count * sum_squares - total**2) // max(count - 1, 1)
    )
    return -((scaled_margin - total) // count), (total + scaled_margin) // count


def _clip_histogram(ticks: list[int], counts: list[int], sigmas: int) -> tuple:
    """Clip a histogram of ascending ``ticks`` and ``counts``; return a ``_CLIPPED_SCHEMA`` row."""
    prefix_sums = [
        [0, *accumulate(count * tick**power for tick, count in zip(ticks, counts))]
        for power in range(3)
    ]
    start, end, iterations = 0, len(ticks), 0
    while True:
        count, total, sum_squares = (sums[end] - sums[start] for sums in prefix_sums)
        low, high = _clip_bounds(count, total, sum_squares, sigmas)
        if low <= ticks[start] and ticks[end - 1] <= high:
            return (
                iterations,
                count,
                sum(counts) - count,
                ticks[start],
                ticks[end - 1],
                Decimal(total),
            )
        start, end = bisect_left(ticks, low, start, end), bisect_right(
            ticks, high, start, end
        )
        iterations += 1


def _clip_per_group(histograms: DataFrame, sigmas: int) -> DataFrame:
    @pandas_udf(_CLIPPED_SCHEMA)
    def clip(ticks_batch: pd.Series, counts_batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            _clip_histogram(ticks.tolist(), counts.tolist(), sigmas)
            for ticks, counts in zip(ticks_batch, counts_batch)
        )

    bins = sort_array(collect_list(struct("ticks", "count"))).alias("bins")
    grouped_bins = histograms.groupBy(*SYMBOL_DAY).agg(bins)
    clipped = grouped_bins.withColumn("clipped", clip("bins.ticks", "bins.count"))
    return clipped.select(*SYMBOL_DAY, "clipped.*")


def _clip_distributed(histograms: DataFrame, sigmas: int) -> DataFrame:
    """Clip the oversized groups. Their number is bounded, so collecting one row each is safe."""
    spark = histograms.sparkSession
    ticks = col("ticks")
    count = col("count").cast("decimal(16,0)")
    high_bits = shiftright(ticks, _HALF_BITS)
    low_bits = ticks % (1 << _HALF_BITS)
    terms = (
        lit(1),
        ticks,
        high_bits * high_bits,
        high_bits * low_bits,
        low_bits * low_bits,
    )
    aggregates = [F.min(ticks), F.max(ticks), *(F.sum(count * term) for term in terms)]
    is_within_bounds = ticks.between(col("low"), col("high"))

    def join_bands(bands: list[tuple]) -> DataFrame:
        bands_df = spark.createDataFrame(
            bands, f"{GROUP} long, passes int, low long, high long"
        )
        return histograms.join(broadcast(bands_df), GROUP)

    converged_bands = []
    remaining = histograms
    iterations = 0
    while remaining is not None:
        pending_bands = []
        for row in remaining.groupBy(GROUP).agg(*aggregates).collect():
            (
                group_id,
                min_tick,
                max_tick,
                trade_count,
                total,
                sum_high_sq,
                sum_cross,
                sum_low_sq,
            ) = map(int, row)
            sum_squares = (
                (sum_high_sq << 2 * _HALF_BITS)
                + (2 * sum_cross << _HALF_BITS)
                + sum_low_sq
            )
            low, high = _clip_bounds(trade_count, total, sum_squares, sigmas)
            band = (group_id, iterations, max(low, min_tick), min(high, max_tick))
            (
                converged_bands
                if low <= min_tick and max_tick <= high
                else pending_bands
            ).append(band)
        remaining = (
            join_bands(pending_bands).where(is_within_bounds) if pending_bands else None
        )
        iterations += 1

    return (
        join_bands(converged_bands)
        .groupBy(*SYMBOL_DAY, "passes")
        .agg(
            F.sum(when(is_within_bounds, col("count"))).alias("kept"),
            F.sum(when(is_within_bounds, 0).otherwise(col("count"))).alias("removed"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.sum(when(is_within_bounds, count * ticks)).alias("total"),
        )
    )


def clip_outliers(trades: DataFrame, sigmas: int = 3) -> DataFrame:
    """Sigma-clip trade prices per symbol and date, and summarize the remaining prices.

    Each iteration removes all prices more than ``sigmas`` sample standard deviations from the mean
    of the remaining ones. This repeats until nothing is removed, with no iteration limit.
    """
    priced_trades = trades.where(is_priced_trade())
    price_counts = materialize(
        priced_trades.groupBy(*SYMBOL_DAY, to_ticks("trade_pr").alias("ticks")).count()
    )
    histograms, has_oversized = slice_groups(
        price_counts, SYMBOL_DAY, ["ticks"], max_share=_MAX_BINS
    )
    clipped = _clip_per_group(histograms.where(col(GROUP).isNull()), sigmas)
    if has_oversized:
        oversized = histograms.where(col(GROUP).isNotNull())
        clipped = clipped.unionByName(_clip_distributed(oversized, sigmas))
    return clipped.select(
        *SYMBOL_DAY,
        col("passes").alias("rounds"),
        col("kept").alias("kept_count"),
        col("removed").alias("removed_count"),
        from_ticks(col("low")).alias("low_pr"),
        from_ticks(col("high")).alias("high_pr"),
        mean_price(from_ticks(col("total"), PRICE_SUM), col("kept")).alias("mean_pr"),
    )


def clipped_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's normal daily price range after three-sigma clipping."""
    return clip_outliers(read_table(spark, data_dir, "trades"))
