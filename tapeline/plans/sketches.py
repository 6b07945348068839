"""Approximate aggregations that merge fixed-size sketches instead of shuffling raw rows."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
)

from tapeline.functions.clock import MINUTE, time_bucket_index, time_bucket_start
from tapeline.functions.prices import (
    from_ticks,
    is_priced_trade,
    is_two_sided_quote,
    spread_bps,
    to_ticks,
)
from tapeline.operators.versions import union_events, select_staged_events
from tapeline.schema import SYMBOL_DAY, TYPED_EVENT_KEY
from tapeline.sources.warehouse import read_market, read_table

# Greenwald-Khanna: the rank error is at most 1/2000 of the row count.
_QUANTILE_ACCURACY = 2000
# HyperLogLog with 2^15 registers: a standard error of 0.6%.
_DISTINCT_LOG_SIZE = 15
# Frequent items: the count error is at most 3.5/4096 of the row count.
_TRACKED_SYMBOLS = 3000
# KLL: exact up to this many prices; beyond that, rank error is under 0.35% with 99% confidence.
_MEDIAN_SKETCH_SIZE = 800

_GROUPING_SETS = [["exchange", "trade_dt"], ["exchange"]]


def spread_quantiles(
    quotes: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate relative spread percentiles per exchange and date; a null date means all dates."""
    fractions = [percent / 100 for percent in percentiles]
    quantiles = (
        quotes.filter(is_two_sided_quote())
        .withColumn("spread", spread_bps())
        .groupingSets(_GROUPING_SETS, "exchange", "trade_dt")
        .agg(
            count("*").alias("quote_count"),
            percentile_approx("spread", fractions, _QUANTILE_ACCURACY).alias("spreads"),
        )
    )
    pairs = explode(map_from_arrays(lit(list(percentiles)), "spreads"))
    return quantiles.select("*", pairs.alias("percentile", "spread_bps")).select(
        "exchange", "trade_dt", "percentile", "quote_count", "spread_bps"
    )


def distinct_counts(events: DataFrame) -> DataFrame:
    """Estimate distinct events and symbols per exchange and date; a null date means all dates."""
    # xxhash64 skips nulls, so also hash a null flag for each key column.
    event_hash = xxhash64(*TYPED_EVENT_KEY, *map(isnull, TYPED_EVENT_KEY))
    # Hash symbols because the sketch ignores empty strings.
    symbol_hash = when(col("symbol").isNotNull(), xxhash64("symbol"))
    daily_sketches = (
        events.dropna(subset=["exchange", "trade_dt"])
        .groupBy("exchange", "trade_dt")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(event_hash, _DISTINCT_LOG_SIZE).alias("events"),
            hll_sketch_agg(symbol_hash, _DISTINCT_LOG_SIZE).alias("symbols"),
        )
    )

    def estimate_distinct(name: str) -> Column:
        # Union the sketch with itself: an unmerged sketch's estimate depends on input order.
        merged = hll_union_agg(name)
        return hll_sketch_estimate(hll_union(merged, merged)).alias(f"approx_{name}")

    return daily_sketches.groupingSets(_GROUPING_SETS, "exchange", "trade_dt").agg(
        F.sum("rows").alias("row_count"),
        estimate_distinct("events"),
        estimate_distinct("symbols"),
    )


def find_heavy_hitters(events: DataFrame, share: float = 0.02) -> DataFrame:
    """Find the symbols that account for at least ``share`` of an exchange's rows.

    The result may include false positives just below the threshold.
    """
    relaxed_share = share - 0.001
    top_k = call_function(
        "approx_top_k",
        col("symbol"),
        lit(ceil(2 / relaxed_share)),
        lit(_TRACKED_SYMBOLS),
    )
    summary = events.groupBy("exchange").agg(
        top_k.alias("top"), count("*").alias("total_count")
    )
    symbol_counts = summary.select(
        "exchange", inline("top").alias("symbol", "approx_count"), "total_count"
    )
    return symbol_counts.filter(
        col("approx_count") >= relaxed_share * col("total_count")
    )


def moving_median(trades: DataFrame, minutes: int = 30) -> DataFrame:
    """Estimate each symbol's median price over the trailing ``minutes``, per minute with trades."""
    per_minute = (
        trades.filter(is_priced_trade())
        .groupBy(*SYMBOL_DAY, time_bucket_index("event_tm", MINUTE).alias("minute"))
        .agg(
            count("*").alias("trades"),
            kll_sketch_agg_bigint(to_ticks("trade_pr"), _MEDIAN_SKETCH_SIZE).alias(
                "prices"
            ),
        )
    )
    window = (
        Window.partitionBy(*SYMBOL_DAY).orderBy("minute").rangeBetween(1 - minutes, 0)
    )
    price_sketch = kll_merge_agg_bigint("prices", _MEDIAN_SKETCH_SIZE).over(window)
    return per_minute.select(
        *SYMBOL_DAY,
        time_bucket_start("minute", MINUTE).alias("minute_start"),
        F.sum("trades").over(window).alias("trade_count"),
        from_ticks(kll_sketch_get_quantile_bigint(price_sketch, lit(0.5))).alias(
            "median_pr"
        ),
    )


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quoted spread percentiles in basis points per exchange, by day and overall."""
    return spread_quantiles(read_table(spark, data_dir, "quotes"))


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct event and symbol counts per exchange, as a cheap check on a load."""
    return distinct_counts(
        select_staged_events(read_table(spark, data_dir, "staged_events"))
    )


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols that account for about 2% or more of each exchange's messages."""
    return find_heavy_hitters(union_events(*read_market(spark, data_dir)))


def approx_moving_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's 30-minute moving median, more robust to bad prints than the mean."""
    return moving_median(read_table(spark, data_dir, "trades"))
