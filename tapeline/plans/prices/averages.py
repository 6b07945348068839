"""Moving averages of trade prices, and the signals and alerts derived from them."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, last, lit, struct, when

from tapeline.functions.clock import HALF_HOUR, MINUTE, time_bucket_start, duration
from tapeline.functions.prices import is_priced_trade, mean_price
from tapeline.operators.relations import union_all
from tapeline.operators.rolling import (
    join_per_second,
    totals_per_second,
    trailing_mean,
    trailing_sum,
    with_moving_average,
)
from tapeline.operators.scan import Lead, RunningSum, scan
from tapeline.schema import EVENT_KEY, SYMBOL_DAY
from tapeline.sources.warehouse import read_market, read_table


def moving_average_at_quotes(
    trades: DataFrame, quotes: DataFrame, window_seconds: int = HALF_HOUR
) -> DataFrame:
    """Compute the symbol's trailing trade count and mean price as of each distinct quote.

    Each trade is added to the running totals at its event time and subtracted ``window_seconds``
    later; a quote reads the totals in between. On equal timestamps, additions sort first and
    subtractions last, so both window bounds are inclusive.
    """

    def make_boundary_event(timestamp: Column, sort_order: int) -> Column:
        return struct(timestamp.alias("event_tm"), lit(sort_order).alias("turn"))

    event_tm = col("event_tm")
    boundary_events = inline(
        array(
            make_boundary_event(event_tm, -1),
            make_boundary_event(event_tm + duration(window_seconds), 1),
        )
    )
    priced_trades = trades.filter(event_tm.isNotNull() & col("trade_pr").isNotNull())
    timeline = union_all(
        [
            quotes.select(*EVENT_KEY, lit(0).alias("turn")),
            priced_trades.select(*SYMBOL_DAY, "trade_pr", boundary_events),
        ]
    )
    order_cols = ["event_tm", "turn", "exchange", "event_seq_nb"]
    sort_order = col("turn")
    price = col("trade_pr")
    running_totals = scan(
        timeline,
        SYMBOL_DAY,
        order_cols,
        trade_count=RunningSum(-sort_order),
        price_sum=RunningSum(
            when(sort_order < 0, price).when(sort_order > 0, -price).otherwise(0)
        ),
        successor=Lead(struct(*order_cols)),
    )
    distinct_quotes = running_totals.filter(
        (sort_order == 0) & ~col("successor").eqNullSafe(struct(*order_cols))
    )
    average = mean_price(col("price_sum"), col("trade_count"))
    return distinct_quotes.select(
        *EVENT_KEY, "trade_count", average.alias("mov_avg_pr")
    )


def find_crossovers(
    trades: DataFrame, fast_seconds: int = 5 * MINUTE, slow_seconds: int = HALF_HOUR
) -> DataFrame:
    """Return the seconds at which the fast moving average crosses the slow one."""
    fast_avg = col("fast_avg_pr")
    slow_avg = col("slow_avg_pr")
    direction = when(fast_avg > slow_avg, "up").when(fast_avg < slow_avg, "down")
    day_window = Window.partitionBy(*SYMBOL_DAY).orderBy("second")
    preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    signal_tm = time_bucket_start("second").alias("signal_tm")
    return (
        totals_per_second(trades.filter(is_priced_trade()))
        .withColumns(
            {
                "fast_avg_pr": trailing_mean(fast_seconds),
                "slow_avg_pr": trailing_mean(slow_seconds),
            }
        )
        .withColumn("direction", direction)
        .withColumn("was", last("direction", ignorenulls=True).over(preceding_window))
        .filter(col("was") != col("direction"))
        .select(*SYMBOL_DAY, signal_tm, "direction", fast_avg, slow_avg)
    )


def find_spikes(
    trades: DataFrame,
    tolerance: Decimal = Decimal("0.05"),
    window_seconds: int = HALF_HOUR,
) -> DataFrame:
    """Return trades whose relative deviation from the symbol's trailing mean exceeds ``tolerance``.

    The baseline excludes the trade's own second, so a bad print cannot bias its own baseline.
    """
    with_baseline = join_per_second(
        trades.filter(is_priced_trade()).select(*EVENT_KEY, "trade_pr"),
        base_pr=trailing_mean(window_seconds, newest=1),
        base_count=trailing_sum("price_count", window_seconds, newest=1),
    )
    price = col("trade_pr")
    baseline = col("base_pr")
    deviation = price.cast("double") / baseline.cast("double") - 1
    return with_baseline.filter(
        F.abs(price - baseline) > baseline * tolerance
    ).withColumn("deviation", deviation)


def trade_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trade with its symbol's 30-minute moving average across all exchanges."""
    trades = read_table(spark, data_dir, "trades")
    return with_moving_average(trades.select(*EVENT_KEY, "trade_pr"))


def quote_time_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-minute average trade price as of each quote, at microsecond precision."""
    return moving_average_at_quotes(*read_market(spark, data_dir))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the times at which a symbol's 5-minute average crosses its 30-minute average."""
    return find_crossovers(read_table(spark, data_dir, "trades"))


def price_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely erroneous trades: those over 5% from the preceding 30-minute average."""
    return find_spikes(read_table(spark, data_dir, "trades"))
