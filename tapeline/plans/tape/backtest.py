"""Backtests of trading signals on the analytical quotes, with fills at the quoted bid and ask."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, signum, when, zeroifnull

from tapeline.functions.prices import is_two_sided_quote, twice_midpoint
from tapeline.operators.scan import Lead, Lag, RunningMax, RunningSum, scan
from tapeline.plans.tape.hindsight import quote_analytics_as_known
from tapeline.schema import EVENT_KEY, EVENT_ORDER, LISTING_DAY
from tapeline.sources.scratch import materialize


def backtest_signals(quotes: DataFrame) -> DataFrame:
    """Compute daily P&L per listing, using the previous quote's ``signal`` as the share position.

    The position is flat after a day's first and last quote. Buys fill at the ask and sells at the
    bid, and positions are marked at the midpoint for ``max_drawdown``. ``quotes`` must have one
    row per event.
    """
    signals = materialize(quotes.select(*EVENT_KEY, "bid_pr", "ask_pr", "signal"))
    scan_listing_day = partial(
        scan, keys=LISTING_DAY, order=EVENT_ORDER, sized_by=signals
    )
    position = col("position")
    signed_qty = col("bought")
    equity = col("equity")
    cost = signed_qty * when(signed_qty > 0, col("ask_pr")).otherwise(col("bid_pr"))
    return (
        scan_listing_day(signals, wanted=Lag("signal"), goes_on=Lead(lit(True)))
        .withColumn("position", zeroifnull(when(col("goes_on"), col("wanted"))))
        .transform(scan_listing_day, held=Lag(position))
        .withColumn("bought", position - zeroifnull("held"))
        .withColumn("received", -cost.cast("decimal(24,4)"))
        .transform(scan_listing_day, cash=RunningSum("received"))
        .withColumn("equity", col("cash") + position * twice_midpoint() * expr("0.5BD"))
        .transform(scan_listing_day, high=RunningMax(equity))
        .groupBy(*LISTING_DAY)
        .agg(
            count("*").alias("quote_count"),
            F.sum(F.abs(signed_qty)).alias("shares_traded"),
            F.sum("received").cast("decimal(28,4)").alias("profit"),
            F.max(col("high") - equity).cast("decimal(29,5)").alias("max_drawdown"),
        )
    )


def with_trend_signal(enriched_quotes: DataFrame) -> DataFrame:
    """Add ``signal``: 1 if the last trade is above its moving average, -1 if below, else 0."""
    price = col("last_trade_pr")
    moving_avg = col("last_mov_avg_pr")
    signal = when(
        (price > 0) & (moving_avg > 0), signum(price - moving_avg).cast("int")
    )
    return enriched_quotes.withColumn("signal", zeroifnull(signal))


def moving_average_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily P&L of going long above the 30-minute moving average and short below it."""
    point_in_time_quotes = quote_analytics_as_known(spark, data_dir).filter(
        is_two_sided_quote()
    )
    return backtest_signals(with_trend_signal(point_in_time_quotes))
