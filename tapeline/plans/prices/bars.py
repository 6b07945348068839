"""Resample trades into open-high-low-close (OHLC) bars and a forward-filled minute price grid."""

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from tapeline.functions.clock import (
    DAY,
    MINUTE,
    SESSION_CLOSE,
    SESSION_OPEN,
    time_bucket_index,
    time_bucket_start,
    falls_on_trade_date,
    time_on_trade_date,
)
from tapeline.functions.prices import is_priced_trade
from tapeline.schema import SYMBOL_DAY, TRADE_ORDER
from tapeline.sources.warehouse import read_table


def single_trade_bars(trades: DataFrame) -> DataFrame:
    """Convert each priced trade to a single-trade bar, as input for :func:`merge_bars`."""
    trade = struct(*TRADE_ORDER)
    price = col("trade_pr")
    return trades.filter(is_priced_trade()).withColumns(
        {
            "first": trade,
            "last": trade,
            "high_pr": price,
            "low_pr": price,
            "trade_count": lit(1),
        }
    )


def merge_bars(bars: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate bars by symbol, date and ``keys``. The result can be merged again."""
    return bars.groupBy(*SYMBOL_DAY, *keys).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("high_pr").alias("high_pr"),
        F.min("low_pr").alias("low_pr"),
        F.sum("trade_count").alias("trade_count"),
    )


def bar_columns() -> list[Column]:
    """Return the OHLC and trade count columns of a merged bar."""
    return [
        col("first.trade_pr").alias("open_pr"),
        col("high_pr"),
        col("low_pr"),
        col("last.trade_pr").alias("close_pr"),
        col("trade_count"),
    ]


def time_bars(trades: DataFrame, bar_minutes: Sequence[int] = (1, 5, 30)) -> DataFrame:
    """Build non-empty bars of each length in ``bar_minutes``, per symbol across all exchanges.

    Trades are scanned once, at the finest granularity. Longer bars are rolled up from those bars.
    """
    base_seconds = gcd(*bar_minutes) * MINUTE
    bar_start = time_bucket_start(
        time_bucket_index("event_tm", base_seconds), base_seconds
    ).alias("bar_start")
    bars = merge_bars(single_trade_bars(trades), bar_start).withColumn(
        "bar_minutes", explode(lit(list(bar_minutes)))
    )
    if len(bar_minutes) > 1:
        minute = time_bucket_index("bar_start", MINUTE)
        bar_start = time_bucket_start(
            minute - minute % col("bar_minutes"), MINUTE
        ).alias("bar_start")
        bars = merge_bars(bars, "bar_minutes", bar_start)
    return bars.select("bar_minutes", *SYMBOL_DAY, "bar_start", *bar_columns())


def resample_session(trades: DataFrame) -> DataFrame:
    """Return each symbol's last trade as of every minute from session open to close, inclusive.

    ``trade_count`` is the number of trades in the minute ending at ``grid_tm``.
    """
    open_minute = SESSION_OPEN // MINUTE
    close_minute = SESSION_CLOSE // MINUTE
    floor_minute = time_bucket_index("event_tm", MINUTE)
    round_up = (col("event_tm") > time_bucket_start(floor_minute, MINUTE)).cast("int")
    ceil_minute = floor_minute % (DAY // MINUTE) + round_up
    # Clamp earlier trades to the minute before the grid, and later ones to the minute after it.
    minute = least(greatest(ceil_minute, lit(open_minute - 1)), lit(close_minute + 1))
    trades_by_minute = (
        trades.filter(is_priced_trade() & falls_on_trade_date())
        .groupBy(*SYMBOL_DAY, minute.alias("minute"))
        .agg(F.max(struct(*TRADE_ORDER)).alias("last"), count("*").alias("trades"))
    )

    # Forward-fill each traded minute up to the next; the first span also covers any leading gap.
    day_window = Window.partitionBy(*SYMBOL_DAY).orderBy("minute")
    spans = trades_by_minute.withColumns(
        {
            "start": when(row_number().over(day_window) == 1, open_minute).otherwise(
                col("minute")
            ),
            "end": lead("minute", default=close_minute + 1).over(day_window) - 1,
            "midnight": time_bucket_index(time_on_trade_date(0), MINUTE),
        }
    )
    grid = spans.filter("start <= end").withColumn(
        "at", explode(sequence("start", "end"))
    )
    last_trade = when(col("at") >= col("minute"), col("last"))
    return grid.select(
        *SYMBOL_DAY,
        time_bucket_start(col("midnight") + col("at"), MINUTE).alias("grid_tm"),
        last_trade["trade_pr"].alias("last_trade_pr"),
        last_trade["event_tm"].alias("last_trade_tm"),
        when(col("at") == col("minute"), col("trades"))
        .otherwise(0)
        .alias("trade_count"),
    )


def ohlc_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 1-, 5- and 30-minute OHLC bars for every symbol."""
    return time_bars(read_table(spark, data_dir, "trades"))


def minute_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one price per symbol and session minute, forward-filling minutes with no trades."""
    return resample_session(read_table(spark, data_dir, "trades"))
