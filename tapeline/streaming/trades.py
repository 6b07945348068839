"""Live views of the trade stream: one-minute bars, moving averages and bursts of activity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lag, lit, sequence
from pyspark.sql.types import LongType

from tapeline.functions.clock import (
    HALF_HOUR,
    MINUTE,
    time_bucket_index,
    time_bucket_start,
    duration,
)
from tapeline.functions.prices import is_priced_trade, mean_price
from tapeline.operators.versions import latest_versions
from tapeline.plans.prices.bars import time_bars
from tapeline.schema import MEAN_PRICE, PRICE, SYMBOL_DAY, TIME, TRADE, schema_of
from tapeline.sources.warehouse import Warehouse
from tapeline.streaming.runner import replay_as_stream
from tapeline.streaming.views import LiveView, InvalidationWindow

_SLIDE = 5 * MINUTE
_SLIDES_PER_WINDOW = HALF_HOUR // _SLIDE
_BURST_GAP = MINUTE


def _minute_bars(trades: DataFrame) -> DataFrame:
    return time_bars(latest_versions(trades, TRADE), [1]).drop("bar_minutes")


def _sliding_averages(trades: DataFrame) -> DataFrame:
    """Pre-aggregate distinct trades per slide, so only the totals explode into six windows each."""
    slide = col("slide")
    return (
        trades.distinct()
        .groupBy(*SYMBOL_DAY, time_bucket_index("event_tm", _SLIDE).alias("slide"))
        .agg(F.sum("trade_pr").alias("total"), count("*").alias("trades"))
        .withColumn("first", explode(sequence(slide - _SLIDES_PER_WINDOW + 1, slide)))
        .groupBy(*SYMBOL_DAY, time_bucket_start("first", _SLIDE).alias("window_start"))
        .agg(
            F.sum("trades").alias("trade_count"),
            mean_price(F.sum("total"), F.sum("trades")).alias("mov_avg_pr"),
        )
        .withColumn("window_end", col("window_start") + duration(HALF_HOUR))
    )


def _merge_partial_bursts(stretches: DataFrame, group_col: str) -> DataFrame:
    return stretches.groupBy(*SYMBOL_DAY, group_col).agg(
        F.min("start_tm").alias("start_tm"),
        F.max("end_tm").alias("end_tm"),
        F.sum("trade_count").alias("trade_count"),
        F.min("low_pr").alias("low_pr"),
        F.max("high_pr").alias("high_pr"),
    )


def _partial_bursts(trades: DataFrame) -> DataFrame:
    """Pre-aggregate trades into time buckets too short to contain a gap between bursts."""
    event_tm = col("event_tm")
    price = col("trade_pr")
    single_trade_bursts = trades.filter(is_priced_trade()).withColumns(
        {
            "interval": time_bucket_index(event_tm, _BURST_GAP),
            "start_tm": event_tm,
            "end_tm": event_tm,
            "trade_count": lit(1),
            "low_pr": price,
            "high_pr": price,
        }
    )
    return _merge_partial_bursts(single_trade_bursts, "interval")


def _sessionize_bursts(stretches: DataFrame) -> DataFrame:
    """Merge partial bursts at most ``_BURST_GAP`` apart. The window has one row per time bucket."""
    symbol_day_window = Window.partitionBy(*SYMBOL_DAY).orderBy("interval")
    follows_gap = col("start_tm") > lag("end_tm").over(symbol_day_window) + duration(
        _BURST_GAP
    )
    with_burst_ids = (
        _merge_partial_bursts(stretches, "interval")
        .withColumn("follows_gap", follows_gap)
        .withColumn("burst", count_if("follows_gap").over(symbol_day_window))
    )
    return _merge_partial_bursts(with_burst_ids, "burst").drop("burst")


# One-minute OHLC bars from the latest version of each trade. A correction can also remove a bar.
TRADE_BARS = LiveView(
    name="live_bars",
    schema=schema_of(
        *SYMBOL_DAY,
        bar_start=TIME,
        open_pr=PRICE,
        high_pr=PRICE,
        low_pr=PRICE,
        close_pr=PRICE,
        trade_count=LongType(),
    ),
    condense=lambda trades: trades.dropna(subset="event_tm"),
    compute=_minute_bars,
    reach=InvalidationWindow(SYMBOL_DAY, "bar_start", MINUTE),
)

# Mean price over a 30-minute window that slides every five minutes. Exact duplicates count once.
MOVING_AVERAGES = LiveView(
    name="live_averages",
    schema=schema_of(
        *SYMBOL_DAY,
        window_start=TIME,
        window_end=TIME,
        trade_count=LongType(),
        mov_avg_pr=MEAN_PRICE,
    ),
    condense=lambda trades: trades.dropna(subset=["event_tm", "trade_pr"]),
    compute=_sliding_averages,
    reach=InvalidationWindow(
        SYMBOL_DAY, "window_start", _SLIDE, back=_SLIDES_PER_WINDOW - 1
    ),
)

# Trades sessionized with a maximum gap of one minute. A late trade can merge two bursts.
TRADING_BURSTS = LiveView(
    name="live_bursts",
    schema=schema_of(
        *SYMBOL_DAY,
        start_tm=TIME,
        end_tm=TIME,
        trade_count=LongType(),
        low_pr=PRICE,
        high_pr=PRICE,
    ),
    condense=_partial_bursts,
    compute=_sessionize_bursts,
)


def _replay_trades(view: LiveView, spark: SparkSession, data_dir: str) -> DataFrame:
    source = Warehouse(spark, data_dir)
    sandbox = source.sandbox()
    view.follow(replay_as_stream(source.events(TRADE)), sandbox).awaitTermination()
    return view.table(sandbox).read()


def stream_trade_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored trades and return the one-minute bars."""
    return _replay_trades(TRADE_BARS, spark, data_dir)


def stream_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored trades and return 30-minute moving averages at five-minute intervals."""
    return _replay_trades(MOVING_AVERAGES, spark, data_dir)


def stream_trading_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored trades and return the trading bursts."""
    return _replay_trades(TRADING_BURSTS, spark, data_dir)
