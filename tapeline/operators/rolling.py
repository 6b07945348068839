"""Moving averages of trade prices over a trailing window of whole seconds.

Trades are pre-aggregated per second before any shuffle. A window partition then holds one row per
second of a symbol's day, regardless of trading volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, struct

from tapeline.functions.clock import HALF_HOUR, time_bucket_index
from tapeline.functions.prices import mean_price
from tapeline.operators.relations import null_safe_join
from tapeline.schema import EVENT_ORDER, LISTING_DAY, SYMBOL_DAY

SECOND_KEY = (*SYMBOL_DAY, "second")

# Bucket for trades with a null timestamp, early enough to fall outside any real second's window.
_NULL_TIME_SENTINEL = -(10**15)


def with_second(trades: DataFrame) -> DataFrame:
    """Add ``second``, the index of the trade's one-second time bucket."""
    return trades.withColumn(
        "second", coalesce(time_bucket_index("event_tm"), lit(_NULL_TIME_SENTINEL))
    )


def _price_aggregates() -> list[Column]:
    return [
        F.sum("trade_pr").alias("price_sum"),
        count("trade_pr").alias("price_count"),
    ]


def totals_per_second(trades: DataFrame) -> DataFrame:
    """Compute ``price_sum`` and ``price_count`` for each second in which a symbol traded."""
    return with_second(trades).groupBy(*SECOND_KEY).agg(*_price_aggregates())


def trailing_sum(
    value_col: str, oldest: int, newest: int = 0, keys: Sequence[str] = SYMBOL_DAY
) -> Column:
    """Sum the per-second ``value_col`` from ``oldest`` to ``newest`` seconds ago, inclusive.

    Spark recomputes a sliding frame for every row but updates a cumulative frame incrementally.
    Subtracting two cumulative sums therefore makes the cost independent of the window length.
    """
    window = Window.partitionBy(*keys).orderBy("second")

    def cumulative_sum(lag_seconds: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, -lag_seconds)
        return coalesce(F.sum(value_col).over(frame), lit(0))

    return cumulative_sum(newest) - cumulative_sum(oldest + 1)


def trailing_mean(oldest: int, newest: int = 0) -> Column:
    """Average prices from ``oldest`` to ``newest`` seconds ago, over :func:`totals_per_second`."""
    return mean_price(
        trailing_sum("price_sum", oldest, newest),
        trailing_sum("price_count", oldest, newest),
    )


def join_per_second(trades: DataFrame, **metrics: Column) -> DataFrame:
    """Compute ``metrics`` over :func:`totals_per_second` and join them back to each trade."""
    per_second = (
        totals_per_second(trades).withColumns(metrics).select(*SECOND_KEY, *metrics)
    )
    return null_safe_join(with_second(trades), per_second, SECOND_KEY, "left").drop(
        "second"
    )


def with_moving_average(
    trades: DataFrame, window_seconds: int = HALF_HOUR
) -> DataFrame:
    """Add ``mov_avg_pr``, the symbol's intraday moving average price across all exchanges.

    The window runs from ``window_seconds`` before the trade's second to the end of that second.
    Trades with a null timestamp are averaged as a separate group.
    """
    return join_per_second(trades, mov_avg_pr=trailing_mean(window_seconds))


def moving_average_updates(
    trades: DataFrame, window_seconds: int = HALF_HOUR
) -> DataFrame:
    """Return the event key and ``mov_avg_pr`` of each listing's first trade in every second.

    All trades in that second share the same average, so forward-filling these rows is equivalent
    to :func:`with_moving_average` and avoids shuffling the trades for a join.
    """
    first_trade = F.min(struct(*EVENT_ORDER)).alias("first")
    totals = (
        with_second(trades)
        .groupBy(*LISTING_DAY, "second")
        .agg(*_price_aggregates(), first_trade)
    )
    return totals.select(
        *LISTING_DAY, "first.*", trailing_mean(window_seconds).alias("mov_avg_pr")
    )
