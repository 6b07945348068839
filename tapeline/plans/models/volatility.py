"""Forecast the range of a symbol's midpoint over the next half-hour."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    lit,
    sqrt,
    try_divide,
)

from tapeline.functions.clock import (
    DAY,
    HALF_HOUR,
    time_bucket_index,
    time_bucket_start,
)
from tapeline.functions.prices import is_two_sided_quote, log_return, to_ticks
from tapeline.sources.scratch import materialize
from tapeline.sources.warehouse import read_table

_FEATURES = ["previous_range", "recent", "usual", "seasonal"]
_RECENT_HALF_HOURS = 6
_IRLS_ITERATIONS = 3


def _half_hour_ranges(quotes: DataFrame) -> DataFrame:
    twice_mid_ticks = to_ticks("bid_pr") + to_ticks("ask_pr")
    return (
        quotes.filter(is_two_sided_quote())
        .groupBy("symbol", time_bucket_index("event_tm", HALF_HOUR).alias("slot"))
        .agg(
            log_return(F.max(twice_mid_ticks), F.min(twice_mid_ticks)).alias(
                "actual_range"
            )
        )
        .withColumn("bar_start", time_bucket_start("slot", HALF_HOUR))
        .withColumn("time_of_day", col("slot") % (DAY // HALF_HOUR))
    )


def _build_examples(ranges: DataFrame, is_training: Column) -> DataFrame:
    """Build lagged and seasonal features for each half-hour bar that directly follows another."""
    symbol_window = Window.partitionBy("symbol").orderBy("slot")
    actual = col("actual_range")

    def robust_trailing_mean(frame_start: int) -> Column:
        # Average square roots to dampen outliers: one bad quote can inflate a range 1000-fold.
        return avg(sqrt(actual)).over(symbol_window.rowsBetween(frame_start, -1)) ** 2

    examples = ranges.withColumns(
        {
            "previous_slot": lag("slot").over(symbol_window),
            "previous_range": lag(actual).over(symbol_window),
            "recent": robust_trailing_mean(-_RECENT_HALF_HOURS),
            "usual": robust_trailing_mean(Window.unboundedPreceding),
        }
    ).filter("previous_slot = slot - 1")
    # Add-one smoothing shrinks the seasonal factor towards 1 for times of day with few samples.
    share = try_divide(actual, actual + col("usual"))
    factor = ((F.sum(share) + 1) / (F.sum(1 - share) + 1)).alias("factor")
    seasonal_factors = examples.filter(is_training).groupBy("time_of_day").agg(factor)
    # Safe to broadcast: at most 48 rows, one per half-hour of the day.
    return examples.join(broadcast(seasonal_factors), "time_of_day", "left").withColumn(
        "seasonal", col("usual") * coalesce("factor", lit(1.0))
    )


def _forecast(weights: np.ndarray) -> Column:
    return sum(col(name) * weight for name, weight in zip(_FEATURES, weights.tolist()))


def _fit_weights(training_df: DataFrame) -> np.ndarray:
    """Fit feature weights under a Cauchy loss, with ridge regularization towards equal weights.

    Residuals are scaled by each example's own features, so low- and high-volatility symbols are
    weighted equally and each example's influence is capped at one, however extreme its range.
    """
    weights = prior = np.full(len(_FEATURES), 1 / len(_FEATURES))
    features = [col(name) for name in _FEATURES]
    actual = col("actual_range")
    for _ in range(_IRLS_ITERATIONS):
        scale = sum(value**2 for value in [*features, actual - _forecast(weights)])
        products = (a * b / col("scale") for a in features for b in [*features, actual])
        sums = (
            training_df.withColumn("scale", scale)
            .filter("scale > 0")
            .agg(*map(F.sum, products))
        )
        moments = np.nan_to_num(np.array(sums.first(), dtype=float)).reshape(
            len(features), -1
        )
        weights = np.linalg.solve(
            moments[:, :-1] + np.eye(len(prior)), moments[:, -1] + prior
        )
    return weights


def forecast_ranges(quotes: DataFrame, split_date: date) -> DataFrame:
    """Train on the half-hours before ``split_date`` and forecast the log range of the rest.

    The forecast is linear in the symbol's latest, recent and long-run range, following
    Corsi (2009), and in the long-run range adjusted for intraday seasonality.
    """
    is_training = col("bar_start") < split_date
    examples = materialize(
        _build_examples(materialize(_half_hour_ranges(quotes)), is_training)
    )
    forecast = greatest(_forecast(_fit_weights(examples.filter(is_training))), lit(0.0))
    return examples.filter(~is_training).select(
        "symbol",
        "bar_start",
        "previous_range",
        "actual_range",
        forecast.alias("forecast_range"),
    )


def volatility_forecast(
    spark: SparkSession, data_dir: str, split_date: date = date(2024, 3, 6)
) -> DataFrame:
    """Forecast each symbol's midpoint range for each half-hour from ``split_date`` on."""
    return forecast_ranges(read_table(spark, data_dir, "quotes"), split_date)
