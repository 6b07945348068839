"""Anomaly scoring of each symbol-day's combination of measures, for market surveillance.

Each measure is first centred on the symbol's own median, so that symbols of any size and price are
comparable, and then on the cross-sectional median for the date, so that market-wide activity is
not flagged. The score is the Mahalanobis distance of the residuals. It is high if one measure is
extreme, and also if normally correlated measures diverge, such as a large move on little trading.
Measures based on few quotes have more sampling variance, so they need a larger deviation to count.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    get,
    greatest,
    lag,
    least,
    lit,
    log,
    log1p,
    median,
    percentile_approx,
    row_number,
    sqrt,
    struct,
    zip_with,
)

from tapeline.functions.clock import HALF_HOUR, time_bucket_index, falls_on_trade_date
from tapeline.functions.prices import (
    is_priced_trade,
    is_two_sided_quote,
    log_return,
    spread_bps,
    twice_midpoint,
)
from tapeline.operators.relations import null_safe_join
from tapeline.operators.versions import latest_versions
from tapeline.schema import KINDS, SYMBOL_DAY, TRADE_ORDER
from tapeline.sources.scratch import materialize
from tapeline.sources.warehouse import read_market

MEASURES = ("trade_count", "quote_count", "spread_bps", "volatility_bps", "move_bps")

_CLOSING_TRADES = 5
# The median absolute deviation of a normal distribution, in standard deviations.
_MAD_PER_SIGMA = 0.6745
# Floor on sigma, so differences below about 2% stay within one deviation even for stable measures.
_MIN_SIGMA = 0.02
# Deviations are winsorized when estimating covariances, to prevent outlier masking.
_DEVIATION_CAP = 3.0
_SHRINKAGE = 0.1
# The square root of the 99.9th percentile of chi-squared with five degrees of freedom.
_ANOMALY_THRESHOLD = 4.53


def _measure_trading(trades: DataFrame) -> DataFrame:
    """Compute each symbol's daily ``trade_count`` and ``move_bps``."""
    priced_trades = trades.filter(is_priced_trade() & falls_on_trade_date())
    latest_first = Window.partitionBy(*SYMBOL_DAY).orderBy(*map(desc, TRADE_ORDER))
    close = col("close")
    symbol_window = Window.partitionBy("symbol").orderBy("trade_dt")
    daily_returns = (
        priced_trades.withColumn("from_end", row_number().over(latest_first))
        .filter(col("from_end") <= _CLOSING_TRADES)
        .groupBy(*SYMBOL_DAY)
        .agg(median("trade_pr").alias("close"))
        .withColumn(
            "move_bps", 10_000 * log_return(close, lag(close).over(symbol_window))
        )
    )
    trade_counts = priced_trades.groupBy(*SYMBOL_DAY).agg(
        count("*").alias("trade_count")
    )
    return null_safe_join(trade_counts, daily_returns, SYMBOL_DAY, "inner")


def measure_symbol_days(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute ``MEASURES`` per symbol and valid trade date; undefined measures are null.

    ``volatility_bps`` is the root mean square of the midpoint's half-hour ranges, and ``move_bps``
    the log return of the close since the symbol's previous session. The close is the median of the
    day's last five trades, so that one bad print distorts neither this day's return nor the next.
    """
    trade_measures = _measure_trading(trades)
    twice_mid = twice_midpoint()
    quote_measures = (
        quotes.filter(is_two_sided_quote() & falls_on_trade_date())
        .groupBy(*SYMBOL_DAY, time_bucket_index("event_tm", HALF_HOUR))
        .agg(
            count("*").alias("quotes"),
            F.sum(spread_bps()).alias("spreads"),
            log_return(F.max(twice_mid), F.min(twice_mid)).alias("range"),
        )
        .groupBy(*SYMBOL_DAY)
        .agg(
            F.sum("quotes").alias("quote_count"),
            (F.sum("spreads") / F.sum("quotes")).alias("spread_bps"),
            (10_000 * sqrt(avg(F.pow("range", 2)))).alias("volatility_bps"),
        )
    )
    symbol_days = trade_measures.join(quote_measures, list(SYMBOL_DAY), "full").fillna(
        0, ["trade_count", "quote_count"]
    )
    return symbol_days.select(*SYMBOL_DAY, *MEASURES)


def _with_residuals(symbol_days: DataFrame) -> DataFrame:
    """Add ``residuals``: the log measures, centred on the symbol's median and then the date's.

    ``chance`` approximates their sampling variance due to low quote counts.
    """
    symbol_window = Window.partitionBy("symbol")
    # Use the day's spread as a noise floor, since smaller price moves carry no signal.
    noise_floor = greatest(col("spread_bps"), lit(10.0))
    log_measures = [log1p(name) for name in MEASURES[:-1]] + [
        log(noise_floor + F.abs("move_bps"))
    ]
    centred = symbol_days.withColumn(
        "own", array(*(x - median(x).over(symbol_window) for x in log_measures))
    )
    sample_size = least("quote_count", median("quote_count").over(symbol_window))
    centred = centred.withColumn("chance", 1 / (1 + sample_size))
    medians = (percentile_approx(get("own", i), 0.5) for i in range(len(MEASURES)))
    market_medians = centred.groupBy("trade_dt").agg(array(*medians).alias("market"))
    residuals = zip_with(
        "own", "market", lambda value, market_median: value - market_median
    )
    return null_safe_join(centred, market_medians, ["trade_dt"], "inner").select(
        *symbol_days.columns, residuals.alias("residuals"), "chance"
    )


def _fit_whitening_matrix(
    symbol_days: DataFrame, deviations: list[Column]
) -> np.ndarray:
    """Fit a whitening matrix that decorrelates ``deviations`` and limits their variance to 1.

    A short history lies artificially close to its own median, which inflates deviations scaled by
    the median absolute deviation. Normalizing by their variance corrects for this bias.
    """
    capped = [
        greatest(least(value, lit(_DEVIATION_CAP)), lit(-_DEVIATION_CAP))
        for value in deviations
    ]
    mean_products = symbol_days.agg(
        *(avg(x * y) for x in capped for y in capped)
    ).first()
    moments = np.nan_to_num(np.array(mean_products, dtype=float)).reshape(
        len(capped), -1
    )
    covariance = (1 - _SHRINKAGE) * moments
    np.fill_diagonal(covariance, np.diag(moments).clip(min=1.0))
    return np.linalg.inv(np.linalg.cholesky(covariance))


def score_symbol_days(symbol_days: DataFrame) -> DataFrame:
    """Add ``score``, ``is_unusual`` and ``main_measure``, the measure that deviates the most."""
    residuals_df = materialize(_with_residuals(materialize(symbol_days)))
    residuals = [get("residuals", i) for i in range(len(MEASURES))]
    mads = residuals_df.agg(
        *(percentile_approx(F.abs(value), 0.5) for value in residuals)
    ).first()
    sigmas = (max((mad or 0) / _MAD_PER_SIGMA, _MIN_SIGMA) for mad in mads)
    deviations = [
        coalesce(value / sqrt(sigma**2 + col("chance")), lit(0.0))
        for value, sigma in zip(residuals, sigmas)
    ]
    whitened = [
        sum(value * weight for value, weight in zip(deviations, weights))
        for weights in _fit_whitening_matrix(residuals_df, deviations).tolist()
    ]
    named_deviations = (
        struct(F.abs(value).alias("size"), lit(name).alias("name"))
        for value, name in zip(deviations, MEASURES)
    )
    return (
        residuals_df.withColumn("score", sqrt(sum(value * value for value in whitened)))
        .withColumn("is_unusual", col("score") > _ANOMALY_THRESHOLD)
        .withColumn("main_measure", greatest(*named_deviations)["name"])
        .drop("residuals", "chance")
    )


def unusual_symbol_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every symbol-day for anomalous activity, spreads, volatility and price moves."""
    # Deduplicate first: duplicates and corrections reflect the feed, not the market.
    latest_events = map(latest_versions, read_market(spark, data_dir), KINDS)
    return score_symbol_days(measure_symbol_days(*latest_events))
