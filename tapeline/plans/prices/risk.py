"""Daily risk metrics per symbol: realized volatility and maximum drawdown."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, sqrt, struct, when

from tapeline.functions.clock import MINUTE, time_bucket_index, time_bucket_start
from tapeline.functions.prices import is_priced_trade, log_return
from tapeline.operators.relations import null_safe_join
from tapeline.operators.scan import RunningMax, scan
from tapeline.operators.versions import max_row_per_key
from tapeline.schema import SYMBOL_DAY, TRADE_ORDER
from tapeline.sources.warehouse import read_table


def measure_volatility(trades: DataFrame, interval: int = 5 * MINUTE) -> DataFrame:
    """Compute realized volatility per symbol and day.

    This is the square root of the summed squared log returns between the closes of non-empty
    time buckets.
    """
    bucketed = trades.filter(is_priced_trade()).withColumn(
        "slot", time_bucket_index("event_tm", interval)
    )
    closes = max_row_per_key(bucketed, [*SYMBOL_DAY, "slot"], TRADE_ORDER)
    window = Window.partitionBy(*SYMBOL_DAY).orderBy("slot")
    log_ret = col("change")
    return (
        closes.withColumn(
            "change", log_return(col("trade_pr"), lag("trade_pr").over(window))
        )
        .filter(log_ret.isNotNull())
        .groupBy(*SYMBOL_DAY)
        .agg(
            count("*").alias("return_count"),
            sqrt(F.sum(log_ret * log_ret)).alias("realized_vol"),
            F.max(F.abs(log_ret)).alias("max_abs_return"),
        )
    )


def max_drawdowns(trades: DataFrame) -> DataFrame:
    """Compute the maximum drawdown and its recovery time per symbol and day."""
    priced = trades.filter(is_priced_trade()).select(*SYMBOL_DAY, *TRADE_ORDER)
    trade = struct(*TRADE_ORDER)
    price = col("trade_pr")

    # Negate the time so that the max struct is the earliest trade at the highest price.
    origin = time_bucket_start(lit(0))
    peak = struct(price.alias("price"), (origin - col("event_tm")).alias("backwards"))
    running_peaks = scan(priced, SYMBOL_DAY, TRADE_ORDER, peak=RunningMax(peak))
    drawdown = struct(
        (price - col("peak.price")).alias("change"), trade.alias("trough"), "peak"
    )
    troughs = running_peaks.groupBy(*SYMBOL_DAY).agg(F.min(drawdown).alias("fall"))

    change = col("fall.change")
    details = {
        "peak_pr": col("fall.peak.price"),
        "peak_tm": origin - col("fall.peak.backwards"),
        "trough_tm": col("fall.trough.event_tm"),
    }
    recovered = (
        (change < 0) & (trade > col("fall.trough")) & (price >= col("fall.peak.price"))
    )
    return (
        null_safe_join(priced, troughs, SYMBOL_DAY, "left")
        .groupBy(
            *SYMBOL_DAY,
            (-change).alias("drawdown_pr"),
            *(when(change < 0, value).alias(name) for name, value in details.items()),
        )
        .agg(F.min(when(recovered, col("event_tm"))).alias("recovered_tm"))
    )


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's daily realized volatility from five-minute returns, not annualized."""
    return measure_volatility(read_table(spark, data_dir, "trades"))


def intraday_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's maximum intraday drawdown and its recovery time."""
    return max_drawdowns(read_table(spark, data_dir, "trades"))
