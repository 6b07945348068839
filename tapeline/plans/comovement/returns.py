"""Half-hour return series used to compare symbols."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lag, struct, when

from tapeline.functions.clock import HALF_HOUR, time_bucket_index
from tapeline.functions.prices import is_two_sided_quote, log_return, to_ticks
from tapeline.sources.warehouse import read_table

# Minimum sample size for meaningful statistics on a symbol's returns.
MIN_RETURNS = 12


def half_hour_returns(quotes: DataFrame) -> DataFrame:
    """Compute log returns of the mean midpoint as ``symbol``, ``slot`` and ``value``.

    A slot is a clock-aligned half-hour. A return requires quotes in its slot and the previous one.
    """
    # Sum exactly so that equal means give equal doubles and a flat price has a return of exactly 0.
    tick_sum = F.sum((to_ticks("bid_pr") + to_ticks("ask_pr")).cast("decimal(19,0)"))
    levels = (
        quotes.filter(is_two_sided_quote())
        .groupBy("symbol", time_bucket_index("event_tm", HALF_HOUR).alias("slot"))
        .agg((tick_sum.cast("double") / count("*")).alias("level"))
    )
    window = Window.partitionBy("symbol").orderBy("slot")
    is_consecutive = lag("slot").over(window) == col("slot") - 1
    change = when(is_consecutive, log_return(col("level"), lag("level").over(window)))
    return levels.select("symbol", "slot", change.alias("value")).filter(
        col("value").isNotNull()
    )


def collect_series(returns: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate to one row per symbol with ``slots`` and ``values`` arrays and any ``extra_aggs``.

    The arrays have one element per half-hour, regardless of quote volume.
    """
    observations = collect_list(struct("slot", "value")).alias("cells")
    aggregated = returns.groupBy("symbol").agg(observations, *extra_aggs)
    arrays = {"slots": col("cells.slot"), "values": col("cells.value")}
    return aggregated.withColumns(arrays).drop("cells")


def read_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read quotes from the warehouse at ``data_dir`` and compute half-hour returns."""
    return half_hour_returns(read_table(spark, data_dir, "quotes"))
