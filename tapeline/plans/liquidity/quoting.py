"""Liquidity and order flow metrics computed from each exchange's quotes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    struct,
    try_divide,
    when,
)

from tapeline.functions.clock import (
    MINUTE,
    time_bucket_index,
    time_bucket_start,
    falls_on_trade_date,
    session_elapsed_micros,
)
from tapeline.functions.prices import is_two_sided_quote
from tapeline.operators.scan import Lead, Lag, scan
from tapeline.schema import LISTING_DAY, QUOTE, QUOTE_ORDER
from tapeline.sources.warehouse import read_table


def time_weighted_quote_stats(quotes: DataFrame) -> DataFrame:
    """Compute each listing's daily mean spread and depth, weighted by in-session quote duration."""
    valid = quotes.filter(is_two_sided_quote() & falls_on_trade_date())
    weighted = scan(valid, LISTING_DAY, QUOTE_ORDER, until=Lead("event_tm")).withColumn(
        "weight", session_elapsed_micros("until") - session_elapsed_micros("event_tm")
    )

    def weighted_mean(value: Column) -> Column:
        return try_divide(F.sum(value.cast("double") * col("weight")), F.sum("weight"))

    def clamp_size(name: str) -> Column:
        return greatest(col(name), lit(0)).cast("long")

    stats = weighted.groupBy(*LISTING_DAY).agg(
        F.sum("weight").alias("quoted_us"),
        weighted_mean(col("ask_pr") - col("bid_pr")).alias("avg_spread"),
        weighted_mean(clamp_size("bid_size") + clamp_size("ask_size")).alias(
            "avg_depth"
        ),
    )
    return stats.filter(col("quoted_us") > 0)


def measure_order_flow(quotes: DataFrame, interval: int = 5 * MINUTE) -> DataFrame:
    """Compute order flow imbalance (Cont, Kukanov and Stoikov, 2014) per listing and interval.

    Size added to the bid or removed from the ask counts as buying pressure, and the reverse as
    selling pressure. ``mid_change`` is the midpoint change over the same updates.
    """
    valid = quotes.filter(
        is_two_sided_quote() & (col("bid_size") >= 0) & (col("ask_size") >= 0)
    )
    updates = scan(valid, LISTING_DAY, QUOTE_ORDER, old=Lag(struct(*QUOTE.payload)))

    def net_flow(side: str, improvement: Column) -> Column:
        added = when(improvement >= 0, col(f"{side}_size")).otherwise(0)
        removed = when(improvement <= 0, col(f"old.{side}_size")).otherwise(0)
        return added.cast("long") - removed

    bid_delta, ask_delta = (
        col(name) - col(f"old.{name}") for name in ("bid_pr", "ask_pr")
    )
    twice_mid_change = F.sum(bid_delta + ask_delta).cast("decimal(20,4)")
    bar_start = time_bucket_start(
        time_bucket_index("event_tm", interval), interval
    ).alias("bar_start")
    return (
        updates.filter(col("old").isNotNull())
        .groupBy(*LISTING_DAY, bar_start)
        .agg(
            count("*").alias("update_count"),
            F.sum(net_flow("bid", bid_delta) - net_flow("ask", -ask_delta)).alias(
                "imbalance"
            ),
            (twice_mid_change * expr("0.5BD"))
            .cast("decimal(20,5)")
            .alias("mid_change"),
        )
    )


def time_weighted_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report time-weighted quoted spread and depth per symbol and exchange."""
    return time_weighted_quote_stats(read_table(spark, data_dir, "quotes"))


def order_flow_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order flow imbalance and midpoint change per five-minute interval."""
    return measure_order_flow(read_table(spark, data_dir, "quotes"))
