"""Measure which exchange's quotes lead price discovery for each symbol.

This is the weighted price contribution of Barclay and Warner (1993). Quotes from all exchanges
form one midpoint series, and each change is attributed to the exchange that quoted it. An exchange
leads if its changes agree with the interval's net price move. A lagging exchange's changes are
near zero or revert to a stale price, and a merely noisy exchange's changes cancel out.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    greatest,
    isnotnull,
    least,
    log,
    md5,
    row_number,
    struct,
    when,
    zeroifnull,
)

from tapeline.functions.clock import HALF_HOUR, time_bucket_index
from tapeline.functions.prices import is_two_sided_quote, twice_midpoint
from tapeline.operators.scan import Lead, Lag, scan
from tapeline.operators.versions import max_row_per_key
from tapeline.schema import LISTING, LISTING_DAY, QUOTE_ORDER, SYMBOL_DAY
from tapeline.sources.warehouse import read_table

# A midpoint is an outlier if it is over this many range widths outside the adjacent quotes' range.
_REVERSAL_RATIO = 3

# A smaller sum of squared changes is treated as rounding error.
_NO_CHANGE_EPSILON = 1e-20


def _drop_reverted_quotes(quotes: DataFrame, sized_by: DataFrame) -> DataFrame:
    """Drop outliers that the exchange immediately reverts. Keep persistent jumps of any size."""
    log_prices = struct(log("bid_pr").alias("bid"), log("ask_pr").alias("ask"))
    neighbours = {"before": Lag(log_prices), "after": Lead(log_prices)}
    with_neighbours = scan(
        quotes, LISTING, ["trade_dt", "event_tm"], sized_by, **neighbours
    )
    low = least("before.bid", "after.bid")
    high = greatest("before.ask", "after.ask")
    distance_from_range = greatest(low - col("level"), col("level") - high)
    has_both_neighbours = isnotnull("before") & isnotnull("after")
    is_outlier = has_both_neighbours & (
        distance_from_range > _REVERSAL_RATIO * (high - low)
    )
    return with_neighbours.filter(~is_outlier).select(
        *LISTING_DAY, "event_tm", "draw", "level"
    )


def discovery_shares(quotes: DataFrame, horizon: int = HALF_HOUR) -> DataFrame:
    """Attribute each symbol's price changes to exchanges, over buckets of ``horizon`` seconds.

    ``contribution`` is the regression slope of the exchange's returns on the bucket's total return;
    a symbol's contributions sum to 1, and a lagging exchange's is negative. ``share`` clamps
    negatives to 0 and renormalizes to 1. ``place`` is the rank, with 1 for the leader. All three
    are null for a symbol whose price never changed.
    """
    valid_quotes = quotes.filter(is_two_sided_quote())
    # Break timestamp ties by hash so that the ordering favours no exchange.
    with_tiebreaker = valid_quotes.withColumn(
        "draw", md5(concat_ws(":", "exchange", "event_seq_nb"))
    )
    deduplicated = max_row_per_key(
        with_tiebreaker, [*LISTING_DAY, "event_tm"], QUOTE_ORDER[1:]
    )
    log_mid = log(twice_midpoint().cast("double") / 2)
    updates = _drop_reverted_quotes(
        deduplicated.withColumn("level", log_mid), sized_by=valid_quotes
    )
    mid_series = scan(
        updates,
        SYMBOL_DAY,
        ["event_tm", "draw"],
        sized_by=with_tiebreaker,
        was=Lag("level"),
    )
    mid_return = col("level") - col("was")
    exchange_returns = mid_series.groupBy(
        *LISTING_DAY, time_bucket_index("event_tm", horizon).alias("slot")
    ).agg(
        count("*").alias("updates"),
        F.sum(zeroifnull(mid_return)).alias("own"),
    )

    # From here on, each window partition holds one row per exchange.
    bucket_return = F.sum("own").over(Window.partitionBy(*SYMBOL_DAY, "slot"))
    listing_totals = (
        exchange_returns.withColumn("agreement", col("own") * bucket_return)
        .groupBy(*LISTING)
        .agg(
            F.sum("updates").alias("update_count"),
            F.sum("agreement").alias("agreement"),
        )
    )
    symbol_window = Window.partitionBy("symbol")
    symbol_total = F.sum("agreement").over(symbol_window)
    contribution = col("contribution")
    clamped_contribution = when(contribution < 0, 0).otherwise(contribution)
    rank_window = symbol_window.orderBy(F.round(contribution, 9).desc(), "exchange")
    return (
        listing_totals.withColumn(
            "contribution",
            when(symbol_total > _NO_CHANGE_EPSILON, col("agreement") / symbol_total),
        )
        .withColumn(
            "share",
            clamped_contribution / F.sum(clamped_contribution).over(symbol_window),
        )
        .withColumn(
            "place", when(contribution.isNotNull(), row_number().over(rank_window))
        )
        .drop("agreement")
    )


def price_discovery_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each exchange's share of price discovery per symbol."""
    return discovery_shares(read_table(spark, data_dir, "quotes"))
