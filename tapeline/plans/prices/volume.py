"""Volume metrics: volume-weighted average price (VWAP) and value areas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from tapeline.functions.clock import HALF_HOUR, time_bucket_index, time_bucket_start
from tapeline.functions.prices import is_priced_trade, mean_price
from tapeline.operators.asof import asof_join
from tapeline.operators.scan import GroupSum, RunningSum, scan
from tapeline.operators.versions import max_row_per_key
from tapeline.schema import EVENT_KEY, PRICE_SUM, SYMBOL_DAY, TRADE
from tapeline.sources.scratch import materialize
from tapeline.sources.warehouse import read_table


def latest_valid_trades(sized_trades: DataFrame) -> DataFrame:
    """Return each trade's latest version if it has a timestamp and a positive price and size."""
    timestamped = sized_trades.filter(isnotnull("event_tm"))
    latest = max_row_per_key(
        timestamped, EVENT_KEY, [*TRADE.version_order, "trade_size"]
    )
    return latest.filter(is_priced_trade() & (col("trade_size") > 0))


def compute_vwap(sized_trades: DataFrame, interval: int = HALF_HOUR) -> DataFrame:
    """Compute each symbol's volume, turnover and VWAP at the ``day`` and ``interval`` levels."""
    bar_start = time_bucket_start(time_bucket_index("event_tm", interval), interval)
    aggregates = {
        "trade_count": count("*"),
        "volume": F.sum("trade_size"),
        "turnover": F.sum(col("trade_pr") * col("trade_size")).cast(PRICE_SUM),
    }
    interval_keys = [*SYMBOL_DAY, "bar_start"]
    return (
        latest_valid_trades(sized_trades)
        .groupBy(*SYMBOL_DAY, bar_start.alias("bar_start"))
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .groupingSets([SYMBOL_DAY, interval_keys], *interval_keys)
        .agg(*(F.sum(name).alias(name) for name in aggregates))
        .select(
            when(isnull("bar_start"), "day").otherwise("interval").alias("level"),
            *interval_keys,
            *aggregates,
            mean_price(col("turnover"), col("volume")).alias("vwap_pr"),
        )
    )


def value_areas(sized_trades: DataFrame, percent: int = 70) -> DataFrame:
    """Compute the highest-volume price and the value area per symbol and day.

    The value area is the narrowest price range with at least ``percent`` of the volume. Ties are
    broken by higher volume, then lower price. An as-of join on cumulative volume finds the tightest
    lower bound for each candidate upper bound.
    """
    by_price = latest_valid_trades(sized_trades).groupBy(*SYMBOL_DAY, "trade_pr")
    price_levels = materialize(by_price.agg(F.sum("trade_size").alias("size")))
    aggregates = {"upto": RunningSum("size"), "volume": GroupSum("size")}
    cumulative = scan(price_levels, SYMBOL_DAY, ["trade_pr"], **aggregates)

    target_volume = call_function("div", col("volume") * percent + 99, lit(100))
    highs = cumulative.withColumn("below", col("upto") - target_volume)
    lows = cumulative.withColumn("below", col("upto") - col("size"))
    ranges = asof_join(
        highs, lows, SYMBOL_DAY, ["below"], low=struct("trade_pr", "below")
    )

    price = col("trade_pr")
    low = col("low.trade_pr")
    volume = col("upto") - col("low.below")
    peak = struct(price.alias("peak_pr"), col("size").alias("peak_volume"))
    area = struct(
        low.alias("area_low_pr"),
        price.alias("area_high_pr"),
        volume.alias("area_volume"),
    )
    summary = ranges.groupBy(*SYMBOL_DAY, "volume").agg(
        min_by(peak, struct(-col("size"), price)).alias("peak"),
        min_by(area, when(low.isNotNull(), struct(price - low, -volume, low))).alias(
            "area"
        ),
    )
    return summary.select(*SYMBOL_DAY, "volume", "peak.*", "area.*")


def volume_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's traded volume and VWAP, by day and by half-hour."""
    return compute_vwap(read_table(spark, data_dir, "sized_trades"))


def volume_value_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-volume price and the 70% value area per symbol and day."""
    return value_areas(read_table(spark, data_dir, "sized_trades"))
