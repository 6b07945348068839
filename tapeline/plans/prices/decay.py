"""Exponential moving average (EMA) of irregularly spaced trades.

Instead of decaying all earlier weights at every trade, each trade is weighted by the inverse of
the decay since the start of its epoch (the ``era`` column). That turns the recurrence into two
running sums, which can be computed in slices. Rescaling per epoch keeps the growing weights from
overflowing a double.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, struct

from tapeline.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    time_bucket_index,
    time_bucket_start,
    micros_between,
)
from tapeline.functions.prices import is_priced_trade
from tapeline.operators.relations import union_all
from tapeline.operators.scan import Lead, RunningSum, scan
from tapeline.schema import SYMBOL_DAY
from tapeline.sources.warehouse import read_table

_HALF_LIVES_PER_EPOCH = 576

# After two full epochs of decay, a weight is below the smallest positive double.
_LOOKBACK_EPOCHS = 2


def exponential_average(trades: DataFrame, half_life: int = 10 * MINUTE) -> DataFrame:
    """Compute the intraday price EMA at each trade time, with ``half_life`` in seconds."""
    epoch_seconds = _HALF_LIVES_PER_EPOCH * half_life
    elapsed = micros_between(time_bucket_start("era", epoch_seconds), "event_tm")
    weighted = (
        trades.filter(is_priced_trade())
        .withColumn("era", time_bucket_index("event_tm", epoch_seconds))
        .withColumn(
            "weight", F.pow(lit(2.0), elapsed / (half_life * MICROS_PER_SECOND))
        )
        .withColumn("amount", col("weight") * col("trade_pr").cast("double"))
        .select(*SYMBOL_DAY, "era", "event_tm", "weight", "amount")
    )

    # Carry each epoch's totals into the next epochs as null-timestamp rows, which sort first.
    decay = F.pow(lit(0.5), _HALF_LIVES_PER_EPOCH * col("later") / 2)
    carryover = (
        weighted.groupBy(*SYMBOL_DAY, "era")
        .agg(F.sum("weight").alias("weight"), F.sum("amount").alias("amount"))
        .withColumn("later", explode(sequence(lit(1), lit(_LOOKBACK_EPOCHS))))
        .select(
            *SYMBOL_DAY,
            (col("era") + col("later")).alias("era"),
            # Decay in two steps, because the full factor would underflow before the product does.
            *((col(name) * decay * decay).alias(name) for name in ("weight", "amount")),
        )
    )
    running = scan(
        union_all([weighted, carryover]),
        [*SYMBOL_DAY, "era"],
        ["event_tm"],
        sized_by=weighted,
        weights=RunningSum("weight"),
        amounts=RunningSum("amount"),
        successor=Lead(struct("event_tm")),
    )
    time = col("event_tm")
    return running.filter(
        time.isNotNull() & ~col("successor.event_tm").eqNullSafe(time)
    ).select(
        *SYMBOL_DAY,
        time,
        (col("amounts") / col("weights")).alias("ema_pr"),
        (col("weights") / col("weight")).alias("weight_sum"),
    )


def exponential_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's price EMA with a ten-minute half-life."""
    return exponential_average(read_table(spark, data_dir, "trades"))
