"""Message arrival metrics: latency, out-of-order delivery and peak rate.

Metrics are computed per exchange and date. This produces a few very large groups, which
:func:`~tapeline.operators.scan.scan` splits into slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from tapeline.functions.clock import (
    HALF_HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    time_bucket_index,
    duration,
    micros_between,
)
from tapeline.operators.relations import null_safe_join
from tapeline.operators.rolling import trailing_sum
from tapeline.operators.scan import GroupSum, RunningMax, RunningSum, scan
from tapeline.operators.versions import union_events
from tapeline.schema import EXCHANGE_DAY, TYPED_EVENT_KEY
from tapeline.sources.scratch import materialize
from tapeline.sources.warehouse import read_market

_LATENESS_SECONDS = {
    "late_rows": 0,
    "over_1s": 1,
    "over_1m": MINUTE,
    "over_30m": HALF_HOUR,
}


def _drop_null_timestamps(events: DataFrame) -> DataFrame:
    return events.filter(col("event_tm").isNotNull() & col("arrival_tm").isNotNull())


def delay_percentiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of the delay from event time to first arrival.

    Delays are first aggregated into a histogram, so only distinct values need to be sorted.
    """
    feed_keys = (*EXCHANGE_DAY, "rec_type")
    first_delay = micros_between("event_tm", F.min("arrival_tm")).alias("delay")
    delays = _drop_null_timestamps(events).groupBy(*TYPED_EVENT_KEY).agg(first_delay)
    histogram = materialize(delays.groupBy(*feed_keys, "delay").count())
    ranked = scan(
        histogram,
        feed_keys,
        ["delay"],
        rank=RunningSum("count"),
        size=GroupSum("count"),
    )
    delay = col("delay")

    def percentile(percent: int) -> Column:
        reaches_percentile = col("rank") * 100 >= col("size") * percent
        return F.min(when(reaches_percentile, delay)).alias(f"p{percent}_us")

    return ranked.groupBy(*feed_keys).agg(
        F.sum("count").alias("event_count"),
        *map(percentile, percentiles),
        F.max(delay).alias("max_us"),
        F.sum(when(delay < 0, col("count")).otherwise(0)).alias("negative_count"),
    )


def measure_out_of_order_events(events: DataFrame) -> DataFrame:
    """Count rows by how far their event time lags the maximum event time of earlier arrivals."""
    # Break ties by event time so that rows arriving together do not mark each other as late.
    order = ["arrival_tm", "event_tm"]
    arrivals = _drop_null_timestamps(events).select(*EXCHANGE_DAY, *order)
    with_lateness = scan(
        arrivals, EXCHANGE_DAY, order, newest_tm=RunningMax("event_tm")
    ).select(*EXCHANGE_DAY, micros_between("event_tm", "newest_tm").alias("lateness"))
    late_counts = (
        count_if(col("lateness") > seconds * MICROS_PER_SECOND).alias(name)
        for name, seconds in _LATENESS_SECONDS.items()
    )
    return with_lateness.groupBy(*EXCHANGE_DAY).agg(
        count("*").alias("row_count"),
        *late_counts,
        F.max("lateness").alias("max_late_us"),
    )


def _filter_peak_candidates(
    messages: DataFrame, window_sizes: Sequence[int]
) -> DataFrame:
    """Keep the ``messages`` that could fall in a peak window, and add the daily ``message_count``.

    Pruning uses per-second counts as bounds. A window's count is at most the sum of the buckets it
    overlaps, and the peak is at least the sum of any consecutive buckets that exactly fill a window.
    """
    day_window = Window.partitionBy(*EXCHANGE_DAY)
    bucketed = messages.withColumn("second", time_bucket_index("arrival_tm"))
    bucket_counts = (
        bucketed.groupBy(*EXCHANGE_DAY, "second").count().withColumn("reach", lit(None))
    )
    # Set ``reach`` to the largest window size whose peak could end in that second.
    for window_size in sorted(window_sizes):
        upper_bound = trailing_sum("count", window_size, keys=EXCHANGE_DAY)
        lower_bound = trailing_sum("count", window_size - 1, keys=EXCHANGE_DAY)
        bucket_counts = bucket_counts.withColumns(
            {"touched": upper_bound, "filled": lower_bound}
        )
        is_candidate = col("touched") >= F.max("filled").over(day_window)
        bucket_counts = bucket_counts.withColumn(
            "reach", when(is_candidate, window_size).otherwise(col("reach"))
        )
    candidate_buckets = materialize(
        bucket_counts.withColumn("message_count", F.sum("count").over(day_window))
        .withColumn("second", explode(sequence(col("second") - col("reach"), "second")))
        .select(*EXCHANGE_DAY, "second", "message_count")
        .distinct()
    )
    return materialize(
        null_safe_join(bucketed, candidate_buckets, [*EXCHANGE_DAY, "second"], "inner")
    )


def find_peak_loads(
    events: DataFrame, window_sizes: Sequence[int] = (1, MINUTE)
) -> DataFrame:
    """Find the peak message count for each sliding window size, given in seconds.

    Each message contributes +1 when it arrives and -1 when it expires from the window. The window
    count is the running sum of these deltas. Messages that cannot fall in a peak window are pruned
    before sorting, which only lowers counts that were already below the peak.
    """
    arrival_time = col("arrival_tm")
    change_points = (
        struct((arrival_time + duration(age)).alias("at"), lit(-age).alias("minus_age"))
        for age in (0, *window_sizes)
    )
    messages = events.filter(arrival_time.isNotNull()).select(
        *EXCHANGE_DAY, arrival_time
    )
    changes = _filter_peak_candidates(messages, window_sizes).select(
        *EXCHANGE_DAY, "message_count", inline(array(*change_points))
    )
    is_arrival = col("minus_age") == 0
    running_counts = {
        f"load_{window_size}": RunningSum(
            is_arrival.cast("int") - (col("minus_age") == -window_size).cast("int")
        )
        for window_size in window_sizes
    }
    # Expirations sort before arrivals with the same timestamp.
    counts_at_arrival = scan(
        changes, EXCHANGE_DAY, ["at", "minus_age"], **running_counts
    ).filter(is_arrival)
    peaks = (
        struct(
            lit(window_size).alias("window_s"),
            F.max(count_column).alias("peak_count"),
            F.min(struct(-col(count_column), "at"))["at"].alias("peak_end_tm"),
            F.max("message_count").alias("message_count"),
        )
        for window_size, count_column in zip(window_sizes, running_counts)
    )
    daily_peaks = counts_at_arrival.groupBy(*EXCHANGE_DAY).agg(
        array(*peaks).alias("peaks")
    )
    return daily_peaks.select(*EXCHANGE_DAY, inline("peaks"))


def arrival_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily latency percentiles for each exchange, for service-level reports."""
    return delay_percentiles(union_events(*read_market(spark, data_dir)))


def out_of_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-order arrivals per exchange, to help set a streaming job's allowed lateness."""
    return measure_out_of_order_events(union_events(*read_market(spark, data_dir)))


def peak_message_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each exchange's daily peak rate per sliding second and minute, for capacity planning."""
    return find_peak_loads(union_events(*read_market(spark, data_dir)))
