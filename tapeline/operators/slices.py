"""Split skewed groups into contiguous slices so that ordered operations on them run in parallel.

A window function processes each group in a single task, which adaptive execution cannot split.
Fixed time buckets are not enough, because market data is also skewed on individual timestamps: the
opening auction, null timestamps, one event resent in a loop. Slice boundaries are therefore derived
from a small sample, which identifies the groups that exceed the target rows per task and estimates
quantiles of their sort order. Sampling only affects partitioning; no rows or results change.
"""

from collections.abc import Sequence
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    broadcast,
    col,
    collect_list,
    count,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    rand,
    size,
    sort_array,
    struct,
    when,
)

from tapeline.operators.relations import null_safe_join
from tapeline.sources.scratch import materialize

GROUP = "_group"
SLICE = "_slice"

# Groups of up to this many rows are never split, regardless of the target rows per task.
MIN_GROUP_ROWS_SETTING = "spark.tapeline.slices.minGroupRows"
_DEFAULT_MIN_GROUP_ROWS = 50_000

# Cap on total rows / target rows per task, which bounds the data collected and broadcast.
_MAX_SHARES = 100_000

# Slices are smaller than the per-task target, as hash partitioning may send several to one task.
_SLICES_PER_SHARE = 4
_SAMPLES_PER_SLICE = 16
_SEED = 1


class SlicedRows(NamedTuple):
    """Rows with ``GROUP`` (null unless their group was split) and ``SLICE`` (0, 1, ... in order)."""

    rows: DataFrame
    any_cut: bool


class GroupSizes(NamedTuple):
    """The total row count and the row count of the largest group."""

    total: int
    largest: int


def slice_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sized_by: DataFrame | None = None,
    max_share: float = inf,
    sizes: GroupSizes | None = None,
) -> SlicedRows:
    """Assign each row a slice ID within its ``keys`` group, in ascending ``order``.

    This eagerly runs a sampling job. If ``df`` is expensive to compute, pass ``sized_by`` to sample
    a cheaper DataFrame with the same key and order columns and a similar distribution.
    ``max_share`` caps the target rows per task, for operations that cannot spill to disk.
    If precomputed ``sizes`` are given, sampling only runs when a group needs to be split.
    """
    sized_by = df if sized_by is None else sized_by
    target_rows = _target_rows_if_skewed(sized_by, keys, max_share, sizes)
    if target_rows is None:
        return SlicedRows(
            df.withColumns({GROUP: lit(None).cast("long"), SLICE: lit(0)}), False
        )

    boundary_table = _compute_slice_boundaries(sized_by, keys, order, target_rows)
    skewed_groups = df.sparkSession.createDataFrame(boundary_table)
    # Compare rows to boundaries using only as much of the sort key as makes the boundaries unique.
    if any(boundary_table["ties_in_order"].to_pylist()):
        df = _with_salt(df, skewed_groups, keys, order)
        sort_key = _sort_key(order, col("_draw"))
        boundaries = col("cuts")
    elif any(boundary_table["ties_in_lead"].to_pylist()):
        sort_key = struct(*order)
        boundaries = col("cuts.at")
    else:
        sort_key = col(order[0])
        boundaries = array_compact(col("cuts.at")[order[0]])

    skewed_groups = skewed_groups.select(*keys, GROUP, boundaries.alias("_cuts"))
    joined = null_safe_join(df, broadcast(skewed_groups), keys, "left").withColumn(
        "_position", sort_key
    )
    sliced = _assign_slice_ids(
        joined, most_cuts=max(map(len, boundary_table["cuts"]), default=0)
    )
    return SlicedRows(sliced.drop("_cuts", "_position", "_draw"), True)


def _with_salt(
    df: DataFrame, skewed_groups: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add the salt ``_draw``: random for rows whose sort key matches several boundaries, else 0.

    Tied rows can only be split randomly, and the salt must be stable across later passes and task
    retries. The salted rows are therefore materialized; the other rows are not.
    """
    join_keys = [*keys, *order]
    boundary_counts = (
        skewed_groups.select(*keys, inline("cuts.at"))
        .groupBy(*join_keys)
        .agg(count("*").alias("_n"))
    )
    hot_keys = broadcast(boundary_counts.filter("_n > 1").select(*join_keys))
    salted = materialize(
        null_safe_join(df, hot_keys, join_keys, "semi").withColumn("_draw", rand())
    )
    return (
        null_safe_join(df, hot_keys, join_keys, "anti")
        .withColumn("_draw", lit(0.0))
        .unionByName(salted)
    )


def _sort_key(order: Sequence[str], salt: Column) -> Column:
    return struct(struct(*order).alias("at"), salt.alias("draw"))


def _assign_slice_ids(df: DataFrame, most_cuts: int) -> DataFrame:
    """Add ``SLICE``, the number of sorted ``_cuts`` at or below ``_position``, by binary search."""
    df = df.withColumn(SLICE, lit(0))
    for bit in reversed(range(most_cuts.bit_length())):
        candidate_id = col(SLICE) + (1 << bit)
        reaches_boundary = get("_cuts", candidate_id - 1) <= col("_position")
        df = df.withColumn(
            SLICE, when(reaches_boundary, candidate_id).otherwise(col(SLICE))
        )
    return df


def _shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _sample_fraction(target_rows: float) -> float:
    return min(1.0, _SLICES_PER_SHARE * _SAMPLES_PER_SLICE / target_rows)


def _target_rows_if_skewed(
    df: DataFrame, keys: Sequence[str], max_share: float, sizes: GroupSizes | None
) -> float | None:
    """Return the target rows per task if any group exceeds it, otherwise None."""
    spark = df.sparkSession
    min_group_rows = int(
        spark.conf.get(MIN_GROUP_ROWS_SETTING, str(_DEFAULT_MIN_GROUP_ROWS))
    )
    fraction = _sample_fraction(min_group_rows)
    sample_counts = df.select(*keys).sample(fraction, _SEED).groupBy(*keys).count()
    estimated_sizes = sample_counts.agg(
        F.sum("count") / fraction, F.max("count") / fraction
    )
    total_rows, largest_group_rows = estimated_sizes.first() if sizes is None else sizes
    if total_rows is None:
        return None
    rows_per_partition = min(total_rows / _shuffle_partitions(spark), max_share)
    target_rows = max(rows_per_partition, min_group_rows, total_rows / _MAX_SHARES)
    return target_rows if largest_group_rows > target_rows else None


def _compute_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], target_rows: float
) -> pa.Table:
    """Return one row per skewed group: its keys, a ``GROUP`` ID and sorted boundaries (``cuts``).

    Every ``target_rows`` input rows yield 64 sampled rows and at most four boundaries. The ratio of
    total rows to ``target_rows`` is capped, so the result is safe to collect and broadcast.
    """
    samples_per_task = target_rows * _sample_fraction(target_rows)
    step = max(1, round(samples_per_task / _SLICES_PER_SHARE))

    def has_duplicates(values: Column) -> Column:
        return size(array_distinct(values)) < size(values)

    sample = df.select(*keys, *order).sample(_sample_fraction(target_rows), _SEED)
    return (
        sample.select(*keys, _sort_key(order, rand(_SEED + 1)).alias("position"))
        .groupBy(*keys)
        .agg(sort_array(collect_list("position")).alias("seen"))
        .filter(size("seen") > samples_per_task / 2)
        .withColumn("cuts", F.filter("seen", lambda _, index: (index + 1) % step == 0))
        .select(
            *keys,
            monotonically_increasing_id().alias(GROUP),
            "cuts",
            has_duplicates(col("cuts.at")[order[0]]).alias("ties_in_lead"),
            has_duplicates(col("cuts.at")).alias("ties_in_order"),
        )
        .toArrow()
    )
