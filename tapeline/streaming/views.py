"""Live views: incrementally maintained tables that accept arbitrarily late rows and corrections.

A watermark would drop late rows, and without one Spark's state store would grow without bound.
A live view instead persists its input in a journal, a Parquet table partitioned by date, hour and
batch. Each micro-batch recomputes only the results it invalidates, from the journal rows they
depend on, and rewrites only their hourly partitions. Other partitions are not read.

Selecting those rows is cheap only while the affected keys can be broadcast. When a micro-batch
affects too many keys, a view may instead recompute all keys in the affected time buckets.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_or,
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tapeline.functions.clock import DAY, HOUR, time_bucket_index, time_bucket_start
from tapeline.operators.relations import null_safe_join
from tapeline.session import run_in_background
from tapeline.sources.folders import Folder
from tapeline.sources.scratch import materialize, scratch_scope
from tapeline.sources.tables import (
    DatePartitionedTable,
    HourPartitionedTable,
    distinct_dates,
)
from tapeline.sources.warehouse import Warehouse
from tapeline.streaming.runner import checkpointed_writer, stream_state_dir

_BUCKET = "_cell"

# Approximate in-memory size of a bucket row. Spark estimates from the much smaller Parquet size.
_BUCKET_BYTES = 64


@dataclass(frozen=True)
class InvalidationWindow:
    """Defines which results a row invalidates, in time buckets (cells) of ``seconds`` per ``keys``.

    A row invalidates results whose ``result_time`` falls from ``back`` buckets before its
    ``event_tm`` bucket to ``ahead`` buckets after it. ``seconds`` must divide an hour evenly. Like
    hourly partitions, buckets are indexed by time of day. ``may_merge`` allows merging buckets
    across keys. It suits results computed in one shuffle, which cost no more to recompute than a
    join against buckets too numerous to broadcast.
    """

    keys: Sequence[str]
    result_time: str
    seconds: int
    back: int = 0
    ahead: int = 0
    may_merge: bool = False

    def _cell(self, index: Column) -> Column:
        return pmod(index, lit(DAY // self.seconds)).alias(_BUCKET)

    def _located(self, df: DataFrame, time_col: str) -> DataFrame:
        return df.select("*", self._cell(time_bucket_index(time_col, self.seconds)))

    def cells_around(self, df: DataFrame, merged: bool = False) -> DataFrame:
        """Return the buckets that ``df`` invalidates, flagged ``stale``, and those they depend on.

        A ``merged`` bucket covers all keys of its date and replaces about ``size`` per-key buckets.
        """
        group_keys = ["trade_dt"] if merged else self.keys
        key_count = approx_count_distinct(xxhash64(*self.keys)) if merged else lit(1)
        input_buckets = (
            self._located(df, "event_tm")
            .groupBy(*group_keys, _BUCKET)
            .agg(key_count.alias("size"))
        )
        span = self.back + self.ahead
        offset = col("offset")
        if span == 0:
            return input_buckets.withColumn("stale", lit(True))
        return (
            input_buckets.withColumn("offset", explode(sequence(lit(-span), lit(span))))
            .groupBy(*group_keys, self._cell(col(_BUCKET) + offset))
            .agg(
                F.max("size").alias("size"),
                bool_or(offset.between(-self.back, self.ahead)).alias("stale"),
            )
        )

    def select(
        self, df: DataFrame, time_col: str, buckets: DataFrame, how: str
    ) -> DataFrame:
        """Keep rows with ``time_col`` in (``left_semi``) or outside (``left_anti``) ``buckets``."""
        join_keys = [key for key in self.keys if key in buckets.columns]
        if join_keys == ["trade_dt"]:
            # Safe to broadcast: merged buckets per date are bounded regardless of row count.
            buckets = broadcast(buckets)
        return null_safe_join(
            self._located(df, time_col), buckets, [*join_keys, _BUCKET], how
        ).drop(_BUCKET)


class _BatchExtent:
    """Collects a micro-batch's merged buckets in one pass. Each hourly partition has only a few."""

    def __init__(self, reach: InvalidationWindow, batch_df: DataFrame):
        self._cells_per_hour = HOUR // reach.seconds
        self._found = reach.cells_around(
            batch_df.dropna(subset="trade_dt"), merged=True
        ).toArrow()
        self.cells = batch_df.sparkSession.createDataFrame(self._found).coalesce(1)

    def is_wide(self) -> bool:
        """Whether the single cells would exceed ``spark.sql.autoBroadcastJoinThreshold``."""
        sql_conf = self.cells.sparkSession._jsparkSession.sessionState().conf()
        bucket_count = sum(self._found["size"].to_pylist())
        return bucket_count * _BUCKET_BYTES > sql_conf.autoBroadcastJoinThreshold()

    def partly_stale_hours(self) -> dict[str, set[int]]:
        """Return the hours of each date in which some, but not all, merged buckets are stale."""
        stale_counts = Counter(
            (bucket["trade_dt"], bucket[_BUCKET] // self._cells_per_hour)
            for bucket in self._found.to_pylist()
            if bucket["stale"]
        )
        hours_by_date = defaultdict(set)
        for (date, hour), stale_count in stale_counts.items():
            if stale_count < self._cells_per_hour:
                hours_by_date[date].add(hour)
        return dict(hours_by_date)


@dataclass(frozen=True)
class LiveView:
    """A materialized view of ``compute`` applied to all input received from a stream.

    ``condense`` filters or pre-aggregates each micro-batch before it is journaled. Rows affect only
    results for their own trade date. Without a narrower ``reach``, the whole date is recomputed,
    which suits a view whose journal is pre-aggregated to about the size of its results.
    """

    name: str
    schema: StructType
    condense: Callable[[DataFrame], DataFrame]
    compute: Callable[[DataFrame], DataFrame]
    reach: InvalidationWindow | None = None

    def table(self, warehouse: Warehouse) -> DatePartitionedTable:
        """Return the result table, current as of the last completed micro-batch."""
        table_args = warehouse.spark, warehouse.path(self.name), self.schema
        if self.reach:
            return HourPartitionedTable(*table_args, time=self.reach.result_time)
        return DatePartitionedTable(*table_args)

    def follow(
        self, stream_df: DataFrame, warehouse: Warehouse, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query that maintains the result table from ``stream_df``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.apply(warehouse, batch_df, batch_id)

        self.table(warehouse).create()
        return (
            checkpointed_writer(stream_df, warehouse, self.name, every)
            .foreachBatch(process_batch)
            .start()
        )

    @scratch_scope()
    def apply(self, warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the result table. This operation is idempotent."""
        spark = warehouse.spark
        state_dir = stream_state_dir(warehouse, self.name)
        is_first_attempt = Folder(spark, f"{state_dir}/attempts").write_new(
            str(batch_id)
        )

        entries = self.condense(batch_df).withColumn(
            "batch_id", lit(batch_id).cast("long")
        )
        table_cls = HourPartitionedTable if self.reach else DatePartitionedTable
        journal = table_cls(spark, f"{state_dir}/journal", entries.schema)
        table = self.table(warehouse)
        with run_in_background(spark, journal.replace_folders, entries, ["batch_id"]):
            # An earlier attempt may have failed mid-overwrite, so retries recompute whole dates.
            can_reuse_results = (
                self.reach and is_first_attempt and table.has_date_folders()
            )
            extent = (
                _BatchExtent(self.reach, entries)
                if can_reuse_results and self.reach.may_merge
                else None
            )
            dates = distinct_dates(extent.cells if extent else batch_df)
            is_incremental = can_reuse_results and table.date_folders(dates)
            exceeds_broadcast_limit = extent and extent.is_wide()
            if is_incremental and not exceeds_broadcast_limit:
                buckets = materialize(self.reach.cells_around(entries))

        if is_incremental and exceeds_broadcast_limit:
            self._revise(table, journal, extent.cells, extent.partly_stale_hours())
        elif is_incremental:
            self._revise(table, journal, buckets)
        else:
            table.refresh(self.compute(journal.read(dates).drop("batch_id")), dates)

    def _revise(
        self,
        table: HourPartitionedTable,
        journal: HourPartitionedTable,
        buckets: DataFrame,
        partly_stale_hours: Mapping[str, set[int]] | None = None,
    ) -> None:
        """Recompute results in stale ``buckets``, preserving the other rows in their partitions.

        If ``partly_stale_hours`` is given, existing results are read only from those partitions,
        since the rest have no rows to preserve.
        """
        filter_by_buckets = self.reach.select
        time_col = self.reach.result_time
        stale_buckets = buckets.filter("stale")
        bucket_start = time_bucket_start(_BUCKET, self.reach.seconds)
        history = journal.read(
            journal.touched_by(buckets.withColumn("event_tm", bucket_start))
        )
        recomputed_df = self.compute(
            filter_by_buckets(
                history.drop("batch_id"), "event_tm", buckets, "left_semi"
            )
        )
        affected_hours = table.touched_by(
            stale_buckets.withColumn(time_col, bucket_start)
        )
        existing_df = table.read(
            affected_hours if partly_stale_hours is None else partly_stale_hours
        )
        unchanged_df = filter_by_buckets(
            existing_df, time_col, stale_buckets, "left_anti"
        )
        table.refresh(
            unchanged_df.unionByName(
                filter_by_buckets(recomputed_df, time_col, stale_buckets, "left_semi")
            ),
            affected_hours,
        )
