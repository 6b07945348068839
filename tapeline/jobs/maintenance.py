"""In-place maintenance of the end-of-day tables: merging corrections and compaction."""

from collections.abc import Collection, Iterator
from hashlib import sha1

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from tapeline.jobs.end_of_day import (
    filter_publishable,
    read_published_events,
    run_import,
)
from tapeline.jobs.tracker import JobTracker
from tapeline.operators.relations import null_safe_join, union_all
from tapeline.operators.versions import latest_versions, union_events
from tapeline.schema import (
    EVENT_KEY,
    KINDS,
    PRICE_SUM,
    TYPED_EVENT_KEY,
    VERSION_ORDER,
    EventKind,
)
from tapeline.session import run_concurrently
from tapeline.sources.folders import Folder
from tapeline.sources.tables import DatePartitionedTable, batch_dates, rows_per_date
from tapeline.sources.warehouse import Warehouse


def merge_staged(warehouse: Warehouse, staged: DataFrame) -> dict[EventKind, list[str]]:
    """Upsert ``staged`` events, keeping the latest stored or staged version of each event.

    Reads and rewrites only the partitions with staged rows, and returns their dates. The merge is
    idempotent.
    """

    def merge_table(kind: EventKind) -> list[str]:
        updates = filter_publishable(staged, kind)
        table = warehouse.events(kind)
        dates = table.touched_by(updates)
        table.rewrite(
            lambda stored: latest_versions(stored.unionByName(updates), kind), dates
        )
        return list(dates)

    return dict(zip(KINDS, run_concurrently(warehouse.spark, merge_table, KINDS)))


def _find_uncompacted_partitions(
    table: DatePartitionedTable, dates: Collection[str]
) -> Iterator[tuple[str, Folder, str]]:
    """Yield (date, folder, marker name) for partitions whose current files have no marker."""
    for path, day in table.date_folders(dates).items():
        folder = Folder(table.spark, path)
        marker = (
            "_COMPACTED-" + sha1(" ".join(folder.names("[^_.]*")).encode()).hexdigest()
        )
        if not folder.contains(marker):
            yield day, folder, marker


def compact(warehouse: Warehouse, rows_per_step: int = 500_000_000) -> None:
    """Compact the date partitions of both tables, dropping duplicates and superseded versions.

    Dates are processed in batches of about ``rows_per_step`` rows. Dates whose files are unchanged
    since the last compaction are skipped, so an interrupted run resumes at the unfinished batch.
    """

    def compact_table(kind: EventKind) -> None:
        table = warehouse.events(kind)
        table.prepare()
        counts = rows_per_date(table.read())
        pending = {
            day: counts[day]
            for day, _, _ in _find_uncompacted_partitions(table, counts)
        }
        for batch in batch_dates(pending, rows_per_step):
            table.rewrite(lambda stored: latest_versions(stored, kind), batch)
            for _, folder, marker in _find_uncompacted_partitions(table, batch):
                folder.write_new(marker)

    run_concurrently(warehouse.spark, compact_table, KINDS)


def classify_merge_actions(
    before: DataFrame, after: DataFrame, kind: EventKind
) -> DataFrame:
    """Label each event in ``after`` with its merge ``action``: inserted, updated or kept."""
    version = struct(*kind.version_order)
    stored = latest_versions(before, kind).select(*EVENT_KEY, version.alias("stored"))
    action = (
        when(col("stored").isNull(), "inserted")
        .when(col("stored") == version, "kept")
        .otherwise("updated")
    )
    return null_safe_join(after, stored, EVENT_KEY, "left").select(
        *after.columns, action.alias("action")
    )


def build_compaction_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the rows removed by compaction per record type and date, with a price checksum."""
    group_cols = ("rec_type", "trade_dt")
    distinct_rows = before.groupBy(*before.columns).agg(count("*").alias("copies"))
    price = coalesce("trade_pr", "bid_pr").alias("price")
    retained_rows = after.select(*group_cols, lit(1).alias("kept"), price)
    return (
        union_all([distinct_rows.select(*group_cols, "copies"), retained_rows])
        .groupBy(*group_cols)
        .agg(
            F.sum("copies").alias("rows_before"),
            count("kept").alias("rows_after"),
            (F.sum("copies") - count("copies")).alias("exact_repeats"),
            (count("copies") - count("kept")).alias("superseded"),
            coalesce(F.sum("price"), lit(0)).cast(PRICE_SUM).alias("price_sum"),
        )
    )


def merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staged events into a sandbox copy of the tables and return each event's action."""
    source = Warehouse(spark, data_dir)
    sandbox = source.sandbox()

    def copy_latest(kind: EventKind) -> None:
        sandbox.events(kind).replace_dates(
            latest_versions(source.events(kind).read(), kind)
        )

    run_concurrently(spark, copy_latest, KINDS)
    merged_dates = merge_staged(sandbox, source.staged.read())

    def with_actions(kind: EventKind) -> DataFrame:
        dates = merged_dates[kind]
        merged = sandbox.events(kind)
        unaffected = merged.read().filter(~col("trade_dt").isin(dates))
        affected = classify_merge_actions(
            source.events(kind).read(dates), merged.read(dates), kind
        )
        return affected.unionByName(unaffected.withColumn("action", lit("kept")))

    events = union_events(*map(with_actions, KINDS))
    return events.select(*TYPED_EVENT_KEY, *VERSION_ORDER, "action")


def compact_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a sandbox copy of the stored tables and report the rows removed per date."""
    source = Warehouse(spark, data_dir)
    sandbox = source.sandbox()
    run_import(sandbox, JobTracker(sandbox), source)
    compact(sandbox)
    return build_compaction_report(
        read_published_events(source), read_published_events(sandbox)
    )
