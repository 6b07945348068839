"""The end-of-day load: deduplicate staged events and publish them partitioned by trade date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tapeline.jobs.tracker import ANALYTICS, INGESTION, JobTracker
from tapeline.operators.versions import (
    is_publishable,
    latest_versions,
    union_events,
    select_staged_by_kind,
)
from tapeline.schema import KINDS, QUOTE, TRADE, EventKind
from tapeline.session import run_concurrently
from tapeline.sources.warehouse import Warehouse


def filter_publishable(staged: DataFrame, kind: EventKind) -> DataFrame:
    """Return all staged event versions of the given kind that have a trade date."""
    return select_staged_by_kind(staged, kind).filter(is_publishable())


def load_staged(warehouse: Warehouse, kinds: Sequence[EventKind] = KINDS) -> None:
    """Overwrite only the staged date partitions with the latest version of each event.

    The result depends only on staging, so the load is idempotent and safe to rerun if interrupted.
    """
    staged = warehouse.staged.read()

    def load_table(kind: EventKind) -> None:
        warehouse.events(kind).replace_dates(
            latest_versions(filter_publishable(staged, kind), kind)
        )

    run_concurrently(warehouse.spark, load_table, kinds)


def run_reload(warehouse: Warehouse, tracker: JobTracker) -> None:
    """Rerun the load without reading feeds, using the analytics job's status and preconditions."""
    with tracker.running(ANALYTICS):
        load_staged(warehouse)


def run_import(warehouse: Warehouse, tracker: JobTracker, source: Warehouse) -> None:
    """Import trades and quotes from ``source`` unchanged, tracked as the day's ingestion job."""

    def copy_table(kind: EventKind) -> None:
        warehouse.events(kind).replace_dates(source.events(kind).read())

    with tracker.running(INGESTION):
        run_concurrently(warehouse.spark, copy_table, KINDS)


def read_published_events(warehouse: Warehouse) -> DataFrame:
    """Return the union of both end-of-day tables, with ``rec_type`` identifying the event kind."""
    return union_events(warehouse.events(TRADE).read(), warehouse.events(QUOTE).read())


def _preview_load(spark: SparkSession, data_dir: str, kind: EventKind) -> DataFrame:
    sandbox = Warehouse(spark, data_dir).sandbox("staged_events")
    load_staged(sandbox, [kind])
    return sandbox.events(kind).read()


def eod_load_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged trades into an empty sandbox and return the trade table."""
    return _preview_load(spark, data_dir, TRADE)


def eod_load_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged quotes into an empty sandbox and return the quote table."""
    return _preview_load(spark, data_dir, QUOTE)


def eod_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload staging over a sandbox copy of the stored tables and return the trades and quotes."""
    source = Warehouse(spark, data_dir)
    sandbox = source.sandbox("staged_events")
    tracker = JobTracker(sandbox)
    run_import(sandbox, tracker, source)
    run_reload(sandbox, tracker)
    return read_published_events(sandbox)
