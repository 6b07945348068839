"""Jobs that publish the analytical quotes: single-date runs, backfills and restatements."""

import json
import logging
import uuid
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, explode, struct, when

from tapeline.functions.clock import parse_trade_date, shift_date, shift_dates
from tapeline.jobs.end_of_day import load_staged, run_import
from tapeline.jobs.tracker import ANALYTICS, INGESTION, SUCCESS, JobTracker
from tapeline.operators.slices import GroupSizes
from tapeline.operators.versions import (
    is_publishable,
    union_events,
    select_staged_events,
)
from tapeline.plans.tape.enrichment import analytical_quotes
from tapeline.schema import (
    ANALYTICAL_QUOTE,
    EVENT_KEY,
    KINDS,
    LISTING_DAY,
    QUOTE,
    TRADE,
)
from tapeline.session import run_in_background
from tapeline.sources.folders import Folder
from tapeline.sources.scratch import materialize, scratch_scope
from tapeline.sources.tables import batch_dates, distinct_dates, rows_per_date
from tapeline.sources.warehouse import Warehouse

_FINISHED_MARKER = "_FINISHED"

_log = logging.getLogger(__name__)


def compute_analytics_for_dates(
    warehouse: Warehouse, dates: Sequence[str], sizes: GroupSizes | None = None
) -> DataFrame:
    """Compute analytical quotes for ``dates``, reading only those dates and prior-day trades."""
    trades = warehouse.events(TRADE)
    quotes = warehouse.events(QUOTE)
    prior_trades = trades.read(shift_dates(dates, -1))
    return analytical_quotes(
        trades.read(dates), quotes.read(dates), prior_trades, sizes
    )


@scratch_scope()
def _publish_dates(
    warehouse: Warehouse, dates: Sequence[str], sizes: GroupSizes | None = None
) -> None:
    analytics_df = compute_analytics_for_dates(warehouse, dates, sizes)
    warehouse.analytical.replace_dates(analytics_df, rebalance=len(dates) > 1)


def _count_events(
    warehouse: Warehouse, dates: Sequence[str] | None, skipped: Collection[str]
) -> dict[str, Row]:
    """Count ``quotes``, total ``events`` and the ``largest`` listing's events for each date."""
    events = union_events(*(warehouse.events(kind).read(dates) for kind in KINDS))
    is_quote = col("rec_type") == QUOTE.code
    listing_counts = (
        events.filter(~col("trade_dt").isin(*skipped))
        .groupBy(*LISTING_DAY)
        .agg(count_if(is_quote).alias("quotes"), F.count("*").alias("events"))
    )
    totals = [F.sum(name).alias(name) for name in ("quotes", "events")]
    return rows_per_date(
        listing_counts, struct(*totals, F.max("events").alias("largest"))
    )


def dates_affected_by_staging(warehouse: Warehouse) -> list[str]:
    """Return the staged dates, plus the day after each staged trade date, which uses its close."""
    events = select_staged_events(warehouse.staged.read()).filter(is_publishable())
    # One row per partition that the load overwrites: too few to justify another shuffle.
    partitions = events.select("rec_type", "trade_dt").distinct().coalesce(1)
    next_day = parse_trade_date(shift_date(1)).cast("string")
    affected_dates = array("trade_dt", when(col("rec_type") == TRADE.code, next_day))
    return distinct_dates(partitions.select(explode(affected_dates).alias("trade_dt")))


def run_analytics(
    warehouse: Warehouse, tracker: JobTracker, trade_dt: str | None = None
) -> None:
    """Publish analytical quotes for one date, by default the day before the tracker's run date."""
    with tracker.running(ANALYTICS):
        _publish_dates(warehouse, [trade_dt or tracker.yesterday])


def backfill(
    warehouse: Warehouse,
    name: str = "backfill",
    dates: Sequence[str] | None = None,
    quotes_per_step: int = 500_000_000,
) -> list[str]:
    """Publish analytical quotes for ``dates`` (default: all) and return the dates this call wrote.

    Small dates are batched up to ``quotes_per_step`` quotes. A large date gets its own batch and
    is written without a second shuffle. Each batch is checkpointed under ``name`` once written.
    If the last run with that name did not finish, its checkpointed dates are skipped and partially
    written dates are overwritten. After a completed run, all dates are recomputed.
    """
    runs_dir = f"{warehouse.root}/progress/{name}"
    completed_runs = Folder(warehouse.spark, runs_dir).count(f"*/{_FINISHED_MARKER}")
    checkpoint_dir = Folder(warehouse.spark, f"{runs_dir}/{completed_runs + 1}")
    # A checkpoint file is empty if the run was interrupted while writing it.
    checkpoints = (
        json.loads(checkpoint_dir.read(file) or "[]")
        for file in checkpoint_dir.names("*.json")
    )
    completed_dates = set().union(*checkpoints)
    # One aggregation both sizes the batches and detects skewed listings too large for one task.
    counts = _count_events(warehouse, dates, skipped=completed_dates)
    pending = {day: count.quotes for day, count in counts.items() if count.quotes}

    warehouse.analytical.create()
    for batch in batch_dates(pending, quotes_per_step):
        sizes = GroupSizes(
            total=sum(counts[day].events for day in batch),
            largest=max(counts[day].largest for day in batch),
        )
        _publish_dates(warehouse, batch, sizes)
        checkpoint_dir.write_new(f"{uuid.uuid4().hex}.json", json.dumps(batch))
        _log.info("%s: published %d dates, up to %s", name, len(batch), batch[-1])
    checkpoint_dir.write_new(_FINISHED_MARKER)
    return list(pending)


def restate(warehouse: Warehouse) -> DataFrame:
    """Reload from staging, recompute the affected dates, and return the changed rows."""
    dates = dates_affected_by_staging(warehouse)
    load_staged(warehouse)
    table = warehouse.analytical
    table.create()
    recomputed = materialize(compute_analytics_for_dates(warehouse, dates))
    changes = materialize(diff_quotes(table.read(dates), recomputed))
    table.replace_dates(recomputed)
    return changes


def diff_quotes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the changed analytical quotes, with ``change`` set to inserted, updated or deleted.

    Inserted and updated rows carry their new values; deleted rows carry their old values.
    """
    values = struct(*(name for name in ANALYTICAL_QUOTE.names if name not in EVENT_KEY))
    join_key = struct(*EVENT_KEY).alias("key")
    old, new = col("old"), col("new")
    joined = before.select(join_key, values.alias("old")).join(
        after.select(join_key, values.alias("new")), "key", "full"
    )
    change_type = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    return (
        joined.filter(~old.eqNullSafe(new))
        .select("key", coalesce(new, old).alias("shown"), change_type.alias("change"))
        .select("key.*", "shown.*", "change")
        .select(*ANALYTICAL_QUOTE.names, "change")
    )


def quote_analytics_day(
    spark: SparkSession, data_dir: str, trade_dt: date = date(2024, 3, 1)
) -> DataFrame:
    """Run the analytics job for ``trade_dt`` in a sandbox and return the analytical quotes."""
    sandbox = Warehouse(spark, data_dir).sandbox("trades", "quotes")
    tracker = JobTracker(sandbox)
    # The tables shared with the sandbox have already been ingested.
    tracker.record(INGESTION, SUCCESS)
    run_analytics(sandbox, tracker, trade_dt.isoformat())
    return sandbox.analytical.read()


def quote_analytics_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full history in a sandbox and return the analytical quotes."""
    sandbox = Warehouse(spark, data_dir).sandbox("trades", "quotes")
    backfill(sandbox)
    return sandbox.analytical.read()


def analytics_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload a sandbox copy from staging and return the analytical quotes that change."""
    source = Warehouse(spark, data_dir)
    sandbox = source.sandbox("staged_events")
    source_paths = {kind.table: source.path(kind.table) for kind in KINDS}
    with run_in_background(spark, run_import, sandbox, JobTracker(sandbox), source):
        backfill(Warehouse(spark, sandbox.root, source_paths))
    return restate(sandbox)
