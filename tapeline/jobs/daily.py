"""The daily pipeline: ingestion, followed by analytics for every affected date."""

from pyspark.sql import DataFrame, SparkSession

from tapeline.jobs.analytics import backfill, dates_affected_by_staging
from tapeline.jobs.ingestion import run_ingestion
from tapeline.jobs.tracker import ANALYTICS, FAILED, INGESTION, SUCCESS, JobTracker
from tapeline.sources.feeds import restore_landing
from tapeline.sources.warehouse import Warehouse


def run_daily(
    warehouse: Warehouse, tracker: JobTracker, landing: str, merge: bool = False
) -> None:
    """Ingest the feed files under ``landing`` and publish the resulting analytical quotes.

    If today's ingestion succeeded but analytics failed, the run resumes with the unfinished
    analytics dates. See :func:`~tapeline.jobs.ingestion.run_ingestion` for ``merge``.
    """
    tracker.refuse_if_running(ANALYTICS)
    if (tracker.status(INGESTION), tracker.status(ANALYTICS)) != (SUCCESS, FAILED):
        run_ingestion(warehouse, tracker, landing, merge)
    # Key the checkpoint by ingestion run, so that dates are recomputed after the next ingestion.
    checkpoint_name = f"{tracker.job_id(INGESTION)}-{tracker.write_count(INGESTION)}"
    with tracker.running(ANALYTICS):
        backfill(warehouse, checkpoint_name, dates_affected_by_staging(warehouse))


def feeds_to_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline on archived feeds in a sandbox and return the analytical quotes."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    run_daily(sandbox, JobTracker(sandbox), restore_landing(spark, data_dir))
    return sandbox.analytical.read()
