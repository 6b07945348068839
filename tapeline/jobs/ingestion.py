"""Feed ingestion jobs that publish parsed events and archive the raw lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapeline.jobs.end_of_day import load_staged, read_published_events
from tapeline.jobs.maintenance import merge_staged
from tapeline.jobs.tracker import INGESTION, JobRefusedError, JobTracker
from tapeline.sources.feeds import (
    list_available_feeds,
    parse_archive,
    read_feeds,
    read_numbered_lines,
    restore_landing,
)
from tapeline.sources.parsing import PARSERS
from tapeline.sources.scratch import materialize, scratch_scope
from tapeline.sources.warehouse import Warehouse


def run_ingestion(
    warehouse: Warehouse, tracker: JobTracker, landing: str, merge: bool = False
) -> None:
    """Stage every line under ``landing``, then publish the latest version of each event.

    Staging is fully overwritten and the published tables are overwritten by date partition, so the
    job is idempotent, even after an interruption. With ``merge``, events are upserted instead,
    keeping the stored events for those dates. Use it for deliveries of only late rows and corrections.
    """
    if warehouse.staged.is_stream_sink():
        raise JobRefusedError(
            f"{warehouse.staged.path} is staged continuously, and cannot be replaced."
        )
    with tracker.running(INGESTION):
        warehouse.staged.overwrite(
            read_feeds(warehouse.spark, landing), folders=["partition"]
        )
        if merge:
            merge_staged(warehouse, warehouse.staged.read())
        else:
            load_staged(warehouse)


@scratch_scope()
def archive_feeds(warehouse: Warehouse, landing: str) -> None:
    """Append lines under ``landing`` to ``csv_lines`` and ``json_lines``, skipping existing ones.

    The feed reports and the quarantine job read these tables.
    """
    available_feeds = list_available_feeds(warehouse.spark, landing)
    for feed in PARSERS:
        table = warehouse.table(f"{feed}_lines")
        table.create()
        if feed in available_feeds:
            lines = read_numbered_lines(warehouse.spark, landing, feed)
            source_files = materialize(lines.select("source_file").distinct())
            archived = table.read().join(source_files, "source_file", "left_semi")
            table.append(lines.join(archived, ["source_file", "line_no"], "left_anti"))


def quarantine_lines(warehouse: Warehouse, parsed: DataFrame) -> None:
    """Append the rejected lines in ``parsed`` to ``rejected_lines``, skipping existing ones."""
    table = warehouse.table("rejected_lines")
    table.create()
    rejected = parsed.filter(col("reason").isNotNull())
    table.append(
        rejected.join(table.read(), ["feed", "source_file", "line_no"], "left_anti")
    )


def ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived feed files in a sandbox and return the published trades and quotes."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    run_ingestion(sandbox, JobTracker(sandbox), restore_landing(spark, data_dir))
    return read_published_events(sandbox)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected feed line with its source and reason, so it can be fixed and resent."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    quarantine_lines(sandbox, parse_archive(spark, data_dir))
    return sandbox.table("rejected_lines").read()
