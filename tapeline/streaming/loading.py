"""Streaming ingestion: stage feed files as they land and upsert into the event tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapeline.jobs.end_of_day import read_published_events
from tapeline.jobs.maintenance import merge_staged
from tapeline.schema import COMMON_EVENT, KINDS
from tapeline.sources.feeds import count_feed_files, restore_landing, stream_feeds
from tapeline.sources.warehouse import Warehouse
from tapeline.streaming.runner import (
    checkpointed_writer,
    replay_as_stream,
    replay_batch_size,
)


def start_staging(
    warehouse: Warehouse,
    landing_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append every line of each new feed file to the staging table, exactly once.

    Spark's file sink records committed files in its metadata log, so readers never see the output
    of an incomplete micro-batch. Rejected lines retain their raw text and rejection reason.
    """
    events = stream_feeds(warehouse.spark, landing_dir, files_per_batch)
    writer = checkpointed_writer(events, warehouse, "staging", every)
    return writer.partitionBy("partition").start(warehouse.staged.path, "parquet")


def start_upserts(
    warehouse: Warehouse, staged_events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch of ``staged_events`` into the trade and quote tables.

    The latest version always wins, so upserts are idempotent and independent of batch order.
    Tables created by the stream are partitioned by hour, and a micro-batch rewrites only the
    affected hours. In tables created by a batch job, it rewrites the affected dates in full.
    """
    for kind in KINDS:
        warehouse.prefer_hourly(kind.table)
    writer = checkpointed_writer(staged_events, warehouse, "merging", every)
    return writer.foreachBatch(
        lambda batch_df, _: merge_staged(warehouse, batch_df)
    ).start()


def stream_ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived feed files into a sandbox and return the staged events."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    landing_dir = restore_landing(spark, data_dir)
    files_per_batch = replay_batch_size(count_feed_files(spark, landing_dir))
    start_staging(
        sandbox, landing_dir, files_per_batch=files_per_batch
    ).awaitTermination()
    return sandbox.staged.read().select("feed", *COMMON_EVENT.names)


def stream_latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged events into a sandbox and return the upserted trades and quotes."""
    source = Warehouse(spark, data_dir)
    sandbox = source.sandbox()
    start_upserts(sandbox, replay_as_stream(source.staged)).awaitTermination()
    return read_published_events(sandbox)
