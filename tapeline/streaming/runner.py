"""Helpers for starting streaming queries and replaying stored tables as streams."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tapeline.sources.scratch import scratch_folder
from tapeline.sources.tables import Table
from tapeline.sources.warehouse import Warehouse

REPLAY_BATCHES = 3


def stream_state_dir(warehouse: Warehouse, stream_name: str) -> str:
    """Return the directory that holds a stream's checkpoint and intermediate data."""
    return f"{warehouse.root}/streams/{stream_name}"


def checkpointed_writer(
    stream_df: DataFrame, warehouse: Warehouse, stream_name: str, every: str | None
) -> DataStreamWriter:
    """Return a writer that resumes from the named stream's checkpoint.

    ``every`` is the trigger interval, such as "1 minute". If it is None, the query processes all
    available input and then stops.
    """
    checkpoint_dir = f"{stream_state_dir(warehouse, stream_name)}/progress"
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def replay_batch_size(file_count: int) -> int:
    """Return the files per batch for ``REPLAY_BATCHES`` batches, with as few extra as possible."""
    return max(
        1,
        min(
            ceil(file_count / REPLAY_BATCHES), (file_count - 1) // (REPLAY_BATCHES - 1)
        ),
    )


def replay_as_stream(table: Table) -> DataFrame:
    """Read all rows of a stored table as a stream of several micro-batches.

    Micro-batches read whole files, so a table with too few is first copied into smaller files.
    """
    df = table.read()
    if len(df.inputFiles()) < REPLAY_BATCHES:
        table = Table(
            table.spark, f"{scratch_folder(table.spark, 'replay')}/rows", table.schema
        )
        rows_per_file = ceil(df.count() / REPLAY_BATCHES)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(table.path)
    return table.read_stream(replay_batch_size(len(table.read().inputFiles())))
