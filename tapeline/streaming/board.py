"""Live market snapshot (the board): the latest quote and trade for each listing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tapeline.functions.prices import is_priced_trade, is_two_sided_quote
from tapeline.operators.versions import select_staged_events
from tapeline.schema import (
    EVENT_ORDER,
    LISTING,
    PRICE,
    QUOTE,
    QUOTE_ORDER,
    TIME,
    TRADE,
    schema_of,
)
from tapeline.sources.tables import SnapshotTable
from tapeline.sources.warehouse import Warehouse
from tapeline.streaming.runner import checkpointed_writer, replay_as_stream

_STREAM_NAME = "live_board"
_SCHEMA = StructType(
    [
        *schema_of(*LISTING, quote_tm=TIME),
        *schema_of(*QUOTE.payload, last_trade_tm=TIME, last_trade_pr=PRICE),
    ]
)


def board_table(warehouse: Warehouse) -> SnapshotTable:
    """Return the market snapshot table, current as of the last completed micro-batch."""
    return SnapshotTable(warehouse.spark, warehouse.path(_STREAM_NAME), _SCHEMA)


def latest_per_listing(staged_events: DataFrame) -> DataFrame:
    """Return the latest quote and trade per listing from batch or streaming staged events."""
    is_trade = is_priced_trade()
    is_quote = is_two_sided_quote()
    latest_events = (
        select_staged_events(staged_events)
        .dropna(subset=list(LISTING))
        .filter(is_trade | is_quote)
        .groupBy(*LISTING)
        .agg(
            F.max(when(is_quote, struct(*QUOTE_ORDER))).alias("quote"),
            F.max(when(is_trade, struct(*EVENT_ORDER, *TRADE.version_order))).alias(
                "trade"
            ),
        )
    )
    return latest_events.select(
        *LISTING,
        col("quote.event_tm").alias("quote_tm"),
        *(f"quote.{name}" for name in QUOTE.payload),
        col("trade.event_tm").alias("last_trade_tm"),
        col("trade.trade_pr").alias("last_trade_pr"),
    )


def start_board(
    warehouse: Warehouse, staged_events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start or resume a query that publishes the market snapshot after each micro-batch.

    State is bounded at one row per listing, so no watermark is needed.
    """
    table = board_table(warehouse)
    writer = checkpointed_writer(
        latest_per_listing(staged_events), warehouse, _STREAM_NAME, every
    )
    return (
        writer.outputMode("complete")
        .foreachBatch(lambda snapshot, _: table.publish(snapshot))
        .start()
    )


def stream_market_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the staged events and return the resulting market snapshot."""
    source = Warehouse(spark, data_dir)
    sandbox = source.sandbox()
    start_board(sandbox, replay_as_stream(source.staged)).awaitTermination()
    return board_table(sandbox).read()
