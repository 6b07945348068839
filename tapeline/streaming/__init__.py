"""Structured Streaming jobs. All resume from checkpoints and never drop late data.

The replay functions exported here take ``(spark, data_dir)``. Each streams a warehouse's tables
through its job in several micro-batches, in a sandbox, and returns the job's output table.
"""

from tapeline.streaming.board import stream_market_snapshot
from tapeline.streaming.loading import stream_ingest_feeds, stream_latest_events
from tapeline.streaming.quotes import stream_move_alerts, stream_quote_enrichment
from tapeline.streaming.trades import (
    stream_moving_average,
    stream_trade_bars,
    stream_trading_bursts,
)

__all__ = [
    "stream_ingest_feeds",
    "stream_latest_events",
    "stream_market_snapshot",
    "stream_move_alerts",
    "stream_moving_average",
    "stream_quote_enrichment",
    "stream_trade_bars",
    "stream_trading_bursts",
]
