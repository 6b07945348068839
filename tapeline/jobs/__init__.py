"""Batch jobs that write to a warehouse, and the tracker that controls when they may start.

The dry runs exported here take ``(spark, data_dir)``. Each runs the real job in a sandbox against
the tables of a warehouse directory, and returns the rows that the job published or changed.
"""

from tapeline.jobs.analytics import (
    analytics_restatement,
    quote_analytics_backfill,
    quote_analytics_day,
)
from tapeline.jobs.daily import feeds_to_analytics
from tapeline.jobs.end_of_day import eod_load_quotes, eod_load_trades, eod_reload
from tapeline.jobs.ingestion import ingest_feeds, quarantine_bad_lines
from tapeline.jobs.maintenance import compact_stored_tables, merge_corrections
from tapeline.jobs.nightly import daily_report_run
from tapeline.jobs.status import (
    job_gate_replay,
    job_run_history,
    job_start_gate,
    job_status_upsert,
)
from tapeline.jobs.validation import validate_stored_events

__all__ = [
    "analytics_restatement",
    "compact_stored_tables",
    "daily_report_run",
    "eod_load_quotes",
    "eod_load_trades",
    "eod_reload",
    "feeds_to_analytics",
    "ingest_feeds",
    "job_gate_replay",
    "job_run_history",
    "job_start_gate",
    "job_status_upsert",
    "merge_corrections",
    "quarantine_bad_lines",
    "quote_analytics_backfill",
    "quote_analytics_day",
    "validate_stored_events",
]
