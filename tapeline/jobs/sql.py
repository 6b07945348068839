"""DuckDB reference queries for the batch job outputs."""

from tapeline.functions.sql import (
    DATE,
    EVENT_KEY,
    PAYLOAD,
    POOLED_EVENTS,
    QUOTE_VERSION,
    STAGED_EVENTS,
    max_row_per_key,
    latest_events,
    null_safe_equal,
)
from tapeline.plans.feeds.sql import PARSED_LINES
from tapeline.plans.liquidity.sql import TIME_WEIGHTED_SPREAD
from tapeline.plans.prices.sql import OHLC_BARS, REALIZED_VOLATILITY, TOP_MOVERS
from tapeline.plans.tape.sql import DAILY_CLOSE, analytical_quotes

_KEY = f"rec_type, {EVENT_KEY}"
_EVENT = f"{_KEY}, arrival_tm, {PAYLOAD}"
_PUBLISHABLE = f"(FROM {STAGED_EVENTS} WHERE trade_dt <> '')"
_LOADED = latest_events(_PUBLISHABLE)


def _build_analytics_sql(events: str) -> str:
    return analytical_quotes(
        *(f"(FROM {events} WHERE rec_type = '{code}')" for code in "TQ")
    )


INGEST_FEEDS = (
    f"SELECT {_EVENT} FROM {latest_events(PARSED_LINES)} WHERE trade_dt <> ''"
)

QUARANTINE_BAD_LINES = f"""
SELECT feed, source_file, line_no, raw_line, reason FROM {PARSED_LINES} WHERE reason IS NOT NULL
"""

EOD_LOAD_TRADES = (
    f"SELECT {EVENT_KEY}, arrival_tm, trade_pr FROM {_LOADED} WHERE rec_type = 'T'"
)

EOD_LOAD_QUOTES = (
    f"SELECT {EVENT_KEY}, {QUOTE_VERSION} FROM {_LOADED} WHERE rec_type = 'Q'"
)

EOD_RELOAD = f"""
WITH loaded AS (FROM {_LOADED})
SELECT * FROM loaded
UNION ALL
SELECT * FROM {POOLED_EVENTS} ANTI JOIN loaded USING (rec_type, trade_dt)
"""

QUOTE_ANALYTICS_BACKFILL = f"SELECT * FROM {analytical_quotes('trades', 'quotes')}"

QUOTE_ANALYTICS_DAY = f"{QUOTE_ANALYTICS_BACKFILL} WHERE trade_dt = '2024-03-01'"

FEEDS_TO_ANALYTICS = f"""
WITH published AS MATERIALIZED ({INGEST_FEEDS}) SELECT * FROM {_build_analytics_sql("published")}
"""

ANALYTICS_RESTATEMENT = f"""
WITH reloaded AS MATERIALIZED ({EOD_RELOAD}),
earlier AS MATERIALIZED ({QUOTE_ANALYTICS_BACKFILL}),
later AS MATERIALIZED (FROM {_build_analytics_sql("reloaded")})
SELECT *, 'inserted' AS change FROM later n ANTI JOIN earlier o ON {null_safe_equal("n", "o", EVENT_KEY)}
UNION ALL
SELECT *, 'deleted' FROM earlier o ANTI JOIN later n ON {null_safe_equal("n", "o", EVENT_KEY)}
UNION ALL
SELECT *, 'updated' FROM (FROM later EXCEPT FROM earlier) n
SEMI JOIN earlier o ON {null_safe_equal("n", "o", EVENT_KEY)}
"""

MERGE_CORRECTIONS = f"""
WITH held AS (FROM {POOLED_EVENTS})
SELECT *, CASE
    WHEN EXISTS (FROM held s WHERE {null_safe_equal("s", "m", _EVENT)}) THEN 'kept'
    WHEN EXISTS (FROM held s WHERE {null_safe_equal("s", "m", _KEY)}) THEN 'updated'
    ELSE 'inserted' END AS action
FROM {latest_events(f"(FROM held UNION ALL FROM {_PUBLISHABLE})")} m
"""

COMPACT_STORED_TABLES = f"""
SELECT rec_type, trade_dt, rows_before, rows_after, rows_before - different AS exact_repeats,
    different - rows_after AS superseded, price_sum
FROM (
    SELECT rec_type, trade_dt, count(*) AS rows_before, count(DISTINCT ({_EVENT})) AS different
    FROM {POOLED_EVENTS} GROUP BY 1, 2
) JOIN (
    SELECT rec_type, trade_dt, count(*) AS rows_after,
        sum(coalesce(trade_pr, bid_pr, 0)) AS price_sum
    FROM {latest_events(POOLED_EVENTS)} GROUP BY 1, 2
) USING (rec_type, trade_dt)
"""

VALIDATE_STORED_EVENTS = f"""
SELECT rec_type, trade_dt, rule, count(*) AS failed_rows, total_rows
FROM (
    SELECT rec_type, trade_dt, count(*) OVER (PARTITION BY rec_type, trade_dt) AS total_rows,
        unnest([
            CASE WHEN {DATE} IS NULL THEN 'bad_date' END,
            CASE WHEN '' IN (symbol, exchange) THEN 'empty_name' END,
            CASE WHEN event_tm IS NULL OR arrival_tm IS NULL THEN 'null_time' END,
            CASE WHEN event_tm::DATE <> {DATE} THEN 'wrong_day' END,
            CASE WHEN arrival_tm < event_tm THEN 'early_arrival' END,
            CASE WHEN if(rec_type = 'T', coalesce(trade_pr, 0),
                least(coalesce(bid_pr, 0), coalesce(ask_pr, 0))) <= 0 THEN 'bad_price' END,
            CASE WHEN bid_size <= 0 OR ask_size <= 0 THEN 'bad_size' END,
            CASE WHEN bid_pr > ask_pr AND ask_pr > 0 THEN 'crossed' END
        ]) AS rule
    FROM {POOLED_EVENTS}
)
WHERE rule IS NOT NULL GROUP BY rec_type, trade_dt, rule, total_rows
"""

JOB_STATUS_UPSERT = f"""
SELECT job_id, status, updated_time FROM {max_row_per_key("job_status_changes", "job_id", "change_id")}
UNION ALL
SELECT * FROM job_status ANTI JOIN job_status_changes USING (job_id)
"""

JOB_START_GATE = rf"""
WITH statuses AS ({JOB_STATUS_UPSERT}),
asked AS (
    SELECT DISTINCT job_id[:-26] AS prefix, job_id[-10:] AS run_date,
        unnest(['data_ingestion', 'analytical_etl']) AS job
    FROM statuses
    WHERE regexp_matches(job_id, '(data_ingestion|analytical_etl)_\d{{4}}-\d\d-\d\d$')
)
SELECT asked.*, own.status, CASE
    WHEN own.status = 'running' THEN 'already_running'
    WHEN job = 'analytical_etl' AND ingestion.status IS DISTINCT FROM 'success'
        THEN 'needs_ingestion'
    ELSE 'start' END AS decision
FROM asked
LEFT JOIN statuses own ON own.job_id = prefix || job || '_' || run_date
LEFT JOIN statuses ingestion ON ingestion.job_id = prefix || 'data_ingestion_' || run_date
"""

JOB_RUN_HISTORY = """
SELECT job_id, (row_number() OVER (PARTITION BY job_id ORDER BY id))::INT AS attempt,
    updated_time AS started_at, CASE WHEN next_status <> 'running' THEN next_time END AS ended_at,
    CASE WHEN next_status IS NULL THEN 'open' WHEN next_status = 'running' THEN 'abandoned'
        ELSE next_status END AS outcome,
    epoch_us(ended_at) - epoch_us(started_at) AS duration_us
FROM (
    SELECT *, lead(status) OVER w AS next_status, lead(updated_time) OVER w AS next_time
    FROM (
        SELECT job_id, status, updated_time, min(change_id) AS id
        FROM job_status_changes GROUP BY 1, 2, 3
    )
    WINDOW w AS (PARTITION BY job_id ORDER BY id)
)
WHERE status = 'running'
"""

DAILY_REPORT_RUN = f"""
SELECT trade_dt, symbol, exchange, c.close_pr, direction, place, avg_spread,
    coalesce(bar_count, 0) AS bar_count, high_pr, low_pr, realized_vol
FROM ({DAILY_CLOSE}) c
FULL JOIN ({TIME_WEIGHTED_SPREAD}) USING (trade_dt, symbol, exchange)
LEFT JOIN ({TOP_MOVERS}) USING (trade_dt, symbol, exchange)
LEFT JOIN ({REALIZED_VOLATILITY}) USING (trade_dt, symbol)
LEFT JOIN (
    SELECT trade_dt, symbol, count(*) AS bar_count, max(high_pr) AS high_pr, min(low_pr) AS low_pr
    FROM ({OHLC_BARS}) GROUP BY ALL
) USING (trade_dt, symbol)
WHERE trade_dt = '2024-03-01'
"""
