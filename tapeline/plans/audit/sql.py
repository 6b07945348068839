"""DuckDB queries for the audit reports."""

from tapeline.functions.sql import (
    CLOSING,
    DATE,
    EVENT_KEY,
    LISTING_DAY,
    OPENING,
    PAYLOAD,
    POOLED_EVENTS,
    PRIOR_DATE,
    STAGED_EVENTS,
    asc_nulls_first,
    desc_nulls_last,
    latest_events,
    null_safe_equal,
)

_COUNTS = """
    count(*) FILTER (rec_type = 'T') AS trade_count,
    count(*) FILTER (rec_type = 'Q') AS quote_count,
    count(DISTINCT symbol) AS symbol_count"""

TRADE_DATE_INVENTORY = f"""
SELECT *, coalesce(prior_dt IN (SELECT trade_dt FROM trades), false) AS has_prior_trades,
    is_date AND trade_count > 0 AND quote_count > 0 AS can_run
FROM (
    SELECT trade_dt, {_COUNTS}, {DATE} IS NOT NULL AS is_date, {PRIOR_DATE} AS prior_dt
    FROM {POOLED_EVENTS} GROUP BY trade_dt
)
"""

ACTIVITY_ROLLUP = f"""
SELECT ['date_exchange', 'date', 'exchange', 'total'][grouping(trade_dt, exchange) + 1] AS level,
    trade_dt, exchange, {_COUNTS}, quote_count / nullif(trade_count, 0) AS quotes_per_trade
FROM (SELECT DISTINCT rec_type, {EVENT_KEY} FROM {POOLED_EVENTS})
GROUP BY CUBE (trade_dt, exchange) HAVING count(*) > 0
"""

LISTING_DIRECTORY = f"""
WITH dated AS (FROM {POOLED_EVENTS} WHERE {DATE} IS NOT NULL),
listings AS (
    SELECT symbol, exchange, min(trade_dt) AS first_dt, max(trade_dt) AS last_dt,
        count(DISTINCT trade_dt) AS active_days, {_COUNTS}
    FROM dated GROUP BY 1, 2
)
SELECT symbol, exchange, first_dt, last_dt, active_days, (
        SELECT count(DISTINCT trade_dt) FROM dated d
        WHERE d.exchange = l.exchange AND trade_dt BETWEEN first_dt AND last_dt
    ) - active_days AS missed_days,
    trade_count, quote_count,
    first(symbol) OVER w AS usual_symbol, first(exchange) OVER w AS usual_exchange
FROM listings l
WINDOW w AS (PARTITION BY upper(symbol), upper(exchange)
    ORDER BY trade_count + quote_count DESC, symbol, exchange)
"""

CORRECTION_HISTORY = f"""
SELECT *, (row_number() OVER w)::INT AS version_nb, lead(arrival_tm) OVER w AS valid_to,
    lead(true) OVER w IS NULL AS is_current,
    CASE WHEN version_nb = 1 THEN 'original'
        WHEN lag(({PAYLOAD})) OVER w IS NOT DISTINCT FROM ({PAYLOAD}) THEN 'resend'
        ELSE 'correction' END AS kind
FROM (SELECT DISTINCT * FROM {STAGED_EVENTS})
WINDOW w AS (PARTITION BY rec_type, {EVENT_KEY} ORDER BY {asc_nulls_first(f"arrival_tm, {PAYLOAD}")})
"""

_LAST_VERSION = (
    f"ORDER BY {desc_nulls_last('event_tm, event_seq_nb, arrival_tm, trade_pr')}"
)

CLOSE_AS_KNOWN = f"""
SELECT {LISTING_DAY},
    first(trade_pr {_LAST_VERSION}) FILTER (known) AS known_close_pr,
    first(event_tm {_LAST_VERSION}) FILTER (known) AS known_close_tm,
    first(trade_pr {_LAST_VERSION}) AS final_close_pr,
    first(event_tm {_LAST_VERSION}) AS final_close_tm,
    count(*) FILTER (known IS NOT TRUE) AS late_rows,
    known_close_pr IS DISTINCT FROM final_close_pr AS restated
FROM (SELECT *, arrival_tm <= {DATE} + TIME '16:15:00' AS known FROM staged_events)
WHERE "partition" = 'T' AND {DATE} IS NOT NULL
GROUP BY {LISTING_DAY}
"""

RECONCILE_STAGED_STORED = f"""
SELECT coalesce(n.rec_type, o.rec_type) AS rec_type, coalesce(n.trade_dt, o.trade_dt) AS trade_dt,
    coalesce(n.exchange, o.exchange) AS exchange,
    count(*) FILTER (n.rec_type = o.rec_type AND {null_safe_equal("n", "o", PAYLOAD)}) AS matched,
    count(*) FILTER (n.rec_type = o.rec_type AND NOT ({null_safe_equal("n", "o", PAYLOAD)})) AS changed,
    count(*) FILTER (o.rec_type IS NULL) AS only_staged,
    count(*) FILTER (n.rec_type IS NULL) AS only_stored
FROM {latest_events(STAGED_EVENTS)} n FULL JOIN {latest_events(POOLED_EVENTS)} o
    ON {null_safe_equal("n", "o", f"rec_type, {EVENT_KEY}")}
GROUP BY 1, 2, 3
"""

SEQUENCE_GAPS = f"""
SELECT rec_type, {LISTING_DAY}, (below + 1)::INT AS first_missing,
    (above - 1)::INT AS last_missing, above - below - 1 AS missing_count
FROM (
    SELECT *, lead(below) OVER (PARTITION BY rec_type, {LISTING_DAY} ORDER BY below) AS above
    FROM (
        SELECT DISTINCT rec_type, {LISTING_DAY}, event_seq_nb::BIGINT AS below FROM {POOLED_EVENTS}
    )
)
WHERE above - below > 1
"""

EXCHANGE_OUTAGES = f"""
SELECT *,
    lead(silent_from) OVER (PARTITION BY trade_dt, exchange ORDER BY silent_from) AS silent_to,
    epoch_us(silent_to) - epoch_us(silent_from) AS silent_us
FROM (
    SELECT DISTINCT trade_dt, exchange, unnest([event_tm, {OPENING}, {CLOSING}]) AS silent_from
    FROM {POOLED_EVENTS} WHERE event_tm BETWEEN {OPENING} AND {CLOSING}
)
QUALIFY silent_us > 300000000
"""

ARRIVAL_LATENCY = f"""
SELECT trade_dt, exchange, rec_type, count(*) AS event_count,
    list(delay ORDER BY delay)[(50 * event_count + 99) // 100] AS p50_us,
    list(delay ORDER BY delay)[(95 * event_count + 99) // 100] AS p95_us,
    list(delay ORDER BY delay)[(99 * event_count + 99) // 100] AS p99_us,
    max(delay) AS max_us, count(*) FILTER (delay < 0) AS negative_count
FROM (
    SELECT rec_type, {EVENT_KEY}, epoch_us(min(arrival_tm)) - epoch_us(event_tm) AS delay
    FROM {POOLED_EVENTS} GROUP BY rec_type, {EVENT_KEY}
)
WHERE delay IS NOT NULL GROUP BY trade_dt, exchange, rec_type
"""

OUT_OF_ORDER_ARRIVALS = f"""
SELECT trade_dt, exchange, count(*) AS row_count, count(*) FILTER (late > 0) AS late_rows,
    count(*) FILTER (late > 1000000) AS over_1s, count(*) FILTER (late > 60000000) AS over_1m,
    count(*) FILTER (late > 1800000000) AS over_30m, max(late) AS max_late_us
FROM (
    SELECT *, greatest(0, epoch_us(max(event_tm) OVER w) - epoch_us(event_tm)) AS late
    FROM {POOLED_EVENTS} WHERE event_tm IS NOT NULL AND arrival_tm IS NOT NULL
    WINDOW w AS (PARTITION BY trade_dt, exchange ORDER BY epoch_us(arrival_tm)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
GROUP BY trade_dt, exchange
"""

PEAK_MESSAGE_RATES = f"""
SELECT trade_dt, exchange, window_s, max(messages) AS peak_count,
    first(arrival_tm ORDER BY messages DESC, arrival_tm) AS peak_end_tm, count(*) AS message_count
FROM (
    SELECT *, count(*) OVER w AS messages
    FROM (SELECT *, unnest([1, 60]) AS window_s FROM {POOLED_EVENTS} WHERE arrival_tm IS NOT NULL)
    WINDOW w AS (PARTITION BY trade_dt, exchange, window_s ORDER BY epoch_us(arrival_tm)
        RANGE BETWEEN window_s * 1000000 - 1 PRECEDING AND CURRENT ROW)
)
GROUP BY trade_dt, exchange, window_s
"""
