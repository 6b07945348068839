"""DuckDB queries for the models' examples and inputs, and for results that need no fitting."""

from tapeline.functions.sql import (
    EVENT_KEY,
    LISTING_DAY,
    ON_TRADE_DATE,
    PAYLOAD,
    POOLED_EVENTS,
    STAGED_EVENTS,
    TWO_SIDED_QUOTES,
    floor_time,
    latest_events,
)
from tapeline.plans.liquidity.sql import STANDING_QUOTES

MIDPOINT_MOVES = f"""
SELECT {LISTING_DAY}, event_tm, sign(bid_size::BIGINT - ask_size) AS stratum,
    lead(level) OVER w > level AS moved_up
FROM (SELECT *, bid_pr::DECIMAL(19, 4) + ask_pr AS level FROM {STANDING_QUOTES})
WINDOW w AS (PARTITION BY {LISTING_DAY} ORDER BY event_tm)
QUALIFY lead(level) OVER w <> level
"""

CORRECTED_EVENTS = f"""
SELECT rec_type, {EVENT_KEY}, exchange AS stratum, count(DISTINCT ({PAYLOAD})) > 1 AS corrected
FROM {STAGED_EVENTS} WHERE event_tm IS NOT NULL AND arrival_tm IS NOT NULL
GROUP BY rec_type, {EVENT_KEY}
"""

CONSECUTIVE_RANGES = f"""
WITH ranges AS (
    SELECT symbol, {floor_time(30)} AS bar_start, ln(max(level) / min(level)) AS width
    FROM (SELECT *, bid_pr::DECIMAL(19, 4) + ask_pr AS level FROM {TWO_SIDED_QUOTES}) GROUP BY 1, 2
)
SELECT r.symbol, r.bar_start, p.width AS previous_range, r.width AS actual_range
FROM ranges r JOIN ranges p
    ON r.symbol = p.symbol AND r.bar_start = p.bar_start + INTERVAL 30 MINUTE
"""

SESSION_QUOTE_COUNTS = f"""
SELECT symbol, {floor_time(30)}::TIME AS half_hour, count(*) AS quotes
FROM quotes WHERE event_tm::TIME >= TIME '09:30:00' AND event_tm::TIME < TIME '16:00:00'
GROUP BY 1, 2
"""

SYMBOL_DAY_COUNTS = f"""
SELECT trade_dt, symbol, count(trade_pr) AS trade_count, count(bid_pr) AS quote_count
FROM {latest_events(POOLED_EVENTS)}
WHERE {ON_TRADE_DATE} AND (trade_pr > 0 OR bid_pr > 0 AND bid_pr <= ask_pr) GROUP BY 1, 2
"""

PRICE_DISCOVERY_SHARES = f"""
WITH lasting AS (
    SELECT *, ln((bid_pr::DECIMAL(19, 4) + ask_pr)::DOUBLE / 2) AS level,
        ln(least(lag(bid_pr) OVER w, lead(bid_pr) OVER w)) AS low,
        ln(greatest(lag(ask_pr) OVER w, lead(ask_pr) OVER w)) AS high
    FROM {STANDING_QUOTES}
    WINDOW w AS (PARTITION BY symbol, exchange ORDER BY trade_dt, event_tm)
    QUALIFY lag(bid_pr) OVER w IS NULL OR lead(bid_pr) OVER w IS NULL
        OR greatest(low - level, level - high) <= 3 * (high - low)
), steps AS (
    SELECT *, {floor_time(30)} AS slot, level - lag(level) OVER (PARTITION BY trade_dt, symbol
        ORDER BY event_tm, md5(exchange || ':' || event_seq_nb)) AS step
    FROM lasting
), credited AS (
    SELECT *, coalesce(step, 0) AS own,
        sum(own) OVER (PARTITION BY trade_dt, symbol, slot) AS change
    FROM steps
), listings AS (
    SELECT symbol, exchange, count(*) AS update_count, sum(own * change) AS part,
        sum(part) OVER (PARTITION BY symbol) AS whole
    FROM credited GROUP BY 1, 2
)
SELECT symbol, exchange, update_count,
    CASE WHEN whole > 1e-20 THEN part / whole END AS contribution,
    CASE WHEN whole > 1e-20
        THEN greatest(part, 0) / sum(greatest(part, 0)) OVER (PARTITION BY symbol) END AS share,
    CASE WHEN whole > 1e-20 THEN row_number() OVER (PARTITION BY symbol
        ORDER BY round(part / whole, 9) DESC, exchange) END::INT AS place
FROM listings
"""
