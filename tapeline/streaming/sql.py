"""DuckDB reference queries for each stream's output once all input has been processed."""

from tapeline.functions.sql import (
    EVENT_KEY,
    LISTING_DAY,
    PRICED_TRADES,
    PRIOR_DATE,
    QUOTE_ORDER,
    QUOTE_VERSION,
    STAGED_EVENTS,
    TRADE_ORDER,
    TWO_SIDED_QUOTES,
    floor_time,
    max_row_per_key,
    latest_events,
    mean,
)
from tapeline.plans.feeds.sql import EVENT_COLUMNS, PARSED_LINES
from tapeline.plans.prices.sql import BAR
from tapeline.plans.tape.sql import quotes_with_last_trade

STREAM_INGEST_FEEDS = f"SELECT feed, {EVENT_COLUMNS} FROM {PARSED_LINES}"

STREAM_LATEST_EVENTS = (
    f"SELECT * FROM {latest_events(STAGED_EVENTS)} WHERE trade_dt <> ''"
)

STREAM_TRADE_BARS = f"""
SELECT trade_dt, symbol, {floor_time(1)} AS bar_start, {BAR}
FROM {max_row_per_key("trades", EVENT_KEY, "arrival_tm, trade_pr")}
WHERE event_tm IS NOT NULL AND trade_pr > 0 GROUP BY 1, 2, 3
"""

STREAM_MOVING_AVERAGE = f"""
SELECT trade_dt, symbol, window_start, window_start + INTERVAL 30 MINUTE AS window_end,
    count(*) AS trade_count, {mean("sum(trade_pr)", "count(*)")} AS mov_avg_pr
FROM (
    SELECT *, {floor_time(5)} - to_minutes(unnest(range(0, 30, 5))) AS window_start
    FROM (SELECT DISTINCT * FROM trades WHERE event_tm IS NOT NULL AND trade_pr IS NOT NULL)
)
GROUP BY 1, 2, 3
"""

STREAM_TRADING_BURSTS = f"""
WITH marked AS (
    SELECT *, event_tm - lag(event_tm) OVER (PARTITION BY trade_dt, symbol ORDER BY event_tm)
        > INTERVAL 60 SECOND AS starts
    FROM {PRICED_TRADES}
), numbered AS (
    SELECT *,
        count(*) FILTER (starts) OVER (PARTITION BY trade_dt, symbol ORDER BY event_tm) AS burst
    FROM marked
)
SELECT trade_dt, symbol, min(event_tm) AS start_tm, max(event_tm) AS end_tm,
    count(*) AS trade_count, min(trade_pr) AS low_pr, max(trade_pr) AS high_pr
FROM numbered GROUP BY trade_dt, symbol, burst
"""

STREAM_QUOTE_ENRICHMENT = f"""
SELECT {EVENT_KEY}, bid_pr, ask_pr, CASE WHEN is_recent THEN last_trade_pr END AS last_trade_pr,
    CASE WHEN is_recent THEN last_trade_tm END AS last_trade_tm
FROM (
    SELECT *, event_tm - last_trade_tm <= INTERVAL 1800 SECOND AS is_recent
    FROM {quotes_with_last_trade(max_row_per_key("quotes", EVENT_KEY, QUOTE_VERSION))}
)
WHERE event_tm IS NOT NULL
"""

STREAM_MOVE_ALERTS = f"""
SELECT q.trade_dt, q.symbol, q.exchange,
    CASE WHEN bid_pr >= 1.02 * trade_pr::DECIMAL(28, 4) THEN 'up'
        WHEN ask_pr <= 0.98 * trade_pr::DECIMAL(28, 4) THEN 'down' END AS direction,
    trade_pr AS close_pr, min(q.event_tm) AS first_tm, max(q.event_tm) AS last_tm,
    count(*) AS quote_count
FROM (SELECT *, {PRIOR_DATE} AS prior_dt FROM {TWO_SIDED_QUOTES}) q
JOIN {max_row_per_key("trades", LISTING_DAY, TRADE_ORDER)} c
    ON c.trade_dt = q.prior_dt AND c.symbol = q.symbol AND c.exchange = q.exchange
WHERE trade_pr > 0 AND direction IS NOT NULL GROUP BY 1, 2, 3, 4, 5
"""

STREAM_MARKET_SNAPSHOT = f"""
WITH usable AS (
    FROM {STAGED_EVENTS}
    WHERE symbol IS NOT NULL AND exchange IS NOT NULL AND event_tm IS NOT NULL
        AND (trade_pr > 0 OR bid_pr > 0 AND bid_pr <= ask_pr)
), newest AS (
    FROM {max_row_per_key("usable", "rec_type, symbol, exchange", f"{QUOTE_ORDER}, trade_pr")}
)
SELECT symbol, exchange, q.event_tm AS quote_tm, q.bid_pr, q.bid_size, q.ask_pr, q.ask_size,
    t.event_tm AS last_trade_tm, t.trade_pr AS last_trade_pr
FROM (FROM newest WHERE rec_type = 'Q') q
FULL JOIN (FROM newest WHERE rec_type = 'T') t USING (symbol, exchange)
"""
