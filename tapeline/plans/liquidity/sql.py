"""DuckDB queries for the liquidity reports."""

from tapeline.functions.sql import (
    CLOSING,
    LISTING_DAY,
    ON_TRADE_DATE,
    OPENING,
    PRICED_TRADES,
    QUOTE_ORDER,
    TRADE_ORDER,
    TWO_SIDED_QUOTES,
    asc_nulls_first,
    desc_nulls_last,
    floor_time,
    max_row_per_key,
    mean,
)

_IN_QUOTE_ORDER = f"PARTITION BY {LISTING_DAY} ORDER BY {asc_nulls_first(QUOTE_ORDER)}"
_SAME_LISTING = (
    "t.trade_dt = {0}.trade_dt AND t.symbol = {0}.symbol AND t.exchange = {0}.exchange"
)
_TRADE = "t.trade_dt, t.symbol, t.exchange, t.event_tm, t.event_seq_nb, t.trade_pr"

# The prevailing quote per listing and quote timestamp, with the time it is superseded.
STANDING_QUOTES = f"""(
    SELECT *, lead(event_tm, 1, 'infinity') OVER ({_IN_QUOTE_ORDER}) AS until_tm
    FROM {max_row_per_key(TWO_SIDED_QUOTES, f"{LISTING_DAY}, event_tm", QUOTE_ORDER)}
)"""

# One row per prevailing quote at each of a symbol's quote timestamps.
_BOOKS = """(
    SELECT m.*, exchange, bid_pr, bid_size, ask_pr, ask_size,
        max(bid_pr) OVER moment AS best_bid_pr, min(ask_pr) OVER moment AS best_ask_pr
    FROM (
        SELECT trade_dt, symbol, event_tm,
            lead(event_tm) OVER (PARTITION BY trade_dt, symbol ORDER BY event_tm) AS next_tm
        FROM standing GROUP BY 1, 2, 3
    ) m
    JOIN standing q ON q.trade_dt = m.trade_dt AND q.symbol = m.symbol
        AND q.event_tm <= m.event_tm AND m.event_tm < q.until_tm
    WINDOW moment AS (PARTITION BY m.trade_dt, m.symbol, m.event_tm)
)"""

_SESSION_SPAN = f"greatest(0, epoch_us(least(next_tm, {CLOSING})) - epoch_us(greatest(event_tm, {OPENING})))"

TRADE_PREVAILING_QUOTE = f"""
SELECT {_TRADE}, q.event_tm AS quote_tm, bid_pr, ask_pr,
    CASE sign(coalesce(nullif(2 * t.trade_pr::DECIMAL(28, 4) - bid_pr - ask_pr, 0), t.trade_pr - (
        SELECT p.trade_pr FROM {PRICED_TRADES} p
        WHERE {_SAME_LISTING.format("p")} AND p.event_tm < t.event_tm AND p.trade_pr <> t.trade_pr
        ORDER BY {desc_nulls_last(TRADE_ORDER)} LIMIT 1
    ))) WHEN 1 THEN 'buy' WHEN -1 THEN 'sell' ELSE 'unknown' END AS side
FROM {PRICED_TRADES} t
ASOF LEFT JOIN {STANDING_QUOTES} q ON {_SAME_LISTING.format("q")} AND t.event_tm > q.event_tm
"""

EXECUTION_SPREADS = f"""
WITH standing AS (SELECT *, bid_pr::DECIMAL(28, 4) + ask_pr AS quoted FROM {STANDING_QUOTES}),
measured AS (
    SELECT t.*, 2 * trade_pr::DECIMAL(28, 4) AS traded, b.quoted AS m, a.quoted AS m5,
        sign(traded - m) AS s
    FROM {PRICED_TRADES} t
    ASOF JOIN standing b ON {_SAME_LISTING.format("b")} AND t.event_tm > b.event_tm
    ASOF JOIN standing a
        ON {_SAME_LISTING.format("a")} AND t.event_tm + INTERVAL 5 MINUTE >= a.event_tm
)
SELECT {LISTING_DAY}, count(*) AS trade_count,
    {mean("sum(s * (traded - m))", "count(*)", 24)} AS effective_spread,
    {mean("sum(s * (traded - m5))", "count(*)", 24)} AS realized_spread,
    {mean("sum(s * (m5 - m))", "count(*)", 24)} AS price_impact
FROM measured GROUP BY {LISTING_DAY}
"""

TIME_WEIGHTED_SPREAD = f"""
SELECT {LISTING_DAY}, sum(weight)::BIGINT AS quoted_us,
    sum(weight * (ask_pr - bid_pr)::DOUBLE) / quoted_us AS avg_spread,
    sum(weight * (greatest(bid_size, 0)::HUGEINT + greatest(ask_size, 0))) / quoted_us AS avg_depth
FROM (
    SELECT *, lead(event_tm) OVER ({_IN_QUOTE_ORDER}) AS next_tm, {_SESSION_SPAN} AS weight
    FROM {TWO_SIDED_QUOTES} WHERE {ON_TRADE_DATE}
)
GROUP BY {LISTING_DAY} HAVING quoted_us > 0
"""

ORDER_FLOW_IMBALANCE = f"""
SELECT {LISTING_DAY}, {floor_time(5)} AS bar_start, count(*) AS update_count,
    sum(if(bid_pr >= old_bid, bid_size, 0)::BIGINT - if(bid_pr <= old_bid, old_bid_size, 0)
        - if(ask_pr <= old_ask, ask_size, 0) + if(ask_pr >= old_ask, old_ask_size, 0))::BIGINT
        AS imbalance,
    (sum(bid_pr::DECIMAL(28, 4) + ask_pr - old_bid - old_ask) * 0.5)::DECIMAL(20, 5) AS mid_change
FROM (
    SELECT *, lag(bid_pr) OVER w AS old_bid, lag(bid_size) OVER w AS old_bid_size,
        lag(ask_pr) OVER w AS old_ask, lag(ask_size) OVER w AS old_ask_size
    FROM {TWO_SIDED_QUOTES} WHERE bid_size >= 0 AND ask_size >= 0 WINDOW w AS ({_IN_QUOTE_ORDER})
)
WHERE old_bid IS NOT NULL GROUP BY 1, 2, 3, 4
"""

BEST_BID_OFFER = f"""
WITH standing AS (FROM {STANDING_QUOTES})
SELECT trade_dt, symbol, event_tm,
    best_bid_pr, (sum(bid_size) FILTER (bid_pr = best_bid_pr))::BIGINT AS best_bid_size,
    best_ask_pr, (sum(ask_size) FILTER (ask_pr = best_ask_pr))::BIGINT AS best_ask_size,
    count(*)::INT AS exchange_count
FROM {_BOOKS} GROUP BY trade_dt, symbol, event_tm, best_bid_pr, best_ask_pr
"""

CROSSED_MARKET_EPISODES = f"""
WITH standing AS (FROM {STANDING_QUOTES}),
moments AS (
    SELECT DISTINCT trade_dt, symbol, event_tm, next_tm,
        best_bid_pr::DECIMAL(19, 4) - best_ask_pr AS overlap
    FROM {_BOOKS}
), runs AS (
    SELECT *,
        count(*) FILTER (overlap < 0) OVER (PARTITION BY trade_dt, symbol ORDER BY event_tm) AS run
    FROM moments
)
SELECT trade_dt, symbol, min(event_tm) AS start_tm, last(next_tm ORDER BY event_tm) AS end_tm,
    count(*) AS update_count, max(overlap) AS max_overlap_pr
FROM runs WHERE overlap >= 0 GROUP BY trade_dt, symbol, run
"""

EXCHANGE_TIME_AT_BEST = f"""
WITH standing AS (FROM {STANDING_QUOTES} WHERE {ON_TRADE_DATE})
SELECT {LISTING_DAY}, sum(lasted)::BIGINT AS quoted_us,
    sum(if(bid_pr = best_bid_pr, lasted, 0))::BIGINT AS best_bid_us,
    sum(if(ask_pr = best_ask_pr, lasted, 0))::BIGINT AS best_ask_us,
    sum(if(bid_pr = best_bid_pr AND ask_pr = best_ask_pr, lasted, 0))::BIGINT AS best_both_us
FROM (SELECT *, {_SESSION_SPAN} AS lasted FROM {_BOOKS}) GROUP BY {LISTING_DAY}
"""

TRADE_THROUGHS = f"""
SELECT {_TRADE}, away.*,
    greatest(trade_pr - away_ask_pr, away_bid_pr - trade_pr)::DECIMAL(19, 4) AS through_pr
FROM {PRICED_TRADES} t
JOIN LATERAL (
    SELECT max(bid_pr) AS away_bid_pr, min(ask_pr) AS away_ask_pr
    FROM {STANDING_QUOTES} q
    WHERE q.trade_dt = t.trade_dt AND q.symbol = t.symbol AND q.exchange <> t.exchange
        AND q.event_tm < t.event_tm AND t.event_tm <= q.until_tm
        AND q.event_tm >= t.event_tm - INTERVAL 60 SECOND
) away ON true
WHERE through_pr > 0
"""
