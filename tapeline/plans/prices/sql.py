"""DuckDB queries for the price reports."""

from tapeline.functions.sql import (
    CLOSING,
    DATE,
    EVENT_KEY,
    LISTING_DAY,
    ON_TRADE_DATE,
    OPENING,
    PRICED_TRADES,
    SECOND,
    TRADE_ORDER,
    floor_time,
    max_row_per_key,
    mean,
)
from tapeline.plans.tape.sql import trades_with_moving_average

BAR = f"""
    first(trade_pr ORDER BY {TRADE_ORDER}) AS open_pr, max(trade_pr) AS high_pr,
    min(trade_pr) AS low_pr, last(trade_pr ORDER BY {TRADE_ORDER}) AS close_pr,
    count(*) AS trade_count"""

_BY_SECOND = f"PARTITION BY trade_dt, symbol ORDER BY {SECOND}"


def _mean_over(column: str, window: str) -> str:
    return mean(f"(sum({column}) OVER {window})", f"(count(*) OVER {window})")


TRADE_MOVING_AVERAGE = f"SELECT * FROM {trades_with_moving_average('trades')}"

OHLC_BARS = f"""
SELECT bar_minutes, trade_dt, symbol, {floor_time("bar_minutes")} AS bar_start, {BAR}
FROM (SELECT *, unnest([1, 5, 30]) AS bar_minutes FROM {PRICED_TRADES})
GROUP BY 1, 2, 3, 4
"""

DAILY_PRICE_SUMMARY = f"""
SELECT *, lag(trade_dt) OVER w AS prev_dt,
    close_pr::DECIMAL(19, 4) - lag(close_pr) OVER w AS change_pr,
    {_mean_over("close_pr", "w")} AS avg_close_5
FROM (SELECT trade_dt, symbol, {BAR} FROM {PRICED_TRADES} WHERE {DATE} IS NOT NULL GROUP BY 1, 2)
WINDOW w AS (PARTITION BY symbol ORDER BY trade_dt ROWS 4 PRECEDING)
"""

TOP_MOVERS = f"""
WITH closes AS (
    SELECT *, {DATE} AS dated FROM {max_row_per_key(PRICED_TRADES, LISTING_DAY, TRADE_ORDER)}
), moves AS (
    SELECT c.trade_dt, c.exchange, c.symbol, c.trade_pr AS close_pr, p.trade_pr AS prior_close_pr,
        {mean("c.trade_pr - p.trade_pr", "p.trade_pr", 28)} AS change_ratio
    FROM closes c JOIN closes p
        ON c.symbol = p.symbol AND c.exchange = p.exchange AND c.dated = p.dated + 1
)
SELECT trade_dt, exchange, if(change_ratio > 0, 'up', 'down') AS direction,
    (row_number() OVER (PARTITION BY trade_dt, exchange, direction
        ORDER BY abs(change_ratio) DESC, symbol))::INT AS place,
    symbol, close_pr, prior_close_pr, change_ratio
FROM moves WHERE change_ratio <> 0 QUALIFY place <= 10
"""

MINUTE_PRICE_GRID = f"""
WITH t AS (FROM {PRICED_TRADES} WHERE {ON_TRADE_DATE}),
grid AS (
    SELECT *, unnest(generate_series({OPENING}, {CLOSING}, INTERVAL 1 MINUTE)) AS grid_tm
    FROM (SELECT DISTINCT trade_dt, symbol FROM t)
)
SELECT g.*, l.trade_pr AS last_trade_pr, l.event_tm AS last_trade_tm, (
    SELECT count(*) FROM t WHERE t.trade_dt = g.trade_dt AND t.symbol = g.symbol
        AND t.event_tm > g.grid_tm - INTERVAL 1 MINUTE AND t.event_tm <= g.grid_tm
) AS trade_count
FROM grid g ASOF LEFT JOIN {max_row_per_key("t", "trade_dt, symbol, event_tm", TRADE_ORDER)} l
    ON g.trade_dt = l.trade_dt AND g.symbol = l.symbol AND g.grid_tm >= l.event_tm
"""

QUOTE_TIME_MOVING_AVERAGE = f"""
SELECT q.*, count(trade_pr) AS trade_count,
    {mean("sum(trade_pr)", "count(trade_pr)")} AS mov_avg_pr
FROM (SELECT DISTINCT {EVENT_KEY} FROM quotes) q
LEFT JOIN trades t ON t.trade_dt = q.trade_dt AND t.symbol = q.symbol
    AND t.event_tm BETWEEN q.event_tm - INTERVAL 30 MINUTE AND q.event_tm
GROUP BY 1, 2, 3, 4, 5
"""

MOVING_AVERAGE_CROSSOVERS = f"""
SELECT trade_dt, symbol, signal_tm, if(fast_avg_pr > slow_avg_pr, 'up', 'down') AS direction,
    fast_avg_pr, slow_avg_pr
FROM (
    SELECT DISTINCT trade_dt, symbol, make_timestamp({SECOND} * 1000000) AS signal_tm,
        {_mean_over("trade_pr", "fast")} AS fast_avg_pr,
        {_mean_over("trade_pr", "slow")} AS slow_avg_pr
    FROM {PRICED_TRADES}
    WINDOW fast AS ({_BY_SECOND} RANGE 300 PRECEDING), slow AS ({_BY_SECOND} RANGE 1800 PRECEDING)
)
WHERE fast_avg_pr <> slow_avg_pr
QUALIFY direction <> lag(direction) OVER (PARTITION BY trade_dt, symbol ORDER BY signal_tm)
"""

PRICE_SPIKE_ALERTS = f"""
SELECT *, trade_pr::DOUBLE / base_pr::DOUBLE - 1 AS deviation
FROM (
    SELECT {EVENT_KEY}, trade_pr, {_mean_over("trade_pr", "w")} AS base_pr,
        count(*) OVER w AS base_count
    FROM {PRICED_TRADES} WINDOW w AS ({_BY_SECOND} RANGE BETWEEN 1800 PRECEDING AND 1 PRECEDING)
)
WHERE 20 * abs(trade_pr - base_pr) > base_pr
"""

REALIZED_VOLATILITY = f"""
WITH closes AS (
    SELECT trade_dt, symbol, {floor_time(5)} AS slot, last(trade_pr ORDER BY {TRADE_ORDER}) AS price
    FROM {PRICED_TRADES} GROUP BY 1, 2, 3
), changes AS (
    SELECT *, ln(price / lag(price) OVER (PARTITION BY trade_dt, symbol ORDER BY slot)) AS change
    FROM closes
)
SELECT trade_dt, symbol, count(*) AS return_count, sqrt(sum(change * change)) AS realized_vol,
    max(abs(change)) AS max_abs_return
FROM changes WHERE change IS NOT NULL GROUP BY 1, 2
"""

_NUMBERED_TRADES = f"""(
    SELECT *, row_number() OVER (PARTITION BY trade_dt, symbol ORDER BY {TRADE_ORDER}) AS n
    FROM {PRICED_TRADES}
)"""

INTRADAY_DRAWDOWN = f"""
WITH t AS (
    SELECT *, max(trade_pr) OVER (PARTITION BY trade_dt, symbol ORDER BY n) AS high
    FROM {_NUMBERED_TRADES}
), troughs AS (
    SELECT *, high::DECIMAL(19, 4) - trade_pr AS fall FROM t
    QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol ORDER BY fall DESC, n) = 1
)
SELECT trade_dt, symbol, fall AS drawdown_pr, min(d.high) FILTER (fall > 0) AS peak_pr,
    min(t.event_tm) FILTER (fall > 0 AND t.trade_pr = d.high) AS peak_tm,
    min(d.event_tm) FILTER (fall > 0) AS trough_tm,
    min(t.event_tm) FILTER (fall > 0 AND t.n > d.n AND t.trade_pr >= d.high) AS recovered_tm
FROM troughs d JOIN t USING (trade_dt, symbol) GROUP BY 1, 2, 3
"""

EXPONENTIAL_MOVING_AVERAGE = f"""
SELECT trade_dt, symbol, event_tm, sum(weight * trade_pr) / sum(weight) AS ema_pr,
    sum(weight) AS weight_sum
FROM (
    SELECT m.*, trade_pr, pow(0.5, (epoch_us(m.event_tm) - epoch_us(t.event_tm)) / 6e8) AS weight
    FROM (SELECT DISTINCT trade_dt, symbol, event_tm FROM {PRICED_TRADES}) m
    JOIN {PRICED_TRADES} t
        ON t.trade_dt = m.trade_dt AND t.symbol = m.symbol AND t.event_tm <= m.event_tm
)
GROUP BY 1, 2, 3
"""

PRICE_RANGE_BARS = f"""
WITH RECURSIVE t AS MATERIALIZED (FROM {_NUMBERED_TRADES}),
walk AS (
    SELECT trade_dt, symbol, n, 1::BIGINT AS bar_nb, trade_pr AS opening, trade_pr AS low,
        trade_pr AS high, false AS ends
    FROM t WHERE n = 1
    UNION ALL
    SELECT t.trade_dt, t.symbol, t.n, bar_nb + ends::INT,
        if(ends, trade_pr, opening) AS new_opening,
        if(ends, trade_pr, least(low, trade_pr)) AS new_low,
        if(ends, trade_pr, greatest(high, trade_pr)) AS new_high,
        100 * (new_high::DECIMAL(28, 4) - new_low) >= new_opening
    FROM walk w JOIN t ON t.trade_dt = w.trade_dt AND t.symbol = w.symbol AND t.n = w.n + 1
)
SELECT trade_dt, symbol, bar_nb, min(event_tm) AS start_tm, max(event_tm) AS end_tm, {BAR},
    bool_or(ends) AS complete
FROM walk JOIN t USING (trade_dt, symbol, n) GROUP BY 1, 2, 3
"""

_COUNTED_TRADES = f"""(
    FROM {max_row_per_key("sized_trades", EVENT_KEY, "arrival_tm, trade_pr, trade_size")}
    WHERE event_tm IS NOT NULL AND trade_pr > 0 AND trade_size > 0
)"""

VOLUME_WEIGHTED_PRICE = f"""
SELECT *, {mean("turnover", "volume")} AS vwap_pr
FROM (
    SELECT if(bar_start IS NULL, 'day', 'interval') AS level, trade_dt, symbol, bar_start,
        count(*) AS trade_count, sum(trade_size)::BIGINT AS volume,
        sum(trade_pr::DECIMAL(28, 4) * trade_size) AS turnover
    FROM (SELECT *, unnest([NULL, {floor_time(30)}]) AS bar_start FROM {_COUNTED_TRADES})
    GROUP BY ALL
)
"""

VOLUME_VALUE_AREA = f"""
WITH levels AS (
    SELECT *, sum(size) OVER (day ORDER BY trade_pr) AS upto, sum(size) OVER day AS volume,
        first(trade_pr) OVER (day ORDER BY size DESC, trade_pr) AS peak_pr,
        max(size) OVER day AS peak_volume
    FROM (
        SELECT trade_dt, symbol, trade_pr, sum(trade_size) AS size
        FROM {_COUNTED_TRADES} GROUP BY ALL
    )
    WINDOW day AS (PARTITION BY trade_dt, symbol)
)
SELECT trade_dt, symbol, l.volume::BIGINT AS volume, l.peak_pr,
    l.peak_volume::BIGINT AS peak_volume, l.trade_pr AS area_low_pr, h.trade_pr AS area_high_pr,
    (h.upto - l.upto + l.size)::BIGINT AS area_volume
FROM levels l JOIN levels h USING (trade_dt, symbol)
WHERE 100 * area_volume >= 70 * l.volume
QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol
    ORDER BY area_high_pr - area_low_pr, area_volume DESC, area_low_pr) = 1
"""
