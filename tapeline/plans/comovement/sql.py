"""DuckDB queries for the comovement reports."""

from tapeline.functions.sql import TWO_SIDED_QUOTES, floor_time

HALF_HOUR_RETURNS = f"""
WITH levels AS (
    SELECT symbol, {floor_time(30)} AS slot,
        (sum(bid_pr::DECIMAL(28, 4) + ask_pr) * 10000)::HUGEINT / count(*) AS level
    FROM {TWO_SIDED_QUOTES} GROUP BY 1, 2
)
SELECT l.symbol, l.slot, ln(l.level / p.level) AS value
FROM levels l JOIN levels p ON l.symbol = p.symbol AND l.slot = p.slot + INTERVAL 30 MINUTE
"""

_PAIRS = """
    SELECT a.symbol, b.symbol AS peer, corr(a.value, b.value) AS correlation,
        count(*) AS shared_count
    FROM changes a JOIN changes b ON a.slot = b.slot AND a.symbol <> b.symbol
    GROUP BY 1, 2
    HAVING count(*) >= 12 AND min(a.value) < max(a.value) AND min(b.value) < max(b.value)
"""

CORRELATED_PEERS = f"""
WITH changes AS ({HALF_HOUR_RETURNS})
SELECT symbol,
    (row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, peer))::INT
        AS place,
    peer, correlation, shared_count
FROM ({_PAIRS}) QUALIFY place <= 5
"""

COMOVEMENT_GROUPS = f"""
WITH RECURSIVE changes AS ({HALF_HOUR_RETURNS}),
links AS MATERIALIZED (FROM ({_PAIRS}) WHERE correlation >= 0.7),
reached AS (
    SELECT DISTINCT symbol, symbol AS member FROM changes
    UNION
    SELECT r.symbol, l.peer FROM reached r JOIN links l ON l.symbol = r.member
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size,
    (SELECT count(*) FROM links l WHERE l.symbol = r.symbol) AS link_count
FROM reached r GROUP BY symbol
"""

MARKET_BETA = f"""
WITH changes AS ({HALF_HOUR_RETURNS})
SELECT symbol, count(*) AS return_count, regr_intercept(value, market) AS alpha,
    regr_slope(value, market) AS beta, regr_r2(value, market) AS r_squared
FROM (
    SELECT a.symbol, a.slot, a.value, avg(b.value) AS market
    FROM changes a JOIN changes b ON a.slot = b.slot AND a.symbol <> b.symbol GROUP BY 1, 2, 3
)
GROUP BY symbol HAVING count(*) >= 12 AND min(value) < max(value) AND min(market) < max(market)
"""
