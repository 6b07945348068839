"""DuckDB SQL queries for the reports that join quotes to trades."""

from tapeline.functions.sql import (
    DATE,
    EVENT_KEY,
    LISTING_DAY,
    PAYLOAD,
    POOLED_EVENTS,
    PRICED_TRADES,
    PRIOR_DATE,
    QUOTE_VERSION,
    SECOND,
    TRADE_ORDER,
    asc_nulls_first,
    desc_nulls_last,
    max_row_per_key,
    mean,
    null_safe_equal,
)

# Sort key equivalent to (event_tm, event_seq_nb) with nulls first.
_POSITION = "(coalesce(epoch_us(event_tm), -9e18::BIGINT), coalesce(event_seq_nb, -9e18::BIGINT))"


def trades_with_moving_average(trades: str) -> str:
    """Build a subquery that adds the 30-minute moving average price to each trade."""
    return f"""(
    SELECT {EVENT_KEY}, trade_pr,
        {mean("(sum(trade_pr) OVER w)", "(count(trade_pr) OVER w)")} AS mov_avg_pr
    FROM {trades}
    WINDOW w AS (PARTITION BY trade_dt, symbol, event_tm IS NULL ORDER BY coalesce({SECOND}, 0)
        RANGE BETWEEN 1800 PRECEDING AND CURRENT ROW)
    )"""


def analytical_quotes(trades: str, quotes: str, prior_trades: str | None = None) -> str:
    """Build a subquery of analytical quotes for all dates in the trade and quote tables."""

    def last_non_null(column: str) -> str:
        return f"""(
        SELECT {column} FROM t
        WHERE {null_safe_equal("t", "q", LISTING_DAY)} AND t.place <= q.place AND {column} IS NOT NULL
        ORDER BY {desc_nulls_last(TRADE_ORDER)} LIMIT 1
        )"""

    return f"""(
    WITH t AS (SELECT *, {_POSITION} AS place FROM {trades_with_moving_average(trades)}),
    q AS (
        SELECT *, {_POSITION} AS place, {PRIOR_DATE} AS prior_dt
        FROM {max_row_per_key(quotes, EVENT_KEY, QUOTE_VERSION)}
    )
    SELECT q.symbol, q.exchange, q.trade_dt, q.event_tm, q.event_seq_nb,
        q.bid_pr, q.bid_size, q.ask_pr, q.ask_size,
        {last_non_null("trade_pr")} AS last_trade_pr,
        {last_non_null("mov_avg_pr")} AS last_mov_avg_pr,
        c.trade_pr AS close_pr,
        q.bid_pr::DECIMAL(19, 4) - c.trade_pr AS bid_pr_mv,
        q.ask_pr::DECIMAL(19, 4) - c.trade_pr AS ask_pr_mv
    FROM q LEFT JOIN {max_row_per_key(prior_trades or "t", LISTING_DAY, TRADE_ORDER)} c
        ON c.trade_dt = q.prior_dt AND c.symbol = q.symbol AND c.exchange = q.exchange
    )"""


def quotes_with_last_trade(quotes: str) -> str:
    """Build a subquery that as-of joins each quote to the last trade at or before it."""
    return f"""(
    SELECT {EVENT_KEY}, bid_pr, ask_pr, m.*
    FROM (SELECT *, {_POSITION} AS place FROM {quotes}) q
    LEFT JOIN LATERAL (
        SELECT trade_pr AS last_trade_pr, event_tm AS last_trade_tm,
            event_seq_nb AS last_trade_seq_nb
        FROM trades t
        WHERE {null_safe_equal("t", "q", LISTING_DAY)} AND {_POSITION} <= q.place AND trade_pr IS NOT NULL
        ORDER BY {desc_nulls_last(TRADE_ORDER)} LIMIT 1
    ) m ON true
    )"""


def _arrived_by_cutoff(table: str, offset_days: int = 0) -> str:
    return (
        f"(FROM {table} WHERE arrival_tm <= {DATE} + {offset_days} + TIME '16:15:00')"
    )


QUOTE_ANALYTICS_AS_KNOWN = f"""
SELECT * FROM {analytical_quotes(_arrived_by_cutoff("trades"), _arrived_by_cutoff("quotes"), _arrived_by_cutoff("trades", 1))}
"""

ANALYTICS_COVERAGE = f"""
SELECT trade_dt, exchange, count(*) AS quote_count,
    count(*) - count(last_trade_pr) AS no_last_trade,
    count(*) FILTER (last_trade_pr <= 0) AS bad_last_trade,
    count(*) - count(close_pr) AS no_close, count(*) FILTER (close_pr <= 0) AS bad_close
FROM {analytical_quotes("trades", "quotes")} GROUP BY 1, 2
"""

DAILY_CLOSE = f"""
SELECT {LISTING_DAY}, event_tm AS close_tm, event_seq_nb AS close_seq_nb, trade_pr AS close_pr
FROM {max_row_per_key("trades", LISTING_DAY, TRADE_ORDER)}
"""

MERGED_TAPE = f"""
SELECT {LISTING_DAY}, row_number() OVER w AS tape_pos, rec_type, event_tm, event_seq_nb, {PAYLOAD},
    last_value(trade_pr IGNORE NULLS) OVER w AS last_trade_pr,
    last_value(bid_pr IGNORE NULLS) OVER w AS last_bid_pr,
    last_value(ask_pr IGNORE NULLS) OVER w AS last_ask_pr
FROM {POOLED_EVENTS}
WINDOW w AS (PARTITION BY {LISTING_DAY}
    ORDER BY {asc_nulls_first("event_tm, event_seq_nb")}, rec_type DESC, {asc_nulls_first(PAYLOAD)}
    ROWS UNBOUNDED PRECEDING)
"""

QUOTE_LAST_TRADE = f"""
SELECT *, epoch_us(event_tm) - epoch_us(last_trade_tm) AS trade_age_us FROM {quotes_with_last_trade("quotes")}
"""

QUOTE_MOVES_LAST_SESSION = f"""
SELECT q.trade_dt, q.symbol, q.exchange, q.event_tm, q.event_seq_nb, bid_pr, ask_pr,
    c.trade_dt AS close_dt, trade_pr AS close_pr,
    bid_pr::DECIMAL(19, 4) - trade_pr AS bid_pr_mv, ask_pr::DECIMAL(19, 4) - trade_pr AS ask_pr_mv
FROM (SELECT *, {DATE} AS dated FROM quotes) q
ASOF LEFT JOIN (
    SELECT *, {DATE} AS dated FROM {max_row_per_key(PRICED_TRADES, LISTING_DAY, TRADE_ORDER)}
) c ON q.symbol = c.symbol AND q.exchange = c.exchange AND q.dated > c.dated
"""

MOVING_AVERAGE_BACKTEST = f"""
WITH signals AS (
    SELECT *, if(last_trade_pr > 0 AND last_mov_avg_pr > 0,
        sign(last_trade_pr - last_mov_avg_pr), 0) AS signal
    FROM ({QUOTE_ANALYTICS_AS_KNOWN})
    WHERE event_tm IS NOT NULL AND bid_pr > 0 AND bid_pr <= ask_pr
), positions AS (
    SELECT {LISTING_DAY}, row_number() OVER w AS place,
        bid_pr::DECIMAL(24, 4) AS bid, ask_pr::DECIMAL(24, 4) AS ask,
        if(lead(signal) OVER w IS NULL, 0, lag(signal, 1, 0) OVER w) AS held
    FROM signals WINDOW w AS (PARTITION BY {LISTING_DAY} ORDER BY event_tm, event_seq_nb)
), orders AS (
    SELECT *, held - lag(held, 1, 0) OVER (PARTITION BY {LISTING_DAY} ORDER BY place) AS bought
    FROM positions
), equities AS (
    SELECT *, held * (bid + ask) * 0.5 - sum(bought * if(bought > 0, ask, bid))
        OVER (PARTITION BY {LISTING_DAY} ORDER BY place) AS equity
    FROM orders
)
SELECT {LISTING_DAY}, count(*) AS quote_count, sum(abs(bought))::BIGINT AS shares_traded,
    arg_max(equity, place) AS profit, max(high - equity) AS max_drawdown
FROM (SELECT *, max(equity) OVER (PARTITION BY {LISTING_DAY} ORDER BY place) AS high FROM equities)
GROUP BY ALL
"""
