"""Shared fragments for the DuckDB reference queries, which define results but need not scale.

Each package keeps its reference queries in its ``sql`` module. They read the tables through views
of the same names. The library never runs them; the tests compare Spark results against them.
"""

EVENT_KEY = "trade_dt, symbol, exchange, event_tm, event_seq_nb"
LISTING_DAY = "trade_dt, symbol, exchange"
PAYLOAD = "trade_pr, bid_pr, bid_size, ask_pr, ask_size"
TRADE_ORDER = "event_tm, event_seq_nb, trade_pr"
QUOTE_VERSION = "arrival_tm, bid_pr, bid_size, ask_pr, ask_size"
QUOTE_ORDER = f"event_tm, event_seq_nb, {QUOTE_VERSION}"


def parse_date(expr: str) -> str:
    """Build SQL that parses ``expr`` as a strict ``yyyy-MM-dd`` date, or null if it is invalid."""
    matches_format = (
        rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} >= '0001'"
    )
    return f"(CASE WHEN {matches_format} THEN try_cast({expr} AS DATE) END)"


DATE = parse_date("trade_dt")
PRIOR_DATE = f"strftime({DATE} - 1, '%Y-%m-%d')"
OPENING = f"({DATE} + TIME '09:30:00')"
CLOSING = f"({DATE} + TIME '16:00:00')"
ON_TRADE_DATE = f"event_tm::DATE = {DATE}"
SECOND = "floor(epoch_us(event_tm) / 1e6)::BIGINT"

PRICED_TRADES = "(FROM trades WHERE event_tm IS NOT NULL AND trade_pr > 0)"
TWO_SIDED_QUOTES = (
    "(FROM quotes WHERE event_tm IS NOT NULL AND bid_pr > 0 AND bid_pr <= ask_pr)"
)
POOLED_EVENTS = """(
    SELECT 'T' AS rec_type, * FROM trades UNION ALL BY NAME SELECT 'Q' AS rec_type, * FROM quotes
)"""
STAGED_EVENTS = f"""(
    SELECT 'T' AS rec_type, {EVENT_KEY}, arrival_tm, trade_pr
    FROM staged_events WHERE "partition" = 'T'
    UNION ALL BY NAME
    SELECT 'Q' AS rec_type, {EVENT_KEY}, {QUOTE_VERSION}
    FROM staged_events WHERE "partition" = 'Q'
)"""


def asc_nulls_first(columns: str) -> str:
    """Build an ascending ORDER BY list with nulls first."""
    return ", ".join(f"{name} NULLS FIRST" for name in columns.split(", "))


def desc_nulls_last(columns: str) -> str:
    """Build a descending ORDER BY list with nulls last."""
    return ", ".join(f"{name} DESC NULLS LAST" for name in columns.split(", "))


def null_safe_equal(left: str, right: str, columns: str) -> str:
    """Build a null-safe equality condition between two tables on ``columns``."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}"
        for name in columns.split(", ")
    )


def max_row_per_key(table: str, keys: str, order: str) -> str:
    """Build a subquery for the top row of ``table`` per ``keys``, by ``order`` descending."""
    row_number = (
        f"row_number() OVER (PARTITION BY {keys} ORDER BY {desc_nulls_last(order)})"
    )
    return f"(FROM {table} QUALIFY {row_number} = 1)"


def latest_events(table: str) -> str:
    """Build a subquery for the latest version of each event in a table of trades and quotes."""
    return max_row_per_key(table, f"rec_type, {EVENT_KEY}", f"arrival_tm, {PAYLOAD}")


def floor_time(minutes: int | str) -> str:
    """Build SQL that floors ``event_tm`` to the start of its time bucket."""
    return f"time_bucket(to_minutes({minutes}), event_tm)"


def mean(total: str, count: str, precision: int = 22) -> str:
    """Build SQL that divides two numbers of scale at most 4, rounding half up to scale 8."""
    dividend, divisor = (
        f"(({value})::DECIMAL(33, 4) * 10000)::HUGEINT" for value in (total, count)
    )
    unscaled = f"sign({dividend}) * ((abs({dividend}) * 200000000 + {divisor}) // nullif(2 * {divisor}, 0))"
    return f"(({unscaled})::DECIMAL(28, 0) * 0.00000001)::DECIMAL({precision}, 8)"
