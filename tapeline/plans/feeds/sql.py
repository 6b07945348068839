"""DuckDB queries for the feed reports."""

from tapeline.functions.sql import (
    DATE,
    EVENT_KEY,
    PAYLOAD,
    latest_events,
    parse_date,
    null_safe_equal,
)

_SPACE = r"[\t-\r\x{85}\pZ]"
_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_TEXTS = [
    "trade_dt",
    "symbol",
    "rec_type",
    "exchange",
    "event_tm",
    "event_seq_nb",
    "arrival_tm",
]
_QUOTE_TEXTS = ["bid_pr", "bid_size", "ask_pr", "ask_size"]

EVENT_COLUMNS = (
    f"trade_dt, rec_type, symbol, exchange, event_tm, event_seq_nb, arrival_tm, {PAYLOAD}, "
    '"partition"'
)


def _strip(text: str) -> str:
    return f"regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def _time(name: str) -> str:
    pattern = rf"\d{{4}}-\d\d?-\d\d?{_SPACE}+([01]?\d|2[0-3]):\d\d?:\d\d?(\.\d{{1,6}})?"
    formats = "['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']"
    return f"""CASE WHEN regexp_full_match({name}, '{pattern}') AND {name} >= '0001'
        THEN try_strptime(regexp_replace({name}, '{_SPACE}+', ' '), {formats}) END"""


def _price(name: str) -> str:
    return f"""CASE WHEN regexp_full_match({name}, '{_NUMBER}')
        THEN coalesce(try_cast({name} AS DECIMAL(18, 4)), 0)
        WHEN lower({name}) <> 'nan' THEN 0 END"""


def _integer(name: str) -> str:
    return rf"(CASE WHEN regexp_full_match({name}, '[+-]?\d+') THEN try_cast({name} AS INT) END)"


def _json_field(name: str) -> str:
    """Build SQL to extract a key's last value as text; a single space marks an unsupported type."""
    if name.endswith("_pr"):
        fallback_expr = "coalesce(value::TEXT, 'null')"
    elif name.endswith(("_nb", "_size")):
        fallback_expr = (
            "coalesce(try_cast(trunc(try_cast(value AS DOUBLE)) AS BIGINT)::TEXT, ' ')"
        )
    else:
        fallback_expr = "' '"
    key = "event_type" if name == "rec_type" else name
    string_expr = _strip("value ->> '$'")
    return f"""arg_max(CASE WHEN type = 'VARCHAR' THEN {string_expr} ELSE {fallback_expr} END, id)
        FILTER (key = '{key}') AS {name}"""


_CSV_FIELDS = ", ".join(
    f"{_strip(f'fields[{position}]')} AS {name}"
    for position, name in [*enumerate(_TEXTS + _QUOTE_TEXTS, start=1), (8, "trade_pr")]
)
_JSON_FIELDS = ", ".join(map(_json_field, [*_TEXTS, *_QUOTE_TEXTS, "trade_pr"]))

PARSED_LINES = f"""(
WITH texts AS (
    SELECT 'csv' AS feed, source_file, line_no, raw_line, len(fields) >= 7 AS formed, {_CSV_FIELDS}
    FROM (SELECT *, string_split(raw_line, ',') AS fields FROM csv_lines)
    UNION ALL BY NAME
    SELECT 'json' AS feed, source_file, line_no, raw_line, formed, {_JSON_FIELDS}
    FROM (SELECT *, json_valid(raw_line) AND ltrim(raw_line) LIKE '{{%' AS formed FROM json_lines)
    LEFT JOIN json_each(CASE WHEN formed THEN raw_line ELSE '{{}}' END) ON true
    GROUP BY source_file, line_no, raw_line, formed
), judged AS (
    SELECT *, CASE
        WHEN {_strip("raw_line")} = '' THEN 'blank'
        WHEN NOT formed THEN 'malformed'
        WHEN rec_type IS NULL OR rec_type NOT IN ('T', 'Q') THEN 'unknown_type'
        WHEN {" || ".join(_TEXTS)} || if(rec_type = 'T', trade_pr, {" || ".join(_QUOTE_TEXTS)})
            IS NULL THEN 'missing_field'
        WHEN ' ' IN (trade_dt, symbol, exchange) OR {_integer("event_seq_nb")} IS NULL
            OR rec_type = 'Q' AND ({_integer("bid_size")} IS NULL OR {_integer("ask_size")} IS NULL)
            THEN 'bad_value'
    END AS reason
    FROM texts
)
SELECT feed, source_file, line_no, raw_line, reason, trade_dt, rec_type, symbol, exchange,
    {_time("event_tm")} AS event_tm,
    {_integer("event_seq_nb")} AS event_seq_nb,
    {_time("arrival_tm")} AS arrival_tm,
    CASE WHEN rec_type = 'T' THEN {_price("trade_pr")} END AS trade_pr,
    CASE WHEN rec_type = 'Q' THEN {_price("bid_pr")} END AS bid_pr,
    CASE WHEN rec_type = 'Q' THEN {_integer("bid_size")} END AS bid_size,
    CASE WHEN rec_type = 'Q' THEN {_price("ask_pr")} END AS ask_pr,
    CASE WHEN rec_type = 'Q' THEN {_integer("ask_size")} END AS ask_size,
    rec_type AS "partition"
FROM judged WHERE reason IS NULL
UNION ALL BY NAME
SELECT feed, source_file, line_no, raw_line, reason, 'B' AS "partition"
FROM judged WHERE reason IS NOT NULL
)"""

PARSE_CSV_LINES = f"""
SELECT source_file, line_no, {EVENT_COLUMNS} FROM {PARSED_LINES} WHERE feed = 'csv'
"""

PARSE_JSON_LINES = f"""
SELECT source_file, line_no, {EVENT_COLUMNS} FROM {PARSED_LINES} WHERE feed = 'json'
"""

NORMALIZE_FEEDS = f"SELECT {EVENT_COLUMNS} FROM {PARSED_LINES}"

FEED_FILE_QUALITY = f"""
SELECT feed, source_file, count(*) AS line_count,
    count(*) FILTER ("partition" = 'T') AS trade_count,
    count(*) FILTER ("partition" = 'Q') AS quote_count,
    count(*) FILTER ("partition" = 'B') AS bad_count,
    count(*) FILTER (reason IS NULL AND (event_tm IS NULL OR arrival_tm IS NULL))
        AS null_time_count,
    count(*) FILTER (0 IN (trade_pr, bid_pr, ask_pr)) AS zero_price_count,
    count(*) FILTER (sighting > 1) AS seen_before
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY feed, raw_line ORDER BY source_file, line_no) AS sighting
    FROM {PARSED_LINES}
)
GROUP BY feed, source_file
"""

CROSS_FEED_CONFLICTS = f"""
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY feed, rec_type, {EVENT_KEY}) AS lines
    FROM {PARSED_LINES} WHERE reason IS NULL
)
SELECT c.rec_type, c.trade_dt, c.symbol, c.exchange, c.event_tm, c.event_seq_nb,
    c.lines AS csv_rows, j.lines AS json_rows,
    c.arrival_tm AS csv_arrival_tm, j.arrival_tm AS json_arrival_tm,
    {null_safe_equal("c", "j", PAYLOAD)} AS agree
FROM {latest_events("(FROM counted WHERE feed = 'csv')")} c
JOIN {latest_events("(FROM counted WHERE feed = 'json')")} j
    ON {null_safe_equal("c", "j", f"rec_type, {EVENT_KEY}")}
"""

LATE_DELIVERIES = f"""
WITH sightings AS (
    SELECT *, split_part(source_file, '/', 2) AS delivery_dt,
        rank() OVER (PARTITION BY rec_type, {EVENT_KEY} ORDER BY delivery_dt) = 1 AS is_new
    FROM {PARSED_LINES} WHERE reason IS NULL
)
SELECT delivery_dt, trade_dt, exchange,
    ({parse_date("delivery_dt")} - {DATE})::INT AS days_late, count(*) AS line_count,
    count(DISTINCT (rec_type, {EVENT_KEY})) FILTER (is_new) AS new_events,
    count(DISTINCT (rec_type, {EVENT_KEY})) FILTER (NOT is_new) AS known_events
FROM sightings GROUP BY 1, 2, 3
"""
