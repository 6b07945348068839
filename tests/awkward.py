"""Generate small random tables with many ties, duplicates, nulls, extreme values and hot keys.

All data is synthetic, including the deliberately corrupted feed lines.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import at, feed_fields, price, quote, staged, trade

DATES = ["2024-02-29", "2024-03-01", "2024-03-06", "2024-03-10", "2024-03-11"]
INVALID_DATES = [
    "N/A",
    "20240301",
    "2024-02-30",
    "2024-3-1",
    "007",
    "",
    " ",
    "é" * 200,
    "a=b%2F",
]
SYMBOLS = ["AAA", "BBB", "CCC", "DDD", "aaa", "", "É", "\U0001f600"]
EXCHANGES = ["X", "Y", "Z", "x", ""]
LARGEST_PRICE = "99999999999999.9999"

# Times at and near the boundaries of the trading session, bars and trailing windows. On one of the
# dates, 02:30 falls in the daylight saving gap of the test session's time zone.
BOUNDARY_TIMES = [
    "02:30:00",
    "09:29:00",
    "09:30:00",
    "10:00:00",
    "15:55:00",
    "16:00:00",
    "23:59:59",
]
OFFSETS = [0, 0, 0, 1e-6, -1e-6, 1, 60, 60.000001, 300, 1800, 1800.000001, 1801]

TIME_TEXTS = [
    "",
    "pending",
    "2024-3-1 9:3:0",
    "2024-03-01 \xa0\t09:30:00.5",
    "2024-03-01T09:30:00",
    "2024-03-01 09:30:00Z",
    "2024-03-01",
    "2024-03-01 09:30",
    "2024-03-01 09:30:00.",
    "2024-03-01 09:30:00.1234567",
    "2024-02-30 09:30:00",
    "2024-03-01 24:00:00",
    "2024-03-01 23:59:60",
    "0000-01-01 00:00:00",
    "2024-03-10 02:30:00",
    "24-03-01 09:30:00",
]
PRICE_TEXTS = [
    "",
    "n/a",
    "$5",
    "NaN",
    "nan",
    "Infinity",
    "1.00005",
    "-1.00005",
    "1.000049",
    "+.5",
    "44.",
    "3225e-2",
    "1E3",
    "1e",
    "1_0",
    "1 0",
    "0x10",
    "5d",
    "999999999999999",
    LARGEST_PRICE,
]
INTEGER_TEXTS = [
    "",
    "+5",
    "007",
    "-0",
    "5.0",
    "5k",
    "1e2",
    "2147483647",
    "2147483648",
    "- 5",
]
JSON_VALUES = [
    "null",
    "true",
    "false",
    "3.7",
    "-3.7",
    "1e2",
    "2147483648",
    "NaN",
    "[1]",
    "{}",
]


def _random_event(rng):
    """Return kwargs for a random event. Over a third share one hot key (listing and date)."""
    is_hot_key = rng.random() < 0.4
    day = DATES[1] if is_hot_key else rng.choice(DATES)
    if rng.random() < 0.35:
        event_tm = at(rng.choice(BOUNDARY_TIMES), day) + timedelta(
            seconds=rng.choice(OFFSETS)
        )
    else:
        event_tm = at("09:00:00", day) + timedelta(
            milliseconds=rng.randrange(27_000_000)
        )
    arrival_tm = event_tm + timedelta(
        seconds=rng.choice([-1, 0, 0.001, 1, 60, 900, 90_000])
    )
    if rng.random() < 0.05:
        event_tm = rng.choice(
            [None, event_tm - timedelta(days=3), datetime(1969, 12, 31, 23, 59, 59, 5)]
        )
    return {
        "clock": event_tm,
        "day": rng.choice(INVALID_DATES) if rng.random() < 0.02 else day,
        "symbol": "AAA" if is_hot_key else rng.choice(SYMBOLS),
        "exchange": "X" if is_hot_key else rng.choice(EXCHANGES),
        "seq": (
            rng.choice([-(2**31), 2**31 - 1])
            if rng.random() < 0.02
            else rng.randrange(6)
        ),
        "arrival": None if rng.random() < 0.05 else arrival_tm,
    }


def _random_price(rng, event):
    if rng.random() < 0.06:
        return price(rng.choice([None, None, 0, 0, -5, 0.0001, 1000, LARGEST_PRICE]))
    # All symbols share the same hourly trend so that some are correlated.
    trend = event["clock"].hour % 3 * 3 if event["clock"] else 0
    return price(
        100
        + trend
        + Decimal(rng.choice(["-1", "-0.5", "0", "0", "0.0001", "0.5", "1"]))
    )


def _random_trade(rng, event):
    return trade(trade_pr=_random_price(rng, event), **event)


def _random_quote(rng, event):
    bid = _random_price(rng, event)
    ask = _random_price(rng, event)
    if bid is not None and bid < 1000 and rng.random() < 0.8:
        ask = bid + rng.choice([0, 1, 1, 2])
    sizes = [rng.choice([-100, 0, 100, 100, 200, 500, 2**31 - 1]) for _ in range(2)]
    return quote(bid=bid, ask=ask, bid_size=sizes[0], ask_size=sizes[1], **event)


def _generate_rows(rng, row_factory, count):
    """Generate events with corrections, exact duplicates and one event resent many times."""
    events = [_random_event(rng) for _ in range(count)]
    corrections = [
        event
        | {"arrival": rng.choice([event["arrival"], _random_event(rng)["arrival"]])}
        for event in rng.choices(events, k=count // 5)
    ]
    resent_event = {"clock": at("10:00:00"), "seq": 3}
    resent_versions = [
        resent_event | {"arrival": _random_event(rng)["arrival"]}
        for _ in range(count // 3)
    ]
    rows = [row_factory(rng, event) for event in events + corrections + resent_versions]
    rows += rng.choices(rows, k=count // 10) + rows[-1:] * (count // 3)
    rng.shuffle(rows)
    return rows


def _generate_staged_rows(rng, rows):
    nullable_cols = [
        "trade_dt",
        "rec_type",
        "symbol",
        "exchange",
        "event_seq_nb",
        "bid_size",
    ]
    rows_with_nulls = [
        row | {rng.choice(nullable_cols): None} if rng.random() < 0.1 else row
        for row in rows
    ]
    return [
        *rows_with_nulls,
        {"partition": "B"},
        rows[0] | {"partition": "t"},
        rows[1] | {"rec_type": "?"},
    ]


def _fields(rng, row):
    """Return the feed fields of a trade or quote in CSV order, with a few randomly corrupted."""
    fields = feed_fields(row)
    edge_cases_by_suffix = {
        "tm": TIME_TEXTS,
        "pr": PRICE_TEXTS,
        "nb": INTEGER_TEXTS,
        "size": INTEGER_TEXTS,
    }
    for name in fields:
        if rng.random() < 0.03:
            fields[name] = rng.choice(
                edge_cases_by_suffix.get(name.split("_")[-1], ["", "t", '"Q"', "A,B"])
            )
        if rng.random() < 0.03:
            fields[name] = rng.choice(" \t\xa0") + fields[name] + rng.choice(" \x85\t")
    return fields


def _corrupt_line(rng, line):
    if rng.random() > 0.1:
        return line
    truncated = line[: rng.randrange(len(line))]
    return rng.choice(
        [
            "",
            " \xa0",
            "null",
            "{}",
            truncated,
            line + line,
            f"{line},{line}",
            f"{line} x",
            f"[{line}]",
            f"{line}]",
            f" {line}\t",
            line.replace('"', "'"),
            line.replace(",", ";"),
        ]
    )


def csv_line(rng, row):
    return _corrupt_line(rng, ",".join(_fields(rng, row).values()))


def json_line(rng, row):
    pairs = []
    for name, text in _fields(rng, row).items():
        is_number = isinstance(row.get(name), (int, Decimal)) and text == str(row[name])
        is_unquoted = is_number and text != LARGEST_PRICE and rng.random() < 0.8
        value = (
            text if is_unquoted else json.dumps(text, ensure_ascii=rng.random() < 0.5)
        )
        pairs.append((name, rng.choice(JSON_VALUES) if rng.random() < 0.02 else value))
    rng.shuffle(pairs)
    extra_pairs = [
        ("symbol", '"BBB"'),
        ("origin", '{"symbol": 1, "symbol": "}"}'),
        ("end", '"a\\\\"'),
    ]
    pairs = rng.choice(
        [pairs] * 12 + [pairs[1:], [*extra_pairs, *pairs], [*pairs, *extra_pairs]]
    )
    return _corrupt_line(
        rng, "{" + ", ".join(f'"{name}": {value}' for name, value in pairs) + "}"
    )


def _generate_archive_rows(rng, feed, lines):
    files = [
        f"{feed}/2024-03-01/X-0.txt",
        f"{feed}/2024-03-01/X-0-retry.txt",
        f"{feed}/late/Y 1",
    ]
    return [
        {"source_file": rng.choice(files), "line_no": line_no, "raw_line": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def _generate_status_tables(rng):
    job_ids = [
        f"{prefix}{job}_{day}"
        for prefix in ["", "desk_", "data_ingestion_", "two\nlines"]
        for job in ["data_ingestion", "analytical_etl", "Data_ingestion"]
        for day in [
            "2024-03-01",
            "2024-13-45",
            "2024-03-02",
            "20240301",
            "2024-03-01\n",
        ]
    ]

    def make_status_row(job_id):
        status = rng.choice(["running", "running", "success", "failed", "Running"])
        updated_time = at("17:00:00") + timedelta(seconds=rng.randrange(40))
        return {"job_id": job_id, "status": status, "updated_time": updated_time}

    changed_job_ids = rng.choices(job_ids[:40], k=120) + job_ids[:1] * 120
    change_ids = rng.sample(range(-100, 1000), len(changed_job_ids))
    return {
        "job_status": [make_status_row(job_id) for job_id in rng.sample(job_ids, 35)],
        "job_status_changes": [
            make_status_row(job_id) | {"change_id": change_id}
            for job_id, change_id in zip(changed_job_ids, change_ids)
        ],
    }


def generate_edge_case_tables(seed):
    """Generate edge-case rows for the standard tables, keyed by table name."""
    rng = random.Random(seed)
    trades = _generate_rows(rng, _random_trade, 900)
    quotes = _generate_rows(rng, _random_quote, 1800)
    feed_rows = (
        rng.sample(trades + quotes, 600)
        + _generate_rows(rng, _random_trade, 200)
        + _generate_rows(rng, _random_quote, 500)
    )
    staged_rows = [staged(row) for row in feed_rows if row["trade_dt"] != DATES[2]]
    sizes = [None, 0, -100, 2**31 - 1, 1, 50, *[100, 200] * 5]
    return {
        "trades": trades,
        "quotes": quotes,
        "staged_events": _generate_staged_rows(rng, staged_rows),
        "csv_lines": _generate_archive_rows(
            rng, "csv", [csv_line(rng, row) for row in feed_rows[:1400]]
        ),
        "json_lines": _generate_archive_rows(
            rng, "json", [json_line(rng, row) for row in feed_rows[400:]]
        ),
        **_generate_status_tables(rng),
        "sized_trades": [row | {"trade_size": rng.choice(sizes)} for row in trades],
    }
