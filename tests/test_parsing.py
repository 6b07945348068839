"""Tests for parsing and repairing feed lines. All lines, valid or corrupted, are synthetic."""

import json

import pytest

from tapeline.plans.feeds.repair import propose_repairs
from tapeline.schema import COMMON_EVENT
from tapeline.sources.feeds import read_feeds
from tapeline.sources.parsing import PARSERS
from tests.support import (
    as_csv,
    as_json,
    at,
    write_feed_file,
    feed_fields,
    create_table_df,
    price,
    quote,
    staged,
    trade,
    values,
)

TRADE = trade("09:30:00.5", "50.25", seq=10, arrival="09:30:01")
QUOTE = quote("09:30:05", "50.2", "50.3", ask_size=80, seq=11, arrival="09:30:05")
REJECT_REASONS = {"blank", "malformed", "unknown_type", "missing_field", "bad_value"}

# Each case is (field name, raw text, expected value or reject reason).
FIELD_TEXT_CASES = [
    ("symbol", "\xa0aB \t", "aB"),
    ("symbol", "", ""),
    ("event_type", " T ", "T"),
    ("event_type", "t", "unknown_type"),
    ("event_tm", "2024-3-1 9:3:0", at("09:03:00")),
    ("event_tm", "2024-03-01 \t 09:30:00.123456", at("09:30:00.123456")),
    ("event_tm", "2024-03-10 02:30:00", at("02:30:00", "2024-03-10")),
    ("event_tm", "2024-03-01T09:30:00", None),
    ("event_tm", "2024-03-01 09:30:00Z", None),
    ("event_tm", "2024-03-01 09:30", None),
    ("event_tm", "2024-02-30 09:30:00", None),
    ("event_tm", "2024-03-01 09:30:00.1234567", None),
    ("trade_pr", "1.00005", price("1.0001")),
    ("trade_pr", "-1.00005", price("-1.0001")),
    ("trade_pr", "3225e-2", price("32.25")),
    ("trade_pr", "nAn", None),
    ("trade_pr", "Infinity", price(0)),
    ("trade_pr", "$5", price(0)),
    ("trade_pr", "", price(0)),
    ("trade_pr", "99999999999999.99995", price(0)),
    ("trade_pr", "1e999999999", price(0)),
    ("event_seq_nb", "+5", 5),
    ("event_seq_nb", "007", 7),
    ("event_seq_nb", "-2147483648", -(2**31)),
    ("event_seq_nb", "2147483648", "bad_value"),
    ("event_seq_nb", "5.0", "bad_value"),
    ("event_seq_nb", "", "bad_value"),
]

# Cases for non-string JSON values, in the same format as FIELD_TEXT_CASES.
UNQUOTED_VALUE_CASES = [
    ("trade_pr", "1.00005", price("1.0001")),
    ("trade_pr", "12345678901234.5678", price("12345678901234.5678")),
    ("trade_pr", "0.0001", price("0.0001")),
    ("trade_pr", "NaN", None),
    ("trade_pr", "-Infinity", price(0)),
    ("trade_pr", "null", price(0)),
    ("trade_pr", "true", price(0)),
    ("trade_pr", "[1]", price(0)),
    ("trade_pr", "01", "malformed"),
    ("event_seq_nb", "-3.7", -3),
    ("event_seq_nb", "1e2", 100),
    ("event_seq_nb", "true", 1),
    ("event_seq_nb", "null", "bad_value"),
    ("event_seq_nb", "NaN", "bad_value"),
    ("event_seq_nb", "4294967296", "bad_value"),
    ("event_tm", "1709285400", None),
    ("symbol", "4071", "bad_value"),
    ("symbol", '{"symbol": "AAA"}', "bad_value"),
    ("event_type", "null", "unknown_type"),
]


def parse_feed_lines(spark, feed, lines):
    """Return a DataFrame of the raw lines and their parsed event columns."""
    rows = [
        {"line_no": line_no, "raw_line": line} for line_no, line in enumerate(lines)
    ]
    archive_df = create_table_df(spark, f"{feed}_lines", rows).selectExpr(
        f"'{feed}' AS feed", "*"
    )
    return PARSERS[feed](archive_df)


def collect_in_line_order(df):
    return sorted(df.collect(), key=lambda row: row.line_no)


def parse_field_cases(spark, feed, cases, make_line):
    rows = collect_in_line_order(
        parse_feed_lines(
            spark, feed, [make_line(name, text) for name, text, _ in cases]
        )
    )
    columns = ["rec_type" if name == "event_type" else name for name, _, _ in cases]
    return [
        (*case[:2], row.reason or row[name])
        for case, row, name in zip(cases, rows, columns)
    ]


def test_parses_csv_fields(spark):
    def make_line(name, text):
        return ",".join((feed_fields(TRADE) | {name: text}).values())

    assert (
        parse_field_cases(spark, "csv", FIELD_TEXT_CASES, make_line) == FIELD_TEXT_CASES
    )


def test_parses_json_strings_like_csv_fields(spark):
    def make_line(name, text):
        return json.dumps(feed_fields(TRADE) | {name: text})

    assert (
        parse_field_cases(spark, "json", FIELD_TEXT_CASES, make_line)
        == FIELD_TEXT_CASES
    )


def test_parses_non_string_json_values(spark):
    def make_line(name, text):
        return json.dumps(feed_fields(TRADE) | {name: "?"}).replace('"?"', text)

    assert (
        parse_field_cases(spark, "json", UNQUOTED_VALUE_CASES, make_line)
        == UNQUOTED_VALUE_CASES
    )


@pytest.mark.parametrize(
    ("feed", "reasons"),
    [
        (
            "csv",
            {
                "": "blank",
                " \xa0\t": "blank",
                "2024-03-01,AAA,T": "malformed",
                ",".join(feed_fields(QUOTE)): "unknown_type",
                as_csv(TRADE | {"symbol": '"A,B"'}): "unknown_type",
                as_csv(TRADE).rpartition(",")[0]: "missing_field",
                as_csv(QUOTE).rpartition(",")[0]: "missing_field",
                as_csv(QUOTE | {"ask_size": "1k"}): "bad_value",
                as_csv(TRADE) + ",extra" * 10_000: None,
            },
        ),
        (
            "json",
            {
                "": "blank",
                "null": "malformed",
                f"[{as_json(TRADE)}]": "malformed",
                as_json(TRADE)[:-1]: "malformed",
                as_json(TRADE) * 2: "malformed",
                as_json(TRADE) + " x": "malformed",
                as_json(TRADE) + ',{"end":"."}]': "malformed",
                as_json(TRADE).replace('"', "'"): "malformed",
                as_json(TRADE)[:-1] + ', "bid_pr": [oops]}': "malformed",
                "{}": "unknown_type",
                as_json(TRADE).replace("symbol", "Symbol"): "missing_field",
                as_json(TRADE)[:-1] + ', "symbol": null}': "bad_value",
                '{"symbol": null, ' + as_json(TRADE)[1:]: None,
                as_json(TRADE)[:-1] + ', "note": "' + '\\"' * 25_000 + '"}': None,
                as_json(TRADE)[:-1] + ', "note": "x"' * 5_000 + "}": None,
            },
        ),
    ],
)
def test_assigns_reject_reasons_to_invalid_lines(spark, feed, reasons):
    rows = collect_in_line_order(parse_feed_lines(spark, feed, reasons))
    assert [row.reason for row in rows] == list(reasons.values())
    assert {row.reason for row in rows} == {*REJECT_REASONS, None}
    rejected = {
        tuple(row[name] for name in COMMON_EVENT.names) for row in rows if row.reason
    }
    assert rejected == {(*[None] * 12, "B")}


def test_csv_and_json_events_parse_to_identical_rows(spark, tmp_path):
    write_feed_file(tmp_path, "csv/2024-03-01/X.txt", [as_csv(TRADE), as_csv(QUOTE)])
    write_feed_file(tmp_path, "json/2024-03-01/X.txt", [as_json(TRADE), as_json(QUOTE)])
    events_df = read_feeds(spark, str(tmp_path)).select(*COMMON_EVENT.names)
    assert events_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in COMMON_EVENT
    ]
    assert values(events_df) == values(
        create_table_df(spark, "staged_events", map(staged, [TRADE, QUOTE] * 2))
    )


def test_missing_landing_path_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_feeds(spark, str(tmp_path / "nowhere"))


@pytest.mark.parametrize(
    ("feed", "sound", "damaged"),
    [
        (
            "csv",
            as_csv(QUOTE),
            {
                as_csv(QUOTE) * 2: "doubled",
                as_csv(QUOTE)
                .replace(",", ";")
                .replace("Q", "q"): "semicolons,type_case",
                as_csv(QUOTE).replace("Q", '"Q"'): "quoted_fields",
                as_csv(QUOTE) + ".0": "decimal_point",
                as_csv(QUOTE) + ".5": None,
                as_csv(QUOTE | {"bid_pr": "n/a"}).replace(",", ";"): None,
                as_csv(QUOTE)[:40]: None,
                "": None,
            },
        ),
        (
            "json",
            as_json(TRADE),
            {
                as_json(TRADE) * 2: "doubled",
                as_json(TRADE).replace('"', "'"): "single_quotes",
                f"[{as_json(TRADE)}]": "surrounding_text",
                as_json(TRADE)
                .replace("sym", "Sym")
                .replace('"T"', '"t"'): "key_case,type_case",
                as_json(TRADE) + as_json(QUOTE): None,
                as_json(TRADE)[:40]: None,
                "{}": None,
            },
        ),
    ],
)
def test_repairs_restore_original_line_and_skip_unrepairable_lines(
    spark, feed, sound, damaged
):
    rejected_df = parse_feed_lines(spark, feed, damaged)
    assert None not in values(rejected_df, "reason")
    proposed = values(
        propose_repairs(rejected_df, feed), "line_no", "repairs", "repaired_line"
    )
    expected_repairs = enumerate(damaged.values())
    assert proposed == [
        (line_no, names, sound) for line_no, names in expected_repairs if names
    ]
