"""Propose repairs for rejected feed lines that can be fixed unambiguously.

Only formatting is changed. A line with a missing or invalid value stays
rejected and must be requested from its exchange again.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    left,
    length,
    lit,
    regexp_replace,
    repeat,
    split,
    transform,
    translate,
    upper,
    when,
)

from tapeline.operators.relations import union_all
from tapeline.plans.feeds.quality import has_null_time, has_zero_price
from tapeline.schema import KINDS, REJECTED_LINE
from tapeline.sources.feeds import parse_archive
from tapeline.sources.parsing import CSV_POSITIONS, JSON_KEYS, PARSERS

Repair = Callable[[Column], Column]


def _fix_doubled_line(line: Column) -> Column:
    first_half = left(line, (length(line) / 2).cast("int"))
    return when(repeat(first_half, 2) == line, first_half).otherwise(line)


def _replace_char(old: str, new: str) -> Repair:
    """Build a repair that replaces ``old`` with ``new`` unless the line already has ``new``."""

    def replace(line: Column) -> Column:
        return when(line.contains(new), line).otherwise(translate(line, old, new))

    return replace


def _keep_capture_group(pattern: str) -> Repair:
    return lambda line: regexp_replace(line, pattern, "$1")


def _in_csv_fields(field_names: list[str], repair: Repair) -> Repair:
    positions = [CSV_POSITIONS[name] for name in field_names]

    def repair_field(field: Column, position: Column) -> Column:
        return when(position.isin(positions), repair(field)).otherwise(field)

    return lambda line: array_join(transform(split(line, ","), repair_field), ",")


def _lower_json_keys(line: Column) -> Column:
    for key in JSON_KEYS.values():
        line = regexp_replace(line, rf'"(?i:{key})"(?=\s*+:)', f'"{key}"')
    return line


def _upper_json_type(line: Column) -> Column:
    for kind in KINDS:
        lowercase_pattern = (
            rf'("{JSON_KEYS["rec_type"]}"\s*+:\s*+)"{kind.code.lower()}"'
        )
        line = regexp_replace(line, lowercase_pattern, f'$1"{kind.code}"')
    return line


# Named repairs for each feed, in the order they are applied.
_REPAIRS: dict[str, dict[str, Repair]] = {
    "csv": {
        "doubled": _fix_doubled_line,
        "semicolons": _replace_char(";", ","),
        "quoted_fields": _keep_capture_group(r'(?<![^,])"([^",]*+)"(?![^,])'),
        "type_case": _in_csv_fields(["rec_type"], upper),
        "decimal_point": _in_csv_fields(
            ["event_seq_nb", "bid_size", "ask_size"],
            _keep_capture_group(r"\A(\d++)\.0++\z"),
        ),
    },
    "json": {
        "doubled": _fix_doubled_line,
        "single_quotes": _replace_char("'", '"'),
        "surrounding_text": _keep_capture_group(r"\A[^{}]*+(\{[^{}]*+\})[^{}]*+\z"),
        "key_case": _lower_json_keys,
        "type_case": _upper_json_type,
    },
}


def propose_repairs(rejected: DataFrame, feed: str) -> DataFrame:
    """Return a feed's ``rejected`` lines that parse as valid events after repair.

    ``repairs`` lists the fixes applied, and ``repaired_line`` is ready to be resubmitted.
    """
    lines = rejected.select(*REJECTED_LINE.names).withColumns(
        {"was_rejected_for": col("reason"), "repairs": lit(None).cast("string")}
    )
    for name, repair in _REPAIRS[feed].items():
        repaired = repair(col("raw_line"))
        applied = when(
            repaired != col("raw_line"), concat_ws(",", "repairs", lit(name))
        )
        lines = lines.withColumns(
            {"raw_line": repaired, "repairs": coalesce(applied, "repairs")}
        )

    is_valid = col("reason").isNull() & ~has_null_time() & ~has_zero_price()
    return (
        PARSERS[feed](lines)
        .filter(is_valid)
        .select(
            "feed",
            "source_file",
            "line_no",
            col("was_rejected_for").alias("reason"),
            "repairs",
            col("raw_line").alias("repaired_line"),
        )
    )


def repair_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rejected feed lines that can be fixed unambiguously, with their repaired text."""
    return union_all(
        propose_repairs(
            parse_archive(spark, data_dir, feed).dropna(subset="reason"), feed
        )
        for feed in PARSERS
    )
