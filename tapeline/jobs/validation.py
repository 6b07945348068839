"""Data quality checks on stored events, catching invalid rows that the lenient parsers accept."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, count, explode, when

from tapeline.functions.clock import parse_trade_date, falls_on_trade_date
from tapeline.jobs.end_of_day import read_published_events
from tapeline.schema import KINDS, TRADE
from tapeline.session import run_concurrently
from tapeline.sources.warehouse import Warehouse


def _violation_conditions() -> dict[str, Column]:
    """Map each rule name to its violation condition. A null result is not a violation."""
    event_tm = col("event_tm")
    arrival_tm = col("arrival_tm")
    bid, ask = col("bid_pr"), col("ask_pr")
    has_valid_price = when(
        col("rec_type") == TRADE.code, col("trade_pr") > 0
    ).otherwise((bid > 0) & (ask > 0))
    return {
        "bad_date": parse_trade_date().isNull(),
        "empty_name": (col("symbol") == "") | (col("exchange") == ""),
        "null_time": event_tm.isNull() | arrival_tm.isNull(),
        "wrong_day": ~falls_on_trade_date(),
        "early_arrival": arrival_tm < event_tm,
        "bad_price": ~has_valid_price.eqNullSafe(True),
        "bad_size": (col("bid_size") <= 0) | (col("ask_size") <= 0),
        "crossed": (bid > ask) & (ask > 0),
    }


def with_rule_violations(events: DataFrame) -> DataFrame:
    """Add a ``rules`` column to unioned trades and quotes, listing the rules each row violates."""
    names = (
        when(is_violated, name) for name, is_violated in _violation_conditions().items()
    )
    return events.withColumn("rules", array_compact(array(*names)))


def validate(warehouse: Warehouse) -> DataFrame:
    """Split the stored rows into ``rejected_events``, ``clean_trades`` and ``clean_quotes``.

    Overwrites all three tables. Returns violation counts per record type, date and rule.
    """
    events = read_published_events(warehouse)
    is_rejected = reduce(or_, _violation_conditions().values()).eqNullSafe(True)
    outputs = {"rejected_events": with_rule_violations(events.filter(is_rejected))}
    for kind in KINDS:
        matches_kind = col("rec_type") == kind.code
        outputs[f"clean_{kind.table}"] = events.filter(matches_kind & ~is_rejected)
    # Input that is already partitioned by date can be written without a shuffle.
    is_date_partitioned = all(
        warehouse.events(kind).has_date_folders() for kind in KINDS
    )

    def write_output(name: str) -> None:
        warehouse.dated(name).overwrite(
            outputs[name], rebalance=not is_date_partitioned
        )

    run_concurrently(warehouse.spark, write_output, outputs)

    keys = ["rec_type", "trade_dt"]
    violations = (
        warehouse.dated("rejected_events").read().withColumn("rule", explode("rules"))
    )
    failure_counts = violations.groupBy(*keys, "rule").agg(
        count("*").alias("failed_rows")
    )
    return failure_counts.join(
        events.groupBy(*keys).agg(count("*").alias("total_rows")), keys
    )


def validate_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored events in a sandbox and count violations per type, date and rule."""
    return validate(Warehouse(spark, data_dir).sandbox("trades", "quotes"))
