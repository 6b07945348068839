"""Deduplicate event versions and convert between event table schemas."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, lit, row_number, when

from tapeline.operators.relations import union_all
from tapeline.schema import (
    EVENT_KEY,
    KINDS,
    QUOTE,
    TRADE,
    TYPED_EVENT_KEY,
    VERSION_ORDER,
    EventKind,
)


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the greatest row by ``order`` in each ``keys`` group, treating null as the lowest value.

    Spark applies the rank filter both before and after the shuffle, so each task shuffles at most
    one row per key, even for skewed keys.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc_nulls_last, order))
    return (
        rows.withColumn("_rank", row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def latest_versions(rows: DataFrame, kind: EventKind) -> DataFrame:
    """Return the latest version of each trade or quote by arrival time, then by greatest payload."""
    return max_row_per_key(rows, EVENT_KEY, kind.version_order)


def union_events(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Union trades and quotes, adding a leading ``rec_type`` column to distinguish them."""
    return union_all(
        df.select(lit(kind.code).alias("rec_type"), "*")
        for kind, df in ((TRADE, trades), (QUOTE, quotes))
    )


def select_staged_by_kind(staged: DataFrame, kind: EventKind) -> DataFrame:
    """Select the staged trades or quotes, with the columns of their end-of-day table."""
    return staged.filter(col("partition") == kind.code).select(*kind.columns)


def select_staged_events(staged: DataFrame) -> DataFrame:
    """Select staged trades and quotes in a single scan, with the schema of :func:`union_events`."""
    partition = col("partition")
    payload_columns = {
        name: when(partition == kind.code, col(name))
        for kind in KINDS
        for name in kind.payload
    }
    return (
        staged.filter(partition.isin(TRADE.code, QUOTE.code))
        .withColumns({"rec_type": partition, **payload_columns})
        .select(*TYPED_EVENT_KEY, *VERSION_ORDER)
    )


def is_publishable() -> Column:
    """Return a predicate for events with a non-empty trade date; other events stay in staging."""
    return col("trade_dt") != ""
