"""Summarize the end-of-day tables by date, exchange and listing."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    first,
    get,
    grouping_id,
    lit,
    row_number,
    try_divide,
    upper,
)

from tapeline.functions.clock import parse_trade_date, shift_date
from tapeline.operators.relations import null_safe_join
from tapeline.operators.versions import union_events
from tapeline.schema import (
    EXCHANGE_DAY,
    LISTING,
    LISTING_DAY,
    QUOTE,
    SYMBOL_DAY,
    TRADE,
    TYPED_EVENT_KEY,
)
from tapeline.sources.scratch import materialize
from tapeline.sources.warehouse import read_market


def _kind_counts() -> list[Column]:
    return [
        count_if(col("rec_type") == TRADE.code).alias("trade_count"),
        count_if(col("rec_type") == QUOTE.code).alias("quote_count"),
    ]


def _summed_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("trade_count", "quote_count")]


def summarize_trade_dates(events: DataFrame) -> DataFrame:
    """Count trades, quotes and symbols per trade date string, and flag whether analytics can run."""
    counts_by_symbol = events.groupBy(*SYMBOL_DAY).agg(*_kind_counts())
    counts_by_date = counts_by_symbol.groupBy("trade_dt").agg(
        *_summed_counts(), count("*").alias("symbol_count")
    )
    traded_dates = events.filter(col("rec_type") == TRADE.code).select(
        col("trade_dt").alias("traded")
    )
    is_valid_date = parse_trade_date().isNotNull()
    return counts_by_date.join(
        traded_dates.distinct(), shift_date(-1) == col("traded"), "left"
    ).select(
        *counts_by_date.columns,
        is_valid_date.alias("is_date"),
        shift_date(-1).alias("prior_dt"),
        col("traded").isNotNull().alias("has_prior_trades"),
        (is_valid_date & (col("trade_count") > 0) & (col("quote_count") > 0)).alias(
            "can_run"
        ),
    )


def roll_up_activity(events: DataFrame) -> DataFrame:
    """Count distinct events and symbols by date and exchange, with subtotals and a grand total."""
    counts_by_listing = (
        events.select(*TYPED_EVENT_KEY)
        .distinct()
        .groupBy(*LISTING_DAY)
        .agg(*_kind_counts())
    )
    levels = lit(["date_exchange", "date", "exchange", "total"])
    activity_cube = counts_by_listing.cube(*EXCHANGE_DAY).agg(
        get(levels, grouping_id().cast("int")).alias("level"),
        *_summed_counts(),
        count_distinct("symbol").alias("symbol_count"),
    )
    return activity_cube.select(
        "level",
        *EXCHANGE_DAY,
        "trade_count",
        "quote_count",
        "symbol_count",
        try_divide("quote_count", "trade_count").alias("quotes_per_trade"),
    )


def describe_listings(events: DataFrame) -> DataFrame:
    """Summarize each listing's activity on valid trade dates and resolve its canonical spelling.

    ``missed_days`` counts the dates within the listing's active range on which its exchange had
    events but the listing had none. ``usual_symbol`` and ``usual_exchange`` identify the most active
    case-insensitive match, which is the listing itself unless it is misspelled.
    """
    daily_counts = materialize(events.groupBy(*LISTING_DAY).agg(*_kind_counts()))
    valid_days = daily_counts.filter(parse_trade_date().isNotNull())
    session_number = row_number().over(
        Window.partitionBy("exchange").orderBy("trade_dt")
    )
    sessions = (
        valid_days.select(*EXCHANGE_DAY).distinct().withColumn("nth", session_number)
    )
    listings = (
        null_safe_join(valid_days, sessions, EXCHANGE_DAY, "inner")
        .groupBy(*LISTING)
        .agg(
            F.min("trade_dt").alias("first_dt"),
            F.max("trade_dt").alias("last_dt"),
            count("*").alias("active_days"),
            (F.max("nth") - F.min("nth") + 1 - count("*")).alias("missed_days"),
            *_summed_counts(),
        )
    )
    event_count = col("trade_count") + col("quote_count")
    spelling_window = Window.partitionBy(*map(upper, LISTING)).orderBy(
        event_count.desc(), *LISTING
    )
    canonical_columns = {
        f"usual_{name}": first(name).over(spelling_window) for name in LISTING
    }
    return listings.withColumns(canonical_columns)


def listing_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every symbol on every exchange, to identify new listings, halts and misspelled names."""
    return describe_listings(union_events(*read_market(spark, data_dir)))


def trade_date_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored trade dates, flagging whether analytics can run and prior-day trades exist."""
    return summarize_trade_dates(union_events(*read_market(spark, data_dir)))


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trades, quotes, symbols and the quote-to-trade ratio by date and exchange, with totals."""
    return roll_up_activity(union_events(*read_market(spark, data_dir)))
