"""Data quality checks on deliveries: per-file metrics, late rows and cross-feed conflicts."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    lit,
    sha2,
    split_part,
    struct,
    unhex,
    when,
)

from tapeline.functions.clock import parse_trade_date
from tapeline.operators.relations import union_all
from tapeline.schema import (
    BAD_LINE,
    EXCHANGE_DAY,
    PAYLOAD,
    QUOTE,
    TRADE,
    TYPED_EVENT_KEY,
    VERSION_ORDER,
)
from tapeline.sources.feeds import parse_archive, read_archive

_FILE_KEY = ("feed", "source_file")


def has_null_time() -> Column:
    """Check whether the event time or arrival time is null."""
    return col("event_tm").isNull() | col("arrival_tm").isNull()


def has_zero_price() -> Column:
    """Check whether any price is 0, the fallback value for unparseable prices."""
    return reduce(
        or_, (col(name).eqNullSafe(0) for name in ("trade_pr", "bid_pr", "ask_pr"))
    )


def measure_file_quality(raw_lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Count each file's accepted, rejected, degraded and duplicate lines.

    ``raw_lines`` holds the lines and their feed; ``parsed`` holds the same lines after parsing. A
    line is degraded if it was accepted with a null timestamp or a price of 0.
    """
    partition = col("partition")
    checks = {
        "line_count": lit(True),
        "trade_count": partition == TRADE.code,
        "quote_count": partition == QUOTE.code,
        "bad_count": partition == BAD_LINE,
        "null_time_count": (partition != BAD_LINE) & has_null_time(),
        "zero_price_count": has_zero_price(),
    }
    flagged = parsed.withColumns(checks).select(*_FILE_KEY, *checks)

    # Each distinct line counts as new once, in the first file containing it. Aggregating avoids
    # ranking duplicates, which can be very numerous for blank lines and headers.
    first_seen = (
        raw_lines.groupBy("feed", unhex(sha2("raw_line", 256)).alias("digest"))
        .agg(F.min("source_file").alias("source_file"))
        .select(*_FILE_KEY, lit(True).alias("is_new"))
    )
    counts = [count_if(name).alias(name) for name in checks]
    duplicate_count = (count_if("line_count") - count_if("is_new")).alias("seen_before")
    return (
        union_all([flagged, first_seen])
        .groupBy(*_FILE_KEY)
        .agg(*counts, duplicate_count)
    )


def compare_feeds(parsed: DataFrame) -> DataFrame:
    """Compare the latest CSV and JSON payloads of each event present in both feeds."""

    def latest_version(feed: str) -> Column:
        return F.max(when(col("feed") == feed, struct(*VERSION_ORDER))).alias(feed)

    def payload(feed: str) -> Column:
        return struct(*(f"{feed}.{name}" for name in PAYLOAD))

    events = (
        parsed.filter(col("partition") != BAD_LINE)
        .groupBy(*TYPED_EVENT_KEY)
        .agg(
            count_if(col("feed") == "csv").alias("csv_rows"),
            count_if(col("feed") == "json").alias("json_rows"),
            latest_version("csv"),
            latest_version("json"),
        )
    )
    return events.filter("csv_rows > 0 AND json_rows > 0").select(
        *TYPED_EVENT_KEY,
        "csv_rows",
        "json_rows",
        col("csv.arrival_tm").alias("csv_arrival_tm"),
        col("json.arrival_tm").alias("json_arrival_tm"),
        (payload("csv") == payload("json")).alias("agree"),
    )


def summarize_deliveries(parsed: DataFrame) -> DataFrame:
    """Count new and previously delivered events per delivery, trade date and exchange.

    A delivery is identified by the source file's directory. ``days_late`` is null unless both the
    directory name and the trade date are valid dates.
    """
    delivery = split_part("source_file", lit("/"), lit(2)).alias("delivery_dt")
    accepted = parsed.filter(col("partition") != BAD_LINE)
    # Pre-aggregate so each event's window has one row per delivery, regardless of duplicates.
    event_counts = accepted.groupBy(*TYPED_EVENT_KEY, delivery).count()
    first_delivery = F.min("delivery_dt").over(Window.partitionBy(*TYPED_EVENT_KEY))
    days_late = datediff(parse_trade_date("delivery_dt"), parse_trade_date())
    return (
        event_counts.withColumn("is_new", col("delivery_dt") == first_delivery)
        .groupBy("delivery_dt", *EXCHANGE_DAY)
        .agg(
            days_late.alias("days_late"),
            F.sum("count").alias("line_count"),
            count_if("is_new").alias("new_events"),
            count_if(~col("is_new")).alias("known_events"),
        )
    )


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trade dates each delivery added to, showing how long late data keeps arriving."""
    return summarize_deliveries(parse_archive(spark, data_dir))


def feed_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accepted, rejected, degraded and duplicate line counts for each archived file."""
    return measure_file_quality(
        read_archive(spark, data_dir), parse_archive(spark, data_dir)
    )


def cross_feed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events delivered as both CSV and JSON, and whether their payloads match."""
    return compare_feeds(parse_archive(spark, data_dir))
