"""Audit how late-arriving rows and corrections affect point-in-time results and stored data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from tapeline.functions.clock import (
    SHORTLY_AFTER_CLOSE,
    parse_trade_date,
    time_on_trade_date,
)
from tapeline.operators.relations import union_all
from tapeline.operators.scan import Lead, Lag, RunningSum, scan
from tapeline.operators.versions import (
    union_events,
    select_staged_events,
    select_staged_by_kind,
)
from tapeline.schema import (
    EVENT_ORDER,
    EXCHANGE_DAY,
    LISTING_DAY,
    PAYLOAD,
    TRADE,
    TYPED_EVENT_KEY,
    VERSION_ORDER,
)
from tapeline.sources.warehouse import read_market, read_table


def build_version_history(events: DataFrame) -> DataFrame:
    """Number the distinct versions of each trade or quote and record when each was superseded.

    ``kind`` is ``original`` for the first version, ``resend`` if the payload did not change, and
    ``correction`` if it did.
    """
    payload = struct(*PAYLOAD)
    versions = scan(
        events.distinct(),
        TYPED_EVENT_KEY,
        VERSION_ORDER,
        sized_by=events,
        number=RunningSum(lit(1)),
        earlier_payload=Lag(payload),
        successor=Lead(struct("arrival_tm")),
    )
    change_type = (
        when(col("number") == 1, "original")
        .when(col("earlier_payload") == payload, "resend")
        .otherwise("correction")
    )
    return versions.select(
        *events.columns,
        col("number").cast("int").alias("version_nb"),
        col("successor.arrival_tm").alias("valid_to"),
        col("successor").isNull().alias("is_current"),
        change_type.alias("kind"),
    )


def compare_closes(
    trades: DataFrame, cutoff_seconds: int = SHORTLY_AFTER_CLOSE
) -> DataFrame:
    """Compare each listing's close as of ``cutoff_seconds`` after midnight with its final close."""
    trade = struct(*EVENT_ORDER, *TRADE.version_order)
    arrived_by_cutoff = col("arrival_tm") <= time_on_trade_date(cutoff_seconds)
    closes = (
        trades.filter(parse_trade_date().isNotNull())
        .groupBy(*LISTING_DAY)
        .agg(
            F.max(when(arrived_by_cutoff, trade)).alias("known"),
            F.max(trade).alias("final"),
            (count("*") - count_if(arrived_by_cutoff)).alias("late_rows"),
        )
    )
    return closes.select(
        *LISTING_DAY,
        col("known.trade_pr").alias("known_close_pr"),
        col("known.event_tm").alias("known_close_tm"),
        col("final.trade_pr").alias("final_close_pr"),
        col("final.event_tm").alias("final_close_tm"),
        "late_rows",
        (~col("known.trade_pr").eqNullSafe(col("final.trade_pr"))).alias("restated"),
    )


def reconcile(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the trades and quotes whose latest versions match, differ, or exist on one side only."""

    def latest_payload(source_filter: Column) -> Column:
        return F.max(when(source_filter, struct(*VERSION_ORDER))).dropFields(
            "arrival_tm"
        )

    is_staged = col("is_staged")
    combined = union_all(
        [
            staged.withColumn("is_staged", lit(True)),
            stored.withColumn("is_staged", lit(False)),
        ]
    )
    events = combined.groupBy(*TYPED_EVENT_KEY).agg(
        latest_payload(is_staged).alias("new"), latest_payload(~is_staged).alias("old")
    )
    staged_payload = col("new")
    stored_payload = col("old")
    return events.groupBy("rec_type", *EXCHANGE_DAY).agg(
        count_if(staged_payload == stored_payload).alias("matched"),
        count_if(staged_payload != stored_payload).alias("changed"),
        count_if(stored_payload.isNull()).alias("only_staged"),
        count_if(staged_payload.isNull()).alias("only_stored"),
    )


def correction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit trail of every version of each staged trade and quote."""
    return build_version_history(
        select_staged_events(read_table(spark, data_dir, "staged_events"))
    )


def close_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare staged closes as of 16:15 with the final closes after late trades and corrections."""
    return compare_closes(
        select_staged_by_kind(read_table(spark, data_dir, "staged_events"), TRADE)
    )


def reconcile_staged_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that a reload from staging would leave unchanged, update, insert or delete."""
    staged = select_staged_events(read_table(spark, data_dir, "staged_events"))
    return reconcile(staged, union_events(*read_market(spark, data_dir)))
