"""Detect possible message loss from sequence number gaps and exchange outages."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    explode,
    getbit,
    lag,
    lead,
    length,
    lit,
    pmod,
    sequence,
    shiftleft,
    stack,
    to_date,
    when,
)

from tapeline.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    SESSION_CLOSE,
    SESSION_OPEN,
    time_bucket_index,
    duration,
    micros_between,
    time_of_day,
    time_on_trade_date,
)
from tapeline.operators.scan import Lag, scan
from tapeline.operators.versions import union_events
from tapeline.schema import EXCHANGE_DAY, LISTING_DAY
from tapeline.sources.scratch import materialize
from tapeline.sources.warehouse import read_market

_BLOCK_BITS = 64


def _shift_left(bits: int, places: Column) -> Column:
    return call_function("shiftleft", lit(bits).cast("long"), places)


def _highest_sequence_number(bitmap: Column) -> Column:
    """Return the highest sequence number set in the block's ``bitmap``, or null if none is set."""
    return when(bitmap != 0, col("block_start") + length(F.bin(bitmap)) - 1)


def find_sequence_gaps(events: DataFrame) -> DataFrame:
    """Find the ranges of missing numbers between each sequence's minimum and maximum.

    Sequence numbers are packed into 64-bit bitmaps before the shuffle, which also deduplicates them.
    A gap can only end at a set bit whose next lower bit is unset.
    """
    sequence_keys = ("rec_type", *LISTING_DAY)
    seq_number = col("event_seq_nb")
    bitmap = col("present")
    bit_offset = pmod(seq_number, lit(_BLOCK_BITS))
    blocks = events.groupBy(
        *sequence_keys, (seq_number - bit_offset).cast("long").alias("block_start")
    ).agg(bit_or(_shift_left(1, bit_offset)).alias("present"))
    with_previous = scan(
        materialize(blocks),
        sequence_keys,
        ["block_start"],
        earlier=Lag(_highest_sequence_number(bitmap)),
    )
    bit_positions = explode(sequence(lit(0), lit(_BLOCK_BITS - 1)))
    run_starts = with_previous.withColumn("bit", bit_positions).filter(
        getbit(bitmap.bitwiseAND(bitwise_not(shiftleft(bitmap, 1))), "bit") == 1
    )
    lower_bits = bitmap.bitwiseAND(bitwise_not(_shift_left(-1, col("bit"))))
    prev_seq = coalesce(_highest_sequence_number(lower_bits), "earlier")
    next_seq = col("block_start") + col("bit")
    return run_starts.filter(next_seq - prev_seq > 1).select(
        *sequence_keys,
        (prev_seq + 1).cast("int").alias("first_missing"),
        (next_seq - 1).cast("int").alias("last_missing"),
        (next_seq - prev_seq - 1).alias("missing_count"),
    )


def find_outages(events: DataFrame, threshold_seconds: int = 5 * MINUTE) -> DataFrame:
    """Find in-session gaps longer than ``threshold_seconds`` in each exchange's events.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last
    events are needed. The rest are aggregated away before the shuffle.
    """
    session_open = time_on_trade_date(SESSION_OPEN)
    session_close = time_on_trade_date(SESSION_CLOSE)
    in_session = time_of_day("event_tm").between(
        duration(SESSION_OPEN), duration(SESSION_CLOSE)
    )
    bucket_index = time_bucket_index("event_tm", threshold_seconds).alias("interval")
    buckets = (
        events.filter(in_session)
        .groupBy(*EXCHANGE_DAY, to_date("event_tm"), bucket_index)
        .agg(F.min("event_tm").alias("first_tm"), F.max("event_tm").alias("last_tm"))
        .filter(col("first_tm").between(session_open, session_close))
    )
    day_window = Window.partitionBy(*EXCHANGE_DAY).orderBy("interval")
    with_bounds = buckets.withColumns(
        {
            "heard_tm": coalesce(lag("last_tm").over(day_window), session_open),
            "bell_tm": when(lead("interval").over(day_window).isNull(), session_close),
        }
    )
    gap_bounds = stack(lit(2), "heard_tm", "first_tm", "last_tm", "bell_tm")
    return (
        with_bounds.select(*EXCHANGE_DAY, gap_bounds.alias("silent_from", "silent_to"))
        .withColumn("silent_us", micros_between("silent_from", "silent_to"))
        .filter(col("silent_us") > threshold_seconds * MICROS_PER_SECOND)
    )


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing trade and quote sequence numbers, for retransmission requests."""
    return find_sequence_gaps(union_events(*read_market(spark, data_dir)))


def exchange_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report in-session periods longer than five minutes with no events from an exchange."""
    return find_outages(union_events(*read_market(spark, data_dir)))
