"""Column types, table schemas, keys and sort orders shared across the library.

Timestamps are exchange wall-clock times (``timestamp_ntz``). ``trade_dt`` is the raw string sent
by the exchange and may not be a valid date. All sort orders treat null as the lowest value.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE = DecimalType(18, 4)
PRICE_CHANGE = DecimalType(19, 4)
PRICE_SUM = DecimalType(38, 4)
MEAN_PRICE = DecimalType(22, 8)
TIME = TimestampNTZType()

_COLUMN_TYPES = {
    "trade_dt": StringType(),
    "rec_type": StringType(),
    "symbol": StringType(),
    "exchange": StringType(),
    "event_tm": TIME,
    "event_seq_nb": IntegerType(),
    "arrival_tm": TIME,
    "trade_pr": PRICE,
    "trade_size": IntegerType(),
    "bid_pr": PRICE,
    "bid_size": IntegerType(),
    "ask_pr": PRICE,
    "ask_size": IntegerType(),
    "partition": StringType(),
    "feed": StringType(),
    "source_file": StringType(),
    "line_no": LongType(),
    "raw_line": StringType(),
    "reason": StringType(),
    "change_id": LongType(),
    "job_id": StringType(),
    "status": StringType(),
    "updated_time": TIME,
}


def schema_of(*columns: str, **extra_columns: DataType) -> StructType:
    """Build a schema from predefined ``columns``, followed by typed ``extra_columns``."""
    types = {name: _COLUMN_TYPES[name] for name in columns} | extra_columns
    return StructType([StructField(name, dtype) for name, dtype in types.items()])


# A listing is one symbol on one exchange.
LISTING = ("symbol", "exchange")
LISTING_DAY = ("trade_dt", *LISTING)
SYMBOL_DAY = ("trade_dt", "symbol")
EXCHANGE_DAY = ("trade_dt", "exchange")

# Records of the same type that share an event key are versions of the same event.
EVENT_ORDER = ("event_tm", "event_seq_nb")
EVENT_KEY = (*LISTING_DAY, *EVENT_ORDER)


@dataclass(frozen=True)
class EventKind:
    """The record type code, table name and payload columns for trades or quotes."""

    code: str
    table: str
    payload: tuple[str, ...]

    @property
    def version_order(self) -> tuple[str, ...]:
        """The ordering columns for deduplication; the version that sorts highest is kept."""
        return ("arrival_tm", *self.payload)

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns of the end-of-day table for this event kind."""
        return (*EVENT_KEY, *self.version_order)


TRADE = EventKind("T", "trades", ("trade_pr",))
QUOTE = EventKind("Q", "quotes", ("bid_pr", "bid_size", "ask_pr", "ask_size"))
KINDS = (TRADE, QUOTE)
BAD_LINE = "B"

TRADE_ORDER = (*EVENT_ORDER, "trade_pr")
QUOTE_ORDER = (*EVENT_ORDER, *QUOTE.version_order)

# In a combined trade and quote table, rec_type is the discriminator and the unused payload is null.
PAYLOAD = (*TRADE.payload, *QUOTE.payload)
TYPED_EVENT_KEY = ("rec_type", *EVENT_KEY)
VERSION_ORDER = ("arrival_tm", *PAYLOAD)

COMMON_EVENT = schema_of(
    "trade_dt", "rec_type", *LISTING, *EVENT_ORDER, *VERSION_ORDER, "partition"
)
STAGED_EVENT = schema_of(
    *COMMON_EVENT.names, "feed", "source_file", "raw_line", "reason"
)
SIZED_TRADE = schema_of(*TRADE.columns, "trade_size")
FEED_LINE = schema_of("source_file", "line_no", "raw_line")
REJECTED_LINE = schema_of("feed", *FEED_LINE.names, "reason")
REJECTED_EVENT = schema_of(
    *TYPED_EVENT_KEY, *VERSION_ORDER, rules=ArrayType(StringType())
)
JOB_STATUS = schema_of("job_id", "status", "updated_time")
JOB_STATUS_CHANGE = schema_of("change_id", *JOB_STATUS.names)
ANALYTICAL_QUOTE = schema_of(
    *LISTING,
    "trade_dt",
    *EVENT_ORDER,
    *QUOTE.payload,
    last_trade_pr=PRICE,
    last_mov_avg_pr=MEAN_PRICE,
    close_pr=PRICE,
    bid_pr_mv=PRICE_CHANGE,
    ask_pr_mv=PRICE_CHANGE,
)
