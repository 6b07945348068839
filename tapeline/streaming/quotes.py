"""Live views of the quote stream: last-trade enrichment and alerts on large price moves."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, when
from pyspark.sql.types import LongType, StringType

from tapeline.functions.clock import HALF_HOUR, duration, shift_dates
from tapeline.functions.prices import is_two_sided_quote
from tapeline.operators.relations import null_safe_join
from tapeline.operators.versions import union_events
from tapeline.plans.tape.closes import prior_closes
from tapeline.plans.tape.enrichment import forward_fill_latest_quotes
from tapeline.schema import (
    EVENT_KEY,
    KINDS,
    LISTING_DAY,
    PRICE,
    QUOTE,
    TIME,
    TRADE,
    schema_of,
)
from tapeline.session import run_concurrently
from tapeline.sources.scratch import scratch_folder
from tapeline.sources.tables import DatePartitionedTable, distinct_dates
from tapeline.sources.warehouse import Warehouse
from tapeline.streaming.runner import replay_as_stream
from tapeline.streaming.views import LiveView, InvalidationWindow

_MAX_TRADE_AGE = HALF_HOUR


def _enrich(events: DataFrame) -> DataFrame:
    trade_tm = when(col("trade_pr").isNotNull(), col("event_tm"))
    flagged_events = events.withColumn("is_quote", col("rec_type") == QUOTE.code)
    is_recent = col("last_trade_tm") >= col("event_tm") - duration(_MAX_TRADE_AGE)
    return forward_fill_latest_quotes(
        flagged_events, last_trade_pr="trade_pr", last_trade_tm=trade_tm
    ).select(
        *EVENT_KEY,
        "bid_pr",
        "ask_pr",
        when(is_recent, col("last_trade_pr")).alias("last_trade_pr"),
        when(is_recent, col("last_trade_tm")).alias("last_trade_tm"),
    )


# Each quote's latest version, enriched with its listing's last trade within 30 minutes. Consumes
# the union of the trade and quote streams, and updates a quote when an earlier trade arrives late.
ENRICHED_QUOTES = LiveView(
    name="live_quotes",
    schema=schema_of(
        *EVENT_KEY, "bid_pr", "ask_pr", last_trade_pr=PRICE, last_trade_tm=TIME
    ),
    condense=lambda events: events.dropna(subset="event_tm"),
    compute=_enrich,
    reach=InvalidationWindow(
        LISTING_DAY, "event_tm", _MAX_TRADE_AGE, ahead=1, may_merge=True
    ),
)


def _merge_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy(*LISTING_DAY, "direction").agg(
        max_by("close_pr", "last_tm").alias("close_pr"),
        F.min("first_tm").alias("first_tm"),
        F.max("last_tm").alias("last_tm"),
        F.sum("quote_count").alias("quote_count"),
    )


class _PriorCloseCache:
    """Caches positive prior closes by date, recomputing only when the prior day's files change."""

    def __init__(self, trades: DatePartitionedTable):
        self._trades = trades
        schema = schema_of(*LISTING_DAY, close_pr=PRICE)
        self._saved = DatePartitionedTable(
            trades.spark, scratch_folder(trades.spark, "closes"), schema
        )
        self._files: dict[str, set[str]] = {}

    def _days_before(self, dates: list[str]) -> DataFrame:
        return self._trades.read(shift_dates(dates, -1))

    def of(self, dates: list[str]) -> DataFrame:
        files_by_date = {
            day: set(self._days_before([day]).inputFiles()) for day in dates
        }
        if stale_dates := [
            day for day in dates if files_by_date[day] != self._files.get(day, set())
        ]:
            closes = prior_closes(self._days_before(stale_dates))
            self._saved.refresh(closes.filter(col("close_pr") > 0), stale_dates)
        self._files |= files_by_date
        return self._saved.read(dates)


def move_alerts(
    trades: DatePartitionedTable, threshold: Decimal = Decimal("0.02")
) -> LiveView:
    """Build a view of quotes with a bid at least ``threshold`` above the prior close, or an ask
    at least that far below it.

    The view has one row per listing, date and direction. Each micro-batch is compared with the
    current closes in ``trades``, so the stream can keep running across end-of-day loads.
    """
    close_cache = _PriorCloseCache(trades)

    def find_breaches(quotes: DataFrame) -> DataFrame:
        closes = close_cache.of(distinct_dates(quotes))
        close_pr = col("close_pr")
        event_tm = col("event_tm")
        direction = when(col("bid_pr") >= close_pr * (1 + threshold), "up").when(
            col("ask_pr") <= close_pr * (1 - threshold), "down"
        )
        quotes_with_close = null_safe_join(
            quotes.filter(is_two_sided_quote()), closes, LISTING_DAY, "inner"
        )
        candidate_alerts = quotes_with_close.withColumns(
            {
                "direction": direction,
                "first_tm": event_tm,
                "last_tm": event_tm,
                "quote_count": lit(1),
            }
        )
        return _merge_alerts(candidate_alerts.dropna(subset="direction"))

    return LiveView(
        name="live_alerts",
        schema=schema_of(
            *LISTING_DAY,
            direction=StringType(),
            close_pr=PRICE,
            first_tm=TIME,
            last_tm=TIME,
            quote_count=LongType(),
        ),
        condense=find_breaches,
        compute=_merge_alerts,
    )


def stream_quote_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored trades and quotes and return each quote enriched with its last trade."""
    source = Warehouse(spark, data_dir)
    sandbox = source.sandbox()
    streams = run_concurrently(
        spark, lambda kind: replay_as_stream(source.events(kind)), KINDS
    )
    ENRICHED_QUOTES.follow(union_events(*streams), sandbox).awaitTermination()
    return ENRICHED_QUOTES.table(sandbox).read()


def stream_move_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored quotes and return alerts for moves of at least 2% from the prior close."""
    source = Warehouse(spark, data_dir)
    sandbox = source.sandbox()
    alerts_view = move_alerts(source.events(TRADE))
    alerts_view.follow(
        replay_as_stream(source.events(QUOTE)), sandbox
    ).awaitTermination()
    return alerts_view.table(sandbox).read()
