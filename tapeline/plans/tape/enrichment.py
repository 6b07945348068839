"""Interleave trades and quotes to enrich each quote with the preceding trade data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from tapeline.functions.clock import micros_between
from tapeline.operators.asof import asof_join
from tapeline.operators.relations import union_all
from tapeline.operators.rolling import moving_average_updates
from tapeline.operators.scan import LeadRow, ForwardFill, RunningSum, scan
from tapeline.operators.slices import GroupSizes
from tapeline.operators.versions import union_events
from tapeline.plans.tape.closes import prior_closes, with_price_moves
from tapeline.schema import (
    ANALYTICAL_QUOTE,
    EVENT_KEY,
    EVENT_ORDER,
    LISTING_DAY,
    PAYLOAD,
    QUOTE,
)
from tapeline.sources.warehouse import read_market


def forward_fill_latest_quotes(
    events: DataFrame,
    sized_by: DataFrame | None = None,
    sizes: GroupSizes | None = None,
    **fill_cols: Column | str,
) -> DataFrame:
    """Forward-fill ``fill_cols`` per listing and day, and return the latest version of each quote.

    ``events`` has the trade and quote columns, plus ``is_quote``. At equal time and sequence
    number, quotes sort after all other rows. A single ordered scan both forward-fills the values
    and detects superseded quote versions.
    """
    next_event = LeadRow(*EVENT_ORDER)
    order = [*EVENT_ORDER, "is_quote", "trade_pr", *QUOTE.version_order]
    fills = {name: ForwardFill(column) for name, column in fill_cols.items()}
    filled = scan(
        events, LISTING_DAY, order, sized_by, sizes, next_event=next_event, **fills
    )
    is_latest = ~col("next_event").eqNullSafe(struct(*EVENT_ORDER))
    return filled.filter(col("is_quote") & is_latest).drop("next_event")


def analytical_quotes(
    trades: DataFrame,
    quotes: DataFrame,
    prior_trades: DataFrame | None = None,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Enrich the latest version of each quote with the last trade, moving average and prior close.

    ``last_trade_pr`` is the listing's last trade price as of the quote, and ``last_mov_avg_pr``
    the symbol's 30-minute average as of the listing's last trade. ``close_pr`` is the listing's
    close on the previous calendar day, taken from ``prior_trades`` (by default ``trades``), and
    ``bid_pr_mv`` and ``ask_pr_mv`` are relative to it. Missing values are null.

    Trades and quotes are shuffled once, with no joins. The prior close and the averages are
    unioned into the same ordered scan as extra rows, with the close sorting first in its day, and
    are forward-filled like the trade price. Pass precomputed trade and quote counts per listing
    and day as ``sizes`` to avoid an extra pass over the data.
    """
    closes = prior_closes(trades if prior_trades is None else prior_trades)
    trade_rows = trades.select(*EVENT_KEY, "trade_pr", lit(False).alias("is_quote"))
    quote_rows = quotes.select(*QUOTE.columns, lit(True).alias("is_quote"))
    enriched = forward_fill_latest_quotes(
        union_all([closes, moving_average_updates(trades), trade_rows, quote_rows]),
        sized_by=union_all([trade_rows, quote_rows]),
        sizes=sizes,
        last_trade_pr="trade_pr",
        last_mov_avg_pr="mov_avg_pr",
        close_pr="close_pr",
    )
    return with_price_moves(enriched).select(*ANALYTICAL_QUOTE.names)


def with_last_trade(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add the price, time and sequence number of the listing's last trade as of each quote."""
    trade = struct(
        col("trade_pr").alias("last_trade_pr"),
        col("event_tm").alias("last_trade_tm"),
        col("event_seq_nb").alias("last_trade_seq_nb"),
    )
    priced = trades.filter(col("trade_pr").isNotNull())
    joined = asof_join(
        quotes, priced, LISTING_DAY, EVENT_ORDER, ["trade_pr"], trade=trade
    )
    return joined.select(*quotes.columns, "trade.*")


def interleave_events(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Union trades and quotes, number them in order per listing and day, and forward-fill prices.

    At equal time and sequence number, trades sort before quotes.
    """
    events = union_events(trades, quotes).withColumn(
        "is_quote", col("rec_type") == QUOTE.code
    )
    fills = {
        f"last_{name}": ForwardFill(name) for name in ("trade_pr", "bid_pr", "ask_pr")
    }
    order = [*EVENT_ORDER, "is_quote", *PAYLOAD]
    tape = scan(events, LISTING_DAY, order, tape_pos=RunningSum(lit(1)), **fills)
    return tape.select(
        *LISTING_DAY, "tape_pos", "rec_type", *EVENT_ORDER, *PAYLOAD, *fills
    )


def merged_tape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades and quotes as one ordered tape per symbol, exchange and date."""
    return interleave_events(*read_market(spark, data_dir))


def quote_last_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote with the last same-exchange trade at or before it, and that trade's age."""
    trades, quotes = read_market(spark, data_dir)
    enriched = with_last_trade(trades, quotes.select(*EVENT_KEY, "bid_pr", "ask_pr"))
    return enriched.withColumn(
        "trade_age_us", micros_between("last_trade_tm", "event_tm")
    )
