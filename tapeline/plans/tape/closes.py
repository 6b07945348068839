"""Closing prices, and quote price moves relative to the prior close."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, last, struct

from tapeline.functions.clock import parse_trade_date, shift_date
from tapeline.functions.prices import is_priced_trade
from tapeline.operators.relations import null_safe_join, union_all
from tapeline.operators.versions import max_row_per_key
from tapeline.schema import EVENT_KEY, LISTING, LISTING_DAY, TRADE_ORDER
from tapeline.sources.warehouse import read_market, read_table


def closing_trades(trades: DataFrame) -> DataFrame:
    """Return the last trade per listing and date, regardless of its price or time of day."""
    return max_row_per_key(trades, LISTING_DAY, TRADE_ORDER).select(
        *LISTING_DAY,
        col("event_tm").alias("close_tm"),
        col("event_seq_nb").alias("close_seq_nb"),
        col("trade_pr").alias("close_pr"),
    )


def prior_closes(trades: DataFrame) -> DataFrame:
    """Return each listing's ``close_pr``, keyed by the next calendar day.

    Trades with an invalid date or a null symbol or exchange are excluded.
    """
    closes = closing_trades(trades).withColumn("trade_dt", shift_date(1))
    return closes.dropna(subset=list(LISTING_DAY)).select(*LISTING_DAY, "close_pr")


def with_price_moves(quotes: DataFrame) -> DataFrame:
    """Add ``bid_pr_mv`` and ``ask_pr_mv``, the bid and ask minus ``close_pr``."""
    close = col("close_pr")
    return quotes.withColumns(
        {"bid_pr_mv": col("bid_pr") - close, "ask_pr_mv": col("ask_pr") - close}
    )


def moves_since_last_session(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return every quote with its price moves from the listing's latest prior close, of any age.

    The close is looked up once per listing and date, in a window over daily rows.
    """
    has_valid_date = parse_trade_date().isNotNull()
    closes = closing_trades(trades.filter(is_priced_trade() & has_valid_date)).select(
        *LISTING_DAY,
        struct(col("trade_dt").alias("close_dt"), "close_pr").alias("close"),
    )
    quote_dates = quotes.select(*LISTING_DAY).distinct().filter(has_valid_date)
    # Quote date rows have a null close, so they sort before the close of the same date.
    window = Window.partitionBy(*LISTING).orderBy("trade_dt", "close")
    last_closes = (
        union_all([quote_dates, closes])
        .withColumn("last", last("close", ignorenulls=True).over(window))
        .filter(col("close").isNull())
        .select(*LISTING_DAY, "last.*")
    )
    quote_prices = quotes.select(*EVENT_KEY, "bid_pr", "ask_pr")
    return with_price_moves(
        null_safe_join(quote_prices, last_closes, LISTING_DAY, "left")
    )


def daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closing trade per symbol, exchange and date."""
    return closing_trades(read_table(spark, data_dir, "trades"))


def quote_moves_last_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bid and ask moves from the latest close, even across weekends, holidays and halts."""
    return moves_since_last_session(*read_market(spark, data_dir))
