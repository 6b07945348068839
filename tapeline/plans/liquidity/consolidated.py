"""Consolidated market reports: best bid and offer, crossed markets and trade-throughs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    count,
    greatest,
    inline,
    lit,
    max_by,
    size,
    when,
)

from tapeline.functions.clock import (
    MINUTE,
    duration,
    falls_on_trade_date,
    session_elapsed_micros,
)
from tapeline.functions.prices import is_priced_trade, is_two_sided_quote
from tapeline.operators.book import book_after_each_update, with_book_before
from tapeline.operators.scan import RunningMax, scan
from tapeline.schema import EVENT_KEY, LISTING_DAY, QUOTE, SYMBOL_DAY
from tapeline.sources.warehouse import read_market, read_table

_PRICES = ("bid_pr", "ask_pr")


def _with_best_bid_ask(books: DataFrame) -> DataFrame:
    return books.withColumns(
        {
            "best_bid_pr": array_max("book.bid_pr"),
            "best_ask_pr": array_min("book.ask_pr"),
        }
    )


def consolidate_quotes(quotes: DataFrame) -> DataFrame:
    """Compute the best bid and ask across exchanges, with their total sizes, at each update."""

    def size_at_best(side: str) -> Column:
        def add_if_best(total: Column, quote: Column) -> Column:
            is_best = quote[f"{side}_pr"] == col(f"best_{side}_pr")
            return when(is_best, total + quote[f"{side}_size"]).otherwise(total)

        return aggregate("book", lit(0).cast("long"), add_if_best).alias(
            f"best_{side}_size"
        )

    books = book_after_each_update(quotes.filter(is_two_sided_quote()), QUOTE.payload)
    return _with_best_bid_ask(books).select(
        *SYMBOL_DAY,
        "event_tm",
        "best_bid_pr",
        size_at_best("bid"),
        "best_ask_pr",
        size_at_best("ask"),
        size("book").alias("exchange_count"),
    )


def find_crossed_episodes(quotes: DataFrame) -> DataFrame:
    """Find runs of consecutive updates with a locked or crossed market (best bid >= best ask)."""
    valid = quotes.filter(is_two_sided_quote())
    overlap = col("overlap")
    updates = _with_best_bid_ask(book_after_each_update(valid, _PRICES)).select(
        *SYMBOL_DAY,
        "event_tm",
        "next_tm",
        (col("best_bid_pr") - col("best_ask_pr")).alias("overlap"),
    )
    # Gaps and islands: each run is keyed by the time of the last update with a positive spread.
    last_normal_tm = RunningMax(when(overlap < 0, col("event_tm")))
    return (
        scan(
            updates, SYMBOL_DAY, ["event_tm"], sized_by=valid, orderly_tm=last_normal_tm
        )
        .filter(overlap >= 0)
        .groupBy(*SYMBOL_DAY, "orderly_tm")
        .agg(
            F.min("event_tm").alias("start_tm"),
            max_by("next_tm", "event_tm").alias("end_tm"),
            count("*").alias("update_count"),
            F.max(overlap).alias("max_overlap_pr"),
        )
        .drop("orderly_tm")
    )


def time_at_best(quotes: DataFrame) -> DataFrame:
    """Sum each listing's session time quoted and at the best price on each side, including ties."""
    valid = quotes.filter(is_two_sided_quote() & falls_on_trade_date())
    prevailing = (
        _with_best_bid_ask(book_after_each_update(valid, ["exchange", *_PRICES]))
        .withColumn(
            "lasted",
            session_elapsed_micros("next_tm") - session_elapsed_micros("event_tm"),
        )
        .select(*SYMBOL_DAY, "best_bid_pr", "best_ask_pr", "lasted", inline("book"))
    )
    is_best_bid = col("bid_pr") == col("best_bid_pr")
    is_best_ask = col("ask_pr") == col("best_ask_pr")

    def sum_duration_if(condition: Column) -> Column:
        return F.sum(when(condition, col("lasted")).otherwise(0))

    return prevailing.groupBy(*LISTING_DAY).agg(
        F.sum("lasted").alias("quoted_us"),
        sum_duration_if(is_best_bid).alias("best_bid_us"),
        sum_duration_if(is_best_ask).alias("best_ask_us"),
        sum_duration_if(is_best_bid & is_best_ask).alias("best_both_us"),
    )


def find_trade_throughs(
    trades: DataFrame, quotes: DataFrame, max_age: int = MINUTE
) -> DataFrame:
    """Find trades priced outside other exchanges' best quotes of the last ``max_age`` seconds."""

    def is_protected(quote: Column) -> Column:
        is_recent = quote["event_tm"] >= col("oldest_tm")
        return (quote["exchange"] != col("exchange")) & is_recent

    priced = trades.filter(is_priced_trade()).select(*EVENT_KEY, "trade_pr")
    with_cutoff = priced.withColumn("oldest_tm", col("event_tm") - duration(max_age))
    valid = quotes.filter(is_two_sided_quote())
    books = with_book_before(with_cutoff, valid, ["exchange", "event_tm", *_PRICES])
    away_books = books.withColumn("book", F.filter("book", is_protected))
    price = col("trade_pr")
    bid = col("best_bid_pr")
    ask = col("best_ask_pr")
    compared = _with_best_bid_ask(away_books).select(
        *priced.columns,
        bid.alias("away_bid_pr"),
        ask.alias("away_ask_pr"),
        greatest(price - ask, bid - price).alias("through_pr"),
    )
    return compared.filter(col("through_pr") > 0)


def best_bid_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's consolidated best bid and offer at every quote timestamp."""
    return consolidate_quotes(read_table(spark, data_dir, "quotes"))


def crossed_market_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the periods in which a symbol's market was locked or crossed."""
    return find_crossed_episodes(read_table(spark, data_dir, "quotes"))


def exchange_time_at_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each exchange quoted a symbol's best bid, best ask or both."""
    return time_at_best(read_table(spark, data_dir, "quotes"))


def trade_throughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trades executed at a worse price than another exchange's prevailing quote."""
    return find_trade_throughs(*read_market(spark, data_dir))
