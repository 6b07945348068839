"""Daily price history. Window functions here run on daily aggregates, never individual trades."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lag, row_number, when

from tapeline.functions.clock import parse_trade_date, shift_date
from tapeline.functions.prices import is_priced_trade
from tapeline.plans.prices.bars import bar_columns, merge_bars, single_trade_bars
from tapeline.plans.tape.closes import closing_trades
from tapeline.schema import EXCHANGE_DAY, LISTING, SYMBOL_DAY
from tapeline.sources.warehouse import read_table


def summarize_days(trades: DataFrame) -> DataFrame:
    """Compute each symbol's daily bar, change from the prior session and five-session mean close."""
    dated_trades = trades.filter(parse_trade_date().isNotNull())
    daily_bars = merge_bars(single_trade_bars(dated_trades)).select(
        *SYMBOL_DAY, *bar_columns()
    )
    symbol_window = Window.partitionBy("symbol").orderBy("trade_dt")
    return daily_bars.withColumns(
        {
            "prev_dt": lag("trade_dt").over(symbol_window),
            "change_pr": col("close_pr") - lag("close_pr").over(symbol_window),
            "avg_close_5": avg("close_pr").over(symbol_window.rowsBetween(-4, 0)),
        }
    )


def rank_movers(trades: DataFrame, places: int = 10) -> DataFrame:
    """Return each exchange's top ``places`` gainers and losers since the previous calendar day."""
    listing_window = Window.partitionBy(*LISTING).orderBy("trade_dt")
    has_prior_day_close = lag("trade_dt").over(listing_window) == shift_date(-1)
    close = col("close_pr")
    prior_close = col("prior_close_pr")
    change_ratio = col("change_ratio")
    daily_returns = (
        closing_trades(
            trades.filter(is_priced_trade() & parse_trade_date().isNotNull())
        )
        .withColumn(
            "prior_close_pr", when(has_prior_day_close, lag(close).over(listing_window))
        )
        .withColumn(
            "change_ratio", ((close - prior_close) / prior_close).cast("decimal(28,8)")
        )
        .filter(change_ratio != 0)
        .withColumn("direction", when(change_ratio > 0, "up").otherwise("down"))
    )
    rank_window = Window.partitionBy(*EXCHANGE_DAY, "direction").orderBy(
        F.abs(change_ratio).desc(), "symbol"
    )
    return (
        daily_returns.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select(
            *EXCHANGE_DAY,
            "direction",
            "place",
            "symbol",
            close,
            prior_close,
            change_ratio
        )
    )


def daily_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's daily OHLC bar, price change and five-session moving average."""
    return summarize_days(read_table(spark, data_dir, "trades"))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and losers on each exchange."""
    return rank_movers(read_table(spark, data_dir, "trades"))
