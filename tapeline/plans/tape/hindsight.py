"""Point-in-time views and coverage metrics for the analytical quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tapeline.functions.clock import DAY, SHORTLY_AFTER_CLOSE, time_on_trade_date
from tapeline.plans.tape.enrichment import analytical_quotes
from tapeline.schema import EXCHANGE_DAY
from tapeline.sources.warehouse import read_market


def analytical_quotes_as_of(
    trades: DataFrame, quotes: DataFrame, cutoff: int = SHORTLY_AFTER_CLOSE
) -> DataFrame:
    """Compute each valid trade date's analytical quotes as of ``cutoff`` seconds after midnight.

    Rows with a later or null arrival time are excluded. The prior close uses all of the previous
    day's trades that had arrived by the cutoff.
    """

    def filter_as_of(df: DataFrame, seconds: int) -> DataFrame:
        return df.filter(col("arrival_tm") <= time_on_trade_date(seconds))

    prior_trades = filter_as_of(trades, DAY + cutoff)
    return analytical_quotes(
        filter_as_of(trades, cutoff), filter_as_of(quotes, cutoff), prior_trades
    )


def measure_coverage(enriched_quotes: DataFrame) -> DataFrame:
    """Count analytical quotes with a null or invalid last trade or close, per date and exchange.

    An invalid price is zero or negative. As a close, it makes a move look as large as the price
    itself.
    """
    last_trade = col("last_trade_pr")
    close = col("close_pr")
    return enriched_quotes.groupBy(*EXCHANGE_DAY).agg(
        count("*").alias("quote_count"),
        count_if(last_trade.isNull()).alias("no_last_trade"),
        count_if(last_trade <= 0).alias("bad_last_trade"),
        count_if(close.isNull()).alias("no_close"),
        count_if(close <= 0).alias("bad_close"),
    )


def quote_analytics_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return analytical quotes as of 16:15 on their date, to avoid look-ahead bias in backtests."""
    return analytical_quotes_as_of(*read_market(spark, data_dir))


def analytics_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count analytical quotes with no valid last trade or prior close, by date and exchange."""
    return measure_coverage(analytical_quotes(*read_market(spark, data_dir)))
