"""Trade classification and execution costs, using quotes from the same exchange."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    signum,
    struct,
    when,
)
from pyspark.sql.types import DecimalType

from tapeline.functions.clock import MINUTE, duration
from tapeline.functions.prices import (
    is_priced_trade,
    is_two_sided_quote,
    mean_price,
    twice_midpoint,
)
from tapeline.operators.asof import asof_join
from tapeline.operators.relations import union_all
from tapeline.operators.scan import Lag, scan
from tapeline.schema import EVENT_KEY, LISTING_DAY, QUOTE_ORDER, TRADE_ORDER
from tapeline.sources.warehouse import read_market

_MEAN_SPREAD_TYPE = DecimalType(24, 8)


def _trade_side(price_diff: Column) -> Column:
    return when(price_diff > 0, "buy").when(price_diff < 0, "sell")


def classify_trades(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Join each trade to the quote prevailing just before it and infer the aggressor ``side``.

    Uses the Lee and Ready (1991) rule: a trade above the midpoint is a buy and one below it a sell.
    At the midpoint, or without a quote, a tick test against the last different price decides.
    """
    priced = trades.filter(is_priced_trade()).select(*EVENT_KEY, "trade_pr")
    valid_quotes = quotes.filter(is_two_sided_quote())
    price = col("trade_pr")
    with_prev_price = scan(priced, LISTING_DAY, TRADE_ORDER, came_from=Lag(price))
    quote = struct(col("event_tm").alias("quote_tm"), "bid_pr", "ask_pr")
    matched = asof_join(
        priced,
        union_all([valid_quotes, with_prev_price]),
        LISTING_DAY,
        ["event_tm"],
        tiebreak=[*QUOTE_ORDER[1:], "trade_pr"],
        strict=True,
        history_like=union_all([valid_quotes, priced]),
        quote=when(price.isNull(), quote),
        last_pr=price,
        # On a zero tick, the last different price is the one before the most recent price change.
        other_pr=when(col("came_from") != price, col("came_from")),
    ).select("*", "quote.*")
    side = coalesce(
        _trade_side(2 * price - twice_midpoint()),
        _trade_side(price - col("last_pr")),
        _trade_side(price - col("other_pr")),
        lit("unknown"),
    )
    return matched.select(*priced.columns, "quote.*", side.alias("side"))


def measure_executions(
    trades: DataFrame, quotes: DataFrame, horizon: int = 5 * MINUTE
) -> DataFrame:
    """Compute each listing's daily mean effective spread, realized spread and price impact.

    The effective spread is twice a trade's distance from the preceding midpoint. Price impact is
    the part explained by the midpoint's move over the next ``horizon`` seconds, and the realized
    spread is the remainder. Both midpoints are looked up in one pass over the quotes.
    """

    def lookup(offset: Column, is_before: bool) -> Column:
        lookup_tm = col("event_tm") + offset
        return struct(lookup_tm.alias("event_tm"), lit(is_before).alias("is_before"))

    just_before = -expr("INTERVAL 1 MICROSECOND")
    times = array(
        lookup(just_before, is_before=True), lookup(duration(horizon), is_before=False)
    )
    lookups = trades.filter(is_priced_trade()).select(
        *LISTING_DAY, col("event_tm").alias("trade_tm"), "trade_pr", inline(times)
    )
    valid_quotes = quotes.filter(is_two_sided_quote())
    matched = asof_join(
        lookups,
        valid_quotes,
        LISTING_DAY,
        ["event_tm"],
        QUOTE_ORDER[1:],
        quoted=twice_midpoint(),
    )

    # Trades with the same time and price have the same spreads, so they can share one group.
    is_before = col("is_before")
    twice_mid = col("quoted")
    paired = matched.groupBy(*LISTING_DAY, "trade_tm", "trade_pr").agg(
        count_if(is_before).alias("trades"),
        F.max(when(is_before, twice_mid)).alias("before"),
        F.max(when(~is_before, twice_mid)).alias("after"),
    )
    twice_pr = col("trade_pr") + col("trade_pr")
    before = col("before")
    after = col("after")
    signed_count = (signum(twice_pr - before).cast("int") * col("trades")).cast(
        "decimal(16,0)"
    )

    def signed_mean(price_diff: Column) -> Column:
        return mean_price(
            F.sum(signed_count * price_diff), F.sum("trades"), _MEAN_SPREAD_TYPE
        )

    return (
        paired.filter(before.isNotNull())
        .groupBy(*LISTING_DAY)
        .agg(
            F.sum("trades").alias("trade_count"),
            signed_mean(twice_pr - before).alias("effective_spread"),
            signed_mean(twice_pr - after).alias("realized_spread"),
            signed_mean(after - before).alias("price_impact"),
        )
    )


def trade_prevailing_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each trade's prevailing quote and whether it was buyer- or seller-initiated."""
    return classify_trades(*read_market(spark, data_dir))


def execution_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report effective spread, five-minute realized spread and price impact per listing."""
    return measure_executions(*read_market(spark, data_dir))
