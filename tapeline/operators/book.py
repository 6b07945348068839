"""The consolidated book: each exchange's prevailing quote for a symbol at any point in time.

A ``book`` is an array with one struct for each exchange that has quoted so far that day. The struct
holds the requested ``fields`` of that exchange's latest quote.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lit,
    struct,
    when,
)

from tapeline.operators.asof import asof_join
from tapeline.operators.relations import null_safe_join, union_all
from tapeline.operators.scan import Lead, ForwardFill, ScanStep, scan
from tapeline.schema import LISTING_DAY, QUOTE_ORDER, SYMBOL_DAY
from tapeline.sources.scratch import materialize

# Number of top exchanges that get a dedicated column, filled in a single pass over the quotes. The
# rest, such as misspelled exchanges, are consolidated separately first and share one column.
MAX_COLUMNS_SETTING = "spark.tapeline.book.maxExchangeColumns"
_DEFAULT_MAX_COLUMNS = 32

_UPDATE_KEY = (*SYMBOL_DAY, "event_tm")


def book_after_each_update(quotes: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per trade date, symbol and quote time, with the ``book`` as of that time.

    The book is valid until ``next_tm``, which is null for the day's last update.
    """
    updates = _forward_fill_books(quotes, fields, next_tm=Lead("event_tm"))
    last_per_timestamp = updates.filter(~col("next_tm").eqNullSafe(col("event_tm")))
    return last_per_timestamp.select(*_UPDATE_KEY, "next_tm", "book")


def with_book_before(
    df: DataFrame, quotes: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Add the ``book`` for each row's symbol, using quotes strictly before its ``event_tm``."""
    # The other sort columns of lookup rows are null, so they precede quotes with the same time.
    lookups = df.select(*_UPDATE_KEY, struct(*df.columns).alias("reader"))
    filled = _forward_fill_books(quotes, fields, lookups)
    return filled.filter(col("reader").isNotNull()).select("reader.*", "book")


def _forward_fill_books(
    quotes: DataFrame, fields: Sequence[str], *lookups: DataFrame, **steps: ScanStep
) -> DataFrame:
    """Union ``quotes`` and ``lookups``, adding the running ``book`` and any extra ``steps``."""
    top_exchanges, has_others = _get_top_exchanges(quotes)
    exchange_filters = [
        col("exchange").eqNullSafe(exchange) for exchange in top_exchanges
    ]
    latest_quotes = {
        f"standing_{index}": ForwardFill(when(condition, struct(*fields)))
        for index, condition in enumerate(exchange_filters)
    }
    dfs = [quotes, *lookups]
    book = array_compact(array(*latest_quotes))
    if has_others:
        other_quotes = materialize(quotes.filter(~reduce(or_, exchange_filters)))
        updates = materialize(_look_up_books(other_quotes, fields))
        # A non-null sequence number sorts these updates after lookup rows with the same time.
        dfs.append(updates.withColumn("event_seq_nb", lit(0)))
        steps["others"] = ForwardFill("book")
        book = coalesce(concat("others", book), book)
    filled = scan(union_all(dfs), SYMBOL_DAY, QUOTE_ORDER, **latest_quotes, **steps)
    return filled.withColumn("book", book)


def _get_top_exchanges(quotes: DataFrame) -> tuple[list[str | None], bool]:
    """Return the top exchanges by quote count (at least one) and whether any others exist."""
    limit = int(
        quotes.sparkSession.conf.get(MAX_COLUMNS_SETTING, str(_DEFAULT_MAX_COLUMNS))
    )
    counts = (
        quotes.groupBy("exchange")
        .count()
        .orderBy(desc("count"), "exchange")
        .take(limit + 1)
    )
    return [row.exchange for row in counts[:limit]] or [None], len(counts) > limit


def _look_up_books(quotes: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Build the ``book`` at each quote time by as-of joining every exchange quoting the symbol."""
    listings = quotes.select(*LISTING_DAY).distinct()
    lookups = null_safe_join(
        quotes.select(*_UPDATE_KEY).distinct(), listings, SYMBOL_DAY, "inner"
    )
    entry = struct(*fields)
    joined = asof_join(
        lookups, quotes, LISTING_DAY, ["event_tm"], QUOTE_ORDER[1:], entry=entry
    )
    return joined.groupBy(*_UPDATE_KEY).agg(collect_list("entry").alias("book"))
