"""Price arithmetic, and predicates that select valid trades and quotes for price analytics."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, col, expr, lit, log, nullif
from pyspark.sql.types import DecimalType

from tapeline.schema import MEAN_PRICE, PRICE

TICKS_PER_UNIT = 10**PRICE.scale

# Dividing a value of this type by a count yields a decimal with scale 22.
_NARROW_SUM_TYPE = DecimalType(20, PRICE.scale)


def is_priced_trade() -> Column:
    """Return true for a trade with an event time and a positive price."""
    return col("event_tm").isNotNull() & (col("trade_pr") > 0)


def is_two_sided_quote() -> Column:
    """Return true for a quote with an event time and ``0 < bid <= ask``."""
    bid = col("bid_pr")
    return col("event_tm").isNotNull() & (bid > 0) & (bid <= col("ask_pr"))


def to_ticks(price_col: str) -> Column:
    """Convert a price column to integer ticks of 0.0001 for exact, cheaper arithmetic."""
    return (col(price_col) * TICKS_PER_UNIT).cast("long")


def from_ticks(ticks: Column, dtype: DecimalType = PRICE) -> Column:
    """Convert integer ticks of 0.0001 to a decimal price."""
    return (ticks.cast("decimal(33,0)") * expr("0.0001BD")).cast(dtype)


def twice_midpoint() -> Column:
    """Return bid plus ask, which compares and scales like the midpoint but avoids a division."""
    return col("bid_pr") + col("ask_pr")


def spread_bps() -> Column:
    """Return the bid-ask spread in basis points of the midpoint."""
    spread = (col("ask_pr") - col("bid_pr")).cast("double")
    return 20_000 * spread / twice_midpoint().cast("double")


def log_return(price: Column, prior_price: Column) -> Column:
    """Compute the log return from ``prior_price`` to ``price``. Both must be positive."""
    return log(price.cast("double") / prior_price.cast("double"))


def mean_price(total: Column, count: Column, dtype: DecimalType = MEAN_PRICE) -> Column:
    """Return ``total / count`` rounded half up to ``dtype``, or null if ``count`` is 0.

    Spark rounds a decimal quotient before the cast to ``dtype``, and a wider dividend type leaves
    a smaller result scale. The dividend is therefore narrowed to avoid double-rounding errors.
    If the total overflows that type, the integer quotient and remainder are handled separately.
    """
    count = nullif(count, lit(0))
    quotient = (total.try_cast(_NARROW_SUM_TYPE) / count).cast(dtype)
    fraction = ((total % count).cast(_NARROW_SUM_TYPE) / count).cast(dtype)
    return coalesce(
        quotient, (call_function("div", total, count) + fraction).cast(dtype)
    )
