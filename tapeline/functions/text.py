"""Lenient parsing of feed text into timestamps, prices and integers. Bad input never raises."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, lower, regexp_replace, when
from pyspark.sql.types import DecimalType

from tapeline.schema import PRICE, TIME

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Spark's casts are more permissive than the feed format, so validate values before casting.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d?-\d\d?\p{IsWhite_Space}++\d\d?:\d\d?:\d\d?(?:\.\d{1,6})?\z"
)
_INTEGER_PATTERN = r"\A[+-]?\d++\z"
# Exponents over five digits are far outside any decimal's range and would take minutes to expand.
_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?0*\d{1,5})?\z"


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace from ``text``."""
    return btrim(text, lit(WHITE_SPACE))


def to_time(text: Column) -> Column:
    """Parse a ``y-m-d h:m:s`` timestamp with up to six fractional digits, or return null."""
    normalized = regexp_replace(text, r"[^\d:.-]+", " ")
    timestamp = coalesce(text.try_cast(TIME), normalized.try_cast(TIME))
    return when(text.rlike(_TIMESTAMP_PATTERN), timestamp)


def to_decimal(text: Column, dtype: DecimalType) -> Column:
    """Parse a number, rounding half up to ``dtype``; return null if invalid or out of range."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast(dtype))


def to_price(text: Column) -> Column:
    """Parse a price. ``NaN`` becomes null; any other unparseable text becomes 0."""
    fallback = when(lower(text) != "nan", lit(0).cast(PRICE))
    return coalesce(to_decimal(text, PRICE), fallback)


def to_integer(text: Column) -> Column:
    """Parse optionally signed digits as a 32-bit integer, or return null."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))
