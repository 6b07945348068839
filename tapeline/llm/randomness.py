"""Independence and uniformity tests for a token's characters, as Spark SQL expressions."""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    cbrt,
    coalesce,
    col,
    exp,
    get,
    greatest,
    instr,
    lit,
    map_from_arrays,
    map_values,
    pi,
    sort_array,
    split,
    sqrt,
    transform,
    translate,
    when,
    zeroifnull,
    zip_with,
)

from tapeline.llm.expressions import (
    bind,
    total,
    value_counts,
    with_computed,
    remove_matches,
)

# Alphabets used to encode secret keys, smallest first.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper-hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper-base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}


def normal_tail(z: Column) -> Column:
    """Approximate the standard normal survival function (Abramowitz and Stegun, 26.2.17)."""

    def upper_tail(z: Column) -> Column:
        t = 1 / (1 + 0.2316419 * F.abs(z))
        coefficients = [
            0.319381530,
            -0.356563782,
            1.781477937,
            -1.821255978,
            1.330274429,
        ]
        polynomial = sum(
            coefficient * t**power for power, coefficient in enumerate(coefficients, 1)
        )
        tail_prob = polynomial * exp(-z * z / 2) / sqrt(2 * pi())
        return when(z >= 0, tail_prob).otherwise(1 - tail_prob)

    return bind(z, upper_tail)


def chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared survival function with the Wilson-Hilferty transformation."""
    variance = 2 / (9 * degrees_of_freedom)
    return normal_tail(
        (cbrt(statistic / degrees_of_freedom) - 1 + variance) / sqrt(variance)
    )


def _detect_encoding(token: Column) -> Column:
    def matches_alphabet(alphabet: str) -> Column:
        return translate(token, alphabet, "") == ""

    return coalesce(
        *(
            when(matches_alphabet(alphabet), name)
            for name, alphabet in ALPHABETS.items()
        )
    )


def _count_char_kinds(text: Column) -> Column:
    """Count lowercase, uppercase and other characters."""
    return array(
        *(
            F.length(remove_matches(text, pattern))
            for pattern in ("[^a-z]", "[^A-Z]", "[A-Za-z]")
        )
    )


def with_randomness(df: DataFrame) -> DataFrame:
    """Add randomness test results for each ``token`` of two or more characters.

    ``encoding`` is the smallest matching alphabet; tokens that match none get nulls. The p-values
    come from chi-squared tests on symbols and on character kinds, a runs test on the lower and
    upper halves of the alphabet, and a serial correlation test. ``p_value`` combines them with the
    Simes method, and a small value indicates a non-random token.
    """
    token = col("token")
    alphabet = col("alphabet")
    values = col("values")
    length = F.length(token).cast("double")
    base = F.length(alphabet).cast("double")
    alphabets = map_from_arrays(lit(list(ALPHABETS)), lit(list(ALPHABETS.values())))
    df = with_computed(df, encoding=_detect_encoding(token))
    df = with_computed(df, alphabet=alphabets[col("encoding")])
    midpoint = (base + 1) / 2
    centred = transform(
        split(token, ""), lambda symbol: instr(alphabet, symbol) - midpoint
    )
    df = with_computed(df, values=when(alphabet.isNotNull(), centred))

    sum_of_squares = total(
        transform(map_values(value_counts(values)), lambda count: count**2)
    )
    kind_sizes = _count_char_kinds(alphabet)
    kind_terms = zip_with(
        _count_char_kinds(token),
        kind_sizes,
        lambda n, size: n**2 / greatest(size, lit(1)),
    )
    n_kinds = F.size(array_remove(kind_sizes, 0))
    lag_products = transform(
        values, lambda value, i: value * zeroifnull(get(values, i + 1))
    )
    sign_changes = F.size(F.filter(lag_products, lambda product: product < 0))
    stddev = sqrt(length - 1)
    p_values = {
        "p_symbols": chi_squared_tail(
            base * sum_of_squares / length - length, base - 1
        ),
        "p_kinds": chi_squared_tail(
            base * total(kind_terms) / length - length, n_kinds - 1
        ),
        "p_runs": 2 * normal_tail(F.abs(2 * sign_changes - length + 1) / stddev),
        "p_serial": 2
        * normal_tail(F.abs(total(lag_products)) * 12 / (base**2 - 1) / stddev),
    }
    simes = transform(
        sort_array(array(*p_values)), lambda p, i: p * len(p_values) / (i + 1)
    )
    scored = with_computed(df, **p_values).withColumn("p_value", array_min(simes))
    return scored.drop("alphabet", "values")
