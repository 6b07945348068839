"""Array column expressions for operators that run without Python on the executors."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    get,
    inline,
    lit,
    log2,
    map_from_arrays,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of per element inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns while preventing the optimizer from inlining them into filters."""
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(fields)))


def total(values: Column, data_type: str = "double") -> Column:
    """Return the sum of an array as ``data_type``."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def running_totals(values: Column) -> Column:
    """Compute the inclusive prefix sums of a non-empty array in O(n log n) steps."""

    def add_shifted(sums: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(sums, lambda x, i: x + zeroifnull(get(sums, i - stride)))

    return aggregate(
        sequence(lit(0), log2(size(values)).cast("int")), values, add_shifted
    )


def value_counts(values: Column) -> Column:
    """Return a map from each distinct array element to its count."""

    def count_runs(sorted_values: Column) -> Column:
        def build_count_map(run_ends: Column) -> Column:
            return map_from_arrays(
                transform(run_ends, lambda end: get(sorted_values, end - 1)),
                transform(
                    run_ends, lambda end, i: end - zeroifnull(get(run_ends, i - 1))
                ),
            )

        def get_run_end(value: Column, i: Column) -> Column:
            return when(~value.eqNullSafe(get(sorted_values, i + 1)), i + 1)

        return bind(
            array_compact(transform(sorted_values, get_run_end)), build_count_map
        )

    return bind(sort_array(values), count_runs)


def remove_matches(text: Column, pattern: str) -> Column:
    """Remove all matches of a regular expression from ``text``."""
    return regexp_replace(text, pattern, "")
