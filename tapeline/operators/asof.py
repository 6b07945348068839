"""As-of join: match each row to the most recent row of another table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tapeline.operators.relations import union_all
from tapeline.operators.scan import ForwardFill, scan


def asof_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    on: Sequence[str],
    tiebreak: Sequence[str] = (),
    strict: bool = False,
    history_like: DataFrame | None = None,
    **values: Column,
) -> DataFrame:
    """Add the latest non-null ``values`` from ``history`` at or before each row of ``df``.

    Both tables must have the equi-join ``keys`` and the ordering columns ``on``. The ``tiebreak``
    columns break ties within ``history``. With ``strict``, exact matches on ``on`` are excluded.
    Nulls compare equal and sort first. Wrap values in a single struct if they must come from the
    same history row.

    The tables are unioned and forward-filled, so the cost is linear in their size. If ``history``
    is expensive to compute, pass a cheaper proxy as ``history_like`` to estimate group sizes.
    """
    tiebreak_cols = {f"_tie_{name}": col(name) for name in tiebreak}

    def union_with_history(right: DataFrame, **value_cols: Column) -> DataFrame:
        columns = {"_turn": lit(1 if strict else -1), **tiebreak_cols, **value_cols}
        renamed = right.select(
            *keys, *on, *(value.alias(name) for name, value in columns.items())
        )
        return union_all([df.withColumn("_turn", lit(0)), renamed])

    filled = scan(
        union_with_history(history, **values),
        keys,
        [*on, "_turn", *tiebreak_cols],
        sized_by=None if history_like is None else union_with_history(history_like),
        **{name: ForwardFill(name) for name in values},
    )
    return filled.filter(col("_turn") == 0).select(*df.columns, *values)
