"""Ordered scans (running totals, forward fills, lag/lead) that scale to groups of any size.

A scan returns the same result as its underlying window functions, and uses them directly if no
group is oversized. Otherwise, oversized groups are split into slices, each slice is aggregated to
one summary row, and a window over the summaries computes each slice's carry-over value.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tapeline.operators.relations import shared_shuffle
from tapeline.operators.slices import GROUP, SLICE, GroupSizes, slice_groups


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


class ScanStep(ABC):
    """A scan operation that computes one output column from ``value``."""

    def __init__(self, value: Column | str):
        self.value = col(value) if isinstance(value, str) else value

    @abstractmethod
    def over(self, rows: WindowSpec) -> Column:
        """Compute the result over the ``rows`` window, treating it as the entire group."""

    @abstractmethod
    def condense(self, sort_key: Column) -> Column:
        """Aggregate a slice into the summary that other slices need."""

    @abstractmethod
    def inherit(self, summary: Column, window: WindowSpec) -> Column:
        """Compute a slice's carry-over value from the slice summaries of its group."""

    def combine(self, local: Column, carry: Column) -> Column:
        """Merge the slice-local result and the carry-over value into the group-level result."""
        return coalesce(local, carry)


class RunningSum(ScanStep):
    """Cumulative sum, including the current row. The value must be non-null."""

    def over(self, rows):
        return F.sum(self.value).over(_cumulative_frame(rows))

    def condense(self, sort_key):
        return F.sum(self.value)

    def inherit(self, summary, window):
        return F.sum(summary).over(_preceding_frame(window))

    def combine(self, local, carry):
        return coalesce(local + carry, local)


class GroupSum(ScanStep):
    """Sum over the row's entire group."""

    def over(self, rows):
        unbounded_frame = rows.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(self.value).over(unbounded_frame)

    def condense(self, sort_key):
        return F.sum(self.value)

    def inherit(self, summary, window):
        return GroupSum(summary).over(window)

    def combine(self, local, carry):
        return coalesce(carry, local)


class RunningMax(ScanStep):
    """Cumulative maximum, including the current row."""

    def over(self, rows):
        return F.max(self.value).over(_cumulative_frame(rows))

    def condense(self, sort_key):
        return F.max(self.value)

    def inherit(self, summary, window):
        return F.max(summary).over(_preceding_frame(window))

    def combine(self, local, carry):
        return greatest(local, carry)


class ForwardFill(ScanStep):
    """The last non-null value up to and including the current row."""

    def over(self, rows):
        return last(self.value, ignorenulls=True).over(_cumulative_frame(rows))

    def condense(self, sort_key):
        return max_by(self.value, when(self.value.isNotNull(), sort_key))

    def inherit(self, summary, window):
        return last(summary, ignorenulls=True).over(_preceding_frame(window))


class Lag(ScanStep):
    """The previous row's value, which must be non-null; wrap nullable values in a struct."""

    def over(self, rows):
        return lag(self.value).over(rows)

    def condense(self, sort_key):
        return max_by(self.value, sort_key)

    def inherit(self, summary, window):
        return lag(summary).over(window)


class Lead(ScanStep):
    """The next row's value, which must be non-null; wrap nullable values in a struct."""

    def over(self, rows):
        return lead(self.value).over(rows)

    def condense(self, sort_key):
        return min_by(self.value, sort_key)

    def inherit(self, summary, window):
        return lead(summary).over(window)


class LeadRow(Lead):
    """Selected ``columns`` of the next row, as a struct built after the shuffle and sort."""

    def __init__(self, *columns: str):
        super().__init__(struct(*columns))
        self.columns = columns

    def over(self, rows):
        fields = (lead(name).over(rows).alias(name) for name in self.columns)
        return when(lead(lit(True)).over(rows), struct(*fields))


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sized_by: DataFrame | None = None,
    sizes: GroupSizes | None = None,
    **steps: ScanStep,
) -> DataFrame:
    """Add one column per step, partitioning by ``keys`` and sorting by ascending ``order``.

    Null keys form their own groups, and nulls sort first. Ties in ``order`` are broken arbitrarily,
    so tied rows should have the same step input values. The input is shuffled once.
    See :func:`~tapeline.operators.slices.slice_groups` for ``sized_by`` and ``sizes``.
    """
    sliced, has_split_groups = slice_groups(rows, keys, order, sized_by, sizes=sizes)
    if not has_split_groups:
        group_window = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumns(
            {name: step.over(group_window) for name, step in steps.items()}
        )

    shuffled = shared_shuffle(sliced, [*keys, SLICE])
    summaries = (
        shuffled.filter(col(GROUP).isNotNull())
        .groupBy(GROUP, SLICE)
        .agg(
            *(step.condense(struct(*order)).alias(name) for name, step in steps.items())
        )
    )
    summary_window = Window.partitionBy(GROUP).orderBy(SLICE)
    carry = [
        step.inherit(col(name), summary_window).alias(name)
        for name, step in steps.items()
    ]
    # Safe to broadcast: one row per slice, and the slice count is bounded regardless of data size.
    carry_by_slice = broadcast(
        summaries.select(GROUP, SLICE, struct(*carry).alias("_from"))
    )

    slice_window = Window.partitionBy(*keys, SLICE).orderBy(*order)
    local = {name: step.over(slice_window) for name, step in steps.items()}
    merged = {
        name: step.combine(col(name), col("_from")[name])
        for name, step in steps.items()
    }
    return (
        shuffled.withColumns(local)
        .join(carry_by_slice, [GROUP, SLICE], "left")
        .withColumns(merged)
        .select(*dict.fromkeys([*rows.columns, *steps]))
    )
