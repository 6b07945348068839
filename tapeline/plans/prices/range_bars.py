"""Range bars: OHLC bars that close on a price range threshold instead of at a fixed time.

Each bar's start depends on where the previous bar ended, which no window function can express.
Tasks therefore iterate over sorted Arrow batches. A skewed symbol is still processed in parallel
slices. A bar carried into a slice can only end at one of the slice's first few new highs or lows.
Each slice precomputes its final state for each of those candidate endings, and chaining these
small summaries gives the actual entry state of every slice.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    lit,
    max_by,
    min_by,
    row_number,
    shiftleft,
)
from pyspark.sql.types import BooleanType, IntegerType, LongType

from tapeline.functions.prices import from_ticks, is_priced_trade, to_ticks
from tapeline.operators.slices import GROUP, SLICE, slice_groups
from tapeline.schema import EVENT_ORDER, SYMBOL_DAY, TIME, schema_of
from tapeline.session import pickle_module_by_value
from tapeline.sources.warehouse import read_table

pickle_module_by_value(__name__)

# Slices are summarized in memory, so a symbol-day with more trades than this is split.
_MAX_ROWS_PER_TASK = 20_000_000

# Bars of up to this many trades are found with vectorized operations over the whole batch.
_SHORT_BAR_LENGTH = 32

_ORDER = (*EVENT_ORDER, "ticks")
_ENDINGS_SCHEMA = (
    f"{GROUP} long, {SLICE} long, row long, low long, high long, finish array<long>"
)
_ENTRY_STATES_SCHEMA = f"{GROUP} long, {SLICE} long, entry array<long>"
_PARTIAL_BARS_SCHEMA = schema_of(
    *SYMBOL_DAY,
    **{SLICE: IntegerType(), "row": IntegerType()},
    start_tm=TIME,
    open=LongType(),
    end_tm=TIME,
    close=LongType(),
    high=LongType(),
    low=LongType(),
    trades=LongType(),
    bar_nb=LongType(),
    ends=BooleanType(),
)


class _BarState(NamedTuple):
    """The number of completed bars and the open bar's prices in ticks (0 if no bar is open)."""

    complete: int = 0
    opening: int = 0
    low: int = 0
    high: int = 0


def _range_threshold(opening: int | np.ndarray, range_bps: int) -> int | np.ndarray:
    """Return ``range_bps`` of the opening price, rounded up to whole ticks."""
    quotient, remainder = divmod(opening, 10_000)
    return quotient * range_bps - (-remainder * range_bps // 10_000)


def _short_bar_lengths(prices: np.ndarray, range_bps: int) -> bytes:
    """Return the length of the bar that would open at each trade.

    The length is 0 if the bar does not close within ``_SHORT_BAR_LENGTH`` trades.
    """
    target = _range_threshold(prices, range_bps)
    lengths = np.zeros(len(prices), np.uint8)
    lows = highs = prices
    for shift in range(1, min(_SHORT_BAR_LENGTH, len(prices))):
        lows = np.minimum(lows[:-1], prices[shift:])
        highs = np.maximum(highs[:-1], prices[shift:])
        lengths[:-shift][
            (lengths[:-shift] == 0) & (highs - lows >= target[:-shift])
        ] = (shift + 1)
    return lengths.tobytes()


def _advance_bar(
    state: _BarState, prices: np.ndarray, range_bps: int
) -> tuple[_BarState, int]:
    """Advance until the bar closes or ``prices`` ends; return the state and rows consumed."""
    complete, opening, low, high = state
    if not opening:
        opening = low = high = int(prices[0])
    # Doubling the chunk size keeps the cost of a bar linear in its own length.
    target = _range_threshold(opening, range_bps)
    offset = 0
    chunk_size = 64
    while offset < len(prices):
        chunk = prices[offset : offset + chunk_size]
        lows = np.minimum.accumulate(np.minimum(chunk, low))
        highs = np.maximum.accumulate(np.maximum(chunk, high))
        low, high = int(lows[-1]), int(highs[-1])
        if high - low >= target:
            return (
                _BarState(complete + 1),
                offset + int((highs - lows).searchsorted(target)) + 1,
            )
        offset = offset + len(chunk)
        chunk_size = 2 * chunk_size
    return _BarState(complete, opening, low, high), offset


def _find_candidate_endings(trades: pa.Table, range_bps: int) -> pa.Table:
    """Find the rows of a slice where a carried-over bar could end, and the final state for each.

    Row -1 is a sentinel for entering the slice with no open bar.
    """
    ordered = trades.sort_by(
        [(name, "ascending") for name in _ORDER], null_placement="at_start"
    )
    prices = ordered["ticks"].to_numpy()
    memo = {len(prices): _BarState()}
    short_lengths = _short_bar_lengths(prices, range_bps)

    def scan_from(start: int) -> _BarState:
        """Return the slice's final state if a bar opens at ``start``, memoized by bar start."""
        path, pos = [], start
        while pos not in memo:
            state = _BarState(complete=1)
            consumed = short_lengths[pos]
            if not consumed:
                state, consumed = _advance_bar(_BarState(), prices[pos:], range_bps)
            path.append((pos, state, pos + consumed))
            pos += consumed
        for pos, state, next_pos in reversed(path):
            tail = memo[next_pos]
            memo[pos] = (
                tail._replace(complete=tail.complete + 1) if state.complete else state
            )
        return memo[start]

    lows = np.minimum.accumulate(prices)
    highs = np.maximum.accumulate(prices)
    endings = [{"row": -1, "low": 0, "high": 0, "finish": list(scan_from(0))}]
    for row in np.flatnonzero(np.diff(highs - lows, prepend=-1)).tolist():
        low, high = int(lows[row]), int(highs[row])
        endings.append(
            {"row": row, "low": low, "high": high, "finish": list(scan_from(row + 1))}
        )
        # A range this wide closes any bar, regardless of its opening price.
        if high - low >= _range_threshold(high, range_bps):
            break
    slice_key = trades.select([GROUP, SLICE]).slice(0, 1).to_pylist()[0]
    return pa.Table.from_pylist([slice_key | ending for ending in endings])


def _state_after_slice(
    bar: _BarState, endings: Iterator[dict], range_bps: int
) -> _BarState:
    """Return a slice's final state, given its entry state ``bar`` and its sorted ``endings``."""

    def resolve_final_state(ending: dict, complete: int) -> _BarState:
        tail = _BarState(*ending["finish"])
        return tail._replace(complete=complete + tail.complete)

    without_carried_bar = next(endings)
    if not bar.opening:
        return resolve_final_state(without_carried_bar, bar.complete)
    for ending in endings:
        bar = bar._replace(
            low=min(bar.low, ending["low"]), high=max(bar.high, ending["high"])
        )
        if bar.high - bar.low >= _range_threshold(bar.opening, range_bps):
            return resolve_final_state(ending, bar.complete + 1)
    return bar


def _propagate_entry_states(
    batches: Iterator[pa.RecordBatch], range_bps: int
) -> Iterator[pa.RecordBatch]:
    """Stream batches of sorted candidate endings and yield the entry state of each slice."""
    endings = (ending for batch in batches for ending in batch.to_pylist())
    for group_id, group_endings in groupby(endings, key=itemgetter(GROUP)):
        entry_states, state = [], _BarState()
        for slice_id, slice_endings in groupby(group_endings, key=itemgetter(SLICE)):
            entry_states.append(
                {GROUP: group_id, SLICE: slice_id, "entry": list(state)}
            )
            state = _state_after_slice(state, slice_endings, range_bps)
        yield pa.RecordBatch.from_pylist(entry_states)


def _build_partial_bars(
    batches: Iterator[pa.RecordBatch], range_bps: int
) -> Iterator[pa.RecordBatch]:
    """Scan sorted slices and yield partial aggregates, one row per bar, slice and batch."""
    state = _BarState()
    for batch in batches:
        prices = batch["ticks"].to_numpy()
        row_numbers = batch["row"].to_numpy()
        short_lengths = _short_bar_lengths(prices, range_bps)
        pos = 0
        starts = []
        bar_numbers = []
        closed_flags = []
        for boundary in [*np.flatnonzero(row_numbers == 1).tolist(), len(prices)]:
            while pos < boundary:
                if row_numbers[pos] == 1:
                    state = _BarState(*(batch["entry"][pos].as_py() or ()))
                starts.append(pos)
                bar_numbers.append(state.complete + 1)
                if not state.opening and 0 < short_lengths[pos] <= boundary - pos:
                    state = _BarState(state.complete + 1)
                    consumed = short_lengths[pos]
                else:
                    state, consumed = _advance_bar(
                        state, prices[pos:boundary], range_bps
                    )
                closed_flags.append(not state.opening)
                pos += consumed
        sizes = np.diff(starts, append=len(prices))
        first = batch.select([*SYMBOL_DAY, SLICE, "row", "event_tm", "ticks"]).take(
            starts
        )
        last = batch.select(["event_tm", "ticks"]).take(starts + sizes - 1)
        extremes = np.maximum.reduceat(prices, starts), np.minimum.reduceat(
            prices, starts
        )
        columns = [
            *first.columns,
            *last.columns,
            *extremes,
            sizes,
            bar_numbers,
            closed_flags,
        ]
        yield pa.record_batch(columns, names=_PARTIAL_BARS_SCHEMA.names)


def range_bars(trades: DataFrame, range_bps: int = 100) -> DataFrame:
    """Build bars per symbol-day that close once high minus low reaches ``range_bps`` of the open.

    The trade that reaches the threshold closes its bar, and the next one opens a new bar. Only a
    day's last bar can have ``complete`` false.
    """
    priced = trades.filter(is_priced_trade()).withColumn("ticks", to_ticks("trade_pr"))
    prices = priced.select(*SYMBOL_DAY, *_ORDER)
    sliced, has_splits = slice_groups(
        prices, SYMBOL_DAY, _ORDER, max_share=_MAX_ROWS_PER_TASK
    )
    slice_window = Window.partitionBy(*SYMBOL_DAY, SLICE).orderBy(*_ORDER)
    numbered = sliced.withColumn("row", row_number().over(slice_window))
    if has_splits:
        entry_states = (
            sliced.filter(col(GROUP).isNotNull())
            .select(GROUP, SLICE, *_ORDER)
            .groupBy(GROUP, SLICE)
            .applyInArrow(
                lambda table: _find_candidate_endings(table, range_bps), _ENDINGS_SCHEMA
            )
            .repartition(GROUP)
            .sortWithinPartitions(GROUP, SLICE, "row")
            .mapInArrow(
                partial(_propagate_entry_states, range_bps=range_bps),
                _ENTRY_STATES_SCHEMA,
            )
        )
        # Safe to broadcast: one row per slice, and the slice count is bounded at any data size.
        with_state = numbered.join(broadcast(entry_states), [GROUP, SLICE], "left")
    else:
        with_state = numbered.withColumn("entry", lit(None).cast("array<long>"))

    partial_bars = with_state.sortWithinPartitions(
        *SYMBOL_DAY, SLICE, *_ORDER
    ).mapInArrow(
        partial(_build_partial_bars, range_bps=range_bps), _PARTIAL_BARS_SCHEMA
    )
    position = shiftleft(col(SLICE).cast("long"), 32) + col("row")
    return partial_bars.groupBy(*SYMBOL_DAY, "bar_nb").agg(
        F.min("start_tm").alias("start_tm"),
        F.max("end_tm").alias("end_tm"),
        from_ticks(min_by("open", position)).alias("open_pr"),
        from_ticks(F.max("high")).alias("high_pr"),
        from_ticks(F.min("low")).alias("low_pr"),
        from_ticks(max_by("close", position)).alias("close_pr"),
        F.sum("trades").alias("trade_count"),
        bool_or("ends").alias("complete"),
    )


def price_range_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return range bars per symbol and day, with a threshold of 1% of each bar's open."""
    return range_bars(read_table(spark, data_dir, "trades"))
