"""Exact pairwise correlation of many series with missing values, without a row for every pair.

Series are hash-partitioned into blocks. Each pair of blocks is one tile of the correlation matrix,
which a task computes with a few matrix products and immediately reduces to the top peers or links
of each series. Each series is shuffled once per block rather than once per peer.
"""

from collections.abc import Callable
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tapeline.session import pickle_module_by_value

pickle_module_by_value(__name__)

BLOCK_SERIES_SETTING = "spark.tapeline.correlation.seriesPerBlock"
_DEFAULT_BLOCK_SERIES = 1024

# Target maximum cells per block. Longer histories get fewer series per block to stay within it.
_BLOCK_CELLS = 4_000_000

# Recompute a pair if floating-point cancellation leaves less than this share of a sum of squares.
_TRUSTED_SHARE = 1e-4


class CorrelationTile(NamedTuple):
    """Correlations between ``names`` (rows) and ``peers`` (columns), both in ascending order.

    ``correlation`` is NaN for self-pairs and for pairs that do not qualify.
    """

    names: np.ndarray
    peers: np.ndarray
    correlation: np.ndarray
    shared: np.ndarray


def reduce_correlations(
    series: DataFrame,
    reduce_tile: Callable[[CorrelationTile], pd.DataFrame],
    schema: str,
    min_overlap: int,
) -> DataFrame:
    """Apply ``reduce_tile`` to tiles that together cover every ordered pair of series once.

    ``series`` has one row per ``name`` with the arrays ``slots`` and ``values``, and should be
    cheap to read twice. Pearson correlation is computed over each pair's overlapping slots. A pair
    qualifies if it has at least ``min_overlap`` of them and neither series is constant over them.
    """
    spark = series.sparkSession
    cells = series.select("name", explode("slots").alias("slot"))
    n_series, n_slots = cells.agg(*map(approx_count_distinct, ("name", "slot"))).first()
    series_per_block = int(
        spark.conf.get(BLOCK_SERIES_SETTING, str(_DEFAULT_BLOCK_SERIES))
    )
    n_blocks = max(
        1, ceil(n_series / series_per_block), ceil(n_series * n_slots / _BLOCK_CELLS)
    )

    def reduce_block_pair(pair: tuple[int, int], pdf: pd.DataFrame) -> pd.DataFrame:
        reduced = [
            reduce_tile(tile) for tile in _compute_tiles(pdf, *pair, min_overlap)
        ]
        return pd.concat(reduced) if reduced else pd.DataFrame()

    replicated = (
        series.withColumn("block", pmod(xxhash64("name"), lit(n_blocks)))
        .withColumn("partner", explode(sequence(lit(0), lit(n_blocks - 1))))
        .withColumn("lower", least("block", "partner"))
        .withColumn("upper", greatest("block", "partner"))
    )
    # Tiles are small but compute-intensive, so their partitions must not be coalesced by size.
    n_partitions = min(
        n_blocks * (n_blocks + 1) // 2, 4 * spark.sparkContext.defaultParallelism
    )
    pairs = replicated.repartition(n_partitions, "lower", "upper").groupBy(
        "lower", "upper"
    )
    return pairs.applyInPandas(reduce_block_pair, schema)


def _to_matrix(series: pd.DataFrame) -> np.ndarray:
    """Pivot to one row per series and one column per observed slot, with NaN for missing values."""
    slots, columns = np.unique(
        np.concatenate(series["slots"].to_list()), return_inverse=True
    )
    rows = np.repeat(np.arange(len(series)), series["slots"].map(len))
    matrix = np.full((len(series), len(slots)), np.nan)
    matrix[rows, columns] = np.concatenate(series["values"].to_list())
    return matrix


def _compute_tiles(
    series: pd.DataFrame, lower: int, upper: int, min_overlap: int
) -> list[CorrelationTile]:
    """Compute the tile for two blocks and its transpose, or a single tile on the diagonal."""
    series = series.sort_values("name")
    left_mask, right_mask = (
        series["block"].to_numpy() == block for block in (lower, upper)
    )
    if not (left_mask.any() and right_mask.any()):
        return []
    matrix = _to_matrix(series)
    names, peers = (series["name"].to_numpy()[mask] for mask in (left_mask, right_mask))
    correlation, overlap = _correlate(
        matrix[left_mask], matrix[right_mask], min_overlap
    )
    if lower != upper:
        transposed = CorrelationTile(peers, names, correlation.T, overlap.T)
        return [CorrelationTile(names, peers, correlation, overlap), transposed]
    symmetric = np.where(np.tri(len(names), dtype=bool), correlation.T, correlation)
    np.fill_diagonal(symmetric, np.nan)
    return [CorrelationTile(names, peers, symmetric, overlap)]


def _center_rows(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return mean-centered rows and a 0/1 validity mask. Constant rows are treated as missing."""
    has_variance = np.nanmax(block, axis=1) > np.nanmin(block, axis=1)
    is_valid = ~np.isnan(block) & has_variance[:, None]
    return (
        np.where(is_valid, block - np.nanmean(block, axis=1, keepdims=True), 0),
        is_valid * 1.0,
    )


def _correlate(
    left: np.ndarray, right: np.ndarray, min_overlap: int
) -> tuple[np.ndarray, ...]:
    """Return the correlation and overlap count for every pair of ``left`` and ``right`` rows."""
    (x, mask_x), (y, mask_y) = _center_rows(left), _center_rows(right)
    overlap = mask_x @ mask_y.T
    sum_x, sum_y = x @ mask_y.T, mask_x @ y.T
    sum_sq_x = (x * x) @ mask_y.T
    sum_sq_y = mask_x @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / overlap
        sq_dev_y = sum_sq_y - sum_y**2 / overlap
        correlation = (x @ y.T - sum_x * sum_y / overlap) / np.sqrt(sq_dev_x * sq_dev_y)
    correlation[overlap < min_overlap] = np.nan

    unstable = (sq_dev_x <= _TRUSTED_SHARE * sum_sq_x) | (
        sq_dev_y <= _TRUSTED_SHARE * sum_sq_y
    )
    unstable &= overlap >= min_overlap
    for row in np.flatnonzero(unstable.any(axis=1)):
        correlation[row, unstable[row]] = _correlate_pairwise_centered(
            left[row], right[unstable[row]]
        )
    return np.clip(correlation, -1, 1), overlap.astype(np.int64)


def _correlate_pairwise_centered(row: np.ndarray, peers: np.ndarray) -> np.ndarray:
    """Correlate ``row`` with each of ``peers``, centering each pair on its overlapping values."""
    is_missing = np.isnan(row + peers)
    x, y = (
        _center_rows(np.where(is_missing, np.nan, values))[0] for values in (row, peers)
    )
    with np.errstate(invalid="ignore"):
        return (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
