"""Pairs and groups of symbols with correlated returns, computed over all symbol pairs."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, row_number

from tapeline.operators.components import component_roots
from tapeline.operators.correlation import CorrelationTile, reduce_correlations
from tapeline.operators.relations import null_safe_join
from tapeline.plans.comovement.returns import MIN_RETURNS, collect_series, read_returns
from tapeline.session import pickle_module_by_value
from tapeline.sources.scratch import materialize

pickle_module_by_value(__name__)

_PEERS_SCHEMA = (
    "symbol string, peer string, correlation double, shared_count long, score double"
)
_LINKS_SCHEMA = "symbol string, anchor string, links long"

# Round correlations before ranking so that floating-point noise does not break ties.
_RANKING_DECIMALS = 9


def _reduce_pairs(
    returns: DataFrame,
    reduce_tile: Callable[[CorrelationTile], pd.DataFrame],
    schema: str,
) -> DataFrame:
    series = materialize(collect_series(returns).withColumnRenamed("symbol", "name"))
    return reduce_correlations(series, reduce_tile, schema, MIN_RETURNS)


def _top_peers_in_tile(tile: CorrelationTile, places: int) -> pd.DataFrame:
    """Return each symbol's top peers in a tile, as candidates for its global top peers."""
    scores = np.round(tile.correlation, _RANKING_DECIMALS)
    top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :places]
    rows = np.repeat(np.arange(len(top_idx)), top_idx.shape[1])
    columns = top_idx.ravel()
    peers = {
        "symbol": tile.names[rows],
        "peer": tile.peers[columns],
        "correlation": tile.correlation[rows, columns],
        "shared_count": tile.shared[rows, columns],
        "score": scores[rows, columns],
    }
    return pd.DataFrame(peers).dropna(subset="score")


def _links_in_tile(tile: CorrelationTile, threshold: float) -> pd.DataFrame:
    """Count each symbol's edges and collapse them to one edge to its component's minimum symbol."""
    adjacency = tile.correlation >= threshold
    symbols = np.union1d(tile.names, tile.peers)
    name_nodes = symbols.searchsorted(tile.names)
    peer_nodes = symbols.searchsorted(tile.peers)
    rows, columns = np.nonzero(adjacency)
    endpoints = name_nodes[rows], peer_nodes[columns]
    labels = np.arange(len(symbols))
    while (labels[endpoints[0]] != labels[endpoints[1]]).any():
        for nodes, neighbors in (endpoints, endpoints[::-1]):
            np.minimum.at(labels, nodes, labels[neighbors])
        labels = labels[labels]
    anchors = symbols[labels[name_nodes]]
    return pd.DataFrame(
        {"symbol": tile.names, "anchor": anchors, "links": adjacency.sum(axis=1)}
    )


def find_top_peers(returns: DataFrame, places: int = 5) -> DataFrame:
    """Return each symbol's top ``places`` peers by correlation, breaking ties by name."""
    candidates = _reduce_pairs(
        returns, partial(_top_peers_in_tile, places=places), _PEERS_SCHEMA
    )
    rank_window = Window.partitionBy("symbol").orderBy(desc("score"), "peer")
    return (
        candidates.withColumn("place", row_number().over(rank_window))
        .where(col("place") <= places)
        .select("symbol", "place", "peer", "correlation", "shared_count")
    )


def group_by_comovement(returns: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Group symbols into connected components, linking pairs with correlation >= ``threshold``.

    Each group is labeled with its minimum symbol. An isolated symbol forms its own group.
    """
    reducer = partial(_links_in_tile, threshold=threshold)
    links = materialize(_reduce_pairs(returns, reducer, _LINKS_SCHEMA))
    roots = component_roots(links.select("symbol", "anchor")).toDF(
        "symbol", "group_symbol"
    )
    sizes = roots.groupBy("group_symbol").agg((count("*") + 1).alias("group_size"))
    members = (
        links.groupBy("symbol")
        .agg(F.sum("links").alias("link_count"))
        .join(roots, "symbol", "left")
        .withColumn("group_symbol", coalesce("group_symbol", "symbol"))
    )
    with_sizes = null_safe_join(members, sizes, ["group_symbol"], "left").fillna(
        1, "group_size"
    )
    return with_sizes.select("symbol", "group_symbol", "group_size", "link_count")


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's top five peers by correlation of half-hour returns."""
    return find_top_peers(read_returns(spark, data_dir))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report groups of symbols linked directly or transitively by correlated returns."""
    return group_by_comovement(read_returns(spark, data_dir))
