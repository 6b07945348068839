"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014).

The number of iterations is logarithmic in the component size, even for a long chain, and the edge
count never grows. Each step is an aggregation and a join that salts high-degree nodes, so no
node's neighbours are ever collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    nullif,
    posexplode,
)

from tapeline.operators.salting import HotKeys
from tapeline.sources.scratch import materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node of its component.

    ``edges`` is an undirected edge list with two columns of the same orderable type.
    """
    oriented = edges.select(greatest(*edges.columns), least(*edges.columns)).toDF(
        "high", "low"
    )
    graph = materialize(oriented.filter("high != low").distinct())
    while not _is_all_stars(degrees := _degrees(graph)):
        hot_keys = HotKeys(degrees)
        graph = materialize(_small_star(_large_star(graph, hot_keys), hot_keys))
    return graph.select(col("high").alias("node"), col("low").alias("root"))


def _lowest_neighbours(graph: DataFrame) -> DataFrame:
    return graph.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(graph: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _lowest_neighbours(graph).withColumnRenamed("high", "low")
    edges = hot_keys.join(graph, min_neighbours, "low", spread_by="high", how="left")
    return edges.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(graph: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges = hot_keys.join(graph, _lowest_neighbours(graph), "high", spread_by="low")
    new_high = coalesce(nullif("low", "lowest"), "high")
    return edges.select(new_high, "lowest").toDF("high", "low").distinct()


def _degrees(graph: DataFrame) -> DataFrame:
    """Return each ``node``, its degree as ``count``, and whether it ``is_high`` in any edge."""
    nodes = graph.select(posexplode(array("low", "high")).alias("is_high", "node"))
    return nodes.groupBy("node").agg(
        count("*").alias("count"), F.max("is_high").alias("is_high")
    )


def _is_all_stars(degrees: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    return degrees.filter("is_high = 1 AND count > 1").isEmpty()
