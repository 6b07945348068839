"""Cluster symbols by the intraday distribution of their quote activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    avg,
    col,
    count_if,
    get,
    lit,
    sqrt,
    transform,
    zip_with,
)

from tapeline.functions.clock import (
    DAY,
    HALF_HOUR,
    SESSION_CLOSE,
    SESSION_OPEN,
    time_bucket_index,
)
from tapeline.sources.scratch import materialize
from tapeline.sources.warehouse import read_table

_SESSION_SLOTS = range(SESSION_OPEN // HALF_HOUR, SESSION_CLOSE // HALF_HOUR)

# Run k-means to full convergence, so that every symbol is assigned to its nearest centroid.
_TOLERANCE = 1e-12
_MAX_ITERATIONS = 10_000

# An initialization can leave a cluster empty, in which case the next seed is tried.
_SEEDS = range(20)


def activity_profiles(quotes: DataFrame, min_quotes: int = 50) -> DataFrame:
    """Compute each symbol's session ``quote_count`` and ``profile``, its fraction per half-hour."""
    slot = col("slot")
    slot_counts = array(
        *(count_if(slot == slot_index) for slot_index in _SESSION_SLOTS)
    )
    return (
        quotes.withColumn(
            "slot", time_bucket_index("event_tm", HALF_HOUR) % (DAY // HALF_HOUR)
        )
        .filter(slot.between(_SESSION_SLOTS[0], _SESSION_SLOTS[-1]))
        .groupBy("symbol")
        .agg(F.count("*").alias("quote_count"), slot_counts.alias("profile"))
        .filter(col("quote_count") >= min_quotes)
        .withColumn(
            "profile", transform("profile", lambda count: count / col("quote_count"))
        )
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each symbol's k-means ``cluster`` and Euclidean ``distance`` from its centroid.

    Clusters are numbered from 1, ordered by their minimum symbol. There are fewer than
    ``num_clusters`` only if there are fewer distinct profiles.
    """
    features_df = materialize(profiles).withColumn(
        "features", array_to_vector("profile")
    )
    num_clusters = min(num_clusters, features_df.select("profile").distinct().count())
    mean_profile = array(*(avg(get("profile", i)) for i in range(len(_SESSION_SLOTS))))
    for seed in _SEEDS:
        if num_clusters > 1:
            k_means = KMeans(
                k=num_clusters, seed=seed, tol=_TOLERANCE, maxIter=_MAX_ITERATIONS
            )
            assignments = k_means.fit(features_df).transform(features_df)
        else:
            assignments = features_df.withColumn("prediction", lit(0))
        cluster_rows = (
            assignments.groupBy("prediction")
            .agg(F.min("symbol"), mean_profile)
            .collect()
        )
        if len(cluster_rows) == num_clusters:
            break
    else:
        raise RuntimeError(
            f"k-means left one of {num_clusters} clusters empty from every start."
        )

    cluster_rows.sort(key=lambda cluster: cluster[1])
    labels = lit([cluster[0] for cluster in cluster_rows]).cast("array<int>")
    cluster_id = array_position(labels, col("prediction")).cast("int")
    centroids = lit([cluster[2] for cluster in cluster_rows]).cast(
        "array<array<double>>"
    )
    diffs = zip_with(
        "profile", get(centroids, cluster_id - 1), lambda x, mean: x - mean
    )
    distance = sqrt(aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff))
    return assignments.select(
        "symbol", "quote_count", cluster_id.alias("cluster"), distance.alias("distance")
    )


def activity_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into four clusters with similar intraday quote activity."""
    return cluster_profiles(activity_profiles(read_table(spark, data_dir, "quotes")))
