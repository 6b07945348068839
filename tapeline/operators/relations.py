"""Union, join and partitioning helpers shared across the library."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import StructType


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    No join hint is set; Spark broadcasts ``right`` if it is small enough. Otherwise null-safe keys
    force a dedicated shuffle on each side, which lets adaptive query execution split a hot key.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def shared_shuffle(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` so that all consumers in a query reuse the same shuffle files.

    Spark reuses an exchange only if its child plans are identical, but predicate pushdown and
    column pruning make them differ per consumer. An always-true filter blocks both, because it
    references every column and is nondeterministic, so the optimizer cannot move it.
    """
    return df.repartition(*keys).filter(
        (spark_partition_id() >= 0) | (F.hash("*") == 0)
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores only if it has too few splits to use them."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
