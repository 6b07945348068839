"""Corpus readers and Spark utilities shared across operators."""

import os
from collections.abc import Callable
from itertools import accumulate
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from tapeline.operators.salting import HotKeys
from tapeline.sources.scratch import materialize, scratch_folder, scratch_scope

Built = TypeVar("Built")

MAX_BROADCAST_SETTING = "spark.tapeline.llm.maxBroadcastValues"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning if it has too few splits to use all cores."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    partition_ids = documents.select(spark_partition_id()).distinct()
    if (
        2 * len(documents.inputFiles()) <= parallelism
        and 2 * partition_ids.count() <= parallelism
    ):
        return documents.repartition(parallelism, "doc_id")
    return documents


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``benchmark`` table of test items that must be excluded from training data."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def vocabulary_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


def document_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def text_hash() -> Column:
    """Return a hash of ``text`` to distinguish rows with a duplicate or null ``doc_id``."""
    return xxhash64("text").alias("text_hash")


def document_join_condition(documents: DataFrame, results: DataFrame) -> Column:
    """Build the condition joining documents to materialized results by ``doc_id`` and text hash."""
    hash_matches = xxhash64(documents["text"]) == results["text_hash"]
    return documents["doc_id"].eqNullSafe(results["doc_id"]) & hash_matches


def _max_broadcast_values(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_BROADCAST_SETTING, "500000"))


def _is_broadcastable(df: DataFrame, values_per_row: Column | None = None) -> bool:
    row_size = lit(len(df.columns)) if values_per_row is None else values_per_row
    n_values = df.agg(F.sum(row_size)).first()[0] or 0
    return n_values <= _max_broadcast_values(df.sparkSession)


def broadcast_if_small(
    df: DataFrame, values_per_row: Column | None = None
) -> DataFrame:
    """Add a broadcast hint to a materialized table if its value count is within the limit.

    Pass ``values_per_row`` if any column has a variable width. Larger tables fall back to a plain
    shuffle join, so use :func:`skew_aware_join` instead if the join key may be skewed.
    """
    return broadcast(df) if _is_broadcastable(df, values_per_row) else df


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a materialized lookup table on a ``join_key`` that may be skewed in ``df``.

    A small lookup table is broadcast. Otherwise this uses a shuffle join with hot keys salted by
    ``spread_by``. Pass precomputed per-key row ``counts`` to avoid an extra pass over ``df``.
    """
    if _is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), join_key, how)
    counts = df.groupBy(join_key).count() if counts is None else counts
    return HotKeys(counts).join(df, lookup_df, join_key, spread_by, how)


def split_by_match(
    df: DataFrame, join_key: Column, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match the materialized table ``keys`` and rows that cannot.

    Only the first DataFrame needs to be joined, so the second avoids a shuffle. ``join_key`` is a
    struct whose field types match the columns of ``keys``. Matching is null-safe.

    Uses a Bloom filter that sets two bits in one 64-bit word per key. The filter never exceeds the
    broadcast limit: additional keys only raise the false positive rate.
    """
    n_words = max(
        min(keys.count() // 4, _max_broadcast_values(keys.sparkSession) // 2), 1
    )

    def get_index_and_mask(value: Column) -> tuple[Column, Column]:
        key_hash = xxhash64(value)
        one = lit(1).cast("long")
        positions = (
            shiftrightunsigned(key_hash, shift).cast("int") % 64 for shift in (52, 58)
        )
        first_bit, second_bit = (
            call_function("shiftleft", one, pos) for pos in positions
        )
        return pmod(key_hash, lit(n_words)), first_bit.bitwiseOR(second_bit)

    word_index, mask = get_index_and_mask(struct(*keys.columns))
    bloom_df = materialize(
        keys.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))
    )
    word_index, mask = get_index_and_mask(join_key)
    probed = df.join(broadcast(bloom_df), word_index == bloom_df["word"], "left")
    may_match = bloom_df["bits"].bitwiseAND(mask).eqNullSafe(mask)
    bloom_cols = bloom_df["word"], bloom_df["bits"]
    return probed.filter(may_match).drop(*bloom_cols), probed.filter(~may_match).drop(
        *bloom_cols
    )


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and clean up its intermediate scratch tables."""
    path = f"{scratch_folder(spark, 'result')}/rows"
    with scratch_scope():
        result_df = compute()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


def compute_partition_offsets(
    df: DataFrame, partition_col: str, size_col: str
) -> dict[int, int]:
    """Map each partition id to the sum of ``size_col`` over all preceding partitions."""
    totals = dict(sorted(df.groupBy(partition_col).agg(F.sum(size_col)).collect()))
    return dict(zip(totals, accumulate(totals.values(), initial=0)))


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Return a getter for use in tasks that caches ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so they must be plain values of bounded size.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create
