"""Tests for the Spark helpers shared by the corpus operators."""

import pytest
from pyspark.sql.functions import struct

from tapeline.llm.corpus import MAX_BROADCAST_SETTING, split_by_match
from tests.llm.naive import with_clashing_columns
from tests.support import override_spark_conf, values

KEYS_SCHEMA = "id long, part int"


@pytest.mark.parametrize(
    ("n_keys", "limit", "most_strays"), [(0, 1000, 0), (200, 1000, 100), (200, 2, 2000)]
)
def test_split_preserves_rows_and_matches_at_any_filter_saturation(
    spark, n_keys, limit, most_strays
):
    pairs = [(None, None), (None, 1), (None, 1), *((i, i % 3) for i in range(2000))]
    df = with_clashing_columns(spark.createDataFrame(pairs, KEYS_SCHEMA), "word bits")
    keys_df = spark.createDataFrame(pairs[:n_keys], KEYS_SCHEMA)
    with override_spark_conf(spark, {MAX_BROADCAST_SETTING: str(limit)}):
        candidates_df, unmatched_df = split_by_match(df, struct("id", "part"), keys_df)
    assert candidates_df.columns == unmatched_df.columns == df.columns
    assert values(candidates_df.union(unmatched_df)) == values(df)
    assert set(values(unmatched_df, "id", "part")).isdisjoint(pairs[:n_keys])
    assert candidates_df.count() <= n_keys + most_strays
