"""Test that salted joins match unsalted joins and distribute hot keys across tasks."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from tapeline.operators.components import component_roots
from tapeline.operators.salting import HotKeys
from tests.support import override_spark_conf, values

SHUFFLE_JOIN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "60",
}


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = random.Random(1).choices(
        ["hot", "unmatched", None, "cold"], [9, 6, 6, 1], k=200
    )
    rows = [(key, index // 2 or None) for index, key in enumerate(keys)]
    rows = spark.createDataFrame(rows, "key string, place int")
    lookup_rows = [
        ("hot", 1),
        ("hot", 1),
        ("hot", 2),
        ("cold", 3),
        (None, 4),
        ("unused", 5),
    ]
    lookup_df = spark.createDataFrame(lookup_rows, "key string, value int")
    joined_df = HotKeys(rows.groupBy("key").count()).join(
        rows, lookup_df, "key", "place", how
    )
    assert joined_df.columns == rows.join(lookup_df, "key", how).columns
    assert values(joined_df) == values(rows.join(lookup_df, "key", how))


def test_salting_distributes_hot_key_without_aqe(spark):
    skewed_df = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    lookup_df = spark.range(30_000).selectExpr("id AS key", "-id AS value")
    with override_spark_conf(spark, SHUFFLE_JOIN_CONF):
        joined_df = HotKeys(skewed_df.groupBy("key").count()).join(
            skewed_df, lookup_df, "key", "id"
        )
        partition_sizes = values(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 3_000


def test_salted_join_accepts_empty_counts_and_rejects_full_join(spark):
    df = spark.range(3).selectExpr("id AS key", "id")
    empty_hot_keys = HotKeys(df.limit(0).groupBy("key").count())
    assert values(empty_hot_keys.join(df, df.select("key"), "key", "id"), "id") == [
        0,
        1,
        2,
    ]
    with pytest.raises(ValueError, match="full join"):
        empty_hot_keys.join(df, df.select("key"), "key", "id", "full")


def test_connected_components_with_low_middle_and_high_hub_ids(spark):
    edges_df = spark.range(3000).selectExpr(
        "id", "array(0, 1501, 2999)[int(id % 3)] AS hub"
    )
    assert values(component_roots(edges_df)) == [
        (node, node % 3) for node in range(3, 3000)
    ]
