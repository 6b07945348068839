"""Operator tests: correctness against hand-computed results and handling of skewed keys."""

import random
from decimal import Decimal
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, count, count_distinct, lit

from tapeline.functions.clock import (
    parse_trade_date,
    time_bucket_index,
    time_bucket_start,
)
from tapeline.functions.prices import mean_price
from tapeline.operators.asof import asof_join
from tapeline.operators.components import component_roots
from tapeline.operators.rolling import with_moving_average
from tapeline.operators.scan import (
    Lead,
    GroupSum,
    ForwardFill,
    Lag,
    RunningMax,
    RunningSum,
    scan,
)
from tapeline.operators.slices import SLICE, slice_groups
from tapeline.operators.versions import latest_versions
from tapeline.plans.comovement.peers import find_top_peers
from tapeline.schema import TRADE
from tests.support import at, create_table_df, price, trade, values


def test_sliced_scan_matches_python_reference(spark, split_finely):
    rng = random.Random(1)
    keys = rng.choices(["hot", None, "cold"], weights=[6, 3, 1], k=600)
    rows = [
        (key, position, rng.choice([None] * 40 + [1, 5, -3]))
        for position, key in enumerate(keys)
    ]
    scanned_df = scan(
        spark.createDataFrame(rows, "key string, place int, value int"),
        ["key"],
        ["place"],
        number=RunningSum(lit(1)),
        size=GroupSum(lit(1)),
        high=RunningMax("value"),
        known=ForwardFill("value"),
        before=Lag("place"),
        after=Lead("place"),
    )

    expected = set()
    for key in set(keys):
        group = [row for row in rows if row[0] == key]
        positions = [None, *(position for _, position, _ in group), None]
        for row_number, row in enumerate(group, start=1):
            seen = [
                value for _, _, value in group[:row_number] if value is not None
            ] or [None]
            neighbours = positions[row_number - 1], positions[row_number + 1]
            expected.add(
                (*row, row_number, len(group), max(seen), seen[-1], *neighbours)
            )
    assert set(values(scanned_df)) == expected


@pytest.mark.parametrize(
    "hot_order",
    [("id", "0"), ("0", "id"), ("NULL", "id"), ("0", "0")],
    ids=["all_day", "one_instant", "no_time", "exact_copies"],
)
def test_slices_are_smaller_than_average_shuffle_partition(spark, hot_order):
    num_rows = 600_000
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df = spark.range(num_rows).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key",
        f"if(id % 3 = 0, {hot_order[0]}, id) AS time",
        f"if(id % 3 = 0, {hot_order[1]}, id) AS seq",
    )
    sliced_df, was_split = slice_groups(df, ["key"], ["time", "seq"])
    slice_sizes = values(sliced_df.groupBy("key", SLICE).count(), "count")
    assert was_split
    assert sum(slice_sizes) == num_rows
    assert max(slice_sizes) < num_rows / num_partitions


def test_only_rows_with_skewed_timestamp_are_materialized(spark):
    df = spark.range(600_000).selectExpr(
        "if(id % 2 = 0, -1, id % 1000) AS key", "if(id % 4 < 2, NULL, id) AS time", "id"
    )
    sliced_df = slice_groups(df, ["key"], ["time"]).rows
    materialized_df = spark.read.parquet(*sliced_df.inputFiles())
    assert values(materialized_df.groupBy("key", "time").count()) == [
        (-1, None, 150_000)
    ]
    assert sliced_df.agg(count("*"), count_distinct("id")).first() == (600_000, 600_000)


def test_balanced_groups_are_not_split(spark):
    df = spark.range(600_000).selectExpr("id % 1000 AS key", "id")
    assert not slice_groups(df, ["key"], ["id"]).any_cut


@pytest.mark.parametrize(
    ("strict", "matches"), [(False, [None, 3, 3, 9]), (True, [None, 1, 3, 9])]
)
def test_asof_join(spark, strict, matches):
    history = [
        ("a", 10, 1),
        ("a", 20, 3),
        ("a", 20, 2),
        ("a", 25, None),
        ("b", 0, 7),
        (None, 0, 9),
    ]
    joined_df = asof_join(
        spark.createDataFrame(
            [("a", 5), ("a", 20), ("a", 30), (None, 40)], "key string, time int"
        ),
        spark.createDataFrame(history, "key string, time int, value int"),
        ["key"],
        ["time"],
        tiebreak=["value"],
        strict=strict,
        match=col("value"),
    )
    assert [match for _, match in values(joined_df, "time", "match")] == matches


def test_moving_average_spans_whole_seconds_and_all_exchanges(spark):
    trades = [
        trade("09:30:00.9", 10, seq=1),
        trade("09:30:00.1", 20, seq=2, exchange="Y"),
        trade(None, 99, seq=3),
        trade("10:00:00.95", 40, seq=4),
        trade("10:00:01", 60, seq=5),
        trade("10:00:01", None, seq=6),
        trade("10:00:01", None, seq=7, symbol="BBB"),
    ]
    moving_avg_df = with_moving_average(create_table_df(spark, "trades", trades))
    expected = [15, 15, 99, Decimal("23.33333333"), 50, 50, None]
    assert [
        mean for _, mean in values(moving_avg_df, "event_seq_nb", "mov_avg_pr")
    ] == expected


def test_deduplication_keeps_latest_arrival_and_breaks_ties_by_highest_price(spark):
    versions = [
        trade("10:00:00", 9, seq=1, arrival="10:00:01"),
        trade("10:00:00", 1, seq=1, arrival="10:00:02"),
        trade("10:00:00", 99, seq=1, arrival=None),
        trade(None, None, seq=2, arrival="10:00:01"),
        trade(None, -2, seq=2, arrival="10:00:01"),
    ]
    latest_df = latest_versions(create_table_df(spark, "trades", versions), TRADE)
    assert values(latest_df, "event_seq_nb", "trade_pr") == [(1, 1), (2, -2)]


def test_mean_price_rounds_half_up_without_double_rounding(spark):
    cases = [
        (price("0.0001"), 20_000, Decimal("0.00000001")),
        (price("-0.0001"), 20_000, Decimal("-0.00000001")),
        (price("0.0001"), 20_001, Decimal(0)),
        (price(2 * 10**22), 3 * 10**9, Decimal("6666666666666.66666667")),
        (price(5), 0, None),
    ]
    df = spark.createDataFrame(
        cases, "total decimal(38,4), count long, expected decimal(22,8)"
    )
    for mean, expected in values(
        df, mean_price(col("total"), col("count")), "expected"
    ):
        assert mean == expected


def test_time_buckets_floor_pre_epoch_times_and_ignore_daylight_saving(spark):
    times = [at("23:59:59.999999", "1969-12-31"), at("02:34:56", "2024-03-10")]
    df = create_table_df(spark, "trades", [trade(time, 1) for time in times])
    bucket_starts = values(
        df, time_bucket_start(time_bucket_index("event_tm", 300), 300)
    )
    assert bucket_starts == [at("23:55:00", "1969-12-31"), at("02:30:00", "2024-03-10")]


def test_parse_trade_date_accepts_only_valid_dates_in_exact_format(spark):
    date_strings = [
        "2024-02-29",
        "2023-02-29",
        "2024-3-1",
        "20240301",
        "2024-03-01 ",
        "2024-03-01\n",
        "",
    ]
    df = spark.createDataFrame([(text,) for text in date_strings], "trade_dt string")
    assert values(df.where(parse_trade_date().isNotNull()), "trade_dt") == [
        "2024-02-29"
    ]


def test_connected_components_of_long_shuffled_chains(spark):
    nodes = random.Random(2).sample(range(120), 120)
    chains = [nodes[:100], nodes[100:118], nodes[118:]]
    edges = [edge for chain in chains for edge in pairwise(chain)] + [(5, 5)]
    roots_df = component_roots(spark.createDataFrame(edges * 2, "one int, other int"))
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert values(roots_df) == sorted(expected)


def test_outlier_outside_overlapping_slots_does_not_affect_correlation(spark):
    trend = [slot * 1e-9 for slot in range(12)]
    returns_by_symbol = {
        "flat": [0.1] * 12 + [5.0],
        "spiked": [*trend, None, 5.0],
        "plain": trend[::-1],
    }
    rows = [
        (symbol, *entry)
        for symbol, returns in returns_by_symbol.items()
        for entry in enumerate(returns)
    ]
    peers_df = find_top_peers(
        spark.createDataFrame(rows, ["symbol", "slot", "value"]).dropna()
    )
    assert values(peers_df, "symbol", "peer", "correlation") == [
        ("plain", "spiked", pytest.approx(-1)),
        ("spiked", "plain", pytest.approx(-1)),
    ]


def test_tiled_correlations_match_pandas(spark, split_finely):
    rng = np.random.default_rng(3)
    wide_pdf = pd.DataFrame(rng.normal(size=(30, 10)), columns=list("abcdefghij"))
    wide_pdf["j"] = 0.25
    wide_pdf = wide_pdf.mask(rng.random(wide_pdf.shape) < 0.3)
    long_pdf = (
        wide_pdf.rename_axis(index="slot")
        .reset_index()
        .melt("slot", var_name="symbol")
        .dropna()
    )
    peers_df = find_top_peers(spark.createDataFrame(long_pdf), places=3)

    expected = wide_pdf.drop(columns="j").corr(min_periods=12)
    actual = values(peers_df, "symbol", "place", "peer", "correlation")
    assert {row[0] for row in actual} == set(expected.index)
    for symbol, rows in groupby(actual, key=lambda row: row[0]):
        top_peers = expected[symbol].drop(symbol).dropna().nlargest(3)
        assert [row[2:] for row in rows] == [
            (peer, pytest.approx(r)) for peer, r in top_peers.items()
        ]
