"""Test physical plan properties that determine job performance on a large cluster."""

import re
from datetime import timedelta

import pytest

from tapeline import plans
from tapeline.jobs.end_of_day import filter_publishable
from tapeline.operators.rolling import with_moving_average
from tapeline.operators.versions import latest_versions
from tapeline.plans.liquidity.executions import classify_trades
from tapeline.plans.tape.enrichment import analytical_quotes
from tapeline.schema import TRADE
from tapeline.sources.warehouse import read_market, read_table
from tests.support import (
    DAY,
    SMALL_SPLITS_CONF,
    at,
    explain_plan,
    quote,
    override_spark_conf,
    trade,
    write_tables,
)

# Methods whose bytecode exceeds this many bytes are interpreted and never JIT-compiled by the JVM.
JIT_METHOD_SIZE_LIMIT = 8000


def test_analytical_quotes_shuffles_quotes_once_without_joins(spark, sample_dir):
    plan = explain_plan(analytical_quotes(*read_market(spark, sample_dir)), "formatted")
    shuffles = re.findall(r"\) Exchange\nInput.*", plan)
    assert sum("bid_pr" in columns for columns in shuffles) == 1
    assert "Join" not in plan


def test_analytical_quotes_window_does_not_shuffle_duplicate_columns(spark, sample_dir):
    plan = explain_plan(analytical_quotes(*read_market(spark, sample_dir)), "formatted")
    (quote_shuffle,) = re.findall(r"\) Exchange\nInput.*bid_pr.*", plan)
    # Spark projects window function arguments before the shuffle, aliased as _w0, _w1, etc.
    assert not re.search(r"\b_w\d+#", quote_shuffle)
    assert len(re.findall(r"\) Window\nInput.*bid_pr", plan)) == 1


@pytest.mark.parametrize(
    ("compute", "scans"), [(classify_trades, 3), (analytical_quotes, 4)]
)
def test_splitting_skewed_symbol_adds_no_file_scans(spark, tmp_path, compute, scans):
    times = [at("10:00:00") + timedelta(seconds=second) for second in range(3000)]
    trades = [trade(time, 1) for time in times[::2]]
    data_dir = write_tables(
        tmp_path, trades=trades, quotes=[quote(t, 1, 2) for t in times[1::2]]
    )
    with override_spark_conf(spark, SMALL_SPLITS_CONF):
        result_df = compute(*read_market(spark, data_dir))
        assert result_df.toArrow().num_rows == 1500
    final_plan = explain_plan(result_df).split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final_plan
    assert final_plan.count("FileScan") <= scans


def test_feed_lines_are_shuffled_as_digests(spark, sample_dir):
    plan = explain_plan(plans.feed_file_quality(spark, sample_dir), "formatted")
    hash_shuffles = re.findall(
        r"\) Exchange\nInput.*\nArguments: hashpartitioning", plan
    )
    assert hash_shuffles
    assert not any("raw_line" in columns for columns in hash_shuffles)


def test_load_prunes_partitions_and_deduplicates_before_shuffle(
    spark, warehouse, sample_dir
):
    staged_df = read_table(spark, sample_dir, "staged_events")
    warehouse.staged.overwrite(staged_df, folders=["partition"])
    plan = explain_plan(
        latest_versions(filter_publishable(warehouse.staged.read(), TRADE), TRADE),
        "formatted",
    )
    assert re.search(r"PartitionFilters: .*\(partition#\d+ = T\)", plan)
    assert "bid_pr" not in plan
    assert re.search(r"row_number\(\), 1, Partial", plan)


def test_price_filters_are_pushed_down(spark, sample_dir):
    plan = explain_plan(plans.ohlc_bars(spark, sample_dir), "formatted")
    assert re.search(r"PushedFilters: .*GreaterThan\(trade_pr,0", plan)
    assert "arrival_tm" not in plan


def test_feed_parsing_uses_no_python_udfs_or_shuffles(spark, sample_dir):
    assert not re.search(
        "Python|Exchange ", explain_plan(plans.normalize_feeds(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "report",
    [
        plans.cross_feed_conflicts,
        plans.repair_bad_lines,
        plans.moving_average_crossovers,
        plans.price_spike_alerts,
        plans.execution_spreads,
    ],
)
def test_generated_methods_stay_below_jit_size_limit(spark, sample_dir, report):
    with override_spark_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        code = explain_plan(report(spark, sample_dir), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        < JIT_METHOD_SIZE_LIMIT
    )


def test_moving_average_uses_skew_join_for_hot_key(spark):
    trades_df = spark.range(0, 300_000, numPartitions=16).selectExpr(
        f"'{DAY}' AS trade_dt",
        "if(id % 3 = 0, 'hot', string(id % 1000)) AS symbol",
        f"TIMESTAMP_NTZ '{DAY} 09:30:00' + id * INTERVAL 1 MICROSECOND AS event_tm",
        "CAST(hash(id) AS DECIMAL(18, 4)) AS trade_pr",
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
    }
    with override_spark_conf(spark, skew_join_conf):
        averages_df = with_moving_average(trades_df)
        assert averages_df.toArrow().num_rows == 300_000
        assert "skew=true" in explain_plan(averages_df)
