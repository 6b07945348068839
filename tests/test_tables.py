"""Test that tables preserve all rows and date strings, even after retried or interrupted writes."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from tapeline.schema import JOB_STATUS, TRADE
from tapeline.sources.folders import Folder
from tapeline.sources.scratch import materialize, scratch_folder, scratch_scope
from tapeline.sources.tables import (
    DatePartitionedTable,
    HourPartitionedTable,
    SnapshotTable,
)
from tests.support import (
    DAY,
    PREVIOUS_DAY,
    at,
    data_files,
    create_table_df,
    override_spark_conf,
    inject_failure,
    trade,
    values,
)

MALFORMED_DATES = [
    "007",
    "1e3",
    "N/A",
    "",
    " ",
    "a=b%2F",
    "*",
    "é" * 200,
    "__HIVE_DEFAULT_PARTITION__",
]


def create_trades_df(spark, prices_by_date):
    """Create a DataFrame with one trade for each date in ``prices_by_date``."""
    return create_table_df(
        spark,
        "trades",
        [trade(None, price, day=day) for day, price in prices_by_date.items()],
    )


@pytest.fixture
def table(spark, warehouse):
    trades_table = warehouse.events(TRADE)
    trades_table.replace_dates(create_trades_df(spark, {PREVIOUS_DAY: 1, DAY: 2}))
    return trades_table


def test_malformed_trade_dates_round_trip(spark, warehouse):
    trades_table = warehouse.events(TRADE)
    trades_table.replace_dates(
        create_trades_df(spark, dict.fromkeys(MALFORMED_DATES, 1))
    )
    assert values(trades_table.read(), "trade_dt") == sorted(MALFORMED_DATES)
    for day in MALFORMED_DATES:
        assert values(trades_table.read([day]), "trade_dt") == [day]


def test_replace_dates_preserves_other_partitions(spark, table):
    previous_day_files = data_files(table, PREVIOUS_DAY)
    table.replace_dates(create_trades_df(spark, {DAY: 3}))
    assert values(table.read(), "trade_dt", "trade_pr") == [(PREVIOUS_DAY, 1), (DAY, 3)]
    assert data_files(table, PREVIOUS_DAY) == previous_day_files


def test_read_scans_only_requested_partitions(table):
    # Deliberately not a Parquet file.
    Path(table.path, f"trade_dt={PREVIOUS_DAY}", "broken.parquet").write_text("made up")
    assert values(table.read([DAY]), "trade_pr") == [2]
    assert values(table.read(["2030-01-01"])) == []
    assert values(table.read([])) == []


def test_date_filter_prunes_partitions(spark, table):
    table.replace_dates(create_trades_df(spark, {"no date": 3}))
    # Deliberately not a Parquet file.
    Path(table.path, f"trade_dt={PREVIOUS_DAY}", "broken.parquet").write_text("made up")
    assert values(table.read().filter(col("trade_dt") > PREVIOUS_DAY), "trade_pr") == [
        2,
        3,
    ]


def test_unpartitioned_table_is_read_only(spark, warehouse):
    trades_table = warehouse.events(TRADE)
    create_trades_df(spark, {PREVIOUS_DAY: 1, DAY: 2}).write.parquet(trades_table.path)
    assert values(trades_table.read([DAY]), "trade_pr") == [2]
    with pytest.raises(ValueError, match="not laid out by date"):
        trades_table.replace_dates(create_trades_df(spark, {DAY: 3}))


def test_only_large_partitions_are_written_by_multiple_tasks(spark, table):
    skewed_df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        f"if(id % 1000 = 0, '{PREVIOUS_DAY}', '{DAY}') AS trade_dt",
        "hash(id) AS event_seq_nb",
    )
    small_partitions_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
        "spark.sql.shuffle.partitions": "64",
    }
    with override_spark_conf(spark, small_partitions_conf):
        table.replace_dates(
            skewed_df.unionByName(create_trades_df(spark, {}), allowMissingColumns=True)
        )
    assert len(data_files(table, DAY)) > len(data_files(table, PREVIOUS_DAY)) == 1
    assert table.read().count() == 100_000


def test_refresh_clears_partitions_with_no_input_rows(spark, table):
    table.refresh(create_trades_df(spark, {DAY: 3}), [PREVIOUS_DAY, DAY])
    assert values(table.read(), "trade_dt", "trade_pr") == [(DAY, 3)]


def test_recover_completes_interrupted_rewrite_exactly_once(spark, table):
    no_success_marker_conf = {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
    }
    with override_spark_conf(spark, no_success_marker_conf), inject_failure(
        DatePartitionedTable, "_publish"
    ):
        table.rewrite(lambda df: df.withColumn("event_seq_nb", lit(2)))
    # Simulate the worst-case crash: the old partition is deleted but the new one is not in place.
    shutil.rmtree(Path(table.path, f"trade_dt={DAY}"))

    table.recover()
    assert values(table.read(), "trade_pr", "event_seq_nb") == [(1, 2), (2, 2)]
    table.replace_dates(create_trades_df(spark, {DAY: 3}))
    table.recover()
    assert values(table.read(), "trade_pr") == [1, 3]


def test_hourly_table_replaces_whole_dates_and_preserves_partitioning(
    spark, warehouse, table
):
    warehouse.prefer_hourly("trades")
    assert not isinstance(warehouse.events(TRADE), HourPartitionedTable)

    warehouse.prefer_hourly("clean_trades")
    rows = [trade("10:00:00", 1), trade(None, 2), trade(at("11:00:00"), 3, day="N/A")]
    warehouse.dated("clean_trades").overwrite(create_table_df(spark, "trades", rows))
    hourly_table = warehouse.dated("clean_trades")
    assert hourly_table.touched_by(hourly_table.read()) == {DAY: {10, 24}, "N/A": {11}}
    assert values(hourly_table.read({DAY: {11, 24}, "N/A": {11}}), "trade_pr") == [2, 3]
    hourly_table.replace_dates(create_table_df(spark, "trades", [trade("12:00:00", 4)]))
    assert values(hourly_table.read(), "trade_pr") == [3, 4]


def test_interrupted_publish_leaves_previous_snapshot_readable(spark, tmp_path):
    def create_status_df(status):
        return create_table_df(
            spark, "job_status", [{"job_id": "job", "status": status}]
        )

    snapshot_table = SnapshotTable(spark, str(tmp_path), JOB_STATUS)
    assert values(snapshot_table.read()) == []
    for status in ("first", "second"):
        snapshot_table.publish(create_status_df(status))
    with inject_failure(Folder, "write_new"):
        snapshot_table.publish(create_status_df("lost"))
    assert values(snapshot_table.read(), "status") == ["second"]
    snapshot_table.publish(create_status_df("third"))
    assert values(snapshot_table.read(), "status") == ["third"]


def test_scratch_tables_use_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_scratch_scope_removes_only_dirs_created_in_scope(spark):
    before_dir = Path(scratch_folder(spark, "test"))
    with scratch_scope():
        scoped_dir = Path(scratch_folder(spark, "test"))
        assert scoped_dir.exists()
    after_dir = Path(scratch_folder(spark, "test"))
    assert [path.exists() for path in (before_dir, scoped_dir, after_dir)] == [
        True,
        False,
        True,
    ]
