"""Catalog of a deployment's tables, stored as ``<name>.parquet`` under one root directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tapeline import schema
from tapeline.schema import EVENT_ORDER, LISTING, QUOTE, TRADE, EventKind
from tapeline.sources.folders import Folder
from tapeline.sources.scratch import scratch_folder
from tapeline.sources.tables import DatePartitionedTable, HourPartitionedTable, Table

EVENT_FILE_SORT_ORDER = (*LISTING, *EVENT_ORDER)

_PARTITIONED_SCHEMAS = {
    "trades": schema.schema_of(*TRADE.columns),
    "quotes": schema.schema_of(*QUOTE.columns),
    "sized_trades": schema.SIZED_TRADE,
    "clean_trades": schema.schema_of(*TRADE.columns),
    "clean_quotes": schema.schema_of(*QUOTE.columns),
    "rejected_events": schema.REJECTED_EVENT,
    "analytical_quotes": schema.ANALYTICAL_QUOTE,
}
_UNPARTITIONED_SCHEMAS = {
    "staged_events": schema.STAGED_EVENT,
    "csv_lines": schema.FEED_LINE,
    "json_lines": schema.FEED_LINE,
    "rejected_lines": schema.REJECTED_LINE,
    "job_status": schema.JOB_STATUS,
    "job_status_changes": schema.JOB_STATUS_CHANGE,
}


class Warehouse:
    """Resolves tables by name under ``root``, with per-table path overrides in ``locations``.

    A read-only table may also be a single unpartitioned Parquet file with the same columns.
    """

    def __init__(
        self, spark: SparkSession, root: str, locations: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._locations = dict(locations or {})

    def path(self, name: str) -> str:
        """Return the storage path of the named table."""
        return self._locations.get(name, f"{self.root}/{name}.parquet")

    def table(self, name: str) -> Table:
        """Return a standard table by name."""
        if name in _PARTITIONED_SCHEMAS:
            return self.dated(name)
        return Table(self.spark, self.path(name), _UNPARTITIONED_SCHEMAS[name])

    def dated(self, name: str) -> DatePartitionedTable:
        """Return a standard table that is partitioned by trade date."""
        table_cls = (
            HourPartitionedTable
            if HourPartitionedTable.is_at(self.spark, self.path(name))
            else DatePartitionedTable
        )
        return table_cls(
            self.spark,
            self.path(name),
            _PARTITIONED_SCHEMAS[name],
            EVENT_FILE_SORT_ORDER,
        )

    def prefer_hourly(self, name: str) -> None:
        """Create a date-partitioned table with hourly partitions, unless it already has data."""
        if not Folder(self.spark, self.path(name)).count("[^_.]*"):
            HourPartitionedTable(
                self.spark, self.path(name), _PARTITIONED_SCHEMAS[name]
            ).create()

    def events(self, kind: EventKind) -> DatePartitionedTable:
        """Return the end-of-day trade or quote table."""
        return self.dated(kind.table)

    @property
    def staged(self) -> Table:
        """The latest feed delivery in the common event schema, partitioned into T, Q and B."""
        return self.table("staged_events")

    @property
    def analytical(self) -> DatePartitionedTable:
        """Quotes enriched with the last trade, moving average and moves from the prior close."""
        return self.dated("analytical_quotes")

    def sandbox(self, *shared_tables: str) -> "Warehouse":
        """Return an empty temporary warehouse that reads ``shared_tables`` from this one.

        Use it to preview a job's output without modifying this warehouse.
        """
        root = scratch_folder(self.spark, "sandbox")
        return Warehouse(
            self.spark, root, {name: self.path(name) for name in shared_tables}
        )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table from the warehouse at ``data_dir``."""
    return Warehouse(spark, data_dir).table(name).read()


def read_market(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the trade and quote tables from the warehouse at ``data_dir``."""
    return read_table(spark, data_dir, "trades"), read_table(spark, data_dir, "quotes")
