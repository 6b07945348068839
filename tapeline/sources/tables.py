"""Parquet tables with fixed schemas and idempotent, crash-safe writes."""

import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from hashlib import sha1
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, when
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tapeline.operators.relations import empty_dataframe
from tapeline.sources.folders import Folder, RedoFolder

# Path-safe trade dates are used directly as partition values. Other dates are partitioned by their
# SHA-1 digest, with the original value stored in a separate column.
_SAFE_DATE_PATTERN = r"\A[A-Za-z0-9./-]{1,24}\z"
_VERBATIM_DATE_COLUMN = "verbatim_trade_dt"
_DIGEST_LENGTH = 40

_DATE_PARTITION_PREFIX = "trade_dt="
_HOUR_COLUMN = "hour"
_NULL_TIME_HOUR = 24

# Spark readers ignore names that start with an underscore.
_SAVED_MARKER = "_SAVED"
_PUBLISHED_MARKER = "_PUBLISHED"
_OUTDATED_MARKER = "_OUTDATED"
_HOURLY_MARKER = "_HOURLY"


class Table:
    """A Parquet file or directory that is always read with its declared schema."""

    # Possible partition columns, outermost first.
    _folders: tuple[str, ...] = ("partition",)

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def _stored_schema(self) -> StructType:
        return self.schema

    def _from_stored(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(self._stored_schema())

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        Folder(self.spark, self.path).create()

    def exists(self) -> bool:
        """Return whether the table exists."""
        return Folder(self.spark, self.path).exists()

    def is_stream_sink(self) -> bool:
        """Return whether the table contains a streaming file sink's metadata log."""
        return Folder(self.spark, self.path).contains("_spark_metadata")

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._from_stored(self._reader().parquet(self.path))

    def read_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read existing and newly arriving files as a stream."""
        # Micro-batches put partition columns last, even if the stream started with no partitions.
        stored_schema = self._stored_schema()
        data_fields = [
            field for field in stored_schema if field.name not in self._folders
        ]
        partition_fields = [
            stored_schema[name] for name in self._folders if name in stored_schema.names
        ]
        reader = self.spark.readStream.schema(
            StructType(data_fields + partition_fields)
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return self._from_stored(reader.parquet(self.path))

    def overwrite(self, df: DataFrame, folders: Sequence[str] = ()) -> None:
        """Overwrite the entire table, partitioning by the columns in ``folders``."""
        writer = df.select(*self.schema.names).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(self.path, "overwrite", list(folders))

    def append(self, df: DataFrame) -> None:
        """Append rows to an unpartitioned table."""
        df.select(*self.schema.names).write.parquet(self.path, "append")


def _partition_value(trade_dt: Column) -> Column:
    return when(trade_dt.rlike(_SAFE_DATE_PATTERN), trade_dt).otherwise(
        F.sha1(trade_dt)
    )


class DatePartitionedTable(Table):
    """A table partitioned by ``trade_dt`` and written in whole partitions.

    Any string round-trips as a trade date, even if it is empty or too long for a directory name.
    Files are sorted by ``sort_by`` so that readers can skip row groups.
    """

    _folders = ("trade_dt",)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        sort_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self.sort_by = sort_by

    def _stored_schema(self) -> StructType:
        return StructType(
            [*self.schema, StructField(_VERBATIM_DATE_COLUMN, StringType())]
        )

    def _from_stored(self, df: DataFrame) -> DataFrame:
        restored_date = {"trade_dt": coalesce(_VERBATIM_DATE_COLUMN, "trade_dt")}
        if df.isStreaming:
            df = df.withColumns(restored_date)
        elif Folder(self.spark, self.path).count(
            _DATE_PARTITION_PREFIX + "?" * _DIGEST_LENGTH
        ):
            # Read unhashed dates separately to preserve partition pruning on trade_dt.
            is_digest = length("trade_dt").eqNullSafe(_DIGEST_LENGTH)
            df = df.filter(~is_digest).unionByName(
                df.filter(is_digest).withColumns(restored_date)
            )
        return super()._from_stored(df)

    def _labelled(self, df: DataFrame) -> DataFrame:
        date = col("trade_dt")
        encoded_date = _partition_value(date)
        return df.select(*self.schema.names).withColumns(
            {
                _VERBATIM_DATE_COLUMN: when(encoded_date != date, date),
                "trade_dt": encoded_date,
            }
        )

    def _to_stored(self, df: DataFrame, rebalance: bool) -> DataFrame:
        stored_df = self._labelled(df)
        # Rebalancing coalesces small partitions into one task and splits large ones across tasks.
        return stored_df.hint("rebalance", *self._folders) if rebalance else stored_df

    def _write(
        self, stored_df: DataFrame, mode: str, subpartition_by: Sequence[str] = ()
    ) -> None:
        partition_by = [*self._folders, *subpartition_by]
        writer = stored_df.sortWithinPartitions(*partition_by, *self.sort_by).write
        writer.option("partitionOverwriteMode", mode).parquet(
            self.path, "overwrite", partition_by
        )

    def has_date_folders(self) -> bool:
        """Return whether any date partition exists. A single file or an empty table has none."""
        return Folder(self.spark, self.path).count(f"{_DATE_PARTITION_PREFIX}*") > 0

    def date_folders(self, dates: Collection[str]) -> dict[str, str]:
        """Map each existing partition path for ``dates`` to its trade date."""
        date_by_value = {
            value: day
            for day in dates
            for value in (day, sha1(day.encode()).hexdigest())
        }
        return {
            f"{self.path}/{name}": date_by_value[value]
            for name in Folder(self.spark, self.path).names(
                f"{_DATE_PARTITION_PREFIX}*"
            )
            if (value := unquote(name.removeprefix(_DATE_PARTITION_PREFIX)))
            in date_by_value
        }

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read all rows, or only those for ``dates`` without listing files in other partitions."""
        if dates is None:
            return super().read()
        if partition_paths := self.date_folders(dates):
            stored_df = (
                self._reader().option("basePath", self.path).parquet(*partition_paths)
            )
        elif self.has_date_folders():
            return empty_dataframe(self.spark, self.schema)
        else:
            stored_df = self._reader().parquet(self.path)
        return self._from_stored(stored_df).filter(col("trade_dt").isin(*dates))

    def overwrite(
        self, df: DataFrame, folders: Sequence[str] = (), rebalance: bool = True
    ) -> None:
        """Overwrite the entire table. See :meth:`replace_folders` for the options."""
        self._write(self._to_stored(df, rebalance), "static", folders)

    def touched_by(self, df: DataFrame) -> Collection[str]:
        """Return the minimal ``dates`` argument that covers the partitions in ``df``."""
        return distinct_dates(df)

    def replace_folders(
        self, df: DataFrame, subpartition_by: Sequence[str] = (), rebalance: bool = True
    ) -> None:
        """Overwrite the partitions present in ``df``, further partitioned by ``subpartition_by``.

        ``rebalance=False`` avoids a shuffle and still produces well-sized files if each task
        writes to only a few partitions.
        """
        self.prepare()
        self._write(self._to_stored(df, rebalance), "dynamic", subpartition_by)

    def replace_dates(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the dates present in ``df``, leaving other dates unchanged."""
        self.replace_folders(df, rebalance=rebalance)

    def refresh(self, df: DataFrame, dates: Collection[str]) -> None:
        """Overwrite the partitions for ``dates`` with ``df``, truncating any that get no rows."""
        self.prepare()
        partitions = {
            path: Folder(self.spark, path) for path in self.date_folders(dates)
        }
        for partition in partitions.values():
            partition.write_new(_OUTDATED_MARKER)
        self.replace_folders(df)
        # Overwriting a partition removes its marker, so any that still have one received no rows.
        empty_df = empty_dataframe(self.spark, self.schema).drop("trade_dt")
        for path, partition in partitions.items():
            if partition.contains(_OUTDATED_MARKER):
                empty_df.write.parquet(path, "overwrite")

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        dates: Collection[str] | None = None,
    ) -> None:
        """Rewrite ``dates`` (default: all) by applying ``transform`` to their existing rows.

        Spark overwrites a partition by deleting it and moving a new directory into place, so a
        failure in between would lose data. The new rows are therefore staged in the table's single
        redo directory, from which :meth:`recover` can complete the write. ``transform`` must
        leave at least one row in each partition.
        """
        self.prepare()
        if dates is not None and not self.date_folders(dates):
            # All of these partitions are new, so no existing data is at risk.
            self.replace_folders(transform(empty_dataframe(self.spark, self.schema)))
            return
        redo_dir = RedoFolder(
            self.path, self._to_stored(transform(self.read(dates)), rebalance=True)
        )
        marker = f"{_SAVED_MARKER}-{uuid.uuid4().hex}"
        redo_dir.write_new(marker)
        self._publish()
        # Delete the marker first so recovery cannot republish partially deleted data.
        redo_dir.remove(marker)
        redo_dir.remove()

    def recover(self) -> None:
        """Complete a rewrite that was interrupted after staging its rows. Runs on every write."""
        folder = Folder(self.spark, self.path)
        for marker in folder.names(f"{RedoFolder.NAME}/{_SAVED_MARKER}-*"):
            if not folder.contains(
                published_marker := marker.replace(_SAVED_MARKER, _PUBLISHED_MARKER)
            ):
                self._publish()
                folder.write_new(published_marker)

    def prepare(self) -> None:
        """Validate the partition layout, create the table if needed, and run recovery."""
        # Spark would silently ignore top-level data files alongside date partitions.
        if Folder(self.spark, self.path).count("part-*"):
            raise ValueError(
                f"{self.path} is not laid out by date. Import it into a new table."
            )
        self.create()
        self.recover()

    def _publish(self) -> None:
        # Glob the part files because Spark would ignore the underscore-prefixed directory.
        self._write(
            self._reader().parquet(f"{self.path}/{RedoFolder.NAME}/part-*"), "dynamic"
        )


class HourPartitionedTable(DatePartitionedTable):
    """A table partitioned by date and by the hour of ``time`` to reduce write amplification.

    Any ``dates`` argument can also be a mapping from dates to hours, to select only those hours.
    """

    _folders = ("trade_dt", _HOUR_COLUMN)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        sort_by: Sequence[str] = (),
        time: str = "event_tm",
    ):
        super().__init__(spark, path, schema, sort_by)
        self._hour = coalesce(F.hour(time), lit(_NULL_TIME_HOUR)).alias(_HOUR_COLUMN)

    @staticmethod
    def is_at(spark: SparkSession, path: str) -> bool:
        """Return whether the table at ``path`` was created with hourly partitioning."""
        return Folder(spark, path).contains(_HOURLY_MARKER)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.is_at(self.spark, self.path):
            Folder(self.spark, self.path).write_new(_HOURLY_MARKER)

    def _stored_schema(self) -> StructType:
        return super()._stored_schema().add(_HOUR_COLUMN, IntegerType())

    def _labelled(self, df: DataFrame) -> DataFrame:
        return super()._labelled(df).select("*", self._hour)

    def touched_by(self, df: DataFrame) -> dict[str, set[int]]:
        """Return the hours present in ``df`` for each date, collecting one row per partition."""
        hours_by_date = defaultdict(set)
        for date, hour in (
            df.select("trade_dt", self._hour).dropna().distinct().collect()
        ):
            hours_by_date[date].add(hour)
        return dict(hours_by_date)

    def date_folders(self, dates: Collection[str]) -> dict[str, str]:
        """Map each existing hourly partition path for ``dates`` to its trade date."""

        def build_hour_glob(day: str) -> str:
            return (
                "{" + ",".join(map(str, dates[day])) + "}"
                if isinstance(dates, Mapping)
                else "*"
            )

        return {
            f"{path}/{name}": day
            for path, day in super().date_folders(dates).items()
            for name in Folder(self.spark, path).names(
                f"{_HOUR_COLUMN}={build_hour_glob(day)}"
            )
        }

    def overwrite(
        self, df: DataFrame, folders: Sequence[str] = (), rebalance: bool = True
    ) -> None:
        """Overwrite the entire table, preserving its hourly layout."""
        super().overwrite(df, folders, rebalance)
        self.create()

    def replace_dates(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the dates present in ``df``, truncating any of their hours that get no rows."""
        self.refresh(df, distinct_dates(df))


class SnapshotTable:
    """A table that is replaced atomically, so readers see a complete snapshot.

    Versions alternate between two directories. A version is committed once its numbered marker is
    written, so an interrupted write leaves the previous version current.
    """

    _MARKER = "_VERSION-"

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self._turns = [
            Table(spark, f"{path}/{name}", schema) for name in ("even", "odd")
        ]

    def version(self) -> int:
        """Return the latest published version number, or 0 if there is none."""
        folders = [Folder(self.spark, table.path) for table in self._turns]
        markers = [
            name for folder in folders for name in folder.names(f"{self._MARKER}*")
        ]
        return max(
            (int(name.removeprefix(self._MARKER)) for name in markers), default=0
        )

    def exists(self) -> bool:
        """Return whether a version has been published."""
        return self.version() > 0

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if none has been published."""
        version = self.version()
        if version == 0:
            return empty_dataframe(self.spark, self.schema)
        return self._turns[version % 2].read()

    def publish(self, df: DataFrame) -> None:
        """Publish ``df`` as the next version. It may be derived from the current version."""
        version = self.version() + 1
        table = self._turns[version % 2]
        table.overwrite(df)
        Folder(self.spark, table.path).write_new(f"{self._MARKER}{version}")


def rows_per_date(
    df: DataFrame, size_expr: Column | None = None
) -> dict[str, int | Row]:
    """Return the size of each trade date partition in ``df``, sorted by date.

    ``size_expr`` is the aggregate expression computed per date, and defaults to the row count.
    """
    size_expr = count("*") if size_expr is None else size_expr
    sizes_df = df.dropna(subset="trade_dt").groupBy("trade_dt").agg(size_expr)
    return dict(sorted(sizes_df.collect()))


def distinct_dates(df: DataFrame) -> list[str]:
    """Return the sorted distinct trade dates in ``df``."""
    return list(rows_per_date(df))


def batch_dates(row_counts: Mapping[str, int], max_rows: int) -> Iterator[list[str]]:
    """Yield batches of consecutive dates with at most ``max_rows`` rows in total.

    A date that exceeds the limit gets its own batch.
    """
    batch, batch_size = [], 0
    for day, row_count in row_counts.items():
        if batch and batch_size + row_count > max_rows:
            yield batch
            batch, batch_size = [], 0
        batch.append(day)
        batch_size += row_count
    if batch:
        yield batch
