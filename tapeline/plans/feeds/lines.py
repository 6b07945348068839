"""Parse feed lines into the common event schema without loading them into the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tapeline.schema import COMMON_EVENT
from tapeline.sources.feeds import parse_archive, read_feeds, restore_landing

_COLUMNS = ("source_file", "line_no", *COMMON_EVENT.names)


def parse_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archived CSV lines into typed events, tagging bad lines as B instead of failing."""
    return parse_archive(spark, data_dir, "csv").select(*_COLUMNS)


def parse_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archived JSON lines into typed events, tagging bad lines as B instead of failing."""
    return parse_archive(spark, data_dir, "json").select(*_COLUMNS)


def normalize_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine both feeds under the common event schema without dropping any rows."""
    return read_feeds(spark, restore_landing(spark, data_dir)).select(
        *COMMON_EVENT.names
    )
