"""I/O for the landing area, where exchanges deliver text files to ``csv/*/*`` and ``json/*/*``."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tapeline.operators.relations import (
    null_safe_join,
    empty_dataframe,
    ensure_parallelism,
    union_all,
)
from tapeline.schema import STAGED_EVENT
from tapeline.session import run_concurrently
from tapeline.sources.folders import Folder
from tapeline.sources.parsing import PARSERS
from tapeline.sources.scratch import materialize, scratch_folder
from tapeline.sources.warehouse import read_table

# Target number of part files per restored feed. More are written if the line limit requires it.
_RESTORED_PARTS = 6
_MAX_LINES_PER_PART = 1_000_000


def list_available_feeds(spark: SparkSession, landing_dir: str) -> list[str]:
    """List the feeds that have files in the landing area."""
    folder = Folder(spark, landing_dir)
    if not any(map(folder.contains, PARSERS)):
        raise FileNotFoundError(f"{landing_dir} has neither a csv nor a json folder.")
    return [
        feed
        for feed in PARSERS
        if Folder(spark, f"{landing_dir}/{feed}").has_nested_entry()
    ]


def read_feeds(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read each line in the landing area as a staged event, skipping feeds with no files."""
    available_feeds = list_available_feeds(spark, landing_dir)
    if not available_feeds:
        return empty_dataframe(spark, STAGED_EVENT)
    return union_all(
        _read_feed(spark.read, landing_dir, feed) for feed in available_feeds
    )


def stream_feeds(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream staged events from feed files as they arrive. See :func:`read_feeds`."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A redelivered file may keep its original modification time and must not be skipped as too old.
    reader = reader.option("maxFileAge", "36500d")
    return union_all(_read_feed(reader, landing_dir, feed) for feed in PARSERS)


def count_feed_files(spark: SparkSession, landing_dir: str) -> int:
    """Return the maximum file count across feeds."""
    return max(Folder(spark, landing_dir).count(f"{feed}/*/[^_.]*") for feed in PARSERS)


def _read_feed(
    reader: DataFrameReader | DataStreamReader, landing_dir: str, feed: str
) -> DataFrame:
    lines = reader.text(f"{landing_dir}/{feed}/*/*").select(
        lit(feed).alias("feed"),
        col("_metadata.file_path").alias("source_file"),
        col("value").alias("raw_line"),
    )
    rejected_line = when(col("reason").isNotNull(), col("raw_line"))
    return (
        PARSERS[feed](lines)
        .withColumn("raw_line", rejected_line)
        .select(*STAGED_EVENT.names)
    )


def read_numbered_lines(spark: SparkSession, landing_dir: str, feed: str) -> DataFrame:
    """Read a feed's lines with their ``source_file`` (relative to ``landing_dir``) and ``line_no``.

    Lines are counted per file block, then offset by the line count of the file's preceding blocks.
    This avoids sorting a file or processing it in a single task.
    """
    # The path is a URI, so escape literal plus signs to keep them from being decoded as spaces.
    path = url_decode(regexp_replace("_metadata.file_path", r"\+", "%2B"))
    lines = materialize(
        spark.read.text(f"{landing_dir}/{feed}/*/*").select(
            regexp_extract(path, rf".*/({feed}/.+/.+)", 1).alias("source_file"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("raw_line"),
        )
    )
    block_key = ["source_file", "block"]
    last_line_no = F.sum("lines").over(
        Window.partitionBy("source_file").orderBy("block")
    )
    offsets = (
        lines.groupBy(*block_key)
        .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(*block_key, (last_line_no - col("last_serial")).alias("shift"))
    )
    line_no = (col("serial") + col("shift")).alias("line_no")
    return null_safe_join(lines, offsets, block_key, "inner").select(
        "source_file", line_no, "raw_line"
    )


def read_archive(spark: SparkSession, data_dir: str, *feeds: str) -> DataFrame:
    """Read the archived lines of ``feeds`` (default: all) and add a ``feed`` column."""
    return union_all(
        read_table(spark, data_dir, f"{feed}_lines").withColumn("feed", lit(feed))
        for feed in feeds or PARSERS
    )


def parse_archive(spark: SparkSession, data_dir: str, *feeds: str) -> DataFrame:
    """Parse the output of :func:`read_archive`, adding event columns and a rejection ``reason``."""
    return union_all(
        PARSERS[feed](ensure_parallelism(read_archive(spark, data_dir, feed)))
        for feed in feeds or PARSERS
    )


def restore_landing(spark: SparkSession, data_dir: str) -> str:
    """Write archived lines back to text files in a scratch landing area, and return its path.

    Lines are parsed independently, so the original file layout is not needed. Each feed is written
    to one directory of evenly sized part files, regardless of the original file count and names.
    """
    landing_dir = scratch_folder(spark, "landing")

    def restore_feed(feed: str) -> None:
        lines = read_archive(spark, data_dir, feed)
        lines_per_part = min(lines.count() // _RESTORED_PARTS + 1, _MAX_LINES_PER_PART)
        # Readers strip one byte-order mark (BOM) at the start of a file. Prepend one to each part
        # file so a line that starts with its own BOM keeps it even when it comes first.
        row_index = monotonically_increasing_id() % (1 << 33)
        bom = when(row_index % lines_per_part == 0, "\N{BYTE ORDER MARK}")
        writer = lines.select(concat_ws("", bom, "raw_line")).write
        writer.option("maxRecordsPerFile", lines_per_part).text(
            f"{landing_dir}/{feed}/restored"
        )

    run_concurrently(spark, restore_feed, PARSERS)
    return landing_dir
