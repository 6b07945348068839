"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tapeline.sources.folders import WorkFolder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file://{tempfile.gettempdir()}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit so they do not accumulate in loops."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch directory and return its path.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise at application exit.
    """
    folder = WorkFolder(spark, _scratch_root(spark), f"tapeline-{purpose}")
    if cleanup_stack := _scope.get():
        cleanup_stack.callback(folder.remove)
    else:
        folder.remove_at_exit()
    return folder.path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back.

    This truncates the lineage, freezes nondeterministic values, and gives the optimizer accurate
    size statistics.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark, 'table')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
