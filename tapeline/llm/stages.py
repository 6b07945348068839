"""Run checkpointed stages on a corpus, so an interrupted run resumes at its unfinished stage."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tapeline.llm.corpus import read_documents
from tapeline.sources.folders import Folder, WorkFolder
from tapeline.sources.scratch import scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_INPUT_MARKER = "_INPUT"
_FINISHED_MARKER_PREFIX = "_FINISHED-"
_ATTEMPT_ID_GLOB = "?" * 32

_log = logging.getLogger(__name__)


class StageTables:
    """Stage outputs for one corpus, stored as Parquet tables under ``path``.

    Each stage attempt writes to its own folder and is committed by a marker file that references
    that folder. Nothing is ever overwritten, so changed documents or settings need a new ``path``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)

    def _finished(self, name: str) -> list[str]:
        markers = self._folder.names(
            f"{_FINISHED_MARKER_PREFIX}{name}-{_ATTEMPT_ID_GLOB}"
        )
        return [
            f"{self.path}/{marker.removeprefix(_FINISHED_MARKER_PREFIX)}/rows"
            for marker in markers
        ]

    def read(self, name: str) -> DataFrame:
        """Read the output of stage ``name``. Raises LookupError if the stage has not finished."""
        if not (table_paths := self._finished(name)):
            raise LookupError(f"The stage {name} has not finished in {self.path}.")
        return self.spark.read.parquet(table_paths[0])

    def run(self, stages: Sequence[tuple[str, Stage]], data_dir: str) -> DataFrame:
        """Run ``stages`` in order on the documents in ``data_dir`` and return the final output.

        Completed stages are skipped. Raises ValueError if ``path`` was already used with a
        different ``data_dir``.
        """
        source = data_dir.rstrip("/")
        if (
            not self._folder.write_new(_INPUT_MARKER, source)
            and self._folder.read(_INPUT_MARKER) != source
        ):
            raise ValueError(
                f"{self.path} holds the stages of another corpus than {source}."
            )
        docs = read_documents(self.spark, data_dir)
        for name, stage in stages:
            if self._finished(name):
                _log.info("Stage %s has finished before.", name)
            else:
                _log.info("Stage %s starts.", name)
                self._attempt(name, stage, docs, data_dir)
            docs = self.read(name)
        return docs

    def _attempt(self, name: str, stage: Stage, docs: DataFrame, data_dir: str) -> None:
        attempt_folder = WorkFolder(self.spark, self.path, name)
        try:
            with scratch_scope():
                stage(self.spark, docs, data_dir).write.parquet(
                    f"{attempt_folder.path}/rows"
                )
        except Exception:
            attempt_folder.remove()
            raise
        self._folder.write_new(f"{_FINISHED_MARKER_PREFIX}{attempt_folder.name}")
