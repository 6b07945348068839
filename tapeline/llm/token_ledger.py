"""Token totals by source, language and tokenizer version, maintained incrementally from deltas."""

import json
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from tapeline.llm.corpus import document_id, sanitized_text
from tapeline.llm.tokens import broadcast_tokenizer, tokenizer_version
from tapeline.operators.relations import null_safe_join
from tapeline.sources.folders import Folder, WorkFolder
from tapeline.sources.scratch import materialize, scratch_scope

_KEY_COLUMNS = ["doc_id", "tokenizer"]
_GROUP_COLUMNS = ["source", "lang", "tokenizer"]
_COUNTS_SCHEMA = "doc_id long, source string, lang string, n_tokens long"
_DELTAS_SCHEMA = f"{_COUNTS_SCHEMA}, tokenizer string, sign long"
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs long, n_tokens long"
)


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``lang``, ``n_tokens`` and ``tokenizer`` version.

    Null or empty texts have zero tokens, and long texts are not truncated.
    """
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def add_token_counts(batches):
        for batch, ids in tokenizer.encode_batches(batches):
            yield batch.drop_columns(["text"]).append_column(
                "n_tokens", pa.array(ids.sizes)
            )

    label_cols = [col(name).cast("string") for name in ("source", "lang")]
    counts = documents.select(document_id(), *label_cols, sanitized_text()).mapInArrow(
        add_token_counts, _COUNTS_SCHEMA
    )
    return counts.withColumn("tokenizer", lit(tokenizer_version(tokenizer_path)))


class _CommitHistory(NamedTuple):
    """Commit log state: the marker count, each batch's folder, and the journal folders."""

    markers: int
    batches: dict[str, str]
    journal: list[str]


class TokenLedger:
    """A journal of signed token count deltas and their running totals, stored under ``path``.

    Each batch writes its deltas and updated totals to its own folder, and is committed by a
    numbered marker file that references that folder. A batch that fails before committing has no
    effect and can be retried. No text is ever counted twice, and totals are never recomputed from
    the documents. Only one writer is supported at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._markers = Folder(spark, f"{path}/commits")

    def _history(self) -> _CommitHistory:
        markers = self._markers.names()
        batches = {}
        journal = []
        for name in markers:
            # Skip truncated markers, which are left by incomplete commits.
            with suppress(json.JSONDecodeError):
                commit = json.loads(self._markers.read(name))
                folder = f"{self.path}/{commit['folder']}"
                if "batch_id" in commit:
                    batches[commit["batch_id"]] = folder
                    journal.append(folder)
                else:
                    journal = [folder]
        return _CommitHistory(len(markers), batches, journal)

    @contextmanager
    def _step(
        self, history: _CommitHistory, operation: str, **metadata: str
    ) -> Iterator[str]:
        """Yield a new output folder and commit it on success, unless another commit came first."""
        folder = WorkFolder(self.spark, self.path, operation)
        try:
            with scratch_scope():
                yield folder.path
        except Exception:
            folder.remove()
            raise
        marker = json.dumps(metadata | {"folder": folder.name})
        if not self._markers.write_new(f"{history.markers:012d}", marker):
            folder.remove()
            raise RuntimeError(
                f"The ledger was changed meanwhile. Repeat the {operation}."
            )

    def _read(self, folders: list[str], table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{path}/{table}" for path in folders)
        )

    def batch_ids(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        return list(self._history().batches)

    def totals(self, batch_id: str | None = None) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` by ``source``, ``lang`` and ``tokenizer``.

        Totals are as of ``batch_id``, which defaults to the latest batch. A null source or language
        forms its own group, and groups without documents are omitted.
        """
        folders = self._history().batches
        selected_folders = (
            list(folders.values())[-1:] if batch_id is None else [folders[batch_id]]
        )
        return self._read(selected_folders, "totals", _TOTALS_SCHEMA)

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Apply a batch idempotently. Returns False if ``batch_id`` is already committed.

        ``changes`` has the columns of :func:`count_tokens`. Each row upserts the entry keyed by
        ``doc_id`` and ``tokenizer``, or deletes it if ``n_tokens`` is null; deleting a missing
        entry is a no-op. Rows are deduplicated by key: a delete takes precedence, then the greatest
        row by count, source and language. Key comparison is null-safe.
        """
        history = self._history()
        if batch_id in history.batches:
            return False
        prev_totals = self._read(
            list(history.batches.values())[-1:], "totals", _TOTALS_SCHEMA
        )
        journal = self._read(history.journal, "deltas", _DELTAS_SCHEMA)
        with self._step(history, "batch", batch_id=batch_id) as folder:
            _compute_deltas(changes, journal).write.parquet(f"{folder}/deltas")
            _apply_deltas(
                prev_totals, self._read([folder], "deltas", _DELTAS_SCHEMA)
            ).write.parquet(f"{folder}/totals")
        return True

    def fold(self) -> None:
        """Compact the journal into a snapshot of the current entries for later batches to build on.

        The snapshot is sorted by ``doc_id``, so a batch can skip data outside its id range. Totals
        and batch history are unchanged. Run this once the journal has accumulated many batches.
        """
        history = self._history()
        snapshot = _consolidate_deltas(
            self._read(history.journal, "deltas", _DELTAS_SCHEMA)
        )
        with self._step(history, "fold") as folder:
            snapshot.orderBy("doc_id").write.parquet(f"{folder}/deltas")


def _compute_deltas(changes: DataFrame, journal: DataFrame) -> DataFrame:
    """Emit +1 per upserted entry and -1 per replaced or deleted one; unchanged entries cancel."""
    n_tokens = col("n_tokens").cast("long").alias("n_tokens")
    entry = struct(isnull("n_tokens").alias("deleted"), n_tokens, "source", "lang")
    deduplicated = changes.groupBy(document_id(), "tokenizer").agg(
        F.max(entry).alias("entry")
    )
    incoming = materialize(deduplicated.select(*_KEY_COLUMNS, "entry.*"))
    upserts = incoming.filter("NOT deleted").drop("deleted").withColumn("sign", lit(1))
    # The range filter is pushed down to the scan, so a batch of new ids skips most of the journal.
    in_range = col("doc_id").between(
        *incoming.agg(F.min("doc_id"), F.max("doc_id")).first()
    )
    pruned_journal = journal.filter(in_range | col("doc_id").isNull())
    retractions = null_safe_join(
        pruned_journal, incoming.select(*_KEY_COLUMNS), _KEY_COLUMNS, "semi"
    )
    return _consolidate_deltas(
        upserts.unionByName(retractions.withColumn("sign", -col("sign")))
    )


def _consolidate_deltas(deltas: DataFrame) -> DataFrame:
    net_deltas = deltas.groupBy("doc_id", *_GROUP_COLUMNS, "n_tokens").agg(
        F.sum("sign").alias("sign")
    )
    return net_deltas.filter("sign != 0")


def _apply_deltas(totals: DataFrame, deltas: DataFrame) -> DataFrame:
    increments = deltas.selectExpr(
        *_GROUP_COLUMNS, "sign AS n_docs", "sign * n_tokens AS n_tokens"
    )
    sums = [F.sum(name).alias(name) for name in ("n_docs", "n_tokens")]
    return (
        totals.unionByName(increments)
        .groupBy(*_GROUP_COLUMNS)
        .agg(*sums)
        .filter("n_docs != 0")
    )
