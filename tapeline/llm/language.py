"""Language identification with one unigram subword model per language.

All languages share a fixed vocabulary of subword pieces. A word's probability is the sum over all
its segmentations, and piece probabilities are learned by expectation maximization (EM).
"""

from base64 import b64decode
from collections.abc import Iterator
from pathlib import Path
from string import ascii_letters
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, pmod, xxhash64

from tapeline.llm.batches import (
    Ragged,
    WordCache,
    bounded_batches,
    bounded_ranges,
    build_byte_mask,
    split_words,
    expand_counts,
)
from tapeline.llm.corpus import document_id, cache_per_worker, sanitized_text
from tapeline.llm.lattice import MAX_WORD_BYTES, MIN_PROBABILITY, Lattice, PieceTrie
from tapeline.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_WORD_BYTES = build_byte_mask([*ascii_letters.encode(), *range(0x80, 0x100)])
_LETTER = r"\p{L}"
# Fraction of each language's probability mass that is spread uniformly over the vocabulary.
_SMOOTHING = 1e-3


class LanguageModel(NamedTuple):
    """Model parameters. ``probabilities`` has a row per trie piece and a column per language."""

    languages: list[str]
    priors: np.ndarray
    probabilities: np.ndarray
    trie: PieceTrie

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory so later runs can use it without labels or fitting."""
        probabilities = pa.array(list(self.probabilities.T), pa.list_(pa.float64()))
        languages = pa.array(self.languages, pa.string())
        table = pa.table(
            {"lang": languages, "prior": self.priors, "probabilities": probabilities}
        )
        spark.createDataFrame(pa.table(self.trie._asdict())).write.parquet(
            f"{path}/trie"
        )
        spark.createDataFrame(table).write.parquet(f"{path}/languages")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by :meth:`save`."""
        nodes = spark.read.parquet(f"{path}/trie").toArrow().sort_by("steps")
        trie = PieceTrie(*(nodes[name].to_numpy() for name in PieceTrie._fields))
        table = spark.read.parquet(f"{path}/languages").toArrow().sort_by("lang")
        shape = len(table), trie.piece_at.max() + 1
        probabilities = (
            pc.list_flatten(table["probabilities"]).to_numpy().reshape(shape).T.copy()
        )
        return cls(
            table["lang"].to_pylist(), table["prior"].to_numpy(), probabilities, trie
        )


def read_pieces(path: str) -> list[bytes]:
    """Read the pieces of a tiktoken-format vocabulary, adding any missing single bytes."""
    pieces = {
        b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
        if line
    }
    return sorted(pieces - {b""} | {bytes([byte]) for byte in range(256)})


def _build_lattices(
    words: pa.Array, trie: PieceTrie, n_languages: int
) -> Iterator[tuple[np.ndarray, Lattice]]:
    """Yield (word indices, lattice) pairs, keeping each lattice bounded in size.

    Words are lowercased and prefixed with a space, then split into chunks if they are too long.
    """
    lowercased = pc.utf8_lower(words.cast(pa.string()))
    encoded = Ragged.of(pc.binary_join_element_wise("", lowercased, " "))
    word_ids, chunk_ids = expand_counts(-(-encoded.sizes // MAX_WORD_BYTES))
    bounds = np.append(
        encoded.offsets[word_ids] + chunk_ids * MAX_WORD_BYTES, len(encoded.values)
    )
    for low, high in bounded_ranges(np.diff(bounds), (1 << 20) // (n_languages + 8)):
        chunks = Ragged(
            encoded.values[bounds[low] : bounds[high]],
            bounds[low : high + 1] - bounds[low],
        )
        yield word_ids[low:high], Lattice(chunks, trie)


def fit_language_model(
    documents: DataFrame,
    vocabulary_path: str,
    documents_per_language: int = 2000,
    n_iter: int = 3,
) -> LanguageModel:
    """Fit a model on the rows that have a ``lang`` label and at least one letter in ``text``.

    Languages with more than ``documents_per_language`` rows are downsampled to roughly that many
    using a hash of ``doc_id`` and ``text``. Rows are not deduplicated. If no rows qualify, the
    model has no languages. More than ``MAX_LANGUAGES`` languages raises ``ValueError``, since the
    model is sent to every executor.
    """
    pieces = read_pieces(vocabulary_path)
    trie = PieceTrie.of(pieces)
    labelled = documents.select(
        document_id(), sanitized_text(), col("lang").cast("string")
    )
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    doc_counts = dict(sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} distinct values."
        )

    probabilities = np.full((len(pieces), len(doc_counts)), 1 / len(pieces))
    if doc_counts:
        lang_id = array_position(lit(list(doc_counts)), col("lang")).cast("int") - 1
        bucket = pmod(
            xxhash64("doc_id", "text"), lit(list(doc_counts.values()))[lang_id]
        )
        sample = labelled.filter(bucket < documents_per_language)
        with scratch_scope():
            word_counts = materialize(
                _count_words(sample.select(lang_id.alias("language"), "text"))
            )
            for _ in range(n_iter):
                probabilities = _run_em_step(word_counts, trie, probabilities)
    priors = np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
    return LanguageModel(list(doc_counts), priors, probabilities, trie)


def _count_words(texts: DataFrame) -> DataFrame:
    def count_batch_words(batches):
        for batch in bounded_batches(batches):
            words, offsets = split_words(Ragged.of(batch["text"]), _WORD_BYTES)
            lang_ids = np.repeat(batch["language"].to_numpy(), np.diff(offsets))
            word_table = pa.table({"language": lang_ids, "word": words})
            groups = word_table.group_by(["language", "word"], use_threads=False)
            yield from groups.aggregate([([], "count_all")]).to_batches()

    counts = texts.mapInArrow(
        count_batch_words, "language int, word binary, count_all long"
    )
    return counts.groupBy("language", "word").agg(
        F.sum("count_all").alias("occurrences")
    )


def _run_em_step(
    word_counts: DataFrame, trie: PieceTrie, probabilities: np.ndarray
) -> np.ndarray:
    """Run one EM iteration, collecting an expected count per piece and language to the driver."""

    def compute_expected_counts(batches):
        for batch in batches:
            for lang_id in batch["language"].unique().tolist():
                lang_batch = batch.filter(pc.equal(batch["language"], lang_id))
                occurrences = lang_batch["occurrences"].to_numpy()
                piece_counts = sum(
                    lattice.expected_counts(
                        probabilities[:, lang_id], occurrences[word_ids]
                    )
                    for word_ids, lattice in _build_lattices(
                        lang_batch["word"], trie, 1
                    )
                )
                piece_ids = np.flatnonzero(piece_counts)
                flat_indices = piece_ids * probabilities.shape[1] + lang_id
                yield pa.record_batch(
                    {"cell": flat_indices, "uses": piece_counts[piece_ids]}
                )

    partial_counts = word_counts.mapInArrow(
        compute_expected_counts, "cell long, uses double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    piece_counts = np.zeros_like(probabilities)
    piece_counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    frequencies = piece_counts / np.maximum(piece_counts.sum(axis=0), 1)
    return (1 - _SMOOTHING) * frequencies + max(
        _SMOOTHING / len(piece_counts), MIN_PROBABILITY
    )


def _build_word_scorer(
    probabilities: np.ndarray, *trie_arrays: np.ndarray
) -> WordCache:
    trie = PieceTrie(*trie_arrays)
    n_languages = probabilities.shape[1]

    def score_words(words: pa.Array) -> pa.Array:
        scores = np.zeros((len(words), n_languages))
        for word_ids, lattice in _build_lattices(words, trie, n_languages):
            np.add.at(scores, word_ids, lattice.log_likelihoods(probabilities))
        return pa.FixedSizeListArray.from_arrays(
            scores.astype(np.float32).ravel(), n_languages
        )

    return WordCache(score_words)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred`` and posterior ``score``.

    Predictions use only the text, which is never truncated. Ties go to the language that sorts
    first. Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts
    if the model has no languages. Duplicate rows and null ids are preserved.
    """
    if not model.languages:
        default_cols = [lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")]
        return documents.select(document_id(), *default_cols)
    get_scorer = cache_per_worker(
        documents.sparkSession, _build_word_scorer, model.probabilities, *model.trie
    )
    languages = pa.array(model.languages)
    log_priors = np.log(model.priors)

    def predict(batches):
        for batch in bounded_batches(
            batches, max_bytes=(48 << 20) // (len(languages) + 4)
        ):
            words, offsets = split_words(Ragged.of(batch["text"]), _WORD_BYTES)
            word_scores = (
                get_scorer()(words).flatten().to_numpy().reshape(-1, len(languages))
            )
            scores = Ragged(word_scores, offsets).sums(np.float64) + log_priors
            posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(
                axis=1
            )
            has_letter = batch["has_letter"]
            predictions = languages.take(scores.argmax(axis=1))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": pc.if_else(has_letter, predictions, UNDETERMINED),
                    "score": pc.if_else(has_letter, posterior, 0.0),
                }
            )

    texts = documents.select(document_id(), sanitized_text())
    texts = texts.withColumn("has_letter", col("text").rlike(_LETTER))
    return texts.mapInArrow(predict, "doc_id long, lang_pred string, score double")
