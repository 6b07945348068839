"""Language identification tests: marginalization over segmentations and held-out accuracy."""

from collections import Counter
from math import log, prod

import numpy as np
import pyarrow as pa
import pytest

from tapeline.llm.batches import Ragged
from tapeline.llm.corpus import read_documents, vocabulary_path
from tapeline.llm.language import LanguageModel, fit_language_model, identify_languages
from tapeline.llm.lattice import MAX_WORD_BYTES, MIN_PROBABILITY, Lattice, PieceTrie
from tapeline.llm.reports import LANGUAGE_VOCABULARY, language_predictions
from tests.llm.naive import documents, generate_text, with_clashing_columns
from tests.support import values

PIECES = [b"a", b"b", b"c", b"ab", b"bc", b"abc", b"cab", b"aa", b"abca"]
WORDS = [b"abcabc", b"a", b"aaaa", b"cabca", b"bb"]


def segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


def make_lattice(words):
    return Lattice(Ragged.of(pa.array(words)), PieceTrie.of(PIECES))


def fit(df, **options):
    return fit_language_model(df, vocabulary_path(LANGUAGE_VOCABULARY), **options)


@pytest.fixture(scope="module")
def model(spark):
    aa_df, bb_df, unlabelled_df = (
        documents(
            spark,
            [None, *(generate_text(seed, 80, lang) for seed in range(40))],
            lang=label,
        )
        for lang, label in [("aa", "aa"), ("bb", "bb"), ("bb", None)]
    )
    df = with_clashing_columns(
        aa_df.union(bb_df).union(unlabelled_df), "language word count"
    )
    return fit(df, documents_per_language=20)


def test_forward_pass_sums_over_all_segmentations():
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)), 2).T
    expected = [
        [
            log(sum(prod(dist[pieces]) for pieces in segmentations(word)))
            for dist in probabilities.T
        ]
        for word in WORDS
    ]
    assert make_lattice(WORDS).log_likelihoods(probabilities) == pytest.approx(
        np.array(expected)
    )


def test_expected_counts_weight_segmentations_by_probability():
    probabilities = np.random.default_rng(2).dirichlet(np.ones(len(PIECES)))
    word_counts = np.arange(1, len(WORDS) + 1)
    expected = np.zeros(len(PIECES))
    for word, count in zip(WORDS, word_counts):
        weights = [
            (pieces, prod(probabilities[pieces])) for pieces in segmentations(word)
        ]
        for pieces, weight in weights:
            np.add.at(expected, pieces, count * weight / sum(w for _, w in weights))
    assert make_lattice(WORDS).expected_counts(
        probabilities, word_counts
    ) == pytest.approx(expected)


def test_long_word_likelihoods_do_not_underflow_or_overflow():
    extreme_probs = np.array([[MIN_PROBABILITY, 1.0]] * len(PIECES))
    (scores,) = make_lattice([b"b" * MAX_WORD_BYTES]).log_likelihoods(extreme_probs)
    assert scores == pytest.approx([MAX_WORD_BYTES * log(MIN_PROBABILITY), 0], abs=1e-9)


def test_handles_edge_case_texts(spark, model):
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 + 3 € …", "und"),
        (generate_text("new", 30, "bb").upper(), "bb"),
        (generate_text("new", 30, "bb").upper(), "bb"),
        (generate_text("new", 3000, "aa").replace(" ", ""), "aa"),
        (
            f"{generate_text('start', 2000, 'aa')} {generate_text('rest', 200_000, 'bb')}",
            "bb",
        ),
    ]
    df = documents(spark, [text for text, _ in cases], [None, 1, 2, 3, 3, 4, 5])
    actual = values(
        identify_languages(with_clashing_columns(df, "score has_letter"), model)
    )
    assert [row[1] for row in actual] == [lang for _, lang in cases]
    assert all(
        score == 0 if lang == "und" else 0.99 < score <= 1 for _, lang, score in actual
    )


def test_model_save_load_round_trip(spark, model, tmp_path):
    for name, original in {"fitted": model, "empty": fit(documents(spark, []))}.items():
        original.save(spark, f"{tmp_path}/{name}")
        np.testing.assert_equal(
            LanguageModel.load(spark, f"{tmp_path}/{name}"), original
        )


def test_breaks_language_ties_alphabetically(spark):
    tied_model = fit(
        documents(spark, ["same"], lang="y").union(documents(spark, ["same"], lang="x"))
    )
    assert values(identify_languages(documents(spark, ["same"]), tied_model)) == [
        (0, "x", 0.5)
    ]


def test_handles_empty_input(spark, model):
    empty_df = documents(spark, [])
    assert values(identify_languages(empty_df, model)) == []
    assert values(identify_languages(documents(spark, ["word"]), fit(empty_df))) == [
        (0, "und", 0)
    ]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    df = read_documents(spark, sample_dir)
    mislabel_expr = "if(crc32(string(doc_id)) % 3 = 1, 'wrong', lang) AS lang"
    df.selectExpr("doc_id", "text", mislabel_expr).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    held_out_df = (
        language_predictions(spark, str(tmp_path)).join(df, "doc_id").filter("held_out")
    )
    match_counts = Counter(row.lang == row.lang_pred for row in held_out_df.collect())
    assert match_counts[True] > 0.99 * match_counts.total() > 300
