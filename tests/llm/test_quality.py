"""Tests for the quality rules. The low-quality texts are synthetic."""

import random
import re
from collections import Counter
from math import log2, sqrt

import pytest

from tapeline.llm.corpus import read_documents
from tapeline.llm.quality import (
    LanguageProfile,
    assess_quality,
    drop_low_quality,
    fit_and_assess,
    fit_profiles,
)
from tapeline.llm.reports import quality_verdicts
from tests.llm.naive import (
    LANGUAGES,
    documents,
    generate_text,
    text_counts,
    with_clashing_columns,
)
from tests.support import explain_plan, values

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def jensen_shannon_distance(dist_a, dist_b):
    pairs = [*zip(dist_a, dist_b), *zip(dist_b, dist_a)]
    return sqrt(sum(p * log2(2 * p / (p + q)) for p, q in pairs if p) / 2)


@pytest.fixture(scope="module")
def profiles(spark):
    noisy_texts = [generate_text(seed, 300).replace(" ", "### ") for seed in range(5)]
    aa_df = documents(
        spark, [None, *noisy_texts, *(generate_text(seed, 300) for seed in range(20))]
    )
    unlabelled_df = documents(
        spark, [generate_text(seed, 300, "bb") for seed in range(20)], lang=None
    )
    rare_df = documents(spark, ["too few"], lang="cc")
    return fit_profiles(
        with_clashing_columns(aa_df.union(unlabelled_df).union(rare_df), "word count"),
        6,
    )


def test_profiles_contain_stopwords_and_ignore_noisy_texts(profiles):
    assert [(profile.lang, set(profile.words)) for profile in profiles] == [
        (None, set(LANGUAGES["bb"][0])),
        ("aa", set(LANGUAGES["aa"][0])),
    ]
    assert profiles[1].characters[2:] == [0, 0, 0, 0]


def test_counts_match_reference(spark, profiles):
    rng = random.Random(1)
    parts = [*"aaab    \n\n\t\r\v\f#|é😀", chr(0xA0), chr(0x85), "a a a ", "a b "]
    texts = [
        None,
        *("".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(1500)),
    ]
    actual = values(
        assess_quality(documents(spark, texts), profiles), "doc_id", *COUNT_COLUMNS
    )
    assert actual == [(doc_id, *text_counts(text)) for doc_id, text in enumerate(texts)]


def test_distances_use_nearest_profile_and_break_ties_alphabetically(spark):
    char_freqs = [0.2, 0.7, 0.05, 0, 0.05, 0]
    word_freqs = {"the": 0.25, "of": 0.125}
    lang_profiles = [LanguageProfile(lang, char_freqs, word_freqs) for lang in "yx"]
    lang_profiles.append(LanguageProfile("far", char_freqs, {"der": 0.5}))
    (row,) = assess_quality(
        documents(spark, ["the Cat, the 123 #"]), lang_profiles
    ).collect()
    assert row.nearest_lang == "x"
    doc_char_freqs = [count / 16 for count in (4, 8, 1, 1, 1, 1)]
    assert row.char_distance == pytest.approx(
        jensen_shannon_distance(doc_char_freqs, char_freqs)
    )
    assert row.word_distance == pytest.approx(
        jensen_shannon_distance([0.4, 0, 0.6], [0.25, 0.125, 0.625])
    )


def test_assigns_expected_rejection_reasons(spark, profiles):
    rare_words = [word for word in generate_text("rare", 600).split() if len(word) > 3]
    phrase = " ".join(rare_words[:5])
    cases = [
        (None, "short"),
        (" ".join(rare_words[:9]), "short"),
        (" ".join(rare_words[:10]), None),
        (f"{phrase} {generate_text('filler', 40)} {phrase}", None),
        (f"{phrase} {generate_text('filler', 39)} {phrase}", "repetitive"),
        (generate_text("new", 300).upper(), "characters"),
        (generate_text("new", 300).replace(" ", "*** "), "characters"),
        (" ".join(rare_words), "words"),
        (" ".join(rare_words[:49]), None),
        (generate_text("mislabelled", 300, "bb"), None),
        (f"{generate_text('new', 20)} 4000000000000002", None),
        (generate_text("long", 100_000), None),
    ]
    assessed_df = assess_quality(
        documents(spark, [text for text, _ in cases]), profiles
    )
    assert values(assessed_df, "doc_id", "reason", "kept") == [
        (doc_id, reason, reason is None) for doc_id, (_, reason) in enumerate(cases)
    ]


def test_filter_preserves_valid_rows_and_computes_metrics_once(spark, profiles):
    df = documents(
        spark, [generate_text(1, 50)] * 3 + ["", "spam " * 100_000], [None, 1, 1, 2, 3]
    )
    df = with_clashing_columns(df, "kept words document reason")
    filtered_df = drop_low_quality(df, profiles)
    assert filtered_df.columns == df.columns
    assert values(filtered_df) == values(df)[:3]
    assert len(re.findall("array_remove", explain_plan(filtered_df))) == 1


@pytest.mark.parametrize("n_documents", [0, 12])
def test_fit_and_assess_matches_separate_calls(spark, n_documents):
    df = documents(
        spark,
        [None, "", *(generate_text(seed, 60) for seed in range(10))][:n_documents],
    )
    df = with_clashing_columns(df, "kinds char_shares")
    assert values(fit_and_assess(df)) == values(assess_quality(df, fit_profiles(df)))


def test_handles_empty_input(spark, profiles):
    empty_df = documents(spark, [])
    assert values(assess_quality(empty_df, profiles)) == fit_profiles(empty_df) == []
    no_profiles_df = assess_quality(documents(spark, ["hi", generate_text(1, 50)]), [])
    assert values(no_profiles_df, "doc_id", "kept") == [(0, False), (1, True)]


def test_sample_corpus_report_matches_labels_without_python_udfs(spark, sample_dir):
    report_df = quality_verdicts(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", explain_plan(report_df))
    texts = dict(values(read_documents(spark, sample_dir), "doc_id", "text"))
    labels = dict(
        values(spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id", "quality")
    )
    match_counts = Counter()
    for row in report_df.collect():
        assert row[1:6] == text_counts(texts[row.doc_id])
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
        if row.doc_id in labels and not row.base_failed:
            match_counts[row.kept == labels[row.doc_id]] += 1
    assert match_counts[True] > 0.98 * match_counts.total()
