"""Near-duplicate detection tests, checked against brute-force pairwise comparison."""

import random

import pyarrow as pa
import pytest

from tapeline.llm import near_duplicates
from tapeline.llm.corpus import read_documents
from tapeline.llm.minhash import shingle_sets, signatures
from tapeline.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tapeline.llm.reports import near_duplicate_groups
from tests.llm import naive
from tests.llm.naive import documents, generate_text, with_clashing_columns
from tests.support import values


def numbered_words(start, end, prefix="w"):
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"x{rng.random()}"
    return " ".join(words)


def assert_matches_brute_force(actual_df, texts):
    groups = naive.near_duplicate_groups(texts)
    assert values(actual_df) == [
        (doc_id, len(naive.shingles(text)), groups[doc_id], groups[doc_id] == doc_id)
        for doc_id, text in sorted(texts.items())
    ]


@pytest.mark.parametrize("n_shingles", [4, 40, 4000])
def test_minhash_estimates_jaccard_similarity_even_with_mostly_empty_bins(n_shingles):
    starts = (0, n_shingles // 4)
    texts = [
        numbered_words(start, start + n_shingles + 4, f"{pair}-")
        for pair in range(60)
        for start in starts
    ]
    minhashes = signatures(shingle_sets(pa.array(texts), 5), 128)
    assert (minhashes != 0).all()
    assert (minhashes[::2] == minhashes[1::2]).mean() == pytest.approx(3 / 5, abs=0.02)


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    texts = dict(values(read_documents(spark, sample_dir), "doc_id", "text"))
    assert_matches_brute_force(near_duplicate_groups(spark, sample_dir), texts)


def test_handles_threshold_boundaries_transitive_chains_and_non_centre_edges(
    spark, no_broadcasts
):
    rng = random.Random(3)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one\t",
        "É",
        "é",
        "a b c d",
        "a b c d e",
        "a b c d e f",
    ]
    texts += [numbered_words(0, 104, "at"), numbered_words(0, 79, "at")]
    texts += [numbered_words(0, 104, "below"), numbered_words(0, 78, "below")]
    texts += [numbered_words(10 * i, 10 * i + 100, "chain") for i in range(30)]
    for seed in range(4):
        original = generate_text(seed, 120)
        variants = [
            apply_random_edits(rng, original, rng.randrange(2, 7)) for _ in range(25)
        ]
        texts += [
            original,
            *variants,
            *(apply_random_edits(rng, text, 3) for text in variants),
        ]
    rng.shuffle(texts)
    assert_matches_brute_force(
        find_near_duplicates(documents(spark, texts)), dict(enumerate(texts))
    )


def test_rare_shingle_filter_has_no_false_negatives(spark):
    rng = random.Random(4)
    sets = [frozenset(rng.sample(range(13), rng.randrange(1, 13))) for _ in range(90)]
    rows = [(node, node % 7, list(shingles)) for node, shingles in enumerate(sets)]
    df = spark.createDataFrame(rows, "node long, component long, shingles array<long>")
    candidates = set(
        map(frozenset, values(near_duplicates._find_remaining_candidates(df, 75)))
    )
    expected_edges = {
        frozenset([a, b])
        for a, set_a in enumerate(sets)
        for b, set_b in enumerate(sets)
        if a % 7 != b % 7 and 4 * len(set_a & set_b) >= 3 * len(set_a | set_b)
    }
    assert expected_edges
    assert expected_edges <= candidates


def test_comparison_count_is_bounded_for_large_groups_and_common_passages(
    spark, monkeypatch
):
    rng = random.Random(5)
    pair_counts = []
    real_confirmed = near_duplicates._confirmed
    original = generate_text("copied", 200)
    passage = generate_text("quoted", 100)
    texts = [original] * 400 + [
        apply_random_edits(rng, original, 2) for _ in range(400)
    ]
    texts += [f"{passage} {generate_text(seed, 25)}" for seed in range(400)]

    def confirmed_spy(candidates_df, *args):
        pair_counts.append(candidates_df.distinct().count())
        return real_confirmed(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", confirmed_spy)
    deduplicated_df = find_near_duplicates(documents(spark, texts)).filter("kept")
    assert values(deduplicated_df, "doc_id") == [0, *range(800, 1200)]
    assert sum(pair_counts) < 5 * len(texts)


def test_handles_edge_case_rows(spark):
    long_text = numbered_words(0, 200_000)
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    rows = [
        (None, text_a),
        (1, text_a),
        (1, text_a),
        (2, text_b),
        (3, text_a),
        (3, text_b),
    ]
    rows += [(4, long_text), (5, f"{long_text} more"), (6, None), (7, None)]
    df = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    df = with_clashing_columns(df, "kept count node row")
    assert values(find_near_duplicates(df), "component_id") == [
        None,
        1,
        1,
        1,
        1,
        1,
        4,
        4,
        6,
        7,
    ]
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert values(deduplicated_df, "doc_id") == [None, 1, 4, 6, 7]


def test_handles_empty_input(spark):
    assert values(find_near_duplicates(documents(spark, []))) == []
