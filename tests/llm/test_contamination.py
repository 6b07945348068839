"""Benchmark contamination tests, checked against naive edit distance. Test items are synthetic."""

import random

from tapeline.llm.contamination import (
    LeakFinder,
    find_best_fuzzy_match,
    drop_contaminated,
    find_leaks,
)
from tapeline.llm.corpus import read_benchmark, read_documents
from tapeline.llm.reports import benchmark_contamination
from tests.llm.naive import (
    documents,
    edit_distance,
    generate_text,
    with_clashing_columns,
)
from tests.support import values

QUESTION = generate_text("question", 20)
ANSWER = generate_text("answer", 15)


def make_benchmark(spark, *items):
    return spark.createDataFrame(items, "item_id long, text string")


def test_bit_parallel_edit_distance_matches_reference():
    rng = random.Random(1)
    for _ in range(300):
        pattern, text = (
            rng.choices("abc", k=rng.randrange(min_len, 90)) for min_len in (1, 0)
        )
        edits, end = find_best_fuzzy_match(pattern, text)
        assert edits == edit_distance(pattern, text, anywhere=True)
        assert edits == edit_distance(pattern, text[:end], anywhere=True)
        assert end == 0 or edits < edit_distance(
            pattern, text[: end - 1], anywhere=True
        )


def test_scan_finds_all_matches_within_max_edit_distance():
    rng, seen_distances = random.Random(2), set()
    for _ in range(400):
        item = rng.choices("abcdef", k=25)
        words = list(item)
        for _ in range(rng.randrange(12)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = rng.choices(
                "abcdef", k=rng.randrange(2)
            )
        words = (
            rng.choices("abcdef", k=rng.randrange(30))
            + words
            + rng.choices("abcdef", k=3)
        )
        text = " ".join(words)
        edits = edit_distance(item, words, anywhere=True)
        leaks = LeakFinder([(1, " ".join(item))], 0.2, 10).scan(text)
        assert [leak["edits"] for leak in leaks] == ([edits] if edits <= 5 else [])
        for leak in leaks:
            assert (
                edit_distance(item, text[leak["start"] : leak["end"]].split()) == edits
            )
        seen_distances.add(edits)
    assert seen_distances >= {0, 5, 6}


def test_finds_reformatted_items_single_lines_and_short_items(spark):
    reformatted = QUESTION.upper().replace(" ", ",\n")
    ideographs = "".join(map(chr, range(0x4E00, 0x4E14)))
    items = [
        (1, QUESTION),
        (2, f"{generate_text('lead', 30)}\n{ANSWER}"),
        (3, "the of"),
        (4, ideographs),
    ]
    texts = [
        f"😀 “{reformatted}” end",
        f"So: {ANSWER}.",
        "The of!",
        "in the of it",
        f"前{ideographs}",
    ]
    leaks_df = find_leaks(
        documents(spark, texts), make_benchmark(spark, *items), block_characters=150
    )
    actual = values(leaks_df, "doc_id", "item_id", "whole_item", "start", "end")
    assert [
        (item, is_whole, texts[i][start:end])
        for i, item, is_whole, start, end in actual
    ] == [
        (1, True, reformatted),
        (2, False, ANSWER),
        (3, True, "The of"),
        (4, True, ideographs),
    ]


def test_finds_exact_matches_of_short_items_within_text():
    for n_words in range(1, 10):
        item = generate_text(n_words, n_words, "bb")
        finder, text = LeakFinder([(1, item)], 0.2, 10), f"{QUESTION}: {item}. {ANSWER}"
        actual = [
            (leak["edits"], text[leak["start"] : leak["end"]])
            for leak in finder.scan(text)
        ]
        assert actual == ([(0, item)] if n_words > 3 else [])
        assert len(finder.scan(item)) == 1
        assert finder.scan(f"{QUESTION} {item}x {ANSWER}") == []


def test_handles_edge_case_rows(spark, no_broadcasts):
    rows = [
        (None, QUESTION),
        (None, "clean"),
        (1, None),
        (2, ""),
        (3, ANSWER),
        (3, ANSWER),
    ]
    rows += [
        (4, f"{generate_text(1, 200_000)} {QUESTION}"),
        (5, f"{QUESTION} {QUESTION}"),
    ]
    df = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    df = with_clashing_columns(df, "text_hash item_id edits")
    items_df = make_benchmark(
        spark, (1, QUESTION), (1, QUESTION), (None, QUESTION), (2, None), (3, "?")
    )
    assert values(
        find_leaks(df, items_df).filter("doc_id = 5"), "item_id", "start"
    ) == [
        (None, 0),
        (1, 0),
    ]
    cleaned_df = drop_contaminated(df, items_df)
    assert cleaned_df.columns == df.columns
    assert values(cleaned_df, "doc_id", "text") == rows[1:6]


def test_handles_empty_input(spark):
    assert (
        values(find_leaks(documents(spark, []), make_benchmark(spark, (1, QUESTION))))
        == []
    )
    assert (
        drop_contaminated(documents(spark, [QUESTION]), make_benchmark(spark)).count()
        == 1
    )


def test_sample_corpus_report_matches_substring_search(spark, sample_dir):
    items = values(read_benchmark(spark, sample_dir), "text")
    texts = dict(values(read_documents(spark, sample_dir), "doc_id", "text"))
    report = dict(
        values(benchmark_contamination(spark, sample_dir), "doc_id", "contaminated")
    )
    assert any(report.values())
    assert report == {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
