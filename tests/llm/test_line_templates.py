"""Tests for boilerplate line removal. The footers and the names in them are synthetic."""

import math
import random
from collections import Counter, defaultdict
from os.path import getsize
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import spark_partition_id

from tapeline.llm import line_templates
from tapeline.llm.corpus import MAX_BROADCAST_SETTING, read_documents
from tapeline.llm.line_templates import drop_template_lines, find_template_lines
from tapeline.llm.reports import texts_without_boilerplate
from tapeline.sources.scratch import materialize
from tests.llm.naive import documents, generate_text, with_clashing_columns
from tests.support import override_spark_conf, values

FOOTER = "Subscribe to our weekly newsletter"


def recurring_lines(texts, min_support):
    """Find lines with a recurring template. Only valid for lines of up to 50 digit-free tokens."""
    lines = {
        (doc_id, line_no): [
            (len(tokens), *tokens[:2], *field) for field in enumerate(tokens)
        ]
        for doc_id, text in enumerate(texts)
        for line_no, tokens in enumerate(map(str.split, text.split("\n")))
    }
    support = Counter(field for fields in lines.values() for field in fields)
    lines_by_template = defaultdict(list)
    required_docs = {}
    for line_key, fields in lines.items():
        size = min(
            sum(
                len(field[-1]) + 1 for field in fields if support[field] >= min_support
            ),
            16,
        )
        required_docs[line_key] = math.ceil(min_support * (2 - size / 16))
        for cutoff in sorted({support[field] for field in fields}, reverse=True):
            fixed = tuple(field for field in fields if support[field] >= cutoff)
            is_long = sum(len(field[-1]) + 1 for field in fixed) >= 16
            if (
                cutoff >= min_support
                and len(fixed) / len(fields) >= 0.6
                and (is_long or size < 16)
            ):
                lines_by_template[fixed].append(line_key)
                break
    return sorted(
        (*line_key, line_key == min(line_keys))
        for line_keys in lines_by_template.values()
        if len({texts[doc_id] for doc_id, _ in line_keys})
        >= min(map(required_docs.get, line_keys))
        for line_key in line_keys
    )


def test_template_lines_match_reference(spark, no_broadcasts):
    rng = random.Random(1)

    def generate_line():
        words = ["alpha", "be", "gamma", "do", "epsilon", "f"]
        return " ".join(rng.choices(words, [9, 4, 2, 1, 1, 1], k=rng.randrange(9)))

    texts = [
        "\n".join(generate_line() for _ in range(rng.randrange(6))) for _ in range(400)
    ]
    matches_df = find_template_lines(documents(spark, texts), min_documents=3)
    expected = recurring_lines(texts, 3)
    assert 50 < len(expected) < 800
    assert values(matches_df, "doc_id", "line_no", "is_first") == expected


def test_generalises_variable_fields_and_keeps_first_occurrence(spark):
    passage = generate_text("passage", 80).split()

    def make_page(page_no, with_boilerplate):
        name = "n" * (page_no + 1)
        body = [generate_text(page_no, 30), "", "Yes, it is."]
        body += [
            f"It was {generate_text(page_no, 6, 'bb')}",
            f"{page_no}.5 {page_no}000 7000000 8000000",
        ]
        boilerplate = [
            f"Page {page_no} of 12",
            f"  Posted by {name} in the {name}s forum, thank you\r",
            f"2024-03-{page_no:02} INFO session closed for user {name}",
            " ".join([*passage[:40], name, *passage[41:]]),
        ]
        return "\n".join(
            [*boilerplate[:2], *body, *boilerplate[2:]] if with_boilerplate else body
        )

    df = documents(spark, [make_page(page_no, True) for page_no in range(12)])
    assert values(
        drop_template_lines(df, count_as="removed"), "doc_id", "text", "removed"
    ) == [
        (page_no, make_page(page_no, page_no == 0), 4 * (page_no > 0))
        for page_no in range(12)
    ]


def test_duplicate_documents_are_not_boilerplate(spark):
    texts = [generate_text("copied", 30)] * 50 + [
        f"{generate_text(seed, 9)}\n{FOOTER}" for seed in range(9)
    ] * 2
    assert values(find_template_lines(documents(spark, texts))) == []


def test_deduplicates_long_passages_shared_by_two_or_more_distinct_texts(spark):
    passages = [
        (generate_text("two", 51), 2),
        (generate_text("three", 86), 3),
        (generate_text("nine", 400), 9),
    ]
    rows = [
        (f"{generate_text((count, i), 20)}\n{passage}", int(i > 0))
        for passage, count in passages
        for i in range(count)
    ]
    rows += [
        (f"{generate_text(seed, 20)}\n{generate_text('shorter', 50)}", 0)
        for seed in range(2)
    ]
    rows += [(generate_text("copied", 80), 0)] * 2
    cleaned_df = drop_template_lines(
        documents(spark, [text for text, _ in rows]), count_as="removed"
    )
    assert values(cleaned_df, "doc_id", "text", "removed") == [
        (doc_id, text.split("\n")[0] if n_removed else text, n_removed)
        for doc_id, (text, n_removed) in enumerate(rows)
    ]


def test_shorter_lines_require_higher_document_frequency(spark):
    to_drop = {"Read more": 14, "Advertisement": 12, "Privacy Policy": 11, "|": 19}
    to_keep = {"Thank you": 13, "No.": 17}
    lines = [line for line, count in (to_drop | to_keep).items() for _ in range(count)]
    texts = [f"{generate_text(seed, 9)}\n{line}" for seed, line in enumerate(lines)]
    cleaned_texts = values(drop_template_lines(documents(spark, texts)), "text")
    remaining_counts = Counter(
        line for text in cleaned_texts for line in text.split("\n")[1:]
    )
    assert remaining_counts == dict.fromkeys(to_drop, 1) | to_keep


@pytest.mark.parametrize("small_leaf_bytes", [0, 1 << 20])
def test_fixed_token_ratio_applies_at_any_line_length(
    spark, monkeypatch, small_leaf_bytes
):
    monkeypatch.setattr(line_templates, "_SMALL_LEAF_BYTES", small_leaf_bytes)
    variable_positions = [i for i in range(500) if i % 5 in (2, 4)]
    to_drop = [
        (80, range(5, 80, 11)),
        (40, variable_positions),
        (500, variable_positions),
    ]
    to_keep = [(45, [3, *variable_positions]), (100, [3, *variable_positions])]

    def make_text(doc_id, line_specs):
        def make_line(n_tokens, positions):
            words = enumerate(generate_text(n_tokens, n_tokens).split())
            return " ".join(
                "x" * (doc_id + 1) if i in positions else word for i, word in words
            )

        return "\n".join(make_line(*spec) for spec in line_specs)

    texts = [make_text(doc_id, to_drop + to_keep) for doc_id in range(12)]
    expected = [texts[0], *(make_text(doc_id, to_keep) for doc_id in range(1, 12))]
    cleaned_df = drop_template_lines(documents(spark, texts))
    assert values(cleaned_df, "doc_id", "text") == list(enumerate(expected))


@pytest.fixture
def saved_sizes(monkeypatch):
    """Record the row count and byte size of each scratch table written by template detection."""
    sizes = []

    def materialize_spy(df):
        scratch_df = materialize(df)
        n_bytes = sum(getsize(urlparse(file).path) for file in scratch_df.inputFiles())
        sizes.append((scratch_df.count(), n_bytes))
        return scratch_df

    monkeypatch.setattr(line_templates, "materialize", materialize_spy)
    return sizes


def test_scratch_tables_do_not_store_full_text_or_per_token_rows(spark, saved_sizes):
    texts = [
        f"{generate_text(seed, 5000 + seed)}\n{generate_text(f'pair {seed // 2}', 60)}"
        for seed in range(40)
    ]
    matches_df = find_template_lines(documents(spark, texts))
    assert values(matches_df, "doc_id", "line_no") == [
        (doc_id, 1) for doc_id in range(40)
    ]
    assert sum(n_bytes for _, n_bytes in saved_sizes) < sum(map(len, texts)) / 10
    assert max(n_rows for n_rows, _ in saved_sizes) <= 2 * len(texts)


def test_near_duplicates_in_large_leaf_share_token_counts(spark, saved_sizes):
    texts = [
        f"{generate_text('passage', 200)} {'x' * length}" for length in range(1, 301)
    ]
    matches_df = find_template_lines(documents(spark, texts))
    assert values(matches_df, "doc_id", "n_documents") == [
        (doc_id, 300) for doc_id in range(300)
    ]
    assert max(n_rows for n_rows, _ in saved_sizes) < 5 * len(texts)


def test_most_unchanged_documents_are_not_shuffled(spark):
    bodies = [generate_text(seed, 9) for seed in range(1000)]
    texts = [f"{text}\n{FOOTER}" for text in bodies[:100]] + bodies[100:]
    shuffle_join_conf = {
        MAX_BROADCAST_SETTING: "100",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with override_spark_conf(spark, shuffle_join_conf):
        cleaned_df = drop_template_lines(
            materialize(documents(spark, texts).coalesce(1))
        )
        rows = values(cleaned_df, "doc_id", "text", spark_partition_id())
    assert [text for _, text, _ in rows] == [texts[0], *bodies[1:]]
    assert max(Counter(partition for *_, partition in rows[100:]).values()) > 850


@pytest.mark.parametrize("small_leaf_bytes", [0, 1 << 20])
def test_duplicate_rows_add_only_their_own_lines_to_support(
    spark, monkeypatch, no_broadcasts, small_leaf_bytes
):
    monkeypatch.setattr(line_templates, "_SMALL_LEAF_BYTES", small_leaf_bytes)
    texts = [f"{FOOTER} {word}" for word in ("now", "now", "today", "here")]
    df = documents(spark, texts, [None, None, 1, 2])
    assert values(find_template_lines(df, min_documents=3), "doc_id", "is_first") == [
        *[(None, True)] * 2,
        (1, False),
        (2, False),
    ]


def test_handles_edge_case_rows(spark):
    long_text = (
        "\n".join(f"{generate_text(seed, 5)} {FOOTER}" for seed in range(2))
        + " word" * 200_000
    )
    rows = [(None, f"a\n{FOOTER}", "a"), (1, None, None), (2, "", ""), (3, FOOTER, "")]
    rows += [(4, f"{FOOTER}\nb\n", "b\n")] * 2 + [
        (4, "same id\nother text", "same id\nother text")
    ]
    rows += [(5, long_text + f"\n{FOOTER}" * 20_000, long_text)]
    df = documents(spark, [row[1] for row in rows], [row[0] for row in rows])
    df = with_clashing_columns(df, "lines text_hash line_no form")
    cleaned_df = drop_template_lines(df, keep_first=False, min_documents=4)
    assert cleaned_df.columns == df.columns
    assert values(cleaned_df, "doc_id", "text") == [
        (doc_id, text) for doc_id, _, text in rows
    ]
    assert values(drop_template_lines(documents(spark, []))) == []


def test_sample_corpus_drops_frequent_lines_and_keeps_most_unique_lines(
    spark, sample_dir
):
    def count_lines(df):
        texts = set(values(df, "text"))
        return Counter(line for text in texts for line in set(text.split("\n")))

    before = count_lines(read_documents(spark, sample_dir))
    after = count_lines(texts_without_boilerplate(spark, sample_dir))
    frequent = [line for line, count in before.items() if count >= 10]
    unique = [line for line, count in before.items() if count == 1]
    assert frequent
    assert all(after[line] <= 1 for line in frequent)
    assert sum(after[line] for line in unique) > 0.99 * len(unique)
