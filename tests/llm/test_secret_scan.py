"""Tests for secret scanning. All keys and passwords here are fake and grant no access."""

import random
import re
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from math import sqrt
from statistics import NormalDist

import pytest
from pyspark.sql.functions import lit

from tapeline.llm.corpus import read_documents
from tapeline.llm.randomness import ALPHABETS, chi_squared_tail, with_randomness
from tapeline.llm.reports import secret_spans
from tapeline.llm.secret_scan import (
    _find_candidates,
    _filter_random_tokens,
    find_secrets,
)
from tests.llm.naive import (
    documents,
    generate_text,
    find_secrets_by_pattern,
    with_clashing_columns,
)
from tests.support import explain_plan, values


def make_fake_key(rng, encoding, length):
    return "".join(rng.choices(ALPHABETS[encoding], k=length))


def test_known_pattern_spans_match_reference(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    parts = [
        "token",
        "API_Key",
        "PassWord",
        "ſecret",
        "AKIA",
        "ABCDEFG1",
        "0123456789ab",
        "abc",
    ]
    parts += [*"==:: \"'😀\n", "token=", "secret: '"]
    texts = [
        None,
        *("".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(3000)),
    ]
    df = read_documents(spark, sample_dir).union(
        documents(spark, texts, range(-3001, 0))
    )
    df.write.parquet(f"{tmp_path}/documents.parquet")
    report = {row.doc_id: row for row in secret_spans(spark, str(tmp_path)).collect()}
    seen_kinds = set()
    for doc_id, text in values(df, "doc_id", "text"):
        spans, row = find_secrets_by_pattern(text), report[doc_id]
        kind_counts = Counter(span.split(":")[0] for span in spans)
        assert row[1:4] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert re.findall("(?:assign|access|hex)[^,]*", row.spans) == spans
        seen_kinds |= set(kind_counts)
    assert len(seen_kinds) == 3


def test_chi_squared_tail_matches_published_values(spark):
    tails = [chi_squared_tail(lit(x), lit(k)) for x, k in [(24.996, 15), (92.010, 63)]]
    assert spark.range(1).select(*tails).first() == pytest.approx(
        [0.05, 0.01], rel=0.01
    )


def test_runs_and_serial_correlation_p_values(spark):
    token = make_fake_key(random.Random(2), "hex", 50)
    (row,) = with_randomness(
        spark.createDataFrame([(token,)], "token string")
    ).collect()
    products = [a * b for a, b in pairwise(int(symbol, 16) - 7.5 for symbol in token)]
    crossings = sum(product < 0 for product in products)
    z_scores = [
        (crossings - 49 / 2) / sqrt(49 / 4),
        sum(products) / (255 / 12) / sqrt(49),
    ]
    assert row.encoding == "hex"
    expected = [2 * NormalDist().cdf(-abs(z)) for z in z_scores]
    assert [row.p_runs, row.p_serial] == pytest.approx(expected, abs=1e-6)


def test_detects_random_keys_in_all_encodings_and_ignores_non_random_tokens(spark):
    rng = random.Random(3)
    keys = [
        make_fake_key(rng, name, size)
        for name in ALPHABETS
        for size in [24, 40, 100] * 15
    ]
    non_random_tokens = [
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "A1A1A1A1A1A1A1A1A1A1A1A1A1",
        "AbstractSingletonProxyFactoryBeanDefinition",
        "src/main/resources/templates/version2/index",
        "Donaudampfschifffahrtsgesellschaft",
        "12345678901234567890123",
        "x9" * 50_000,
    ]
    texts = [f"😀 use {token}, then" for token in [*non_random_tokens, *keys]]
    matches = values(find_secrets(documents(spark, texts)).where("kind = 'random'"))
    detected_tokens = {
        texts[doc_id][start:end] for doc_id, _, start, end, *_ in matches
    }
    assert detected_tokens <= set(keys)
    assert len(detected_tokens) > 0.97 * len(keys)
    assert {row[4] for row in matches} == set(ALPHABETS)


def test_applies_step_up_fdr_control_by_token_length(spark):
    p_values = [0.0, 0.021, 0.021, 0.045, 0.9]
    rows = [("hex", 0, length, p_value) for length in (20, 40) for p_value in p_values]
    tokens_df = spark.createDataFrame(
        rows, "encoding string, start int, end int, p_value double"
    )
    assert values(_filter_random_tokens(tokens_df, 0.05, 20), "end", "p_value") == [
        *((20, p_value) for p_value in p_values[3:]),
        *((40, p_value) for p_value in p_values[1:]),
    ]


def test_handles_edge_case_rows(spark):
    padding = generate_text(1, 100_000)
    texts = ["token=abcdef", None, "", "token=abcdef", "token=abcdef"]
    texts.append(padding + " token=abcdef" * 20_000)
    df = documents(spark, texts, [None, 1, 2, 3, 3, 4])
    df = with_clashing_columns(df, "kind token start level")
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", explain_plan(_find_candidates(df, 20))
    )
    assert values(find_secrets(df), "doc_id", "start") == [
        (None, 0),
        (3, 0),
        (3, 0),
        *((4, len(padding) + 1 + 13 * i) for i in range(20_000)),
    ]
    assert values(find_secrets(documents(spark, []))) == []
