"""Token totals must match a full recount after any sequence of batches, including replays."""

import random
from collections import defaultdict
from pathlib import Path

import pytest

from tapeline.llm.corpus import vocabulary_path
from tapeline.llm.reports import STORAGE_TOKENIZER, TRAINING_TOKENIZER
from tapeline.llm.token_ledger import TokenLedger, count_tokens
from tapeline.llm.tokens import tokenizer_version
from tapeline.sources.folders import Folder
from tests.llm.naive import documents, generate_text, token_ids, with_clashing_columns
from tests.support import inject_failure, values

CHANGES_SCHEMA = (
    "doc_id long, tokenizer string, source string, lang string, n_tokens long"
)


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path))


@pytest.fixture
def commit(spark, ledger):
    def commit_rows(batch_id, *rows):
        changes_df = with_clashing_columns(
            spark.createDataFrame(rows, CHANGES_SCHEMA), "sign entry n_docs"
        )
        return ledger.commit(batch_id, changes_df)

    return commit_rows


def test_totals_match_latest_entries_after_random_batches(ledger, commit):
    rng, latest_entries = random.Random(1), {}
    keys = [
        (doc_id, version) for doc_id in [None, *range(12)] for version in ("v1", None)
    ]
    for batch_index in range(4):
        batch = {
            key: (
                rng.choice(["web", None]),
                rng.choice("ab"),
                rng.choice([None, 0, 5, 1 << 40]),
            )
            for key in rng.sample(keys, 15)
        }
        assert commit(
            f"batch/{batch_index}", *((*key, *entry) for key, entry in batch.items())
        )
        if batch_index == 1:
            ledger.fold()
        latest_entries |= batch
        groups = defaultdict(list)
        for (_, version), (source, lang, n_tokens) in latest_entries.items():
            if n_tokens is not None:
                groups[source, lang, version].append(n_tokens)
        expected = {
            (*group, len(counts), sum(counts)) for group, counts in groups.items()
        }
        assert set(values(ledger.totals())) == expected


def test_replaying_committed_batch_is_noop(ledger, commit):
    assert commit("first", (1, "v", "web", "en", 10))
    assert commit("second", (1, "v", "books", "en", 12))
    assert not commit("first", (1, "v", "web", "en", 10))
    assert values(ledger.totals()) == [("books", "en", "v", 1, 12)]
    assert values(ledger.totals("first")) == [("web", "en", "v", 1, 10)]


def test_commits_do_not_read_compacted_deltas(ledger, commit):
    ledger.fold()
    commit("first", (1, "v", "web", "en", 10), (2, "v", "web", "en", 20))
    commit("second", (2, "v", "web", "en", 25), (None, "v", "web", "en", 100))
    ledger.fold()
    # Deliberately corrupt the compacted delta files so that any read of them fails.
    for file in Path(ledger.path).glob("batch-*/deltas/*.parquet"):
        file.write_bytes(b"damaged")
    assert not commit("first", (1, "v", "web", "en", 10))
    assert commit("third", (2, "v", "web", "en", None))
    assert commit("fourth", (None, "v", "web", "en", 1))
    assert ledger.batch_ids() == ["first", "second", "third", "fourth"]
    assert values(ledger.totals()) == [("web", "en", "v", 2, 11)]
    assert values(ledger.totals("second")) == [("web", "en", "v", 3, 135)]


def test_commit_deduplicates_by_key_and_prefers_deletes(ledger, commit):
    counts = [(1, 10), (1, 10), (1, 7), (2, 99), (2, None), (3, None)]
    commit(
        "only", *((doc_id, "v", "web", "en", n_tokens) for doc_id, n_tokens in counts)
    )
    assert values(ledger.totals()) == [("web", "en", "v", 1, 10)]


def test_failed_batch_is_counted_only_after_retry(ledger, commit):
    assert values(ledger.totals()) == []
    assert commit("empty")
    with inject_failure(Folder, "write_new"):
        commit("stopped", (1, "v", "web", "en", 10))
    # Simulate a crash between creating the commit marker and writing its contents.
    Path(ledger.path, "commits", f"{1:012d}").touch()
    assert values(ledger.totals()) == []
    assert commit("stopped", (1, "v", "web", "en", 10))
    assert ledger.batch_ids() == ["empty", "stopped"]
    assert values(ledger.totals()) == [("web", "en", "v", 1, 10)]


def test_edge_case_texts_are_counted_per_tokenizer_version(spark, ledger):
    texts = [None, "", "Twice.", generate_text(1, 50_000)]
    docs_df = documents(spark, [*texts, "Twice."], [0, 1, 2, 3, 2], lang=None)
    docs_df = with_clashing_columns(docs_df, "n_tokens tokenizer")
    expected = []
    for name in (TRAINING_TOKENIZER, STORAGE_TOKENIZER):
        path = vocabulary_path(name)
        ledger.commit(name, count_tokens(docs_df, path))
        n_tokens = sum(len(token_ids(name, text)) for text in texts)
        expected.append(("web", None, tokenizer_version(path), 4, n_tokens))
    assert values(ledger.totals()) == expected
