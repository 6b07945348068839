"""Tests for resuming interrupted pipeline runs and for the single-operator CLI."""

import pytest

from tapeline.llm.__main__ import main
from tapeline.llm.stages import StageTables
from tapeline.sources.scratch import materialize
from tests.llm.naive import documents
from tests.support import values


@pytest.fixture
def corpus(spark, tmp_path):
    texts = ["All rights reserved.", None, "two", "three"]
    documents(spark, texts).write.parquet(f"{tmp_path}/corpus/documents.parquet")
    return f"{tmp_path}/corpus"


def make_filter_stage(condition, calls):
    def stage(spark, docs, data_dir):
        calls.append(condition)
        return materialize(docs.filter(condition))

    return stage


def failing_stage(spark, docs, data_dir):
    raise ConnectionError("The cluster is gone.")


def test_resume_reruns_only_the_incomplete_stage(spark, corpus, tmp_path):
    tables = StageTables(spark, f"{tmp_path}/stages")
    calls = []
    first_stage = ("keep-some", make_filter_stage("doc_id > 0", calls))
    with pytest.raises(ConnectionError):
        tables.run([first_stage, ("keep", failing_stage)], corpus)
    with pytest.raises(LookupError):
        tables.read("keep")
    # Simulate a job killed after writing a stage's output but before marking it complete.
    documents(spark, ["stale"]).write.parquet(f"{tables.path}/keep-{'0' * 32}/rows")

    stages = [first_stage, ("keep", make_filter_stage("doc_id < 3", calls))]
    assert values(tables.run(stages, corpus), "doc_id") == [1, 2]
    assert values(tables.run(stages, f"{corpus}/"), "doc_id") == [1, 2]
    assert values(tables.read("keep-some"), "doc_id") == [1, 2, 3]
    assert calls == ["doc_id > 0", "doc_id < 3"]


def test_rejects_checkpoints_from_another_corpus(spark, corpus, tmp_path):
    tables = StageTables(spark, f"{tmp_path}/stages")
    assert values(tables.run([("none", make_filter_stage("false", []))], corpus)) == []
    with pytest.raises(ValueError, match="another corpus"):
        tables.run([("none", failing_stage)], f"{tmp_path}/other")


def test_cli_writes_report(spark, corpus, tmp_path):
    main(["licenses", "--data", corpus, "--output", f"{tmp_path}/report"])
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert values(report_df, "doc_id", "labels") == [
        (0, "reserved"),
        (1, ""),
        (2, ""),
        (3, ""),
    ]
