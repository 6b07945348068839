"""Corpus pipeline tests, running each stage on the previous stage's output. Texts are synthetic."""

import corpus_pipeline
from tapeline.llm.reports import TRAINING_TOKENIZER
from tapeline.sources.scratch import materialize
from tests.llm.naive import (
    as_bytes,
    documents,
    generate_text,
    token_ids,
    with_clashing_columns,
)
from tests.support import values

FOOTER = generate_text("footer", 12)
BENCHMARK_ITEM = generate_text("item", 30)


def write_tables(spark, folder, table):
    table.write.parquet(f"{folder}/documents.parquet")
    items_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM), (None, None)], "item_id long, text string"
    )
    items_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id, 150) for doc_id in range(15)} | {
        15: generate_text("long", 30_000)
    }
    rows = [(doc_id, f"{text}\n{FOOTER}") for doc_id, text in clean_texts.items()]
    removed_by_stage = {
        "quality_rules": [
            (20, None),
            (21, ""),
            (None, "short"),
            (22, clean_texts[1].upper()),
        ],
        "line_dedup": [(30, FOOTER)],
        "near_dedup": [
            rows[2],
            (40, clean_texts[3]),
            (41, f"{clean_texts[4]} and more"),
        ],
        "decontamination": [
            (50, f"{generate_text('leak', 100)} {BENCHMARK_ITEM} the end")
        ],
    }
    rows += [row for removed in removed_by_stage.values() for row in removed]
    ids = [doc_id for doc_id, _ in rows]
    input_df = documents(spark, [text for _, text in rows], ids, lang=None)
    df = input_df = with_clashing_columns(input_df, "kept lines text_hash count ids")
    folder = write_tables(spark, tmp_path, input_df)

    for name, stage in corpus_pipeline.STAGES[:-1]:
        df = materialize(stage(spark, df, folder))
        for doc_id, _ in removed_by_stage[name]:
            ids.remove(doc_id)
        assert df.dtypes == input_df.dtypes
        assert values(df, "doc_id") == sorted(ids)

    expected = clean_texts | {0: f"{clean_texts[0]}\n{FOOTER}"}
    assert values(df, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    ]
    chunks = values(corpus_pipeline.run(spark, folder), "doc_id", "start", "ids")
    encoded = [
        as_bytes([*token_ids(TRAINING_TOKENIZER, text), 1])
        for text in expected.values()
    ]
    assert b"".join(chunk for *_, chunk in chunks) == b"".join(encoded)


def test_keeps_shared_passage_once_and_fully_removes_near_duplicates(spark, tmp_path):
    passage, body, ending, other = (
        generate_text(seed, n) for seed, n in enumerate([80, 200, 30, 150])
    )
    original = f"{passage}\n{body}\n{ending}"
    texts = [
        original,
        f"{original} and more",
        f"{other}\n{passage}",
        f"{other}\n{passage}\nend",
    ]
    df = documents(spark, texts)
    for stage in (
        corpus_pipeline.remove_boilerplate,
        corpus_pipeline.remove_near_duplicates,
    ):
        df = materialize(stage(spark, df, str(tmp_path)))
    assert values(df, "doc_id", "text") == [(0, original), (2, other)]


def test_handles_empty_corpus(spark, tmp_path):
    folder = write_tables(spark, tmp_path, documents(spark, []))
    assert values(corpus_pipeline.run(spark, folder)) == []


def test_cli_checkpoints_every_stage_for_reuse(spark, tmp_path, capsys):
    texts = [
        generate_text(1, 150),
        generate_text(1, 150),
        f"{generate_text(2, 150)} {BENCHMARK_ITEM}",
        None,
    ]
    folder = write_tables(spark, tmp_path, documents(spark, texts))
    output = tmp_path / "stages"
    corpus_pipeline.main(["--data", folder, "--output", str(output)])
    assert [line.split()[1] for line in capsys.readouterr().out.splitlines()] == list(
        "33211"
    )
    checkpoint_paths = set(output.rglob("*"))
    assert values(corpus_pipeline.run(spark, folder, str(output)), "doc_id") == [0]
    assert set(output.rglob("*")) == checkpoint_paths
