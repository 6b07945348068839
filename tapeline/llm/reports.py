"""Reports that run the operators with production settings on the full corpus in a data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    crc32,
    isnotnull,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from tapeline.llm.contamination import find_leaks
from tapeline.llm.corpus import read_benchmark, read_documents, vocabulary_path
from tapeline.llm.language import fit_language_model, identify_languages
from tapeline.llm.licenses import scan_licenses
from tapeline.llm.line_templates import drop_template_lines
from tapeline.llm.near_duplicates import find_near_duplicates
from tapeline.llm.packing import pack_documents, with_checksums
from tapeline.llm.quality import fit_and_assess
from tapeline.llm.secret_scan import KINDS, PATTERNS, RANDOM, find_secrets
from tapeline.llm.token_store import TokenStore
from tapeline.sources.scratch import scratch_folder

# Public tokenizer files, relative to TOKENIZER_DIR.
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
STORAGE_TOKENIZER = "word_bpe_49k.json"

_BASE_NOTICES = ["cc by", "general public license", "all rights reserved"]


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` third."""
    documents = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = fit_language_model(
        documents.filter(~held_out), vocabulary_path(LANGUAGE_VOCABULARY)
    )
    predictions = identify_languages(documents, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the license notices in each document.

    Base notices are exact matches of the three most common phrases. ``score`` is 1 minus the
    normalized edit distance of the best match, or 0 if there is no notice.
    """

    def format_labels(notices: Column) -> Column:
        return array_join(sort_array(array_distinct(notices["label"])), ",")

    notices = col("notices")
    base_notices = F.filter(
        notices,
        lambda notice: (notice["edits"] == 0) & notice["phrase"].isin(_BASE_NOTICES),
    )
    scores = transform(
        notices, lambda notice: 1 - notice["edits"] / length(notice["phrase"])
    )
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_notices).cast("long").alias("n_base"),
        array_min(base_notices["word"]).alias("first_word"),
        array_max(base_notices["word"]).alias("last_word"),
        format_labels(base_notices).alias("base_labels"),
        format_labels(notices).alias("labels"),
        coalesce(array_max(scores), lit(0.0)).alias("score"),
        _format_spans(notices, "label").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return find_near_duplicates(read_documents(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksums."""
    pieces = pack_documents(
        read_documents(spark, data_dir), vocabulary_path(TRAINING_TOKENIZER)
    )
    return with_checksums(pieces).drop("ids")


def stored_token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a scratch token store and checksum the token ids read back."""
    store = TokenStore(spark, scratch_folder(spark, "tokens"))
    store.write(read_documents(spark, data_dir), vocabulary_path(STORAGE_TOKENIZER))
    return store.documents().withColumn("ids_crc32", crc32("ids")).drop("ids")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked item count and minimum edit distance."""
    documents = read_documents(spark, data_dir)
    leaks = find_leaks(documents, read_benchmark(spark, data_dir))
    leak_stats = leaks.groupBy("doc_id").agg(
        count("*").alias("n_items"), F.min("edits").alias("min_edits")
    )
    return (
        documents.select("doc_id")
        .join(leak_stats, "doc_id", "left")
        .select(
            "doc_id",
            isnotnull("n_items").alias("contaminated"),
            zeroifnull("n_items").alias("n_items"),
            "min_edits",
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using profiles fit on the full corpus.

    ``base_failed`` flags documents rejected by the count-based rules alone.
    """
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base_failed = (
        col("reason").isin("short", "repetitive").eqNullSafe(True).alias("base_failed")
    )
    detail_cols = ["reason", "nearest_lang", "char_distance", "word_distance"]
    assessed = fit_and_assess(read_documents(spark, data_dir))
    return assessed.select("doc_id", *count_cols, base_failed, "kept", *detail_cols)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret ``spans``, plus counts and a hash of known-pattern matches."""
    documents = read_documents(spark, data_dir)
    span_struct = struct(
        "start", array_position(lit(KINDS), col("kind")), "end", "kind"
    )
    spans_by_doc = (
        find_secrets(documents)
        .groupBy("doc_id")
        .agg(collect_set(span_struct).alias("spans"))
    )
    spans = coalesce(sort_array("spans"), array())

    def count_spans(kind: str) -> Column:
        return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")

    base_spans = _format_spans(
        F.filter(spans, lambda span: span["kind"] != RANDOM), "kind"
    )
    return (
        documents.select("doc_id")
        .join(spans_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            *(count_spans(kind).alias(f"n_{kind}") for kind in PATTERNS),
            sha2(base_spans, 256).alias("base_sha256"),
            _format_spans(spans, "kind").alias("spans"),
        )
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove recurring template lines from each document and count the lines removed."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return drop_template_lines(documents, count_as="n_removed_lines")


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as comma-separated ``label:start:end``, with the label from ``label_field``."""
    formatted = transform(
        spans,
        lambda span: concat_ws(":", span[label_field], span["start"], span["end"]),
    )
    return array_join(formatted, ",")
