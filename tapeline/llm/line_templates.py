"""Remove boilerplate lines by mining line templates with a fixed-depth parse tree.

The tree follows the Drain log parser (He et al., 2017): a line's token count and leading tokens
determine its leaf, and only lines in the same leaf can share a template. Drain then merges lines in
arrival order. This implementation derives templates from token frequencies instead, so it is
order-independent and never collects a large leaf in one task. Tokens shared by most lines in a leaf
are constants, and the rest are variables.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_join,
    array_size,
    ceil,
    col,
    collect_list,
    collect_set,
    count_distinct,
    get,
    greatest,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tapeline.llm.batches import (
    NOT_SPACE,
    Ragged,
    bounded_batches,
    bounded_ranges,
    build_byte_mask,
    hash_words,
    sizes_to_offsets,
    splitmix64_mix,
    split_words,
    expand_counts,
)
from tapeline.llm.corpus import (
    broadcast_if_small,
    document_id,
    skew_aware_join,
    document_join_condition,
    materialize_result,
    split_by_match,
    text_hash,
    sanitized_text,
)
from tapeline.llm.expressions import bind, total
from tapeline.llm.near_duplicates import find_near_duplicates
from tapeline.sources.scratch import materialize

_DIGIT = build_byte_mask(b"0123456789")
_WILDCARD_BYTES = len("<*>")
_SMALL_LEAF_BYTES = 1 << 17
_PLACE = ("doc_id", "text_hash", "line_no")
_LINES = "doc_id long, text_hash long, line_no int, n_bytes long, n_tokens long, leaf long, form long"
_COUNTS = "group long, field long, needed long, count long"
_CANDIDATES = (
    "form long, width long, needed long, "
    "frequent array<struct<support long, field long, size long>>"
)


def _tokenize(lines: Ragged, depth: int) -> tuple[np.ndarray, Ragged, np.ndarray]:
    """Return each line's leaf, its fields, and the size of each field in bytes.

    A field is a hash of a token, its position and its leaf.
    """
    words, offsets = split_words(lines, NOT_SPACE)
    token_counts = np.diff(offsets)
    tokens = Ragged.of(words)
    line_idx, position = expand_counts(token_counts)

    # Mask tokens containing a digit as variables, unless they make up most of the line.
    has_digit = Ragged(_DIGIT[tokens.values], tokens.offsets).sums(bool)
    is_masked = (
        has_digit
        & (2 * Ragged(has_digit, offsets).sums(np.int64) <= token_counts)[line_idx]
    )
    hashes = splitmix64_mix(
        np.where(is_masked, 0, hash_words(words)) + position.astype(np.uint64) + 1
    )
    sizes = np.where(is_masked, _WILDCARD_BYTES, tokens.sizes) + 1

    prefix_hashes = Ragged(np.where(position < depth, hashes, 0), offsets).sums(
        np.uint64
    )
    leaves = splitmix64_mix(prefix_hashes + token_counts.astype(np.uint64))
    fields = splitmix64_mix(hashes + leaves[line_idx]).view(np.int64)
    return leaves.view(np.int64), Ragged(fields, offsets), sizes


def _parse_lines(batch: pa.RecordBatch, depth: int) -> pa.RecordBatch:
    """Return each non-blank line's location, ``leaf`` and ``form`` (a hash of all its fields)."""
    texts = Ragged.of(batch["text"])
    breaks = np.flatnonzero(texts.values == ord("\n")) + 1
    doc_idx, line_no = expand_counts(
        np.diff(np.searchsorted(breaks, texts.offsets, "right")) + 1
    )
    lines = Ragged(texts.values, np.sort(np.concatenate([texts.offsets, breaks])))
    leaves, fields, _ = _tokenize(lines, depth)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "text_hash": batch["text_hash"].take(doc_idx),
            "line_no": line_no.astype(np.int32),
            "n_bytes": lines.sizes,
            "n_tokens": fields.sizes,
            "leaf": leaves,
            "form": fields.sums(np.int64),
        }
    ).filter(fields.sizes > 0)


def _group_lines(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Collect line ``forms`` by ``group``, each with its ``count`` and a sample ``line``.

    Sample lines come from ``texts``. A small leaf becomes a single group flagged ``is_whole``. A
    large leaf is hash-partitioned into groups of about ``_SMALL_LEAF_BYTES``.
    """
    forms = lines.groupBy("leaf", "form", "needed").agg(
        F.count("*").alias("count"),
        F.min(struct(*_PLACE)).alias("place"),
        F.max("n_bytes").alias("n_bytes"),
    )
    forms = materialize(forms)
    n_groups = ceil(F.sum("n_bytes") / max(_SMALL_LEAF_BYTES, 1)).alias("n_groups")
    leaves = forms.groupBy("leaf").agg(F.count("*").alias("count"), n_groups)
    large_leaves = materialize(leaves.filter("n_groups > 1"))
    sized_forms = skew_aware_join(
        forms,
        large_leaves.drop("count"),
        "leaf",
        "form",
        how="left",
        counts=large_leaves,
    )

    exploded = texts.select(
        "*", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    keyed_lines = exploded.select(struct(*_PLACE).alias("place"), "line")
    sample_lines, _ = split_by_match(
        keyed_lines, keyed_lines["place"], forms.select("place.*")
    )

    group = xxhash64("leaf", pmod("form", "n_groups")).alias("group")
    is_whole = isnull("n_groups").alias("is_whole")
    # Use collect_set because duplicate input rows produce duplicate lines.
    members = collect_set(struct("form", "count", "needed", "n_bytes", "line")).alias(
        "forms"
    )
    groups = (
        sample_lines.join(sized_forms, "place").groupBy(group, is_whole).agg(members)
    )
    return groups.withColumn("n_bytes", total(col("forms.n_bytes"), "long"))


def _bounded_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in bounded_ranges(batch["n_bytes"].to_numpy(), 2 << 20):
            yield batch.slice(start, end - start)


def _count_fields(groups: pa.RecordBatch, depth: int) -> pa.Table:
    """Count the occurrences of each distinct ``field`` per ``group``."""
    forms = groups["forms"].flatten()
    group_idx, _ = expand_counts(np.diff(groups["forms"].offsets.to_numpy()))
    _, fields, _ = _tokenize(Ragged.of(forms.field("line")), depth)
    line_idx, _ = expand_counts(fields.sizes)
    keys = {
        "group": groups["group"].take(group_idx[line_idx]),
        "field": fields.values,
        "needed": forms.field("needed").take(line_idx),
    }
    tokens = pa.table(keys | {"count": forms.field("count").take(line_idx)})
    counts = tokens.group_by(list(keys), use_threads=False).aggregate(
        [("count", "sum")]
    )
    return counts.select([*keys, "count_sum"]).rename_columns([*keys, "count"])


def _find_frequent_fields(
    groups: pa.RecordBatch, depth: int, similarity: float
) -> pa.RecordBatch:
    """Return the forms with enough ``frequent`` fields for a template, along with those fields.

    A group that covers only part of a leaf carries the leaf-wide support of its frequent fields in
    ``totals``.
    """
    forms = groups["forms"].flatten()
    totals = groups["totals"].flatten()
    _, fields, sizes = _tokenize(Ragged.of(forms.field("line")), depth)
    line_idx, _ = expand_counts(fields.sizes)
    form, count, min_support = (
        forms.field(name).to_numpy() for name in ("form", "count", "needed")
    )

    encoded = pa.array(fields.values).dictionary_encode()
    field_codes = encoded.indices.to_numpy()
    leaf_support = totals.field("support").take(
        pc.index_in(encoded.dictionary, totals.field("field"))
    )
    local_support = np.bincount(field_codes, count[line_idx]).astype(np.int64)
    support = np.maximum(local_support, leaf_support.fill_null(0).to_numpy())[
        field_codes
    ]

    is_frequent = support >= min_support[line_idx]
    n_frequent = Ragged(is_frequent, fields.offsets).sums(np.int64)
    field_stats = pa.StructArray.from_arrays(
        [support, fields.values, sizes], ["support", "field", "size"]
    )
    frequent = pa.ListArray.from_arrays(
        sizes_to_offsets(n_frequent), field_stats.filter(is_frequent)
    )
    columns = {
        "form": form,
        "width": fields.sizes,
        "needed": min_support,
        "frequent": frequent,
    }
    is_similar = (n_frequent > 0) & (n_frequent / fields.sizes >= similarity)
    return pa.record_batch(columns).filter(is_similar)


def _find_candidates(groups: DataFrame, depth: int, similarity: float) -> DataFrame:
    """Return each ``form`` in ``groups`` that has enough ``frequent`` fields for a template.

    A small leaf is counted in a single task, which avoids shuffling its tokens. For a large leaf,
    partial counts are first aggregated across groups. Both paths produce the same templates.
    """

    def count_fields(batches):
        for batch in _bounded_groups(batches):
            yield from _count_fields(batch, depth).to_batches()

    def filter_candidates(batches):
        return (
            _find_frequent_fields(batch, depth, similarity)
            for batch in _bounded_groups(batches)
        )

    whole_leaves = groups.filter("is_whole")
    shards = groups.filter("NOT is_whole")
    partial_counts = materialize(shards.mapInArrow(count_fields, _COUNTS))
    support = partial_counts.groupBy("field", "needed").agg(
        F.sum("count").alias("support")
    )
    frequent = materialize(support.filter("support >= needed").drop("needed"))
    key_counts = frequent.toDF("field", "count")
    with_support = skew_aware_join(
        partial_counts, frequent, "field", spread_by="group", counts=key_counts
    )
    totals = collect_list(struct("field", "support")).alias("totals")
    shards = shards.join(with_support.groupBy("group").agg(totals), "group")
    return shards.unionByName(whole_leaves, allowMissingColumns=True).mapInArrow(
        filter_candidates, _CANDIDATES
    )


def _assign_templates(
    candidates: DataFrame, similarity: float, min_bytes: int
) -> DataFrame:
    """Assign a ``template`` to each line ``form`` based on its ``frequent`` fields.

    The minimum text count, ``needed``, increases when those fields total less than ``min_bytes``.
    """
    missing_bytes = greatest(min_bytes - total(col("frequent.size"), "long"), lit(0))
    extra_support = ceil(col("needed") * col("lacking") / max(min_bytes, 1))

    def select_constant_fields(threshold: Column) -> Column:
        return F.filter("frequent", lambda field: field["support"] >= threshold)

    def make_accumulator(n: Column, size: Column, threshold: Column) -> Column:
        return struct(n.alias("n"), size.alias("size"), threshold.alias("level"))

    def accumulate_field(acc: Column, field: Column) -> Column:
        is_similar = acc["n"] / col("width") >= similarity
        is_long_enough = (acc["size"] >= min_bytes) | (col("lacking") > 0)
        updated = make_accumulator(
            acc["n"] + 1, acc["size"] + field["size"], field["support"]
        )
        return when(is_similar & is_long_enough, acc).otherwise(updated)

    # Pick the most general template: the highest support that keeps enough of the line constant.
    initial = make_accumulator(*[lit(0).cast("long")] * 3)
    threshold = aggregate(sort_array("frequent", asc=False), initial, accumulate_field)[
        "level"
    ]
    template = xxhash64(
        sort_array(bind(threshold, select_constant_fields)["field"])
    ).alias("template")
    min_support = (col("needed") + extra_support).alias("needed")
    return candidates.withColumn("lacking", missing_bytes).select(
        "form", template, min_support
    )


def find_template_lines(
    documents: DataFrame,
    min_documents: int = 10,
    depth: int = 2,
    similarity: float = 0.6,
    min_bytes: int = 16,
    passage_words: int = 50,
) -> DataFrame:
    """Return the lines whose template occurs in at least ``min_documents`` distinct texts.

    Lines with more than ``passage_words`` tokens do not repeat by chance, so two texts are enough.

    Each row contains ``doc_id``, a zero-based ``line_no``, the ``template`` id, its ``n_documents``
    and two flags. ``is_first`` marks the template's first occurrence, ordered by id, text hash and
    line number. ``is_passage`` marks a long line shared by fewer than ``min_documents`` texts.

    Lines are tokenized on whitespace, and the first ``depth`` tokens select the leaf. A template's
    constants cover at least the fraction ``similarity`` of the tokens, and at least ``min_bytes``
    (including spaces) if that many bytes repeat. Shorter lines are more likely to repeat by chance,
    so their threshold grows linearly with the missing bytes, up to twice ``min_documents``.

    Exact duplicate texts and duplicate rows count once, and null ids sort first. Blank lines and
    null texts have no template. Lines and texts are never truncated.

    ``documents`` is scanned more than once, so materialize it first if it is expensive to compute
    or nondeterministic.
    """
    if depth < 1:
        raise ValueError("depth must be positive.")

    def parse_batches(batches):
        return (_parse_lines(batch, depth) for batch in bounded_batches(batches))

    def mine_templates() -> DataFrame:
        texts = documents.select(document_id(), text_hash(), sanitized_text())
        parsed = materialize(texts.mapInArrow(parse_batches, _LINES))
        is_long = col("n_tokens") > passage_words
        min_support = (
            when(is_long, min(2, min_documents)).otherwise(min_documents).cast("long")
        )
        leaves = parsed.groupBy("leaf", min_support.alias("needed")).agg(
            F.count("*").alias("count"),
            count_distinct("text_hash").alias("n_documents"),
        )
        frequent_leaves = materialize(
            leaves.filter("n_documents >= needed").drop("n_documents")
        )
        lines = skew_aware_join(
            parsed,
            frequent_leaves.drop("count"),
            "leaf",
            "doc_id",
            counts=frequent_leaves,
        )
        candidates = _find_candidates(
            materialize(_group_lines(lines, texts)), depth, similarity
        )
        templates = materialize(_assign_templates(candidates, similarity, min_bytes))

        matched = skew_aware_join(parsed, templates, "form", spread_by="doc_id")
        matched = materialize(matched.select(*_PLACE, "template", "needed"))
        template_stats = matched.groupBy("template").agg(
            count_distinct("text_hash").alias("n_documents"),
            F.min(struct(*_PLACE)).alias("first"),
            F.min("needed").alias("needed"),
        )
        frequent_templates = materialize(
            template_stats.filter("n_documents >= needed").drop("needed")
        )
        is_first = struct(*_PLACE).eqNullSafe(col("first")).alias("is_first")
        is_passage = (col("n_documents") < min_documents).alias("is_passage")
        template_lines = skew_aware_join(
            matched, frequent_templates, "template", spread_by="doc_id"
        )
        return template_lines.select(
            *_PLACE, "template", "n_documents", is_first, is_passage
        )

    return materialize_result(documents.sparkSession, mine_templates)


def drop_template_lines(
    documents: DataFrame,
    keep_first: bool = True,
    count_as: str | None = None,
    spare_near_copies: bool = False,
    **options,
) -> DataFrame:
    """Remove the lines found by :func:`find_template_lines` from each document's ``text``.

    ``keep_first`` retains the first occurrence of each template in the corpus, so duplicated
    content is not lost entirely. All rows and other columns are preserved. A null text stays null,
    and a text with every line removed becomes empty. ``count_as`` names an appended column holding
    the number of removed lines. Modified documents are shuffled, but few others are. Row order is
    not preserved.

    ``spare_near_copies`` also retains a passage in near duplicates of its first document. Use it
    when near-duplicate removal runs next: a copy stripped of its passages would no longer match the
    original, and its remaining lines would be kept as a separate document.
    """
    if spare_near_copies and not keep_first:
        raise ValueError("spare_near_copies needs keep_first.")
    lines = find_template_lines(documents, **options)
    if spare_near_copies and not lines.filter("is_passage").isEmpty():
        lines = _mark_first_in_near_duplicates(documents, lines)
    return _remove_lines(
        documents, lines.filter("NOT is_first") if keep_first else lines, count_as
    )


def _mark_first_in_near_duplicates(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """Also flag a passage as ``is_first`` once in each near duplicate of its first document."""
    passages = lines.filter("is_passage")
    boilerplate = lines.filter("NOT is_passage")

    def mark_passages() -> DataFrame:
        doc_ids = broadcast_if_small(materialize(passages.select("doc_id").distinct()))
        passage_docs = materialize(
            documents.select(document_id(), "text").join(doc_ids, "doc_id", "semi")
        )
        texts = materialize(
            _remove_lines(passage_docs, boilerplate.filter("NOT is_first"))
        )
        components = (
            find_near_duplicates(texts).select("doc_id", "component_id").distinct()
        )
        labelled = materialize(passages.join(components, "doc_id", "left"))
        origins = labelled.filter("is_first").select(
            "template", col("component_id").alias("home")
        )
        with_origin = skew_aware_join(
            labelled, materialize(origins.distinct()), "template", spread_by="doc_id"
        )
        first_line_no = F.min("line_no").over(
            Window.partitionBy("doc_id", "text_hash", "template")
        )
        should_keep = (col("component_id") == col("home")) & (
            col("line_no") == first_line_no
        )
        marked = with_origin.withColumn(
            "is_first", col("is_first") | should_keep.eqNullSafe(True)
        )
        return boilerplate.union(marked.select(*lines.columns))

    return materialize_result(documents.sparkSession, mark_passages)


def _remove_lines(
    documents: DataFrame, lines: DataFrame, count_as: str | None = None
) -> DataFrame:
    by_document = lines.groupBy("doc_id", "text_hash")
    removals = materialize(by_document.agg(collect_set("line_no").alias("lines")))

    def join_remaining_lines(text_lines: Column) -> Column:
        line_nos = array_except(
            sequence(lit(0), F.size(text_lines) - 1), removals["lines"]
        )
        return array_join(
            transform(line_nos, lambda line_no: get(text_lines, line_no)), "\n"
        )

    join_key = struct(documents["doc_id"].cast("long"), xxhash64(documents["text"]))
    matched, unmatched = split_by_match(documents, join_key, removals.drop("lines"))
    text = matched["text"]
    is_unchanged = removals["lines"].isNull()
    cleaned = when(is_unchanged, text).otherwise(
        bind(split(text, "\n"), join_remaining_lines)
    )
    columns = [
        (
            cleaned.alias(name)
            if name == "text"
            else matched[f"`{name.replace('`', '``')}`"]
        )
        for name in documents.columns
    ]
    if count_as:
        columns.append(
            zeroifnull(array_size(removals["lines"])).cast("long").alias(count_as)
        )
        unmatched = unmatched.select("*", lit(0).cast("long"))
    joined = matched.join(removals, document_join_condition(matched, removals), "left")
    return joined.select(*columns).union(unmatched)
