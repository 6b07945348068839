"""Detect keys and passwords in text using regex patterns and randomness tests.

Everything runs as Spark SQL expressions. Results and scratch tables store a secret's location,
never its value.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    floor,
    inline,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    when,
    zip_with,
)

from tapeline.llm.corpus import document_id, sanitized_text
from tapeline.llm.expressions import bind, running_totals
from tapeline.llm.randomness import with_randomness
from tapeline.sources.scratch import materialize

# Patterns that identify a secret regardless of the randomness tests, in tie-breaking order.
PATTERNS = {
    "assign": (
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    ),
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
RANDOM = "random"
KINDS = [*PATTERNS, RANDOM]

_MIN_ASSIGNED_LENGTH = 6
# P-values are bucketed on a log scale with this many levels per halving, capped at _MAX_LEVEL.
_LEVELS_PER_BIT = 8
_MAX_LEVEL = 64 * _LEVELS_PER_BIT


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as ``kind``, ``start``, ``end`` and ``token``."""

    def build_span(token: Column, end: Column) -> Column:
        start = (end - length(token)).alias("start")
        return struct(
            lit(kind).alias("kind"), start, end.alias("end"), token.alias("token")
        )

    def locate_tokens(tokens: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(tokens))
        segment_lengths = zip_with(
            gaps, tokens, lambda gap, token: length(gap) + length(token)
        )
        return when(
            size(tokens) > 0,
            zip_with(tokens, bind(segment_lengths, running_totals), build_span),
        )

    return coalesce(
        bind(regexp_extract_all(text, lit(pattern), 0), locate_tokens), array()
    )


def _find_candidates(documents: DataFrame, min_length: int) -> DataFrame:
    """Return spans of known patterns, and of long mixed-class tokens with their ``p_value``."""
    patterns = PATTERNS | {RANDOM: rf"(?<![\w+/-])[\w+/-]{{{min_length},}}"}
    matches = concat(*(_matches(col("text"), *pattern) for pattern in patterns.items()))
    spans = documents.select(document_id(), sanitized_text()).select(
        "doc_id", inline(matches)
    )

    kind, token = col("kind"), col("token")
    assigned_length = length(regexp_extract(token, PATTERNS["assign"], 2))
    is_mixed = (
        sum(
            token.rlike(char_class).cast("int")
            for char_class in ("[a-z]", "[A-Z]", "[0-9]")
        )
        >= 2
    )
    is_word = token.rlike("^[A-Z][a-z]+$")
    spans = spans.filter(
        when(kind == "assign", assigned_length >= _MIN_ASSIGNED_LENGTH)
        .when(kind == RANDOM, is_mixed & ~is_word)
        .otherwise(True)
    )
    scored = with_randomness(spans.withColumn("token", when(kind == RANDOM, token)))
    return scored.select("doc_id", "kind", "start", "end", "encoding", "p_value")


def _filter_random_tokens(
    tokens: DataFrame, false_discovery_rate: float, min_length: int
) -> DataFrame:
    """Keep the tokens for which the Benjamini-Hochberg procedure does not reject randomness.

    The procedure runs over the full corpus for each encoding and log2 length band. It operates on
    counts per p-value level, which bounds the size of both the window and the broadcast.
    """
    group_cols = ["encoding", "band"]
    level = least(floor(-log2("p_value") * _LEVELS_PER_BIT), lit(_MAX_LEVEL))
    length_band = floor(log2((col("end") - col("start") + 0.5) / min_length))
    bucketed = tokens.withColumns({"band": length_band, "level": level})

    group_window = Window.partitionBy(*group_cols)
    rank = F.sum("count").over(group_window.orderBy(desc("level")))
    critical_value = (
        false_discovery_rate
        / F.pow(lit(2), "band")
        * rank
        / F.sum("count").over(group_window)
    )
    is_significant = F.pow(lit(2), -col("level") / _LEVELS_PER_BIT) <= critical_value
    level_counts = (
        bucketed.groupBy(*group_cols, "level")
        .count()
        .withColumn("is_low", is_significant)
    )
    cutoffs = (
        level_counts.filter("is_low")
        .groupBy(*group_cols)
        .agg(F.min("level").alias("cutoff"))
    )
    with_cutoffs = bucketed.join(broadcast(cutoffs), group_cols, "left")
    return with_cutoffs.filter("cutoff IS NULL OR level < cutoff").select(
        *tokens.columns
    )


def find_secrets(
    documents: DataFrame, min_length: int = 20, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Return one row per secret: ``doc_id``, ``kind`` and the code point range ``[start, end)``.

    The kinds ``assign``, ``access`` and ``hex`` are matched by regex. ``random`` is a token of at
    least ``min_length`` characters that mixes cases or digits and passes the randomness tests; it
    also has an ``encoding`` and a ``p_value``. Spans of different kinds may overlap.

    ``false_discovery_rate`` bounds the expected fraction of truly random tokens among those
    discarded as non-random. It halves each time the token length doubles, since tests on longer
    tokens have more statistical power.

    Null or empty texts have no secrets, and long texts are not truncated. Duplicate rows produce
    duplicate results and each counts in the Benjamini-Hochberg procedure; tied p-values get the
    same verdict.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2.")
    spans = materialize(_find_candidates(documents, min_length))
    random_spans = _filter_random_tokens(
        spans.filter("encoding IS NOT NULL"), false_discovery_rate, min_length
    )
    return spans.filter(col("kind") != RANDOM).unionByName(random_spans)
