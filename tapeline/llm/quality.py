"""Score document quality by comparing character and common-word distributions to language profiles.

Both comparisons use the Jensen-Shannon distance between histograms, from 0 (identical) to 1.
Everything runs as Spark SQL expressions.
"""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass
from functools import reduce
from operator import itemgetter
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_prepend,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    isnull,
    least,
    lit,
    log2,
    map_keys,
    map_values,
    median,
    posexplode,
    regexp_count,
    replace,
    row_number,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tapeline.llm.corpus import document_id
from tapeline.llm.expressions import (
    bind,
    total,
    value_counts,
    with_computed,
    remove_matches,
)
from tapeline.sources.scratch import materialize, scratch_scope

MAX_LANGUAGES = 512

_PROFILES_SCHEMA = (
    "array<struct<lang string, characters array<double>, words map<string, double>>>"
)
_WINDOW_WORDS = 5
_START_BITS = 30
_NUM_CHAR_CLASSES = 6
_CONTROL_WHITESPACE = "\t\n\v\f\r"

# Character kinds, most frequent first: each pattern scans only what earlier ones left unmatched.
# The first lists its characters explicitly so that they are matched by a table lookup.
_CHAR_KIND_PATTERNS = {
    "plain": f"[{ascii_lowercase} {_CONTROL_WHITESPACE}]+",
    "symbols": "[#*$%&|<>]+",
    "marks": r"""[.,;:?'"()\p{Pd}\p{Pi}\p{Pf}、。，]+""",
    "capitals": r"[\p{Lu}\p{Lt}]+",
    "letters": r"[\p{L}\p{M}]+",
    "digits": r"\p{N}+",
}

_WordShares = dict[str | None, dict[str, float]]


@dataclass(frozen=True)
class LanguageProfile:
    """Typical relative frequencies of a language's character classes and most common words."""

    lang: str | None
    characters: list[float]
    words: dict[str, float]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    Distance checks apply only to texts of at least ``min_judged_chars`` or ``min_judged_words``.
    Their thresholds are relaxed by ``noise`` times the divergence expected from sampling noise in
    a text of that length.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.15
    max_word_distance: float = 0.22
    min_judged_chars: int = 40
    min_judged_words: int = 50
    noise: float = 2.0


def _text_or_empty() -> Column:
    return coalesce("text", lit("")).alias("text")


def _normalize_whitespace(text: Column) -> Column:
    """Replace each ASCII whitespace character with a space."""
    return reduce(
        lambda acc, char: replace(acc, lit(char), lit(" ")), _CONTROL_WHITESPACE, text
    )


def _count_char_kinds(text: Column) -> Column:
    """Return a struct of character counts: ``all``, one field per kind, and ``other``."""

    def remaining_lengths(remaining: Column, patterns: list[str]) -> Column:
        if not patterns:
            return array(F.length(remaining))
        tail = bind(
            remove_matches(remaining, patterns[0]),
            lambda rest: remaining_lengths(rest, patterns[1:]),
        )
        return array_prepend(tail, F.length(remaining))

    def to_counts_struct(lengths: Column) -> Column:
        counts = (
            (lengths[i] - lengths[i + 1]).alias(kind)
            for i, kind in enumerate(_CHAR_KIND_PATTERNS)
        )
        return struct(
            lengths[0].alias("all"),
            *counts,
            lengths[len(_CHAR_KIND_PATTERNS)].alias("other"),
        )

    return bind(
        remaining_lengths(text, list(_CHAR_KIND_PATTERNS.values())), to_counts_struct
    )


def _character_shares(text: Column, kind_counts: Column, word_chars: Column) -> Column:
    """Return the shares of spaces, non-capital letters, capitals, numbers, punctuation and symbols.

    A run of digits counts once, so that one long number does not dominate a short text.
    """
    spaces = kind_counts["all"] - word_chars
    letters = kind_counts["plain"] - spaces + kind_counts["letters"]
    numbers = when(
        kind_counts["digits"] > 0,
        regexp_count(text, lit(_CHAR_KIND_PATTERNS["digits"])),
    )
    symbols = kind_counts["symbols"] + kind_counts["other"]
    counts = [
        spaces,
        letters,
        kind_counts["capitals"],
        coalesce(numbers, lit(0)),
        kind_counts["marks"],
    ]
    return bind(array(*counts, symbols), _normalize_counts)


def _normalize_counts(counts: Column) -> Column:
    return bind(
        total(counts),
        lambda total_count: transform(counts, lambda n: try_divide(n, total_count)),
    )


def jensen_shannon_distance(first: Column, second: Column) -> Column:
    """Compute the Jensen-Shannon distance between two probability arrays that each sum to 1."""

    def sum_kl_terms(p: Column, q: Column) -> Column:
        return sum(
            zeroifnull(when(prob > 0, prob * log2(2 * prob / (p + q))))
            for prob in (p, q)
        )

    return sqrt(greatest(total(zip_with(first, second, sum_kl_terms)) / 2, lit(0.0)))


def fit_profiles(
    documents: DataFrame, common_words: int = 16, min_documents: int = 10
) -> list[LanguageProfile]:
    """Fit a profile on all non-blank texts of each ``lang`` that has at least ``min_documents``.

    Character shares are medians across documents, so they are robust to junk in the corpus. Common
    words must be alphabetic, with ties broken by sort order. A null ``lang`` is treated as its own
    language, and rows are not deduplicated. Raises ValueError for more than ``MAX_LANGUAGES``
    languages, since profiles are sent to every executor.
    """
    text = col("text")
    word_chars = col("word_chars")
    texts = documents.select(col("lang").cast("string"), _text_or_empty())
    non_whitespace = replace(_normalize_whitespace(text), lit(" "))
    char_counts = with_computed(
        texts, kinds=_count_char_kinds(text), word_chars=F.length(non_whitespace)
    )
    shares = with_computed(
        char_counts, char_shares=_character_shares(text, col("kinds"), word_chars)
    )
    return _build_profiles(
        shares, _find_common_words(texts, common_words, min_documents), min_documents
    )


def _is_language_in(languages: Collection[str | None]) -> Column:
    return when(isnull("lang"), None in languages).otherwise(
        col("lang").isin(*languages)
    )


def _build_profiles(
    metrics: DataFrame, word_shares: _WordShares, min_documents: int
) -> list[LanguageProfile]:
    """Build each language's profile from its ``word_shares`` and median ``char_shares``."""
    eligible = metrics.filter((col("word_chars") > 0) & _is_language_in(word_shares))
    shares = eligible.select("lang", posexplode("char_shares").alias("class", "share"))
    # Rounding bounds the number of distinct values that the exact median keeps in memory.
    medians = shares.groupBy("lang", "class").agg(
        median(F.round("share", 3)).alias("share"), count("*").alias("documents")
    )
    char_shares = defaultdict(lambda: [0.0] * _NUM_CHAR_CLASSES)
    for row in medians.filter(col("documents") >= min_documents).collect():
        char_shares[row.lang][row["class"]] = row.share
    languages = sorted(char_shares, key=str)
    return [
        LanguageProfile(lang, char_shares[lang], word_shares[lang])
        for lang in languages
    ]


def _find_common_words(texts: DataFrame, top_n: int, min_documents: int) -> _WordShares:
    frequent_langs = texts.groupBy("lang").count().filter(col("count") >= min_documents)
    shares = {row.lang: {} for row in frequent_langs.take(MAX_LANGUAGES + 1)}
    if len(shares) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} frequent values."
        )

    texts = texts.filter(_is_language_in(shares))
    words = texts.select(
        "lang", explode(split(_normalize_whitespace(col("text")), " ")).alias("word")
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    with scratch_scope():
        counts = materialize(words.filter("word != ''").groupBy("lang", "word").count())
        totals = dict(counts.groupBy("lang").sum("count").collect())
        ranked = counts.filter(col("word").rlike(r"\A\p{L}+\z")).withColumn(
            "rank", rank
        )
        top_words = ranked.filter(col("rank") <= top_n).collect()
    for row in sorted(top_words, key=lambda row: row.rank):
        shares[row.lang][row.word] = row["count"] / totals[row.lang]
    return shares


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return bind(lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the array elements whose ``key`` is not unique. They must sort by that key first."""

    def select_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            prev_key = key(get(sorted_values, i - 1))
            next_key = key(get(sorted_values, i + 1))
            return (key(value) == prev_key) | (key(value) == next_key)

        return F.filter(sorted_values, is_duplicate)

    return bind(sort_array(values), select_duplicates)


def _find_candidate_windows(words: Column) -> Column:
    """Return the start offsets of word 5-grams with a duplicate hash, or null if there are none."""

    def drop_first(values: Column, n: int) -> Column:
        return F.slice(values, n + 1, size(values))

    def hash_pairs(left: Column, right: Column) -> Column:
        return zip_with(left, right, lambda a, b: xxhash64(a, b))

    def hash_windows(bigrams: Column) -> Column:
        window_hashes = hash_pairs(
            hash_pairs(bigrams, drop_first(bigrams, 2)), drop_first(bigrams, 3)
        )
        return F.slice(window_hashes, 1, size(words) - 4)

    def pair_if_same_hash(a: Column, b: Column) -> Column:
        return when(shiftright(a.bitwiseXOR(b), _START_BITS) == 0, array(a, b))

    def find_duplicate_starts(hashes: Column) -> Column:
        # Pack the start offset into the low bits, below the hash, so each window sorts as one long.
        packed = transform(
            hashes,
            lambda window_hash, start: shiftleft(window_hash, _START_BITS) + start,
        )
        sorted_packed = sort_array(packed)
        pairs = bind(
            sorted_packed,
            lambda values: zip_with(values, drop_first(values, 1), pair_if_same_hash),
        )
        duplicates = array_distinct(flatten(array_compact(pairs)))
        starts = transform(
            duplicates, lambda value: value.bitwiseAND(2**_START_BITS - 1).cast("int")
        )
        return when(size(array_distinct(hashes)) < size(hashes), starts)

    hashes = bind(hash_pairs(words, drop_first(words, 1)), hash_windows)
    return when(size(words) > _WINDOW_WORDS, bind(hashes, find_duplicate_starts))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a 5-gram that occurs more than once.

    Hashing prunes most windows; the remaining candidates are verified by comparing their text.
    """

    def build_window(start: Column) -> Column:
        window = concat_ws(" ", *(get(words, start + i) for i in range(_WINDOW_WORDS)))
        return struct(window.alias("window"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        def non_overlapping_length(start: Column, i: Column) -> Column:
            return least(get(starts, i + 1) - start, lit(_WINDOW_WORDS))

        return total(transform(starts, non_overlapping_length), "long")

    repeated = _find_duplicates_by_key(
        transform(_find_candidate_windows(words), build_window), itemgetter("window")
    )
    return coalesce(bind(sort_array(repeated["start"]), count_covered_words), lit(0))


def _nearest_profile(profiles: list[LanguageProfile]) -> Column:
    """Return the language and both distances of the profile with the lowest total divergence."""

    def append_other_bin(shares: Column) -> Column:
        return bind(
            shares,
            lambda values: array_append(values, greatest(1 - total(values), lit(0.0))),
        )

    def word_share(word: Column) -> Column:
        return zeroifnull(try_element_at("word_counts", word)) / col("n_words")

    def compute_distances(profile: Column) -> Column:
        doc_shares = append_other_bin(transform(map_keys(profile["words"]), word_share))
        word_distance = jensen_shannon_distance(
            doc_shares, append_other_bin(map_values(profile["words"]))
        )
        char_distance = jensen_shannon_distance(
            col("char_shares"), _normalize_counts(profile["characters"])
        )
        return struct(
            char_distance.alias("char_distance"),
            word_distance.alias("word_distance"),
            profile["lang"].alias("nearest_lang"),
        )

    def add_sort_key(distances: Column) -> Column:
        divergence = distances["char_distance"] ** 2 + distances["word_distance"] ** 2
        return struct(divergence.alias("divergence"), distances.alias("found"))

    profile_array = from_json(
        lit(json.dumps(list(map(asdict, profiles)))), _PROFILES_SCHEMA
    )
    nearest = array_min(
        transform(transform(profile_array, compute_distances), add_sort_key)
    )["found"]
    return when(col("n_words") > 0, nearest)


def _compute_metrics(df: DataFrame, word_lists: Iterable[Iterable[str]]) -> DataFrame:
    """Replace the ``text`` column with its counts and histograms."""
    text, words, n_words, kind_counts = map(col, ["text", "words", "n_words", "kinds"])
    vocabulary = sorted(set().union(*word_lists))
    df = with_computed(
        df, words=array_remove(split(_normalize_whitespace(text), " "), "")
    )
    df = with_computed(
        df,
        kinds=_count_char_kinds(text),
        n_words=size(words).cast("long"),
        word_chars=F.length(array_join(words, "")).cast("long"),
    )
    df = with_computed(
        df,
        n_symbols=kind_counts["symbols"].cast("long"),
        n_dup_lines=_count_duplicate_lines(text).cast("long"),
        n_repeat_words=_count_repeated_words(words),
        char_shares=_character_shares(text, kind_counts, col("word_chars")),
        word_counts=value_counts(F.filter(words, lambda word: word.isin(*vocabulary))),
    )
    return df.withColumn("n_chars", kind_counts["all"]).drop("text", "words", "kinds")


def _apply_quality_rules(
    metrics: DataFrame, profiles: list[LanguageProfile], rules: QualityRules
) -> DataFrame:
    """Replace the histograms from :func:`_compute_metrics` with distances and a quality verdict."""
    n_chars = col("n_chars")
    n_words = col("n_words")
    df = with_computed(metrics, nearest=_nearest_profile(profiles)).select(
        "*", "nearest.*"
    )

    def exceeds_threshold(
        distance_col: str, threshold: float, bins: int, length: Column
    ) -> Column:
        expected_divergence = try_divide(lit(bins - 1), 8 * math.log(2) * length)
        return col(distance_col) ** 2 > threshold**2 + rules.noise * expected_divergence

    word_bins = max((len(profile.words) + 1 for profile in profiles), default=1)
    is_char_outlier = exceeds_threshold(
        "char_distance", rules.max_char_distance, _NUM_CHAR_CLASSES, n_chars
    )
    is_word_outlier = exceeds_threshold(
        "word_distance", rules.max_word_distance, word_bins, n_words
    )
    reason = (
        when(n_words < rules.min_words, "short")
        .when(
            100 * col("n_repeat_words") > rules.max_repeat_percent * n_words,
            "repetitive",
        )
        .when((n_chars >= rules.min_judged_chars) & is_char_outlier, "characters")
        .when((n_words >= rules.min_judged_words) & is_word_outlier, "words")
    )
    assessed = df.withColumn("reason", reason).withColumn("kept", isnull("reason"))
    return assessed.drop("n_chars", "char_shares", "word_counts", "nearest")


def assess_quality(
    documents: DataFrame,
    profiles: list[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics and verdict in one pass without a shuffle.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars`` (characters in
    words), ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (repeats of an earlier non-blank
    line) and ``n_repeat_words`` (words in 5-grams that occur more than once). ``char_distance`` and
    ``word_distance`` are measured against ``nearest_lang``, so a wrong language label never causes
    a rejection; ties go to the language that sorts first. A document is ``kept`` unless it has a
    rejection ``reason``: the first of ``short``, ``repetitive``, ``characters`` and ``words`` that
    applies.

    Null or empty texts are ``short`` and have null distances. Long texts are not truncated. Without
    profiles, only the count-based rules apply. Duplicate rows and null ids are passed through.
    """
    df = documents.select(document_id(), _text_or_empty())
    return _apply_quality_rules(
        _compute_metrics(df, (profile.words for profile in profiles)), profiles, rules
    )


def fit_and_assess(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    common_words: int = 16,
    min_documents: int = 10,
) -> DataFrame:
    """Combine :func:`fit_profiles` and :func:`assess_quality`, saving one pass over the data."""
    texts = documents.select(
        document_id(), col("lang").cast("string"), _text_or_empty()
    )
    word_shares = _find_common_words(texts, common_words, min_documents)
    metrics = materialize(_compute_metrics(texts, word_shares.values()))
    return _apply_quality_rules(
        metrics.drop("lang"),
        _build_profiles(metrics, word_shares, min_documents),
        rules,
    )


def drop_low_quality(
    documents: DataFrame,
    profiles: list[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows of ``documents`` that pass :func:`assess_quality`, unchanged."""
    df = documents.select(struct("*").alias("document"), _text_or_empty())
    metrics = _compute_metrics(df, (profile.words for profile in profiles))
    return (
        _apply_quality_rules(metrics, profiles, rules)
        .filter("kept")
        .select("document.*")
    )
