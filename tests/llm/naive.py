"""Naive reference implementations of the operators, and synthetic test data generators."""

import random
import re
import zlib
from collections import Counter
from functools import cache
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from tapeline.llm.corpus import vocabulary_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Two synthetic test languages, each defined as (stopwords, syllables).
LANGUAGES = {
    "aa": ("the of and to in is".split(), "th er on an re he ing ed st ly".split()),
    "bb": ("der die und zu mit das".split(), "sch ung ei ä ü keit ge pf tz au".split()),
}

_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def generate_text(seed, n_words, lang="aa"):
    """Generate a single line of ``n_words`` synthetic words in the given language."""
    rng = random.Random(f"{seed}")
    stopwords, syllables = LANGUAGES[lang]
    return " ".join(
        (
            rng.choice(stopwords)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(n_words)
    )


def documents(spark, texts, ids=None, lang="aa"):
    """Create a documents DataFrame with at most three partitions."""
    rows = [
        (doc_id, text, lang, "web", text and len(text) or 0)
        for doc_id, text in zip(range(len(texts)) if ids is None else ids, texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(3)


def with_clashing_columns(df, names):
    """Add columns whose names collide with an operator's internal columns."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in [*names.split(), "a.b"])
    )


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def shingles(text):
    words = _WORD_PATTERN.findall(ascii_lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def near_duplicate_groups(texts):
    """Map each ID in ``{doc_id: text}`` to its component's minimum ID by comparing all pairs."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    groups = {doc_id: doc_id for doc_id in texts}
    for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2):
        if not set_a.isdisjoint(set_b) and 100 * len(set_a & set_b) >= 75 * len(
            set_a | set_b
        ):
            low, high = sorted([groups[a], groups[b]])
            groups = {
                doc_id: low if group == high else group
                for doc_id, group in groups.items()
            }
    return groups


def text_counts(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated 5-grams."""
    text = text or ""
    words = _WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if _WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def find_secrets_by_pattern(text):
    """Return ``kind:start:end`` for each secret that matches a known pattern."""
    keywords = "password|passwd|secret|token|api_?key"
    rules = [
        (
            "assign",
            rf"""(?ai)(?:{keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [formatted for *_, formatted in sorted(spans)]


def base_notices(text):
    """Return the word count and the (word offset, label) of each exact base license notice."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    return len(words), [
        (offset, label)
        for offset in range(len(words))
        for phrase, label in phrases.items()
        if words[offset : offset + phrase.count(" ") + 1] == phrase.split()
    ]


def edit_distance(pattern, text, anywhere=False):
    """Return the Levenshtein distance to ``text``, or to its closest substring if ``anywhere``."""
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


@cache
def _tokenizer(file_name):
    tokenizer = Tokenizer.from_file(vocabulary_path(file_name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def token_ids(file_name, text):
    return _tokenizer(file_name).encode(text or "", add_special_tokens=False).ids


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def checksum(ids):
    return zlib.crc32(as_bytes(ids))
