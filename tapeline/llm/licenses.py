"""Detection of short license notices, using fuzzy matching to tolerate misspellings."""

import re
from bisect import bisect_left
from collections.abc import Mapping
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tapeline.llm.batches import bounded_batches
from tapeline.llm.corpus import document_id, cache_per_worker, sanitized_text
from tapeline.llm.seeds import SeedIndex, split_seed_ranges

# Maps each notice phrase to its license label.
NOTICES = {
    "all rights reserved": "reserved",
    "cc by": "cc-by",
    "creative commons attribution": "cc-by",
    "cc by nc": "cc-by-nc",
    "attribution noncommercial": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "attribution noderivatives": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "attribution sharealike": "cc-by-sa",
    "cc0 1 0": "cc0",
    "released into the public domain": "public-domain",
    "general public license": "gpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "under the apache license": "apache",
    "apache license version 2 0": "apache",
    "under the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
}

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

_NOTICE_FIELDS = {
    "word": pa.int64(),
    "start": pa.int64(),
    "end": pa.int64(),
    "phrase": pa.string(),
    "label": pa.string(),
    "edits": pa.int32(),
}
_SCAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "notices": pa.list_(pa.struct(_NOTICE_FIELDS)),
    }
)


def _normalize_text(text: str) -> str:
    """Return the ASCII-lowercased words of ``text``, separated and surrounded by single spaces."""
    return b" ".join(
        [b"", *text.encode().translate(_NORMALIZATION_TABLE).split(), b""]
    ).decode()


class NoticeFinder:
    """Finds candidate notices by exact seed matches and verifies them by bounded edit distance."""

    def __init__(self, notices: Mapping[str, str], error_rate: float):
        self._notices, seeds = [], []
        for notice_id, (raw_phrase, label) in enumerate(notices.items()):
            phrase = _normalize_text(raw_phrase).strip(" ")
            max_edits = int(error_rate * len(phrase))
            patterns = [
                regex.compile(f" (?:{regex.escape(phrase)}){{e<={edits}}} ")
                for edits in range(max_edits + 1)
            ]
            self._notices.append((phrase, label, patterns))
            for start, end in split_seed_ranges(len(phrase), max_edits):
                seeds.append((phrase[start:end], notice_id, start))
        self._seeds = SeedIndex(seeds)

    def _verify(
        self, normalized: str, notice_id: int, start: int
    ) -> tuple[int, int, int, int] | None:
        """Return the match near ``start`` with the fewest edits, or None if there is no match.

        A match is (edits, leading space offset, trailing space offset, notice id).
        """
        phrase, _, patterns = self._notices[notice_id]
        window = max(start - len(patterns), 0), start + len(phrase) + len(patterns)
        for edits, pattern in enumerate(patterns):
            if match := pattern.search(normalized, *window):
                return edits, match.start(), match.end() - 1, notice_id
        return None

    def scan(self, text: str) -> dict:
        """Return the word count of ``text`` and its notices, ordered by starting word."""
        normalized = _normalize_text(text)
        candidates = {
            (notice_id, pos - offset)
            for pos, notice_id, offset in self._seeds.hits(normalized)
        }
        matches = {self._verify(normalized, *candidate) for candidate in candidates} - {
            None
        }
        notices, covered_words = [], set()
        if matches:
            space_offsets = list(
                accumulate(
                    (len(word) + 1 for word in normalized.split(" ")[1:]), initial=0
                )
            )
            word_spans = [word.span() for word in _WORD.finditer(text)]
            for edits, start_pos, end_pos, notice_id in sorted(matches):
                start, end = bisect_left(space_offsets, start_pos), bisect_left(
                    space_offsets, end_pos
                )
                match_words = {
                    (notice_id, word_index) for word_index in range(start, end)
                }
                if edits == 0 or covered_words.isdisjoint(match_words):
                    covered_words |= match_words
                    phrase, label, _ = self._notices[notice_id]
                    span = word_spans[start][0], word_spans[end - 1][1]
                    notices.append((start, *span, phrase, label, edits))
        return {"n_words": normalized.count(" ") - 1, "notices": sorted(notices)}


def scan_licenses(
    documents: DataFrame, notices: Mapping[str, str] = NOTICES, error_rate: float = 0.1
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and ``notices`` in one pass without a shuffle.

    Words are runs of digits, letters and non-ASCII characters. Matching ignores ASCII case and
    treats all separators alike. A notice spans whole words and may differ from its ``phrase`` by up
    to ``error_rate`` edits per character. Each match includes its ``label``, its ``edits``, the
    index of its first ``word``, and its ``start`` and exclusive ``end`` in code points. All
    positions are zero-based.

    All exact matches are reported. A fuzzy match is dropped if it overlaps a match of the same
    phrase with fewer edits, or with equal edits and an earlier start. Null and empty texts have no
    words, and long texts are not truncated. Duplicate rows and null ids are preserved.
    """
    if not 0 <= error_rate < 0.5 or not all(map(_WORD.search, notices)):
        raise ValueError(
            "error_rate must be below 0.5, and every notice must have a word."
        )
    get_finder = cache_per_worker(
        documents.sparkSession, NoticeFinder, dict(notices), error_rate
    )

    def scan_batches(batches):
        for batch in bounded_batches(batches):
            rows = [row | get_finder().scan(row["text"]) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)

    texts = documents.select(document_id(), sanitized_text())
    return texts.mapInArrow(scan_batches, from_arrow_schema(_SCAN_SCHEMA))
