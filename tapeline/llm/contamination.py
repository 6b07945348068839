"""Benchmark contamination detection using word-level fuzzy matching.

An item that allows k edits is split into k + 1 seeds, at least one of which must match exactly.
Each seed hit is verified with the bit-parallel edit distance algorithm of Myers (1999).
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from tapeline.llm.batches import bounded_batches
from tapeline.llm.corpus import (
    broadcast_if_small,
    document_id,
    cache_per_worker,
    document_join_condition,
    text_hash,
    sanitized_text,
)
from tapeline.llm.seeds import SeedIndex, split_seed_ranges
from tapeline.operators.relations import union_all
from tapeline.sources.scratch import materialize

# Kana and ideographs are written without spaces, so each character is treated as a word.
_CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
_WORD = re.compile(rf"[^\W_{_CJK_RANGES}]+|[{_CJK_RANGES}]")

# Passages with fewer words than this match many texts by chance.
_MIN_EXACT_WORDS = 4

_LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "item_id": pa.int64(),
        "whole_item": pa.bool_(),
        "edits": pa.int32(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


def find_best_fuzzy_match(
    pattern: Sequence[Hashable], text: Iterable[Hashable]
) -> tuple[int, int]:
    """Return the minimum edit distance to any substring of ``text`` and its earliest end offset."""
    symbol_masks = defaultdict(int)
    for i, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << i
    full_mask = (1 << len(pattern)) - 1
    high_bit = len(pattern) - 1
    # Bit i of v_pos / v_neg marks a +1 / -1 vertical delta from row i to i + 1 of the DP matrix.
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | (full_mask & ~(diag_zero | v_pos))
        h_neg = v_pos & diag_zero
        distance += (h_pos >> high_bit) - (h_neg >> high_bit)
        best = min(best, (distance, end))
        v_pos = full_mask & ((h_neg << 1) | ~(diag_zero | (h_pos << 1)))
        v_neg = full_mask & diag_zero & (h_pos << 1)
    return best


def _normalize_text(text: str) -> str:
    """Return the case-folded words of ``text``, separated and surrounded by single spaces."""
    return " ".join(["", *_WORD.findall(text), ""]).casefold()


def _merge_windows(windows: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping or adjacent windows. All windows must have the same length."""
    merged = []
    for start, end in sorted(windows):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = end
        else:
            merged.append([max(start, 0), end])
    return merged


class LeakFinder:
    """Searches texts for a block of benchmark items, both in full and line by line."""

    def __init__(
        self, items: list[tuple[int | None, str]], error_rate: float, min_words: int
    ):
        items_by_passage = defaultdict(set)
        for item_id, text in items:
            full_text = _normalize_text(text)
            lines = [
                line
                for line in map(_normalize_text, text.split("\n"))
                if line.count(" ") > min_words
            ]
            for passage in {full_text, *lines} - {" "}:
                items_by_passage[passage].add((item_id, passage == full_text))
        self._passages, self._short, seeds = [], {}, []
        for passage_id, (passage, item_refs) in enumerate(items_by_passage.items()):
            words = passage.split()
            max_edits = max(
                min(int(error_rate * len(words)), len(words) - min_words), 0
            )
            self._passages.append((words, max_edits, item_refs))
            if len(words) < min(min_words, _MIN_EXACT_WORDS):
                self._short[passage] = [(0, passage_id, 0)]
                continue
            for start, end in split_seed_ranges(len(words), max_edits):
                seeds.append((" ".join(["", *words[start:end], ""]), passage_id, start))
        self._seeds = SeedIndex(seeds)

    def _matches(self, normalized: str) -> Iterator[tuple[set, int, int, int]]:
        """Yield (items, edits, start, end) for each passage's best match, with offsets in words."""
        hits = [*self._seeds.hits(normalized), *self._short.get(normalized, [])]
        words = normalized.split() if hits else []
        space_offsets = list(accumulate((len(word) + 1 for word in words), initial=0))
        candidate_starts = defaultdict(set)
        for pos, passage_id, seed_offset in hits:
            candidate_starts[passage_id].add(
                bisect_left(space_offsets, pos) - seed_offset
            )
        for passage_id, starts in candidate_starts.items():
            passage, max_edits, item_refs = self._passages[passage_id]
            candidates = []
            for low, high in _merge_windows(
                (pos - max_edits, pos + len(passage) + max_edits) for pos in starts
            ):
                edits, end = find_best_fuzzy_match(passage, words[low:high])
                candidates.append((edits, low, low + end))
            edits, low, end = min(candidates)
            if edits <= max_edits:
                _, length = find_best_fuzzy_match(
                    passage[::-1], reversed(words[low:end])
                )
                yield item_refs, edits, end - length, end

    def scan(self, text: str) -> list[dict]:
        """Return the best match for each benchmark item found in ``text``."""
        matches_by_item = defaultdict(list)
        for item_refs, *match in self._matches(_normalize_text(text)):
            for item_id, is_whole_item in item_refs:
                matches_by_item[item_id].append((not is_whole_item, *match))
        word_spans = (
            [word.span() for word in _WORD.finditer(text)] if matches_by_item else []
        )
        leaks = []
        for item_id, matches in matches_by_item.items():
            is_partial, edits, start, end = min(matches)
            span = {"start": word_spans[start][0], "end": word_spans[end - 1][1]}
            leaks.append(
                {"item_id": item_id, "whole_item": not is_partial, "edits": edits}
                | span
            )
        return leaks


def _iter_benchmark_blocks(
    benchmark: DataFrame, max_characters: int
) -> Iterator[list[tuple[int | None, str]]]:
    block, block_size = [], 0
    items = benchmark.select(col("item_id").cast("long"), sanitized_text())
    for item_id, text in items.toLocalIterator():
        if block and block_size + len(text) > max_characters:
            yield block
            block, block_size = [], 0
        block.append((item_id, text))
        block_size += len(text) + 1
    yield block


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 10,
    block_characters: int = 4_000_000,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in it.

    Matching ignores case and punctuation. Up to ``error_rate`` of a passage's words may be
    inserted, deleted or substituted, as long as ``min_words`` remain. Lines with at least
    ``min_words`` words are also matched individually, so a question is found without its answer.
    Shorter items must match exactly, anywhere in the text. Of those, items of up to three words
    must match the entire document, since they could otherwise match by chance.

    Each row holds the best match, preferring a ``whole_item`` over a line, then the fewest
    ``edits``, then the earliest position. ``start`` and the exclusive ``end`` are code point
    offsets. Null and empty texts never match, and long texts are not truncated. Duplicate documents
    produce duplicate rows, and ids may be null.

    Documents are never shuffled. The benchmark is broadcast in blocks of ``block_characters``,
    with one pass over the documents per block.
    """
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError("error_rate must be below 1, and min_words positive.")
    texts = documents.select(document_id(), text_hash(), sanitized_text())

    def find_block_leaks(items: list[tuple[int | None, str]]) -> DataFrame:
        get_finder = cache_per_worker(
            texts.sparkSession, LeakFinder, items, error_rate, min_words
        )

        def scan_batches(batches):
            for batch in bounded_batches(batches):
                rows = batch.to_pylist()
                leaks = [
                    row | leak
                    for row in rows
                    for leak in get_finder().scan(row["text"])
                ]
                yield pa.RecordBatch.from_pylist(leaks, _LEAK_SCHEMA)

        return materialize(
            texts.mapInArrow(scan_batches, from_arrow_schema(_LEAK_SCHEMA))
        )

    items = benchmark.select("item_id", "text").distinct()
    return union_all(
        map(find_block_leaks, _iter_benchmark_blocks(items, block_characters))
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks`, leaving all other rows unchanged."""
    leaks = find_leaks(documents, benchmark, **options).select("doc_id", "text_hash")
    return documents.join(
        broadcast_if_small(leaks), document_join_condition(documents, leaks), "anti"
    )
