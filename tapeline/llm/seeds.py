"""Pigeonhole filter for approximate string matching.

If a pattern is split into k + 1 seeds, any match within k edits contains at least one exact seed.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

import ahocorasick


def split_seed_ranges(length: int, max_edits: int) -> Iterator[tuple[int, int]]:
    """Return the ``(start, end)`` offsets of ``max_edits + 1`` seeds of nearly equal length."""
    return pairwise(length * i // (max_edits + 1) for i in range(max_edits + 2))


class SeedIndex:
    """Aho-Corasick index that finds all seed occurrences in one pass over a text.

    Built from ``(seed, pattern id, offset in the pattern)`` tuples.
    """

    def __init__(self, seeds: Iterable[tuple[str, int, int]]):
        postings_by_seed = defaultdict(list)
        for seed, pattern_id, offset in seeds:
            postings_by_seed[seed].append((pattern_id, offset))
        self._automaton = ahocorasick.Automaton()
        for seed, postings in postings_by_seed.items():
            self._automaton.add_word(seed, (len(seed), postings))
        self._automaton.make_automaton()

    def hits(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start in text, pattern id, offset in the pattern)`` for each seed match."""
        if len(self._automaton):
            for last_index, (length, postings) in self._automaton.iter(text):
                for pattern_id, offset in postings:
                    yield last_index - length + 1, pattern_id, offset
