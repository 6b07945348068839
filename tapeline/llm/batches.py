"""NumPy and Arrow helpers for processing batches of text in Python workers."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


NOT_SPACE = ~build_byte_mask(b" \t\n\v\f\r")


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand per-row element counts into each element's row index and position in that row."""
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        row_indices,
        np.arange(len(row_indices)) - sizes_to_offsets(counts)[row_indices],
    )


def bounded_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive index ranges with a total size of about ``limit`` each.

    A range may exceed ``limit``, but by less than the size of its last item.
    """
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return pairwise([*starts, len(sizes)])


def bounded_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries to limit memory use regardless of Spark's batch size."""
    for batch in batches:
        for start, end in bounded_ranges(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch.slice(start, end - start)


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, array: pa.Array, dtype=np.uint8) -> "Ragged":
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def rows(self) -> Iterator[np.ndarray]:
        """Iterate over the rows as array views."""
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def sums(self, dtype) -> np.ndarray:
        """Return the sum of each row, or zero for empty rows."""
        non_empty = self.sizes > 0
        sums = np.zeros((len(non_empty), *self.values.shape[1:]), dtype)
        sums[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return sums

    def to_binary(self) -> pa.Array:
        """Convert the rows to an Arrow binary array."""
        offsets = pa.py_buffer(self.offsets.astype(np.int64) * self.values.itemsize)
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        rows = pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)
        return rows.cast(pa.binary())


def split_words(
    texts: Ragged, word_byte_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into maximal runs of word bytes. Return the words and per-text word offsets."""
    is_word_byte = word_byte_mask[texts.values]
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    words = Ragged(texts.values[is_word_byte], sizes_to_offsets(ends - starts))
    return words.to_binary(), np.searchsorted(starts, texts.offsets)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = words.dictionary_encode()
    hashes = map(
        xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
    )
    return np.fromiter(hashes, np.uint64)[encoded.indices.to_numpy()]


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class WordCache:
    """Memoizes an expensive per-word function, computing results only for cache misses.

    When the cache exceeds ``max_bytes``, the newer half is evicted, since frequent words tend to
    appear early.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 40 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.binary())
        self._results = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the cached or newly computed result for each word."""
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = encoded.dictionary
        self._results = pa.concat_arrays(
            [self._results, self._compute(self._words[num_cached:])]
        )
        results = self._results.take(encoded.indices[num_cached:])
        if self._words.nbytes + self._results.nbytes > self._max_bytes:
            half = len(self._words) // 2
            self._words, self._results = self._words[:half], self._results[:half]
        return results
