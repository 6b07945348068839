"""Compute shingle sets and their one-permutation MinHash signatures.

Empty bins are filled using optimal densification (Shrivastava, 2017).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapeline.llm.batches import (
    NOT_SPACE,
    Ragged,
    hash_words,
    sizes_to_offsets,
    splitmix64_mix,
    split_words,
    expand_counts,
)


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than ``width`` words
    yields a single shingle of all its words, and a text with no words yields none.
    """
    words, offsets = split_words(Ragged.of(pc.ascii_lower(texts)), NOT_SPACE)
    word_counts = np.diff(offsets)
    # Zero-pad each text so that shingles never cross text boundaries.
    text_starts = sizes_to_offsets(word_counts + width)
    padded = np.zeros(text_starts[-1], np.uint64)
    text_idx, position = expand_counts(word_counts)
    padded[text_starts[text_idx] + position] = hash_words(words)

    n_windows = np.maximum(word_counts - width + 1, word_counts > 0)
    text_idx, position = expand_counts(n_windows)
    window_starts = text_starts[text_idx] + position
    hashes = np.zeros(len(window_starts), np.uint64)
    for step in range(width):
        hashes = splitmix64_mix(hashes + padded[window_starts + step])
    for row in Ragged(hashes, sizes_to_offsets(n_windows)).rows():
        row.sort()
    is_first = (position == 0) | (hashes != np.roll(hashes, 1))
    return Ragged(
        hashes[is_first],
        sizes_to_offsets(np.bincount(text_idx[is_first], minlength=len(word_counts))),
    )


def signatures(sets: Ragged, bins: int) -> np.ndarray:
    """Return each set's MinHash signature: its minimum hash in each of ``bins`` equal ranges.

    An empty bin copies the first non-empty bin in its own pseudorandom probe sequence, which is the
    same for all sets. Two sets then match in a bin with probability equal to their Jaccard
    similarity.
    """
    set_idx, _ = expand_counts(sets.sizes)
    flat_bins = set_idx * bins + ((sets.values >> 32) * bins >> 32).astype(np.int64)
    min_idx = np.flatnonzero(np.diff(flat_bins, prepend=-1))
    minima = np.zeros((len(sets.sizes), bins), np.uint64)
    is_filled = np.zeros(minima.shape, bool)
    minima.flat[flat_bins[min_idx]] = sets.values[min_idx]
    is_filled.flat[flat_bins[min_idx]] = True

    probe_hashes = splitmix64_mix(
        np.arange(1, bins * bins + 1, dtype=np.uint64)
    ).reshape(bins, bins)
    rows, empty_bins = np.nonzero(~is_filled & (sets.sizes > 0)[:, None])
    for probe in probe_hashes.argsort(axis=0):
        found = is_filled[rows, probe[empty_bins]]
        minima[rows[found], empty_bins[found]] = minima[
            rows[found], probe[empty_bins[found]]
        ]
        rows = rows[~found]
        empty_bins = empty_bins[~found]
    return minima


def band_buckets(sets: Ragged, bands: int, bins_per_band: int) -> np.ndarray:
    """Return an LSH bucket id per set and band, shared by sets that match in all the band's bins."""
    banded = signatures(sets, bands * bins_per_band).reshape(-1, bands, bins_per_band)
    buckets = splitmix64_mix(np.arange(bands, dtype=np.uint64))
    for bin_idx in range(bins_per_band):
        buckets = splitmix64_mix(buckets + banded[:, :, bin_idx])
    return buckets.view(np.int64)
