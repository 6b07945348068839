"""Subword segmentation lattices and the forward-backward algorithm over them."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tapeline.llm.batches import Ragged, expand_counts

# These bounds, with scaling by _SCALE_FACTOR per byte, prevent float64 underflow and overflow.
MAX_WORD_BYTES = 64
MIN_PROBABILITY = 1e-9
_SCALE_FACTOR = 3e4


class PieceTrie(NamedTuple):
    """A byte trie. ``steps[i]`` encodes the transition to node ``i + 1`` as 256 * parent + byte."""

    steps: np.ndarray
    piece_at: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> "PieceTrie":
        """Build a trie of ``pieces``. ``piece_at`` holds piece ids, or -1 at non-terminal nodes."""
        prefixes = {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        ordered = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node_id for node_id, prefix in enumerate(ordered)}
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        steps = [256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in ordered[1:]]
        return cls(
            np.array(steps),
            np.array([piece_ids.get(prefix, -1) for prefix in ordered[1:]]),
        )


class Lattice:
    """A lattice over a batch of words, with byte boundaries as nodes and matching pieces as edges.

    Words must not exceed ``MAX_WORD_BYTES`` bytes, and every single byte must be a piece. Edges
    with the same position and length are processed in one vectorized step across all words.
    """

    def __init__(self, words: Ragged, trie: PieceTrie):
        self._sizes = words.sizes
        self._first = words.offsets[:-1] + np.arange(len(self._sizes))
        self._last = self._first + self._sizes
        self._places = len(words.values) + len(self._sizes)

        word_ids, positions = expand_counts(self._sizes)
        remaining_bytes = self._sizes[word_ids] - positions
        starts = np.argsort(positions.astype(np.uint8), kind="stable")
        trie_nodes = np.zeros(len(starts), np.int64)
        edges, length = {}, 0
        while len(starts):
            steps = 256 * trie_nodes + words.values[starts + length]
            step_indices = np.minimum(
                np.searchsorted(trie.steps, steps), len(trie.steps) - 1
            )
            is_prefix = trie.steps[step_indices] == steps
            length += 1
            is_piece = is_prefix & (trie.piece_at[step_indices] >= 0)
            piece_starts = starts[is_piece]
            piece_ids = trie.piece_at[step_indices[is_piece]]
            sources = piece_starts + word_ids[piece_starts]
            bounds = np.searchsorted(
                positions[piece_starts], np.arange(MAX_WORD_BYTES + 1)
            )
            for pos, (low, high) in enumerate(pairwise(bounds)):
                if high > low:
                    edges[pos, length] = (
                        sources[low:high],
                        length,
                        piece_ids[low:high],
                    )
            can_extend = is_prefix & (remaining_bytes[starts] > length)
            starts = starts[can_extend]
            trie_nodes = step_indices[can_extend] + 1
        self._links = [edges[key] for key in sorted(edges)]

    def _forward(self, probabilities: np.ndarray) -> np.ndarray:
        alpha = np.zeros((self._places, *probabilities.shape[1:]))
        alpha[self._first] = 1
        for sources, length, piece_ids in self._links:
            weights = probabilities.take(piece_ids, axis=0) * _SCALE_FACTOR**length
            alpha[sources + length] += alpha.take(sources, axis=0) * weights
        return alpha

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over its segmentations.

        ``probabilities`` has one row per piece. Both it and the result have one column per
        language.
        """
        log_scales = self._sizes[:, None] * np.log(_SCALE_FACTOR)
        return np.log(self._forward(probabilities)[self._last]) - log_scales

    def expected_counts(
        self, probabilities: np.ndarray, occurrences: np.ndarray
    ) -> np.ndarray:
        """Return expected piece counts for one language, weighting words by ``occurrences``."""
        alpha = self._forward(probabilities)
        beta = np.zeros(self._places)
        beta[self._last] = occurrences / alpha[self._last]
        counts = np.zeros(len(probabilities))
        for sources, length, piece_ids in reversed(self._links):
            edge_beta = beta[sources + length] * (
                probabilities[piece_ids] * _SCALE_FACTOR**length
            )
            beta[sources] += edge_beta
            np.add.at(counts, piece_ids, alpha[sources] * edge_beta)
        return counts
