"""Gap-weighted subsequence kernel (Lodhi et al., 2002) between words and fixed landmarks.

A word's features are its three-character subsequences, including start and end markers. Each skipped
character multiplies a subsequence's weight by ``GAP_DECAY``, so most features survive character
insertions. The kernel sums two powers of the feature vectors' cosine similarity: a broad term (the
square) that matches obfuscated spellings, and a sharp term (the eighth power) that distinguishes
similarly spelled words.
"""

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np

GAP_DECAY = 0.5
#: Maximum number of consecutive characters that a subsequence can skip.
MAX_GAP = 1

_LETTER_BITS = 21
_FEATURE_BATCH_SIZE = 1 << 14
_ROWS_GATHERED = 600


class LandmarkKernel:
    """Computes the kernel between arbitrary words and the ``landmarks``."""

    def __init__(self, landmarks: Sequence[str]):
        self.landmarks = list(landmarks)
        batches = list(_features(self.landmarks))
        # The last row is a sentinel for subsequences that do not occur in any landmark.
        sentinel = [np.iinfo(np.int64).max]
        self._keys = np.unique(
            np.concatenate([*(keys.ravel() for _, keys, _ in batches), sentinel])
        )
        self._table = np.zeros((len(self._keys), len(self.landmarks)), np.float32)
        for rows, keys, weights in batches:
            np.add.at(
                self._table, (np.searchsorted(self._keys, keys), rows[:, None]), weights
            )

    def values(self, words: Sequence[str]) -> np.ndarray:
        """Return one row per word: broad terms for all landmarks, then sharp terms. Empty words give 0."""
        values = np.zeros((len(words), 2 * len(self.landmarks)), np.float32)
        for rows, broad, sharp in self._blocks(words):
            values[rows] = np.hstack([broad, sharp])
        return values

    def weighted_sums(
        self, words: Sequence[str], coefficients: np.ndarray
    ) -> np.ndarray:
        """Compute ``values(words) @ coefficients`` without materializing the full matrix."""
        broad_coefs, sharp_coefs = np.split(coefficients.astype(np.float32), 2)
        sums = np.zeros(len(words))
        for rows, broad, sharp in self._blocks(words):
            sums[rows] = np.einsum("wl,l->w", broad, broad_coefs) + np.einsum(
                "wl,l->w", sharp, sharp_coefs
            )
        return sums

    def whitening(self) -> np.ndarray:
        """Return the matrix that maps :meth:`values` to Nyström features.

        Inner products of these features approximate the kernel.
        """
        broad, sharp = np.hsplit(self.values(self.landmarks).astype(np.float64), 2)
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.block([[broad, 0 * broad], [0 * sharp, sharp]])
        )
        return eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )

    def _blocks(
        self, words: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for rows, keys, weights in _features(words):
            key_indices = np.searchsorted(self._keys, keys)
            key_indices[self._keys[key_indices] != keys] = len(self._keys) - 1
            cosines = np.zeros((len(rows), len(self.landmarks)), np.float32)
            # Gather in small tiles that fit in the CPU cache, regardless of word count or length.
            step = max(1, _ROWS_GATHERED // keys.shape[1])
            starts = product(
                range(0, len(rows), step), range(0, keys.shape[1], _ROWS_GATHERED)
            )
            for word_start, key_start in starts:
                tile = slice(word_start, word_start + step), slice(
                    key_start, key_start + _ROWS_GATHERED
                )
                gathered = self._table.take(key_indices[tile], axis=0)
                cosines[tile[0]] += (weights[tile][:, None] @ gathered)[:, 0]
            broad = np.square(cosines)
            yield rows, broad, np.square(np.square(broad))


def _features(
    words: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield word indices, subsequence keys and normalized weights for batches of equal-length words."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths[lengths > 0]).tolist():
        positions, weights = _subsequences(length + 2)
        word_indices = np.flatnonzero(lengths == length)
        step = max(1, _FEATURE_BATCH_SIZE // len(weights))
        for start in range(0, len(word_indices), step):
            rows = word_indices[start : start + step]
            delimited = "^" + "$^".join([words[row] for row in rows.tolist()]) + "$"
            code_points = np.frombuffer(
                delimited.encode("utf-32-le"), np.uint32
            ).astype(np.int64)
            first, second, third = (
                code_points.reshape(len(rows), -1)[:, pos] for pos in positions
            )
            keys = (first << _LETTER_BITS | second) << _LETTER_BITS | third
            yield rows, keys, weights / _norms(keys, weights)[:, None]


def _subsequences(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the three positions and the weight of each subsequence in a string of this length."""
    positions = np.hstack(
        [
            np.arange(max(0, length - step1 - step2))
            + np.array([[0], [step1], [step1 + step2]])
            for step1, step2 in product(range(1, MAX_GAP + 2), repeat=2)
        ]
    )
    return positions, (GAP_DECAY ** (positions[2] - positions[0] - 2)).astype(
        np.float32
    )


def _norms(keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each word's feature vector, summing the weights of duplicate subsequences."""
    order = keys.argsort(axis=1)
    sorted_keys = np.take_along_axis(keys, order, axis=1)
    starts = np.flatnonzero(np.diff(sorted_keys, axis=1, prepend=-1))
    totals = np.add.reduceat(weights[order].ravel(), starts)
    return np.sqrt(np.bincount(starts // keys.shape[1], totals**2)).astype(np.float32)
