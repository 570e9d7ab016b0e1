"""Word shingle sets and their sketches. Each set is a sorted array of distinct 64-bit hashes."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.words import as_list, split_words

#: Minimum size of a parity bitmap, in 64-bit words.
MIN_BITMAP_WORDS = 16

_PROBE_BATCH_SIZE = 8


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's set of hashed ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle, or an empty set if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary = as_list(words.distinct.cast(pa.binary()))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.codes
    ]
    factors = mix64(np.arange(1, width + 1, dtype=np.uint64)) | 1
    num_shingles = max(len(hashes) - width + 1, 0)
    shingles = mix64(
        sum(hashes[i : i + num_shingles] * factors[i] for i in range(width))
    )

    sets = []
    for start, end in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
        if end - start >= width:
            ordered = np.sort(shingles[start : end - width + 1])
            sets.append(
                np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
            )
        else:
            text_hash = (hashes[start:end] * factors[: end - start]).sum(keepdims=True)
            sets.append(mix64(text_hash)[: end - start])
    return sets


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the intersection of two non-empty sets."""
    return np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )


def minhash_signatures(sets: Sequence[np.ndarray], bins: int) -> np.ndarray:
    """Compute one-permutation MinHash with optimal densification (Shrivastava, 2017), one row per set.

    The hash space is split into ``bins`` ranges, each keeping its minimum hash. An empty bin copies
    the first non-empty bin in its own pseudorandom probe sequence, which is the same for every set.
    """
    edges = np.arange(bins + 1, dtype=np.uint64) * np.uint64((2**64 - 1) // bins)
    minima = np.zeros((len(sets), bins), np.uint64)
    is_filled = np.ones((len(sets), bins), bool)
    for row, shingles in enumerate(sets):
        if len(shingles):
            offsets = np.searchsorted(shingles, edges)
            offsets[-1] = len(shingles)
            minima[row], is_filled[row] = (
                shingles.take(offsets[:-1], mode="clip"),
                offsets[1:] > offsets[:-1],
            )

    rows, empty_bins = np.nonzero(~is_filled)
    probe_seeds = np.arange(bins * _PROBE_BATCH_SIZE, dtype=np.uint64).reshape(bins, -1)
    while len(rows):
        probe_seeds += probe_seeds.size
        probes = (mix64(probe_seeds) % bins).astype(np.int32)[empty_bins]
        hits = is_filled[rows[:, None], probes]
        done = hits.any(axis=1)
        minima[rows[done], empty_bins[done]] = minima[
            rows[done], probes[done, hits[done].argmax(axis=1)]
        ]
        rows, empty_bins = rows[~done], empty_bins[~done]
    return minima


def band_buckets(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Return a signed 64-bit LSH bucket per signature and band. Bands do not share buckets."""
    salted_hashes = mix64(signatures + np.arange(signatures.shape[1], dtype=np.uint64))
    return salted_hashes.reshape(len(signatures), bands, -1).sum(axis=2).view(np.int64)


def parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Build a bitmap in which each shingle flips the bit it hashes to.

    The size is a power of two, with at least three bits per shingle. The Hamming distance between two
    bitmaps is a lower bound on the size of their sets' symmetric difference (Sandes et al., 2020).
    XORing a bitmap's two halves gives the bitmap of half the size.
    """
    num_bits = max(64 * MIN_BITMAP_WORDS, 1 << (3 * len(shingles)).bit_length())
    flip_counts = np.bincount(
        (shingles & (num_bits - 1)).astype(np.int64), minlength=num_bits
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).view(np.int64)
