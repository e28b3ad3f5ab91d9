"""Compute word shingle sets and b-bit MinHash signatures (Li and König, WWW 2010) for a text column."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from wardlight.llm.batches import lengths_to_offsets, split_words

TEXT_BATCH_BYTES = 4 << 20
_SHINGLE_BATCH_SIZE = 1 << 15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``shingle_size``-word shingles.

    A text with fewer words yields a single shingle, and a text with no words yields none.
    """
    words, offsets = split_words(texts)
    encoded = words.cast(pa.binary()).dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
        encoded.indices.to_numpy()
    ]

    # Zero-pad each text so that shingles do not cross text boundaries.
    padded = np.insert(hashes, np.repeat(offsets[1:], shingle_size - 1), 0)
    shingles = np.zeros(max(len(padded) - shingle_size + 1, 0), np.uint64)
    for shift, multiplier in enumerate(_generate_odd_multipliers(shingle_size, salt=1)):
        shingles += padded[shift : shift + len(shingles)] * multiplier
    shingles = mix64(shingles)

    lengths = np.diff(offsets)
    starts = offsets[:-1] + np.arange(len(lengths)) * (shingle_size - 1)
    stops = starts + np.maximum(lengths - shingle_size + 1, lengths > 0)
    return [
        _sorted_distinct(shingles[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]


def compute_minhash_signatures(
    shingle_sets: list[np.ndarray], num_permutations: int
) -> np.ndarray:
    """Return 16-bit MinHash values with one row per set and one column per permutation. Empty sets get zeros."""
    min_hashes = np.zeros((num_permutations, len(shingle_sets)), np.uint64)
    sizes = np.array(list(map(len, shingle_sets)), np.int64)
    nonempty_rows = np.flatnonzero(sizes)
    multipliers = _generate_odd_multipliers(num_permutations, salt=2)
    # Process sets in small batches so that they stay in the CPU cache across all permutations.
    batch_boundaries = (
        np.flatnonzero(
            np.diff(lengths_to_offsets(sizes)[nonempty_rows] // _SHINGLE_BATCH_SIZE)
        )
        + 1
    )
    for rows in filter(len, np.split(nonempty_rows, batch_boundaries)):
        shingles, starts = (
            np.concatenate([shingle_sets[row] for row in rows]),
            lengths_to_offsets(sizes[rows])[:-1],
        )
        min_hashes[:, rows] = [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in multipliers
        ]
    return mix64(min_hashes.T).astype(np.int16)


def _generate_odd_multipliers(count: int, salt: int) -> np.ndarray:
    """Generate odd multipliers, each of which defines a permutation of the 64-bit integers."""
    return mix64(np.arange(count, dtype=np.uint64) + (salt << 32)) | 1


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]
