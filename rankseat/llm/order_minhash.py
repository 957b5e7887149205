"""Order MinHash, after Marçais et al., "Locality-sensitive hashing for the edit distance" (2019).

Standard MinHash treats a text as a set of shingles. Order MinHash labels each shingle with its
occurrence index, making it sensitive to repetition, and keeps the few shingles with the lowest
hashes in text order, making it sensitive to reordering.
"""

import numpy as np

from rankseat.llm.ragged import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    mix64,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(2**32 - 1)


def hash_shingles(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every ``width`` consecutive words. A shorter, non-empty text yields one shingle."""
    lengths = np.diff(offsets)
    padded = np.insert(words, np.repeat(offsets[1:], width - 1), 0)
    hashes = padded[: len(padded) - width + 1].copy()
    for shift in range(1, width):
        hashes *= _HASH_MULTIPLIER
        hashes += padded[shift : shift + len(hashes)]
    counts = np.maximum(lengths - width + 1, lengths > 0)
    starts = offsets[:-1] + (width - 1) * np.arange(len(lengths))
    return hashes[concat_ranges(starts, counts)], lengths_to_offsets(counts)


def label_occurrences(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each value's upper 32 bits together with their occurrence index in the sequence."""
    sorted_keys = np.sort(
        values & ~_POSITION_MASK | np.arange(len(values), dtype=np.uint64)
    )
    positions = (sorted_keys & _POSITION_MASK).view(np.int64)
    runs = run_offsets(sorted_keys >> 32, segment_ids(offsets)[positions])
    labelled = np.empty_like(values)
    labelled[positions] = sorted_keys & ~_POSITION_MASK | concat_ranges(
        0, np.diff(runs)
    ).view(np.uint64)
    return mix64(labelled)


def compute_sketches(
    values: np.ndarray, offsets: np.ndarray, length: int, count: int
) -> np.ndarray:
    """Return ``count`` sketch hashes per non-empty sequence, each covering ``length`` values."""
    labelled = label_occurrences(values, offsets)
    starts = offsets[:-1][np.diff(offsets) > 0]
    positions = np.arange(len(values), dtype=np.uint64)
    seeds = mix64(np.arange(1, count + 1, dtype=np.uint64)) | 1
    selected = np.empty((length, len(starts), count), np.intp)
    for sketch_index, seed in enumerate(seeds):
        # Pack the position into the low 32 bits so one minimum gives both the hash and its position.
        keys = (labelled * seed) & ~_POSITION_MASK | positions
        for min_positions in selected:
            min_positions[:, sketch_index] = (
                np.minimum.reduceat(keys, starts) & _POSITION_MASK
            )
            keys[min_positions[:, sketch_index]] |= ~_POSITION_MASK

    hashes = seeds
    for sorted_positions in np.sort(selected, axis=0):
        hashes = mix64(hashes + values[sorted_positions])
    return hashes
