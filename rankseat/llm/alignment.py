"""Cluster sequences whose edit similarity meets a threshold.

The similarity of two sequences is ``m / (len(a) + len(b) - m)``, where ``m`` is the length of their
longest common subsequence (LCS). This equals the Jaccard similarity when no values are repeated or
reordered. For given lengths, a threshold allows a fixed number of insertions and deletions.
"""

import numpy as np

from rankseat.llm.order_minhash import label_occurrences
from rankseat.llm.ragged import segment_ids

_STRIP_ROWS = 256
_INITIAL_BAND_WIDTH = 128


def cluster_similar_sequences(
    values: np.ndarray, offsets: np.ndarray, labels: np.ndarray, threshold: float
) -> np.ndarray:
    """Merge the cluster ``labels`` of similar sequences, keeping the lower label.

    A pair is aligned only if it spans two clusters and is not pruned by two exact lower bounds on
    edit distance, so duplicates cost one alignment each and unrelated sequences cost none.
    """
    labels, lengths = labels.copy(), np.diff(offsets)
    sequences = np.split(values, offsets[1:-1])
    parities = _compute_parity_signatures(values, offsets)
    for i in range(len(labels) - 1):
        candidates = i + np.flatnonzero(labels[i:] != labels[i])
        edit_limits = max_edit_distance(lengths[i] + lengths[candidates], threshold)
        hamming = np.bitwise_count(parities[candidates] ^ parities[i]).sum(
            axis=1, dtype=np.int64
        )
        feasible = (
            np.maximum(hamming, np.abs(lengths[candidates] - lengths[i])) <= edit_limits
        )
        for j, max_edits in zip(
            candidates[feasible].tolist(), edit_limits[feasible].tolist()
        ):
            low, high = sorted((labels[i], labels[j]))
            if low != high and is_within_edit_distance(
                sequences[i], sequences[j], max_edits
            ):
                labels[labels == high] = low
    return labels


def max_edit_distance(total_length: np.ndarray, threshold: float) -> np.ndarray:
    """Return the maximum number of insertions and deletions that still meets ``threshold``."""
    return np.floor(total_length * (1 - threshold) / (1 + threshold) + 1e-9).astype(
        np.int64
    )


def is_within_edit_distance(a: np.ndarray, b: np.ndarray, max_edits: int) -> bool:
    """Return whether at most ``max_edits`` insertions and deletions can turn ``a`` into ``b``.

    Such an alignment stays within a diagonal band of that width. Narrower bands are tried first,
    since most near-duplicates are far more similar than the threshold requires.
    """
    band_width = max(_INITIAL_BAND_WIDTH, abs(len(a) - len(b)))
    while (
        len(a) + len(b) - 2 * _banded_lcs_length(a, b, min(band_width, max_edits))
        > max_edits
    ):
        if band_width >= max_edits:
            return False
        band_width *= 4
    return True


def _banded_lcs_length(a: np.ndarray, b: np.ndarray, band_width: int) -> int:
    """Compute the banded LCS length using Hyyrö's bit-parallel recurrence (2004).

    One integer holds a row of the dynamic programming table, limited to the columns reachable from
    the current strip of rows. Each zero bit marks a column where the LCS length increases.
    """
    a, b = sorted((a, b), key=len)
    slack = max(band_width - len(b) + len(a), 0) // 2
    row = left = right = prefix_lcs = 0
    for top in range(0, len(a), _STRIP_ROWS):
        strip = a[top : top + _STRIP_ROWS]
        num_dropped = max(top - slack, 0) - left
        num_added = min(top + len(strip) + len(b) - len(a) + slack, len(b)) - right
        row |= ((1 << num_added) - 1) << (right - left)
        prefix_lcs += num_dropped - (row & ((1 << num_dropped) - 1)).bit_count()
        row = row >> num_dropped
        left = left + num_dropped
        right = right + num_added

        column_mask = (1 << (right - left)) - 1
        match_masks = np.packbits(
            strip[:, None] == b[left:right], axis=1, bitorder="little"
        )
        for mask_bytes in match_masks.view(f"V{match_masks.shape[1]}").ravel().tolist():
            matches = row & int.from_bytes(mask_bytes, "little")
            row = ((row + matches) | (row - matches)) & column_mask
    return prefix_lcs + right - left - row.bit_count()


def _compute_parity_signatures(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a signature per sequence with one bit per hash bucket, set if its count is odd.

    An edit flips one bit, so the Hamming distance of two signatures is a lower bound on the edit
    distance. Values are labelled by occurrence so that repeats do not cancel each other out.
    """
    num_sequences = len(offsets) - 1
    bucket_bits = max(6, (8 * len(values) // num_sequences).bit_length())
    hashes = label_occurrences(values, offsets)
    buckets = (segment_ids(offsets) << bucket_bits) | (
        hashes >> (64 - bucket_bits)
    ).view(np.int64)
    parities = np.zeros(num_sequences << (bucket_bits - 6), np.uint64)
    np.bitwise_xor.at(parities, buckets >> 6, 1 << (buckets & 63).view(np.uint64))
    return parities.reshape(num_sequences, -1)
