"""Vectorized tokenization and word hashing. A word is a lowercased run of letters and digits."""

import sys
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rankseat.llm.batches import strings_to_code_points, apply_in_slices
from rankseat.llm.ragged import segment_ids, run_offsets, mix64

# Slice size chosen so that the working arrays fit in the CPU cache.
SLICE_BYTES = 2**18

_HASH_BASE = 0x9E3779B97F4A7C15


def all_characters() -> np.ndarray:
    """Return every Unicode character, indexed by code point, for building lookup tables."""
    return np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")


def lowercase_and_pad(texts: pa.Array) -> pa.Array:
    """Lowercase each text and append a space so that words never span text boundaries."""
    return pc.binary_join_element_wise(pc.utf8_lower(texts).cast(pa.string()), "", " ")


class WordHasher:
    """Compute polynomial word hashes from prefix sums, avoiding a per-word loop."""

    def __init__(self):
        self._in_word = np.strings.isalnum(all_characters())
        self._powers = self._inverse_powers = np.ones(0, np.uint64)

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hash of every word and each text's offset into the hashes."""
        (hashes,), offsets = self.words_and_stems(texts, ())
        return hashes, offsets

    def words_and_stems(
        self, texts: pa.Array, stem_lengths: tuple[int, ...]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Hash words as in ``words``, adding one row of prefix hashes per stem length."""
        return apply_in_slices(
            partial(self._hash_slice, stem_lengths), texts, SLICE_BYTES
        )

    def _hash_slice(
        self, stem_lengths: tuple[int, ...], texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        code_points, offsets = strings_to_code_points(lowercase_and_pad(texts))
        boundaries = np.flatnonzero(
            np.diff(self._in_word.take(code_points), prepend=False)
        )
        starts, ends = boundaries[::2], boundaries[1::2]
        self._reserve(len(code_points))
        prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(code_points * self._powers[: len(code_points)], out=prefix_sums[1:])
        start_sums = prefix_sums[starts]
        scale = self._inverse_powers[starts]
        term_ends = [
            ends,
            *(np.minimum(ends, starts + length) for length in stem_lengths),
        ]
        hashes = [
            mix64((prefix_sums[end] - start_sums) * scale + i)
            for i, end in enumerate(term_ends)
        ]
        return np.array(hashes), np.searchsorted(starts, offsets)

    def _reserve(self, size: int) -> None:
        if size > len(self._powers):
            self._powers, self._inverse_powers = (
                np.cumprod(np.full(size + SLICE_BYTES, base, np.uint64))
                for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
            )


def count_terms(
    hashes: np.ndarray, offsets: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of text index, term and count, sorted by text index and term.

    A term is the top ``bits`` bits of a hash. ``hashes`` may have several rows, each with one
    value per word.
    """
    pairs = np.sort(
        (segment_ids(offsets) << bits) | (hashes >> (64 - bits)).view(np.int64),
        axis=None,
    )
    runs = run_offsets(pairs)
    pairs = pairs[runs[:-1]]
    return pairs >> bits, pairs & (2**bits - 1), np.diff(runs)
