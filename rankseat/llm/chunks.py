"""Cache tokenizer output per word to avoid re-encoding frequent words."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from rankseat.llm.batches import bytes_to_strings
from rankseat.llm.ragged import mix64

_MAX_KEY_BYTES = 15
_OVERSIZED_KEY_LENGTH = _MAX_KEY_BYTES + 1
# Bit masks for a chunk's first and second eight bytes, indexed by chunk length.
_LOW_MASKS = np.array(
    [256 ** min(n, 8) - 1 for n in range(_OVERSIZED_KEY_LENGTH + 1)], np.uint64
)
_HIGH_MASKS = np.array(
    [256 ** min(max(n - 8, 0), 7) - 1 for n in range(_OVERSIZED_KEY_LENGTH + 1)],
    np.uint64,
)


def read_tokenizer_file(filename: str, directory: str | None = None) -> bytes:
    """Read a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``.

    The contents are serialized with the job, so only the driver needs the file.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], filename).read_bytes()


class ChunkCache:
    """A fixed-size, direct-mapped cache from short strings to 64-bit values.

    Keys store the string's bytes and length, so hash collisions never cause false hits.
    """

    def __init__(self, compute: Callable[[pa.Array], np.ndarray], slot_bits: int = 21):
        self._compute = compute
        self._slot_bits = slot_bits
        self._table = np.zeros((2**slot_bits, 3), np.uint64)

    def clear(self) -> None:
        self._table.fill(0)

    def values(
        self, data: np.ndarray, offsets: np.ndarray, cut_after: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split UTF-8 texts into chunks and return each text's chunk values as a ragged array.

        ``cut_after`` is a boolean mask over all bytes except the last, true where a chunk ends.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = cut_after
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        lengths = np.minimum(np.diff(boundaries), _OVERSIZED_KEY_LENGTH)
        low, high = _pack_keys(data, boundaries[:-1], lengths)
        slots = (mix64(low + mix64(high)) >> (64 - self._slot_bits)).view(np.int64)
        cached_low, cached_high, values = self._table.take(slots, axis=0).T

        misses = np.flatnonzero((cached_low != low) | (cached_high != high))
        if len(misses):
            uncached = (
                bytes_to_strings(data, boundaries).take(misses).dictionary_encode()
            )
            values[misses] = self._compute(uncached.dictionary)[
                uncached.indices.to_numpy()
            ]
            cacheable = misses[lengths[misses] < _OVERSIZED_KEY_LENGTH]
            self._table[slots[cacheable]] = np.column_stack(
                [low[cacheable], high[cacheable], values[cacheable]]
            )
        return values.astype(np.int64), np.searchsorted(boundaries, offsets)


def _pack_keys(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 8, "<u8", padded, strides=(1,))
    low = uint64_windows[starts] & _LOW_MASKS.take(lengths)
    high = uint64_windows[starts + 8] & _HIGH_MASKS.take(lengths)
    return low, high | (lengths.view(np.uint64) << 56)
