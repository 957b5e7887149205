"""Tests for range coding of token ids: round trips, compression and corruption detection."""

import json
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from rankseat.llm.range_coder import CorruptBlockError, decode_block, encode_block

VOCABULARY_SIZE = 50_257
FRAGMENTS = [
    *"ab Z.,'\n\t\xa0　é1<|",
    "  ",
    "'s",
    " the",
    " à",
    "<|endoftext|>",
    "x" * 14,
]


@pytest.mark.parametrize("size", [0, 1, 2, 499, 500, 501, 40_001])
@pytest.mark.parametrize("vocabulary", [1, 3, VOCABULARY_SIZE, 300_000])
def test_blocks_round_trip(size, vocabulary):
    rng = np.random.default_rng(size)
    uniform = rng.integers(vocabulary, size=size)
    skewed = rng.zipf(1.3, size) % vocabulary
    ids = np.choose(np.arange(size) // 200 % 3, [uniform, skewed, vocabulary - 1])
    assert np.array_equal(decode_block(encode_block(ids, vocabulary)), ids)


def bits_per_id(ids):
    return 8 * len(encode_block(np.array(ids), VOCABULARY_SIZE)) / len(ids)


def test_compression_uses_all_context_orders():
    rng = np.random.default_rng(0)
    # Each id is predictable from the previous two ids, but not from the previous one alone.
    second_order_ids = np.tile(
        np.arange(61 * 60) * (np.arange(61 * 60) // 61 + 1) % 61, 30
    )
    assert 4 < bits_per_id(rng.integers(16, size=100_000)) < 4.5
    assert bits_per_id(np.tile(rng.permutation(999), 100)) < 1
    assert (
        bits_per_id(second_order_ids)
        < 1.5
        < 5
        < bits_per_id(rng.permutation(second_order_ids))
    )


def test_decode_rejects_corrupt_blocks():
    block = encode_block(np.arange(40), VOCABULARY_SIZE)
    bit_flipped_blocks = (
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    )
    for corrupt_block in (
        b"",
        block[:8],
        block[:-4],
        block + bytes(4),
        *bit_flipped_blocks,
    ):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)
