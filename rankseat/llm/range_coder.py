"""Compress a block of token ids by arithmetic coding with an adaptive context-mixing model.

A block is split into lanes of consecutive ids. Each lane has its own range coder, and all lanes
advance in lockstep, one id per step, so each step is a few vectorized operations. The lanes share
one model, which is reset for every block. Integer-only arithmetic keeps blocks portable.

Layout, little-endian::

    magic "TKR1" | CRC-32 of the remaining bytes
    vocabulary size | number of ids | CRC-32 of the ids as uint32         (uint32 each)
    encoded words of all lanes, interleaved in decoder read order         (uint32 each)
"""

import struct
import zlib

import numpy as np

from rankseat.llm.ragged import lengths_to_offsets

_MAGIC = b"TKR1"
_FRAME, _HEADER = "<4sI", "<III"
_IDS_PER_LANE = 500
_LAST_RENEWAL = 256

# Order-0 frequencies sum to 2**_ORDER_0_BITS and the three mixing weights to 2**_WEIGHT_BITS.
_ORDER_0_BITS, _WEIGHT_BITS = 20, 8
_TOTAL_BITS = _ORDER_0_BITS + _WEIGHT_BITS
_ORDER_2_BITS = 16
_CONFIDENCE_LEVELS = 8


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


def encode_block(ids: np.ndarray, vocabulary_size: int) -> bytes:
    """Encode ``ids`` as a self-contained, checksummed block."""
    if vocabulary_size >= 2 ** _ORDER_0_BITS or ids.max(initial=0) >= vocabulary_size:
        raise ValueError(
            f"Ids must lie in a vocabulary of less than {2**_ORDER_0_BITS}."
        )
    num_lanes, num_steps = _lane_shape(len(ids))
    padded_ids = np.zeros(num_lanes * num_steps, np.int32)
    padded_ids[: len(ids)] = ids
    model = _ContextMixingModel(vocabulary_size, num_lanes)
    encoder = _RangeEncoder(num_lanes, num_steps)
    for symbols in np.ascontiguousarray(padded_ids.reshape(num_lanes, num_steps).T):
        encoder.narrow(*model.take(symbols))
    header = struct.pack(
        _HEADER, vocabulary_size, len(ids), zlib.crc32(ids.astype("<u4"))
    )
    body = header + encoder.finish().astype("<u4").tobytes()
    return struct.pack(_FRAME, _MAGIC, zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block to little-endian uint32 ids. Raise ``CorruptBlockError`` if it is corrupt."""
    body = block[struct.calcsize(_FRAME) :]
    if not body or not block.startswith(struct.pack(_FRAME, _MAGIC, zlib.crc32(body))):
        raise CorruptBlockError("The block's bytes do not match their checksum.")
    vocabulary_size, num_ids, checksum = struct.unpack_from(_HEADER, body)
    num_lanes, num_steps = _lane_shape(num_ids)
    words = np.frombuffer(body, "<u4", offset=struct.calcsize(_HEADER))

    padded_ids = np.empty((num_steps, num_lanes), np.int32)
    model = _ContextMixingModel(vocabulary_size, num_lanes)
    decoder = _RangeDecoder(num_lanes, words)
    for symbols in padded_ids:
        symbols[:] = model.symbols_at(decoder.targets())
        decoder.narrow(*model.take(symbols))
    ids = np.ascontiguousarray(padded_ids.T, "<u4").ravel()[:num_ids]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("The block's ids do not match their checksum.")
    return ids


def _lane_shape(num_ids: int) -> tuple[int, int]:
    num_lanes = max(1, -(-num_ids // _IDS_PER_LANE))
    return num_lanes, -(-num_ids // num_lanes)


class _ContextMixingModel:
    """Predict each lane's next id with a weighted mix of order-0, order-1 and order-2 models.

    Order 0 uses the id frequencies seen so far. Orders 1 and 2 each predict a single id, the
    dominant successor of the lane's last one or two ids, with a confidence counter. Their weights
    are the hit rates observed in the same state (both confidences and whether the predictions
    agree). Frequencies and weights are recomputed each time the step count doubles.
    """

    def __init__(self, vocabulary_size: int, num_lanes: int):
        # One packed entry per context: the predicted id, with its confidence in the lowest byte.
        self._memory = np.zeros(2**_ORDER_2_BITS + vocabulary_size, np.int32)
        self._contexts = np.zeros((2, num_lanes), np.intp)
        self._last = np.zeros(num_lanes, np.int32)
        self._id_counts = np.zeros(vocabulary_size, np.int64)
        # Prior for unseen states: weight each prediction in proportion to its confidence.
        order1, order2, _ = np.indices(
            (_CONFIDENCE_LEVELS, _CONFIDENCE_LEVELS, 2)
        ).reshape(3, -1)
        self._outcome_counts = np.column_stack(
            [np.ones_like(order1), order1, 4 * order2, 0 * order1]
        )
        self._steps = 0
        self._renew()
        self._predict()

    def take(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's interval start and width, and update the model for the next step."""
        hits = self._guesses == symbols
        mass_below = self._masses * (self._guesses < symbols)
        hit_mass = self._masses * hits
        indices = symbols.astype(np.intp)
        start = (
            self._scale * self._cumulative.take(indices) + mass_below[0] + mass_below[1]
        )
        width = (
            self._scale * self._frequencies.take(indices) + hit_mass[0] + hit_mass[1]
        )
        self._learn(symbols, hits)
        self._predict()
        return start.astype(np.uint64), width.astype(np.uint64)

    def symbols_at(self, targets: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain ``targets``.

        Subtracting the mass of the order-1 and order-2 predictions leaves an order-0 table lookup.
        """
        if self._symbol_table is None:
            ids = np.arange(
                len(self._frequencies), dtype=np.min_scalar_type(len(self._id_counts))
            )
            self._symbol_table = np.repeat(ids, self._frequencies)
        order2_is_lower = self._guesses[1] < self._guesses[0]
        mass_below = targets - self._scale * self._cumulative.take(self._guesses)
        mass_below[0] -= self._masses[1] * order2_is_lower
        mass_below[1] -= self._masses[0] * ~order2_is_lower
        mass_below = np.minimum(mass_below * (mass_below > 0), self._masses)
        return self._symbol_table.take(
            (targets - mass_below[0] - mass_below[1]) // self._scale
        )

    def _predict(self) -> None:
        entries = self._memory.take(self._contexts)
        self._guesses, self._confidence = entries >> 8, entries.astype(np.int8)
        agree = (self._guesses[0] == self._guesses[1]).view(np.int8)
        self._states = (
            self._confidence[0] * _CONFIDENCE_LEVELS + self._confidence[1]
        ) * 2 + agree
        self._masses = self._weights.take(self._states, axis=1)
        self._scale = (
            2**_TOTAL_BITS - self._masses[0] - self._masses[1]
        ) >> _ORDER_0_BITS

    def _learn(self, symbols: np.ndarray, hits: np.ndarray) -> None:
        """Update the model. A miss lowers confidence, or replaces a zero-confidence prediction."""
        confidence = self._confidence + 2 * hits.view(np.int8) - 1
        replace_mask = (confidence < 0).view(np.int8)
        confidence += replace_mask - (confidence == _CONFIDENCE_LEVELS).view(np.int8)
        predictions = self._guesses + (symbols - self._guesses) * replace_mask
        self._memory[self._contexts.ravel()] = (predictions << 8 | confidence).ravel()

        bigram_hash = (self._last * 0x2545F491 + symbols * 0x61C88647).view(np.uint32)
        self._contexts[0] = symbols + 2**_ORDER_2_BITS
        self._contexts[1] = bigram_hash >> (32 - _ORDER_2_BITS)
        self._last = symbols

        self._steps += 1
        if self._steps <= _LAST_RENEWAL:
            np.add.at(self._id_counts, symbols, 1)
            outcomes = 4 * self._states.astype(np.intp) + (
                hits[0] + 2 * hits[1].view(np.int8)
            )
            np.add.at(self._outcome_counts.ravel(), outcomes, 1)
            if self._steps.bit_count() == 1:
                self._renew()

    def _renew(self) -> None:
        counts = self._id_counts
        outcomes = self._outcome_counts
        # Give every id a nonzero frequency and distribute the rounding remainder evenly.
        budget = 2**_ORDER_0_BITS - len(counts)
        scaled = counts * budget // (counts.sum() + np.count_nonzero(counts == 1) + 1)
        self._frequencies = (
            1 + scaled + (budget - scaled.sum()) // len(counts)
        ).astype(np.int32)
        self._cumulative = lengths_to_offsets(self._frequencies).astype(np.int32)
        self._symbol_table = None

        _, order1_only, order2_only, both = outcomes.T
        hit_counts = np.array([order1_only, order2_only + both])
        hit_rates = (hit_counts << _WEIGHT_BITS) // (outcomes.sum(axis=1) + 1)
        self._weights = (hit_rates << _ORDER_0_BITS).astype(np.int32)


class _RangeEncoder:
    """One 64-bit range encoder per lane. A lane emits a 32-bit word each time it renormalizes.

    At that point the decoder reads the word after next, so each lane reserves its output slots two
    words ahead.
    """

    def __init__(self, num_lanes: int, num_steps: int):
        self._low = np.zeros(num_lanes, np.uint64)
        self._range = np.full(num_lanes, 2**64 - 1, np.uint64)
        self._carry = np.zeros(num_lanes, bool)
        self._words = np.empty(num_lanes * (num_steps + 4), np.uint64)
        self._word_before = np.empty(len(self._words), np.intp)
        self._place, self._next_place = np.arange(2 * num_lanes).reshape(2, num_lanes)
        self._word_before[self._next_place] = self._place
        self._reserved = 2 * num_lanes

    def narrow(self, start: np.ndarray, width: np.ndarray) -> None:
        unit = self._range >> _TOTAL_BITS
        offset = unit * start
        self._low += offset
        self._carry |= self._low < offset
        self._range = unit * width
        self._shift(*(self._range < 2**32).nonzero())

    def finish(self) -> np.ndarray:
        """Flush the encoder, propagate carries backward within each lane and return all words."""
        words = self._words[: self._reserved]
        for _ in range(2):
            self._shift(np.arange(len(self._low)))
        carry_indices = np.flatnonzero(words >= 2**32)
        while len(carry_indices):
            words[carry_indices] -= 2**32
            prev_indices = self._word_before[carry_indices]
            words[prev_indices] += 1
            carry_indices = prev_indices[words[prev_indices] >= 2**32]
        return words

    def _shift(self, lanes: np.ndarray) -> None:
        low = self._low[lanes]
        reserved = self._reserved + len(lanes)
        self._words[self._place[lanes]] = (low >> 32) | (
            self._carry[lanes].astype(np.uint64) << 32
        )
        self._word_before[self._reserved : reserved] = self._place[lanes] = (
            self._next_place[lanes]
        )
        self._next_place[lanes], self._reserved = (
            np.arange(self._reserved, reserved),
            reserved,
        )
        self._low[lanes], self._carry[lanes] = low << 32, False
        self._range[lanes] <<= 32


class _RangeDecoder:
    """Mirror the encoder's ranges, tracking each lane's code as an offset from its lower bound."""

    def __init__(self, num_lanes: int, words: np.ndarray):
        high_words, low_words, self._unread = np.split(
            words, [num_lanes, 2 * num_lanes]
        )
        self._code = (high_words.astype(np.uint64) << 32) | low_words
        self._unit = np.full(num_lanes, (2**64 - 1) >> _TOTAL_BITS, np.uint64)

    def targets(self) -> np.ndarray:
        return (self._code // self._unit).astype(np.int32)

    def narrow(self, start: np.ndarray, width: np.ndarray) -> None:
        self._code -= self._unit * start
        new_range = self._unit * width
        (lanes,) = (new_range < 2**32).nonzero()
        self._code[lanes] = (self._code[lanes] << 32) | self._unread[: len(lanes)]
        self._unread = self._unread[len(lanes) :]
        new_range[lanes] <<= 32
        self._unit = new_range >> _TOTAL_BITS
