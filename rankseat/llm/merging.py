"""Count SentencePiece BPE tokens, vectorising the merges across words."""

import heapq
import sys

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from rankseat.llm.batches import strings_to_code_points, strings_to_bytes
from rankseat.llm.chunks import ChunkCache
from rankseat.llm.ragged import lengths_to_offsets, concat_ranges, segment_sums

_SPACE_SYMBOL = "\N{LOWER ONE EIGHTH BLOCK}"
_NO_MERGE = 2**30
_MAX_MERGE_ROUNDS = 128


class PieceCounter:
    """Count the token ids that ``SentencePieceProcessor.encode`` would return for each text.

    SentencePiece supplies the vocabulary and normalises the text. Pre-tokens are then stored as one
    ragged array of symbols. Each round merges the lowest-ranked pair in every pre-token, taking the
    leftmost on ties. A pre-token with no mergeable pair has its final count and skips later rounds.
    """

    def __init__(self, model_proto: bytes):
        self._model = model = SentencePieceProcessor(model_proto=model_proto)
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        regular_ids = (
            i
            for i in range(model.vocab_size())
            if not any(check(i) for check in special_checks)
        )
        scores = {model.id_to_piece(i): model.get_score(i) for i in regular_ids}
        spans_words = any(
            _SPACE_SYMBOL in piece.lstrip(_SPACE_SYMBOL) for piece in scores
        )
        if spans_words or not model.is_byte(model.piece_to_id("<0x00>")):
            raise ValueError(
                "Expected a BPE model with byte fallback and pieces within words."
            )

        # Symbol 0 marks out-of-vocabulary characters, which never merge and use one token per byte.
        symbols = {piece: symbol for symbol, piece in enumerate(scores, start=1)}
        self._symbol_of = np.zeros(sys.maxunicode + 1, np.int32)
        for piece in filter(lambda piece: len(piece) == 1, symbols):
            self._symbol_of[ord(piece)] = symbols[piece]
        _, ranks = np.unique(-np.array(list(scores.values())), return_inverse=True)
        self._rank_of = np.append(_NO_MERGE, ranks)
        self._merges = {
            symbols[piece[:split]] << 32 | symbols[piece[split:]]: symbol
            for piece, symbol in symbols.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        self._pairs, self._merged = map(np.array, zip(*sorted(self._merges.items())))
        self._cache = ChunkCache(self._count_pre_tokens)

    def __call__(self, texts: pa.Array) -> pa.Array:
        normalised = pa.array(
            map(self._model.normalize, texts.to_pylist()), pa.large_string()
        )
        data, offsets = strings_to_bytes(normalised)
        first, second, third = _SPACE_SYMBOL.encode()
        is_space = np.zeros(len(data), bool)
        is_space[:-2] = (
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_space[3:] &= ~is_space[:-3]
        return pa.array(
            segment_sums(*self._cache.values(data, offsets, cut_after=is_space[1:]))
        )

    def _count_pre_tokens(self, pre_tokens: pa.Array) -> np.ndarray:
        code_points, offsets = strings_to_code_points(pre_tokens)
        symbols = self._symbol_of[code_points].astype(np.int64)
        lengths = np.diff(offsets)
        continuation_bytes = np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, side="right"
        )
        counts = segment_sums(continuation_bytes * (symbols == 0), offsets)

        is_short = lengths <= _MAX_MERGE_ROUNDS
        counts[is_short] += self._merge_in_step(
            symbols[np.repeat(is_short, lengths)], lengths[is_short]
        )
        for row in np.flatnonzero(~is_short):
            counts[row] += self._merge_alone(
                symbols[offsets[row] : offsets[row + 1]].tolist()
            )
        return counts

    def _merge_in_step(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply vectorised BPE merges and return the number of symbols left in each sequence."""
        counts = lengths.copy()
        active = np.arange(len(lengths))
        # Append symbol 0 to each sequence as a sentinel to prevent merges across sequences.
        symbols = np.insert(symbols, np.cumsum(lengths), 0)
        lengths = lengths + 1
        merged = self._merge_of(symbols, np.roll(symbols, -1))
        while len(active):
            starts = lengths_to_offsets(lengths)[:-1]
            priorities = self._rank_of[merged] << 32 | np.arange(len(symbols))
            best = np.minimum.reduceat(priorities, starts)
            can_merge = best >> 32 != _NO_MERGE
            positions = best[can_merge] & 0xFFFFFFFF
            symbols[positions] = merged[positions]
            merged[positions - 1] = self._merge_of(
                symbols[positions - 1], symbols[positions]
            )
            merged[positions] = self._merge_of(
                symbols[positions], symbols[positions + 2]
            )

            active = active[can_merge]
            lengths = lengths[can_merge] - 1
            counts[active] -= 1
            keep_indices = concat_ranges(starts[can_merge], lengths)
            keep_indices += keep_indices > np.repeat(positions, lengths)
            symbols = symbols[keep_indices]
            merged = merged[keep_indices]
        return counts

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return self._merged[indices] * (self._pairs[indices] == pairs)

    def _merge_alone(self, symbols: list[int]) -> int:
        """Count a long word's tokens using a heap, as one round per merge would be quadratic."""
        count, symbols = len(symbols), [0, *symbols, 0]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        ranks, heap = self._rank_of, []

        def lookup_merge(pos: int) -> int:
            return self._merges.get(symbols[pos] << 32 | symbols[next_pos[pos]], 0)

        def push_candidate(pos: int) -> None:
            if merged := lookup_merge(pos):
                heapq.heappush(heap, (ranks.item(merged), pos, merged))

        for pos in range(1, count):
            push_candidate(pos)
        while heap:
            _, pos, merged = heapq.heappop(heap)
            if lookup_merge(pos) == merged:
                symbols[pos], symbols[next_pos[pos]] = merged, 0
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                count -= 1
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return count
