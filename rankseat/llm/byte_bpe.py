"""Encode text as token ids using a byte-level BPE file from the ``tokenizers`` library."""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rankseat.llm.batches import strings_to_bytes, apply_in_slices, bytes_to_strings
from rankseat.llm.chunks import ChunkCache
from rankseat.llm.ragged import lengths_to_offsets, concat_ranges

EOS_ID = 0

_SLICE_BYTES = 2**18
_POOL_IDS = 2**23
_CHUNKS_PER_CALL = 64

_LATIN_WORD = "^ [A-Za-zÀ-ÖØ-öø-ɏ]+$"
# The symbol that represents a space in byte-level vocabularies.
_SPACE_SYMBOL = "Ġ"


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


# In UTF-8, every whitespace character begins with one of these bytes.
_WHITESPACE_LEAD_MASK = _build_byte_mask(
    b"\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
)
_LETTER_MASK = _build_byte_mask(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
_WORD_TERMINATOR_MASK = _build_byte_mask(b'\n!"#$%&()*+,-./:;=?@[]{}')


class ByteBpe:
    """Byte-level BPE encoder that caches token ids per word and matches ``tokenizers`` exactly.

    Texts are split where the byte-level pre-tokenizer always splits, regardless of context: before
    a word's leading space, and between a letter and punctuation.
    """

    def __init__(self, tokenizer_json: bytes):
        config = json.loads(tokenizer_json)
        _validate_byte_level_config(config)
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()

        vocabulary = self._tokenizer.get_vocab()
        self._word_tokenizer = _build_word_tokenizer(self._tokenizer, vocabulary)
        self.vocabulary_size = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.vocabulary_size, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        special_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._token_bytes[list(special_tokens)] = list(
            map(len, special_tokens.values())
        )
        # The library matches special tokens first, so never split next to or inside one.
        self._leads_word = ~_WHITESPACE_LEAD_MASK & ~_build_byte_mask(
            bytes(s[0] for s in special_tokens.values())
        )
        self._ends_word = _WORD_TERMINATOR_MASK & ~_build_byte_mask(
            b"".join(special_tokens.values())
        )

        self._cache = ChunkCache(self._encode_chunks)
        self._pool = np.empty(_POOL_IDS, np.min_scalar_type(self.vocabulary_size))
        self._pooled = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token ids followed by ``EOS_ID``, as a ragged array."""
        ids, offsets = apply_in_slices(self._encode_slice, texts, _SLICE_BYTES)
        return np.insert(ids, offsets[1:], EOS_ID), offsets + np.arange(len(offsets))

    def _encode_slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = strings_to_bytes(texts)
        if self._pooled + len(data) > len(self._pool):
            self._cache.clear()
            self._pool, self._pooled = (
                np.empty(max(_POOL_IDS, len(data)), self._pool.dtype),
                0,
            )
        byte_values = data.astype(np.intp)
        cut_after = _LETTER_MASK.take(byte_values[:-1]) & self._ends_word.take(
            byte_values[1:]
        )
        cut_after[:-1] |= (data[1:-1] == ord(" ")) & self._leads_word.take(
            byte_values[2:]
        )
        spans, offsets = self._cache.values(data, offsets, cut_after)
        lengths = spans & 0xFFFFFFFF
        return (
            self._pool.take(concat_ranges(spans >> 32, lengths)),
            lengths_to_offsets(lengths)[offsets],
        )

    def _encode_chunks(self, chunks: pa.Array) -> np.ndarray:
        """Encode ``chunks`` into the pool and return each chunk's packed pool offset and length."""
        is_word = np.asarray(pc.match_substring_regex(chunks, _LATIN_WORD))
        spans = np.empty(len(chunks), np.int64)
        for mask, tokenizer in (
            (is_word, self._word_tokenizer),
            (~is_word, self._tokenizer),
        ):
            spans[mask] = self._add_to_pool(chunks.filter(mask), tokenizer)
        return spans

    def _add_to_pool(self, chunks: pa.Array, tokenizer: Tokenizer) -> np.ndarray:
        """Tokenize ``chunks``, append their ids to the pool and return their packed spans.

        A chunk starting with a word's leading space encodes the same after any other chunk, so such
        chunks are batched into one call. Token byte lengths then map the ids back to their chunks.
        """
        data, offsets = strings_to_bytes(chunks)
        starts = offsets[:-1]
        second_bytes = data.take(starts + 1, mode="clip")
        can_merge = (
            (data[starts] == ord(" "))
            & (np.diff(offsets) > 1)
            & self._leads_word[second_bytes]
        )
        can_merge[::_CHUNKS_PER_CALL] = False
        texts = bytes_to_strings(
            data, np.append(starts[~can_merge], len(data))
        ).to_pylist()
        encodings = (
            tokenizer.encode_batch_fast([text], add_special_tokens=False)
            for text in texts
        )
        ids = np.fromiter(
            chain.from_iterable(enc.ids for (enc,) in encodings), self._pool.dtype
        )

        bounds = self._pooled + np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        self._pool[self._pooled : bounds[-1]] = ids
        self._pooled = bounds[-1]
        return (bounds[:-1] << 32) | np.diff(bounds)


def _build_word_tokenizer(
    tokenizer: Tokenizer, vocabulary: dict[str, int]
) -> Tokenizer:
    """Build a tokenizer with the same model but no split regex, which takes half the encoding time.

    Words separated by single spaces need no splitting, provided that no token spans a space.
    If a non-whitespace token does, return the original tokenizer.
    """
    spanning_ids = (
        token_id for token, token_id in vocabulary.items() if _SPACE_SYMBOL in token[1:]
    )
    if not all(tokenizer.decode([token_id]).isspace() for token_id in spanning_ids):
        return tokenizer
    word_tokenizer = Tokenizer(tokenizer.model)
    word_tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    return word_tokenizer


def _validate_byte_level_config(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    added_tokens = config["added_tokens"]
    has_unsupported_tokens = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in added_tokens
    )
    has_unsupported_tokens |= any(
        " " in token["content"] or token["content"].isalpha() for token in added_tokens
    )
    if (
        not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or has_unsupported_tokens
    ):
        raise ValueError(
            "Expected a byte-level BPE tokenizer that leaves the text as it is."
        )
