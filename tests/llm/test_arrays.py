"""Tests for the array helpers shared by the operators."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rankseat.llm.batches import (
    apply_in_slices,
    group_batches_by_key,
    rebatch_by_text_bytes,
)
from rankseat.llm.words import WordHasher

HASHER = WordHasher()


def make_batches(
    values: list, column_name: str, batch_size: int
) -> list[pa.RecordBatch]:
    return pa.table({column_name: pa.array(values, pa.string())}).to_batches(batch_size)


@settings(deadline=None)
@given(
    st.lists(st.text(max_size=90), max_size=30), st.integers(1, 7), st.integers(1, 500)
)
def test_rebatching_preserves_rows_and_is_independent_of_input_batch_size(
    texts, batch_size, byte_budget
):
    def rebatch(size):
        return [
            batch["text"].to_pylist()
            for batch in rebatch_by_text_bytes(
                make_batches(texts, "text", size), byte_budget
            )
        ]

    assert rebatch(batch_size) == rebatch(100)
    assert sum(rebatch(batch_size), []) == texts
    assert all(
        len("".join(batch[:-1]).encode()) < byte_budget for batch in rebatch(batch_size)
    )


def test_groups_span_batch_boundaries():
    groups = group_batches_by_key(make_batches(list("aaabccccd"), "key", 2), ["key"])
    assert [sum(map(len, group)) for group in groups] == [3, 1, 4, 1]


@settings(deadline=None)
@given(st.lists(st.text("abAé É1日.—\n", max_size=25), min_size=1, max_size=6))
def test_lowercased_words_map_one_to_one_to_hashes(texts):
    expected = [re.findall(r"\w+", text.lower()) for text in texts]
    hashes, offsets = HASHER.words(pa.array(["sliced off", *texts])[1:])
    assert [stop - start for start, stop in pairwise(offsets)] == list(
        map(len, expected)
    )
    pairs = set(zip(sum(expected, []), hashes.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.tolist()))


@settings(deadline=None)
@given(
    st.lists(st.text("ab é", max_size=200), min_size=1, max_size=5), st.integers(1, 40)
)
def test_slicing_long_texts_preserves_word_hashes(texts, byte_budget):
    sliced_result = apply_in_slices(HASHER.words, pa.array(texts), byte_budget)
    assert all(map(np.array_equal, sliced_result, HASHER.words(pa.array(texts))))
