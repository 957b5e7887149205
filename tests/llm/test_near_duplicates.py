"""Tests for near-duplicate clustering against brute-force pairwise alignment."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankseat.llm.alignment import is_within_edit_distance
from rankseat.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from rankseat.llm.order_minhash import hash_shingles, compute_sketches
from rankseat.llm.words import WordHasher
from tests.llm.support import make_corpus_df, sort_rows, make_edge_case_rows, words


def lcs_length(a, b):
    row = np.zeros(len(b) + 1, int)
    for value in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == value)))
    return row[-1]


def brute_force_classes(texts):
    shingles = {}
    for doc_id, text in texts.items():
        tokens = re.findall(r"[^\W_]+", text.lower())
        shingles[doc_id] = [
            hash((*tokens[i : i + 5],)) for i in range(max(len(tokens) - 4, 1))
        ]
    classes, shingle_sets = {doc_id: doc_id for doc_id in texts}, {
        d: set(s) for d, s in shingles.items()
    }
    for id_a, id_b in combinations(texts, 2):
        a, b = shingles[id_a], shingles[id_b]
        if classes[id_a] == classes[id_b] or sum(
            v in shingle_sets[id_b] for v in a
        ) < 0.8 * len(b):
            continue
        common_length = lcs_length(a, np.array(b))
        if 5 * common_length >= 4 * (len(a) + len(b) - common_length):
            low, high = sorted((classes[id_a], classes[id_b]))
            classes = {
                doc_id: low if label == high else label
                for doc_id, label in classes.items()
            }
    return classes


def apply_random_edits(original, num_edits, rng):
    edited = list(original)
    for _ in range(num_edits):
        position = rng.randrange(len(edited) + 1)
        edited[position : position + rng.randint(0, 1)] = [
            rng.choice(original)
        ] * rng.randint(0, 1)
    return edited


@settings(deadline=None, max_examples=60)
@given(
    st.integers(1, 900),
    st.integers(0, 400),
    st.sampled_from([2, 30, 10**6]),
    st.integers(),
)
def test_banded_edit_distance_check_is_exact(length, num_edits, alphabet_size, seed):
    rng = random.Random(seed)
    a = rng.choices(range(alphabet_size), k=length)
    rotation = rng.choice([0, rng.randrange(length)])
    a, b = np.array(a), np.array(
        [*apply_random_edits(a[rotation:] + a[:rotation], num_edits, rng), 0]
    )
    distance = int(len(a) + len(b) - 2 * lcs_length(a, b))
    assert is_within_edit_distance(a, b, distance) and is_within_edit_distance(
        b, a, distance
    )
    assert distance == 0 or not is_within_edit_distance(a, b, distance - 1)


def sketch_match_rate(words_a, words_b, shingle_width):
    texts = pa.array([" ".join(words_a), "", " ".join(words_b)])
    a, b = compute_sketches(
        *hash_shingles(*WordHasher().words(texts), shingle_width), length=4, count=400
    )
    return (a == b).mean()


def test_sketches_are_sensitive_to_order_and_repetition():
    text = words(400, seed=1)
    assert sketch_match_rate(text, text, 5) == 1
    assert sketch_match_rate(text, text[:321], 5) == pytest.approx(0.8**4, abs=0.08)
    assert sketch_match_rate(text, text[::-1], 1) == 0
    assert sketch_match_rate(text, text[200:] + text[:200], 1) < 0.2
    assert sketch_match_rate(text[:5] * 4, text[:5] * 40, 1) < 0.05


@pytest.mark.parametrize("block_words", [250_000, 2_000])
def test_clusters_match_brute_force_for_independent_and_chained_edits(
    spark, block_words
):
    rng = random.Random(3)
    base = words(120, seed=1)
    chained_text = words(150, seed=2)
    texts = [apply_random_edits(base, rng.randint(0, 6), rng) for _ in range(90)]
    for _ in range(25):
        texts.append(chained_text := apply_random_edits(chained_text, 2, rng))
    texts += [base[:40] + words(40, seed) for seed in range(10, 40)] + [
        base[60:] + base[:60]
    ]
    texts += [base[:9] * rng.randint(8, 16) + words(8, seed) for seed in range(40, 50)]
    rng.shuffle(texts)
    texts = {doc_id: " ".join(text) for doc_id, text in enumerate(texts)}

    expected = brute_force_classes(texts)
    rows = cluster_near_duplicates(
        make_corpus_df(spark, texts.items()),
        SimilaritySettings(block_words=block_words),
    )
    rows, labels = rows.collect(), list(expected.values())
    assert {row.doc_id: row.class_id for row in rows} == expected
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)
    assert all(row.class_size == labels.count(row.class_id) for row in rows)
    assert 40 < len(set(labels)) < 100


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    long_text = dict(rows)[9003]
    duplicate_rows = [
        (9900, long_text[:9_000] + " changed " + long_text[12_000:].upper()),
        (None, dict(rows)[9005] + "!"),
        (9901, "Two spaces; tabs and ends."),
        (9903, "SHORT, text"),
    ]
    distinct_rows = [(9902, "short text"), (9904, "text short")]
    docs = make_corpus_df(spark, rows + duplicate_rows + distinct_rows)
    deduplicated = drop_near_duplicates(docs)
    expected = {*rows, *distinct_rows} - {(9002, ""), (None, None)}
    assert deduplicated.columns == docs.columns
    assert sort_rows(row[:2] for row in deduplicated.collect()) == sort_rows(expected)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_corpus_df(spark, [])).isEmpty()
