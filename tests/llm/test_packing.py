"""Tests that sequence packing is lossless, adds little padding and groups related documents."""

import math
import os
import time
import tracemalloc
import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest

from rankseat.llm import corpus_index, retrieval
from rankseat.llm.packing import retrieval_order
from rankseat.llm.retrieval import (
    build_bm25_index,
    build_postings,
    score_matrix,
    score_documents,
)
from rankseat.llm.words import WordHasher
from tests.llm.support import words


def build_sequences(chunks, window_size):
    sorted_chunks = sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset))
    sequences = [
        list(group)
        for _, group in groupby(sorted_chunks, lambda chunk: chunk.sequence_id)
    ]
    for sequence in sequences:
        *offsets, total_length = accumulate(
            (chunk.length for chunk in sequence), initial=0
        )
        assert [
            chunk.offset for chunk in sequence
        ] == offsets and total_length <= window_size
    return sequences


def reassemble_documents(sequences):
    documents = []
    for chunk in (chunk for sequence in sequences for chunk in sequence):
        if chunk.start == 0:
            documents.append((chunk.doc_id, chunk.doc_tokens, []))
        doc_id, _, token_ids = documents[-1]
        assert (doc_id, len(token_ids)) == (chunk.doc_id, chunk.start)
        token_ids += np.frombuffer(chunk.ids, "<u4").tolist()
    return documents


@pytest.mark.parametrize("dense_share", [0, 0.25, 1])
def test_scores_match_reference_bm25(monkeypatch, dense_share):
    monkeypatch.setattr(retrieval, "_DENSE_SHARE", dense_share)
    rng = np.random.default_rng(1)
    vocabulary = sorted(set(words(40, seed=1)))
    documents = [
        Counter(rng.choice(vocabulary, rng.integers(0, 60))) for _ in range(30)
    ]
    avg_doc_length = sum(document.total() for document in documents) / len(documents)
    doc_freq = Counter(word for document in documents for word in document)
    idf = {
        w: math.log(1 + (30.5 - doc_freq[w]) / (doc_freq[w] + 0.5)) for w in vocabulary
    }

    def bm25_score(query, document):
        length_norm = 1.2 * (0.25 + 0.75 * document.total() / avg_doc_length)
        return sum(
            idf[word] * document[word] * 2.2 / (document[word] + length_norm)
            for word in query
        )

    hasher = WordHasher()
    hashes, offsets = hasher.words(
        pa.array([" ".join(doc.elements()) for doc in documents])
    )
    postings = build_postings(hashes, offsets)
    index = build_bm25_index(
        postings, np.diff(postings.offsets), len(documents), len(hashes)
    )
    terms, query_offsets = index.queries(np.ones(len(documents), bool))
    matrix = score_matrix(index, build_postings(terms, query_offsets))
    for i, query in enumerate(documents):
        expected = [bm25_score(query, document) for document in documents]
        assert np.allclose(
            score_documents(index, terms[query_offsets[i] : query_offsets[i + 1]]),
            expected,
        )
        assert np.allclose(matrix[i], expected)


def measure_peak_memory(func, *args):
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("dense_cells", [2**22, 2000])
def test_tiled_scoring_is_exact_with_bounded_memory(monkeypatch, dense_cells):
    monkeypatch.setattr(retrieval, "_DENSE_CELLS", dense_cells, raising=False)
    rng = np.random.default_rng(4)
    offsets = np.append(0, rng.integers(0, 30, 4000).cumsum())
    postings = build_postings(rng.zipf(1.3, offsets[-1]), offsets)
    index = build_bm25_index(
        postings, np.diff(postings.offsets), postings.size, offsets[-1]
    )
    terms, query_offsets = index.queries(np.arange(index.size) % 8 == 0)
    matrix, peak_bytes = measure_peak_memory(
        score_matrix, index, build_postings(terms, query_offsets)
    )
    assert np.array_equal(
        matrix,
        [
            score_documents(index, query)
            for query in np.split(terms, query_offsets[1:-1])
        ],
    )
    assert peak_bytes < 2 * matrix.nbytes


@pytest.mark.parametrize("levels", [1, 3, 1000, 10**6])
def test_top_k_hits_match_full_sort_with_bounded_memory(levels):
    matrix = (
        np.random.default_rng(5).integers(0, levels, (4001, 200)).astype(np.float32).T
    )
    matrix[0, :8] = matrix[1, -8:] = levels
    ranks = 3 * np.arange(4001)
    hits, peak_bytes = measure_peak_memory(corpus_index._top_k_hits, matrix, ranks, 8)
    hit_ranks = corpus_index._MAX_RANK - (
        np.sort(hits)[:, ::-1] & corpus_index._MAX_RANK
    )
    assert np.array_equal(hit_ranks, ranks[np.argsort(-matrix, kind="stable")[:, :8]])
    assert peak_bytes < matrix.nbytes


def spy_on_index_passes(monkeypatch, measure):
    """Return a list that records ``measure(index, seeds)`` on each ``CorpusIndex.neighbours`` call."""
    measurements = []
    original_neighbours = corpus_index.CorpusIndex.neighbours

    def neighbours_spy(index, seeds, *args):
        measurements.append(measure(index, seeds))
        return original_neighbours(index, seeds, *args)

    monkeypatch.setattr(corpus_index.CorpusIndex, "neighbours", neighbours_spy)
    return measurements


def generate_related_texts(count):
    rng = np.random.default_rng(3)
    vocabulary = words(200, seed=3)
    return [" ".join(rng.choice(vocabulary, rng.integers(0, 20))) for _ in range(count)]


def files_in(folders, prefix):
    listings = (names for folder in folders for _, _, names in os.walk(folder))
    return {name for names in listings for name in names if name.startswith(prefix)}


def test_word_frequencies_use_two_shuffles(spark):
    shards = spark.createDataFrame([], corpus_index.SHARD_SCHEMA)
    plan = (
        corpus_index._frequencies(shards)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 2


def test_first_document_in_window_is_retrieval_seed():
    seeds = []

    def search(seed):
        seeds.append(seed)
        return np.arange(6.0)

    assert retrieval_order(search, [3, 1, 4, 7, 4, 3], window=10).tolist() == [
        0,
        5,
        4,
        3,
        2,
        1,
    ]
    assert seeds == [0, 3, 2]
