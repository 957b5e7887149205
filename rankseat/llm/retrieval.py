"""A BM25 inverted index over one shard of a corpus, scored with corpus-wide statistics."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from rankseat.llm.ragged import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
)

_K1, _B = 1.2, 0.75

# A dense matrix product is cheaper for terms matching over this fraction of query-document pairs.
_DENSE_SHARE = 1 / 64
# Maximum total cells in the product's two input matrices. Remaining terms use sparse accumulation.
_DENSE_CELLS = 2**22
_PAIR_BATCH_SIZE = 2**16
_DOCS_PER_TILE = 128
# Each term's query ids are copied in bundles of this size.
_BUNDLE_SIZE = 8


class Postings(NamedTuple):
    """Posting lists over ``size`` documents: ids and weights for each of the sorted ``terms``."""

    terms: np.ndarray
    offsets: np.ndarray
    docs: np.ndarray
    weights: np.ndarray
    size: int

    def only(self, kept: np.ndarray) -> "Postings":
        """Filter the postings to the documents in the ``kept`` mask, renumbering them from 0."""
        indices = np.flatnonzero(kept.take(self.docs))
        docs = lengths_to_offsets(kept).take(self.docs.take(indices))
        offsets = np.searchsorted(indices, self.offsets)
        return Postings(
            self.terms, offsets, docs, self.weights.take(indices), int(kept.sum())
        )

    def queries(self, seed_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened terms of the documents in ``seed_mask`` and per-document offsets."""
        indices = np.flatnonzero(seed_mask.take(self.docs))
        indices = indices.take(self.docs.take(indices).argsort(kind="stable"))
        lengths = np.bincount(self.docs.take(indices), minlength=self.size)[seed_mask]
        return self.terms.take(
            np.searchsorted(self.offsets, indices, "right") - 1
        ), lengths_to_offsets(lengths)


def build_postings(words: np.ndarray, offsets: np.ndarray) -> Postings:
    """Build postings weighted by term frequency. A term is the full 64-bit hash of a word."""
    terms, term_ids = np.unique(words.view(np.int64), return_inverse=True)
    pairs = np.sort(term_ids << 32 | segment_ids(offsets))
    runs = run_offsets(pairs)
    pairs = pairs[runs[:-1]]
    counts = np.diff(runs).astype(np.float32)
    docs = (pairs & 2**32 - 1).astype(np.int32)
    return Postings(terms, run_offsets(pairs >> 32), docs, counts, len(offsets) - 1)


def build_query_postings(queries: list[np.ndarray]) -> Postings:
    """Build postings for queries, using far less memory than ``build_postings``.

    Terms are unique within a query, so no weights are needed.
    """
    terms = np.concatenate(queries)
    query_ids = np.arange(len(queries), dtype=np.min_scalar_type(len(queries)))
    query_ids_by_term = query_ids.repeat(list(map(len, queries))).take(terms.argsort())
    terms.sort()
    offsets = run_offsets(terms)
    return Postings(
        terms.take(offsets[:-1]), offsets, query_ids_by_term, None, len(queries)
    )


def build_bm25_index(
    postings: Postings, frequencies: np.ndarray, num_docs: int, words: int
) -> Postings:
    """Convert the term frequencies in ``postings`` to BM25 weights.

    ``frequencies`` holds each term's document frequency in the full corpus, which has ``num_docs``
    documents and a total word count of ``words``.
    """
    doc_lengths = np.bincount(postings.docs, postings.weights, postings.size)
    length_norm = _K1 * (1 - _B + _B * doc_lengths * num_docs / max(words, 1))
    idf = np.log1p((num_docs - frequencies + 0.5) / (frequencies + 0.5))
    saturation = (
        postings.weights
        / (postings.weights + length_norm.take(postings.docs))
        * (_K1 + 1)
    )
    weights = np.repeat(idf, np.diff(postings.offsets)) * saturation
    return postings._replace(weights=weights.astype(np.float32))


def score_documents(index: Postings, query: np.ndarray) -> np.ndarray:
    """Score every document against one query. All query terms must be in the index."""
    indices = concat_ranges(
        *_posting_ranges(index, np.searchsorted(index.terms, query))
    )
    return np.bincount(
        index.docs.take(indices), index.weights.take(indices), index.size
    ).astype(np.float32)


def score_matrix(index: Postings, queries: Postings) -> np.ndarray:
    """Return a score matrix with one row per query and one column per document.

    Documents are scored in tiles. The most frequent query terms use a dense matrix product. The
    rest use sparse accumulation, one document at a time, to keep the sums in the CPU cache. Sums
    use double precision so that identical documents tie regardless of summation order.
    """
    positions = np.searchsorted(index.terms, queries.terms)
    matched = np.flatnonzero(positions < len(index.terms))
    matched = matched[
        index.terms.take(positions.take(matched)) == queries.terms.take(matched)
    ]
    matched = matched.take(
        _stable_argsort(queries.size - _posting_ranges(queries, matched)[1])
    )
    query_index = _TermQueryIndex(queries, matched)

    scores = np.empty((index.size, queries.size), np.float32)
    for docs, rows, terms, weights in _tiles(index, positions.take(matched)):
        query_matrix = query_index.matrix(
            _choose_dense_term_count(query_index, terms, len(docs))
        )
        dense = np.flatnonzero(terms < len(query_matrix))
        sparse = np.flatnonzero(terms >= len(query_matrix))
        doc_matrix = np.zeros((len(docs), len(query_matrix)))
        doc_matrix[rows.take(dense), terms.take(dense)] = weights.take(dense)
        tile_scores = doc_matrix @ query_matrix
        query_index.add(
            tile_scores, rows.take(sparse), terms.take(sparse), weights.take(sparse)
        )
        scores[docs] = tile_scores[:, :-1].astype(np.float32)
    return scores.T


class _TermQueryIndex:
    """Map each term, identified by its position in ``term_ids``, to the queries that contain it.

    Each term's list is padded to whole bundles with a sentinel query, which uses the last column.
    """

    def __init__(self, queries: Postings, term_ids: np.ndarray):
        starts, self.counts = _posting_ranges(queries, term_ids)
        self.size = queries.size
        self._offsets = lengths_to_offsets(-(-self.counts // _BUNDLE_SIZE))
        self._bundles = np.full((self._offsets[-1], _BUNDLE_SIZE), self.size, np.int32)
        indices = concat_ranges(self._offsets[:-1] * _BUNDLE_SIZE, self.counts)
        self._bundles.reshape(-1)[indices] = queries.docs.take(
            concat_ranges(starts, self.counts)
        )
        self._matrix = np.zeros((0, self.size + 1))

    def matrix(self, terms: int) -> np.ndarray:
        """Return the first ``terms`` rows of the binary term-query incidence matrix."""
        if terms > len(self._matrix):
            rows = segment_ids(self._offsets[: terms + 1])
            self._matrix = np.zeros((terms, self.size + 1))
            self._matrix[rows[:, None], self._bundles[: len(rows)]] = 1
        return self._matrix[:terms]

    def add(
        self,
        scores: np.ndarray,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Scatter-add each weight to its row of ``scores``, for every query containing its term."""
        starts = self._offsets.take(terms)
        bundle_counts = self._offsets.take(terms + 1) - starts
        widths = bundle_counts * _BUNDLE_SIZE
        row_starts = (rows * scores.shape[1]).astype(np.int32)
        weights = weights.astype(np.float64)
        for low, high in pairwise(run_offsets(np.cumsum(widths) // _PAIR_BATCH_SIZE)):
            bundle_indices = concat_ranges(starts[low:high], bundle_counts[low:high])
            flat_indices = self._bundles.take(bundle_indices, axis=0).reshape(-1)
            flat_indices += row_starts[low:high].repeat(widths[low:high])
            np.add.at(
                scores.reshape(-1),
                flat_indices,
                weights[low:high].repeat(widths[low:high]),
            )


def _tiles(index: Postings, term_ids: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield tiles of similar-length documents, longest first, with their postings in row order.

    A posting is its document's row in the tile, its term's position in ``term_ids`` and its weight.
    """
    starts, doc_counts = _posting_ranges(index, term_ids)
    indices = concat_ranges(starts, doc_counts)
    terms = segment_ids(lengths_to_offsets(doc_counts))
    docs = index.docs.take(indices)
    weights = index.weights.take(indices)
    lengths = np.bincount(docs, minlength=index.size)
    by_doc = _stable_argsort(docs)
    offsets = lengths_to_offsets(lengths)
    order = lengths.argsort()[::-1]
    for tile_start in range(0, index.size, _DOCS_PER_TILE):
        tile = order[tile_start : tile_start + _DOCS_PER_TILE]
        tile_postings = by_doc.take(concat_ranges(offsets[tile], lengths[tile]))
        yield tile, segment_ids(lengths_to_offsets(lengths[tile])), terms.take(
            tile_postings
        ), weights.take(tile_postings)


def _choose_dense_term_count(
    query_index: _TermQueryIndex, terms: np.ndarray, docs: int
) -> int:
    """Choose how many of the most frequent query terms to score densely to minimize tile cost."""
    doc_counts = np.bincount(terms[terms < _DENSE_CELLS // (query_index.size + docs)])
    savings = (
        doc_counts * query_index.counts[: len(doc_counts)]
        - _DENSE_SHARE * query_index.size * docs
    )
    return int(np.append(0, savings.cumsum()).argmax())


def _posting_ranges(
    postings: Postings, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = postings.offsets.take(term_ids)
    return starts, postings.offsets.take(term_ids + 1) - starts


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Stably argsort non-negative integers, downcast as NumPy sorts narrow types in linear time."""
    return values.astype(np.min_scalar_type(values.max(initial=0))).argsort(
        kind="stable"
    )
