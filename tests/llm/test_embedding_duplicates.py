"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rankseat.llm.embedding_duplicates import IndexSettings, find_embedding_duplicates
from rankseat.llm.quantiser import ProductQuantiser
from tests.llm.support import make_df, sort_rows
from tests.support.checks import settings


def make_embeddings_df(spark, rows):
    return make_df(
        spark,
        rows,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float32()),
        label=pa.int32(),
    )


def brute_force_components(vectors, labels):
    """Return each vector's degree and the lowest vector index in its connected component."""
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    components = np.arange(len(vectors))
    previous = None
    while not np.array_equal(components, previous):
        components, previous = (
            np.where(adjacency, components, len(vectors)).min(axis=1),
            components,
        )
    return adjacency.sum(axis=1) - 1, components


@pytest.fixture(scope="module")
def clustered():
    """Labelled vectors: pairs just above and below the threshold, a dense cluster and duplicates."""
    rng = np.random.default_rng(0)
    cluster_ids = np.concatenate([np.arange(1_800) // 3, np.zeros(700, int)])
    vectors = rng.normal(size=(600, 50))[cluster_ids] + rng.normal(0, 0.26, (2_500, 50))
    vectors[-300:] = vectors[0]
    return vectors.astype(np.float32), (cluster_ids % 2) + 2 * (
        np.arange(2_500) % 10 == 9
    )


def test_recall_is_high_and_independent_of_tile_size(spark, clustered):
    vectors, labels = clustered
    embeddings = make_embeddings_df(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )

    def search(**tile_options):
        index_settings = IndexSettings(sample_size=1_000, **tile_options)
        return (
            find_embedding_duplicates(embeddings, settings=index_settings)
            .orderBy("vec_id")
            .collect()
        )

    baseline = search()
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}):
        assert search(tile_rows=100, tile_pairs=10_000) == baseline

    ids, degrees, components, is_kept = np.array(baseline).T
    true_degrees, true_components = brute_force_components(vectors, labels)
    assert (degrees <= true_degrees).all() and (
        true_components[components] == true_components
    ).all()
    assert degrees[3:1_800].sum() >= 0.98 * true_degrees[3:1_800].sum() > 1_000
    assert (components == true_components).mean() >= 0.99
    assert np.array_equal(is_kept, ids == components)


def test_quantised_lower_bound_has_no_false_negatives(clustered):
    vectors = clustered[0][:1_800].astype(float)
    quantiser = ProductQuantiser.fit(vectors[::2], lists=1, subspace_width=8)
    points = quantiser.points(vectors)
    codes, errors = quantiser.encode(points, np.zeros(len(points), int))
    lower_bounds = (
        np.sqrt(np.abs(quantiser.squared_distances(points, 0, codes))) - errors[:, None]
    )
    assert (lower_bounds <= np.sqrt(np.abs(2 - 2 * points @ points.T)) + 1e-3).all()
    assert (lower_bounds <= np.sqrt(2 - 2 * 0.93)).mean() < 0.01


def test_handles_edge_case_rows(spark):
    a = [1.0, 2.0, 3.0]
    near_a = [2e30, 4e30, 6.1e30]
    nan = float("nan")
    inf = float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 3.0],
        [1.0, nan, 3.0],
        [1.0, -inf, 3.0],
    ] * 2
    rows = [(1, a, 0), (1, a, 0), (None, a, 0), (2, near_a, 0), (3, a, 1), (None, a, 2)]
    rows += [(4, a, None), (5, a, None), (6, [*a, 0.0] * 5, 0), (7, [*a, 0.1] * 5, 0)]
    rows += [
        (vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors, start=10)
    ]
    expected = [(1, 3, 1, True), (1, 3, 1, True), (None, 3, 1, False), (2, 3, 1, False)]
    expected += [(None, 0, None, True), (6, 1, 6, True), (7, 1, 6, False)]
    expected += [(vec_id, 0, vec_id, True) for vec_id in (3, 4, 5, *range(10, 22))]
    actual = find_embedding_duplicates(make_embeddings_df(spark, rows)).collect()
    assert sort_rows(actual) == sort_rows(expected)


def test_handles_empty_input(spark):
    assert find_embedding_duplicates(make_embeddings_df(spark, [])).isEmpty()
