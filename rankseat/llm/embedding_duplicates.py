"""Find near-duplicate embeddings using a product-quantisation (IVF-PQ) index.

Identical vectors are deduplicated first. Each vector is encoded in its nearest inverted list and,
as a query, probes its nearest few. Within a list, lookup tables give the distance from a query to
every member's code. Allowing for the member's quantisation error, this prunes pairs with no false
negatives. The remaining candidates are verified by exact cosine similarity.

Short neighbouring lists are grouped into a zone, so a vector is shuffled once for all its probes in
that zone. Oversized zones are split into tiles of bounded size and cost. A tile emits only each
vector's link count and connected component, never the individual pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankseat.llm.corpus import bounded_sample
from rankseat.llm.quantiser import ProductQuantiser, rescale_vectors
from rankseat.llm.tasks import Batches, map_batches, map_groups
from rankseat.plans.graph import connected_components
from rankseat.plans.rows import create_empty_df
from rankseat.plans.scratch import materialize
from rankseat.plans.skew import lookup_join
from rankseat.plans.small_graphs import merge_components

_TILE_RESULT_SCHEMA = "key string, links bigint, root string"
_QUERY_BATCH_SIZE = 256
_VALUES_PER_BATCH = 2**18
_ROUNDING_TOLERANCE = 1e-3
# A probe counts as at least this many pairs, which bounds the number of queries in a tile.
_MIN_PAIRS = 64


@dataclass(frozen=True)
class IndexSettings:
    """Settings for an index fitted on at most ``sample_size`` vectors and applied to all vectors.

    The number of inverted lists is the square root of the largest label's size, capped at an eighth
    of the sample. The number of probes is chosen to reach ``recall`` for pairs at the threshold.
    Tiles hold about ``tile_rows`` members and ``tile_pairs`` lookups; neither affects the result.
    """

    sample_size: int = 32_768
    subspace_width: int = 8
    recall: float = 0.995
    tile_rows: int = 8192
    tile_pairs: int = 2**24


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.93,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Link vectors with the same ``label`` and double-precision cosine similarity >= ``threshold``.

    ``embeddings`` must have ``vec_id``, ``embedding`` and ``label``. For each input row, returns
    ``vec_id``, ``n_links`` (links to other rows), ``component_id`` (the lowest id in its connected
    component) and ``kept`` (whether that id is its own). Duplicate rows link to each other. A row
    has no links if its label is null or its vector is null, empty, zero, or has a null or
    non-finite element. Vectors of different dimensions never link. ``component_id`` is null only
    if every id in the component is null.
    """
    keyed_df = _with_vector_keys(embeddings)
    vectors_df = materialize(
        keyed_df.dropna(subset="key")
        .groupBy("key", "family")
        .agg(
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
            F.min("vec_id").alias("first_id"),
        )
    )
    tile_results_df = materialize(
        _search_neighbours(vectors_df.drop("first_id"), threshold, settings)
    )

    edges_df = tile_results_df.selectExpr(
        "greatest(key, root) AS high", "least(key, root) AS low"
    )
    components_df = connected_components(edges_df.filter("high != low"), "key")
    linked_df = materialize(
        vectors_df.join(
            tile_results_df.groupBy("key").agg(F.sum("links").alias("links")),
            "key",
            "left",
        )
        .join(components_df, "key", "left")
        .select(
            "key",
            "first_id",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "key").alias("root"),
        )
    )
    min_ids_df = linked_df.groupBy("root").agg(F.min("first_id").alias("lowest"))
    component_id = F.coalesce("lowest", "vec_id")
    return lookup_join(
        keyed_df, lookup_join(linked_df, min_ids_df, ["root"]), ["key"]
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _with_vector_keys(embeddings: DataFrame) -> DataFrame:
    """Add the blocking key ``family`` and, for valid labelled vectors, a 128-bit hash ``key``."""
    vector, label = F.col("embedding"), F.col("label")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        label.isNotNull() & is_finite & F.exists(vector, lambda value: value != 0)
    )
    hashes = (F.hex(F.xxhash64(F.lit(salt), label, vector)) for salt in range(2))
    return embeddings.select(
        F.col("vec_id").cast("bigint"),
        F.when(is_valid, F.concat_ws("-", *hashes)).alias("key"),
        F.concat_ws(" ", F.size(vector), label.cast("string")).alias("family"),
        vector.alias("vector"),
    )


def _search_neighbours(
    vectors_df: DataFrame, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Return the link count and component root of each linked vector within each tile."""
    family_counts_df = vectors_df.groupBy(
        "family", F.size("vector").alias("width")
    ).count()
    largest_family = family_counts_df.orderBy(F.desc("count"), "family").first()
    if largest_family is None:
        return create_empty_df(vectors_df.sparkSession, _TILE_RESULT_SCHEMA)
    same_dim_df = vectors_df.filter(F.size("vector") == largest_family["width"])
    sample = _matrix(
        bounded_sample(same_dim_df, "key", settings.sample_size).toArrow()["vector"]
    )
    num_lists = max(1, min(isqrt(largest_family["count"]), len(sample) // 8))
    quantiser = ProductQuantiser.fit(sample, num_lists, settings.subspace_width)
    num_probes = quantiser.sufficient_probes(sample, threshold, settings.recall)

    encode = partial(_encode_vectors, quantiser=quantiser, probes=num_probes)
    schema = f"{vectors_df.schema.toDDL()}, probes array<int>, code array<tinyint>, error float"
    indexed_df = materialize(map_batches(vectors_df, encode, schema))
    tiles_df = _build_tiles(
        _with_zones(indexed_df, family_counts_df, num_lists, settings.tile_rows),
        settings,
    )
    tile_keys = ["family", "zone", "member_block", "query_block"]
    cluster = partial(_cluster_tile, quantiser=quantiser, threshold=threshold)
    return map_groups(
        tiles_df, tile_keys, [~F.col("is_member"), "key"], cluster, _TILE_RESULT_SCHEMA
    )


def _with_zones(
    indexed_df: DataFrame, family_counts_df: DataFrame, num_lists: int, tile_rows: int
) -> DataFrame:
    """Add the ``zones`` of the probed lists. A family that fits in one tile has a single zone."""
    # Target half capacity per zone, because inverted lists vary in length.
    lists_per_zone = F.ceil(num_lists * tile_rows / (2 * F.col("count"))).alias("span")
    large_families_df = materialize(
        family_counts_df.filter(F.col("count") > tile_rows).select(
            "family", lists_per_zone
        )
    )
    zones = F.transform("probes", lambda list_id: (list_id / F.col("span")).cast("int"))
    with_span_df = lookup_join(indexed_df, large_families_df, ["family"]).fillna(
        num_lists, "span"
    )
    return with_span_df.withColumn("zones", zones).drop("span")


def _build_tiles(indexed_df: DataFrame, settings: IndexSettings) -> DataFrame:
    """Replicate rows into tiles, one per pair of member block and query block in each zone."""
    zoned_df = indexed_df.withColumn("zone", F.explode(F.array_distinct("zones")))
    is_primary_zone = F.col("zone") == F.col("zones")[0]
    block_cols = ["member_blocks", "query_blocks"]
    # If few zones are oversized, this table is small enough to join without shuffling the vectors.
    oversized_zones_df = materialize(_find_oversized_zones(indexed_df, settings))
    zoned_df = lookup_join(zoned_df, oversized_zones_df, ["family", "zone"]).fillna(
        1, block_cols
    )

    def make_tile_key(member_block: Column, query_block: Column) -> Column:
        return F.struct(
            member_block.alias("member_block"), query_block.alias("query_block")
        )

    member_block_id, query_block_id = (
        F.pmod(F.xxhash64("key"), F.col(name)) for name in block_cols
    )
    member_blocks, query_blocks = (
        F.sequence(F.lit(0), F.col(name) - 1) for name in block_cols
    )
    query_tiles = F.transform(
        member_blocks, lambda block: make_tile_key(block, query_block_id)
    )
    member_tiles = F.transform(
        query_blocks, lambda block: make_tile_key(member_block_id, block)
    )
    tiles = F.when(is_primary_zone, F.array_union(query_tiles, member_tiles)).otherwise(
        query_tiles
    )
    return (
        zoned_df.select(*indexed_df.columns, "zone", *block_cols, F.inline(tiles))
        .withColumn(
            "is_member", is_primary_zone & (F.col("member_block") == member_block_id)
        )
        .withColumn("is_query", F.col("query_block") == query_block_id)
        .drop("zones", *block_cols)
    )


def _find_oversized_zones(indexed_df: DataFrame, settings: IndexSettings) -> DataFrame:
    """Return the zones that need multiple tiles, with their member and query block counts."""
    probes_df = indexed_df.select(
        "family", "zones", F.posexplode("probes").alias("rank", "list")
    )
    list_counts_df = probes_df.groupBy(
        "family", F.col("zones")[F.col("rank")].alias("zone"), "list"
    ).agg(
        F.count_if(F.col("rank") == 0).alias("members"), F.count("*").alias("queries")
    )
    num_member_blocks = F.greatest(
        F.ceil(F.sum("members") / settings.tile_rows), F.lit(1)
    )
    tiles_per_list = (
        F.col("queries")
        / settings.tile_pairs
        * F.greatest("members", F.lit(_MIN_PAIRS))
    )
    block_counts_df = list_counts_df.groupBy("family", "zone").agg(
        num_member_blocks.alias("member_blocks"),
        F.ceil(F.sum(tiles_per_list) / num_member_blocks).alias("query_blocks"),
    )
    return block_counts_df.filter(F.greatest("member_blocks", "query_blocks") > 1)


def _encode_vectors(
    batches: Batches, quantiser: ProductQuantiser, probes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = pc.list_value_length(batch["vector"])
        for dim in dims.unique():
            same_dim_table = pa.table(batch.filter(pc.equal(dims, dim)))
            for chunk in same_dim_table.to_batches(4 * _QUERY_BATCH_SIZE):
                points = quantiser.points(_matrix(chunk["vector"]))
                list_ids = quantiser.nearest_lists(points, probes).astype(np.int32)
                codes, errors = quantiser.encode(points, list_ids[:, 0])
                new_columns = [
                    _to_list_array(list_ids),
                    _to_list_array(codes.view(np.int8)),
                    errors,
                ]
                names = [*chunk.schema.names, "probes", "code", "error"]
                yield pa.record_batch([*chunk.columns, *new_columns], names)


class _VectorBlock:
    """A batch of tile rows, stored as NumPy arrays."""

    def __init__(self, batch: pa.RecordBatch):
        self.keys = np.array(batch["key"].to_pylist())
        self.copies = batch["copies"].to_numpy()
        self.errors = batch["error"].to_numpy()
        self.probes = _matrix(batch["probes"])
        self.codes = _matrix(batch["code"])
        self.values = rescale_vectors(_matrix(batch["vector"]))
        self.norms = np.linalg.norm(self.values, axis=1)


def _cluster_tile(
    tile: Batches, quantiser: ProductQuantiser, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Buffer members and stream queries against them. Members must come first, sorted by key."""
    tile, buffered = iter(tile), []
    for batch in tile:
        buffered.append(batch)
        if batch["is_member"].false_count:
            break
    if not buffered[0]["is_member"].true_count:
        return
    members = _VectorBlock(
        pa.concat_batches([batch.filter(batch["is_member"]) for batch in buffered])
    )
    num_members = len(members.keys)
    link_counts = np.zeros(num_members, np.int64)
    roots = np.arange(num_members)

    for batch in chain(buffered, tile):
        if not batch["is_query"].true_count:
            continue
        queries = _VectorBlock(batch.filter(batch["is_query"]))
        # Non-member queries get node ids after those of the members, valid for this batch only.
        temp_nodes = num_members + np.arange(len(queries.keys))
        positions = np.searchsorted(members.keys[:-1], queries.keys)
        query_nodes = np.where(
            members.keys[positions] == queries.keys, positions, temp_nodes
        )
        link_counts = np.append(link_counts, np.zeros_like(temp_nodes))
        roots = np.append(roots, temp_nodes)
        for member_idx, query_idx in _iter_similar_pairs(
            members, queries, quantiser, threshold
        ):
            np.add.at(link_counts, member_idx, queries.copies[query_idx])
            np.add.at(link_counts, query_nodes[query_idx], members.copies[member_idx])
            merge_components(roots, member_idx, query_nodes[query_idx])
        yield _findings(
            queries.keys,
            link_counts[num_members:],
            members.keys.take(roots[num_members:], mode="clip"),
        )
        link_counts = link_counts[:num_members]
        roots = roots[:num_members]
    yield _findings(members.keys, link_counts, members.keys[roots])


def _findings(
    keys: np.ndarray, link_counts: np.ndarray, roots: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch({"key": keys, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def _iter_similar_pairs(
    members: _VectorBlock,
    queries: _VectorBlock,
    quantiser: ProductQuantiser,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield member and query row indices of pairs that meet ``threshold``, in bounded batches."""
    first_greater_idx = np.searchsorted(members.keys, queries.keys, side="right")
    for candidates in _iter_candidate_pairs(members, queries, quantiser, threshold):
        num_batches = (
            1 + candidates.shape[1] * members.values.shape[1] // _VALUES_PER_BATCH
        )
        for member_idx, query_idx in np.array_split(candidates, num_batches, axis=1):
            # Deduplicate pairs that appear twice because each vector probes the other's list.
            is_mutual = (
                members.probes[member_idx] == queries.probes[query_idx, :1]
            ).any(axis=1)
            keep_mask = ~is_mutual | (member_idx >= first_greater_idx[query_idx])
            member_idx = member_idx[keep_mask]
            query_idx = query_idx[keep_mask]
            dot_products = np.einsum(
                "ij,ij->i", members.values[member_idx], queries.values[query_idx]
            )
            is_similar = (
                dot_products / (members.norms[member_idx] * queries.norms[query_idx])
                >= threshold
            )
            yield member_idx[is_similar], query_idx[is_similar]


def _iter_candidate_pairs(
    members: _VectorBlock,
    queries: _VectorBlock,
    quantiser: ProductQuantiser,
    threshold: float,
) -> Iterator[np.ndarray]:
    """Yield each inverted list's member-query pairs that pass the quantised distance filter."""
    member_lists = _build_inverted_lists(members.probes[:, :1])
    query_lists = _build_inverted_lists(queries.probes)
    points = quantiser.points(queries.values)
    squared_radii = np.square(
        np.sqrt(2 - 2 * threshold) + members.errors + _ROUNDING_TOLERANCE
    )
    for list_id in sorted(member_lists.keys() & query_lists.keys()):
        member_rows = member_lists[list_id]
        for query_rows in np.array_split(
            query_lists[list_id], 1 + len(query_lists[list_id]) // _QUERY_BATCH_SIZE
        ):
            squared_distances = quantiser.squared_distances(
                points[query_rows], list_id, members.codes[member_rows]
            )
            member_idx, query_idx = np.nonzero(
                squared_distances <= squared_radii[member_rows, None]
            )
            yield np.array([member_rows[member_idx], query_rows[query_idx]])


def _build_inverted_lists(list_ids: np.ndarray) -> dict[int, np.ndarray]:
    """Map each list id in the matrix to the indices of the rows that contain it."""
    order = np.argsort(list_ids, axis=None, kind="stable")
    unique_ids, starts = np.unique(list_ids.ravel()[order], return_index=True)
    return dict(
        zip(unique_ids.tolist(), np.split(order // list_ids.shape[1], starts[1:]))
    )


def _matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
