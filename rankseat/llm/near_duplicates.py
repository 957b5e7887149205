"""Cluster near-duplicate documents using Order MinHash and banded alignment.

1. Exact duplicates count as one text. Each text is sketched, and equal sketches share a bucket.
2. The text with the lowest digest in a bucket is its pivot. Buckets with the same pivot form a
   cell, so a text is usually shuffled once regardless of how many sketches it shares.
3. A task aligns the texts in a cell and emits only component membership, never pairs. A large cell
   is split into blocks, with a few anchor texts replicated to every block. The largest component
   connected through an anchor needs no further internal comparisons; the remaining texts are then
   compared against every block. A huge group of true duplicates therefore takes linear work, no
   task holds more than two blocks, and no candidate is skipped.
4. Connected components across all cells give the final clusters.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankseat.llm.alignment import cluster_similar_sequences
from rankseat.llm.batches import rebatch_by_text_bytes
from rankseat.llm.corpus import (
    document_key,
    text_digest,
    select_texts,
    unique_column_name,
)
from rankseat.llm.order_minhash import hash_shingles, compute_sketches
from rankseat.llm.ragged import lengths_to_offsets
from rankseat.llm.tasks import Batches, map_batches, map_groups, cache_per_worker
from rankseat.llm.words import SLICE_BYTES, WordHasher
from rankseat.plans.graph import connected_components
from rankseat.plans.scratch import materialize
from rankseat.plans.skew import lookup_join

# Each text counts as at least this many words, which bounds the number of texts per block.
_MIN_WEIGHT = 256
_NUM_ANCHORS = 8


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for matching texts whose shingle sequences have edit similarity >= ``threshold``.

    Two such texts share a given sketch with probability about ``threshold ** sketch_length`` or
    higher, so the defaults miss 3 in 100,000 pairs exactly at the threshold. ``block_words`` bounds
    the work per task and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_length: int = 4
    sketch_count: int = 20
    block_words: int = 250_000


def cluster_near_duplicates(
    docs_df: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, text ``digest``, ``class_id``, ``class_size`` and ``kept`` per document.

    ``class_id`` is the cluster's lowest ``doc_id``, and only that document is marked ``kept``. Null
    ids sort last, and ties are broken by digest. Rows with the same id and text are deduplicated.
    Case and punctuation are ignored, and long texts are compared in full. A text shorter than one
    shingle matches only the same words. A text without words matches only identical text, with
    null treated as empty.
    """
    hasher = cache_per_worker(docs_df.sparkSession, WordHasher)
    texts_df = select_texts(docs_df).withColumn("digest", text_digest())
    sketch_fn = partial(_sketch_batches, hasher=hasher, similarity=similarity)
    schema = "doc_id bigint, digest string, weight bigint, buckets array<bigint>"
    sketches_df = materialize(map_batches(texts_df, sketch_fn, schema))

    cluster_fn = partial(_cluster_tile, hasher=hasher, similarity=similarity)
    edges_df = _build_edges(
        texts_df, _assign_cells(sketches_df), cluster_fn, similarity.block_words
    )
    components_df = connected_components(edges_df, "digest")
    members_df = materialize(
        lookup_join(
            sketches_df.select("doc_id", "digest").distinct(), components_df, ["digest"]
        ).withColumn("component_id", F.coalesce("component_id", "digest"))
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "digest")
    clusters_df = members_df.groupBy("component_id").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("class_size")
    )
    return lookup_join(members_df, clusters_df, ["component_id"]).select(
        "doc_id",
        "digest",
        F.col("first.doc_id").alias("class_id"),
        "class_size",
        (sort_key == F.col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs_df: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return exactly one row per near-duplicate cluster, preserving all columns."""
    key_col = unique_column_name(docs_df, "document")
    canonical_df = cluster_near_duplicates(docs_df, similarity).filter("kept")
    keys_df = canonical_df.select(F.struct("doc_id", "digest").alias(key_col))
    deduplicated_df = docs_df.withColumn(key_col, document_key()).dropDuplicates(
        [key_col]
    )
    return deduplicated_df.join(keys_df, key_col, "left_semi").drop(key_col)


def _digest_prefix(digest_col: str) -> Column:
    """Return a digest's first 60 bits, an order-preserving key small enough to repeat per sketch.

    The prefix is only used to route texts to cells. Edges use full digests.
    """
    return F.conv(F.substring(digest_col, 1, 15), 16, 10).cast("bigint")


def _assign_cells(sketches_df: DataFrame) -> DataFrame:
    """Return ``cell``, ``handle`` (digest prefix) and ``weight`` for texts in shared buckets."""
    entries_df = sketches_df.withColumn("handle", _digest_prefix("digest")).select(
        "handle", "weight", F.explode("buckets").alias("bucket")
    )
    shared_buckets_df = (
        entries_df.groupBy("bucket")
        .agg(F.min("handle").alias("cell"), F.max("handle").alias("highest"))
        .filter(F.col("cell") != F.col("highest"))
    )
    cells_df = lookup_join(entries_df, shared_buckets_df, ["bucket"], "inner")
    return materialize(cells_df.select("cell", "handle", "weight").distinct())


def _build_edges(
    texts_df: DataFrame,
    cells_df: DataFrame,
    cluster_fn: Callable[[Batches], Batches],
    block_words: int,
) -> DataFrame:
    """Build edges between digests that span each cell's connected components."""

    def cluster_tiles(assignments_df: DataFrame, tile: list[str]) -> DataFrame:
        schema = "cell bigint, weight bigint, digest string, root string, text string"
        return map_groups(
            assignments_df, ["cell", *tile], ["digest"], cluster_fn, schema
        )

    prefix = F.col("handle")
    num_blocks = F.col("blocks")
    anchors = (
        F.min(F.when(prefix % _NUM_ANCHORS == i, prefix)) for i in range(_NUM_ANCHORS)
    )
    cell_stats_df = cells_df.groupBy("cell").agg(
        F.ceil(F.sum("weight") / block_words).alias("blocks"),
        F.array(*anchors).alias("anchors"),
    )
    unique_texts_df = (
        texts_df.groupBy(_digest_prefix("digest").alias("handle"))
        .agg(F.first(F.struct("digest", "text")).alias("copy"))
        .select("handle", "copy.*")
    )
    anchor_blocks = F.when(
        F.array_contains("anchors", prefix), F.sequence(F.lit(0), num_blocks - 1)
    )
    assignments_df = (
        lookup_join(cells_df, cell_stats_df, ["cell"])
        .join(unique_texts_df, "handle")
        .withColumn(
            "block", F.explode(anchor_blocks.otherwise(F.array(prefix % num_blocks)))
        )
        .withColumns({"root": F.col("digest"), "unfinished": num_blocks > 1})
    )
    clustered_df = materialize(cluster_tiles(assignments_df, ["block"]))
    pending_df = clustered_df.filter(F.col("text").isNotNull())
    if not pending_df.isEmpty():
        tiles_df = _build_cross_block_tiles(pending_df, block_words).withColumn(
            "unfinished", F.lit(False)
        )
        clustered_df = clustered_df.unionByName(
            cluster_tiles(tiles_df, ["low_block", "high_block"])
        )
    edges_df = clustered_df.select(
        F.col("digest").alias("high"), F.col("root").alias("low")
    )
    return edges_df.filter(F.col("high") != F.col("low"))


def _build_cross_block_tiles(members_df: DataFrame, block_words: int) -> DataFrame:
    """Pair blocks so each text outside its cell's largest component is compared with all others."""
    is_outside_main = F.col("root") != F.col("main_root")
    weight = F.col("weight")
    other_blocks = F.col("loose_blocks")
    main_blocks = F.col("tied_blocks")
    prefix = _digest_prefix("digest")
    components_df = members_df.groupBy("cell", "root").agg(
        F.sum(weight).alias("weight")
    )
    cell_stats_df = components_df.groupBy("cell").agg(
        F.max(F.struct(weight, "root"))["root"].alias("main_root"),
        F.ceil(F.max(weight) / block_words).alias("tied_blocks"),
        F.ceil((F.sum(weight) - F.max(weight)) / block_words).alias("loose_blocks"),
    )
    block = F.when(is_outside_main, prefix % other_blocks).otherwise(
        other_blocks + prefix % main_blocks
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(is_outside_main, other_blocks + main_blocks).otherwise(other_blocks) - 1,
    )
    return (
        lookup_join(
            members_df, cell_stats_df.filter(other_blocks > 0), ["cell"], "inner"
        )
        .withColumn("partner", F.explode(F.array_remove(partner_blocks, block)))
        .withColumns(
            {
                "low_block": F.least(block, "partner"),
                "high_block": F.greatest(block, "partner"),
            }
        )
    )


def _sketch_batches(
    batches: Batches, hasher: Callable[[], WordHasher], similarity: SimilaritySettings
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches, SLICE_BYTES):
        shingles, offsets = hash_shingles(
            *hasher().words(batch["text"]), similarity.shingle_words
        )
        buckets = compute_sketches(
            shingles, offsets, similarity.sketch_length, similarity.sketch_count
        )
        lengths = np.diff(offsets)
        bucket_offsets = lengths_to_offsets((lengths > 0) * similarity.sketch_count)
        columns = {
            "doc_id": batch["doc_id"],
            "digest": batch["digest"],
            "weight": np.maximum(lengths, _MIN_WEIGHT),
            "buckets": pa.ListArray.from_arrays(
                bucket_offsets, buckets.ravel().view(np.int64)
            ),
        }
        yield pa.record_batch(columns)


def _cluster_tile(
    tile: Batches, hasher: Callable[[], WordHasher], similarity: SimilaritySettings
) -> Iterator[pa.RecordBatch]:
    """Set each ``root`` to its component's minimum. Keep ``text`` only for unfinished cells."""
    members = pa.concat_batches(list(tile))
    roots, labels = np.unique(members["root"].to_pylist(), return_inverse=True)
    shingles, offsets = hash_shingles(
        *hasher().words(members["text"]), similarity.shingle_words
    )
    labels = cluster_similar_sequences(shingles, offsets, labels, similarity.threshold)
    text = (
        members["text"]
        if members["unfinished"][0].as_py()
        else pa.nulls(len(members), "str")
    )
    passthrough = {name: members[name] for name in ("cell", "weight", "digest")}
    yield pa.record_batch({**passthrough, "root": roots[labels].tolist(), "text": text})
