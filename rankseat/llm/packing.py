"""Pack documents into training sequences so that adjacent documents are related.

Each window starts with a seed document and is filled with the seed's top-scoring unused BM25
neighbours from the whole corpus. The neighbour that overflows is split, and its remainder seeds the
next window. This chain of windows is a lane, and only the last window of a lane is padded.

A single-shard corpus is packed as one lane within one task. A larger corpus uses many lanes, whose
seeds query all shards in a batch and are then assigned neighbours round-robin. Every seed is scored
against every unused document, so the work is quadratic in corpus size. Lanes are planned on the
driver from a few numbers per document; texts, token ids and the index stay in the cluster.
"""

from collections import deque
from collections.abc import Callable
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankseat.llm.batches import ragged_to_binary, rebatch_by_text_bytes
from rankseat.llm.byte_bpe import ByteBpe
from rankseat.llm.corpus import select_texts
from rankseat.llm.corpus_index import (
    SHARD_SCHEMA,
    CorpusIndex,
    compress_array,
    decompress_array,
    iter_rows,
    materialize_shards,
    serialize_shard,
)
from rankseat.llm.ragged import lengths_to_offsets, segment_ids, concat_ranges
from rankseat.llm.retrieval import build_bm25_index, build_postings, score_documents
from rankseat.llm.tasks import Batches, map_batches, map_groups, cache_per_worker
from rankseat.llm.words import WordHasher
from rankseat.plans.scratch import scratch_scope, short_lived_shuffles

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)
_ENCODED_SCHEMA = (
    f"{SHARD_SCHEMA}, words bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "query_sizes array<bigint>, ids binary"
)
# Longer lanes need less padding but more passes over the index.
_LANE_WINDOWS = 64
_MAX_LANES = 4096
# Limit on query terms and hits per pass, at eight bytes each. Excess lanes wait for the next pass.
_VALUES_PER_PASS = 2**23
# Rewrite the index without the packed documents once less than this fraction of it is needed.
_REWRITE_THRESHOLD = 0.5


def pack_by_retrieval(
    docs_df: DataFrame,
    tokenizer_file: bytes,
    window: int = 1024,
    shard_bytes: int = 2**22,
) -> DataFrame:
    """Return one row per document piece. Every token, including EOS, is in exactly one piece.

    A piece has a ``doc_id``, a ``start`` and ``length`` within the document's ``doc_tokens``, token
    ``ids`` as little-endian uint32, and an ``offset`` in its sequence. The upper 32 bits of
    ``sequence_id`` hold the lane. A null or empty text encodes to just the EOS token, and a long
    text spans as many windows as needed. Every row is packed, including duplicate rows and null
    ids. On tied scores, or when no document is related, the lowest ``doc_id`` comes next.
    """
    texts_df = select_texts(docs_df)
    hasher = cache_per_worker(docs_df.sparkSession, WordHasher)
    tokenizer = cache_per_worker(docs_df.sparkSession, partial(ByteBpe, tokenizer_file))

    def pack_single_shard(batches: Batches) -> Batches:
        batch = pa.concat_batches(list(batches))
        token_ids, offsets = tokenizer().encode(batch["text"])
        words, word_offsets = hasher().words(batch["text"])
        postings = build_postings(words, word_offsets)
        lengths = np.diff(offsets)
        index = build_bm25_index(
            postings, np.diff(postings.offsets), len(batch), len(words)
        )
        terms, query_offsets = index.queries(np.ones(len(batch), bool))
        queries = np.split(terms, query_offsets[1:-1])
        order = retrieval_order(
            lambda seed: score_documents(index, queries[seed]), lengths.tolist(), window
        )
        placements = np.zeros((len(batch), 2), np.int64)
        placements[order, 1] = lengths_to_offsets(lengths[order])[:-1]
        yield _split_at_window_boundaries(
            batch["doc_id"], token_ids.astype("<u4"), lengths, placements, window
        )

    def encode_shard(batches: Batches) -> Batches:
        # Split oversized shards, which only occur when one row has very many duplicates.
        for part, batch in enumerate(rebatch_by_text_bytes(batches, 2 * shard_bytes)):
            token_ids, offsets = tokenizer().encode(batch["text"])
            words, word_offsets = hasher().words(batch["text"])
            postings = build_postings(words, word_offsets)
            columns = {
                **serialize_shard((part << 32) + batch["shard"][0].as_py(), postings),
                "words": [len(words)],
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "lengths": [np.diff(offsets)],
                "query_sizes": [np.bincount(postings.docs, minlength=len(batch))],
                "ids": compress_array(token_ids.astype("<u4")),
            }
            yield pa.record_batch(columns)

    # Add a fixed per-row overhead so that empty texts also count towards the shard size.
    total_bytes = texts_df.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    num_shards = max(1, ceil(total_bytes / shard_bytes))
    sort_cols = ["doc_id", "text"]
    sharded_df = texts_df.withColumn(
        "shard", F.pmod(F.xxhash64(*sort_cols), F.lit(num_shards)).cast("int")
    )
    map_shards = partial(map_groups, sharded_df, ["shard"], sort_cols, in_turn=True)
    if num_shards == 1:
        return map_shards(pack_single_shard, _PIECE_SCHEMA)
    with short_lived_shuffles(docs_df.sparkSession):
        return _pack_shards(
            materialize_shards(map_shards(encode_shard, _ENCODED_SCHEMA)), window
        )


def retrieval_order(
    score_fn: Callable[[int], np.ndarray], lengths: list[int], window: int
) -> np.ndarray:
    """Return the order in which documents are packed into the windows of a single lane."""
    order, used_mask = [0], np.zeros(len(lengths))
    used_mask[0], scores, lane_length = -np.inf, None, lengths[0]
    while len(order) < len(lengths):
        if scores is None:
            scores = score_fn(order[-1]) + used_mask
        best = int(scores.argmax())
        order.append(best)
        used_mask[best] = scores[best] = -np.inf
        if _starts_new_window(lane_length, lengths[best], window):
            scores = None
        lane_length += lengths[best]
    return np.array(order)


def _starts_new_window(lane_offset: int, length: int, window: int) -> bool:
    return lane_offset % window + length > window or lane_offset % window == 0


def _pack_shards(shards_df: DataFrame, window: int) -> DataFrame:
    """Assign every document a lane and offset, then split it into pieces without a shuffle."""
    metadata = shards_df.select(
        "shard", "size", "words", "doc_ids", "lengths", "query_sizes"
    )
    metadata = metadata.toArrow().sort_by("shard")

    def split_by_shard(values: np.ndarray) -> dict[int, np.ndarray]:
        boundaries = np.cumsum(metadata["size"].to_numpy())[:-1]
        return dict(zip(metadata["shard"].to_pylist(), np.split(values, boundaries)))

    sort_indices = pc.array_sort_indices(
        pc.list_flatten(metadata["doc_ids"]), null_placement="at_start"
    )
    lengths, query_sizes = (
        pc.list_flatten(metadata[name]).take(sort_indices).to_numpy()
        for name in ("lengths", "query_sizes")
    )
    ranks = sort_indices.to_numpy().argsort()
    with scratch_scope(shards_df.sparkSession):
        index = CorpusIndex(
            shards_df, split_by_shard(ranks), pc.sum(metadata["words"]).as_py()
        )
        placements = _assign_lanes(index, lengths, query_sizes, window)
    placements_bc = shards_df.sparkSession.sparkContext.broadcast(
        split_by_shard(placements[ranks])
    )

    def split_documents(batches: Batches) -> Batches:
        for row in iter_rows(batches):
            token_ids = decompress_array(row["ids"], "<u4")
            shard_placements = placements_bc.value[row["shard"].as_py()]
            yield _split_at_window_boundaries(
                row["doc_ids"].values,
                token_ids,
                row["lengths"].values.to_numpy(),
                shard_placements,
                window,
            )

    return map_batches(
        shards_df.select("shard", "doc_ids", "lengths", "ids"),
        split_documents,
        _PIECE_SCHEMA,
    )


def _assign_lanes(
    index: CorpusIndex, lengths: np.ndarray, query_sizes: np.ndarray, window: int
) -> np.ndarray:
    """Return each document's lane and token offset within it, indexed by document rank.

    If other lanes take all of a seed's candidates, its query is retried instead of falling back to
    a worse match.
    """
    num_lanes = min(
        ceil(lengths.sum() / (window * _LANE_WINDOWS)), _MAX_LANES, len(lengths)
    )
    seeds = np.arange(num_lanes)
    lane_lengths = lengths[:num_lanes].copy()
    placements = np.zeros((len(lengths), 2), np.int64)
    unused = np.ones(len(lengths), bool)
    placements[seeds, 0], unused[seeds] = seeds, False
    lane_queue = deque(range(num_lanes))
    top_k = 8 + num_lanes // (2 * index.pools)
    indexed_postings = query_sizes.sum()

    def fill_window(lane: int, candidates: np.ndarray) -> bool:
        """Append unused candidates to the lane and return whether one became its next seed."""
        for doc in candidates[unused[candidates]]:
            placements[doc], unused[doc] = (lane, lane_lengths[lane]), False
            lane_lengths[lane] += lengths[doc]
            if _starts_new_window(placements[doc, 1], lengths[doc], window):
                seeds[lane] = doc
                return True
        return False

    while unused.any():
        needed = unused.copy()
        needed[seeds] = True
        if (
            needed_postings := query_sizes[needed].sum()
        ) < _REWRITE_THRESHOLD * indexed_postings:
            index.keep(needed)
            indexed_postings = needed_postings
        cumulative_sizes = np.cumsum(
            query_sizes[seeds[list(lane_queue)]] + top_k * index.pools
        )
        active_lanes = [
            lane_queue.popleft()
            for _ in range(max(1, np.searchsorted(cumulative_sizes, _VALUES_PER_PASS)))
        ]
        num_filled = sum(
            map(
                fill_window,
                active_lanes,
                index.neighbours(seeds[active_lanes], unused, top_k),
            )
        )
        lane_queue.extend(active_lanes)
        if (
            4 * num_filled < 3 * len(active_lanes)
            and 2 * top_k * index.pools <= _VALUES_PER_PASS
        ):
            top_k *= 2
    return placements


def _split_at_window_boundaries(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    lengths: np.ndarray,
    placements: np.ndarray,
    window: int,
) -> pa.RecordBatch:
    """Split documents into pieces at window boundaries, given each document's lane and offset."""
    lanes, lane_offsets = placements.T
    piece_counts = (lane_offsets + lengths - 1) // window - lane_offsets // window + 1
    doc_indices = segment_ids(lengths_to_offsets(piece_counts))
    window_indices = concat_ranges(lane_offsets // window, piece_counts)
    positions = np.maximum(lane_offsets[doc_indices], window_indices * window)
    starts = positions - lane_offsets[doc_indices]
    piece_offsets = np.append(
        lengths_to_offsets(lengths)[doc_indices] + starts, len(token_ids)
    )
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "start": starts,
        "length": np.diff(piece_offsets),
        "ids": ragged_to_binary(token_ids, piece_offsets),
        "doc_tokens": lengths[doc_indices],
        "sequence_id": (lanes[doc_indices] << 32) + window_indices,
        "offset": positions % window,
    }
    return pa.record_batch(columns)
