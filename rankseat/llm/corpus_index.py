"""Exact BM25 search over a sharded corpus index. Every query runs against every shard.

Each shard is stored as one row of compressed arrays. It stores term counts, which are much smaller
than the BM25 weights derived from them at search time. Documents are identified by their rank,
which increases within each shard and breaks ties.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankseat.llm.batches import ragged_to_binary, strings_to_bytes
from rankseat.llm.ragged import run_offsets
from rankseat.llm.retrieval import (
    Postings,
    build_bm25_index,
    build_query_postings,
    score_matrix,
)
from rankseat.llm.tasks import Batches, map_batches, map_groups
from rankseat.plans.scratch import IterationCheckpoint, new_scratch_path, scratch_scope
from rankseat.plans.skew import get_shuffle_partitions

_POSTINGS_DTYPES = {
    "terms": np.int64,
    "offsets": np.int64,
    "docs": np.int32,
    "weights": np.float32,
}
SHARD_SCHEMA = "shard bigint, size bigint, " + ", ".join(
    f"{name} binary" for name in _POSTINGS_DTYPES
)
_INDEX_SCHEMA = f"{SHARD_SCHEMA}, frequencies binary"

# A hit is packed into an int64: the score in the high 32 bits, _MAX_RANK - rank in the low 32.
_MAX_RANK = 2**32 - 1
_NO_HIT = -1
_SCORE_BATCH_SIZE = 2**22
_RANKING_BATCH_SIZE = 64
# Above this many shards, hits are merged per pool so results per seed don't grow with the corpus.
_MAX_POOLS = 256

# By default, Parquet buffers 100 rows before checking their size, and each row is several MB.
_SHARD_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.block.size": 2**23,
}


class CorpusIndex:
    """BM25 index over ``shards`` of term counts. ``ranks`` holds each shard's document ranks."""

    def __init__(self, shards: DataFrame, ranks: dict[int, np.ndarray], words: int):
        self._context = shards.sparkSession.sparkContext
        self._totals = sum(map(len, ranks.values())), words
        self.pools = min(len(ranks), _MAX_POOLS)
        self._pool_of = {
            shard_id: i % self.pools for i, shard_id in enumerate(sorted(ranks))
        }
        self._table = IterationCheckpoint(shards.sparkSession, _write_shards)

        counts_df = shards.select("shard", "size", *_POSTINGS_DTYPES)
        partitioned_df = counts_df.repartition(
            get_shuffle_partitions(shards.sparkSession), "shard"
        )
        with scratch_scope(shards.sparkSession):
            # Materialize first so these shuffle files and the join's are not on disk together.
            frequencies_df = materialize_shards(_frequencies(counts_df))
            self._store(
                partitioned_df.join(frequencies_df.hint("merge"), "shard"), ranks
            )

    def keep(self, needed: np.ndarray) -> None:
        """Prune the index to documents ``needed`` as seeds or neighbours. Scores are unchanged."""
        old_ranks = self._ranks
        pruned_df = map_batches(
            self._index, partial(_filter_shards, old_ranks, needed), _INDEX_SCHEMA
        )
        self._store(
            pruned_df,
            {
                shard_id: ranks[needed[ranks]]
                for shard_id, ranks in old_ranks.value.items()
            },
        )
        old_ranks.destroy()

    def neighbours(
        self, seeds: np.ndarray, unused: np.ndarray, depth: int
    ) -> Iterator[np.ndarray]:
        """Yield the top ``unused`` documents for each seed, in descending score order.

        Each pool of shards returns its top ``depth`` hits. The merged ranking is truncated where a
        pool may have omitted a better document, so it is an exact prefix of the full ranking. It
        has at least ``depth`` entries if that many documents remain.
        """
        request = self._context.broadcast((self._queries(seeds), unused))
        search = partial(
            _search_shards, self._ranks, self._pool_of, self._totals, request, depth
        )
        results = map_batches(self._index, search, "pool bigint, hits binary")
        if self.pools < len(self._pool_of):
            results = map_groups(
                results, ["pool"], [], partial(_pooled, depth), "hits binary"
            )
        results = results.toArrow()["hits"]
        request.destroy()
        batches = (
            strings_to_bytes(chunk)[0].view(np.int64)
            for chunk in results.chunks
            if len(chunk)
        )
        results = [
            pool_hits
            for batch in batches
            for pool_hits in batch.reshape(-1, len(seeds), depth)
        ]
        for start in range(0, len(seeds), _RANKING_BATCH_SIZE):
            batch_hits = [
                pool_hits[start : start + _RANKING_BATCH_SIZE] for pool_hits in results
            ]
            for hits in np.stack(batch_hits, axis=1):
                top_hits = hits[hits >= max(hits.min(axis=1).max(), 0)]
                yield _unpack_ranks(np.sort(top_hits)[::-1])

    def _store(self, index_df: DataFrame, ranks: dict[int, np.ndarray]) -> None:
        self._index = self._table.save(index_df)
        self._ranks = self._context.broadcast(ranks)
        self._largest = max(map(len, ranks.values()))

    def _queries(self, seeds: np.ndarray) -> list[Postings]:
        """Build the seed queries in blocks whose scores take up to about 16 MB per shard."""
        fetch = partial(_fetch_queries, self._ranks, seeds)
        postings_df = self._index.drop("weights", "frequencies")
        query_table = map_batches(
            postings_df, fetch, "seed bigint, terms binary"
        ).toArrow()
        terms_by_seed = dict(zip(query_table["seed"].to_pylist(), query_table["terms"]))
        queries = [
            deserialize_array(terms_by_seed[seed], np.int64) for seed in seeds.tolist()
        ]
        lengths = np.array(list(map(len, queries)))
        block_offsets = run_offsets(
            np.cumsum(lengths + self._largest) // _SCORE_BATCH_SIZE
        )
        return [
            build_query_postings(queries[start:end])
            for start, end in pairwise(block_offsets)
        ]


def serialize_shard(shard_id: int, postings: Postings) -> dict:
    """Serialize one shard of term counts into the columns of ``SHARD_SCHEMA``."""
    arrays = {
        name: compress_array(getattr(postings, name).astype(_POSTINGS_DTYPES[name]))
        for name in _POSTINGS_DTYPES
    }
    return {"shard": [shard_id], "size": [postings.size], **arrays}


def serialize_array(array: np.ndarray) -> pa.Array:
    """Serialize an array into an Arrow column with a single binary value."""
    return ragged_to_binary(array, np.array([0, array.size]))


def deserialize_array(value: pa.Scalar, dtype: type | str) -> np.ndarray:
    """Deserialize a binary value into an array of ``dtype``."""
    return np.frombuffer(value.as_py(), dtype)


def compress_array(array: np.ndarray) -> pa.Array:
    """Serialize and compress an array, grouping bytes by significance because high bytes repeat."""
    byte_planes = array.view(np.uint8).reshape(-1, array.itemsize).T.tobytes()
    value = (
        len(byte_planes).to_bytes(8) + pa.compress(byte_planes, "zstd", asbytes=True)
        if byte_planes
        else b""
    )
    return pa.array([value], pa.binary())


def decompress_array(value: pa.Scalar, dtype: type | str) -> np.ndarray:
    """Decompress a value produced by ``compress_array``."""
    data = value.as_py()
    byte_planes = (
        pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd") if data else b""
    )
    byte_planes = np.frombuffer(byte_planes, np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return np.stack(byte_planes, axis=1).ravel().view(dtype)


def materialize_shards(shards: DataFrame) -> DataFrame:
    """Like ``materialize``, but with few rows per row group because shard rows are large."""
    return _write_shards(shards, new_scratch_path(shards.sparkSession))


def iter_rows(batches: Batches) -> Iterator[dict[str, pa.Scalar]]:
    """Yield each row as a dict of Arrow scalars, without copying the values."""
    for batch in batches:
        yield from (dict(zip(batch.schema.names, row)) for row in zip(*batch.columns))


def _write_shards(shards: DataFrame, path: str) -> DataFrame:
    shards.write.options(**_SHARD_WRITE_OPTIONS).parquet(path, compression="zstd")
    return shards.sparkSession.read.schema(shards.schema).parquet(path)


def _deserialize_postings(row: dict[str, pa.Scalar]) -> Postings:
    arrays = (
        decompress_array(row[name], dtype) for name, dtype in _POSTINGS_DTYPES.items()
    )
    return Postings(*arrays, row["size"].as_py())


def _frequencies(shards: DataFrame) -> DataFrame:
    """Compute the corpus-wide document frequency of each shard's terms."""

    def explode_terms(batches: Batches) -> Batches:
        for row in iter_rows(batches):
            terms, offsets = (
                decompress_array(row[name], np.int64) for name in ("terms", "offsets")
            )
            shard_ids = np.full(len(terms), row["shard"].as_py())
            yield pa.record_batch(
                {"shard": shard_ids, "term": terms, "count": np.diff(offsets)}
            )

    def pack_frequencies(batches: Batches) -> Batches:
        rows = pa.concat_batches(list(batches))
        frequencies = compress_array(rows["frequency"].to_numpy())
        yield pa.record_batch({"shard": rows["shard"][:1], "frequencies": frequencies})

    postings_df = shards.select("shard", "terms", "offsets")
    terms_df = map_batches(
        postings_df, explode_terms, "shard bigint, term bigint, count bigint"
    )
    # Skew is bounded: even the most common term has only one row per shard.
    frequency = F.sum("count").over(Window.partitionBy("term"))
    frequencies_df = terms_df.select("shard", "term", frequency.alias("frequency"))
    packed_df = map_groups(
        frequencies_df,
        ["shard"],
        ["term"],
        pack_frequencies,
        "shard bigint, frequencies binary",
    )
    return packed_df.union(
        postings_df.filter(F.length("terms") == 0).select("shard", F.lit(b""))
    )


def _filter_postings(
    row: dict[str, pa.Scalar], doc_mask: np.ndarray
) -> tuple[Postings, np.ndarray]:
    """Return term counts for the selected documents and document frequencies for their terms."""
    counts = _deserialize_postings(row).only(doc_mask)
    has_postings = np.diff(counts.offsets) > 0
    terms = counts.terms[has_postings]
    offsets = counts.offsets[np.append(has_postings, True)]
    frequencies = decompress_array(row["frequencies"], np.int64)[has_postings]
    return counts._replace(terms=terms, offsets=offsets), frequencies


def _filter_shards(ranks: Broadcast, needed: np.ndarray, batches: Batches) -> Batches:
    for row in iter_rows(batches):
        shard_id = row["shard"].as_py()
        if (doc_mask := needed[ranks.value[shard_id]]).any():
            counts, frequencies = _filter_postings(row, doc_mask)
            columns = {
                **serialize_shard(shard_id, counts),
                "frequencies": compress_array(frequencies),
            }
            yield pa.record_batch(columns)


def _fetch_queries(ranks: Broadcast, seeds: np.ndarray, batches: Batches) -> Batches:
    for row in iter_rows(batches):
        shard_ranks = ranks.value[row["shard"].as_py()]
        if (is_seed := np.isin(shard_ranks, seeds)).any():
            arrays = (
                decompress_array(row[key], _POSTINGS_DTYPES[key])
                for key in ("terms", "offsets", "docs")
            )
            terms = ragged_to_binary(
                *Postings(*arrays, weights=None, size=len(shard_ranks)).queries(is_seed)
            )
            yield pa.record_batch({"seed": shard_ranks[is_seed], "terms": terms})


def _search_shards(
    ranks: Broadcast,
    pool_of: dict[int, int],
    totals: tuple[int, int],
    request: Broadcast,
    depth: int,
    batches: Batches,
) -> Batches:
    query_blocks, unused = request.value
    for row in iter_rows(batches):
        shard_id = row["shard"].as_py()
        shard_ranks = ranks.value[shard_id]
        if (doc_mask := unused[shard_ranks]).any():
            index = build_bm25_index(*_filter_postings(row, doc_mask), *totals)
            hits = [
                _top_k_hits(score_matrix(index, block), shard_ranks[doc_mask], depth)
                for block in query_blocks
            ]
            hits = serialize_array(np.concatenate(hits).ravel())
            yield pa.record_batch({"pool": [pool_of[shard_id]], "hits": hits})


def _pooled(depth: int, pool: Batches) -> Batches:
    """Merge the results of a pool's shards, keeping the top ``depth`` hits per seed."""
    shard_results = (
        deserialize_array(row["hits"], np.int64).reshape(-1, depth)
        for row in iter_rows(pool)
    )
    top_hits = next(shard_results)
    for shard_hits in shard_results:
        top_hits = np.partition(np.hstack([top_hits, shard_hits]), depth)[:, depth:]
    yield pa.record_batch({"hits": serialize_array(top_hits.ravel())})


def _top_k_hits(scores: np.ndarray, ranks: np.ndarray, depth: int) -> np.ndarray:
    """Return the top ``depth`` hits of each row, using block-max pruning.

    Only the ``depth`` blocks with the highest maximum scores, plus any remainder, need ranking.
    Ranks are ascending, so when maxima tie, the earlier block has the higher hit.
    """
    block_size = isqrt(len(ranks) // depth)
    if block_size < 3:
        return _top_k_hits_exhaustive(scores, ranks, depth)
    num_blocks, remainder = divmod(len(ranks), block_size)
    block_max = scores.T[remainder:].reshape(num_blocks, block_size, -1).max(axis=1).T
    starts = _unpack_ranks(
        _top_k_hits_exhaustive(
            block_max, np.arange(remainder, len(ranks), block_size), depth
        )
    )
    candidates = (starts[:, :, None] + np.arange(block_size)).reshape(len(scores), -1)
    candidates = np.hstack(
        [np.tile(np.arange(remainder), (len(scores), 1)), candidates]
    )
    return _top_k_hits_exhaustive(
        np.take_along_axis(scores, candidates, axis=1), ranks.take(candidates), depth
    )


def _top_k_hits_exhaustive(
    scores: np.ndarray, ranks: np.ndarray, depth: int
) -> np.ndarray:
    """Like ``_top_k_hits``, without pruning. Scores are non-negative, so bits sort like values."""
    hits = scores.view(np.int32).astype(np.int64, order="C")
    hits <<= 32
    hits |= _MAX_RANK - ranks
    if (padding := depth - hits.shape[1]) > 0:
        return np.pad(hits, ((0, 0), (0, padding)), constant_values=_NO_HIT)
    hits.partition(-depth)
    return hits[:, -depth:].copy()


def _unpack_ranks(hits: np.ndarray) -> np.ndarray:
    return _MAX_RANK - (hits & _MAX_RANK)
