"""Write and read a corpus as compressed token ids.

Each file stores a range of documents as independently decodable ``range_coder`` blocks. The
container is plain Parquet, with one row per block that includes its document ids and lengths. This
lets Spark commit the files on any file system and rewrite them after an executor failure.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankseat.llm.batches import ragged_to_binary, rebatch_by_text_bytes
from rankseat.llm.byte_bpe import ByteBpe
from rankseat.llm.corpus import select_texts
from rankseat.llm.ordering import add_partition_offsets
from rankseat.llm.ragged import lengths_to_offsets
from rankseat.llm.range_coder import CorruptBlockError, decode_block, encode_block
from rankseat.llm.tasks import Batches, map_batches, cache_per_worker

# ``part`` is the file's partition id, and ``start`` is the block's token offset in that partition.
_BLOCK_SCHEMA = (
    "part bigint, start bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "block binary"
)
_PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**24),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs_df: DataFrame, path: str, tokenizer_bytes: bytes, block_bytes: int = 6 * 2**20
) -> None:
    """Write each document's token ids plus the EOS id to a new directory, sorted by ``doc_id``.

    A block accumulates whole documents until it reaches ``block_bytes`` of text, so a very long
    document produces a larger block. Null and empty texts encode to just the EOS id. Every row is
    written: null ids sort last, and duplicate ids are ordered by text hash. Empty input produces an
    empty directory.
    """
    get_tokenizer = cache_per_worker(
        docs_df.sparkSession, partial(ByteBpe, tokenizer_bytes)
    )

    def encode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in rebatch_by_text_bytes(batches, block_bytes):
            ids, offsets = get_tokenizer().encode(batch["text"])
            block = {
                "part": [TaskContext.get().partitionId()],
                "start": [start],
                "n_ids": [len(ids)],
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "lengths": [np.diff(offsets)],
                "block": [encode_block(ids, get_tokenizer().vocabulary_size)],
            }
            yield pa.record_batch(block)
            start += len(ids)

    sort_keys = F.col("doc_id").asc_nulls_last(), F.xxhash64("text")
    sorted_df = (
        select_texts(docs_df)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    map_batches(sorted_df, encode_batches, _BLOCK_SCHEMA).write.options(
        **_PARQUET_WRITE_OPTIONS
    ).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` are little-endian uint32 and include the EOS id. A corrupt block fails the job.
    """
    blocks_df = spark.read.schema(_BLOCK_SCHEMA).parquet(path)
    with_offsets_df = add_partition_offsets(blocks_df, {"start": F.col("n_ids")})
    return map_batches(
        with_offsets_df,
        _decode_batches,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _decode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_struct_array():
            ids = decode_block(row["block"].as_py())
            offsets = lengths_to_offsets(row["lengths"].values.to_numpy())
            if not offsets[-1] == len(ids) == row["n_ids"].as_py():
                raise CorruptBlockError(
                    "The block's documents do not add up to its ids."
                )
            documents = {
                "doc_id": row["doc_ids"].values,
                "start": row["start"].as_py() + offsets[:-1],
                "n_tokens": row["lengths"].values,
                "ids": ragged_to_binary(ids, offsets),
            }
            yield pa.record_batch(documents)
