"""Count each document's tokens without materializing them."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankseat.llm.corpus import select_texts
from rankseat.llm.merging import PieceCounter
from rankseat.llm.tasks import apply_text_udf

_SLICE_BYTES = 2**20


def count_tokens(docs_df: DataFrame, model_bytes: bytes) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` using a SentencePiece BPE model.

    Counts match the SentencePiece library's, excluding BOS and EOS tokens; see ``PieceCounter`` for
    the algorithm. No shuffle is needed. There is one output row per input row, including duplicates
    and null ids. Null and empty texts have zero tokens, and long texts are not truncated.
    """
    counter_factory = partial(PieceCounter, model_bytes)
    return select_texts(docs_df).select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        apply_text_udf(
            docs_df.sparkSession, counter_factory, "bigint", _SLICE_BYTES
        ).alias("n_tokens"),
    )
