"""Helpers for building synthetic test corpora. All prose is generated from random syllables."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "digest document leaked blob_id spans size shard slot start score toxic kept class_id part "
    "window tokens key root weight n_tokens grade a.b"
).split()

EDGE_CASE_TEXTS = [
    " ",
    "\n\n \t",
    "?!... --",
    "  two  spaces,\ttabs\r\nand   ends  ",
    "it's we'll 'quoted' don't'",
    "naïve Straße İstanbul ΣΊΣΥΦΟΣ ǅ é no\xa0 break  em",
    "日本語のテキスト、 한국어 😀👩‍👩‍👧 \U000e0041",
    "a<|endoftext|>b \xa0 <|endoftext|> c<s></s><unk> ▁x▁▁ y",
    "nul\x00byte 1,234.5 3rd x=y+z",
    "pneumonoultramicroscopic" * 30,
    " " * 700 + "=" * 900,
]


def words(count: int, seed: int, consonants: str = "bdfgklmnprstvz") -> list[str]:
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in consonants for vowel in "aeiou"]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(
    word_count: int, seed: int, consonants: str = "bdfgklmnprstvz"
) -> str:
    return " ".join(words(word_count, seed, consonants)) + "."


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null, empty and very long texts, null ids, and duplicate rows and ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, generate_text(60_000, seed=9003)),
        (None, generate_text(30, seed=9004)),
        (None, None),
        *[(9005, generate_text(40, seed=9005))] * 3,
        (9006, generate_text(25, seed=9006)),
        (9006, generate_text(25, seed=9007)),
        (-(2**63), generate_text(20, seed=9008)),
        (2**63 - 1, generate_text(20, seed=9009)),
        *enumerate(EDGE_CASE_TEXTS, start=9100),
    ]


def make_df(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Build a multi-partition DataFrame from ``rows``, adding any missing ``CONFLICTING_COLUMNS``."""
    rows = list(rows)
    columns = {
        name: pa.array([row[i] for row in rows], data_type)
        for i, (name, data_type) in enumerate(column_types.items())
    }
    placeholder = pa.array(["extra"] * len(rows), pa.string())
    columns |= {
        name: placeholder for name in CONFLICTING_COLUMNS if name not in columns
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def make_corpus_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def sort_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
