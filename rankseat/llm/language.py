"""Identify each document's language by cross-parsing it against a sample of every language.

A text that parses into ``c`` phrases against a sample of ``n`` bytes takes about ``c * log2(n)``
bits to encode as references into that sample. The language with the lowest cost is predicted.
Matching is case-insensitive and uses letters only.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankseat.llm.batches import (
    strings_to_code_points,
    strings_to_bytes,
    apply_in_slices,
)
from rankseat.llm.corpus import sample_per_group, select_texts
from rankseat.llm.cross_parsing import CrossParser, build_suffix_automaton
from rankseat.llm.tasks import apply_text_udf
from rankseat.llm.words import SLICE_BYTES, all_characters, lowercase_and_pad
from rankseat.plans.scratch import materialize

UNDETERMINED = "und"

_PARSE_BYTES = 2**22


@dataclass(frozen=True)
class LanguageModel:
    """Sorted ``languages``, with the suffix automaton and training sample size of each."""

    languages: list[str]
    automata: list[np.ndarray]
    sample_bytes: list[int]


def fit_language_model(
    labelled_df: DataFrame, passages: int = 256, passage_length: int = 160
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    Each language's sample is capped at ``passages`` passages of ``passage_length`` characters, each
    from a different text. Texts and start positions are sampled by hash, so duplicates count once.
    With the defaults, each language uses about 10 MB per Python worker.
    """
    num_starts = F.greatest(F.length("text") - passage_length + 1, F.lit(1))
    start = F.pmod(F.xxhash64("text"), num_starts).cast("int") + 1
    passage = F.col("text").substr(start, F.lit(passage_length))
    candidates_df = materialize(
        labelled_df.select(F.col("lang").cast("string"), passage.alias("passage"))
        .filter(F.col("lang").isNotNull() & F.col("passage").rlike(r"\p{L}"))
        .distinct()
    )
    sampled_df = sample_per_group(candidates_df, "lang", "passage", passages)
    samples = defaultdict(list)
    for language, _, text in sorted(
        sampled_df.select("lang", "turn", "passage").collect()
    ):
        samples[language].append(text)
    normaliser = _LetterNormaliser()
    normalised = [
        normaliser(pa.array(sample))[0].tobytes() for sample in samples.values()
    ]
    automata = [build_suffix_automaton(sample) for sample in normalised]
    return LanguageModel(
        list(samples), automata, [len(sample) for sample in normalised]
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` in [0, 1], using only each row's full text.

    The score is the predicted language's normalised probability, where each extra phrase halves a
    language's likelihood. Ties go to the language that sorts first. Null texts and texts without
    letters get ``'und'`` with score 0, as do all texts if the model has no languages. Requires no
    shuffle and returns one row per input row, including duplicate rows and null ids.
    """
    schema = "lang_pred string, score double"
    prediction = apply_text_udf(
        docs_df.sparkSession, partial(_LanguageIdentifier, model), schema, _PARSE_BYTES
    )
    return (
        select_texts(docs_df)
        .select("doc_id", prediction.alias("verdict"))
        .select("doc_id", "verdict.*")
    )


class _LetterNormaliser:
    """Normalise texts to ragged UTF-8 bytes: lowercase letter runs, each followed by one space."""

    def __init__(self):
        self._is_letter = np.strings.isalpha(all_characters())

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        padded = lowercase_and_pad(texts)
        data, offsets = strings_to_bytes(padded)
        byte_to_char = np.cumsum(data & 0xC0 != 0x80) - 1
        is_letter_byte = self._is_letter.take(strings_to_code_points(padded)[0]).take(
            byte_to_char
        )
        keep_indices = np.flatnonzero(is_letter_byte | np.roll(is_letter_byte, 1))
        masked = (data - ord(" ")) * is_letter_byte + ord(" ")
        return masked.take(keep_indices), np.searchsorted(keep_indices, offsets)


class _LanguageIdentifier:
    def __init__(self, model: LanguageModel):
        self._names = pa.array([*model.languages, UNDETERMINED])
        self._letters = _LetterNormaliser()
        self._parser = CrossParser(model.automata) if model.automata else None
        self._phrase_bits = np.log2(model.sample_bytes)

    def __call__(self, texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), len(self._names) - 1)
        scores = np.zeros(len(texts))
        if self._parser:
            data, offsets = apply_in_slices(self._letters, texts, SLICE_BYTES)
            has_letters = np.diff(offsets) > 0
            phrase_counts = self._parser.phrase_counts(data, offsets)[has_letters]
            costs = phrase_counts * (self._phrase_bits / self._phrase_bits.mean())
            predictions[has_letters] = costs.argmin(axis=1)
            scores[has_letters] = 1 / np.exp2(
                costs.min(axis=1, keepdims=True) - costs
            ).sum(axis=1)
        fields = [self._names.take(predictions), scores]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])
