"""Tests for cross-parsing (against naive substring search) and language ID on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from rankseat.llm.cross_parsing import (
    SEGMENT_BYTES,
    CrossParser,
    build_suffix_automaton,
)
from rankseat.llm.language import fit_language_model, identify_languages
from rankseat.llm.ragged import lengths_to_offsets
from tests.llm.support import (
    make_corpus_df,
    make_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)

# Two synthetic languages, distinguished by their consonants.
LETTERS = {"soft": "lmnrv", "hard": "ktprч"}


def count_phrases(text, sample):
    count = 0
    for segment in (
        text[start : start + SEGMENT_BYTES]
        for start in range(0, len(text), SEGMENT_BYTES)
    ):
        while segment:
            length = 1
            while length < len(segment) and segment[: length + 1] in sample:
                length += 1
            count, segment = count + 1, segment[length:]
    return count


def encoded_text_strategy(alphabet):
    return st.text(alphabet, max_size=60).map(str.encode)


@settings(deadline=None)
@given(
    st.lists(encoded_text_strategy("abc"), min_size=1, max_size=3),
    st.lists(encoded_text_strategy("abcd"), max_size=5),
)
def test_phrases_are_longest_matches(samples, texts):
    texts.append(b"".join(texts) * 20)
    parser = CrossParser([build_suffix_automaton(sample) for sample in samples])
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets(list(map(len, texts)))
    expected = [[count_phrases(text, sample) for sample in samples] for text in texts]
    assert parser.phrase_counts(data, offsets).tolist() == expected


def make_labelled_df(spark, rows):
    return make_df(spark, rows, text=pa.string(), lang=pa.string())


def test_predicts_from_full_text_and_handles_edge_case_rows(spark):
    examples = [
        (generate_text(40, seed, LETTERS["soft"]), "soft") for seed in range(200)
    ]
    examples += [
        (generate_text(40, seed, LETTERS["hard"]), "hard") for seed in range(10)
    ] * 50
    examples += [
        (None, "soft"),
        ("", "mute"),
        ("12 345", "mute"),
        (generate_text(9, 0), None),
    ]
    model = fit_language_model(make_labelled_df(spark, examples), passages=100)
    assert model.languages == ["hard", "soft"]

    mostly_hard = generate_text(3_000, 500, LETTERS["soft"]) + generate_text(
        9_000, 501, LETTERS["hard"]
    )
    rows = [
        (1, generate_text(6, 502, LETTERS["soft"])),
        (2, mostly_hard.upper()),
        *make_edge_case_rows(),
    ]
    predictions = identify_languages(make_corpus_df(spark, rows), model).collect()
    assert {(1, "soft"), (2, "hard")} <= {
        row[:2] for row in predictions if row.score > 0.9
    }
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    assert sort_rows(
        (r.doc_id, r.lang_pred == "und") for r in predictions
    ) == sort_rows(expected)
    assert all(
        r.score == 0 if r.lang_pred == "und" else 0.5 <= r.score <= 1
        for r in predictions
    )


def test_handles_ties_and_empty_inputs(spark):
    tied_model = fit_language_model(
        make_labelled_df(spark, [("same", "b"), ("same", "a")])
    )
    docs = make_corpus_df(spark, [(1, "same")])
    assert identify_languages(docs, tied_model).collect() == [(1, "a", 0.5)]
    assert identify_languages(
        docs, fit_language_model(make_labelled_df(spark, []))
    ).collect() == [(1, "und", 0)]
    assert identify_languages(make_corpus_df(spark, []), tied_model).isEmpty()
