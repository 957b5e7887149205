"""Tests for the toxicity severity model on held-out documents. All insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rankseat.llm.corpus import read_table
from rankseat.llm.ordinal import fit_ordinal
from rankseat.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_severity_model,
    score_toxicity,
)
from tests.llm.support import (
    make_corpus_df,
    make_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    words,
)

INSULTS = {0: [], 1: ["quixl", "quaxl"], 2: ["wyrgh", "wurgh"], 5: ["jhaxx", "jhoxx"]}


def grades(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), grade=pa.int32())


@pytest.fixture(scope="module")
def graded():
    rng = random.Random(0)
    vocabulary = words(800, seed=0)
    rows = []
    for doc_id in range(900):
        grade = rng.choice([0, 0, *INSULTS])
        tokens = rng.choices(vocabulary, k=rng.randint(5, 120))
        tokens += rng.sample(INSULTS[grade], grade > 0)
        rows.append((doc_id, " ".join(rng.sample(tokens, len(tokens))), grade))
    return rows


@pytest.fixture(scope="module")
def model(spark, graded):
    labels = [(doc_id, grade) for doc_id, _, grade in graded[:600]]
    labels += [
        (None, 5),
        (1, None),
        (77_777, 5),
        (9001, 0),
        (9005, 0),
        (9005, 0),
        (9006, 0),
    ]
    docs_df = make_corpus_df(spark, graded + make_edge_case_rows())
    return fit_severity_model(
        docs_df, grades(spark, labels), TrainingConfig(max_examples=500)
    )


def test_fit_ordinal_recovers_known_parameters():
    rng = np.random.default_rng(0)
    features = rng.random((20_000, 4)) < 0.4
    weights = [0, 1, 2, 3]
    thresholds = [0.5, 2, 4.5]
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted = fit_ordinal(*np.nonzero(features), levels, np.zeros(4), ridge=0)
    assert np.allclose(np.concatenate(fitted), weights + thresholds, atol=0.12)


def test_predicts_held_out_grades(spark, graded, model):
    scored = (
        score_toxicity(make_corpus_df(spark, graded[600:]), model)
        .orderBy("doc_id")
        .collect()
    )
    true_grades = np.array([grade for *_, grade in graded[600:]])
    assert [row.toxic for row in scored] == (true_grades > 0).tolist()
    assert np.abs([row.expected_severity for row in scored] - true_grades).mean() < 0.25


def test_handles_edge_case_rows_and_empty_input(spark, model):
    toxic_rows = [
        (1, f"{generate_text(50_000, 5)} JHAXX!"),
        (None, "wyrghs"),
        (9006, "you quixl"),
    ]
    docs_df = make_corpus_df(spark, make_edge_case_rows() + toxic_rows)
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sort_rows(row[:2] for row in filtered_df.collect()) == sort_rows(
        make_edge_case_rows()
    )
    assert score_toxicity(make_corpus_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "labels, severity", [([], 0), ([(1, 0), (2, 0)], 0), ([(1, 2)], 2)]
)
def test_predicts_constant_with_fewer_than_two_distinct_grades(spark, labels, severity):
    docs_df = make_corpus_df(spark, [(1, "one"), (2, None)])
    scored = score_toxicity(
        docs_df, fit_severity_model(docs_df, grades(spark, labels))
    ).collect()
    assert {(row.expected_severity, row.toxic) for row in scored} == {
        (severity, severity > 0)
    }


def test_predicts_base_rate_without_informative_terms(spark):
    docs_df = make_corpus_df(
        spark, [(doc_id, generate_text(3, doc_id)) for doc_id in range(4)]
    )
    model = fit_severity_model(docs_df, grades(spark, [(0, 1), (1, 0), (2, 0), (3, 0)]))
    probabilities = [row.p_toxic for row in score_toxicity(docs_df, model).collect()]
    assert probabilities == pytest.approx([0.25] * 4, abs=0.01)


def test_recall_and_false_positive_rate_on_held_out_sample(spark, large_sample):
    docs_df = read_table(spark, large_sample.folder, "documents")
    is_held_out = F.col("doc_id") % 3 == 1
    labels_df = read_table(spark, large_sample.folder, "labels").withColumnRenamed(
        "toxic", "grade"
    )
    model = fit_severity_model(docs_df, labels_df.filter(~is_held_out))
    scored = (
        score_toxicity(docs_df.filter(is_held_out), model)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert (
        model.grades.tolist() == [0, 1, 2, 3] and (np.diff(model.thresholds) > 0).all()
    )
    assert np.mean([row.toxic for row in scored if row.grade]) >= 0.6
    assert np.mean([row.toxic for row in scored if not row.grade]) <= 0.02
