"""Predict document toxicity with ordinal regression on words and word prefixes.

Features are binary and weights are non-negative, so abuse in a long text is not diluted by the
surrounding content. Prefix features generalize to inflections absent from the labelled data.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankseat.llm.batches import rebatch_by_text_bytes
from rankseat.llm.corpus import bounded_sample, select_texts
from rankseat.llm.ordinal import exceedance_probabilities, fit_ordinal
from rankseat.llm.ragged import segment_ids, run_offsets, segment_sums
from rankseat.llm.tasks import Batches, map_batches, cache_per_worker, apply_text_udf
from rankseat.llm.words import SLICE_BYTES, WordHasher, count_terms
from rankseat.plans.scratch import materialize, scratch_scope

_STEM_LENGTHS = (4, 5, 6, 7)
_TERM_BITS = 40
_FILTER_BITS = 20
_COUNT_BATCH_BYTES = 2**21


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the severity model.

    The model is fitted on a uniform sample of at most ``max_examples`` labelled documents. Spark
    selects the ``max_features`` terms most strongly associated with higher grades, and only their
    occurrences are collected to the driver. ``lasso`` and ``ridge`` set the L1 and L2 penalties.

    Binary labels carry no severity. In that case, toxic examples are ranked by their score from an
    initial fit and bucketed by quantile into ``bands`` grades.
    """

    max_examples: int = 30_000
    max_features: int = 2_000
    lasso: float = 1.0
    ridge: float = 0.1
    bands: int = 3


@dataclass(frozen=True)
class SeverityModel:
    """Fitted model: sorted ``terms``, their ``weights``, and ``thresholds`` between ``grades``."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def assessment(self, spark: SparkSession) -> Column:
        """Score ``text`` as a struct of ``expected_severity`` and ``p_toxic``, P(grade > 0)."""
        schema = "expected_severity double, p_toxic double"
        return apply_text_udf(
            spark, partial(_ToxicityScorer, self), schema, SLICE_BYTES
        )


def fit_severity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SeverityModel:
    """Fit a model on ``labels``: ``doc_id`` and an integer ``grade``, where 0 is non-toxic.

    Labels with a null id or grade, or with no matching document, are ignored. Identical texts are
    deduplicated, keeping the highest grade. If only one grade occurs, the model always predicts
    it. With no usable labels, it always predicts 0.
    """
    max_grade = F.max("grade").cast("bigint").alias("grade")
    doc_labels = (
        labels.select("doc_id", "grade").dropna().groupBy("doc_id").agg(max_grade)
    )
    matched_labels = doc_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample = bounded_sample(matched_labels, "doc_id", config.max_examples)
    examples = (
        select_texts(docs)
        .join(F.broadcast(sample), "doc_id")
        .groupBy("text")
        .agg(max_grade)
    )
    with scratch_scope(docs.sparkSession):
        examples = materialize(examples)
        # One doc_id can map to several texts, so enforce the limit again after the join.
        if examples.count() > config.max_examples:
            examples = materialize(
                bounded_sample(examples, "text", config.max_examples)
            )
        return _fit(examples, config)


def score_toxicity(
    docs: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``expected_severity``, ``p_toxic`` and a ``toxic`` flag for each row.

    A row is toxic when ``p_toxic >= threshold``. No shuffle is needed, and duplicate rows and null
    ids are preserved. Null or empty texts get the minimum score, and long texts are not truncated.
    """
    scored = select_texts(docs).select(
        "doc_id", model.assessment(docs.sparkSession).alias("result")
    )
    return scored.select("doc_id", "result.*").withColumn(
        "toxic", F.col("p_toxic") >= threshold
    )


def drop_toxic(
    docs: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` flags as toxic, preserving all columns."""
    return docs.filter(model.assessment(docs.sparkSession)["p_toxic"] < threshold)


def _fit(examples: DataFrame, config: TrainingConfig) -> SeverityModel:
    grade_counts = dict(examples.groupBy("grade").count().collect())
    if len(grade_counts) < 2:
        empty = np.zeros(0, np.int64)
        return SeverityModel(empty, empty, empty, np.array([*grade_counts] or [0]))

    vocabulary = (
        _select_discriminative_terms(examples, grade_counts, config.max_features)
        .toArrow()
        .sort_by("term")
    )
    terms = vocabulary["term"].to_numpy()
    make_extractor = partial(_FeatureExtractor, terms)
    feature_col = apply_text_udf(
        examples.sparkSession, make_extractor, "array<int>", SLICE_BYTES
    )
    table = examples.select(
        F.xxhash64("text").alias("order"), "grade", feature_col.alias("features")
    )
    table = table.toArrow().sort_by("order")
    rows = pc.list_parent_indices(table["features"]).to_numpy()
    features = pc.list_flatten(table["features"]).to_numpy()
    grades, levels = np.unique(table["grade"].to_numpy(), return_inverse=True)

    # Adaptive lasso: more discriminative terms get a smaller L1 penalty.
    penalties = config.lasso / np.square(vocabulary["log_ratio"].to_numpy())
    weights, thresholds = fit_ordinal(rows, features, levels, penalties, config.ridge)
    if grades.tolist() == [0, 1] and config.bands > 1:
        scores = np.bincount(rows, weights[features], len(levels))
        band_edges = np.quantile(
            scores[levels > 0], np.arange(1, config.bands) / config.bands
        )
        banded_grades = levels * (1 + np.searchsorted(band_edges, scores))
        grades, levels = np.unique(banded_grades, return_inverse=True)
        weights, thresholds = fit_ordinal(
            rows, features, levels, penalties, config.ridge
        )
    return SeverityModel(terms[weights > 0], weights[weights > 0], thresholds, grades)


def _select_discriminative_terms(
    examples: DataFrame, grade_counts: dict[int, int], limit: int
) -> DataFrame:
    """Select up to ``limit`` terms most overrepresented in examples above the lowest grade.

    ``log_ratio`` is a lower confidence bound: the log ratio of a term's relative document
    frequency above the lowest grade to that within it, minus two standard errors.
    """
    lowest = min(grade_counts)
    prior_log_odds = log(sum(grade_counts.values()) / grade_counts[lowest] - 1)
    n_above = F.sum("above") + 1
    n_within = F.sum("within") + 1
    log_ratio = (
        F.log(n_above / n_within)
        - prior_log_odds
        - 2 * F.sqrt(1 / n_above + 1 / n_within)
    )
    count_fn = partial(
        _count_document_frequencies,
        hasher=cache_per_worker(examples.sparkSession, WordHasher),
        lowest=lowest,
    )
    return (
        map_batches(examples, count_fn, "term bigint, above bigint, within bigint")
        .groupBy("term")
        .agg(F.when(F.sum("above") > 1, log_ratio).alias("log_ratio"))
        .filter("log_ratio > 0")
        .orderBy(F.desc("log_ratio"), "term")
        .limit(limit)
    )


def _count_document_frequencies(
    batches: Batches, hasher: Callable[[], WordHasher], lowest: int
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch document frequencies of each term, above and within the lowest grade."""
    for batch in rebatch_by_text_bytes(batches, _COUNT_BATCH_BYTES):
        hashes, offsets = hasher().words_and_stems(batch["text"], _STEM_LENGTHS)
        rows, terms, _ = count_terms(hashes, offsets, _TERM_BITS)
        packed = np.sort(2 * terms + (batch["grade"].to_numpy() > lowest)[rows])
        runs = run_offsets(packed >> 1)
        n_above = segment_sums(packed & 1, runs)
        counts = {
            "term": packed[runs[:-1]] >> 1,
            "above": n_above,
            "within": np.diff(runs) - n_above,
        }
        yield pa.record_batch(counts)


class _FeatureExtractor:
    """Extract the indices of the vocabulary ``terms`` present in each text.

    A bitmap prefilter rejects most out-of-vocabulary terms before the binary search.
    """

    def __init__(self, terms: np.ndarray):
        self._terms, self._hasher = terms, WordHasher()
        self._may_count = np.zeros(2**_FILTER_BITS, bool)
        self._may_count[terms >> (_TERM_BITS - _FILTER_BITS)] = True

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        hashes, offsets = self._hasher.words_and_stems(texts, _STEM_LENGTHS)
        terms = (hashes >> (64 - _TERM_BITS)).view(np.int64)
        variants, words = np.nonzero(
            self._may_count.take(terms >> (_TERM_BITS - _FILTER_BITS))
        )
        packed = np.unique(
            segment_ids(offsets)[words] << _TERM_BITS | terms[variants, words]
        )
        rows = packed >> _TERM_BITS
        terms = packed & (2**_TERM_BITS - 1)
        features = np.searchsorted(self._terms[:-1], terms).astype(np.int32)
        in_vocabulary = self._terms[features] == terms
        offsets = np.searchsorted(rows[in_vocabulary], np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets, features[in_vocabulary])


class _ToxicityScorer:
    def __init__(self, model: SeverityModel):
        self._model = model
        self._find = _FeatureExtractor(model.terms)

    def __call__(self, texts: pa.Array) -> pa.Array:
        model, features = self._model, self._find(texts)
        weights = model.weights[features.values.to_numpy()]
        scores = np.bincount(features.value_parent_indices(), weights, len(texts))
        probs = -np.diff(
            exceedance_probabilities(scores, model.thresholds),
            prepend=1,
            append=0,
            axis=1,
        )
        fields = [
            (probs * model.grades).sum(axis=1),
            probs[:, model.grades > 0].sum(axis=1),
        ]
        return pa.StructArray.from_arrays(fields, ["expected_severity", "p_toxic"])
