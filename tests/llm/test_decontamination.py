"""Tests for detecting benchmark items, even with substituted values. All questions are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rankseat.llm import decontamination
from rankseat.llm.decontamination import drop_contaminated, flag_contamination
from tests.llm.support import (
    make_corpus_df,
    make_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)

QUESTION = (
    "{0} has {1} {2} of rope and gives {3} {4} of it to {5}. Later {6} returns {7} {8} to {9}. "
    "How many {10} of the {11} does {12} now keep in the shed behind the house of {13}?"
)
ORIGINAL = QUESTION.format(
    *"Ann 12 meters 5 meters Bob Bob 5 meters Ann meters 12 Ann Bob".split()
)
RENAMED = QUESTION.format(
    *"Émile 1,200.5 feet two feet Zoe Zoe two feet Émile feet 1,200.5 Émile Zoe".split()
)
INCONSISTENTLY_RENAMED = QUESTION.format(
    *"Cy 7 feet 8 cm Di Ed 9 km Flo yards 3 Gus Hal".split()
)
PASSAGE = generate_text(60, seed=1)
ITEMS = [
    (1, ORIGINAL),
    (1, ORIGINAL),
    (2, PASSAGE),
    (3, "Which river runs past Basel?"),
    (4, "12 + 30"),
    (5, None),
    (6, ""),
    (7, ORIGINAL),
    (8, "Sort 31, 4, 15, 9, 26, 5, 35, 8, 97"),
    (None, generate_text(20, seed=2)),
]
CLEAN = (False, 0, None, None, None)
CASES = {
    ORIGINAL: (True, 2, 1, 1.0, 0),
    RENAMED: (True, 2, 1, 1.0, 5),
    ORIGINAL.lower().replace(".", " ;\n"): (True, 2, 1, 1.0, 0),
    ORIGINAL.upper(): (True, 2, 1, 1.0, 0),
    RENAMED.replace("returns", "quite unexpectedly returns"): (True, 2, 1, 1.0, 5),
    " ".join(PASSAGE.split()[10:25]): (True, 1, 2, 0.25, 0),
    "Which river runs past Cairo?": (True, 1, 3, 1.0, 1),
    generate_text(20, seed=2): (True, 1, None, 1.0, 0),
    generate_text(50_000, seed=3) + PASSAGE: (True, 1, 2, 1.0, 0),
    PASSAGE.title(): (True, 1, 2, 1.0, 0),
    "sort 31 4 15 9 26 5 35 8 97": (True, 1, 8, 1.0, 0),
    "Sort 1, 2, 3, 4, 5, 6, 7, 8, 9": CLEAN,
    INCONSISTENTLY_RENAMED: CLEAN,
    " ".join(PASSAGE.split()[10:22]): CLEAN,
    "Which road runs past Basel? 12 + 30": CLEAN,
    "Ann has 12 meters of cloth and sells 5 meters a day to Bob.": CLEAN,
}


def make_benchmark_df(spark, items):
    return make_df(spark, items, item_id=pa.int64(), text=pa.string())


def make_embedded_cases():
    return [
        (doc_id, f"{generate_text(30, 100)} {text} {generate_text(9, 200)}")
        for doc_id, text in enumerate(CASES)
    ]


@pytest.mark.parametrize("broadcast_windows", [10**6, 0])
def test_flags_contamination_and_handles_edge_case_rows(
    spark, monkeypatch, broadcast_windows
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", broadcast_windows)
    docs = make_corpus_df(spark, make_embedded_cases() + make_edge_case_rows())
    flags = flag_contamination(docs, make_benchmark_df(spark, ITEMS))
    expected = [
        (doc_id, *expected_flags)
        for doc_id, expected_flags in enumerate(CASES.values())
    ]
    expected += [(doc_id, *CLEAN) for doc_id, _ in make_edge_case_rows()]
    assert sort_rows(flags.collect()) == sort_rows(expected)


def test_detects_heavily_parameterised_items_with_substituted_values(spark):
    def make_sum_question(start):
        return (
            f"add up {' '.join(map(str, range(start, start + 30)))} by hand {start} kg"
        )

    purchase_template = "{} buys {} kg for {} dollars and {} buys {} kg for {} dollars"
    items = [
        (1, purchase_template.format("Ann", 3, 12, "Bob", 5, 20)),
        (2, make_sum_question(1)),
    ]
    cases = {
        purchase_template.format("Eve", 4, 15, "Tim", 6, 22): (True, 1, 1, 1.0, 6),
        make_sum_question(101): (True, 1, 2, 1.0, 30),
        purchase_template.format("Eve", 4, 4, "Eve", 4, 4): CLEAN,
        purchase_template.format("Eve", 4, 15, "Tim", 6, 22).replace(
            "and", "or"
        ): CLEAN,
        make_sum_question(101).replace("hand", "heart"): CLEAN,
    }
    docs = make_corpus_df(
        spark, [(doc_id, f"Page 7 {text} 8 of 9") for doc_id, text in enumerate(cases)]
    )
    flags = flag_contamination(docs, make_benchmark_df(spark, items)).collect()
    expected = [
        (doc_id, *expected_flags)
        for doc_id, expected_flags in enumerate(cases.values())
    ]
    assert sort_rows(flags) == sort_rows(expected)


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    docs = make_corpus_df(
        spark,
        [*make_edge_case_rows(), (None, RENAMED), (9006, PASSAGE), (9006, PASSAGE)],
    )
    clean_docs = drop_contaminated(docs, make_benchmark_df(spark, ITEMS))
    assert clean_docs.columns == docs.columns
    assert sort_rows(row[:2] for row in clean_docs.collect()) == sort_rows(
        make_edge_case_rows()
    )


def test_handles_empty_inputs(spark):
    assert flag_contamination(
        make_corpus_df(spark, []), make_benchmark_df(spark, ITEMS)
    ).isEmpty()
    assert (
        drop_contaminated(
            make_corpus_df(spark, [(1, ORIGINAL)]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
