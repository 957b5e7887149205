"""Tests for the tables that jobs write in addition to the result they return."""

from collections import Counter

import pytest

from rankseat.jobs import intake, maintenance
from rankseat.sources.store import Store
from rankseat.sources.tables import Tables
from tests.support.checks import assert_same_rows, collect_rows
from tests.support.data import write_tables


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "out"))


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (maintenance.apply_move_orders, "placements"),
        (maintenance.merge_signups, "persons"),
    ],
)
def test_job_writes_are_idempotent(spark, awkward, store, job, table):
    expected = collect_rows(job(spark, awkward.folder, store.folder).drop("change"))
    assert_same_rows(store.read(table), expected)
    job(spark, awkward.folder, store.folder)
    assert_same_rows(store.read(table), expected)


def test_chain_orders_are_applied_atomically_or_rejected(spark, awkward, store):
    maintenance.apply_chain_orders(spark, awkward.folder, store.folder)
    moves_per_chain = Counter(
        row[-1]
        for row in collect_rows(store.read("placements").dropna(subset="chain_id"))
    )
    rejected = collect_rows(store.read("rejected_orders").select("chain_id", "reason"))
    assert set(moves_per_chain.values()) == {2}
    chain_ids = {order[0] for order in awkward.rows("chain_orders")}
    assert sorted(
        [*moves_per_chain, *(chain_id for chain_id, _ in rejected)]
    ) == sorted(chain_ids)
    assert {reason for _, reason in rejected} == {
        "same_person",
        "mover_not_placed",
        "displaced_not_placed",
        "not_in_via_group",
        "person_in_earlier_order",
    }


def test_cascade_removals_is_idempotent(spark, awkward, store, tmp_path):
    outcomes = collect_rows(
        maintenance.cascade_removals(spark, awkward.folder, store.folder)
    )
    removals = awkward.rows("removals")
    removed_keys = {
        "persons": {(course, person) for course, person, *_ in removals},
        "course_groups": {(course, group) for course, _, group, *_ in removals},
        "placements": {row[:2] for row in outcomes if row[3] != "kept"},
    }
    remaining_rows = {
        t: [row for row in awkward.rows(t) if row[:2] not in removed_keys[t]]
        for t in removed_keys
    }
    assert store.snapshot().version == 0
    for table, rows in remaining_rows.items():
        assert_same_rows(store.read(table), rows)

    rerun_data = write_tables(tmp_path / "again", removals=removals, **remaining_rows)
    outcomes = (
        maintenance.cascade_removals(spark, rerun_data.folder)
        .select("outcome")
        .distinct()
    )
    assert_same_rows(outcomes, [("kept",)])


def test_preferences_at_deadline_are_written_to_persons_table(spark, awkward, store):
    deadline_rows = collect_rows(
        maintenance.preferences_at_deadline(spark, awkward.folder, store.folder)
    )
    effective_event_ids = {row[3] for row in deadline_rows if row[2] == "signed_up"}
    expected = {
        (*e[1:3], *e[4:8])
        for e in awkward.rows("signup_events")
        if e[0] in effective_event_ids
    }
    assert store.read("persons").dtypes == Tables(spark, awkward.folder).persons.dtypes
    assert_same_rows(store.read("persons"), expected)


def test_new_seats_are_upserted(spark, awkward, store):
    seats = collect_rows(
        maintenance.reseat_unplaced_persons(spark, awkward.folder, store.folder)
    )
    removed_keys = {r[:2] for r in awkward.rows("removals")} & {
        p[:2] for p in awkward.rows("persons")
    }
    expected = {
        row[:2]: row
        for row in awkward.rows("placements")
        if row[:2] not in removed_keys
    }
    expected |= {seat[:2]: seat for seat in seats if seat[2] is not None}
    assert_same_rows(store.read("placements"), expected.values())


@pytest.mark.parametrize(
    ("job", "is_its_change"),
    [
        (maintenance.apply_chain_orders, "chain_id IS NOT NULL"),
        (maintenance.cascade_removals, "outcome != 'kept'"),
        (maintenance.reseat_unplaced_persons, "group_id IS NOT NULL"),
        (maintenance.place_overflow_anywhere, "dst IS NOT NULL"),
    ],
)
def test_later_job_preserves_earlier_moves(spark, awkward, store, job, is_its_change):
    placements_df = maintenance.apply_move_orders(spark, awkward.folder, store.folder)
    moves = {row[:4] for row in collect_rows(placements_df)} - set(
        awkward.rows("placements")
    )
    changes = collect_rows(
        job(spark, awkward.folder, store.folder).filter(is_its_change)
    )
    affected_keys = {row[:2] for row in changes + awkward.rows("removals")}
    unaffected_moves = {move for move in moves if move[:2] not in affected_keys}
    assert changes and unaffected_moves
    assert unaffected_moves <= {
        row[:4] for row in collect_rows(store.read("placements"))
    }


def test_chain_orders_are_not_reprocessed_on_rerun(spark, awkward, store):
    first_run, second_run = (
        collect_rows(
            maintenance.apply_chain_orders(spark, awkward.folder, store.folder)
        )
        for _ in range(2)
    )
    assert sorted(second_run) == sorted((*row[:4], None) for row in first_run)


def test_overflow_placements_are_stored_with_null_rank(spark, awkward, store):
    moves = collect_rows(
        maintenance.place_overflow_anywhere(spark, awkward.folder, store.folder)
    )
    expected = {row[:2]: row for row in awkward.rows("placements")}
    expected |= {
        (c, p): (c, p, dst, None) for c, p, _, dst, _ in moves if dst is not None
    }
    assert_same_rows(store.read("placements"), expected.values())


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (intake.read_person_files, "person_lines"),
        (intake.read_group_files, "group_lines"),
    ],
)
def test_invalid_lines_are_quarantined_with_raw_text(spark, awkward, store, job, table):
    result = collect_rows(job(spark, awkward.folder, store.folder))
    errors = {row[0]: row[2] for row in result if row[2] != "ok"}
    expected = [
        (*line, errors[line[0]]) for line in awkward.rows(table) if line[0] in errors
    ]
    assert_same_rows(store.read("quarantine"), expected)
