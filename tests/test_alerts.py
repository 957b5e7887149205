"""Tests for alert demand counting: input scans, materialized rows and edge-case events."""

import pytest

from rankseat.plans.scratch import materialize
from rankseat.sources.store import Store
from rankseat.streaming import alerts
from tests.support.checks import (
    force_large_data_paths,
    assert_same_rows,
    with_read_counter,
)
from tests.support.data import make_timestamp

SWITCH_EVENT_SCHEMA = (
    "event_id bigint, course_id bigint, received_at timestamp, "
    "previous struct<pref_1: bigint>, pref_1 bigint"
)


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.set_up(alerts._TABLES)
    return store


def run_demand_update(store, events_df, groups):
    groups_df = store.spark.createDataFrame(
        groups, "course_id bigint, group_id bigint, capacity int"
    )
    with store.transaction() as transaction:
        alerts._update_demand(events_df, transaction, groups_df)


def test_scans_events_twice_and_materializes_few_rows(spark, store, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(alerts, "materialize", materialize_spy)
    events = [
        (event_id, 1, make_timestamp(event_id), None, 5) for event_id in range(1, 51)
    ]
    events_df, rows_read = with_read_counter(
        spark.createDataFrame(events, SWITCH_EVENT_SCHEMA)
    )
    run_demand_update(store, events_df, [(1, 5, 20)])
    assert_same_rows(store.read("alerts"), [(21, 1, 5, make_timestamp(21), 1)])
    assert_same_rows(store.read("demand"), [(1, 5, 50, 1)])
    assert rows_read.value == 2 * len(events)
    assert max(df.count() for df in materialized_dfs) == 2


@pytest.mark.parametrize("task_rows", [100, 2])
def test_counters_persist_across_batches_with_nulls_ties_and_new_groups(
    spark, store, task_rows
):
    first_batch = [
        (1, 1, None, None, 5),
        (2, 1, make_timestamp(1), None, 5),
        (3, 1, make_timestamp(1), (5,), 6),
        (4, 1, make_timestamp(1), (5,), 5),
        (5, None, make_timestamp(1), None, 5),
        (6, None, make_timestamp(2), None, 5),
        (7, 1, make_timestamp(2), None, None),
    ]
    second_batch = [
        (8, 1, make_timestamp(3), None, 5),
        (9, 1, make_timestamp(3), None, 6),
        (10, 1, make_timestamp(4), (5,), None),
    ]
    groups = [(1, 5, 1), (1, 5, 1), (None, 5, 1)]
    with force_large_data_paths(spark, task_rows):
        for events, batch_groups in (
            (first_batch, groups),
            (second_batch, [*groups, (1, 6, 1)]),
            ([], groups),
        ):
            run_demand_update(
                store, spark.createDataFrame(events, SWITCH_EVENT_SCHEMA), batch_groups
            )
    assert_same_rows(
        store.read("alerts"),
        [
            (2, 1, 5, make_timestamp(1), 1),
            (8, 1, 5, make_timestamp(3), 2),
            (9, 1, 6, make_timestamp(3), 1),
        ],
    )
    assert_same_rows(
        store.read("demand"), [(1, 5, 1, 2), (1, 6, 2, 1), (None, 5, 2, 0)]
    )
