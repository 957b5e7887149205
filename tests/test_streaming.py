"""Tests for streaming jobs across multiple batches, with restarts, duplicates and batch replay."""

import os
from collections import Counter
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rankseat.allocation.first_come import (
    process_requests_in_order,
    partition_requests_by_component,
)
from rankseat.cli import main
from rankseat.jobs.inputs import InputTables
from rankseat.keys import PERSON_KEY
from rankseat.operators.signups import EVENT_RECENCY
from rankseat.sources.store import Store
from rankseat.sources.text_files import Layout
from rankseat.streaming.alerts import raise_overfull_alerts
from rankseat.streaming.arrivals import (
    OutOfOrderError,
    filter_accepted_events,
    take_arrivals,
)
from rankseat.streaming.feeds import read_feed, read_line_feed
from rankseat.streaming.first_come import seat_first_come
from rankseat.streaming.occupancy import track_occupancy
from rankseat.streaming.person_files import ingest_person_files
from rankseat.streaming.reallocation import reallocate_courses
from rankseat.streaming.signups import track_preferences, track_signup_rates
from rankseat.streaming.sink import commit_each_batch
from tests.support import models
from tests.support.checks import (
    force_large_data_paths,
    assert_same_rows,
    collect_rows,
    settings,
    force_distributed_solver,
)
from tests.support.data import to_arrow, make_timestamp, write_tables

SIZE_COLUMNS = ["course_id", "group_id", "members", "capacity"]


def run_available_now(writer):
    writer.trigger(availableNow=True).start().awaitTermination()


def remove_checkpoint_commit(store, batch_id):
    """Delete a batch's commit marker to simulate a crash right after the store commits."""
    for marker in Path(store.folder, "_checkpoint", "commits").glob(f"*{batch_id}*"):
        marker.unlink()


@pytest.fixture
def replay(spark, tmp_path):
    """Return a helper that runs a job after each input batch and makes Spark replay the first."""

    def run_job(job, table, batches):
        feed_dir = tmp_path / "feed"
        store = Store(spark, str(tmp_path / "out"))
        feed_dir.mkdir()
        for batch_id, rows in enumerate(batches):
            pq.write_table(to_arrow(table, rows), feed_dir / f"{batch_id}.parquet")
            run_available_now(job(read_feed(spark, table, str(feed_dir)), store))
            if batch_id == 0:
                remove_checkpoint_commit(store, 0)
        assert store.snapshot().version == len(batches)
        return store

    return run_job


def split_into_batches_with_duplicates(rows):
    """Split rows into three consecutive batches, repeating some of the first batch in the last."""
    size = len(rows) // 3
    return [rows[:size], rows[size : 2 * size], rows[2 * size :] + rows[: size // 2]]


@pytest.fixture
def events(awkward):
    return models.sort_by_arrival_time(awkward.rows("signup_events"))


@pytest.fixture
def groups(spark, awkward):
    return InputTables(spark, awkward.folder).groups


def test_preferences_reflect_latest_event(replay, events):
    latest = {}
    for event in models.sort_by_event_time(events):
        event_id, course, person, withdrawn, _, *prefs, sent_at, _ = event
        latest[course, person] = (
            event_id,
            sent_at,
            withdrawn,
            *([None] * 3 if withdrawn else prefs),
        )
    store = replay(
        track_preferences,
        "signup_events",
        split_into_batches_with_duplicates(events[::-1]),
    )
    assert_same_rows(
        store.read("preferences"), [(*key, *row) for key, row in latest.items()]
    )
    assert list(Path(store.folder, "_checkpoint", "state").rglob("*.changelog"))


def test_signup_rates_count_distinct_events_per_utc_hour(spark, replay, events):
    counts = {}
    for _, course, _, withdrawn, *_, sent_at, received_at in set(events):
        row = counts.setdefault((course, sent_at.replace(minute=0)), [0, 0, 0])
        row[withdrawn] += 1
        row[2] += received_at - sent_at > timedelta(hours=1)
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        store = replay(
            track_signup_rates,
            "signup_events",
            split_into_batches_with_duplicates(events),
        )
    assert_same_rows(
        store.read("signup_rates"), [(*key, *row) for key, row in counts.items()]
    )


def test_alerts_fire_each_time_demand_exceeds_capacity(
    spark, replay, awkward, events, groups
):
    expected = models.alert_rows(awkward)
    assert max(alert[-1] for alert in expected) > 1
    with force_large_data_paths(spark):
        job = partial(raise_overfull_alerts, groups=groups)
        store = replay(job, "signup_events", split_into_batches_with_duplicates(events))
    assert_same_rows(store.read("alerts"), expected)


@pytest.mark.parametrize(
    ("job", "table", "model"),
    [
        (raise_overfull_alerts, "alerts", models.alert_rows),
        (seat_first_come, "seats", models.first_come_rows),
    ],
)
def test_result_for_unsorted_files_is_independent_of_batch_boundaries(
    spark, tmp_path, awkward, events, groups, job, table, model
):
    feed_dir = tmp_path / "the feed"
    store = Store(spark, str(tmp_path / "out"))
    for day, rows in enumerate([events[:900], events[900:]]):
        (feed_dir / f"day {day}").mkdir(parents=True)
        for part in range(2):
            path = feed_dir / f"day {day}" / f"{part}.parquet"
            pq.write_table(to_arrow("signup_events", rows[::-1][part::2]), path)
            os.utime(path, (0, 1_000 + 2 * day + part))
    run_available_now(
        job(
            read_feed(spark, "signup_events", str(feed_dir), max_batch_bytes=1),
            store,
            groups,
        )
    )
    assert store.snapshot().version == 4
    assert_same_rows(
        store.read(table).select(store.read(table).columns[:5]), model(awkward)
    )


def test_rejects_out_of_order_events_within_a_course(spark, tmp_path):
    def ingest_batch(*events):
        rows = [
            (n, course, n, False, None, 1, 2, 3, make_timestamp(n), make_timestamp(n))
            for n, course in events
        ]
        batch_df = spark.createDataFrame(to_arrow("signup_events", rows))
        with Store(spark, str(tmp_path)).transaction() as transaction:
            take_arrivals(batch_df, transaction, react=lambda *_: None)

    ingest_batch((2, 1), (5, 1))
    ingest_batch()
    ingest_batch((2, 1), (1, 2), (6, 1))
    with pytest.raises(OutOfOrderError, match="Event 3 of course 1"):
        ingest_batch((3, 1), (7, 1))


def test_large_course_requests_are_partitioned_across_tasks(spark, tmp_path, awkward):
    def to_global_id(course, local_id):
        return None if local_id is None else hash((str(course), str(local_id)))

    events = [
        (
            event_id,
            1,
            to_global_id(c, person),
            withdrawn,
            None,
            *(to_global_id(c, g) for g in prefs),
            sent_at,
            received_at,
        )
        for event_id, c, person, withdrawn, _, *prefs, sent_at, received_at in awkward.rows(
            "signup_events"
        )
        if c != 0
    ]
    dataset = write_tables(
        tmp_path,
        signup_events=events,
        course_groups=[
            (1, to_global_id(c, g), None) for c, g, _ in awkward.rows("course_groups")
        ],
        courses=[(1, None, None, None, 3, None, None)],
    )
    inputs = InputTables(spark, dataset.folder)
    empty_state_df = inputs.signup_events.limit(0).select(
        *PERSON_KEY, *EVENT_RECENCY, "pref_1"
    )
    requests_df = filter_accepted_events(
        inputs.signup_events, empty_state_df
    ).selectExpr("*", "struct(received_at, event_id) AS turn", "bigint(NULL) AS held")
    sizes_df = inputs.groups.selectExpr(
        "course_id", "group_id", "0L AS members", "capacity"
    )
    component_sizes = collect_rows(
        partition_requests_by_component(requests_df, sizes_df)[0]
        .groupBy("component_id")
        .count()
    )
    assert max(size for _, size in component_sizes) < 150 < requests_df.count() / 4
    with force_distributed_solver(spark, above=200):
        seats_df = process_requests_in_order(requests_df, sizes_df)
    assert_same_rows(
        seats_df, [(*row[:2], row[3]) for row in models.first_come_rows(dataset)]
    )


@pytest.mark.parametrize("task_rows", [10_000, 120])
def test_first_come_first_served(spark, replay, awkward, events, groups, task_rows):
    with force_distributed_solver(spark, above=task_rows):
        store = replay(
            partial(seat_first_come, groups=groups),
            "signup_events",
            split_into_batches_with_duplicates(events),
        )
    seats_df = store.read("seats").select(
        "course_id", "person_id", "status", "group_id", "pref_rank"
    )
    assert_same_rows(seats_df, models.first_come_rows(awkward))


@pytest.mark.parametrize("task_rows", [10_000, 2])
def test_group_with_reduced_capacity_rejects_requests_until_below_capacity(
    spark, task_rows
):
    request_rows = [
        (1, 1, None),
        (4, None, 1),
        (2, 1, None),
        (5, None, 1),
        (6, None, 1),
    ]
    requests_df = spark.createDataFrame(
        [(0, turn, *request, None, None) for turn, request in enumerate(request_rows)],
        "course_id bigint, turn int, person_id bigint, held bigint, "
        "pref_1 bigint, pref_2 bigint, pref_3 bigint",
    )
    sizes_df = spark.createDataFrame([(0, 1, 3, 2)], SIZE_COLUMNS)
    with force_large_data_paths(spark, task_rows):
        seats_df = process_requests_in_order(requests_df, sizes_df)
    assert_same_rows(seats_df.dropna(), [(0, 5, 1)])


def test_seat_state_persists_across_iterations_for_repeated_requests(spark):
    requests_df = spark.range(3_000).selectExpr(
        "0L AS course_id",
        "id AS turn",
        "if(id % 1000 = 1, id, 0) AS person_id",
        "bigint(NULL) AS held",
        "id % 2 AS pref_1",
        "1 - id % 2 AS pref_2",
        "bigint(NULL) AS pref_3",
    )
    sizes_df = spark.createDataFrame([(0, 0, 0, 1), (0, 1, 0, 2)], SIZE_COLUMNS)
    with force_distributed_solver(spark, above=1_000):
        seats_df = process_requests_in_order(requests_df, sizes_df)
    assert_same_rows(
        seats_df.drop("course_id"), [(0, 0), (1, 1), (1001, 1), (2001, None)]
    )


def test_provisional_allocation_reflects_latest_events(replay, awkward, events, groups):
    # Everyone in one course withdraws in the last batch, which must clear its placements.
    course = next(event[1] for event in events if event[1] != 0)
    withdrawals = [
        (
            10**6 + n,
            course,
            person,
            True,
            None,
            None,
            None,
            None,
            make_timestamp(999),
            make_timestamp(999),
        )
        for n, person in enumerate({event[2] for event in events if event[1] == course})
    ]
    job = partial(reallocate_courses, groups=groups)
    store = replay(
        job, "signup_events", [*split_into_batches_with_duplicates(events), withdrawals]
    )
    outcomes = models.allocate_all(
        awkward, models.get_latest_preferences(events + withdrawals)
    )
    assert_same_rows(store.read("placements"), models.placement_rows(outcomes))


def test_occupancy_reflects_latest_move_orders(spark, replay, awkward, groups):
    orders = awkward.rows("move_orders")
    capacities = awkward.capacities()
    group_by_person = {row[:2]: row[2] for row in awkward.rows("placements")}
    sizes_before = Counter(
        (course, group) for (course, _), group in group_by_person.items()
    )
    for _, course, person, group, _, _ in sorted(
        orders, key=lambda order: (order[-1], order[0])
    ):
        if (course, person) in group_by_person:
            group_by_person[course, person] = group
    sizes_after = Counter(
        (course, group) for (course, _), group in group_by_person.items()
    )

    def get_state(members, capacity):
        state_by_size = {0: "empty", capacity: "full"}
        return state_by_size.get(
            members, "available" if members < capacity else "overfull"
        )

    placements_df = InputTables(spark, awkward.folder).placements
    job = partial(track_occupancy, placements=placements_df, groups=groups)
    occupancy_df = replay(
        job, "move_orders", split_into_batches_with_duplicates(orders)
    ).read("occupancy")
    assert_same_rows(
        occupancy_df.select(
            "course_id", "group_id", "members_before", "members", "state"
        ),
        [
            (
                c,
                g,
                sizes_before[c, g],
                sizes_after[c, g],
                get_state(sizes_after[c, g], capacities[c]),
            )
            for c, g, _ in awkward.rows("course_groups")
        ],
    )


def test_person_files_are_staged_and_counted(spark, tmp_path):
    # Synthetic lines, some of them intentionally malformed.
    file_contents = [
        "1\tA;1;1;2;3\n2\tB;1;1;2;3\n3\tname;id;a;b;c\n",
        "1\tC;01;3;2;x\n2\t\n2\tD;2;;;\n4\t\n",
    ]
    feed_dir = tmp_path / "feed"
    store = Store(spark, str(tmp_path / "out"))
    feed_dir.mkdir()
    for batch_id, text in enumerate(file_contents):
        (feed_dir / f"{batch_id}.txt").write_text(text)
        run_available_now(
            ingest_person_files(
                read_line_feed(spark, str(feed_dir), Layout.BUNDLES), store
            )
        )
        remove_checkpoint_commit(store, batch_id)
    assert_same_rows(
        store.read("tally"),
        [
            (1, 2, 0, 0, 1, False),
            (2, 2, 0, 1, 2, True),
            (3, 0, 1, 0, 0, False),
            (4, 0, 0, 1, 0, True),
        ],
    )
    staged_df = store.read("staged_persons").select("course_id", "person_id", "name")
    assert_same_rows(staged_df, [(1, 1, "A"), (2, 1, "B"), (1, 1, "C"), (2, 2, "D")])
    assert_same_rows(store.read("quarantine"), [(3, "name;id;a;b;c", "bad_id")])


def test_failed_batch_is_committed_exactly_once_after_restart(spark, events, tmp_path):
    feed_dir = tmp_path / "feed"
    store = Store(spark, str(tmp_path / "out"))
    feed_dir.mkdir()
    pq.write_table(to_arrow("signup_events", events), feed_dir / "all.parquet")
    stream_df = read_feed(spark, "signup_events", str(feed_dir))

    def append_batch(batch_df, transaction):
        transaction.append("copy", batch_df.drop("delivery"))

    def append_batch_and_fail(batch_df, transaction):
        append_batch(batch_df, transaction)
        raise RuntimeError

    with pytest.raises(StreamingQueryException):
        run_available_now(
            commit_each_batch(stream_df, store, {}, append_batch_and_fail)
        )
    run_available_now(commit_each_batch(stream_df, store, {}, append_batch))
    assert_same_rows(store.read("copy"), events)


def test_stream_rejects_store_from_another_job_or_without_checkpoint(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    stream_df = read_feed(spark, "signup_events", str(tmp_path / "feed"))
    store = Store(spark, str(tmp_path / "out"))
    track_preferences(stream_df, store)
    with pytest.raises(ValueError, match="another job"):
        track_signup_rates(stream_df, store)
    store.write("preferences", store.read("preferences"))
    with pytest.raises(ValueError, match="lost its checkpoint"):
        track_preferences(stream_df, store)


def test_cli_runs_streaming_job(spark, awkward, events, tmp_path):
    (tmp_path / "feed").mkdir()
    pq.write_table(to_arrow("signup_events", events), tmp_path / "feed" / "all.parquet")
    path_args = ["--input", str(tmp_path / "feed"), "--output", str(tmp_path / "out")]
    with pytest.raises(SystemExit):
        main(["stream", "reallocation", *path_args])
    assert main(["stream", "reallocation", *path_args, "--data", awkward.folder]) == 0
    expected = models.placement_rows(
        models.allocate_all(awkward, models.get_latest_preferences(events))
    )
    assert_same_rows(Store(spark, str(tmp_path / "out")).read("placements"), expected)
