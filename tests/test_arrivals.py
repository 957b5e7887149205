"""Tests for sign-up event ingestion: read counts, shuffle counts and edge cases."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rankseat.keys import PERSON_KEY
from rankseat.operators.signups import EVENT_RECENCY
from rankseat.sources.store import Store
from rankseat.streaming import arrivals
from rankseat.streaming.arrivals import (
    OutOfOrderError,
    filter_accepted_events,
    take_arrivals,
)
from tests.support.checks import (
    force_large_data_paths,
    assert_same_rows,
    with_read_counter,
    collect_rows,
    settings,
)
from tests.support.data import to_arrow, make_timestamp


def make_submission(event_id, course=1, person=None, group=1):
    return (
        event_id,
        course,
        person,
        False,
        None,
        group,
        None,
        None,
        make_timestamp(event_id),
        make_timestamp(event_id),
    )


def make_events_df(spark, events):
    return spark.createDataFrame(to_arrow("signup_events", events))


@pytest.fixture
def deliver(spark, tmp_path):
    """Write events to a delivery subfolder and return a batch containing only the first event."""

    def write_delivery(name, events):
        (tmp_path / name).mkdir()
        pq.write_table(to_arrow("signup_events", events), tmp_path / name / "0.parquet")
        return make_events_df(spark, events[:1]).withColumn(
            "delivery", F.lit(str(tmp_path / name))
        )

    return write_delivery


@pytest.fixture
def take(spark, tmp_path):
    """Ingest a batch and return the sorted IDs of the events passed to the callback."""

    def ingest_batch(batch_df):
        processed_events = []
        with Store(spark, str(tmp_path / "out")).transaction() as transaction:
            take_arrivals(
                batch_df,
                transaction,
                lambda events_df, _: processed_events.extend(collect_rows(events_df)),
            )
        return sorted(event[0] for event in processed_events)

    return ingest_batch


def test_new_delivery_batch_is_read_once(deliver, take):
    batch_df, read_counter = with_read_counter(
        deliver("monday", [make_submission(1), make_submission(2)])
    )
    assert take(batch_df) == [1, 2]
    assert read_counter.value == 1


def test_ingestion_reads_each_event_once(spark, tmp_path):
    batch_df, read_counter = with_read_counter(
        make_events_df(spark, [make_submission(1), make_submission(2)])
    )
    with Store(spark, str(tmp_path)).transaction() as transaction:
        take_arrivals(batch_df, transaction, react=lambda *_: None)
    assert read_counter.value == 2
    assert transaction.notes["latest_arrival"][1] == 2


def test_batch_retains_events_from_standalone_files_and_open_delivery(
    spark, deliver, take
):
    standalone_df = make_events_df(spark, [make_submission(3)]).withColumn(
        "delivery", F.lit(None).cast("string")
    )
    monday_df = deliver("monday", [make_submission(1), make_submission(2)])
    tuesday_df = deliver("tuesday", [make_submission(4), make_submission(5)])
    assert take(monday_df.union(standalone_df)) == [1, 2, 3]
    assert take(monday_df.union(tuesday_df)) == [1, 4, 5]
    assert take(standalone_df.limit(0)) == []


def test_out_of_order_batch_commits_no_arrivals(spark, tmp_path, take):
    take(make_events_df(spark, [make_submission(2)]))
    with pytest.raises(OutOfOrderError, match="Event 1 of course 1"):
        take(make_events_df(spark, [make_submission(1), make_submission(3)]))
    assert_same_rows(
        Store(spark, str(tmp_path / "out")).read("arrived"), [(1, make_timestamp(2), 2)]
    )


def make_stored_choices_df(spark):
    return make_events_df(spark, [make_submission(2, person=7)]).select(
        *PERSON_KEY, *EVENT_RECENCY, "pref_1"
    )


@pytest.mark.parametrize("task_rows", [100, 2])
def test_deduplicates_events_with_nulls(spark, task_rows):
    null_timestamp_event = (6, 1, 8, None, None, 5, None, None, None, make_timestamp(6))
    events = [
        make_submission(1, person=7),
        make_submission(3, person=7, group=None),
        make_submission(4, person=None),
        make_submission(5, course=None, person=7),
        null_timestamp_event,
    ]
    with force_large_data_paths(spark, task_rows):
        accepted_df = filter_accepted_events(
            make_events_df(spark, events * 3), make_stored_choices_df(spark)
        )
        empty_result_df = filter_accepted_events(
            make_events_df(spark, []), make_stored_choices_df(spark)
        )
    assert_same_rows(
        accepted_df.selectExpr("event_id", "pref_1", "previous.event_id AS previous"),
        [(3, None, 2), (4, 1, None), (5, 1, None), (6, None, None)],
    )
    assert empty_result_df.isEmpty()


def test_events_are_shuffled_once_without_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(arrivals, "materialize", lambda df: df)
    batch_df = make_events_df(spark, [make_submission(3, person=7)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        accepted_df = filter_accepted_events(batch_df, make_stored_choices_df(spark))
        plan = accepted_df._jdf.queryExecution().executedPlan().toString()
    # One exchange for the events and one for the stored choices.
    assert plan.count("Exchange") == 2
