"""Alerts for groups whose first-choice demand exceeds their capacity during sign-up."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rankseat.keys import COURSE_KEY, GROUP_KEY, PERSON_KEY
from rankseat.operators.occupancy import compute_size_deltas
from rankseat.operators.signups import EVENT_RECENCY
from rankseat.plans.parallel import run_concurrently
from rankseat.plans.rows import last_per_key, union_all
from rankseat.plans.scratch import materialize
from rankseat.plans.skew import has_hot_key_in_counts, lookup_join, sum_before
from rankseat.sources.store import Store, Transaction
from rankseat.streaming.arrivals import (
    ARRIVAL,
    ARRIVAL_TABLES,
    filter_accepted_events,
    take_arrivals,
)
from rankseat.streaming.sink import commit_each_batch

_TABLES = {
    **ARRIVAL_TABLES,
    "first_choices": (
        "course_id bigint, person_id bigint, event_time timestamp, event_id bigint, pref_1 bigint"
    ),
    "demand": "course_id bigint, group_id bigint, demand bigint, alert_no bigint",
    "alerts": (
        "event_id bigint, course_id bigint, group_id bigint, received_at timestamp, alert_no bigint"
    ),
}


def raise_overfull_alerts(
    events: DataFrame, store: Store, groups: DataFrame
) -> DataStreamWriter:
    """Append a row to ``alerts`` whenever an event increases a group's demand to capacity + 1."""
    batch_handler = partial(_process_batch, groups=groups)
    return commit_each_batch(
        events, store, _TABLES, partial(take_arrivals, react=batch_handler)
    )


def _process_batch(
    batch: DataFrame, transaction: Transaction, groups: DataFrame
) -> None:
    events = filter_accepted_events(
        batch, transaction.read_matching("first_choices", batch, PERSON_KEY)
    )
    latest_choices = last_per_key(
        events.select(*PERSON_KEY, *EVENT_RECENCY, "pref_1"), PERSON_KEY, EVENT_RECENCY
    )
    run_concurrently(
        transaction.spark,
        lambda: transaction.upsert("first_choices", latest_choices, PERSON_KEY),
        lambda: _update_demand(events, transaction, groups),
    )


def _update_demand(
    events: DataFrame, transaction: Transaction, groups: DataFrame
) -> None:
    old_pref = F.col("previous.pref_1")
    new_pref = F.col("pref_1")
    pref_changes = events.filter(~old_pref.eqNullSafe(new_pref))
    deltas = compute_size_deltas(
        pref_changes.select(
            *COURSE_KEY, *ARRIVAL, old_pref.alias("src"), new_pref.alias("dst")
        )
    )
    agg_exprs = F.count("*").alias("changes"), F.max("received_at").alias("latest")
    affected_groups = materialize(deltas.groupBy(*GROUP_KEY).agg(*agg_exprs))
    is_skewed = has_hot_key_in_counts(affected_groups, "changes")
    # Track demand for unlisted groups too, so that it is correct if they are added later.
    capacity_and_demand = union_all(
        [
            groups.select(*GROUP_KEY, "capacity"),
            transaction.read("demand", affected_groups),
        ]
    )
    group_state = (
        capacity_and_demand.join(affected_groups, GROUP_KEY)
        .groupBy(*GROUP_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("capacity", "demand", "alert_no", "latest")
            )
        )
    )
    totals = lookup_join(
        deltas.drop("src", "dst"), group_state, GROUP_KEY, split=is_skewed
    )

    is_alert = (F.col("change") == 1) & (
        F.col("demand") - F.col("capacity")
    ).eqNullSafe(1)
    for counter, increment in (
        ("demand", F.col("change")),
        ("alert_no", is_alert.cast("int")),
    ):
        totals = sum_before(
            totals, GROUP_KEY, ARRIVAL, increment, "earlier", split=is_skewed
        )
        totals = totals.withColumn(
            counter, F.coalesce(counter, F.lit(0)) + F.col("earlier") + increment
        )
    # Only the alerts and each group's final counters are needed downstream.
    is_superseded = (F.col("received_at") < F.col("latest")).eqNullSafe(True)
    totals = materialize(totals.filter(is_alert | ~is_superseded))

    alerts = totals.filter(is_alert).select(
        "event_id", *GROUP_KEY, "received_at", "alert_no"
    )
    counters = last_per_key(
        totals.select(*GROUP_KEY, *ARRIVAL, "demand", "alert_no"), GROUP_KEY, ARRIVAL
    )
    run_concurrently(
        transaction.spark,
        lambda: transaction.append("alerts", alerts),
        lambda: transaction.upsert("demand", counters.drop(*ARRIVAL), GROUP_KEY),
    )
