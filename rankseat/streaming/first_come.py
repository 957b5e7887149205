"""Assign provisional seats on a first-come, first-served basis during sign-up."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rankseat.allocation.first_come import (
    get_affected_groups,
    process_requests_in_order,
)
from rankseat.functions.preferences import preference_rank
from rankseat.keys import COURSE_KEY, GROUP_KEY, PERSON_KEY
from rankseat.operators.occupancy import update_group_sizes
from rankseat.operators.signups import EVENT_RECENCY
from rankseat.plans.parallel import run_concurrently
from rankseat.plans.rows import last_per_key
from rankseat.plans.scratch import materialize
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
    "seats": (
        "course_id bigint, person_id bigint, status string, group_id bigint, pref_rank int, "
        "event_time timestamp, event_id bigint, pref_1 bigint"
    ),
    "sizes": "course_id bigint, group_id bigint, members bigint",
}


def seat_first_come(
    events: DataFrame, store: Store, groups: DataFrame
) -> DataStreamWriter:
    """Maintain the ``seats`` table, with status ``'seated'``, ``'no_seat'`` or ``'withdrawn'``.

    Each event releases the person's current seat. A submission then assigns them to their
    highest-ranked group with spare capacity.
    """
    process_batch = partial(_process_batch, groups=groups)
    return commit_each_batch(
        events, store, _TABLES, partial(take_arrivals, react=process_batch)
    )


def _process_batch(
    batch: DataFrame, transaction: Transaction, groups: DataFrame
) -> None:
    group_id = F.col("group_id")
    seats = transaction.read_matching("seats", batch, PERSON_KEY)
    current_seats = seats.select(
        *PERSON_KEY, *EVENT_RECENCY, "pref_1", group_id.alias("held")
    )
    events = filter_accepted_events(batch, current_seats).drop("previous")

    affected_groups = get_affected_groups(events, groups.select(*GROUP_KEY, "capacity"))
    sizes = affected_groups.join(transaction.read("sizes", events), GROUP_KEY, "left")
    sizes = materialize(sizes.fillna(0, "members"))
    assignments = process_requests_in_order(
        events.withColumn("turn", F.struct(*ARRIVAL)), sizes
    )
    outcomes = materialize(
        last_per_key(events, PERSON_KEY, EVENT_RECENCY).join(assignments, PERSON_KEY)
    )

    status = F.when(F.col("withdrawn"), "withdrawn").when(group_id.isNull(), "no_seat")
    derived_columns = {
        "status": status.otherwise("seated"),
        "pref_rank": preference_rank(group_id),
    }
    new_seats = outcomes.withColumns(derived_columns).select(*seats.columns)
    moves = outcomes.select(
        *COURSE_KEY, F.col("held").alias("src"), group_id.alias("dst")
    )
    run_concurrently(
        transaction.spark,
        lambda: transaction.upsert("seats", new_seats, PERSON_KEY),
        lambda: transaction.upsert(
            "sizes", update_group_sizes(sizes, moves).drop("capacity"), GROUP_KEY
        ),
    )
