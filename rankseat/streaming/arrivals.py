"""Process sign-up events in arrival order.

Streams that process events sequentially also need their micro-batches in arrival order. Deliveries
must follow that order, but the rows and files within a delivery may be unordered.
"""

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rankseat.keys import COURSE_KEY, PERSON_KEY
from rankseat.operators.signups import EVENT_RECENCY, clear_withdrawn_preferences
from rankseat.plans.parallel import run_concurrently
from rankseat.plans.scratch import materialize
from rankseat.plans.skew import has_hot_key, lookup_join, max_before
from rankseat.sources.store import Store, Transaction

ARRIVAL = ["received_at", "event_id"]
ARRIVAL_TABLES = {"arrived": "course_id bigint, received_at timestamp, event_id bigint"}


class OutOfOrderError(ValueError):
    """Raised when an event is delivered after a later-arriving event for the same course."""


def take_arrivals(
    batch: DataFrame,
    transaction: Transaction,
    react: Callable[[DataFrame, Transaction], None],
) -> None:
    """Call ``react`` on the batch's events while concurrently recording them in ``arrived``.

    The first batch containing part of a ``delivery`` processes all of it, so results do not depend
    on batch size. Raises ``OutOfOrderError`` instead of dropping or misordering an event.
    """
    events = (
        _expand_to_full_deliveries(batch, transaction)
        if "delivery" in batch.columns
        else batch
    )
    run_concurrently(
        transaction.spark,
        lambda: _record_arrivals(events, transaction),
        lambda: react(events, transaction),
    )


def filter_accepted_events(batch: DataFrame, latest_events: DataFrame) -> DataFrame:
    """Materialize and return the events that are newer than all prior arrivals for that person.

    ``latest_events`` holds the time, id and ``pref_1`` of each person's last accepted event from
    earlier batches; any other columns are passed through. The output column ``previous`` holds the
    same three fields for the preceding accepted event, if any. Withdrawals have null preferences.
    """
    event_struct = F.struct(*EVENT_RECENCY, "pref_1")
    stored_state = latest_events.withColumn("stored", event_struct).drop(
        *EVENT_RECENCY, "pref_1"
    )
    is_skewed = has_hot_key(batch, PERSON_KEY)
    events = clear_withdrawn_preferences(batch.drop("name"))
    # The recency filter below drops duplicates, so only deduplicate up front if there is a hot key.
    if is_skewed:
        events = events.distinct()
    events = max_before(
        events, PERSON_KEY, ARRIVAL, event_struct, "in_batch", split=is_skewed
    )
    previous = F.col("previous")
    is_newer = F.struct(*EVENT_RECENCY) > previous.dropFields("pref_1")
    return materialize(
        lookup_join(events, stored_state, PERSON_KEY, split=is_skewed)
        .withColumn("previous", F.greatest("in_batch", "stored"))
        .filter(previous.isNull() | is_newer)
        .drop("in_batch", "stored")
    )


def _expand_to_full_deliveries(batch: DataFrame, transaction: Transaction) -> DataFrame:
    """Expand the batch to cover each new delivery. Its files in later batches count as duplicates."""
    delivery = F.col("delivery")
    batch_deliveries, standalone_count = batch.agg(
        F.collect_set(delivery), F.count_if(delivery.isNull())
    ).first()
    new_deliveries = sorted(
        set(batch_deliveries) - set(transaction.notes.get("deliveries", []))
    )
    transaction.notes["deliveries"] = sorted(batch_deliveries)
    if not new_deliveries:
        return batch.drop("delivery")
    other_events = batch.filter(~delivery.isin(new_deliveries).eqNullSafe(True)).drop(
        "delivery"
    )
    delivery_events = batch.sparkSession.read.schema(other_events.schema).parquet(
        *map(unquote, new_deliveries)
    )
    # Spark cannot prune a micro-batch: every step would scan it in full, even with no other events.
    has_other_events = standalone_count > 0 or len(new_deliveries) < len(
        batch_deliveries
    )
    return (
        other_events.unionByName(delivery_events)
        if has_other_events
        else delivery_events
    )


def _record_arrivals(events: DataFrame, transaction: Transaction) -> None:
    arrival_key = F.array(F.unix_micros("received_at"), "event_id")
    observation = Observation()
    bounds = F.min(arrival_key).alias("first"), F.max(arrival_key).alias("last")
    observed = events.select(*COURSE_KEY, *ARRIVAL).observe(observation, *bounds)
    arrivals = transaction.append("arrived", observed)
    min_arrival = observation.get.get("first")
    max_arrival = observation.get.get("last")
    high_water_mark = transaction.notes.get("latest_arrival", [])
    if min_arrival and min_arrival < high_water_mark:
        committed = Store(transaction.spark, transaction.folder).snapshot()
        _validate_arrival_order(
            arrivals, committed.read_matching("arrived", arrivals, COURSE_KEY)
        )
    transaction.notes["latest_arrival"] = max(high_water_mark, max_arrival or [])


def _validate_arrival_order(arrivals: DataFrame, committed_arrivals: DataFrame) -> None:
    """Raise if a non-duplicate event precedes the latest committed arrival for its course."""
    latest_per_course = committed_arrivals.groupBy(*COURSE_KEY).agg(
        F.max(F.struct(*ARRIVAL)).alias("latest")
    )
    late_arrivals = lookup_join(arrivals, latest_per_course, COURSE_KEY).filter(
        F.struct(*ARRIVAL) < F.col("latest")
    )
    if late_event := late_arrivals.join(
        committed_arrivals, "event_id", "left_anti"
    ).first():
        raise OutOfOrderError(
            f"Event {late_event.event_id} of course {late_event.course_id} arrived before events that were "
            "delivered earlier. Deliver files that are not in order together, in one subfolder."
        )
