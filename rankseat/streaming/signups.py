"""Streaming aggregations of sign-up events, backed by Spark's state store.

Late events are always counted, so there is no watermark and state is never evicted. State is
stored on disk in RocksDB unless the session configures another provider. Duplicate events are
shuffled to the same task and dropped on the fly; their number is bounded by the source's batch size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rankseat.keys import COURSE_KEY, PERSON_KEY
from rankseat.operators.signups import get_current_preferences
from rankseat.session import set_defaults
from rankseat.sources.store import Store, Transaction
from rankseat.streaming.sink import commit_each_batch

LATENESS_THRESHOLD = "INTERVAL 1 HOUR"

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def track_preferences(events: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain the ``preferences`` table: the latest event per person, including withdrawals."""
    return _upsert_updates(
        get_current_preferences(events), store, "preferences", PERSON_KEY
    )


def track_signup_rates(events: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain the ``signup_rates`` table: distinct event counts per course and UTC event hour."""
    is_late = F.col("received_at") > F.col("event_time") + F.expr(LATENESS_THRESHOLD)
    hour_start = F.window("event_time", "1 hour").start.alias("hour_start")
    rates = (
        events.select(
            "event_id", *COURSE_KEY, hour_start, "withdrawn", is_late.alias("late")
        )
        .dropDuplicates(["event_id"])
        .groupBy(*COURSE_KEY, "hour_start")
        .agg(
            F.count_if(~F.col("withdrawn")).alias("submissions"),
            F.count_if("withdrawn").alias("withdrawals"),
            F.count_if("late").alias("late_events"),
        )
    )
    return _upsert_updates(rates, store, "signup_rates", [*COURSE_KEY, "hour_start"])


def _upsert_updates(
    updates: DataFrame, store: Store, table_name: str, key: list[str]
) -> DataStreamWriter:
    def upsert_batch(batch: DataFrame, transaction: Transaction) -> None:
        transaction.upsert(table_name, batch, key)

    set_defaults(updates.sparkSession, STATE_SETTINGS)
    return commit_each_batch(updates, store, {table_name: updates.schema}, upsert_batch)
