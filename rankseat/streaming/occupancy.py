"""Incrementally update group sizes from a stream of move orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rankseat.keys import COURSE_KEY, GROUP_KEY, PERSON_KEY
from rankseat.operators.occupancy import fill_state, group_sizes, compute_net_arrivals
from rankseat.operators.updates import (
    ORDER_RECENCY,
    PLACEMENT_COLUMNS,
    get_latest_move_orders,
)
from rankseat.plans.parallel import run_concurrently
from rankseat.plans.scratch import materialize
from rankseat.sources.store import Store, Transaction
from rankseat.streaming.sink import commit_each_batch


def track_occupancy(
    orders: DataFrame, store: Store, placements: DataFrame, groups: DataFrame
) -> DataStreamWriter:
    """Maintain the ``placements`` and ``occupancy`` tables, seeded from the inputs on the first run.

    Each placement stores the timestamp and id of its last applied order, so stale and duplicate
    orders are ignored.
    """
    null_order_columns = {
        "issued_at": F.lit(None).cast("timestamp"),
        "move_id": F.lit(None).cast("bigint"),
    }
    sizes = group_sizes(placements, groups.select(*GROUP_KEY, "capacity"))
    initial_tables = {
        "placements": placements.select(*PLACEMENT_COLUMNS).withColumns(
            null_order_columns
        ),
        "occupancy": sizes.withColumns(
            {"members_before": F.col("members"), "state": fill_state()}
        ),
    }
    return commit_each_batch(orders, store, initial_tables, _process_batch)


def _process_batch(batch: DataFrame, transaction: Transaction) -> None:
    recency = F.struct(*ORDER_RECENCY)
    current_placements = transaction.read("placements", batch).select(
        *PERSON_KEY, F.col("group_id").alias("src"), recency.alias("in_force")
    )
    new_orders = (
        get_latest_move_orders(batch)
        .join(current_placements, PERSON_KEY)
        .filter(recency > F.col("in_force"))
    )
    new_orders = materialize(new_orders.drop("in_force"))
    run_concurrently(
        transaction.spark,
        lambda: transaction.upsert("placements", new_orders.drop("src"), PERSON_KEY),
        lambda: _update_occupancy(new_orders, transaction),
    )


def _update_occupancy(orders: DataFrame, transaction: Transaction) -> None:
    moves = orders.select(*COURSE_KEY, "src", F.col("group_id").alias("dst"))
    updated_occupancy = (
        transaction.read("occupancy", moves)
        .join(compute_net_arrivals(moves), GROUP_KEY)
        .withColumn("members", F.col("members") + F.col("net_arrivals"))
        .withColumn("state", fill_state())
    )
    transaction.upsert("occupancy", updated_occupancy.drop("net_arrivals"), GROUP_KEY)
