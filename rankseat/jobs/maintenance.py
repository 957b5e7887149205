"""Jobs that update persons, groups or placements. Each commits its tables in one transaction.

Every job reads and updates the table stored in ``output_dir`` if it exists, and otherwise
initializes it from the input. No job reverts another job's changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankseat.allocation import waitlists
from rankseat.jobs.inputs import InputTables
from rankseat.keys import PERSON_KEY
from rankseat.operators import overflow, reseating, signups, timetable, updates
from rankseat.operators.courses import with_capacity
from rankseat.plans.scratch import materialize
from rankseat.sources.store import Store


def apply_move_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply each person's latest move order.

    Writes ``placements``.
    """
    inputs = InputTables(spark, data_dir, output_dir)
    updated_placements = updates.apply_move_orders(
        inputs.placements, inputs.move_orders
    )
    return Store(spark, output_dir).write("placements", updated_placements)


def apply_chain_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply each two-person chain order atomically.

    Writes ``placements`` and appends each order to ``applied_orders`` or, with a rejection reason,
    to ``rejected_orders``. Previously processed orders are skipped, so reruns are idempotent.
    """
    inputs = InputTables(spark, data_dir, output_dir)
    with Store(spark, output_dir).transaction() as transaction:
        orders = inputs.chain_orders
        for table_name in ("applied_orders", "rejected_orders"):
            if table_name in transaction:
                orders = orders.join(
                    transaction.read(table_name), "chain_id", "left_anti"
                )
        validated = materialize(
            updates.validate_chain_orders(inputs.placements, orders)
        )
        transaction.append("rejected_orders", validated.dropna(subset="reason"))
        approved = validated.filter(F.col("reason").isNull()).drop("reason")
        transaction.append("applied_orders", approved)
        return transaction.write(
            "placements", updates.apply_chains(inputs.placements, approved)
        )


def cascade_removals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete withdrawn persons and cancelled groups, cascading to their placements.

    Writes the remaining ``persons``, ``course_groups`` and ``placements``.
    """
    inputs = InputTables(spark, data_dir, output_dir)
    removal_result = updates.cascade_removals(
        inputs.removals, inputs.persons, inputs.course_groups, inputs.placements
    )
    outcomes = materialize(removal_result.outcomes)
    retained = outcomes.filter(F.col("outcome") == "kept").select(
        *updates.PLACEMENT_COLUMNS
    )
    with Store(spark, output_dir).transaction() as transaction:
        transaction.write("persons", removal_result.persons)
        transaction.write("course_groups", removal_result.groups)
        transaction.write("placements", retained)
    return outcomes.select(*PERSON_KEY, "group_id", "outcome")


def merge_signups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each person's latest sign-up event as an insert, update or delete.

    Writes ``persons``.
    """
    inputs = InputTables(spark, data_dir, output_dir)
    merged = materialize(signups.merge_signups(inputs.persons, inputs.signup_events))
    Store(spark, output_dir).write("persons", merged.drop("change"))
    return merged


def preferences_at_deadline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Snapshot each preference list as of the course's deadline.

    Writes the signed-up persons to ``persons`` as input for the allocation.
    """
    inputs = InputTables(spark, data_dir, output_dir)
    snapshot = materialize(
        signups.get_preferences_at_deadline(inputs.signup_events, inputs.courses)
    )
    signed_up = snapshot.filter(F.col("status") == "signed_up")
    Store(spark, output_dir).write(
        "persons", signed_up.select(*PERSON_KEY, *signups.PERSON_VALUES)
    )
    return snapshot.drop("name")


def reseat_unplaced_persons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Place late sign-ups and members of cancelled groups without moving anyone already placed.

    Upserts the new assignments into ``placements`` and deletes the rows of removed persons.
    """
    inputs = InputTables(spark, data_dir, output_dir)
    removal_result = updates.cascade_removals(
        inputs.removals, inputs.persons, inputs.course_groups, inputs.placements
    )
    outcomes = materialize(removal_result.outcomes)
    is_removed = F.col("outcome") == "person_removed"
    placements = outcomes.filter(~is_removed).drop("outcome")
    open_groups = with_capacity(removal_result.groups, inputs.courses)
    seats = reseating.reseat_unplaced(removal_result.persons, placements, open_groups)
    _upsert_placements(
        inputs, seats.dropna(subset="group_id"), clear=outcomes.filter(is_removed)
    )
    return seats


def place_overflow_anywhere(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Move each course's overflow to its least occupied groups as a last resort.

    Upserts the moved persons into ``placements`` with a null preference rank.
    """
    inputs = InputTables(spark, data_dir, output_dir)
    moves = materialize(
        overflow.place_overflow_anywhere(inputs.placements, inputs.counted_sizes())
    )
    new_placements = moves.dropna(subset="dst").select(
        *PERSON_KEY,
        F.col("dst").alias("group_id"),
        F.lit(None).cast("int").alias("pref_rank")
    )
    _upsert_placements(inputs, new_placements)
    return moves


def promote_waitlists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Promote waitlisted persons to free seats in preferred groups and refill vacated seats.

    Upserts the new groups and ranks into ``placements``.
    """
    inputs = InputTables(spark, data_dir, output_dir)
    moves = waitlists.promote_waitlists(
        inputs.persons, inputs.placements, inputs.counted_sizes()
    )
    seats = moves.select(*PERSON_KEY, "new_group", "new_rank")
    _upsert_placements(inputs, seats.toDF(*updates.PLACEMENT_COLUMNS))
    return moves


def resolve_timetable_clashes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Move double-booked persons to free seats at other times and report unresolved clashes.

    Upserts the moved persons into ``placements``.
    """
    inputs = InputTables(spark, data_dir, output_dir)
    schedule = materialize(
        timetable.build_timetable(inputs.course_groups, inputs.courses)
    )
    sizes = inputs.counted_sizes()
    outcomes = timetable.resolve_clashes(
        inputs.placements, inputs.persons, sizes, schedule
    )
    seats = outcomes.filter(F.col("status") == "moved").select(
        *PERSON_KEY, "new_group", "pref_rank"
    )
    _upsert_placements(inputs, seats.toDF(*updates.PLACEMENT_COLUMNS))
    return outcomes.drop("pref_rank")


def _upsert_placements(
    inputs: InputTables, df: DataFrame, clear: DataFrame | None = None
) -> None:
    with Store(inputs.spark, inputs.updated_in).transaction() as transaction:
        if "placements" not in transaction:
            transaction.write("placements", inputs.placements)
        transaction.upsert("placements", df, PERSON_KEY, clear)
