"""Keyed updates and deletes for the person, group and placement tables."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankseat.keys import COURSE_KEY, GROUP_KEY, PERSON_KEY
from rankseat.plans.rows import last_per_key
from rankseat.plans.scratch import materialize
from rankseat.plans.skew import lookup_join

PLACEMENT_COLUMNS = [*PERSON_KEY, "group_id", "pref_rank"]
ORDER_RECENCY = ["issued_at", "move_id"]


def apply_moves(placements: DataFrame, moves: DataFrame) -> DataFrame:
    """Update ``placements`` from ``moves``, which must have at most one row per person.

    Every column in ``moves`` overwrites the existing value, even with null. Columns missing from
    ``placements`` are added and are null for unmatched rows. Moves for persons without a placement
    are ignored.
    """
    value_columns = [column for column in moves.columns if column not in PERSON_KEY]
    move = F.col("_move")

    def resolve_value(column: str) -> Column:
        existing = F.col(column) if column in placements.columns else F.lit(None)
        return F.when(move.isNotNull(), move[column]).otherwise(existing)

    return (
        placements.join(
            moves.select(*PERSON_KEY, F.struct(*value_columns).alias("_move")),
            PERSON_KEY,
            "left",
        )
        .withColumns({column: resolve_value(column) for column in value_columns})
        .drop("_move")
    )


def get_latest_move_orders(orders: DataFrame) -> DataFrame:
    """Return the latest order for each person, breaking ties by the highest ``move_id``."""
    return last_per_key(orders, PERSON_KEY, ORDER_RECENCY)


def apply_move_orders(placements: DataFrame, orders: DataFrame) -> DataFrame:
    """Apply each person's latest order to ``placements`` and record its ``move_id``."""
    return apply_moves(placements, get_latest_move_orders(orders).drop("issued_at"))


def explode_chain_legs(chains: DataFrame) -> DataFrame:
    """Explode each chain order into its two moves."""
    mover_columns = ("mover_id", "via_group", "mover_rank")
    displaced_columns = ("displaced_id", "dst_group", "displaced_rank")
    legs = F.stack(F.lit(2), *mover_columns, *displaced_columns).alias(
        "person_id", "group_id", "pref_rank"
    )
    return chains.select(*COURSE_KEY, legs, "chain_id")


def apply_chains(placements: DataFrame, chains: DataFrame) -> DataFrame:
    """Apply both legs of every chain to ``placements``. No two chains may share a person."""
    return apply_moves(placements, explode_chain_legs(chains))


def validate_chain_orders(placements: DataFrame, orders: DataFrame) -> DataFrame:
    """Deduplicate chain orders and add a rejection ``reason``, which is null for accepted orders.

    If several valid orders reference the same person, all but the one with the lowest id are rejected.
    """

    def get_placements_for_role(role: str) -> DataFrame:
        seat = F.struct("group_id").alias(f"{role}_seat")
        return placements.select(
            *COURSE_KEY, F.col("person_id").alias(f"{role}_id"), seat
        )

    enriched = orders.distinct()
    for role in ("mover", "displaced"):
        enriched = lookup_join(
            enriched, get_placements_for_role(role), [*COURSE_KEY, f"{role}_id"]
        )
    rejection_reason = (
        F.when(F.col("mover_id") == F.col("displaced_id"), "same_person")
        .when(F.col("mover_seat").isNull(), "mover_not_placed")
        .when(F.col("displaced_seat").isNull(), "displaced_not_placed")
        .when(
            ~F.col("displaced_seat.group_id").eqNullSafe(F.col("via_group")),
            "not_in_via_group",
        )
    )
    validated = materialize(
        enriched.select(*orders.columns, rejection_reason.alias("reason"))
    )

    legs = explode_chain_legs(validated.filter(F.col("reason").isNull()))
    first_chain_per_person = legs.groupBy(*PERSON_KEY).agg(
        F.min("chain_id").alias("chain_id")
    )
    conflict_free_chains = (
        first_chain_per_person.groupBy("chain_id").count().filter(F.col("count") == 2)
    )
    conflict_reason = F.when(F.col("count").isNull(), "person_in_earlier_order")
    return validated.join(conflict_free_chains, "chain_id", "left").select(
        *orders.columns, F.coalesce("reason", conflict_reason).alias("reason")
    )


def drop_removed(df: DataFrame, removals: DataFrame, id_column: str) -> DataFrame:
    """Drop the persons or groups whose ``person_id`` or ``group_id`` appears in ``removals``."""
    join_key = [*COURSE_KEY, id_column]
    return df.join(
        removals.select(*join_key).dropna().distinct(), join_key, "left_anti"
    )


class RemovalResult(NamedTuple):
    """The remaining persons and groups, and every placement with its ``outcome``."""

    persons: DataFrame
    groups: DataFrame
    outcomes: DataFrame


def cascade_removals(
    removals: DataFrame, persons: DataFrame, groups: DataFrame, placements: DataFrame
) -> RemovalResult:
    """Delete the requested persons and groups, and cascade the deletes to their placements.

    A request for a nonexistent person or group is a no-op, even if placements reference it.
    """
    person_keys = removals.select(*PERSON_KEY).dropna().distinct()
    group_keys = removals.select(*GROUP_KEY).dropna().distinct()
    removed_persons = persons.join(person_keys, PERSON_KEY, "left_semi").select(
        *PERSON_KEY, F.lit("person_removed").alias("_by_person")
    )
    removed_groups = groups.join(group_keys, GROUP_KEY, "left_semi").select(
        *GROUP_KEY, F.lit("group_removed").alias("_by_group")
    )
    outcome = F.coalesce("_by_person", "_by_group", F.lit("kept")).alias("outcome")
    flagged = lookup_join(
        placements.join(removed_persons, PERSON_KEY, "left"), removed_groups, GROUP_KEY
    )
    return RemovalResult(
        persons=drop_removed(persons, removals, "person_id"),
        groups=drop_removed(groups, removals, "group_id"),
        outcomes=flagged.select(*placements.columns, outcome),
    )
