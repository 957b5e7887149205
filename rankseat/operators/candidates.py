"""Find candidate moves and chains that rebalance overfull groups, given the current placements.

In a *move*, a person leaves the overfull group ``src`` for ``dst``, an available group on their
preference list. In a *chain*, a mover leaves ``src`` for ``via``, a group on their list that is not
overfull, and displaces a member who moves to an available ``dst`` on their own list.

``placements`` includes preference columns, and ``sizes`` holds groups with ``members`` and
``capacity``. Materialize ``sizes``, and for chains also ``placements``, as both are read twice.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankseat.functions.preferences import (
    FALLBACK_RANKS,
    ORDINALS,
    explode_preferences,
    preference,
)
from rankseat.keys import COURSE_KEY, DST_KEY, GROUP_KEY, PERSON_KEY, SRC_KEY, VIA_KEY
from rankseat.operators.occupancy import (
    excess,
    fill_state,
    free_seats,
    is_available,
    is_overfull,
)
from rankseat.plans.rows import first_per_key
from rankseat.plans.scratch import materialize
from rankseat.plans.skew import lookup_join, tiled_join

MOVE_ORDER = ["src_members", "src", "dst_members", "dst", "person_id"]
CHAIN_ORDER = ["dst_members", "dst", "displaced_id", "mover_id"]
RANK_PAIR = ["mover_rank", "displaced_rank"]


def get_source_groups(sizes: DataFrame) -> DataFrame:
    """Return overfull groups as ``src``, with ``src_members`` and ``excess``."""
    return sizes.filter(is_overfull()).select(
        *COURSE_KEY,
        F.col("group_id").alias("src"),
        F.col("members").alias("src_members"),
        excess().alias("excess"),
    )


def get_destination_groups(sizes: DataFrame) -> DataFrame:
    """Return available groups as ``dst``, with ``dst_members`` and ``free_seats``."""
    return sizes.filter(is_available()).select(
        *COURSE_KEY,
        F.col("group_id").alias("dst"),
        F.col("members").alias("dst_members"),
        free_seats().alias("free_seats"),
    )


def find_move_candidates(
    placements: DataFrame, sizes: DataFrame, ranks: Sequence[int] = FALLBACK_RANKS
) -> DataFrame:
    """Return feasible moves, one row per person and ``new_rank``."""
    movers = lookup_join(
        placements.withColumnRenamed("group_id", "src"),
        get_source_groups(sizes),
        SRC_KEY,
        "inner",
    )
    prefs = movers.select(
        *PERSON_KEY,
        "src",
        "src_members",
        "excess",
        explode_preferences("new_rank", "dst", ranks),
    )
    return lookup_join(prefs, get_destination_groups(sizes), DST_KEY, "inner")


def select_next_move(candidates: DataFrame) -> DataFrame:
    """Select one move per course and rank, by least overfull source, then smallest destination."""
    return first_per_key(candidates, [*COURSE_KEY, "new_rank"], MOVE_ORDER)


def find_chain_entrants(
    placements: DataFrame, sizes: DataFrame, ranks: Sequence[int] = FALLBACK_RANKS
) -> DataFrame:
    """Find first hops of chains: members of overfull groups and the ``via`` they would enter."""
    movers = lookup_join(
        placements.withColumnRenamed("group_id", "src"),
        get_source_groups(sizes),
        SRC_KEY,
        "inner",
    )
    return movers.select(
        *SRC_KEY,
        "excess",
        F.col("person_id").alias("mover_id"),
        explode_preferences("mover_rank", "via", ranks),
    ).dropna(subset="via")


def find_chain_exits(
    placements: DataFrame, sizes: DataFrame, ranks: Sequence[int] = FALLBACK_RANKS
) -> DataFrame:
    """Find second hops of chains: ``via`` members who could free a seat by moving to ``dst``."""
    not_overfull = lookup_join(
        placements, sizes.filter(is_overfull()), GROUP_KEY, "left_anti"
    )
    prefs = not_overfull.dropna(subset="group_id").select(
        *COURSE_KEY,
        F.col("group_id").alias("via"),
        F.col("person_id").alias("displaced_id"),
        explode_preferences("displaced_rank", "dst", ranks),
    )
    return lookup_join(prefs, get_destination_groups(sizes), DST_KEY, "inner")


def find_chain_halves(
    placements: DataFrame, sizes: DataFrame, mover_rank: int, displaced_rank: int
) -> tuple[DataFrame, DataFrame]:
    """Return materialized entrants and exits for the ``via`` groups that have both."""
    entrants = find_chain_entrants(placements, sizes, [mover_rank]).drop("mover_rank")
    exits = find_chain_exits(placements, sizes, [displaced_rank]).drop("displaced_rank")
    exits = materialize(
        lookup_join(exits, entrants.select(*VIA_KEY).distinct(), VIA_KEY, "left_semi")
    )
    return (
        materialize(
            lookup_join(
                entrants, exits.select(*VIA_KEY).distinct(), VIA_KEY, "left_semi"
            )
        ),
        exits,
    )


def find_chain_candidates(
    placements: DataFrame,
    sizes: DataFrame,
    mover_rank: int = 2,
    displaced_rank: int = 2,
) -> DataFrame:
    """Enumerate every possible chain for one pair of ranks, for inspection.

    A listed ``via`` is not overfull, so the join fan-out is at most ``capacity`` rows per mover; it
    is unbounded only for an unlisted one. Nothing else in the library builds these pairs, and
    ``summarize_chain_routes`` aggregates the same information into far fewer rows.
    """
    return tiled_join(
        *find_chain_halves(placements, sizes, mover_rank, displaced_rank), VIA_KEY
    )


def select_next_chain(placements: DataFrame, sizes: DataFrame) -> DataFrame:
    """Per course and pair of ranks, the chain that ends in the emptiest group.

    Any entrant of a ``via`` goes with any of its exits, so each side is cut to its best row first.
    """
    best_entrants = first_per_key(
        find_chain_entrants(placements, sizes), [*VIA_KEY, "mover_rank"], ["mover_id"]
    )
    best_exits = first_per_key(
        find_chain_exits(placements, sizes),
        [*VIA_KEY, "displaced_rank"],
        CHAIN_ORDER[:-1],
    )
    return first_per_key(
        best_entrants.join(best_exits, VIA_KEY), [*COURSE_KEY, *RANK_PAIR], CHAIN_ORDER
    )


def summarize_chain_routes(placements: DataFrame, sizes: DataFrame) -> DataFrame:
    """Aggregate chains by ``src``, ``via``, ``dst`` and pair of ranks.

    ``relief`` is the maximum number of excess members that the route could move out of ``src``.
    """
    inbound = (
        find_chain_entrants(placements, sizes)
        .groupBy(*VIA_KEY, "mover_rank", "src", "excess")
        .agg(F.count("*").alias("movers"))
    )
    outbound = (
        find_chain_exits(placements, sizes)
        .filter(F.col("dst") != F.col("via"))
        .groupBy(*VIA_KEY, "displaced_rank", "dst", "free_seats")
        .agg(F.count("*").alias("displaceable"))
    )
    relief = F.least("movers", "displaceable", "excess", "free_seats").alias("relief")
    return tiled_join(materialize(inbound), materialize(outbound), VIA_KEY).select(
        *COURSE_KEY, *RANK_PAIR, "src", "via", "dst", "movers", "displaceable", relief
    )


def find_unmovable_persons(placements: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return members of overfull groups with no feasible move or chain, with fallback states."""
    exit_counts = (
        find_chain_exits(placements, sizes)
        .groupBy(*COURSE_KEY, F.col("via").alias("group_id"))
        .count()
    )
    can_accept = F.col("count").isNotNull() | is_available()
    group_states = materialize(
        sizes.withColumn("state", fill_state())
        .join(exit_counts, GROUP_KEY, "full")
        .select(
            *GROUP_KEY,
            F.when(can_accept, "helps").otherwise(F.col("state")).alias("state"),
        )
    )

    unmovable = lookup_join(
        placements, sizes.filter(is_overfull()), GROUP_KEY, "left_semi"
    )
    for rank in FALLBACK_RANKS:
        pref_col = f"pref_{rank}"
        state_col = f"{ORDINALS[rank]}_state"
        fallbacks = group_states.withColumnsRenamed(
            {"group_id": pref_col, "state": state_col}
        )
        state_expr = (
            F.when(preference(rank).isNull(), "missing")
            .when(preference(rank) == F.col("group_id"), "own")
            .otherwise(F.coalesce(state_col, F.lit("unlisted")))
        )
        unmovable = lookup_join(
            unmovable, fallbacks, [*COURSE_KEY, pref_col]
        ).withColumn(state_col, state_expr)
        unmovable = unmovable.filter(F.col(state_col) != "helps")
    return unmovable.select(*PERSON_KEY, "group_id", "second_state", "third_state")
