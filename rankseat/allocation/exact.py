"""Run one phase for very large courses in parallel, matching the sequential result exactly.

A phase involves only its candidates, which interact only through the groups they share. They are
therefore partitioned into connected components, and each component that fits in a single task is
solved there. The rest of this module handles the larger components.

Picks fill the emptiest destination first, so a seat is identified by its *level*, the size of its
group just before it is taken, and seats fill in ``(level, dst)`` order. Each pick depends only on
earlier picks, which allows fixed-point iteration: estimate every outcome, recompute each from that
estimate using running sums, and repeat. Every iteration resolves at least the earliest undecided
pick, and the only fixed point is the sequential result. In practice, a wrong estimate affects only
neighbouring picks, so a few iterations are enough at any course size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankseat.allocation.phases import Phase
from rankseat.allocation.small_courses import chains_in_task, moves_in_task
from rankseat.keys import COURSE_KEY, DST_KEY, SRC_KEY, VIA_KEY
from rankseat.operators.candidates import find_chain_halves, find_move_candidates
from rankseat.plans.graph import find_group_components
from rankseat.plans.iteration import iterate_until_converged
from rankseat.plans.per_course import solve_per_component, solve_per_course
from rankseat.plans.rows import explode_range
from rankseat.plans.scratch import IterationCheckpoint, materialize
from rankseat.plans.skew import has_hot_key, lookup_join, number_rows, sum_before

_ROUTE_KEY = [*SRC_KEY, "dst"]
_ROUTE_COLUMNS = [*_ROUTE_KEY, "src_members", "excess", "dst_members", "free_seats"]
_RESULT_SCHEMA = "mover_id bigint, src bigint, via bigint, displaced_id bigint, dst bigint, turn array<bigint>"


def exact_picks(placed: DataFrame, sizes: DataFrame, phase: Phase) -> DataFrame:
    """Return the picks for ``phase``, with ``turn`` as their sort key within each course."""
    if phase.is_direct:
        candidates = materialize(
            find_move_candidates(placed, sizes, [phase.mover_rank])
        )
        return solve_per_course(
            candidates.select(
                *COURSE_KEY, "person_id", "src", "dst", "src_members", "excess"
            ),
            candidates.select(*DST_KEY, "dst_members", "free_seats").distinct(),
            _RESULT_SCHEMA,
            in_task=moves_in_task,
            across_tasks=_solve_moves_by_component,
        )
    entrants, exits = find_chain_halves(
        placed, sizes, phase.mover_rank, phase.displaced_rank
    )
    return solve_per_course(
        entrants.select(*COURSE_KEY, "mover_id", "src", "via", "excess"),
        exits.select(
            *COURSE_KEY, "displaced_id", "via", "dst", "dst_members", "free_seats"
        ),
        _RESULT_SCHEMA,
        in_task=chains_in_task,
        across_tasks=_solve_chains_by_component,
    )


def _solve_moves_by_component(candidates: DataFrame, seats: DataFrame) -> DataFrame:
    labelled_dfs = _with_component_ids(
        [candidates, seats], _build_source_edges(candidates, "dst"), "dst"
    )
    return solve_per_component(
        *labelled_dfs,
        _RESULT_SCHEMA,
        in_task=moves_in_task,
        across_tasks=_solve_moves_distributed
    )


def _solve_chains_by_component(entrants: DataFrame, exits: DataFrame) -> DataFrame:
    edges = _build_source_edges(entrants, "via").union(
        _build_edges(exits, "via", "dst")
    )
    labelled_dfs = _with_component_ids([entrants, exits], edges, "via")
    return solve_per_component(
        *labelled_dfs,
        _RESULT_SCHEMA,
        in_task=chains_in_task,
        across_tasks=_solve_chains_distributed
    )


def _build_source_edges(candidates: DataFrame, target_col: str) -> DataFrame:
    """Build edges for sources that have more candidates than excess.

    Any other source can release all its candidates, so it creates no dependency between them.
    """
    constrained_sources = (
        candidates.groupBy(*SRC_KEY, "excess")
        .count()
        .filter(F.col("count") > F.col("excess"))
    )
    return _build_edges(
        lookup_join(candidates, constrained_sources, SRC_KEY, "left_semi"),
        "src",
        target_col,
    )


def _build_edges(df: DataFrame, *vertex_cols: str) -> DataFrame:
    return df.select(
        *COURSE_KEY,
        F.greatest(*vertex_cols).alias("high"),
        F.least(*vertex_cols).alias("low")
    )


def _with_component_ids(
    dfs: Sequence[DataFrame], links: DataFrame, group: str
) -> list[DataFrame]:
    """Add a ``component_id`` to each DataFrame, joining on the column named by ``group``."""
    components = find_group_components(links).withColumnRenamed("group_id", group)
    component_id = F.coalesce("component_id", group).alias("component_id")
    return [
        materialize(
            lookup_join(df, components, [*COURSE_KEY, group]).select(
                *df.columns, component_id
            )
        )
        for df in dfs
    ]


def _solve_moves_distributed(wishes: DataFrame, destinations: DataFrame) -> DataFrame:
    """Solve direct moves by fixed-point iteration.

    Sources are processed in order, so the estimate is a move count per ``(src, dst)`` pair.
    """
    candidates = materialize(lookup_join(wishes, destinations, DST_KEY, "inner"))
    place, taken, first_level, level = map(
        F.col, ["place", "taken", "first_level", "level"]
    )
    queues = number_rows(candidates, _ROUTE_KEY, ["person_id"], "place")
    queues = materialize(queues.filter(place <= F.least("excess", "free_seats")))
    is_skewed = has_hot_key(queues, SRC_KEY, DST_KEY)

    def update_route_counts(routes: DataFrame) -> DataFrame:
        route_offsets = sum_before(
            routes, DST_KEY, ["src_members", "src"], taken, "gone", split=is_skewed
        )
        route_offsets = route_offsets.withColumn(
            "first_level", F.col("dst_members") + F.col("gone")
        )
        capacity = F.col("dst_members") + F.col("free_seats")
        seats = explode_range(
            route_offsets,
            first_level,
            F.least(first_level + F.col("willing"), capacity),
            "level",
        )
        is_selected = level.isNotNull() & (F.col("choice") <= F.col("excess"))
        return (
            number_rows(
                seats,
                SRC_KEY,
                [level.asc_nulls_last(), "dst"],
                "choice",
                split=is_skewed,
            )
            .groupBy(*_ROUTE_COLUMNS, "willing", first_level, taken.alias("guessed"))
            .agg(F.count_if(is_selected).alias("taken"))
            .withColumn("changed", taken != F.col("guessed"))
        )

    routes = queues.groupBy(*_ROUTE_COLUMNS).agg(F.count("*").alias("willing"))
    routes = iterate_until_converged(
        routes.withColumn("taken", F.lit(0)), update_route_counts
    )

    used_routes = routes.filter(taken > 0).select(*_ROUTE_KEY, taken, first_level)
    sort_key = F.array("src_members", "src", first_level + place, "dst")
    return (
        lookup_join(queues, used_routes, _ROUTE_KEY, "inner")
        .filter(place <= taken)
        .select(
            *_ROUTE_KEY, F.col("person_id").alias("mover_id"), sort_key.alias("turn")
        )
        .withColumns(dict.fromkeys(["via", "displaced_id"], F.lit(None).cast("bigint")))
    )


def _solve_chains_distributed(entrants: DataFrame, exits: DataFrame) -> DataFrame:
    """Solve chains by fixed-point iteration on ``goes``: whether a candidate moves or is skipped.

    A destination considers displaced candidates in id order, skipping those whose via group has
    no entrants left. A via group considers its entrants in id order, skipping those whose source
    is no longer overfull.
    """
    is_skewed = has_hot_key(entrants, SRC_KEY, VIA_KEY) or has_hot_key(
        exits, VIA_KEY, DST_KEY
    )
    will_move = F.col("goes")
    has_seat = F.col("level") < F.col("dst_members") + F.col("free_seats")
    is_matched = F.col("displaced_id").isNotNull()
    fill_order = [F.asc_nulls_last("level"), "dst", "displaced_id"]

    def schedule_exits(displaced: DataFrame) -> DataFrame:
        """Add each candidate's destination ``level`` and the index of the ``vacancy`` they leave."""
        with_levels = sum_before(
            displaced, DST_KEY, ["displaced_id"], will_move, "level", split=is_skewed
        )
        with_levels = with_levels.withColumn(
            "level", F.col("dst_members") + F.col("level")
        )
        return sum_before(
            with_levels, VIA_KEY, fill_order, has_seat, "vacancy", split=is_skewed
        )

    def update_movers(movers: DataFrame, displaced: DataFrame) -> DataFrame:
        movers = movers.select(*entrants.columns, will_move)
        queued = sum_before(
            movers, VIA_KEY, ["mover_id"], will_move, "vacancy", split=is_skewed
        )
        vacancies = displaced.filter(has_seat).select(
            *VIA_KEY, "vacancy", "level", "dst", "displaced_id"
        )
        with_vacancies = lookup_join(queued, vacancies, [*VIA_KEY, "vacancy"])
        sort_cols = [*fill_order, "mover_id"]
        with_counts = sum_before(
            with_vacancies, SRC_KEY, sort_cols, is_matched, "gone", split=is_skewed
        )
        return _update_estimate(with_counts, F.col("gone") < F.col("excess"))

    def update_displaced(displaced: DataFrame, movers: DataFrame) -> DataFrame:
        mover_counts = movers.groupBy(*VIA_KEY).agg(
            F.count_if(will_move).alias("supply")
        )
        updated = _update_estimate(
            lookup_join(displaced, mover_counts, VIA_KEY),
            F.col("vacancy") < F.col("supply"),
        )
        return schedule_exits(updated.select(*exits.columns, will_move, "changed"))

    mover_checkpoint = IterationCheckpoint(exits.sparkSession)
    displaced_checkpoint = IterationCheckpoint(exits.sparkSession)
    movers = entrants.withColumn("goes", F.lit(True))
    displaced = displaced_checkpoint.save(
        schedule_exits(exits.withColumn("goes", F.lit(True)))
    )
    while True:
        movers = mover_checkpoint.save(update_movers(movers, displaced))
        displaced = displaced_checkpoint.save(update_displaced(displaced, movers))
        if (
            movers.select("changed")
            .union(displaced.select("changed"))
            .filter("changed")
            .isEmpty()
        ):
            break
    return movers.filter(will_move & is_matched).select(
        *_ROUTE_KEY,
        "mover_id",
        "via",
        "displaced_id",
        F.array("level", "dst").alias("turn")
    )


def _update_estimate(candidates: DataFrame, goes: Column) -> DataFrame:
    return candidates.withColumns({"changed": goes != F.col("goes"), "goes": goes})
