"""Run one phase for courses too large for a single task, assigning contested seats by lottery.

Each round evaluates all candidates at once and accepts as many as the free seats and the excess
allow. The next round considers only groups that still have excess or free seats. Decisions are
never revised, unlike in exact mode, where dependencies between picks can in theory span a whole
course. Lottery numbers are hashes of the ids, so the result does not depend on row order.
``small_courses.lottery_picks_in_task`` runs the same rounds and so produces the same picks.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankseat.allocation.phases import Phase
from rankseat.keys import COURSE_KEY, DST_KEY, SRC_KEY, VIA_KEY
from rankseat.operators.candidates import find_chain_halves, find_move_candidates
from rankseat.plans.rows import union_all
from rankseat.plans.scratch import IterationCheckpoint, materialize
from rankseat.plans.skew import SortOrder, has_hot_key, lookup_join, number_rows


def lottery_number(person_col: str) -> Column:
    """Return a person's deterministic lottery number within their course. The lowest wins."""
    return F.xxhash64(*COURSE_KEY, F.col(person_col).cast("bigint"))


def bulk_picks(placed: DataFrame, sizes: DataFrame, phase: Phase) -> DataFrame:
    """Return picks that exhaust ``phase``. Any order is valid; ``turn`` just gives a stable one."""
    rounds = (_iter_move_rounds if phase.is_direct else _iter_chain_rounds)(
        placed, sizes, phase
    )
    return union_all(rounds).withColumn("turn", F.array("mover_id"))


def _iter_move_rounds(
    placed: DataFrame, sizes: DataFrame, phase: Phase
) -> Iterator[DataFrame]:
    checkpoint = IterationCheckpoint(sizes.sparkSession)
    candidates = find_move_candidates(placed, sizes, [phase.mover_rank])
    candidates = checkpoint.save(candidates.withColumnRenamed("person_id", "mover_id"))
    is_skewed = has_hot_key(candidates, SRC_KEY, DST_KEY)
    while True:
        picks = _grant(candidates, is_skewed)
        yield picks
        remaining = _decrement_quota(
            _exclude_picked(candidates, picks, "mover_id"), picks, SRC_KEY, "excess"
        )
        candidates = checkpoint.save(
            _decrement_quota(remaining, picks, DST_KEY, "free_seats")
        )
        if candidates.isEmpty():
            return


def _iter_chain_rounds(
    placed: DataFrame, sizes: DataFrame, phase: Phase
) -> Iterator[DataFrame]:
    entrant_checkpoint = IterationCheckpoint(sizes.sparkSession)
    exit_checkpoint = IterationCheckpoint(sizes.sparkSession)
    entrants, exits = find_chain_halves(
        placed, sizes, phase.mover_rank, phase.displaced_rank
    )
    is_skewed = has_hot_key(entrants, SRC_KEY, VIA_KEY) or has_hot_key(
        exits, VIA_KEY, DST_KEY
    )
    while True:
        ranked_entrants = number_rows(
            entrants, VIA_KEY, _lottery_order("mover_id"), "pair", split=is_skewed
        )
        ranked_exits = number_rows(
            exits, VIA_KEY, _lottery_order("displaced_id"), "pair", split=is_skewed
        )
        picks = _grant(
            ranked_entrants.join(ranked_exits, [*VIA_KEY, "pair"]).drop("pair"),
            is_skewed,
        )
        yield picks
        entrants = _decrement_quota(
            _exclude_picked(entrants, picks, "mover_id"), picks, SRC_KEY, "excess"
        )
        entrants = entrant_checkpoint.save(entrants)
        exits = _decrement_quota(
            _exclude_picked(exits, picks, "displaced_id"), picks, DST_KEY, "free_seats"
        )
        exits = exit_checkpoint.save(
            lookup_join(
                exits, entrants.select(*VIA_KEY).distinct(), VIA_KEY, "left_semi"
            )
        )
        if exits.isEmpty():
            return


def _grant(candidates: DataFrame, is_skewed: bool) -> DataFrame:
    """Select candidates by lottery, up to each destination's free seats and each source's excess."""
    for group_key, quota_col in ((DST_KEY, "free_seats"), (SRC_KEY, "excess")):
        ranked = number_rows(
            candidates, group_key, _lottery_order("mover_id"), "place", split=is_skewed
        )
        candidates = ranked.filter(F.col("place") <= F.col(quota_col)).drop("place")
    return materialize(candidates)


def _lottery_order(person_col: str) -> SortOrder:
    return [lottery_number(person_col), person_col]


def _exclude_picked(
    candidates: DataFrame, picks: DataFrame, person_col: str
) -> DataFrame:
    return candidates.join(picks, [*COURSE_KEY, person_col], "left_anti")


def _decrement_quota(
    candidates: DataFrame, picks: DataFrame, group_key: Sequence[str], quota_col: str
) -> DataFrame:
    """Subtract each group's pick count from ``quota_col`` and drop rows with no quota left."""
    return (
        lookup_join(candidates, picks.groupBy(*group_key).count(), group_key)
        .withColumn(quota_col, F.col(quota_col) - F.coalesce("count", F.lit(0)))
        .filter(F.col(quota_col) > 0)
        .drop("count")
    )
