"""Allocation phase definitions and helpers for the pick log they produce."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankseat.keys import COURSE_KEY, PERSON_KEY
from rankseat.operators.updates import apply_moves
from rankseat.plans.rows import last_per_key


class Phase(NamedTuple):
    """A phase that exhausts direct moves at ``mover_rank``, or chains if ``displaced_rank`` is set."""

    number: int
    mover_rank: int
    displaced_rank: int | None = None

    @property
    def is_direct(self) -> bool:
        return self.displaced_rank is None


# Ordered by increasing preference loss. Chains at a rank always follow the direct moves at that
# rank. The solvers rely on the resulting invariants: within a phase, each group has at most one
# role (source, via or destination), nobody moves twice and no new candidates appear.
PHASES = (
    Phase(1, mover_rank=2),
    Phase(2, mover_rank=2, displaced_rank=2),
    Phase(3, mover_rank=3),
    Phase(4, mover_rank=2, displaced_rank=3),
    Phase(5, mover_rank=3, displaced_rank=2),
    Phase(6, mover_rank=3, displaced_rank=3),
)
DIRECT_PHASES = tuple(phase for phase in PHASES if phase.is_direct)
SECOND_CHOICE_PHASES = PHASES[:2]

# One row per direct move or chain in a course. For direct moves, via and displaced_id are null.
PICK_SCHEMA = (
    "step bigint, phase int, mover_id bigint, src bigint, via bigint, displaced_id bigint, "
    "dst bigint"
)


def validate_phase_order(phases: Sequence[Phase]) -> None:
    """Raise ``ValueError`` unless every chain phase follows the direct phases of its ranks."""
    if list(phases) != [phase for phase in PHASES if phase in phases]:
        raise ValueError(
            "Phases must be taken from PHASES, in order and at most once each."
        )
    exhausted_ranks = set()
    for phase in phases:
        if phase.is_direct:
            exhausted_ranks.add(phase.mover_rank)
        elif not {phase.mover_rank, phase.displaced_rank} <= exhausted_ranks:
            raise ValueError(
                f"Phase {phase.number} must follow the direct moves at its ranks."
            )


def get_latest_moves(picks: DataFrame) -> DataFrame:
    """Return the latest ``group_id``, ``pref_rank`` and ``role`` for each person who moved."""
    return last_per_key(explode_moves(picks), PERSON_KEY, ["phase"]).drop("phase")


def apply_phase(placed: DataFrame, picks: DataFrame) -> DataFrame:
    """Apply a single phase's picks to the placements. Assumes at most one move per person."""
    return apply_moves(placed, explode_moves(picks).drop("phase", "role")).select(
        *placed.columns
    )


def explode_moves(picks: DataFrame) -> DataFrame:
    """Return one row per moved person and ``phase``, with the columns of ``get_latest_moves``."""

    def build_move_cols(
        person_col: str, group: Column, ranks: list[int | None], role: Column
    ) -> list[Column]:
        return [
            F.col(person_col),
            group,
            F.element_at(F.lit(ranks), F.col("phase")),
            role,
        ]

    mover_role = F.when(F.col("via").isNull(), "direct").otherwise("mover")
    stacked_moves = F.stack(
        F.lit(2),
        *build_move_cols(
            "mover_id",
            F.coalesce("via", "dst"),
            [p.mover_rank for p in PHASES],
            mover_role,
        ),
        *build_move_cols(
            "displaced_id",
            F.col("dst"),
            [p.displaced_rank for p in PHASES],
            F.lit("displaced"),
        ),
    )
    moves = picks.select(
        *COURSE_KEY,
        "phase",
        stacked_moves.alias("person_id", "group_id", "pref_rank", "role"),
    )
    return moves.dropna(subset="person_id")
