"""Resumable allocation that checkpoints its state after every phase.

The initial placements and group sizes are written once, and each phase appends only its picks and
progress. The same commit records the input checksum and the last completed phase, so other jobs can
use the store between phases. An interrupted phase commits nothing and is rerun.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankseat.allocation.engine import find_remaining_picks
from rankseat.allocation.phases import PHASES, PICK_SCHEMA, get_latest_moves
from rankseat.functions.preferences import PREFERENCE_COLUMNS
from rankseat.keys import COURSE_KEY, GROUP_KEY, PERSON_KEY
from rankseat.operators.integrity import require_unique_keys
from rankseat.operators.occupancy import (
    excess,
    group_sizes,
    is_overfull,
    update_group_sizes,
    seed_placements,
)
from rankseat.operators.updates import PLACEMENT_COLUMNS, apply_moves
from rankseat.plans.parallel import run_concurrently
from rankseat.plans.per_course import (
    RowCountBounds,
    build_course_schema,
    measure_courses,
)
from rankseat.plans.rows import sum_by_key, union_all
from rankseat.plans.scratch import materialize, scratch_scope
from rankseat.sources.store import Snapshot, Store, Transaction

LAST_PHASE = PHASES[-1].number

_RUN_KEY = "allocation"


def start_allocation(store: Store, persons: DataFrame, groups: DataFrame) -> None:
    """Write the initial state (phase 0), including everything that later phases need.

    An existing run on the same input is left unchanged, whether or not it has finished. A run on
    different input is replaced.
    """
    checksum = _compute_input_checksum(persons, groups)
    if store.snapshot().notes.get(_RUN_KEY, {}).get("input") == checksum:
        return
    seeded = seed_placements(persons).select(*PLACEMENT_COLUMNS, "pref_2", "pref_3")
    capacities = groups.select(*GROUP_KEY, "capacity")
    with store.transaction() as txn:
        _, initial_placements, sizes = run_concurrently(
            store.spark,
            lambda: require_unique_keys(persons, groups),
            lambda: txn.write("start", seeded),
            lambda: txn.write("start_sizes", group_sizes(seeded, capacities)),
        )
        txn.declare("picks", build_course_schema(initial_placements, PICK_SCHEMA))
        _, bounds = run_concurrently(
            store.spark,
            lambda: txn.write(
                "progress", _progress(0, initial_placements, sizes, txn.read("picks"))
            ),
            lambda: measure_courses(initial_placements, sizes),
        )
        txn.notes[_RUN_KEY] = {"input": checksum, "phase": 0, "extent": bounds}


def continue_allocation(store: Store, until_phase: int = LAST_PHASE) -> DataFrame:
    """Run the remaining phases using only the stored state, and return the progress table.

    The last phase also writes the ``placements`` table.
    """
    if _RUN_KEY not in store.snapshot().notes:
        raise ValueError(f"No allocation was started in {store.folder}.")
    while store.snapshot().notes[_RUN_KEY]["phase"] < min(until_phase, LAST_PHASE):
        with scratch_scope(store.spark), store.transaction() as txn:
            _run_next_phase(txn)
    return store.read("progress")


def load_placements(snapshot: Snapshot) -> DataFrame:
    """Return the placements as of the last completed phase."""
    return apply_moves(
        snapshot.read("start"), get_latest_moves(snapshot.read("picks")).drop("role")
    )


def _run_next_phase(txn: Transaction) -> None:
    run_state = txn.notes[_RUN_KEY]
    phase = PHASES[run_state["phase"]]
    bounds = RowCountBounds(*run_state["extent"])
    sizes = materialize(update_group_sizes(txn.read("start_sizes"), txn.read("picks")))
    picks = find_remaining_picks(
        txn.read("start"), txn.read("picks"), sizes, [phase], bounds
    )

    def save_picks() -> None:
        txn.append("picks", picks)
        if phase.number == LAST_PHASE:
            txn.write("placements", load_placements(txn).select(*PLACEMENT_COLUMNS))

    def save_progress() -> None:
        progress = _progress(
            phase.number, txn.read("progress"), update_group_sizes(sizes, picks), picks
        )
        txn.append("progress", progress)

    run_concurrently(txn.spark, save_picks, save_progress)
    run_state["phase"] = phase.number


def _compute_input_checksum(persons: DataFrame, groups: DataFrame) -> str:
    """Compute a checksum of the columns that affect the allocation, independent of row order."""
    row_hashes = union_all(
        df.select(F.xxhash64(*columns, *map(F.isnull, columns)).alias("hash"))
        for df, columns in (
            (persons, [*PERSON_KEY, *PREFERENCE_COLUMNS]),
            (groups, [*GROUP_KEY, "capacity"]),
        )
    )
    return str(row_hashes.agg(F.sum(F.col("hash").cast("decimal(38)"))).first()[0])


def _progress(
    phase: int, courses: DataFrame, sizes: DataFrame, picks: DataFrame
) -> DataFrame:
    pick_counts = picks.select(*COURSE_KEY, F.lit(1).alias("picks"))
    overfull = sizes.filter(is_overfull()).select(
        *COURSE_KEY, F.lit(1).alias("overfull_groups"), excess().alias("excess")
    )
    metric_cols = ["picks", "overfull_groups", "excess"]
    totals = sum_by_key(
        [courses.select(*COURSE_KEY), pick_counts, overfull], COURSE_KEY, metric_cols
    )
    return totals.select(*COURSE_KEY, F.lit(phase).alias("phase"), *metric_cols)
