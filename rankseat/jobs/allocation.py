"""Jobs that allocate courses from scratch or rebalance the stored placements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankseat.allocation import analysis
from rankseat.allocation.engine import AllocationMode, allocate, rebalance
from rankseat.allocation.phases import DIRECT_PHASES, SECOND_CHOICE_PHASES
from rankseat.allocation.resumable import continue_allocation, start_allocation
from rankseat.jobs.inputs import InputTables
from rankseat.operators.occupancy import seed_placements
from rankseat.operators.updates import PLACEMENT_COLUMNS
from rankseat.optimal import seating
from rankseat.sources.store import Store


def first_choice_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial placements by assigning everyone their first choice, ignoring capacity."""
    return seed_placements(InputTables(spark, data_dir).persons).select(
        *PLACEMENT_COLUMNS
    )


def allocate_courses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the six-phase allocation for every course in exact, deterministic mode.

    Writes ``placements``.
    """
    return _allocate_and_save(
        InputTables(spark, data_dir), Store(spark, output_dir), AllocationMode.EXACT
    )


def allocate_courses_bulk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the six-phase allocation for every course, assigning contested seats by lottery.

    Writes ``placements``.
    """
    return _allocate_and_save(
        InputTables(spark, data_dir), Store(spark, output_dir), AllocationMode.BULK
    )


def resume_allocation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pause_after: int = 3,
) -> DataFrame:
    """Allocate in two runs that share only persisted state, and return the progress per phase.

    Writes ``start`` and ``start_sizes``, then ``picks`` and ``progress`` after every phase, and
    ``placements`` at the end. A rerun with the same input and ``output_dir`` skips completed
    phases; if the input has changed, it restarts from the beginning.
    """
    inputs = InputTables(spark, data_dir)
    store = Store(spark, output_dir)
    start_allocation(store, inputs.persons, inputs.groups)
    continue_allocation(store, until_phase=pause_after)
    return continue_allocation(Store(spark, store.folder))


def allocation_move_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log every direct and chained move in order, as an audit trail for the placements.

    Writes ``move_log``.
    """
    inputs = InputTables(spark, data_dir)
    return Store(spark, output_dir).write(
        "move_log", allocate(inputs.persons, inputs.groups).picks
    )


def unresolved_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the groups that remain overfull after allocation, for manual review."""
    inputs = InputTables(spark, data_dir)
    return analysis.get_unresolved_groups(allocate(inputs.persons, inputs.groups))


def reallocation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the persons whose stored placement would change in a full reallocation."""
    inputs = InputTables(spark, data_dir)
    new_placements = allocate(inputs.persons, inputs.groups).placements()
    return analysis.diff_placements(inputs.placements, new_placements)


def rebalance_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance overfull groups using only direct moves, without displacing anyone."""
    inputs = InputTables(spark, data_dir)
    result = rebalance(inputs.placements, inputs.persons, inputs.groups, DIRECT_PHASES)
    moved = (F.col("role") != "stayed").alias("moved")
    return result.placements().select(*PLACEMENT_COLUMNS, moved)


def rebalance_chained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance overfull groups using only second choices: direct moves, then chains."""
    inputs = InputTables(spark, data_dir)
    result = rebalance(
        inputs.placements, inputs.persons, inputs.groups, SECOND_CHOICE_PHASES
    )
    return result.placements()


def rebalance_long_chains(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Allocate with chains of any length to minimize overflow.

    Writes ``placements``.
    """
    inputs = InputTables(spark, data_dir)
    placements = seating.allocate_with_long_chains(inputs.persons, inputs.groups)
    return Store(spark, output_dir).write("placements", placements)


def _allocate_and_save(
    inputs: InputTables, store: Store, mode: AllocationMode
) -> DataFrame:
    placements = allocate(inputs.persons, inputs.groups, mode).placements()
    return store.write("placements", placements.select(*PLACEMENT_COLUMNS))
