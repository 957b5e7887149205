"""Read-only jobs that identify possible improvements to the stored placements."""

from pyspark.sql import DataFrame, SparkSession

from rankseat.jobs.inputs import InputTables
from rankseat.operators import candidates, network, overflow, reseating
from rankseat.plans.scratch import materialize

_MOVE_COLUMNS = ["src", "dst", "src_members", "dst_members"]
_CHAIN_COLUMNS = ["mover_id", "displaced_id", "src", "via", "dst", "dst_members"]


def move_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List members of overfull groups who could move to their second or third choice."""
    inputs = InputTables(spark, data_dir)
    moves = candidates.find_move_candidates(inputs.placed, inputs.counted_sizes())
    return moves.select("course_id", "person_id", "new_rank", *_MOVE_COLUMNS)


def next_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the next direct move for each course and preference rank."""
    next_moves = candidates.select_next_move(move_candidates(spark, data_dir))
    return next_moves.select("course_id", "new_rank", "person_id", *_MOVE_COLUMNS)


def chain_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every chain that would move both persons to their second choice."""
    inputs = InputTables(spark, data_dir)
    chains = candidates.find_chain_candidates(
        materialize(inputs.placed), inputs.counted_sizes()
    )
    return chains.select("course_id", *_CHAIN_COLUMNS)


def next_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the next chain for each course and pair of preference ranks."""
    inputs = InputTables(spark, data_dir)
    next_chains = candidates.select_next_chain(
        materialize(inputs.placed), inputs.counted_sizes()
    )
    return next_chains.select("course_id", *candidates.RANK_PAIR, *_CHAIN_COLUMNS)


def chain_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate candidate chains by route, with the overflow each route could remove."""
    inputs = InputTables(spark, data_dir)
    return candidates.summarize_chain_routes(
        materialize(inputs.placed), inputs.counted_sizes()
    )


def stuck_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """List members of overfull groups who have no feasible move or chain, with the reason."""
    inputs = InputTables(spark, data_dir)
    return candidates.find_unmovable_persons(
        materialize(inputs.placed), inputs.counted_sizes()
    )


def relief_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the chain length needed to free one seat in each overfull group."""
    inputs = InputTables(spark, data_dir)
    return network.compute_relief_distances(inputs.placed, inputs.counted_sizes())


def overflow_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members to move out of each overfull group, weakest preference first."""
    inputs = InputTables(spark, data_dir)
    return overflow.build_overflow_worklist(inputs.placements, inputs.counted_sizes())


def upgrade_waitlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each group's waitlist from persons who prefer it to their current placement."""
    inputs = InputTables(spark, data_dir)
    return reseating.build_upgrade_waitlists(
        inputs.persons, inputs.placements, inputs.sizes
    )


def mutual_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair persons who are placed in each other's first-choice group."""
    inputs = InputTables(spark, data_dir)
    return reseating.find_mutual_swaps(inputs.placed, inputs.course_groups)
