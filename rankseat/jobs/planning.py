"""Capacity planning jobs for deciding which groups to offer and how to size them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankseat.allocation import analysis
from rankseat.allocation.engine import allocate
from rankseat.jobs.inputs import InputTables
from rankseat.operators import demand, network, occupancy
from rankseat.operators.courses import with_capacity
from rankseat.optimal import seating


def oversubscribed_first_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the groups that would exceed capacity if everyone got their first choice."""
    inputs = InputTables(spark, data_dir)
    sizes = occupancy.group_sizes(
        occupancy.seed_placements(inputs.persons), inputs.groups
    )
    return occupancy.rank_overfull_groups(sizes).drop("capacity")


def group_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listed group's demand at each preference rank with its capacity."""
    inputs = InputTables(spark, data_dir)
    return demand.group_demand(inputs.persons, inputs.course_groups, inputs.courses)


def fallback_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize applicants' fallback choices for each first-choice group."""
    inputs = InputTables(spark, data_dir)
    return demand.compute_fallback_flows(inputs.persons, inputs.course_groups)


def course_seat_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report seat shortages per course, counting only seats the allocation can use."""
    inputs = InputTables(spark, data_dir)
    return demand.compute_course_seat_balance(
        inputs.persons, inputs.course_groups, inputs.courses
    )


def preference_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each course's connected components of groups linked by preference lists."""
    inputs = InputTables(spark, data_dir)
    return network.find_preference_components(inputs.persons, inputs.course_groups)


def capacity_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each course's allocations with 0, 1, 2 and 5 extra seats per group."""
    inputs = InputTables(spark, data_dir)
    return analysis.run_capacity_sweep(inputs.persons, inputs.groups)


def groups_worth_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much remaining overflow each group with no first-choice demand could absorb."""
    inputs = InputTables(spark, data_dir)
    return analysis.find_groups_to_open(allocate(inputs.persons, inputs.groups))


def optimal_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the optimal allocation under hard capacity limits to benchmark the six-phase engine."""
    inputs = InputTables(spark, data_dir)
    return seating.allocate_optimally(inputs.persons, inputs.groups)


def minimum_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum capacity that places everyone and check the current capacity against it."""
    inputs = InputTables(spark, data_dir)
    min_capacities = seating.find_minimum_capacity(inputs.persons, inputs.course_groups)
    is_sufficient = (F.col("capacity") >= F.col("min_capacity")).alias("enough")
    return with_capacity(min_capacities, inputs.courses).select(
        *min_capacities.columns, is_sufficient
    )


def seat_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of groups whose overflow requires extra capacity and report their shortfall."""
    inputs = InputTables(spark, data_dir)
    return seating.find_seat_bottlenecks(inputs.persons, inputs.groups)
