"""Graph analysis of how preference lists connect a course's groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankseat.functions.preferences import PREFERENCE_COLUMNS
from rankseat.keys import COURSE_KEY, GROUP_KEY, SRC_KEY
from rankseat.operators.demand import (
    CHOICES,
    aggregate_preference_lists,
    usable_choices,
    with_choices,
)
from rankseat.operators.occupancy import excess, is_available, is_overfull
from rankseat.plans.graph import find_group_components, find_nearest_targets
from rankseat.plans.scratch import materialize
from rankseat.plans.skew import lookup_join


def with_components(groups: DataFrame, preference_lists: DataFrame) -> DataFrame:
    """Add ``component_id``, the lowest group id in each component connected by usable choices."""
    min_group_id = F.least(*CHOICES).alias("low")
    edges = preference_lists.select(
        *COURSE_KEY, F.explode(usable_choices()).alias("high"), min_group_id
    )
    components = find_group_components(edges.filter(F.col("high") > F.col("low")))
    labelled = groups.join(components, GROUP_KEY, "left")
    return labelled.withColumn("component_id", F.coalesce("component_id", "group_id"))


def find_preference_components(persons: DataFrame, groups: DataFrame) -> DataFrame:
    """Label each group with its connected component in the preference graph.

    Persons cannot move between components, so each component can be planned independently.
    """
    preference_lists = materialize(
        with_choices(aggregate_preference_lists(persons), groups).drop(
            *PREFERENCE_COLUMNS
        )
    )
    # Attribute each person to their lowest usable group id so their component counts them once.
    by_min_group = preference_lists.groupBy(
        *COURSE_KEY, F.least(*CHOICES).alias("group_id")
    )
    person_counts = by_min_group.agg(F.sum("persons").alias("persons"))
    labelled = with_components(groups.select(*GROUP_KEY), preference_lists).join(
        person_counts, GROUP_KEY, "left"
    )
    labelled = materialize(labelled.fillna(0, "persons"))
    component_key = [*COURSE_KEY, "component_id"]
    totals = labelled.groupBy(*component_key).agg(
        F.count("*").alias("component_groups"),
        F.sum("persons").alias("component_persons"),
    )
    return lookup_join(labelled, totals, component_key).select(
        *GROUP_KEY, "component_id", "component_groups", "component_persons"
    )


def compute_relief_distances(placed_persons: DataFrame, sizes: DataFrame) -> DataFrame:
    """Compute the length of the shortest chain of moves that frees a seat in each overfull group.

    ``dst`` is the available group with the lowest id at that ``chain_length``. Both are null if no
    available group is reachable.
    """
    preference_edges = (
        placed_persons.select(
            *COURSE_KEY,
            F.col("group_id").alias("src"),
            F.explode(F.array(*PREFERENCE_COLUMNS)).alias("dst"),
        )
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )
    # Unlisted groups have no outgoing edges, so edges into them do not need to be filtered out.
    unavailable_groups = sizes.filter(~is_available()).withColumnRenamed(
        "group_id", "src"
    )
    edges = lookup_join(
        preference_edges, unavailable_groups, SRC_KEY, "left_semi"
    ).withColumn("length", F.lit(1))
    paths = find_nearest_targets(
        edges, sizes.filter(is_available()).withColumn("distance", F.lit(0))
    )
    return (
        sizes.filter(is_overfull())
        .join(paths, GROUP_KEY, "left")
        .select(
            *GROUP_KEY,
            excess().alias("excess"),
            F.col("distance").cast("int").alias("chain_length"),
            F.col("target").alias("dst"),
        )
    )
