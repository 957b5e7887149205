"""Forecast first-choice demand per group from its time slot.

Each word in a slot, such as a weekday or start time, has a demand multiplier (``pull``): the mean
ratio of its groups' historical demand to an even split. A group's multiplier is the product over
its words, and a course's applicants are allocated to groups in proportion to their multipliers.
The model is a table with one row per word.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankseat.functions.text import extract_time_slot
from rankseat.keys import COURSE_KEY, GROUP_KEY
from rankseat.operators.occupancy import group_sizes, seed_placements
from rankseat.plans.scratch import materialize
from rankseat.plans.skew import lookup_join

# Smoothing pseudo-count of average-demand groups, which keeps multipliers of rare words near 1.
PRIOR_GROUPS = 5

# Decimal sums do not depend on row order, which keeps the forecast deterministic.
_DECIMAL_TYPE = "decimal(28, 12)"
_MAX_LOG_PULL = 10


def train_demand_model(persons: DataFrame, groups: DataFrame) -> DataFrame:
    """Estimate the demand multiplier (``pull``) of each ``word`` in the groups' time slots."""
    sizes = materialize(group_sizes(seed_placements(persons), groups))
    mean_sizes = (
        sizes.groupBy(*COURSE_KEY)
        .agg(F.avg("members").alias("even"))
        .filter(F.col("even") > 0)
    )
    ratio_sum = F.sum((F.col("members") / F.col("even")).cast(_DECIMAL_TYPE)).cast(
        "double"
    )
    return (
        _explode_slot_words(lookup_join(sizes, mean_sizes, COURSE_KEY, "inner"))
        .dropna(subset="word")
        .groupBy("word")
        .agg(((ratio_sum + PRIOR_GROUPS) / (F.count("*") + PRIOR_GROUPS)).alias("pull"))
    )


def forecast_demand(
    model: DataFrame, groups: DataFrame, applicants: DataFrame
) -> DataFrame:
    """Return each group's ``predicted`` first choices from its course's ``applicants`` count.

    ``baseline`` is an even split across groups. Out-of-vocabulary words have no effect.
    """
    log_multiplier = F.sum(F.log(F.coalesce("pull", F.lit(1))).cast(_DECIMAL_TYPE))
    clipped = F.least(
        F.greatest(log_multiplier, F.lit(-_MAX_LOG_PULL)), F.lit(_MAX_LOG_PULL)
    )
    multipliers = materialize(
        lookup_join(_explode_slot_words(groups), model, ["word"])
        .groupBy(*GROUP_KEY)
        .agg(F.exp(clipped).cast(_DECIMAL_TYPE).alias("pull"))
    )
    course_totals = (
        multipliers.groupBy(*COURSE_KEY)
        .agg(F.sum("pull").cast("double").alias("total"), F.count("*").alias("groups"))
        .join(applicants, COURSE_KEY)
    )
    return lookup_join(multipliers, course_totals, COURSE_KEY, "inner").select(
        *GROUP_KEY,
        (F.col("applicants") / F.col("groups")).alias("baseline"),
        (F.col("applicants") * F.col("pull").cast("double") / F.col("total")).alias(
            "predicted"
        ),
    )


def _explode_slot_words(groups: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(
        extract_time_slot(F.col("group_name")), F.lit(r"(?U)(\S+)")
    )
    return groups.withColumn("word", F.explode_outer(F.array_distinct(words)))
