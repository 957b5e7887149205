"""Cross-course statistics aggregated by person, term and faculty."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankseat.functions.preferences import ORDINALS, preference_rank
from rankseat.keys import COURSE_KEY, PERSON_KEY
from rankseat.operators.courses import with_term_and_faculty

FILL_PERCENTILES = (10, 25, 50, 75, 90, 99)

# 2^15 HyperLogLog registers give a standard error below 0.6%.
_SKETCH_BITS = 15
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def summarize_person_outcomes(persons: DataFrame, placements: DataFrame) -> DataFrame:
    """Summarize each person's placement outcomes across courses.

    ``always_lost`` flags persons with multiple applications who never got their first choice.
    """
    rank = F.col("rank")
    # Partial aggregation barely reduces the row count, so shuffle only one count per outcome.
    counts = (
        _get_application_outcomes(persons, placements)
        .groupBy("person_id")
        .agg(
            *(
                F.count_if(rank == number).alias(ordinal)
                for number, ordinal in ORDINALS.items()
            ),
            F.count_if(rank.isNull()).alias("missed"),
        )
    )
    first, second, third = map(F.col, ORDINALS.values())
    ranked_count = first + second + third
    applications = ranked_count + F.col("missed")
    return counts.select(
        "person_id",
        applications.alias("applications"),
        first.alias("got_first"),
        (second + third).alias("got_fallback"),
        "missed",
        F.try_divide(first + 2 * second + 3 * third, ranked_count).alias("mean_rank"),
        ((applications > 1) & (first == 0)).alias("always_lost"),
    )


def satisfaction_rollup(
    persons: DataFrame, placements: DataFrame, courses: DataFrame
) -> DataFrame:
    """Count application outcomes per faculty and term, per term and overall."""
    rank, group_id = F.col("rank"), F.col("group_id")
    metric_conditions = {
        "applications": F.lit(True),
        **{f"got_{ordinal}": rank == number for number, ordinal in ORDINALS.items()},
        "outside": rank.isNull() & group_id.isNotNull(),
        "unplaced": group_id.isNull(),
    }
    course_counts = (
        _get_application_outcomes(persons, placements)
        .groupBy(*COURSE_KEY)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in metric_conditions.items()
            )
        )
    )
    totals = _roll_up(
        with_term_and_faculty(course_counts, courses),
        *(F.sum(name).alias(name) for name in metric_conditions),
    )
    return totals.withColumn("first_share", F.col("got_first") / F.col("applications"))


def approx_distinct_applicants(persons: DataFrame, courses: DataFrame) -> DataFrame:
    """Count applications and estimate distinct applicants per faculty and term, per term and overall.

    Each row is added to one HyperLogLog sketch. Subtotals merge the sketches instead of
    re-aggregating the rows.
    """
    sketches = (
        with_term_and_faculty(persons, courses)
        .groupBy("term", "faculty")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("person_id", _SKETCH_BITS).alias("ids"),
        )
    )
    return _roll_up(
        sketches,
        F.sum("rows").alias("applications"),
        F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("applicants"),
    )


def approx_fill_quantiles(sizes: DataFrame, courses: DataFrame) -> DataFrame:
    """Estimate percentiles of the group fill ratio (members / capacity) for each term."""
    fractions = [percentile / 100 for percentile in FILL_PERCENTILES]
    fill_quantiles = F.percentile_approx(
        F.try_divide("members", "capacity"), fractions, _QUANTILE_ACCURACY
    )
    fill_by_percentile = F.map_from_arrays(
        F.lit(list(FILL_PERCENTILES)), F.col("fills")
    )
    return (
        with_term_and_faculty(sizes, courses)
        .groupBy("term")
        .agg(F.count("*").alias("group_count"), fill_quantiles.alias("fills"))
        .select("*", F.explode(fill_by_percentile).alias("percentile", "fill"))
        .select("term", "percentile", "group_count", "fill")
    )


def _get_application_outcomes(persons: DataFrame, placements: DataFrame) -> DataFrame:
    """Return every person with their assigned ``group_id`` and its preference ``rank``, if any."""
    return persons.join(placements, PERSON_KEY, "left").withColumn(
        "rank", preference_rank(F.col("group_id"))
    )


def _roll_up(df: DataFrame, *aggregates: Column) -> DataFrame:
    level = F.get(
        F.lit(["faculty", "term", "total"]), F.grouping("term") + F.grouping("faculty")
    )
    totals = df.rollup("term", "faculty").agg(level.alias("level"), *aggregates)
    return totals.fillna("all", ["term", "faculty"]).select(
        "level", *totals.drop("level").columns
    )
