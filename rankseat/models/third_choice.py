"""Suggest a third choice given a person's first two choices.

People tend to fall back on a group near their first choice in the timetable, or on a popular one.
Each *rule* generates one such candidate, and the model stores its hit rate for each *gap* between
the first and second choice. The applicable rule with the highest hit rate gives the suggestion.
Using timetable positions instead of ids lets the model generalize to unseen courses.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankseat.keys import COURSE_KEY, PERSON_KEY
from rankseat.operators.occupancy import group_sizes, seed_placements
from rankseat.plans.rows import last_per_key
from rankseat.plans.scratch import materialize
from rankseat.plans.skew import has_hot_key, lookup_join, number_rows

# A rule is one of these offsets from the first choice's position, or POPULARITY_RULE.
OFFSETS = (-3, -2, -1, 1, 2, 3)
POPULARITY_RULE = 0
# Gaps wider than the largest offset share a single bucket.
FAR_GAP = max(OFFSETS) + 1

_CHOICE_PAIR_KEY = [*COURSE_KEY, "pref_1", "pref_2"]
_RULE_KEY = ["gap", "rule"]


def train_suggestion_model(persons: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute the ``hit_rate`` per ``gap`` and ``rule`` from persons with three valid choices."""
    ranked_groups = _rank_groups(persons, groups)
    labels = _with_actual_choice(persons, ranked_groups).dropna(subset="actual")
    labels = materialize(
        labels.groupBy(*_CHOICE_PAIR_KEY, F.col("actual").alias("suggested")).count()
    )
    pairs = labels.groupBy(*_CHOICE_PAIR_KEY).agg(F.sum("count").alias("trials"))
    hits = F.sum(F.coalesce("count", F.lit(0)))
    return (
        _generate_suggestions(pairs, ranked_groups)
        .join(labels, [*_CHOICE_PAIR_KEY, "suggested"], "left")
        .groupBy(*_RULE_KEY)
        .agg((hits / (F.sum("trials") + 2)).alias("hit_rate"))
    )


def suggest_third_choice(
    model: DataFrame, persons: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return a ``suggested`` group per person whose first two choices are distinct listed groups.

    Persons with no other ``options`` are omitted. ``actual`` is the person's own third choice, if
    valid. It is included for evaluation only and does not affect the suggestion.
    """
    ranked_groups = _rank_groups(persons, groups)
    candidates = _generate_suggestions(
        persons.select(*_CHOICE_PAIR_KEY).distinct(), ranked_groups
    )
    # Safe to broadcast: the model has at most one row per gap and rule, a few dozen in total.
    scored = candidates.join(F.broadcast(model), _RULE_KEY, "left")
    best = last_per_key(scored, _CHOICE_PAIR_KEY, ["hit_rate", "rule"])
    suggestions = lookup_join(
        _with_actual_choice(persons, ranked_groups), best, _CHOICE_PAIR_KEY, "inner"
    )
    return suggestions.select(*PERSON_KEY, "options", "actual", "suggested")


def _rank_groups(persons: DataFrame, groups: DataFrame) -> DataFrame:
    """Rank each course's groups by id (``position``) and by first-choice count (``standing``)."""
    is_skewed = has_hot_key(groups, COURSE_KEY)
    sizes = group_sizes(
        seed_placements(persons), groups.select(*COURSE_KEY, "group_id")
    )
    sizes = number_rows(sizes, COURSE_KEY, ["group_id"], "position", split=is_skewed)
    sizes = number_rows(
        sizes, COURSE_KEY, [F.desc("members"), "group_id"], "standing", split=is_skewed
    )
    return materialize(sizes)


def _with_position(
    df: DataFrame, ranked_groups: DataFrame, rank: int, how: str
) -> DataFrame:
    pref_col = F.col("group_id").alias(f"pref_{rank}")
    positions = ranked_groups.select(
        *COURSE_KEY, pref_col, F.col("position").alias(f"position_{rank}")
    )
    return lookup_join(df, positions, [*COURSE_KEY, f"pref_{rank}"], how)


def _with_actual_choice(persons: DataFrame, ranked_groups: DataFrame) -> DataFrame:
    is_valid = F.col("position_3").isNotNull() & _is_unchosen_group(F.col("pref_3"))
    joined = _with_position(persons, ranked_groups, 3, "left")
    return joined.withColumn("actual", F.when(is_valid, F.col("pref_3")))


def _generate_suggestions(pairs: DataFrame, ranked_groups: DataFrame) -> DataFrame:
    """Generate one ``suggested`` group per choice pair and applicable rule."""
    # After excluding two choices, the most popular remaining group is always in the top three.
    top_three = F.collect_list(
        F.when(F.col("standing") <= 3, F.struct("standing", "group_id"))
    )
    course_stats = ranked_groups.groupBy(*COURSE_KEY).agg(
        (F.count("*") - 2).alias("options"),
        F.sort_array(top_three)["group_id"].alias("favourites"),
    )
    pairs = lookup_join(
        pairs.filter(F.col("pref_1") != F.col("pref_2")),
        course_stats,
        COURSE_KEY,
        "inner",
    )
    for rank in (1, 2):
        pairs = _with_position(pairs, ranked_groups, rank, "inner")

    gap = F.col("position_2") - F.col("position_1")
    candidates = (
        pairs.withColumn("gap", F.when(F.abs(gap) < FAR_GAP, gap).otherwise(FAR_GAP))
        .withColumn("favourite", F.get(F.filter("favourites", _is_unchosen_group), 0))
        .withColumn("rule", F.explode(F.lit([*OFFSETS, POPULARITY_RULE])))
        .withColumn("position", F.col("position_1") + F.col("rule"))
    )
    suggested = F.when(F.col("rule") == POPULARITY_RULE, F.col("favourite")).otherwise(
        F.col("group_id")
    )
    return (
        lookup_join(
            candidates,
            ranked_groups.select(*COURSE_KEY, "position", "group_id"),
            [*COURSE_KEY, "position"],
        )
        .withColumn("suggested", suggested)
        .filter(_is_unchosen_group(F.col("suggested")))
        .drop(
            "favourites",
            "favourite",
            "group_id",
            "position",
            "position_1",
            "position_2",
        )
    )


def _is_unchosen_group(group: Column) -> Column:
    return (group != F.col("pref_1")) & (group != F.col("pref_2"))
