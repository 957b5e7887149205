"""Estimate each group's appeal by fitting a Plackett-Luce model to the rankings.

A ranking is a sequence of draws without replacement from the *pool* of groups not yet ranked, with
probability proportional to appeal. A Gamma(2, 1) prior makes the optimum unique, with mean 1.

Each iteration multiplies every appeal by a power of its win/loss ratio, with outcomes weighted by
how unlikely they are (Newman, "Efficient Computation of Rankings from Pairwise Comparisons", 2023).
The exponent is a Barzilai-Borwein step size, chosen per course. Typical courses converge in about
five iterations.
"""

from collections.abc import Iterable
from itertools import accumulate
from operator import sub

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankseat.keys import COURSE_KEY, GROUP_KEY
from rankseat.operators.demand import (
    CHOICES,
    aggregate_preference_lists,
    usable_choices,
    with_choices,
)
from rankseat.plans.per_course import solve_per_course
from rankseat.plans.rows import union_all
from rankseat.plans.scratch import IterationCheckpoint, materialize
from rankseat.plans.skew import lookup_join

# A course has converged when |wins - losses| <= TOLERANCE * max(appeal, SMALL_APPEAL) for every
# group. Each appeal is then within roughly the same distance of its optimum.
TOLERANCE = 1e-3
SMALL_APPEAL = 0.1
MAX_PASSES = 1_000
_NOT_CONVERGED_MESSAGE = f"Some appeals had not settled after {MAX_PASSES} passes."

INITIAL_STEP_SIZE = 0.8
MIN_STEP_SIZE = 0.5

# Pool weights are computed by subtraction. When a few groups dominate the rankings, floating point
# would suffer catastrophic cancellation, so distributed sums use exact decimals.
_WEIGHT_TYPE = "decimal(35, 26)"
_ODDS_TYPE = "decimal(36, 9)"


def fit_group_appeal(persons: DataFrame, groups: DataFrame) -> DataFrame:
    """Return every group with its number of ``mentions`` in rankings and its fitted ``appeal``.

    The job fails if the fit does not converge.
    """
    return solve_per_course(
        materialize(aggregate_preference_lists(persons)),
        groups.select(*GROUP_KEY),
        "group_id bigint, mentions bigint, appeal double",
        in_task=_fit_local,
        across_tasks=_fit_distributed,
    )


def _fit_local(lists: list[tuple], groups: list[tuple]) -> Iterable[tuple]:
    n_groups = len(groups)
    if not lists or not groups:
        return [(group, 0, 1.0) for (group,) in groups]
    group_index = {group: n for n, (group,) in enumerate(groups)}
    rankings = (
        [group_index[g] for g in dict.fromkeys(prefs) if g in group_index]
        for *prefs, _ in lists
    )
    choices = np.array(
        [ranking + [n_groups] * (len(CHOICES) - len(ranking)) for ranking in rankings]
    )
    person_counts = np.array([row[-1:] for row in lists]) * (choices < n_groups)
    # The last remaining group is drawn with probability 1, so that draw is uninformative.
    draw_counts = person_counts * (np.arange(len(CHOICES)) < n_groups - 1)

    appeal = np.ones(n_groups)
    step = np.zeros(n_groups)
    direction = np.zeros(n_groups)
    for _ in range(MAX_PASSES):
        wins, losses = _compute_wins_and_losses(appeal, choices, draw_counts)
        if (abs(wins - losses) <= TOLERANCE * np.maximum(appeal, SMALL_APPEAL)).all():
            break
        delta = direction - np.log(wins / losses)
        direction = np.log(wins / losses)
        weighted_delta = (wins + losses) * delta
        step_size = (
            weighted_delta @ step / (weighted_delta @ delta)
            if step.any() and delta.any()
            else INITIAL_STEP_SIZE
        )
        max_step_size = max(1, 1 / abs(direction).max())
        step = direction * min(max(step_size, MIN_STEP_SIZE), max_step_size)
        appeal *= np.exp(step)
        appeal /= appeal.mean()
    else:
        raise ArithmeticError(_NOT_CONVERGED_MESSAGE)
    mentions = np.bincount(choices.ravel(), person_counts.ravel(), n_groups).astype(
        np.int64
    )
    return zip(group_index, mentions.tolist(), appeal.tolist())


def _compute_wins_and_losses(
    appeal: np.ndarray, choices: np.ndarray, draw_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each group's weighted wins and losses, including the prior.

    ``choices`` has one row of group indices per ranking, and ``draw_counts`` holds the frequency of
    each draw. To stay precise for very small pools, ``pool_after`` sums the remaining top groups
    directly and uses subtraction only for the other groups.
    """

    def sum_by_group(values: np.ndarray) -> np.ndarray:
        return np.bincount(choices.ravel(), values.ravel(), len(appeal) + 1)[:-1]

    top_groups = np.argsort(appeal)[-len(CHOICES) :]
    tail_appeal = np.append(appeal, 0)
    tail_appeal[top_groups] = 0
    top_in_pool = np.cumsum(choices[:, :, None] == top_groups, axis=1) == 0
    pool_after = top_in_pool @ appeal[top_groups] + (
        tail_appeal.sum() - tail_appeal[choices].cumsum(axis=1)
    )
    pool_before = pool_after + np.append(appeal, 1)[choices]
    odds = draw_counts / pool_before
    loss_odds = odds.sum() - sum_by_group(odds[:, ::-1].cumsum(axis=1)[:, ::-1])
    loss_odds[top_groups] = odds.ravel() @ top_in_pool.reshape(odds.size, -1)
    return 1 + sum_by_group(odds * pool_after), appeal * (1 + loss_odds)


def _fit_distributed(lists: DataFrame, groups: DataFrame) -> DataFrame:
    lists = with_choices(lists, groups).withColumn("ranking", usable_choices())
    choice_cols = (
        F.get("ranking", index).alias(choice) for index, choice in enumerate(CHOICES)
    )
    rankings = materialize(lists.select(*COURSE_KEY, *choice_cols, "persons"))

    null_history = dict.fromkeys(
        ["last_step", "last_direction"], F.lit(None).cast("double")
    )
    active = groups.withColumn("weight", F.lit(1).cast(_WEIGHT_TYPE)).withColumns(
        null_history
    )
    checkpoint = IterationCheckpoint(groups.sparkSession)
    converged = []
    for _ in range(MAX_PASSES):
        state = materialize(
            _update_weights(checkpoint.save(_aggregate_draws(rankings, active)))
        )
        converged.append(state.filter("settled"))
        active = state.filter(~F.col("settled"))
        if active.isEmpty():
            break
    else:
        raise ArithmeticError(_NOT_CONVERGED_MESSAGE)
    return union_all(converged)


def _aggregate_draws(rankings: DataFrame, state: DataFrame) -> DataFrame:
    """Aggregate draw statistics per group under the current weights.

    A group loses every draw in its course except those it wins and those that follow in the same
    ranking. Counting only these exceptions (``spared``) requires just three rows per ranking.
    """
    totals = state.groupBy(*COURSE_KEY).agg(
        F.sum("weight").cast(_WEIGHT_TYPE).alias("total")
    )
    weighted = lookup_join(rankings, totals, COURSE_KEY, "inner")
    for choice in CHOICES:
        lookup_cols = F.col("group_id").alias(choice), F.col("weight").alias(
            f"weight_of_{choice}"
        )
        weighted = lookup_join(
            weighted, state.select(*COURSE_KEY, *lookup_cols), [*COURSE_KEY, choice]
        )

    remaining = accumulate(
        (F.col(f"weight_of_{c}") for c in CHOICES), sub, initial=F.col("total")
    )
    weighted = weighted.withColumn(
        "pool", F.array(*(weight.cast("double") for weight in remaining))
    )
    pool = F.col("pool")
    person_count = F.col("persons")
    odds = [
        F.when(pool[n + 1] > 0, person_count * pool[0] / pool[n])
        .otherwise(0)
        .cast(_ODDS_TYPE)
        for n in range(len(CHOICES))
    ]
    draws = (
        F.struct(
            F.col(choice).alias("group_id"),
            person_count.alias("mentions"),
            F.try_divide(person_count * pool[n + 1], pool[n]).alias("wins"),
            odds[n].alias("drawn"),
            sum(odds[n + 1 :], odds[n]).cast(_ODDS_TYPE).alias("spared"),
        )
        for n, choice in enumerate(CHOICES)
    )
    measures = ["mentions", "wins", "drawn", "spared"]
    draw_stats = (
        weighted.select(*COURSE_KEY, F.inline(F.array(*draws)))
        .groupBy(*GROUP_KEY)
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
    )
    history = state.select(*GROUP_KEY, "weight", "last_step", "last_direction")
    return history.join(draw_stats, GROUP_KEY, "left").fillna(0, measures)


def _update_weights(draw_stats: DataFrame) -> DataFrame:
    """Compute the current ``appeal``, course convergence flag ``settled`` and next ``weight``."""
    course_totals = draw_stats.groupBy(*COURSE_KEY).agg(
        F.count("*").alias("groups"),
        F.sum("weight").cast("double").alias("total"),
        F.sum("drawn").cast(_ODDS_TYPE).alias("all_drawn"),
    )
    appeal = F.col("appeal")
    direction = F.col("direction")
    lost_draws = (F.col("all_drawn") - F.col("spared").cast(_ODDS_TYPE)).cast("double")
    wins = 1 + F.col("wins")
    losses = appeal * (1 + lost_draws / F.col("groups"))
    group_state = (
        lookup_join(draw_stats, course_totals, COURSE_KEY)
        .withColumn(
            "appeal", F.col("weight").cast("double") * F.col("groups") / F.col("total")
        )
        .withColumn("direction", F.log(wins / losses))
    )

    delta = F.col("last_direction") - direction
    step_size = F.try_divide(
        F.sum((wins + losses) * delta * F.col("last_step")),
        F.sum((wins + losses) * delta * delta),
    )
    max_step_size = F.greatest(
        F.lit(1), F.try_divide(F.lit(1), F.max(F.abs(direction)))
    )
    step_size = F.greatest(
        F.coalesce(step_size, F.lit(INITIAL_STEP_SIZE)), F.lit(MIN_STEP_SIZE)
    )
    is_converged = F.abs(wins - losses) <= TOLERANCE * F.greatest(
        appeal, F.lit(SMALL_APPEAL)
    )
    course_state = group_state.groupBy(*COURSE_KEY).agg(
        F.least(step_size, max_step_size).alias("length"),
        F.bool_and(is_converged).alias("settled"),
    )
    step = F.col("length") * direction
    return lookup_join(group_state, course_state, COURSE_KEY).select(
        *GROUP_KEY,
        "mentions",
        appeal,
        "settled",
        (appeal * F.exp(step)).cast(_WEIGHT_TYPE).alias("weight"),
        step.alias("last_step"),
        direction.alias("last_direction"),
    )
