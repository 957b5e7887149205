"""Expressions over the three preference columns ``pref_1``, ``pref_2`` and ``pref_3``."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

RANKS = (1, 2, 3)
FALLBACK_RANKS = (2, 3)
PREFERENCE_COLUMNS = ["pref_1", "pref_2", "pref_3"]
ORDINALS = {1: "first", 2: "second", 3: "third"}


def preference(rank: int) -> Column:
    """Return the preference column for ``rank``."""
    return F.col(f"pref_{rank}")


def preference_rank(group: Column) -> Column:
    """Return the best rank of ``group`` in a person's preferences, or null if it is absent."""
    return F.coalesce(*(F.when(preference(rank) == group, rank) for rank in RANKS))


def explode_preferences(
    rank_col: str, group_col: str, ranks: Sequence[int] = RANKS
) -> Column:
    """Explode preferences into one ``(rank, group)`` row per rank, including null groups."""
    entries = (
        F.struct(F.lit(rank).alias("rank"), preference(rank).alias("id"))
        for rank in ranks
    )
    return F.inline(F.array(*entries)).alias(rank_col, group_col)


def explode_fallbacks() -> Column:
    """Explode the second and third choices into one row per distinct group."""
    return F.explode(F.array_distinct(F.array(*map(preference, FALLBACK_RANKS))))


def count_preferences_met() -> list[Column]:
    """Count the rows whose ``group_id`` matches each preference, as ``first_met`` to ``third_met``.

    Groups are compared, not ranks, so a duplicate preference counts at each of its ranks.
    """
    return [
        F.count_if(F.col("group_id") == preference(rank)).alias(f"{ordinal}_met")
        for rank, ordinal in ORDINALS.items()
    ]
