"""Partition a corpus into contiguous shards, minimizing the size of the largest shard.

Groups are never split or reordered. The minimum capacity is found by binary search with a greedy
feasibility check. The check needs only the group boundaries near its split points, so the search
starts with evenly spaced boundaries and fetches finer ones around those points until it proves that
a capacity one byte smaller is infeasible. The result is the exact optimum at any scale.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankseat.llm.ordering import with_prefix_sums
from rankseat.plans.rows import union_all
from rankseat.plans.scratch import materialize

# Exclusive prefix sums at a boundary between two groups.
_BOUNDARY_COLUMNS = ["groups_before", "size_before", "rows_before"]
_FANOUT = 16


def assign_minimax_shards(
    items_df: DataFrame, num_shards: int, probe_rows: int = 32_768
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, numbered consecutively from 0.

    ``items_df`` has ``id``, a positive ``size``, a non-null ``group`` and a pass-through
    ``payload`` of any type. Groups are ordered by their minimum id and rows within a group by id;
    null ids sort first and ties are broken by group and payload. Duplicate rows each get a slot.
    Shards are empty only if there are fewer groups than shards. Each search iteration fetches about
    ``probe_rows`` boundaries.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    items_df = materialize(items_df.select("id", "size", "group", "payload"))
    groups_df = items_df.groupBy("group").agg(
        F.min("id").alias("first"), F.sum("size").alias("total")
    )
    groups_df = materialize(groups_df)

    # Prepend a header row to each group so that a single pass numbers both groups and rows.
    is_header = F.col("total").isNotNull()
    increments = is_header.cast("int"), F.col("total"), (~is_header).cast("int")
    combined_df = union_all(
        [groups_df, items_df.join(groups_df.drop("total"), "group")]
    )
    sort_keys = ["first", "group", ~is_header, "id", "payload"]
    combined_df = with_prefix_sums(
        combined_df, sort_keys, dict(zip(_BOUNDARY_COLUMNS, increments))
    )
    totals = combined_df.agg(
        *(F.coalesce(F.sum(col), F.lit(0)) for col in increments)
    ).first()

    fetch = partial(
        _fetch_boundaries, combined_df.filter(is_header).select(*_BOUNDARY_COLUMNS)
    )
    shard_starts = plan_shard_boundaries(
        fetch, np.array(totals), num_shards, probe_rows
    )[:, 2].tolist()
    row_index = F.col("rows_before")
    return (
        combined_df.filter(~is_header)
        .withColumn("shard", _lookup_shard(row_index, shard_starts, 0, num_shards))
        .withColumn("slot", row_index - F.lit(shard_starts)[F.col("shard")])
        .select(*items_df.columns, "shard", "slot")
    )


def plan_shard_boundaries(
    fetch: Callable[[np.ndarray], np.ndarray],
    end_boundary: np.ndarray,
    num_shards: int,
    probe_rows: int,
) -> np.ndarray:
    """Return the start boundary of each shard.

    A boundary's first two fields are the count and total size of the preceding groups.
    ``end_boundary`` follows the last group, and ``fetch`` looks up other boundaries by group count.
    """
    sampled = np.unique([np.zeros_like(end_boundary), end_boundary], axis=0)
    gaps, capacity = np.arange(len(sampled) - 1), 0
    probe_radius = min(num_shards, probe_rows // (2 * _FANOUT * num_shards))
    while len(gaps):
        probes_per_gap = max(_FANOUT, probe_rows // len(gaps))
        probes = np.linspace(
            sampled[gaps, 0], sampled[gaps + 1, 0], probes_per_gap, endpoint=False
        )
        sampled = np.unique(
            np.vstack([sampled, fetch(np.unique(probes.astype(np.int64)))]), axis=0
        )
        offsets = sampled[:, 1].tolist()
        capacity = find_min_capacity(offsets, num_shards)

        # A failed greedy pass proves infeasibility only if no unsampled boundary could extend it.
        shard_ends = np.array(_greedy_boundaries(offsets, capacity - 1, num_shards))
        has_unsampled = np.diff(sampled[:, 0]) > 1
        if not has_unsampled[shard_ends].any():
            break
        nearby_gaps = np.unique(
            shard_ends[:, None] + np.arange(-probe_radius, probe_radius + 1)
        )
        gaps = np.intersect1d(nearby_gaps, np.flatnonzero(has_unsampled))
    return sampled[_balanced_boundaries(sampled[:, 1].tolist(), capacity, num_shards)]


def find_min_capacity(offsets: list[int], num_shards: int) -> int:
    """Return the minimum feasible capacity for ``num_shards``, splitting only at ``offsets``."""

    def is_feasible(capacity: int) -> bool:
        return _greedy_boundaries(offsets, capacity, num_shards)[-1] == len(offsets) - 1

    return bisect_left(range(offsets[-1] + 1), True, key=is_feasible)


def _greedy_boundaries(offsets: list[int], capacity: int, num_shards: int) -> list[int]:
    """Return each shard's end index when shards are filled greedily up to ``capacity``."""
    splits = accumulate(
        range(num_shards),
        lambda start, _: _furthest_boundary(offsets, start, capacity),
        initial=0,
    )
    return list(splits)[1:]


def _furthest_boundary(offsets: list[int], start: int, capacity: int) -> int:
    return bisect_right(offsets, offsets[start] + capacity) - 1


def _balanced_boundaries(
    offsets: list[int], capacity: int, num_shards: int
) -> list[int]:
    """Return each shard's start index. Greedy splits would leave all slack in the last shards, so
    pick the split point closest to an even share that keeps every shard within ``capacity``.
    """
    last_index = len(offsets) - 1
    reverse_offsets = [offsets[-1] - offset for offset in reversed(offsets)]
    min_starts = [
        last_index - split
        for split in _greedy_boundaries(reverse_offsets, capacity, num_shards)
    ]
    starts = [0]
    for remaining_shards in range(num_shards - 1, 0, -1):
        start = starts[-1]
        target = offsets[start] + (offsets[-1] - offsets[start]) // (
            remaining_shards + 1
        )
        upper_index = bisect_left(offsets, target)
        nearest = min(
            upper_index, max(upper_index - 1, 0), key=lambda i: abs(offsets[i] - target)
        )
        nonempty_split = max(min(nearest, last_index - remaining_shards), start + 1)
        feasible_split = max(nonempty_split, min_starts[remaining_shards - 1])
        starts.append(min(feasible_split, _furthest_boundary(offsets, start, capacity)))
    return starts


def _fetch_boundaries(boundaries: DataFrame, numbers: np.ndarray) -> np.ndarray:
    keys_df = boundaries.sparkSession.createDataFrame(
        pa.table({_BOUNDARY_COLUMNS[0]: numbers})
    )
    return np.column_stack(
        boundaries.join(F.broadcast(keys_df), _BOUNDARY_COLUMNS[0]).toArrow().columns
    )


def _lookup_shard(
    row_index: Column, shard_starts: list[int], low: int, high: int
) -> Column:
    """Build an expression that binary searches for the row's shard in ``[low, high)``."""
    if high - low == 1:
        return F.lit(low)
    mid = (low + high) // 2
    left = F.when(
        row_index < shard_starts[mid], _lookup_shard(row_index, shard_starts, low, mid)
    )
    return left.otherwise(_lookup_shard(row_index, shard_starts, mid, high))
