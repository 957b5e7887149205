"""Tests for shard planning against an exhaustive search for the optimal contiguous partition."""

import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from rankseat.llm.sharding import (
    assign_minimax_shards,
    plan_shard_boundaries,
    find_min_capacity,
)
from tests.llm.support import make_df
from tests.support.checks import force_large_data_paths


def optimal_max_shard_size(sizes, num_shards):
    """Compute the minimax shard size by dynamic programming over all split points."""
    best = prefix_sums = [0, *accumulate(sizes)]
    for _ in range(num_shards - 1):
        best = [
            min(max(best[i], total - prefix_sums[i]) for i in range(j + 1))
            for j, total in enumerate(prefix_sums)
        ]
    return best[-1]


def run_shard_planner(sizes, num_shards, probe_rows):
    """Return the planned shard sizes and the number of boundaries fetched."""
    boundaries = np.array([*enumerate(accumulate(sizes, initial=0))])
    fetched_indices = []

    def fetch_boundaries(indices):
        fetched_indices.extend(indices)
        return boundaries[indices]

    starts = plan_shard_boundaries(
        fetch_boundaries, boundaries[-1], num_shards, probe_rows
    )[:, 1]
    return np.diff(starts, append=sum(sizes)), len(fetched_indices)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.integers(1, 30) | st.integers(1, 3000), max_size=70), st.integers(1, 7)
)
def test_shard_plan_is_optimal(sizes, num_shards):
    shard_sizes, _ = run_shard_planner(sizes, num_shards, probe_rows=4)
    assert shard_sizes.max() == optimal_max_shard_size(sizes, num_shards)
    assert len(shard_sizes) == num_shards and np.count_nonzero(shard_sizes > 0) == min(
        num_shards, len(sizes)
    )


@pytest.mark.parametrize("giant", [0, 10**8])
def test_planner_fetches_small_fraction_of_boundaries(giant):
    sizes = np.random.default_rng(0).integers(16, 500, 400_000)
    sizes[123_456] += giant
    shard_sizes, num_fetched = run_shard_planner(sizes.tolist(), 10, probe_rows=2_000)
    assert shard_sizes.max() == find_min_capacity([0, *np.cumsum(sizes).tolist()], 10)
    assert num_fetched < 20_000 and shard_sizes.min() > 0


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


@pytest.mark.parametrize("hot_size", [1, 40])
def test_sharding_preserves_order_without_splitting_groups(spark, hot_size):
    sizes = np.random.default_rng(1).integers(1, 99, 300).tolist()
    rows = [
        (n, sizes[n], n // 2, n) if n % 3 else (n, hot_size, -1, n) for n in range(300)
    ]
    items = make_df(
        spark, rows, **dict.fromkeys(["id", "size", "group", "payload"], pa.int64())
    )
    with force_large_data_paths(spark):
        shards = group_by_shard(
            assign_minimax_shards(items, 6, probe_rows=20).collect()
        )

    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append(row)
    assert [row[:4] for shard in shards.values() for row in shard] == sum(
        groups.values(), []
    )
    assert sum(len({row.group for row in shard}) for shard in shards.values()) == len(
        groups
    )
    optimal_size = optimal_max_shard_size(
        [sum(row[1] for row in group) for group in groups.values()], 6
    )
    assert (
        max(sum(row.size for row in shard) for shard in shards.values()) == optimal_size
    )
    assert list(shards) == list(range(6))
