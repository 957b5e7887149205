"""Iterative graph algorithms, used for example on each course's group graph.

Graphs that fit in a single task are solved in memory with NumPy. Larger graphs use iterative joins,
which give the same result.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankseat.keys import COURSE_KEY, DST_KEY, GROUP_KEY, SRC_KEY
from rankseat.plans.iteration import iterate_until_converged
from rankseat.plans.rows import first_per_key, union_all
from rankseat.plans.scratch import materialize
from rankseat.plans.skew import lookup_join
from rankseat.plans.small_graphs import (
    Graph,
    fits_in_single_task,
    merge_components,
    solve_graphs,
)

_UNREACHED = np.iinfo(np.int64).max


def find_nearest_targets(arcs: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the shortest path from each group to a set of target groups using Bellman-Ford.

    ``arcs`` has columns ``src``, ``dst`` and ``length`` and must have no negative cycles. The
    ``distance`` in ``targets`` is the added cost of ending there. Returns the groups that can reach
    a target, with their ``distance`` and nearest ``target``, breaking ties by the lowest id. Each
    iteration relaxes only the arcs into groups that the previous iteration improved.
    """
    sink_arcs = targets.selectExpr(*COURSE_KEY, "group_id AS src", "distance AS length")
    arcs = materialize(
        union_all(
            [arcs.select(*SRC_KEY, "dst", F.col("length").cast("bigint")), sink_arcs]
        )
    )
    if fits_in_single_task(arcs):
        paths = solve_graphs(
            arcs, "distance bigint, target bigint", _find_nearest_local
        )
        return paths.filter(F.col("distance") < _UNREACHED)

    def relax(best_paths: DataFrame) -> DataFrame:
        frontier = best_paths.filter("changed").withColumnRenamed("group_id", "dst")
        new_paths = lookup_join(arcs, frontier, DST_KEY, "inner").select(
            *COURSE_KEY,
            F.col("src").alias("group_id"),
            (F.col("length") + F.col("distance")).alias("distance"),
            "target",
            "changed",
        )
        candidates = best_paths.withColumn("changed", F.lit(False)).unionByName(
            new_paths
        )
        return first_per_key(candidates, GROUP_KEY, ["distance", "target", "changed"])

    initial_paths = arcs.filter(F.col("dst").isNull()).select(
        *COURSE_KEY,
        F.col("src").alias("group_id"),
        F.col("length").alias("distance"),
        F.col("src").alias("target"),
        F.lit(True).alias("changed"),
    )
    return iterate_until_converged(initial_paths, relax)


def find_group_components(edges: DataFrame) -> DataFrame:
    """Find the ``connected_components`` of each course's group graph."""
    arcs = materialize(
        edges.selectExpr(*COURSE_KEY, "high AS src", "low AS dst").distinct()
    )
    if not fits_in_single_task(arcs):
        return connected_components(
            arcs.toDF(*COURSE_KEY, "high", "low"), "group_id", COURSE_KEY
        )
    components = solve_graphs(arcs, "component_id bigint", _find_components_local)
    return components.filter(F.col("component_id") < F.col("group_id"))


def connected_components(
    edges: DataFrame, node_column: str, graph_key: Sequence[str] = ()
) -> DataFrame:
    """Label nodes with ``component_id``, the lowest node in their component, which is itself omitted.

    ``edges`` has node columns ``high`` and ``low``, with ``high > low``. Each value of ``graph_key``
    identifies a separate graph. Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which shorten paths geometrically and
    never increase the edge count.
    """
    high = F.col("high")
    low = F.col("low")
    lowest = F.col("lowest")

    def with_lowest_neighbour(df: DataFrame, endpoint: str) -> DataFrame:
        neighbours = df.groupBy(*graph_key, high.alias(endpoint)).agg(
            F.min(low).alias("lowest")
        )
        return lookup_join(df, neighbours, [*graph_key, endpoint])

    def deduplicate_edges(df: DataFrame) -> DataFrame:
        return df.groupBy(*graph_key, "high", "low").agg(
            F.bool_or("changed").alias("changed")
        )

    def shorten_paths(df: DataFrame) -> DataFrame:
        large_stars = with_lowest_neighbour(df, "low").select(
            *graph_key,
            high,
            F.coalesce(lowest, low).alias("low"),
            lowest.isNotNull().alias("changed"),
        )
        small_stars = with_lowest_neighbour(
            deduplicate_edges(large_stars), "high"
        ).select(
            *graph_key,
            F.when(low == lowest, high).otherwise(low).alias("high"),
            lowest.alias("low"),
            (F.col("changed") | (low != lowest)).alias("changed"),
        )
        return deduplicate_edges(small_stars)

    stars = iterate_until_converged(materialize(edges.distinct()), shorten_paths)
    return stars.select(*graph_key, high.alias(node_column), low.alias("component_id"))


def _find_nearest_local(graph: Graph) -> list[np.ndarray]:
    def relax_until_converged(
        values: np.ndarray, arcs: np.ndarray, lengths: np.ndarray
    ) -> None:
        src = graph.src[arcs]
        dst = graph.dst[arcs]
        improved = values < _UNREACHED
        while len(active_arcs := np.flatnonzero(improved[dst])):
            previous = values.copy()
            np.minimum.at(
                values,
                src[active_arcs],
                lengths[active_arcs] + previous[dst[active_arcs]],
            )
            improved = values < previous

    lengths = graph.arcs["length"].to_numpy()
    distances, targets = np.full((2, graph.size + 1), _UNREACHED)
    distances[graph.size] = 0
    relax_until_converged(distances, np.arange(len(lengths)), lengths)

    dst_distances = distances[graph.dst]
    on_shortest_path = (dst_distances < _UNREACHED) & (
        distances[graph.src] == lengths + dst_distances
    )
    target_nodes = graph.src[on_shortest_path & (graph.dst == graph.size)]
    targets[target_nodes] = graph.group_ids[target_nodes]
    relax_until_converged(targets, on_shortest_path, np.zeros_like(lengths))
    return [distances[:-1], targets[:-1]]


def _find_components_local(graph: Graph) -> list[np.ndarray]:
    roots = np.arange(graph.size)
    merge_components(roots, graph.src, graph.dst)
    return [graph.group_ids[roots]]
