"""Run iterative algorithms on each course's graph within a single task, using NumPy arrays.

An arc is only a few integers, so a task can hold several times its usual row limit. Multiple
small graphs are solved together as one disjoint union.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankseat.keys import COURSE_KEY
from rankseat.plans.per_course import build_course_schema
from rankseat.plans.scratch import materialize
from rankseat.plans.skew import has_hot_key_in_counts

_ARCS_PER_ROW = 8


class Graph(NamedTuple):
    """A graph with nodes indexed by course and group id. A null ``dst`` maps to node ``size``."""

    group_ids: np.ndarray
    src: np.ndarray
    dst: np.ndarray
    arcs: pa.RecordBatch

    @property
    def size(self) -> int:
        return len(self.group_ids)


def fits_in_single_task(arcs: DataFrame) -> bool:
    """Return whether every course's graph is small enough for ``solve_graphs``."""
    equivalent_rows = (F.count("*") / _ARCS_PER_ROW).alias("rows")
    return not has_hot_key_in_counts(
        arcs.groupBy(*COURSE_KEY).agg(equivalent_rows), "rows"
    )


def solve_graphs(
    arcs: DataFrame, output_ddl: str, solve_fn: Callable[[Graph], list[np.ndarray]]
) -> DataFrame:
    """Return each ``src`` or ``dst`` group with the ``output_ddl`` columns from ``solve_fn``."""
    schema = build_course_schema(arcs, f"group_id bigint, {output_ddl}")

    def solve_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_course(batches):
            graph, row_indices = _build_graph(batch)
            values = [
                batch["course_id"].take(row_indices),
                graph.group_ids,
                *solve_fn(graph),
            ]
            yield pa.record_batch(values, schema.names)

    is_course_start = (
        F.row_number().over(Window.partitionBy(*COURSE_KEY).orderBy("src")) == 1
    )
    return materialize(
        arcs.withColumn("opens_course", is_course_start).mapInArrow(
            solve_partition, schema
        )
    )


def merge_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge linked components in place. ``roots`` maps each node to its component's lowest node."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def _rebatch_by_course(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        course_starts = np.flatnonzero(batch["opens_course"])
        if len(course_starts) and (buffer or course_starts[-1]):
            yield pa.concat_batches([*buffer, batch[: course_starts[-1]]])
            buffer, batch = [], batch[course_starts[-1] :]
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def _build_graph(arcs: pa.RecordBatch) -> tuple[Graph, np.ndarray]:
    """Return the graph and, for each node, the index of a row that references it."""
    rows_with_dst = np.flatnonzero(arcs["dst"].is_valid())
    row_indices = np.append(np.arange(len(arcs)), rows_with_dst)
    endpoints = np.append(arcs["src"], arcs["dst"].drop_null()).astype(np.int64)
    ids, endpoints = np.unique(endpoints, return_inverse=True)
    endpoints += np.cumsum(arcs["opens_course"])[row_indices] * len(ids)
    nodes, first_indices, endpoints = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    dst = np.full(len(arcs), len(nodes))
    dst[rows_with_dst] = endpoints[len(arcs) :]
    return (
        Graph(ids[nodes % len(ids)], endpoints[: len(arcs)], dst, arcs),
        row_indices[first_indices],
    )
