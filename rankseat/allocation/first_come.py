"""Process seat requests first come, first served, without exceeding capacity or moving others."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankseat.functions.preferences import PREFERENCE_COLUMNS
from rankseat.keys import COURSE_KEY, GROUP_KEY, PERSON_KEY
from rankseat.operators.occupancy import update_group_sizes
from rankseat.plans.graph import find_group_components
from rankseat.plans.per_course import (
    solve_in_tasks,
    solve_per_component,
    solve_per_course,
)
from rankseat.plans.scratch import (
    IterationCheckpoint,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from rankseat.plans.skew import lookup_join, number_rows, task_rows

_SEAT_SCHEMA = "person_id bigint, group_id bigint"
_FINAL_BATCH_ID = 0


def process_requests_in_order(requests: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return each requester's final ``group_id``, or null if they have no seat.

    Requests are processed in ``turn`` order. Each one releases the person's current seat
    (initially ``held``), then assigns their highest preference that has a free seat.
    """
    return solve_per_course(
        requests.select(*COURSE_KEY, "turn", "person_id", "held", *PREFERENCE_COLUMNS),
        sizes.select(*GROUP_KEY, "members", "capacity"),
        _SEAT_SCHEMA,
        in_task=_process_requests_in_task,
        across_tasks=_process_requests_by_component,
    )


def get_affected_groups(requests: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the groups in which any request could release or take a seat."""
    group_refs = requests.select(
        *COURSE_KEY, F.explode(F.array("held", *PREFERENCE_COLUMNS)).alias("group_id")
    )
    return groups.join(group_refs.distinct(), GROUP_KEY, "left_semi")


def partition_requests_by_component(
    requests: DataFrame, sizes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add a ``component_id`` that partitions requests and groups into independent components.

    All groups in ``sizes`` that a person holds or requests share a component. A person with no
    such group forms a singleton component, whose id may harmlessly collide with another.
    """
    group_refs = requests.select(
        *PERSON_KEY, F.explode(F.array("held", *PREFERENCE_COLUMNS)).alias("group_id")
    )
    group_refs = materialize(
        lookup_join(group_refs.distinct(), sizes, GROUP_KEY, "left_semi")
    )
    min_group_ids = group_refs.groupBy(*PERSON_KEY).agg(
        F.min("group_id").alias("group_id")
    )
    edges = lookup_join(
        group_refs.withColumnRenamed("group_id", "high"), min_group_ids, PERSON_KEY
    )
    edges = edges.select(*COURSE_KEY, "high", F.col("group_id").alias("low")).filter(
        "high > low"
    )

    component_id = F.coalesce("component_id", "group_id")
    sizes = sizes.join(find_group_components(edges), GROUP_KEY, "left")
    sizes = materialize(sizes.withColumn("component_id", component_id))
    person_components = lookup_join(min_group_ids, sizes, GROUP_KEY).select(
        *PERSON_KEY, "component_id"
    )
    labelled_requests = lookup_join(requests, person_components, PERSON_KEY).select(
        *requests.columns, F.coalesce("component_id", "person_id").alias("component_id")
    )
    return materialize(labelled_requests), sizes


def _process_requests_in_task(
    requests: list[tuple], sizes: list[tuple]
) -> Iterable[tuple]:
    free_seats = {group: capacity - members for group, members, capacity in sizes}
    placements = {}
    for _, person, held, *preferences in requests:
        if (current_group := placements.get(person, held)) in free_seats:
            free_seats[current_group] += 1
        placements[person] = next(
            (group for group in preferences if free_seats.get(group, 0) > 0), None
        )
        if placements[person] is not None:
            free_seats[placements[person]] -= 1
    return placements.items()


def _process_requests_by_component(requests: DataFrame, sizes: DataFrame) -> DataFrame:
    labelled_dfs = partition_requests_by_component(requests, sizes)
    return solve_per_component(
        *labelled_dfs,
        _SEAT_SCHEMA,
        in_task=_process_requests_in_task,
        across_tasks=_process_requests_in_batches,
    )


def _process_requests_in_batches(requests: DataFrame, sizes: DataFrame) -> DataFrame:
    """Process the requests of large components in sequential batches that each fit in a task.

    Any request can depend on the previous one, e.g. when a person keeps changing preferences, so
    fixed-point iteration could need one pass per request. Requests and placements are both
    partitioned by batch (``wave``). Each batch reads only its own partitions and writes each
    placement to the partition of that person's next batch.
    """
    spark = requests.sparkSession
    batch_col = F.col("wave")
    queue_path = new_scratch_path(spark)
    placement_path = new_scratch_path(spark)
    queues = number_rows(requests, COURSE_KEY, ["turn"], "wave")
    queues = queues.withColumn("wave", F.ceil(batch_col / task_rows(spark)))
    queues.write.partitionBy("wave").parquet(queue_path)
    queues = spark.read.schema(queues.schema).parquet(queue_path)

    person_window = Window.partitionBy(*PERSON_KEY).orderBy(batch_col)
    person_batches = materialize(
        queues.select(*PERSON_KEY, "held", batch_col)
        .distinct()
        .withColumn("is_first", F.lag(batch_col).over(person_window).isNull())
        .withColumn(
            "next_wave", F.lead(batch_col, default=_FINAL_BATCH_ID).over(person_window)
        )
    )

    def write_placements(placements: DataFrame) -> None:
        placements.select(*PERSON_KEY, "held", batch_col).write.partitionBy(
            "wave"
        ).parquet(placement_path, "append")

    def read_placements(batch_id: int) -> DataFrame:
        schema = person_batches.select(*PERSON_KEY, "held").schema
        return spark.read.schema(schema).parquet(f"{placement_path}/wave={batch_id}")

    write_placements(person_batches.filter("is_first"))
    size_checkpoint = IterationCheckpoint(spark)
    num_batches = person_batches.agg(F.max(batch_col)).first()[0] or 0
    for batch_id in range(1, num_batches + 1):
        with scratch_scope(spark):
            placements = read_placements(batch_id)
            batch = lookup_join(
                queues.filter(batch_col == batch_id).drop("held"),
                placements,
                PERSON_KEY,
            )
            batch = materialize(batch.select(*requests.columns))
            results = solve_in_tasks(
                batch,
                get_affected_groups(batch, sizes),
                _SEAT_SCHEMA,
                _process_requests_in_task,
            )
            next_batches = person_batches.filter(batch_col == batch_id).select(
                *PERSON_KEY, F.col("next_wave").alias("wave")
            )
            moves = results.join(placements, PERSON_KEY).join(next_batches, PERSON_KEY)
            moves = materialize(
                moves.withColumnsRenamed({"held": "src", "group_id": "dst"})
            )
            sizes = size_checkpoint.save(update_group_sizes(sizes, moves))
            write_placements(moves.withColumnRenamed("dst", "held"))
    placements = read_placements(_FINAL_BATCH_ID) if num_batches else person_batches
    return placements.withColumnRenamed("held", "group_id")
