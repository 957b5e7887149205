"""Test that the shared query plan helpers return correct results and split hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rankseat.plans.graph import find_group_components, find_nearest_targets
from rankseat.plans.rows import explode_range
from rankseat.plans.skew import (
    lookup_join,
    max_before,
    number_rows,
    sum_before,
    tiled_join,
)
from tests.support.checks import (
    force_large_data_paths,
    assert_same_rows,
    collect_rows,
    settings,
    force_distributed_solver,
)

NUM_ROWS = 6_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows have key 0 and a sixth have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 3 != 0, F.col("id") % 50)
    value = F.when(F.col("id") % 5 != 0, F.hash("id") % 100)
    return spark.range(NUM_ROWS).select("id", key.alias("key"), value.alias("value"))


def get_max_partition_size(df):
    return max(
        count for _, count in collect_rows(df.groupBy(F.spark_partition_id()).count())
    )


@pytest.mark.parametrize("split", [False, True])
def test_running_aggregates_match_window_functions(spark, skewed, split):
    order_by, value = [F.desc("id")], F.col("value")
    window = Window.partitionBy("key").orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        F.row_number().over(window),
        F.coalesce(F.sum(value).over(preceding_window), F.lit(0)),
        F.max(value).over(preceding_window),
    )
    with force_large_data_paths(spark):
        result_df = number_rows(skewed, ["key"], order_by, "number", split=split)
        result_df = sum_before(result_df, ["key"], order_by, value, "sum", split=split)
        result_df = max_before(result_df, ["key"], order_by, value, "max", split=split)
        assert_same_rows(result_df, collect_rows(expected_df))


def test_number_rows_splits_hot_key_across_partitions(spark, skewed):
    with force_large_data_paths(spark, task_rows=500), settings(
        spark, {"spark.sql.shuffle.partitions": 32}
    ):
        numbered_df = number_rows(skewed, ["key"], ["id"], "number")
        assert get_max_partition_size(numbered_df.filter("number > 0")) < NUM_ROWS / 4


def test_lookup_join_with_aggregate_uses_aqe_skew_join(spark, skewed):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.shuffle.partitions": 16,
    }
    with force_large_data_paths(spark), settings(spark, skew_conf):
        joined_df = lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == NUM_ROWS
        assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_lookup_join_matches_int_and_bigint_keys(spark):
    bigint_df = spark.createDataFrame(
        [(1, "a"), (2**32 + 1, "b")], "key bigint, wide string"
    )
    int_df = spark.createDataFrame([(1, "x")], "key int, narrow string")
    assert_same_rows(lookup_join(bigint_df, int_df, ["key"], "inner"), [(1, "a", "x")])
    assert_same_rows(lookup_join(int_df, bigint_df, ["key"], "inner"), [(1, "x", "a")])


def test_tiled_join_splits_hot_key_across_partitions(spark, skewed):
    left_df = skewed.filter("id < 400").select("key", F.col("id").alias("left"))
    right_df = skewed.filter("id < 100").select("key", F.col("id").alias("right"))
    expected = collect_rows(left_df.join(right_df, "key"))
    with settings(spark, {"spark.rankseat.taskRows": 200}):
        joined_df = tiled_join(left_df, right_df, ["key"])
        assert_same_rows(joined_df, expected)
        assert get_max_partition_size(joined_df) < len(expected) / 3


def test_explode_range_handles_multi_block_and_empty_ranges(spark):
    ranges_df = spark.createDataFrame(
        [(5, 25_005), (3, 3), (4, 2)], "start bigint, stop bigint"
    )
    exploded_df = explode_range(ranges_df, F.col("start"), F.col("stop"), "n").drop(
        "stop"
    )
    assert_same_rows(
        exploded_df, [(3, None), (4, None), *((5, n) for n in range(5, 25_005))]
    )


@pytest.fixture(params=[1_000, 0], ids=["in_tasks", "by_joins"])
def either_path(spark, request):
    small_arrow_batches = settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}
    )
    with force_distributed_solver(spark, above=request.param), small_arrow_batches:
        yield


def test_long_path_forms_single_connected_component(spark, either_path):
    path = [node * 37 % 101 for node in range(101)]
    edges = [(1, max(a, b), min(a, b)) for a, b in zip(path, path[1:])] + [(2, 7, 5)]
    components_df = find_group_components(
        spark.createDataFrame(edges, ["course_id", "high", "low"])
    )
    assert_same_rows(
        components_df, [(2, 7, 5), *((1, node, 0) for node in range(1, 101))]
    )


def test_shortest_paths_allow_negative_weights_and_break_ties_by_lowest_target(
    spark, either_path
):
    edges = [
        (1, 1, 9, 2),
        (1, 1, 2, 5),
        (1, 2, 3, -4),
        (1, 3, 9, 0),
        (1, 3, 8, 0),
        (1, 4, 5, 1),
    ]
    paths_df = find_nearest_targets(
        spark.createDataFrame(edges, ["course_id", "src", "dst", "length"]),
        spark.createDataFrame(
            [(1, 8, 0), (1, 9, 0)], ["course_id", "group_id", "distance"]
        ),
    )
    expected = [(1, 1, 8), (2, -4, 8), (3, 0, 8), (8, 0, 8), (9, 0, 9)]
    assert_same_rows(paths_df.drop("course_id"), expected)
