"""Test that concurrent actions behave as if they ran in the calling thread."""

from pathlib import Path
from threading import Barrier
from urllib.parse import urlparse

import pytest

from rankseat.plans.parallel import run_concurrently
from rankseat.plans.scratch import materialize, scratch_scope
from rankseat.sources.store import Store


def test_actions_run_concurrently_and_preserve_result_order(spark):
    barrier = Barrier(2, timeout=30)

    def wait_and_return(result):
        barrier.wait()
        return result

    assert run_concurrently(
        spark, lambda: wait_and_return("a"), lambda: wait_and_return("b")
    ) == ["a", "b"]


def test_actions_inherit_caller_scratch_scope_and_job_tags(spark):
    sc = spark.sparkContext
    sc.addJobTag("nightly")
    with scratch_scope(spark):
        df, tags = run_concurrently(
            spark, lambda: materialize(spark.range(1)), sc.getJobTags
        )
        scratch_file = Path(urlparse(df.inputFiles()[0]).path)
        assert scratch_file.exists()
    sc.removeJobTag("nightly")
    assert "nightly" in tags and not scratch_file.exists()


def test_failure_waits_for_other_actions_and_commits_nothing(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(ZeroDivisionError), store.transaction() as transaction:
        run_concurrently(
            spark, lambda: 1 / 0, lambda: transaction.write("a", spark.range(3))
        )
    assert transaction.read("a").count() == 3
    assert "a" not in store.snapshot()
