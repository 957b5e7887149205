"""Tests for versioned tables and the scratch space that shares their directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from rankseat.jobs.reports import write_course_reports
from rankseat.plans.scratch import (
    IterationCheckpoint,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)
from rankseat.sources import store as store_module
from rankseat.sources.store import Store
from tests.support.checks import assert_same_rows, force_distributed_solver

SCHEMA = "key bigint, value string"


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA).coalesce(1)


def test_multi_table_transaction_is_atomic(store, frame):
    store.set_up({"a": frame((1, "old")), "b": SCHEMA})
    with pytest.raises(RuntimeError), store.transaction() as transaction:
        transaction.write("a", frame((1, "new")))
        transaction.append("b", frame((2, "new")))
        assert_same_rows(transaction.read("a"), [(1, "new")])
        raise RuntimeError
    assert store.snapshot().version == 0
    assert_same_rows(store.read("a"), [(1, "old")])
    assert_same_rows(store.read("b"), [])


def test_new_version_preserves_old_snapshots_and_unrelated_files(
    store, frame, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep")
    store.write("a", frame((1, "old")))
    old_snapshot = store.snapshot()
    store.write("a", frame((2, "new")))
    store.set_up({"a": SCHEMA})
    assert_same_rows(old_snapshot.read("a"), [(1, "old")])
    assert_same_rows(store.read("a"), [(2, "new")])
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_concurrent_write_conflict_fails_the_later_commit(store, frame):
    with pytest.raises(FileExistsError), store.transaction() as stale_transaction:
        stale_transaction.write("a", frame((1, "slower")))
        store.write("a", frame((1, "faster")))
    assert_same_rows(store.read("a"), [(1, "faster")])
    with pytest.raises(ValueError, match="0 cannot follow 0"), store.transaction(
        version=0
    ):
        pass


def test_upserts_replace_all_rows_per_key_and_are_compacted(store, frame, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PENDING_CHANGES", 3)
    steps = [
        (
            [(1, "a"), (1, "b"), (2, "c"), (3, "d")],
            [],
            [(1, "a"), (1, "b"), (2, "c"), (3, "d")],
        ),
        ([(1, "e"), (4, None)], [], [(1, "e"), (2, "c"), (3, "d"), (4, None)]),
        ([(3, "f")], [(1, ""), (3, "")], [(2, "c"), (3, "f"), (4, None)]),
        ([(1, "g"), (1, "g")], [(4, "")], [(1, "g"), (1, "g"), (2, "c"), (3, "f")]),
    ]
    for rows, delete_keys, expected in steps:
        with store.transaction() as transaction:
            written_df = transaction.upsert(
                "a", frame(*rows), ["key"], clear=frame(*delete_keys)
            )
        assert_same_rows(written_df, rows)
        assert_same_rows(store.read("a"), expected)
    assert_same_rows(store.spark.read.parquet(*store.snapshot().paths("a")), expected)


def test_key_lookup_reads_only_its_bucket_and_pending_changes(
    store, frame, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PENDING_CHANGES", 3)
    initial_rows = [(key, "first") for key in range(100)]
    with force_distributed_solver(store.spark, above=50):
        store.set_up({"keyed": frame(*initial_rows), "log": frame(*initial_rows)})
    buckets = set(store.snapshot().paths("keyed"))
    for i in range(7):
        change_df = frame((7, str(i)))
        with store.transaction() as transaction:
            transaction.upsert("keyed", change_df, ["key"])
            transaction.append("log", change_df)
            keyed_df, log_df = (
                transaction.read_matching(t, change_df, ["key"])
                for t in ("keyed", "log")
            )
        assert len(keyed_df.inputFiles()) == len(log_df.inputFiles()) == 1 + (i + 1) % 3
    assert (
        len(buckets) > 20 and len(buckets - set(store.snapshot().paths("keyed"))) == 1
    )
    assert_same_rows(keyed_df, [(7, "6")])
    assert_same_rows(store.read("keyed"), (dict(initial_rows) | {7: "6"}).items())
    assert_same_rows(store.read("log"), initial_rows + [(7, str(i)) for i in range(7)])


def test_expire_removes_only_superseded_files_written_by_this_process(
    store, frame, tmp_path, monkeypatch
):
    def write_version(value):
        store.write("a", frame((1, value)))
        return store.snapshot().paths("a")[0]

    previous_run_path = write_version("first")
    monkeypatch.setattr(store_module, "_written", {})
    current_run_paths = [
        write_version(value) for value in ("second", "third", "fourth")
    ]
    (tmp_path / "a" / "notes").mkdir()
    store.expire(keep_versions=2)
    assert store.superseded() == [previous_run_path, current_run_paths[1]]
    store.expire()
    assert store.superseded() == [previous_run_path]
    assert (tmp_path / "a" / "notes").exists()
    assert_same_rows(store.read("a"), [(1, "fourth")])


def test_expire_keeps_only_latest_reports_after_rerun(spark, awkward, store, tmp_path):
    for _ in range(2):
        write_course_reports(spark, awkward.folder, store.folder)
    store.expire()
    assert list(map(str, (tmp_path / "reports").iterdir())) == store.snapshot().paths(
        "reports"
    )


def get_table_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint = IterationCheckpoint(spark)
    first_dir = get_table_dir(checkpoint.save(spark.range(1)))
    with scratch_scope(spark):
        scoped_df = materialize(spark.range(3))
        scoped_dir = get_table_dir(scoped_df)
        second_df = checkpoint.save(scoped_df)
        assert scoped_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not scoped_dir.exists()
    assert not first_dir.exists()
    assert second_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
