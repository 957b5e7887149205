"""Versioned output tables with atomic multi-table commits.

Spark writes every table to a new directory. A small manifest listing the new version's directories
is then committed by renaming it into place. Readers use the latest manifest, so they never see
partial output from a failed run. Nothing is overwritten.

Appends and upserts write only the changed rows. Once enough changes are pending, they are compacted
into buckets by course, rewriting only the affected buckets. Reading a few courses then scans only
their buckets and the pending changes, regardless of the length of the table's history.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankseat.filesystem import HadoopPath, ManagedDirectory
from rankseat.plans.rows import create_empty_df, union_all
from rankseat.plans.scratch import new_shared_path, write_and_read
from rankseat.plans.skew import lookup_join, task_rows

MAX_PENDING_CHANGES = 16
BUCKETS_SETTING = "spark.rankseat.storeBuckets"
DEFAULT_BUCKETS = 32

InitialTables = Mapping[str, DataFrame | StructType | str]

_NOTES = "_notes"

# Table directories written by this process, keyed by store path and then by relative path.
_written: dict[str, dict[str, ManagedDirectory]] = {}


class Snapshot:
    """A view of a store's tables at one version. An empty store has version -1.

    ``notes`` holds small JSON metadata values that jobs commit along with their tables.
    """

    def __init__(
        self, spark: SparkSession, folder: str, version: int, manifest: dict[str, dict]
    ):
        self.spark = spark
        self.folder = folder
        self.version = version
        self.manifest = manifest
        self.notes = manifest.setdefault(_NOTES, {})

    def __contains__(self, name: str) -> bool:
        return name in self.manifest

    def read(self, name: str, courses_df: DataFrame | None = None) -> DataFrame:
        """Read a table. ``courses_df`` only prunes buckets, so other courses may be returned too."""
        entry = self.manifest[name]
        buckets = list(entry.get("buckets", {}))
        if buckets and courses_df is not None:
            buckets = self._buckets_of(entry, courses_df)
        return self._read_buckets(entry, buckets)

    def read_matching(self, name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Read the rows whose ``key`` occurs in ``df``. Small key sets avoid shuffling the table."""
        return lookup_join(
            self.read(name, df), df.select(*key).distinct(), key, "left_semi"
        )

    def paths(self, name: str) -> list[str]:
        """Return the data directories for ``name``, excluding pending upserts."""
        entry = self.manifest[name]
        parts = [*entry.get("buckets", {}).values(), *entry["parts"]]
        return [f"{self.folder}/{part}" for part in parts]

    def parts_in_use(self) -> set[str]:
        """Return the directories referenced by this version, as ``<table>/<directory>``."""
        parts = set()
        for entry in (entry for name, entry in self.manifest.items() if name != _NOTES):
            bucketed_parts = (
                part.rpartition("/")[0] for part in entry.get("buckets", {}).values()
            )
            parts.update(entry["parts"], entry.get("upserts", []), bucketed_parts)
        return parts

    def _buckets_of(self, entry: dict, df: DataFrame) -> list[str]:
        return [bucket for (bucket,) in df.select(_bucket(entry)).distinct().collect()]

    def _read_buckets(self, entry: dict, buckets: list[str]) -> DataFrame:
        schema = StructType.fromJson(entry["schema"])
        bucket_paths = entry.get("buckets", {})
        base = self._scan(
            schema,
            [bucket_paths[b] for b in buckets if b in bucket_paths] + entry["parts"],
        )
        if not entry.get("upserts"):
            return base
        upsert_schema = (
            StructType([*schema]).add("_upsert", "integer").add("_deleted", "boolean")
        )
        upserts = self._scan(upsert_schema, entry["upserts"])
        latest_upserts = upserts.groupBy(*entry["key"]).agg(
            F.max("_upsert").alias("_newest")
        )
        return (
            lookup_join(union_all([base, upserts]), latest_upserts, entry["key"])
            .filter(
                F.col("_upsert").eqNullSafe(F.col("_newest"))
                & F.col("_deleted").isNull()
            )
            .select(*base.columns)
        )

    def _scan(self, schema: StructType, parts: list[str]) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{part}" for part in parts)
        )


class Transaction(Snapshot):
    """The uncommitted next version of a store, with read-your-writes semantics."""

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the whole table and return a scan of the written rows."""
        self.declare(name, df.schema.toNullable())
        return self.append(name, df)

    def write_in_buckets(self, name: str, df: DataFrame) -> None:
        """Replace the whole table, bucketing it by course so that reads can be pruned."""
        self.declare(name, df.schema.toNullable())
        self._write_buckets(name, df, kept={})

    def declare(self, name: str, schema: StructType | str) -> None:
        """Create an empty table with the given schema."""
        table_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.manifest[name] = {"schema": table_schema.jsonValue(), "parts": []}

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add rows to an append-only table and return a scan of the new rows."""
        if name not in self:
            return self.write(name, df)
        if self.manifest[name].get("upserts"):
            raise ValueError(f"Table {name} is keyed; use upsert.")
        return self._add_change(name, "parts", df)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        clear: DataFrame | None = None,
    ) -> DataFrame:
        """Replace all stored rows for each ``key`` in ``df``, and delete keys only in ``clear``.

        The key must include the course. Returns a scan of the rows written from ``df``.
        """
        if name not in self or not self.paths(name):
            return self.write(name, df)
        entry = self.manifest[name]
        entry["key"] = list(key)
        changes = df.withColumn("_deleted", F.lit(None).cast("boolean"))
        if clear is not None:
            changes = union_all(
                [changes, clear.select(*key, F.lit(True).alias("_deleted"))]
            )
        changes = changes.withColumn(
            "_upsert", F.lit(len(entry.setdefault("upserts", [])) + 1)
        )
        written_df = self._add_change(name, "upserts", changes)
        return written_df.filter(F.col("_deleted").isNull()).select(*df.columns)

    def reserve(self, name: str) -> str:
        """Return a new directory for non-table files, replacing any existing entry for ``name``."""
        self.manifest[name] = {"parts": [self._new_part(name)]}
        return self.paths(name)[0]

    def _add_change(self, name: str, kind: str, df: DataFrame) -> DataFrame:
        pending_parts = self.manifest[name][kind]
        part = self._new_part(name)
        written_df = write_and_read(df, f"{self.folder}/{part}")
        pending_parts.append(part)
        if len(pending_parts) >= MAX_PENDING_CHANGES:
            self._fold(name)
        return written_df

    def _fold(self, name: str) -> None:
        entry = self._bucketed(name)
        pending_parts = entry["parts"] + entry.get("upserts", [])
        affected_buckets = self._buckets_of(
            entry, self._scan(StructType.fromJson(entry["schema"]), pending_parts)
        )
        kept = {
            b: part
            for b, part in entry.get("buckets", {}).items()
            if b not in affected_buckets
        }
        self._write_buckets(name, self._read_buckets(entry, affected_buckets), kept)

    def _write_buckets(self, name: str, df: DataFrame, kept: dict[str, str]) -> None:
        entry = self._bucketed(name)
        part = self._new_part(name)
        bucketed_df = df.withColumn("_bucket", _bucket(entry)).hint(
            "rebalance", "_bucket"
        )
        bucketed_df.write.partitionBy("_bucket").parquet(f"{self.folder}/{part}")
        names = HadoopPath(self.spark, f"{self.folder}/{part}").child_names()
        new_buckets = {
            n.partition("=")[2]: f"{part}/{n}"
            for n in names
            if n.startswith("_bucket=")
        }
        entry.update(buckets=kept | new_buckets, parts=[], upserts=[])

    def _bucketed(self, name: str) -> dict:
        """Return the table's manifest entry, pinning its bucket count on first use."""
        bucket_count = int(self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
        self.manifest[name].setdefault("bucket_count", bucket_count)
        return self.manifest[name]

    def _new_part(self, name: str) -> str:
        folder = ManagedDirectory(
            self.spark, f"{self.folder}/{name}", f"v{self.version:08d}"
        )
        part = folder.path.removeprefix(f"{self.folder}/")
        _written.setdefault(self.folder, {})[part] = folder
        return part


class Store:
    """A directory of versioned tables that supports one writer at a time.

    If ``folder`` is omitted, the store is temporary and is deleted on application exit.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_shared_path(spark, "output")
        names = HadoopPath(spark, f"{self.folder}/_versions").child_names()
        versions = (
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        )
        self._version = max(versions, default=-1)

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot. Tables read from one snapshot are consistent."""
        while self._manifest_path(self._version + 1).exists():
            self._version += 1
        return self._snapshot_at(self._version)

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.snapshot().read(name)

    def set_up(self, tables: InitialTables) -> None:
        """Create the initial tables from DataFrames or schemas. No-op if the store has a commit."""
        if self.snapshot().version >= 0:
            return
        with self.transaction() as transaction:
            for name, df_or_schema in tables.items():
                if not isinstance(df_or_schema, DataFrame):
                    transaction.declare(name, df_or_schema)
                elif df_or_schema.count() > task_rows(self.spark):
                    transaction.write_in_buckets(name, df_or_schema)
                else:
                    transaction.write(name, df_or_schema)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table in its own transaction and return a scan of it."""
        with self.transaction() as transaction:
            return transaction.write(name, df)

    @contextmanager
    def transaction(self, version: int | None = None) -> Iterator[Transaction]:
        """Commit the block's writes as the next version, unless the block raises.

        Raises ``ValueError`` on entry if ``version`` is given and is not the next version.
        """
        current = self.snapshot()
        transaction = Transaction(
            self.spark, self.folder, current.version + 1, current.manifest
        )
        if version not in (None, transaction.version):
            raise ValueError(
                f"Version {version} cannot follow {current.version} in {self.folder}."
            )
        yield transaction
        temp_manifest = HadoopPath(
            self.spark, f"{self.folder}/_versions/{uuid4().hex}.draft"
        )
        temp_manifest.create(json.dumps(transaction.manifest, indent=1))
        temp_manifest.rename(self._manifest_path(transaction.version))

    def expire(self, keep_versions: int = 1) -> None:
        """Delete table directories written by this process that no retained version references.

        Data from earlier runs is never deleted; use ``superseded`` to list it.
        """
        if keep_versions < 1:
            raise ValueError("The newest version must be kept.")
        referenced_parts = self._parts_of(
            range(self.snapshot().version + 1)[-keep_versions:]
        )
        written_dirs = _written.get(self.folder, {})
        for part in written_dirs.keys() - referenced_parts:
            written_dirs.pop(part).remove()

    def superseded(self) -> list[str]:
        """List existing directories that are referenced by earlier versions but not the latest."""
        latest = self.snapshot()
        parts = self._parts_of(range(latest.version)) - latest.parts_in_use()
        paths = (f"{self.folder}/{part}" for part in sorted(parts))
        return [path for path in paths if HadoopPath(self.spark, path).exists()]

    def _parts_of(self, versions: range) -> set[str]:
        return {
            part
            for version in versions
            for part in self._snapshot_at(version).parts_in_use()
        }

    def _snapshot_at(self, version: int) -> Snapshot:
        manifest_json = (
            self._manifest_path(version).read_text() if version >= 0 else "{}"
        )
        return Snapshot(self.spark, self.folder, version, json.loads(manifest_json))

    def _manifest_path(self, version: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.folder}/_versions/{version:08d}.json")


def _bucket(entry: dict) -> Column:
    """Compute a row's bucket by hashing ``course_id``, or the first column if there is none."""
    schema = StructType.fromJson(entry["schema"]).toNullable()
    field = schema["course_id" if "course_id" in schema.names else 0]
    bucket_key = F.col(field.name).try_cast(field.dataType)
    return F.pmod(F.xxhash64(bucket_key), F.lit(entry["bucket_count"])).cast("string")
