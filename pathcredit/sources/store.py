"""Merge-on-read Parquet tables with primary keys and atomic writes.

A table is a snapshot plus subsequent change batches, so an upsert writes only the changed rows.
Snapshots of large tables are hash-partitioned, and compaction rewrites only the affected
partitions. Each table supports one writer at a time and any number of readers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from pathcredit.operators import sieve
from pathcredit.operators.feeds import get_latest_per_key
from pathcredit.schemas import BOOLEAN, CORE_TABLES, TableSpec
from pathcredit.session import SKEW_JOIN_CONF, get_unset_configs, settings
from pathcredit.sources.files import Folder, VersionedFolder
from pathcredit.sources.inputs import Inputs, TableSource
from pathcredit.workspace import new_scratch_path

# Each change batch slows down reads, so the newest batches are merged above this limit.
MAX_CHANGE_BATCHES = 8

_DELETED = "_deleted"
_BUCKET = "bucket"


class ConstraintError(ValueError):
    """Rows violated a schema, not-null or primary key constraint and were not committed."""


class StagedBatch(NamedTuple):
    """A written and validated change batch. It becomes visible once a table commits it."""

    folder: str
    rows: int


@dataclass(frozen=True)
class _Manifest:
    snapshot: list[str] = field(default_factory=list)
    is_linked: bool = False
    changes: list[StagedBatch] = field(default_factory=list)
    marks: dict[str, Any] = field(default_factory=dict)


class Table:
    """A versioned table in a store.

    Every write accepts ``marks``: small JSON commit metadata, such as a feed offset, that is
    committed atomically with the rows and carried forward to later versions.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._versions = VersionedFolder(spark, path)
        self._change_spec = replace(
            spec, fields={**spec.fields, _DELETED: BOOLEAN}, buckets=0
        )

    def version(self) -> int:
        """Return the current version, which is the number of commits so far."""
        return self._current()[0]

    def exists(self) -> bool:
        return self.version() > 0

    def marks(self) -> dict[str, Any]:
        return self._current()[1].marks

    def read(self, within: DataFrame | None = None) -> DataFrame:
        """Read the current version with snapshot isolation. A missing table reads as empty.

        ``within`` filters the rows with a semi join on its columns. It is applied before changes
        are merged, so the rest of the table is not shuffled as long as it can be broadcast.
        """
        if within is None:
            return self._read(lambda rows: rows, ())
        return self._read(
            lambda rows: rows.join(within, within.columns, "semi"), within.columns
        )

    def candidates(self, within: DataFrame) -> DataFrame:
        """Return a superset of ``read(within)``, for a later join that drops the false positives.

        Other rows are filtered out at the scan, even if ``within`` is far too large to broadcast.
        """
        key_count = within.count()
        if key_count < sieve.MANY_KEYS:
            return self.read(within)
        return self._read(
            lambda rows: sieve.split_by_candidate_keys(rows, within, key_count)[0],
            within.columns,
        )

    def create(self) -> bool:
        """Create an empty table if it does not exist, and return whether it was created."""
        if self.exists():
            return False
        self._publish(0, _Manifest(self._empty_snapshot()))
        return True

    def link(self, path: str) -> None:
        """Point the table at external Parquet data, which is never copied or modified.

        Files added to that path later are also visible, until the table is replaced.
        """
        version, manifest = self._current()
        self._publish(
            version,
            _Manifest([Folder(self.spark, path).path], True, [], manifest.marks),
        )

    def replace(self, rows: DataFrame, marks: Mapping[str, Any] | None = None) -> int:
        """Overwrite the table and return the number of rows written."""
        version, manifest = self._current()
        folders, row_count = self._write_snapshot(rows)
        folders = folders or self._empty_snapshot()
        self._publish(version, _Manifest(folders, marks=manifest.marks), marks)
        return row_count

    def upsert(
        self,
        rows: DataFrame,
        deletes: DataFrame | None = None,
        marks: Mapping[str, Any] | None = None,
    ) -> int:
        """Delete the keys in ``deletes``, then insert or update ``rows``, in a single commit.

        Returns the number of keys written. If there are none, the table's rows are unchanged.
        """
        batch = self.stage(rows, deletes)
        self.commit(batch, marks)
        return batch.rows

    def stage(self, rows: DataFrame, deletes: DataFrame | None = None) -> StagedBatch:
        """Write and validate the change batch for an upsert without committing it."""
        changes = rows.selectExpr(*self.spec.columns, f"false AS {_DELETED}")
        if deletes is not None:
            tombstones = deletes.selectExpr(*self.spec.key, f"true AS {_DELETED}")
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        return self._write(changes, "changes", self._change_spec)

    def rows_of(self, batch: StagedBatch) -> DataFrame:
        """Return the rows that a batch inserts or updates."""
        return self._batches([batch])[0].filter(f"NOT {_DELETED}").drop(_DELETED)

    def commit(
        self, batch: StagedBatch, marks: Mapping[str, Any] | None = None
    ) -> None:
        """Commit a batch staged by any table in this store with the same key and columns."""
        version, manifest = self._current()
        changes = [*manifest.changes, batch] if batch.rows else manifest.changes
        if len(changes) > MAX_CHANGE_BATCHES:
            # Limit write amplification: merge an older batch only with at least as many newer rows.
            start = len(changes) - 2
            while start and changes[start - 1].rows <= sum(
                b.rows for b in changes[start:]
            ):
                start -= 1
            changes = [*changes[:start], self._merged(changes[start:])]
        if batch.rows or marks:
            self._publish(version, replace(manifest, changes=changes), marks)

    def replace_within(
        self, within: DataFrame, rows: DataFrame, marks: Mapping[str, Any] | None = None
    ) -> int:
        """Replace all rows that match ``within`` with ``rows`` in a single commit."""
        return self.upsert(rows, self.read(within), marks)

    def compact(self) -> None:
        """Merge the change batches into the affected partitions, so that reads need no join.

        Linked data is external and never rewritten, so its changes are only merged into one batch.
        """
        version, manifest = self._current()
        if len(manifest.changes) <= manifest.is_linked:
            return
        if manifest.is_linked:
            self._publish(
                version, replace(manifest, changes=[self._merged(manifest.changes)])
            )
            return
        changes, reused_folders = self._net_changes(self._batches(manifest.changes)), []
        if self.spec.buckets:
            changed_buckets = {
                row[0] for row in changes.select(self._bucket()).distinct().collect()
            }
            unchanged_suffixes = tuple(
                f"/{_BUCKET}={n}"
                for n in range(self.spec.buckets)
                if n not in changed_buckets
            )
            reused_folders = [
                folder
                for folder in manifest.snapshot
                if folder.endswith(unchanged_suffixes)
            ]
        existing = self._read_folders(
            [f for f in manifest.snapshot if f not in reused_folders], self.spec
        )
        rows = existing.join(changes, list(self.spec.key), "left_anti")
        rows = rows.unionByName(changes.filter(f"NOT {_DELETED}").drop(_DELETED))
        folders = (
            reused_folders + self._write_snapshot(rows)[0] or self._empty_snapshot()
        )
        self._publish(version, _Manifest(folders, marks=manifest.marks))

    def folders(self) -> list[str]:
        """List the current version's folders. Folders that no table references are obsolete."""
        manifest = self._current()[1]
        names = (*manifest.snapshot, *(batch.folder for batch in manifest.changes))
        return list(map(self._resolve, names))

    def _current(self) -> tuple[int, _Manifest]:
        version, raw_manifest = self._versions.latest()
        manifest = _Manifest(**(raw_manifest or {}))
        return version, replace(
            manifest, changes=[StagedBatch(*batch) for batch in manifest.changes]
        )

    def _publish(
        self,
        parent_version: int,
        manifest: _Manifest,
        marks: Mapping[str, Any] | None = None,
    ) -> None:
        manifest = replace(manifest, marks={**manifest.marks, **(marks or {})})
        self._versions.publish(parent_version + 1, asdict(manifest))

    def _new_folder(self, kind: str) -> str:
        """Generate a folder path relative to the store root, so a copied store is self-contained."""
        return f"{self._versions.path.rpartition('/')[2]}/{self._versions.new_folder(kind)}"

    def _resolve(self, folder: str) -> str:
        return (
            folder
            if ":/" in folder
            else f"{self._versions.path.rpartition('/')[0]}/{folder}"
        )

    def _read(
        self, filter_fn: Callable[[DataFrame], DataFrame], filter_cols: Sequence[str]
    ) -> DataFrame:
        """Read the current rows that pass ``filter_fn``, which filters on ``filter_cols``."""
        manifest = self._current()[1]
        rows = filter_fn(self._read_folders(manifest.snapshot, self.spec))
        if manifest.changes:
            batches = self._batches(manifest.changes)
            # Push down key filters only: updating a non-key column can make a row stop matching.
            is_key_filter = set(filter_cols) <= set(self.spec.key)
            batches = list(map(filter_fn, batches)) if is_key_filter else batches
            upserts = (
                self._net_changes(batches).filter(f"NOT {_DELETED}").drop(_DELETED)
            )
            changed_keys = reduce(DataFrame.union, batches).select(*self.spec.key)
            unchanged = sieve.prefiltered_anti_join(
                rows, changed_keys, sum(b.rows for b in manifest.changes)
            )
            rows = unchanged.unionByName(
                upserts if is_key_filter else filter_fn(upserts)
            )
        return rows.selectExpr(*self.spec.columns)

    def _read_folders(self, folders: Sequence[str], spec: TableSpec) -> DataFrame:
        if not folders:
            return _create_empty_df(self.spark, spec)
        reader = self.spark.read.schema(spec.schema)
        return reader.parquet(*map(self._resolve, folders)).selectExpr(*spec.columns)

    def _batches(self, batches: Sequence[StagedBatch]) -> list[DataFrame]:
        return [
            self._read_folders([batch.folder], self._change_spec) for batch in batches
        ]

    def _merged(self, batches: Sequence[StagedBatch]) -> StagedBatch:
        return self._write(
            self._net_changes(self._batches(batches)), "changes", self._change_spec
        )

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self.spec.key), lit(self.spec.buckets)).alias(_BUCKET)

    def _empty_snapshot(self) -> list[str]:
        folder = self._new_folder("snapshot")
        _create_empty_df(self.spark, self.spec).write.parquet(self._resolve(folder))
        return [folder]

    def _write_snapshot(self, rows: DataFrame) -> tuple[list[str], int]:
        inserts = rows.selectExpr(*self.spec.columns, f"false AS {_DELETED}")
        folder, row_count = self._write(inserts, "snapshot", self.spec)
        if not self.spec.buckets:
            return [folder], row_count
        names = Folder(self.spark, self._resolve(folder)).entries()
        return [
            f"{folder}/{name}" for name in names if name.startswith(_BUCKET)
        ], row_count

    def _net_changes(self, batches: list[DataFrame]) -> DataFrame:
        if len(batches) == 1:
            return batches[0]
        numbered = (
            batch.withColumn("_batch", lit(n)) for n, batch in enumerate(batches)
        )
        changes = reduce(DataFrame.unionByName, numbered)
        return get_latest_per_key(changes, self._change_spec, ["_batch"])

    def _write(
        self, changes: DataFrame, kind: str, output_spec: TableSpec
    ) -> StagedBatch:
        """Write one row per key to a new folder, validating constraints in the same pass.

        Input already partitioned by the key, after an aggregation or join, is not reshuffled.
        """
        spec = self.spec
        grouped = changes.selectExpr(*self._change_spec.casts).groupBy(*spec.key)
        rows = grouped.agg(
            expr(f"count_if(NOT {_DELETED}) AS _copies"),
            expr(f"every({_DELETED}) AS {_DELETED}"),
            *(expr(f"first({name}) IGNORE NULLS AS {name}") for name in spec.values),
        )
        columns = output_spec.columns
        partition_cols = list(output_spec.partition_by)
        if output_spec.buckets:
            rows = rows.select("*", self._bucket())
            columns = [*columns, _BUCKET]
            partition_cols = [_BUCKET]
        if partition_cols:
            rows = rows.hint("rebalance", *partition_cols)
        has_null = " OR ".join(f"{name} IS NULL" for name in spec.required)
        observation = Observation()
        rows = rows.observe(
            observation,
            expr("count(*) AS rows"),
            expr("count_if(_copies > 1) AS repeated"),
            expr(f"count_if(NOT {_DELETED} AND ({has_null})) AS incomplete"),
        )
        folder = self._new_folder(kind)
        with settings(
            rows.sparkSession, get_unset_configs(rows.sparkSession, SKEW_JOIN_CONF)
        ):
            rows.selectExpr(*columns).write.partitionBy(*partition_cols).parquet(
                self._resolve(folder)
            )

        metrics = observation.get
        if metrics["repeated"] or metrics["incomplete"]:
            raise ConstraintError(
                f"{spec.name}: {metrics['repeated']} repeated keys and "
                f"{metrics['incomplete']} rows with a null in a required column"
            )
        return StagedBatch(folder, metrics["rows"])


class Store(TableSource):
    """A collection of tables under a root folder, with one subfolder per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in the shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "store"))

    @classmethod
    def sandbox(cls, spark: SparkSession, data_dir: str, *copies: TableSpec) -> Store:
        """Create a scratch store with shallow copies of the input tables listed in ``copies``."""
        store = cls.scratch(spark)
        store.adopt(Inputs(spark, data_dir), copies)
        return store

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.path(spec.name), spec)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def adopt(self, inputs: Inputs, specs: Iterable[TableSpec]) -> None:
        """Create each missing table as a shallow copy of its input. Writes go to the store only."""
        for table in map(self.table, specs):
            if not table.exists():
                table.link(inputs.path(table.spec))

    def ensure_tables(self, specs: Iterable[TableSpec] = CORE_TABLES) -> list[str]:
        """Create any missing tables, empty with their declared schemas, and return their names."""
        return [spec.name for spec in specs if self.table(spec).create()]


def _create_empty_df(spark: SparkSession, spec: TableSpec) -> DataFrame:
    null_row = spark.range(1).selectExpr(*(f"NULL AS {name}" for name in spec.columns))
    return null_row.selectExpr(*spec.casts).limit(0)
