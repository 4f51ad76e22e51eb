"""Parquet-backed tables with atomic replace, append and merge operations."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from tapehouse.errors import ConcurrentWriteError, MissingInputError
from tapehouse.sources import filesystem
from tapehouse.sources.scratch import create_scratch_folder
from tapehouse.sources.versions import VersionedFolder
from tapehouse.tables import CORE_TABLES, TableSpec

INSERTED = "inserted"
UPDATED = "updated"

# Once merges have produced this many update folders, they are compacted into a single folder.
FOLD_AFTER_MERGES = 16

_REPLACE = "replace"
_APPEND = "append"
_RESUMABLE = "resumable"
_MERGE = "merge"
_COMPACT = "fold"

Audit = Callable[[DataFrame], None]


class _TableSnapshot(NamedTuple):
    """A table's base data folders and the update folders that override them, oldest first."""

    rows: tuple[str, ...] = ()
    updates: tuple[str, ...] = ()


class Warehouse:
    """A collection of tables under one root folder.

    A table starts from the unversioned Parquet data at ``<root>/<name>.parquet``, if any, and
    each later write adds a version folder under ``<root>/<name>/``. Writes are atomic, and a
    DataFrame is a snapshot of the table at the time it was read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._inherited: dict[str, _TableSnapshot] = {}

    def sandbox(self, *tables: TableSpec) -> Warehouse:
        """Create a scratch warehouse with shallow clones of ``tables``, without copying any data.

        Jobs run against it as usual and leave this warehouse unchanged.
        """
        sandbox = Warehouse(self.spark, create_scratch_folder(self.spark))
        sandbox._inherited = {table.name: self._contents(table) for table in tables}
        return sandbox

    def exists(self, table: TableSpec) -> bool:
        """Return whether the table exists."""
        return any(self._contents(table))

    def read(
        self, table: TableSpec, *, missing_ok: bool = False, periods: list | None = None
    ) -> DataFrame:
        """Read the table's current snapshot. With ``missing_ok``, a missing table is read as empty.

        ``periods`` filters on ``table.period`` and prunes the files of all other partitions.
        """
        snapshot = self._contents(table)
        if not (any(snapshot) or missing_ok):
            raise MissingInputError(f"table {table.name} does not exist in {self.root}")
        df = self._scan(table, snapshot.rows)
        if periods is not None and snapshot.rows:
            partition_value = F.regexp_extract(
                "_metadata.file_path", "/period=([^/]*)/[^/]*$", 1
            )
            df = df.filter(partition_value.isin("", *map(str, periods)))
        if snapshot.updates:
            updates_df = self._latest_updates(table, snapshot.updates)
            df = updates_df.unionByName(
                df.join(updates_df, list(table.key), "left_anti")
            )
        return df if periods is None else df.filter(F.expr(table.period).isin(periods))

    def register_views(self, tables: Iterable[TableSpec] = CORE_TABLES) -> None:
        """Register each table's current snapshot as a temporary view with the table's name."""
        for table in tables:
            self.read(table, missing_ok=True).createOrReplaceTempView(table.name)

    def replace(
        self, table: TableSpec, df: DataFrame, audit: Audit | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows.

        ``audit`` receives the written rows before they are published, and can raise to abort the write.
        """
        return self._write(table, df, _REPLACE, audit)

    def unchanged(self, table: TableSpec) -> Audit:
        """Return an audit that rejects a write if the table has changed since this call.

        This is an optimistic concurrency check. Call it before reading the table, so that the job
        cannot insert a key that another job has written in the meantime.
        """
        expected_snapshot = self._contents(table)

        def raise_if_changed(_written_df: DataFrame) -> None:
            if self._contents(table) != expected_snapshot:
                raise ConcurrentWriteError(
                    f"{table.name} has changed since this job read it"
                )

        return raise_if_changed

    def append(
        self, table: TableSpec, df: DataFrame, audit: Audit | None = None
    ) -> DataFrame:
        """Append ``df``, whose keys must be new, and return the written rows."""
        return self._write(table, df, _APPEND, audit)

    def append_resumably(
        self, table: TableSpec, get_remaining_rows: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Append rows, reusing the output of tasks that completed in an interrupted run.

        ``get_remaining_rows`` receives the rows that the interrupted run wrote and returns
        those still to be written. Both sets are published together and returned.
        """
        folder = self._folder(table)
        version = folder.interrupted()
        if version and version.kind == _RESUMABLE:
            completed_df = self._scan(table, [version.path])
        else:
            version = folder.next_version(_RESUMABLE)
            completed_df = table.empty(self.spark)
        writer = _build_writer(table, get_remaining_rows(completed_df)).mode("append")
        # The v2 committer moves each task's files into place on task commit rather than job commit.
        writer.option("mapreduce.fileoutputcommitter.algorithm.version", 2).parquet(
            version.path
        )
        folder.publish(version)
        return self._scan(table, [version.path])

    def merge(
        self, table: TableSpec, changes_df: DataFrame, audit: Audit | None = None
    ) -> DataFrame:
        """Apply one change per key and return the written changes.

        The ``action`` column must be ``'inserted'`` for a key that is known to be new, otherwise
        ``'updated'``. This is merge-on-read: only the changes are written, regardless of table size,
        and reads need an anti join to apply the updates until the table is compacted.
        """
        written_df = self._write(
            table.with_columns(action="string"), changes_df, _MERGE, audit
        )
        update_paths = self._contents(table).updates
        if len(update_paths) >= FOLD_AFTER_MERGES:
            self._write(table, self._latest_updates(table, update_paths), _COMPACT)
        return written_df

    def upsert(self, table: TableSpec, df: DataFrame) -> DataFrame:
        """Upsert ``df``, which must have one row per key, and return the written rows."""
        return self.merge(table, df.withColumn("action", F.lit(UPDATED))).drop("action")

    def compact(self, table: TableSpec) -> None:
        """Rewrite the table as a single folder with all its merges applied."""
        self.replace(table, self.read(table))

    def superseded_folders(self, table: TableSpec) -> list[str]:
        """List version folders that the current snapshot does not reference, without deleting them."""
        snapshot = self._contents(table)
        referenced_paths = {
            path.partition("/action=")[0] for path in snapshot.rows + snapshot.updates
        }
        # Skip the latest version, whose write may still be running or may be resumed.
        return [
            version.path
            for version in self._folder(table).started()[:-1]
            if version.path not in referenced_paths
        ]

    def _folder(self, table: TableSpec) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/{table.name}")

    def _contents(self, table: TableSpec) -> _TableSnapshot:
        folder = self._folder(table)
        unversioned_paths = tuple(filesystem.glob(self.spark, f"{folder.path}.parquet"))
        base_paths, update_paths = self._inherited.get(
            table.name, _TableSnapshot(unversioned_paths)
        )
        merge_paths = set(
            filesystem.glob(self.spark, f"{folder.path}/*-{_MERGE}/action=*")
        )
        for version in folder.published():
            if version.kind == _REPLACE:
                base_paths, update_paths = (version.path,), ()
            elif version.kind == _COMPACT:
                update_paths = (version.path,)
            elif version.kind == _MERGE:
                base_paths += tuple(merge_paths & {f"{version.path}/action={INSERTED}"})
                update_paths += tuple(
                    merge_paths & {f"{version.path}/action={UPDATED}"}
                )
            else:
                base_paths += (version.path,)
        return _TableSnapshot(base_paths, update_paths)

    def _scan(self, table: TableSpec, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return table.empty(self.spark)
        return self.spark.read.schema(table.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _latest_updates(self, table: TableSpec, paths: Sequence[str]) -> DataFrame:
        if len(paths) == 1:
            return self._scan(table, paths)
        update_dfs = (
            self._scan(table, [path]).withColumn("_merge", F.lit(merge_index))
            for merge_index, path in enumerate(paths)
        )
        latest_first_window = Window.partitionBy(*table.key).orderBy(F.desc("_merge"))
        return (
            reduce(DataFrame.unionByName, update_dfs)
            .withColumn("_age", F.row_number().over(latest_first_window))
            .filter(F.col("_age") == 1)
            .select(table.columns)
        )

    def _write(
        self, table: TableSpec, df: DataFrame, kind: str, audit: Audit | None = None
    ) -> DataFrame:
        folder = self._folder(table)
        version = folder.next_version(kind)
        _build_writer(table, df, ["action"] if kind == _MERGE else []).parquet(
            version.path
        )
        written_df = (
            self.spark.read.schema(table.schema)
            .parquet(version.path)
            .select(table.columns)
        )
        if audit:
            audit(written_df)
        folder.publish(version)
        return written_df


def _build_writer(
    table: TableSpec, df: DataFrame, partition_columns: Sequence[str] = ()
) -> DataFrameWriter:
    """Build a writer with the table's schema, partitioning and sort order. Rebalancing splits skewed partitions."""
    df = table.conform(df)
    if table.period:
        df = df.withColumn("period", F.expr(table.period))
        partition_columns = [*partition_columns, "period"]
    if table.cluster_by:
        sort_columns = dict.fromkeys(
            (*partition_columns, *table.cluster_by, *table.key)
        )
        df = df.hint("rebalance", *table.cluster_by).sortWithinPartitions(*sort_columns)
    return df.write.partitionBy(*partition_columns)
