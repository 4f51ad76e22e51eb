"""Shared streaming infrastructure: file discovery, checkpointing and scratch space.

Spark's file source tracks files by path only and skips those with old timestamps. Instead, the
landing folder is compared with a file manifest, and the stream reads that manifest. A file that
is restored from a backup or overwritten in place then simply becomes a new manifest entry.
"""

import logging
from collections.abc import Callable
from contextlib import suppress

from pyspark import InheritableThread
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapehouse.sources import filesystem
from tapehouse.sources.landing import FileStream
from tapehouse.sources.scratch import scratch_scope
from tapehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_MANIFEST_SCHEMA = "path string, length bigint, modificationTime timestamp"
_UNLIMITED_FILE_AGE = "365000d"


def start_stream(
    warehouse: Warehouse,
    name: str,
    files: FileStream,
    handle_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    reread_changed: bool = True,
) -> StreamingQuery:
    """Call ``handle_batch`` with the rows of each micro-batch of ``files``, resuming from the checkpoint.

    The stream stops once it has caught up, unless ``every`` (such as ``"5 minutes"``) sets a polling
    interval. Interrupted batches are replayed, so ``handle_batch`` must be idempotent. With
    ``reread_changed``, files whose size or modification time has changed are also reprocessed. A
    rejected file blocks the stream until it is fixed or removed.
    """
    spark = warehouse.spark
    manifest_path = f"{warehouse.root}/arrivals/{name}"

    def process_manifest_batch(entries: DataFrame, batch_id: int) -> None:
        # Each batch is one manifest file, so it lists at most files_per_batch paths.
        listed_paths = {entry.path for entry in entries.collect()}
        if missing_paths := {
            path for path in listed_paths if not filesystem.exists(spark, path)
        }:
            log.warning(
                "removed before they were loaded: %s", ", ".join(sorted(missing_paths))
            )
        if paths := sorted(
            map(filesystem.without_wildcards, listed_paths - missing_paths)
        ):
            with scratch_scope():
                handle_batch(files.read(paths), batch_id)

    def update_manifest() -> None:
        _record_new_files(files, manifest_path, reread_changed)

    filesystem.create_folder(spark, manifest_path)
    update_manifest()
    query = (
        spark.readStream.schema(_MANIFEST_SCHEMA)
        .options(maxFilesPerTrigger=1, maxFileAge=_UNLIMITED_FILE_AGE)
        .parquet(manifest_path)
        .writeStream.option(
            "checkpointLocation", f"{warehouse.root}/checkpoints/{name}"
        )
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(process_manifest_batch)
        .start()
    )
    if every:
        seconds = spark.sql(f"SELECT INTERVAL '{every}'").first()[0].total_seconds()
        InheritableThread(
            _poll_for_files,
            args=(query, update_manifest, seconds),
            session=spark,
            daemon=True,
        ).start()
    return query


def _record_new_files(
    files: FileStream, manifest_path: str, reread_changed: bool
) -> None:
    """Append new files to the manifest, oldest first. Empty files are skipped until they have content."""
    manifest = files.spark.read.schema(_MANIFEST_SCHEMA).parquet(manifest_path)
    landed_files = files.spark.read.load(
        files.folder, format="binaryFile", recursiveFileLookup=True
    )
    join_keys = manifest.columns if reread_changed else ["path"]
    new_files = (
        landed_files.filter(F.col("length") > 0)
        .select(manifest.columns)
        .join(manifest, join_keys, "left_anti")
    )
    if not new_files.isEmpty():
        writer = new_files.orderBy("modificationTime", "path").write
        writer.option("maxRecordsPerFile", files.files_per_batch).parquet(
            manifest_path, mode="append"
        )


def _poll_for_files(
    query: StreamingQuery, announce: Callable[[], None], seconds: float
) -> None:
    """Poll for new files while ``query`` runs. Query failures are left to the caller that awaits it."""
    with suppress(StreamingQueryException):
        while not query.awaitTermination(seconds):
            try:
                announce()
            except Exception:
                log.exception(
                    "could not list the landed files; trying again in %s seconds",
                    seconds,
                )
