"""Scratch space for intermediate results, kept on shared storage to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tapehouse.errors import ConfigurationError
from tapehouse.session import setting
from tapehouse.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It may be unset only in local mode, where it defaults to the system's temporary directory.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise ConfigurationError(
        f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a unique, empty folder that is deleted when the ``scratch_scope`` or application ends."""
    folder = filesystem.TemporaryFolder(spark, get_checkpoint_dir(spark))
    if exit_stack := _scratch_scope.get():
        exit_stack.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in a block when the block exits.

    Intended for long-running applications. DataFrames created in the block are invalid after it.
    """
    with ExitStack() as exit_stack:
        exit_stack.callback(_scratch_scope.reset, _scratch_scope.set(exit_stack))
        yield


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete the shuffle files of each action in a block as soon as that action ends.

    Otherwise they remain until the driver runs garbage collection, and accumulate in loops.
    """
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch space as Parquet and read it back, so it is computed only once.

    This truncates lineage like a checkpoint. Parquet also gives the join planner accurate size
    statistics and allows column pruning in downstream reads.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
