"""Running totals for streams, stored as partitioned Parquet so a batch only rewrites affected partitions."""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.sources import filesystem
from tapehouse.sources.scratch import materialize


def add_to_totals(
    folder: str,
    increments: DataFrame,
    batch_id: int,
    combine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge one batch's ``increments`` into the stored totals and return the updated partitions.

    ``part`` is a low-cardinality partition column, such as a date. Each affected partition is
    rewritten under ``part=<value>/batch=<id>-<time>``, and no other partition is read. Spark starts
    a batch only after the previous one has finished, so the latest folder of an earlier batch is
    always complete, and a replayed batch simply ignores the output of its previous attempts.
    """
    spark = increments.sparkSession
    padded_batch_id = f"{batch_id:012d}"
    increments = materialize(increments)
    previous_paths = []
    for (partition,) in increments.select("part").distinct().collect():
        batch_paths = filesystem.glob(spark, f"{folder}/part={partition}/batch=*")
        previous_paths += [
            path for path in batch_paths if path.rpartition("=")[2] < padded_batch_id
        ][-1:]
    if previous_paths:
        stored = (
            spark.read.schema(increments.schema)
            .option("basePath", folder)
            .parquet(*previous_paths)
        )
        increments = materialize(
            combine(increments.union(stored.select(increments.columns)))
        )
    versioned = increments.withColumn(
        "batch", F.lit(f"{padded_batch_id}-{time.time_ns()}")
    )
    versioned.hint("rebalance", "part").write.partitionBy("part", "batch").parquet(
        folder, mode="append"
    )
    return increments
