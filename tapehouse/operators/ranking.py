"""Exact ranks and medians of groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.functions.numeric import clamp
from tapehouse.operators.joins import join_lookup, with_size_statistics
from tapehouse.sources.scratch import materialize

# The quantile sketch's relative rank error is at most 1 / accuracy; the margin allows twice that.
_SKETCH_ACCURACY = 10_000
_BRACKET_MARGIN = 2 / _SKETCH_ACCURACY


def with_rank(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based ``rank`` within its group, and the ``group_size``.

    The rows are range-partitioned evenly, then sorted and numbered within each partition. Only the
    counts per group and partition are combined to compute each partition's offset. ``df`` is read
    twice, since Spark samples it to choose the range boundaries. Group keys must not be null.
    """
    offset_key = [*group_cols, "_range"]
    sorted_df = materialize(
        df.repartitionByRange(*group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        sorted_df.groupBy(offset_key)
        .agg(F.count("*").alias("size"), F.max("_place").alias("last"))
        .select(
            *offset_key,
            (F.sum("size").over(group_window.orderBy("_range")) - F.col("last")).alias(
                "_shift"
            ),
            F.sum("size").over(group_window).alias("group_size"),
        )
    )
    return join_lookup(sorted_df, with_size_statistics(offsets), offset_key).select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias("rank"), "group_size"
    )


def exact_median_by_date(df: DataFrame, value_col: str) -> DataFrame:
    """Compute the exact ``median`` of ``value_col`` for each date.

    Spark's median holds all distinct values of a group in one task's memory. A first pass
    therefore uses approximate quantiles to find tight bounds that are guaranteed to contain the
    median. Clamping values to these bounds preserves the median and leaves only a small fraction
    of the distinct values. ``df`` is read twice.
    """
    quantiles = [0.5 - _BRACKET_MARGIN, 0.5 + _BRACKET_MARGIN]
    bounds = df.groupBy("date").agg(
        F.percentile_approx(value_col, quantiles, _SKETCH_ACCURACY).alias("_bracket")
    )
    clamped = clamp(F.col(value_col), F.col("_bracket")[0], F.col("_bracket")[1])
    # Safe to broadcast: there is only one row per date.
    return (
        df.join(F.broadcast(bounds), "date")
        .groupBy("date", clamped.alias("narrowed"))
        .count()
        .groupBy("date")
        .agg(F.percentile("narrowed", 0.5, F.col("count")).alias("median"))
    )
