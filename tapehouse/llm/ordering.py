"""Skew-resistant running totals, and a sort key that recovers the write order of stored rows."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.llm.corpus import materialize_narrow
from tapehouse.operators.joins import join_lookup, with_size_statistics


def with_offset(
    df: DataFrame,
    value_col: str,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``offset``: the sum of ``value_col`` over the preceding rows in the same group.

    Rows are range-partitioned evenly, regardless of group skew. Each partition is summed
    independently, and only the per-partition subtotals are combined within a group. Null keys form
    their own group. ``order_by`` must define a total order, and ``df`` is scanned twice.
    """
    partitioned = materialize_narrow(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    ).withColumn("_group", F.struct(F.lit(True).alias("_all"), *group_by))
    partition_keys = ["_group", "_range"]
    running_subtotal = F.sum("subtotal").over(
        Window.partitionBy("_group").orderBy("_range")
    )
    partition_offsets = (
        partitioned.groupBy(partition_keys)
        .agg(F.sum(value_col).alias("subtotal"))
        .select(*partition_keys, (running_subtotal - F.col("subtotal")).alias("_start"))
    )
    running_window = (
        Window.partitionBy(partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return join_lookup(
        partitioned, with_size_statistics(partition_offsets), partition_keys
    ).select(
        *df.columns,
        (
            F.col("_start") + F.sum(value_col).over(running_window) - F.col(value_col)
        ).alias("offset")
    )


def write_order_key(df: DataFrame) -> Column:
    """Return a sort key for the write order of a Parquet table, or the current order of other inputs.

    Spark reads a table's largest files first, so a sorted table is not read back in sorted order.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return F.monotonically_increasing_id()
    part_number = F.regexp_extract(metadata["file_name"], r"^part-(\d+)", 1).try_cast(
        "long"
    )
    return F.struct(
        part_number.alias("part"),
        metadata["file_name"].alias("file"),
        metadata["row_index"].alias("row"),
    )
