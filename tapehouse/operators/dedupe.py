"""Deduplication and top-N selection by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts first by ``order_by``."""
    return top_per_key(df, key_columns, order_by, 1, "_rank").drop("_rank")


def top_per_key(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, numbered from 1 in ``rank_column``.

    Spark plans a filter on ``row_number`` as a window group limit before the shuffle, so each
    task shuffles at most ``limit`` rows per key, even for a key with billions of rows.
    """
    ranked = df.withColumn(
        rank_column,
        F.row_number().over(Window.partitionBy(*key_columns).orderBy(*order_by)),
    )
    return ranked.filter(F.col(rank_column) <= limit)
