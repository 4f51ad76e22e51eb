"""Hot key detection and partitioning helpers for skewed data."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKETS_PER_PARTITION = 64

# Salt buckets are hash partitioned. Using several per partition evens out collisions.
_SHARES_PER_PARTITION = 16

# Grouping and sorting this many narrow numeric rows takes a few hundred megabytes.
_ROWS_PER_TASK = 500_000


def get_salt_bucket_counts(
    df: DataFrame, key: Sequence[str], partitions: int | None = None
) -> Column | None:
    """Return a column with the number of salt buckets for each key, or None if no key is hot.

    A key is hot if it has more rows than the average shuffle partition; other keys get one salt bucket.
    Keys are counted in a fixed number of hash buckets, so the shuffle and the collected result stay
    small regardless of key cardinality. The few non-skewed keys that share a hash bucket with a hot
    key are also salted, which is harmless. ``partitions`` defaults to the session's shuffle partitions.
    """
    partitions = partitions or get_shuffle_partitions(df)
    hash_bucket = F.pmod(F.xxhash64(*key), F.lit(partitions * _BUCKETS_PER_PARTITION))
    bucket_sizes = dict(df.groupBy(hash_bucket).count().collect())
    avg_partition_size = sum(bucket_sizes.values()) / partitions
    salt_counts = {
        bucket_id: math.ceil(size / avg_partition_size * _SHARES_PER_PARTITION)
        for bucket_id, size in bucket_sizes.items()
        if size > max(avg_partition_size, _SHARES_PER_PARTITION)
    }
    if not salt_counts:
        return None
    salt_count_map = F.map_from_arrays(
        F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
    )
    return F.coalesce(
        F.try_element_at(salt_count_map, hash_bucket.cast("int")), F.lit(1)
    )


def apply_with_skew_handling(
    df: DataFrame,
    key: Sequence[str],
    ordinary: Callable[[DataFrame], DataFrame],
    hot: Callable[[DataFrame], DataFrame],
    partitions: int | None = None,
) -> DataFrame:
    """Apply a per-key transformation, using a separate implementation for hot keys.

    ``ordinary`` is the fast path, which processes all rows of a key in one task. Only rows with
    hot keys, if any, are passed to ``hot``, which distributes them across tasks.
    """
    salt_counts = get_salt_bucket_counts(df, key, partitions)
    if salt_counts is None:
        return ordinary(df)
    return ordinary(df.filter(salt_counts == 1)).unionByName(
        hot(df.filter(salt_counts > 1))
    )


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate the partition count for narrow rows, with the session's shuffle partitions as the minimum.

    Spark coalesces small partitions of an aggregation or window but never splits large ones, so
    with a fixed partition count, memory per task grows with the table.
    """
    return max(get_shuffle_partitions(df), math.ceil(df.count() / _ROWS_PER_TASK))


def repartition_by_key(df: DataFrame, key: Sequence[str], partitions: int) -> DataFrame:
    """Repartition by ``key``. Spark may coalesce the result unless ``partitions`` exceeds the session's setting."""
    if partitions > get_shuffle_partitions(df):
        return df.repartition(partitions, *key)
    return df.repartition(*key)


def spread(df: DataFrame, *key: Column | str) -> DataFrame:
    """Repartition to a fixed partition count so Spark does not coalesce small but compute-heavy data."""
    return df.repartition(get_shuffle_partitions(df), *key)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return ``spark.sql.shuffle.partitions`` for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
