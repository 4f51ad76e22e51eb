"""Join helpers that broadcast inputs known to be small and otherwise salt hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.operators.skew import get_salt_bucket_counts
from tapehouse.sources.scratch import materialize


def fits_in_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size for ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def with_size_statistics(df: DataFrame) -> DataFrame:
    """Return ``df`` with size statistics that are reliable enough for join planning.

    Spark estimates an aggregate to be about as large as its input, and would shuffle the large
    side of a join before learning the actual size. ``df`` is therefore materialized unless its
    estimate is already within the broadcast threshold.
    """
    return df if fits_in_broadcast(df) else materialize(df)


def prefilter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``df`` to the rows matching ``keys`` with a broadcast semi join, if possible.

    This is only an optimization for a later join: if ``keys`` is too large, all rows are returned.
    """
    if fits_in_broadcast(keys):
        return df.join(F.broadcast(keys), keys.columns, "left_semi")
    return df


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` with few rows per key.

    A small lookup is broadcast. Otherwise each hot key is salted by row hash into a number of
    buckets proportional to its size, and only the lookup rows of hot keys are replicated. ``how``
    must be an inner or left join of any kind, and the join key types must match on both sides.
    """
    if fits_in_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(on), how)

    num_buckets = get_salt_bucket_counts(df, on)
    if num_buckets is None:
        return df.join(lookup, list(on), how)
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*df.columns), num_buckets))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")
