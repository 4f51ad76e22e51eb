"""A point-in-time (SCD Type 2) history of closes, for research without look-ahead bias."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.functions.dates import truncate_to_minute
from tapehouse.functions.numeric import is_finite
from tapehouse.functions.windows import before, so_far
from tapehouse.operators.skew import (
    repartition_by_key,
    estimate_num_partitions,
    apply_with_skew_handling,
)
from tapehouse.sources.scratch import materialize
from tapehouse.tables import PRICES


def close_versions(bars: DataFrame) -> DataFrame:
    """Return one row per version of each ticker's daily close, with its validity interval.

    A version starts whenever the close differs from the previously fetched one, and the current
    version has a null ``valid_to``. Ties on ``fetched_at`` resolve to the smallest close.

    A ticker that is polled all day can have an unbounded number of quotes per date. Hot keys that
    are too large for one task are partitioned by minute, with the same result. The partition count
    scales with the number of quotes, so that memory per task stays bounded.
    """
    quotes = bars.filter(is_finite("close")).select(*PRICES.key, "fetched_at", "close")
    num_partitions = estimate_num_partitions(quotes)
    return apply_with_skew_handling(
        quotes,
        PRICES.key,
        ordinary=lambda df: _versions_by_day(df, num_partitions),
        hot=lambda df: _versions_by_minute(df, num_partitions),
        partitions=num_partitions,
    )


def _versions_by_day(quotes: DataFrame, num_partitions: int) -> DataFrame:
    return _build_versions(
        _min_close_per_fetch(repartition_by_key(quotes, PRICES.key, num_partitions)),
        PRICES.key,
    )


def _min_close_per_fetch(quotes: DataFrame) -> DataFrame:
    return quotes.groupBy(*PRICES.key, "fetched_at").agg(F.min("close").alias("close"))


def _build_versions(closes: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*key_cols).orderBy("fetched_at")
    return (
        closes.withColumn("previous", F.lag("close").over(window))
        .filter(~F.col("close").eqNullSafe(F.col("previous")))
        .select(
            *key_cols,
            F.row_number().over(window).alias("version"),
            "close",
            F.col("fetched_at").alias("valid_from"),
            F.lead("fetched_at").over(window).alias("valid_to"),
        )
    )


def _versions_by_minute(quotes: DataFrame, num_partitions: int) -> DataFrame:
    """Build versions within each minute, then merge them across boundaries using per-minute summaries."""
    minute_key = [*PRICES.key, "minute"]
    closes = _min_close_per_fetch(quotes).withColumn(
        "minute", truncate_to_minute("fetched_at")
    )
    minute_versions = materialize(
        _build_versions(
            repartition_by_key(closes, minute_key, num_partitions), minute_key
        )
    )

    day_window = Window.partitionBy(*PRICES.key)
    ordered_window = day_window.orderBy("minute")
    following_window = before(day_window.orderBy(F.desc("minute")))
    is_continuation = F.col("continues")
    first_change = F.when(is_continuation, F.col("second_from")).otherwise(
        F.col("first_from")
    )
    cumulative_versions = F.sum(F.col("size") - is_continuation.cast("int")).over(
        so_far(ordered_window)
    )
    minute_boundaries = (
        minute_versions.groupBy(minute_key)
        .agg(
            F.count("*").alias("size"),
            F.min_by("close", "version").alias("first_close"),
            F.max_by("close", "version").alias("last_close"),
            F.min("valid_from").alias("first_from"),
            F.min("valid_to").alias("second_from"),
        )
        .withColumn(
            "continues",
            F.col("first_close").eqNullSafe(F.lag("last_close").over(ordered_window)),
        )
        .select(
            *minute_key,
            "continues",
            (cumulative_versions - F.col("size")).alias("shift"),
            F.min(first_change).over(following_window).alias("next_change"),
        )
    )
    return (
        minute_versions.join(minute_boundaries, minute_key)
        .filter(~is_continuation | (F.col("version") > 1))
        .select(
            *PRICES.key,
            (F.col("version") + F.col("shift")).cast("int").alias("version"),
            "close",
            "valid_from",
            F.coalesce("valid_to", "next_change").alias("valid_to"),
        )
    )
