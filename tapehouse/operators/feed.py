"""Normalize and deduplicate the vendor price feed, which has many rows per ticker and date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.operators.dedupe import first_per_key
from tapehouse.operators.skew import (
    repartition_by_key,
    estimate_num_partitions,
    apply_with_skew_handling,
)
from tapehouse.tables import PRICE_FEED, PRICES

PRICE_COLUMNS = ("open", "high", "low", "close")
VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")


def has_null_key() -> Column:
    """Return whether a feed row has a null ticker or timestamp and therefore cannot be stored."""
    return F.isnull("ticker") | F.isnull("bar_time")


def rejected_rows(feed: DataFrame) -> DataFrame:
    """Return the feed rows that ``normalize_feed`` drops."""
    return PRICE_FEED.conform(feed).filter(has_null_key())


def normalize_feed(feed: DataFrame) -> DataFrame:
    """Convert feed rows to the price table's schema, plus ``fetched_at`` and ``download_id``.

    Timestamps are truncated to dates and NaN becomes null. Duplicates are kept, and values are
    not validated.
    """
    return (
        PRICE_FEED.conform(feed)
        .filter(~has_null_key())
        .select(
            "ticker",
            F.col("bar_time").cast("date").alias("date"),
            *(F.nanvl(name, F.lit(None)).alias(name) for name in PRICE_COLUMNS),
            "volume",
            "fetched_at",
            "download_id",
        )
    )


def latest_bars(bars: DataFrame) -> DataFrame:
    """Return the most recently fetched bar per ticker and date, breaking ties by lowest values."""
    order_by = [F.desc("fetched_at"), *map(F.asc_nulls_last, VALUE_COLUMNS)]
    return first_per_key(bars, PRICES.key, order_by)


def get_latest_closes(bars: DataFrame) -> DataFrame:
    """Return the most recently fetched close per ticker and date, breaking ties by lowest close."""
    closes = bars.select("ticker", "date", "close", "fetched_at")
    return first_per_key(closes, PRICES.key, [F.desc("fetched_at"), "close"])


def key_conflicts(bars: DataFrame) -> DataFrame:
    """Summarize duplicate (ticker, date) keys. ``num_versions`` is 1 if all their values agree."""
    num_partitions = estimate_num_partitions(bars)
    return apply_with_skew_handling(
        bars,
        PRICES.key,
        ordinary=lambda df: _conflicts_by_ranking(
            repartition_by_key(df, PRICES.key, num_partitions)
        ),
        hot=_conflicts_by_counting,
        partitions=num_partitions,
    )


def _conflicts_by_ranking(bars: DataFrame) -> DataFrame:
    """Find conflicts using the maximum dense rank as a distinct count, which needs one shuffle."""
    key_window = Window.partitionBy(*PRICES.key)
    ranked = bars.withColumns(
        {
            "download_no": F.dense_rank().over(key_window.orderBy("download_id")),
            "version_no": F.dense_rank().over(key_window.orderBy(*VALUE_COLUMNS)),
        }
    )
    return _aggregate_conflicts(ranked, F.max("download_no"), F.max("version_no"))


def _conflicts_by_counting(bars: DataFrame) -> DataFrame:
    """Find conflicts using distinct counts.

    This shuffles three copies of every row, but partitions them by value, which spreads a hot key
    across tasks.
    """
    num_versions = F.count_distinct(F.struct(*VALUE_COLUMNS))
    return _aggregate_conflicts(bars, F.count_distinct("download_id"), num_versions)


def _aggregate_conflicts(
    bars: DataFrame, num_downloads: Column, num_versions: Column
) -> DataFrame:
    return (
        bars.groupBy(*PRICES.key)
        .agg(
            F.count("*").alias("num_rows"),
            num_downloads.cast("bigint").alias("num_downloads"),
            num_versions.cast("bigint").alias("num_versions"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
        )
        .filter(F.col("num_rows") > 1)
    )
