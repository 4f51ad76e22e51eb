"""Queries on the price feed and price ingestion."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse import Landing, Warehouse
from tapehouse.operators import feed, price_load
from tapehouse.operators.joins import with_size_statistics
from tapehouse.plans import prices, runs
from tapehouse.queries import AS_OF
from tapehouse.sources.warehouse import UPDATED
from tapehouse.tables import PRICE_QUALITY, PRICES, SYMBOLS


def price_fetch_windows(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the date range to fetch for each listed symbol."""
    warehouse = Warehouse(spark, data_dir)
    prices_df = warehouse.read(PRICES, missing_ok=True)
    return price_load.compute_fetch_windows(warehouse.read(SYMBOLS), prices_df, as_of)


def price_feed_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the feed to the price table's schema without deduplicating it."""
    feed_df = Landing(spark, data_dir).price_feed()
    prices.count_rejected_rows(feed_df)
    return feed.normalize_feed(feed_df).select(PRICES.columns)


def feed_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's duplicate (ticker, date) keys with their distinct version counts."""
    return feed.key_conflicts(_read_feed_bars(spark, data_dir))


def price_ingest(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the full price table after an incremental load."""
    warehouse = Warehouse(spark, data_dir).sandbox(SYMBOLS, PRICES)
    prices.ingest_prices(warehouse, Landing(spark, data_dir).price_feed(), as_of)
    return warehouse.read(PRICES)


def price_ingest_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return a per-symbol dry-run report of an incremental load, without writing any bars."""
    windows_df = with_size_statistics(price_fetch_windows(spark, data_dir, as_of))
    new_keys_df = price_load.select_new_bar_keys(
        _read_feed_bars(spark, data_dir), windows_df
    )
    return price_load.build_load_report(windows_df, new_keys_df)


def price_ingest_totals(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate ``price_ingest_report`` into a single summary row."""
    return price_load.summarize_load_report(
        with_size_statistics(price_ingest_report(spark, data_dir, as_of))
    )


def price_refresh(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the main quality metrics and inserted row count per ticker after the daily pipeline."""
    warehouse = Warehouse(spark, data_dir).sandbox(SYMBOLS, PRICES)
    runs.refresh_prices(warehouse, Landing(spark, data_dir), as_of)
    insert_counts_df = warehouse.read(prices.LOAD_REPORT).select(
        "ticker", "rows_inserted"
    )
    return (
        warehouse.read(PRICE_QUALITY)
        .join(insert_counts_df, "ticker", "left")
        .fillna({"rows_inserted": 0})
        .select(
            "ticker",
            "rows_inserted",
            "first_date",
            "last_date",
            "num_data_points",
            "largest_gap_days",
            "std_close",
            "num_zero_close",
            "has_recent_data",
        )
    )


def price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full price table after upserting the feed, with each row's merge action."""
    warehouse = Warehouse(spark, data_dir).sandbox(PRICES)
    existing_df = warehouse.read(PRICES)
    changes_df = prices.merge_prices(warehouse, Landing(spark, data_dir).price_feed())
    unchanged_df = existing_df.join(
        changes_df.filter(F.col("action") == UPDATED), list(PRICES.key), "left_anti"
    )
    return changes_df.unionByName(unchanged_df.withColumn("action", F.lit("unchanged")))


def price_late_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-arriving bars that a backfill inserts into the stored price histories."""
    warehouse = Warehouse(spark, data_dir).sandbox(PRICES)
    return prices.backfill_prices(warehouse, Landing(spark, data_dir).price_feed())


def price_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each close price in the feed (SCD Type 2)."""
    warehouse = Warehouse(spark, data_dir).sandbox()
    return prices.build_close_versions(warehouse, Landing(spark, data_dir).price_feed())


def _read_feed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.normalize_feed(Landing(spark, data_dir).price_feed())
