"""Data quality queries on the price histories."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse import Landing, Warehouse
from tapehouse.operators import price_audit, price_repair, splits
from tapehouse.operators import price_quality as scoring
from tapehouse.operators.feed import normalize_feed
from tapehouse.plans import models, prices
from tapehouse.queries import AS_OF
from tapehouse.tables import PRICE_QUALITY, PRICES

# Use a Monday, when business-day and calendar-day freshness checks give different results.
WEEK_START = AS_OF - timedelta(days=AS_OF.weekday())


def price_quality(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Rebuild, validate and return the quality table, with fourteen metrics per stored ticker."""
    return models.build_quality(Warehouse(spark, data_dir).sandbox(PRICES), as_of)


def feed_price_quality(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the ``price_quality`` metrics on the landed feed, including duplicates."""
    return scoring.price_quality(
        normalize_feed(Landing(spark, data_dir).price_feed()), as_of
    )


def price_quality_incremental(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the quality table after rescoring only the tickers with late-arriving bars."""
    warehouse = Warehouse(spark, data_dir).sandbox(PRICES)
    rescored_df = prices.backfill_and_rescore(
        warehouse, Landing(spark, data_dir).price_feed(), as_of
    )
    return (
        warehouse.read(PRICE_QUALITY)
        .select(
            "ticker",
            "first_date",
            "last_date",
            "num_data_points",
            "largest_gap_days",
            "num_gaps_gt_3_days",
            "std_close",
        )
        .join(
            rescored_df.select("ticker", F.lit(True).alias("refreshed")),
            "ticker",
            "left",
        )
        .fillna({"refreshed": False})
    )


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long date gaps in the stored price histories."""
    return scoring.find_long_gaps(Warehouse(spark, data_dir).read(PRICES))


def day_coverage(
    spark: SparkSession, data_dir: str, as_of: date = WEEK_START
) -> DataFrame:
    """Return each ticker's coverage and freshness in business days."""
    return scoring.compute_business_day_coverage(
        Warehouse(spark, data_dir).read(PRICES), as_of
    )


def bar_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per quarantined bar and violated rule."""
    quarantine_df = prices.quarantine_bad_bars(
        Warehouse(spark, data_dir).sandbox(PRICES)
    )
    return quarantine_df.select(
        "ticker", "date", F.explode("broken_rules").alias("rule")
    )


def daily_load_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of active tickers that have a bar on each weekday."""
    return price_audit.compute_daily_coverage(Warehouse(spark, data_dir).read(PRICES))


def missing_market_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of consecutive trading days missing from each ticker's history."""
    return price_audit.missing_market_days(Warehouse(spark, data_dir).read(PRICES))


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of consecutive bars with an unchanged close price."""
    return price_audit.find_stale_runs(Warehouse(spark, data_dir).read(PRICES))


def price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return abrupt price changes, classified as bad ticks or persistent level shifts."""
    return price_audit.price_jumps(Warehouse(spark, data_dir).read(PRICES))


def price_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers whose stored close prices no longer match the vendor feed."""
    bars_df = normalize_feed(Landing(spark, data_dir).price_feed())
    return price_audit.find_restatements(
        bars_df, Warehouse(spark, data_dir).read(PRICES)
    )


def price_refetch_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges to refetch to repair missing, invalid and restated bars."""
    bars_df = normalize_feed(Landing(spark, data_dir).price_feed())
    return price_repair.compute_refetch_ranges(
        Warehouse(spark, data_dir).read(PRICES), bars_df
    )


def unannounced_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock splits inferred from restated close prices that have no active announcement."""
    landing = Landing(spark, data_dir)
    prices_df = Warehouse(spark, data_dir).read(PRICES)
    announced_df = splits.get_announced_splits(landing.corporate_actions())
    return splits.detect_unannounced_splits(
        prices_df, normalize_feed(landing.price_feed()), announced_df
    )


def split_adjusted_prices(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the stored close prices, back-adjusted for subsequent stock splits."""
    announced_df = splits.get_announced_splits(
        Landing(spark, data_dir).corporate_actions()
    )
    splits_df = announced_df.filter(F.col("ex_date") <= as_of).union(
        unannounced_splits(spark, data_dir)
    )
    return splits.adjust_closes_for_splits(
        Warehouse(spark, data_dir).read(PRICES), splits_df
    )
