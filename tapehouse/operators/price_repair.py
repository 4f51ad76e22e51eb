"""Compute the date ranges to refetch in order to fix issues found by the price audits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.functions.windows import before, so_far
from tapehouse.operators import price_audit

# Refetching a few valid days is cheaper than making a second request.
MAX_MERGE_GAP_DAYS = 7


def compute_refetch_ranges(
    prices: DataFrame, bars: DataFrame, max_gap_days: int = MAX_MERGE_GAP_DAYS
) -> DataFrame:
    """Return the date ranges to refetch from the vendor, each with its ``reasons``.

    They cover ``missing`` market days, ``invalid`` bars and periods that the feed's ``bars``
    show to be ``restated``. Ranges that overlap or are at most ``max_gap_days`` apart are merged
    into one request. As in a fetch window, ``end_date`` is exclusive.
    """
    invalid_bars = prices.filter(price_audit.is_invalid())
    issue_ranges = (
        price_audit.missing_market_days(prices)
        .select("ticker", "first_missing", "last_missing", F.lit("missing"))
        .union(invalid_bars.select("ticker", "date", "date", F.lit("invalid")))
        .union(
            price_audit.find_restatements(bars, prices).select(
                "ticker", "first_changed", "last_changed", F.lit("restated")
            )
        )
        .toDF("ticker", "first", "last", "reason")
    )
    window = Window.partitionBy("ticker").orderBy("first", "last", "reason")
    prev_max_end = F.max("last").over(before(window))
    return (
        issue_ranges.withColumn(
            "stands_apart", F.datediff("first", prev_max_end) - 1 > max_gap_days
        )
        .withColumn("request", F.count_if("stands_apart").over(so_far(window)))
        .groupBy("ticker", "request")
        .agg(
            F.min("first").alias("start_date"),
            F.date_add(F.max("last"), 1).alias("end_date"),
            F.sort_array(F.collect_set("reason")).alias("reasons"),
        )
        .drop("request")
    )
