"""Completeness, regularity and freshness scores for each price history.

Scoring never sorts or shuffles individual bars. They are first pre-aggregated map-side into one
summary per ticker and block of consecutive days, with a bitmask marking the days that have a bar.
A ticker that was downloaded a million times therefore causes no skew, and a streaming query can
keep the same summaries as its state.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.functions.dates import count_weekdays, is_weekday, previous_weekday
from tapehouse.functions.numeric import ZERO_PRICE, is_finite
from tapehouse.functions.windows import ticker_window

# One day per bit of a 64-bit integer, excluding the sign bit.
BLOCK_DAYS = 63

# A weekend leaves 2 days without a bar, and a long weekend 3.
LONG_GAP_DAYS = 3

_SCORES_SQL = """
WITH dated AS (
    -- In binary, a mask runs from the block's last bar back to the block's start. Once its
    -- trailing zeros are gone, every run of zeros is a gap.
    SELECT *,
           trim(TRAILING '0' FROM bin(day_mask)) AS days,
           date_add(block_start, length(bin(day_mask)) - 1) AS block_last,
           date_sub(block_last, length(days) - 1) AS block_first
    FROM {blocks}
),
linked AS (
    SELECT *,
           datediff(block_first, lag(block_last) OVER in_order) - 1 AS gap_before,
           length(array_max(split(days, '1'))) AS widest_inside,
           mean_close - sum(num_rows * mean_close) OVER whole / sum(num_rows) OVER whole AS drift
    FROM dated
    WINDOW whole AS (PARTITION BY ticker), in_order AS (PARTITION BY ticker ORDER BY block_start)
),
totals AS (
    SELECT ticker,
           min(block_first) AS first_date,
           max(block_last) AS last_date,
           datediff(max(block_last), min(block_first)) + 1 AS span,
           sum(num_rows) AS points,
           sum(bit_count(day_mask)) AS dates,
           sum(num_zero_close) AS zeros,
           max(greatest(widest_inside, gap_before)) AS largest_gap,
           sum(regexp_count(days, '10000')) + count_if(gap_before > 3) AS gaps_above_3,
           sum(regexp_count(days, '1000000')) + count_if(gap_before > 5) AS gaps_above_5,
           sum(num_rows * (var_close + drift * drift)) AS squared_error,
           sum(bit_count(day_mask)) > 1 OR min(min_close) < max(max_close) AS has_neighbours
    FROM linked
    GROUP BY ticker
)
-- The ratios are divided as decimals, since a double may fall on either side of an exact half.
SELECT ticker,
       first_date,
       last_date,
       span AS data_duration_days,
       points AS num_data_points,
       double(round(CAST(points AS DECIMAL(19)) / span, 3)) AS completeness_ratio,
       CASE WHEN dates > 1 THEN largest_gap WHEN has_neighbours THEN -1 END AS largest_gap_days,
       CASE WHEN has_neighbours THEN gaps_above_3 END AS num_gaps_gt_3_days,
       CASE WHEN has_neighbours THEN gaps_above_5 END AS num_gaps_gt_5_days,
       round(sqrt(try_divide(squared_error, points - 1)), 5) AS std_close,
       zeros AS num_zero_close,
       double(round(CAST(dates AS DECIMAL(19)) / span, 3)) AS weekday_coverage,
       last_date >= date_sub(:as_of, 1) AS has_recent_data,
       points - dates AS num_duplicate_dates
FROM totals
"""


def price_quality(prices: DataFrame, as_of: date) -> DataFrame:
    """Compute one row of quality scores per ticker with a finite close, ignoring other closes.

    ``prices`` may have duplicate dates. Duplicates count as data points, so ``completeness_ratio``
    can exceed 1, whereas ``weekday_coverage`` counts each date once. Both divide by calendar days.
    A gap is the number of days missing between consecutive observations. The gap columns are
    null for a single observation, and the largest gap is -1 if differing closes share the only date.
    """
    return score_blocks(summarize_blocks(prices), as_of)


def summarize_blocks(prices: DataFrame) -> DataFrame:
    """Aggregate finite closes into a day bitmask and summary statistics per ticker and block."""
    agg_exprs = (
        "bit_or(shiftleft(1L, day_in_block)) AS day_mask",
        "count(*) AS num_rows",
        f"count_if(close <= {ZERO_PRICE}) AS num_zero_close",
        "avg(close) AS mean_close",
        "var_pop(close) AS var_close",
        "min(close) AS min_close",
        "max(close) AS max_close",
    )
    return (
        prices.filter(is_finite("close"))
        .withColumn("day_in_block", F.pmod(F.unix_date("date"), F.lit(BLOCK_DAYS)))
        .groupBy("ticker", F.date_sub("date", "day_in_block").alias("block_start"))
        .agg(*map(F.expr, agg_exprs))
    )


def combine_blocks(blocks: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge partial summaries into one per block, equivalent to ``summarize_blocks`` on all their rows."""
    group_cols = [*extra_keys, "ticker", "block_start"]
    agg_exprs = (
        "bit_or(day_mask) AS day_mask",
        "sum(num_rows) AS num_rows",
        "sum(num_zero_close) AS num_zero_close",
        "max(pooled) AS mean_close",
        "sum(num_rows * (var_close + pow(mean_close - pooled, 2))) / sum(num_rows) AS var_close",
        "min(min_close) AS min_close",
        "max(max_close) AS max_close",
    )
    window = Window.partitionBy(group_cols)
    pooled_mean = F.sum(F.col("num_rows") * F.col("mean_close")).over(window) / F.sum(
        "num_rows"
    ).over(window)
    return (
        blocks.withColumn("pooled", pooled_mean)
        .groupBy(group_cols)
        .agg(*map(F.expr, agg_exprs))
    )


def score_blocks(blocks: DataFrame, as_of: date) -> DataFrame:
    """Compute the ``price_quality`` scores from the output of ``summarize_blocks``."""
    return blocks.sparkSession.sql(_SCORES_SQL, args={"as_of": as_of}, blocks=blocks)


def find_long_gaps(prices: DataFrame, threshold_days: int = LONG_GAP_DAYS) -> DataFrame:
    """Find each gap of more than ``threshold_days`` days between a ticker's finite closes."""
    return (
        prices.filter(is_finite("close"))
        .select(
            "ticker", "date", F.lead("date").over(ticker_window()).alias("next_date")
        )
        .withColumn("gap_days", F.datediff("next_date", "date") - 1)
        .filter(F.col("gap_days") > threshold_days)
        .withColumn(
            "missing_weekdays",
            count_weekdays(F.date_add("date", 1), F.date_sub("next_date", 1)),
        )
    )


def compute_business_day_coverage(prices: DataFrame, as_of: date) -> DataFrame:
    """Compute coverage and freshness in business days, given one row per ticker and date.

    The quality scores count calendar days, so a complete history covers only five sevenths and
    every ticker is stale on a Monday. Here a complete history scores 1.
    """
    weekdays_in_span = count_weekdays("first_date", "last_date").cast("bigint")
    return (
        prices.filter(is_finite("close"))
        .groupBy("ticker")
        .agg(
            F.count("*").alias("num_unique_days"),
            F.count_if(is_weekday("date")).alias("num_weekdays"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .select(
            "ticker",
            "num_unique_days",
            "num_weekdays",
            weekdays_in_span.alias("weekdays_in_span"),
            F.try_divide("num_weekdays", weekdays_in_span).alias("weekday_share"),
            (F.col("last_date") >= previous_weekday(as_of)).alias(
                "has_last_business_day"
            ),
        )
    )
