"""Select the feed bars to load into the price table, and report on the load.

The feed is skewed: one ticker may account for a third of it. The price table holds one row per
ticker and day, so the feed is deduplicated on that key before any shuffle by ticker alone.
"""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.dates import previous_weekday
from tapehouse.functions.numeric import is_finite
from tapehouse.operators.bloom import bloom_prefilter
from tapehouse.operators.feed import VALUE_COLUMNS, latest_bars
from tapehouse.operators.joins import fits_in_broadcast
from tapehouse.sources.warehouse import INSERTED, UPDATED
from tapehouse.tables import PRICES

FULL = "full"
INCREMENTAL = "incremental"
UP_TO_DATE = "up_to_date"

MAX_SKIPPED_EXAMPLES = 10

# A ticker that needs more days than this is a backfill, and its older bars are filtered separately.
RECENT_DAYS = 14


def get_last_stored_dates(prices: DataFrame) -> DataFrame:
    """Return the latest stored date for each ticker, including bars without a close."""
    return prices.groupBy("ticker").agg(F.max("date").alias("last_date"))


def compute_fetch_windows(
    symbols: DataFrame, prices: DataFrame, as_of: date
) -> DataFrame:
    """Compute the date range to fetch for each distinct symbol, from ``start_date`` to ``end_date``.

    Loads stop at the last business day before ``as_of``, whose bar is final; the exclusive
    ``end_date`` is the day after. ``start_date`` is null for a symbol without prices, and both
    dates are null for one that is up to date.
    """
    cutoff = previous_weekday(as_of)
    last_date = F.col("last_date")
    status = F.col("status")
    tickers = symbols.select(F.col("symbol").alias("ticker")).dropna().distinct()
    return (
        tickers.join(get_last_stored_dates(prices), "ticker", "left")
        .withColumn(
            "status",
            F.when(last_date.isNull(), FULL)
            .when(last_date < cutoff, INCREMENTAL)
            .otherwise(UP_TO_DATE),
        )
        .withColumns(
            {
                "start_date": F.when(status == INCREMENTAL, F.date_add(last_date, 1)),
                "end_date": F.when(status != UP_TO_DATE, cutoff + timedelta(days=1)),
            }
        )
    )


def select_new_bars(bars: DataFrame, fetch_windows: DataFrame) -> DataFrame:
    """Return the latest version of every bar within its ticker's fetch window."""
    return _filter_to_windows(bars, fetch_windows, latest_bars).select(PRICES.columns)


def select_new_bar_keys(bars: DataFrame, fetch_windows: DataFrame) -> DataFrame:
    """Return the keys of ``select_new_bars`` without reading or comparing any price columns."""
    return _filter_to_windows(
        bars.select(*PRICES.key), fetch_windows, lambda keys: keys.distinct()
    )


def _filter_to_windows(
    bars: DataFrame,
    fetch_windows: DataFrame,
    deduplicate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    ranges = fetch_windows.filter(F.col("status") != UP_TO_DATE).select(
        F.col("ticker").alias("wanted"), "start_date", "end_date"
    )
    bars = _prefilter_by_date(bars, ranges)
    in_range = (
        (F.col("ticker") == F.col("wanted"))
        & (F.isnull("start_date") | (F.col("date") >= F.col("start_date")))
        & (F.col("date") < F.col("end_date"))
    )
    if fits_in_broadcast(ranges):
        return deduplicate(bars.join(F.broadcast(ranges), in_range, "left_semi"))
    return deduplicate(bars).join(ranges, in_range, "left_semi")


def _prefilter_by_date(bars: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return a superset of the bars in ``ranges``, using literal dates to allow predicate pushdown.

    Older bars are Bloom-filtered to new and backfilled tickers before they reach any shuffle.
    """
    bar_date = F.col("date")
    start_date = F.col("start_date")
    max_end, min_start, has_new = ranges.agg(
        F.max("end_date"), F.min(start_date), F.some(start_date.isNull())
    ).first()
    if max_end is None:
        return bars.limit(0)
    cutoff = max_end - timedelta(days=RECENT_DAYS)
    bars = (
        bars.filter(bar_date < max_end)
        if has_new
        else bars.filter((bar_date >= min_start) & (bar_date < max_end))
    )
    if not has_new and min_start >= cutoff:
        return bars
    backfill_tickers = ranges.filter(
        start_date.isNull() | (start_date < cutoff)
    ).select(F.col("wanted").alias("ticker"))
    return bars.filter(bar_date >= cutoff).union(
        bloom_prefilter(bars.filter(bar_date < cutoff), backfill_tickers)
    )


def build_load_report(fetch_windows: DataFrame, inserted_bars: DataFrame) -> DataFrame:
    """Report the count and date range of the bars inserted for each symbol, or why none were."""
    insert_stats = inserted_bars.groupBy("ticker").agg(
        F.count("*").alias("gained"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    outcome = (
        F.when(F.isnotnull("gained"), "loaded")
        .when(F.col("status") == UP_TO_DATE, UP_TO_DATE)
        .otherwise("no_data")
    )
    return (
        fetch_windows.select("ticker", "status")
        .join(insert_stats, "ticker", "left")
        .select(
            "ticker",
            outcome.alias("outcome"),
            F.coalesce("gained", F.lit(0)).alias("rows_inserted"),
            "first_date",
            "last_date",
        )
    )


def summarize_load_report(report: DataFrame) -> DataFrame:
    """Aggregate a load report into one row. Any symbol with no inserted rows counts as skipped."""
    is_skipped = F.col("rows_inserted") == 0
    skipped_examples = (
        report.filter(is_skipped)
        .orderBy("ticker")
        .limit(MAX_SKIPPED_EXAMPLES)
        .agg(F.sort_array(F.collect_list("ticker")))
    )
    return report.agg(
        F.count("*").alias("tickers"),
        F.coalesce(F.sum("rows_inserted"), F.lit(0)).alias("rows_inserted"),
        F.count_if(is_skipped).alias("skipped_tickers"),
    ).withColumn("first_skipped", skipped_examples.scalar())


def find_late_bars(daily_bars: DataFrame, prices: DataFrame) -> DataFrame:
    """Find late-arriving bars: those missing from ``prices`` that predate their ticker's last stored bar.

    An incremental load never picks these up. ``daily_bars`` has one row per ticker and day.
    """
    return (
        daily_bars.join(prices, list(PRICES.key), "left_anti")
        .join(get_last_stored_dates(prices), "ticker")
        .filter(F.col("date") < F.col("last_date"))
        .select(daily_bars.columns)
    )


def find_corrections(bars: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the latest bars that are missing from or differ from ``prices``, with an upsert ``action``.

    Bars without a finite close are filtered out first, so that they never overwrite a valid bar.
    """
    values = F.struct(*VALUE_COLUMNS)
    stored_bars = prices.select(*PRICES.key, values.alias("stored"))
    action = F.when(F.isnull("stored"), INSERTED).when(
        values != F.col("stored"), UPDATED
    )
    return (
        latest_bars(bars.filter(is_finite("close")))
        .join(stored_bars, list(PRICES.key), "left")
        .select(*PRICES.columns, action.alias("action"))
        .dropna(subset="action")
    )
