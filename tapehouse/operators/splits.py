"""Detect stock splits and adjust the stored closes for them.

A split is applied only if a vendor notice or the vendor's restated history confirms it. A price
jump alone could also be a crash, so it is left unadjusted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.functions.numeric import is_finite, is_valid_price
from tapehouse.functions.windows import so_far, ticker_window
from tapehouse.operators.dedupe import first_per_key
from tapehouse.operators.feed import get_latest_closes

METHOD_NOTICE = "notice"
METHOD_RESTATEMENT = "restatement"

# Dividend adjustments fall below this ratio; a 5:4 split is above it.
MIN_SPLIT_RATIO = 1.2
# A bad tick can shift a detected split by one bar, so notices within this many days still match.
NOTICE_TOLERANCE_DAYS = 4


def get_announced_splits(actions: DataFrame) -> DataFrame:
    """Return valid announced splits: ``ticker``, ``ex_date``, ``new_shares`` per old share, and ``method``.

    Notices are deduplicated by ticker and ex-date, keeping the latest by announcement time, then by
    arrival order. That notice is dropped if it is a cancellation or its value is not a positive number.
    """
    notices = actions.filter("kind = 'split'").dropna(subset=["ticker", "ex_date"])
    return (
        first_per_key(
            notices,
            ["ticker", "ex_date"],
            [F.desc("announced_at"), F.desc("notice_id")],
        )
        .filter(
            ~F.col("cancelled").eqNullSafe(True)
            & is_finite("value")
            & (F.col("value") > 0)
        )
        .select(
            "ticker",
            "ex_date",
            F.col("value").alias("new_shares"),
            F.lit(METHOD_NOTICE).alias("method"),
        )
    )


def detect_unannounced_splits(
    prices: DataFrame, bars: DataFrame, announced_splits: DataFrame
) -> DataFrame:
    """Infer splits from the feed's restated ``bars``, excluding those near an announced split.

    Before such a split, stored closes are a multiple of the vendor's latest closes. That ratio also
    changes at the start of a restated download, but the stored closes show no matching jump there.
    """
    window = ticker_window()
    vendor_closes = get_latest_closes(
        bars.filter(is_valid_price("close"))
    ).withColumnRenamed("close", "latest")
    log_split_ratio = F.log("new_shares")
    log_return = F.log("move")
    candidates = (
        prices.filter(is_valid_price("close"))
        .join(vendor_closes, ["ticker", "date"])
        .withColumns(
            {
                "multiple": _rolling_median(F.col("close") / F.col("latest")),
                "level": _rolling_median(F.col("close")),
            }
        )
        .withColumns(
            {
                "new_shares": F.lag("multiple").over(window) / F.col("multiple"),
                "move": F.col("level") / F.lag("level").over(window),
                "since": F.lag("date").over(window),
            }
        )
        .filter(
            (F.abs(log_split_ratio) >= F.log(F.lit(MIN_SPLIT_RATIO)))
            & (F.abs(log_return + log_split_ratio) < F.abs(log_return))
        )
    )
    within_tolerance = F.col("ex_date").between(
        F.date_sub("since", NOTICE_TOLERANCE_DAYS),
        F.date_add("date", NOTICE_TOLERANCE_DAYS),
    )
    notices = announced_splits.select(F.col("ticker").alias("subject"), "ex_date")
    return candidates.join(
        notices, (F.col("ticker") == F.col("subject")) & within_tolerance, "left_anti"
    ).select(
        "ticker",
        F.col("date").alias("ex_date"),
        "new_shares",
        F.lit(METHOD_RESTATEMENT).alias("method"),
    )


def adjust_closes_for_splits(prices: DataFrame, splits: DataFrame) -> DataFrame:
    """Return each valid close with ``adj_close``, its value adjusted for all later ``splits``.

    ``split_factor`` is the multiplier applied to the close, and ``method`` is how the next split after
    the bar was identified. Bars and splits are unioned and processed in one window pass to avoid a join.
    """
    events = (
        prices.filter(is_valid_price("close"))
        .select("ticker", "date", "close")
        .unionByName(
            splits.withColumnRenamed("ex_date", "date"), allowMissingColumns=True
        )
    )
    # A bar on the ex-date already reflects the split, so it sorts before the split row.
    reverse_window = so_far(
        Window.partitionBy("ticker").orderBy(F.desc("date"), F.isnull("close"))
    )
    split_factor = 1 / F.coalesce(
        F.product("new_shares").over(reverse_window), F.lit(1.0)
    )
    return (
        events.withColumns(
            {
                "split_factor": split_factor,
                "method": F.last("method", True).over(reverse_window),
            }
        )
        .dropna(subset="close")
        .selectExpr(
            "ticker",
            "date",
            "close",
            "split_factor",
            "close * split_factor AS adj_close",
            "method",
        )
    )


def _rolling_median(value: Column) -> Column:
    """Return the centered three-row median, which removes isolated bad ticks but preserves level shifts."""
    window = ticker_window()
    # At either end of a series, use the value two rows away in place of the missing neighbour.
    prev_value = F.coalesce(F.lag(value).over(window), F.lead(value, 2).over(window))
    next_value = F.coalesce(F.lead(value).over(window), F.lag(value, 2).over(window))
    return F.sort_array(F.array(prev_value, value, next_value))[1]
