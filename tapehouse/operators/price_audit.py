"""Data quality checks that the price load does not run: invalid values, missing days, stale prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.functions.dates import is_weekday
from tapehouse.functions.numeric import (
    ZERO_PRICE,
    finite_or_null,
    is_finite,
    is_valid_price,
)
from tapehouse.functions.windows import before, so_far, ticker_window
from tapehouse.operators.feed import PRICE_COLUMNS, get_latest_closes
from tapehouse.sources.scratch import materialize

# A date is a market day if at least one in this many active tickers has a bar on it.
MARKET_DAY_MIN_TICKERS = 10
MIN_STALE_BARS = 5
JUMP_RATIO = 1.6


def is_invalid() -> Column:
    """Return whether a bar violates any validation rule. Much cheaper than ``broken_rules``."""
    return F.greatest(*_value_rule_violations().values())


def broken_rules() -> Column:
    """Return the names of the rules that a bar violates. The array is empty for a valid bar."""
    rule_names = (
        F.when(violated, name).otherwise("")
        for name, violated in _value_rule_violations().items()
    )
    return F.array_remove(F.array(*rule_names), "")


def _value_rule_violations() -> dict[str, Column]:
    """Map each rule name to its violation condition, which is null if its inputs are missing."""
    open_, high, low, close = map(finite_or_null, PRICE_COLUMNS)
    is_outside_range = (F.least(open_, close) < low) | (F.greatest(open_, close) > high)
    return {
        "missing_price": open_.isNull() | high.isNull() | low.isNull() | close.isNull(),
        "zero_price": F.least(open_, high, low, close) <= ZERO_PRICE,
        "high_below_low": high < low,
        "outside_range": (high >= low) & is_outside_range,
        "bad_volume": F.isnull("volume") | (F.col("volume") < 0),
    }


def compute_daily_coverage(prices: DataFrame) -> DataFrame:
    """Compute the fraction of active tickers that have a finite close on each weekday.

    A ticker is active from its first through its last finite close. Holidays and failed loads
    appear as drops in coverage.
    """
    return (
        _daily_ticker_counts(prices)
        .filter(is_weekday("date"))
        .withColumn("coverage", F.try_divide("reporting_tickers", "active_tickers"))
    )


def _daily_ticker_counts(prices: DataFrame) -> DataFrame:
    """Count the active and reporting tickers on every calendar day that the table spans.

    The active count is a running total of start and end events, which avoids exploding each ticker
    into its days. The total runs over one row per date, so an unpartitioned window is safe.
    """
    bars = prices.filter(is_finite("close"))
    reporting_counts = bars.groupBy("date").agg(F.count("*").alias("reporting_tickers"))
    active_deltas = (
        bars.groupBy("ticker")
        .agg(
            F.min("date").alias("arrival"),
            F.date_add(F.max("date"), 1).alias("departure"),
        )
        .selectExpr("stack(2, arrival, 1, departure, -1) AS (date, change)")
        .groupBy("date")
        .agg(F.sum("change").alias("change"))
    )
    date_window = Window.orderBy("date")
    return (
        active_deltas.select(
            F.sum("change").over(so_far(date_window)).alias("active_tickers"),
            F.sequence("date", F.date_sub(F.lead("date").over(date_window), 1)).alias(
                "dates"
            ),
        )
        .select(F.explode("dates").alias("date"), "active_tickers")
        .join(reporting_counts, "date", "left")
        .fillna(0)
    )


def missing_market_days(prices: DataFrame) -> DataFrame:
    """Find each run of consecutive market days on which an active ticker has no finite close.

    The market calendar is inferred from all tickers, so holidays do not count as missing. A bar
    on a non-market day does not end a run.
    """
    # Safe to broadcast: there is only one row per date.
    calendar = F.broadcast(materialize(_build_market_calendar(prices)))
    window = ticker_window()
    ticker_dates = prices.filter(is_finite("close")).select("ticker", "date")
    is_first_or_last = (
        F.lag("date").over(window).isNull() | F.lead("date").over(window).isNull()
    )
    prior_market_days = F.col("days_so_far") - F.col("is_market_day").cast("int")
    return (
        ticker_dates.withColumn("is_end", is_first_or_last)
        .join(calendar, "date")
        .filter(F.col("is_market_day") | F.col("is_end"))
        .select(
            "ticker",
            F.lag("next_market_day").over(window).alias("first_missing"),
            F.col("previous_market_day").alias("last_missing"),
            (prior_market_days - F.lag("days_so_far").over(window)).alias(
                "missing_days"
            ),
        )
        .filter(F.col("missing_days") > 0)
    )


def _build_market_calendar(prices: DataFrame) -> DataFrame:
    num_reporting = F.col("reporting_tickers")
    is_market_day = (num_reporting > 0) & (
        num_reporting * MARKET_DAY_MIN_TICKERS >= F.col("active_tickers")
    )
    market_day = F.when(is_market_day, F.col("date"))
    preceding_window = before(Window.orderBy("date"))
    following_window = before(Window.orderBy(F.desc("date")))
    return _daily_ticker_counts(prices).select(
        "date",
        is_market_day.alias("is_market_day"),
        F.count(market_day).over(so_far(Window.orderBy("date"))).alias("days_so_far"),
        F.max(market_day).over(preceding_window).alias("previous_market_day"),
        F.min(market_day).over(following_window).alias("next_market_day"),
    )


def find_stale_runs(prices: DataFrame, min_bars: int = MIN_STALE_BARS) -> DataFrame:
    """Find each run of at least ``min_bars`` equal closes, and count its bars with volume."""
    window = ticker_window()
    flagged_bars = prices.filter(is_finite("close")).withColumns(
        {
            "moved": F.col("close") != F.lag("close").over(window),
            "stays": F.col("close") == F.lead("close").over(window),
        }
    )
    if min_bars > 1:
        # Nearly every bar differs from both its neighbours and can be dropped before grouping.
        flagged_bars = flagged_bars.filter(~F.col("moved") | F.col("stays"))
    return (
        flagged_bars.withColumn("run", F.count_if("moved").over(so_far(window)))
        .groupBy("ticker", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.min("close").alias("close"),
            F.count("*").alias("num_bars"),
            F.count_if(F.col("volume") > 0).alias("traded_bars"),
        )
        .filter(F.col("num_bars") >= min_bars)
        .drop("run")
    )


def price_jumps(prices: DataFrame, min_ratio: float = JUMP_RATIO) -> DataFrame:
    """Find closes that rise or fall from the previous close by a factor of at least ``min_ratio``.

    A jump adjacent to one in the opposite direction is a ``spike``, typical of a bad tick. Any
    other is a ``step``, typical of a split in a history that was never restated.
    """
    jumps = with_jumps(prices, min_ratio).dropna(subset="kind")
    return jumps.select("ticker", "date", "prev_close", "close", "ratio", "kind")


def with_jumps(prices: DataFrame, min_ratio: float = JUMP_RATIO) -> DataFrame:
    """Return bars with a valid close, adding the ``ratio`` to the previous close and any jump ``kind``."""
    window = ticker_window()
    direction = F.col("direction")
    adjacent_directions = (
        F.lag(direction).over(window),
        F.lead(direction).over(window),
    )
    return (
        prices.filter(is_valid_price("close"))
        .withColumn("prev_close", F.lag("close").over(window))
        .withColumn("ratio", F.col("close") / F.col("prev_close"))
        .withColumn(
            "direction",
            F.when(F.col("ratio") >= min_ratio, 1).when(
                F.col("ratio") <= 1 / min_ratio, -1
            ),
        )
        .withColumn(
            "kind",
            F.when((-direction).isin(*adjacent_directions), "spike").when(
                direction.isNotNull(), "step"
            ),
        )
        .drop("direction")
    )


def find_restatements(bars: DataFrame, prices: DataFrame) -> DataFrame:
    """Find tickers whose stored closes differ from the vendor's latest, with the median ratio.

    The vendor adjusts whole histories after a split or dividend; the load never rewrites old bars.
    The median is taken over one ratio per day, so its memory use is bounded by the number of dates.
    """
    vendor_closes = get_latest_closes(
        bars.filter(is_valid_price("close"))
    ).withColumnRenamed("close", "latest")
    is_changed = F.col("close") != F.col("latest")
    return (
        prices.filter(is_valid_price("close"))
        .join(vendor_closes, ["ticker", "date"])
        .groupBy("ticker")
        .agg(
            F.count("*").alias("compared_days"),
            F.count_if(is_changed).alias("changed_days"),
            F.min(F.when(is_changed, F.col("date"))).alias("first_changed"),
            F.max(F.when(is_changed, F.col("date"))).alias("last_changed"),
            F.median(F.when(is_changed, F.col("close") / F.col("latest"))).alias(
                "median_ratio"
            ),
        )
        .filter(F.col("changed_days") > 0)
    )
