"""Per-ticker time series computed from the stored bars.

Only bars with a valid close are used, and consecutive bars are treated as adjacent regardless of
date gaps. No column looks ahead unless its name says so. Each function needs a single shuffle.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.functions.dates import is_weekday
from tapehouse.functions.numeric import finite_or_null, is_valid_price
from tapehouse.functions.windows import before, so_far, ticker_window, trailing_frame

TRADING_DAYS_PER_YEAR = 252
EWMA_DECAY = 0.94

# Models clip log returns to this magnitude, so that bad ticks and splits do not dominate them.
MAX_ABS_RETURN = 0.1


def filter_valid_bars(prices: DataFrame) -> DataFrame:
    """Keep the bars whose close is finite and positive."""
    return prices.filter(is_valid_price("close"))


def with_returns(prices: DataFrame) -> DataFrame:
    """Add the previous date and close, and the returns, to valid bars. Drops each ticker's first bar."""
    window = ticker_window()
    price_ratio = F.col("close") / F.col("prev_close")
    return (
        filter_valid_bars(prices)
        .withColumns(
            {
                "prev_date": F.lag("date").over(window),
                "prev_close": F.lag("close").over(window),
            }
        )
        .dropna(subset="prev_close")
        .withColumns(
            {"simple_return": price_ratio - 1, "log_return": F.log(price_ratio)}
        )
    )


def forward_fill_panel(prices: DataFrame) -> DataFrame:
    """Return a close for every weekday of each ticker's history, forward-filled from ``source_date``."""
    valid_until = F.coalesce(
        F.date_sub(F.lead("date").over(ticker_window()), 1), "date"
    )
    epoch_days = F.sequence(F.unix_date("source_date"), F.unix_date("holds_until"))
    return (
        filter_valid_bars(prices)
        .withColumns({"source_date": F.col("date"), "holds_until": valid_until})
        .withColumn("day_number", F.explode(epoch_days))
        .select(
            "ticker",
            F.date_from_unix_date("day_number").alias("date"),
            "close",
            "source_date",
        )
        .filter(is_weekday("date"))
        .withColumn("is_filled", F.col("source_date") < F.col("date"))
    )


def monthly_bars(prices: DataFrame) -> DataFrame:
    """Aggregate to one bar per ticker and calendar month, ignoring non-finite prices."""
    open_price = finite_or_null("open")
    return (
        filter_valid_bars(prices)
        .groupBy("ticker", F.trunc("date", "month").alias("month_start"))
        .agg(
            F.min_by(open_price, F.when(open_price.isNotNull(), F.col("date"))).alias(
                "open"
            ),
            F.max(finite_or_null("high")).alias("high"),
            F.min(finite_or_null("low")).alias("low"),
            F.max_by("close", "date").alias("close"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("num_bars"),
        )
    )


def rolling_indicators(prices: DataFrame) -> DataFrame:
    """Compute 20- and 50-bar moving averages, annualized 20-bar volatility and the 252-bar high.

    The averages and the volatility are null until their window is full. Spark re-evaluates a
    sliding frame for every row, so all longer windows are built from 10-bar aggregates.
    """
    window = ticker_window()
    window_10 = trailing_frame(window, 10)
    row_number = F.row_number().over(window)

    def lagged_chunks(col_name: str, chunk_size: int, span: int) -> list[Column]:
        """Return lags of a ``chunk_size``-bar aggregate that together cover the last ``span`` bars."""
        offsets = [*range(0, span - chunk_size, chunk_size), span - chunk_size]
        return [F.lag(col_name, offset).over(window) for offset in offsets]

    newer_mean, older_mean = lagged_chunks("mean_10", 10, 20)
    sum_squared_dev = (
        10 * sum(lagged_chunks("variance_10", 10, 20))
        + 5 * (newer_mean - older_mean) ** 2
    )
    volatility = F.sqrt(sum_squared_dev / 19 * TRADING_DAYS_PER_YEAR)
    return (
        filter_valid_bars(prices)
        .withColumn("log_return", F.log(F.col("close") / F.lag("close").over(window)))
        .withColumns(
            {
                "sum_10": F.sum("close").over(window_10),
                "high_10": F.max("close").over(window_10),
                "mean_10": F.avg("log_return").over(window_10),
                "variance_10": F.var_pop("log_return").over(window_10),
            }
        )
        .select(
            "ticker",
            "date",
            F.when(row_number >= 20, sum(lagged_chunks("sum_10", 10, 20)) / 20).alias(
                "sma_20"
            ),
            F.when(row_number >= 50, sum(lagged_chunks("sum_10", 10, 50)) / 50).alias(
                "sma_50"
            ),
            F.when(row_number > 20, volatility).alias("volatility_20"),
            F.greatest(*lagged_chunks("high_10", 10, 50)).alias("high_50"),
        )
        .withColumn(
            "high_252", F.greatest(*lagged_chunks("high_50", 50, TRADING_DAYS_PER_YEAR))
        )
        .drop("high_50")
    )


def max_drawdown(prices: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown with its peak, trough and recovery dates.

    Every bar at the running high starts a drawdown episode, and the next such bar marks its recovery.
    """
    expanding_window = so_far(ticker_window())
    is_peak = F.col("close") == F.col("running_high")
    episodes = (
        filter_valid_bars(prices)
        .withColumn("running_high", F.max("close").over(expanding_window))
        .withColumns(
            {
                "peak_date": F.max(F.when(is_peak, F.col("date"))).over(
                    expanding_window
                ),
                "drawdown": 1 - F.col("close") / F.col("running_high"),
            }
        )
        .groupBy("ticker", "peak_date")
        .agg(
            F.min(F.struct((-F.col("drawdown")).alias("loss"), "date")).alias("trough")
        )
        .withColumn(
            "recovery_date",
            F.lead("peak_date").over(Window.partitionBy("ticker").orderBy("peak_date")),
        )
    )
    has_drawdown = F.col("worst.trough.loss") < 0
    return (
        episodes.groupBy("ticker")
        .agg(F.min(F.struct("trough", "peak_date", "recovery_date")).alias("worst"))
        .select(
            "ticker",
            F.abs("worst.trough.loss").alias("max_drawdown"),
            F.when(has_drawdown, F.col("worst.peak_date")).alias("peak_date"),
            F.when(has_drawdown, F.col("worst.trough.date")).alias("trough_date"),
            F.when(has_drawdown, F.col("worst.recovery_date")).alias("recovery_date"),
        )
    )


def ewma_volatility(prices: DataFrame, decay: float = EWMA_DECAY) -> DataFrame:
    """Compute annualized volatility from ``variance = decay * variance + (1 - decay) * return ** 2``.

    Unrolled, the recurrence is a running sum of terms divided by ``decay ** position``, which a
    window function can compute. The position resets in each block to avoid overflow, and each
    block carries over the final variance of the previous block.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie between 0 and 1")
    block_size = math.ceil(math.log(1e-200, decay))
    block_window = so_far(Window.partitionBy("ticker", "block").orderBy("date"))
    preceding_window = before(Window.partitionBy("ticker").orderBy("block", "date"))
    index = F.col("index")
    decay_factor = F.col("faded")
    term = F.when(index == 0, 1.0).otherwise(1 - decay) * F.col("log_return") ** 2

    def add_carryover(variance_col: str) -> Column:
        block_end_variance = F.when(
            index % block_size == block_size - 1, F.col(variance_col)
        )
        carryover = F.coalesce(
            F.last(block_end_variance, ignorenulls=True).over(preceding_window),
            F.lit(0.0),
        )
        return F.col("own") + carryover * decay * decay_factor

    # Applying the carryover twice covers the two previous blocks. Older terms underflow to zero.
    return (
        with_returns(prices)
        .withColumn("index", F.row_number().over(ticker_window()) - 1)
        .withColumns(
            {
                "block": F.floor(index / block_size),
                "faded": decay ** (index % block_size),
            }
        )
        .withColumn("own", decay_factor * F.sum(term / decay_factor).over(block_window))
        .withColumn("variance", add_carryover("own"))
        .withColumn("variance", add_carryover("variance"))
        .select(
            "ticker",
            "date",
            F.sqrt(TRADING_DAYS_PER_YEAR * F.col("variance")).alias("volatility"),
        )
    )
