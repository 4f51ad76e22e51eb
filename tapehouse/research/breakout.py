"""Backtest of a breakout strategy that buys at new highs and sells at new lows.

A ticker's position depends only on its latest signal, since a new high cannot also be a new low.
Positions can therefore be computed with window functions in one sorted pass, without iteration.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.functions.windows import so_far, ticker_window
from tapehouse.operators.price_audit import JUMP_RATIO, is_invalid
from tapehouse.operators.splits import get_announced_splits, adjust_closes_for_splits

ENTRY_BARS = 55
EXIT_BARS = 20
TRADE_COST = 0.001

# Split adjustment introduces rounding error, so prices within this relative tolerance count as equal.
_TOLERANCE = 1e-9


def compute_breakout_positions(
    prices_df: DataFrame,
    actions_df: DataFrame,
    entry_bars: int = ENTRY_BARS,
    exit_bars: int = EXIT_BARS,
) -> DataFrame:
    """Return each valid bar's split-adjusted ``price``, ``held`` flag, ``earnings`` and ``trade``.

    A position opens when the price exceeds the high of the previous ``entry_bars`` bars, which
    requires a full lookback window. It closes when the price falls below the low of the previous
    ``exit_bars`` bars. Price jumps that look like data errors contribute zero earnings.
    """
    if entry_bars < 1 or exit_bars < 1:
        raise ValueError("both look-backs need at least one bar")
    window = ticker_window()
    price = F.col("price")
    is_long = F.col("owned")
    was_long = F.col("held")
    rolling_high = F.max(price).over(window.rowsBetween(-entry_bars, -1))
    rolling_low = F.min(price).over(window.rowsBetween(-exit_bars, -1))
    has_full_lookback = F.row_number().over(window) > entry_bars
    gross_return = F.col("growth")
    is_plausible = _exceeds_with_tolerance(
        F.lit(JUMP_RATIO), gross_return
    ) & _exceeds_with_tolerance(gross_return, F.lit(1 / JUMP_RATIO))
    return (
        adjust_closes_for_splits(
            prices_df.filter(~is_invalid()), get_announced_splits(actions_df)
        )
        .select("ticker", "date", F.col("adj_close").alias("price"))
        .withColumns(
            {
                "signal": F.when(
                    has_full_lookback & _exceeds_with_tolerance(price, rolling_high),
                    True,
                ).when(_exceeds_with_tolerance(rolling_low, price), False),
                "growth": price / F.lag(price).over(window),
            }
        )
        .withColumn(
            "owned", F.last("signal", True).over(so_far(window)).eqNullSafe(True)
        )
        .withColumn("held", F.lag(is_long, default=False).over(window))
        .select(
            "ticker",
            "date",
            price,
            was_long,
            F.when(was_long & is_plausible, gross_return - 1)
            .otherwise(0.0)
            .alias("earnings"),
            F.when(is_long & ~was_long, "buy")
            .when(was_long & ~is_long, "sell")
            .alias("trade"),
        )
    )


def compute_equity_curve(
    positions_df: DataFrame, trade_cost: float = TRADE_COST
) -> DataFrame:
    """Compute daily net returns, weighting all bars equally, and compound them from an equity of 1."""
    # The unpartitioned window is safe because the aggregate has only one row per date.
    cumulative_window = so_far(Window.orderBy("date"))
    return (
        positions_df.groupBy("date")
        .agg(
            F.count("*").alias("bars"),
            F.count_if("held").alias("held"),
            F.count("trade").alias("trades"),
            ((F.sum("earnings") - trade_cost * F.count("trade")) / F.count("*")).alias(
                "net_return"
            ),
        )
        .withColumn(
            "equity", F.product(1 + F.col("net_return")).over(cumulative_window)
        )
        .withColumn(
            "peak_equity",
            F.greatest(F.max("equity").over(cumulative_window), F.lit(1.0)),
        )
    )


def _exceeds_with_tolerance(value: Column, threshold: Column) -> Column:
    return value > threshold * (1 + _TOLERANCE)
