"""Anomaly scoring that ranks stored bars by how likely each is to be a vendor error.

Baselines are estimated from the data: the market return on each date, and each ticker's typical
residual return, range and volume. They use medians and clipped means, which are robust to the
errors being detected. Each score component is expressed as a surprisal (negative
log-likelihood), so the components can be summed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.numeric import clamp, is_valid_price
from tapehouse.functions.windows import before, so_far, ticker_window, unbounded_frame
from tapehouse.operators.price_audit import is_invalid
from tapehouse.operators.ranking import with_rank
from tapehouse.research.series import MAX_ABS_RETURN, with_returns
from tapehouse.sources.scratch import materialize

# A bar that fails validation is a definite error, so it ranks above all statistical outliers.
IMPOSSIBLE_BAR_SCORE = 1000.0
MAX_STALE_PRICE_SCORE = 25.0

# Daily returns are heavy-tailed, so they are modeled with a Student's t-distribution.
_T_DEGREES_OF_FREEDOM = 4
# Floor the scale estimates so that small changes in a low-variance ticker are not outliers.
_MIN_RETURN_SCALE = 0.005
_MIN_VOLUME_SCALE = 0.25
_MAD_TO_STDDEV = 1.4826
# Shrink each date's market return toward zero by adding this many zero-return pseudo-observations.
_MARKET_PRIOR_WEIGHT = 5


def bar_anomaly_scores(prices_df: DataFrame) -> DataFrame:
    """Return each bar's ``anomaly_score``, 1-based ``anomaly_rank`` and primary ``reason``.

    The reason is one of ``impossible`` (invalid values), ``spike`` (reversed by the next bar),
    ``jump`` (level shift), ``frozen`` (stale close), ``range`` (unusually wide high-low range)
    or ``volume`` (unusual volume).
    """
    components = {
        name: F.coalesce(score, F.lit(0.0))
        for name, score in _anomaly_score_columns().items()
    }
    labeled_scores = (
        F.struct(F.col(name).alias("size"), F.lit(name).alias("name"))
        for name in components
    )
    scored_df = (
        _compute_robust_z_scores(prices_df)
        .withColumns(components)
        .select(
            "ticker",
            "date",
            F.round(sum(map(F.col, components)), 6).alias("anomaly_score"),
            F.greatest(*labeled_scores)["name"].alias("reason"),
        )
    )
    ranked_df = with_rank(
        materialize(scored_df), [], [F.desc("anomaly_score"), "ticker", "date"]
    )
    return ranked_df.select(
        "ticker", "date", "anomaly_score", F.col("rank").alias("anomaly_rank"), "reason"
    )


def _compute_market_returns(prices_df: DataFrame) -> DataFrame:
    clipped_return = clamp(F.col("log_return"), -MAX_ABS_RETURN, MAX_ABS_RETURN)
    market_return = F.sum(clipped_return) / (F.count("*") + _MARKET_PRIOR_WEIGHT)
    return (
        with_returns(prices_df).groupBy("date").agg(market_return.alias("market_move"))
    )


def _compute_robust_z_scores(prices_df: DataFrame) -> DataFrame:
    """Standardize each bar's return, range and volume using per-ticker medians."""
    window = ticker_window()

    def log_price(col_name: str) -> Column:
        return F.when(is_valid_price(col_name), F.log(col_name))

    def median(value: Column) -> Column:
        return F.percentile(value, 0.5).over(unbounded_frame(window))

    def scale_by_mad(value: Column, min_scale: float) -> Column:
        return value / (
            F.greatest(median(F.abs(value)), F.lit(min_scale)) * _MAD_TO_STDDEV
        )

    log_close, log_range, log_volume, log_return = map(
        F.col, ("level", "spread", "volume", "move")
    )
    log_bars_df = prices_df.select(
        "ticker",
        "date",
        is_invalid().alias("is_impossible"),
        log_price("close").alias("level"),
        (log_price("high") - log_price("low")).alias("spread"),
        F.log("volume").alias("volume"),
    )
    # Market returns have one row per date, so they are small enough to broadcast.
    return (
        log_bars_df.join(
            F.broadcast(_compute_market_returns(prices_df)), "date", "left"
        )
        .withColumns(
            {
                "bar_no": F.row_number().over(window),
                "move": log_close
                - F.last(log_close, ignorenulls=True).over(before(window)),
                "volume": log_volume - median(log_volume),
            }
        )
        .withColumns(
            {
                "move_z": scale_by_mad(
                    F.when(log_return != 0, log_return - F.col("market_move")),
                    _MIN_RETURN_SCALE,
                ),
                "range_z": log_range
                / F.greatest(median(log_range), F.lit(_MIN_RETURN_SCALE))
                - 1,
                "volume_z": scale_by_mad(log_volume, _MIN_VOLUME_SCALE),
                "flat_share": F.avg((log_return == 0).cast("int")).over(
                    unbounded_frame(window)
                ),
                "last_moved": F.max(
                    F.when(~log_return.eqNullSafe(0), F.col("bar_no"))
                ).over(so_far(window)),
            }
        )
    )


def _anomaly_score_columns() -> dict[str, Column]:
    window = ticker_window()
    return_z = F.col("move_z")

    def reversal_size(adjacent_z: Column) -> Column:
        return F.when(
            return_z * adjacent_z < 0, F.least(F.abs(return_z), F.abs(adjacent_z))
        ).otherwise(0.0)

    # The bar after a bad tick just reverts to normal, so exclude the rebound from its jump score.
    spike = reversal_size(F.lead(return_z).over(window))
    rebound = reversal_size(F.lag(return_z).over(window))
    stale_run_length = F.col("bar_no") - F.col("last_moved")
    return {
        "impossible": F.when(F.col("is_impossible"), IMPOSSIBLE_BAR_SCORE),
        "spike": 2 * _student_t_surprisal(spike),
        "jump": _student_t_surprisal(F.abs(return_z) - F.greatest(spike, rebound)),
        "frozen": clamp(
            -stale_run_length * F.log("flat_share"), 0.0, MAX_STALE_PRICE_SCORE
        ),
        "range": _student_t_surprisal(F.greatest("range_z", F.lit(0.0))),
        "volume": _student_t_surprisal(F.col("volume_z")),
    }


def _student_t_surprisal(z_score: Column) -> Column:
    return (_T_DEGREES_OF_FREEDOM + 1) / 2 * F.log1p(z_score**2 / _T_DEGREES_OF_FREEDOM)
