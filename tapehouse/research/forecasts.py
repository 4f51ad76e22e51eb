"""Forecasts that are fitted before a cutoff date and scored after it.

Training data is filtered to the cutoff before any feature is computed, and all features are
backward-looking, so the target cannot leak into a forecast.
"""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.numeric import clamp
from tapehouse.functions.windows import (
    filer_window,
    so_far,
    ticker_window,
    trailing_frame,
)
from tapehouse.operators.dedupe import first_per_key
from tapehouse.operators.filing_index import ANNUAL_FORM, filter_periodic_reports
from tapehouse.research.series import MAX_ABS_RETURN, with_returns

VOLATILITY_BARS = 20
VOLATILITY_WARMUP_BARS = 60

QUARTER_DAYS = 91
NUM_WARMUP_REPORTS = 4
# Errors are capped at this value, since a larger one indicates a skipped report.
MAX_ERROR_DAYS = 30

_RETURN_WINDOW_SIZES = (5, VOLATILITY_BARS, VOLATILITY_WARMUP_BARS)
_VOLATILITY_FEATURES = (
    "past_volatility",
    "move_ever",
    *(f"move_{span}" for span in _RETURN_WINDOW_SIZES),
)
_PHASE_DAYS = 20


@dataclass(frozen=True)
class ForecastScore:
    """The mean absolute errors of a model and its naive baseline."""

    rows: int
    model_error: float | None
    baseline_error: float | None


def volatility_forecast(prices: DataFrame, cutoff: date) -> DataFrame:
    """Forecast volatility over the next 20 bars for each bar on or after ``cutoff``.

    Returns past, actual and predicted volatility. A single linear model for all tickers adjusts
    past volatility using the mean absolute return over a week, a month, a quarter and the full
    history, which captures mean reversion.
    """
    weights = _fit_volatility(
        _build_volatility_examples(prices.filter(F.col("date") < cutoff))
    )
    predicted = F.col("past_volatility") + sum(
        F.col(name) * weight for name, weight in weights.items()
    )
    return (
        _build_volatility_examples(prices)
        .filter(F.col("date") >= cutoff)
        .select(
            "ticker",
            "date",
            "past_volatility",
            "actual_volatility",
            F.greatest(predicted, F.lit(0.0)).alias("predicted_volatility"),
        )
    )


def score_volatility(forecasts: DataFrame) -> ForecastScore:
    """Score ``volatility_forecast`` against a baseline that assumes unchanged volatility."""
    actual = F.col("actual_volatility")
    errors = (
        F.abs(F.col(name) - actual)
        for name in ("predicted_volatility", "past_volatility")
    )
    return _score_forecasts(forecasts, *errors)


def _build_volatility_examples(prices: DataFrame) -> DataFrame:
    window = ticker_window()
    cum_abs_return = F.col("moved")
    mean_abs_returns = {
        f"move_{span}": (cum_abs_return - F.lag(cum_abs_return, span, 0.0).over(window))
        / span
        for span in _RETURN_WINDOW_SIZES
    }
    return (
        with_returns(prices)
        .withColumn(
            "limited", clamp(F.col("log_return"), -MAX_ABS_RETURN, MAX_ABS_RETURN)
        )
        .withColumns(
            {
                "return_no": F.row_number().over(window),
                "moved": F.sum(F.abs("limited")).over(so_far(window)),
                "past_volatility": F.stddev_samp("limited").over(
                    trailing_frame(window, VOLATILITY_BARS)
                ),
            }
        )
        .withColumns(
            {
                **mean_abs_returns,
                "move_ever": cum_abs_return / F.col("return_no"),
                "actual_volatility": F.lead("past_volatility", VOLATILITY_BARS).over(
                    window
                ),
            }
        )
        .filter(
            (F.col("return_no") >= VOLATILITY_WARMUP_BARS)
            & F.isnotnull("actual_volatility")
        )
    )


def _fit_volatility(examples: DataFrame) -> dict[str, float]:
    """Fit least-squares weights for the change in volatility in one pass. Empty input gives zeros."""
    features = [F.col(name) for name in _VOLATILITY_FEATURES]
    target = F.col("actual_volatility") - F.col("past_volatility")
    sums = examples.agg(
        *(F.sum(x * y) for x in features for y in (*features, target))
    ).first()
    normal_equations = np.array([total or 0.0 for total in sums]).reshape(
        len(features), -1
    )
    weights = np.linalg.lstsq(
        normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-9
    )[0]
    # Round so that the weights do not depend on floating-point summation order.
    return dict(zip(_VOLATILITY_FEATURES, weights.round(6).tolist()))


def next_report_forecast(index: DataFrame, cutoff: date) -> DataFrame:
    """Return the actual and predicted days to the next report for report dates on or after ``cutoff``.

    The interval depends on the phase of the filer's fiscal year, since an annual report takes
    longer than a quarterly one. The model learns the interval with the lowest error for each phase.
    """
    intervals = _fit_report_intervals(
        _build_report_examples(index.filter(F.col("date_filed") < cutoff))
    )
    test_examples = _build_report_examples(index).filter(
        (F.col("date_filed") >= cutoff) & (F.col("report_no") > NUM_WARMUP_REPORTS)
    )
    # Safe to broadcast: there is one row per phase of the year.
    return test_examples.join(F.broadcast(intervals), "phase", "left").select(
        "cik",
        "date_filed",
        "actual_days",
        F.coalesce("wait", F.lit(QUARTER_DAYS)).cast("double").alias("predicted_days"),
    )


def score_next_report(forecasts: DataFrame) -> ForecastScore:
    """Score ``next_report_forecast`` against a baseline that always predicts one quarter."""
    errors = (
        F.least(F.abs(days - F.col("actual_days")), F.lit(MAX_ERROR_DAYS))
        for days in (F.col("predicted_days"), F.lit(QUARTER_DAYS))
    )
    return _score_forecasts(forecasts, *errors)


def _build_report_examples(index: DataFrame) -> DataFrame:
    window = filer_window()
    last_annual_date = F.max(F.when(F.col("is_annual"), F.col("date_filed"))).over(
        so_far(window)
    )
    # Phase 0 is the day of an annual report, and -1 means the filer has not filed one yet.
    days_into_year = F.datediff("date_filed", last_annual_date) % 365
    return (
        filter_periodic_reports(index)
        .groupBy("cik", "date_filed")
        .agg(F.some(F.col("form_type") == ANNUAL_FORM).alias("is_annual"))
        .withColumns(
            {
                "report_no": F.row_number().over(window),
                "phase": F.coalesce(F.ceil(days_into_year / _PHASE_DAYS), F.lit(-1)),
                "actual_days": F.datediff(
                    F.lead("date_filed").over(window), "date_filed"
                ),
            }
        )
        .dropna(subset="actual_days")
    )


def _fit_report_intervals(examples: DataFrame) -> DataFrame:
    """Find the interval that minimizes capped error per phase, scoring with a triangular kernel."""
    actual = F.col("actual_days")
    candidates = F.sequence(
        F.greatest(actual - MAX_ERROR_DAYS, F.lit(1)), actual + MAX_ERROR_DAYS
    )
    scores = (
        examples.groupBy("phase", "actual_days")
        .count()
        .withColumn("wait", F.explode(candidates))
        .groupBy("phase", "wait")
        .agg(
            F.sum(
                F.col("count") * (MAX_ERROR_DAYS - F.abs(F.col("wait") - actual))
            ).alias("votes")
        )
    )
    return first_per_key(scores, ["phase"], [F.desc("votes"), "wait"]).select(
        "phase", "wait"
    )


def _score_forecasts(
    forecasts: DataFrame, model_error: Column, baseline_error: Column
) -> ForecastScore:
    return ForecastScore(
        *forecasts.agg(F.count("*"), F.avg(model_error), F.avg(baseline_error)).first()
    )
