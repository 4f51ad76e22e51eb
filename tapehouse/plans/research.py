"""Jobs that fit or backtest research models on warehouse tables and store the results."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from tapehouse.research import breakout, factors, forecasts
from tapehouse.research.forecasts import ForecastScore
from tapehouse.sources.scratch import materialize
from tapehouse.sources.warehouse import Warehouse
from tapehouse.tables import FILING_INDEX, PRICES, TableSpec

log = logging.getLogger(__name__)

FACTOR_LOADINGS = TableSpec(
    "fct_factor_loading",
    dict(ticker="string", factor="int", loading="double"),
    key=("ticker", "factor"),
)
VOLATILITY_FORECASTS = TableSpec(
    "fct_volatility_forecast",
    dict(
        ticker="string",
        date="date",
        past_volatility="double",
        actual_volatility="double",
        predicted_volatility="double",
    ),
    key=PRICES.key,
)
REPORT_FORECASTS = TableSpec(
    "fct_next_report_forecast",
    dict(cik="string", date_filed="date", actual_days="int", predicted_days="double"),
    key=("cik", "date_filed"),
)
STRATEGY_TRADES = TableSpec(
    "fct_strategy_trade",
    dict(ticker="string", date="date", trade="string", price="double"),
    key=PRICES.key,
)


def backtest_breakout(
    warehouse: Warehouse,
    actions: DataFrame,
    entry_bars: int = breakout.ENTRY_BARS,
    exit_bars: int = breakout.EXIT_BARS,
    trade_cost: float = breakout.TRADE_COST,
) -> DataFrame:
    """Backtest the breakout strategy, store its trades, and return its daily equity curve."""
    positions = materialize(
        breakout.compute_breakout_positions(
            warehouse.read(PRICES), actions, entry_bars, exit_bars
        )
    )
    warehouse.replace(STRATEGY_TRADES, positions.dropna(subset="trade"))
    return breakout.compute_equity_curve(positions, trade_cost)


def fit_return_factors(warehouse: Warehouse, year: int) -> DataFrame:
    """Fit the common return factors for ``year``, store each ticker's loadings, and return the factors."""
    returns = materialize(factors.get_clipped_returns(warehouse.read(PRICES), year))
    fitted_factors = factors.return_factors(returns, year)
    warehouse.replace(
        FACTOR_LOADINGS, factors.compute_factor_loadings(returns, fitted_factors)
    )
    return fitted_factors


def backtest_volatility(warehouse: Warehouse, cutoff: date) -> ForecastScore:
    """Store the volatility forecasts from ``cutoff`` onward, and return their evaluation metrics."""
    predictions = forecasts.volatility_forecast(warehouse.read(PRICES), cutoff)
    score = forecasts.score_volatility(
        warehouse.replace(VOLATILITY_FORECASTS, predictions)
    )
    log.info("volatility: %s", score)
    return score


def backtest_next_report(warehouse: Warehouse, cutoff: date) -> ForecastScore:
    """Store the report date forecasts from ``cutoff`` onward, and return their evaluation metrics."""
    predictions = forecasts.next_report_forecast(warehouse.read(FILING_INDEX), cutoff)
    score = forecasts.score_next_report(
        warehouse.replace(REPORT_FORECASTS, predictions)
    )
    log.info("next report: %s", score)
    return score
