"""Queries that derive research datasets from the stored prices and reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tapehouse import Landing, Warehouse
from tapehouse.plans import research
from tapehouse.queries import AS_OF
from tapehouse.research import anomalies, clusters, events, market, peers, series
from tapehouse.tables import COMPANIES, FILING_INDEX, PRICES

_EVENT_INPUTS = (PRICES, COMPANIES, FILING_INDEX)


def filled_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a forward-filled close for every weekday in each ticker's history."""
    return series.forward_fill_panel(_read_prices(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple and log returns between consecutive bars."""
    returns_df = series.with_returns(_read_prices(spark, data_dir))
    return returns_df.select(
        "ticker", "date", "prev_date", "simple_return", "log_return"
    )


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to monthly bars."""
    return series.monthly_bars(_read_prices(spark, data_dir))


def rolling_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages, rolling volatility and the one-year high for each bar."""
    return series.rolling_indicators(_read_prices(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and its recovery date."""
    return series.max_drawdown(_read_prices(spark, data_dir))


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted volatility for each bar that has a return."""
    return series.ewma_volatility(_read_prices(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market breadth statistics across all tickers."""
    return market.market_breadth(_read_prices(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticker's beta against the market return."""
    return market.market_beta(_read_prices(spark, data_dir))


def momentum_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers by trailing return within each month."""
    return market.momentum_ranks(_read_prices(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of daily returns for each month."""
    return market.compute_return_quantiles(_read_prices(spark, data_dir))


def latest_report_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each bar to the latest report filed before its date."""
    return events.latest_report_asof(
        *map(Warehouse(spark, data_dir).read, _EVENT_INPUTS)
    )


def filing_event_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the returns following each report filing."""
    return events.compute_event_returns(
        *map(Warehouse(spark, data_dir).read, _EVENT_INPUTS)
    )


def correlated_peers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find each ticker's five most correlated peers in the ``as_of`` year."""
    return peers.correlated_peers(_read_prices(spark, data_dir), as_of.year)


def ticker_quality_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into five clusters by their data quality features."""
    return clusters.cluster_by_quality(_read_prices(spark, data_dir))


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all bars by how likely they are to be vendor errors."""
    return anomalies.bar_anomaly_scores(_read_prices(spark, data_dir))


def return_factors(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Fit the three factors that best explain returns in the ``as_of`` year."""
    return research.fit_return_factors(
        Warehouse(spark, data_dir).sandbox(PRICES), as_of.year
    )


def volatility_forecast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Forecast volatility for the ``as_of`` year with a model trained on earlier years."""
    warehouse = Warehouse(spark, data_dir).sandbox(PRICES)
    research.backtest_volatility(warehouse, cutoff=date(as_of.year, 1, 1))
    return warehouse.read(research.VOLATILITY_FORECASTS)


def next_report_forecast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Forecast intervals between reports since the start of the prior year, using earlier filings."""
    warehouse = Warehouse(spark, data_dir).sandbox(FILING_INDEX)
    research.backtest_next_report(warehouse, cutoff=date(as_of.year - 1, 1, 1))
    return warehouse.read(research.REPORT_FORECASTS)


def strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily equity curve from buying at 55-bar highs and selling at 20-bar lows."""
    warehouse = Warehouse(spark, data_dir).sandbox(PRICES)
    return research.backtest_breakout(
        warehouse, Landing(spark, data_dir).corporate_actions()
    )


def _read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read(PRICES)
