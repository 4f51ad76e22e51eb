"""Test estimates and ML models against brute-force results, synthetic ground truth and holdout data."""

import math
from collections import defaultdict
from datetime import date, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tapehouse import Warehouse
from tapehouse.operators import filers
from tapehouse.operators.kmeans import with_clusters
from tapehouse.plans import filings, research
from tapehouse.queries.catalog import QUERIES
from tapehouse.queries.shared_sql import ACCESSION, FINITE_BARS, REPORTS, RETURNS
from tapehouse.research import anomalies, clusters, factors, forecasts, peers, series
from tapehouse.tables import FILING_INDEX, PRICES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    bars,
    connect_duckdb,
    make_dataframe,
    collect_sorted_rows,
    get_sample_folder,
    write_tables,
)


@pytest.fixture(params=["sample", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def load_return_matrix(folder: str) -> pd.DataFrame:
    """Load the 2024 log returns, with one row per date and one column per ticker."""
    returns = (
        connect_duckdb(folder).sql(f"FROM ({RETURNS}) WHERE year(date) = 2024").df()
    )
    return returns.pivot(index="date", columns="ticker", values="log_return")


@pytest.mark.parametrize("decay", [0.94, 0.01])
def test_ewma_matches_recursive_formula_over_long_history(spark, decay):
    log_returns = np.random.default_rng(1).normal(0, 0.02, 16_000)
    log_returns[7_380:7_520] = 0
    closes = np.exp(log_returns.cumsum())
    squared_returns = pd.Series(np.log(closes[1:] / closes[:-1]) ** 2)
    expected = np.sqrt(252 * squared_returns.ewm(alpha=1 - decay, adjust=False).mean())
    actual = collect_sorted_rows(
        series.ewma_volatility(bars(spark, {"OLD": closes}, "1962-01-02"), decay)
    )
    np.testing.assert_allclose(
        [volatility for _, _, volatility in actual], expected, rtol=1e-9
    )


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact = connect_duckdb(folder).sql(f"""
        SELECT period, count(*), count(DISTINCT cik), count(DISTINCT nullif({ACCESSION}, ''))
        FROM raw_filing_index, unnest(
            [year(date_filed) || '-Q' || quarter(date_filed), year(date_filed)::TEXT, 'all']
        ) periods(period)
        GROUP BY period ORDER BY period
    """)
    estimated = collect_sorted_rows(QUERIES["approx_distinct_filers"](spark, folder))
    for actual, expected in zip(estimated, exact.fetchall(), strict=True):
        assert actual[:2] == expected[:2] and actual[2:] == pytest.approx(
            expected[2:], rel=0.05, abs=2
        )


def test_stored_sketches_update_incrementally_with_new_quarters(
    spark, sample, warehouse
):
    index = Warehouse(spark, sample).read(FILING_INDEX)
    warehouse.append(FILING_INDEX, index.filter("date_filed < '2023-05-01'"))
    filings.build_index_sketches(warehouse)
    warehouse.append(FILING_INDEX, index.filter("date_filed >= '2023-05-01'"))
    estimates = filers.estimate_distinct_counts(
        filings.build_index_sketches(warehouse, from_year=2023)
    )
    overall = estimates.filter("period = 'all'").first()
    assert overall.index_rows == index.count()
    assert overall.approx_filers == pytest.approx(
        index.select("cik").distinct().count(), rel=0.05
    )


def test_return_quantiles_are_within_rank_error_bounds(spark, folder):
    returns_by_month = defaultdict(list)
    for bar in QUERIES["daily_returns"](spark, folder).orderBy("log_return").collect():
        returns_by_month[bar.date.replace(day=1)].append(bar.log_return)
    actual = QUERIES["approx_return_quantiles"](spark, folder).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        product(returns_by_month, (1, 5, 50, 95, 99))
    )
    for month, pct, size, quantile in actual:
        min_rank = max(math.floor((pct / 100 - 0.002) * size - 1), 1)
        max_rank = min(math.ceil((pct / 100 + 0.002) * size + 1), size)
        assert size == len(returns_by_month[month])
        assert (
            returns_by_month[month][min_rank - 1]
            <= quantile
            <= returns_by_month[month][max_rank - 1]
        )


def check_peers_and_get_shortfall(
    actual: pd.DataFrame, return_matrix: pd.DataFrame
) -> float:
    """Check peers against all-pairs correlations and return the mean shortfall from the exact top five."""
    exact_corr = return_matrix.corr(min_periods=60).mask(
        np.eye(return_matrix.shape[1], dtype=bool)
    )
    top_peers = {
        ticker: exact_corr[ticker].dropna().nlargest(5) for ticker in exact_corr
    }
    assert len(actual) == sum(map(len, top_peers.values()))
    for ticker, rows in actual.sort_values("peer_rank").groupby("ticker"):
        assert list(rows.peer_rank) == list(range(1, len(top_peers[ticker]) + 1))
        assert rows.peer.is_unique and rows.correlation.is_monotonic_decreasing
        np.testing.assert_allclose(
            rows.correlation, exact_corr.loc[rows.peer, ticker], atol=1e-9
        )
        assert list(rows.common_days) == list(
            return_matrix.loc[return_matrix[ticker].notna(), rows.peer].count()
        )
    return pd.concat(top_peers.values()).mean() - actual.correlation.mean()


def test_peers_are_exact_for_small_market(spark, folder):
    actual = QUERIES["correlated_peers"](spark, folder).toPandas()
    assert check_peers_and_get_shortfall(
        actual, load_return_matrix(folder)
    ) == pytest.approx(0, abs=1e-9)


def test_cell_based_peer_search_approximates_exact_peers(spark, tmp_path):
    market_rows = (
        connect_duckdb(get_sample_folder("sf0.1"))
        .sql("FROM raw_price WHERE date >= '2023-12-01'")
        .fetchall()
    )
    # These three tickers share no trading dates with the rest, so their only possible peers are each other.
    rng = np.random.default_rng(2)
    isolated_rows = [
        dict(
            ticker=f"LONER{ticker_id}",
            date=date(2024, 9, 1) + timedelta(days=day),
            close=1 + rng.random(),
        )
        for ticker_id, day in product(range(3), range(70))
    ]
    folder = write_tables(tmp_path, raw_price=market_rows + isolated_rows)
    actual = peers.correlated_peers(
        Warehouse(spark, folder).read(PRICES), 2024, cell_size=64
    ).toPandas()
    assert check_peers_and_get_shortfall(actual, load_return_matrix(folder)) <= 0.05


def test_factors_and_loadings_match_svd(spark, folder):
    matrix = load_return_matrix(folder).clip(-0.1, 0.1).fillna(0).T
    _, singular_values, right_vectors = np.linalg.svd(matrix, full_matrices=False)
    warehouse = Warehouse(spark, folder).sandbox(PRICES)
    actual = research.fit_return_factors(warehouse, 2024).toPandas()

    weights = actual.pivot(index="date", columns="factor", values="weight").to_numpy()
    np.testing.assert_allclose(abs(right_vectors[:3] @ weights), np.eye(3), atol=1e-8)
    variance_shares = actual.groupby("factor").variance_share.first()
    np.testing.assert_allclose(
        variance_shares, singular_values[:3] ** 2 / sum(singular_values**2)
    )
    loadings = warehouse.read(research.FACTOR_LOADINGS).toPandas()
    np.testing.assert_allclose(
        loadings.pivot(index="ticker", columns="factor", values="loading"),
        matrix @ weights,
        atol=1e-12,
    )


@pytest.mark.parametrize(
    "closes, rank",
    [({"A": [8, 8.5, 8], "B": [16, 17, 16]}, 1), ({"A": [5, 5, 5]}, 0), ({}, 0)],
)
def test_factor_count_is_limited_by_matrix_rank(spark, closes, rank):
    returns = factors.get_clipped_returns(bars(spark, closes), 2024)
    assert (
        factors.return_factors(returns, 2024).select("factor").distinct().count()
        == rank
    )


def test_clusters_converge_with_low_inertia(spark, folder):
    result = QUERIES["ticker_quality_clusters"](spark, folder)
    features_sql = f"""
        SELECT ticker, count(*) / (max(date) - min(date) + 1) AS completeness,
               ln(max(date - before.date)) AS log_gap, avg((close <= 0.00001)::INT) AS zero_share,
               count_if(close = before.close) / (count(*) - 1) AS flat_share
        FROM (SELECT *, lag(bar) OVER (PARTITION BY ticker ORDER BY date) AS before FROM ({FINITE_BARS}) bar)
        GROUP BY ticker HAVING count(*) > 1
    """
    assert_matches_sql(result.drop("cluster_id"), features_sql, folder)

    actual = result.toPandas()
    points = (
        actual[list(clusters.FEATURES)]
        .apply(lambda x: (x - x.mean()) / x.std())
        .to_numpy()
    )

    def compute_squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_random_init_inertia(seed: int) -> float:
        centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        for _ in range(20):
            labels = compute_squared_distances(labels).argmin(axis=1)
        return compute_squared_distances(labels).min(axis=1).sum()

    labels = actual.cluster_id.to_numpy()
    assert set(labels) == set(range(5))
    assert (compute_squared_distances(labels).argmin(axis=1) == labels).mean() >= 0.98
    inertia = compute_squared_distances(labels)[np.arange(len(labels)), labels].sum()
    assert inertia <= 2 * min(map(compute_random_init_inertia, range(300)))


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_cluster_count_equals_distinct_histories_up_to_k(spark, kinds):
    closes = {f"T{n}": [1.0] * 10 for n in range(200)}
    closes |= {f"ODD{n}": [0.0] * n + [1.0] * (10 - n) for n in range(1, kinds)}
    assert (
        clusters.cluster_by_quality(bars(spark, closes))
        .select("cluster_id")
        .distinct()
        .count()
        == kinds
    )


def test_kmeans_logs_non_convergence(spark, caplog):
    points = spark.range(50).selectExpr("sqrt(id) AS x")
    assert with_clusters(points, ["x"], 3, max_iterations=1).count() == 50
    assert "had not settled" in caplog.text


def test_volatility_forecasts_cover_expected_bars(spark, folder):
    result = QUERIES["volatility_forecast"](spark, folder)
    expected_sql = f"""
        SELECT ticker, date, stddev_samp(move) OVER (w ROWS 19 PRECEDING) AS past_volatility,
               stddev_samp(move) OVER (w ROWS BETWEEN 1 FOLLOWING AND 20 FOLLOWING) AS actual_volatility
        FROM (SELECT *, greatest(-0.1, least(0.1, log_return)) AS move FROM ({RETURNS}))
        WINDOW w AS (PARTITION BY ticker ORDER BY date)
        QUALIFY year(date) >= 2024 AND row_number() OVER w >= 60 AND lead(date, 20) OVER w IS NOT NULL
    """
    assert_matches_sql(result.drop("predicted_volatility"), expected_sql, folder)
    assert all(
        0 <= value < 1
        for (value,) in collect_sorted_rows(result, "predicted_volatility")
    )


def test_report_forecasts_cover_expected_dates(spark, folder):
    result = QUERIES["next_report_forecast"](spark, folder)
    expected_sql = f"""
        SELECT cik, date_filed, (lead(date_filed) OVER w - date_filed)::INT AS actual_days
        FROM (SELECT DISTINCT cik, date_filed FROM ({REPORTS}))
        WINDOW w AS (PARTITION BY cik ORDER BY date_filed)
        QUALIFY year(date_filed) >= 2023 AND row_number() OVER w > 4 AND actual_days IS NOT NULL
    """
    assert_matches_sql(result.drop("predicted_days"), expected_sql, folder)
    assert all(
        0 < value < math.inf
        for (value,) in collect_sorted_rows(result, "predicted_days")
    )


def test_forecasts_beat_baselines_out_of_sample(spark):
    warehouse = Warehouse(spark, get_sample_folder("sf0.1")).sandbox(
        PRICES, FILING_INDEX
    )
    volatility_backtest = research.backtest_volatility(warehouse, date(2024, 1, 1))
    assert volatility_backtest.model_error <= 0.95 * volatility_backtest.baseline_error
    report_backtest = research.backtest_next_report(warehouse, date(2023, 1, 1))
    assert report_backtest.model_error <= 0.8 * report_backtest.baseline_error


def test_volatility_forecast_has_no_lookahead_bias(spark, sample):
    prices = Warehouse(spark, sample).read(PRICES)
    is_future = F.col("date") > "2024-01-05"
    perturbed = prices.withColumn(
        "close", F.col("close") * F.when(is_future, F.day("date")).otherwise(1)
    )
    before, after = (
        collect_sorted_rows(
            forecasts.volatility_forecast(df, date(2024, 1, 1))
            .filter(~is_future)
            .drop("actual_volatility")
        )
        for df in (prices, perturbed)
    )
    assert before
    assert_same_rows(after, before)


def test_report_forecast_has_no_lookahead_bias(spark, sample):
    index = Warehouse(spark, sample).read(FILING_INDEX)
    is_future = F.col("date_filed") > "2023-03-15"
    perturbed = index.withColumn(
        "date_filed", F.date_add("date_filed", F.when(is_future, 17).otherwise(0))
    )
    before, after = (
        collect_sorted_rows(
            forecasts.next_report_forecast(df, date(2023, 1, 1))
            .filter(~is_future)
            .drop("actual_days")
        )
        for df in (index, perturbed)
    )
    assert before and after == before


def test_injected_anomalies_outrank_market_crash_and_volatile_ticker(spark):
    rng = np.random.default_rng(3)
    start_date = date(2024, 1, 1)
    market_returns = rng.normal(0, 0.01, 200)
    market_returns[50], market_returns[51] = -0.09, 0.08
    ohlcv = {}
    for ticker_id in range(40):
        volatility = 0.08 if ticker_id == 0 else 0.01
        for day, close in enumerate(
            50 * np.exp((market_returns + rng.normal(0, volatility, 200)).cumsum())
        ):
            volume = int(rng.lognormal(10, 0.4))
            ohlcv[ticker_id, day] = [
                close,
                close * (1 + volatility),
                close * (1 - volatility),
                close,
                volume,
            ]

    def scale_bar(key: tuple, multipliers: list[float]) -> None:
        ohlcv[key] = [
            value * multiplier for value, multiplier in zip(ohlcv[key], multipliers)
        ]

    scale_bar((1, 20), [1.5, 1.5, 1.5, 1.5, 1])
    for day in range(30, 200):
        scale_bar((2, day), [0.5, 0.5, 0.5, 0.5, 1])
    scale_bar((3, 40), [1, 3, 1, 1, 1])
    scale_bar((4, 60), [1, 1, 1, 1, 100_000])
    scale_bar((5, 70), [1, 1, 1, -1, 1])
    for day in range(81, 84):
        ohlcv[6, day] = ohlcv[6, 80]
    expected = {
        (1, 20): "spike",
        (2, 30): "jump",
        (3, 40): "range",
        (4, 60): "volume",
        (5, 70): "impossible",
        (6, 83): "frozen",
    }

    rows = [
        (str(ticker_id), start_date + timedelta(days=day), *bar)
        for (ticker_id, day), bar in ohlcv.items()
    ]
    ranked = (
        anomalies.bar_anomaly_scores(make_dataframe(spark, PRICES, rows))
        .orderBy("anomaly_rank")
        .collect()
    )
    assert [row.anomaly_rank for row in ranked] == list(range(1, len(ohlcv) + 1))
    top_anomalies = {
        (int(row.ticker), (row.date - start_date).days): row.reason
        for row in ranked[: len(expected)]
    }
    assert top_anomalies == expected


def test_anomaly_scores_are_finite_for_all_edge_case_bars(spark, awkward):
    scores = collect_sorted_rows(
        QUERIES["bar_anomaly_scores"](spark, awkward), "anomaly_score"
    )
    assert len(scores) == Warehouse(spark, awkward).read(PRICES).count()
    assert all(0 <= score < math.inf for (score,) in scores)
