"""Common factors in a year's daily returns, from an SVD of the ticker-by-day return matrix.

The matrix is tall and skinny. Tasks compute partial sums of its day-by-day Gram matrix, which is
at most 366 by 366 for any number of tickers, and only that matrix is decomposed on the driver.
"""

from collections.abc import Iterator
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.evaluation import register_pickle_by_value
from tapehouse.functions.numeric import clamp
from tapehouse.research.series import MAX_ABS_RETURN
from tapehouse.research.vectors import (
    build_return_vectors,
    get_returns_for_year,
    to_matrix,
)

register_pickle_by_value(__name__)

NUM_FACTORS = 3

# A factor that explains less of the variance than this is rounding noise.
_MIN_VARIANCE_SHARE = 1e-13
_FACTOR_SCHEMA = pa.schema(
    dict(
        factor=pa.int32(),
        date=pa.date32(),
        weight=pa.float64(),
        variance_share=pa.float64(),
    )
)


def get_clipped_returns(prices: DataFrame, year: int) -> DataFrame:
    """Return the year's log returns, clipped to ``MAX_ABS_RETURN`` in either direction."""
    clipped = clamp(F.col("log_return"), -MAX_ABS_RETURN, MAX_ABS_RETURN)
    return get_returns_for_year(prices, year).withColumn("log_return", clipped)


def return_factors(
    returns: DataFrame, year: int, num_factors: int = NUM_FACTORS
) -> DataFrame:
    """Compute each date's weight in the top ``num_factors`` factors, capped at the matrix rank.

    The year's ``returns`` are not centred, and missing values are treated as 0. The sign of each
    factor is chosen so that its largest-magnitude weight is positive.
    """
    cross_products = (
        build_return_vectors(returns)
        .mapInArrow(_partial_cross_products, "day int, other_day int, product double")
        .groupBy("day", "other_day")
        .agg(F.sum("product").alias("product"))
        .toArrow()
    )
    day, other_day, product = (column.to_numpy() for column in cross_products.columns)
    days = np.unique(day)
    gram = np.zeros((len(days), len(days)))
    gram[np.searchsorted(days, day), np.searchsorted(days, other_day)] = product
    eigenvalues, eigenvectors = np.linalg.eigh(gram)

    dates = [
        date(year, 1, 1) + timedelta(days=int(day_of_year) - 1) for day_of_year in days
    ]
    rows = []
    for factor in range(
        1,
        min(num_factors, np.sum(eigenvalues > _MIN_VARIANCE_SHARE * gram.trace())) + 1,
    ):
        weights = eigenvectors[:, -factor]
        weights = weights * np.sign(weights[np.abs(weights).argmax()])
        variance_share = eigenvalues[-factor] / gram.trace()
        rows += [
            dict(
                factor=factor,
                date=trade_date,
                weight=weight,
                variance_share=variance_share,
            )
            for trade_date, weight in zip(dates, weights)
        ]
    return returns.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _FACTOR_SCHEMA)
    )


def compute_factor_loadings(returns: DataFrame, factors: DataFrame) -> DataFrame:
    """Compute each ticker's loading on each of the ``factors``."""
    # Safe to broadcast: each factor has at most 366 rows.
    return (
        returns.join(F.broadcast(factors), "date")
        .groupBy("ticker", "factor")
        .agg(F.sum(F.col("log_return") * F.col("weight")).alias("loading"))
    )


def _partial_cross_products(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial Gram matrix, with a row for every pair of days in the partition."""
    gram, seen_days = np.zeros((367, 367)), np.empty(0, dtype=np.int32)
    for batch in batches:
        days, returns, _ = to_matrix(batch)
        gram[np.ix_(days, days)] += returns.T @ returns
        seen_days = np.union1d(seen_days, days)
    day, other_day = (axis.ravel() for axis in np.meshgrid(seen_days, seen_days))
    yield pa.record_batch(
        {"day": day, "other_day": other_day, "product": gram[day, other_day]}
    )
