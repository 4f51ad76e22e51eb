"""Per-ticker vectors of one year's returns, for NumPy linear algebra on the executors."""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.evaluation import register_pickle_by_value
from tapehouse.research.series import filter_valid_bars, with_returns

register_pickle_by_value(__name__)


def get_returns_for_year(prices: DataFrame, year: int) -> DataFrame:
    """Return the ticker, date and log return of the bars in ``year``.

    Only each ticker's last bar before the year is needed, so older bars are not shuffled.
    """
    year_start = date(year, 1, 1)
    year_end = date(year, 12, 31)
    bars = filter_valid_bars(prices).select("ticker", "date", "close")
    last_prior_bars = (
        bars.filter(F.col("date") < year_start)
        .groupBy("ticker")
        .agg(F.max("date").alias("date"), F.max_by("close", "date").alias("close"))
    )
    year_bars = bars.filter(F.col("date").between(year_start, year_end))
    return with_returns(year_bars.unionByName(last_prior_bars)).select(
        "ticker", "date", "log_return"
    )


def build_return_vectors(returns: DataFrame) -> DataFrame:
    """Collect one row per ticker, with parallel arrays of up to 366 ``days`` of the year and ``returns``."""
    return (
        returns.groupBy("ticker")
        .agg(
            F.collect_list(
                F.struct(F.dayofyear("date").alias("day"), "log_return")
            ).alias("pairs")
        )
        .select(
            "ticker",
            F.col("pairs.day").alias("days"),
            F.col("pairs.log_return").alias("returns"),
        )
    )


def to_matrix(vectors: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert a batch of vectors to its distinct days and two dense ticker-by-day matrices.

    The first holds the returns, with 0 for missing values. The second is a mask that is 1 where a
    return is present.
    """
    row_idx = vectors["days"].value_parent_indices().to_numpy()
    days, col_idx = np.unique(vectors["days"].flatten().to_numpy(), return_inverse=True)
    returns, mask = np.zeros((2, vectors.num_rows, len(days)))
    returns[row_idx, col_idx] = vectors["returns"].flatten().to_numpy()
    mask[row_idx, col_idx] = 1
    return days, returns, mask
