"""Clustering of tickers by the data quality issues in their price histories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.numeric import ZERO_PRICE, is_finite
from tapehouse.functions.windows import ticker_window
from tapehouse.operators.kmeans import with_clusters
from tapehouse.sources.scratch import materialize

FEATURES = ("completeness", "log_gap", "zero_share", "flat_share")
NUM_CLUSTERS = 5


def build_quality_features(prices_df: DataFrame) -> DataFrame:
    """Compute completeness, gap, zero and stale price features for tickers with 2+ finite closes."""
    window = ticker_window()
    return (
        prices_df.filter(is_finite("close"))
        .withColumns(
            {
                "step": F.datediff("date", F.lag("date").over(window)),
                "is_flat": F.col("close") == F.lag("close").over(window),
            }
        )
        .groupBy("ticker")
        .agg(
            (F.count("*") / (F.sum("step") + 1)).alias("completeness"),
            F.log(F.max("step")).alias("log_gap"),
            F.avg((F.col("close") <= ZERO_PRICE).cast("int")).alias("zero_share"),
            F.avg(F.col("is_flat").cast("int")).alias("flat_share"),
        )
        .dropna()
    )


def cluster_by_quality(
    prices_df: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return ``build_quality_features`` with a ``cluster_id`` from k-means on standardized features."""
    features_df = materialize(build_quality_features(prices_df))
    feature_stats = features_df.agg(
        *(
            F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
            for name in FEATURES
        )
    ).first()
    scaled_cols = {
        f"scaled_{name}": (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
        for name, (mean, stddev, has_variance) in zip(FEATURES, feature_stats)
    }
    return with_clusters(
        features_df.withColumns(scaled_cols), list(scaled_cols), num_clusters
    ).drop(*scaled_cols)
