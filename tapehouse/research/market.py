"""Cross-sectional statistics over all tickers, by date or month.

These groups grow with the number of tickers, so none is ever sorted or held by a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.operators.ranking import exact_median_by_date, with_rank
from tapehouse.research.series import monthly_bars, with_returns
from tapehouse.sources.scratch import materialize

MIN_BETA_RETURNS = 60
MOMENTUM_MONTHS = 6
RETURN_PERCENTILES = (1, 5, 50, 95, 99)

# Approximate quantiles have a rank error of at most 0.1% of the rows.
_QUANTILE_ACCURACY = 1000


def market_breadth(prices: DataFrame) -> DataFrame:
    """Compute daily advance/decline counts, median return, return dispersion and traded value."""
    traded_value = F.when(
        F.col("volume") > 0, F.col("close") * F.col("volume")
    ).otherwise(0.0)
    direction = F.signum(F.col("close") - F.col("prev_close"))
    returns = materialize(
        with_returns(prices).select(
            "date",
            "simple_return",
            direction.alias("move"),
            traded_value.alias("traded"),
        )
    )
    daily_stats = returns.groupBy("date").agg(
        F.count_if(F.col("move") > 0).alias("advancers"),
        F.count_if(F.col("move") < 0).alias("decliners"),
        F.count_if(F.col("move") == 0).alias("unchanged"),
        F.stddev_samp("simple_return").alias("return_dispersion"),
        F.sum("traded").alias("traded_value"),
    )
    return daily_stats.join(
        exact_median_by_date(returns, "simple_return"), "date"
    ).select(
        "date",
        "advancers",
        "decliners",
        "unchanged",
        F.col("median").alias("median_return"),
        "return_dispersion",
        "traded_value",
    )


def market_beta(prices: DataFrame, min_returns: int = MIN_BETA_RETURNS) -> DataFrame:
    """Regress each ticker's returns on the market return, defined as the median return per date."""
    returns = materialize(
        with_returns(prices).select("ticker", "date", "simple_return")
    )
    ticker_return = F.col("simple_return")
    market_return = F.col("median")
    covariance = F.covar_pop(ticker_return, market_return)

    def variance_or_null(series: Column) -> Column:
        """Return the variance, or null for a constant series, where rounding might not give exactly 0."""
        return F.when(F.min(series) < F.max(series), F.var_pop(series))

    beta = F.try_divide(covariance, variance_or_null(market_return))
    # Safe to broadcast: there is only one median per date.
    return (
        returns.join(
            F.broadcast(exact_median_by_date(returns, "simple_return")), "date"
        )
        .groupBy("ticker")
        .agg(
            F.count("*").alias("num_returns"),
            beta.alias("beta"),
            (F.avg(ticker_return) - beta * F.avg(market_return)).alias("alpha"),
            (beta * F.try_divide(covariance, variance_or_null(ticker_return))).alias(
                "r_squared"
            ),
        )
        .filter(F.col("num_returns") >= min_returns)
    )


def momentum_ranks(
    prices: DataFrame, lookback_months: int = MOMENTUM_MONTHS
) -> DataFrame:
    """Rank each month's tickers by their return over the ``lookback_months`` ending a month earlier.

    ``next_return`` looks ahead to the following month and is meant for evaluating the signal.
    """
    window = Window.partitionBy("ticker").orderBy("month_no")

    def close_at(offset: int) -> Column:
        return F.first("close").over(window.rangeBetween(offset, offset))

    signals = (
        monthly_bars(prices)
        .withColumn("month_no", F.year("month_start") * 12 + F.month("month_start"))
        .select(
            "month_start",
            "ticker",
            (close_at(-1) / close_at(-1 - lookback_months) - 1).alias("momentum"),
            (close_at(1) / F.col("close") - 1).alias("next_return"),
        )
        .dropna(subset="momentum")
    )
    return with_rank(signals, ["month_start"], [F.desc("momentum"), "ticker"]).select(
        "month_start",
        "ticker",
        "momentum",
        F.col("rank").alias("momentum_rank"),
        F.expr("int(1 + 10 * (rank - 1) div group_size)").alias("decile"),
        "next_return",
    )


def compute_return_quantiles(
    prices: DataFrame, percentiles: Sequence[int] = RETURN_PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of all tickers' daily log returns for each month."""
    probabilities = [pct / 100 for pct in percentiles]
    estimates = F.map_from_arrays(
        F.lit(list(percentiles)),
        F.percentile_approx("log_return", probabilities, _QUANTILE_ACCURACY),
    )
    return (
        with_returns(prices)
        .groupBy(F.trunc("date", "month").alias("month_start"))
        .agg(F.count("*").alias("num_returns"), estimates.alias("estimates"))
        .select("*", F.explode("estimates").alias("pct", "return_quantile"))
        .select("month_start", "pct", "num_returns", "return_quantile")
    )
