"""Per-group minimum covariance determinant (MCD) estimation, using only DataFrame functions.

The MCD estimate is the mean and covariance of the most concentrated subset of a group. It is
computed with concentration steps (Rousseeuw and Van Driessen, 1999): select the rows closest to
the current estimate, refit, and repeat. A variance floor keeps the covariance invertible when a
feature is nearly constant, as in the regularised estimator of Boudt et al. (2020).

Input points have a group key ``pool`` and a feature vector ``x``. Each estimate has a ``pool``, a
``centre``, and the rows of the Cholesky ``factor`` of its covariance matrix.
"""

import math
import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.operators.joins import join_lookup
from tapehouse.sources.scratch import materialize

# Rows are aggregated into narrow log-scale distance bins to avoid sorting a whole group in one task.
_BINS_PER_DOUBLING = 32
_CONVERGENCE_TOLERANCE = 0.01


def fit_mcd(
    points: DataFrame,
    floors: Sequence[float],
    support_fraction: float = 0.6,
    max_iterations: int = 30,
) -> DataFrame:
    """Fit an MCD estimate for each pool from the most concentrated ``support_fraction`` of its points.

    ``floors`` are the minimum standard deviations. The fit is initialised from both the medians and
    the means, and iterates until no determinant changes by more than about 1%. The run with the
    lower determinant is returned. Warns if it has not converged after ``max_iterations``.
    ``points`` is scanned in every iteration.
    """
    axes = range(len(floors))
    medians = F.array(*(F.percentile_approx(F.col("x")[i], 0.5) for i in axes))
    means = F.array(*(F.avg(F.col("x")[i]) for i in axes))
    estimates = materialize(
        points.groupBy("pool")
        .agg(F.array(medians, means).alias("centres"))
        .select("pool", F.posexplode("centres").alias("start", "centre"))
        .withColumn(
            "factor", F.array(*(F.lit([0.0] * i + [float(floors[i])]) for i in axes))
        )
        .withColumn("log_determinant", F.lit(math.inf))
    )
    for _ in range(max_iterations):
        estimates = materialize(
            _run_concentration_step(points, estimates, floors, support_fraction)
        )
        if estimates.filter(
            F.abs(F.col("before") - F.col("log_determinant")) > _CONVERGENCE_TOLERANCE
        ).isEmpty():
            break
    else:
        warnings.warn(
            f"the covariance estimates had not settled after {max_iterations} steps",
            stacklevel=2,
        )
    best_estimate = F.min_by(
        F.struct("centre", "factor"), F.struct("log_determinant", "start")
    )
    return materialize(
        estimates.groupBy("pool")
        .agg(best_estimate.alias("best"))
        .select("pool", "best.*")
    )


def with_mahalanobis_distance(df: DataFrame, num_features: int) -> DataFrame:
    """Add ``squared_distance``, the squared Mahalanobis distance of ``x`` given ``centre`` and ``factor``."""
    whitened, factor = df, F.col("factor")
    for i in range(num_features):
        conditional_mean = sum(
            (factor[i][j] * F.col(f"_y{j}") for j in range(i)), F.col("centre")[i]
        )
        whitened = whitened.withColumn(
            f"_y{i}", (F.col("x")[i] - conditional_mean) / factor[i][i]
        )
    squares = (F.col(f"_y{i}") * F.col(f"_y{i}") for i in range(num_features))
    return whitened.select(*df.columns, sum(squares).alias("squared_distance"))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile at ``probability`` for ``dof`` degrees of freedom.

    This is the squared Mahalanobis distance that encloses ``probability`` of a normal distribution.
    """
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _chi_square_cdf(x: float, dof: int) -> float:
    half_x = x / 2
    powers = (dof / 2 + n for n in range(500))
    return sum(
        math.exp(power * math.log(half_x) - half_x - math.lgamma(power + 1))
        for power in powers
    )


def _run_concentration_step(
    points: DataFrame,
    estimates: DataFrame,
    floors: Sequence[float],
    support_fraction: float,
) -> DataFrame:
    """Run one concentration step for every pool and initialisation.

    The distance bin that straddles the support cutoff gets a fractional weight.
    """
    num_features = len(floors)
    run_keys = ["pool", "start", "before"]
    lower_triangle = [(i, j) for i in range(num_features) for j in range(i + 1)]
    moments = {f"m{i}": f"x[{i}]" for i in range(num_features)} | {
        f"m{i}_{j}": f"x[{i}] * x[{j}]" for i, j in lower_triangle
    }

    current_estimates = estimates.select(
        "pool", "start", "centre", "factor", F.col("log_determinant").alias("before")
    )
    distance_bin = F.floor(
        F.log2(F.col("squared_distance") + 1e-3) * _BINS_PER_DOUBLING
    )
    binned_moments = (
        with_mahalanobis_distance(
            join_lookup(points, current_estimates, ["pool"]), num_features
        )
        .groupBy(*run_keys, distance_bin.alias("shell"))
        .agg(
            F.count("*").alias("n"),
            *(F.expr(f"sum({term}) AS {name}") for name, term in moments.items()),
        )
    )
    run_window = Window.partitionBy(run_keys)
    n = F.col("n")
    remaining_support = (
        F.ceil(F.sum(n).over(run_window) * support_fraction)
        - F.sum(n).over(run_window.orderBy("shell"))
        + n
    )
    fitted = (
        binned_moments.withColumn("part", F.least(remaining_support / n, F.lit(1.0)))
        .filter("part > 0")
        .groupBy(run_keys)
        .agg(
            *(
                F.expr(f"sum(part * {name}) / sum(part * n) AS {name}")
                for name in moments
            )
        )
    )

    # Truncating a normal distribution to its central region shrinks the covariance by this factor.
    consistency_factor = support_fraction / _chi_square_cdf(
        chi_square_quantile(support_fraction, num_features), num_features + 2
    )
    for i, j in lower_triangle:
        covariance = F.expr(f"m{i}_{j} - m{i} * m{j}") * consistency_factor
        residual = covariance - sum(F.expr(f"l{i}_{k} * l{j}_{k}") for k in range(j))
        entry = (
            F.sqrt(F.greatest(residual, F.lit(0.0)) + floors[i] ** 2)
            if i == j
            else residual / F.col(f"l{j}_{j}")
        )
        fitted = fitted.withColumn(f"l{i}_{j}", entry)
    return fitted.select(
        *run_keys,
        F.array(*(f"m{i}" for i in range(num_features))).alias("centre"),
        F.array(
            *(
                F.array(*(f"l{i}_{j}" for j in range(i + 1)))
                for i in range(num_features)
            )
        ).alias("factor"),
        sum(2 * F.log(f"l{i}_{i}") for i in range(num_features)).alias(
            "log_determinant"
        ),
    )
