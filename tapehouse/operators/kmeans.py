"""K-means clustering over a few standardized feature columns.

With heavy outliers, the result is sensitive to initialization, and a single run can converge to
twice the best cost. Many runs are therefore fitted in parallel. Each k-means++ sampling step (Arthur
and Vassilvitskii, 2007) and each Lloyd iteration is one Spark aggregation over all rows for all
runs, and only per-cluster results are collected to the driver.
"""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tapehouse.functions.evaluation import with_pushdown_barrier

log = logging.getLogger(__name__)

NUM_STARTS = 24
MAX_ITERATIONS = 200
# A run has converged once at most this fraction of the rows is reassigned to another cluster.
_CONVERGENCE_TOLERANCE = 0.002

_Centres = list[list[float]]


@dataclass(frozen=True)
class _RunState:
    """State of one run. ``centres`` are the means of the clusters defined by the ``previous`` centres."""

    centres: _Centres
    previous: _Centres | None = None
    cost: float = 0.0
    settled: bool = False


def with_clusters(
    df: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Add a ``cluster_id`` below ``k``. All ids are used given at least ``k`` distinct points.

    After each iteration, the quarter of the runs with the highest cost is pruned. A warning is logged
    if the best run has not converged within ``max_iterations``. ``df`` is scanned in every step.
    """
    point = F.array(*feature_cols)
    points = df.select(point.alias("point"), F.xxhash64(*df.columns).alias("lot"))
    runs = [_RunState(centres) for centres in _init_centres(points, k)]
    if not runs[0].centres:
        return df.withColumn("cluster_id", F.lit(0))
    for _ in range(max_iterations):
        runs = sorted(_run_lloyd_iteration(points, runs, k), key=lambda run: run.cost)
        runs = runs[: max(len(runs) * 3 // 4, 1)]
        if all(run.settled for run in runs):
            break
    if not runs[0].settled:
        log.warning("k-means had not settled after %d iterations", max_iterations)
    return df.withColumn(
        "cluster_id",
        _nearest_centre(point, _centres_literal([runs[0].centres])[0])["id"],
    )


def _init_centres(points: DataFrame, k: int) -> list[_Centres]:
    """Sample each run's initial centres, weighted by squared distance to the nearest one so far."""
    centres_by_run: list[_Centres] = [[] for _ in range(NUM_STARTS)]
    for step in range(k):
        weight = F.coalesce(
            _nearest_centre(F.col("point"), F.col("centres"))["distance"], F.lit(1.0)
        )
        uniform = (
            F.pmod(F.xxhash64("lot", "start", F.lit(step)), F.lit(1 << 40)) + 0.5
        ) / (1 << 40)
        samples = (
            points.select(
                "*",
                F.posexplode(_centres_literal(centres_by_run)).alias(
                    "start", "centres"
                ),
            )
            .withColumn("ticket", with_pushdown_barrier(weight / -F.log(uniform)))
            .filter("ticket > 0")
            .groupBy("start")
            .agg(F.max_by("point", "ticket"))
        )
        for run_index, centre in samples.collect():
            centres_by_run[run_index].append(centre)
    return centres_by_run


def _run_lloyd_iteration(
    points: DataFrame, runs: Sequence[_RunState], k: int
) -> list[_RunState]:
    """Apply one Lloyd iteration to every run that has not converged."""
    active_runs = [run for run in runs if not run.settled]
    point, nearest = F.col("point"), F.col("nearest")
    prev_nearest = _nearest_centre(
        point, _centres_literal([run.previous for run in active_runs])[F.col("start")]
    )
    clusters = (
        points.select(
            point,
            F.posexplode(_centres_literal([run.centres for run in active_runs])).alias(
                "start", "centres"
            ),
        )
        .withColumn(
            "nearest", with_pushdown_barrier(_nearest_centre(point, F.col("centres")))
        )
        .groupBy("start", nearest["id"])
        .agg(
            F.count("*").alias("size"),
            F.sum(nearest["distance"]).alias("cost"),
            F.count_if(~prev_nearest["id"].eqNullSafe(nearest["id"])).alias("moved"),
            F.array(
                *(F.avg(point[axis]) for axis in range(len(runs[0].centres[0])))
            ).alias("mean"),
            F.when(F.min(point) != F.max(point), F.max_by(point, nearest)).alias(
                "outlier"
            ),
        )
        .collect()
    )
    updated_runs = (
        _update_run(
            run,
            sorted(cluster for cluster in clusters if cluster.start == run_index),
            k,
        )
        for run_index, run in enumerate(active_runs)
    )
    return [*(run for run in runs if run.settled), *updated_runs]


def _update_run(run: _RunState, clusters: Sequence[Row], k: int) -> _RunState:
    cost = sum(cluster.cost for cluster in clusters)
    # Reseed each empty cluster with the farthest point of another cluster.
    reseeded = [cluster.outlier for cluster in clusters if cluster.outlier][
        : k - len(clusters)
    ]
    if (
        not reseeded
        and sum(
            cluster.moved - _CONVERGENCE_TOLERANCE * cluster.size
            for cluster in clusters
        )
        <= 0
    ):
        # Return the previous centres: it is their assignment that was just checked against its means.
        return _RunState(run.previous, cost=cost, settled=True)
    return _RunState(
        [cluster.mean for cluster in clusters] + reseeded,
        None if reseeded else run.centres,
        cost,
    )


def _centres_literal(centres_by_run: Sequence[_Centres | None]) -> Column:
    return F.from_json(F.lit(json.dumps(centres_by_run)), "array<array<array<double>>>")


def _nearest_centre(point: Column, centres: Column) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centre and that centre's ``id``."""

    def build_candidate(centre: Column, index: Column) -> Column:
        squared_diffs = F.zip_with(point, centre, lambda a, b: (a - b) * (a - b))
        distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(distance.alias("distance"), index.alias("id"))

    return F.array_min(F.transform(centres, build_candidate))
