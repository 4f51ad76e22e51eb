"""Approximate nearest-neighbour search for the tickers with the most correlated daily returns.

An all-pairs comparison is quadratic in the number of tickers. Tickers are instead sorted by a
random-hyperplane locality-sensitive hash (LSH; Charikar, 2002), which tends to place correlated
ones next to each other, and split into fixed-size buckets. Correlations are exact, but computed
only within a bucket, and a task emits just the top few per ticker. Each such ordering is one hash
table. The ``sweep`` column identifies the hash table and the ``cell`` column the bucket.

A neighbour of a neighbour is likely to be a neighbour too (NN-descent; Dong, Charikar and Li,
2011), so each ticker's neighbourhood is then grouped into a bucket and compared, repeating until
convergence. Both steps are linear in the number of tickers and work the same way at any scale.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.evaluation import register_pickle_by_value
from tapehouse.operators.dedupe import top_per_key
from tapehouse.operators.ranking import with_rank
from tapehouse.operators.skew import spread
from tapehouse.research.vectors import (
    build_return_vectors,
    get_returns_for_year,
    to_matrix,
)
from tapehouse.sources.scratch import materialize

register_pickle_by_value(__name__)

NUM_PEERS = 5
MIN_COMMON_DAYS = 60
MAX_BUCKET_SIZE = 128
MIN_GAIN = 0.002

_NUM_HASH_TABLES = 4
_HASH_BITS = 32


def correlated_peers(
    prices: DataFrame,
    year: int,
    num_peers: int = NUM_PEERS,
    cell_size: int = MAX_BUCKET_SIZE,
    min_gain: float = MIN_GAIN,
) -> DataFrame:
    """Find each ticker's top ``num_peers`` peers in ``year``, ranked by correlation over common dates.

    Peers must have at least 60 common dates, over which neither series is constant. A ticker gets
    fewer peers only if no more qualify. The result is approximate: it is refined until an
    iteration improves the mean correlation by less than ``min_gain``.
    """
    is_non_constant = F.array_min("returns") < F.array_max("returns")
    vectors = build_return_vectors(get_returns_for_year(prices, year))
    vectors = materialize(
        vectors.filter((F.size("days") >= MIN_COMMON_DAYS) & is_non_constant)
    )
    search = _PeerSearch(
        vectors, num_peers, cell_size, max(math.ceil(vectors.count() / cell_size), 1)
    )

    peers = search.completed(search.best(search.swept()))
    prev_mean_corr = -math.inf
    while (
        mean_corr := peers.agg(F.avg("correlation")).first()[0] or 0.0
    ) > prev_mean_corr + min_gain:
        peers = search.best(search.among_neighbours(peers), peers)
        prev_mean_corr = mean_corr
    return peers


@dataclass(frozen=True)
class _PeerSearch:
    """Strategies for generating peer candidates by grouping tickers into buckets of bounded size."""

    vectors: DataFrame
    count: int
    cell_size: int
    num_cells: int

    def swept(self) -> DataFrame:
        """Generate candidates from the buckets of all LSH hash tables."""
        hashes = self.vectors.mapInArrow(
            _compute_lsh_hashes, "ticker string, sweep long, code long"
        )
        return self._all_meet(
            self._cut(hashes, ["code", "ticker"]).select("ticker", "sweep", "cell")
        )

    def among_neighbours(self, peers: DataFrame) -> DataFrame:
        """Generate candidates from each ticker's neighbourhood: itself, its peers and top reverse peers."""
        reverse_peers = top_per_key(
            peers, ["peer"], [F.desc("correlation"), "ticker"], self.count, "closeness"
        )
        edges = (
            peers.select("ticker", "peer")
            .union(reverse_peers.select("peer", "ticker"))
            .toDF("hub", "other")
        )
        bucket = F.pmod(F.xxhash64("hub"), F.lit(self.num_cells * (2 * self.count + 1)))
        members = edges.select(
            F.explode(F.array("hub", "other")).alias("ticker"), bucket.alias("cell")
        )
        return self._all_meet(members.distinct().withColumn("sweep", F.lit(0)))

    def completed(self, peers: DataFrame) -> DataFrame:
        """Backfill ``peers`` for tickers that have too few, where more eligible peers exist.

        Each such ticker is compared with all tickers in descending order of trading days, in
        bucket ranges that double in size, until it has enough peers. Buckets that cover too few
        of its dates are skipped.
        """
        start_bucket = 0
        bucketed_vectors = None
        bucket_calendars = None
        while start_bucket < self.num_cells:
            complete = peers.filter(F.col("peer_rank") == self.count)
            incomplete = self.vectors.join(complete, "ticker", "left_anti")
            if not (num_salts := math.ceil(incomplete.count() / self.cell_size)):
                break
            if bucketed_vectors is None:
                bucketed_vectors = self._cut(
                    self.vectors.withColumn("sweep", F.lit(0)),
                    [-F.size("days"), "days", "ticker"],
                )
                bucket_days = bucketed_vectors.select(
                    "cell", F.explode("days").alias("day")
                )
                bucket_calendars = materialize(
                    bucket_days.groupBy("cell").agg(F.collect_set("day").alias("open"))
                )
            calendars_in_range = bucket_calendars.filter(
                F.col("cell").between(start_bucket, 2 * start_bucket)
            )
            queries = materialize(
                incomplete.withColumn(
                    "cell",
                    F.explode(F.sequence(F.lit(start_bucket), F.lit(2 * start_bucket))),
                )
                .join(calendars_in_range, "cell")
                .filter(F.size(F.array_intersect("days", "open")) >= MIN_COMMON_DAYS)
                .select(
                    *self.vectors.columns,
                    "cell",
                    F.pmod(F.hash("ticker"), F.lit(num_salts)).alias("sweep"),
                )
            )
            candidates = bucketed_vectors.drop("sweep").join(
                queries.select("cell", "sweep").distinct(), "cell"
            )
            members = queries.withColumn("seeks", F.lit(True)).union(
                candidates.select(*queries.columns, F.lit(False))
            )
            peers = self.best(
                self._compare(members.withColumn("offers", ~F.col("seeks"))), peers
            )
            start_bucket = 2 * start_bucket + 1
        return peers

    def best(self, candidates: DataFrame, peers: DataFrame | None = None) -> DataFrame:
        """Merge ``candidates`` with any existing ``peers``, deduplicate, and rank each ticker's top peers."""
        if peers is not None:
            candidates = candidates.unionByName(peers.drop("peer_rank"))
        deduped = candidates.repartition("ticker").dropDuplicates(["ticker", "peer"])
        ranked = top_per_key(
            deduped,
            ["ticker"],
            [F.desc("correlation"), "peer"],
            self.count,
            "peer_rank",
        )
        return materialize(
            ranked.select("ticker", "peer_rank", "peer", "common_days", "correlation")
        )

    def _cut(self, df: DataFrame, order_by: list) -> DataFrame:
        """Split each hash table's rows into evenly sized buckets, so the last one is not nearly empty."""
        bucket = F.floor((F.col("rank") - 1) * self.num_cells / F.col("group_size"))
        return with_rank(df, ["sweep"], order_by).select(
            *df.columns, bucket.alias("cell")
        )

    def _all_meet(self, members: DataFrame) -> DataFrame:
        role_flags = {"seeks": F.lit(True), "offers": F.lit(True)}
        return self._compare(
            members.join(self.vectors, "ticker").withColumns(role_flags)
        )

    def _compare(self, members: DataFrame) -> DataFrame:
        num_peers = self.count
        return (
            spread(members, "sweep", "cell")
            .groupBy("sweep", "cell")
            .applyInArrow(
                lambda bucket: _top_peers_in_bucket(bucket, num_peers),
                "ticker string, peer string, common_days long, correlation double",
            )
        )


def _compute_lsh_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash every vector once per hash table, with one sign bit per random hyperplane."""
    for batch in batches:
        days, returns, _ = to_matrix(batch)
        for table_id in range(_NUM_HASH_TABLES):
            normals = np.random.default_rng(table_id).standard_normal(
                (367, _HASH_BITS)
            )[days]
            hashes = (returns @ normals > 0) @ (1 << np.arange(_HASH_BITS))
            yield pa.record_batch(
                {
                    "ticker": batch["ticker"],
                    "sweep": np.full_like(hashes, table_id),
                    "code": hashes,
                }
            )


def _top_peers_in_bucket(bucket: pa.Table, num_peers: int) -> pa.Table:
    """Return the top ``num_peers`` candidates (``offers``) for each query ticker (``seeks``) in a bucket."""
    (members,) = bucket.combine_chunks().to_batches()
    _, returns, mask = to_matrix(members)
    query_idx, candidate_idx = (
        np.flatnonzero(np.array(members[role])) for role in ("seeks", "offers")
    )
    common_days, correlation = _pairwise_correlations(
        returns[query_idx], mask[query_idx], returns[candidate_idx], mask[candidate_idx]
    )
    ticker_ids = members["ticker"].dictionary_encode().indices.to_numpy()
    correlation[
        (common_days < MIN_COMMON_DAYS)
        | (ticker_ids[query_idx, None] == ticker_ids[candidate_idx])
    ] = np.nan

    # NaN sorts last, so invalid pairs are selected only when valid ones run out, and are then dropped.
    k = min(num_peers, len(candidate_idx))
    top_k = np.argpartition(-correlation, k - 1, axis=1)[:, :k]
    row, position = np.nonzero(
        ~np.isnan(np.take_along_axis(correlation, top_k, axis=1))
    )
    column = top_k[row, position]
    return pa.table(
        {
            "ticker": members["ticker"].take(query_idx[row]),
            "peer": members["ticker"].take(candidate_idx[column]),
            "common_days": common_days[row, column].astype(np.int64),
            "correlation": correlation[row, column].clip(-1, 1),
        }
    )


def _pairwise_correlations(
    x: np.ndarray, x_mask: np.ndarray, y: np.ndarray, y_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the common day count and Pearson correlation for each pair of rows from ``x`` and ``y``.

    Only common days are used. The correlation is NaN where either row is constant over those
    days, up to rounding error.
    """
    common_days = x_mask @ y_mask.T
    sum_x, sum_y = x @ y_mask.T, x_mask @ y.T

    def scaled_variance(sum_squares: np.ndarray, sums: np.ndarray) -> np.ndarray:
        scaled = common_days * sum_squares
        centred = scaled - sums**2
        return np.where(centred > 1e-12 * scaled, centred, np.nan)

    denominator = np.sqrt(
        scaled_variance(x**2 @ y_mask.T, sum_x)
        * scaled_variance(x_mask @ (y**2).T, sum_y)
    )
    return common_days, (common_days * (x @ y.T) - sum_x * sum_y) / denominator
