"""Size-balanced sharding that co-locates linked documents.

Implements balanced label propagation (Ugander and Backstrom, 2013). Documents start in arbitrary
shards. Each iteration uses joins to find the shard holding most of each document's neighbours,
then approves the proposed moves that fit within the shard size limits.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tapehouse.llm.corpus import materialize_narrow, deduplicate_by_id, text_or_empty
from tapehouse.llm.ordering import with_offset
from tapehouse.operators.joins import join_lookup
from tapehouse.operators.ranking import with_rank
from tapehouse.sources.scratch import materialize

ROW_OVERHEAD = 16
MAX_SHARDS = 512

# Moves are approved in groups: at most this many, or one per pair of shards if that is more.
_NUM_MOVE_GROUPS = 1 << 16
_MOVE_GROUP_KEY = ["shard", "wanted", "parcel"]


def compute_document_metadata(docs: DataFrame) -> DataFrame:
    """Compute each document's stored ``size``, ``text_crc32`` and ``digest``. Null text is treated as empty."""
    text_bytes = text_or_empty().cast("binary")
    return materialize(
        deduplicate_by_id(docs.select("doc_id", "text")).select(
            "doc_id",
            (F.length(text_bytes).cast("long") + ROW_OVERHEAD).alias("size"),
            F.crc32(text_bytes).alias("text_crc32"),
            F.unhex(F.md5(text_bytes)).alias("digest"),
        )
    )


def link_documents_by_key(df: DataFrame, key: str) -> DataFrame:
    """Link each document to the lowest ``doc_id`` with the same ``key``. Null keys produce no links."""
    members = df.select("doc_id", key).dropna()
    groups = members.groupBy(key).agg(
        F.min("doc_id").alias("neighbour"), F.count("*").alias("members")
    )
    representatives = materialize_narrow(groups.filter("members > 1").drop("members"))
    return (
        join_lookup(members, representatives, [key])
        .filter("doc_id != neighbour")
        .drop(key)
    )


def assign_shards(
    nodes: DataFrame,
    links: DataFrame,
    shards: int = 40,
    slack: float = 0.01,
    max_iterations: int = 10,
) -> DataFrame:
    """Assign each of ``nodes`` (``doc_id``, ``size``) a ``shard`` and a zero-based ``slot`` within it.

    ``links`` (``doc_id``, ``neighbour``) are undirected edges. Every approved move reduces the edge
    cut, and none grows a shard to more than ``slack`` above the mean size, so a group too large for
    one shard stays split across several. Propagation stops when no move is approved, or after
    ``max_iterations``. Small unlinked documents are assigned last, to balance the shard sizes.

    Ties are broken by id hashes, so the result is deterministic. A size that is null or below 1 is
    treated as 1. Duplicate links count once; self-links and links to null or unknown ids are ignored.
    Ids are handled as in ``deduplicate_by_id``, other columns are ignored, and empty input returns
    no rows.
    """
    if not 0 < shards <= MAX_SHARDS:
        raise ValueError(f"the number of shards must be from 1 to {MAX_SHARDS}")
    nodes = deduplicate_by_id(
        nodes.select(
            "doc_id", F.greatest(F.col("size").cast("long"), F.lit(1)).alias("size")
        )
    )
    edges = materialize_narrow(_symmetrize_links(links))
    mean_doc_size = nodes.agg(F.avg("size")).first()[0] or 0.0
    linked_ids = edges.select("doc_id").distinct().withColumn("linked", F.lit(True))
    nodes = materialize_narrow(
        nodes.join(linked_ids, "doc_id", "left").select(
            "doc_id",
            "size",
            (F.col("linked").isNull() & (F.col("size") <= 2 * mean_doc_size)).alias(
                "filler"
            ),
        )
    )
    totals = dict(nodes.groupBy("filler").agg(F.sum("size")).collect())
    non_filler_bytes = totals.get(False, 0)
    filler_bytes = totals.get(True, 0)
    mean_shard_size = (non_filler_bytes + filler_bytes) / shards

    assignments = materialize_narrow(
        _fill_shards_evenly(
            nodes.filter("NOT filler"), np.zeros(shards), non_filler_bytes
        )
    )
    shard_sizes = np.zeros(shards, dtype=np.int64)
    for shard, size in assignments.groupBy("shard").agg(F.sum("size")).collect():
        shard_sizes[shard] = size
    for iteration in range(max_iterations):
        proposals = materialize_narrow(
            _propose_moves(
                assignments, edges, max(_NUM_MOVE_GROUPS // shards**2, 1), iteration
            )
        )
        move_groups = proposals.groupBy(_MOVE_GROUP_KEY).agg(
            F.sum("size").alias("size"), F.sum("gain").alias("gain")
        )
        approved, shard_sizes = _approve_moves(
            move_groups.collect(),
            shard_sizes,
            (1 - slack) * mean_shard_size - filler_bytes,
            (1 + slack) * mean_shard_size,
        )
        if not approved:
            break
        assignments = materialize_narrow(_apply_moves(assignments, proposals, approved))

    all_assignments = materialize_narrow(
        assignments.unionByName(
            _fill_shards_evenly(nodes.filter("filler"), shard_sizes, filler_bytes)
        )
    )
    return with_rank(all_assignments, ["shard"], ["doc_id"]).select(
        *all_assignments.columns, (F.col("rank") - 1).alias("slot")
    )


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write ``docs`` as Parquet to the new folder ``path``, partitioned by ``shard`` and sorted by ``slot``.

    Rows are range-partitioned evenly across tasks, so a large shard spans several files whose names
    sort in slot order. Existing ``shard`` or ``slot`` columns in ``docs`` are replaced.
    """
    shard_cols = ["shard", "slot"]
    sharded_docs = deduplicate_by_id(docs.drop(*shard_cols)).join(
        assignments.select("doc_id", *shard_cols), "doc_id"
    )
    sharded_docs.orderBy(shard_cols).write.partitionBy("shard").parquet(path)


def _symmetrize_links(links: DataFrame) -> DataFrame:
    links = links.select("doc_id", "neighbour").filter("doc_id != neighbour")
    return links.union(links.select("neighbour", "doc_id")).distinct()


def _fill_shards_evenly(
    nodes: DataFrame, shard_sizes: np.ndarray, total_bytes: int
) -> DataFrame:
    """Distribute ``nodes``, whose sizes sum to ``total_bytes``, to even out the current ``shard_sizes``."""
    target_size = (
        (total_bytes + np.cumsum(np.sort(shard_sizes)))
        / np.arange(1, len(shard_sizes) + 1)
    ).min()
    boundaries = F.lit(
        np.cumsum(np.maximum(target_size - shard_sizes, 0)).tolist()[:-1]
    ).cast("array<double>")
    midpoint = F.col("offset") + F.col("size") / 2
    return with_offset(nodes, "size", [F.xxhash64("doc_id"), "doc_id"]).select(
        "doc_id",
        "size",
        F.size(F.filter(boundaries, lambda boundary: boundary <= midpoint)).alias(
            "shard"
        ),
    )


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, groups_per_pair: int, iteration: int
) -> DataFrame:
    """Return the documents that would ``gain`` co-located neighbours by moving to the ``wanted`` shard.

    A move is deferred while a neighbour has a higher-priority proposal. Otherwise the two could swap
    shards indefinitely, and one move's gain could be cancelled by another in the same iteration.
    """
    neighbour_shards = assignments.select(
        F.col("doc_id").alias("neighbour"), F.col("shard").alias("wanted")
    )
    neighbour_counts = (
        join_lookup(edges, neighbour_shards, ["neighbour"])
        .groupBy("doc_id", "wanted")
        .count()
    )
    current_shard_count = F.sum(
        F.when(F.col("wanted") == F.col("shard"), F.col("count")).otherwise(0)
    )
    shard_preference = F.struct(
        "count", F.xxhash64("doc_id", "wanted", F.lit(iteration))
    )
    doc_hash = F.xxhash64("doc_id", F.lit(iteration))
    proposals = materialize_narrow(
        neighbour_counts.join(assignments, "doc_id")
        .groupBy(assignments.columns)
        .agg(
            F.max_by("wanted", shard_preference).alias("wanted"),
            (F.max("count") - current_shard_count).alias("gain"),
        )
        .filter("gain > 0")
        .withColumn("strength", F.struct("gain", doc_hash.alias("lot"), "doc_id"))
    )
    neighbour_priorities = proposals.select(
        F.col("doc_id").alias("neighbour"), F.col("strength").alias("rival")
    )
    max_neighbour_priority = (
        join_lookup(edges, neighbour_priorities, ["neighbour"])
        .groupBy("doc_id")
        .agg(F.max("rival").alias("rival"))
    )
    return (
        proposals.join(max_neighbour_priority, "doc_id", "left")
        .filter(F.col("rival").isNull() | (F.col("strength") > F.col("rival")))
        .select(
            *assignments.columns,
            "wanted",
            "gain",
            F.pmod(doc_hash, F.lit(groups_per_pair)).cast("int").alias("parcel"),
        )
    )


def _approve_moves(
    move_groups: Sequence[Row],
    shard_sizes: np.ndarray,
    min_size: float,
    max_size: float,
) -> tuple[list[Row], np.ndarray]:
    """Return the approved move groups and the resulting shard sizes.

    All groups are approved initially, so that full shards can swap documents. Then, while a shard
    violates its size limits, the offending group with the lowest gain per byte is reverted.
    """
    lower_bounds = np.minimum(shard_sizes, min_size)
    upper_bounds = np.maximum(shard_sizes, max_size)
    shard_sizes, approved = shard_sizes.copy(), set(move_groups)
    incoming = [[] for _ in shard_sizes]
    outgoing = [[] for _ in shard_sizes]
    for group in sorted(
        move_groups, key=lambda group: (-group.gain / group.size, group)
    ):
        incoming[group.wanted].append(group)
        outgoing[group.shard].append(group)
        shard_sizes[[group.shard, group.wanted]] += -group.size, group.size
    while len(
        out_of_bounds := np.flatnonzero(
            (shard_sizes > upper_bounds) | (shard_sizes < lower_bounds)
        )
    ):
        shard = out_of_bounds[0]
        group = (incoming if shard_sizes[shard] > upper_bounds[shard] else outgoing)[
            shard
        ].pop()
        if group in approved:
            approved.remove(group)
            shard_sizes[[group.shard, group.wanted]] += group.size, -group.size
    return sorted(approved), shard_sizes


def _apply_moves(
    assignments: DataFrame, proposals: DataFrame, approved: Sequence[Row]
) -> DataFrame:
    approved_keys = assignments.sparkSession.createDataFrame(
        [group[: len(_MOVE_GROUP_KEY)] for group in approved],
        ", ".join(f"{name} int" for name in _MOVE_GROUP_KEY),
    )
    moves = proposals.join(
        F.broadcast(approved_keys), _MOVE_GROUP_KEY, "left_semi"
    ).select("doc_id", "wanted")
    return assignments.join(moves, "doc_id", "left").select(
        "doc_id", "size", F.coalesce("wanted", "shard").alias("shard")
    )
