"""Connected components, for grouping records that are transitively linked by shared values.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). In each iteration, every task merges the nodes connected by its local
edges, much like a partial aggregation, leaving only the edges between different tasks' results.
Each iteration is expected to eliminate a constant fraction of the nodes, so the iteration count
is logarithmic in the size of the graph rather than proportional to its diameter.
"""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.evaluation import register_pickle_by_value
from tapehouse.operators.joins import join_lookup, with_size_statistics
from tapehouse.sources.scratch import materialize

register_pickle_by_value(__name__)

# With Arrow's default batch size, a task holds a million edges in memory at a time.
_BATCHES_PER_CHUNK = 100


def group_by_shared_links(pairs: DataFrame, member: str, link: str) -> DataFrame:
    """Label each distinct ``member`` with ``group_id`` (its group's minimum) and ``group_size``.

    Members that share a ``link`` value belong to the same group. Null links are ignored.
    """
    non_null_pairs = pairs.select(member, link).dropna()
    # Connect each member to the link's smallest member to avoid generating all pairwise edges.
    anchors = (
        non_null_pairs.groupBy(link)
        .agg(F.min(member).alias("anchor"), F.max(member).alias("last"))
        .filter(F.col("anchor") != F.col("last"))
        .drop("last")
    )
    edges = join_lookup(non_null_pairs, with_size_statistics(anchors), [link]).select(
        member, "anchor"
    )
    return (
        pairs.select(member)
        .distinct()
        .join(
            connected_components(edges).withColumnRenamed("node", member),
            member,
            "left",
        )
        .select(
            member,
            F.coalesce("component", member).alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component`` (min node) and ``size``."""
    edges = edges.toDF("node", "neighbour")
    root_mappings = []
    for iteration in count():
        local_roots = materialize(_merge_within_partitions(edges, seed=iteration))
        node_roots = materialize(
            local_roots.groupBy("node").agg(
                F.min("root").alias("root"), F.max("root").alias("last")
            )
        )
        root_mappings.append(node_roots.drop("last"))
        multi_root_nodes = node_roots.filter(F.col("root") != F.col("last"))
        if multi_root_nodes.isEmpty():
            break
        min_roots = multi_root_nodes.select("node", F.col("root").alias("winner"))
        edges = join_lookup(local_roots, min_roots, ["node"]).selectExpr(
            "root AS node", "winner AS neighbour"
        )

    roots = root_mappings.pop()
    for mapping in reversed(root_mappings):
        resolved = join_lookup(mapping, roots.toDF("root", "final"), ["root"], "left")
        roots = materialize(
            resolved.select("node", F.coalesce("final", "root").alias("root"))
        )
    component_stats = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_lookup(roots, with_size_statistics(component_stats), ["root"]).drop(
        "root"
    )


def _merge_within_partitions(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its local root within every chunk of edges that contains it."""
    bidirectional_edges = F.array(
        F.struct("node", "neighbour"),
        F.struct(F.col("neighbour").alias("node"), F.col("node").alias("neighbour")),
    )
    node_type = edges.schema["node"].dataType.simpleString()
    # Rebalancing co-locates a node's edges, but splits high-degree nodes across several tasks.
    return (
        edges.filter(F.col("node") != F.col("neighbour"))
        .select(F.inline(bidirectional_edges))
        .distinct()
        .hint("rebalance", "node")
        .sortWithinPartitions("node")
        .select(
            "*", F.xxhash64("node", F.lit(seed)), F.xxhash64("neighbour", F.lit(seed))
        )
        .toDF("node", "neighbour", "node_lot", "neighbour_lot")
        .mapInArrow(_find_local_roots, f"node {node_type}, root {node_type}")
    )


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on each chunk of edges separately. The node with the lowest hash is the root."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        endpoints = pa.concat_arrays(
            [batch[column] for column in ("node", "neighbour") for batch in chunk]
        )
        endpoint_hashes = np.concatenate(
            [
                batch[column]
                for column in ("node_lot", "neighbour_lot")
                for batch in chunk
            ]
        )
        encoded = endpoints.dictionary_encode()
        codes = encoded.indices.to_numpy()
        node_hashes = np.empty(len(encoded.dictionary), dtype=np.int64)
        node_hashes[codes] = endpoint_hashes

        hash_order = np.argsort(node_hashes)
        nodes = encoded.dictionary.take(hash_order)
        roots = label_components(
            np.argsort(hash_order)[codes].reshape(2, -1), len(nodes)
        )
        yield pa.record_batch({"node": nodes, "root": nodes.take(roots)})


def label_components(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node index in each node's component, given a 2 x N array of ``edges``."""
    root = np.arange(num_nodes)
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return root
