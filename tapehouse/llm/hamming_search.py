"""Exact nearest neighbours of binary codes by multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Codes are split into m segments, each with its own hash table. Two codes with a Hamming distance
below m * (r + 1) differ by at most r bits in at least one segment. The search radius r is therefore
increased iteratively, and a query is complete once its kth verified distance is below that bound.

Each hash table is partitioned into cells by the leading bits of its segment. A query is routed
only to the cells within the current radius, where the remaining bits are probed.
"""

import math
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.functions.evaluation import register_pickle_by_value
from tapehouse.llm.arrays import positions_in_runs
from tapehouse.llm.corpus import materialize_narrow, deduplicate_by_id
from tapehouse.operators.joins import join_lookup
from tapehouse.operators.skew import spread

register_pickle_by_value(__name__)

_QUERIES_PER_BLOCK = 1 << 16
_QUERIES_PER_PROBE = 128
_MATCHES = "query_id long, vec_id long, distance int"


def binarize_embedding(embedding: Column) -> Column:
    """Quantize an embedding to a binary code with one bit per dimension, set for positive values.

    Null and NaN values map to 0, and the code is zero-padded to whole bytes. Returns null for a
    null or empty vector.
    """
    bits = F.transform(
        embedding,
        lambda value: F.when((value > 0) & ~F.isnan(value), "1").otherwise("0"),
    )
    octets = F.regexp_extract_all(F.array_join(bits, ""), F.lit(".{1,8}"), 0)
    hex_bytes = F.transform(
        octets, lambda octet: F.lpad(F.conv(F.rpad(octet, 8, "0"), 2, 16), 2, "0")
    )
    return F.when(F.size(embedding) > 0, F.unhex(F.array_join(hex_bytes, "")))


def find_nearest_codes(
    queries: DataFrame, corpus: DataFrame, k: int = 10, cell_size: int = 4096
) -> DataFrame:
    """Find the ``k`` nearest neighbours in ``corpus`` for each row of ``queries``.

    Both inputs need ``vec_id`` and a binary ``code``. The result has ``query_id``, ``vec_id``, the
    Hamming ``distance`` and a 1-based ``rank``. Ties are broken by the smaller id, and self-matches
    are excluded. If there are fewer than ``k`` other rows, all are returned. Each task indexes
    about ``cell_size`` codes at a time; this setting does not affect the result.

    Null and empty codes are dropped from both inputs, and shorter codes are zero-padded. Ids are
    handled as in ``deduplicate_by_id``, other columns are ignored, and empty inputs return no rows.
    """
    if k < 1 or cell_size < 1:
        raise ValueError("k and cell_size must be at least 1")
    queries = materialize_narrow(_prepare_codes(queries))
    # Ties are broken by id, so only the first k + 1 rows with the same code can appear in a result.
    corpus = materialize_narrow(
        _top_k_per_group(_prepare_codes(corpus), ["code"], ["vec_id"], k + 1).drop(
            "rank"
        )
    )
    corpus_size = max(corpus.count(), 2)
    code_bytes = queries.union(corpus).agg(F.max(F.length("code"))).first()[0] or 1
    queries, corpus = (
        df.withColumn("code", F.rpad("code", code_bytes, F.lit(b"\0")))
        for df in (queries, corpus)
    )

    num_segments = math.ceil(8 * code_bytes / math.ceil(math.log2(corpus_size)))
    boundaries = [8 * code_bytes * i // num_segments for i in range(num_segments + 1)]
    cell_bits = min(
        max(math.ceil(math.log2(corpus_size / cell_size)), 0),
        8 * code_bytes // num_segments,
    )
    tables, salt_counts = _build_hash_tables(
        _segment_codes(corpus, boundaries, cell_bits), cell_size
    )

    active = queries.withColumn("bound", F.lit(8 * code_bytes))
    top_k = corpus.selectExpr("vec_id AS query_id", "vec_id", "0 AS distance").limit(0)
    results = []
    for radius in count():
        routed = _route_queries(
            _segment_codes(active, boundaries, cell_bits),
            salt_counts,
            cell_bits,
            radius,
        )
        matches = _search_cells(
            routed, tables, max(math.ceil(active.count() / _QUERIES_PER_BLOCK), 1), k
        )
        kth_distance = F.max(F.when(F.col("rank") == k, F.col("distance"))).over(
            Window.partitionBy("query_id")
        )
        ranked = materialize_narrow(
            _top_k_per_group(
                top_k.union(matches).distinct(), ["query_id"], ["distance", "vec_id"], k
            ).withColumn("bound", F.coalesce(kth_distance, F.lit(8 * code_bytes)))
        )
        is_complete = F.col("bound") < num_segments * (radius + 1)
        results.append(ranked.filter(is_complete).drop("bound"))
        top_k = ranked.filter(~is_complete).select(top_k.columns)
        bounds = ranked.filter("rank = 1").selectExpr("query_id AS vec_id", "bound")
        active = materialize_narrow(
            active.drop("bound")
            .join(bounds, "vec_id", "left")
            .fillna({"bound": 8 * code_bytes})
            .filter(~is_complete)
        )
        if active.isEmpty():
            return reduce(DataFrame.unionByName, results)


def _prepare_codes(df: DataFrame) -> DataFrame:
    codes = df.select(F.col("vec_id").cast("long"), "code")
    return deduplicate_by_id(codes, "vec_id").filter(F.length("code") > 0)


def _top_k_per_group(
    df: DataFrame, group: list[str], order: list[str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group with their ``rank``. Spark also applies the limit map-side."""
    rank = F.row_number().over(Window.partitionBy(group).orderBy(order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)


def _segment_codes(df: DataFrame, boundaries: list[int], cell_bits: int) -> DataFrame:
    """Explode codes into one row per ``segment``, with its leading bits as ``cell`` and the rest as ``key``."""
    hex_digits = F.split(F.hex("code"), "")
    bits = F.array_join(
        F.transform(hex_digits, lambda digit: F.lpad(F.conv(digit, 16, 2), 4, "0")), ""
    )
    start, stop = (F.lit(boundaries)[F.col("segment") + offset] for offset in (0, 1))

    def bits_to_long(start_bit: Column, end_bit: Column) -> Column:
        return F.conv(
            F.concat(
                F.lit("0"), F.substring("bits", start_bit + 1, end_bit - start_bit)
            ),
            2,
            10,
        ).cast("long")

    return (
        df.withColumn("bits", bits)
        .withColumn(
            "segment", F.explode(F.sequence(F.lit(0), F.lit(len(boundaries) - 2)))
        )
        .withColumns(
            {
                "cell": bits_to_long(start, start + cell_bits),
                "key": bits_to_long(start + cell_bits, stop),
            }
        )
        .drop("bits")
    )


def _build_hash_tables(
    entries: DataFrame, cell_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the entries salted with a ``part`` column, and each cell's salt count as ``parts``."""
    salt_counts = materialize_narrow(
        entries.groupBy("segment", "cell").agg(
            F.ceil(F.count("*") / cell_size).alias("parts")
        )
    )
    salted = join_lookup(entries, salt_counts, ["segment", "cell"]).withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), "parts")
    )
    return materialize_narrow(salted.drop("parts")), salt_counts


def _route_queries(
    queries: DataFrame, salt_counts: DataFrame, cell_bits: int, radius: int
) -> DataFrame:
    """Replicate each query to every cell within ``radius``, with the remaining radius for its key as ``flips``."""
    masks = F.aggregate(
        F.lit([1 << bit for bit in range(cell_bits)]).cast("array<long>"),
        F.lit([0]).cast("array<long>"),
        lambda acc, bit: F.concat(
            acc,
            F.transform(
                F.filter(acc, lambda mask: F.bit_count(mask) < radius),
                lambda mask: mask + bit,
            ),
        ),
    )
    replicated = queries.withColumn("mask", F.explode(masks)).withColumns(
        {
            "cell": F.col("cell").bitwiseXOR(F.col("mask")),
            "flips": radius - F.bit_count("mask"),
        }
    )
    return (
        join_lookup(replicated, salt_counts, ["segment", "cell"])
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .drop("mask", "parts")
    )


def _search_cells(
    routed: DataFrame, tables: DataFrame, blocks: int, k: int
) -> DataFrame:
    """Cogroup each cell with its queries and probe it, one query block at a time."""
    group_keys = ["segment", "cell", "part", "block"]
    queries = routed.withColumn("block", F.pmod(F.hash("vec_id"), F.lit(blocks)))
    entries = tables.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )
    return (
        spread(queries, *group_keys)
        .groupBy(group_keys)
        .cogroup(spread(entries, *group_keys).groupBy(group_keys))
        .applyInArrow(
            lambda query_block, cell: _probe_cell(query_block, cell, k), _MATCHES
        )
    )


def _probe_cell(queries: pa.Table, cell: pa.Table, k: int) -> pa.Table:
    """Probe the keys exactly ``flips`` bits from each query's key and keep its top ``k`` verified matches."""
    matches = [np.empty((3, 0), dtype=np.int64)]
    if len(queries) and len(cell):
        cell = cell.sort_by("key")
        keys = cell["key"].to_numpy()
        ids = cell["vec_id"].to_numpy()
        codes = _codes_to_matrix(cell["code"])
        query_cols = {
            name: queries[name].to_numpy()
            for name in ("vec_id", "key", "flips", "bound")
        }
        query_codes = _codes_to_matrix(queries["code"])
        key_space = np.arange(
            1 << int(max(keys[-1], query_cols["key"].max())).bit_length()
        )
        bucket_starts = np.searchsorted(keys, key_space)
        bucket_sizes = np.bincount(keys, minlength=len(key_space))
        for flips in np.unique(query_cols["flips"]):
            masks = key_space[np.bitwise_count(key_space) == flips]
            group_idx = np.flatnonzero(query_cols["flips"] == flips)
            for batch_idx in np.array_split(
                group_idx, math.ceil(len(group_idx) / _QUERIES_PER_PROBE)
            ):
                probes = (query_cols["key"][batch_idx, None] ^ masks).ravel()
                query_idx = np.repeat(
                    np.repeat(batch_idx, len(masks)), bucket_sizes[probes]
                )
                entry_idx = np.repeat(
                    bucket_starts[probes], bucket_sizes[probes]
                ) + positions_in_runs(bucket_sizes[probes])
                distance = np.bitwise_count(
                    query_codes[query_idx] ^ codes[entry_idx]
                ).sum(axis=1, dtype=np.int64)
                is_candidate = (distance <= query_cols["bound"][query_idx]) & (
                    query_cols["vec_id"][query_idx] != ids[entry_idx]
                )
                candidates = np.stack(
                    [query_cols["vec_id"][query_idx], distance, ids[entry_idx]]
                )[:, is_candidate]
                candidates = candidates[:, np.lexsort(candidates[::-1])]
                matches.append(
                    candidates[
                        :,
                        positions_in_runs(
                            np.unique(candidates[0], return_counts=True)[1]
                        )
                        < k,
                    ]
                )
    query_ids, distances, vec_ids = np.hstack(matches)
    return pa.table(
        {
            "query_id": query_ids,
            "vec_id": vec_ids,
            "distance": distances.astype(np.int32),
        }
    )


def _codes_to_matrix(codes: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(codes), -1)
