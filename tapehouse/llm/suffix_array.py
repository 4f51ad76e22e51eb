"""A generalised suffix array over many symbol sequences, built by distributed prefix doubling.

Suffixes are first ranked by a short prefix. Each subsequent level doubles the prefix length by
combining the ranks of its two halves (Manber and Myers, 1993). A sequence is excluded from later
levels once the prefix length covers it, so a few long sequences do not keep all the others active.

A suffix's ``path`` lists its rank at every level where it was active. Paths sort in the same order
as their suffixes, and two paths diverge at the level where their suffixes first differ. Identical
suffixes share one array entry, so heavy duplication cannot cause task skew.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.functions.evaluation import register_pickle_by_value
from tapehouse.llm.corpus import materialize_narrow
from tapehouse.operators.joins import fits_in_broadcast, join_lookup

register_pickle_by_value(__name__)

_BLOCKS_PER_MERGE = 256
_UNBOUNDED = np.iinfo(np.int64).max


class SuffixArray(NamedTuple):
    """All suffixes (``doc_id``, ``place``, ``length``, ``path``) and one ranked entry per distinct path.

    Each entry has a ``path``, a ``rank``, the ``block`` of consecutive ranks it belongs to, the
    ``doc_id`` and ``place`` of its first occurrence, and ``lcp``, the length of its longest common
    prefix with the previous entry.
    """

    suffixes: DataFrame
    entries: DataFrame


def build_suffix_array(symbols: DataFrame, first_width: int = 16) -> SuffixArray:
    """Build a suffix array over ``symbols`` (``doc_id``, ``place``, ``symbol``).

    A gap in ``place`` ends a sequence.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("place")
    sequence_window = Window.partitionBy("doc_id", "sequence")
    prefix = F.collect_list("symbol").over(doc_window.rowsBetween(0, first_width - 1))
    active = materialize_narrow(
        symbols.withColumns(
            {
                "sequence": F.col("place") - F.row_number().over(doc_window),
                "key": prefix,
            }
        )
        .withColumn("length", F.max("place").over(sequence_window) - F.col("place") + 1)
        .select(
            "doc_id",
            "place",
            "length",
            F.count("*").over(sequence_window).alias("extent"),
            F.array().cast("array<long>").alias("path"),
            F.slice("key", 1, F.least("length", F.lit(first_width))).alias("key"),
        )
    )
    max_sequence_length = active.agg(F.max("extent")).first()[0] or 0

    levels, finished, width = [], [], first_width
    while True:
        levels.append(
            _rank_by_key(active.select("key").distinct(), "key").drop("block")
        )
        second_half_rank = F.when(
            F.col("length") > width, F.lead("rank", width).over(doc_window)
        )
        ranked = materialize_narrow(
            join_lookup(active, levels[-1], ["key"])
            .withColumn("path", F.array_append("path", F.col("rank")))
            .withColumn("key", F.array_compact(F.array("rank", second_half_rank)))
            .drop("rank")
        )
        finished.append(
            ranked.filter(F.col("extent") <= width).select(
                "doc_id", "place", "length", "path"
            )
        )
        if width >= max_sequence_length:
            break
        active = ranked.filter(F.col("extent") > width)
        width = 2 * width

    suffixes = reduce(DataFrame.unionByName, finished)
    distinct_suffixes = suffixes.groupBy("path").agg(
        F.min(F.struct("doc_id", "place", "length")).alias("earliest")
    )
    entries = _rank_by_key(distinct_suffixes.select("path", "earliest.*"), "path")
    return SuffixArray(
        suffixes, materialize_narrow(_with_lcp(entries, levels, first_width))
    )


def longest_previous_factors(index: SuffixArray) -> DataFrame:
    """Return ``matched``, the longest previous factor length, for each ``doc_id`` and ``place``.

    This is the length of the longest substring starting there that also starts at an earlier
    position. It equals the depth of the innermost LCP interval containing both this suffix and an
    earlier one. Each block resolves its own intervals locally. The few entries whose search reaches
    a block boundary are then merged with those of adjacent blocks, until one block remains.
    """
    unresolved = index.entries.select("block", "rank", "doc_id", "place", "lcp")
    matches = []
    last_block = index.entries.agg(F.max("block")).first()[0] or 0
    while True:
        scanned = materialize_narrow(
            unresolved.groupBy("block").applyInPandas(
                _scan_block,
                "block int, rank long, doc_id long, place int, lcp long, matched long, open boolean",
            )
        )
        matches.append(scanned.select("rank", "matched"))
        if last_block == 0:
            break
        last_block //= _BLOCKS_PER_MERGE
        merged_block = (F.col("block") / _BLOCKS_PER_MERGE).cast("int")
        unresolved = (
            scanned.filter("open")
            .withColumn("block", merged_block)
            .drop("matched", "open")
        )

    longest_matches = (
        reduce(DataFrame.unionByName, matches)
        .groupBy("rank")
        .agg(F.max("matched").alias("matched"))
    )
    position = F.struct("doc_id", "place")
    first_occurrences = materialize_narrow(
        index.entries.join(longest_matches, "rank").select(
            "path", position.alias("first"), "matched"
        )
    )
    match_length = F.when(position == F.col("first"), F.col("matched")).otherwise(
        F.col("length")
    )
    return join_lookup(index.suffixes, first_occurrences, ["path"]).select(
        "doc_id", "place", match_length.cast("int").alias("matched")
    )


def _rank_by_key(df: DataFrame, key: str) -> DataFrame:
    """Sort ``df`` by its unique ``key`` into range partitions (``block``) and add a ``rank``.

    Ranks are monotonically increasing but not consecutive.
    """
    return materialize_narrow(
        materialize_narrow(df)
        .repartitionByRange(key)
        .sortWithinPartitions(key)
        .withColumns(
            {"block": F.spark_partition_id(), "rank": F.monotonically_increasing_id()}
        )
    )


def _with_lcp(
    entries: DataFrame, levels: list[DataFrame], first_width: int
) -> DataFrame:
    """Add each entry's ``lcp`` with the previous entry, halving the unresolved range at each level."""
    entry = F.struct("path", "length")
    # The unpartitioned window is safe: one row per block, and at most one block per shuffle partition.
    block_boundaries = (
        entries.groupBy("block")
        .agg(F.max_by(entry, "rank").alias("last"))
        .select("block", F.lag("last").over(Window.orderBy("block")).alias("seam"))
    )
    previous_entry = F.coalesce(
        F.lag(entry).over(Window.partitionBy("block").orderBy("rank")), "seam"
    )
    previous_is_prefix = F.col("level") == F.size("before.path")
    pairs = materialize_narrow(
        entries.join(F.broadcast(block_boundaries), "block")
        .withColumn("before", previous_entry)
        .withColumn("level", _common_prefix_length(F.col("path"), F.col("before.path")))
        .select(
            *entries.drop("length").columns,
            "level",
            F.when(previous_is_prefix, F.col("before.length"))
            .otherwise(0)
            .cast("long")
            .alias("lcp"),
            F.get("path", "level").alias("this"),
            F.get("before.path", "level").alias("that"),
        )
    )
    is_unresolved = F.col("this").isNotNull() & F.col("that").isNotNull()
    active_pairs = pairs.limit(0)
    for level, ranks in reversed(list(enumerate(levels))):
        symbols_per_item = first_width * 2 ** (level - 1) if level else 1
        active_pairs = active_pairs.unionByName(
            pairs.filter(is_unresolved & (F.col("level") == level))
        )
        active_pairs = (
            _join_rank_keys(active_pairs, ranks)
            .withColumn(
                "equal", _common_prefix_length(F.col("this_key"), F.col("that_key"))
            )
            .withColumn("lcp", F.col("lcp") + F.zeroifnull("equal") * symbols_per_item)
            .withColumns(
                {side: F.get(f"{side}_key", "equal") for side in ("this", "that")}
            )
            .select(pairs.columns)
        )
    return active_pairs.unionByName(pairs.filter(~is_unresolved)).drop(
        "level", "this", "that"
    )


def _join_rank_keys(pairs: DataFrame, ranks: DataFrame) -> DataFrame:
    """Add the keys behind the ranks ``this`` and ``that``. A widely shared passage is a hot rank."""
    if not fits_in_broadcast(ranks):
        # Materialize first, because hot key detection scans the pairs again.
        pairs = materialize_narrow(pairs)
    for side in ("this", "that"):
        # Give already resolved pairs a unique join key that matches nothing, to avoid skew on null.
        keyed_pairs = pairs.withColumn(side, F.coalesce(side, -1 - F.col("rank")))
        pairs = join_lookup(
            keyed_pairs, ranks.toDF(f"{side}_key", side), [side], "left"
        )
    return pairs


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two arrays, which must differ."""
    elementwise_equal = F.zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return (F.array_position(elementwise_equal, False) - 1).cast("int")


def _scan_block(block: pd.DataFrame) -> pd.DataFrame:
    """Find each entry's longest match within its block, and flag as ``open`` those that may match beyond it.

    The ``lcp`` of each open entry is recomputed relative to the previous open entry.
    """
    block = block.sort_values("rank")
    lcp = block["lcp"].to_numpy().copy()
    position_ranks = np.argsort(np.lexsort((block["place"], block["doc_id"]))).tolist()
    forward_scan = np.array(
        list(_lcp_with_nearest_earlier(position_ranks, lcp.tolist()))
    )
    backward_scan = np.array(
        list(
            _lcp_with_nearest_earlier(
                position_ranks[::-1], [_UNBOUNDED, *lcp[:0:-1].tolist()]
            )
        )
    )[::-1]
    match_lengths, boundary_lcp = np.maximum(forward_scan, backward_scan).T
    open_indices = np.flatnonzero(boundary_lcp)
    lcp[open_indices] = np.minimum.reduceat(lcp, np.append(0, open_indices[:-1] + 1))
    return block.assign(lcp=lcp, matched=match_lengths, open=boundary_lcp > 0)


def _lcp_with_nearest_earlier(
    position_ranks: Iterable[int], lcps: Iterable[int]
) -> Iterator[tuple[int, int]]:
    """Yield each entry's LCP with the nearest preceding entry that occurs earlier in the corpus.

    Yields ``(lcp, 0)`` if there is such an entry, otherwise ``(0, lcp)`` with the LCP across the
    block boundary.
    """
    stack = []
    for position_rank, lcp in zip(position_ranks, lcps):
        while stack and stack[-1][0] > position_rank:
            lcp = min(lcp, stack.pop()[1])
        yield (lcp, 0) if stack else (0, lcp)
        stack.append((position_rank, lcp))
