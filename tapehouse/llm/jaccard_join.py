"""An exact near-duplicate similarity join in the metric space of Jaccard distances.

The method follows QuickJoin (Jacox and Samet, 2008) and MRSimJoin (Silva and Reed, 2012). Every
document is assigned to the Voronoi region of its nearest pivot. Where the triangle inequality
cannot rule out a match in another region, the document is replicated to that region's window.
Regions too large for one task are recursively partitioned with new pivots, and small ones are
joined exactly.

Unrelated texts are all at distance 1 from each other, so a few random pivots would not partition
the data. The first level therefore uses many pivots, about one per cluster of similar texts, and
each document finds nearby pivots through an index of its rarest shingles.
"""

from fractions import Fraction
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.evaluation import (
    with_pushdown_barrier,
    register_pickle_by_value,
)
from tapehouse.llm.arrays import run_indices
from tapehouse.llm.corpus import lookup_documents, materialize_narrow, deduplicate_by_id
from tapehouse.llm.shingles import (
    meets_threshold,
    jaccard_distance,
    count_unique_shingles,
    build_shingle_sets,
    build_signatures,
)
from tapehouse.operators.bloom import bloom_prefilter
from tapehouse.operators.components import connected_components, label_components
from tapehouse.operators.joins import join_lookup
from tapehouse.operators.skew import spread
from tapehouse.sources.scratch import materialize

register_pickle_by_value(__name__)

_MAX_PIVOTS = 16
# Fixed load per document on top of its shingle count. Bounds the pair count for short documents.
_ROW_COST = 1024
_MAX_MATRIX_CELLS = 1 << 22
# Safety margin that keeps triangle inequality bounds conservative under floating-point error.
_FLOAT_TOLERANCE = 1e-9


def jaccard_components(
    docs_df: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    region_load: int = 1 << 20,
) -> DataFrame:
    """Link documents whose ``width``-word shingle sets have Jaccard similarity of at least ``threshold``.

    The result has ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component) and ``n_links``, the exact number of directly linked documents. The list of pairs is
    never materialized. A task processes at most about ``region_load`` shingles on each side of its
    join; this limit does not affect the result.

    The threshold is inclusive. Texts without words, including nulls, have no links. Identical
    shingle sets are deduplicated before the join and weighted by their count. Texts are never
    truncated. Ids are handled as in ``deduplicate_by_id``, other columns are ignored, and empty
    input returns no rows.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    threshold = Fraction(threshold).limit_denominator(10_000)
    docs_df = deduplicate_by_id(docs_df.select(F.col("doc_id").cast("long"), "text"))
    fingerprint = F.array(F.xxhash64("shingles"), F.xxhash64(F.lit(1), "shingles"))
    fingerprints_df = materialize(
        build_shingle_sets(docs_df, width).select(
            "doc_id",
            F.size("shingles").cast("long").alias("size"),
            fingerprint.alias("fingerprint"),
        )
    )
    distinct_df = materialize_narrow(
        fingerprints_df.filter("size > 0")
        .groupBy("fingerprint", "size")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    max_overlap = F.col("size") - F.coalesce("private", F.lit(0))
    candidates_df = materialize_narrow(
        distinct_df.join(
            count_unique_shingles(build_shingle_sets(docs_df, width), threshold),
            "doc_id",
            "left",
        )
        .filter(meets_threshold(max_overlap, F.col("size"), threshold))
        .select("doc_id", "size", "copies")
    )
    shingles_df = materialize(
        build_shingle_sets(lookup_documents(docs_df, candidates_df), width)
    )
    links_df = materialize_narrow(
        _metric_join(candidates_df, shingles_df, threshold, region_load)
    )

    components_df = connected_components(links_df.drop("links")).selectExpr(
        "node AS doc_id", "component"
    )
    duplicates_df = materialize_narrow(
        distinct_df.join(
            links_df.groupBy("doc_id").agg(F.sum("links").alias("links")),
            "doc_id",
            "left",
        )
        .filter("copies > 1 OR links > 0")
        .join(components_df, "doc_id", "left")
        .selectExpr(
            "fingerprint",
            "coalesce(component, doc_id) AS component",
            "coalesce(links, 0) + copies - 1 AS links",
        )
    )
    return join_lookup(
        fingerprints_df, duplicates_df, ["fingerprint"], "left"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "coalesce(links, 0) AS n_links",
    )


def _metric_join(
    candidates_df: DataFrame,
    shingles_df: DataFrame,
    threshold: Fraction,
    region_load: int,
) -> DataFrame:
    """Return rows of ``doc_id``, a ``root`` it is connected to, and a partial count of its ``links``.

    Sets within half the radius of their pivot (the ``core``) all match each other by the triangle
    inequality, so they are counted without being compared. The remaining comparisons have two
    sides. The inner side holds all sets assigned to the region. The outer side holds its non-core
    (``rim``) sets and the sets replicated to its window from other regions.
    """
    radius = float(1 - threshold)
    index_df = _with_candidate_pivots(
        materialize_narrow(build_signatures(shingles_df, threshold))
    )
    assigned_df = materialize_narrow(
        _assign_nearest_pivots(index_df, shingles_df)
        .join(candidates_df, "doc_id")
        .withColumn(
            "rim",
            (F.col("distance") > radius / 2 - _FLOAT_TOLERANCE)
            & (F.col("doc_id") != F.col("pivot")),
        )
    )
    regions_df = materialize_narrow(
        assigned_df.groupBy("pivot").agg(
            F.struct(F.count("*").alias("population"), "pivot").alias("standing"),
            (F.max("distance") + radius + _FLOAT_TOLERANCE).alias("window"),
            F.sum(F.when(~F.col("rim"), F.col("copies"))).alias("core"),
        )
    )
    assigned_df = materialize_narrow(join_lookup(assigned_df, regions_df, ["pivot"]))
    replicas_df = join_lookup(
        _find_cross_region_candidates(index_df, assigned_df, shingles_df),
        candidates_df,
        ["doc_id"],
    )

    def tag_join_side(df: DataFrame, is_outer: bool) -> DataFrame:
        return df.selectExpr(
            "string(pivot) AS region",
            f"{is_outer} AS outer",
            "doc_id",
            "size",
            "copies",
            "rim",
        )

    members_df = (
        tag_join_side(assigned_df, False)
        .union(tag_join_side(assigned_df.filter("rim"), True))
        .union(tag_join_side(replicas_df.withColumn("rim", F.lit(False)), True))
    )
    matches_df = (
        spread(
            _join_shingle_sets(
                _partition_regions(members_df, shingles_df, radius, region_load),
                shingles_df,
            ),
            "region",
        )
        .groupBy("region")
        .applyInArrow(
            lambda region: _compare(region, threshold),
            "doc_id long, root long, links long",
        )
    )
    return matches_df.union(
        assigned_df.filter("NOT rim").selectExpr("doc_id", "pivot", "core - copies")
    )


def _with_candidate_pivots(signatures_df: DataFrame) -> DataFrame:
    """Keep signatures shared by multiple sets and add each one's smallest set as a candidate ``pivot``."""
    candidate_pivots_df = signatures_df.groupBy("signature").agg(
        F.min_by("doc_id", F.struct("size", "doc_id")).alias("pivot"),
        F.count("*").alias("following"),
    )
    return materialize_narrow(
        join_lookup(
            signatures_df,
            materialize_narrow(candidate_pivots_df.filter("following > 1")),
            ["signature"],
        )
    )


def _assign_nearest_pivots(index_df: DataFrame, shingles_df: DataFrame) -> DataFrame:
    """Return each set's nearest ``pivot`` among those it shares a signature with, and the ``distance``.

    A candidate is selected as a pivot only if it represents some set's most frequent signature.
    This gives a large cluster a few pivots instead of one per variant.
    """
    selected_df = index_df.groupBy("doc_id").agg(
        F.max_by("pivot", F.struct("following", "pivot")).alias("pivot")
    )
    pairs_df = join_lookup(
        index_df, materialize_narrow(selected_df.select("pivot").distinct()), ["pivot"]
    )
    return (
        _with_pivot_distance(pairs_df.select("doc_id", "pivot").distinct(), shingles_df)
        .groupBy("doc_id")
        .agg(F.min(F.struct("distance", "pivot")).alias("nearest"))
        .select("doc_id", "nearest.*")
    )


def _find_cross_region_candidates(
    index_df: DataFrame, assigned_df: DataFrame, shingles_df: DataFrame
) -> DataFrame:
    """Find sets that lie in the window of another ``pivot``'s region and share a signature with it.

    Sets are replicated only to regions that rank above their own by ``standing`` (member count,
    then pivot id), so no pair is compared twice.
    """
    region_index_df = index_df.select("doc_id", "signature").join(assigned_df, "doc_id")
    target_regions_df = materialize_narrow(
        region_index_df.selectExpr(
            "signature", "pivot", "window", "standing AS host"
        ).distinct()
    )
    pairs_df = (
        join_lookup(
            region_index_df.select("signature", "doc_id", "standing"),
            target_regions_df,
            ["signature"],
        )
        .filter("host > standing")
        .select("doc_id", "pivot", "window")
        .distinct()
    )
    return materialize_narrow(
        _with_pivot_distance(pairs_df, shingles_df).filter("distance <= window")
    )


def _with_pivot_distance(pairs_df: DataFrame, shingles_df: DataFrame) -> DataFrame:
    pairs_df = materialize_narrow(pairs_df)
    pivots_df = _join_shingle_sets(pairs_df, shingles_df, "pivot").withColumnRenamed(
        "shingles", "centre"
    )
    distance = jaccard_distance(F.col("shingles"), F.col("centre"))
    return pivots_df.join(
        bloom_prefilter(shingles_df, pairs_df.select("doc_id")), "doc_id"
    ).select(*pairs_df.columns, distance.alias("distance"))


def _join_shingle_sets(
    df: DataFrame, shingles_df: DataFrame, join_key: str = "doc_id"
) -> DataFrame:
    return join_lookup(
        df,
        bloom_prefilter(shingles_df.toDF(join_key, "shingles"), df.select(join_key)),
        [join_key],
    )


def _partition_regions(
    members_df: DataFrame, shingles_df: DataFrame, radius: float, region_load: int
) -> DataFrame:
    """Split regions until each fits in one task. Regions with an empty side have no pairs and are dropped."""
    load = F.least(F.col("size") + _ROW_COST, F.lit(region_load))
    inner_load, outer_load = (
        F.sum(F.when(F.col("outer") == is_outer, load)) for is_outer in (False, True)
    )
    completed_dfs = []
    for depth in count():
        members_df = materialize_narrow(members_df)
        regions_df = materialize_narrow(
            members_df.groupBy("region")
            .agg(
                (outer_load > inner_load).alias("heavy_side"),
                (F.greatest(inner_load, outer_load) / region_load).alias("excess"),
            )
            .dropna()
        )
        completed_dfs.append(
            join_lookup(
                members_df,
                regions_df.filter("excess <= 1").select("region"),
                ["region"],
            )
        )
        oversized_df = regions_df.filter("excess > 1")
        if oversized_df.isEmpty():
            return materialize_narrow(reduce(DataFrame.unionByName, completed_dfs))
        members_df = _split_regions(
            materialize_narrow(join_lookup(members_df, oversized_df, ["region"])),
            shingles_df,
            radius,
            depth,
        )


def _split_regions(
    members_df: DataFrame, shingles_df: DataFrame, radius: float, depth: int
) -> DataFrame:
    """Partition each region's larger side among pivots and replicate the other side to their windows.

    Pivots within a tolerance of the nearest distance count as ties, which are broken by hash, and
    the windows are widened by the same tolerance. Otherwise the most central pivot would be assigned
    a whole cluster at every depth. The tolerance grows with depth, so the recursion terminates.
    """
    is_heavy_side = F.col("outer") == F.col("heavy_side")
    doc_hash = F.xxhash64("doc_id", F.lit(depth))
    bucket = F.pmod(
        doc_hash, F.least(F.ceil(F.col("excess") * 1.5), F.lit(_MAX_PIVOTS))
    )
    sampled_df = (
        members_df.filter(is_heavy_side)
        .groupBy("region", bucket)
        .agg(F.min_by("doc_id", doc_hash).alias("doc_id"))
    )
    pivots_df = materialize_narrow(
        _join_shingle_sets(sampled_df.select("region", "doc_id"), shingles_df)
        .groupBy("region")
        .agg(F.collect_list("shingles").alias("pivots"))
    )
    distances = F.transform(
        "pivots", lambda pivot: jaccard_distance(F.col("shingles"), pivot)
    )

    def find_cells_within(margin: float) -> Column:
        max_distance = F.array_min("distances") + margin
        return F.array_compact(
            F.transform("distances", lambda d, cell: F.when(d <= max_distance, cell))
        )

    tie_tolerance = (depth + 1) / 8
    tied_cells = find_cells_within(tie_tolerance)
    assigned_cell = F.array(tied_cells[F.pmod(F.hash(doc_hash), F.size(tied_cells))])
    return (
        join_lookup(_join_shingle_sets(members_df, shingles_df), pivots_df, ["region"])
        .withColumn("distances", with_pushdown_barrier(distances))
        .withColumn(
            "cell",
            F.explode(
                F.when(is_heavy_side, assigned_cell).otherwise(
                    find_cells_within(tie_tolerance + 2 * radius + _FLOAT_TOLERANCE)
                )
            ),
        )
        .select(
            F.concat_ws("/", "region", "cell").alias("region"),
            "outer",
            "doc_id",
            "size",
            "copies",
            "rim",
        )
    )


def _compare(region: pa.Table, threshold: Fraction) -> pa.Table:
    """Join the two sides of one region. ``rim`` sets are on both sides, but each pair counts once."""
    inner = region.filter(pc.invert(region["outer"]))
    outer = region.filter(region["outer"])

    def get_column_pair(name: str) -> tuple[np.ndarray, np.ndarray]:
        return inner[name].to_numpy(), outer[name].to_numpy()

    overlap = _intersection_sizes(inner, outer)
    is_match = meets_threshold(
        overlap, np.add.outer(*get_column_pair("size")) - overlap, threshold
    )
    is_match &= ~np.logical_and.outer(*get_column_pair("rim")) | np.less.outer(
        *get_column_pair("doc_id")
    )

    doc_ids = np.concatenate(get_column_pair("doc_id"))
    inner_copies, outer_copies = get_column_pair("copies")
    link_counts = np.concatenate([is_match @ outer_copies, inner_copies @ is_match])
    roots = doc_ids[
        label_components(
            np.array(np.nonzero(is_match)) + [[0], [len(inner)]], len(doc_ids)
        )
    ]
    return pa.table({"doc_id": doc_ids, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _intersection_sizes(*sides: pa.Table) -> np.ndarray:
    """Compute pairwise intersection sizes between two sides by multiplying their incidence matrices."""
    shingles = [pc.list_flatten(side["shingles"]).to_numpy() for side in sides]
    shared_shingles = pa.array(np.intersect1d(*shingles))
    col_indices = [
        pc.index_in(values, shared_shingles).fill_null(-1).to_numpy()
        for values in shingles
    ]
    row_indices = [run_indices(side["size"].to_numpy()) for side in sides]

    overlap = np.zeros([len(side) for side in sides], dtype=np.int64)
    chunk_size = max(
        min(_MAX_MATRIX_CELLS // max(overlap.shape), len(shared_shingles)), 1
    )
    for start in range(0, len(shared_shingles), chunk_size):
        inner, outer = matrices = [
            np.zeros((len(side), chunk_size), dtype=np.float32) for side in sides
        ]
        for matrix, rows, cols in zip(matrices, row_indices, col_indices):
            in_chunk = (cols >= start) & (cols < start + chunk_size)
            matrix[rows[in_chunk], cols[in_chunk] - start] = 1
        overlap += (inner @ outer.T).astype(np.int64)
    return overlap
