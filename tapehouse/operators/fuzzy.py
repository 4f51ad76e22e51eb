"""An exact similarity join for strings within edit distance two, without a cross join.

Each string is split into five segments. Two edits affect at most two of them, so a matching string
contains the other three unchanged and only slightly shifted (after Li, Deng, Wang and Feng,
"Pass-Join", 2011). Only strings that share such a three-segment signature become candidate pairs.

For hot signatures, such as those of names with a long common suffix, candidates must also share a
deletion variant: the result of deleting up to two characters from the substring in which the
signature's strings differ. Every true match does, because trimming equally many characters from the
ends of two strings never increases their edit distance. This avoids comparing all pairs within a
hot signature without losing any match.
"""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.operators.joins import join_lookup
from tapehouse.operators.skew import spread
from tapehouse.sources.scratch import materialize

MAX_EDITS = 2
HOT_SIGNATURE_THRESHOLD = 64

_NUM_SEGMENTS = 5


def find_fuzzy_matches(
    left: DataFrame, right: DataFrame, hot_threshold: int = HOT_SIGNATURE_THRESHOLD
) -> DataFrame:
    """Return each pair of ``left`` and ``right`` strings within two edits, with its ``distance``.

    Both inputs have one column of distinct strings. Pass the smaller one as ``right``, which is
    expanded into about ten times as many rows per string.
    """
    deltas = range(-MAX_EDITS, MAX_EDITS + 1)
    length_deltas = [
        pair for pair in product(deltas, repeat=2) if sum(map(abs, pair)) <= MAX_EDITS
    ]
    index_df = _build_signatures(left, [(0, 0)])
    probe_df = _build_signatures(right, length_deltas)

    hot_signatures = _find_hot_signatures(index_df, hot_threshold)

    def assign_buckets(signatures: DataFrame, text_alias: str) -> DataFrame:
        if hot_signatures is None:
            return signatures.select("text", "signature").toDF(text_alias, "bucket")
        prefix_len = F.col("head")
        suffix_len = F.col("tail")
        trimmed = F.substring(
            "rest", prefix_len + 1, F.length("rest") - prefix_len - suffix_len
        )
        variants = F.when(prefix_len.isNull(), F.array(F.lit(""))).otherwise(
            _deletion_variants(trimmed)
        )
        return (
            join_lookup(signatures, hot_signatures, ["signature"], "left")
            .select("text", "signature", F.explode(variants).alias("variant"))
            .select(
                F.col("text").alias(text_alias),
                F.xxhash64("signature", "variant").alias("bucket"),
            )
        )

    return (
        assign_buckets(index_df, "left")
        .join(assign_buckets(probe_df, "right").hint("merge"), "bucket")
        .select(
            "left", "right", F.levenshtein("left", "right", MAX_EDITS).alias("distance")
        )
        .filter(F.col("distance") >= 0)
        .distinct()
    )


def _build_signatures(
    strings: DataFrame, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Build a signature for each string and each choice of two edited segments.

    ``signature`` hashes the unedited segments, and ``rest`` concatenates the edited ones.
    ``length_deltas`` lists how many characters longer the two may be than in the matching string,
    whose length determines the segment boundaries.
    """
    edit_cases = ", ".join(
        f"named_struct('i', {i}, 'j', {j}, 'grow_i', {delta_i}, 'grow_j', {delta_j})"
        for (i, j), (delta_i, delta_j) in product(
            combinations(range(_NUM_SEGMENTS), 2), length_deltas
        )
    )
    i, j, delta_i, delta_j, text = map(F.col, ("i", "j", "grow_i", "grow_j", "text"))
    match_length = F.length(text) - delta_i - delta_j

    def segment_start(segment: Column) -> Column:
        return (segment * match_length / _NUM_SEGMENTS).cast("int")

    offsets = [
        F.lit(0),
        segment_start(i),
        segment_start(i + 1) + delta_i,
        segment_start(j) + delta_i,
        segment_start(j + 1) + delta_i + delta_j,
        F.length(text),
    ]
    prefix, segment_i, middle, segment_j, suffix = (
        F.substring(text, start + 1, stop - start)
        for start, stop in zip(offsets, offsets[1:])
    )
    return (
        spread(strings.toDF("text"), F.xxhash64("text"))
        .select("text", F.inline(F.expr(f"array({edit_cases})")))
        .filter((offsets[1] <= offsets[2]) & (offsets[3] <= offsets[4]))
        .select(
            "text",
            F.xxhash64(match_length, i, j, prefix, middle, suffix).alias("signature"),
            F.concat(segment_i, segment_j).alias("rest"),
        )
    )


def _find_hot_signatures(signatures: DataFrame, hot_threshold: int) -> DataFrame | None:
    """Return the signatures with more than ``hot_threshold`` rows, or None if there are none.

    ``head`` and ``tail`` are the common prefix and suffix lengths of a signature's ``rest`` values.
    """
    counts = signatures.groupBy("signature").count()
    hot_signatures = materialize(counts.filter(F.col("count") > hot_threshold))
    if hot_signatures.isEmpty():
        return None

    def common_prefix_length(text: Column) -> Column:
        """Return the common prefix length of the min and max strings, and so of the whole group."""
        lengths = F.sequence(F.lit(1), F.length(F.min(text)))
        return F.size(
            F.filter(
                lengths, lambda n: F.left(F.min(text), n) == F.left(F.max(text), n)
            )
        )

    rest = F.col("rest")
    return materialize(
        join_lookup(signatures, hot_signatures, ["signature"], "left_semi")
        .groupBy("signature")
        .agg(
            common_prefix_length(rest).alias("head"),
            common_prefix_length(F.reverse(rest)).alias("tail"),
        )
    )


def _deletion_variants(text: Column) -> Column:
    """Return all distinct strings formed by deleting up to ``MAX_EDITS`` characters from ``text``."""

    def delete_up_to_one_char(variant: Column) -> Column:
        positions = F.sequence(F.lit(1), F.length(variant) + 1)
        return F.transform(positions, lambda pos: F.overlay(variant, F.lit(""), pos, 1))

    variants = F.array(text)
    for _ in range(MAX_EDITS):
        variants = F.array_distinct(
            F.flatten(F.transform(variants, delete_up_to_one_char))
        )
    return variants
