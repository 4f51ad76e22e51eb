"""Word shingling and lossless candidate filtering for Jaccard similarity joins."""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.functions.evaluation import register_pickle_by_value
from tapehouse.llm.arrays import (
    to_list_array,
    chain,
    hash_words,
    run_indices,
    positions_in_runs,
    split_batches,
    split_words,
    run_offsets,
)
from tapehouse.operators.joins import join_lookup
from tapehouse.sources.scratch import materialize

register_pickle_by_value(__name__)


def build_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return each ``doc_id`` with its distinct ``shingles`` of ``width`` words, as sorted 64-bit hashes.

    Only ASCII letters are lower-cased. A text shorter than ``width`` words yields one shingle, and a
    text with no words yields none.
    """
    return docs.select("doc_id", "text").mapInArrow(
        partial(_shingle_partition, width), "doc_id long, shingles array<long>"
    )


def jaccard_distance(left: Column, right: Column) -> Column:
    """Return the Jaccard distance between two sets: one minus their intersection over union."""
    return 2 - (F.size(left) + F.size(right)) / F.size(F.array_union(left, right))


def meets_threshold(count: Column, total: Column, threshold: Fraction) -> Column:
    """Check whether ``count`` is at least ``threshold`` of ``total``, using exact integer arithmetic."""
    return count * threshold.denominator >= total * threshold.numerator


def count_unique_shingles(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``private``, a lower bound on the number of each set's shingles that occur in no other set.

    A high enough count proves that a set is not similar to any other, which is the common case. Only
    a hash range slightly wider than that proof requires is counted, but the count within that range
    is exact and covers all sets.
    """
    hash_fraction = min((1 - threshold) * Fraction(4, 3), 1)
    return (
        shingle_sets.select("doc_id", F.explode("shingles").alias("shingle"))
        .filter(F.col("shingle") <= int(hash_fraction * (2**64 - 1)) - 2**63)
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("private"))
    )


def build_signatures(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (``doc_id``, ``size``, ``signature``) rows such that any two similar sets share a signature.

    Uses prefix filtering, with shingles ordered by ascending document frequency. For two similar
    sets, at least ``threshold`` of each set lies at or after their rarest shared shingle. Only
    shingles meeting that condition are indexed, which excludes boilerplate. Shingles that occur in
    exactly the same documents are collapsed into one signature.
    """
    doc_shingles = shingle_sets.select(
        "doc_id",
        F.size("shingles").cast("long").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shared_shingles = materialize(
        doc_shingles.groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            F.bit_xor(F.xxhash64("doc_id")).alias("signature"),
        )
        .filter("holders > 1")
    )
    frequency_desc_window = Window.partitionBy("doc_id").orderBy(
        F.desc("holders"), F.desc("signature")
    )
    return (
        join_lookup(doc_shingles, shared_shingles, ["shingle"])
        .groupBy("doc_id", "size", "holders", "signature")
        .count()
        .withColumn("onwards", F.sum("count").over(frequency_desc_window))
        .filter(meets_threshold(F.col("onwards"), F.col("size"), threshold))
        .select("doc_id", "size", "signature")
    )


def _shingle_partition(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = split_words(pc.ascii_lower(batch["text"]))
        positions = positions_in_runs(words.counts)
        remaining_words = np.repeat(words.counts, words.counts) - positions
        shingles = word_hashes = hash_words(words)
        for offset in range(1, width):
            shingles = chain(
                shingles, np.roll(word_hashes, -offset) * (remaining_words > offset)
            )
        shingles = shingles[(remaining_words >= width) | (positions == 0)].view(
            np.int64
        )

        shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
        for start, count in zip(
            run_offsets(shingle_counts).tolist(), shingle_counts.tolist()
        ):
            shingles[start : start + count].sort()
        doc_indices = run_indices(shingle_counts)
        distinct_mask = (shingles != np.roll(shingles, 1)) | (
            np.diff(doc_indices, prepend=-1) > 0
        )
        shingle_sets = to_list_array(
            shingles[distinct_mask],
            np.bincount(doc_indices[distinct_mask], minlength=len(batch)),
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"].cast(pa.int64()), "shingles": shingle_sets}
        )
