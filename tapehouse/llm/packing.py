"""Length-bucketed training batches that minimize padding.

Every sequence is padded to the upper boundary of its length bucket. The boundaries are chosen by
dynamic programming over the length histogram, and each bucket is then split into batches that
fit a token budget.
"""

from collections.abc import Mapping
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.llm.corpus import (
    materialize_narrow,
    deduplicate_by_id,
    text_or_empty,
    word_count,
    extract_words,
)
from tapehouse.operators.joins import join_lookup
from tapehouse.operators.ranking import with_rank
from tapehouse.sources.scratch import materialize


def pack_batches(
    docs: DataFrame,
    max_length: int = 2048,
    buckets: int = 16,
    token_budget: int = 32_768,
    tokens: Column | None = None,
    seed: int = 0,
    order: Column | None = None,
) -> DataFrame:
    """Return one row per sequence, with its token span in the document and its batch assignment.

    ``tokens`` is a document's token count and defaults to its word count. A document longer than
    ``max_length`` is split into several sequences, so no tokens are dropped. The columns are
    ``doc_id``, ``copy``, ``first_token``, ``n_tokens``, ``bucket``, ``padded_length``, ``batch_id``
    and ``slot``; the last two are zero-based and contiguous. A batch holds at most ``token_budget``
    tokens, including padding, and only the last batch of a bucket may be partial. ``seed``
    shuffles the sequences within each bucket, so equal lengths need no tie-breaker.

    ``order`` gives each row's training order and replaces the random shuffle. Each bucket is then
    filled in that order, and batches are numbered across all buckets by their first sequence.
    Ties are broken by id, and nulls sort first.

    A null or empty text produces one row with no tokens and no batch. Rows with duplicate ids are
    all packed and distinguished by ``copy``, because a data mixture repeats documents on purpose.
    Rows with a null id are dropped, extra columns are ignored, and empty input returns no rows.
    """
    if not 0 < max_length <= token_budget or buckets < 1:
        raise ValueError(
            "packing needs a bucket, and a max_length from 1 to token_budget"
        )
    sequences = materialize(
        _split_into_sequences(
            docs, word_count() if tokens is None else tokens, max_length, order
        )
    )
    non_empty = sequences.filter("n_tokens > 0")
    # Safe to collect: there are at most max_length distinct lengths.
    histogram = dict(non_empty.groupBy("n_tokens").count().collect())
    boundaries = find_optimal_boundaries(histogram, buckets) or [max_length]

    batch_sizes = [token_budget // boundary for boundary in boundaries]
    bucket_counts = np.zeros(len(boundaries), dtype=np.int64)
    np.add.at(
        bucket_counts,
        np.searchsorted(boundaries, list(histogram)),
        list(histogram.values()),
    )
    first_batch_ids = list(
        accumulate((-(-bucket_counts // batch_sizes)).tolist(), initial=0)
    )

    def lookup_by_bucket(values: list[int]) -> Column:
        return F.lit(values).cast("array<long>")[F.col("bucket")]

    bucket = F.size(
        F.filter(F.lit(boundaries), lambda boundary: boundary < F.col("n_tokens"))
    )
    key_cols = ["doc_id", "copy", "first_token"]
    sort_keys = [
        F.xxhash64(F.lit(seed), *key_cols) if order is None else "due",
        *key_cols,
    ]
    ranked = with_rank(non_empty.withColumn("bucket", bucket), ["bucket"], sort_keys)
    index_in_bucket = F.col("rank") - 1
    batch_size = lookup_by_bucket(batch_sizes)
    batched = ranked.select(
        *sequences.columns,
        "bucket",
        lookup_by_bucket(boundaries).alias("padded_length"),
        (
            lookup_by_bucket(first_batch_ids)
            + F.call_function("div", index_in_bucket, batch_size)
        ).alias("batch_id"),
        (index_in_bucket % batch_size).alias("slot"),
    )
    if order is not None:
        batched = _renumber_batches(batched, sort_keys)
    return batched.unionByName(
        sequences.filter("n_tokens = 0"), allowMissingColumns=True
    ).drop("due")


def collate_batches(
    docs: DataFrame,
    sequences: DataFrame,
    tokens: Column | None = None,
    padding: object = "",
) -> DataFrame:
    """Return each ``batch_id`` from ``pack_batches`` with its padded token ``rows`` in slot order.

    ``tokens`` is a document's token array and defaults to its words. The token budget bounds the
    amount of data collected per batch.
    """
    batched = sequences.dropna(subset="batch_id")
    spans = batched.groupBy("doc_id").agg(F.collect_list(F.struct("*")).alias("spans"))

    def build_padded_row(span: Column) -> Column:
        span_tokens = F.slice("tokens", span.first_token + 1, span.n_tokens)
        pad_tokens = F.array_repeat(
            F.lit(padding), (span.padded_length - span.n_tokens).cast("int")
        )
        return F.struct(
            span.batch_id.alias("batch_id"),
            span.slot.alias("slot"),
            F.concat(span_tokens, pad_tokens).alias("row"),
        )

    doc_tokens = extract_words(text_or_empty()) if tokens is None else tokens
    return (
        deduplicate_by_id(docs.select("doc_id", doc_tokens.alias("tokens")))
        .join(spans, "doc_id")
        .select(F.inline(F.transform("spans", build_padded_row)))
        .groupBy("batch_id")
        .agg(F.sort_array(F.collect_list(F.struct("slot", "row")))["row"].alias("rows"))
    )


def find_optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return the ascending upper boundaries that minimize padding with at most ``buckets`` buckets."""
    lengths = np.array(sorted(histogram), dtype=np.int64)
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths.tolist())])
    # cost[j] is the minimum token count, padding included, for the j shortest lengths using the buckets so far.
    cost = cum_counts * np.append(0, lengths)
    backpointers = []
    for _ in range(min(buckets, len(lengths)) - 1):
        best_split, next_cost = np.zeros_like(cost), cost.copy()
        for end, boundary in enumerate(lengths, start=1):
            split_costs = cost[:end] + (cum_counts[end] - cum_counts[:end]) * boundary
            best_split[end], next_cost[end] = split_costs.argmin(), split_costs.min()
        backpointers.append(best_split)
        cost = next_cost
    bucket_ends = accumulate(
        reversed(backpointers),
        lambda end, best_split: best_split[end],
        initial=len(lengths),
    )
    return sorted(int(lengths[end - 1]) for end in bucket_ends if end)


def _renumber_batches(batched: DataFrame, sort_keys: list[Column | str]) -> DataFrame:
    """Renumber the batches in the order of their first sequences, sorted by ``sort_keys``."""
    first_sequences = materialize_narrow(batched.filter("slot = 0")).withColumn(
        "all", F.lit(True)
    )
    id_mapping = with_rank(first_sequences, ["all"], sort_keys).select(
        "batch_id", (F.col("rank") - 1).alias("number")
    )
    joined = join_lookup(batched, materialize_narrow(id_mapping), ["batch_id"])
    return joined.withColumn("batch_id", F.col("number")).select(batched.columns)


def _split_into_sequences(
    docs: DataFrame, tokens: Column, max_length: int, order: Column | None
) -> DataFrame:
    """Split each document copy into spans of at most ``max_length`` tokens, keeping any ``order`` as ``due``."""
    size, n_copies = F.col("size"), F.col("count")
    order_cols, order_exprs = (
        ([], []) if order is None else (["due"], [order.alias("due")])
    )
    return (
        docs.filter(F.col("doc_id").isNotNull())
        .select(
            "doc_id",
            F.greatest(tokens.cast("long"), F.lit(0)).alias("size"),
            *order_exprs,
        )
        .groupBy("doc_id", *order_cols, "size")
        .count()
        .withColumn(
            "so_far",
            F.sum(n_copies).over(
                Window.partitionBy("doc_id").orderBy(*order_cols, "size")
            ),
        )
        .withColumn(
            "copy",
            F.explode(F.sequence(F.col("so_far") - n_copies, F.col("so_far") - 1)),
        )
        .withColumn(
            "first_token",
            F.explode(
                F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)), F.lit(max_length))
            ),
        )
        .select(
            "doc_id",
            "copy",
            "first_token",
            F.least(size - F.col("first_token"), F.lit(max_length)).alias("n_tokens"),
            *order_cols,
        )
    )
