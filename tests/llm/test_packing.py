"""Tests for bucket boundaries against exhaustive search, and for batches against the token budget."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from tapehouse.llm.packing import collate_batches, find_optimal_boundaries, pack_batches
from tapehouse.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    make_dirty_docs,
    words,
)


def compute_padded_size(histogram: dict[int, int], boundaries: list[int]) -> int:
    return sum(
        count * min(b for b in boundaries if b >= length)
        for length, count in histogram.items()
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 1000), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, num_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(
        shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
    )
    boundaries = find_optimal_boundaries(histogram, num_buckets)
    assert len(boundaries) <= num_buckets
    assert compute_padded_size(histogram, boundaries) == min(
        compute_padded_size(histogram, [*splits, max_length]) for splits in candidates
    )


def test_packs_each_token_once_per_copy_and_fills_batches(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_random_text(0, 100),
        *(
            generate_random_text(n, rng.choice([7, rng.randrange(250)]))
            for n in range(200)
        ),
    ]

    rows = pack_batches(
        make_dirty_docs(documents(spark, texts)),
        max_length=100,
        buckets=4,
        token_budget=450,
    ).collect()

    token_positions = defaultdict(list)
    batches = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.first_token):
        token_positions[row.doc_id, row["copy"]] += range(
            row.first_token, row.first_token + row.n_tokens
        )
        batches[row.batch_id].append(row)
    assert token_positions == {
        (n, copy): list(range(len(words(text))))
        for n, text in enumerate(texts)
        for copy in (0, 1)
    }
    assert all(row.n_tokens == 0 for row in batches.pop(None))
    assert sorted(batches) == list(range(len(batches)))

    boundaries = find_optimal_boundaries(
        Counter(row.n_tokens for row in rows if row.n_tokens), 4
    )
    partial_batch_lengths = []
    for batch in batches.values():
        (length,) = {row.padded_length for row in batch}
        assert {
            compute_padded_size({row.n_tokens: 1}, boundaries) for row in batch
        } == {length}
        assert (
            sorted(row.slot for row in batch) == list(range(len(batch)))
            and length * len(batch) <= 450
        )
        partial_batch_lengths += [length] * (length * (len(batch) + 1) <= 450)
    assert len(partial_batch_lengths) == len(set(partial_batch_lengths))


def test_pipeline_fills_and_numbers_batches_in_training_order(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(1)
    records = [
        {
            "text": generate_random_text(n, rng.randrange(1, 3000)),
            "source": "abc"[n % 3],
        }
        for n in range(150)
    ]
    mixed_df = corpus_pipeline.mix_by_curriculum(spark, documents(spark, records), "")
    positions_by_doc = defaultdict(list)
    for position, row in enumerate(mixed_df.collect()):
        positions_by_doc[row.doc_id].append(position)

    for input_df in (materialize(mixed_df), mixed_df):
        rows = (
            corpus_pipeline.pack_into_batches(spark, input_df, "")
            .orderBy("batch_id", "slot")
            .collect()
        )
        training_order = sorted(
            rows,
            key=lambda row: (
                positions_by_doc[row.doc_id][row["copy"]],
                row.first_token,
            ),
        )
        assert sorted(rows, key=lambda row: row.bucket) == sorted(
            training_order, key=lambda row: row.bucket
        )
        assert [row.batch_id for row in training_order if row.slot == 0] == list(
            range(rows[-1].batch_id + 1)
        )


def test_collates_batches_into_padded_rows(spark):
    docs = documents(spark, ["a b c d e f g", " h\ni ", None, "j"])
    sequences = pack_batches(docs, max_length=4, buckets=2, token_budget=8)
    assert {
        batch_id: sorted(rows)
        for batch_id, rows in collate_batches(docs, sequences, padding="_").collect()
    } == {
        0: [["h", "i"], ["j", "_"]],
        1: [["a", "b", "c", "d"], ["e", "f", "g", "_"]],
    }


def test_empty_input_returns_no_rows(spark):
    assert pack_batches(documents(spark, [])).collect() == []


def test_rejects_token_budget_below_max_length(spark):
    with pytest.raises(ValueError):
        pack_batches(documents(spark, ["a"]), max_length=10, token_budget=9)
