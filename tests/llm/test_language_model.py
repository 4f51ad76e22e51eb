"""Test the HMM recursions against brute-force path enumeration, and scores against unigram counts."""

import math
import random
import time
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapehouse.llm import hmm
from tapehouse.llm.hmm import (
    SYMBOL,
    HiddenMarkovModel,
    fit_baum_welch,
    compute_expected_counts,
)
from tapehouse.llm.language_model import score_texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    lowered_words,
    generate_random_text,
    make_dirty_docs,
)

STATES, SYMBOLS = 3, 4
MODEL = HiddenMarkovModel.from_counts(
    np.random.default_rng(0).random((1 + STATES + SYMBOLS, STATES)),
    np.full(SYMBOLS, 1 / SYMBOLS),
    0.0,
)
SEQUENCES = [[2, 0], [1], [3, 3, 0, 1, 2], [0, 1, 1]]


def compute_path_probabilities(sequence: list[int]) -> dict[tuple, float]:
    return {
        path: MODEL.start[path[0]]
        * MODEL.transitions[path[:-1], path[1:]].prod()
        * MODEL.emissions[sequence, path].prod()
        for path in product(range(STATES), repeat=len(sequence))
    }


def test_forward_algorithm_matches_path_enumeration(spark):
    rows = [(np.array(sequence, SYMBOL).tobytes(),) for sequence in SEQUENCES]
    scores = (
        spark.createDataFrame(rows, "s binary")
        .coalesce(1)
        .select(MODEL.log10_likelihood(spark, F.col("s")))
    )
    expected = [
        math.log10(sum(compute_path_probabilities(sequence).values()))
        for sequence in SEQUENCES
    ]
    assert [score for (score,) in scores.collect()] == pytest.approx(
        expected, rel=1e-12
    )


def test_expected_counts_match_path_enumeration():
    expected = np.zeros((1 + STATES + SYMBOLS, STATES))
    for sequence in SEQUENCES:
        path_probs = compute_path_probabilities(sequence)
        for path, prob in path_probs.items():
            row_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(1 + STATES + symbol for symbol in sequence),
            ]
            np.add.at(
                expected, (row_indices, path + path), prob / sum(path_probs.values())
            )
    symbols = np.concatenate(SEQUENCES)
    lengths = np.array(list(map(len, SEQUENCES)))

    assert compute_expected_counts(
        MODEL, symbols, lengths, stretch=10
    ) == pytest.approx(expected, rel=1e-4)
    chunked_counts = compute_expected_counts(MODEL, symbols, lengths, stretch=2)
    assert chunked_counts[0].sum() == pytest.approx(len(SEQUENCES))
    assert chunked_counts[-SYMBOLS:].sum(axis=1) == pytest.approx(np.bincount(symbols))


def test_token_counts_and_base_scores_on_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_random_text(1, 50),
        "never seen before",
    ]
    tokenized_docs = [[*lowered_words(text), None] for text in texts]
    counts = Counter(token for tokens in tokenized_docs[:15] for token in tokens)
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    is_train = F.when(F.col("doc_id") < 15, True)
    result = collect_by_doc_id(
        score_texts(
            make_dirty_docs(documents(spark, texts)),
            is_train,
            iterations=2,
            frequent_words=50,
        )
    )

    assert len(result) == len(texts)
    for doc_id, tokens in enumerate(tokenized_docs):
        row = result[doc_id]
        assert row[1:5] == (
            doc_id >= 15,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens)
        )
        assert -math.inf < row.score < 0
    assert [result[n].score for n in range(10)] == pytest.approx(
        [result[n + 10].score for n in range(10)]
    )


def test_held_out_text_scores_above_shuffled_text_and_unigram_baseline(spark):
    rng = random.Random(0)
    texts = [
        [
            f"{topic}{rng.randrange(30)}"
            for topic in rng.sample("abc", 2)
            for _ in range(40)
        ]
        for _ in range(120)
    ]
    texts += [rng.sample(text, len(text)) for text in texts[100:]]
    result = collect_by_doc_id(
        score_texts(documents(spark, map(" ".join, texts)), F.col("doc_id") < 100)
    )
    for doc_id in range(100, 120):
        assert (
            result[doc_id].score
            > max(result[doc_id].base_score, result[doc_id + 20].score) + 10
        )


def test_long_tail_words_have_their_own_emission_probabilities(spark):
    common_text = " ".join(f"w{n}" for n in range(9000))
    topics = ["cat " * 50 + "purring", "dog " * 50 + "barking"]
    texts = [*[common_text] * 21, *topics * 20, topics[0], "cat " * 50 + "barking"]
    result = collect_by_doc_id(
        score_texts(documents(spark, texts), F.col("doc_id") < 61, iterations=3)
    )
    # The two final words have the same frequency and suffix, so pooling them would give equal scores.
    assert result[61].score > result[62].score + 0.1


def test_training_does_not_split_long_sequence_by_default(spark):
    rows = [(np.repeat([0, 1], 512).astype(SYMBOL).tobytes(),)]
    sequences = spark.createDataFrame(rows, "sequence binary").coalesce(1)
    background = np.full(2, 0.5)
    default, unchunked, chunked = (
        fit_baum_welch(
            sequences, background, states=2, iterations=2, **options
        ).transitions
        for options in ({}, {"stretch": 1024}, {"stretch": 512})
    )
    assert default == pytest.approx(unchunked) and default != pytest.approx(chunked)


def test_handles_empty_input_and_empty_training_set(spark):
    assert score_texts(documents(spark, []), iterations=1).collect() == []
    (row,) = score_texts(
        documents(spark, ["a b"]), F.lit(False), iterations=1
    ).collect()
    assert row[1:6] == (True, 3, 0, 0, pytest.approx(0)) and row.score < 0


def test_training_cleans_up_shuffle_files_and_restores_config(spark):
    def list_shuffle_files() -> set[str]:
        files = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .getAllFiles()
        )
        return {
            path for path in files.mkString("\n").splitlines() if "shuffle_" in path
        }

    rows = [(np.array(sequence, SYMBOL).tobytes(),) for sequence in SEQUENCES]
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    files_before = list_shuffle_files()
    original_value = spark.conf.get(cleanup_key)
    fit_baum_welch(
        spark.createDataFrame(rows, "sequence binary"),
        np.full(SYMBOLS, 1 / SYMBOLS),
        iterations=2,
    )
    deadline = time.monotonic() + 5
    while (
        leaked_files := list_shuffle_files() - files_before
    ) and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not leaked_files and spark.conf.get(cleanup_key) == original_value


def test_model_is_independent_of_partitioning_and_batch_size(spark, monkeypatch):
    rng = np.random.default_rng(0)
    rows = [
        (rng.integers(SYMBOLS, size=size).astype(SYMBOL).tobytes(),)
        for size in range(1, 200)
    ]
    sequences = spark.createDataFrame(rows, "sequence binary")
    background = np.full(SYMBOLS, 1 / SYMBOLS)
    single_partition_model = fit_baum_welch(
        sequences.repartition(1), background, iterations=1
    )
    monkeypatch.setattr(hmm, "_SYMBOLS_PER_PASS", 300)
    monkeypatch.setattr(hmm, "_ROWS_AT_ONCE", 7)
    multi_partition_model = fit_baum_welch(
        sequences.repartition(40), background, iterations=1
    )
    for name, values in vars(single_partition_model).items():
        assert getattr(multi_partition_model, name) == pytest.approx(values, rel=1e-5)
