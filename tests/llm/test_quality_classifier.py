"""Tests for FTRL updates against their objective, and for the classifier on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest

from tapehouse.llm.arrays import hash_words, split_words
from tapehouse.llm.quality_classifier import FtrlParams, featurize, train_quality_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_random_text,
    make_dirty_docs,
    words,
)

LABEL_SCHEMA = "doc_id long, label int"


def test_splits_on_ascii_whitespace_and_hashes_whole_words():
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 40 + " " + "x" * 39 + "y abcdefgh12345678 12345678abcdefgh a a\0",
    ]
    tokenized = split_words(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in words(text)]
    assert tokenized.counts.tolist() == [len(words(text)) for text in texts]
    hashes = hash_words(tokenized).tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_features_are_independent_of_other_texts_in_batch():
    offsets, features, values = featurize(pa.array(EDGE_CASE_TEXTS), 1 << 12)
    for text, start, end in zip(EDGE_CASE_TEXTS, offsets, offsets[1:]):
        _, expected_features, expected_values = featurize(
            pa.array([text], pa.string()), 1 << 12
        )
        assert features[start:end].tolist() == expected_features.tolist()
        assert values[start:end].tolist() == expected_values.tolist()


def test_ftrl_weight_minimizes_regularized_objective():
    params = FtrlParams(alpha=0.5, beta=1.0, l1=0.1, l2=0.2)
    candidates = np.linspace(-1, 1, 20_001)
    z, n = np.zeros((2, 1))
    objective = (
        params.l1 * abs(candidates)
        + (params.l2 + params.beta / params.alpha) * candidates**2 / 2
    )
    for value, label in [(1.0, 1), (0.5, 1), (2.0, 0), (1.0, 1), (3.0, 1)]:
        (weight,) = params.weights(z, n)
        gradient = (1 / (1 + np.exp(-weight * value)) - label) * value
        sigma = (np.sqrt(n + gradient**2) - np.sqrt(n)) / params.alpha
        objective += gradient * candidates + sigma * (candidates - weight) ** 2 / 2
        z, n = params.update(z, n, np.array([value]), label)
        assert params.weights(z, n) == pytest.approx(
            candidates[objective.argmin()], abs=1e-4
        )


def test_detects_low_quality_text_with_unseen_vocabulary(spark):
    def make_example(doc_id: int) -> str:
        text = generate_random_text(doc_id, 60)
        return [text, text.upper().replace(" ", "!! "), text, f"spam{doc_id} " * 60][
            doc_id % 4
        ]

    docs = make_dirty_docs(
        documents(spark, [*map(make_example, range(400)), *EDGE_CASE_TEXTS])
    )
    labels = [
        *((n, 1 - n % 2) for n in range(300)),
        (0, None),
        (1, 7),
        (None, 1),
        (400, 0),
        (9999, 1),
    ]

    model = train_quality_model(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA), max_examples=200
    )

    rows = model.score(docs).collect()
    scored = {row.doc_id: row for row in rows}
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    assert [scored[n].predicted for n in range(300, 400)] == [1, 0] * 50
    assert scored[400].score == scored[401].score == scored[None].score
    accepted = model.accepted(docs).collect()
    assert len(accepted) == sum(row.predicted for row in rows) and {
        row.score for row in accepted
    } == {"clash"}


def test_untrained_model_scores_one_half_and_threshold_is_inclusive(spark):
    empty_df = documents(spark, [])
    model = train_quality_model(
        empty_df, spark.createDataFrame([], LABEL_SCHEMA), epochs=1
    )
    assert model.score(empty_df).collect() == []
    assert collect_by_doc_id(model.score(documents(spark, ["a b"]), threshold=0.5))[0][
        -2:
    ] == (0.5, 1)
