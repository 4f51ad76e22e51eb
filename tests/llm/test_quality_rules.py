"""Tests for text statistics against plain Python, and for robust estimates against known distributions."""

import random
from collections import Counter

import numpy as np
import pytest

from tapehouse.llm.quality_rules import evaluate_quality_rules, compute_text_statistics
from tapehouse.llm.robust import chi_square_quantile, fit_mcd, with_mahalanobis_distance
from tapehouse.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_random_text,
    make_dirty_docs,
    words,
)


def compute_expected_counts(text: str | None) -> dict[str, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            n + offset
            for n, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    return dict(
        n_words=len(tokens),
        word_chars=sum(map(len, tokens)),
        n_symbols=sum(character in "#*$%&|<>" for character in text or ""),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=n_repeat_words,
        base_failed=len(tokens) < 50 or 2 * n_repeat_words > len(tokens),
    )


def test_text_statistics_and_base_rule_thresholds(spark):
    def make_distinct_words(count: int, prefix: str) -> str:
        return "".join(f"{prefix}{n} " for n in range(count))

    rng = random.Random(0)
    boundary_texts = [
        make_distinct_words(49, "a"),
        make_distinct_words(50, "a"),
        *(
            make_distinct_words(15, "a") * 2 + make_distinct_words(n, "b")
            for n in (29, 30)
        ),
    ]
    texts = [
        *boundary_texts,
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices("ab \n", k=rng.randrange(80))) for _ in range(100)),
    ]
    result = collect_by_doc_id(compute_text_statistics(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert compute_expected_counts(text).items() <= result[doc_id].asDict().items()
    assert [result[n].base_failed for n in range(4)] == [True, False, True, False]


def test_mcd_estimate_is_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1.0, 0.8], [0.8, 2.0]])
    inliers = rng.multivariate_normal([5, -3], covariance, 3000)
    pools = {
        "clean": inliers,
        "spoilt": np.vstack([inliers[:2000], rng.normal([12, -12], 2, (1000, 2))]),
    }
    rows = [
        (name, point) for name, points in pools.items() for point in points.tolist()
    ]
    points_df = materialize(spark.createDataFrame(rows, "pool string, x array<double>"))

    estimates_df = fit_mcd(points_df, floors=[1e-3, 1e-3])

    for row in with_mahalanobis_distance(
        points_df.join(estimates_df, "pool").dropDuplicates(["pool"]), 2
    ).collect():
        cholesky = np.array([[*row.factor[0], 0], row.factor[1]])
        deviation = np.subtract(row.x, row.centre)
        fitted_cov = cholesky @ cholesky.T
        assert row.centre == pytest.approx([5, -3], abs=0.15)
        assert fitted_cov / (
            1 if row.pool == "clean" else fitted_cov[0, 0]
        ) == pytest.approx(covariance, rel=0.2)
        assert row.squared_distance == pytest.approx(
            deviation @ np.linalg.solve(fitted_cov, deviation)
        )
    assert chi_square_quantile(0.975, 5) == pytest.approx(12.8325, abs=1e-4)


def test_outliers_are_detected_per_document_group(spark):
    def make_tabular_text(seed: int) -> str:
        return generate_random_text(seed, 100).replace(" ", "| ")

    rows = [
        dict(source="web", text=make_tabular_text(0)),
        dict(source=None, text=generate_random_text(1, 100)),
        dict(source="rare", lang=None, text=generate_random_text(2, 100).upper()),
        *(dict(source="web", text=generate_random_text(n, 100)) for n in range(120)),
        *(dict(source=None, text=make_tabular_text(n)) for n in range(40)),
        dict(source="rare", lang=None, text=generate_random_text(3, 100)),
    ]
    result = collect_by_doc_id(
        evaluate_quality_rules(
            make_dirty_docs(documents(spark, [*rows, *EDGE_CASE_TEXTS]))
        )
    )
    assert [result[n].kept for n in range(len(rows))] == [False] * 3 + [True] * 161
    assert [result[len(rows) + n].kept for n in range(len(EDGE_CASE_TEXTS))] == [
        False
    ] * 9 + [True]
    assert all((row.distance is None) == row.base_failed for row in result.values())


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality_rules(documents(spark, [])).collect() == []
