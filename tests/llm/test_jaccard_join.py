"""Test the metric-space similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tapehouse.llm.jaccard_join import jaccard_components
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    lowered_words,
    generate_random_text,
    make_dirty_docs,
)
from tests.support import collect_sorted_rows


def brute_force_jaccard_clusters(
    texts: list[str | None], threshold: Fraction = Fraction(3, 4), width: int = 5
) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(lowered_words, texts)
    ]
    components, degrees = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for a, b in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            min_id, max_id = sorted([components[a], components[b]])
            components = [
                min_id if component == max_id else component for component in components
            ]
    return [
        (n, len(shingle_sets[n]), components[n], degrees[n])
        for n in range(len(shingle_sets))
    ]


def family(seed: int, num_texts: int, num_words: int) -> list[str]:
    """Generate near-duplicates by editing earlier texts, producing transitive matches and near misses."""
    rng = random.Random(seed)
    texts = [generate_random_text(seed, num_words).split()]
    for _ in range(num_texts - 1):
        text = list(rng.choice(texts))
        position = rng.randrange(len(text))
        text[position : position + rng.randrange(3)] = generate_random_text(
            rng.random(), rng.randrange(3)
        ).split()
        texts.append(text)
    return [" ".join(text) for text in texts]


def test_matches_brute_force_with_edge_cases_ties_and_shared_passages(spark):
    def make_numbered_text(num_words: int) -> str:
        return " ".join(f"n{n}" for n in range(num_words))

    boundary_texts = [
        make_numbered_text(4 + 75),
        make_numbered_text(4 + 100),
        make_numbered_text(4 + 134),
    ]
    passage = generate_random_text(1, 60)
    overlapping_texts = [
        f"{generate_random_text(100 + n, 3 * n)} {passage}" for n in range(25)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        LONG_TEXT + " more",
        *boundary_texts,
        *overlapping_texts,
        *family(2, 30, 90),
    ]

    result = collect_sorted_rows(
        jaccard_components(make_dirty_docs(documents(spark, texts)))
    )

    assert result == brute_force_jaccard_clusters(texts)
    assert [degree for *_, degree in result[21:24]] == [1, 1, 0]


def test_splits_oversized_regions_without_dropping_or_duplicating_edges(spark):
    texts = [
        *family(3, 150, 70),
        *family(4, 20, 15),
        *(generate_random_text(n, 30) for n in range(10, 30)),
    ]
    random.Random(0).shuffle(texts)
    result = jaccard_components(
        documents(spark, texts), threshold=0.7, width=4, region_load=20_000
    )
    assert collect_sorted_rows(result) == brute_force_jaccard_clusters(
        texts, Fraction(7, 10), width=4
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(documents(spark, [])).collect() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError):
        jaccard_components(documents(spark, ["a"]), threshold=0)
