"""Tests for source mixing against hand-computed targets and the integrals of the schedules."""

from collections import Counter
from itertools import accumulate

import pytest

from tapehouse.llm.mixing import apply_training_order, mix_sources, build_ramp_schedules
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_random_text,
    make_dirty_docs,
    words,
)
from tests.support import collect_sorted_rows

SCHEDULE_SCHEMA = "source string, schedule array<double>"


def test_small_source_shortfall_is_redistributed_by_weight(spark):
    doc_sizes = {"B": [30] * 10, "a": [25] * 40, "b": [70] * 10, None: [0, 40, 60]}
    rows = [
        dict(source=source, text=generate_random_text(0, size))
        for source in doc_sizes
        for size in doc_sizes[source]
    ]
    docs = make_dirty_docs(documents(spark, rows))
    schedules = build_ramp_schedules(docs, (3, 1, 2))
    assert dict(schedules.collect()) == {
        "B": [1, 5],
        "a": [1, 1],
        "b": [1, 3],
        None: [1, 5],
    }

    mix = mix_sources(docs, schedules)

    result = collect_by_doc_id(mix.documents)
    sampled_words = Counter()
    for row in result.values():
        assert row.taken <= 2 * row.size and row.source_size == sum(
            doc_sizes[row.source]
        )
        sampled_words[row.source] += row.taken
    # Of the 3150-word budget, the null source and B are capped at 200 and 600; b then hits its cap of 1400.
    assert (
        sampled_words
        == {row.source: row.target for row in result.values()}
        == {"B": 600, "a": 950, "b": 1400, None: 200}
    )
    assert (
        collect_by_doc_id(mix_sources(docs.repartition(5), schedules).documents)
        == result
    )
    ordered_df = apply_training_order(docs, mix)
    assert ordered_df.columns == docs.columns
    assert [row.doc_id for row in ordered_df.collect()] == [
        doc_id for _, doc_id in collect_sorted_rows(mix.stream, "position", "doc_id")
    ]


def test_cumulative_words_per_source_match_schedule_integral(spark):
    schedules = {
        "rising": [0.0, 2.0],
        "steady": [1.0],
        "late": [0.0, 0.0, 4.0],
        "falling": [2.0, 0.0],
    }
    integrals = {
        "rising": lambda t: t**2,
        "steady": lambda t: t,
        "late": lambda t: 4 * max(t - 0.5, 0) ** 2,
        "falling": lambda t: 1 - (1 - t) ** 2,
    }
    docs = documents(
        spark,
        [
            dict(source=source, text=generate_random_text(n, 10))
            for source in schedules
            for n in range(50)
        ],
    )

    mix = mix_sources(
        docs,
        spark.createDataFrame(list(schedules.items()), SCHEDULE_SCHEMA),
        volume=1.0,
    )

    stream = mix.stream.orderBy("position").collect()
    cumulative_words = Counter()
    assert [row.position for row in stream] == [
        0,
        *accumulate(row.taken for row in stream),
    ][:-1]
    assert [row.moment for row in stream] == sorted(row.moment for row in stream)
    for row in stream:
        assert 500 * integrals[row.source](row.moment) == pytest.approx(
            cumulative_words[row.source] + 5
        )
        cumulative_words[row.source] += row.taken
    assert cumulative_words == dict.fromkeys(schedules, 500)


def test_handles_edge_case_texts_and_missing_or_invalid_schedules(spark):
    rows = [
        *EDGE_CASE_TEXTS,
        *(
            dict(source=source, text="a b")
            for source in ("absent", "empty", "negative")
        ),
    ]
    schedules = spark.createDataFrame(
        [("web", [1.0, None]), ("empty", []), ("negative", [-1.0])], SCHEDULE_SCHEMA
    )
    result = collect_by_doc_id(
        mix_sources(documents(spark, rows), schedules, volume=3.0).documents
    )
    assert [result[n].taken for n in range(len(rows))] == [
        2 * len(words(text)) for text in EDGE_CASE_TEXTS
    ] + [0] * 3


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [])
    assert [
        df.collect() for df in mix_sources(docs, build_ramp_schedules(docs, (1,)))
    ] == [[], []]
