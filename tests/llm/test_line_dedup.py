"""Tests for the suffix array and line deduplication against brute-force implementations."""

import os
import random

from tapehouse.llm import suffix_array
from tapehouse.llm.line_dedup import delete_repeated_lines
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_random_text,
    make_dirty_docs,
    words,
)


def common_length(first: list, second: list) -> int:
    return len(os.path.commonprefix([first, second]))


def brute_force_dedup(texts: list[str | None], min_chars: int = 0) -> list[str | None]:
    seen_suffixes, deduped_texts = [], []
    for text in texts:
        lines, deleted_indices = [] if text is None else text.split("\n"), set()
        for start in range(len(lines)):
            match_length = max(
                (common_length(lines[start:], suffix) for suffix in seen_suffixes),
                default=0,
            )
            passage = "".join(lines[start : start + match_length])
            if words(passage) and len(passage) >= min_chars:
                deleted_indices.update(range(start, start + match_length))
            seen_suffixes.append(lines[start:])
        deduped_texts.append(
            text
            and "\n".join(
                line for n, line in enumerate(lines) if n not in deleted_indices
            )
        )
    return deduped_texts


def test_suffix_order_lcp_and_lpf_match_brute_force_across_blocks(
    spark, configure, monkeypatch
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(suffix_array, "_BLOCKS_PER_MERGE", 3)
    rng = random.Random(1)
    sequences = [
        [rng.randrange(2) for _ in range(rng.randrange(1, 17))] for _ in range(20)
    ]
    sequences += [sequences[3], sequences[5][2:], [1] * 16, [0, 1] * 7]
    rows = [
        (n, position, symbol)
        for n, sequence in enumerate(sequences)
        for position, symbol in enumerate(sequence)
    ]
    suffixes = {(n, position): sequences[n][position:] for n, position, _ in rows}

    index = suffix_array.build_suffix_array(
        spark.createDataFrame(rows, "doc_id long, place int, symbol long"), 2
    )

    entries = index.entries.orderBy("rank").collect()
    ranked_suffixes = [suffixes[entry.doc_id, entry.place] for entry in entries]
    assert ranked_suffixes == sorted(ranked_suffixes) and set(
        map(tuple, ranked_suffixes)
    ) == set(map(tuple, suffixes.values()))
    assert [entry.lcp for entry in entries] == list(
        map(common_length, ranked_suffixes, [[], *ranked_suffixes])
    )
    assert {
        row[:2]: row.matched
        for row in suffix_array.longest_previous_factors(index).collect()
    } == {
        key: max(
            (
                common_length(suffix, suffixes[other_key])
                for other_key in suffixes
                if other_key < key
            ),
            default=0,
        )
        for key, suffix in suffixes.items()
    }


def test_removes_repeated_passages_unless_shorter_than_min_chars(spark):
    passage = generate_random_text(1, 60, per_line=20)
    unique_lines = [generate_random_text(n, 20) for n in range(2, 6)]
    texts = [
        f"{unique_lines[0]}\n{passage}\n}}",
        f"{unique_lines[1]}\n{passage}\n}}\n{unique_lines[2]}",
        f"}}\n{unique_lines[3]}",
        "\n".join(["short"] * 20),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        f"new start\n{LONG_TEXT}\nnew end",
    ]

    result = collect_by_doc_id(
        delete_repeated_lines(make_dirty_docs(documents(spark, texts)))
    )

    assert [result[n].text for n in range(len(result))] == brute_force_dedup(texts)
    assert [result[n].text for n in range(4)] == [
        texts[0],
        f"{unique_lines[1]}\n{unique_lines[2]}",
        unique_lines[3],
        "short",
    ]
    assert result[1][2:5] == (6, 4, [(1, 5)])
    assert result[4][1:5] == (None, 0, 0, [])
    assert result[len(texts) - 1].text == "new start\nnew end"
    assert {result[1].original[name] for name in CONFLICTING_COLUMN_NAMES} == {"clash"}

    min_chars_result = collect_by_doc_id(
        delete_repeated_lines(make_dirty_docs(documents(spark, texts)), min_chars=50)
    )
    assert [
        min_chars_result[n].text for n in range(len(min_chars_result))
    ] == brute_force_dedup(texts, 50)
    assert [min_chars_result[n].text for n in range(4)] == [
        texts[0],
        f"{unique_lines[1]}\n{unique_lines[2]}",
        texts[2],
        "short",
    ]


def test_keeps_first_occurrence_of_short_lines_and_preserves_paragraph_breaks(spark):
    texts = [f"title {n}\n\nlead {n}\nShare this\nend {n}" for n in range(300)] + [
        "a\nrare",
        "rare\nb",
    ]
    result = collect_by_doc_id(delete_repeated_lines(documents(spark, texts)))
    deduped_texts = [f"title {n}\n\nlead {n}\nend {n}" for n in range(1, 300)]
    assert [result[n].text for n in range(len(texts))] == [
        texts[0],
        *deduped_texts,
        "a\nrare",
        "b",
    ]


def test_handles_overlapping_repeats_with_few_distinct_lines(spark):
    rng = random.Random(2)
    texts = [
        "\n".join(rng.choices(["", "a", "bb", "cccc"], k=rng.randrange(1, 15)))
        for _ in range(40)
    ]
    result = collect_by_doc_id(
        delete_repeated_lines(documents(spark, texts), min_chars=9)
    )
    assert [result[n].text for n in range(len(texts))] == brute_force_dedup(texts, 9)


def test_deduplicates_passage_after_distinct_prefixes_without_broadcast_joins(
    spark, no_broadcasts
):
    texts = [
        f"title {n}\nlead {n}\nshared passage\n{ending}"
        for n in range(60)
        for ending in ("yes", "no")
    ]
    result = collect_by_doc_id(
        delete_repeated_lines(documents(spark, texts), min_chars=20, first_width=2)
    )
    assert [result[n].text for n in range(len(texts))] == brute_force_dedup(texts, 20)
    assert [result[n].text for n in (2, 3)] == [texts[2], "no"]


def test_empty_input_returns_no_rows(spark):
    assert delete_repeated_lines(documents(spark, [])).collect() == []
