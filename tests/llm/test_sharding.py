"""Tests that sharding co-locates linked documents while keeping shard sizes balanced."""

import random
import zlib
from collections import defaultdict
from itertools import combinations

from pyspark.sql import Row

from tapehouse.llm.sharding import (
    assign_shards,
    compute_document_metadata,
    link_documents_by_key,
    write_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_random_text,
    make_dirty_docs,
)


def get_shard_sizes(assignments: dict[int, Row]) -> list[int]:
    """Return each shard's size in bytes, after asserting that its slots are contiguous."""
    shards = defaultdict(list)
    for row in assignments.values():
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return [sum(row.size for row in rows) for rows in shards.values()]


def test_duplicates_are_colocated_unless_they_exceed_shard_capacity(spark):
    duplicate_texts = [
        generate_random_text(n, 10) for n in range(40) for _ in range(2 + n % 4)
    ]
    texts = [
        *duplicate_texts,
        *[generate_random_text(-2, 20)] * 300,
        *(generate_random_text(n, 5 + n % 30) for n in range(100, 600)),
    ]
    metadata_df = compute_document_metadata(documents(spark, texts))

    assignments = collect_by_doc_id(
        assign_shards(
            metadata_df, link_documents_by_key(metadata_df, "digest"), shards=6
        )
    )

    sizes = get_shard_sizes(assignments)
    shards_by_text = defaultdict(set)
    assert (
        len(assignments) == len(texts)
        and len(sizes) == 6
        and max(sizes) < 1.05 * min(sizes)
    )
    for doc_id, text in enumerate(texts):
        shards_by_text[text].add(assignments[doc_id].shard)
    assert len(shards_by_text[generate_random_text(-2, 20)]) > 1
    assert sum(len(shards_by_text[text]) == 1 for text in set(duplicate_texts)) >= 36


def test_shards_stay_balanced_when_every_document_is_linked(spark):
    rng = random.Random(0)
    nodes_df = spark.createDataFrame(
        [(n, rng.randrange(50, 150)) for n in range(600)], "doc_id long, size long"
    )
    edges = [
        pair
        for start in range(0, 600, 3)
        for pair in combinations(range(start, start + 3), 2)
    ]
    links_df = spark.createDataFrame(
        [*edges, *edges[:9], (1, 1), (2, None), (3, 999)], "doc_id long, neighbour long"
    )

    assignments = collect_by_doc_id(
        assign_shards(nodes_df, links_df, shards=4, slack=0.05)
    )

    sizes = get_shard_sizes(assignments)
    assert all(abs(size / (sum(sizes) / 4) - 1) <= 0.05 for size in sizes)
    assert sum(
        assignments[a].shard != assignments[b].shard for a, b in edges
    ) < 0.1 * len(edges)


def test_handles_dirty_rows_and_more_shards_than_documents(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, None, ""]
    docs = make_dirty_docs(documents(spark, texts))
    metadata_df = compute_document_metadata(docs)
    metadata = collect_by_doc_id(metadata_df)
    links_df = link_documents_by_key(metadata_df, "digest")
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        content = (text or "").encode()
        assert metadata[doc_id][1:3] == (16 + len(content), zlib.crc32(content))
    assert sorted(links_df.collect()) == [
        (doc_id, 0) for doc_id in (1, len(EDGE_CASE_TEXTS), len(EDGE_CASE_TEXTS) + 1)
    ]
    assignments_df = assign_shards(metadata_df, links_df, shards=40)
    assignments = collect_by_doc_id(assignments_df)
    assert assignments.keys() == metadata.keys() and all(
        0 <= row.shard < 40 for row in assignments.values()
    )
    assert sum(get_shard_sizes(assignments)) == sum(
        row.size for row in metadata.values()
    )

    write_shards(docs, assignments_df, f"{tmp_path}/shards")
    written = collect_by_doc_id(spark.read.parquet(f"{tmp_path}/shards"))
    assert {n: (row.shard, row.slot, row.text) for n, row in written.items()} == {
        n: (row.shard, row.slot, texts[n]) for n, row in assignments.items()
    }


def test_empty_input_returns_no_rows(spark):
    metadata_df = compute_document_metadata(documents(spark, []))
    assert (
        assign_shards(
            metadata_df, link_documents_by_key(metadata_df, "digest")
        ).collect()
        == []
    )
