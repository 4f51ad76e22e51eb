"""Tests for the corpus queries and pipeline, using production settings and the sample tables."""

import zlib

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tapehouse.llm import queries, queries_sql
from tapehouse.llm.__main__ import main
from tapehouse.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    make_dirty_docs,
    words,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.hamming_neighbours, queries_sql.HAMMING_NEIGHBOURS),
        (queries.jaccard_groups, queries_sql.JACCARD_GROUPS),
        (queries.quality_outliers, queries_sql.TEXT_STATISTICS),
    ],
    ids=["neighbours", "groups", "statistics"],
)
def test_exact_columns_match_reference_sql(spark, sample, query, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{sample}/{table}.parquet").create_view(table)
        expected = connection.sql(sql)
        assert_same_rows(
            query(spark, sample).select(expected.columns).collect(), expected.fetchall()
        )


def test_cli_predicts_held_out_labels(spark, sample, tmp_path):
    main(["quality_scores", "--tables", sample, "--output", f"{tmp_path}/scores"])
    labels_df = queries.read_table(spark, sample, "labels")
    rows = spark.read.parquet(f"{tmp_path}/scores").join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [row.predicted == row.quality for row in rows if row.held_out]
    assert sum(is_correct) > 0.97 * len(is_correct) > 50


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = generate_random_text(1, 60)
    original = generate_random_text(2, 200)
    duplicate_texts = [
        f"{generate_random_text(3, 60)}\n{passage}",
        f"{passage}\n{generate_random_text(4, 60)}",
        original,
        original,
        f"{original} more",
    ]
    labeled_texts = [
        (
            generate_random_text(n, 80).upper().replace(" ", "!! ")
            if n % 4 == 0
            else generate_random_text(n, 80)
        )
        for n in range(5, 105)
    ]
    texts = [*duplicate_texts, *labeled_texts, *EDGE_CASE_TEXTS]
    labels_df = spark.range(5, 105).selectExpr(
        "id AS doc_id", "int(id % 4 > 0) AS quality"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs = make_dirty_docs(documents(spark, texts))

    outputs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], str(tmp_path))))

    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    quality_filtered, line_deduped, doc_deduped = (
        {row.doc_id: row for row in output.collect()} for output in outputs[1:4]
    )
    assert [n for n in range(105) if n not in quality_filtered] == list(
        range(8, 105, 4)
    )
    assert quality_filtered.keys() - line_deduped.keys() == {3, None}
    assert (line_deduped[1].text, line_deduped[1].n_chars) == (
        generate_random_text(4, 60),
        len(generate_random_text(4, 60)),
    )
    assert line_deduped.keys() - doc_deduped.keys() == {4, texts.index("ONE")}
    mixed_rows = outputs[4].collect()
    assert all(row == doc_deduped[row.doc_id] for row in mixed_rows) and len(
        mixed_rows
    ) > len(doc_deduped)
    assert outputs[5].agg(F.sum("n_tokens")).first()[0] == sum(
        len(words(row.text)) for row in mixed_rows
    )


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
