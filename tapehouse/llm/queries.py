"""Queries that run the corpus operators with production settings on a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.llm.corpus import in_fold
from tapehouse.llm.hamming_search import find_nearest_codes, binarize_embedding
from tapehouse.llm.jaccard_join import jaccard_components
from tapehouse.llm.language_model import score_texts
from tapehouse.llm.licenses import train_license_model
from tapehouse.llm.line_dedup import delete_repeated_lines
from tapehouse.llm.mixing import DataMixture, mix_sources, build_ramp_schedules
from tapehouse.llm.packing import pack_batches
from tapehouse.llm.quality_classifier import QualityModel, train_quality_model
from tapehouse.llm.quality_rules import evaluate_quality_rules
from tapehouse.llm.sharding import (
    assign_shards,
    compute_document_metadata,
    link_documents_by_key,
)

SOURCE_WEIGHTS = (3, 1, 2)
QUALITY_TEST_FOLD = 0
LANGUAGE_TEST_FOLD = 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a classifier on ``labels.quality``, holding out the labels of the test fold."""
    train_labels = labels.filter(~in_fold(QUALITY_TEST_FOLD))
    return train_quality_model(
        docs, train_labels.select("doc_id", F.col("quality").alias("label"))
    )


def build_curriculum(docs: DataFrame) -> DataMixture:
    """Build a mixture 1.5 times the corpus size that ramps from a uniform mix towards the source weights."""
    return mix_sources(
        docs, build_ramp_schedules(docs, SOURCE_WEIGHTS), volume=1.5, max_epochs=2
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licence family and the paragraphs that declare it."""
    docs = read_table(spark, folder, "documents")
    return train_license_model(docs).scan(docs)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text without the runs of lines that appear earlier in the corpus."""
    return delete_repeated_lines(read_table(spark, folder, "documents")).drop(
        "original"
    )


def hamming_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 10 nearest neighbours, by Hamming distance, of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, folder, "embeddings")
    codes = embeddings.select(
        "vec_id", binarize_embedding(F.col("embedding")).alias("code")
    )
    return find_nearest_codes(codes.filter("vec_id % 100 = 0"), codes, k=10)


def length_bucket_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents as sequences into token-budget batches, bucketed by length to minimise padding."""
    return pack_batches(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted probability of good quality and whether its label was held out."""
    docs = read_table(spark, folder, "documents")
    scored = fit_quality_model(docs, read_table(spark, folder, "labels")).score(docs)
    return scored.select(
        "doc_id", in_fold(QUALITY_TEST_FOLD).alias("held_out"), "score", "predicted"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability under a hidden Markov model trained on 80% of the documents."""
    return score_texts(
        read_table(spark, folder, "documents"), trains=~in_fold(LANGUAGE_TEST_FOLD)
    )


def quality_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether they are typical of its language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = evaluate_quality_rules(read_table(spark, folder, "documents"))
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def curriculum_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the curriculum samples from each document, and their training positions."""
    return build_curriculum(read_table(spark, folder, "documents")).documents


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it is linked to."""
    return jaccard_components(read_table(spark, folder, "documents"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot across 40 size-balanced shards, co-locating identical texts."""
    metadata = compute_document_metadata(read_table(spark, folder, "documents"))
    assignments = assign_shards(
        metadata, link_documents_by_key(metadata, "digest"), shards=40
    )
    return assignments.join(metadata.select("doc_id", "text_crc32"), "doc_id").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
