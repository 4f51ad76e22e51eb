"""Pipeline from raw documents to training batches: filter, deduplicate, mix and pack.

Each stage takes the session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns. Null and empty texts, duplicate rows
and empty tables are handled as documented by each stage's operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.llm.corpus import WORD_PATTERN, deduplicate_by_id
from tapehouse.llm.jaccard_join import jaccard_components
from tapehouse.llm.line_dedup import delete_repeated_lines
from tapehouse.llm.mixing import apply_training_order
from tapehouse.llm.ordering import write_order_key
from tapehouse.llm.packing import pack_batches
from tapehouse.llm.queries import build_curriculum, fit_quality_model, read_table
from tapehouse.sources.scratch import create_scratch_folder, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table."""
    return fit_quality_model(docs, read_table(spark, sf_dir, "labels")).accepted(docs)


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated runs of lines, dropping any document that the removal leaves with no words."""
    is_modified = F.col("n_deleted") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("original.n_chars"))
    return (
        delete_repeated_lines(docs)
        .filter(~is_modified | F.col("text").rlike(WORD_PATTERN))
        .select(
            F.col("original")
            .withField("text", F.col("text"))
            .withField("n_chars", n_chars)
            .alias("row")
        )
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    docs = deduplicate_by_id(docs)
    duplicates = jaccard_components(docs).filter("doc_id != component_id")
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def mix_by_curriculum(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, each repeated as often as the curriculum samples it."""
    return apply_training_order(docs, build_curriculum(docs))


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents, including repeats, as sequences into token-budget batches in row order."""
    return pack_batches(docs, order=write_order_key(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_by_curriculum),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        output_path = f"{create_scratch_folder(spark)}/rows"
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
