"""Helpers shared by the corpus operators, including id deduplication and word tokenization."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.operators.bloom import bloom_prefilter
from tapehouse.operators.joins import fits_in_broadcast
from tapehouse.operators.skew import get_shuffle_partitions
from tapehouse.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A row of ids and counts is at least this many times smaller than a document row.
_NARROW_PARTITION_DIVISOR = 32


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return exactly one row per id.

    Rows with a null id are dropped, since no result could reference them. Among rows with the
    same id, one is chosen deterministically. Rows with unique ids are not shuffled unless the
    set of duplicate ids is too large to broadcast.
    """
    df = df.filter(F.col(key).isNotNull())
    duplicate_ids = df.groupBy(key).count().filter(F.col("count") > 1).select(key)
    if duplicate_ids.count() == 0:
        return df
    duplicate_ids = materialize_narrow(duplicate_ids)
    if not fits_in_broadcast(duplicate_ids):
        return _keep_first_per_id(df, key)
    unique_df, duplicates_df = (
        df.join(F.broadcast(duplicate_ids), df[key] == duplicate_ids[key], how)
        for how in ("anti", "semi")
    )
    return unique_df.union(_keep_first_per_id(duplicates_df, key))


def _keep_first_per_id(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per id. Spark also applies the limit map-side, so each task shuffles one row per id."""
    struct_df = df.select(F.struct("*").alias("row"))
    window = Window.partitionBy(F.col("row")[key]).orderBy(F.to_json("row"))
    return (
        struct_df.withColumn("place", F.row_number().over(window))
        .filter("place = 1")
        .select("row.*")
    )


def lookup_documents(docs: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Join ``docs`` to a small ``lookup_df`` on ``doc_id``, using a Bloom filter to minimize shuffled text."""
    return bloom_prefilter(docs, lookup_df.select("doc_id")).join(lookup_df, "doc_id")


def materialize_narrow(df: DataFrame) -> DataFrame:
    """Coalesce and materialize a DataFrame that has no text columns.

    The session's shuffle partition count is tuned for text and would produce many small files
    for narrow rows. The target partition count is reduced, but never below the number of cores.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return materialize(
        df.coalesce(
            max(num_cores, get_shuffle_partitions(df) // _NARROW_PARTITION_DIVISOR)
        )
    )


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows deterministically, using a hash of ``doc_id``."""
    sample_key = hash_to_unit_interval("doc_id", F.lit("sample"))
    # Prefilter so the final sort and limit stay small regardless of the number of upstream tasks.
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(sample_key < fraction).orderBy(sample_key, "doc_id").limit(max_rows)
    )


def hash_to_unit_interval(*cols: Column | str) -> Column:
    """Hash ``cols`` to a deterministic pseudorandom number in ``[0, 1)``."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)


def in_fold(fold: int, num_folds: int = 5) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def extract_words(text: Column) -> Column:
    """Tokenize ``text`` on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count() -> Column:
    """Count the words in the ``text`` column, returning 0 for null."""
    return F.size(extract_words(text_or_empty())).cast("long")


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once even if ``func`` references it per array element."""
    return F.transform(F.array(expr), lambda value: func(value))[0]
