"""Quality filtering by outlier detection within each language and source.

Per-document text statistics are converted to a feature vector of transformed ratios. A document
is rejected when its vector is far from the robust centre of its peer group. The implementation
uses only DataFrame functions, and the texts are read once and never shuffled.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.evaluation import with_pushdown_barrier
from tapehouse.llm.corpus import (
    WORD_PATTERN,
    bind_once,
    deduplicate_by_id,
    text_or_empty,
    extract_words,
)
from tapehouse.llm.robust import chi_square_quantile, fit_mcd, with_mahalanobis_distance
from tapehouse.operators.joins import join_lookup
from tapehouse.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
_REPEAT_WINDOW_WORDS = 3

# Maps each feature expression to its minimum standard deviation; smaller differences are noise.
# The arcsine square root transform stabilises the variance of proportions near 0 and 1.
_FEATURE_STD_FLOORS = {
    "ln(word_chars / n_words)": 0.05,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.06,
    "asin(sqrt(n_dup_lines / n_lines))": 0.2,
    "asin(sqrt(n_repeat_words / n_words))": 0.2,
}


def evaluate_quality_rules(
    docs: DataFrame,
    coverage: float = 0.999999,
    support_fraction: float = 0.6,
    min_peers: int = 30,
) -> DataFrame:
    """Return ``compute_text_statistics`` plus a robust Mahalanobis ``distance`` and a ``kept`` flag.

    Documents that fail the base rules are rejected, get a null distance and are excluded from the
    fit. The rest are kept if they fall within the ``coverage`` probability region of a normal
    distribution fitted to the most concentrated ``support_fraction`` of their peer group. The peer
    group is the documents with the same language and source. If it has fewer than ``min_peers``
    documents, it falls back to the same language, and then to the whole corpus.

    A null language or source is treated as a distinct value. Null and empty texts have no words and
    fail the base rules. Identical texts in the same peer group get the same result. Ids are handled
    as in ``deduplicate_by_id``, other columns are ignored, and empty input returns no rows.
    """
    stats = materialize(
        compute_text_statistics(
            deduplicate_by_id(docs.select("doc_id", "lang", "source", "text"))
        )
    )
    passed = stats.filter("NOT base_failed").withColumn(
        "x", F.array(*map(F.expr, _FEATURE_STD_FLOORS))
    )
    points = passed.select(F.explode(_peer_group_keys()).alias("pool"), "x")
    estimates = fit_mcd(points, list(_FEATURE_STD_FLOORS.values()), support_fraction)

    group_key = _peer_group_keys()[0].alias("group")
    eligible_pools = (
        points.groupBy("pool")
        .count()
        .filter(f"count >= {min_peers} OR pool.breadth = 2")
    )
    group_estimates = materialize(
        join_lookup(
            passed.select("lang", "source")
            .distinct()
            .select(group_key, F.explode(_peer_group_keys()).alias("pool")),
            materialize(estimates.join(eligible_pools, "pool", "left_semi")),
            ["pool"],
        )
        .groupBy("group")
        .agg(
            *(
                F.min_by(name, "pool.breadth").alias(name)
                for name in ("centre", "factor")
            )
        )
    )
    scored = with_mahalanobis_distance(
        join_lookup(passed.select("*", group_key), group_estimates, ["group"]),
        len(_FEATURE_STD_FLOORS),
    )
    is_inlier = F.col("squared_distance") <= chi_square_quantile(
        coverage, len(_FEATURE_STD_FLOORS)
    )
    return scored.select(
        *stats.columns,
        is_inlier.alias("kept"),
        F.sqrt("squared_distance").alias("distance"),
    ).unionByName(
        stats.filter("base_failed").withColumn("kept", F.lit(False)),
        allowMissingColumns=True,
    )


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Compute counts over each full text and flag short or repetitive texts as ``base_failed``.

    ``word_chars`` counts code points in words, ``n_lines`` the lines containing a word,
    ``n_dup_lines`` those lines that duplicate an earlier one, and ``n_repeat_words`` the words in
    trigrams that occur more than once.
    """
    text = text_or_empty()
    words = F.col("words")
    lines = F.col("lines")

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.when(
            F.size(words) > _REPEAT_WINDOW_WORDS, _count_repeated_words(words)
        ).otherwise(0),
    }
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (
        docs.select(
            "doc_id",
            "lang",
            "source",
            "text",
            with_pushdown_barrier(extract_words(text)).alias("words"),
        )
        .withColumn(
            "lines",
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        .select(
            "doc_id",
            "lang",
            "source",
            *(count.cast("long").alias(name) for name, count in counts.items()),
        )
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive)
    )


def _peer_group_keys() -> Column:
    """Return a document's peer groups, from narrowest to broadest, as null-safe struct keys."""
    lang, source, wildcard = (
        value.cast("string") for value in (F.col("lang"), F.col("source"), F.lit(None))
    )
    pools = [(lang, source), (lang, wildcard), (wildcard, wildcard)]
    return F.array(
        *(
            F.struct(
                F.lit(breadth).alias("breadth"),
                pool_lang.alias("lang"),
                pool_source.alias("source"),
            )
            for breadth, (pool_lang, pool_source) in enumerate(pools)
        )
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Sorting integers is much cheaper than sorting strings, so each n-gram is first packed into a
    long, with its hash in the high bits and its position in the low bits. Only n-grams with
    matching hashes are compared as text.
    """
    num_ngrams = F.size(words) - _REPEAT_WINDOW_WORDS + 1
    position_mask = (1 << 31) - 1

    def ngram_at(start: Column) -> Column:
        return F.slice(words, start, _REPEAT_WINDOW_WORDS)

    def unpack_position(packed: Column) -> Column:
        return packed.bitwiseAND(position_mask).cast("int")

    packed_ngrams = F.transform(
        F.sequence(F.lit(1), num_ngrams),
        lambda start: F.shiftleft(F.xxhash64(ngram_at(start)), 31).bitwiseOR(start),
    )
    candidates = F.transform(
        _filter_duplicate_items(packed_ngrams, lambda packed: F.shiftright(packed, 31)),
        lambda packed: F.struct(
            F.concat_ws(" ", ngram_at(unpack_position(packed))).alias("text"),
            unpack_position(packed).alias("at"),
        ),
    )
    covered_positions = F.transform(
        _filter_duplicate_items(candidates, lambda candidate: candidate["text"]),
        lambda duplicate: F.array(
            *(duplicate["at"] + offset for offset in range(_REPEAT_WINDOW_WORDS))
        ),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _filter_duplicate_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` is not unique. Sorting the items must make equal keys adjacent."""

    def has_adjacent_duplicate(sorted_items: Column, item: Column, i: Column) -> Column:
        return (key(item) == key(F.get(sorted_items, i - 1))) | (
            key(item) == key(F.get(sorted_items, i + 1))
        )

    return bind_once(
        F.sort_array(items),
        lambda sorted_items: F.filter(
            sorted_items, partial(has_adjacent_duplicate, sorted_items)
        ),
    )
