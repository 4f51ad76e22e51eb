"""Text changes between each report and the same filer's previous report of that form type.

Each text is reduced to a bag of words in the task that reads it, so raw text is never shuffled.
Reports are ordered using only their keys, in evenly sized ranges, so a filer with many reports is
distributed across tasks instead of causing skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.evaluation import with_pushdown_barrier
from tapehouse.operators.dedupe import first_per_key
from tapehouse.operators.filing_index import filter_periodic_reports
from tapehouse.operators.filing_text import BODY_END, BODY_START
from tapehouse.operators.ranking import with_rank
from tapehouse.sources.scratch import materialize
from tapehouse.tables import FILINGS

_WORD_PATTERN = r"\p{L}+"


def compute_text_changes(filings: DataFrame) -> DataFrame:
    """Compare each report with the filer's previous report of the same form type, if there is one.

    ``words_added`` and ``words_removed`` count distinct words, and ``similarity`` is the cosine
    similarity of the word counts. Reports with no date or no words in their body are skipped. A
    filing stored under several tickers is deduplicated by keeping the first ticker in sort order.
    """
    key_cols = list(FILINGS.key)
    group_cols = ["cik", "form_type"]
    word_counts = materialize(
        filter_periodic_reports(filings)
        .dropna(subset="filing_date")
        .withColumn("words", with_pushdown_barrier(F.sort_array(_tokenize_body())))
        .filter(F.size("words") > 0)
        .transform(_with_word_counts)
        .select(*key_cols, *group_cols, "filing_date", "bag")
    )
    reports = first_per_key(word_counts.drop("bag"), ["cik", "accession"], ["ticker"])
    ranked = materialize(with_rank(reports, group_cols, ["filing_date", "accession"]))
    prev_reports = ranked.selectExpr(
        *group_cols,
        "rank + 1 AS rank",
        *(f"{name} AS prev_{name}" for name in key_cols),
    )
    bags = word_counts.select(*key_cols, "bag").hint("merge")
    prev_bags = bags.toDF(*(f"prev_{name}" for name in bags.columns))

    def array_sum(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)

    def l2_norm(bag_col: str) -> Column:
        return F.sqrt(
            array_sum(F.transform(F.map_values(bag_col), lambda count: count * count))
        )

    count_products = F.array_compact(
        F.map_values(F.map_zip_with("bag", "prev_bag", lambda _, new, old: new * old))
    )
    return (
        ranked.join(prev_reports, [*group_cols, "rank"])
        .join(bags, key_cols)
        .join(prev_bags, [f"prev_{name}" for name in key_cols])
        .withColumn("shared", count_products)
        .select(
            "cik",
            "accession",
            "form_type",
            "filing_date",
            "prev_accession",
            array_sum(F.map_values("bag")).alias("word_count"),
            (F.size("bag") - F.size("shared")).cast("long").alias("words_added"),
            (F.size("prev_bag") - F.size("shared")).cast("long").alias("words_removed"),
            (array_sum(F.col("shared")) / l2_norm("bag") / l2_norm("prev_bag")).alias(
                "similarity"
            ),
        )
    )


def _tokenize_body() -> Column:
    """Extract the lowercase alphabetic tokens between the first opening tag and the next closing tag."""
    after_start_tag = F.get(F.split("content", BODY_START, 2), 1)
    body = F.when(
        after_start_tag.contains(BODY_END),
        F.substring_index(after_start_tag, BODY_END, 1),
    )
    return F.transform(
        F.regexp_extract_all(body, F.lit(_WORD_PATTERN), 0), lambda word: F.lower(word)
    )


def _with_word_counts(reports: DataFrame) -> DataFrame:
    """Add ``bag``, a word-to-count map built by run-length encoding the sorted ``words`` array."""
    words = F.col("words")
    ends = F.filter(
        F.sequence(F.lit(1), F.size(words)),
        lambda n: ~words[n - 1].eqNullSafe(F.get(words, n)),
    )
    starts = F.slice(F.array_prepend("ends", 0), 1, F.size("ends"))
    runs = F.zip_with(
        starts,
        "ends",
        lambda start, end: F.struct(words[start], (end - start).cast("long")),
    )
    return reports.withColumn("ends", with_pushdown_barrier(ends)).withColumn(
        "bag", F.map_from_entries(runs)
    )
