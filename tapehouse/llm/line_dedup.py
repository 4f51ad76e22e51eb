"""Corpus-wide deduplication of repeated runs of lines.

Each document is encoded as a sequence of line ids. A suffix array over these sequences finds the
maximal runs that also occur earlier. Deduplicating runs instead of single lines removes a blank
line along with the duplicate passage that contains it, but keeps one that separates new paragraphs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.corpus import (
    WORD_PATTERN,
    bind_once,
    materialize_narrow,
    deduplicate_by_id,
)
from tapehouse.llm.suffix_array import build_suffix_array, longest_previous_factors
from tapehouse.operators.joins import join_lookup
from tapehouse.sources.scratch import materialize


def delete_repeated_lines(
    docs: DataFrame, min_chars: int = 0, first_width: int = 16
) -> DataFrame:
    """Delete every run of lines that contains a word and has an occurrence starting earlier.

    Earlier means in a document with a smaller id, or further up in the same one, so the first
    occurrence of every line is kept. Lines are split on line feeds and compared exactly. The result
    has ``doc_id``, the remaining ``text``, ``n_lines``, ``n_deleted``, the maximal ``deleted_runs``
    (zero-based line ranges from ``start`` to an exclusive ``end``), and the input row nested under
    ``original`` to avoid column name collisions. ``first_width`` is the number of lines compared
    by the initial suffix sort and does not affect the result. Runs shorter than ``min_chars``
    characters are kept, which can preserve short repeats such as closing braces in source code.

    A null text stays null and has no lines. A later duplicate of an entire text becomes empty
    unless it is blank or below ``min_chars``. Long texts are not truncated. Ids are handled as in
    ``deduplicate_by_id``, and empty input returns no rows.
    """
    docs = deduplicate_by_id(docs).select(
        F.col("doc_id").cast("long"), F.struct("*").alias("original")
    )
    lines = F.split("original.text", "\n")
    factors = longest_previous_factors(
        build_suffix_array(_find_repeated_lines(docs, lines), first_width)
    )
    runs = (
        factors.filter("matched > 0")
        .groupBy("doc_id", (F.col("place") + F.col("matched")).alias("end"))
        .agg(F.min("place").alias("start"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs"))
    )
    deduplicated = bind_once(
        lines,
        lambda doc_lines: _remove_line_runs(
            doc_lines, F.coalesce("runs", F.array()), min_chars
        ),
    )
    return docs.join(runs, "doc_id", "left").select(
        "doc_id", F.inline(F.array(deduplicated)), "original"
    )


def _find_repeated_lines(docs: DataFrame, lines: Column) -> DataFrame:
    """Return the index (``place``) and line id (``symbol``) of each line that occurs more than once.

    Unique lines are dropped because they cannot be part of a repeated run.
    """
    fingerprint_cols = ["hash", "check"]
    hashed_lines = materialize(
        docs.select("doc_id", F.posexplode(lines).alias("place", "line")).select(
            "doc_id",
            "place",
            F.xxhash64("line").alias("hash"),
            F.xxhash64(F.lit(1), "line").alias("check"),
        )
    )
    line_ids = materialize_narrow(
        hashed_lines.groupBy(fingerprint_cols)
        .count()
        .filter("count > 1")
        .sortWithinPartitions(fingerprint_cols)
        .select(*fingerprint_cols, F.monotonically_increasing_id().alias("symbol"))
    )
    return join_lookup(hashed_lines, line_ids, fingerprint_cols).drop(*fingerprint_cols)


def _remove_line_runs(lines: Column, runs: Column, min_chars: int) -> Column:
    """Return a struct with the remaining text, line counts and deleted runs.

    Both the starts and the ends of ``runs`` must be in ascending order.
    """

    def slice_lines(start: Column, end: Column) -> Column:
        return F.slice(lines, start + 1, F.greatest(end - start, F.lit(0)))

    def should_delete(run: Column) -> Column:
        run_text = F.concat_ws("", slice_lines(run.start, run.end))
        return bind_once(
            run_text,
            lambda text: text.rlike(WORD_PATTERN) & (F.length(text) >= min_chars),
        )

    def apply_deletions(deleted_runs: Column) -> Column:
        keep_starts = F.array_prepend(deleted_runs["end"], 0)
        keep_ends = F.array_append(deleted_runs["start"], n_lines)
        return bind_once(
            F.flatten(F.zip_with(keep_starts, keep_ends, slice_lines)),
            lambda remaining_lines: F.struct(
                F.array_join(remaining_lines, "\n").alias("text"),
                n_lines.alias("n_lines"),
                F.zeroifnull(n_lines - F.array_size(remaining_lines)).alias(
                    "n_deleted"
                ),
                deleted_runs.alias("deleted_runs"),
            ),
        )

    n_lines = F.zeroifnull(F.array_size(lines))
    return bind_once(F.filter(runs, should_delete), apply_deletions)
