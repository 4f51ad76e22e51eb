"""Determine which quarters of the filing index to load, and parse their index files."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions.dates import parse_date
from tapehouse.functions.evaluation import with_pushdown_barrier
from tapehouse.functions.identifiers import pad_cik
from tapehouse.operators.bloom import bloom_prefilter
from tapehouse.operators.dedupe import first_per_key
from tapehouse.operators.joins import join_lookup, with_size_statistics
from tapehouse.tables import FILING_INDEX

# Layout of the regulator's index: first available year, quarterly file path template, header
# line prefix, entry fields and accepted date formats.
FIRST_YEAR = 1994
INDEX_PATH = "%d/QTR%d/master.idx"
HEADER_PREFIX = "CIK|"
ENTRY_FIELDS = ("cik", "company_name", "form_type", "date_filed", "filename")
DATE_FORMATS = ("yyyy-MM-dd", "yyyyMMdd")
# Extended list of date formats, used when reparsing rejected lines.
RECOVERY_DATE_FORMATS = (
    *DATE_FORMATS,
    "yyyy/MM/dd",
    "MM/dd/yyyy",
    "yyyy-MM-dd HH:mm:ss",
)

# Form types of annual and quarterly reports, and the suffix that marks an amendment.
ANNUAL_FORM = "10-K"
QUARTERLY_FORM = "10-Q"
REPORT_FORMS = (ANNUAL_FORM, QUARTERLY_FORM)
AMENDMENT_SUFFIX = "/A"

PREAMBLE = "preamble"
WRONG_FIELD_COUNT = "wrong_field_count"
BAD_DATE = "bad_date"
ACCEPTED = "accepted"

ADDED = "added"
KNOWN = "known"
REJECTED = "rejected"


def filter_periodic_reports(index: DataFrame) -> DataFrame:
    """Filter to annual and quarterly reports, excluding amendments and other form variants."""
    return index.filter(F.col("form_type").isin(*REPORT_FORMS))


def pending_quarters(
    index: DataFrame, as_of: date, from_year: int = FIRST_YEAR
) -> DataFrame:
    """Return the quarters after the latest stored one, through ``as_of``, with their file paths."""
    period = F.struct("year", "quarter")
    latest_quarter = _stored_quarters(index).agg(F.max(period)).scalar()
    calendar = _calendar_quarters(index.sparkSession, as_of, from_year)
    return calendar.filter(F.coalesce(period > latest_quarter, F.lit(True)))


def quarters_to_repair(
    index: DataFrame, as_of: date, from_year: int = FIRST_YEAR
) -> DataFrame:
    """Return the missing quarters plus the latest stored one, which may be incomplete."""
    calendar = _calendar_quarters(index.sparkSession, as_of, from_year)
    complete_quarters = (
        calendar.join(_stored_quarters(index), ["year", "quarter"], "left_semi")
        .orderBy(F.desc("year"), F.desc("quarter"))
        .offset(1)
    )
    return calendar.join(complete_quarters, ["year", "quarter"], "left_anti")


def _stored_quarters(index: DataFrame) -> DataFrame:
    return index.select("year", "quarter").dropna().distinct()


def _calendar_quarters(spark: SparkSession, as_of: date, from_year: int) -> DataFrame:
    last_quarter_id = as_of.year * 4 + (as_of.month - 1) // 3
    return (
        spark.range(from_year * 4, last_quarter_id + 1, numPartitions=1)
        .selectExpr("int(id div 4) AS year", "int(id % 4 + 1) AS quarter")
        .withColumn("index_path", F.format_string(INDEX_PATH, "year", "quarter"))
    )


def classify_lines(
    lines: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Label each index file line with a parse status (``verdict``) and, if accepted, typed fields.

    Lines up to and including a file's first header are preamble, as is any file without a header.
    Fields are not quoted or trimmed, except that spaces around the date are ignored.
    """
    headers = (
        lines.filter(F.col("line").startswith(HEADER_PREFIX))
        .groupBy("file_path")
        .agg(F.min("line_no").alias("header_no"))
    )
    fields = {
        name: F.get("fields", position) for position, name in enumerate(ENTRY_FIELDS)
    }
    parse_status = (
        F.when(
            F.isnull("header_no") | (F.col("line_no") <= F.col("header_no")), PREAMBLE
        )
        .when(F.size("fields") != len(ENTRY_FIELDS), WRONG_FIELD_COUNT)
        .when(F.isnull("date_filed"), BAD_DATE)
        .otherwise(ACCEPTED)
    )
    return (
        join_lookup(lines, with_size_statistics(headers), ["file_path"], "left")
        .withColumn("fields", with_pushdown_barrier(F.split("line", r"\|")))
        .withColumn(
            "date_filed",
            with_pushdown_barrier(
                parse_date(F.trim(fields["date_filed"]), date_formats)
            ),
        )
        .select(
            "file_path",
            "line_no",
            "line",
            F.isnotnull("header_no").alias("has_header"),
            parse_status.alias("verdict"),
            pad_cik(fields["cik"]).alias("cik"),
            fields["company_name"].alias("company_name"),
            fields["form_type"].alias("form_type"),
            "date_filed",
            fields["filename"].alias("filename"),
            F.year("date_filed").alias("year"),
            F.quarter("date_filed").alias("quarter"),
        )
    )


def select_accepted_entries(classified: DataFrame) -> DataFrame:
    """Return the accepted entries, including duplicates, with their source file and line number."""
    accepted = classified.filter(F.col("verdict") == ACCEPTED)
    return accepted.select("file_path", "line_no", *FILING_INDEX.columns)


def is_rejected() -> Column:
    """Return whether a classified line comes after the header but is not a valid entry."""
    return F.col("verdict").isin(WRONG_FIELD_COUNT, BAD_DATE)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Return the rejected lines with their rejection reason."""
    rejected = classified.filter(is_rejected())
    return rejected.select(
        "file_path", "line_no", "line", F.col("verdict").alias("reason")
    )


def summarize_index_files(classified: DataFrame) -> DataFrame:
    """Return each file's line counts by parse status and the date of its oldest accepted entry."""
    parse_status = F.col("verdict")
    return classified.groupBy("file_path", "has_header").agg(
        F.count("*").alias("total_lines"),
        F.count_if(parse_status == PREAMBLE).alias("preamble_lines"),
        F.count_if(parse_status == WRONG_FIELD_COUNT).alias("wrong_field_count"),
        F.count_if(parse_status == BAD_DATE).alias("bad_date"),
        F.count_if(parse_status == ACCEPTED).alias("accepted"),
        F.min(F.when(parse_status == ACCEPTED, F.col("date_filed"))).alias(
            "oldest_entry"
        ),
    )


def find_new_entries(classified: DataFrame, index: DataFrame) -> DataFrame:
    """Return accepted entries not in ``index``, deduplicated by keeping the minimum company name."""
    return (
        select_accepted_entries(classified)
        .groupBy(*FILING_INDEX.key)
        .agg(F.min("company_name").alias("company_name"))
        .join(index, list(FILING_INDEX.key), "left_anti")
        .transform(as_index_rows)
    )


def as_index_rows(entries: DataFrame) -> DataFrame:
    """Convert entries to the index table's schema, deriving year and quarter from ``date_filed``."""
    period_columns = {"year": F.year("date_filed"), "quarter": F.quarter("date_filed")}
    return entries.withColumns(period_columns).select(FILING_INDEX.columns)


def reparse_rejected_lines(
    rejected: DataFrame, date_formats: Sequence[str] = RECOVERY_DATE_FORMATS
) -> DataFrame:
    """Reparse rejected lines, returning their entry fields or the ``reason`` they still fail.

    Only the company name can contain the delimiter, so the other fields are indexed from the
    start or end of the line.
    """
    num_extra_fields = F.size("fields") - len(ENTRY_FIELDS)
    form_type, raw_date, filename = (
        F.try_element_at("fields", F.lit(position)) for position in (-3, -2, -1)
    )
    company_name = F.array_join(F.slice("fields", 2, num_extra_fields + 1), "|")
    entry_fields = zip(
        ENTRY_FIELDS,
        [pad_cik(F.get("fields", 0)), company_name, form_type, F.col("day"), filename],
    )
    return (
        rejected.withColumn("fields", with_pushdown_barrier(F.split("line", r"\|")))
        .withColumn(
            "day", with_pushdown_barrier(parse_date(F.trim(raw_date), date_formats))
        )
        .withColumn(
            "reason",
            F.when(num_extra_fields < 0, WRONG_FIELD_COUNT).when(
                F.isnull("day"), BAD_DATE
            ),
        )
        .withColumns(
            {field: F.when(F.isnull("reason"), value) for field, value in entry_fields}
        )
        .select("file_path", "line_no", "line", "reason", *ENTRY_FIELDS)
    )


def with_recovery_outcome(
    reparsed: DataFrame, existing_entries: DataFrame
) -> DataFrame:
    """Add an ``outcome`` to each reparsed line. Only one line per new entry is marked ``ADDED``."""
    entry_key = list(FILING_INDEX.key)
    line_key = ["file_path", "line_no"]
    recovered = reparsed.filter(F.isnull("reason"))
    new_entries = first_per_key(recovered, entry_key, ["company_name", *line_key]).join(
        bloom_prefilter(
            existing_entries.select(entry_key), recovered.select(entry_key)
        ).distinct(),
        entry_key,
        "left_anti",
    )
    default_outcome = F.when(F.isnull("reason"), KNOWN).otherwise(REJECTED)
    return reparsed.join(
        new_entries.select(*line_key, F.lit(ADDED).alias("outcome")), line_key, "left"
    ).withColumn("outcome", F.coalesce("outcome", default_outcome))
