"""Filer analytics from the filing index: filing cadence, name history, amendments and volume.

The index can be heavily skewed towards a single filer, so rows are always aggregated to one per
day before a window function runs over a filer's history.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.functions.dates import reporting_periods
from tapehouse.functions.identifiers import extract_accession_number
from tapehouse.functions.windows import filer_window, so_far
from tapehouse.operators.dedupe import top_per_key
from tapehouse.operators.filing_index import (
    AMENDMENT_SUFFIX,
    ANNUAL_FORM,
    REPORT_FORMS,
    filter_periodic_reports,
)
from tapehouse.operators.joins import join_lookup

# One and a half quarters. A longer gap between filings means the filer skipped a report.
LONG_INTERVAL_DAYS = 135
TOP_FILERS = 10

# With 2 ** 14 registers, the typical relative error is 0.8% and practically never reaches 5%.
_HLL_LG_CONFIG_K = 14


def filing_cadence(
    index: DataFrame, long_interval_days: int = LONG_INTERVAL_DAYS
) -> DataFrame:
    """Compute gap, same-day filing and freshness metrics for each filer's periodic reports.

    Freshness is relative to the latest index entry, so a delayed load does not mark filers overdue.
    """
    max_date_filed = index.agg(F.max("date_filed")).scalar()
    interval_days = F.datediff("date_filed", F.lag("date_filed").over(filer_window()))
    return (
        filter_periodic_reports(index)
        .groupBy("cik", "date_filed")
        .agg(
            F.count("*").alias("reports"),
            F.count_if(F.col("form_type") == ANNUAL_FORM).alias("annual"),
        )
        .withColumn("interval", interval_days)
        .groupBy("cik")
        .agg(
            F.sum("annual").alias("num_annual"),
            (F.sum("reports") - F.sum("annual")).alias("num_quarterly"),
            F.min("date_filed").alias("first_filed"),
            F.max("date_filed").alias("last_filed"),
            (F.sum("reports") - F.count("*")).alias("num_same_day"),
            F.max("interval").alias("longest_interval_days"),
            F.count_if(F.col("interval") > long_interval_days).alias(
                "num_long_intervals"
            ),
        )
        .withColumn(
            "is_overdue", F.datediff(max_date_filed, "last_filed") > long_interval_days
        )
    )


def amendment_links(index: DataFrame) -> DataFrame:
    """Link each amendment to the filer's latest original of that form filed on or before its date."""
    amended_forms = [form + AMENDMENT_SUFFIX for form in REPORT_FORMS]
    is_amendment = F.col("form_type").isin(amended_forms)
    reports = index.filter(
        F.col("form_type").isin(*REPORT_FORMS, *amended_forms)
    ).withColumn("form", F.substring_index("form_type", AMENDMENT_SUFFIX, 1))

    daily_key = ["cik", "form", "date_filed"]
    cumulative_window = so_far(Window.partitionBy("cik", "form").orderBy("date_filed"))
    original_date = F.when(F.isnotnull("original"), F.col("date_filed"))
    originals = (
        reports.groupBy(daily_key)
        .agg(
            F.max(F.when(~is_amendment, F.col("filename"))).alias("original"),
            F.some(is_amendment).alias("amended"),
        )
        .withColumns(
            {
                "original_filename": F.last("original", ignorenulls=True).over(
                    cumulative_window
                ),
                "original_date": F.max(original_date).over(cumulative_window),
            }
        )
        .filter("amended")
    )
    return (
        join_lookup(reports.filter(is_amendment), originals, daily_key)
        .select(
            "cik",
            "form_type",
            "date_filed",
            "filename",
            "original_filename",
            "original_date",
        )
        .withColumn("lag_days", F.datediff("date_filed", "original_date"))
    )


def build_name_history(index: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of filer names, ignoring case and leading or trailing spaces."""
    window = filer_window()
    return (
        index.select("cik", "date_filed", F.upper(F.trim("company_name")).alias("name"))
        .filter(F.col("name") != "")
        .groupBy("cik", "date_filed")
        .agg(F.min("name").alias("company_name"))
        .withColumn("previous", F.lag("company_name").over(window))
        .filter(~F.col("company_name").eqNullSafe(F.col("previous")))
        .select(
            "cik",
            F.col("date_filed").alias("valid_from"),
            F.lead("date_filed").over(window).alias("valid_to"),
            "company_name",
        )
    )


def top_filers(index: DataFrame, limit: int = TOP_FILERS) -> DataFrame:
    """Return each year's top filers by entry count, with their share and most frequent form."""
    index_with_year = index.withColumn("year", F.year("date_filed"))
    top_form = F.min(F.struct(-F.col("count"), "form_type"))["form_type"]
    filer_counts = (
        index_with_year.groupBy("year", "cik", "form_type")
        .count()
        .groupBy("cik", "year")
        .agg(F.sum("count").alias("filings"), top_form.alias("top_form"))
    )
    yearly_totals = index_with_year.groupBy("year").agg(F.count("*").alias("total"))
    return (
        top_per_key(
            filer_counts, ["year"], [F.desc("filings"), "cik"], limit, "filer_rank"
        )
        .join(yearly_totals, "year")
        .withColumn("share", F.col("filings") / F.col("total"))
        .select("year", "filer_rank", "cik", "filings", "share", "top_form")
    )


def build_quarter_sketches(index: DataFrame) -> DataFrame:
    """Compute each quarter's entry count and HyperLogLog sketches of its filers and filings."""
    return index.groupBy(
        F.year("date_filed").alias("year"), F.quarter("date_filed").alias("quarter")
    ).agg(
        F.count("*").alias("index_rows"),
        F.hll_sketch_agg("cik", _HLL_LG_CONFIG_K).alias("filers"),
        F.hll_sketch_agg(
            F.nullif(extract_accession_number("filename"), F.lit("")), _HLL_LG_CONFIG_K
        ).alias("filings"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct filers and filings per quarter, per year and overall.

    Uses only the output of ``build_quarter_sketches``.
    """
    return (
        sketches.withColumn("period", F.explode(reporting_periods("year", "quarter")))
        .groupBy("period")
        .agg(
            F.sum("index_rows").alias("index_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("filers", True)).alias(
                "approx_filers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("filings", True)).alias(
                "approx_filings"
            ),
        )
    )
