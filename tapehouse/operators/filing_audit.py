"""Reconcile stored filings against the filing index and the company map.

Filing content is reduced to a few summary columns during the scan and is never shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.dates import reporting_periods
from tapehouse.functions.identifiers import extract_accession_number
from tapehouse.operators.filing_index import filter_periodic_reports
from tapehouse.operators.filing_queue import REPORT_DAY_KEY
from tapehouse.operators.filing_text import content_state
from tapehouse.operators.joins import join_lookup
from tapehouse.tables import FILINGS


def audit_filings(
    filings: DataFrame, index: DataFrame, companies: DataFrame
) -> DataFrame:
    """Report each stored filing's content state and whether it is in the index and company map."""
    content_stats = filings.select(
        "ticker",
        "cik",
        "accession",
        F.coalesce(F.length("content"), F.lit(0)).cast("bigint").alias("content_chars"),
        content_state().alias("content_state"),
    )
    company_keys = _mapped_tickers(companies).withColumn("in_company_map", F.lit(True))
    index_keys = (
        index.select("cik", extract_accession_number("filename").alias("accession"))
        .distinct()
        .withColumn("in_index", F.lit(True))
    )
    return (
        join_lookup(content_stats, company_keys, ["ticker", "cik"], "left")
        .join(index_keys, ["cik", "accession"], "left")
        .select(
            *FILINGS.key, "content_chars", "content_state", "in_index", "in_company_map"
        )
        .fillna(False)
    )


def repeated_accessions(filings: DataFrame) -> DataFrame:
    """Find filings stored under multiple tickers. ``num_texts`` > 1 means that the copies differ.

    Content is compared by SHA-256 digest. Only the tickers are collected into an array, because
    the output lists them.
    """
    return (
        filings.select(
            "accession", "ticker", "cik", F.sha2("content", 256).alias("digest")
        )
        .groupBy("accession")
        .agg(
            F.count("*").alias("copies"),
            F.sort_array(F.collect_list("ticker")).alias("tickers"),
            F.count_distinct("cik").alias("num_ciks"),
            F.count_distinct("digest").alias("num_texts"),
        )
        .filter(F.col("copies") > 1)
    )


def find_masked_filings(
    index: DataFrame, companies: DataFrame, filings: DataFrame
) -> DataFrame:
    """Find missing reports the queue skips because a stored filing shares their ticker, form and date."""
    stored_report_keys = filings.groupBy(
        "ticker", "form_type", F.col("filing_date").alias("date_filed")
    ).agg(F.min("accession").alias("hidden_by"))
    return (
        _expected_documents(index, companies)
        .join(filings.select(*FILINGS.key), list(FILINGS.key), "left_anti")
        .join(stored_report_keys, list(REPORT_DAY_KEY))
        .select(
            "ticker",
            "cik",
            "form_type",
            "date_filed",
            "filename",
            "accession",
            "hidden_by",
        )
    )


def summarize_download_backlog(
    index: DataFrame, companies: DataFrame, filings: DataFrame
) -> DataFrame:
    """Count expected, stored and missing documents by form, per quarter, per year and overall."""
    stored_keys = filings.select(*FILINGS.key, F.lit(True).alias("is_stored"))
    quarterly_counts = (
        _expected_documents(index, companies)
        .join(stored_keys, list(FILINGS.key), "left")
        .groupBy(
            "form_type",
            F.year("date_filed").alias("year"),
            F.quarter("date_filed").alias("quarter"),
        )
        .agg(F.count("*").alias("expected"), F.count("is_stored").alias("stored"))
    )
    num_expected = F.sum("expected")
    num_stored = F.sum("stored")
    return (
        quarterly_counts.withColumn(
            "period", F.explode(reporting_periods("year", "quarter"))
        )
        .groupBy("period", "form_type")
        .agg(
            num_expected.alias("expected_docs"),
            num_stored.alias("stored_docs"),
            (num_expected - num_stored).alias("missing_docs"),
            (num_stored / num_expected).alias("stored_share"),
        )
    )


def _mapped_tickers(companies: DataFrame) -> DataFrame:
    return companies.select("ticker", "cik").dropna().distinct()


def _expected_documents(index: DataFrame, companies: DataFrame) -> DataFrame:
    reports = filter_periodic_reports(index).select(
        "cik", "form_type", "date_filed", "filename"
    )
    mapped_reports = join_lookup(reports, _mapped_tickers(companies), ["cik"])
    return mapped_reports.withColumn("accession", extract_accession_number("filename"))
