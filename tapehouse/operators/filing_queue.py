"""Build the download queue from the filing index and select which downloads to store.

Documents are by far the largest values in the warehouse, so the required filings are determined
from keys first. Content is then read once, and only the required documents are shuffled, once.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.dates import timestamp_literal
from tapehouse.functions.identifiers import extract_accession_number, document_url
from tapehouse.operators.bloom import bloom_prefilter
from tapehouse.operators.dedupe import first_per_key
from tapehouse.operators.filing_index import filter_periodic_reports
from tapehouse.operators.joins import join_lookup, with_size_statistics
from tapehouse.operators.skew import apply_with_skew_handling
from tapehouse.sources.scratch import materialize
from tapehouse.tables import FILING_QUEUE, FILINGS

# Join key the queue uses to check whether a report is already stored.
REPORT_DAY_KEY = ("ticker", "form_type", "date_filed")

MIN_HTTP_ERROR_STATUS = 400


def download_succeeded() -> Column:
    """Return whether an attempt has a non-error status and non-empty content (whitespace counts)."""
    return (F.col("http_status") < MIN_HTTP_ERROR_STATUS) & (F.col("content") != "")


def build_download_queue(
    index: DataFrame, companies: DataFrame, filings: DataFrame
) -> DataFrame:
    """Return the reports of mapped companies that are not yet stored, one row per report and ticker.

    A report counts as stored once its ticker has any filing with the same form type and date.
    ``filing_audit.find_masked_filings`` finds the reports that this rule skips.
    """
    stored_report_keys = (
        filings.select("ticker", "form_type", "filing_date")
        .toDF(*REPORT_DAY_KEY)
        .distinct()
    )
    return (
        join_lookup(
            filter_periodic_reports(index), companies.select("cik", "ticker"), ["cik"]
        )
        .join(
            with_size_statistics(stored_report_keys), list(REPORT_DAY_KEY), "left_anti"
        )
        .withColumn("full_url", document_url("filename"))
        .select(FILING_QUEUE.columns)
    )


def queue_to_filings(queue: DataFrame) -> DataFrame:
    """Map queue rows to filings table columns, dropping null tickers, which cannot be stored."""
    return queue.dropna(subset="ticker").select(
        "ticker",
        "cik",
        extract_accession_number("filename").alias("accession"),
        "form_type",
        F.col("date_filed").alias("filing_date"),
        "filename",
    )


def build_new_filings(
    queue: DataFrame, attempts: DataFrame, filings: DataFrame, run_time: datetime
) -> DataFrame:
    """Join the queued reports missing from ``filings`` to their latest successful download.

    Reports without a successful download are omitted and therefore stay queued.
    """
    dedupe_order = ["cik", "form_type", "filing_date", "filename"]
    candidates = first_per_key(
        queue_to_filings(queue), ["ticker", "filename"], dedupe_order
    )
    pending = materialize(candidates.join(filings, list(FILINGS.key), "left_anti"))

    def prefilter_downloads(df: DataFrame) -> DataFrame:
        return bloom_prefilter(df, pending.select("filename")).filter(
            download_succeeded()
        )

    def get_latest_downloads(df: DataFrame) -> DataFrame:
        return first_per_key(
            df, ["accession", "filename"], [F.desc("fetched_at"), "content"]
        )

    # Deduplicate hot keys (files fetched many times) map-side, before the shuffle.
    downloads = apply_with_skew_handling(
        attempts.withColumn("accession", extract_accession_number("filename")),
        ["filename"],
        ordinary=prefilter_downloads,
        hot=lambda df: get_latest_downloads(prefilter_downloads(df)),
    )
    documents = get_latest_downloads(
        downloads.repartition("accession")
    ).withColumnRenamed("filename", "fetched")
    # The join and both deduplications reuse the partitioning by accession. An equality on filename
    # would become a second join key and make Spark reshuffle the content, so use between instead.
    is_same_file = F.col("fetched").between(F.col("filename"), F.col("filename"))
    matched = pending.join(documents.hint("merge"), "accession").filter(is_same_file)
    return (
        first_per_key(matched, FILINGS.key, dedupe_order)
        .withColumn("downloaded_at", timestamp_literal(run_time))
        .select(FILINGS.columns)
    )


def join_texts(reports: DataFrame, documents: DataFrame) -> DataFrame:
    """Sort-merge join on filename, so documents are never broadcast even if small when compressed."""
    return reports.join(documents.hint("merge"), "filename")


def build_retry_list(attempts: DataFrame) -> DataFrame:
    """Return the documents with no successful download, along with the latest failure reason.

    Rows with the same filename and timestamp count as one attempt, whose highest HTTP status
    determines the reason.
    """
    latest_status = F.max_by("status", "fetched_at")
    reason = (
        F.when(latest_status >= MIN_HTTP_ERROR_STATUS, "http_error")
        .when(latest_status.isNotNull(), "empty")
        .otherwise("no_response")
    )
    return (
        summarize_attempts(attempts)
        .groupBy("filename")
        .agg(
            F.some("succeeded").alias("fetched"),
            F.count("*").alias("attempts"),
            F.min("fetched_at").alias("first_attempt"),
            F.max("fetched_at").alias("last_attempt"),
            reason.alias("reason"),
        )
        .filter(~F.col("fetched"))
        .drop("fetched")
    )


def summarize_attempts(attempts: DataFrame) -> DataFrame:
    """Return, per filename and timestamp, whether any row succeeded and the highest HTTP status."""
    return attempts.groupBy("filename", "fetched_at").agg(
        (F.count_if(download_succeeded()) > 0).alias("succeeded"),
        F.max("http_status").alias("status"),
    )
