"""Queries on the download queue and the stored filings."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse import Landing, Warehouse
from tapehouse.operators import filing_audit, filing_text
from tapehouse.operators.filing_queue import build_retry_list
from tapehouse.plans import filings, models, runs
from tapehouse.queries import AS_OF, RUN_TIME
from tapehouse.research.wording import compute_text_changes
from tapehouse.tables import COMPANIES, FILING_INDEX, FILINGS

_QUEUE_INPUTS = (FILING_INDEX, COMPANIES, FILINGS)


def filing_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the queue of reports pending download."""
    return models.build_queue(Warehouse(spark, data_dir).sandbox(*_QUEUE_INPUTS))


def filing_queue_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the download queue for an initial load, when the filing table does not exist yet."""
    return models.build_queue(
        Warehouse(spark, data_dir).sandbox(FILING_INDEX, COMPANIES)
    )


def filing_ingest(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the full filing table after ingesting the queued reports that have been downloaded."""
    warehouse = Warehouse(spark, data_dir).sandbox(*_QUEUE_INPUTS)
    models.build_queue(warehouse)
    filings.ingest_filings(
        warehouse, Landing(spark, data_dir).filing_bodies(), run_time
    )
    return warehouse.read(FILINGS)


def filing_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Return the filings inserted by the end-to-end filing pipeline, with their content lengths."""
    warehouse = Warehouse(spark, data_dir).sandbox(FILING_INDEX, FILINGS)
    load_result = runs.refresh_filings(
        warehouse, Landing(spark, data_dir), as_of, run_time
    )
    with_length_df = load_result.added.withColumn(
        "content_chars", F.length("content").cast("bigint")
    )
    return with_length_df.drop("content", "downloaded_at")


def fetch_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents for which every download attempt failed."""
    return build_retry_list(Landing(spark, data_dir).filing_bodies())


def hidden_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return masked filings: reports excluded from the download queue but never stored."""
    return filing_audit.find_masked_filings(
        *map(Warehouse(spark, data_dir).read, _QUEUE_INPUTS)
    )


def hidden_filing_recovery(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the rows inserted by backfilling the masked filings that have been downloaded."""
    warehouse = Warehouse(spark, data_dir).sandbox(*_QUEUE_INPUTS)
    attempts_df = Landing(spark, data_dir).filing_bodies()
    return filings.recover_hidden_filings(warehouse, attempts_df, run_time).added


def filing_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize download progress by form type and period."""
    return filing_audit.summarize_download_backlog(
        *map(Warehouse(spark, data_dir).read, _QUEUE_INPUTS)
    )


def stored_filing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored filing's content state and whether it is in the index and company map."""
    index_df, companies_df, filings_df = map(
        Warehouse(spark, data_dir).read, _QUEUE_INPUTS
    )
    return filing_audit.audit_filings(filings_df, index_df, companies_df)


def repeated_accessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate accession numbers with their distinct CIK and content counts."""
    return filing_audit.repeated_accessions(Warehouse(spark, data_dir).read(FILINGS))


def filing_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stored reports into their numbered Item sections."""
    return filing_text.filing_sections(Warehouse(spark, data_dir).read(FILINGS))


def filing_text_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored report's text with the filer's previous report of the same form type."""
    return compute_text_changes(Warehouse(spark, data_dir).read(FILINGS))


def filing_term_mentions(
    spark: SparkSession, data_dir: str, terms: Iterable[str] = filing_text.RISK_TERMS
) -> DataFrame:
    """Count the mentions of each watchlist term in each stored filing."""
    return filing_text.count_term_mentions(
        Warehouse(spark, data_dir).read(FILINGS), terms
    )
