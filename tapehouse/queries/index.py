"""Queries for filing index ingestion and filer analytics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tapehouse import Landing, Warehouse
from tapehouse.operators import filers, filing_index, identity
from tapehouse.operators.filing_index import FIRST_YEAR
from tapehouse.plans import filings
from tapehouse.queries import AS_OF
from tapehouse.tables import COMPANIES, FILING_INDEX


def pending_quarters(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, from_year: int = FIRST_YEAR
) -> DataFrame:
    """Return the quarterly files required by the next index load."""
    index_df = Warehouse(spark, data_dir).read(FILING_INDEX, missing_ok=True)
    return filing_index.pending_quarters(index_df, as_of, from_year)


def filing_index_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all landed index files into typed entries with source file paths and line numbers."""
    lines_df = Landing(spark, data_dir).index_lines()
    return filing_index.select_accepted_entries(filing_index.classify_lines(lines_df))


def filing_index_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts by parse outcome for each landed index file."""
    warehouse = Warehouse(spark, data_dir).sandbox()
    return filings.audit_index_files(warehouse, Landing(spark, data_dir)).drop(
        "oldest_entry"
    )


def filing_index_ingest(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the full index table after loading the pending quarters."""
    warehouse = Warehouse(spark, data_dir).sandbox(FILING_INDEX)
    filings.ingest_index(warehouse, Landing(spark, data_dir), as_of)
    return warehouse.read(FILING_INDEX)


def filing_index_repair(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the entries inserted by reloading the missing quarters and the latest stored quarter."""
    warehouse = Warehouse(spark, data_dir).sandbox(FILING_INDEX)
    return filings.ingest_index(
        warehouse, Landing(spark, data_dir), as_of, repair=True
    ).added


def filing_index_reject_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse the rejected index lines with more lenient rules and return each line's outcome."""
    warehouse = Warehouse(spark, data_dir).sandbox(FILING_INDEX)
    return filings.recover_rejected_lines(warehouse, Landing(spark, data_dir))


def filing_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reporting frequency and interval statistics for each filer."""
    return filers.filing_cadence(Warehouse(spark, data_dir).read(FILING_INDEX))


def amendment_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each amendment to the original report it most likely amends."""
    return filers.amendment_links(Warehouse(spark, data_dir).read(FILING_INDEX))


def company_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filer's company names with their validity ranges (SCD Type 2)."""
    return filers.build_name_history(Warehouse(spark, data_dir).read(FILING_INDEX))


def top_filers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten filers by filing count for each year."""
    return filers.top_filers(Warehouse(spark, data_dir).read(FILING_INDEX))


def approx_distinct_filers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct filer and filing counts per period from stored quarterly sketches."""
    sketches_df = filings.build_index_sketches(
        Warehouse(spark, data_dir).sandbox(FILING_INDEX)
    )
    return filers.estimate_distinct_counts(sketches_df)


def co_filer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of filers linked by joint filings."""
    return identity.find_co_filer_groups(Warehouse(spark, data_dir).read(FILING_INDEX))


def unmapped_filer_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unmapped filers to mapped companies by name."""
    warehouse = Warehouse(spark, data_dir)
    return identity.unmapped_filer_matches(
        warehouse.read(FILING_INDEX), warehouse.read(COMPANIES)
    )
