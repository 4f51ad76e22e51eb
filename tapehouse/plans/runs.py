"""End-to-end pipelines, from landed files to validated tables.

A failed step raises, so its downstream steps never start. Every step is idempotent, so an
interrupted run can be completed by rerunning it.
"""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.concurrency import run_concurrently
from tapehouse.plans import dimensions, filings, models, prices
from tapehouse.plans.data_tests import RuleReport, run_data_tests
from tapehouse.sources.landing import Landing
from tapehouse.sources.scratch import create_scratch_folder
from tapehouse.sources.warehouse import Warehouse
from tapehouse.tables import COMPANIES, CORE_TABLES, FILINGS, SYMBOLS


def refresh_dimensions(
    warehouse: Warehouse, landing: Landing, seed_folder: str
) -> DataFrame:
    """Export each seed as a single file in ``seed_folder``, load both, and rebuild the crosswalk."""
    symbol_seed, company_seed = (
        f"{seed_folder}/{table.name}.csv" for table in (SYMBOLS, COMPANIES)
    )
    scratch_dir = create_scratch_folder(warehouse.spark)
    symbol_parts, company_parts = (
        f"{scratch_dir}/{table.name}" for table in (SYMBOLS, COMPANIES)
    )
    seed_rebuilt, _ = run_concurrently(
        warehouse.spark,
        lambda: dimensions.ensure_symbol_seed(landing, symbol_seed, symbol_parts),
        lambda: dimensions.export_company_seed(landing, company_seed, company_parts),
    )
    dimensions.load_symbols(
        warehouse, symbol_seed, symbol_parts if seed_rebuilt else None
    )
    dimensions.load_company_seed(warehouse, company_seed, company_parts)
    return models.build_crosswalk(warehouse)


def refresh_prices(
    warehouse: Warehouse, landing: Landing, as_of: date
) -> prices.PriceLoadResult:
    """Run the daily price pipeline: load new bars, then rebuild and validate the quality table."""
    load_result = prices.ingest_prices(warehouse, landing.price_feed(), as_of)
    models.build_quality(warehouse, as_of)
    return load_result


def refresh_filings(
    warehouse: Warehouse, landing: Landing, as_of: date, run_time: datetime
) -> filings.FilingLoadResult:
    """Refresh the company map, filing index, download queue and filing documents, in that order."""
    dimensions.load_companies(warehouse, landing)
    filings.ingest_index(warehouse, landing, as_of)
    models.build_queue(warehouse)
    return filings.ingest_filings(warehouse, landing.filing_bodies(), run_time)


def bootstrap(
    warehouse: Warehouse, landing: Landing, as_of: date, run_time: datetime
) -> RuleReport:
    """Run the initial load: build all eight tables from the landed files, then run the data tests."""

    def build_price_tables() -> None:
        seed_path = dimensions.default_seed_path(warehouse, SYMBOLS)
        dimensions.ensure_symbol_seed(landing, seed_path)
        dimensions.load_symbols(warehouse, seed_path)
        refresh_prices(warehouse, landing, as_of)

    def build_filing_tables() -> None:
        # The filing table is written last. Skip if it exists, so a restart does not shrink the queue.
        if not warehouse.exists(FILINGS):
            refresh_filings(warehouse, landing, as_of, run_time)

    run_concurrently(warehouse.spark, build_price_tables, build_filing_tables)
    models.build_crosswalk(warehouse)
    return run_data_tests(warehouse)


def summarize_core_tables(warehouse: Warehouse) -> DataFrame:
    """Count each core table's rows and the distinct symbols, tickers or CIKs in its first column."""
    count_dfs = (
        warehouse.read(table, missing_ok=True).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(table.columns[0]).alias("entities"),
        )
        for table in CORE_TABLES
    )
    return reduce(DataFrame.unionByName, count_dfs)
