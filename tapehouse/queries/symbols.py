"""Queries on the symbol list and the company map."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tapehouse import Landing, Warehouse
from tapehouse.operators import companies, identity, readiness, symbols
from tapehouse.plans import dimensions, models, runs
from tapehouse.queries import AS_OF
from tapehouse.sources.scratch import create_scratch_folder
from tapehouse.sources.seeds import read_seed, format_seed_record
from tapehouse.tables import COMPANIES, FILING_INDEX, FILINGS, PRICES, SYMBOLS


def symbol_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the symbol seed from the exchange listings and read it back from CSV."""
    seed_dir = create_scratch_folder(spark)
    dimensions.ensure_symbol_seed(Landing(spark, data_dir), seed_dir)
    return read_seed(spark, seed_dir, SYMBOLS)


def symbol_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new listings and delistings since the symbol table was loaded."""
    warehouse = Warehouse(spark, data_dir)
    listed_df = symbols.extract_listed_symbols(Landing(spark, data_dir).listing_lines())
    return symbols.symbol_changes(
        listed_df, warehouse.read(SYMBOLS), warehouse.read(PRICES)
    )


def company_map_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed JSON files and return the resulting company table."""
    warehouse = Warehouse(spark, data_dir).sandbox()
    dimensions.load_companies(warehouse, Landing(spark, data_dir))
    return warehouse.read(COMPANIES)


def company_seed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the company seed and return its CSV records. A record may span multiple lines."""
    seed_dir = create_scratch_folder(spark)
    dimensions.export_company_seed(Landing(spark, data_dir), seed_dir)
    csv_record = format_seed_record(*COMPANIES.columns)
    return read_seed(spark, seed_dir, COMPANIES).select(csv_record.alias("csv_record"))


def company_map_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the landed JSON files against the stored company table."""
    landed_df = companies.build_company_map(Landing(spark, data_dir).company_json())
    return companies.company_map_changes(
        Warehouse(spark, data_dir).read(COMPANIES), landed_df
    )


def ticker_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the crosswalk that maps listed symbols to companies."""
    return models.build_crosswalk(
        Warehouse(spark, data_dir).sandbox(SYMBOLS, COMPANIES)
    )


def dimension_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and load both seeds from the landed files, then return the crosswalk."""
    warehouse = Warehouse(spark, data_dir).sandbox()
    return runs.refresh_dimensions(
        warehouse, Landing(spark, data_dir), create_scratch_folder(spark)
    )


def crosswalk_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers that the crosswalk join drops or duplicates."""
    warehouse = Warehouse(spark, data_dir)
    return symbols.crosswalk_exceptions(
        warehouse.read(SYMBOLS), warehouse.read(COMPANIES)
    )


def ticker_readiness(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Summarize the company match, prices and reports available for each listed symbol."""
    warehouse = Warehouse(spark, data_dir)
    input_dfs = map(warehouse.read, (SYMBOLS, COMPANIES, PRICES, FILING_INDEX, FILINGS))
    return readiness.ticker_readiness(*input_dfs, as_of)


def issuer_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one issuer ID to tickers and CIKs linked by the stored map, landed map or filings."""
    warehouse = Warehouse(spark, data_dir)
    landed_df = companies.build_company_map(Landing(spark, data_dir).company_json())
    return identity.issuer_lineage(
        warehouse.read(COMPANIES), landed_df, warehouse.read(FILINGS)
    )
