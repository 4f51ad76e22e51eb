"""Extract listed symbols, detect changes to the list and match it to the company map."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.identifiers import normalize_ticker
from tapehouse.operators.joins import join_lookup, with_size_statistics
from tapehouse.operators.price_load import get_last_stored_dates

# Name of the symbol column in the listing files under each path prefix.
SYMBOL_COLUMN_BY_PREFIX = {"primary/": "Symbol", "other/": "ACT Symbol"}

# Exchanges list dummy securities for testing trading systems.
TEST_SYMBOL_MARKER = "test"


def extract_listed_symbols(listing_lines: DataFrame) -> DataFrame:
    """Return the distinct symbols from the ``|``-delimited listings, without normalizing them.

    The first line of each file is its header and determines the symbol column's position. Only empty
    fields and test securities are filtered out, so ``NA`` and trailer lines are treated as symbols.
    """
    symbol_column_name = F.coalesce(
        *(
            F.when(F.col("file_path").startswith(prefix), column_name)
            for prefix, column_name in SYMBOL_COLUMN_BY_PREFIX.items()
        )
    )
    file_layouts = (
        listing_lines.groupBy("file_path")
        .agg(
            F.min("line_no").alias("header_no"),
            F.min_by("line", "line_no").alias("header"),
        )
        .withColumn(
            "field_no",
            F.array_position(F.split("header", r"\|"), symbol_column_name).cast("int"),
        )
        .filter(F.col("field_no") > 0)
        .drop("header")
    )
    return (
        join_lookup(listing_lines, with_size_statistics(file_layouts), ["file_path"])
        .filter(F.col("line_no") > F.col("header_no"))
        .select(F.split_part("line", F.lit("|"), "field_no").alias("symbol"))
        .filter(
            (F.col("symbol") != "") & ~F.lower("symbol").contains(TEST_SYMBOL_MARKER)
        )
        .distinct()
    )


def symbol_changes(
    listed_symbols: DataFrame, stored_symbols: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return symbols that are only listed (added) or only stored (removed), with their last price date."""
    all_symbols = listed_symbols.select(
        "symbol", F.lit(True).alias("is_listed")
    ).unionByName(
        stored_symbols.select("symbol", F.lit(False).alias("is_listed")).dropna()
    )
    last_dates = get_last_stored_dates(prices).toDF("symbol", "last_price_date")
    return (
        all_symbols.groupBy("symbol")
        .agg(
            F.every("is_listed").alias("added"),
            F.every(~F.col("is_listed")).alias("removed"),
        )
        .filter(F.col("added") | F.col("removed"))
        .select(
            "symbol",
            F.when(F.col("added"), "added").otherwise("removed").alias("change_type"),
        )
        .join(last_dates, "symbol", "left")
    )


def ticker_crosswalk(symbols: DataFrame, companies: DataFrame) -> DataFrame:
    """Join listed symbols to companies on the normalized ticker.

    Duplicate join keys on either side cause fan-out; ``crosswalk_exceptions`` reports those tickers.
    """
    return join_lookup(
        companies.select(normalize_ticker("ticker").alias("ticker"), "cik", "title"),
        symbols.select(normalize_ticker("symbol").alias("ticker")),
        ["ticker"],
    )


def crosswalk_exceptions(symbols: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the normalized tickers that do not produce exactly one valid crosswalk row, with the reason."""
    symbol_counts = symbols.groupBy(normalize_ticker("symbol").alias("ticker")).agg(
        F.count("*").alias("symbol_rows")
    )
    company_counts = companies.groupBy(normalize_ticker("ticker").alias("ticker")).agg(
        F.count("*").alias("company_rows"), F.count_distinct("cik").alias("num_ciks")
    )
    issue = (
        F.when(F.col("num_ciks") == 0, "no_company")
        .when(F.col("symbol_rows") == 0, "not_listed")
        .when(F.col("num_ciks") > 1, "several_ciks")
        .when(F.greatest("symbol_rows", "company_rows") > 1, "repeated")
    )
    return (
        symbol_counts.join(company_counts, "ticker", "full")
        .fillna(0)
        .select(
            "ticker", issue.alias("issue"), "symbol_rows", "company_rows", "num_ciks"
        )
        .dropna()
    )
