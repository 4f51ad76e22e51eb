"""Report whether the warehouse has enough data to research each listed symbol."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.dates import previous_weekday
from tapehouse.functions.identifiers import normalize_ticker
from tapehouse.operators.companies import distinct_ticker_ciks
from tapehouse.operators.filing_index import filter_periodic_reports
from tapehouse.operators.price_quality import price_quality


def ticker_readiness(
    symbols: DataFrame,
    companies: DataFrame,
    prices: DataFrame,
    index: DataFrame,
    filings: DataFrame,
    as_of: date,
) -> DataFrame:
    """Summarize price, company and filing coverage for each normalized symbol.

    A symbol is ready if its prices reach the last business day, it maps to exactly one company
    and it has a stored report. Each table is aggregated to one row per ticker before the joins.
    """
    ticker = normalize_ticker("ticker").alias("ticker")
    price_stats = price_quality(prices.select(ticker, "date", "close"), as_of).select(
        "ticker",
        (F.col("num_data_points") - F.col("num_duplicate_dates")).alias("price_days"),
        F.col("last_date").alias("last_price_date"),
    )
    reports_per_cik = (
        filter_periodic_reports(index)
        .groupBy("cik")
        .agg(F.count("*").alias("reports"), F.max("date_filed").alias("latest"))
    )
    index_stats = (
        distinct_ticker_ciks(companies)
        .join(reports_per_cik, "cik", "left")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("num_ciks"),
            F.sum("reports").alias("indexed_reports"),
            F.max("latest").alias("last_report_date"),
        )
    )
    filing_stats = filings.groupBy(ticker).agg(
        F.count_distinct("accession").alias("stored_reports")
    )
    is_ready = (
        (F.col("last_price_date") >= previous_weekday(as_of))
        & (F.col("num_ciks") == 1)
        & (F.col("stored_reports") > 0)
    )
    return (
        symbols.select(normalize_ticker("symbol").alias("ticker"))
        .dropna()
        .distinct()
        .join(index_stats, "ticker", "left")
        .join(price_stats, "ticker", "left")
        .join(filing_stats, "ticker", "left")
        .select(
            "ticker",
            "num_ciks",
            "price_days",
            "last_price_date",
            "indexed_reports",
            "last_report_date",
            "stored_reports",
            F.coalesce(is_ready, F.lit(False)).alias("is_ready"),
        )
        .fillna(0)
    )
