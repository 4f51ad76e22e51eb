"""As-of joins between price bars and reports.

Joining bars to reports on ticker alone would produce a Cartesian product per ticker. Instead, the
two are unioned and sorted, and a window function finds each row's nearest row from the other side.
Reports are first deduplicated by day, so each partition's size is bounded by the number of dates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.functions.identifiers import normalize_ticker
from tapehouse.functions.windows import so_far
from tapehouse.operators.companies import distinct_ticker_ciks
from tapehouse.operators.dedupe import first_per_key
from tapehouse.operators.filing_index import filter_periodic_reports
from tapehouse.operators.joins import join_lookup
from tapehouse.research.series import filter_valid_bars
from tapehouse.tables import FILING_INDEX

EVENT_HORIZONS = (1, 5, 20)


def latest_report_asof(
    prices_df: DataFrame, companies_df: DataFrame, filing_index_df: DataFrame
) -> DataFrame:
    """As-of join each bar to its company's latest report filed before that date, if any.

    Same-day reports are excluded because they may have been filed after the market close.
    """
    tie_breakers = [F.desc("filename"), F.desc("cik"), F.desc("form_type")]
    reports_df = first_per_key(
        _join_reports_to_symbols(companies_df, filing_index_df),
        ["symbol", "date_filed"],
        tie_breakers,
    )
    timeline_df = prices_df.select(
        normalize_ticker("ticker").alias("symbol"), "date", "ticker"
    ).unionByName(
        reports_df.select(
            "symbol",
            F.col("date_filed").alias("date"),
            F.struct(*FILING_INDEX.key).alias("report"),
        ),
        allowMissingColumns=True,
    )
    bars_first_window = Window.partitionBy("symbol").orderBy("date", F.isnull("ticker"))
    return (
        timeline_df.withColumn(
            "latest", F.last("report", ignorenulls=True).over(so_far(bars_first_window))
        )
        .dropna(subset="ticker")
        .select("ticker", "date", "latest.*")
        .withColumn("days_since", F.datediff("date", "date_filed"))
    )


def compute_event_returns(
    prices_df: DataFrame,
    companies_df: DataFrame,
    filing_index_df: DataFrame,
    horizons: Sequence[int] = EVENT_HORIZONS,
) -> DataFrame:
    """Compute returns from the last close before each report over each horizon, measured in bars.

    A ticker's reports with the same form type and filing date count as one event. Events are
    dropped unless they have a bar before the filing date and another on or after it.
    """
    ticker_map_df = (
        prices_df.select("ticker")
        .distinct()
        .withColumn("symbol", normalize_ticker("ticker"))
    )
    events_df = (
        _join_reports_to_symbols(companies_df, filing_index_df)
        .select("symbol", "form_type", F.col("date_filed").alias("date"))
        .distinct()
        .join(ticker_map_df, "symbol")
        .drop("symbol")
    )
    bars_df = filter_valid_bars(prices_df).select(
        "ticker", "date", "close", F.col("date").alias("bar_date")
    )

    events_first_window = Window.partitionBy("ticker").orderBy("date", "bar_date")
    base_close = F.last("close", ignorenulls=True).over(so_far(events_first_window))

    def lead_close(offset: int) -> Column:
        return F.expr(f"lead(close, {offset}) IGNORE NULLS").over(events_first_window)

    return (
        bars_df.unionByName(events_df, allowMissingColumns=True)
        .select(
            "ticker",
            "form_type",
            F.col("date").alias("date_filed"),
            F.max("bar_date").over(so_far(events_first_window)).alias("base_date"),
            lead_close(1).alias("next_close"),
            *(
                (lead_close(horizon) / base_close - 1).alias(f"return_{horizon}")
                for horizon in horizons
            ),
        )
        .dropna(subset=["form_type", "base_date", "next_close"])
        .drop("next_close")
    )


def _join_reports_to_symbols(
    companies_df: DataFrame, filing_index_df: DataFrame
) -> DataFrame:
    """Return one row per report and normalized ticker (``symbol``) of its filer."""
    reports_df = filter_periodic_reports(filing_index_df).select(*FILING_INDEX.key)
    return join_lookup(
        reports_df, distinct_ticker_ciks(companies_df).toDF("symbol", "cik"), ["cik"]
    )
