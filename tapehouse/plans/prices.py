"""Jobs that update the price table or derive tables from it.

Each job is idempotent: it determines its starting point from the stored data and publishes its rows
atomically, so rerunning it at any time, even after an interruption, produces the same table.
"""

import logging
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import date, datetime, time
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.concurrency import run_concurrently
from tapehouse.functions.dates import timestamp_literal
from tapehouse.functions.numeric import is_finite
from tapehouse.operators import price_load
from tapehouse.operators.dedupe import first_per_key
from tapehouse.operators.feed import (
    PRICE_COLUMNS,
    VALUE_COLUMNS,
    normalize_feed,
    latest_bars,
    rejected_rows,
)
from tapehouse.operators.price_audit import broken_rules, is_invalid
from tapehouse.operators.price_quality import price_quality
from tapehouse.operators.price_versions import close_versions
from tapehouse.plans.models import build_quality
from tapehouse.sources.scratch import materialize
from tapehouse.sources.vendor import read_vendor_files
from tapehouse.sources.warehouse import Warehouse
from tapehouse.tables import PRICE_QUALITY, PRICES, SYMBOLS, TableSpec

log = logging.getLogger(__name__)

FETCH_WINDOWS = TableSpec(
    "stg_price_fetch_window",
    dict(
        ticker="string",
        last_date="date",
        status="string",
        start_date="date",
        end_date="date",
    ),
    key=("ticker",),
)
LOAD_REPORT = TableSpec(
    "log_price_load",
    dict(
        ticker="string",
        outcome="string",
        rows_inserted="bigint",
        first_date="date",
        last_date="date",
    ),
    key=("ticker",),
)
SKIPPED_FILES = TableSpec(
    "log_skipped_vendor_file",
    dict(file_path="string", ticker="string", missing="array<string>"),
    key=("file_path",),
)
CLOSE_VERSIONS = TableSpec(
    "fct_close_version",
    dict(
        ticker="string",
        date="date",
        version="int",
        close="double",
        valid_from="timestamp_ntz",
        valid_to="timestamp_ntz",
    ),
    key=("ticker", "date", "version"),
)
CLEAN_PRICES = TableSpec("stg_clean_price", PRICES.types, key=PRICES.key)
PRICE_QUARANTINE = TableSpec(
    "quarantine_price",
    dict(**PRICES.types, broken_rules="array<string>"),
    key=PRICES.key,
)


@dataclass(frozen=True)
class PriceLoadResult:
    """Metrics for one price load. Per-ticker details are in the ``LOAD_REPORT`` table."""

    tickers: int
    rows_inserted: int
    skipped_tickers: int
    first_skipped: list[str]
    rejected_rows: int
    added: DataFrame = field(repr=False)


@dataclass(frozen=True)
class VendorLoadResult:
    """Metrics for one load of vendor files. Details are in ``LOAD_REPORT`` and ``SKIPPED_FILES``."""

    rows_inserted: int
    skipped_files: int
    added: DataFrame = field(repr=False)


def count_rejected_rows(feed: DataFrame) -> int:
    """Count feed rows rejected for a missing ticker or timestamp, and log a warning if there are any."""
    rejected_count = rejected_rows(feed).count()
    if rejected_count:
        log.warning("%d feed rows have no ticker or no time", rejected_count)
    return rejected_count


def plan_price_fetch(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Store and return the date range to fetch for each listed symbol."""
    stored_prices = warehouse.read(PRICES, missing_ok=True)
    fetch_windows = price_load.compute_fetch_windows(
        warehouse.read(SYMBOLS), stored_prices, as_of
    )
    return warehouse.replace(FETCH_WINDOWS, fetch_windows)


def ingest_prices(
    warehouse: Warehouse, feed: DataFrame, as_of: date
) -> PriceLoadResult:
    """Incrementally load prices for every listed symbol through the last business day before ``as_of``."""
    bars = normalize_feed(feed)
    write_guard = warehouse.unchanged(PRICES)
    fetch_windows, rejected_count = run_concurrently(
        warehouse.spark,
        lambda: plan_price_fetch(warehouse, as_of),
        lambda: count_rejected_rows(feed),
    )
    added = warehouse.append(
        PRICES, price_load.select_new_bars(bars, fetch_windows), write_guard
    )
    report = warehouse.replace(
        LOAD_REPORT, price_load.build_load_report(fetch_windows, added)
    )
    totals = price_load.summarize_load_report(report).first()
    result = PriceLoadResult(
        **totals.asDict(), rejected_rows=rejected_count, added=added
    )
    log.info("%s", result)
    return result


def ingest_vendor_files(
    warehouse: Warehouse, folder: str, as_of: date
) -> VendorLoadResult:
    """Incrementally load prices for each symbol with a file in ``folder``, as ``ingest_prices`` does.

    Files with a missing column are skipped entirely. Duplicate bars for the same symbol and day are
    deduplicated by keeping the one with the smallest values.
    """
    files, bars = read_vendor_files(warehouse.spark, folder)
    skipped_count = warehouse.replace(
        SKIPPED_FILES, files.filter(F.size("missing") > 0)
    ).count()
    if skipped_count:
        log.warning(
            "%d vendor files lack a column; see the table %s",
            skipped_count,
            SKIPPED_FILES.name,
        )

    write_guard = warehouse.unchanged(PRICES)
    stored_prices = warehouse.read(PRICES, missing_ok=True)
    fetch_windows = materialize(
        price_load.compute_fetch_windows(
            files.selectExpr("ticker AS symbol"), stored_prices, as_of
        )
    )
    cleaned_bars = bars.withColumns(
        {name: F.nanvl(name, F.lit(None)) for name in PRICE_COLUMNS}
    )
    new_bars = price_load.select_new_bars(
        cleaned_bars.withColumn("fetched_at", F.lit(as_of)), fetch_windows
    )
    added = warehouse.append(PRICES, new_bars, write_guard)
    warehouse.replace(LOAD_REPORT, price_load.build_load_report(fetch_windows, added))
    result = VendorLoadResult(added.count(), skipped_count, added)
    log.info("%s", result)
    return result


def replay_price_loads(
    warehouse: Warehouse, feed: DataFrame, days: Iterable[date]
) -> DataFrame:
    """Replay the loads for one or more past days, each using only the rows fetched by the end of that day.

    Returns the appended bars, with ``run_date`` set to the day of the load that added them.
    """
    added_per_run = []
    for run_date in sorted(days):
        feed_snapshot = feed.filter(
            F.col("fetched_at")
            <= timestamp_literal(datetime.combine(run_date, time.max))
        )
        added_per_run.append(
            ingest_prices(warehouse, feed_snapshot, run_date).added.withColumn(
                "run_date", F.lit(run_date)
            )
        )
    return reduce(DataFrame.unionByName, added_per_run)


def merge_prices(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Upsert the feed into the price table, inserting missing bars and applying vendor corrections.

    Returns the changed rows, each with the ``action`` taken.
    """
    write_guard = warehouse.unchanged(PRICES)
    stored_prices = warehouse.read(PRICES, missing_ok=True)
    return warehouse.merge(
        PRICES,
        price_load.find_corrections(normalize_feed(feed), stored_prices),
        write_guard,
    )


def backfill_prices(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Backfill gaps in the price history from the feed, and return the added bars with their ``fetched_at``."""
    daily_bars = latest_bars(normalize_feed(feed)).drop("download_id")
    write_guard = warehouse.unchanged(PRICES)
    late_bars = materialize(
        price_load.find_late_bars(daily_bars, warehouse.read(PRICES))
    )
    warehouse.append(PRICES, late_bars, write_guard)
    return late_bars


def backfill_and_rescore(
    warehouse: Warehouse, feed: DataFrame, as_of: date
) -> DataFrame:
    """Backfill gaps with late-arriving bars that have a finite close, and rescore only the affected tickers.

    Returns the new quality scores. They are upserted before the bars are appended, so if the job
    fails between the two writes, the next run finds the same late bars and completes the backfill.
    """
    if not warehouse.exists(PRICE_QUALITY):
        build_quality(warehouse, as_of)
    write_guard = warehouse.unchanged(PRICES)
    stored_prices = warehouse.read(PRICES)
    dedupe_order = [
        F.desc("fetched_at"),
        "close",
        *map(F.asc_nulls_last, VALUE_COLUMNS),
    ]
    daily_bars = first_per_key(
        normalize_feed(feed).filter(is_finite("close")), PRICES.key, dedupe_order
    )
    late_bars = materialize(
        price_load.find_late_bars(daily_bars.select(PRICES.columns), stored_prices)
    )
    affected_prices = stored_prices.join(
        late_bars.select("ticker").distinct(), "ticker", "left_semi"
    )
    scores = warehouse.upsert(
        PRICE_QUALITY, price_quality(affected_prices.unionByName(late_bars), as_of)
    )
    warehouse.append(PRICES, late_bars, write_guard)
    return scores


def build_close_versions(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Rebuild and return the point-in-time history of closes."""
    return warehouse.replace(CLOSE_VERSIONS, close_versions(normalize_feed(feed)))


def quarantine_bad_bars(warehouse: Warehouse) -> DataFrame:
    """Split the stored bars into a clean table and a quarantine table, and return the quarantined rows."""
    stored_prices = warehouse.read(PRICES)
    invalid_bars = stored_prices.filter(is_invalid()).withColumn(
        "broken_rules", broken_rules()
    )
    _, quarantined_bars = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(CLEAN_PRICES, stored_prices.filter(~is_invalid())),
        lambda: warehouse.replace(PRICE_QUARANTINE, invalid_bars),
    )
    return quarantined_bars
