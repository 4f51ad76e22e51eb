"""Tests for the output, load reports and idempotency of the price table jobs."""

import math
from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from tapehouse import Landing, Warehouse
from tapehouse.errors import ConcurrentWriteError, MissingColumnError
from tapehouse.operators.feed import normalize_feed
from tapehouse.operators.price_quality import price_quality
from tapehouse.operators.price_versions import close_versions
from tapehouse.operators.skew import get_salt_bucket_counts
from tapehouse.plans import prices
from tapehouse.queries import AS_OF, prices_sql
from tapehouse.queries.catalog import QUERIES
from tapehouse.sources.vendor import read_vendor_files
from tapehouse.tables import PRICE_FEED, PRICE_QUALITY, PRICES, SYMBOLS
from tests.awkward import generate_edge_case_tables
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    assert_matches_sql,
    assert_same_rows,
    inject_task_failure,
    make_feed_row,
    make_dataframe,
    collect_sorted_rows,
    write_files,
    write_tables,
)

MONDAY = date(2024, 1, 22)
LISTED_TICKERS = ["AHEAD", "BEHIND", "CURRENT", "NEW", "SILENT"]


@pytest.fixture
def feed(spark):
    rows = [
        make_feed_row(
            ticker, f"2024-01-{day} 16:00", 1.0, f"2024-01-{day} 23:59:59.999999"
        )
        for ticker in ("AHEAD", "BEHIND", "CURRENT", "NEW", "UNLISTED")
        for day in (17, 18, 19, 22)
    ]
    rows += [
        make_feed_row("NEW", "2024-01-17", 2.0, "2024-01-20"),
        make_feed_row("NEW", "2024-01-18", math.nan, "2024-01-20"),
        make_feed_row(None, "2024-01-18", 1.0, "2024-01-20"),
        make_feed_row("NEW", None, 1.0, "2024-01-20"),
    ]
    return make_dataframe(spark, PRICE_FEED, rows)


@pytest.fixture
def listed(warehouse) -> Warehouse:
    warehouse.replace(
        SYMBOLS,
        make_dataframe(warehouse.spark, SYMBOLS, zip([*LISTED_TICKERS, "NEW", None])),
    )
    return warehouse


@pytest.fixture
def loaded(listed) -> Warehouse:
    existing_rows = [
        ("AHEAD", "2024-01-22"),
        ("BEHIND", "2024-01-17"),
        ("CURRENT", "2024-01-19"),
    ]
    listed.append(PRICES, make_dataframe(listed.spark, PRICES, existing_rows))
    return listed


def test_fetch_windows_end_after_last_business_day(loaded):
    assert collect_sorted_rows(prices.plan_price_fetch(loaded, MONDAY)) == [
        ("AHEAD", "2024-01-22", "up_to_date", None, None),
        ("BEHIND", "2024-01-17", "incremental", "2024-01-18", "2024-01-20"),
        ("CURRENT", "2024-01-19", "up_to_date", None, None),
        ("NEW", None, "full", None, "2024-01-20"),
        ("SILENT", None, "full", None, "2024-01-20"),
    ]


def test_load_appends_latest_bars_and_reports_every_symbol(loaded, feed):
    result = prices.ingest_prices(loaded, feed, MONDAY)
    assert collect_sorted_rows(result.added, "ticker", "date", "close") == [
        ("BEHIND", "2024-01-18", 1.0),
        ("BEHIND", "2024-01-19", 1.0),
        ("NEW", "2024-01-17", 2.0),
        ("NEW", "2024-01-18", None),
        ("NEW", "2024-01-19", 1.0),
    ]
    assert (
        result.tickers,
        result.rows_inserted,
        result.skipped_tickers,
        result.rejected_rows,
    ) == (5, 5, 3, 2)
    assert result.first_skipped == ["AHEAD", "CURRENT", "SILENT"]
    assert collect_sorted_rows(
        loaded.read(prices.LOAD_REPORT), "ticker", "outcome", "rows_inserted"
    ) == [
        ("AHEAD", "up_to_date", 0),
        ("BEHIND", "loaded", 2),
        ("CURRENT", "up_to_date", 0),
        ("NEW", "loaded", 3),
        ("SILENT", "no_data", 0),
    ]
    assert prices.ingest_prices(loaded, feed, MONDAY).rows_inserted == 0
    assert loaded.read(PRICES).count() == 8


def test_two_incremental_loads_equal_one_full_load(spark, awkward):
    feed_df = Landing(spark, awkward).price_feed()
    incremental_warehouse, full_warehouse = (
        Warehouse(spark, awkward).sandbox(SYMBOLS) for _ in range(2)
    )
    for warehouse, run_dates in (
        (incremental_warehouse, [date(2024, 8, 9), AS_OF]),
        (full_warehouse, [AS_OF]),
    ):
        for run_date in run_dates:
            assert prices.ingest_prices(warehouse, feed_df, run_date).rows_inserted > 0
    assert collect_sorted_rows(
        incremental_warehouse.read(PRICES)
    ) == collect_sorted_rows(full_warehouse.read(PRICES))


def test_retry_after_failed_initial_load_inserts_all_rows(listed, feed, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        original_append = listed.append
        fail_condition = F.col("date") == "2024-01-18"
        patch.setattr(
            listed,
            "append",
            lambda table, df, _audit: original_append(
                table, inject_task_failure(df, fail_condition)
            ),
        )
        prices.ingest_prices(listed, feed, MONDAY)
    assert prices.ingest_prices(listed, feed, MONDAY).rows_inserted == 12
    assert listed.read(PRICES).count() == 12


def test_missing_feed_column_raises_before_any_write(listed, feed):
    with pytest.raises(MissingColumnError, match="volume"):
        prices.ingest_prices(listed, feed.drop("volume"), MONDAY)
    assert not listed.exists(PRICES)


def test_concurrent_write_between_plan_and_append_does_not_create_duplicates(
    loaded, feed, monkeypatch
):
    original_plan_price_fetch = prices.plan_price_fetch

    def plan_with_concurrent_write(warehouse, as_of):
        fetch_windows_df = original_plan_price_fetch(warehouse, as_of)
        concurrent_df = make_dataframe(
            warehouse.spark, PRICES, [("BEHIND", "2024-01-18")]
        )
        warehouse.merge(PRICES, concurrent_df.withColumn("action", F.lit("inserted")))
        return fetch_windows_df

    with monkeypatch.context() as patch, pytest.raises(ConcurrentWriteError):
        patch.setattr(prices, "plan_price_fetch", plan_with_concurrent_write)
        prices.ingest_prices(loaded, feed, MONDAY)
    assert prices.ingest_prices(loaded, feed, MONDAY).rows_inserted == 4
    assert (
        len(set(collect_sorted_rows(loaded.read(PRICES), *PRICES.key)))
        == loaded.read(PRICES).count()
        == 8
    )


def test_vendor_load_maps_columns_by_name_and_skips_files_with_missing_columns(
    loaded, tmp_path
):
    # Synthetic vendor files.
    files = {
        "BEHIND.csv": "Date,Open,High,Low,Close,Volume\n"
        "2024-01-17,1,1,1,1,1\n2024-01-18 00:00:00-05:00,1,4,2,NaN,\n",
        "BRK%2FB.csv": "volume,CLOSE,Dividends,low,high,open,DATE\n"
        "7,3,0,2,4,1,2024-01-19\n7,3,0,2,4,1,2024-01-22\n",
        "ticker=NEW/part.csv": "Date,Open,High,Low\n2024-01-19,1,1,1\n",
    }
    folder = write_files(tmp_path / "vendor", files)
    result = prices.ingest_vendor_files(loaded, folder, MONDAY)
    assert collect_sorted_rows(result.added) == [
        ("BEHIND", "2024-01-18", 1.0, 4.0, 2.0, None, None),
        ("BRK/B", "2024-01-19", 1.0, 4.0, 2.0, 3.0, 7),
    ]
    assert collect_sorted_rows(loaded.read(prices.SKIPPED_FILES)) == [
        ("ticker=NEW/part.csv", "NEW", ["close", "volume"])
    ]
    assert ("BRK/B", "loaded", 1, "2024-01-19", "2024-01-19") in collect_sorted_rows(
        loaded.read(prices.LOAD_REPORT)
    )
    assert prices.ingest_vendor_files(loaded, folder, MONDAY).rows_inserted == 0


def test_vendor_files_are_not_reread_after_validation(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 256)
    # Synthetic vendor files, each spanning several input splits.
    days = [f"2024-01-{day:02}" for day in range(1, 31)]
    csv_text = "\nDate,Open,High,Low,Close,Volume\n" + "".join(
        f"{day},1,4,2,3,7\n" for day in days
    )
    files_df, bars_df = read_vendor_files(
        spark, write_files(tmp_path, {"A.csv": csv_text, "B.csv": csv_text})
    )
    write_files(tmp_path, {"A.csv": csv_text.replace(",3,", ",9,")})
    assert collect_sorted_rows(files_df) == [("A.csv", "A", []), ("B.csv", "B", [])]
    assert collect_sorted_rows(bars_df) == [
        (ticker, day, 1.0, 4.0, 2.0, 3.0, 7) for ticker in "AB" for day in days
    ]


def test_replayed_loads_are_point_in_time_and_append_only(listed, feed):
    added_df = prices.replay_price_loads(listed, feed, [date(2024, 1, 18), MONDAY])
    assert collect_sorted_rows(
        added_df.filter("ticker = 'NEW'"), "date", "close", "run_date"
    ) == [
        ("2024-01-17", 1.0, "2024-01-18"),
        ("2024-01-18", None, "2024-01-22"),
        ("2024-01-19", 1.0, "2024-01-22"),
    ]
    assert collect_sorted_rows(listed.read(PRICES)) == collect_sorted_rows(
        added_df.drop("run_date")
    )


def test_merged_table_matches_reference_upsert_sql(spark, awkward):
    warehouse = Warehouse(spark, awkward).sandbox(PRICES)
    prices.merge_prices(warehouse, Landing(spark, awkward).price_feed())
    expected_sql = f"SELECT * EXCLUDE (action) FROM ({prices_sql.PRICE_UPSERT})"
    assert_matches_sql(warehouse.read(PRICES), expected_sql, awkward)


@pytest.mark.parametrize("job", [prices.merge_prices, prices.backfill_prices])
def test_merge_and_backfill_are_idempotent(spark, awkward, job):
    warehouse = Warehouse(spark, awkward).sandbox(PRICES)
    feed_df = Landing(spark, awkward).price_feed()
    assert not job(warehouse, feed_df).isEmpty()
    first_run_rows = warehouse.read(PRICES).collect()
    assert job(warehouse, feed_df).isEmpty()
    assert_same_rows(warehouse.read(PRICES).collect(), first_run_rows)


def test_rescoring_matches_full_rebuild_after_interruption(spark, awkward, monkeypatch):
    warehouse = Warehouse(spark, awkward).sandbox(PRICES)
    feed_df = Landing(spark, awkward).price_feed()

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "append", raise_interrupted)
        prices.backfill_and_rescore(warehouse, feed_df, AS_OF)
    rescored_df = prices.backfill_and_rescore(warehouse, feed_df, AS_OF)

    rebuilt_rows = price_quality(warehouse.read(PRICES), AS_OF).collect()
    assert not rescored_df.isEmpty()
    assert prices.backfill_and_rescore(warehouse, feed_df, AS_OF).isEmpty()
    assert_same_rows(warehouse.read(PRICE_QUALITY).collect(), rebuilt_rows)


def test_every_bar_is_either_clean_or_quarantined(spark, awkward):
    warehouse = Warehouse(spark, awkward).sandbox(PRICES)
    quarantined_rows = (
        prices.quarantine_bad_bars(warehouse).drop("broken_rules").collect()
    )
    clean_rows = warehouse.read(prices.CLEAN_PRICES).collect()
    assert clean_rows and quarantined_rows
    assert_same_rows(clean_rows + quarantined_rows, warehouse.read(PRICES).collect())


@pytest.mark.parametrize("name", ["price_versions", "feed_key_conflicts"])
def test_salted_query_on_skewed_feed_matches_reference_sql(spark, tmp_path, name):
    rng = Random(1)
    hot_key_rows = [
        make_feed_row(
            "HOT",
            "2024-08-14",
            rng.choices([1, 2, None], [20, 3, 1])[0],
            f"2024-08-14 10:{fetch_time}",
        )
        for fetch_time in (
            f"{rng.randrange(60):02}:{rng.randrange(9):02}" for _ in range(1000)
        )
    ]
    folder = write_tables(
        tmp_path,
        price_feed=generate_edge_case_tables(seed=2)["price_feed"] + hot_key_rows,
    )
    assert (
        get_salt_bucket_counts(
            normalize_feed(Landing(spark, folder).price_feed()), PRICES.key
        )
        is not None
    )
    assert_matches_sql(
        QUERIES[name](spark, folder), getattr(prices_sql, name.upper()), folder
    )


@pytest.mark.parametrize("copies", [1, 100])
def test_version_spans_minutes_with_unchanged_close(spark, copies):
    close_by_fetch_time = {
        "00:10": 1,
        "00:20": 2,
        "01:00": 2,
        "01:30": 2,
        "02:00": 2,
        "02:30": 1,
        "03:00": 3,
    }
    rows = [
        make_feed_row("A", "2024-01-19", close, f"2024-01-19 10:{fetch_time}")
        for fetch_time, close in close_by_fetch_time.items()
    ]
    versions_df = close_versions(
        normalize_feed(make_dataframe(spark, PRICE_FEED, rows * copies))
    )
    assert collect_sorted_rows(
        versions_df, "version", "close", "valid_from", "valid_to"
    ) == [
        (1, 1.0, "2024-01-19 10:00:10", "2024-01-19 10:00:20"),
        (2, 2.0, "2024-01-19 10:00:20", "2024-01-19 10:02:30"),
        (3, 1.0, "2024-01-19 10:02:30", "2024-01-19 10:03:00"),
        (4, 3.0, "2024-01-19 10:03:00", None),
    ]
