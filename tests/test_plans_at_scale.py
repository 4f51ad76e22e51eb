"""Tests for physical plan properties that determine whether jobs scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from tapehouse import Landing, Warehouse
from tapehouse.operators import filers, filing_queue, price_load, skew
from tapehouse.operators.feed import normalize_feed, key_conflicts, latest_bars
from tapehouse.operators.price_quality import price_quality, summarize_blocks
from tapehouse.operators.price_versions import close_versions
from tapehouse.queries import AS_OF, RUN_TIME
from tapehouse.queries.catalog import QUERIES
from tapehouse.sources.scratch import materialize
from tapehouse.tables import (
    COMPANIES,
    FILING_INDEX,
    FILINGS,
    PRICE_FEED,
    PRICES,
    SYMBOLS,
)
from tests.support import (
    make_feed_row,
    make_dataframe,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture
def stored(spark, sample) -> Warehouse:
    return Warehouse(spark, sample)


@pytest.fixture
def landed(spark, sample) -> Landing:
    return Landing(spark, sample)


def get_shuffle_keys(plan: str) -> list[str]:
    """Return the hash partitioning keys of each shuffle in a plan, in reverse execution order."""
    matches = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    return [re.sub(r"#\d+L?", "", keys) for keys in matches]


def test_price_quality_prunes_columns_and_aggregates_before_shuffle(stored):
    plan = get_physical_plan(price_quality(stored.read(PRICES), AS_OF))
    scan_stage = plan.rpartition("Exchange")[2]
    assert "partial_bit_or" in scan_stage and "Join" not in plan
    assert "ReadSchema: struct<ticker:string,date:date,close:double>" in scan_stage
    assert (
        "PushedFilters: [IsNotNull(close), GreaterThan(close,-Infinity)" in scan_stage
    )


def test_hot_ticker_aggregates_to_few_block_summaries(spark):
    skewed_df = spark.range(1_000_000).selectExpr(
        "'HOT' AS ticker",
        "date_add(DATE '2024-01-01', int(id % 200)) AS date",
        "1d AS close",
    )
    assert summarize_blocks(skewed_df).count() <= 5
    assert price_quality(skewed_df, AS_OF).first().num_duplicate_dates == 999_800


def test_latest_bars_deduplicates_before_shuffle(landed):
    plan = get_physical_plan(latest_bars(normalize_feed(landed.price_feed())))
    assert re.search(r"WindowGroupLimit .* Partial", plan.rpartition("Exchange")[2])


def test_feed_is_filtered_in_scan_stage_when_symbols_are_broadcast(stored, landed):
    fetch_windows_df = price_load.compute_fetch_windows(
        stored.read(SYMBOLS), PRICES.empty(stored.spark), AS_OF
    )
    plan = get_physical_plan(
        price_load.select_new_bars(
            normalize_feed(landed.price_feed()), fetch_windows_df
        )
    )
    assert plan.index("Partial") < plan.index("BroadcastHashJoin")


def test_feed_is_deduplicated_before_join_when_symbols_are_not_broadcast(
    stored, landed, no_broadcasts
):
    fetch_windows_df = price_load.compute_fetch_windows(
        stored.read(SYMBOLS), stored.read(PRICES), AS_OF
    )
    plan = get_physical_plan(
        price_load.select_new_bars(
            normalize_feed(landed.price_feed()), fetch_windows_df
        )
    )
    plan_above_feed_scan = plan[: plan.index("price_feed")]
    assert get_shuffle_keys(plan_above_feed_scan)[-1] == "ticker, date"
    assert all(
        "_bloom_word" in line
        for line in plan.splitlines()
        if "BroadcastHashJoin" in line
    )


def test_download_queue_does_not_read_document_content(stored):
    plan = get_physical_plan(
        filing_queue.build_download_queue(
            *map(stored.read, (FILING_INDEX, COMPANIES, FILINGS))
        )
    )
    assert "content" not in plan and "In(form_type, [10-K,10-Q])" in plan


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
def test_documents_are_read_once_shuffled_once_and_never_broadcast(
    stored, landed, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    queue_df = filing_queue.build_download_queue(
        *map(stored.read, (FILING_INDEX, COMPANIES, FILINGS))
    )
    new_filings_df = filing_queue.build_new_filings(
        queue_df, landed.filing_bodies(), stored.read(FILINGS), RUN_TIME
    )
    plan = get_physical_plan(new_filings_df, "formatted")
    assert re.findall(r"\) (\w*Exchange)\nInput .*content", plan) == ["Exchange"]
    assert len(re.findall("ReadSchema: .*content", plan)) == 1
    assert (
        "_bloom_bits"
        in get_physical_plan(new_filings_df).partition("REPARTITION_BY_COL")[2]
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
@pytest.mark.parametrize(
    "last_dates, scans",
    [(["2024-08-12", "2024-08-13"], 1), (["2023-05-01", "2024-08-13"], 2)],
)
def test_time_range_filter_is_pushed_down_to_every_feed_scan(
    spark, landed, configure, broadcast_limit, last_dates, scans
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    prices_df = make_dataframe(spark, PRICES, zip("AB", last_dates))
    fetch_windows_df = materialize(
        price_load.compute_fetch_windows(
            make_dataframe(spark, SYMBOLS, zip("AB")), prices_df, AS_OF
        )
    )
    plan = get_physical_plan(
        price_load.select_new_bars(
            normalize_feed(landed.price_feed()), fetch_windows_df
        ),
        "formatted",
    )
    pushed_filters = re.findall(r"price_feed.parquet\]\nPushedFilters: (.*)", plan)
    assert len(pushed_filters) == scans
    assert all(
        "GreaterThanOrEqual(bar_time" in filters and "LessThan(bar_time" in filters
        for filters in pushed_filters
    )


def test_each_price_table_file_contains_a_single_year(stored):
    written_df = stored.sandbox().replace(PRICES, stored.read(PRICES))
    years_per_file = (
        written_df.groupBy(F.input_file_name())
        .agg(F.count_distinct(F.year("date")))
        .collect()
    )
    assert len(years_per_file) >= 4 and all(count == 1 for _, count in years_per_file)


@pytest.mark.parametrize(
    "name",
    [
        "stored_filing_audit",
        "repeated_accessions",
        "fetch_retry_list",
        "filing_sections",
    ],
)
def test_audit_and_text_queries_do_not_shuffle_document_content(
    spark, sample, no_broadcasts, name
):
    plan = get_physical_plan(QUERIES[name](spark, sample), "formatted")
    assert "content" in plan and not re.search(r"Exchange\nInput .*content#", plan)


@pytest.mark.parametrize(
    "name",
    [
        "price_gaps",
        "day_coverage",
        "stale_price_runs",
        "price_jumps",
        "filled_price_panel",
        "daily_returns",
        "monthly_bars",
        "rolling_indicators",
        "max_drawdown",
        "ewma_volatility",
    ],
)
def test_per_ticker_queries_use_one_shuffle_and_no_python_udfs(spark, sample, name):
    plan = get_physical_plan(QUERIES[name](spark, sample))
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)


def test_index_lines_are_parsed_once_in_scan_stage(spark, sample):
    plan = get_physical_plan(QUERIES["filing_index_parse"](spark, sample), "formatted")
    assert not re.search(r"Exchange\nInput .*line#", plan)
    assert plan.count("split(line") == 1


def test_skewed_same_day_amendments_are_distributed_across_partitions(
    spark, no_broadcasts, configure
):
    configure("spark.sql.adaptive.enabled", False)
    index_df = spark.range(60_000, numPartitions=8).select(
        F.when(F.col("id") % 3 > 0, 0)
        .otherwise(F.col("id"))
        .cast("string")
        .alias("cik"),
        F.when(F.col("id") % 100 == 0, "10-K").otherwise("10-K/A").alias("form_type"),
        F.date_add(F.lit(AS_OF), (F.col("id") == 1).cast("int")).alias("date_filed"),
        F.md5(F.col("id").cast("string")).alias("filename"),
    )
    partition_counts_df = (
        filers.amendment_links(index_df).groupBy(F.spark_partition_id()).count()
    )
    partition_sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(partition_sizes) == 59_400 and max(partition_sizes) < 59_400 / 4


@pytest.mark.parametrize("operator", [close_versions, key_conflicts])
def test_partition_count_scales_with_feed_size(spark, monkeypatch, operator):
    rows = [
        make_feed_row(f"T{i}", "2024-01-19", close, f"2024-01-19 1{close}:00:00")
        for i in range(2000)
        for close in (1, 2)
    ]
    bars_df = normalize_feed(make_dataframe(spark, PRICE_FEED, rows))
    expected = collect_sorted_rows(operator(bars_df))
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", 100)
    result_df = operator(bars_df)
    partition_sizes = [
        size for _, size in result_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 40 and max(partition_sizes) < len(expected) / 20
    assert get_shuffle_keys(get_physical_plan(result_df)) == ["ticker, date"]
    assert collect_sorted_rows(result_df) == expected
