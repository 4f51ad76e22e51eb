"""Streaming monitors that maintain metrics for the price feed and filing downloads.

Late rows are always counted, so there are no watermarks and executor state would grow without
bound. Most monitors store compact running totals on disk instead, partitioned by day or by ticker
hash. Each micro-batch reads, rewrites and publishes only the affected partitions.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapehouse.functions.dates import hour_start, utc_now
from tapehouse.functions.numeric import finite_or_null, is_valid_price
from tapehouse.operators.dedupe import top_per_key
from tapehouse.operators.feed import normalize_feed, has_null_key, get_latest_closes
from tapehouse.operators.filing_queue import summarize_attempts
from tapehouse.operators.price_quality import (
    combine_blocks,
    score_blocks,
    summarize_blocks,
)
from tapehouse.sources.landing import FileStream
from tapehouse.sources.warehouse import Warehouse
from tapehouse.streaming.runner import start_stream
from tapehouse.streaming.totals import add_to_totals
from tapehouse.tables import PRICE_QUALITY, TableSpec

OLD_BAR_DAYS = 7
OUTAGE_WINDOW = "1 hour"
OUTAGE_SLIDE = "15 minutes"
TICKER_BUCKETS = 32

FEED_QUALITY = TableSpec("fct_feed_quality", PRICE_QUALITY.types, key=PRICE_QUALITY.key)

LATEST_BARS = TableSpec(
    "fct_latest_bar",
    dict(
        ticker="string",
        date="date",
        close="double",
        fetched_at="timestamp_ntz",
        prev_date="date",
        prev_close="double",
        prev_fetched_at="timestamp_ntz",
        day_return="double",
    ),
    key=("ticker",),
)

_ISSUE_COUNT_TYPES = dict(
    null_key_rows="bigint", no_close_rows="bigint", old_rows="bigint"
)
FEED_HOURS = TableSpec(
    "fct_feed_hour",
    dict(
        hour_start="timestamp_ntz",
        num_rows="bigint",
        num_downloads="bigint",
        num_tickers="bigint",
        **_ISSUE_COUNT_TYPES,
    ),
    key=("hour_start",),
)

FETCH_OUTAGES = TableSpec(
    "fct_fetch_outage",
    dict(
        window_start="timestamp_ntz",
        attempts="bigint",
        failures="bigint",
        is_outage="boolean",
    ),
    key=("window_start",),
)


def get_totals_folder(warehouse: Warehouse, table: TableSpec) -> str:
    """Return the folder that stores the running totals for ``table``."""
    return f"{warehouse.root}/totals/{table.name}"


def stream_feed_quality(
    warehouse: Warehouse,
    feed: FileStream,
    every: str | None = None,
    as_of: date | None = None,
) -> StreamingQuery:
    """Maintain per-ticker quality scores over the whole feed. Late bars fill earlier gaps.

    Freshness is evaluated against ``as_of`` (default: today) at startup and after every batch, so
    tickers that stop receiving data are also marked stale. Changed files are not reprocessed,
    which would double-count their rows.
    """

    def update_freshness() -> None:
        is_recent = F.col("last_date") >= (as_of or utc_now().date()) - timedelta(
            days=1
        )
        outdated = warehouse.read(FEED_QUALITY, missing_ok=True).filter(
            F.col("has_recent_data") != is_recent
        )
        if not outdated.isEmpty():
            warehouse.upsert(
                FEED_QUALITY, outdated.withColumn("has_recent_data", is_recent)
            )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.hash("ticker"), F.lit(TICKER_BUCKETS))
        blocks = add_to_totals(
            get_totals_folder(warehouse, FEED_QUALITY),
            summarize_blocks(normalize_feed(batch)).withColumn("part", bucket),
            batch_id,
            lambda summaries: combine_blocks(summaries, "part"),
        )
        warehouse.upsert(FEED_QUALITY, score_blocks(blocks, as_of or utc_now().date()))
        if as_of is None:
            update_freshness()

    update_freshness()
    return start_stream(
        warehouse, FEED_QUALITY.name, feed, process_batch, every, reread_changed=False
    )


def stream_feed_hours(
    warehouse: Warehouse, feed: FileStream, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly counts of feed rows, downloads, tickers and rows with quality issues.

    Changed files are not reprocessed, which would double-count their rows.
    """
    age_days = F.datediff(
        F.col("fetched_at").cast("date"), F.col("bar_time").cast("date")
    )
    group_keys = ["part", "hour_start", "download_id", "ticker"]
    sum_exprs = [F.sum(name).alias(name) for name in ("num_rows", *_ISSUE_COUNT_TYPES)]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        bucketed = batch.withColumns(
            {
                "part": F.col("fetched_at").cast("date"),
                "hour_start": hour_start("fetched_at"),
            }
        )
        counts = bucketed.groupBy(group_keys).agg(
            F.count("*").alias("num_rows"),
            F.count_if(has_null_key()).alias("null_key_rows"),
            F.count_if(finite_or_null("close").isNull()).alias("no_close_rows"),
            F.count_if(age_days > OLD_BAR_DAYS).alias("old_rows"),
        )
        totals = add_to_totals(
            get_totals_folder(warehouse, FEED_HOURS),
            counts,
            batch_id,
            lambda df: df.groupBy(group_keys).agg(*sum_exprs),
        )
        hourly_counts = totals.groupBy("hour_start").agg(
            F.count_distinct("download_id").alias("num_downloads"),
            F.count_distinct("ticker").alias("num_tickers"),
            *sum_exprs,
        )
        warehouse.upsert(FEED_HOURS, hourly_counts)

    return start_stream(
        warehouse, FEED_HOURS.name, feed, process_batch, every, reread_changed=False
    )


def stream_fetch_outages(
    warehouse: Warehouse, attempts: FileStream, every: str | None = None
) -> StreamingQuery:
    """Count download attempts and failures per one-hour sliding window, flagging those where most fail."""
    window_start = F.window("fetched_at", OUTAGE_WINDOW, OUTAGE_SLIDE)["start"]
    failure_count = F.count_if(~F.col("succeeded"))
    # An attempt shortly after midnight also belongs to windows that start on the previous day.
    start_bounds = F.array(
        "fetched_at", F.col("fetched_at") - F.expr(f"INTERVAL {OUTAGE_WINDOW}")
    )
    partition_dates = F.array_distinct(start_bounds.cast("array<date>"))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        outcomes = add_to_totals(
            get_totals_folder(warehouse, FETCH_OUTAGES),
            summarize_attempts(batch)
            .drop("status")
            .withColumn("part", F.explode(partition_dates)),
            batch_id,
            lambda df: df.groupBy("part", "filename", "fetched_at").agg(
                F.some("succeeded").alias("succeeded")
            ),
        )
        window_counts = (
            outcomes.withColumn("window_start", window_start)
            .filter(F.col("window_start").cast("date") == F.col("part"))
            .groupBy("window_start")
            .agg(
                F.count("*").alias("attempts"),
                failure_count.alias("failures"),
                (failure_count * 2 > F.count("*")).alias("is_outage"),
            )
        )
        warehouse.upsert(FETCH_OUTAGES, window_counts)

    return start_stream(warehouse, FETCH_OUTAGES.name, attempts, process_batch, every)


def stream_latest_bars(
    warehouse: Warehouse, feed: FileStream, every: str | None = None
) -> StreamingQuery:
    """Maintain each ticker's two latest closes and the return between them.

    Incoming bars only need to be compared with those two, so the output table is the only state.
    """
    columns = ["date", "close", "fetched_at"]

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        closes = (
            normalize_feed(batch)
            .filter(is_valid_price("close"))
            .select("ticker", *columns)
        )
        stored = warehouse.read(LATEST_BARS, missing_ok=True)
        stored_closes = stored.join(
            closes.select("ticker").distinct(), "ticker", "left_semi"
        ).select(
            "ticker",
            F.stack(F.lit(2), *columns, *(f"prev_{name}" for name in columns)).alias(
                *columns
            ),
        )
        warehouse.upsert(
            LATEST_BARS,
            _pivot_latest_two_closes(
                closes.unionByName(stored_closes.dropna()), columns
            ),
        )

    return start_stream(warehouse, LATEST_BARS.name, feed, process_batch, every)


def _pivot_latest_two_closes(closes: DataFrame, columns: list[str]) -> DataFrame:
    latest_two = top_per_key(
        get_latest_closes(closes), ["ticker"], [F.desc("date")], 2, "recency"
    )
    pivot_exprs = (
        F.max(F.when(F.col("recency") == recency, F.col(name))).alias(prefix + name)
        for recency, prefix in ((1, ""), (2, "prev_"))
        for name in columns
    )
    return (
        latest_two.groupBy("ticker")
        .agg(*pivot_exprs)
        .withColumn("day_return", F.col("close") / F.col("prev_close") - 1)
    )
