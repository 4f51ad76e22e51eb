"""Streaming ingestion of prices, index entries and filing documents from the landing zone.

The target table is the only deduplication state. A watermark would drop the history of a newly
listed ticker, and without one Spark's streaming deduplication would keep every key on the executors forever.

For prices and documents, the earliest fetched record per key is kept regardless of file arrival order.
Streamed rows are therefore stored with ``fetched_at``, which is not in the declared table schema,
and are replaced if a record fetched earlier arrives. Rows without ``fetched_at`` are never updated.
"""

import logging
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapehouse.functions.identifiers import extract_accession_number
from tapehouse.operators import filing_index
from tapehouse.operators.dedupe import first_per_key
from tapehouse.operators.feed import VALUE_COLUMNS, normalize_feed, has_null_key
from tapehouse.operators.filing_queue import (
    join_texts,
    download_succeeded,
    queue_to_filings,
)
from tapehouse.operators.joins import prefilter
from tapehouse.sources.landing import FileStream
from tapehouse.sources.scratch import materialize
from tapehouse.sources.warehouse import INSERTED, UPDATED, Warehouse
from tapehouse.streaming.runner import start_stream
from tapehouse.tables import (
    FILING_INDEX,
    FILING_QUEUE,
    FILINGS,
    INDEX_LINES,
    PRICES,
    TableSpec,
)

log = logging.getLogger(__name__)

STREAMED_PRICES = PRICES.with_columns(fetched_at="timestamp_ntz")
STREAMED_FILINGS = FILINGS.with_columns(fetched_at="timestamp_ntz")

PRICE_BATCHES = TableSpec(
    "log_price_stream",
    dict(
        batch_id="bigint", rows_read="bigint", rows_rejected="bigint", oldest_bar="date"
    ),
    key=("batch_id",),
)
REJECTED_STREAM_LINES = TableSpec(
    "log_index_stream", dict(**INDEX_LINES.types, verdict="string"), key=INDEX_LINES.key
)


def stream_prices(
    warehouse: Warehouse, feed: FileStream, every: str | None = None
) -> StreamingQuery:
    """Stream bars into the price table, keeping the earliest fetched per key, however old the bar is.

    ``PRICE_BATCHES`` records each micro-batch's row count and the number rejected for a null key.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        bar_date = F.col("bar_time").cast("date")
        yearly_stats_df = materialize(
            batch_df.groupBy(F.year(bar_date).alias("year")).agg(
                F.count("*").alias("rows_read"),
                F.count_if(has_null_key()).alias("rows_rejected"),
                F.min(bar_date).alias("first"),
                F.max(bar_date).alias("last"),
            )
        )
        metrics_df = yearly_stats_df.agg(
            F.lit(batch_id), F.sum("rows_read"), F.sum("rows_rejected"), F.min("first")
        )
        warehouse.upsert(
            PRICE_BATCHES, metrics_df.toDF(*PRICE_BATCHES.columns).fillna(0)
        )
        # Use one date range per year so that a single old bar does not force a scan of every later year.
        date_filters = {
            row.year: F.col("date").between(row.first, row.last)
            for row in yearly_stats_df.dropna().collect()
        }
        check_unchanged = warehouse.unchanged(PRICES)
        existing_df = warehouse.read(
            STREAMED_PRICES, missing_ok=True, periods=list(date_filters)
        )
        in_range_df = existing_df.filter(
            reduce(or_, date_filters.values(), F.lit(False))
        )
        warehouse.merge(
            STREAMED_PRICES,
            get_bar_upserts(normalize_feed(batch_df), in_range_df),
            check_unchanged,
        )

    return start_stream(warehouse, PRICES.name, feed, process_batch, every)


def get_bar_upserts(bars_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the earliest fetched bar per key, if the key is new or the bar precedes the existing streamed row."""
    key_columns = list(PRICES.key)
    nulls_last_fields = [
        field for name in VALUE_COLUMNS for field in (F.isnull(name), F.col(name))
    ]
    sort_key = F.when(
        F.isnotnull("fetched_at"), F.struct("fetched_at", *nulls_last_fields)
    )
    existing_keys_df = prefilter(
        existing_df, bars_df.select("ticker").distinct()
    ).select(*key_columns, F.lit(True).alias("is_stored"), sort_key.alias("held"))
    return (
        first_per_key(
            bars_df, key_columns, ["fetched_at", *map(F.asc_nulls_last, VALUE_COLUMNS)]
        )
        .join(existing_keys_df, key_columns, "left")
        .withColumn("action", _merge_action(sort_key))
        .dropna(subset="action")
    )


def stream_index(
    warehouse: Warehouse,
    lines: FileStream,
    every: str | None = None,
    date_formats: Sequence[str] = filing_index.DATE_FORMATS,
) -> StreamingQuery:
    """Append new entries from each arriving index file, including newer copies of past quarters.

    Lines that produce no entry are written to ``REJECTED_STREAM_LINES`` with their ``verdict``. A packed
    file may span several micro-batches, so its preamble is reprocessed with each later part. The
    preamble contains the file's header or, if none has arrived yet, all lines received so far.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        preambles_df = (
            warehouse.read(REJECTED_STREAM_LINES, missing_ok=True)
            .filter(F.col("verdict") == filing_index.PREAMBLE)
            .join(batch_df.select("file_path").distinct(), "file_path", "left_semi")
            .join(batch_df, list(INDEX_LINES.key), "left_anti")
        )
        # Files usually arrive in a single batch, so skip the union to keep the query plans below simple.
        if not preambles_df.isEmpty():
            batch_df = batch_df.unionByName(materialize(preambles_df.drop("verdict")))
        classified_df = materialize(filing_index.classify_lines(batch_df, date_formats))
        rejected_count, min_date_filed = classified_df.agg(
            F.count_if(filing_index.is_rejected()), F.min("date_filed")
        ).first()
        log.info("batch %d has %d rejected index lines", batch_id, rejected_count)

        check_unchanged = warehouse.unchanged(FILING_INDEX)
        existing_df = warehouse.read(FILING_INDEX, missing_ok=True)
        recent_df = existing_df.filter(F.col("date_filed") >= F.lit(min_date_filed))
        warehouse.append(
            FILING_INDEX,
            filing_index.find_new_entries(classified_df, recent_df),
            check_unchanged,
        )
        skipped_df = classified_df.filter(F.col("verdict") != filing_index.ACCEPTED)
        warehouse.upsert(
            REJECTED_STREAM_LINES,
            skipped_df.select(REJECTED_STREAM_LINES.columns).distinct(),
        )

    return start_stream(warehouse, FILING_INDEX.name, lines, process_batch, every)


def stream_filings(
    warehouse: Warehouse, attempts: FileStream, every: str | None = None
) -> StreamingQuery:
    """Store the earliest successful download of each filing that is queued when the stream starts."""
    queued_df = queue_to_filings(warehouse.read(FILING_QUEUE))

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        check_unchanged = warehouse.unchanged(FILINGS)
        existing_df = warehouse.read(STREAMED_FILINGS, missing_ok=True)
        warehouse.merge(
            STREAMED_FILINGS,
            get_document_upserts(queued_df, batch_df, existing_df),
            check_unchanged,
        )

    return start_stream(warehouse, FILINGS.name, attempts, process_batch, every)


def get_document_upserts(
    queued_df: DataFrame, attempts: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return the earliest download per queued filing, if it is new or precedes the existing streamed row."""
    key_columns = list(FILINGS.key)
    sort_columns = ["fetched_at", "cik", "form_type", "filing_date", "content"]
    documents_df = first_per_key(
        attempts.filter(download_succeeded()), ["filename"], ["fetched_at", "content"]
    )
    fetch_times_df = materialize(attempts.select("filename", "fetched_at"))
    batch_filings_df = prefilter(queued_df, fetch_times_df.select("filename"))
    matched_df = prefilter(
        existing_df,
        fetch_times_df.select(extract_accession_number("filename").alias("accession")),
    )

    # Only rows fetched at or after the batch's earliest fetch can be replaced. Parquet statistics
    # let the scan skip the content of all other rows.
    min_fetched_at = fetch_times_df.agg(F.min("fetched_at")).scalar()
    update_candidates_df = matched_df.filter(
        F.isnotnull("fetched_at") & (F.col("downloaded_at") >= min_fetched_at)
    )
    return (
        first_per_key(
            join_texts(batch_filings_df, documents_df), key_columns, sort_columns
        )
        .join(
            matched_df.select(*key_columns, F.lit(True).alias("is_stored")),
            key_columns,
            "left",
        )
        .join(
            update_candidates_df.select(
                *key_columns, F.struct(*sort_columns).alias("held")
            ).hint("merge"),
            key_columns,
            "left",
        )
        .withColumns(
            {
                "action": _merge_action(F.struct(*sort_columns)),
                "downloaded_at": F.col("fetched_at"),
            }
        )
        .dropna(subset="action")
    )


def _merge_action(sort_key: Column) -> Column:
    return F.when(F.isnull("is_stored"), INSERTED).when(
        sort_key < F.col("held"), UPDATED
    )
