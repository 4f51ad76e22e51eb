"""Test that streams produce the same tables regardless of file arrival order, restarts and batch replays."""

import os
import time
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tapehouse import Landing, Warehouse
from tapehouse.operators.feed import normalize_feed
from tapehouse.operators.filing_index import is_rejected
from tapehouse.operators.price_quality import price_quality
from tapehouse.queries import AS_OF
from tapehouse.sources.versions import VersionedFolder
from tapehouse.streaming import loads, monitors
from tapehouse.tables import (
    FILING_BODIES,
    FILING_INDEX,
    FILING_QUEUE,
    FILINGS,
    INDEX_LINES,
    PRICE_FEED,
    PRICES,
    TableSpec,
)
from tests.landed_files import FEED_FILE, INDEX_FILE
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    make_arrow_table,
    assert_same_rows,
    make_feed_row,
    make_line_rows,
    make_dataframe,
    collect_sorted_rows,
    write_files,
)


class FileStreamHarness:
    """Writes files to the landing folder one at a time and streams them with one file per micro-batch."""

    def __init__(self, warehouse: Warehouse, folder: Path):
        self.warehouse, self.folder = warehouse, folder
        self.landing = Landing(warehouse.spark, folder)
        self._numbers = count()

    def land(self, table: TableSpec, *rows) -> None:
        parquet_dir = self.folder / f"{table.name}.parquet"
        parquet_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table, rows),
            parquet_dir / f"{next(self._numbers)}.parquet",
        )

    def run(self, start, read_stream) -> None:
        start(
            self.warehouse, read_stream(self.landing, files_per_batch=1)
        ).awaitTermination()

    def run_with_a_crash(self, start, read_stream) -> None:
        """Inject a failure right after the next micro-batch's first write, then restart to replay the batch."""
        original_publish = VersionedFolder.publish

        def publish_and_fail(folder, version):
            original_publish(folder, version)
            raise InterruptedError(INJECTED_FAILURE_MESSAGE)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match=INJECTED_FAILURE_MESSAGE
        ):
            patch.setattr(VersionedFolder, "publish", publish_and_fail)
            self.run(start, read_stream)
        self.run(start, read_stream)


@pytest.fixture
def deliveries(warehouse, tmp_path) -> FileStreamHarness:
    return FileStreamHarness(warehouse, tmp_path / "landing")


def test_keeps_earliest_fetched_bar_when_files_arrive_out_of_order(
    warehouse, deliveries
):
    stream = (loads.stream_prices, Landing.stream_price_feed)
    warehouse.append(
        PRICES, make_dataframe(warehouse.spark, PRICES, [("A", "2024-08-01")])
    )
    deliveries.land(
        PRICE_FEED,
        make_feed_row("A", "2024-08-01", 1.0, "2024-08-10"),
        make_feed_row("A", "2024-08-02", 2.0, "2024-08-10"),
        make_feed_row("A", "2024-08-03", 3.0, "2024-08-10"),
        make_feed_row("A", "2024-08-04", None, "2024-08-10"),
        make_feed_row(None, "2024-08-04", 4.0, "2024-08-10"),
    )
    deliveries.run(*stream)
    warehouse.compact(loads.STREAMED_PRICES)
    deliveries.land(
        PRICE_FEED,
        make_feed_row("A", "2024-08-02", 20.0, "2024-08-09"),
        make_feed_row("A", "2024-08-03", 0.3, "2024-08-11"),
        make_feed_row("A", "2024-08-04", 40.0, "2024-08-10"),
        make_feed_row("B", "1999-01-04", 5.0, "2024-08-11"),
    )
    deliveries.run_with_a_crash(*stream)
    assert collect_sorted_rows(warehouse.read(PRICES), "ticker", "date", "close") == [
        ("A", "2024-08-01", None),
        ("A", "2024-08-02", 20.0),
        ("A", "2024-08-03", 3.0),
        ("A", "2024-08-04", 40.0),
        ("B", "1999-01-04", 5.0),
    ]
    assert collect_sorted_rows(
        warehouse.read(loads.PRICE_BATCHES).drop("oldest_bar")
    ) == [(0, 5, 1), (1, 4, 0)]


def test_updated_index_file_inserts_only_new_entries(warehouse, deliveries):
    updated_index = INDEX_FILE + "9|New Inc|10-K|2024-03-05|data/9/n-1.txt\n"
    write_files(
        deliveries.folder / "index/2024/QTR1",
        {"first.idx": INDEX_FILE, "second.idx": updated_index},
    )
    deliveries.run_with_a_crash(loads.stream_index, Landing.stream_index_lines)
    assert warehouse.read(FILING_INDEX).count() == 8
    assert (
        warehouse.read(loads.REJECTED_STREAM_LINES).filter(is_rejected()).count() == 8
    )


def write_backdated_files(folder: Path, files: dict[str, str]) -> None:
    """Write files with year-old timestamps to simulate a restore from backup."""
    write_files(folder, files)
    for name in files:
        os.utime(folder / name, (time.time() - 365 * 86_400,) * 2)


def test_loads_backdated_and_overwritten_index_files(warehouse, deliveries):
    stream = (
        partial(loads.stream_index, date_formats=["yyyy-MM-dd", "MM/dd/yyyy"]),
        Landing.stream_index_lines,
    )
    write_files(
        deliveries.folder,
        {"index/2024/QTR1/master.idx": "CIK|\n1|A|10-K|2024-01-02|a\n"},
    )
    deliveries.run(*stream)
    late_files = {
        "index/2024/QTR1/master.idx": "Note\nCIK|\n1|A|10-K|2024-01-02|a\n1|A|10-K|01/03/2024|b\n",
        "index/2019/QTR1/master.idx": "CIK|\n1|A|10-K|2019-01-02|c\n",
    }
    write_backdated_files(deliveries.folder, late_files)
    deliveries.run(*stream)
    assert collect_sorted_rows(warehouse.read(FILING_INDEX), "filename") == list(
        zip("abc")
    )


def test_loads_backdated_and_previously_empty_documents(warehouse, deliveries):
    stream = (loads.stream_filings, Landing.stream_filing_bodies)
    queue = [
        dict(ticker="A", cik="1", filename=f"{name}.txt") for name in ("a", "b", "[c]")
    ]
    warehouse.replace(
        FILING_QUEUE, make_dataframe(warehouse.spark, FILING_QUEUE, queue)
    )
    write_files(deliveries.folder / "documents", {"a.txt": "one", "b.txt": ""})
    deliveries.run(*stream)
    write_backdated_files(
        deliveries.folder / "documents", {"b.txt": "two", "[c].txt": "three"}
    )
    deliveries.run(*stream)
    assert collect_sorted_rows(warehouse.read(FILINGS), "content") == [
        ("one",),
        ("three",),
        ("two",),
    ]


def test_loads_backdated_feed_file_and_rejects_file_with_missing_column(
    warehouse, deliveries
):
    stream = (loads.stream_prices, Landing.stream_price_feed)
    write_files(deliveries.folder, {"prices/a.csv": FEED_FILE})
    deliveries.run(*stream)
    write_backdated_files(
        deliveries.folder, {"prices/b.csv": FEED_FILE.replace("AAA", "OLD")}
    )
    write_files(
        deliveries.folder,
        {"prices/c.csv": FEED_FILE.replace("AAA", "BAD").replace("close", "last")},
    )
    with pytest.raises(
        StreamingQueryException, match="c.csv lacks required column: close"
    ):
        deliveries.run(*stream)
    (deliveries.folder / "prices/c.csv").unlink()
    deliveries.run(*stream)
    assert collect_sorted_rows(warehouse.read(PRICES).groupBy("ticker").count()) == [
        ("AAA", 3),
        ("OLD", 3),
        ("UNLISTED", 1),
    ]


def test_loads_parquet_index_lines_split_across_batches_with_late_header(
    warehouse, deliveries
):
    lines = make_line_rows("2024/QTR1/master.idx", INDEX_FILE.rstrip())
    for chunk in (lines[:2] + lines[3:6], lines[2:3], lines[6:]):
        deliveries.land(INDEX_LINES, *chunk)
        deliveries.run(loads.stream_index, Landing.stream_index_lines)
    assert warehouse.read(FILING_INDEX).count() == 7
    assert (
        warehouse.read(loads.REJECTED_STREAM_LINES).filter(is_rejected()).count() == 4
    )


def test_keeps_earliest_successful_download_when_files_arrive_out_of_order(
    warehouse, deliveries
):
    spark = warehouse.spark
    stream = (loads.stream_filings, Landing.stream_filing_bodies)
    queue = [dict(ticker="A", cik="1", filename=f"x/{name}.txt") for name in "abcde"]
    warehouse.replace(FILING_QUEUE, make_dataframe(spark, FILING_QUEUE, queue))
    existing_filing = dict(
        ticker="A", cik="1", accession="d", content="stored", downloaded_at="2024-08-20"
    )
    warehouse.append(FILINGS, make_dataframe(spark, FILINGS, [existing_filing]))
    deliveries.land(
        FILING_BODIES,
        ("x/a.txt", "retry", 200, "2024-08-13"),
        ("x/b.txt", "tie 2", 200, "2024-08-13"),
        ("x/c.txt", "error page", 503, "2024-08-11"),
        ("x/e.txt", "", 200, "2024-08-11"),
        ("x/unqueued.txt", "text", 200, "2024-08-11"),
    )
    deliveries.run(*stream)
    deliveries.land(
        FILING_BODIES,
        ("x/a.txt", "first", 200, "2024-08-12"),
        ("x/b.txt", "tie 1", 200, "2024-08-13"),
        ("x/c.txt", " ", 200, "2024-08-14"),
        ("x/d.txt", "again", 200, "2024-08-12"),
    )
    deliveries.run_with_a_crash(*stream)
    assert collect_sorted_rows(
        warehouse.read(FILINGS), "accession", "content", "downloaded_at"
    ) == [
        ("a", "first", "2024-08-12 00:00:00"),
        ("b", "tie 1", "2024-08-13 00:00:00"),
        ("c", " ", "2024-08-14 00:00:00"),
        ("d", "stored", "2024-08-20 00:00:00"),
    ]


def test_polling_stream_ingests_raw_documents_as_they_arrive(warehouse, deliveries):
    queue = [dict(ticker="A", cik="1", filename=f"x/{name}.txt") for name in "ab"]
    warehouse.replace(
        FILING_QUEUE, make_dataframe(warehouse.spark, FILING_QUEUE, queue)
    )
    write_files(
        deliveries.folder,
        {"documents/x/a.txt": "one\nline more", "incoming/b.txt": "two"},
    )
    query = loads.stream_filings(
        warehouse, deliveries.landing.stream_filing_bodies(), every="1 second"
    )
    try:
        query.processAllAvailable()
        (deliveries.folder / "incoming/b.txt").rename(
            deliveries.folder / "documents/x/b.txt"
        )
        deadline = time.monotonic() + 120
        while warehouse.read(FILINGS).count() < 2 and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(warehouse.read(FILINGS), "accession", "content") == [
        ("a", "one\nline more"),
        ("b", "two"),
    ]


def test_late_bar_reduces_gap_in_streaming_quality_scores(warehouse, deliveries):
    stream = (
        partial(monitors.stream_feed_quality, as_of=AS_OF),
        Landing.stream_price_feed,
    )
    initial_rows = [
        make_feed_row(ticker, f"2024-08-{day}", 1.0, "2024-08-15")
        for ticker in "AB"
        for day in ("01", "14")
    ]
    deliveries.land(PRICE_FEED, *initial_rows)
    deliveries.run(*stream)
    assert collect_sorted_rows(
        warehouse.read(monitors.FEED_QUALITY), "largest_gap_days"
    ) == [(12,), (12,)]

    deliveries.land(
        PRICE_FEED, initial_rows[0], make_feed_row("A", "2024-08-07", 4.0, "2024-08-08")
    )
    deliveries.run_with_a_crash(*stream)
    scores = warehouse.read(monitors.FEED_QUALITY)
    assert collect_sorted_rows(
        scores, "ticker", "largest_gap_days", "num_data_points"
    ) == [("A", 6, 4), ("B", 12, 2)]
    batch_scores = price_quality(normalize_feed(deliveries.landing.price_feed()), AS_OF)
    assert_same_rows(scores.collect(), batch_scores.collect())

    assert collect_sorted_rows(scores, "has_recent_data") == [(True,), (True,)]
    deliveries.run(
        partial(monitors.stream_feed_quality, as_of=AS_OF.replace(day=16)),
        Landing.stream_price_feed,
    )
    assert collect_sorted_rows(
        warehouse.read(monitors.FEED_QUALITY), "has_recent_data"
    ) == [(False,), (False,)]


def test_latest_bars_apply_corrections_and_ignore_stale_updates(warehouse, deliveries):
    stream = (monitors.stream_latest_bars, Landing.stream_price_feed)
    deliveries.land(
        PRICE_FEED,
        make_feed_row("A", "2024-08-13", 10.0, "2024-08-14"),
        make_feed_row("A", "2024-08-14", 11.0, "2024-08-14"),
        make_feed_row("B", "2024-08-14", 5.0, "2024-08-14"),
    )
    deliveries.run(*stream)
    deliveries.land(
        PRICE_FEED,
        make_feed_row("A", "2024-08-01", 1.0, "2024-08-15"),
        make_feed_row("A", "2024-08-13", 9.0, "2024-08-13"),
        make_feed_row("A", "2024-08-14", 15.0, "2024-08-15"),
        make_feed_row("A", "2024-08-15", 0.0, "2024-08-15"),
    )
    deliveries.run_with_a_crash(*stream)
    latest_bars = warehouse.read(monitors.LATEST_BARS)
    assert collect_sorted_rows(
        latest_bars, "ticker", "date", "close", "prev_close", "day_return"
    ) == [
        ("A", "2024-08-14", 15.0, 10.0, 0.5),
        ("B", "2024-08-14", 5.0, None, None),
    ]


def test_hourly_metrics_count_late_rows_and_downloads_exactly_once(
    warehouse, deliveries
):
    stream = (monitors.stream_feed_hours, Landing.stream_price_feed)
    duplicate_row = make_feed_row("A", "2024-08-07", 1.0, "2024-08-14 09:00")
    deliveries.land(
        PRICE_FEED,
        duplicate_row,
        make_feed_row(None, "2024-08-06", 1.0, "2024-08-14 09:59:59"),
    )
    deliveries.land(
        PRICE_FEED, make_feed_row("A", "2024-08-15", 1.0, "2024-08-15 10:00")
    )
    deliveries.run(*stream)
    deliveries.land(
        PRICE_FEED, duplicate_row, make_feed_row(None, None, None, "2024-08-14 09:30")
    )
    deliveries.run_with_a_crash(*stream)
    assert collect_sorted_rows(warehouse.read(monitors.FEED_HOURS)) == [
        ("2024-08-14 09:00:00", 4, 1, 1, 2, 1, 1),
        ("2024-08-15 10:00:00", 1, 1, 1, 0, 0, 0),
    ]


def test_micro_batch_reads_and_writes_only_affected_date_partitions(
    warehouse, deliveries
):
    stream = (monitors.stream_fetch_outages, Landing.stream_filing_bodies)
    deliveries.land(
        FILING_BODIES,
        *(("a", None, 500, f"2024-07-{day:02} 23:50") for day in range(1, 21)),
    )
    deliveries.run(*stream)
    totals_dir = Path(monitors.get_totals_folder(warehouse, monitors.FETCH_OUTAGES))
    unaffected_files = set(totals_dir.glob("*/*/*.parquet")) - set(
        totals_dir.glob("part=2024-07-1[01]/*/*")
    )
    for path in unaffected_files:
        path.write_bytes(b"made unreadable for the test")

    deliveries.land(FILING_BODIES, ("b", "text", 200, "2024-07-11 00:10"))
    deliveries.run(*stream)
    assert len(unaffected_files) == 18 and len(list(totals_dir.glob("*/batch=*"))) == 22
    assert collect_sorted_rows(
        warehouse.read(monitors.FETCH_OUTAGES).filter("NOT is_outage")
    ) == [
        *((f"2024-07-10 23:{minute}:00", 2, 1, False) for minute in (15, 30, 45)),
        ("2024-07-11 00:00:00", 1, 0, False),
    ]


def test_late_successful_fetch_clears_outage(warehouse, deliveries):
    stream = (monitors.stream_fetch_outages, Landing.stream_filing_bodies)
    deliveries.land(
        FILING_BODIES,
        ("a", None, None, "2024-08-14 10:00"),
        ("b", "", 200, "2024-08-14 10:44"),
    )
    deliveries.run(*stream)
    assert (
        collect_sorted_rows(warehouse.read(monitors.FETCH_OUTAGES), "is_outage")
        == [(True,)] * 6
    )

    deliveries.land(FILING_BODIES, ("a", "text", 200, "2024-08-14 10:00"))
    deliveries.run_with_a_crash(*stream)
    assert collect_sorted_rows(warehouse.read(monitors.FETCH_OUTAGES)) == [
        ("2024-08-14 09:15:00", 1, 0, False),
        ("2024-08-14 09:30:00", 1, 0, False),
        ("2024-08-14 09:45:00", 2, 1, False),
        ("2024-08-14 10:00:00", 2, 1, False),
        ("2024-08-14 10:15:00", 1, 1, True),
        ("2024-08-14 10:30:00", 1, 1, True),
    ]
