"""Tests for reading raw files from the landing zone. All file contents are synthetic."""

import os
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tapehouse import Landing
from tapehouse.errors import MissingColumnError, MissingInputError
from tapehouse.tables import PRICE_FEED
from tests.support import (
    make_arrow_table,
    make_feed_row,
    collect_sorted_rows,
    write_files,
    write_tables,
)

FEED_HEADER = (
    "Extra,TICKER,Bar_Time,Open,High,Low,Close,Volume,fetched_at,download_id\n"
)
FEED_LINE = "x,007,2024-01-19 16:00:00,1,2,0.5,NaN,300,2024-01-20 01:02:03,9\n"


def test_missing_input_error_includes_path(spark, tmp_path):
    with pytest.raises(MissingInputError, match="companies/"):
        Landing(spark, tmp_path).company_json()


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 2001)]
    files = {
        "listings/primary/a b+c.txt": "\r\n".join(lines),
        "listings/other/é.txt": "only\n",
    }
    landing = Landing(spark, write_files(tmp_path / "with space", files))
    assert collect_sorted_rows(landing.listing_lines()) == [
        ("other/é.txt", 1, "only"),
        *(
            ("primary/a b+c.txt", line_no, line)
            for line_no, line in enumerate(lines, start=1)
        ),
    ]


def test_company_json_returns_one_row_per_file(spark, tmp_path):
    landing = Landing(
        spark, write_files(tmp_path, {"companies/map.json": '{\n "0": {}\n}'})
    )
    assert collect_sorted_rows(landing.company_json()) == [
        ("companies/map.json", '{\n "0": {}\n}')
    ]


@pytest.mark.parametrize("packed", [False, True])
def test_index_lines_reads_only_requested_quarters(spark, tmp_path, packed):
    paths = [
        "2024/QTR1/master.idx",
        "2024/QTR2/master.idx",
        "2024/QTR2/x/y.idx",
        "2024/QTR22/z.idx",
    ]
    if packed:
        write_tables(tmp_path, index_lines=[(path, 1, "text") for path in paths])
    else:
        write_files(tmp_path / "index", dict.fromkeys(paths, "text"))
    landing = Landing(spark, tmp_path)
    assert collect_sorted_rows(
        landing.index_lines(["2024/QTR2", "2024/QTR3"]), "file_path"
    ) == list(zip(paths[1:3]))
    assert landing.index_lines([]).isEmpty()
    assert landing.index_lines().count() == 4


def test_document_file_is_read_as_successful_fetch_at_modification_time(
    spark, tmp_path, configure
):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    write_files(tmp_path, {"documents/filings/1/a-1.txt": "one\r\ntwo\n"})
    mtime = datetime(2024, 8, 12, 9, 30, tzinfo=timezone.utc).timestamp()
    os.utime(tmp_path / "documents/filings/1/a-1.txt", (mtime, mtime))
    assert collect_sorted_rows(Landing(spark, tmp_path).filing_bodies()) == [
        ("filings/1/a-1.txt", "one\r\ntwo\n", 200, "2024-08-12 09:30:00")
    ]


def test_csv_feed_conforms_to_declared_schema(spark, tmp_path):
    feed_df = Landing(
        spark, write_files(tmp_path, {"prices/a.csv": FEED_HEADER + FEED_LINE})
    ).price_feed()
    assert feed_df.dtypes == list(PRICE_FEED.types.items())
    assert collect_sorted_rows(feed_df, "ticker", "bar_time", "low", "volume") == [
        ("007", "2024-01-19 16:00:00", 0.5, 300)
    ]


def test_parquet_feed_ignores_column_case_and_extra_columns(spark, tmp_path, configure):
    configure("spark.sql.caseSensitive", True)
    table = make_arrow_table(
        PRICE_FEED, [make_feed_row("AAA", "2024-01-19", 5.0, "2024-01-20")]
    )
    table = table.rename_columns([name.title() for name in table.column_names])
    pq.write_table(
        table.append_column("Adj Close", pa.array([4.0])),
        tmp_path / "price_feed.parquet",
    )
    feed_df = Landing(spark, tmp_path).price_feed()
    assert feed_df.columns == PRICE_FEED.columns
    assert collect_sorted_rows(feed_df, "ticker", "close") == [("AAA", 5.0)]


@pytest.mark.parametrize("folder", ["prices", "price_feed.parquet"])
def test_empty_feed_folder_returns_empty_feed(spark, tmp_path, folder):
    (tmp_path / folder).mkdir()
    landing = Landing(spark, tmp_path)
    assert landing.price_feed().isEmpty()
    assert landing.stream_price_feed().so_far().dtypes == list(PRICE_FEED.types.items())


def test_price_feed_raises_on_missing_required_column(spark, tmp_path):
    pq.write_table(
        make_arrow_table(PRICE_FEED, []).drop_columns("volume"),
        tmp_path / "price_feed.parquet",
    )
    with pytest.raises(MissingColumnError, match="volume"):
        Landing(spark, tmp_path).price_feed()


@pytest.mark.parametrize("column", ["ticker", "bar_time", "close", "volume"])
def test_schema_validation_checks_each_parquet_file_and_allows_all_null_columns(
    spark, tmp_path, column
):
    folder = tmp_path / "price_feed.parquet"
    folder.mkdir()
    pq.write_table(make_arrow_table(PRICE_FEED, [{}]), folder / "a.parquet")
    assert Landing(spark, tmp_path).price_feed().count() == 1
    valid_table = make_arrow_table(
        PRICE_FEED, [make_feed_row("AAA", "2024-01-19", 5.0, "2024-01-20")]
    )
    pq.write_table(valid_table.drop_columns(column), folder / "b.parquet")
    with pytest.raises(
        MissingColumnError, match=f"b.parquet lacks required column: {column}$"
    ):
        Landing(spark, tmp_path).price_feed()


def test_each_csv_file_is_parsed_using_its_own_header(spark, tmp_path):
    reordered_csv = FEED_HEADER.replace("High,Low", '"Low",High') + FEED_LINE.replace(
        "x,007", '"x,y","B""B"'
    )
    write_files(
        tmp_path / "prices", {"a.csv": FEED_HEADER + FEED_LINE, "b.csv": reordered_csv}
    )
    feed_df = Landing(spark, tmp_path).price_feed()
    assert collect_sorted_rows(feed_df, "ticker", "high", "low") == [
        ("007", 2.0, 0.5),
        ('B"B', 0.5, 2.0),
    ]

    write_files(
        tmp_path / "prices", {"c.csv": FEED_HEADER.replace("Close", "Last") + FEED_LINE}
    )
    with pytest.raises(MissingColumnError, match="c.csv lacks required column: close"):
        Landing(spark, tmp_path).price_feed()


def test_price_feed_raises_on_truncated_csv_file(spark, tmp_path):
    landing = Landing(
        spark, write_files(tmp_path, {"prices/a.csv": FEED_HEADER + FEED_LINE[:30]})
    )
    with pytest.raises(Exception, match="a.csv has a line that does not fit"):
        landing.price_feed().collect()
