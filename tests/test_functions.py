"""Tests that check column expressions against reference results computed in plain Python."""

from datetime import date, datetime, timedelta, timezone

import numpy as np
from pyspark.sql import functions as F

from tapehouse.functions import dates, identifiers
from tapehouse.tables import TableSpec
from tests.support import make_dataframe


def evaluate_expression(spark, expression, rows, **column_types) -> list:
    return [
        row[0]
        for row in make_dataframe(spark, TableSpec("input", column_types), rows)
        .select(expression)
        .collect()
    ]


def test_previous_weekday_matches_numpy_over_ten_years():
    days = [date(2020, 1, 1) + timedelta(days=offset) for offset in range(3653)]
    assert (
        list(map(dates.previous_weekday, days))
        == np.busday_offset(days, -1, "forward").tolist()
    )


def test_count_weekdays_matches_numpy(spark):
    start_dates = [date(1969, 12, 25) + timedelta(days=offset) for offset in range(14)]
    date_ranges = [
        (start, start + timedelta(days=length))
        for start in start_dates
        for length in range(-1, 23)
    ]
    counts = evaluate_expression(
        spark, dates.count_weekdays("a", "b"), date_ranges, a="date", b="date"
    )
    assert counts == [
        np.busday_count(start, end + timedelta(days=1)) for start, end in date_ranges
    ]


def test_hour_start_ignores_dst_gap_in_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    rows = [("2024-03-10 02:59:59.999999",)]
    assert evaluate_expression(
        spark, dates.hour_start("t"), rows, t="timestamp_ntz"
    ) == [datetime(2024, 3, 10, 2)]


def test_timestamp_literal_is_utc(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    timestamp = datetime(2024, 8, 15, 23, tzinfo=timezone(timedelta(hours=2)))
    assert spark.range(1).select(dates.timestamp_literal(timestamp)).first()[
        0
    ] == datetime(2024, 8, 15, 21)


def test_parse_date_accepts_only_valid_dates_in_given_formats(spark):
    date_strings = [
        "2024-02-29",
        "29.02.2024",
        "2023-02-29",
        "20240229",
        "0000-01-01",
        "+2024-02-29",
        None,
    ]
    parse_expr = dates.parse_date(F.col("text"), ["yyyy-MM-dd", "dd.MM.yyyy"])
    assert (
        evaluate_expression(spark, parse_expr, zip(date_strings), text="string")
        == [date(2024, 2, 29)] * 2 + [None] * 5
    )


def test_pad_cik_does_not_truncate(spark):
    padded = evaluate_expression(
        spark,
        identifiers.pad_cik(F.col("cik")),
        zip(["77", "", "12345678901", None]),
        cik="string",
    )
    assert padded == ["0000000077", "0000000000", "12345678901", None]


def test_accession_number_is_last_path_segment_with_all_txt_removed(spark):
    filenames = ["a/b/c-1.txt", "c-2.txt.txt", "a.txt/", "x.txty"]
    accessions = evaluate_expression(
        spark,
        identifiers.extract_accession_number("name"),
        zip(filenames),
        name="string",
    )
    assert accessions == ["c-1", "c-2", "", "xy"]
