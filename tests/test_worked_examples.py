"""Test queries against hand-computed results to catch bugs they share with their reference SQL.

All tickers, filers and texts are synthetic.
"""

import math
import statistics
from collections.abc import Callable, Iterable
from datetime import date, timedelta

import pytest

from tapehouse.queries.catalog import QUERIES
from tests.support import (
    assert_same_rows,
    make_feed_row,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., list[tuple]]:
    return lambda name, **tables: collect_sorted_rows(
        QUERIES[name](spark, write_tables(tmp_path, **tables))
    )


def day(day_of_year: int) -> str:
    """Return the ISO date for the given day of 2024. Day 1 is a Monday."""
    return str(date(2023, 12, 31) + timedelta(days=day_of_year))


def make_price_history(
    ticker: str, closes: Iterable, volume: int | None = 10
) -> list[tuple]:
    """Build daily bars from day 1 with all OHLC prices equal to the close. An ellipsis skips that day."""
    return [
        (ticker, day(n), *[close] * 4, volume)
        for n, close in enumerate(closes, 1)
        if close is not ...
    ]


def entry(
    cik: str,
    form: str,
    day_of_year: int,
    filename: str = "f",
    company_name: str | None = None,
) -> tuple:
    return cik, company_name, form, day(day_of_year), filename


def test_price_jumps_use_inclusive_thresholds_and_flag_both_spike_legs(run):
    prices = make_price_history(
        "A", [10, 16, None, 10, 15.9, 15.9, 0, 31.8, 63.6]
    ) + make_price_history("B", [1000])
    assert run("price_jumps", raw_price=prices) == [
        ("A", day(2), 10, 16, 1.6, "spike"),
        ("A", day(4), 16, 10, 0.625, "spike"),
        ("A", day(8), 15.9, 31.8, 2, "step"),
        ("A", day(9), 31.8, 63.6, 2, "step"),
    ]


def test_restatements_compare_against_latest_valid_close(run):
    feed_records = [
        (1, 8, 10),
        (1, 4, 11),
        (1, 0, 12),
        (2, 3, 11),
        (2, 2, 11),
        (3, 8, 11),
        (4, 1, 11),
    ]
    feed = [
        make_feed_row("A", day(bar_day), close, day(fetch_day))
        for bar_day, close, fetch_day in feed_records
    ]
    prices = make_price_history("A", [8, 8, 8, None]) + make_price_history("a", [5])
    assert run("price_restatements", raw_price=prices, price_feed=feed) == [
        ("A", 3, 2, day(1), day(2), 3)
    ]


def test_gap_detection_ignores_days_with_under_ten_percent_of_tickers_trading(run):
    background_prices = [
        bar
        for n in range(9)
        for bar in make_price_history(f"T{n}", [1, 1, ..., 1, 1, ..., 1])
    ]
    prices = (
        background_prices
        + make_price_history("BUSY", [1] * 7)
        + make_price_history("GAP", [1, None, ..., ..., 1])
    )
    assert run("missing_market_days", raw_price=prices) == [
        ("GAP", day(2), day(4), 2),
        *((f"T{n}", day(6), day(6), 1) for n in range(9)),
    ]


def test_stale_price_runs_require_five_bars_and_span_gaps(run):
    prices = make_price_history(
        "A", [0, 0, math.nan, 0, ..., 0, 0, 2, 2, 2, 2]
    ) + make_price_history("B", [3] * 5, volume=None)
    assert run("stale_price_runs", raw_price=prices) == [
        ("A", day(1), day(7), 0, 5, 5),
        ("B", day(1), day(5), 3, 5, 0),
    ]


def test_refetch_ranges_merge_issues_up_to_a_week_apart(run):
    closes = [1, ..., *[1] * 7, -1, *[1] * 8, 2, 1]
    feed = [make_feed_row("A", day(19), 1.0, day(30))]
    assert run(
        "price_refetch_ranges",
        raw_price=make_price_history("A", closes) + make_price_history("B", [1] * 20),
        price_feed=feed,
    ) == [
        ("A", day(2), day(11), ["invalid", "missing"]),
        ("A", day(19), day(20), ["restated"]),
    ]


def test_max_drawdown_spans_last_peak_to_first_trough(run):
    prices = (
        make_price_history("A", [8, 6, 8, 4, 8, 4, 0])
        + make_price_history("DOWN", [4, 3])
        + make_price_history("UP", [1, 1, 2])
    )
    assert run("max_drawdown", raw_price=prices) == [
        ("A", 0.5, day(3), day(4), day(5)),
        ("DOWN", 0.25, day(1), day(2), None),
        ("UP", 0, None, None, None),
    ]


def test_moving_averages_and_volatility_require_full_windows(run):
    rows = run(
        "rolling_indicators", raw_price=make_price_history("A", [101, None, *[1] * 252])
    )
    volatility = statistics.stdev([-math.log(101), *[0] * 19]) * math.sqrt(252)
    expected = {
        19: (None, None, None, 101.0),
        20: (6.0, None, None, 101.0),
        21: (1.0, None, volatility, 101.0),
        50: (1.0, 3.0, 0.0, 101.0),
        252: (1.0, 1.0, 0.0, 101.0),
        253: (1.0, 1.0, 0.0, 1.0),
    }
    assert_same_rows(
        [rows[bar_num - 1][1:] for bar_num in expected],
        [(day(bar_num + 1), *expected[bar_num]) for bar_num in expected],
    )


def test_beta_uses_median_market_return_and_requires_sixty_returns(run):
    def make_oscillating_closes(amplitude: float, num_bars: int) -> list[float]:
        return [
            (1 + amplitude) ** ((n + 1) // 2) * (1 - amplitude) ** (n // 2)
            for n in range(num_bars)
        ]

    params_by_ticker = {
        "FLAT": (0, 61),
        "MARKET": (0.01, 61),
        "SHORT": (0.01, 60),
        "WILD": (0.05, 61),
    }
    prices = [
        bar
        for ticker, params in params_by_ticker.items()
        for bar in make_price_history(ticker, make_oscillating_closes(*params))
    ]
    expected = [
        ("FLAT", 60, 0.0, 0.0, None),
        ("MARKET", 60, 1.0, 0.0, 1.0),
        ("WILD", 60, 5.0, 0.0, 1.0),
    ]
    assert_same_rows(run("market_beta", raw_price=prices), expected)


def test_market_breadth_interpolates_median_and_uses_only_positive_volumes(run):
    prices = make_price_history("A", [2, 3, 3]) + make_price_history(
        "B", [2, 1], volume=-5
    )
    expected = [
        (day(2), 1, 1, 0, 0.0, math.sqrt(0.5), 30.0),
        (day(3), 0, 0, 1, 0.0, None, 30.0),
    ]
    assert_same_rows(run("market_breadth", raw_price=prices), expected)


def test_price_panel_forward_fills_weekend_close(run):
    assert run(
        "filled_price_panel",
        raw_price=make_price_history("A", [*[...] * 4, 1, 2, ..., 0, 3, None]),
    ) == [
        ("A", day(5), 1, day(5), False),
        ("A", day(8), 2, day(6), True),
        ("A", day(9), 3, day(9), False),
    ]


def test_monthly_bars_use_first_finite_open(run):
    bars = [
        ("A", day(1), math.inf, 9, 1, 2, None),
        ("A", day(31), 3, 4, None, 5, 7),
        ("A", day(30), 1, 99, 0, 0, 1),
    ]
    assert run(
        "monthly_bars", raw_price=[*bars, ("A", day(32), None, None, None, 6, None)]
    ) == [
        ("A", day(1), 3, 9, 1, 5, 7, 2),
        ("A", day(32), None, None, None, 6, None, 1),
    ]


def test_momentum_skips_latest_month_and_breaks_ties_by_ticker(run):
    closes = {
        "a": [1, 2, 50, None],
        "B": [2, 4, 1, 2],
        "C": [4, 2, 9, None],
        "LATE": [None, 1, 1, 1],
    }
    dates = ["2023-01-31", "2023-07-03", "2023-08-01", "2023-09-29"]
    prices = [
        dict(ticker=ticker, date=bar_date, close=close)
        for ticker in closes
        for bar_date, close in zip(dates, closes[ticker])
    ]
    assert run("momentum_ranks", raw_price=prices) == [
        ("2023-08-01", "B", 1, 1, 1, 1),
        ("2023-08-01", "C", -0.5, 3, 7, None),
        ("2023-08-01", "a", 1, 2, 4, None),
    ]


def test_load_coverage_includes_weekdays_without_active_tickers(run):
    prices = make_price_history("A", [..., ..., 1, None, 1]) + make_price_history(
        "B", [*[...] * 8, 1]
    )
    assert run("daily_load_coverage", raw_price=prices) == [
        (day(3), 1, 1, 1),
        (day(4), 1, 0, 0),
        (day(5), 1, 1, 1),
        (day(8), 0, 0, None),
        (day(9), 1, 1, 1),
    ]


def test_asof_join_matches_reports_from_day_after_filing(run):
    filing_index = [
        entry("1", "10-K", 1, "a"),
        entry("2", "10-Q", 1, "B"),
        entry("1", "10-K/A", 2),
        entry("2", "10-Q", 3),
    ]
    companies = [(" a ", "1"), ("A", "2"), ("A", "2")]
    result = run(
        "latest_report_asof",
        raw_price=make_price_history("A", [1, None, 1, 1]),
        dim_cik=companies,
        raw_filing_index=filing_index,
    )
    assert result == [
        ("A", day(1), None, None, None, None, None),
        ("A", day(2), "1", "10-K", day(1), "a", 1),
        ("A", day(3), "1", "10-K", day(1), "a", 2),
        ("A", day(4), "2", "10-Q", day(3), "f", 1),
    ]


def test_event_returns_use_last_bar_before_filing_as_baseline(run):
    filing_index = [
        entry("1", "10-K", n, filename)
        for n, filename in [(1, "early"), (3, "a"), (3, "b"), (8, "late")]
    ]
    prices = make_price_history("A", [2, 0, 3, 4, 5, 6, 8])
    result = run(
        "filing_event_returns",
        raw_price=prices,
        dim_cik=[("a", "1")],
        raw_filing_index=filing_index,
    )
    assert result == [("A", "10-K", day(3), day(1), 0.5, 3, None)]


def test_amendment_links_to_latest_original_on_or_before_filing_date(run):
    originals = [
        entry("1", "10-K", 5, "Z"),
        entry("1", "10-K", 5, "a"),
        entry("2", "10-Q", 1),
    ]
    amendments = [entry("1", "10-K/A", n) for n in (4, 5, 300)] + [
        entry("1", "10-Q/A", 9)
    ]
    assert run("amendment_links", raw_filing_index=originals + amendments) == [
        ("1", "10-K/A", day(4), "f", None, None, None),
        ("1", "10-K/A", day(5), "f", "a", day(5), 0),
        ("1", "10-K/A", day(300), "f", "a", day(5), 295),
        ("1", "10-Q/A", day(9), "f", None, None, None),
    ]


def test_filing_cadence_flags_only_intervals_over_135_days(run):
    periodic_reports = [
        entry("1", "10-K", 1),
        *(entry("1", "10-Q", n) for n in (1, 136, 272)),
    ]
    filing_index = [
        *periodic_reports,
        entry("2", "10-K", 165),
        entry("3", "10-K", 164),
        entry("4", "8-K", 300),
    ]
    assert run("filing_cadence", raw_filing_index=filing_index) == [
        ("1", 1, 3, day(1), day(272), 1, 136, 1, False),
        ("2", 1, 0, day(165), day(165), 0, None, 0, False),
        ("3", 1, 0, day(164), day(164), 0, None, 0, True),
    ]


def test_reverting_to_previous_company_name_starts_new_period(run):
    names = [
        (1, " Straße "),
        (2, "STRASSE"),
        (3, " "),
        (4, "Zed"),
        (4, "new"),
        (5, None),
        (6, "strasse"),
    ]
    filing_index = [
        entry("1", "8-K", day_of_year, str(name), name) for day_of_year, name in names
    ]
    assert run("company_name_history", raw_filing_index=filing_index) == [
        ("1", day(1), day(4), "STRASSE"),
        ("1", day(4), day(6), "NEW"),
        ("1", day(6), None, "STRASSE"),
    ]


def test_top_filers_break_ties_by_cik_and_report_share_of_annual_total(run):
    filing_index = [entry(cik, "8-K", 1) for cik in "abcdefghijklmno"] + [
        entry("o", "10-K", 2)
    ]
    assert run("top_filers", raw_filing_index=filing_index) == [
        (2024, 1, "o", 2, 2 / 16, "10-K"),
        *(
            (2024, rank, cik, 1, 1 / 16, "8-K")
            for rank, cik in enumerate("abcdefghi", 2)
        ),
    ]


def test_filing_sections_end_at_next_heading_or_end_of_body(run):
    text = "Item 1A.  Risks \r\nitem 2. no\r\n\r\nItem 3AB. no\nItem 1A.\n</TEXT>\nlost\nItem 9.End\nlast\n"
    filings = [
        dict(ticker="A", accession="x", content=text),
        dict(ticker="A", accession="y"),
    ]
    assert run("filing_sections", raw_filing=filings) == [
        ("A", "x", 1, "1A", "Risks", "item 2. no\n\nItem 3AB. no"),
        ("A", "x", 2, "1A", "", ""),
        ("A", "x", 3, "9", "End", "last\n"),
    ]


def test_text_changes_compare_against_previous_report_with_body(run):
    filings = [
        (
            "A",
            "1",
            "a",
            "10-K",
            day(1),
            "skip <TEXT>Red red, blue2old</TEXT> skip </TEXT>",
        ),
        ("A", "1", "b", "10-K", day(2), "<TEXT>12 34</TEXT>"),
        ("A", "1", "c", "10-K", day(3), "</TEXT><TEXT>never closed"),
        ("B", "1", "c", "10-K", day(3), "<TEXT>RED\r\ngrün blue blue</TEXT>"),
        ("C", "1", "c", "10-K", day(3), "<TEXT>another copy</TEXT>"),
        ("A", "1", "d", "10-Q", day(4), "<TEXT>red</TEXT>"),
        ("A", "1", "e", "10-K", None, "<TEXT>red</TEXT>"),
    ]
    assert_same_rows(
        run("filing_text_changes", raw_filing=filings),
        [("1", "c", "10-K", day(3), "a", 4, 1, 1, 4 / 6)],
    )


def test_retry_reason_is_most_severe_failure_of_latest_attempt(run):
    attempts = [
        *(("a", "", status, day(2)) for status in (200, 400, None)),
        ("b", "page", 500, day(1)),
        ("b", "text", None, day(2)),
        ("c", None, 399, day(1)),
        ("d", " ", 399, day(1)),
    ]
    reasons = [
        (filename, attempt_count, reason)
        for filename, attempt_count, *_, reason in run(
            "fetch_retry_list", filing_bodies=attempts
        )
    ]
    assert reasons == [
        ("a", 1, "http_error"),
        ("b", 2, "no_response"),
        ("c", 1, "empty"),
    ]


def test_crosswalk_exceptions_report_first_matching_issue(run):
    symbols = zip(["OK", " two ", "TWO", "AGAIN", "again", "NONE", None])
    companies = [
        ("ok", "1"),
        ("Two", "2"),
        ("Two", "3"),
        ("again", "4"),
        ("NONE", None),
        ("OK\t", "5"),
    ]
    assert run("crosswalk_exceptions", dim_ticker=symbols, dim_cik=companies) == [
        ("again", "repeated", 2, 1, 1),
        ("none", "no_company", 1, 1, 0),
        ("ok\t", "not_listed", 0, 1, 1),
        ("two", "several_ciks", 2, 2, 2),
    ]


def test_filing_audit_counts_code_points_and_uses_exact_matching(run):
    texts = {
        "a": "<FILING>😀</FILING>",
        "b": "<FILING>",
        "c": " <FILING></FILING>",
        "d": " \t\r\n",
        "e": None,
    }
    filings = [
        ("A", "1" if accession < "e" else "2", accession, None, None, text)
        for accession, text in texts.items()
    ]
    filing_index = [entry("1", "8-K", 1, "x/a.txt.txt"), entry("2", "10-K", 1, "b")]
    assert run(
        "stored_filing_audit",
        raw_filing=filings,
        raw_filing_index=filing_index,
        dim_cik=[("A", "1"), ("a", "2")],
    ) == [
        ("A", "a", 18, "ok", True, True),
        ("A", "b", 8, "truncated", False, True),
        ("A", "c", 18, "not_a_filing", False, True),
        ("A", "d", 4, "blank", False, True),
        ("A", "e", 0, "blank", False, False),
    ]


def test_filing_backlog_expects_one_document_per_distinct_ticker(run):
    companies = [("A", "1"), ("A", "1"), ("B", "1"), (None, "1")]
    filing_index = [entry("1", "10-K", 1, "x/a.txt")]
    result = run(
        "filing_backlog",
        dim_cik=companies,
        raw_filing_index=filing_index,
        raw_filing=[("A", "9", "a")],
    )
    assert result == [
        (period, "10-K", 2, 1, 1, 0.5) for period in ("2024", "2024-Q1", "all")
    ]


def test_bar_validation_reports_multiple_violations_but_skips_range_check_when_high_below_low(
    run,
):
    bars = [
        (1, 1, 1, 1, 0),
        (None, 1, 2, 3, -1),
        (0.00001, 2, 1, 2, 5),
        (9, math.inf, 1, 9, None),
    ]
    assert run(
        "bar_validation",
        raw_price=[("A", day(n), *bar) for n, bar in enumerate(bars, 1)],
    ) == [
        *(
            ("A", day(2), rule)
            for rule in ("bad_volume", "high_below_low", "missing_price")
        ),
        *(("A", day(3), rule) for rule in ("outside_range", "zero_price")),
        *(("A", day(4), rule) for rule in ("bad_volume", "missing_price")),
    ]


def test_feed_key_conflicts_treat_nan_and_null_as_equal(run):
    closes = {"A": [math.nan, None], "B": [1, 1, 3], "a": [1], None: [1, 1]}
    feed = [
        make_feed_row(ticker, day(1), close, day(2))
        for ticker in closes
        for close in closes[ticker]
    ]
    assert run("feed_key_conflicts", price_feed=feed) == [
        ("A", day(1), 2, 1, 1, None, None),
        ("B", day(1), 3, 1, 2, 1, 3),
    ]


def test_daily_returns_skip_invalid_closes(run):
    expected = [
        ("A", day(4), day(1), 1.0, math.log(2)),
        ("A", day(5), day(4), 0.0, 0.0),
    ]
    assert_same_rows(
        run(
            "daily_returns",
            raw_price=make_price_history("A", [2, 0.00001, math.inf, 4, 4]),
        ),
        expected,
    )


def test_symbol_changes_are_case_sensitive(run):
    lines = [
        ("other/a", n, line)
        for n, line in enumerate(["Name|ACT Symbol", "|KEPT", "|abc", "|aTest"], 1)
    ]
    stored_tables = dict(
        dim_ticker=zip(["KEPT", "ABC", "ABC", None]),
        raw_price=make_price_history("ABC", [1, None]),
    )
    assert run("symbol_changes", listing_lines=lines, **stored_tables) == [
        ("ABC", "removed", day(2)),
        ("abc", "added", None),
    ]


def test_ticker_remapped_to_new_cik_is_reported_as_removed_and_added(run):
    body = '{"0": {"cik_str": 2, "ticker": "A", "title": "New"}, "1": {"cik_str": 3, "ticker": "B"}}'
    stored_companies = [
        ("A", "0000000001", "Old"),
        ("B", "0000000003", "b"),
        ("B", "0000000003", "Z"),
    ]
    assert run(
        "company_map_changes", company_json=[("f", body)], dim_cik=stored_companies
    ) == [
        ("A", "0000000001", "removed", "Old", None),
        ("A", "0000000002", "added", None, "New"),
        ("B", "0000000003", "retitled", "Z", None),
    ]


def test_ticker_readiness_requires_single_cik_report_and_previous_day_close(run):
    assert run(
        "ticker_readiness",
        dim_ticker=zip([" A ", "a", "B", "C"]),
        dim_cik=[("A", "1"), ("a", "1"), ("B", "2")],
        raw_price=[
            dict(ticker=ticker, date=f"2024-08-{day_of_month}", close=1)
            for ticker, day_of_month in [("A", 14), ("a", 14), ("B", 13)]
        ],
        raw_filing_index=[entry("1", "10-K", 1), entry("1", "8-K", 2)],
        raw_filing=[("A", "1", "x"), ("a", "1", "x"), ("B", "2", "y")],
    ) == [
        ("a", 1, 1, "2024-08-14", 1, day(1), 1, True),
        ("b", 1, 1, "2024-08-13", 0, None, 1, False),
        ("c", 0, 0, None, 0, None, 0, False),
    ]


def test_repeated_accessions_treat_different_line_endings_as_distinct_content(run):
    records = [
        ("a", "1", "x", "t\n"),
        ("B", "1", "x", "t\r\n"),
        ("C", "2", "x", None),
        ("a", "1", "y", "t"),
    ]
    filings = [(*key, None, None, text) for *key, text in records]
    assert run("repeated_accessions", raw_filing=filings) == [
        ("x", 3, ["B", "C", "a"], 2, 2)
    ]
