"""Test price quality scores against worked examples and a plain Python reference implementation."""

import math
import statistics
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapehouse.operators.price_quality import price_quality
from tapehouse.tables import PRICE_QUALITY, PRICES, TableSpec
from tests.support import bars, make_dataframe, collect_sorted_rows

MONDAY = date(2024, 1, 22)

# Maps each ticker to (days before MONDAY, close) pairs.
PRICE_HISTORIES = {
    "CLEAN": [(7, 10), (6, 11), (5, 12), (4, 13), (3, 14), (0, 15)],
    "DUPS": [(4, 10), (4, 10), (4, 11), (3, 12)],
    "GAPS": [(25, 1), (21, 2), (16, 3), (10, 4), (3, 5)],
    "HALF": [(34, 1), (3, 3)],
    "ONE": [(1, 7)],
    "SAMEDAY": [(3, 5), (3, 6)],
    "TWIN": [(3, 5), (3, 5)],
    "ZERO": [(7, 0), (6, 0.00001), (5, -1), (4, 0.00002), (3, None)],
    "UNUSABLE": [(3, None), (2, math.nan), (1, math.inf)],
}


def test_scores_match_worked_examples(spark):
    rows = [
        dict(ticker=ticker, date=MONDAY - timedelta(days=days_ago), close=close)
        for ticker, history in PRICE_HISTORIES.items()
        for days_ago, close in history
    ]
    scores = price_quality(make_dataframe(spark, PRICES, rows), MONDAY)
    assert scores.dtypes == list(PRICE_QUALITY.types.items())
    assert collect_sorted_rows(scores) == [
        (
            "CLEAN",
            "2024-01-15",
            "2024-01-22",
            8,
            6,
            0.75,
            2,
            0,
            0,
            1.87083,
            0,
            0.75,
            True,
            0,
        ),
        (
            "DUPS",
            "2024-01-18",
            "2024-01-19",
            2,
            4,
            2.0,
            0,
            0,
            0,
            0.95743,
            0,
            1.0,
            False,
            2,
        ),
        (
            "GAPS",
            "2023-12-28",
            "2024-01-19",
            23,
            5,
            0.217,
            6,
            3,
            1,
            1.58114,
            0,
            0.217,
            False,
            0,
        ),
        (
            "HALF",
            "2023-12-19",
            "2024-01-19",
            32,
            2,
            0.063,
            30,
            1,
            1,
            1.41421,
            0,
            0.063,
            False,
            0,
        ),
        (
            "ONE",
            "2024-01-21",
            "2024-01-21",
            1,
            1,
            1.0,
            None,
            None,
            None,
            None,
            0,
            1.0,
            True,
            0,
        ),
        (
            "SAMEDAY",
            "2024-01-19",
            "2024-01-19",
            1,
            2,
            2.0,
            -1,
            0,
            0,
            0.70711,
            0,
            1.0,
            False,
            1,
        ),
        (
            "TWIN",
            "2024-01-19",
            "2024-01-19",
            1,
            2,
            2.0,
            None,
            None,
            None,
            0.0,
            0,
            1.0,
            False,
            1,
        ),
        (
            "ZERO",
            "2024-01-15",
            "2024-01-18",
            4,
            4,
            1.0,
            0,
            0,
            0,
            0.50001,
            3,
            1.0,
            False,
            0,
        ),
    ]


_step_strategy = st.tuples(
    st.sampled_from([0, 1, 1, 4, 5, 6, 7, 62, 63, 64, 200]), st.sampled_from([1, 2, 50])
)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    st.lists(st.lists(_step_strategy, min_size=2, max_size=60), min_size=20),
    st.integers(1, 9),
)
def test_gaps_and_stddev_match_reference_across_blocks_and_partitions(
    spark, histories, num_partitions
):
    rows, expected = [], {}
    for ticker_id, steps in enumerate(histories):
        day, history = date(1969, 10, 1), []
        for step_days, close in steps:
            day += timedelta(days=step_days)
            history.append((day, close))
        rows += [
            dict(ticker=str(ticker_id), date=day, close=close) for day, close in history
        ]
        days = [day for day, _ in sorted(set(history))]
        gaps = [
            (next_day - prev_day).days - 1 for prev_day, next_day in zip(days, days[1:])
        ]
        expected[str(ticker_id)] = (
            days[0],
            days[-1],
            max(gaps, default=None),
            sum(gap > 3 for gap in gaps) if gaps else None,
            sum(gap > 5 for gap in gaps) if gaps else None,
            pytest.approx(statistics.stdev(close for _, close in history), abs=6e-6),
        )
    scores = price_quality(
        make_dataframe(spark, PRICES, rows).repartition(num_partitions), MONDAY
    ).select("ticker", *PRICE_QUALITY.columns[1:3], *PRICE_QUALITY.columns[6:10])
    assert {row[0]: row[1:] for row in scores.collect()} == expected


def test_ratios_round_half_up(spark):
    cases = [(count, span) for span in (3, 16, 2000) for count in range(2, 1100, 3)]
    cases_df = make_dataframe(
        spark, TableSpec("case", dict(count="int", span="int")), cases
    )
    prices = cases_df.selectExpr(
        "*", "explode(sequence(1, count)) AS number"
    ).selectExpr(
        "concat(count, '/', span) AS ticker",
        "date_add(DATE '2010-01-01', if(number = count, span - 1, (number - 1) % span)) AS date",
        "1d AS close",
    )
    scores = collect_sorted_rows(
        price_quality(prices, MONDAY),
        *(
            "num_data_points",
            "data_duration_days",
            "completeness_ratio",
            "weekday_coverage",
        ),
    )
    ratios = [
        float((Decimal(n) / span).quantize(Decimal("0.001"), ROUND_HALF_UP))
        for n, span in cases
    ]
    assert scores == sorted(
        (*case, ratio, min(ratio, 1)) for case, ratio in zip(cases, ratios)
    )


def test_stddev_is_numerically_stable_for_large_prices(spark):
    closes = [1e9 + i % 3 for i in range(400)]
    score = price_quality(bars(spark, {"HIGH": closes}), MONDAY).first()
    assert (score.std_close, score.largest_gap_days) == (
        round(statistics.stdev(closes), 5),
        0,
    )
