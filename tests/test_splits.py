"""Test split adjustment and the breakout backtest on synthetic histories with hand-computed results."""

import math
from datetime import date, timedelta

from pyspark.sql import functions as F

from tapehouse import Landing
from tapehouse.operators.feed import normalize_feed, get_latest_closes
from tapehouse.operators.splits import (
    get_announced_splits,
    adjust_closes_for_splits,
    detect_unannounced_splits,
)
from tapehouse.plans.research import STRATEGY_TRADES, backtest_breakout
from tapehouse.queries.quality import split_adjusted_prices
from tapehouse.tables import CORPORATE_ACTIONS, PRICES
from tests.support import (
    assert_same_rows,
    bars,
    make_dataframe,
    collect_sorted_rows,
    get_sample_folder,
)


def day(day_of_year: int) -> str:
    return str(date(2023, 12, 31) + timedelta(days=day_of_year))


def make_split_notices(spark, *splits: tuple):
    """Build split notices from (ticker, day, value[, column overrides]) tuples given in arrival order."""
    rows = [
        dict(
            notice_id=notice_id,
            ticker=ticker,
            ex_date=day(ex_day),
            kind="split",
            value=value,
            announced_at=day(0),
        )
        | dict(*overrides)
        for notice_id, (ticker, ex_day, value, *overrides) in enumerate(splits)
    ]
    return make_dataframe(spark, CORPORATE_ACTIONS, rows)


def test_announced_splits_use_latest_notice(spark):
    actions = make_split_notices(
        spark,
        ("FIXED", 1, 3.0),
        ("FIXED", 1, 1.5),
        ("FIXED", 1, 9.0, dict(announced_at=day(-1))),
        ("CANCELLED", 1, 2.0),
        ("CANCELLED", 1, 2.0, dict(cancelled=True)),
        ("PAYOUT", 1, 2.0, dict(kind="payout")),
        *(
            ("BAD", n, value)
            for n, value in enumerate([0.0, -2.0, math.nan, math.inf, None])
        ),
    )
    assert collect_sorted_rows(get_announced_splits(actions)) == [
        ("FIXED", day(1), 1.5, "notice")
    ]


def test_adjusts_for_announced_and_detected_splits_but_not_price_crash(spark):
    gap = [None] * 38
    stored, restated = {}, {}
    for ticker, (closes, vendor_closes) in {
        "3:2": ([30, 30, 30, 20, 20, 20], [20] * 6),
        "7:1": ([70, 70, 70, 10, 11, 11], [10, 10, 10, 10, 11, 11]),
        "1:8": ([1, 1, 1, 8, 8, 8], [8] * 6),
        "GAP": ([5, 5, 5, *gap, 12, 12, 12], [10, 10, 10, *gap, 12, 12, 12]),
        "TICK": ([20, 20, 2000, 10, 10, 10], [10] * 6),
        "CRASH": ([100, 100, 100, 53, 53, 53], [100, 100, 100, 53, 53, 53]),
        "PARTLY": ([8, 8, 8, 8, 8, 8, 4, 4, 4], [8, 8, 8, 4, 4, 4, 4, 4, 4]),
        "UNSEEN": ([100, 100, 100, 2, 2, 2], []),
    }.items():
        stored[ticker], restated[ticker] = closes, vendor_closes
    prices = bars(spark, stored)
    feed = bars(spark, restated).withColumn("fetched_at", F.lit(0))
    announced = get_announced_splits(
        make_split_notices(spark, ("7:1", 4, 7.0), ("UNSEEN", 4, 50.0))
    )

    adjusted = adjust_closes_for_splits(
        prices, announced.union(detect_unannounced_splits(prices, feed, announced))
    )

    actual = {ticker: [] for ticker in stored}
    for ticker, _, close in collect_sorted_rows(
        adjusted, "ticker", "date", "adj_close"
    ):
        actual[ticker].append(round(close, 9))
    assert actual == restated | {
        "GAP": [10, 10, 10, 12, 12, 12],
        "TICK": [10, 10, 1000, 10, 10, 10],
        "PARTLY": [4] * 9,
        "UNSEEN": [2] * 6,
    }
    methods = dict(
        collect_sorted_rows(
            adjusted.filter(F.col("date") == day(1)), "ticker", "method"
        )
    )
    assert methods == dict.fromkeys(stored, "restatement") | {
        "7:1": "notice",
        "UNSEEN": "notice",
        "CRASH": None,
    }


def test_volatile_ticker_with_trading_halt_matches_vendor_within_dividend_tolerance(
    spark,
):
    folder = get_sample_folder("sf0.1")
    vendor_closes = get_latest_closes(
        normalize_feed(Landing(spark, folder).price_feed())
    ).withColumnRenamed("close", "latest")
    adjusted = split_adjusted_prices(spark, folder).filter("ticker = 'GUVQD'")
    relative_errors = collect_sorted_rows(
        adjusted.join(vendor_closes, list(PRICES.key))
        .selectExpr("abs(adj_close / latest - 1)")
        .dropna()
    )
    assert len(relative_errors) > 40 and max(relative_errors)[0] < 0.05


def test_backtest_buys_above_rolling_high_and_sells_below_rolling_low(spark, warehouse):
    closes = {"A": [20, 22, 22, 24, None, 15, 24, 14, 14], "B": [5, 5]}
    valid_bar_columns = {name: F.col("close") for name in ("open", "high", "low")} | {
        "volume": F.lit(1)
    }
    warehouse.replace(PRICES, bars(spark, closes).withColumns(valid_bar_columns))

    equity_curve = backtest_breakout(
        warehouse,
        make_split_notices(spark, ("A", 5, 2.0)),
        entry_bars=2,
        exit_bars=2,
        trade_cost=0.5,
    )

    assert collect_sorted_rows(warehouse.read(STRATEGY_TRADES)) == [
        ("A", day(4), "buy", 12),
        ("A", day(8), "sell", 14),
    ]
    expected = [
        (day(1), 2, 0, 0, 0.0, 1.0, 1.0),
        (day(2), 2, 0, 0, 0.0, 1.0, 1.0),
        (day(3), 1, 0, 0, 0.0, 1.0, 1.0),
        (day(4), 1, 0, 1, -0.5, 0.5, 1.0),
        (day(6), 1, 1, 0, 0.25, 0.625, 1.0),
        (day(7), 1, 1, 0, 0.0, 0.625, 1.0),
        (day(8), 1, 1, 1, -0.5, 0.3125, 1.0),
        (day(9), 1, 0, 0, 0.0, 0.3125, 1.0),
    ]
    assert_same_rows(collect_sorted_rows(equity_curve), expected)
