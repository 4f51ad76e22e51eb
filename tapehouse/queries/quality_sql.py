"""DuckDB reference SQL for the queries in ``queries.quality``."""

from tapehouse.queries.shared_sql import (
    FEED_BARS,
    FINITE_BARS,
    VALID_BARS,
    RETURNS,
    over,
    count_weekdays_sql,
)

PRICE_QUALITY = f"""
WITH histories AS (
    SELECT ticker, list(close) AS closes, count(DISTINCT date) AS days,
           list_sort([seen.date FOR seen IN list(DISTINCT {{'date': date, 'close': close}})]) AS dates
    FROM ({FINITE_BARS})
    GROUP BY ticker
),
measured AS (
    SELECT *, dates[-1] - dates[1] + 1 AS span,
           nullif([dates[i + 1] - dates[i] - 1 FOR i IN range(1, len(dates))], []) AS gaps
    FROM histories
)
SELECT ticker, dates[1] AS first_date, dates[-1] AS last_date,
       span::INT AS data_duration_days,
       len(closes) AS num_data_points,
       (2000 * len(closes) + span) // (2 * span) / 1000 AS completeness_ratio,
       list_max(gaps)::INT AS largest_gap_days,
       len([gap FOR gap IN gaps IF gap > 3]) AS num_gaps_gt_3_days,
       len([gap FOR gap IN gaps IF gap > 5]) AS num_gaps_gt_5_days,
       round(list_stddev_samp(closes), 5) AS std_close,
       len([price FOR price IN closes IF price <= 0.00001]) AS num_zero_close,
       (2000 * days + span) // (2 * span) / 1000 AS weekday_coverage,
       dates[-1] >= '2024-08-14' AS has_recent_data,
       len(closes) - days AS num_duplicate_dates
FROM measured
"""

FEED_PRICE_QUALITY = over(PRICE_QUALITY, raw_price=FEED_BARS)

_LATE_CLOSES = f"""
SELECT ticker, date, first(close ORDER BY fetched_at DESC, close) AS close
FROM ({FEED_BARS}) bars ANTI JOIN raw_price USING (ticker, date)
WHERE isfinite(close) AND date < (SELECT max(date) FROM raw_price WHERE ticker = bars.ticker)
GROUP BY ticker, date
"""

PRICE_QUALITY_INCREMENTAL = f"""
SELECT ticker, first_date, last_date, num_data_points, largest_gap_days, num_gaps_gt_3_days,
       std_close, ticker IN (SELECT ticker FROM ({_LATE_CLOSES})) AS refreshed
FROM ({over(PRICE_QUALITY, raw_price=f"FROM raw_price UNION ALL BY NAME ({_LATE_CLOSES})")})
"""

PRICE_GAPS = f"""
SELECT *, (next_date - date - 1)::INT AS gap_days,
       {count_weekdays_sql("date + 1", "next_date - 1")}::INT AS missing_weekdays
FROM (
    SELECT ticker, date, lead(date) OVER (PARTITION BY ticker ORDER BY date) AS next_date
    FROM ({FINITE_BARS})
)
WHERE gap_days > 3
"""

DAY_COVERAGE = f"""
WITH spans AS (
    SELECT ticker, count(DISTINCT date) AS num_unique_days,
           count(DISTINCT date) FILTER (isodow(date) <= 5) AS num_weekdays,
           {count_weekdays_sql("min(date)", "max(date)")} AS weekdays_in_span, max(date) AS last_date
    FROM ({FINITE_BARS})
    GROUP BY ticker
)
SELECT * EXCLUDE (last_date), num_weekdays / nullif(weekdays_in_span, 0) AS weekday_share,
       last_date >= '2024-08-09' AS has_last_business_day
FROM spans
"""

BAR_VALIDATION = """
WITH bars AS (
    SELECT *, [price FOR price IN [open, high, low, close] IF isfinite(price)] AS finite,
           isfinite(high) AND isfinite(low) AS has_range
    FROM raw_price
),
judged AS (
    SELECT ticker, date, unnest([
        if(len(finite) < 4, 'missing_price', NULL),
        if(list_min(finite) <= 0.00001, 'zero_price', NULL),
        if(has_range AND high < low, 'high_below_low', NULL),
        if(has_range AND high >= low AND (
            isfinite(open) AND open NOT BETWEEN low AND high
            OR isfinite(close) AND close NOT BETWEEN low AND high
        ), 'outside_range', NULL),
        if(volume >= 0, NULL, 'bad_volume')
    ]) AS rule
    FROM bars
)
FROM judged WHERE rule IS NOT NULL
"""

_COVERAGE_CTES = f"""
bars AS ({FINITE_BARS}),
spans AS (SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM bars GROUP BY ticker),
calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS day FROM bars
),
attendance AS (
    SELECT day AS date,
           (SELECT count(*) FROM spans WHERE day BETWEEN first_date AND last_date) AS active_tickers,
           (SELECT count(*) FROM bars WHERE bars.date = day) AS reporting_tickers
    FROM calendar
)
"""

DAILY_LOAD_COVERAGE = f"""
WITH {_COVERAGE_CTES}
SELECT *, reporting_tickers / nullif(active_tickers, 0) AS coverage
FROM attendance
WHERE isodow(date) <= 5
"""

MISSING_MARKET_DAYS = f"""
WITH {_COVERAGE_CTES},
market AS (
    SELECT date, row_number() OVER (ORDER BY date) AS number
    FROM attendance
    WHERE reporting_tickers >= 1 AND reporting_tickers * 10 >= active_tickers
),
missed AS (
    SELECT ticker, date, number - row_number() OVER (PARTITION BY ticker ORDER BY date) AS run
    FROM spans
    JOIN market ON date BETWEEN first_date AND last_date
    ANTI JOIN bars USING (ticker, date)
)
SELECT ticker, min(date) AS first_missing, max(date) AS last_missing, count(*) AS missing_days
FROM missed
GROUP BY ticker, run
"""

STALE_PRICE_RUNS = f"""
SELECT ticker, min(date) AS start_date, max(date) AS end_date, close, count(*) AS num_bars,
       count(*) FILTER (volume > 0) AS traded_bars
FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date)
            - row_number() OVER (PARTITION BY ticker, close ORDER BY date) AS run
    FROM ({FINITE_BARS})
)
GROUP BY ticker, close, run
HAVING num_bars >= 5
"""

PRICE_JUMPS = f"""
WITH ratios AS (SELECT ticker, date, prev_close, close, close / prev_close AS ratio FROM ({RETURNS}))
SELECT *,
       CASE WHEN ratio >= 1.6 AND least(lag(ratio) OVER w, lead(ratio) OVER w) <= 0.625 THEN 'spike'
            WHEN ratio <= 0.625 AND greatest(lag(ratio) OVER w, lead(ratio) OVER w) >= 1.6
            THEN 'spike' ELSE 'step' END AS kind
FROM ratios
WINDOW w AS (PARTITION BY ticker ORDER BY date)
QUALIFY ratio >= 1.6 OR ratio <= 0.625
"""

PRICE_RESTATEMENTS = f"""
WITH vendor AS (
    SELECT ticker, date, first(close ORDER BY fetched_at DESC, close) AS latest
    FROM ({FEED_BARS})
    WHERE isfinite(close) AND close > 0.00001
    GROUP BY ticker, date
)
SELECT ticker, count(*) AS compared_days, count(*) FILTER (close <> latest) AS changed_days,
       min(date) FILTER (close <> latest) AS first_changed,
       max(date) FILTER (close <> latest) AS last_changed,
       median(close / latest) FILTER (close <> latest) AS median_ratio
FROM ({VALID_BARS}) JOIN vendor USING (ticker, date)
GROUP BY ticker
HAVING changed_days > 0
"""

PRICE_REFETCH_RANGES = f"""
WITH needs(ticker, since, until, reason) AS (
    SELECT ticker, first_missing, last_missing, 'missing' FROM ({MISSING_MARKET_DAYS})
    UNION ALL SELECT ticker, date, date, 'invalid' FROM ({BAR_VALIDATION})
    UNION ALL SELECT ticker, first_changed, last_changed, 'restated' FROM ({PRICE_RESTATEMENTS})
),
days AS (
    SELECT ticker, reason, unnest(generate_series(since, until, INTERVAL 1 DAY))::DATE AS day
    FROM needs
),
steps AS (SELECT *, day - lag(day) OVER (PARTITION BY ticker ORDER BY day) AS step FROM days)
SELECT ticker, min(day) AS start_date, max(day) + 1 AS end_date,
       list_sort(list(DISTINCT reason)) AS reasons
FROM (
    SELECT *, count(*) FILTER (step > 8) OVER (PARTITION BY ticker ORDER BY day) AS request
    FROM steps
)
GROUP BY ticker, request
"""

ANNOUNCED_SPLITS = """
SELECT ticker, ex_date, value AS new_shares, 'notice' AS method
FROM corporate_actions
WHERE kind = 'split' AND ticker IS NOT NULL AND ex_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, ex_date ORDER BY announced_at DESC, notice_id DESC) = 1
    AND cancelled IS NOT TRUE AND isfinite(value) AND value > 0
"""

UNANNOUNCED_SPLITS = f"""
WITH vendor AS (
    SELECT ticker, date, first(close ORDER BY fetched_at DESC, close) AS latest
    FROM ({FEED_BARS})
    WHERE isfinite(close) AND close > 0.00001
    GROUP BY ALL
),
compared AS (
    SELECT ticker, date, close, close / latest AS multiple,
           row_number() OVER (PARTITION BY ticker ORDER BY date) AS n,
           count(*) OVER (PARTITION BY ticker) AS size
    FROM ({VALID_BARS}) JOIN vendor USING (ticker, date)
),
steady AS (
    SELECT bar.ticker, bar.date, median(near.close) AS level, median(near.multiple) AS multiple
    FROM (SELECT *, least(greatest(n, 2), size - 1) + unnest([-1, 0, 1]) AS wanted FROM compared) bar
    JOIN compared near ON near.ticker = bar.ticker AND near.n = wanted
    WHERE bar.size > 2
    GROUP BY ALL
),
steps AS (
    SELECT ticker, date, lag(date) OVER w AS since, lag(multiple) OVER w / multiple AS new_shares,
           level / lag(level) OVER w AS move
    FROM steady
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, date AS ex_date, new_shares, 'restatement' AS method
FROM steps
WHERE abs(ln(new_shares)) >= ln(1.2) AND abs(ln(move) + ln(new_shares)) < abs(ln(move))
  AND NOT EXISTS (
      FROM ({ANNOUNCED_SPLITS}) notice
      WHERE notice.ticker = steps.ticker AND notice.ex_date BETWEEN since - 4 AND date + 4
  )
"""


def adjusted_closes_sql(splits_query: str) -> str:
    """Build SQL that adjusts valid closes for the splits returned by ``splits_query``."""
    return f"""
    SELECT bar.ticker, date, close, 1 / coalesce(product(new_shares), 1) AS split_factor,
           close * split_factor AS adj_close, arg_min(method, ex_date) AS method
    FROM ({VALID_BARS}) bar LEFT JOIN ({splits_query}) split ON split.ticker = bar.ticker AND ex_date > date
    GROUP BY bar.ticker, date, close
    """


SPLIT_ADJUSTED_PRICES = adjusted_closes_sql(
    f"FROM ({ANNOUNCED_SPLITS}) WHERE ex_date <= '2024-08-15' UNION ALL FROM ({UNANNOUNCED_SPLITS})"
)
