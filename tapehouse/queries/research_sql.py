"""DuckDB reference SQL for the queries in ``queries.research`` that have an exact result."""

from tapehouse.queries.quality_sql import (
    ANNOUNCED_SPLITS,
    BAR_VALIDATION,
    adjusted_closes_sql,
)
from tapehouse.queries.shared_sql import (
    VALID_BARS,
    REPORTS,
    RETURNS,
    normalize_ticker_sql,
)

FILLED_PRICE_PANEL = f"""
WITH days AS (
    SELECT ticker, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS day
    FROM ({VALID_BARS})
    GROUP BY ticker
)
SELECT days.ticker, day AS date, close, bars.date AS source_date, bars.date < day AS is_filled
FROM days ASOF JOIN ({VALID_BARS}) bars ON days.ticker = bars.ticker AND day >= bars.date
WHERE isodow(day) <= 5
"""

DAILY_RETURNS = (
    f"SELECT ticker, date, prev_date, simple_return, log_return FROM ({RETURNS})"
)

MONTHLY_BARS = f"""
SELECT ticker, date_trunc('month', date)::DATE AS month_start,
       first(open ORDER BY date) FILTER (isfinite(open)) AS open,
       max(high) FILTER (isfinite(high)) AS high, min(low) FILTER (isfinite(low)) AS low,
       last(close ORDER BY date) AS close, sum(volume)::BIGINT AS volume, count(*) AS num_bars
FROM ({VALID_BARS})
GROUP BY ticker, month_start
"""

ROLLING_INDICATORS = f"""
SELECT ticker, date,
       if(count(*) OVER short = 20, avg(close) OVER short, NULL) AS sma_20,
       if(count(*) OVER long = 50, avg(close) OVER long, NULL) AS sma_50,
       if(count(log_return) OVER short = 20, stddev_samp(log_return) OVER short * sqrt(252), NULL)
           AS volatility_20,
       max(close) OVER (PARTITION BY ticker ORDER BY date ROWS 251 PRECEDING) AS high_252
FROM ({VALID_BARS}) LEFT JOIN (SELECT ticker, date, log_return FROM ({RETURNS})) USING (ticker, date)
WINDOW short AS (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING),
       long AS (PARTITION BY ticker ORDER BY date ROWS 49 PRECEDING)
"""

MAX_DRAWDOWN = f"""
WITH bars AS ({VALID_BARS}),
falls AS (
    SELECT ticker AS name, date AS trough,
           max(close) OVER (PARTITION BY ticker ORDER BY date) AS peak, 1 - close / peak AS fall
    FROM bars
),
worst AS (FROM falls QUALIFY row_number() OVER (PARTITION BY name ORDER BY fall DESC, trough) = 1)
SELECT name AS ticker, fall AS max_drawdown,
       (SELECT max(date) FROM bars WHERE fall > 0 AND ticker = name AND date < trough AND close = peak)
           AS peak_date,
       if(fall > 0, trough, NULL) AS trough_date,
       (SELECT min(date) FROM bars WHERE fall > 0 AND ticker = name AND date > trough AND close >= peak)
           AS recovery_date
FROM worst
"""

EWMA_VOLATILITY = f"""
WITH RECURSIVE histories AS MATERIALIZED (
    SELECT ticker, date, log_return * log_return AS squared,
           row_number() OVER (PARTITION BY ticker ORDER BY date) AS step
    FROM ({RETURNS})
),
steps(ticker, date, step, variance) AS (
    SELECT ticker, date, step, squared FROM histories WHERE step = 1
    UNION ALL
    SELECT later.ticker, later.date, later.step, 0.94 * variance + 0.06 * squared
    FROM steps JOIN histories later ON later.ticker = steps.ticker AND later.step = steps.step + 1
)
SELECT ticker, date, sqrt(252 * variance) AS volatility FROM steps
"""

MARKET_BREADTH = f"""
SELECT date, count(*) FILTER (close > prev_close) AS advancers,
       count(*) FILTER (close < prev_close) AS decliners,
       count(*) FILTER (close = prev_close) AS unchanged,
       median(simple_return) AS median_return, stddev_samp(simple_return) AS return_dispersion,
       coalesce(sum(close * volume) FILTER (volume > 0), 0) AS traded_value
FROM ({RETURNS})
GROUP BY date
"""

MARKET_BETA = f"""
SELECT ticker, count(*) AS num_returns,
       if(min(market) < max(market), regr_slope(own, market), NULL) AS beta,
       if(min(market) < max(market), regr_intercept(own, market), NULL) AS alpha,
       if(min(market) < max(market) AND min(own) < max(own), corr(own, market) ** 2, NULL)
           AS r_squared
FROM (
    SELECT ticker, simple_return AS own, median(simple_return) OVER (PARTITION BY date) AS market
    FROM ({RETURNS})
)
GROUP BY ticker
HAVING num_returns >= 60
"""

MOMENTUM_RANKS = f"""
WITH months AS ({MONTHLY_BARS}),
signals AS (
    SELECT present.month_start, present.ticker, recent.close / old.close - 1 AS momentum,
           coming.close / present.close - 1 AS next_return
    FROM months present
    JOIN months recent
      ON recent.ticker = present.ticker AND recent.month_start = present.month_start - INTERVAL 1 MONTH
    JOIN months old
      ON old.ticker = present.ticker AND old.month_start = present.month_start - INTERVAL 7 MONTH
    LEFT JOIN months coming
      ON coming.ticker = present.ticker AND coming.month_start = present.month_start + INTERVAL 1 MONTH
)
SELECT month_start, ticker, momentum,
       row_number() OVER (PARTITION BY month_start ORDER BY momentum DESC, ticker) AS momentum_rank,
       (1 + 10 * (momentum_rank - 1) // count(*) OVER (PARTITION BY month_start))::INT AS decile,
       next_return
FROM signals
"""

_TICKER_REPORTS = f"""
SELECT DISTINCT priced.ticker, cik, form_type, date_filed, filename
FROM (SELECT DISTINCT ticker FROM raw_price) priced
JOIN dim_cik ON {normalize_ticker_sql("dim_cik.ticker")} = {normalize_ticker_sql("priced.ticker")}
JOIN ({REPORTS}) USING (cik)
"""

LATEST_REPORT_ASOF = f"""
SELECT bars.ticker, date, cik, form_type, date_filed, filename, (date - date_filed)::INT AS days_since
FROM raw_price bars
LEFT JOIN ({_TICKER_REPORTS}) reports ON reports.ticker = bars.ticker AND date_filed < date
QUALIFY row_number() OVER (
    PARTITION BY bars.ticker, date ORDER BY date_filed DESC, filename DESC, cik DESC, form_type DESC
) = 1
"""

FILING_EVENT_RETURNS = f"""
WITH around AS (
    SELECT ticker, form_type, date_filed, max(date) FILTER (date < date_filed) AS base_date,
           arg_max(close, date) FILTER (date < date_filed) AS base,
           list(close ORDER BY date) FILTER (date >= date_filed) AS later
    FROM (SELECT DISTINCT ticker, form_type, date_filed FROM ({_TICKER_REPORTS}))
    JOIN ({VALID_BARS}) USING (ticker)
    GROUP BY ticker, form_type, date_filed
)
SELECT ticker, form_type, date_filed, base_date, later[1] / base - 1 AS return_1,
       later[5] / base - 1 AS return_5, later[20] / base - 1 AS return_20
FROM around
WHERE return_1 IS NOT NULL
"""

STRATEGY_BACKTEST = f"""
WITH RECURSIVE bars AS MATERIALIZED (
    SELECT ticker, date, adj_close AS price, row_number() OVER w AS n,
           adj_close / lag(adj_close) OVER w AS growth,
           max(adj_close) OVER (w ROWS BETWEEN 55 PRECEDING AND 1 PRECEDING) AS high,
           min(adj_close) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS low
    FROM ({adjusted_closes_sql(ANNOUNCED_SPLITS)}) ANTI JOIN ({BAR_VALIDATION}) USING (ticker, date)
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
walk(ticker, n, was_owned, owned) AS (
    SELECT ticker, n, false, false FROM bars WHERE n = 1
    UNION ALL
    SELECT bars.ticker, bars.n, owned,
           if(owned, low <= price * 1.000000001, bars.n > 55 AND price > high * 1.000000001)
    FROM walk JOIN bars ON bars.ticker = walk.ticker AND bars.n = walk.n + 1
),
days AS (
    SELECT date, count(*) AS bars, count(*) FILTER (was_owned) AS held,
           count(*) FILTER (was_owned <> owned) AS trades,
           sum(if(was_owned AND growth BETWEEN 0.6250000006 AND 1.5999999984, growth - 1, 0)) AS earnings
    FROM walk JOIN bars USING (ticker, n)
    GROUP BY date
),
curve AS (
    SELECT *, product(1 + net_return) OVER (ORDER BY date) AS equity
    FROM (SELECT * EXCLUDE (earnings), (earnings - 0.001 * trades) / days.bars AS net_return FROM days)
)
SELECT *, greatest(max(equity) OVER (ORDER BY date), 1) AS peak_equity FROM curve
"""
