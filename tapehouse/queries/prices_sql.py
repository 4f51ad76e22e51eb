"""DuckDB SQL equivalents of the queries in ``queries.prices``."""

from tapehouse.queries.quality_sql import PRICE_QUALITY
from tapehouse.queries.shared_sql import FEED_BARS, IS_LATEST_DELIVERY, over


def loaded_bars_sql(cutoff: str) -> str:
    """Return SQL for the bars inserted by an incremental load up to and including ``cutoff``."""
    return f"""
    SELECT ticker, date, open, high, low, close, volume
    FROM ({FEED_BARS}) bars
    WHERE ticker IN (SELECT symbol FROM dim_ticker)
      AND date <= '{cutoff}'
      AND coalesce(date > (SELECT max(date) FROM raw_price WHERE ticker = bars.ticker), true)
    QUALIFY {IS_LATEST_DELIVERY}
    """


_NEW_BARS = loaded_bars_sql("2024-08-14")

PRICE_FETCH_WINDOWS = """
SELECT symbol AS ticker, max(date) AS last_date,
       CASE WHEN last_date IS NULL THEN 'full'
            WHEN last_date >= '2024-08-14' THEN 'up_to_date' ELSE 'incremental' END AS status,
       if(status = 'incremental', last_date + 1, NULL) AS start_date,
       if(status = 'up_to_date', NULL, DATE '2024-08-15') AS end_date
FROM dim_ticker LEFT JOIN raw_price ON raw_price.ticker = symbol
WHERE symbol IS NOT NULL
GROUP BY symbol
"""

PRICE_FEED_NORMALIZE = f"SELECT * EXCLUDE (fetched_at, download_id) FROM ({FEED_BARS})"

FEED_KEY_CONFLICTS = f"""
SELECT ticker, date, count(*) AS num_rows, count(DISTINCT download_id) AS num_downloads,
       count(DISTINCT (open, high, low, close, volume)) AS num_versions,
       min(close) AS min_close, max(close) AS max_close
FROM ({FEED_BARS})
GROUP BY ticker, date
HAVING num_rows > 1
"""

PRICE_INGEST = f"SELECT * FROM raw_price UNION ALL ({_NEW_BARS})"

PRICE_INGEST_REPORT = f"""
SELECT ticker,
       CASE WHEN count(date) > 0 THEN 'loaded'
            WHEN status = 'up_to_date' THEN 'up_to_date' ELSE 'no_data' END AS outcome,
       count(date) AS rows_inserted, min(date) AS first_date, max(date) AS last_date
FROM ({PRICE_FETCH_WINDOWS}) LEFT JOIN ({_NEW_BARS}) USING (ticker)
GROUP BY ticker, status
"""

PRICE_INGEST_TOTALS = f"""
SELECT count(*) AS tickers, coalesce(sum(gained), 0)::BIGINT AS rows_inserted,
       count(*) FILTER (gained = 0) AS skipped_tickers,
       coalesce((list(ticker ORDER BY ticker) FILTER (gained = 0))[:10], []) AS first_skipped
FROM (SELECT ticker, rows_inserted AS gained FROM ({PRICE_INGEST_REPORT}))
"""

PRICE_REFRESH = f"""
SELECT ticker, coalesce(gained, 0) AS rows_inserted, first_date, last_date, num_data_points,
       largest_gap_days, std_close, num_zero_close, has_recent_data
FROM ({over(PRICE_QUALITY, raw_price=PRICE_INGEST)})
LEFT JOIN (SELECT ticker, count(*) AS gained FROM ({_NEW_BARS}) GROUP BY ticker) USING (ticker)
"""

PRICE_UPSERT = f"""
WITH winners AS (
    SELECT ticker, date, open, high, low, close, volume
    FROM ({FEED_BARS})
    WHERE isfinite(close)
    QUALIFY {IS_LATEST_DELIVERY}
),
changed AS (FROM winners EXCEPT FROM raw_price)
SELECT *, 'inserted' AS action FROM changed ANTI JOIN raw_price USING (ticker, date)
UNION ALL SELECT *, 'updated' FROM changed SEMI JOIN raw_price USING (ticker, date)
UNION ALL SELECT *, 'unchanged' FROM raw_price ANTI JOIN changed USING (ticker, date)
"""

PRICE_LATE_BACKFILL = f"""
SELECT * EXCLUDE (download_id)
FROM ({FEED_BARS}) bars ANTI JOIN raw_price USING (ticker, date)
WHERE date < (SELECT max(date) FROM raw_price WHERE ticker = bars.ticker)
QUALIFY {IS_LATEST_DELIVERY}
"""

PRICE_VERSIONS = f"""
WITH quotes AS (
    SELECT ticker, date, fetched_at, min(close) AS close
    FROM ({FEED_BARS})
    WHERE isfinite(close)
    GROUP BY ALL
),
changes AS (
    FROM quotes
    QUALIFY close IS DISTINCT FROM lag(close) OVER (PARTITION BY ticker, date ORDER BY fetched_at)
)
SELECT ticker, date, (row_number() OVER w)::INT AS version, close, fetched_at AS valid_from,
       lead(fetched_at) OVER w AS valid_to
FROM changes
WINDOW w AS (PARTITION BY ticker, date ORDER BY fetched_at)
"""
