"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The reference SQL favors clarity over scalability, which keeps its logic independent of the
Spark implementation that the tests compare it against.
"""

FINITE_BARS = "SELECT * FROM raw_price WHERE isfinite(close)"

VALID_BARS = "SELECT * FROM raw_price WHERE isfinite(close) AND close > 0.00001"

RETURNS = f"""
SELECT *, close / prev_close - 1 AS simple_return, ln(close / prev_close) AS log_return
FROM (
    SELECT *, lag(date) OVER w AS prev_date, lag(close) OVER w AS prev_close
    FROM ({VALID_BARS})
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
WHERE prev_date IS NOT NULL
"""

FEED_BARS = """
SELECT ticker, bar_time::DATE AS date,
       if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high,
       if(isnan(low), NULL, low) AS low, if(isnan(close), NULL, close) AS close,
       volume, fetched_at, download_id
FROM price_feed
WHERE ticker IS NOT NULL AND bar_time IS NOT NULL
"""

IS_LATEST_DELIVERY = """
row_number() OVER (
    PARTITION BY ticker, date ORDER BY fetched_at DESC, open, high, low, close, volume
) = 1
"""

REPORTS = "SELECT * FROM raw_filing_index WHERE form_type IN ('10-K', '10-Q')"

ACCESSION = "replace(string_split(filename, '/')[-1], '.txt', '')"

FETCH_SUCCEEDED = "coalesce(http_status < 400 AND content <> '', false)"


def pad_cik_sql(cik: str) -> str:
    """Build SQL that left-pads ``cik`` with zeros to ten characters."""
    return f"repeat('0', greatest(10 - length({cik}), 0)) || {cik}"


def normalize_ticker_sql(ticker: str) -> str:
    """Build SQL that lowercases ``ticker`` and trims leading and trailing spaces."""
    return f"lower(trim({ticker}, ' '))"


def count_weekdays_sql(start_date: str, end_date: str) -> str:
    """Build SQL that counts weekdays from ``start_date`` to ``end_date``, inclusive."""
    date_series = f"generate_series({start_date}, {end_date}, INTERVAL 1 DAY)"
    return f"len([day FOR day IN {date_series} IF isodow(day) <= 5])"


def over(query: str, **tables: str) -> str:
    """Wrap ``query`` in CTEs that replace each named table with the given subquery."""
    staging_ctes = [f"new_{name} AS ({subquery})" for name, subquery in tables.items()]
    alias_ctes = [f"{name} AS (FROM new_{name})" for name in tables]
    return f"WITH {', '.join(staging_ctes)} FROM (WITH {', '.join(alias_ctes)} FROM ({query}))"
