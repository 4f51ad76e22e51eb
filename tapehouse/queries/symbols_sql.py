"""DuckDB reference SQL for the queries in ``queries.symbols``."""

from tapehouse.queries.shared_sql import (
    FINITE_BARS,
    REPORTS,
    normalize_ticker_sql,
    over,
    pad_cik_sql,
)

SYMBOL_UNIVERSE = """
WITH split AS (
    SELECT string_split(line, '|') AS fields,
           first(string_split(line, '|')) OVER file AS headings,
           row_number() OVER file AS position,
           CASE WHEN file_path LIKE 'primary/%' THEN 'Symbol'
                WHEN file_path LIKE 'other/%' THEN 'ACT Symbol' END AS heading
    FROM listing_lines
    WINDOW file AS (PARTITION BY file_path ORDER BY line_no)
)
SELECT DISTINCT fields[list_position(headings, heading)] AS symbol
FROM split
WHERE position > 1 AND symbol <> '' AND symbol NOT ILIKE '%test%'
"""

SYMBOL_CHANGES = f"""
WITH listed AS ({SYMBOL_UNIVERSE}),
changes AS (
    SELECT symbol, 'added' AS change_type FROM (FROM listed EXCEPT FROM dim_ticker)
    UNION ALL
    SELECT symbol, 'removed' FROM (FROM dim_ticker EXCEPT FROM listed) WHERE symbol IS NOT NULL
)
SELECT *, (SELECT max(date) FROM raw_price WHERE ticker = symbol) AS last_price_date
FROM changes
"""

COMPANY_MAP_LOAD = f"""
WITH files AS MATERIALIZED (
    SELECT body FROM company_json WHERE try(json_type(body)) = 'OBJECT'
),
entries AS (
    SELECT entry ->> 'ticker' AS ticker, entry ->> 'cik_str' AS digits, entry ->> 'title' AS title
    FROM (SELECT unnest(json_extract(body, '$.*')) AS entry FROM files)
)
SELECT ticker, {pad_cik_sql("digits")} AS cik, title
FROM entries
WHERE ticker IS NOT NULL AND digits IS NOT NULL
"""

COMPANY_SEED_EXPORT = f"""
SELECT array_to_string(
    ['"' || replace(coalesce(field, ''), '"', '""') || '"' FOR field IN [ticker, cik, title]], ','
) AS csv_record
FROM ({COMPANY_MAP_LOAD})
"""

COMPANY_MAP_CHANGES = f"""
WITH stored AS (SELECT ticker, cik, min(title) AS old_title FROM dim_cik GROUP BY ALL),
landed AS (SELECT ticker, cik, min(title) AS new_title FROM ({COMPANY_MAP_LOAD}) GROUP BY ALL)
SELECT ticker, cik,
       CASE WHEN stored.cik IS NULL THEN 'added'
            WHEN landed.cik IS NULL THEN 'removed'
            WHEN old_title IS DISTINCT FROM new_title THEN 'retitled' END AS change_type,
       old_title, new_title
FROM stored FULL JOIN landed USING (ticker, cik)
WHERE ticker IS NOT NULL AND cik IS NOT NULL AND change_type IS NOT NULL
"""

TICKER_CROSSWALK = f"""
SELECT {normalize_ticker_sql("symbol")} AS ticker, cik, title
FROM dim_ticker JOIN dim_cik ON {normalize_ticker_sql("symbol")} = {normalize_ticker_sql("dim_cik.ticker")}
"""

CROSSWALK_EXCEPTIONS = f"""
WITH counts AS (
    SELECT {normalize_ticker_sql("coalesce(symbol, ticker)")} AS name, count(symbol) AS symbol_rows,
           count(ticker) AS company_rows, count(DISTINCT cik) AS num_ciks
    FROM (FROM dim_ticker UNION ALL BY NAME FROM dim_cik)
    GROUP BY name
)
SELECT name AS ticker,
       CASE WHEN num_ciks = 0 THEN 'no_company'
            WHEN symbol_rows = 0 THEN 'not_listed'
            WHEN num_ciks > 1 THEN 'several_ciks'
            WHEN symbol_rows > 1 OR company_rows > 1 THEN 'repeated' END AS issue,
       symbol_rows, company_rows, num_ciks
FROM counts
WHERE name IS NOT NULL AND issue IS NOT NULL
"""

TICKER_READINESS = f"""
WITH listed AS (
    SELECT DISTINCT {normalize_ticker_sql("symbol")} AS name FROM dim_ticker WHERE symbol IS NOT NULL
)
SELECT name AS ticker, num_ciks, price_days, last_price_date, indexed_reports, last_report_date,
       stored_reports,
       coalesce(last_price_date >= '2024-08-14' AND num_ciks = 1 AND stored_reports > 0, false)
           AS is_ready
FROM listed,
     (SELECT count(DISTINCT cik) AS num_ciks FROM dim_cik WHERE {normalize_ticker_sql("ticker")} = name),
     (SELECT count(DISTINCT date) AS price_days, max(date) AS last_price_date
      FROM ({FINITE_BARS}) WHERE {normalize_ticker_sql("ticker")} = name),
     (SELECT count(*) AS indexed_reports, max(date_filed) AS last_report_date FROM ({REPORTS})
      WHERE cik IN (SELECT cik FROM dim_cik WHERE {normalize_ticker_sql("ticker")} = name)),
     (SELECT count(DISTINCT accession) AS stored_reports
      FROM raw_filing WHERE {normalize_ticker_sql("ticker")} = name)
"""

ISSUER_LINEAGE = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT {normalize_ticker_sql("ticker")} AS name, cik
    FROM (
        SELECT ticker, cik FROM dim_cik
        UNION SELECT ticker, cik FROM raw_filing
        UNION SELECT ticker, cik FROM ({COMPANY_MAP_LOAD})
    )
    WHERE name <> '' AND cik <> ''
),
reach(cik, other) AS (
    SELECT cik, cik FROM links
    UNION
    SELECT reach.cik, far.cik
    FROM reach JOIN links near ON near.cik = other JOIN links far ON far.name = near.name
)
SELECT name AS ticker, cik, issuer_id,
       count(DISTINCT name) OVER issuer AS num_tickers, count(DISTINCT cik) OVER issuer AS num_ciks
FROM links JOIN (SELECT cik, min(other) AS issuer_id FROM reach GROUP BY cik) USING (cik)
WINDOW issuer AS (PARTITION BY issuer_id)
"""

DIMENSION_REFRESH = over(
    TICKER_CROSSWALK,
    dim_ticker=SYMBOL_UNIVERSE,
    dim_cik=f"SELECT ticker, cik, coalesce(title, '') AS title FROM ({COMPANY_MAP_LOAD})",
)
