"""DuckDB SQL equivalents of the queries in ``queries.filings``."""

from tapehouse.queries.index_sql import FILING_INDEX_INGEST
from tapehouse.queries.shared_sql import ACCESSION, REPORTS, FETCH_SUCCEEDED, over
from tapehouse.queries.symbols_sql import COMPANY_MAP_LOAD

FILING_QUEUE_FIRST_RUN = f"""
SELECT ticker, cik, form_type, date_filed, year, quarter, filename,
       'https://www.sec.gov/Archives/' || filename AS full_url
FROM ({REPORTS}) JOIN dim_cik USING (cik)
"""

FILING_QUEUE = f"""
SELECT *
FROM ({FILING_QUEUE_FIRST_RUN})
ANTI JOIN (SELECT ticker, form_type, filing_date AS date_filed FROM raw_filing)
USING (ticker, form_type, date_filed)
"""


def _ingested_filings_sql(queue_sql: str) -> str:
    return f"""
    WITH texts AS (
        SELECT filename, first(content ORDER BY fetched_at DESC, content) AS content
        FROM filing_bodies
        WHERE {FETCH_SUCCEEDED}
        GROUP BY filename
    )
    SELECT ticker, cik, accession, form_type, date_filed AS filing_date, content,
           TIMESTAMP '2024-08-15 23:00:00' AS downloaded_at
    FROM (
        SELECT ticker, cik, form_type, date_filed, filename, {ACCESSION} AS accession
        FROM ({queue_sql})
        WHERE ticker IS NOT NULL
    )
    JOIN texts USING (filename)
    ANTI JOIN raw_filing USING (ticker, accession)
    QUALIFY row_number() OVER (
        PARTITION BY ticker, accession ORDER BY cik, form_type, date_filed, filename
    ) = 1
    """


_NEW_FILINGS = _ingested_filings_sql(FILING_QUEUE)

FILING_INGEST = f"SELECT * FROM raw_filing UNION ALL ({_NEW_FILINGS})"

FILING_REFRESH = f"""
SELECT ticker, cik, accession, form_type, filing_date, length(content) AS content_chars
FROM ({over(_NEW_FILINGS, dim_cik=COMPANY_MAP_LOAD, raw_filing_index=FILING_INDEX_INGEST)})
"""

FETCH_RETRY_LIST = f"""
SELECT filename, count(DISTINCT fetched_at) AS attempts, min(fetched_at) AS first_attempt,
       max(fetched_at) AS last_attempt,
       CASE WHEN bool_or(is_last AND http_status >= 400) THEN 'http_error'
            WHEN bool_or(is_last AND http_status IS NOT NULL) THEN 'empty'
            ELSE 'no_response' END AS reason
FROM (
    SELECT *, fetched_at = max(fetched_at) OVER (PARTITION BY filename) AS is_last
    FROM filing_bodies
)
GROUP BY filename
HAVING NOT bool_or({FETCH_SUCCEEDED})
"""

_EXPECTED_FILINGS = f"""
SELECT DISTINCT ticker, cik, form_type, date_filed, filename, {ACCESSION} AS accession
FROM ({REPORTS}) JOIN dim_cik USING (cik)
WHERE ticker IS NOT NULL
"""

HIDDEN_FILINGS = f"""
SELECT ticker, cik, form_type, date_filed, filename, accession, min(other) AS hidden_by
FROM ({_EXPECTED_FILINGS})
JOIN (SELECT ticker, form_type, filing_date AS date_filed, accession AS other FROM raw_filing)
USING (ticker, form_type, date_filed)
ANTI JOIN raw_filing USING (ticker, accession)
GROUP BY ALL
"""

HIDDEN_FILING_RECOVERY = _ingested_filings_sql(HIDDEN_FILINGS)

FILING_BACKLOG = f"""
WITH documents AS (
    SELECT form_type,
           EXISTS (FROM raw_filing WHERE ticker = wanted.ticker AND accession = wanted.accession)
               AS is_stored,
           unnest([year(date_filed) || '-Q' || quarter(date_filed), year(date_filed)::TEXT, 'all'])
               AS period
    FROM ({_EXPECTED_FILINGS}) wanted
)
SELECT period, form_type, count(*) AS expected_docs, count(*) FILTER (is_stored) AS stored_docs,
       count(*) FILTER (NOT is_stored) AS missing_docs, stored_docs / expected_docs AS stored_share
FROM documents
GROUP BY period, form_type
"""

STORED_FILING_AUDIT = rf"""
SELECT ticker, accession, coalesce(length(content), 0) AS content_chars,
       CASE WHEN content IS NULL OR regexp_full_match(content, '[ \t\r\n]*') THEN 'blank'
            WHEN NOT starts_with(content, '<FILING>') THEN 'not_a_filing'
            WHEN NOT contains(content, '</FILING>') THEN 'truncated' ELSE 'ok' END AS content_state,
       EXISTS (FROM raw_filing_index WHERE cik = stored.cik AND {ACCESSION} = stored.accession)
           AS in_index,
       EXISTS (FROM dim_cik WHERE ticker = stored.ticker AND cik = stored.cik) AS in_company_map
FROM raw_filing stored
"""

REPEATED_ACCESSIONS = """
SELECT accession, count(*) AS copies, list(ticker ORDER BY ticker) AS tickers,
       count(DISTINCT cik) AS num_ciks, count(DISTINCT content) AS num_texts
FROM raw_filing
GROUP BY accession
HAVING copies > 1
"""

FILING_SECTIONS = r"""
WITH lines AS (
    SELECT ticker, accession, regexp_replace(unnest(parts), '\r$', '') AS line,
           generate_subscripts(parts, 1) AS number
    FROM (SELECT ticker, accession, string_split(content, chr(10)) AS parts FROM raw_filing)
),
marked AS (
    SELECT *, regexp_matches(line, '^Item [0-9]+[A-Z]?\.') AS is_heading,
           count(*) FILTER (is_heading) OVER filing AS section_no,
           count(*) FILTER (is_heading OR line = '</TEXT>') OVER filing AS stretch
    FROM lines
    WINDOW filing AS (PARTITION BY ticker, accession ORDER BY number)
),
sections AS (
    SELECT ticker, accession, section_no, min(line) FILTER (is_heading) AS title,
           string_agg(line, chr(10) ORDER BY number) FILTER (NOT is_heading) AS body
    FROM marked
    GROUP BY ticker, accession, section_no, stretch
)
SELECT ticker, accession, section_no::INT AS section_no, title[6:strpos(title, '.') - 1] AS item_no,
       trim(title[strpos(title, '.') + 1:], ' ') AS heading, coalesce(body, '') AS section_text
FROM sections
WHERE title IS NOT NULL
"""

FILING_TERM_MENTIONS = r"""
WITH words AS (
    SELECT ticker, accession, filing_date,
           unnest(['going concern', 'material weakness', 'impairment', 'restatement']) AS term,
           regexp_replace(lower(regexp_replace(content, '[^A-Za-z0-9 \t\r\n]', '.', 'g')),
                          '[a-z0-9]+', '<\0>', 'g') AS bracketed
    FROM raw_filing
)
SELECT ticker, accession, term, filing_date,
       len(regexp_extract_all(bracketed, '<' || replace(term, ' ', '>\s+<') || '>')) AS mentions
FROM words
WHERE mentions > 0
"""

FILING_TEXT_CHANGES = r"""
WITH reports AS (
    SELECT cik, accession, form_type, filing_date,
           regexp_extract_all(regexp_extract(content, '(?s)<TEXT>(.*?)</TEXT>', 1), '\pL+') AS words
    FROM raw_filing
    WHERE form_type IN ('10-K', '10-Q') AND filing_date IS NOT NULL AND len(words) > 0
    QUALIFY ticker = min(ticker) OVER (PARTITION BY cik, accession)
),
pairs AS (
    SELECT *, lag(accession) OVER w AS prev_accession, lag(words) OVER w AS prev_words
    FROM reports
    WINDOW w AS (PARTITION BY cik, form_type ORDER BY filing_date, accession)
    QUALIFY prev_accession IS NOT NULL
),
counts AS (
    SELECT cik, accession, form_type, filing_date, prev_accession, lower(word),
           count(*) FILTER (is_new) AS now, count(*) FILTER (NOT is_new) AS before
    FROM (
        SELECT * EXCLUDE (words, prev_words), unnest(words) AS word, true AS is_new FROM pairs
        UNION ALL SELECT * EXCLUDE (words, prev_words), unnest(prev_words), false FROM pairs
    )
    GROUP BY ALL
)
SELECT cik, accession, form_type, filing_date, prev_accession, sum(now)::BIGINT AS word_count,
       count(*) FILTER (before = 0) AS words_added, count(*) FILTER (now = 0) AS words_removed,
       sum(now * before) / sqrt(sum(now * now) * sum(before * before)) AS similarity
FROM counts
GROUP BY ALL
"""
