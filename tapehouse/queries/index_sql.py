"""DuckDB SQL equivalents of the queries in ``queries.index``."""

from tapehouse.queries.shared_sql import ACCESSION, REPORTS, pad_cik_sql

_QUARTERS = """
SELECT year(day)::INT AS year, quarter(day)::INT AS quarter,
       year(day) || '/QTR' || quarter(day) || '/' AS folder
FROM generate_series(DATE '1994-01-01', DATE '2024-08-15', INTERVAL 3 MONTH) days(day)
"""

_MISSING_QUARTERS = f"""
FROM ({_QUARTERS}) wanted
WHERE NOT EXISTS (
    FROM (SELECT DISTINCT year, quarter FROM raw_filing_index) stored
    WHERE stored.quarter IS NOT NULL
      AND (stored.year > wanted.year OR stored.year = wanted.year AND stored.quarter >= wanted.quarter)
)
"""

_QUARTERS_TO_REPAIR = f"""
FROM ({_QUARTERS}) ANTI JOIN raw_filing_index USING (year, quarter)
UNION ALL
(FROM ({_QUARTERS}) SEMI JOIN raw_filing_index USING (year, quarter) ORDER BY folder DESC LIMIT 1)
"""

_PARSED_LINES = """
SELECT *, coalesce(line_no > header_no, false) AS in_body,
       if(regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8}') AND day NOT LIKE '0000%',
          try_strptime(replace(day, '-', ''), '%Y%m%d')::DATE, NULL) AS date_filed
FROM (
    SELECT file_path, line_no, string_split(line, '|') AS fields, trim(fields[4], ' ') AS day,
           min(line_no) FILTER (line LIKE 'CIK|%') OVER (PARTITION BY file_path) AS header_no
    FROM index_lines
)
"""

PENDING_QUARTERS = f"SELECT year, quarter, folder || 'master.idx' AS index_path FROM ({_MISSING_QUARTERS})"

FILING_INDEX_PARSE = f"""
SELECT file_path, line_no, {pad_cik_sql("fields[1]")} AS cik, fields[2] AS company_name,
       fields[3] AS form_type, date_filed, fields[5] AS filename,
       year(date_filed)::INT AS year, quarter(date_filed)::INT AS quarter
FROM ({_PARSED_LINES})
WHERE in_body AND len(fields) = 5 AND date_filed IS NOT NULL
"""

FILING_INDEX_FILE_REPORT = f"""
SELECT file_path, min(header_no) IS NOT NULL AS has_header, count(*) AS total_lines,
       count(*) FILTER (NOT in_body) AS preamble_lines,
       count(*) FILTER (in_body AND len(fields) <> 5) AS wrong_field_count,
       count(*) FILTER (in_body AND len(fields) = 5 AND date_filed IS NULL) AS bad_date,
       count(*) FILTER (in_body AND len(fields) = 5 AND date_filed IS NOT NULL) AS accepted
FROM ({_PARSED_LINES})
GROUP BY file_path
"""


def loaded_entries_sql(folders_sql: str) -> str:
    """Return SQL for the entries inserted by loading each ``folder`` that ``folders_sql`` selects."""
    return f"""
    SELECT cik, min(company_name) AS company_name, form_type, date_filed, filename, year, quarter
    FROM ({FILING_INDEX_PARSE})
    SEMI JOIN (SELECT folder FROM ({folders_sql})) ON starts_with(file_path, folder)
    ANTI JOIN raw_filing_index USING (cik, form_type, date_filed, filename)
    GROUP BY ALL
    """


FILING_INDEX_INGEST = f"SELECT * FROM raw_filing_index UNION ALL ({loaded_entries_sql(_MISSING_QUARTERS)})"

FILING_INDEX_REPAIR = loaded_entries_sql(_QUARTERS_TO_REPAIR)

FILING_CADENCE = f"""
SELECT cik, count(*) FILTER (form_type = '10-K') AS num_annual,
       count(*) FILTER (form_type = '10-Q') AS num_quarterly,
       min(date_filed) AS first_filed, max(date_filed) AS last_filed,
       count(*) - count(DISTINCT date_filed) AS num_same_day,
       max(nullif(wait, 0))::INT AS longest_interval_days,
       count(*) FILTER (wait > 135) AS num_long_intervals,
       (SELECT max(date_filed) FROM raw_filing_index) - max(date_filed) > 135 AS is_overdue
FROM (
    SELECT *, date_filed - lag(date_filed) OVER (PARTITION BY cik ORDER BY date_filed) AS wait
    FROM ({REPORTS})
)
GROUP BY cik
"""

AMENDMENT_LINKS = """
SELECT amended.cik, amended.form_type, amended.date_filed, amended.filename,
       original.filename AS original_filename, original.date_filed AS original_date,
       (amended.date_filed - original.date_filed)::INT AS lag_days
FROM raw_filing_index amended
LEFT JOIN raw_filing_index original
  ON original.cik = amended.cik
 AND original.form_type || '/A' = amended.form_type
 AND original.date_filed <= amended.date_filed
WHERE amended.form_type IN ('10-K/A', '10-Q/A')
QUALIFY row_number() OVER (
    PARTITION BY amended.cik, amended.form_type, amended.date_filed, amended.filename
    ORDER BY original.date_filed DESC, original.filename DESC
) = 1
"""

COMPANY_NAME_HISTORY = """
WITH daily AS (
    SELECT cik, date_filed, min(upper(replace(trim(company_name, ' '), 'ß', 'ss'))) AS name
    FROM raw_filing_index
    WHERE trim(company_name, ' ') <> ''
    GROUP BY ALL
),
changes AS (
    FROM daily QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY cik ORDER BY date_filed)
)
SELECT cik, date_filed AS valid_from,
       lead(date_filed) OVER (PARTITION BY cik ORDER BY date_filed) AS valid_to,
       name AS company_name
FROM changes
"""

TOP_FILERS = """
WITH forms AS (
    SELECT year(date_filed)::INT AS filed_in, cik, form_type, count(*) AS uses
    FROM raw_filing_index
    GROUP BY ALL
),
filers AS (
    SELECT filed_in, cik, sum(uses)::BIGINT AS filings,
           first(form_type ORDER BY uses DESC, form_type) AS top_form
    FROM forms
    GROUP BY filed_in, cik
)
SELECT filed_in AS year,
       (row_number() OVER (PARTITION BY filed_in ORDER BY filings DESC, cik))::INT AS filer_rank,
       cik, filings, filings / sum(filings) OVER (PARTITION BY filed_in) AS share, top_form
FROM filers
QUALIFY filer_rank <= 10
"""

CO_FILER_GROUPS = f"""
WITH RECURSIVE filed AS (SELECT cik, {ACCESSION} AS accession FROM raw_filing_index),
links AS (
    SELECT DISTINCT one.cik AS near, two.cik AS far
    FROM filed one JOIN filed two USING (accession)
    WHERE accession <> ''
),
reach(cik, other) AS (
    SELECT cik, cik FROM filed UNION SELECT cik, far FROM reach JOIN links ON near = other
)
SELECT cik, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY cik
"""

UNMAPPED_FILER_MATCHES = """
WITH unmapped AS (
    SELECT DISTINCT cik, lower(regexp_replace(company_name, '[^A-Za-z0-9]', '', 'g')) AS name
    FROM raw_filing_index ANTI JOIN dim_cik USING (cik)
    WHERE length(name) >= 10
),
mapped AS (
    SELECT DISTINCT cik AS mapped_cik, lower(regexp_replace(title, '[^A-Za-z0-9]', '', 'g')) AS known
    FROM dim_cik
    WHERE cik IS NOT NULL AND length(known) >= 10
)
SELECT cik, mapped_cik, min(levenshtein(name, known))::INT AS distance
FROM unmapped JOIN mapped ON levenshtein(name, known) <= 2
GROUP BY cik, mapped_cik
"""

FILING_INDEX_REJECT_RECOVERY = f"""
WITH rejected AS (
    SELECT file_path, line_no, fields, trim(fields[-2], ' ') AS written,
           try_strptime(written, ['%Y-%m-%d', '%Y%m%d', '%Y/%m/%d', '%m/%d/%Y', '%Y-%m-%d %H:%M:%S'])
               AS moment
    FROM ({_PARSED_LINES})
    WHERE in_body AND (len(fields) <> 5 OR date_filed IS NULL)
),
recovered AS (
    SELECT file_path, line_no, {pad_cik_sql("fields[1]")} AS cik,
           array_to_string(fields[2:-4], '|') AS company_name,
           fields[-3] AS form_type, moment::DATE AS date_filed, fields[-1] AS filename
    FROM rejected
    WHERE len(fields) >= 5 AND year(moment) > 0 AND regexp_replace(written, '[0-9]', '9', 'g')
          IN ('9999-99-99', '99999999', '9999/99/99', '99/99/9999', '9999-99-99 99:99:99')
),
added AS (
    SELECT file_path, line_no, 'added' AS verdict
    FROM recovered
    ANTI JOIN raw_filing_index USING (cik, form_type, date_filed, filename)
    ANTI JOIN ({FILING_INDEX_PARSE}) USING (cik, form_type, date_filed, filename)
    QUALIFY row_number() OVER (
        PARTITION BY cik, form_type, date_filed, filename ORDER BY company_name, file_path, line_no
    ) = 1
)
SELECT file_path, line_no, coalesce(verdict, if(cik IS NULL, 'rejected', 'known')) AS outcome,
       cik, company_name, form_type, date_filed, filename
FROM rejected LEFT JOIN recovered USING (file_path, line_no) LEFT JOIN added USING (file_path, line_no)
"""
