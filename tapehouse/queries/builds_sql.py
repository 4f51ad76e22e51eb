"""DuckDB SQL equivalents of the queries in ``queries.builds``."""

from tapehouse.queries.filings_sql import FILING_INGEST, FILING_QUEUE
from tapehouse.queries.index_sql import FILING_INDEX_INGEST
from tapehouse.queries.prices_sql import PRICE_INGEST
from tapehouse.queries.quality_sql import PRICE_QUALITY
from tapehouse.queries.shared_sql import over
from tapehouse.queries.symbols_sql import (
    COMPANY_MAP_LOAD,
    SYMBOL_UNIVERSE,
    TICKER_CROSSWALK,
)


def _rule_result_sql(table: str, columns: str, rule_type: str) -> str:
    has_null = " OR ".join(f"{column} IS NULL" for column in columns.split(","))
    failure_clauses = {
        "not_null": f"WHERE {has_null}",
        "unique": f"WHERE NOT ({has_null}) GROUP BY {columns} HAVING count(*) > 1",
        "primary_key": f"GROUP BY {columns} HAVING count(*) > 1 OR {has_null}",
    }
    failure_count_sql = (
        f"SELECT count(*) FROM (SELECT 1 FROM {table} {failure_clauses[rule_type]})"
    )
    return f"('{table}', '{columns}', '{rule_type}', ({failure_count_sql}))"


DATA_TEST_REPORT = f"""
WITH fct_ticker_data_quality AS ({PRICE_QUALITY})
SELECT *, failures = 0 AS passed
FROM (VALUES
    {_rule_result_sql("raw_price", "ticker", "not_null")},
    {_rule_result_sql("raw_price", "date", "not_null")},
    {_rule_result_sql("raw_price", "close", "not_null")},
    {_rule_result_sql("raw_price", "ticker,date", "primary_key")},
    {_rule_result_sql("raw_filing_index", "cik", "not_null")},
    {_rule_result_sql("raw_filing_index", "form_type", "not_null")},
    {_rule_result_sql("raw_filing_index", "date_filed", "not_null")},
    {_rule_result_sql("raw_filing_index", "filename", "not_null")},
    {_rule_result_sql("raw_filing_index", "cik,form_type,date_filed,filename", "primary_key")},
    {_rule_result_sql("raw_filing", "ticker", "not_null")},
    {_rule_result_sql("raw_filing", "cik", "not_null")},
    {_rule_result_sql("raw_filing", "accession", "not_null")},
    {_rule_result_sql("raw_filing", "accession", "unique")},
    {_rule_result_sql("raw_filing", "ticker,accession", "primary_key")},
    {_rule_result_sql("dim_cik", "ticker", "not_null")},
    {_rule_result_sql("dim_cik", "cik", "not_null")},
    {_rule_result_sql("fct_ticker_data_quality", "ticker", "not_null")},
    {_rule_result_sql("fct_ticker_data_quality", "ticker", "unique")}
) results(table_name, column_names, rule, failures)
"""

MODEL_BUILD = f"""
WITH failures AS (
    SELECT (SELECT 2 * count(*) - count(ticker) - count(cik) FROM dim_cik) AS companies,
           (SELECT count(*) - count(close) FROM raw_price) AS prices,
           (SELECT count(*) FROM (SELECT 1 FROM raw_filing GROUP BY accession HAVING count(*) > 1))
               AS filings
)
SELECT 'dim_ticker_cik' AS model, (SELECT count(*) FROM ({TICKER_CROSSWALK})) AS row_count,
       companies AS input_failures
FROM failures
UNION ALL
SELECT 'fct_ticker_data_quality', (SELECT count(*) FROM ({PRICE_QUALITY})), prices FROM failures
UNION ALL
SELECT 'stg_filing_download_queue', (SELECT count(*) FROM ({FILING_QUEUE})), companies + filings
FROM failures
"""


def _table_size_sql(table: str, source_sql: str, entity_column: str = "ticker") -> str:
    return f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT {entity_column}) AS entities
    FROM ({source_sql})
    """


_TABLE_SIZES = " UNION ALL ".join(
    [
        _table_size_sql("dim_ticker", "FROM dim_ticker", "symbol"),
        _table_size_sql("dim_cik", "FROM dim_cik"),
        _table_size_sql("dim_ticker_cik", TICKER_CROSSWALK),
        _table_size_sql("raw_price", "FROM raw_price"),
        _table_size_sql("fct_ticker_data_quality", PRICE_QUALITY),
        _table_size_sql("raw_filing_index", "FROM raw_filing_index", "cik"),
        _table_size_sql("stg_filing_download_queue", FILING_QUEUE),
        _table_size_sql("raw_filing", FILING_INGEST),
    ]
)

WAREHOUSE_BOOTSTRAP = over(
    over(_TABLE_SIZES, raw_price=PRICE_INGEST, raw_filing_index=FILING_INDEX_INGEST),
    dim_ticker=SYMBOL_UNIVERSE,
    dim_cik=COMPANY_MAP_LOAD,
    raw_price="FROM raw_price WHERE false",
    raw_filing_index="FROM raw_filing_index WHERE false",
    raw_filing="FROM raw_filing WHERE false",
)
