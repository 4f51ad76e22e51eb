"""Helpers for building small test tables and comparing results against DuckDB."""

import io
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse import tables
from tapehouse.tables import TableSpec

INPUT_TABLES = (
    tables.LISTING_LINES,
    tables.COMPANY_JSON,
    tables.PRICE_FEED,
    tables.INDEX_LINES,
    tables.FILING_BODIES,
    tables.CORPORATE_ACTIONS,
    tables.SYMBOLS,
    tables.COMPANIES,
    tables.PRICES,
    tables.FILING_INDEX,
    tables.FILINGS,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}
_PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}

INJECTED_FAILURE_MESSAGE = "stopped on purpose"

Rows = Iterable[Sequence | Mapping]


def get_sample_folder(scale: str) -> str:
    """Return the directory containing the sample tables for the given scale."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def make_arrow_table(table: TableSpec, rows: Rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Omitted values are null; dates may be ISO strings."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(table.columns, row))
        for row in rows
    ]

    def build_column(name: str, dtype: str) -> pa.Array:
        values = [record.get(name) for record in records]
        if dtype in _PARSERS:
            values = [_PARSERS[dtype](v) if isinstance(v, str) else v for v in values]
        return pa.array(values, _ARROW_TYPES[dtype])

    return pa.table(
        {name: build_column(name, dtype) for name, dtype in table.types.items()}
    )


def make_dataframe(spark: SparkSession, table: TableSpec, rows: Rows) -> DataFrame:
    """Build a DataFrame from rows in any format that ``make_arrow_table`` accepts."""
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_tables(folder: Path, **rows_by_table: Rows) -> str:
    """Write all input tables to ``folder`` as Parquet. Tables with no rows provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.pop(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(folder)


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    """Write each text to its relative path under ``folder``, without newline translation."""
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def make_line_rows(path: str, text: str) -> list[tuple]:
    """Split ``text`` into ``(path, line_number, line)`` rows, numbered from 1."""
    return [
        (path, line_number, line)
        for line_number, line in enumerate(text.split("\n"), start=1)
    ]


def bars(
    spark: SparkSession, closes: Mapping[str, Iterable], start: str = "2024-01-01"
) -> DataFrame:
    """Build a prices DataFrame with each ticker's closing prices on consecutive days."""
    start_date = date.fromisoformat(start)
    rows = [
        dict(ticker=ticker, date=start_date + timedelta(days=offset), close=close)
        for ticker, series in closes.items()
        for offset, close in enumerate(series)
    ]
    return make_dataframe(spark, tables.PRICES, rows)


def make_feed_row(
    ticker: str | None, day: str | None, close: float | None, fetched_at: str
) -> dict:
    """Build a price feed row in which ``close`` is the only populated price field."""
    return dict(
        ticker=ticker, bar_time=day, close=close, fetched_at=fetched_at, download_id=1
    )


def inject_task_failure(df: DataFrame, condition: Column) -> DataFrame:
    """Return ``df`` with an assertion that fails any task processing a row that matches ``condition``."""
    return df.filter(F.assert_true(~condition, INJECTED_FAILURE_MESSAGE).isNull())


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as a string. After an action on ``df``, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue().split("== Initial Plan ==")[0]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (default: all) as sorted tuples, with dates and timestamps as strings."""
    selected_df = df.select(*columns) if columns else df
    return _sort_rows(
        tuple(str(value) if isinstance(value, date) else value for value in row)
        for row in selected_df.collect()
    )


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``folder``."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.read_parquet(f"{folder}/{table.name}.parquet").create_view(
            table.name
        )
    return connection


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that ``df`` has the same schema and rows as ``sql`` run in DuckDB on the tables in ``folder``."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring row order and floating-point rounding error."""
    actual = _sort_rows(map(tuple, actual))
    expected = _sort_rows(map(tuple, expected))
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
