"""Explicit schemas for the landed inputs and warehouse tables.

Schemas are never inferred, because inference would read a CIK (the filer identifier) as a number
and drop its leading zeros. Timestamps have no time zone and are interpreted as UTC.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from tapehouse.errors import MissingColumnError


@dataclass(frozen=True)
class TableSpec:
    """A table's name, ordered column types and primary key.

    Rows with the same ``cluster_by`` values are written together, so that Parquet statistics
    enable file skipping and partial aggregation on those columns reduces shuffle size. Rows with
    different values of ``period``, a SQL expression, are never written to the same file.
    """

    name: str
    types: Mapping[str, str] = field(hash=False)
    key: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    period: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.types.items())

    def with_columns(self, **types: str) -> TableSpec:
        """Return a copy of this spec with additional columns."""
        return replace(self, types={**self.types, **types})

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from ``df``, with the declared order, names and types."""
        source_names = self.spellings(df.columns)
        return df.selectExpr(
            *(
                f"CAST(`{source_names[name]}` AS {dtype}) AS `{name}`"
                for name, dtype in self.types.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame, built so that the optimizer can eliminate joins against it."""
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.types.items()
        )
        return spark.range(0).selectExpr(*null_exprs).limit(0)

    def spellings(self, source_columns: Iterable[str]) -> dict[str, str]:
        """Map each declared column to its case-insensitive match in ``source_columns``."""
        by_lower_case = {name.lower(): name for name in source_columns}
        missing = [name for name in self.types if name not in by_lower_case]
        if missing:
            raise MissingColumnError(
                f"{self.name} lacks required column: {', '.join(missing)}"
            )
        return {name: by_lower_case[name] for name in self.types}


_OHLCV_TYPES = dict(
    open="double", high="double", low="double", close="double", volume="bigint"
)
_FILE_LINE_TYPES = dict(file_path="string", line_no="bigint", line="string")

# Landed inputs.

LISTING_LINES = TableSpec(
    "listing_lines", _FILE_LINE_TYPES, key=("file_path", "line_no")
)

COMPANY_JSON = TableSpec(
    "company_json", dict(file_path="string", body="string"), key=("file_path",)
)

PRICE_FEED = TableSpec(
    "price_feed",
    dict(
        ticker="string",
        bar_time="timestamp_ntz",
        **_OHLCV_TYPES,
        fetched_at="timestamp_ntz",
        download_id="bigint",
    ),
)

INDEX_LINES = TableSpec("index_lines", _FILE_LINE_TYPES, key=("file_path", "line_no"))

FILING_BODIES = TableSpec(
    "filing_bodies",
    dict(
        filename="string",
        content="string",
        http_status="int",
        fetched_at="timestamp_ntz",
    ),
)

CORPORATE_ACTIONS = TableSpec(
    "corporate_actions",
    dict(
        notice_id="bigint",
        ticker="string",
        ex_date="date",
        kind="string",
        value="double",
        prior_close="double",
        cancelled="boolean",
        announced_at="timestamp_ntz",
    ),
    key=("notice_id",),
)

# Loaded tables.

SYMBOLS = TableSpec("dim_ticker", dict(symbol="string"))

COMPANIES = TableSpec("dim_cik", dict(ticker="string", cik="string", title="string"))

PRICES = TableSpec(
    "raw_price",
    dict(ticker="string", date="date", **_OHLCV_TYPES),
    key=("ticker", "date"),
    cluster_by=("ticker",),
    period="year(date)",
)

FILING_INDEX = TableSpec(
    "raw_filing_index",
    dict(
        cik="string",
        company_name="string",
        form_type="string",
        date_filed="date",
        filename="string",
        year="int",
        quarter="int",
    ),
    key=("cik", "form_type", "date_filed", "filename"),
    cluster_by=("year", "quarter", "form_type"),
)

FILINGS = TableSpec(
    "raw_filing",
    dict(
        ticker="string",
        cik="string",
        accession="string",
        form_type="string",
        filing_date="date",
        content="string",
        downloaded_at="timestamp_ntz",
    ),
    key=("ticker", "accession"),
)

# Models, rebuilt from the loaded tables.

CROSSWALK = TableSpec("dim_ticker_cik", COMPANIES.types)

PRICE_QUALITY = TableSpec(
    "fct_ticker_data_quality",
    dict(
        ticker="string",
        first_date="date",
        last_date="date",
        data_duration_days="int",
        num_data_points="bigint",
        completeness_ratio="double",
        largest_gap_days="int",
        num_gaps_gt_3_days="bigint",
        num_gaps_gt_5_days="bigint",
        std_close="double",
        num_zero_close="bigint",
        weekday_coverage="double",
        has_recent_data="boolean",
        num_duplicate_dates="bigint",
    ),
    key=("ticker",),
)

FILING_QUEUE = TableSpec(
    "stg_filing_download_queue",
    dict(
        ticker="string",
        cik="string",
        form_type="string",
        date_filed="date",
        year="int",
        quarter="int",
        filename="string",
        full_url="string",
    ),
)

CORE_TABLES = (
    SYMBOLS,
    COMPANIES,
    CROSSWALK,
    PRICES,
    PRICE_QUALITY,
    FILING_INDEX,
    FILING_QUEUE,
    FILINGS,
)
