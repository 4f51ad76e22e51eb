"""Reader for raw vendor downloads: one CSV file of daily bars per symbol.

The symbol appears only in the path, which is ``<symbol>.csv`` or ``ticker=<symbol>/<any name>``.
Characters that are not valid in a file name are percent-encoded.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.errors import MissingInputError
from tapehouse.sources import filesystem
from tapehouse.sources.columns import parse_csv_headers, parse_csv_records
from tapehouse.sources.text import with_file_offsets, compact_lines
from tapehouse.tables import PRICES

_BAR_COLUMN_TYPES = {
    name: dtype for name, dtype in PRICES.types.items() if name != "ticker"
}
# The partition folder name that Spark and Hive use for a null or empty value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class VendorFiles(NamedTuple):
    """All ``files`` with their ``ticker`` and ``missing`` columns, and the ``bars`` from files with all columns."""

    files: DataFrame
    bars: DataFrame


def read_vendor_files(spark: SparkSession, folder: str) -> VendorFiles:
    """Validate each file's header and parse its records by column name, ignoring case.

    There are as many files as symbols, so each file is opened and its ticker decoded only once.
    """
    if not filesystem.exists(spark, folder):
        raise MissingInputError(f"there is no folder {folder}")
    lines_df = compact_lines(
        with_file_offsets(spark.read.text(folder, recursiveFileLookup=True), folder)
    )
    headers_df = parse_csv_headers(lines_df, list(_BAR_COLUMN_TYPES)).select(
        "*", _ticker_from_path()
    )
    return VendorFiles(
        headers_df.select("file_path", "ticker", "missing"),
        parse_csv_records(lines_df, headers_df, _BAR_COLUMN_TYPES, label="ticker"),
    )


def _ticker_from_path() -> Column:
    first_segment = F.substring_index("file_path", "/", 1)
    raw_ticker = F.when(
        first_segment.startswith("ticker="),
        F.regexp_replace(first_segment, f"^ticker=({_HIVE_DEFAULT_PARTITION}$)?", ""),
    ).otherwise(
        F.regexp_replace(
            F.substring_index("file_path", "/", -1), r"(?i)\.csv(\.gz)?$", ""
        )
    )
    return F.coalesce(
        F.try_url_decode(F.replace(raw_ticker, F.lit("+"), F.lit("%2B"))), raw_ticker
    ).alias("ticker")
