"""Readers for the landing zone, where downloaders write raw input files.

Each input is read from a packed Parquet table if one exists, and otherwise from the raw files.
Packing the raw files into Parquet is recommended once there are millions of them.

==================  ====================================  =============================
Input               Raw files                             Packed table
==================  ====================================  =============================
Exchange listings   ``listings/{primary,other}/*``        ``listing_lines.parquet``
Company map         ``companies/*.json``                  ``company_json.parquet``
Price bars          ``prices/*.csv``                      ``price_feed.parquet``
Filing index        ``index/<year>/QTR<n>/*``             ``index_lines.parquet``
Filing documents    ``documents/<index filename>``        ``filing_bodies.parquet``
Corporate actions   (packed only)                         ``corporate_actions.parquet``
==================  ====================================  =============================
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tapehouse.errors import MissingInputError
from tapehouse.sources import filesystem
from tapehouse.sources.columns import (
    parse_csv_headers,
    parse_csv_records,
    find_missing_parquet_columns,
    raise_on_missing_columns,
)
from tapehouse.sources.text import with_file_offsets, with_line_numbers, relative_path
from tapehouse.tables import (
    COMPANY_JSON,
    CORPORATE_ACTIONS,
    FILING_BODIES,
    INDEX_LINES,
    LISTING_LINES,
    PRICE_FEED,
    TableSpec,
)

FILES_PER_BATCH = 1000

_HTTP_OK = 200


@dataclass(frozen=True)
class FileStream:
    """A file source: a landing ``folder`` and a ``read`` function that applies the declared schema."""

    spark: SparkSession
    folder: str
    read: Callable[[Sequence[str]], DataFrame]
    files_per_batch: int = FILES_PER_BATCH

    def so_far(self) -> DataFrame:
        """Read all files currently in the folder as a batch DataFrame."""
        return self.read([self.folder])


class Landing:
    """Readers for the inputs in a landing zone, each with its declared schema."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def listing_lines(self) -> DataFrame:
        """Read the exchange listings as numbered lines."""
        if packed_path := self._packed(LISTING_LINES):
            return self._table(LISTING_LINES, [packed_path])
        folder = self._files("listings", LISTING_LINES)
        return self._lines(folder, [folder])

    def company_json(self) -> DataFrame:
        """Read the company map as one row per file, containing the file's full text."""
        if packed_path := self._packed(COMPANY_JSON):
            return self._table(COMPANY_JSON, [packed_path])
        folder = self._files("companies", COMPANY_JSON)
        text_df = self._batch().text(folder, wholetext=True)
        return text_df.select(relative_path(self.spark, self.root), "value").toDF(
            "file_path", "body"
        )

    def price_feed(self) -> DataFrame:
        """Read the vendor's price bars. Every file must have all columns, in any order or case."""
        return self.stream_price_feed().so_far()

    def corporate_actions(self) -> DataFrame:
        """Read the vendor's splits, payouts and other corporate actions."""
        if packed_path := self._packed(CORPORATE_ACTIONS):
            return self._table(CORPORATE_ACTIONS, [packed_path])
        raise MissingInputError(f"{self.root} has no {CORPORATE_ACTIONS.name}.parquet")

    def index_lines(self, quarters: Collection[str] | None = None) -> DataFrame:
        """Read the index files as numbered lines, optionally only for ``quarters`` such as ``2024/QTR2``."""
        if packed_path := self._packed(INDEX_LINES):
            lines_df = self._table(INDEX_LINES, [packed_path])
            return (
                lines_df
                if quarters is None
                else _filter_by_quarter_folders(lines_df, quarters)
            )
        folder = self._files("index", INDEX_LINES)
        paths = [folder]
        if quarters is not None:
            quarter_suffixes = tuple(f"/{quarter}" for quarter in quarters)
            quarter_paths = filesystem.glob(self.spark, f"{folder}/*/*")
            paths = [path for path in quarter_paths if path.endswith(quarter_suffixes)]
        if not paths:
            return INDEX_LINES.empty(self.spark)
        return self._lines(folder, paths)

    def filing_bodies(self) -> DataFrame:
        """Read one row per filing download attempt. A raw file counts as one successful attempt."""
        return self.stream_filing_bodies().so_far()

    def stream_price_feed(self, files_per_batch: int = FILES_PER_BATCH) -> FileStream:
        """Return ``price_feed`` as a file stream."""
        if packed_path := self._packed(PRICE_FEED):
            return FileStream(
                self.spark, packed_path, self._parquet_feed, files_per_batch
            )
        folder = self._files("prices", PRICE_FEED)
        return FileStream(
            self.spark, folder, partial(self._csv_feed, folder), files_per_batch
        )

    def stream_index_lines(self, files_per_batch: int = FILES_PER_BATCH) -> FileStream:
        """Return ``index_lines`` as a file stream."""
        if packed_path := self._packed(INDEX_LINES):
            return FileStream(
                self.spark,
                packed_path,
                partial(self._table, INDEX_LINES),
                files_per_batch,
            )
        folder = self._files("index", INDEX_LINES)
        return FileStream(
            self.spark, folder, partial(self._lines, folder), files_per_batch
        )

    def stream_filing_bodies(
        self, files_per_batch: int = FILES_PER_BATCH
    ) -> FileStream:
        """Return ``filing_bodies`` as a file stream."""
        if packed_path := self._packed(FILING_BODIES):
            return FileStream(
                self.spark,
                packed_path,
                partial(self._table, FILING_BODIES),
                files_per_batch,
            )
        folder = self._files("documents", FILING_BODIES)
        return FileStream(
            self.spark, folder, partial(self._documents, folder), files_per_batch
        )

    def _table(self, table: TableSpec, paths: Sequence[str]) -> DataFrame:
        return self._batch().schema(table.schema).parquet(*paths)

    def _lines(self, folder: str, paths: Sequence[str]) -> DataFrame:
        return with_line_numbers(
            with_file_offsets(self._batch().text(list(paths)), folder)
        )

    def _parquet_feed(self, paths: Sequence[str]) -> DataFrame:
        try:
            source_columns = {
                name.lower(): name for name in self._batch().parquet(*paths).columns
            }
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return PRICE_FEED.empty(self.spark)
        source_spec = TableSpec(
            PRICE_FEED.name,
            {
                source_columns.get(name, name): dtype
                for name, dtype in PRICE_FEED.types.items()
            },
        )
        # The schema was inferred from one footer, so only a single file with all columns can skip validation.
        is_single_file = len(paths) == 1 and filesystem.is_file(self.spark, paths[0])
        if not (is_single_file and source_columns.keys() >= PRICE_FEED.types.keys()):
            raise_on_missing_columns(
                find_missing_parquet_columns(self.spark, paths, source_spec)
            )
        return self._table(source_spec, paths).toDF(
            *PRICE_FEED.spellings(source_columns)
        )

    def _csv_feed(self, folder: str, paths: Sequence[str]) -> DataFrame:
        lines_df = with_file_offsets(self._batch().text(list(paths)), folder)
        headers_df = parse_csv_headers(lines_df, PRICE_FEED.columns)
        raise_on_missing_columns(headers_df)
        return parse_csv_records(lines_df, headers_df, PRICE_FEED.types).drop(
            "file_path"
        )

    def _documents(self, folder: str, paths: Sequence[str]) -> DataFrame:
        modified_micros = F.unix_micros("_metadata.file_modification_time")
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        return (
            self._batch()
            .text(list(paths), wholetext=True)
            .select(
                relative_path(self.spark, folder).alias("filename"),
                F.col("value").alias("content"),
                F.lit(_HTTP_OK).alias("http_status"),
                F.timestamp_add("microsecond", modified_micros, epoch).alias(
                    "fetched_at"
                ),
            )
        )

    def _batch(self) -> DataFrameReader:
        return self.spark.read.option("recursiveFileLookup", True)

    def _packed(self, table: TableSpec) -> str | None:
        path = f"{self.root}/{table.name}.parquet"
        return path if filesystem.exists(self.spark, path) else None

    def _files(self, name: str, table: TableSpec) -> str:
        folder = f"{self.root}/{name}"
        if not filesystem.exists(self.spark, folder):
            raise MissingInputError(
                f"{self.root} has neither {name}/ nor {table.name}.parquet"
            )
        return folder


def _filter_by_quarter_folders(
    lines_df: DataFrame, quarters: Collection[str]
) -> DataFrame:
    """Keep lines from files in the given folders. The range predicate lets Parquet skip older quarters."""
    if not quarters:
        return lines_df.limit(0)
    path = F.col("file_path")
    folder = F.substring_index(path, "/", 2)
    return lines_df.filter(
        (path > min(quarters)) & folder.isin(*quarters) & (folder != path)
    )
