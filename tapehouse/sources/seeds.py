"""Read and write seeds: small tables stored as CSV so that people and other tools can read and edit them.

A seed is either a single CSV file, which other tools can reference directly, or a folder, which
tasks write in parallel at any size. A folder is read from its latest export or, before the first
export, from any ``*.csv`` files placed there manually.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.errors import MissingColumnError, MissingInputError
from tapehouse.sources import filesystem
from tapehouse.sources.scratch import create_scratch_folder
from tapehouse.sources.versions import VersionedFolder
from tapehouse.tables import TableSpec

# RFC 4180 quoting without whitespace trimming, so that strings round-trip unchanged.
_CSV_OPTIONS = dict(
    header=True,
    encoding="UTF-8",
    escape='"',
    charToEscapeQuoteEscaping='"',
    ignoreLeadingWhiteSpace=False,
    ignoreTrailingWhiteSpace=False,
)


def write_seed(df: DataFrame, path: str, parts_dir: str | None = None) -> str:
    """Export ``df`` as CSV with every field quoted, replacing the seed's previous contents.

    If ``path`` is a file or ends in ``.csv``, write a single file and return ``path``. The file is
    concatenated from part files, which are staged in the new folder ``parts_dir`` if it is given.
    Otherwise write a new version under ``path`` and return its folder, whose files sort in row order.
    """
    spark = df.sparkSession
    writer = df.write.options(**_CSV_OPTIONS, quoteAll=True, lineSep="\n")
    if path.endswith(".csv") or filesystem.is_file(spark, path):
        parts_dir = parts_dir or f"{create_scratch_folder(spark)}/parts"
        writer.csv(parts_dir, header=False)
        header = ",".join(f'"{name}"' for name in df.columns) + "\n"
        filesystem.concatenate(
            spark, header.encode(), filesystem.glob(spark, f"{parts_dir}/part-*"), path
        )
        return path
    versions = VersionedFolder(spark, path)
    version = versions.next_version("export")
    writer.csv(version.path)
    versions.publish(version)
    return version.path


def read_seed(
    spark: SparkSession, path: str, table: TableSpec, parts_dir: str | None = None
) -> DataFrame:
    """Read a seed with the schema of ``table``. Only empty fields are null; ``NA`` and ``NULL`` are strings.

    Fields may contain line breaks, so each file is read by one task. To parse a single-file seed in
    parallel just after writing it with the table's columns, pass the ``parts_dir`` given to ``write_seed``.
    """
    if parts_dir:
        string_schema = ", ".join(f"`{name}` string" for name in table.columns)
        return table.conform(
            spark.read.options(**_CSV_OPTIONS).csv(
                parts_dir, string_schema, header=False, multiLine=True
            )
        )
    files = _list_current_files(spark, path)
    if not files:
        raise MissingInputError(f"there is no seed at {path}")
    # Without schema inference every column is a string until ``conform`` casts it to the declared type.
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(
        files, inferSchema=False, multiLine=True, enforceSchema=False
    )
    missing_columns = [name for name in table.columns if name not in raw_df.columns]
    if missing_columns:
        raise MissingColumnError(
            f"the seed at {path} has no column {', '.join(missing_columns)}"
        )
    return table.conform(raw_df)


def format_seed_record(*columns: str) -> Column:
    """Format string columns as the CSV record that ``write_seed`` writes, without the line terminator."""
    escaped_fields = (
        F.replace(F.coalesce(name, F.lit("")), F.lit('"'), F.lit('""'))
        for name in columns
    )
    return F.concat(F.lit('"'), F.concat_ws('","', *escaped_fields), F.lit('"'))


def _list_current_files(spark: SparkSession, path: str) -> list[str]:
    if filesystem.is_file(spark, path):
        return [] if filesystem.is_partially_written(spark, path) else [path]
    if exports := VersionedFolder(spark, path).published():
        return [exports[-1].path]
    return filesystem.glob(spark, f"{path}/*.csv")
