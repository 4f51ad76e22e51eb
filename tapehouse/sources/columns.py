"""Per-file column validation and matching by name, since Spark infers a schema from only one file."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tapehouse.errors import MissingColumnError
from tapehouse.functions.evaluation import with_pushdown_barrier
from tapehouse.sources.scratch import materialize
from tapehouse.sources.text import with_position
from tapehouse.tables import TableSpec

# One sentinel per type, chosen so that it never occurs in real data.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010ffff absent'",
    "bigint": "-9223372036854775783L",
    "double": "-1.2345678901234567E308",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-31 23:59:59.999983'",
}
_COMMA_OUTSIDE_QUOTES = ',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'


def find_missing_parquet_columns(
    spark: SparkSession, paths: Sequence[str], table: TableSpec
) -> DataFrame:
    """Return ``file_path`` and the ``missing`` column names for Parquet files that lack columns of ``table``.

    A missing column is read as its sentinel default. The column statistics of a valid file rule
    that value out, so with predicate pushdown tasks read little more than the footers.
    """
    fields = [
        StructField(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[dtype]},
        )
        for field, dtype in zip(StructType.fromDDL(table.schema), table.types.values())
    ]
    predicates = {
        name: f"`{name}` = {_MISSING_COLUMN_SENTINELS[dtype]}"
        for name, dtype in table.types.items()
    }
    missing = F.array_compact(
        F.array(
            *(F.when(F.expr(predicate), name) for name, predicate in predicates.items())
        )
    )
    return (
        spark.read.schema(StructType(fields))
        .parquet(*paths, recursiveFileLookup=True)
        .filter(" OR ".join(predicates.values()))
        .select("_metadata.file_path", missing.alias("missing"))
    )


def parse_csv_headers(lines: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return each file's ``header`` line, lowercase column ``names`` and ``missing`` required columns.

    ``lines`` is the result of ``with_file_offsets`` or ``compact_lines``.
    """
    return materialize(
        with_position(lines.filter("split_start = 0 AND line != ''"))
        .groupBy("file_path")
        .agg(F.min_by("line", "position").alias("header"))
        .withColumn(
            "names",
            F.transform(
                _split_csv_line(F.col("header")), lambda name: F.lower(F.trim(name))
            ),
        )
        .withColumn("missing", F.array_except(F.lit(list(required_columns)), "names"))
    )


def parse_csv_records(
    lines: DataFrame,
    headers: DataFrame,
    column_types: Mapping[str, str],
    label: str = "file_path",
) -> DataFrame:
    """Parse lines into typed columns using each file's own header, skipping files with missing columns.

    The first output column is ``label``, a column of ``headers`` that identifies the record's source.

    Empty fields become null. A line whose field count differs from its header's fails the read,
    since a truncated file would otherwise produce an incorrect last value.
    """
    fields = _split_csv_line(F.col("line"))
    names = F.col("names")
    error_message = F.concat(
        "file_path", F.lit(" has a line that does not fit its header: "), "line"
    )
    validated_fields = F.when(
        F.size("fields") == F.size(names), F.col("fields")
    ).otherwise(F.raise_error(error_message))

    def parse_field(name: str) -> Column:
        raw_value = F.get(
            validated_fields, (F.array_position(names, name) - 1).cast("int")
        )
        return F.nullif(raw_value, F.lit("")).cast(column_types[name]).alias(name)

    return (
        lines.join(headers.filter(F.size("missing") == 0), "file_path")
        .filter("line != '' AND line != header")
        .withColumn("fields", with_pushdown_barrier(fields))
        .select(label, *map(parse_field, column_types))
    )


def raise_on_missing_columns(files: DataFrame) -> None:
    """Raise ``MissingColumnError`` if any of ``files`` has ``missing`` columns, naming one such file."""
    if (
        invalid_file := files.filter(F.size("missing") > 0)
        .agg(F.min(F.struct("file_path", "missing")))
        .first()[0]
    ):
        raise MissingColumnError(
            f"{invalid_file.file_path} lacks required column: {', '.join(invalid_file.missing)}"
        )


def _split_csv_line(line: Column) -> Column:
    unquoted = F.transform(
        F.split(line, _COMMA_OUTSIDE_QUOTES),
        lambda field: F.replace(
            F.regexp_replace(field, '^"(.*)"$', "$1"), F.lit('""'), F.lit('"')
        ),
    )
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ","))
