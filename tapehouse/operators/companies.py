"""Parse and compare company maps, which map tickers to filer identifiers (CIKs)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.evaluation import with_pushdown_barrier
from tapehouse.functions.identifiers import normalize_ticker, pad_cik

UNREADABLE_FILE = "unreadable_file"
INCOMPLETE_ENTRY = "incomplete_entry"

# Schema of a single entry. A CIK given as a JSON number is read as a string of digits.
_ENTRY_SCHEMA = "cik_str string, ticker string, title string"
_STRICT_JSON = {"allowSingleQuotes": "false"}
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def parse_company_files(files: DataFrame) -> DataFrame:
    """Parse JSON company files into one row per entry, plus one row per unreadable file.

    ``problem`` is null for valid entries. Entries are parsed individually, so a malformed entry
    does not invalidate the rest of its file.
    """
    # String values are extracted without their quotes and could be mistaken for objects.
    # Emptying all strings first removes the ambiguity.
    blanked_values = _extract_json_values(
        F.regexp_replace("body", _JSON_STRING_PATTERN, '""')
    )
    is_object = F.col("outline").startswith("{")
    fields = F.when(is_object, F.from_json("entry", _ENTRY_SCHEMA, _STRICT_JSON))
    entries = (
        files.select(
            "file_path",
            "body",
            with_pushdown_barrier(_extract_json_values(F.col("body"))).alias("members"),
        )
        .select(
            "file_path",
            F.isnotnull("members").alias("readable"),
            F.coalesce("members", F.array(F.lit(None))).alias("entry"),
            F.coalesce(F.when(F.isnotnull("members"), blanked_values), F.array()).alias(
                "outline"
            ),
        )
        .select("file_path", "readable", F.inline(F.arrays_zip("entry", "outline")))
        .withColumn("fields", with_pushdown_barrier(fields))
        .select("file_path", "readable", "entry", "fields.*")
    )
    error_code = F.when(~F.col("readable"), UNREADABLE_FILE).when(
        F.isnull("ticker") | F.isnull("cik_str"), INCOMPLETE_ENTRY
    )
    return entries.select(
        "file_path",
        "entry",
        error_code.alias("problem"),
        "ticker",
        pad_cik(F.col("cik_str")).alias("cik"),
        "title",
    )


def _extract_json_values(body: Column) -> Column:
    """Return the top-level values as strings, or null unless ``body`` is exactly one JSON object.

    The parser stops after one value and ignores trailing content. To detect that content, the
    body is wrapped in an array and followed by a sentinel: its own hash, which it cannot contain.
    """
    wrapped_json = F.concat(
        F.lit("["), body, F.lit(',{"end":"'), F.md5(body), F.lit('"}]')
    )
    return F.transform(
        F.array(F.from_json(wrapped_json, "array<map<string,string>>", _STRICT_JSON)),
        lambda values: F.when(
            (F.size(values) == 2) & (F.get(values, 1)["end"] == F.md5(body)),
            F.map_values(F.get(values, 0)),
        ),
    )[0]


def build_company_map(files: DataFrame) -> DataFrame:
    """Return the ticker, padded CIK and title of every valid entry, keeping duplicates."""
    return select_valid_entries(parse_company_files(files))


def select_valid_entries(parsed: DataFrame) -> DataFrame:
    """Select the valid company map entries from the output of ``parse_company_files``."""
    return parsed.filter(F.isnull("problem")).select("ticker", "cik", "title")


def company_map_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the (ticker, CIK) pairs added, removed or retitled between ``old`` and ``new``."""
    is_new = F.col("is_new")
    combined = old.withColumn("is_new", F.lit(False)).unionByName(
        new.withColumn("is_new", F.lit(True))
    )
    old_title = F.min(F.when(~is_new, F.col("title")))
    new_title = F.min(F.when(is_new, F.col("title")))
    change_type = (
        F.when(F.every(is_new), "added")
        .when(F.every(~is_new), "removed")
        .when(~old_title.eqNullSafe(new_title), "retitled")
    )
    return (
        combined.dropna(subset=["ticker", "cik"])
        .groupBy("ticker", "cik")
        .agg(
            change_type.alias("change_type"),
            old_title.alias("old_title"),
            new_title.alias("new_title"),
        )
        .dropna(subset="change_type")
    )


def distinct_ticker_ciks(companies: DataFrame) -> DataFrame:
    """Return the distinct (normalized ticker, CIK) pairs in which neither value is null."""
    return (
        companies.select(normalize_ticker("ticker").alias("ticker"), "cik")
        .dropna()
        .distinct()
    )
