"""Jobs that load the symbol and company dimension tables."""

import logging
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.concurrency import run_concurrently
from tapehouse.errors import MissingColumnError, MissingInputError
from tapehouse.operators.companies import (
    INCOMPLETE_ENTRY,
    UNREADABLE_FILE,
    build_company_map,
    parse_company_files,
    select_valid_entries,
)
from tapehouse.operators.symbols import extract_listed_symbols
from tapehouse.sources.landing import Landing
from tapehouse.sources.scratch import materialize
from tapehouse.sources.seeds import read_seed, write_seed
from tapehouse.sources.warehouse import Warehouse
from tapehouse.tables import COMPANIES, SYMBOLS, TableSpec

log = logging.getLogger(__name__)

COMPANY_QUARANTINE = TableSpec(
    "quarantine_company_json",
    dict(file_path="string", entry="string", problem="string"),
)


@dataclass(frozen=True)
class CompanyLoadResult:
    """Metrics for one load of the company map."""

    rows_written: int
    rejected_entries: int
    unreadable_files: int


def default_seed_path(warehouse: Warehouse, table: TableSpec) -> str:
    """Return the default path of a table's seed."""
    return f"{warehouse.root}/seeds/{table.name}"


def ensure_symbol_seed(
    landing: Landing, seed_path: str, parts: str | None = None
) -> bool:
    """Write the listed symbols to a seed in ascending order if needed, and return whether it was written.

    A non-empty seed with a symbol column may contain manual edits and is not overwritten.
    """
    try:
        if not read_seed(landing.spark, seed_path, SYMBOLS).isEmpty():
            log.info("keeping the symbol seed at %s", seed_path)
            return False
    except (MissingInputError, MissingColumnError) as error:
        log.info("building the symbol seed, because %s", error)
    write_seed(
        extract_listed_symbols(landing.listing_lines()).orderBy("symbol"),
        seed_path,
        parts,
    )
    return True


def load_symbols(
    warehouse: Warehouse, seed_path: str, parts: str | None = None
) -> DataFrame:
    """Overwrite the symbol table with the seed's non-empty symbols, and return it."""
    symbols = read_seed(warehouse.spark, seed_path, SYMBOLS, parts).filter(
        F.col("symbol") != ""
    )
    return warehouse.replace(SYMBOLS, symbols)


def load_companies(warehouse: Warehouse, landing: Landing) -> CompanyLoadResult:
    """Overwrite the company table from the JSON files, and quarantine invalid entries and files.

    If the files contain no valid company (e.g. after a corrupt download), an existing table is preserved.
    """
    parsed = materialize(parse_company_files(landing.company_json()))

    def reject_empty_overwrite(staged: DataFrame) -> None:
        if (
            staged.isEmpty()
            and not warehouse.read(COMPANIES, missing_ok=True).isEmpty()
        ):
            raise MissingInputError(
                f"the company files in {landing.root} hold no usable entry"
            )

    def write_companies() -> int:
        return warehouse.replace(
            COMPANIES, select_valid_entries(parsed), audit=reject_empty_overwrite
        ).count()

    def write_quarantine() -> Counter:
        rejected = warehouse.replace(
            COMPANY_QUARANTINE, parsed.dropna(subset="problem")
        )
        return Counter(dict(rejected.groupBy("problem").count().collect()))

    rows_written, problem_counts = run_concurrently(
        warehouse.spark, write_companies, write_quarantine
    )
    result = CompanyLoadResult(
        rows_written, problem_counts[INCOMPLETE_ENTRY], problem_counts[UNREADABLE_FILE]
    )
    log.info("%s", result)
    return result


def export_company_seed(
    landing: Landing, seed_path: str, parts: str | None = None
) -> str:
    """Write the company map as a seed. Quoting preserves the leading zeros of each CIK."""
    return write_seed(build_company_map(landing.company_json()), seed_path, parts)


def load_company_seed(
    warehouse: Warehouse, seed_path: str, parts: str | None = None
) -> DataFrame:
    """Overwrite the company table from the seed, and return it. Empty fields load as empty strings."""
    return warehouse.replace(
        COMPANIES, read_seed(warehouse.spark, seed_path, COMPANIES, parts).fillna("")
    )
