"""Jobs that ingest the filing index and filing documents."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.operators import filers, filing_index
from tapehouse.operators.filing_audit import find_masked_filings
from tapehouse.operators.filing_index import (
    DATE_FORMATS,
    FIRST_YEAR,
    RECOVERY_DATE_FORMATS,
)
from tapehouse.operators.filing_queue import build_new_filings
from tapehouse.sources.landing import Landing
from tapehouse.sources.scratch import materialize
from tapehouse.sources.warehouse import Warehouse
from tapehouse.tables import (
    COMPANIES,
    FILING_INDEX,
    FILING_QUEUE,
    FILINGS,
    INDEX_LINES,
    TableSpec,
)

log = logging.getLogger(__name__)

INDEX_QUARANTINE = TableSpec(
    "quarantine_index_line",
    dict(**INDEX_LINES.types, reason="string"),
    key=INDEX_LINES.key,
)
QUARTER_SKETCHES = TableSpec(
    "fct_index_quarter_sketch",
    dict(
        year="int",
        quarter="int",
        index_rows="bigint",
        filers="binary",
        filings="binary",
    ),
    key=("year", "quarter"),
)


@dataclass(frozen=True)
class IndexLoadResult:
    """Metrics for one index load. Rows are counted by the quarter of their filing date."""

    rows_written: int
    rows_per_quarter: dict[tuple[int, int], int]
    rejected_lines: int
    headerless_files: int
    quarters_without_files: list[str]
    added: DataFrame = field(repr=False)


@dataclass(frozen=True)
class FilingLoadResult:
    """Metrics for one load of filing documents."""

    rows_queued: int
    rows_written: int
    added: DataFrame = field(repr=False)


def ingest_index(
    warehouse: Warehouse,
    landing: Landing,
    as_of: date,
    from_year: int = FIRST_YEAR,
    repair: bool = False,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> IndexLoadResult:
    """Incrementally load index entries for the quarters after the latest stored one.

    With ``repair``, also read missing earlier quarters and the latest stored one, which a normal
    load never revisits. Files for other quarters are not read, and existing rows are never updated.
    """
    write_guard = warehouse.unchanged(FILING_INDEX)
    index = warehouse.read(FILING_INDEX, missing_ok=True)
    select_quarters = (
        filing_index.quarters_to_repair if repair else filing_index.pending_quarters
    )
    # Safe to collect: at most four rows per year, which identify the directories to read.
    quarters = select_quarters(index, as_of, from_year).collect()
    quarter_dirs = {quarter.index_path.rpartition("/")[0] for quarter in quarters}
    lines = materialize(
        filing_index.classify_lines(
            landing.index_lines(quarter_dirs), date_formats
        ).drop("line")
    )

    file_stats = (
        filing_index.summarize_index_files(lines)
        .agg(
            F.collect_set(F.substring_index("file_path", "/", 2)).alias("quarters"),
            F.sum(F.col("wrong_field_count") + F.col("bad_date")).alias("rejected"),
            F.count_if(~F.col("has_header")).alias("headerless"),
            F.min("oldest_entry").alias("oldest_entry"),
        )
        .first()
    )
    # Older rows cannot be duplicates of these entries, so filter by date to avoid a full table scan.
    recent_index = index.filter(F.col("date_filed") >= F.lit(file_stats.oldest_entry))
    added = warehouse.append(
        FILING_INDEX, filing_index.find_new_entries(lines, recent_index), write_guard
    )

    counts = sorted(added.groupBy("year", "quarter").count().collect())
    rows_per_quarter = {
        (year, quarter): row_count for year, quarter, row_count in counts
    }
    result = IndexLoadResult(
        rows_written=sum(rows_per_quarter.values()),
        rows_per_quarter=rows_per_quarter,
        rejected_lines=file_stats.rejected or 0,
        headerless_files=file_stats.headerless,
        quarters_without_files=sorted(quarter_dirs.difference(file_stats.quarters)),
        added=added,
    )
    log.info("%s", result)
    return result


def audit_index_files(
    warehouse: Warehouse, landing: Landing, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Quarantine rejected lines from all index files in the landing zone, and return per-file counts."""
    lines = materialize(
        filing_index.classify_lines(landing.index_lines(), date_formats)
    )
    warehouse.replace(INDEX_QUARANTINE, filing_index.rejected_lines(lines))
    return filing_index.summarize_index_files(lines)


def recover_rejected_lines(
    warehouse: Warehouse,
    landing: Landing,
    date_formats: Sequence[str] = RECOVERY_DATE_FORMATS,
) -> DataFrame:
    """Reparse rejected index lines with more lenient rules, and return the outcome for each line.

    Recovered entries are appended unless they already exist in the table or in a valid line. The
    quarantine table is overwritten with the lines that still fail.
    """
    write_guard = warehouse.unchanged(FILING_INDEX)
    index = warehouse.read(FILING_INDEX, missing_ok=True)
    lines = materialize(filing_index.classify_lines(landing.index_lines()))
    reparsed = materialize(
        filing_index.reparse_rejected_lines(
            filing_index.rejected_lines(lines), date_formats
        )
    )
    known_entries = index.unionByName(
        filing_index.select_accepted_entries(lines).select(index.columns)
    )
    outcomes = materialize(filing_index.with_recovery_outcome(reparsed, known_entries))
    added = outcomes.filter(F.col("outcome") == filing_index.ADDED)
    warehouse.append(FILING_INDEX, filing_index.as_index_rows(added), write_guard)
    warehouse.replace(INDEX_QUARANTINE, outcomes.dropna(subset="reason"))
    return outcomes.select(
        "file_path", "line_no", "outcome", *filing_index.ENTRY_FIELDS
    )


def build_index_sketches(
    warehouse: Warehouse, from_year: int | None = None
) -> DataFrame:
    """Rebuild all quarterly sketches, or upsert those from ``from_year`` onward, and return the full table."""
    index = warehouse.read(FILING_INDEX)
    if from_year is None:
        return warehouse.replace(QUARTER_SKETCHES, filers.build_quarter_sketches(index))
    recent_index = index.filter(F.col("date_filed") >= date(from_year, 1, 1))
    warehouse.upsert(QUARTER_SKETCHES, filers.build_quarter_sketches(recent_index))
    return warehouse.read(QUARTER_SKETCHES, missing_ok=True)


def ingest_filings(
    warehouse: Warehouse, attempts: DataFrame, run_time: datetime
) -> FilingLoadResult:
    """Store the text of every downloaded report in the queue table.

    If a run is interrupted, the next run keeps the documents already written and appends only the rest.
    """
    return _store_documents(warehouse, warehouse.read(FILING_QUEUE), attempts, run_time)


def recover_hidden_filings(
    warehouse: Warehouse, attempts: DataFrame, run_time: datetime
) -> FilingLoadResult:
    """Store downloaded reports that dropped out of the queue when another same-day report was stored."""
    masked_filings = find_masked_filings(
        *map(warehouse.read, (FILING_INDEX, COMPANIES, FILINGS))
    )
    return _store_documents(warehouse, materialize(masked_filings), attempts, run_time)


def _store_documents(
    warehouse: Warehouse, queue: DataFrame, attempts: DataFrame, run_time: datetime
) -> FilingLoadResult:
    stored_filings = warehouse.read(FILINGS, missing_ok=True)
    added = warehouse.append_resumably(
        FILINGS,
        lambda already_written: build_new_filings(
            queue, attempts, stored_filings.unionByName(already_written), run_time
        ),
    )
    result = FilingLoadResult(
        rows_queued=queue.count(), rows_written=added.count(), added=added
    )
    log.info("%s", result)
    return result
