"""Tests for the filing index, download queue and document ingestion jobs."""

from datetime import date

import pytest

from tapehouse import Landing, Warehouse
from tapehouse.operators.filing_audit import find_masked_filings
from tapehouse.operators.filing_index import pending_quarters, quarters_to_repair
from tapehouse.operators.filing_text import count_term_mentions
from tapehouse.plans import dimensions, filings, models
from tapehouse.queries import AS_OF, RUN_TIME
from tapehouse.sources.versions import VersionedFolder
from tapehouse.tables import COMPANIES, FILING_INDEX, FILINGS
from tests.awkward import INDEX_HEADER
from tests.landed_files import LANDED_FILES
from tests.support import make_dataframe, collect_sorted_rows, write_files


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    return Landing(spark, write_files(tmp_path / "landing", LANDED_FILES))


@pytest.fixture
def indexed(warehouse, landing) -> Warehouse:
    dimensions.load_companies(warehouse, landing)
    filings.ingest_index(warehouse, landing, AS_OF)
    return warehouse


def test_pending_quarters_start_after_latest_stored_quarter(spark):
    index_df = make_dataframe(
        spark,
        FILING_INDEX,
        [dict(year=2024, quarter=q) for q in (1, 2)] + [dict(year=2030)],
    )
    assert pending_quarters(index_df.limit(0), AS_OF).count() == 123
    assert collect_sorted_rows(pending_quarters(index_df, AS_OF)) == [
        (2024, 3, "2024/QTR3/master.idx")
    ]
    assert pending_quarters(index_df, date(2024, 5, 15)).isEmpty()
    assert pending_quarters(index_df, AS_OF, from_year=2025).isEmpty()


def test_quarters_to_repair_ignores_future_dated_entries(spark):
    index_rows = [
        dict(year=year, quarter=quarter)
        for year, quarter in [(2024, 1), (2024, 2), (2031, 1)]
    ]
    quarters_df = quarters_to_repair(
        make_dataframe(spark, FILING_INDEX, index_rows), AS_OF, from_year=2023
    )
    assert collect_sorted_rows(quarters_df, "year", "quarter") == [
        *((2023, q) for q in (1, 2, 3, 4)),
        (2024, 2),
        (2024, 3),
    ]


def test_index_load_skips_malformed_lines_and_files(warehouse, landing):
    result = filings.ingest_index(warehouse, landing, AS_OF, from_year=2024)
    assert (result.rows_written, result.rows_per_quarter) == (
        7,
        {(2024, 1): 6, (2024, 2): 1},
    )
    assert (result.rejected_lines, result.headerless_files) == (4, 1)
    assert result.quarters_without_files == ["2024/QTR2", "2024/QTR3"]
    assert filings.ingest_index(warehouse, landing, AS_OF).rows_written == 0
    assert warehouse.read(FILING_INDEX).count() == 7


def test_late_arriving_quarter_is_loaded_only_in_repair_mode(
    indexed, landing, tmp_path
):
    entries = "5|Late|10-K|2023-11-01|late.txt\n1234|Renamed|10-K|2024-02-01|data/1234/a-1.txt"
    write_files(
        tmp_path / "landing/index",
        {"2023/QTR4/master.idx": f"{INDEX_HEADER}\n{entries}"},
    )
    assert filings.ingest_index(indexed, landing, AS_OF).rows_written == 0
    repair_result = filings.ingest_index(indexed, landing, AS_OF, repair=True)
    assert collect_sorted_rows(repair_result.added, "filename") == [("late.txt",)]
    assert "2023/QTR3" in repair_result.quarters_without_files
    assert filings.ingest_index(indexed, landing, AS_OF, repair=True).rows_written == 0


def test_index_load_accepts_custom_date_formats(warehouse, tmp_path):
    files = {
        "index/2024/QTR1/master.idx": f"{INDEX_HEADER}\n5|Name|10-K|03/01/2024|a.txt"
    }
    landing = Landing(warehouse.spark, write_files(tmp_path / "landing", files))
    result = filings.ingest_index(
        warehouse, landing, AS_OF, date_formats=["MM/dd/yyyy"]
    )
    assert collect_sorted_rows(result.added, "date_filed") == [("2024-03-01",)]


def test_rejected_index_lines_are_quarantined_with_path_and_line_number(
    warehouse, landing
):
    filings.audit_index_files(warehouse, landing)
    assert collect_sorted_rows(
        warehouse.read(filings.INDEX_QUARANTINE), "file_path", "line_no", "reason"
    ) == [
        ("2024/QTR1/master.idx", 4, "wrong_field_count"),
        ("2024/QTR1/master.idx", 11, "wrong_field_count"),
        ("2024/QTR1/master.idx", 12, "bad_date"),
        ("2024/QTR1/master.idx", 13, "wrong_field_count"),
    ]


def test_line_recovery_is_idempotent_and_quarantines_unrecoverable_lines(
    indexed, landing, tmp_path
):
    lines = [
        "5|Zed|10-K|03/01/2024|a.txt",
        "5|A|B|10-K| 2024-03-01 23:59:59 |a.txt",
        "1234|Alpha Inc|10-K|2024/02/01|data/1234/a-1.txt",
        "5|Name|10-K|3/1/2024|b.txt",
    ]
    write_files(
        tmp_path / "landing/index",
        {"2024/QTR2/master.idx": "\n".join([INDEX_HEADER, *lines])},
    )
    outcomes_df = filings.recover_rejected_lines(indexed, landing)
    assert collect_sorted_rows(
        outcomes_df.filter("outcome != 'rejected'"),
        "line_no",
        "outcome",
        "company_name",
        "date_filed",
    ) == [
        (2, "known", "Zed", "2024-03-01"),
        (3, "added", "A|B", "2024-03-01"),
        (4, "known", "Alpha Inc", "2024-02-01"),
        (11, "added", "Beta|Corp", "2024-01-05"),
    ]
    assert collect_sorted_rows(
        indexed.read(filings.INDEX_QUARANTINE), "line_no", "reason"
    ) == [
        (4, "wrong_field_count"),
        (5, "bad_date"),
        (12, "bad_date"),
        (13, "wrong_field_count"),
    ]
    filings.recover_rejected_lines(indexed, landing)
    assert indexed.read(FILING_INDEX).count() == 9


def test_masked_filing_is_recovered_after_download(indexed, landing, tmp_path):
    models.build_queue(indexed)
    filings.ingest_filings(indexed, landing.filing_bodies(), RUN_TIME)
    write_files(
        tmp_path / "landing",
        {
            "documents/data/1234/a-2.txt": "hidden",
            "documents/data/77/b-1.txt": "queued",
        },
    )
    result = filings.recover_hidden_filings(indexed, landing.filing_bodies(), RUN_TIME)
    assert collect_sorted_rows(result.added, "ticker", "accession", "content") == [
        ("AAA", "a-2", "hidden")
    ]
    assert (
        filings.recover_hidden_filings(
            indexed, landing.filing_bodies(), RUN_TIME
        ).rows_written
        == 0
    )


def test_filing_ingestion_end_to_end(indexed, landing):
    assert models.build_queue(indexed).count() == 6
    assert not indexed.exists(FILINGS)

    result = filings.ingest_filings(indexed, landing.filing_bodies(), RUN_TIME)
    assert (result.rows_queued, result.rows_written) == (6, 3)
    assert collect_sorted_rows(
        indexed.read(FILINGS), "ticker", "accession", "content", "downloaded_at"
    ) == [
        ("AAA", "a-1", "<FILING>one</FILING>", "2024-08-15 23:00:00"),
        ("BBB-A", "b-2", "<FILING>two</FILING>", "2024-08-15 23:00:00"),
        ("BBB-B", "b-2", "<FILING>two</FILING>", "2024-08-15 23:00:00"),
    ]
    assert (
        filings.ingest_filings(indexed, landing.filing_bodies(), RUN_TIME).rows_written
        == 0
    )

    # The empty download stays queued. The second same-day filing is dequeued without being stored.
    assert (
        collect_sorted_rows(models.build_queue(indexed), "filename")
        == [("data/77/b-1.txt",)] * 2
    )
    masked_df = find_masked_filings(
        *map(indexed.read, (FILING_INDEX, COMPANIES, FILINGS))
    )
    assert collect_sorted_rows(masked_df, "accession", "hidden_by") == [("a-2", "a-1")]


def test_retry_after_interruption_does_not_rewrite_documents(
    indexed, landing, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    models.build_queue(indexed)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedFolder, "publish", raise_interrupted)
        filings.ingest_filings(
            indexed, landing.filing_bodies().filter("filename LIKE '%a-1%'"), RUN_TIME
        )
    filings.ingest_filings(indexed, landing.filing_bodies(), RUN_TIME.replace(day=16))
    assert collect_sorted_rows(indexed.read(FILINGS), "ticker", "downloaded_at") == [
        ("AAA", "2024-08-15 23:00:00"),
        ("BBB-A", "2024-08-16 23:00:00"),
        ("BBB-B", "2024-08-16 23:00:00"),
    ]


def test_count_term_mentions_matches_terms_literally(spark):
    filings_df = make_dataframe(
        spark, FILINGS, [dict(content="Chapter\n11 (U.S.), not chapter 110 or UxSx")]
    )
    mentions_df = count_term_mentions(
        filings_df, ["chapter 11", "u.s.", "chapter 11", "absent"]
    )
    assert collect_sorted_rows(mentions_df, "term", "mentions") == [
        ("chapter 11", 1),
        ("u.s.", 1),
    ]
    assert count_term_mentions(filings_df, []).isEmpty()
    with pytest.raises(ValueError, match="blank"):
        count_term_mentions(filings_df, [" "])
