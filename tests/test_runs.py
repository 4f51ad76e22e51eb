"""Test data quality rules, model builds and end-to-end pipeline runs, including through the CLI."""

import pytest
from pyspark.sql import functions as F

from tapehouse import Landing, Warehouse, cli
from tapehouse.errors import DataTestError, MissingColumnError, MissingInputError
from tapehouse.operators.rules import Rule, not_null, primary_key, unique
from tapehouse.plans import data_tests, filings, models, runs
from tapehouse.plans.models import ModelBuildResult
from tapehouse.queries import (
    AS_OF,
    RUN_TIME,
    filings_sql,
    index_sql,
    prices_sql,
    quality_sql,
    symbols_sql,
)
from tapehouse.queries.builds_sql import WAREHOUSE_BOOTSTRAP
from tapehouse.queries.shared_sql import FETCH_SUCCEEDED, over
from tapehouse.tables import (
    COMPANIES,
    CROSSWALK,
    FILING_INDEX,
    FILING_QUEUE,
    FILINGS,
    PRICE_QUALITY,
    PRICES,
    SYMBOLS,
    TableSpec,
)
from tests.landed_files import FEED_FILE, LANDED_FILES
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    make_dataframe,
    collect_sorted_rows,
    write_files,
    write_tables,
)

EXPECTED_BUILD_RESULTS = [
    ("dim_cik", 3, 3),
    ("dim_ticker", 2, 2),
    ("dim_ticker_cik", 2, 2),
    ("fct_ticker_data_quality", 1, 1),
    ("raw_filing", 3, 3),
    ("raw_filing_index", 7, 4),
    ("raw_price", 2, 1),
    ("stg_filing_download_queue", 6, 3),
]


@pytest.fixture
def with_null_cik(spark, tmp_path) -> Warehouse:
    prices = [dict(ticker="AAA", date="2024-08-14", close=1.0)]
    return Warehouse(
        spark, write_tables(tmp_path, raw_price=prices, dim_cik=[("AAA", None)])
    )


def test_rules_are_evaluated_independently(warehouse):
    table = TableSpec("pair", dict(a="string", b="int"), key=("a", "b"))
    rows = [
        ("x", 1),
        ("x", 1),
        ("x", 1),
        ("X", 2),
        ("", 3),
        (None, 4),
        (None, 4),
        (None, 5),
    ]
    warehouse.replace(table, make_dataframe(warehouse.spark, table, rows))
    rules = [*not_null(table, "a", "b"), unique(table, "a"), primary_key(table)]
    assert not data_tests.run_data_tests(warehouse, rules).passed
    assert collect_sorted_rows(warehouse.read(data_tests.RULE_RESULTS)) == [
        ("pair", "a", "not_null", 3, False),
        ("pair", "a", "unique", 1, False),
        ("pair", "a,b", "primary_key", 3, False),
        ("pair", "b", "not_null", 0, True),
    ]
    assert data_tests.run_data_tests(warehouse, not_null(table, "b")).passed


@pytest.mark.parametrize(
    "columns, kind", [(("close",), "positive"), (("adj_close",), "not_null")]
)
def test_invalid_rule_raises_value_error(columns, kind):
    with pytest.raises(ValueError):
        Rule(PRICES, columns, kind)


def test_strict_mode_skips_only_models_with_failing_inputs(with_null_cik):
    assert models.build_models(with_null_cik, AS_OF, strict=True) == [
        ModelBuildResult(CROSSWALK.name, None, 1),
        ModelBuildResult(PRICE_QUALITY.name, 1, 0),
        ModelBuildResult(FILING_QUEUE.name, None, 1),
    ]
    assert not with_null_cik.exists(CROSSWALK)


def test_builds_only_selected_model_despite_warnings(with_null_cik):
    results = models.build_models(with_null_cik, AS_OF, select=[CROSSWALK.name])
    assert results == [ModelBuildResult(CROSSWALK.name, 0, 1)]
    assert with_null_cik.exists(CROSSWALK) and not with_null_cik.exists(PRICE_QUALITY)


def test_scores_with_duplicate_tickers_do_not_overwrite_existing_table(
    with_null_cik, monkeypatch
):
    existing_scores = models.build_quality(with_null_cik, AS_OF)
    monkeypatch.setattr(
        models, "price_quality", lambda *_: existing_scores.union(existing_scores)
    )
    with pytest.raises(DataTestError, match="unique"):
        models.build_quality(with_null_cik, AS_OF)
    assert with_null_cik.read(PRICE_QUALITY).count() == 1


def test_quality_is_not_rebuilt_after_failed_load(with_null_cik, tmp_path):
    files = {"prices/week.csv": FEED_FILE.replace("volume", "size")}
    landing = Landing(with_null_cik.spark, write_files(tmp_path / "landing", files))
    with pytest.raises(MissingColumnError):
        runs.refresh_prices(with_null_cik, landing, AS_OF)
    assert not with_null_cik.exists(PRICE_QUALITY)


def stop(*_, **__):
    raise InterruptedError


def test_interrupted_price_refresh_completes_on_rerun(spark, awkward, monkeypatch):
    warehouse = Warehouse(spark, awkward).sandbox(SYMBOLS, PRICES)
    landing = Landing(spark, awkward)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(models, "build_quality", stop)
        runs.refresh_prices(warehouse, landing, AS_OF)
    assert runs.refresh_prices(warehouse, landing, AS_OF).rows_inserted == 0
    expected_sql = over(quality_sql.PRICE_QUALITY, raw_price=prices_sql.PRICE_INGEST)
    assert_matches_sql(warehouse.read(PRICE_QUALITY), expected_sql, awkward)


def test_filing_refresh_recovers_from_interruption_at_each_step(
    spark, awkward, monkeypatch
):
    warehouse = Warehouse(spark, awkward).sandbox(FILING_INDEX, FILINGS)
    landing = Landing(spark, awkward)
    for module, step in (
        (filings, "ingest_index"),
        (models, "build_queue"),
        (filings, "ingest_filings"),
    ):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(module, step, stop)
            runs.refresh_filings(warehouse, landing, AS_OF, RUN_TIME)
    assert runs.refresh_filings(warehouse, landing, AS_OF, RUN_TIME).rows_written > 0

    upstream_sql = dict(
        dim_cik=symbols_sql.COMPANY_MAP_LOAD,
        raw_filing_index=index_sql.FILING_INDEX_INGEST,
    )
    expected_sql = dict(
        upstream_sql, raw_filing=over(filings_sql.FILING_INGEST, **upstream_sql)
    )
    for table in (COMPANIES, FILING_INDEX, FILINGS):
        assert_matches_sql(warehouse.read(table), expected_sql[table.name], awkward)


def test_failed_bootstrap_completes_on_rerun(warehouse, tmp_path):
    files_without_index = {
        path: text
        for path, text in LANDED_FILES.items()
        if not path.startswith("index/")
    }
    landing = Landing(
        warehouse.spark, write_files(tmp_path / "landing", files_without_index)
    )
    with pytest.raises(MissingInputError, match="index"):
        runs.bootstrap(warehouse, landing, AS_OF, RUN_TIME)
    assert warehouse.exists(PRICES)
    assert not warehouse.exists(FILING_INDEX) and not warehouse.exists(FILING_QUEUE)

    write_files(tmp_path / "landing", LANDED_FILES)
    for _ in range(2):
        report = runs.bootstrap(warehouse, landing, AS_OF, RUN_TIME)
        assert (
            collect_sorted_rows(runs.summarize_core_tables(warehouse))
            == EXPECTED_BUILD_RESULTS
        )
    # A company with two tickers has each filing stored twice.
    assert str(report) == "failures of unique(raw_filing.accession): 1"


def test_bootstrap_from_raw_files_matches_parquet_inputs(warehouse, sample, tmp_path):
    conn = connect_duckdb(sample)
    landing_dir = tmp_path / "landing"
    concat_lines_sql = "string_agg(line, chr(10) ORDER BY line_no)"
    files = conn.sql(f"""
        SELECT 'listings/' || file_path, {concat_lines_sql} FROM listing_lines GROUP BY 1
        UNION ALL SELECT 'index/' || file_path, {concat_lines_sql} FROM index_lines GROUP BY 1
        UNION ALL SELECT 'companies/' || file_path, body FROM company_json
        UNION ALL SELECT 'documents/' || filename, arg_max(content, fetched_at)
        FROM filing_bodies WHERE {FETCH_SUCCEEDED} GROUP BY 1
    """)
    write_files(landing_dir, {**dict(files.fetchall()), "prices/feed.csv": ""})
    conn.table("price_feed").write_csv(f"{landing_dir}/prices/feed.csv")
    runs.bootstrap(warehouse, Landing(warehouse.spark, landing_dir), AS_OF, RUN_TIME)
    assert_matches_sql(
        runs.summarize_core_tables(warehouse), WAREHOUSE_BOOTSTRAP, sample
    )


def test_individual_cli_commands_build_same_warehouse_as_bootstrap(
    warehouse, tmp_path, capsys
):
    landing_dir = write_files(tmp_path / "landing", LANDED_FILES)

    def run_cli(command: str) -> int:
        return cli.main(
            [*command.split(), "--warehouse", warehouse.root, "--landing", landing_dir]
        )

    assert run_cli("prices") == 1
    for command in (
        "symbols",
        "companies",
        "export-companies",
        "prices --as-of 2024-08-14",
        "quality --as-of 2024-08-14",
        "refresh-prices --as-of 2024-08-15",
        "backfill-prices",
        "rescore --as-of 2024-08-15",
        "validate-bars",
        "price-versions",
        "audit-index",
        "compact raw_price",
        "index --as-of 2024-08-15 --from-year 2024",
        "models --as-of 2024-08-15",
        "filings --run-time 2024-08-15T23:00",
        "recover-filings",
        f"query price_quality --as-of 2024-08-20 --output {tmp_path}/scores",
    ):
        assert run_cli(command) == 0, command
    assert (
        collect_sorted_rows(runs.summarize_core_tables(warehouse))
        == EXPECTED_BUILD_RESULTS
    )
    assert "FilingLoad(rows_queued=6, rows_written=3)" in capsys.readouterr().out
    assert (
        warehouse.spark.read.parquet(f"{tmp_path}/scores")
        .filter(~F.col("has_recent_data"))
        .count()
        == 1
    )
    assert run_cli("test") == 1
    assert run_cli("stream prices") == 0
    assert warehouse.read(PRICES).count() == 4
