"""Tests for the symbol seed, symbol table and ticker-to-CIK mapping. All test data is synthetic."""

import json
from itertools import product
from pathlib import Path

import pytest

from tapehouse import Landing
from tapehouse.errors import MissingColumnError, MissingInputError
from tapehouse.operators.symbols import ticker_crosswalk
from tapehouse.plans import dimensions, runs
from tapehouse.plans.dimensions import CompanyLoadResult
from tapehouse.sources.scratch import create_scratch_folder
from tapehouse.sources.seeds import read_seed, write_seed
from tapehouse.tables import COMPANIES, CROSSWALK, SYMBOLS
from tests.support import make_dataframe, collect_sorted_rows, write_files

LISTING_FILES = {
    "listings/primary/all.txt": "Symbol|Name\nAAA|a\nNA|b\nZTEST|c\n|d\nTrailer 1|\n",
    "listings/other/all.txt": "ACT Symbol|Name\nAAA|a\naaa|b\nBBB-A|c\nContest|d\n",
}
EXPECTED_TICKERS = ["AAA", "BBB-A", "NA", "Trailer 1", "aaa"]

COMPANY_FILE_JSON = json.dumps(
    {
        "0": dict(cik_str=1234, ticker="AAA", title="Alpha Inc"),
        "1": dict(cik_str="77", ticker="BBB-A"),
        "2": dict(cik_str=12345678901, ticker=" LONG", title='Long "Id", Größe \\'),
        "3": dict(cik_str=None, ticker="NOCIK", title="Nameless"),
    }
)
EXPECTED_TICKER_CIK_ROWS = [
    (" LONG", "12345678901", 'Long "Id", Größe \\'),
    ("AAA", "0000001234", "Alpha Inc"),
    ("BBB-A", "0000000077", None),
]


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    files = {
        **LISTING_FILES,
        "companies/whole.json": COMPANY_FILE_JSON,
        "companies/cut.json": COMPANY_FILE_JSON[:70],
    }
    return Landing(spark, write_files(tmp_path / "landing", files))


def read_csv_lines(folder: str) -> list[list[str]]:
    files = sorted(Path(folder).rglob("*.csv"))
    return [path.read_text(encoding="utf-8").splitlines() for path in files]


def test_symbol_seed_is_sorted_ascending(landing, tmp_path):
    assert dimensions.ensure_symbol_seed(landing, f"{tmp_path}/seed")
    assert read_csv_lines(f"{tmp_path}/seed") == [
        [f'"{value}"' for value in ["symbol", *EXPECTED_TICKERS]]
    ]


@pytest.mark.parametrize(
    "existing, expected",
    [
        ("symbol\nMINE\n", ["MINE"]),
        ("symbol\n", EXPECTED_TICKERS),
        ("", EXPECTED_TICKERS),
        ("name\nMINE\n", EXPECTED_TICKERS),
    ],
)
def test_existing_seed_is_preserved_only_if_valid(
    landing, warehouse, tmp_path, existing, expected
):
    seed_path = write_files(tmp_path / "seed", {"by-hand.csv": existing})
    assert dimensions.ensure_symbol_seed(landing, seed_path) == (
        expected == EXPECTED_TICKERS
    )
    assert not dimensions.ensure_symbol_seed(landing, seed_path)
    assert collect_sorted_rows(dimensions.load_symbols(warehouse, seed_path)) == list(
        zip(expected)
    )


@pytest.mark.parametrize(
    "files",
    [
        {"seed.csv": "symbol\n"},
        {"seed.csv": "name\nMINE\n"},
        {"seed.csv": "symbol\nAAA\n", "seed.csv.writing": ""},
    ],
)
def test_empty_invalid_or_partially_written_seed_file_is_rebuilt_in_place(
    landing, tmp_path, files
):
    folder = write_files(tmp_path / "seeds", files)
    assert dimensions.ensure_symbol_seed(landing, f"{folder}/seed.csv")
    assert [path.name for path in Path(folder).iterdir()] == ["seed.csv"]
    assert read_csv_lines(folder) == [
        [f'"{value}"' for value in ["symbol", *EXPECTED_TICKERS]]
    ]


def test_refresh_preserves_edited_symbol_seed_and_overwrites_company_seed(
    landing, warehouse, tmp_path
):
    folder = tmp_path / "seeds"
    expected_crosswalk = [
        *[("aaa", "0000001234", "Alpha Inc")] * 2,
        ("bbb-a", "0000000077", ""),
    ]
    assert (
        collect_sorted_rows(runs.refresh_dimensions(warehouse, landing, folder))
        == expected_crosswalk
    )
    write_files(
        folder,
        {
            "dim_ticker.csv": "symbol\nBBB-A\n",
            "dim_cik.csv": "ticker,cik,title\nBBB-A,1,Old\n",
        },
    )
    assert (
        collect_sorted_rows(runs.refresh_dimensions(warehouse, landing, folder))
        == expected_crosswalk[-1:]
    )
    assert sorted(path.name for path in folder.iterdir()) == [
        "dim_cik.csv",
        "dim_ticker.csv",
    ]


def test_refresh_reads_new_seeds_from_part_files(
    landing, warehouse, tmp_path, monkeypatch
):
    input_prefixes = {}
    original_replace = warehouse.replace

    def spy_replace(table, df, *args, **kwargs):
        input_prefixes[table.name] = {Path(file).name[:5] for file in df.inputFiles()}
        return original_replace(table, df, *args, **kwargs)

    monkeypatch.setattr(warehouse, "replace", spy_replace)
    runs.refresh_dimensions(warehouse, landing, tmp_path / "seeds")
    assert input_prefixes[SYMBOLS.name] == input_prefixes[COMPANIES.name] == {"part-"}


def test_parallel_read_of_part_files_matches_single_seed_file(spark, tmp_path):
    symbols = [
        "".join(chars) for chars in product(' \t\r\n",\\#0é\ufeff', repeat=3)
    ] + ["NA", "NULL"]
    seed_path = f"{tmp_path}/seed.csv"
    parts_path = f"{tmp_path}/parts"
    write_seed(
        make_dataframe(spark, SYMBOLS, zip(symbols)).repartition(4),
        seed_path,
        parts_path,
    )
    parts_df = read_seed(spark, seed_path, SYMBOLS, parts_path)
    assert parts_df.rdd.getNumPartitions() > 1
    assert (
        collect_sorted_rows(parts_df)
        == collect_sorted_rows(read_seed(spark, seed_path, SYMBOLS))
        == sorted(zip(symbols))
    )


def test_refresh_fails_on_missing_input(warehouse, tmp_path):
    landing = Landing(warehouse.spark, write_files(tmp_path / "landing", LISTING_FILES))
    with pytest.raises(MissingInputError):
        runs.refresh_dimensions(warehouse, landing, tmp_path / "seeds")
    assert not warehouse.exists(SYMBOLS) and not warehouse.exists(CROSSWALK)


def test_company_load_rejects_trailing_text_and_string_encoded_entries(
    warehouse, tmp_path
):
    entry = json.dumps(dict(cik_str=1, ticker="T"))
    files = {
        "companies/trailing.json": f'{{"0":{entry}}},{{}}] junk',
        "companies/twice.json": f'{{"0":{entry}}} {{"0":{entry}}}',
        "companies/quoted.json": json.dumps(
            {"0": entry, "1": dict(cik_str=2, ticker='"{U'), "2": None}
        ),
    }
    result = dimensions.load_companies(
        warehouse, Landing(warehouse.spark, write_files(tmp_path, files))
    )
    assert result == CompanyLoadResult(
        rows_written=1, rejected_entries=2, unreadable_files=2
    )
    assert collect_sorted_rows(warehouse.read(COMPANIES), "ticker") == [('"{U',)]


def test_load_symbols_overwrites_table_and_preserves_raw_values(warehouse, tmp_path):
    warehouse.replace(SYMBOLS, make_dataframe(warehouse.spark, SYMBOLS, [("OLD",)]))
    write_files(
        tmp_path,
        {
            "seed.csv": 'note,symbol\r\n,007\r\n,NULL\r\nx,\r\n, a\t\r\n,"B,""C"\r\n,007\r\n'
        },
    )
    dimensions.load_symbols(warehouse, f"{tmp_path}/seed.csv")
    assert collect_sorted_rows(warehouse.read(SYMBOLS)) == list(
        zip([" a\t", "007", "007", 'B,"C', "NULL"])
    )


def test_load_symbols_raises_on_missing_seed_or_column(warehouse, tmp_path):
    with pytest.raises(MissingInputError, match="seed.csv"):
        dimensions.load_symbols(warehouse, f"{tmp_path}/seed.csv")
    write_files(tmp_path, {"seed.csv": "ticker\nAAA\n"})
    with pytest.raises(MissingColumnError, match="symbol"):
        dimensions.load_symbols(warehouse, f"{tmp_path}/seed.csv")


def test_seed_round_trips_special_characters(spark):
    special_chars = ' \t\r\n",\\#0Né😀\0\x1a\u2028\ufeff'
    symbols = [
        "".join(chars)
        for length in (1, 2, 3, 4)
        for chars in product(special_chars, repeat=length)
    ]
    seed_path = create_scratch_folder(spark)
    write_seed(make_dataframe(spark, SYMBOLS, zip(symbols)), seed_path)
    assert collect_sorted_rows(read_seed(spark, seed_path, SYMBOLS)) == sorted(
        zip(symbols)
    )


def test_company_load_counts_and_quarantines_invalid_input(landing, warehouse):
    for _ in range(2):
        result = dimensions.load_companies(warehouse, landing)
        assert result == CompanyLoadResult(
            rows_written=3, rejected_entries=1, unreadable_files=1
        )
    assert collect_sorted_rows(warehouse.read(COMPANIES)) == EXPECTED_TICKER_CIK_ROWS
    assert collect_sorted_rows(
        warehouse.read(dimensions.COMPANY_QUARANTINE), "file_path", "problem"
    ) == [
        ("companies/cut.json", "unreadable_file"),
        ("companies/whole.json", "incomplete_entry"),
    ]


@pytest.mark.parametrize("files", [{}, {"companies/cut.json": COMPANY_FILE_JSON[:70]}])
def test_company_table_is_unchanged_after_failed_download(warehouse, tmp_path, files):
    warehouse.replace(
        COMPANIES, make_dataframe(warehouse.spark, COMPANIES, EXPECTED_TICKER_CIK_ROWS)
    )
    with pytest.raises(MissingInputError):
        dimensions.load_companies(
            warehouse, Landing(warehouse.spark, write_files(tmp_path, files))
        )
    assert collect_sorted_rows(warehouse.read(COMPANIES)) == EXPECTED_TICKER_CIK_ROWS


def test_company_export_quotes_all_fields_and_overwrites_previous_seed(
    landing, tmp_path
):
    seed_path = f"{tmp_path}/seed"
    write_seed(
        make_dataframe(landing.spark, COMPANIES, [("OLD", "1", "Old")]), seed_path
    )
    assert read_csv_lines(dimensions.export_company_seed(landing, seed_path)) == [
        [
            '"ticker","cik","title"',
            '"AAA","0000001234","Alpha Inc"',
            '"BBB-A","0000000077",""',
            '" LONG","12345678901","Long ""Id"", Größe \\"',
        ]
    ]
    assert read_seed(landing.spark, seed_path, COMPANIES).count() == 3


def test_crosswalk_ignores_case_and_spaces_but_not_punctuation(spark):
    symbols_df = make_dataframe(
        spark, SYMBOLS, zip([" AAA ", "aaa", "AAA\t", "BBB-A", "BBB.A", None])
    )
    crosswalk_df = ticker_crosswalk(
        symbols_df, make_dataframe(spark, COMPANIES, EXPECTED_TICKER_CIK_ROWS)
    )
    assert collect_sorted_rows(crosswalk_df, "ticker") == [
        ("aaa",),
        ("aaa",),
        ("bbb-a",),
    ]
