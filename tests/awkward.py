"""Generators for small test tables in which nearly every row is an edge case.

Values are sampled from short lists, so duplicates, ties and key collisions are common. All names,
filings and malformed files are synthetic.
"""

import json
import math
from datetime import date, datetime, time, timedelta
from random import Random

from tests.support import make_line_rows

TICKERS = [
    "AAA",
    "aaa",
    " AAA ",
    "AAA\t",
    "BBB-A",
    "BBB.A",
    "NA",
    "NULL",
    "",
    "007",
    "ÄÖ",
    'Q,"R',
]
CIKS = [
    "0000000001",
    "0000000022",
    "0000000333",
    "0000004444",
    "12345678901",
    "0000000000",
]
NAMES = [
    "Alpha Mining Inc",
    " alpha mining inc ",
    "Alpha Minning, Inc.",
    "Alfa Mining Inc",
    "Größe Holdings AG",
    "GRÖSSE HOLDINGS AG",
    'Beta "Nord", Ltd \\NEW\\',
    "商事 😀",
    "商事 \uff21",
    "",
    " ",
]
FORMS = [
    "10-K",
    "10-K",
    "10-Q",
    "10-Q",
    "10-K/A",
    "10-Q/A",
    "10-k",
    "10-K405",
    "8-K",
    "",
]
ACCESSIONS = [f"{letter}-{number}" for letter in "ab" for number in range(6)] + [""]
PRICES = [
    10.0,
    10.0,
    16.0,
    6.25,
    1000.0,
    0.0,
    -1.0,
    1e-5,
    2e-5,
    None,
    math.nan,
    math.inf,
    -math.inf,
]
VOLUMES = [100, 100, 2500, 0, -5, None]
FILING_DAYS = [
    date(2023, 1, 1) + timedelta(days=days) for days in (0, 89, 90, 225, 361, 364, 400)
]
TEXTS = [
    "<FILING>\n<TEXT>\nItem 1. One \nA going\r\n concern.\n\nItem 1A.Two\n</TEXT>\ntail\n</FILING>\n",
    "<FILING>\r\nItem 7. Three.\r\r\nImpairment, impairments; IMPAIRMENT\r\n\r\nItem 7.\r",
    "Item 2. First line\nitem 3. no\nItem 4AB. no\n Item 5. no\nongoing concern _restatement_\n",
    "Item 9.\n</TEXT>\nItem 10. After the end\nmaterial\tweakness é impairmenté\n</TEXT>",
    "Item 1.\n\n\n</TEXT> \n</TEXT>\n</TEXT>\n",
    "<html>Not found 😀</html>",
    " \t\r\n",
    "",
    None,
]
INDEX_HEADER = "CIK|Company Name|Form Type|Date Filed|Filename"
INDEX_DATES = [
    *(
        "2024-04-01",
        "20240401",
        " 2024-07-02 ",
        "2024-02-05",
        "2023-12-31",
        "2031-01-01",
    ),
    *(
        "2024-02-30",
        "2024-4-1",
        "\t2024-04-01",
        "0000-01-01",
        "-024-04-01",
        "2024-04-01x",
        "",
    ),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for each input table, keyed by table name."""
    rng = Random(seed)
    return dict(
        listing_lines=_generate_listing_lines(rng),
        company_json=_generate_company_json(rng),
        price_feed=_generate_price_feed(rng),
        index_lines=_generate_index_lines(rng),
        filing_bodies=_generate_filing_bodies(rng),
        dim_ticker=[(rng.choice([*TICKERS, "NEW", None]),) for _ in range(20)],
        dim_cik=[
            tuple(rng.choice([*values, None]) for values in (TICKERS, CIKS[1:], NAMES))
            for _ in range(14)
        ],
        raw_price=_generate_raw_price(rng),
        raw_filing_index=_generate_raw_filing_index(rng),
        raw_filing=_generate_raw_filing(rng),
        corporate_actions=_generate_corporate_actions(rng),
    )


def _random_filename(rng: Random) -> str:
    folder = rng.choice(["filings/1/", "filings/2.txt/", ""])
    return (
        folder + rng.choice(ACCESSIONS) + rng.choice([".txt", ".txt", ".txt.txt", ""])
    )


def _random_timestamp(rng: Random) -> datetime:
    time_of_day = rng.choice(
        [time.min, time(9, 15), time(9, 59, 59), time(10), time.max]
    )
    return datetime.combine(date(2024, 8, rng.choice([9, 11, 12, 15, 16])), time_of_day)


def _generate_listing_lines(rng: Random) -> list[tuple]:
    def make_listing(path: str, header: str, line_template: str) -> list[tuple]:
        symbols = rng.sample([*TICKERS, "ZTEST", "Contest", "#1", " ", "NEW"], 8)
        return make_line_rows(
            path,
            "\n".join([header, *map(line_template.format, symbols), "End of list"]),
        )

    return [
        *make_listing("primary/one.txt", "Symbol|Name", "{}|x"),
        *make_listing("primary/two.txt", "Name|Symbol", '"x|{}'),
        *make_listing("other/one.txt", "Symbol|ACT Symbol|Name", "WRONG|{}|"),
        *make_listing("other/no-heading.txt", "Symbol|Name", "NO{}|x"),
        *make_listing("elsewhere/one.txt", "Symbol|Name", "ELSE{}|x"),
    ]


def _generate_company_json(rng: Random) -> list[tuple]:
    def make_entry() -> dict:
        fields = dict(
            cik_str=rng.choice([1, "22", 333, "0000004444", 12345678901, "", None]),
            ticker=rng.choice([*TICKERS, None]),
            title=rng.choice([*NAMES, 'Two\r\n"\n"lines', None]),
            venue={"code": [1]},
        )
        return {name: value for name, value in fields.items() if rng.random() < 0.9}

    valid = json.dumps({str(i): make_entry() for i in range(12)}, indent=1)
    mixed_types = json.dumps(
        {"a": make_entry(), "b": 5, "c": None, "d": [make_entry()], "e": make_entry()}
    )
    bodies = [
        valid,
        valid,
        mixed_types,
        valid[:-1],
        valid + " x",
        valid + "]",
        f"[{valid}]",
        "{}",
        "null",
        "",
    ]
    return [(f"companies/{i}.json", body) for i, body in enumerate(bodies)]


def _generate_price_feed(rng: Random) -> list[tuple]:
    def make_bar() -> tuple:
        day = date(2024, 8, 16) - timedelta(days=rng.choice([*range(12), 40, 63, 200]))
        bar_time = datetime.combine(day, rng.choice([time.min, time(16), time.max]))
        return (
            rng.choice([*TICKERS, "NEW", None]),
            bar_time if rng.random() < 0.95 else None,
            *rng.choices(PRICES, k=4),
            rng.choice(VOLUMES),
            _random_timestamp(rng),
            rng.randrange(6),
        )

    bars = [make_bar() for _ in range(900)]
    noon = datetime(2024, 8, 14, 12)
    single_day_bars = [
        (ticker, noon, None, None, None, close, None, noon, download_id)
        for download_id, (ticker, close) in enumerate(
            [("TWIN", 5.0)] * 2 + [("PAIR", 5.0), ("PAIR", 6.0)]
        )
    ]
    return bars + rng.sample(bars, 100) + single_day_bars


def _generate_raw_price(rng: Random) -> list[tuple]:
    rows = []
    lengths = [1, 2, 30, 62, 150, 150, 320, 320, 320, 320, 320]
    for ticker, length in zip(rng.sample(TICKERS, len(lengths)), lengths):
        day = date(2024, 8, rng.randint(5, 16))
        close = 10.0
        for _ in range(length):
            stored_close = rng.choice(PRICES) if rng.random() < 0.15 else close
            rows.append(
                (
                    ticker,
                    day,
                    *rng.choices(PRICES, k=3),
                    stored_close,
                    rng.choice(VOLUMES),
                )
            )
            day -= timedelta(days=rng.choices([1, 3, 5, 7, 70], [300, 10, 5, 4, 1])[0])
            close = rng.choices(
                [close, 9.0, 10.0, 11.0, 16.0, 20.5], [10, 2, 2, 2, 1, 1]
            )[0]
    return rows


def _generate_index_lines(rng: Random) -> list[tuple]:
    def make_entry() -> str:
        cik = rng.choice(CIKS).lstrip("0")
        name, form, day = map(rng.choice, (NAMES, FORMS, INDEX_DATES))
        return "|".join([cik, name, form, day, _random_filename(rng)])

    def make_index_file(path: str, header: str = INDEX_HEADER) -> list[tuple]:
        entries = [make_entry() for _ in range(40)]
        name_variants = [line.replace("|", "|A ", 1) for line in entries[:10]]
        lines = [
            make_entry(),
            header,
            "-----",
            *entries,
            "",
            "a|b|c|d",
            make_entry() + "|",
            header,
            *name_variants,
        ]
        return make_line_rows(path, "\n".join(lines))

    folders = [
        "2023/QTR2",
        "2022/QTR4",
        "2024/QTR1",
        "2024/QTR2",
        "2024/QTR3",
        "2024/QTR4",
    ]
    folders += ["2024/QTR2/more", "2024/QTR22", "1993/QTR4", "old/2024/QTR2"]
    files = [make_index_file(f"{folder}/master.idx") for folder in folders]
    return sum(files, make_index_file("2024/QTR3/headless.idx", INDEX_HEADER.lower()))


def _generate_filing_bodies(rng: Random) -> list[tuple]:
    statuses = [200, 200, 200, 399, 400, 503, None]
    attempts = [
        (
            _random_filename(rng),
            rng.choice(TEXTS),
            rng.choice(statuses),
            _random_timestamp(rng),
        )
        for _ in range(150)
    ]
    tied_attempts = [
        (filename, rng.choice(TEXTS), rng.choice(statuses), fetched_at)
        for filename, _, _, fetched_at in attempts[:60]
    ]
    return attempts + tied_attempts + attempts[-20:]


def _generate_raw_filing_index(rng: Random) -> list[tuple]:
    days = [*FILING_DAYS, date(1993, 12, 31)]
    keys = {
        (*map(rng.choice, (CIKS, FORMS, days)), _random_filename(rng))
        for _ in range(160)
    }
    return [
        (
            cik,
            rng.choice([*NAMES, None]),
            form,
            day,
            filename,
            rng.choice([day.year, day.year, None]),
            rng.choice([(day.month + 2) // 3, None]),
        )
        for cik, form, day, filename in sorted(keys)
    ]


def _generate_raw_filing(rng: Random) -> list[tuple]:
    keys = {(rng.choice(TICKERS), rng.choice(ACCESSIONS)) for _ in range(60)}
    return [
        (
            ticker,
            rng.choice([*CIKS, ""]),
            accession,
            rng.choice(["10-K", "10-Q", None]),
            rng.choice([*FILING_DAYS, None]),
            rng.choice(TEXTS),
            rng.choice([_random_timestamp(rng), None]),
        )
        for ticker, accession in sorted(keys)
    ]


def _generate_corporate_actions(rng: Random) -> list[tuple]:
    ex_dates = [
        date(2024, 3, 2),
        date(2024, 7, 1),
        date(2024, 8, 5),
        date(2018, 1, 1),
        date(2025, 1, 1),
        None,
    ]
    return [
        (
            notice_id,
            rng.choice([*TICKERS, None]),
            rng.choice(ex_dates),
            rng.choice(["split", "split", "payout", None]),
            rng.choice([2.0, 1.5, 0.125, 7.0, 0.0, -2.0, None, math.nan, math.inf]),
            None,
            rng.choice([False, False, True, None]),
            datetime(2024, 1, rng.randint(1, 2)),
        )
        for notice_id in range(200)
    ]
