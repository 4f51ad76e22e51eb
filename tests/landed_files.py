"""A small set of synthetic landing files, sufficient to build a complete warehouse."""

import json

INDEX_FILE = """\
Description: sample index
9|preamble|10-K|2024-01-02|skipped.txt
CIK|Company Name|Form Type|Date Filed|Filename
--------------------
1234|Alpha Inc|10-K|2024-02-01|data/1234/a-1.txt
1234|Alpha Inc|10-K|2024-02-01|data/1234/a-2.txt
1234|Alpha Inc|10-K/A|2024-03-01|data/1234/a-3.txt
77|Beta Corp|10-Q|2024-03-31|data/77/b-1.txt
77|Beta Corp|10-Q|20240401|data/77/b-2.txt.txt
555|Unmapped LLC|10-K|2024-01-05|data/555/u-1.txt
77|Beta|Corp|10-Q|2024-01-05|data/77/six-fields.txt
77|Beta Corp|10-Q|2024-02-30|data/77/bad-date.txt
77|Beta Corp|10-Q|2024-01-05
12345678901|Long Id|8-K|2024-01-08|
"""

FEED_FILE = """\
ticker,bar_time,open,high,low,close,volume,fetched_at,download_id
AAA,2024-08-13 00:00:00,10,11,9,10,100,2024-08-15 08:00:00,1
AAA,2024-08-14 00:00:00,10,12,9,12,100,2024-08-15 08:00:00,1
AAA,2024-08-15 09:30:00,12,12,12,12,5,2024-08-15 10:00:00,2
UNLISTED,2024-08-14 00:00:00,1,1,1,1,1,2024-08-15 08:00:00,3
"""

LANDED_FILES = {
    "listings/primary/all.txt": "Symbol|Name\nAAA|Alpha\n",
    "listings/other/all.txt": "ACT Symbol|Name\nBBB-A|Beta\n",
    "companies/map.json": json.dumps(
        {
            "0": dict(cik_str=1234, ticker="AAA", title="Alpha Inc"),
            "1": dict(cik_str=77, ticker="BBB-A", title="Beta Corp"),
            "2": dict(cik_str=77, ticker="BBB-B", title="Beta Corp"),
        }
    ),
    "prices/week.csv": FEED_FILE,
    "index/2024/QTR1/master.idx": INDEX_FILE,
    "index/2024/QTR1/headless.idx": "1|No Header|10-K|2024-01-02|data/1/n-1.txt\n",
    "documents/data/1234/a-1.txt": "<FILING>one</FILING>",
    "documents/data/77/b-1.txt": "",
    "documents/data/77/b-2.txt.txt": "<FILING>two</FILING>",
}
