"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

_SCHEMA = pa.schema(
    dict(
        doc_id=pa.int64(),
        text=pa.string(),
        lang=pa.string(),
        source=pa.string(),
        n_chars=pa.int64(),
    )
)

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "size count rank offset row place words lines score predicted kept label shard slot position x pool "
    "taken copy bucket findings license original runs shingles component_id trains digest _salt _range"
).split()


def generate_random_text(seed: int, num_words: int, per_line: int = 0) -> str:
    """Generate random words of skewed frequency and varying length, ``per_line`` per line if set."""
    rng = random.Random(seed)
    tokens = [f"w{int(5000 ** rng.random())}" for _ in range(num_words)]
    step = per_line or max(num_words, 1)
    return "\n".join(
        " ".join(tokens[start : start + step]) for start in range(0, num_words, step)
    )


LONG_TEXT = generate_random_text(-1, 60_000, per_line=2000)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "  Two\twords\n",
    "Ünïcödé stays ÜNÏCÖDÉ 語 😀 nul\x00byte \x1c   #|&",
    "same line\r\nsame line\r\n\n\nsame line",
    "again " * 80,
    LONG_TEXT,
]


def documents(spark: SparkSession, rows: Iterable[str | dict | None]) -> DataFrame:
    """Build a documents DataFrame from texts or dicts of column values. IDs default to 0, 1, ..."""
    records = [
        {
            "doc_id": doc_id,
            "lang": "en",
            "source": "web",
            **(row if isinstance(row, dict) else {"text": row}),
        }
        for doc_id, row in enumerate(rows)
    ]
    for record in records:
        record["n_chars"] = None if record["text"] is None else len(record["text"])
    return spark.createDataFrame(pa.Table.from_pylist(records, _SCHEMA)).repartition(3)


def make_dirty_docs(docs: DataFrame) -> DataFrame:
    """Duplicate every row of ``docs``, then add an all-null row and columns with conflicting names."""
    null_row = docs.limit(1).select(
        *(F.lit(None).cast(dtype).alias(name) for name, dtype in docs.dtypes)
    )
    return (
        docs.union(docs)
        .union(null_row)
        .withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMN_NAMES})
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def lowered_words(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


def collect_by_doc_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the IDs are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
