"""Test multi-index hashing against a brute-force Hamming distance search."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tapehouse.llm import hamming_search
from tapehouse.llm.hamming_search import find_nearest_codes, binarize_embedding
from tests.support import collect_sorted_rows

SCHEMA = "vec_id long, code binary"


def brute_force_top_k(queries: list[tuple], rows: list[tuple], k: int) -> list[tuple]:
    def to_int(code: bytes) -> int:
        return int.from_bytes(code or b"", "little")

    result = []
    for query_id, query_code in queries:
        neighbors = sorted(
            ((to_int(query_code) ^ to_int(code)).bit_count(), vec_id)
            for vec_id, code in rows
            if code and vec_id != query_id
        )
        result += [
            (query_id, vec_id, distance, rank)
            for rank, (distance, vec_id) in enumerate(neighbors[:k], 1)
            if query_code
        ]
    return sorted(result)


def test_matches_brute_force_with_skew_duplicates_ties_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(hamming_search, "_QUERIES_PER_BLOCK", 40)
    rng = random.Random(0)
    codes = [
        None,
        b"",
        b"\x07",
        *(rng.randbytes(3) for _ in range(400)),
        *[b"abc"] * 200,
    ]
    codes += [b"\0\0" + rng.randbytes(1) for _ in range(150)]
    rows = list(enumerate(codes))
    queries = [*rows[:3], *rows[3::12], (-1, b"xyz")]
    df = spark.createDataFrame([*rows, *rows[:9], (None, b"abc")], SCHEMA)
    df = df.withColumns(
        {name: F.lit("clash") for name in ("rank", "distance", "cell", "key")}
    )

    result = find_nearest_codes(
        spark.createDataFrame(queries, SCHEMA), df, k=4, cell_size=64
    )

    assert collect_sorted_rows(result) == brute_force_top_k(queries, rows, 4)


@pytest.mark.parametrize(
    "codes", [[], [b"\1"], [b"\0" * 40, b"\xff" * 40, b"\x0f" * 40]]
)
def test_handles_fewer_than_k_rows(spark, codes):
    rows = list(enumerate(codes))
    df = spark.createDataFrame(rows, SCHEMA)
    assert collect_sorted_rows(find_nearest_codes(df, df, k=5)) == brute_force_top_k(
        rows, rows, 5
    )


def test_binarize_embedding_packs_sign_bits(spark):
    vectors = [None, [], [1.0, -1.0, 0.0, None, math.nan, 2.0, 0.5, -0.0, 3.0]]
    df = spark.createDataFrame(
        [(vector,) for vector in vectors], "embedding array<float>"
    )
    codes = df.select(binarize_embedding(F.col("embedding"))).collect()
    assert [code for (code,) in codes] == [None, None, bytes([0b10000110, 0b10000000])]
