"""Tests for deduplication by ID: which row is kept and which rows are shuffled."""

import pytest

from tapehouse.llm.corpus import deduplicate_by_id
from tapehouse.sources.scratch import materialize
from tests.support import get_physical_plan

ROWS = [
    ("b", 1, 7),
    ("a", 1, 8),
    ("a", 1, 8),
    (None, 2, None),
    ("no id", None, 9),
    ("c", 3, 9),
]
SCHEMA = "text string, doc_id long, count int"


@pytest.mark.parametrize("broadcast_limit", ["10MB", -1])
def test_keeps_same_row_with_and_without_broadcast(spark, configure, broadcast_limit):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    deduplicated = deduplicate_by_id(spark.createDataFrame(ROWS, SCHEMA)).orderBy(
        "doc_id"
    )
    assert deduplicated.collect() == [("a", 1, 8), (None, 2, None), ("c", 3, 9)]


def test_shuffles_only_rows_with_duplicate_ids(spark):
    above_exchange, below_exchange = get_physical_plan(
        deduplicate_by_id(materialize(spark.createDataFrame(ROWS, SCHEMA)))
    ).split(" Exchange ")
    assert (
        "LeftAnti" in above_exchange
        and "LeftSemi" in below_exchange
        and "Partial" in below_exchange
    )
