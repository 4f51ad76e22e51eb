"""Tests for the distributed operators against brute-force implementations, on multi-partition input."""

import statistics
from collections import Counter
from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from tapehouse.operators.components import group_by_shared_links
from tapehouse.operators.fuzzy import find_fuzzy_matches
from tapehouse.operators.joins import join_lookup
from tapehouse.operators.ranking import exact_median_by_date, with_rank
from tapehouse.tables import TableSpec
from tests.support import make_dataframe, collect_sorted_rows


@pytest.fixture(autouse=True)
def many_tasks(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def table(spark, rows, **types):
    return make_dataframe(spark, TableSpec("input", types), rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, no_broadcasts, how):
    keys = (
        ["hot"] * 300
        + [None] * 200
        + ["unmatched"] * 200
        + [str(n % 50) for n in range(200)]
    )
    df = table(spark, enumerate(keys), id="int", key="string")
    lookup_df = table(
        spark, [("hot", 1), ("hot", 2), ("7", 3), (None, 4)], key="string", value="int"
    )
    assert collect_sorted_rows(
        join_lookup(df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark, no_broadcasts):
    skewed_df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") < 20_000, 0).otherwise(F.col("id"))
    )
    joined_df = join_lookup(skewed_df, spark.range(30_000).toDF("key"), ["key"])
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 10_000


def test_ranks_are_contiguous_across_partitions(spark):
    rng = Random(1)
    rows = [
        (rng.choice("aaab"), rng.choice([0.0, rng.random()]), n) for n in range(900)
    ]
    rows.append(("single", 1.0, 0))
    ranked_df = with_rank(
        table(spark, rows, group="string", value="double", id="int"),
        ["group"],
        [F.desc("value"), "id"],
    )
    group_sizes = Counter(row[0] for row in rows)
    running_counts = Counter()
    expected = []
    for row in sorted(rows, key=lambda row: (-row[1], row[2])):
        running_counts[row[0]] += 1
        expected.append((*row, running_counts[row[0]], group_sizes[row[0]]))
    assert collect_sorted_rows(ranked_df) == sorted(expected)


def test_medians_are_exact_for_small_tied_and_large_groups(spark):
    rng = Random(2)
    groups = [
        [rng.gauss(0, 1) for _ in range(size)]
        for size in (1, 2, 3, 4, 5000, 60_000, 60_001)
    ]
    groups += [[0.0] * 9000 + [1.0] * 9000, [0.0] * 5000 + groups[4], [-1.0, 1e300]]
    values_by_date = {
        date(2024, 1, day_of_month): values
        for day_of_month, values in enumerate(groups, start=1)
    }
    rows = [(day, value) for day, values in values_by_date.items() for value in values]
    rng.shuffle(rows)
    medians_df = exact_median_by_date(
        table(spark, rows, date="date", value="double"), "value"
    )
    assert dict(medians_df.collect()) == {
        day: statistics.median(values) for day, values in values_by_date.items()
    }


def test_finds_connected_components_in_chain_star_and_random_graphs(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    rng = Random(3)
    edges = [(f"chain{n:04}", f"chain{n + 1:04}") for n in range(600)]
    edges += [("star-hub", f"star{n}") for n in range(600)]
    edges += [(f"n{rng.randrange(400)}", f"n{rng.randrange(400)}") for _ in range(260)]
    pairs = [(member, str(link)) for link, edge in enumerate(edges) for member in edge]
    pairs += [("alone", None), ("also alone", None), ("", "0"), *pairs[:50]]

    components = {member: {member} for member, _ in pairs}
    for src, dst in [*edges, ("", "chain0000")]:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    result_df = group_by_shared_links(
        table(spark, pairs, member="string", link="string"), "member", "link"
    )
    assert collect_sorted_rows(result_df) == sorted(
        (member, min(component), len(component))
        for member, component in components.items()
    )


def edit_distance(source: str, target: str) -> int:
    previous = list(range(len(target) + 1))
    for i, a in enumerate(source, start=1):
        current = [i]
        for j, b in enumerate(target, start=1):
            current.append(
                min(previous[j] + 1, current[-1] + 1, previous[j - 1] + (a != b))
            )
        previous = current
    return previous[-1]


@pytest.mark.parametrize("crowded_above", [0, 3, 1000])
def test_fuzzy_match_finds_all_pairs_within_max_edit_distance(spark, crowded_above):
    rng = Random(4)

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randrange(4)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", "a", "z"])
                + text[position + rng.randrange(2) :]
            )
        return text

    names = ["".join(rng.choices("abc", k=rng.randrange(16))) for _ in range(60)]
    names += [
        "".join(rng.choices("abcd", k=4)) + "receivablestrustinc" for _ in range(30)
    ]
    left = set(names)
    right = {apply_random_edits(name) for name in names * 4}
    distances = (
        (left_name, right_name, edit_distance(left_name, right_name))
        for left_name in left
        for right_name in right
    )
    input_dfs = (table(spark, zip(side), text="string") for side in (left, right))
    assert collect_sorted_rows(find_fuzzy_matches(*input_dfs, crowded_above)) == sorted(
        d for d in distances if d[2] <= 2
    )
