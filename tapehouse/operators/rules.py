"""Declarative data tests for key and NOT NULL constraints, which Parquet does not enforce."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.tables import TableSpec

NOT_NULL = "not_null"
UNIQUE = "unique"
PRIMARY_KEY = "primary_key"


@dataclass(frozen=True)
class Rule:
    """A constraint on one or more columns of a table.

    ``not_null`` counts one failure per row with a null in those columns, ``unique`` one per
    duplicated non-null key, and ``primary_key`` one per key that is duplicated or contains a null.
    """

    table: TableSpec
    columns: tuple[str, ...]
    kind: str

    def __post_init__(self) -> None:
        if self.kind not in (NOT_NULL, UNIQUE, PRIMARY_KEY):
            raise ValueError(f"unknown kind of rule: {self.kind}")
        if not self.columns or not set(self.columns) <= set(self.table.columns):
            raise ValueError(f"{self.columns} are not columns of {self.table.name}")


def not_null(table: TableSpec, *columns: str) -> list[Rule]:
    """Create one ``not_null`` rule per column."""
    return [Rule(table, (column,), NOT_NULL) for column in columns]


def unique(table: TableSpec, *columns: str) -> Rule:
    """Create a rule requiring the combination of ``columns`` to be unique."""
    return Rule(table, columns, UNIQUE)


def primary_key(table: TableSpec) -> Rule:
    """Create a rule requiring the table's declared key to be non-null and unique."""
    return Rule(table, table.key, PRIMARY_KEY)


def evaluate_rules(
    rules: Iterable[Rule], read_table: Callable[[TableSpec], DataFrame]
) -> DataFrame:
    """Return one row per rule with its failure count. Requires at least one rule.

    All rules are combined into one query plan, where a table's ``not_null`` rules share a single scan.
    """
    null_rules: dict[str, list[Rule]] = {}
    results = []
    for rule in rules:
        if rule.kind == NOT_NULL:
            null_rules.setdefault(rule.table.name, []).append(rule)
        else:
            results.append(_count_duplicate_keys(rule, read_table(rule.table)))
    results += [
        _count_null_violations(group, read_table(group[0].table))
        for group in null_rules.values()
    ]
    return reduce(DataFrame.unionByName, results).withColumn(
        "passed", F.col("failures") == 0
    )


def _count_null_violations(rules: Sequence[Rule], df: DataFrame) -> DataFrame:
    return _count_rule_failures(
        df, [(rule, _any_null_predicate(rule)) for rule in rules]
    )


def _count_duplicate_keys(rule: Rule, df: DataFrame) -> DataFrame:
    null_operator = "OR" if rule.kind == PRIMARY_KEY else "AND NOT"
    key_counts = df.groupBy(*rule.columns).agg(F.expr("count(*) AS _rows"))
    return _count_rule_failures(
        key_counts, [(rule, f"_rows > 1 {null_operator} ({_any_null_predicate(rule)})")]
    )


def _any_null_predicate(rule: Rule) -> str:
    return " OR ".join(f"`{column}` IS NULL" for column in rule.columns)


def _count_rule_failures(
    df: DataFrame, rule_predicates: Sequence[tuple[Rule, str]]
) -> DataFrame:
    """Return one row per rule, counting the rows of ``df`` that match its failure predicate."""
    result_structs = ", ".join(
        f"struct('{rule.table.name}' AS table_name, '{','.join(rule.columns)}' AS column_names, "
        f"'{rule.kind}' AS rule, count_if({predicate}) AS failures)"
        for rule, predicate in rule_predicates
    )
    return df.selectExpr(f"array({result_structs}) AS outcomes").selectExpr(
        "inline(outcomes)"
    )
