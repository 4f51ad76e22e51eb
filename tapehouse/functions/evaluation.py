"""Helpers that control where and how often an expression or Python function is evaluated."""

import sys

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap ``expr`` so it is evaluated once per row, however many downstream filters reference it.

    Predicate pushdown inlines an expression into each pushed filter, which repeats expensive
    parsing. The optimizer does not push a filter below the generator that produces its column.
    """
    return F.explode(F.array(expr))


def register_pickle_by_value(module_name: str) -> None:
    """Serialize the module's functions by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
