"""Data quality rules for the warehouse tables, and the job that runs them."""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from tapehouse.errors import DataTestError
from tapehouse.operators.rules import (
    Rule,
    evaluate_rules,
    not_null,
    primary_key,
    unique,
)
from tapehouse.sources.warehouse import Warehouse
from tapehouse.tables import (
    COMPANIES,
    FILING_INDEX,
    FILINGS,
    PRICE_QUALITY,
    PRICES,
    TableSpec,
)

log = logging.getLogger(__name__)

COLUMN_RULES = (
    *not_null(PRICES, "ticker", "date", "close"),
    *not_null(FILING_INDEX, "cik", "form_type", "date_filed", "filename"),
    *not_null(FILINGS, "ticker", "cik", "accession"),
    unique(FILINGS, "accession"),
    *not_null(COMPANIES, "ticker", "cik"),
    *not_null(PRICE_QUALITY, "ticker"),
    unique(PRICE_QUALITY, "ticker"),
)
KEY_RULES = (primary_key(PRICES), primary_key(FILING_INDEX), primary_key(FILINGS))
ALL_RULES = COLUMN_RULES + KEY_RULES

RULE_RESULTS = TableSpec(
    "log_data_tests",
    dict(
        table_name="string",
        column_names="string",
        rule="string",
        failures="bigint",
        passed="boolean",
    ),
    key=("table_name", "column_names", "rule"),
)


@dataclass(frozen=True)
class RuleReport:
    """Results of a data test run, with one ``RULE_RESULTS`` row per rule."""

    outcomes: Sequence[Row]

    @property
    def passed(self) -> bool:
        return all(outcome.passed for outcome in self.outcomes)

    def failures_in(self, tables: Collection[TableSpec]) -> int:
        """Return the total failure count across all rules on ``tables``."""
        table_names = {table.name for table in tables}
        return sum(
            outcome.failures
            for outcome in self.outcomes
            if outcome.table_name in table_names
        )

    def __str__(self) -> str:
        failed_rules = [
            f"{outcome.rule}({outcome.table_name}.{outcome.column_names}): {outcome.failures}"
            for outcome in self.outcomes
            if not outcome.passed
        ]
        return (
            f"failures of {', '.join(failed_rules)}"
            if failed_rules
            else "all rules passed"
        )


def run_data_tests(
    warehouse: Warehouse, rules: Sequence[Rule] = ALL_RULES
) -> RuleReport:
    """Run all rules without stopping on failures, and store the results."""
    results = evaluate_rules(
        rules, lambda table: warehouse.read(table, missing_ok=True)
    )
    report = RuleReport(warehouse.replace(RULE_RESULTS, results).collect())
    log.log(
        logging.INFO if report.passed else logging.WARNING, "data tests: %s", report
    )
    return report


def run_column_rules(
    tables: Collection[TableSpec], read_table: Callable[[TableSpec], DataFrame]
) -> RuleReport:
    """Run the column rules for ``tables``. Primary key checks need a full shuffle and are skipped."""
    rules = [rule for rule in COLUMN_RULES if rule.table in tables]
    return RuleReport(evaluate_rules(rules, read_table).collect() if rules else [])


def require_valid(table: TableSpec, rows: DataFrame) -> None:
    """Raise ``DataTestError`` if ``rows`` fail any column rule for ``table``."""
    report = run_column_rules([table], lambda _: rows)
    if not report.passed:
        raise DataTestError(str(report))
