"""Jobs that build the three models: derived tables that are fully refreshed from the ingested tables."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tapehouse.concurrency import run_concurrently
from tapehouse.operators.filing_queue import build_download_queue
from tapehouse.operators.price_quality import price_quality
from tapehouse.operators.symbols import ticker_crosswalk
from tapehouse.plans.data_tests import run_column_rules, require_valid
from tapehouse.sources.warehouse import Warehouse
from tapehouse.tables import (
    COMPANIES,
    CROSSWALK,
    FILING_INDEX,
    FILING_QUEUE,
    FILINGS,
    PRICE_QUALITY,
    PRICES,
    SYMBOLS,
)

log = logging.getLogger(__name__)

MODEL_INPUTS = {
    CROSSWALK.name: (SYMBOLS, COMPANIES),
    PRICE_QUALITY.name: (PRICES,),
    FILING_QUEUE.name: (FILING_INDEX, COMPANIES, FILINGS),
}


@dataclass(frozen=True)
class ModelBuildResult:
    """Result of building one model. ``row_count`` is None if the model was skipped."""

    model: str
    row_count: int | None
    input_failures: int


def build_crosswalk(warehouse: Warehouse) -> DataFrame:
    """Rebuild and return the table that maps listed symbols to companies."""
    crosswalk = ticker_crosswalk(warehouse.read(SYMBOLS), warehouse.read(COMPANIES))
    return warehouse.replace(CROSSWALK, crosswalk)


def build_quality(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Rebuild and return the price quality table, publishing it only if it passes its data tests."""
    scores = price_quality(warehouse.read(PRICES), as_of)
    return warehouse.replace(
        PRICE_QUALITY, scores, audit=partial(require_valid, PRICE_QUALITY)
    )


def build_queue(warehouse: Warehouse) -> DataFrame:
    """Rebuild and return the download queue. The filings table does not need to exist yet."""
    queue = build_download_queue(
        warehouse.read(FILING_INDEX),
        warehouse.read(COMPANIES),
        warehouse.read(FILINGS, missing_ok=True),
    )
    return warehouse.replace(FILING_QUEUE, queue)


def build_models(
    warehouse: Warehouse,
    as_of: date,
    select: Iterable[str] | None = None,
    strict: bool = False,
) -> list[ModelBuildResult]:
    """Validate the inputs of the models named in ``select`` (default: all), then rebuild the models.

    Input test failures log a warning. With ``strict``, the affected model is also skipped.
    """
    builders: dict[str, Callable[[], DataFrame]] = {
        CROSSWALK.name: partial(build_crosswalk, warehouse),
        PRICE_QUALITY.name: partial(build_quality, warehouse, as_of),
        FILING_QUEUE.name: partial(build_queue, warehouse),
    }
    model_names = list(dict.fromkeys(select or builders))
    if unknown := [name for name in model_names if name not in builders]:
        raise ValueError(f"unknown model: {', '.join(unknown)}")
    input_tables = [table for name in model_names for table in MODEL_INPUTS[name]]
    report = run_column_rules(input_tables, partial(warehouse.read, missing_ok=True))

    def build_model(name: str) -> ModelBuildResult:
        failures = report.failures_in(MODEL_INPUTS[name])
        if failures:
            log.warning("the inputs of %s have %d test failures", name, failures)
        row_count = None if failures and strict else builders[name]().count()
        return ModelBuildResult(name, row_count, failures)

    return run_concurrently(
        warehouse.spark, *(partial(build_model, name) for name in model_names)
    )
