"""Queries that build or test several tables at once."""

from dataclasses import asdict
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tapehouse import Landing, Warehouse
from tapehouse.operators.price_quality import price_quality
from tapehouse.plans import data_tests, models, runs
from tapehouse.queries import AS_OF, RUN_TIME
from tapehouse.tables import CORE_TABLES, PRICE_QUALITY, PRICES


def data_test_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the failure count of every declared rule, including those on a rebuilt quality table."""
    warehouse = Warehouse(spark, data_dir).sandbox(*CORE_TABLES)
    # Write without the usual audit so that rule violations are reported instead of raised.
    warehouse.replace(PRICE_QUALITY, price_quality(warehouse.read(PRICES), as_of))
    data_tests.run_data_tests(warehouse)
    return warehouse.read(data_tests.RULE_RESULTS)


def model_build(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return each rebuilt model's row count and the number of data test failures in its inputs."""
    builds = models.build_models(
        Warehouse(spark, data_dir).sandbox(*CORE_TABLES), as_of
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([asdict(build) for build in builds])
    )


def warehouse_bootstrap(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Return row and entity counts per table for a new warehouse built only from the landed files."""
    warehouse = Warehouse(spark, data_dir).sandbox()
    runs.bootstrap(warehouse, Landing(spark, data_dir), as_of, run_time)
    return runs.summarize_core_tables(warehouse)
