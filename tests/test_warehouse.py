"""Tests that warehouse writes are atomic: readers never see partial or failed writes."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tapehouse import Warehouse
from tapehouse.errors import (
    ConcurrentWriteError,
    ConfigurationError,
    DataTestError,
    MissingInputError,
)
from tapehouse.sources import scratch
from tapehouse.tables import PRICES, TableSpec
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    inject_task_failure,
    make_dataframe,
    get_physical_plan,
    collect_sorted_rows,
    write_tables,
)

NOTES_TABLE = TableSpec("note", dict(id="bigint", text="string"), key=("id",))


def make_notes_df(warehouse: Warehouse, *rows: tuple):
    return make_dataframe(warehouse.spark, NOTES_TABLE, rows)


def test_read_missing_table_raises_unless_missing_ok(warehouse):
    with pytest.raises(MissingInputError, match="note"):
        warehouse.read(NOTES_TABLE)
    empty_df = warehouse.read(NOTES_TABLE, missing_ok=True)
    assert empty_df.dtypes == list(NOTES_TABLE.types.items()) and empty_df.isEmpty()
    assert not warehouse.exists(NOTES_TABLE)


def test_read_with_periods_prunes_other_partitions(spark, tmp_path):
    def make_bar(ticker: str, year: int, close: float = 1.0) -> dict:
        return dict(ticker=ticker, date=date(year, 6, 1), close=close)

    warehouse = Warehouse(
        spark,
        write_tables(tmp_path, raw_price=[make_bar("A", 2023), make_bar("A", 2024)]),
    )
    warehouse.append(
        PRICES,
        make_dataframe(
            spark, PRICES, [make_bar("B", year) for year in (2022, 2023, 2024)]
        ),
    )
    warehouse.upsert(
        PRICES,
        make_dataframe(
            spark, PRICES, [make_bar("A", 2023, 2.0), make_bar("B", 2024, 2.0)]
        ),
    )
    (pruned_file,) = tmp_path.glob("raw_price/*-append/period=2023/*.parquet")
    # Deliberately corrupt the file so that the read fails if its partition is scanned.
    pruned_file.write_text("not a Parquet file")

    result_df = warehouse.read(PRICES, periods=[2022, 2024]).select(
        "ticker", F.year("date"), "close"
    )
    assert sorted(result_df.collect()) == [
        ("A", 2024, 1.0),
        ("B", 2022, 1.0),
        ("B", 2024, 2.0),
    ]
    assert warehouse.read(PRICES, periods=[]).isEmpty()


def test_empty_append_creates_table(warehouse):
    warehouse.append(NOTES_TABLE, make_notes_df(warehouse))
    assert warehouse.exists(NOTES_TABLE) and warehouse.read(NOTES_TABLE).isEmpty()


def test_replace_upsert_append_and_merge_apply_in_order(warehouse):
    warehouse.append(NOTES_TABLE, make_notes_df(warehouse, (0, "gone")))
    warehouse.replace(NOTES_TABLE, make_notes_df(warehouse, (1, "a"), (2, "b")))
    warehouse.upsert(NOTES_TABLE, make_notes_df(warehouse, (1, "changed"), (3, "c")))
    appended_df = warehouse.append(NOTES_TABLE, make_notes_df(warehouse, (4, "d")))
    changes_df = make_dataframe(
        warehouse.spark,
        NOTES_TABLE.with_columns(action="string"),
        [(1, None, "updated"), (5, "e", "inserted")],
    )
    assert collect_sorted_rows(
        warehouse.merge(NOTES_TABLE, changes_df)
    ) == collect_sorted_rows(changes_df)
    assert collect_sorted_rows(appended_df) == [(4, "d")]
    assert collect_sorted_rows(warehouse.read(NOTES_TABLE)) == [
        (1, None),
        (2, "b"),
        (3, "c"),
        (4, "d"),
        (5, "e"),
    ]


def test_reads_have_snapshot_isolation(warehouse):
    warehouse.replace(NOTES_TABLE, make_notes_df(warehouse, (1, "a")))
    snapshot_df = warehouse.read(NOTES_TABLE)
    warehouse.replace(NOTES_TABLE, snapshot_df.withColumn("text", F.upper("text")))
    assert collect_sorted_rows(snapshot_df) == [(1, "a")]
    assert collect_sorted_rows(warehouse.read(NOTES_TABLE)) == [(1, "A")]


@pytest.mark.parametrize(
    "write", [Warehouse.replace, Warehouse.append, Warehouse.upsert]
)
def test_failed_write_leaves_table_unchanged_and_can_be_retried(warehouse, write):
    warehouse.replace(NOTES_TABLE, make_notes_df(warehouse, (1, "a")))
    source_df = warehouse.spark.range(10, 14, numPartitions=4).withColumn(
        "text", F.lit("b")
    )
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        write(warehouse, NOTES_TABLE, inject_task_failure(source_df, F.col("id") == 13))
    assert collect_sorted_rows(warehouse.read(NOTES_TABLE)) == [(1, "a")]
    write(warehouse, NOTES_TABLE, source_df)
    assert warehouse.read(NOTES_TABLE).filter("text = 'b'").count() == 4


def test_failed_audit_prevents_publish(warehouse):
    def fail_audit(staged_df):
        raise DataTestError(f"{staged_df.count()} bad rows")

    warehouse.replace(NOTES_TABLE, make_notes_df(warehouse, (1, "a")))
    with pytest.raises(DataTestError, match="2 bad rows"):
        warehouse.replace(
            NOTES_TABLE, make_notes_df(warehouse, (2, "b"), (2, "b")), audit=fail_audit
        )
    assert collect_sorted_rows(warehouse.read(NOTES_TABLE)) == [(1, "a")]


def test_concurrent_write_conflict_prevents_publish(warehouse):
    def append_concurrently(_):
        Warehouse(warehouse.spark, warehouse.root).append(
            NOTES_TABLE, make_notes_df(warehouse, (2, "other job"))
        )

    with pytest.raises(ConcurrentWriteError):
        warehouse.replace(
            NOTES_TABLE,
            make_notes_df(warehouse, (1, "this job")),
            audit=append_concurrently,
        )
    assert collect_sorted_rows(warehouse.read(NOTES_TABLE)) == [(2, "other job")]


def test_resumable_append_preserves_completed_task_output(warehouse):
    # Use more tasks than cores so that some complete before the last one starts and fails.
    num_tasks = 3 * warehouse.spark.sparkContext.defaultParallelism
    source_df = warehouse.spark.range(num_tasks, numPartitions=num_tasks).withColumn(
        "text", F.lit("first run")
    )
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        warehouse.append_resumably(
            NOTES_TABLE,
            lambda _: inject_task_failure(source_df, F.col("id") == num_tasks - 1),
        )
    assert not warehouse.exists(NOTES_TABLE)

    def get_remaining_rows(written_df):
        return source_df.join(written_df, "id", "left_anti").withColumn(
            "text", F.lit("second run")
        )

    warehouse.append_resumably(NOTES_TABLE, get_remaining_rows)
    ids, texts = zip(*collect_sorted_rows(warehouse.read(NOTES_TABLE)))
    assert ids == tuple(range(num_tasks))
    assert set(texts) == {"first run", "second run"}


def test_merge_deltas_are_compacted_without_rewriting_base_files(
    warehouse, monkeypatch
):
    monkeypatch.setattr("tapehouse.sources.warehouse.FOLD_AFTER_MERGES", 3)
    base_files = warehouse.append(
        NOTES_TABLE, make_notes_df(warehouse, (0, "a"), (9, "b"))
    ).inputFiles()
    for step in range(6):
        warehouse.upsert(
            NOTES_TABLE, make_notes_df(warehouse, (step % 2, f"step {step}"))
        )
    result_df = warehouse.read(NOTES_TABLE)
    assert collect_sorted_rows(result_df) == [(0, "step 4"), (1, "step 5"), (9, "b")]
    assert set(base_files) < set(result_df.inputFiles())
    assert len({Path(path).parent for path in result_df.inputFiles()}) == 3


def test_compaction_preserves_rows_and_superseded_folders(warehouse):
    warehouse.append(NOTES_TABLE, make_notes_df(warehouse, (1, "a"), (2, "b")))
    warehouse.upsert(NOTES_TABLE, make_notes_df(warehouse, (1, "changed")))
    assert not warehouse.superseded_folders(NOTES_TABLE)
    warehouse.compact(NOTES_TABLE)
    assert collect_sorted_rows(warehouse.read(NOTES_TABLE)) == [
        (1, "changed"),
        (2, "b"),
    ]
    assert "Join" not in get_physical_plan(warehouse.read(NOTES_TABLE))
    superseded_paths = [
        Path(path.removeprefix("file:"))
        for path in warehouse.superseded_folders(NOTES_TABLE)
    ]
    assert len(superseded_paths) == 2 and all(
        path.exists() for path in superseded_paths
    )


def test_sandbox_is_isolated_snapshot_of_source_warehouse(spark, tmp_path):
    source_warehouse = Warehouse(
        spark, write_tables(tmp_path, raw_price=[("AAA", "2024-01-02")])
    )
    files_before = sorted(tmp_path.rglob("*"))
    sandbox = source_warehouse.sandbox(PRICES)
    sandbox.append(PRICES, make_dataframe(spark, PRICES, [("BBB", "2024-01-02")]))
    assert collect_sorted_rows(sandbox.read(PRICES), "ticker") == [("AAA",), ("BBB",)]
    assert sorted(tmp_path.rglob("*")) == files_before
    assert not source_warehouse.sandbox().exists(PRICES)
    source_warehouse.replace(PRICES, PRICES.empty(spark))
    assert sandbox.read(PRICES).count() == 2


def test_registered_views_can_be_queried_in_sql(warehouse):
    warehouse.replace(NOTES_TABLE, make_notes_df(warehouse, (1, "a")))
    warehouse.register_views([NOTES_TABLE])
    assert collect_sorted_rows(warehouse.spark.sql("SELECT text FROM note")) == [("a",)]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_scope_deletes_only_folders_created_inside_it(spark):
    unscoped_folder = scratch.create_scratch_folder(spark)
    with scratch.scratch_scope():
        scoped_folder = scratch.create_scratch_folder(spark)
        assert Path(scoped_folder).exists()
    assert not Path(scoped_folder).exists()
    assert (
        Path(unscoped_folder).exists()
        and Path(scratch.create_scratch_folder(spark)).exists()
    )


@pytest.mark.parametrize("master", ["yarn", "spark://localhost:7077"])
def test_cluster_master_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
