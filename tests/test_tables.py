"""Tests for incremental updates and crash recovery of stored tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.helpers import (
    list_files_by_partition,
    create_df,
    month,
    get_rewritten_partitions,
    fail_after_moves,
    collect_sorted_tuples,
)
from waitline.sources.scratch import get_shared_folder
from waitline.sources.tables import StoredTable, TableNotReadyError

SCHEMA = "month date, code string, total int"
ROWS = [(month(0), "A", 1), (month(1), "B", 2), (month(1), "C", 3), (None, "D", 4)]


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path), "totals", "month").overwrite(
        create_df(spark, ROWS, SCHEMA)
    )


def read_totals_by_code(table):
    return dict(collect_sorted_tuples(table.read(), "code", "total"))


def test_table_round_trips_rows_and_preserves_schema_when_empty(spark, table):
    assert set(collect_sorted_tuples(table.read())) == set(ROWS)
    empty_df = table.overwrite(create_df(spark, [], SCHEMA)).read()
    assert empty_df.isEmpty() and empty_df.dtypes == [
        ("month", "date"),
        ("code", "string"),
        ("total", "int"),
    ]


def test_upsert_inserts_updates_and_deletes_in_affected_partitions_only(spark, table):
    files_before = list_files_by_partition(table)
    changes_df = create_df(
        spark, [(month(1), "B", 20), (month(2), "E", 5), (None, "D", 0)], SCHEMA
    )
    table.upsert(changes_df, ["code"], keep="total > 0")
    assert read_totals_by_code(table) == {"A": 1, "B": 20, "C": 3, "E": 5}
    assert (
        len(get_rewritten_partitions(files_before, list_files_by_partition(table))) == 3
    )
    assert "month=2018-01-01" not in get_rewritten_partitions(
        files_before, list_files_by_partition(table)
    )


def test_failed_update_leaves_table_unchanged(spark, table):
    with pytest.raises(PySparkException, match="stop"):
        table.update(
            create_df(spark, ROWS, SCHEMA),
            lambda df: df.filter(F.raise_error("stop").isNull()),
        )
    assert set(collect_sorted_tuples(table.read())) == set(ROWS)


@pytest.mark.parametrize("moves", [0, 1])
def test_interrupted_partition_swap_recovers_without_data_loss(
    spark, table, monkeypatch, moves
):
    with monkeypatch.context() as patcher, pytest.raises(KeyboardInterrupt):
        fail_after_moves(patcher, moves)
        table.upsert(create_df(spark, [(month(1), "B", 20)], SCHEMA), ["code"])
    with pytest.raises(TableNotReadyError):
        table.read()
    assert read_totals_by_code(table.finish_update()) == {
        "A": 1,
        "B": 20,
        "C": 3,
        "D": 4,
    }


def test_failed_overwrite_leaves_table_and_catalog_view_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "numbers").overwrite(spark.range(3))
    table.register("default")
    with pytest.raises(PySparkException, match="stop"):
        table.overwrite(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('stop')) AS id")
        )
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(spark.newSession().table("default.numbers"))
        == [(0,), (1,), (2,)]
    )


def test_upsert_rewrites_only_files_with_matching_keys(spark, tmp_path):
    df = spark.range(1000, numPartitions=1).selectExpr("id", "0 AS total")
    table = StoredTable(spark, str(tmp_path), "board", rows_per_file=10).overwrite(df)

    def list_data_files():
        return set(Path(table.path).glob("*.parquet"))

    files_before = list_data_files()
    table.upsert(
        spark.sql("VALUES (5L, 1), (777L, 1), (1000L, 1) AS t(id, total)"), ["id"]
    )
    assert (len(files_before), len(files_before - list_data_files())) == (100, 2)
    assert table.read().selectExpr("count(*)", "sum(total)").first() == (1001, 3)


def test_deleting_missing_key_rewrites_no_files(spark, table):
    files_before = list_files_by_partition(table)
    table.upsert(
        create_df(spark, [(month(1), "X", 0)], SCHEMA), ["code"], keep="total > 0"
    )
    assert list_files_by_partition(table) == files_before


def test_replaced_files_are_deleted_only_if_written_by_current_run(
    spark, table, tmp_path, monkeypatch
):
    table.overwrite(create_df(spark, ROWS[:1], SCHEMA))
    assert not list(tmp_path.glob("retired/*")) and not list(tmp_path.glob("staging/*"))
    monkeypatch.setattr("waitline.sources.tables._placed", set())
    table.overwrite(create_df(spark, ROWS[1:], SCHEMA))
    (retired_dir,) = tmp_path.glob("retired/*")
    assert collect_sorted_tuples(spark.read.parquet(str(retired_dir)), "code") == [
        ("A",)
    ]


def test_overwrite_rejects_unmanaged_directory(spark, tmp_path):
    (tmp_path / "numbers").mkdir()
    (tmp_path / "numbers" / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        StoredTable(spark, str(tmp_path), "numbers").overwrite(spark.range(3))
    assert (tmp_path / "numbers" / "notes.txt").read_text() == "mine"


def test_streaming_append_rejects_table_partitioned_for_updates(spark, table):
    with pytest.raises(ValueError, match="partitioned by month"):
        table.put_batch(create_df(spark, ROWS, SCHEMA), 0)
    assert set(collect_sorted_tuples(table.read())) == set(ROWS)


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
