"""Test that task count scales with table size while task size stays bounded, and wide rows avoid sorts and shuffles."""

import re
from collections import Counter
from datetime import datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    create_df,
    make_raw_line,
    month,
    assign_row_ids,
    run_reference_sql,
    collect_sorted_tuples,
    write_lines_parquet,
)
from waitline.operators import directory, risk, snapshot
from waitline.operators.cleaning import process
from waitline.operators.partitioning import estimate_num_partitions
from waitline.plans import reissues, scoring
from waitline.queries import forecasts, loading, performance
from waitline.queries.common import load_processed_lines, build_processed_warehouse
from waitline.schemas import INPUT_SCHEMAS
from waitline.sources.inputs import get_input_path, get_known_mergers, read_input
from waitline.sources.splits import ensure_splittable, small_tasks
from waitline.sources.warehouse import Warehouse

LINES = assign_row_ids(
    make_raw_line(f"P{p}", month(n), total=100 + n * p)
    for n in range(60)
    for p in range(20)
)


@pytest.fixture
def data_dir(tmp_path):
    """Write five years of synthetic data for twenty providers and return the data directory."""
    write_lines_parquet(get_input_path(tmp_path, "rtt_raw"), LINES)
    return str(tmp_path)


@pytest.fixture
def coarse(spark, monkeypatch):
    """Return a session that defaults to single-task scans, with the split size limit lowered to 2 KB."""
    monkeypatch.setattr("waitline.sources.splits.MAX_SPLIT_BYTES", 2048)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session


@pytest.fixture
def sorted_lines(monkeypatch):
    """Record the input row count of each ``latest_snapshot`` call made during risk scoring."""
    row_counts = []

    def latest_snapshot_spy(lines_df, columns):
        row_counts.append(lines_df.count())
        return snapshot.latest_snapshot(lines_df, columns)

    monkeypatch.setattr(risk, "latest_snapshot", latest_snapshot_spy)
    return row_counts


@pytest.fixture
def jobs(spark, monkeypatch):
    """Record the physical plan and Parquet scan task count of every write and checkpoint."""
    recorded_jobs, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    parquet = DataFrameWriter.parquet

    def record_job(df):
        execution = df.select("*")._jdf.queryExecution()
        leaves = execution.sparkPlan().collectLeaves()
        scans = (leaves.apply(index) for index in range(leaves.size()))
        num_tasks = sum(
            scan.inputRDD().getNumPartitions()
            for scan in scans
            if "parquet" in scan.nodeName()
        )
        recorded_jobs.append((execution.executedPlan().toString(), num_tasks))

    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: record_job(df) or checkpoint(df)
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, *args, **kwargs: record_job(writer._df)
        or parquet(writer, *args, **kwargs),
    )
    return recorded_jobs


@pytest.fixture
def largest_splits(monkeypatch):
    """Record the largest partition's row count in each cleaning pass, with the split limit lowered to 500 rows."""
    max_row_counts = []

    def process_raw_lines_spy(raw_df, *args):
        with small_tasks(raw_df):
            max_row_counts.append(
                max(
                    Counter(
                        collect_sorted_tuples(raw_df, F.spark_partition_id())
                    ).values()
                )
            )
        return process(raw_df, *args)

    monkeypatch.setattr("waitline.sources.splits.MAX_SPLIT_ROWS", 500)
    for module in ("queries.common", "plans.transform", "operators.revisions"):
        monkeypatch.setattr(f"waitline.{module}.process", process_raw_lines_spy)
    return max_row_counts


def test_overwrite_uses_small_splits_and_restores_session_config(coarse, data_dir):
    table = Warehouse.open(coarse).table("lines")
    original_conf = coarse.conf.getAll
    lines_df = read_input(coarse, data_dir, "rtt_raw").withColumn(
        "split", F.col("_metadata.file_block_length")
    )
    assert table.overwrite(lines_df).read().agg(F.max("split")).first()[0] <= 2048
    with pytest.raises(Exception, match="made to fail"):
        table.overwrite(lines_df.filter("raise_error('made to fail') IS NULL"))
    assert coarse.conf.getAll == original_conf


def test_score_providers_sorts_only_required_months(spark, data_dir, sorted_lines):
    assert (
        scoring.score_providers(
            build_processed_warehouse(spark, data_dir, None)
        ).count()
        == 20
    )
    assert sorted_lines == [40]


@pytest.mark.parametrize("slots", [50, 2**18])
def test_prefilter_preserves_latest_snapshot(spark, monkeypatch, slots):
    monkeypatch.setattr(snapshot, "_PROVIDER_SLOTS", slots)
    choice = Random(0).choice
    providers = [None, *map(str, range(300))]
    periods = [None, *map(month, range(150))]
    rows = [
        (
            n,
            choice(providers),
            choice([None, *"aaaaabbc"]),
            choice(periods),
            choice([None, *range(99)]),
            choice([None] * 9 + [n]),
        )
        for n in range(9000)
    ]
    schema = "row_id long, provider_code string, specialty_code string, period_date date, total_waiting long, month long"
    lines_df = create_df(spark, rows, schema)
    columns = ["period_date", "specialty_code", "total_waiting", "month"]
    prefiltered_df = snapshot.prefilter_snapshot_lines(lines_df, columns)
    assert prefiltered_df.count() < len(rows)
    assert_same_rows(
        snapshot.latest_snapshot(prefiltered_df, columns),
        snapshot.latest_snapshot(lines_df, columns),
    )


def test_forecasts_are_fitted_in_small_tasks_and_written_with_zstd(
    coarse, data_dir, jobs, monkeypatch
):
    assert (
        forecasts.forecast_all_series(coarse, data_dir, f"{data_dir}/out").count()
        == (20 + 1 + 20) * 2 * 66
    )
    (_, num_fit_tasks), *_ = jobs
    assert num_fit_tasks > 3
    assert {
        file.suffixes[-2] for file in Path(data_dir, "out/forecasts").glob("*.parquet")
    } == {".zstd"}
    monkeypatch.setattr("waitline.sources.splits.MAX_SPLIT_BYTES", 8)
    assert estimate_num_partitions(read_input(coarse, data_dir, "rtt_raw")) > 1000


def test_publish_kpi_views_avoids_single_task_scan_and_full_sort(
    coarse, data_dir, jobs, sorted_lines
):
    pq.write_table(
        get_known_mergers(coarse).toArrow(),
        get_input_path(data_dir, "provider_mergers"),
    )
    assert_same_rows(
        performance.publish_kpi_views(coarse, data_dir),
        run_reference_sql(data_dir, "publish_kpi_views"),
    )
    assert sorted_lines == [40]
    assert min(num_tasks for _, num_tasks in jobs) > 3


@pytest.mark.parametrize(
    "query", [performance.publish_kpi_views, loading.build_processed]
)
def test_large_row_group_is_split_across_tasks(coarse, data_dir, largest_splits, query):
    pq.write_table(
        get_known_mergers(coarse).toArrow(),
        get_input_path(data_dir, "provider_mergers"),
    )
    assert_same_rows(
        query(coarse, data_dir), run_reference_sql(data_dir, query.__name__)
    )
    assert largest_splits == [100]


def test_ensure_splittable_rewrites_only_oversized_input_without_sort_or_shuffle(
    coarse, data_dir, jobs, monkeypatch
):
    lines_df = read_input(coarse, data_dir, "rtt_raw")
    assert ensure_splittable(lines_df) is lines_df
    assert ensure_splittable(lines_df.limit(0)).isEmpty()
    monkeypatch.setattr("waitline.sources.splits.MAX_SPLIT_ROWS", len(LINES) - 1)
    assert_same_rows(
        ensure_splittable(lines_df.union(lines_df)), lines_df.union(lines_df)
    )
    ((plan, _),) = jobs
    assert not re.search("Sort|Exchange", plan)


def test_large_processed_table_is_written_without_shuffle(coarse, data_dir, jobs):
    stored_df = (
        build_processed_warehouse(coarse, data_dir, None).table("rtt_processed").read()
    )
    ((plan, _),) = jobs
    assert "Exchange hashpartitioning" not in plan
    lines_df = load_processed_lines(coarse, data_dir)
    assert_same_rows(stored_df.select(*lines_df.columns), lines_df)


def test_refresh_risk_history_propagates_growth_change_to_next_month(spark, data_dir):
    warehouse = build_processed_warehouse(spark, data_dir, None)
    scoring.build_risk_history(warehouse)
    processed_table = warehouse.table("rtt_processed")
    affected_df = processed_table.read().filter(F.col("period_date") == month(30))
    processed_table.update(affected_df, lambda df: df.filter("provider_code <> 'P5'"))
    assert set(
        collect_sorted_tuples(
            scoring.refresh_risk_history(warehouse, [month(30)]), "month"
        )
    ) == {(month(30),), (month(31),)}
    refreshed_history = warehouse.table("risk_history").read().toArrow()
    scoring.build_risk_history(warehouse)
    assert_same_rows(refreshed_history, warehouse.table("risk_history").read())


def test_score_cells_sorts_only_required_months(
    spark, warehouse, data_dir, sorted_lines
):
    reissues.build_cells(warehouse, read_input(spark, data_dir, "rtt_raw"))
    scores_df = risk.score_cells(warehouse.table("rtt_cells").read())
    assert set(collect_sorted_tuples(scores_df, "provider_code", "total_waiting")) == {
        (f"P{p}", 100 + 59 * p) for p in range(20)
    }
    assert sorted_lines == [40]


def test_cells_are_built_and_upserted_in_small_tasks(coarse, data_dir, jobs):
    reissued_lines = [
        {**line, "issued_at": datetime(2024, 3, 1)} for line in LINES[100:]
    ]
    write_lines_parquet(get_input_path(data_dir, "rtt_reissues"), reissued_lines)
    assert_same_rows(
        loading.upsert_revised_cells(coarse, data_dir),
        run_reference_sql(data_dir, "upsert_revised_cells"),
    )
    assert min(num_tasks for _, num_tasks in jobs) > 3


def test_cell_aggregation_splits_large_row_group_across_tasks(
    coarse, data_dir, largest_splits
):
    reissued_lines = [
        {**line, "total_waiting": "7", "issued_at": datetime(2024, 3, 1)}
        for line in LINES[100:]
    ]
    write_lines_parquet(
        get_input_path(data_dir, "rtt_reissues"), reissued_lines + reissued_lines[:50]
    )
    assert_same_rows(
        loading.upsert_revised_cells(coarse, data_dir),
        run_reference_sql(data_dir, "upsert_revised_cells"),
    )
    assert largest_splits == [100, 100]


def test_regional_cube_uses_small_tasks_without_cross_join_or_python_udf(
    coarse, data_dir, jobs
):
    directory_df = create_df(
        coarse,
        [(1, "P1", "One", "clinic", "Q1", None, None)],
        INPUT_SCHEMAS["provider_directory"],
    )
    specialties_df = create_df(
        coarse, [("100", "Surgery", "Surgical")], INPUT_SCHEMAS["specialty_codes"]
    )
    cube_df = directory.build_regional_cube(
        load_processed_lines(coarse, data_dir), directory_df, specialties_df
    )
    assert cube_df.count() == 60 * 6
    assert set(collect_sorted_tuples(cube_df, "region_code", "provider_count")) == {
        (None, 20),
        ("Q1", 1),
        ("unknown", 19),
    }
    ((plan, num_tasks),) = jobs
    assert num_tasks > 3
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)
