"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    create_df,
    make_raw_line,
    month,
    run_reference_sql,
    create_raw_df,
)
from waitline.operators import cleaning, kpi_views
from waitline.operators.blocks import MAX_SINGLE_BLOCK_BYTES, split_files_into_blocks
from waitline.operators.extracts import extract_lines, parse_blocks
from waitline.operators.partitioning import estimate_num_partitions
from waitline.operators.snapshot import with_backlog_growth
from waitline.plans.ingest import read_landing_blocks
from waitline.queries import mergers, performance, risk
from waitline.queries.common import load_processed_lines
from waitline.sources.inputs import get_input_path, read_input
from waitline.sources.landing import add_byte_count
from waitline.sources.scratch import stage_to_parquet


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def uncoalesced(spark):
    """Return a session with AQE partition coalescing disabled, to mimic the partitioning of a large table."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_processing_avoids_shuffle_and_parses_period_once(spark, small_dir):
    input_dfs = (
        read_input(spark, small_dir, name) for name in ("rtt_raw", "provider_mergers")
    )
    plan = get_physical_plan(
        cleaning.process(*input_dfs).where("period_date > DATE '2020-01-01'")
    )
    assert "Exchange hashpartitioning" not in plan
    assert plan.count("make_date") == 1


def test_large_merger_table_uses_salted_join_instead_of_broadcast(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("waitline.operators.partitioning.MAX_BROADCAST_ROWS", 3)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    processed_df = cleaning.process(
        *(
            read_input(session, awkward_dir, name)
            for name in ("rtt_raw", "provider_mergers")
        )
    )
    assert "Broadcast" not in get_physical_plan(processed_df)
    assert re.search(
        r"hashpartitioning\(provider_code#\d+, salt#", get_physical_plan(processed_df)
    )
    assert_same_rows(processed_df, run_reference_sql(awkward_dir, "build_processed"))


def test_reports_prune_columns_and_push_down_provider_filter(spark, small_dir):
    plan = get_physical_plan(risk.improvement_rates(spark, small_dir))
    scanned_columns = re.findall(
        r"(\w+)#", re.search(r"FileScan parquet \[(.*?)\]", plan)[1]
    )
    assert scanned_columns == [
        "period",
        "provider_code",
        "total_waiting",
        "over_18_weeks",
    ]
    assert "Not(StringStartsWith(provider_code,Q))" in plan


def test_snapshot_applies_window_group_limit_before_shuffle(spark, small_dir):
    pre_shuffle_plan = get_physical_plan(risk.latest_snapshot(spark, small_dir)).split(
        "Exchange"
    )[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def get_largest_task_share(df):
    """Return the fraction of output rows produced by the largest task in the final stage."""
    partition_sizes = (
        df.select(F.spark_partition_id().alias("task"), F.hash("*"))
        .toPandas()
        .task.value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


@pytest.mark.parametrize("periods", [1, 80])
@pytest.mark.parametrize("row_id", ["id", "id * 70000", "xxhash64(id)"])
def test_backlog_growth_distributes_skewed_key_across_tasks(
    uncoalesced, row_id, periods
):
    lines_df = uncoalesced.range(200_000, numPartitions=2).selectExpr(
        f"{row_id} AS row_id",
        "'HOT' AS provider_code",
        "'100' AS specialty_code",
        f"add_months(DATE '2018-01-01', int(id % {periods})) AS period_date",
        "id + 1 AS total_waiting",
    )
    assert get_largest_task_share(with_backlog_growth(lines_df)) < 0.25


def create_parsed_file_df(spark, num_records):
    content = ("Period,Total Waiting\n" + "May 2023,5\n" * num_records).encode()
    files_df = add_byte_count(
        create_df(spark, [("RTT_1.csv", content)], "file_path string, content binary")
    )
    return parse_blocks(split_files_into_blocks(files_df, records_per_block=500))


def test_large_file_is_parsed_in_parallel(uncoalesced):
    assert get_largest_task_share(create_parsed_file_df(uncoalesced, 100_000)) < 0.25


def test_only_large_files_are_shuffled(spark, small_dir):
    parsed_df = parse_blocks(
        read_landing_blocks(spark, get_input_path(small_dir, "extract_files"))
    )
    unshuffled_plan, shuffled_plan = get_physical_plan(parsed_df).split("Exchange")
    assert (
        re.search(rf"Filter .* <= {MAX_SINGLE_BLOCK_BYTES}", unshuffled_plan)
        and "FileScan" in unshuffled_plan
    )
    assert re.search(rf"Filter .* > {MAX_SINGLE_BLOCK_BYTES}", shuffled_plan)
    assert "Exchange hash" not in get_physical_plan(
        extract_lines(stage_to_parquet(parsed_df), {})
    )


def test_estimated_partition_count_scales_with_input_size(spark, small_dir, medium_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    small_count, medium_count = (
        estimate_num_partitions(load_processed_lines(session, data_dir))
        for data_dir in (small_dir, medium_dir)
    )
    assert medium_count > 5 * small_count


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (performance.specialty_latest, 1),
        (performance.backlog_clearance, 1),
        (performance.provider_latest, 2),
    ],
)
def test_reports_find_latest_period_without_extra_scan(
    spark, small_dir, monkeypatch, query, scans
):
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
    )
    plans.append(get_physical_plan(query(spark, small_dir)))
    assert "".join(plans).count("FileScan") == scans


def test_latest_period_views_use_partition_pruning(spark, warehouse):
    processed_df = cleaning.process(
        create_raw_df(spark, [make_raw_line(period=month(n)) for n in range(3)])
    )
    stored_df = warehouse.table("rtt_processed").overwrite(processed_df).read()
    plan = get_physical_plan(kpi_views.compute_specialty_latest(stored_df))
    assert re.search(r"PartitionFilters: \[[^\]]*period_date#\d+ = Subquery", plan)


@pytest.mark.parametrize(
    "query",
    [
        risk.backlog_growth,
        risk.risk_scores,
        risk.risk_history,
        risk.approx_service_risk,
        performance.long_wait_concentration,
        performance.regional_cube,
        mergers.merger_discontinuities,
    ],
)
def test_rankings_and_joins_avoid_single_partition_cross_joins_and_python_udfs(
    spark, small_dir, query
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python",
        get_physical_plan(query(spark, small_dir)),
    )
