"""Backfill queries for the streaming jobs: each replays an input table and returns the resulting table.

A replay starts from the first row, so it always runs in a new warehouse.
"""

from pyspark.sql import DataFrame, SparkSession

from waitline.schemas import COUNT_COLUMNS, SERVICE_KEYS
from waitline.sources.inputs import read_input
from waitline.sources.warehouse import Warehouse
from waitline.streaming import extracts, lines, monitors
from waitline.streaming.running import replay_table


def stream_extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the extract files in arrival order and return the file ledger."""
    warehouse = Warehouse.open(spark)
    files_stream = replay_table(spark, data_dir, "extract_files", arrival="modified_at")
    extracts.start_extract_ingest(warehouse, files_stream).awaitTermination()
    return extracts.build_file_ledger(warehouse)


def stream_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, filter and flag RTT lines as they arrive."""
    warehouse = Warehouse.open(spark)
    mergers_df = read_input(spark, data_dir, "provider_mergers")
    lines.start_line_processing(
        warehouse, replay_table(spark, data_dir, "rtt_raw"), mergers_df
    ).awaitTermination()
    processed_df = warehouse.table("rtt_processed").read()
    return processed_df.select(
        "row_id",
        *SERVICE_KEYS,
        "rtt_part",
        "period_date",
        *COUNT_COLUMNS,
        "pct_within_18wk",
        "meets_92_standard",
        "is_pre_merger_code",
        "successor_org_code",
    )


def stream_national_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national monthly totals, updated incrementally as RTT lines arrive."""
    warehouse = Warehouse.open(spark)
    monitors.start_national_totals(
        warehouse, replay_table(spark, data_dir, "rtt_raw")
    ).awaitTermination()
    return warehouse.table("national_totals").read()


def stream_latest_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest issue of each month, handling redelivered and late-arriving lines."""
    warehouse = Warehouse.open(spark)
    lines.start_latest_issues(
        warehouse, replay_table(spark, data_dir, "rtt_reissues")
    ).awaitTermination()
    return warehouse.table("latest_issues").read()


def stream_provider_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's latest month with its current and previous status."""
    warehouse = Warehouse.open(spark)
    monitors.start_provider_board(
        warehouse, replay_table(spark, data_dir, "rtt_raw")
    ).awaitTermination()
    return warehouse.table("provider_board").read()


def stream_growth_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active alerts for waiting lists that grew by 20% or more within a month."""
    warehouse = Warehouse.open(spark)
    mergers_df = read_input(spark, data_dir, "provider_mergers")
    monitors.start_growth_alerts(
        warehouse, replay_table(spark, data_dir, "rtt_raw"), mergers_df
    ).awaitTermination()
    return warehouse.table("growth_alerts").read()
