"""Streaming ingestion of extract files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waitline.functions.numbers import try_sum_columns
from waitline.operators import extra_columns
from waitline.operators.blocks import split_files_into_blocks
from waitline.operators.cleaning import with_clean_counts
from waitline.operators.extracts import (
    audit_files,
    count_extra_headers,
    extract_lines,
    parse_blocks,
)
from waitline.plans.ingest import read_landing_blocks, build_placeholder_blocks
from waitline.schemas import COUNT_COLUMNS
from waitline.sources.landing import (
    is_archive,
    list_files,
    read_file_stream,
    add_byte_count,
)
from waitline.sources.scratch import scratch_scope, stage_to_parquet
from waitline.sources.warehouse import Warehouse
from waitline.streaming.running import start

FILES_PER_BATCH = 10_000


def start_landing_stream(
    warehouse: Warehouse,
    landing_path: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest files of any size from a landing folder, oldest first, up to ``files_per_batch`` at a time.

    The stream supplies file paths, and each micro-batch reads its files as a full rebuild would. Each
    path is processed only once, so a file must be fully written before it gets its final name.
    """
    spark = warehouse.spark
    audit_table = warehouse.table("file_audit")
    files_stream = read_file_stream(spark, landing_path, files_per_batch)
    if is_archive(landing_path):
        return start_extract_ingest(warehouse, files_stream, every)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        blocks_df = read_landing_blocks(
            spark,
            landing_path,
            [row.file_path for row in batch_df.select("file_path").collect()],
        )
        # A zero-byte file triggers a micro-batch but does not appear in its rows.
        empty_files_df = list_files(spark, landing_path).filter("byte_count = 0")
        if audit_table.finish_update().is_ready():
            empty_files_df = empty_files_df.join(
                audit_table.read().filter(f"delivery < {batch_id}"),
                "file_path",
                "left_anti",
            )
        _append_extract_batch(
            warehouse,
            blocks_df.unionByName(
                build_placeholder_blocks(empty_files_df), allowMissingColumns=True
            ),
            batch_id,
        )

    return start(files_stream, warehouse, "rtt_raw", process_batch, every=every)


def start_extract_ingest(
    warehouse: Warehouse, files_stream: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Ingest a stream of whole files, appending lines to ``rtt_raw`` and audit results to ``file_audit``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _append_extract_batch(
            warehouse, split_files_into_blocks(add_byte_count(batch_df)), batch_id
        )

    return start(files_stream, warehouse, "rtt_raw", process_batch, every=every)


def build_file_ledger(warehouse: Warehouse) -> DataFrame:
    """Return each received extract file with its status and the control totals of its stored lines."""
    totals_df = (
        with_clean_counts(warehouse.table("rtt_raw").read())
        .groupBy(F.col("source_file").alias("file_path"))
        .agg(F.count("*").alias("raw_rows"), *try_sum_columns(*COUNT_COLUMNS))
    )
    audit_df = warehouse.table("file_audit").read().filter("status <> 'ignored'")
    return (
        audit_df.select("file_path", "status")
        .join(totals_df, "file_path", "left")
        .fillna(0)
    )


def _append_extract_batch(
    warehouse: Warehouse, blocks_df: DataFrame, batch_id: int
) -> None:
    raw_table = warehouse.table("rtt_raw")
    with scratch_scope(warehouse.spark):
        parsed_df = stage_to_parquet(parse_blocks(blocks_df), bulky=True)
        audit_df = audit_files(parsed_df).withColumn(
            "delivery", F.lit(batch_id).cast("long")
        )
        headers_df = count_extra_headers(
            warehouse.table("file_audit").put_batch(audit_df, batch_id)
        )
        column_names = extra_columns.assign_column_names(
            headers_df,
            (
                extra_columns.get_extra_column_names(raw_table.schema())
                if raw_table.is_ready()
                else {}
            ),
        )
        warehouse.table("extra_columns").put_batch(
            extra_columns.add_stored_names(headers_df, column_names), batch_id
        )
        raw_table.put_batch(extract_lines(parsed_df, column_names), batch_id)
