"""Shared data loading and setup helpers for queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from waitline.operators.cleaning import process
from waitline.operators.rollups import provider_monthly
from waitline.sources.inputs import get_known_mergers, read_input
from waitline.sources.splits import ensure_splittable
from waitline.sources.warehouse import Warehouse

# Default as-of date for queries that check which recent months have been published.
RUN_DATE = date(2024, 5, 15)


def load_processed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed lines, cleaned lazily so that Spark can prune unused columns."""
    return process(read_input(spark, data_dir, "rtt_raw"))


def load_provider_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals and performance for each provider."""
    return provider_monthly(load_processed_lines(spark, data_dir))


def build_processed_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    mergers: DataFrame | None = None,
) -> Warehouse:
    """Open a warehouse and rebuild ``rtt_processed``, for jobs that read the stored table."""
    warehouse = Warehouse.open(spark, output_dir)
    mergers = get_known_mergers(spark) if mergers is None else mergers
    raw = ensure_splittable(read_input(spark, data_dir, "rtt_raw"))
    warehouse.table("rtt_processed").overwrite(process(raw, mergers))
    return warehouse
