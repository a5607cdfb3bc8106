"""Queries that resolve provider mergers, adjust for them and detect unrecorded ones."""

from pyspark.sql import DataFrame, SparkSession

from waitline.operators import mergers
from waitline.operators.merger_search import detect_unrecorded_mergers
from waitline.operators.rollups import aggregate_monthly_totals
from waitline.queries.common import load_processed_lines, load_provider_monthly
from waitline.schemas import SERVICE_KEYS
from waitline.sources.inputs import get_input_path, read_input
from waitline.sources.storage import exists


def merger_final_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each retired code to its final successor and flag cycles in the merger mapping."""
    return mergers.resolve_final_successors(_read_mergers(spark, data_dir))


def merger_adjusted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate history under successor codes so that mergers are not mistaken for growth."""
    return mergers.compute_adjusted_series(
        load_processed_lines(spark, data_dir), _read_mergers(spark, data_dir)
    )


def merger_adjusted_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk scores for current organisations, including data from all their predecessors."""
    return mergers.compute_adjusted_risk(
        load_processed_lines(spark, data_dir), _read_mergers(spark, data_dir)
    )


def merger_discontinuities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the artificial step change that each merger caused in the successor's waiting list."""
    return mergers.measure_discontinuities(
        load_provider_monthly(spark, data_dir), _read_mergers(spark, data_dir)
    )


def post_merger_double_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find retired codes that continued to report after their merger."""
    return mergers.find_double_counts(
        load_provider_monthly(spark, data_dir), _read_mergers(spark, data_dir)
    )


def unrecorded_merger_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest additions to the merger mapping, with supporting evidence. Uses catchment data if available."""
    has_catchments = exists(spark, get_input_path(data_dir, "provider_catchments"))
    return detect_unrecorded_mergers(
        aggregate_monthly_totals(load_processed_lines(spark, data_dir), *SERVICE_KEYS),
        _read_mergers(spark, data_dir),
        read_input(spark, data_dir, "provider_directory"),
        read_input(spark, data_dir, "provider_catchments") if has_catchments else None,
    )


def _read_mergers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "provider_mergers")
