"""Queries for individual cleaning steps and data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from waitline.operators import cleaning, directory, providers, quality
from waitline.plans.transform import quarantine_dropped_lines
from waitline.queries.common import load_processed_lines, load_provider_monthly
from waitline.schemas import COUNT_COLUMNS
from waitline.sources.inputs import read_input
from waitline.sources.warehouse import Warehouse


def parse_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct period string with its parsed date."""
    return quality.profile_period_values(read_input(spark, data_dir, "rtt_raw"))


def clean_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the three count columns of each raw line as integers."""
    return cleaning.with_clean_counts(
        read_input(spark, data_dir, "rtt_raw").select("row_id", *COUNT_COLUMNS)
    )


def row_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute performance metrics against the standard for each raw line, before any filtering."""
    return cleaning.with_measures(clean_counts(spark, data_dir)).select(
        "row_id",
        "within_18_weeks",
        "pct_within_18wk",
        "pct_over_52wk",
        "meets_92_standard",
    )


def load_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile raw line counts for each source file and quarantine the dropped lines."""
    raw = read_input(spark, data_dir, "rtt_raw")
    quarantine_dropped_lines(Warehouse.open(spark, output_dir), raw)
    return quality.reconcile_load(raw)


def provider_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of suppressed, missing and invalid counts for each provider."""
    return quality.compute_provider_quality(read_input(spark, data_dir, "rtt_raw"))


def repeated_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells reported more than once and how much the duplicates inflate the totals."""
    return quality.find_duplicate_cells(load_processed_lines(spark, data_dir))


def suppression_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bounds on how suppressed small counts could affect each provider's long waits and compliance."""
    return quality.compute_suppression_bounds(read_input(spark, data_dir, "rtt_raw"))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive months in which a provider submitted no usable data."""
    return providers.find_reporting_gaps(load_provider_monthly(spark, data_dir))


def code_list_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate reported specialty codes and names against the official code list."""
    return quality.validate_specialty_codes(
        load_processed_lines(spark, data_dir),
        read_input(spark, data_dir, "specialty_codes"),
    )


def regional_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each region's reported totals against the sum of its providers."""
    return directory.reconcile_regional_totals(
        read_input(spark, data_dir, "rtt_raw"),
        read_input(spark, data_dir, "provider_directory"),
    )


def provider_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names each provider has reported under, with their date ranges."""
    return providers.build_name_history(load_processed_lines(spark, data_dir))
