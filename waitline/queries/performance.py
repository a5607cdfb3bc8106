"""Dashboard views and related reports on performance against the 18-week standard."""

from pyspark.sql import DataFrame, SparkSession

from waitline.operators import (
    attribution,
    dashboard,
    directory,
    kpi_views,
    providers,
    rollups,
    sketches,
    specialties,
)
from waitline.operators.risk import compute_risk_scores
from waitline.plans.publishing import describe_views, publish_views
from waitline.plans.scoring import score_providers
from waitline.queries.common import (
    load_processed_lines,
    build_processed_warehouse,
    load_provider_monthly,
)
from waitline.sources.inputs import read_input


def national_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national totals and the gap to the standard for each period, newest first."""
    return kpi_views.compute_national_trend(load_processed_lines(spark, data_dir))


def recovery_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the national waiting list and rate with one and twelve periods earlier, newest first."""
    return kpi_views.recovery_progress(national_trend(spark, data_dir))


def provider_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's totals, status and risk for the latest period, lowest rate first."""
    processed = load_processed_lines(spark, data_dir)
    totals = kpi_views.aggregate_period_totals(
        processed, "provider_code", "provider_name"
    )
    return kpi_views.compute_provider_latest(totals, compute_risk_scores(processed))


def specialty_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank specialties by their share of waits over 18 weeks in the latest period."""
    return kpi_views.compute_specialty_latest(
        kpi_views.aggregate_period_totals(
            load_processed_lines(spark, data_dir), "specialty_name"
        )
    )


def high_risk_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervention list: high-risk providers with their gap and size, highest score first."""
    return kpi_views.high_risk_providers(provider_latest(spark, data_dir))


def publish_kpi_views(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the processed and risk tables, publish the five KPI views and return their control totals."""
    warehouse = build_processed_warehouse(spark, data_dir, output_dir)
    score_providers(warehouse)
    return describe_views(spark, publish_views(warehouse))


def headline_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline figures for the monthly executive summary."""
    return dashboard.compute_headline_figures(load_provider_monthly(spark, data_dir))


def provider_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot monthly 18-week rates into one row per provider and year."""
    return dashboard.build_provider_heatmap(load_provider_monthly(spark, data_dir))


def risk_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest month's providers and waits by risk band, size and status."""
    processed = load_processed_lines(spark, data_dir)
    return dashboard.build_risk_matrix(
        rollups.provider_monthly(processed), compute_risk_scores(processed)
    )


def provider_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's totals and status for every reported month."""
    return load_provider_monthly(spark, data_dir)


def provider_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's waiting list and rate month over month and year over year."""
    return providers.compute_provider_progress(load_provider_monthly(spark, data_dir))


def breach_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each provider's streaks of consecutive months below the standard."""
    return providers.find_breach_streaks(load_provider_monthly(spark, data_dir))


def long_wait_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each month's waits over 52 weeks are among providers."""
    return providers.compute_long_wait_concentration(
        load_provider_monthly(spark, data_dir)
    )


def backlog_clearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many long waits each provider would need to clear now to meet the standard."""
    return providers.compute_backlog_clearance(load_provider_monthly(spark, data_dir))


def estimate_missing_returns(
    spark: SparkSession, data_dir: str, max_age_months: int = 6
) -> DataFrame:
    """Forward-fill missing provider months so that a missing submission is not mistaken for a waiting list drop."""
    mergers = read_input(spark, data_dir, "provider_mergers")
    return providers.forward_fill_months(
        load_provider_monthly(spark, data_dir), mergers, max_age_months
    )


def rate_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each monthly change in the national 18-week rate to providers and specialties."""
    return attribution.attribute_rate_change(load_processed_lines(spark, data_dir))


def specialty_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank specialties by long waits for each month and pathway stage."""
    return specialties.compute_specialty_trend(load_processed_lines(spark, data_dir))


def worst_specialties_per_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three specialties by waits over 18 weeks for each provider and month."""
    return specialties.get_worst_specialties(load_processed_lines(spark, data_dir))


def mix_adjusted_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's long waits with the number expected from its specialty mix."""
    return specialties.compute_mix_adjusted_performance(
        load_processed_lines(spark, data_dir)
    )


def provider_directory_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each provider's official name, type and region for each month."""
    directory_records = read_input(spark, data_dir, "provider_directory")
    return directory.enrich_with_directory(
        load_processed_lines(spark, data_dir), directory_records
    )


def regional_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly performance by region and specialty group, with all subtotals."""
    return directory.build_regional_cube(
        load_processed_lines(spark, data_dir),
        read_input(spark, data_dir, "provider_directory"),
        read_input(spark, data_dir, "specialty_codes"),
    )


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of line-level 18-week rates per specialty and year."""
    return sketches.estimate_rate_quantiles(load_processed_lines(spark, data_dir))


def approx_active_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of reporting providers per specialty over a rolling twelve-month window."""
    return sketches.active_providers(load_processed_lines(spark, data_dir))
