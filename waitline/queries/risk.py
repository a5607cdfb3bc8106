"""Provider risk queries: backlog growth, scores, trajectories, peer groups and breach probability."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from waitline.operators import peers, risk, snapshot, trajectory
from waitline.plans import scoring
from waitline.plans.reissues import rescore_reissued_months
from waitline.queries import loading
from waitline.queries.common import (
    RUN_DATE,
    load_processed_lines,
    build_processed_warehouse,
    load_provider_monthly,
)
from waitline.schemas import SERVICE_KEYS
from waitline.sources.inputs import read_input
from waitline.sources.warehouse import Warehouse


def backlog_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's backlog growth relative to the previous line for the same provider and specialty."""
    lines = load_processed_lines(spark, data_dir).select(
        "row_id", *SERVICE_KEYS, "period_date", "total_waiting"
    )
    return snapshot.with_backlog_growth(lines)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's latest non-null value of every risk scoring input."""
    return snapshot.latest_snapshot(load_processed_lines(spark, data_dir))


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's risk score (0 to 100), its four components and its risk band."""
    return risk.compute_risk_scores(load_processed_lines(spark, data_dir))


def improvement_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's mean 18-week rate per period and its rolling improvement rate."""
    return trajectory.compute_improvement_rates(load_processed_lines(spark, data_dir))


def recovery_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project how many months each provider needs to meet the standard, and whether it is on track."""
    return trajectory.project_recovery_trajectory(load_processed_lines(spark, data_dir))


def trajectory_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest whether providers projected to be on track met the standard in time."""
    return trajectory.backtest_trajectory(load_processed_lines(spark, data_dir))


def score_revised_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute risk scores from ``rtt_cells`` so that they reflect all reissued values."""
    return risk.score_cells(loading.upsert_revised_cells(spark, data_dir, output_dir))


def build_risk_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the processed table, then build the provider risk table from it."""
    mergers = read_input(spark, data_dir, "provider_mergers")
    return scoring.score_providers(
        build_processed_warehouse(spark, data_dir, output_dir, mergers)
    )


def risk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk scores for every month from provider-level totals."""
    return risk.risk_history(load_provider_monthly(spark, data_dir)).drop(
        *risk.SCORE_INPUT_COLUMNS
    )


def risk_band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month provider transitions between risk bands."""
    return risk.count_band_transitions(risk_history(spark, data_dir))


def rescore_after_reissue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    months: int = 12,
) -> DataFrame:
    """Build the risk history, reload recent months and return the changed scores."""
    warehouse = build_processed_warehouse(spark, data_dir, output_dir)
    scoring.build_risk_history(warehouse)
    return rescore_reissued_months(
        warehouse, read_input(spark, data_dir, "rtt_reissues"), run_date, months
    )


def approx_service_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly risk scores for each provider and specialty pair using approximate percentiles."""
    return risk.estimate_service_risk(load_processed_lines(spark, data_dir))


def provider_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign providers to five peer groups by size and performance."""
    return peers.assign_peer_groups(load_provider_monthly(spark, data_dir))


def breach_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the breach model, and return its predictions for the last twelve months."""
    return scoring.train_breach_model(
        Warehouse.open(spark, output_dir), load_provider_monthly(spark, data_dir)
    )
