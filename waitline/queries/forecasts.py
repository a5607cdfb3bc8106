"""Queries for forecasting, forecast evaluation and time series analysis."""

from pyspark.sql import DataFrame, SparkSession

from waitline.forecasting import evaluation, outlook, series
from waitline.forecasting.predict import DETAIL_COLUMNS
from waitline.forecasting.terms import calendar_features
from waitline.operators import patterns
from waitline.plans import forecasts
from waitline.queries.common import (
    load_processed_lines,
    build_processed_warehouse,
    load_provider_monthly,
)
from waitline.settings import HORIZON_MONTHS
from waitline.sources.inputs import read_input
from waitline.sources.warehouse import Warehouse

_PROVIDER_SERIES_KEYS = ("provider_code", "metric")


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly waiting list sizes and rates at national, provider, specialty and service level."""
    return series.monthly_series(load_processed_lines(spark, data_dir))


def forecast_features(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Return trend, yearly seasonality and winter features for each provider's historical and future months."""
    return calendar_features(
        load_provider_monthly(spark, data_dir), ["provider_code"], horizon
    )


def forecast_national(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Build the processed table, then save and return the national waiting list and 18-week rate forecasts."""
    warehouse = build_processed_warehouse(spark, data_dir, output_dir)
    forecasts.forecast_nation(warehouse, horizon)
    return forecasts.national_forecasts(warehouse).drop(*DETAIL_COLUMNS)


def forecast_national_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the two national forecasts and return their in-sample accuracy."""
    return forecasts.forecast_nation(
        Warehouse.open(spark, output_dir),
        processed=load_processed_lines(spark, data_dir),
    )


def forecast_model_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a model for each provider and metric."""
    provider_series = series.monthly_series(
        load_processed_lines(spark, data_dir), ["provider"]
    )
    return forecasts.store_models(
        Warehouse.open(spark, output_dir), provider_series, _PROVIDER_SERIES_KEYS
    )


def forecast_all_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Save and return forecasts for every provider, specialty and service."""
    packed_series = series.packed_series(
        load_processed_lines(spark, data_dir), ["provider", "specialty", "service"]
    )
    predictions = forecasts.forecast_packed(
        Warehouse.open(spark, output_dir), packed_series, series.SERIES_KEYS, horizon
    )
    return predictions.drop(*DETAIL_COLUMNS)


def forecast_from_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Generate predictions from the analysts' saved scenario models without refitting."""
    models = read_input(spark, data_dir, "scenario_models")
    return forecasts.forecast_stored_models(
        Warehouse.open(spark, output_dir), models, ["model_id"], horizon
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the forecasts submitted by providers' planners."""
    return evaluation.compute_accuracy_metrics(
        _load_planner_forecasts_with_actuals(spark, data_dir), _PROVIDER_SERIES_KEYS
    )


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias, error and interval coverage of planner forecasts by lead time."""
    return evaluation.compute_error_by_lead_time(
        _load_planner_forecasts_with_actuals(spark, data_dir)
    )


def forecast_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return predictions for a six-month holdout, with and without changepoints."""
    backtest_series = series.monthly_series(
        load_processed_lines(spark, data_dir), ["national", "provider"]
    )
    return forecasts.run_backtest(
        Warehouse.open(spark, output_dir),
        backtest_series,
        ["level", *_PROVIDER_SERIES_KEYS],
    )


def forecast_prior_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the changepoint prior (trend flexibility) for each provider's waiting list forecast."""
    waiting_list_series = series.monthly_series(
        load_processed_lines(spark, data_dir), ["provider"], ["waiting_list"]
    )
    return evaluation.tune_changepoint_prior(waiting_list_series, ["provider_code"])


def forecast_target_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the month in which the standard will be met, nationally and per provider."""
    return outlook.forecast_target_months(load_processed_lines(spark, data_dir))


def forecast_reconciled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return provider waiting list forecasts reconciled to sum to the national forecast."""
    return outlook.reconcile_waiting_list_forecasts(
        load_processed_lines(spark, data_dir)
    )


def long_wait_forecast(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Return historical and forecast waits over 52 weeks for each specialty."""
    return outlook.forecast_long_waits(
        load_processed_lines(spark, data_dir), horizon
    ).drop(*DETAIL_COLUMNS)


def forecast_with_discovered_breaks(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Return national forecasts using changepoints detected in the data instead of manually configured ones."""
    return outlook.forecast_with_detected_changepoints(
        load_processed_lines(spark, data_dir), horizon
    ).drop(*DETAIL_COLUMNS)


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's seasonal index by calendar month."""
    return patterns.compute_seasonal_profile(load_provider_monthly(spark, data_dir))


def backlog_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect monthly backlog changes that are outliers relative to the service's own history."""
    return patterns.detect_backlog_anomalies(load_processed_lines(spark, data_dir))


def trend_break_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the month with the largest change in each provider's waiting list trend."""
    return patterns.detect_trend_breaks(load_provider_monthly(spark, data_dir))


def shared_break_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trend breaks most widely shared across providers, as candidate model changepoints."""
    return patterns.detect_shared_breaks(load_provider_monthly(spark, data_dir))


def _load_planner_forecasts_with_actuals(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    actuals = series.monthly_series(load_processed_lines(spark, data_dir), ["provider"])
    return evaluation.join_actuals(
        read_input(spark, data_dir, "planner_forecasts"), actuals, _PROVIDER_SERIES_KEYS
    )
