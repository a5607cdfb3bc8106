"""Forecast-based reports for planning."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitline.forecasting.fit import MIN_MONTHS, fit_packed, pack
from waitline.forecasting.predict import forecast, predict_at
from waitline.forecasting.series import monthly_series, summed_series
from waitline.forecasting.terms import future_points
from waitline.functions.numbers import clip
from waitline.operators.patterns import detect_shared_breaks
from waitline.operators.rollups import max_subquery, provider_monthly
from waitline.settings import (
    FORECAST_MODEL,
    HORIZON_MONTHS,
    STANDARD,
    ForecastModel,
    Standard,
)
from waitline.sources.scratch import materialize

log = logging.getLogger(__name__)

_SERIES_KEYS = ("level", "provider_code")


def forecast_target_months(
    processed_df: DataFrame,
    horizon: int = 24,
    model: ForecastModel = FORECAST_MODEL,
    standard: Standard = STANDARD,
) -> DataFrame:
    """Forecast the first month within the horizon, if any, in which the 18-week rate meets the standard.

    Only active series with enough history for a seasonal fit are included.
    """
    active_df = _get_active_series(processed_df, "rtt_rate").filter(
        F.size("history") >= model.min_seasonal_months
    )
    forecast_paths_df = (
        predict_at(fit_packed(active_df, model), future_points(horizon))
        .groupBy(
            *_SERIES_KEYS,
            F.col("history_end").alias("last_month"),
            F.col("last_y").alias("current_pct"),
        )
        .agg(F.expr("sort_array(collect_list(struct(ds, yhat))).yhat AS yhat_path"))
    )
    target_position = F.array_position(
        F.transform("yhat_path", lambda pct: pct >= standard.target_pct), True
    )
    months_to_target = F.when(F.col("current_pct") >= standard.target_pct, 0).when(
        target_position > 0, target_position
    )
    return forecast_paths_df.withColumn(
        "months_to_target", months_to_target.cast("int")
    ).selectExpr(
        "*",
        "add_months(last_month, months_to_target) AS target_month",
        f"nvl(months_to_target <= {standard.deadline_months}, false) AS on_track",
    )


def reconcile_waiting_list_forecasts(
    processed_df: DataFrame,
    horizon: int = HORIZON_MONTHS,
    model: ForecastModel = FORECAST_MODEL,
) -> DataFrame:
    """Scale provider waiting-list forecasts so that they sum to the national forecast in each month.

    Providers with too little history for a seasonal fit use their last observed value as the base
    forecast. Negative forecasts are clipped to 0.
    """
    is_national = F.col("level") == "national"
    required_months = F.when(is_national, MIN_MONTHS).otherwise(
        model.min_seasonal_months
    )
    base_forecast = F.when(
        F.col("n_months") >= required_months, F.col("yhat")
    ).otherwise(F.col("last_y"))
    models_df = fit_packed(_get_active_series(processed_df, "waiting_list"), model)
    unreconciled_df = materialize(
        predict_at(models_df, future_points(horizon)).select(
            *_SERIES_KEYS,
            "ds",
            F.col("last_y").cast("long").alias("last_waiting"),
            F.greatest(base_forecast, F.lit(0.0)).alias("base_yhat"),
        )
    )
    monthly_totals_df = unreconciled_df.groupBy("ds").agg(
        F.sum(F.when(is_national, F.col("base_yhat"))).alias("national_yhat"),
        F.sum(F.when(~is_national, F.col("base_yhat"))).alias("base_total"),
        F.count_if(~is_national).alias("providers"),
    )
    return (
        unreconciled_df.filter(~is_national)
        .join(F.broadcast(monthly_totals_df), "ds")
        .selectExpr(
            "provider_code",
            "ds",
            "last_waiting",
            "base_yhat",
            "national_yhat",
            "if(base_total > 0, base_yhat * national_yhat / base_total, national_yhat / providers) AS yhat",
        )
    )


def forecast_long_waits(
    processed_df: DataFrame,
    horizon: int = HORIZON_MONTHS,
    model: ForecastModel = FORECAST_MODEL,
) -> DataFrame:
    """Return fitted and forecast counts of waits over 52 weeks for each specialty.

    These are patient counts, so ``yhat`` and its bounds are clipped at 0. The components are not clipped.
    """
    lines_df = processed_df.filter("specialty_code IS NOT NULL")
    forecasts_df = forecast(
        summed_series(lines_df, "over_52_weeks", ["specialty_code"]),
        ["specialty_code"],
        horizon,
        model,
    )
    return forecasts_df.withColumns(
        {name: clip(name, 0.0) for name in ("yhat", "yhat_lower", "yhat_upper")}
    )


def forecast_with_detected_changepoints(
    processed_df: DataFrame,
    horizon: int = HORIZON_MONTHS,
    model: ForecastModel = FORECAST_MODEL,
) -> DataFrame:
    """Forecast the national series using structural breaks shared across providers as the changepoints.

    ``changepoints`` lists the dates used. If no shared break is detected, the model's configured
    changepoints are used, a warning is logged and ``breaks_discovered`` is false.
    """
    monthly_df = materialize(provider_monthly(processed_df))
    if (
        break_months := detect_shared_breaks(monthly_df)
        .agg(F.collect_set("break_month"))
        .first()[0]
    ):
        model = replace(model, changepoints=tuple(sorted(break_months)))
    else:
        log.warning(
            "The providers share no clear break; the hand-set changepoints are used"
        )
    national_df = monthly_series(
        monthly_df.withColumnRenamed("month", "period_date"), ["national"]
    )
    return forecast(national_df, ["metric"], horizon, model).withColumns(
        {
            "changepoints": F.lit(list(model.changepoints)).cast("array<date>"),
            "breaks_discovered": F.lit(bool(break_months)),
        }
    )


def _get_active_series(processed_df: DataFrame, metric: str) -> DataFrame:
    """Return the packed national and provider series with data in the latest month, adding ``last_y``."""
    packed_df = materialize(
        pack(
            monthly_series(processed_df, ["national", "provider"], [metric]),
            _SERIES_KEYS,
        )
    )
    last_month = F.array_max("history.ds")
    active_df = packed_df.filter(last_month == max_subquery(packed_df, last_month))
    return active_df.withColumn("last_y", F.element_at("history.y", -1))
