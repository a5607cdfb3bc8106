"""Forecast evaluation: accuracy metrics, backtesting and hyperparameter tuning."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitline.forecasting.fit import fit_packed, pack
from waitline.forecasting.predict import predict_at
from waitline.functions.months import month_index
from waitline.functions.numbers import EPSILON, snap_to_zero, is_finite, percent
from waitline.operators.rollups import max_subquery
from waitline.settings import FORECAST_MODEL, HORIZON_MONTHS, ForecastModel
from waitline.sources.scratch import materialize

MIN_TRAINING_MONTHS = 24


def join_actuals(
    predictions_df: DataFrame, series_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each finite ``yhat`` to its actual ``y`` on the keys and month, dropping months without an actual."""
    return predictions_df.filter(is_finite("yhat")).join(
        series_df.select(*keys, "ds", "y"), [*keys, "ds"]
    )


def compute_accuracy_metrics(
    pairs_df: DataFrame, keys: Sequence[str] = (), extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Compute MAPE, RMSE and MAE of ``yhat`` against ``y`` per key, plus any ``extra_aggs``.

    Actuals of 0 are excluded from MAPE. ``rmse`` and ``mae`` are floored to whole pathways; use the
    unrounded ``_exact`` columns for rates, whose errors are mostly below one percentage point.
    """
    error = snap_to_zero(F.col("y") - F.col("yhat"))
    exact_metrics = {"rmse": F.sqrt(F.avg(error * error)), "mae": F.avg(F.abs(error))}
    # Round to six decimals first so that summation order cannot push a value across a rounding boundary.
    return pairs_df.groupBy(*keys).agg(
        F.count("*").alias("n_pairs"),
        F.bround(F.round(F.avg(_absolute_percent_error("yhat")), 6), 2).alias("mape"),
        *(
            F.floor(F.round(value, 6)).alias(name)
            for name, value in exact_metrics.items()
        ),
        *(value.alias(f"{name}_exact") for name, value in exact_metrics.items()),
        *extra_aggs,
    )


def evaluate_in_sample_fit(forecasts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply :func:`compute_accuracy_metrics` to each forecast's history, adding the RMSE of a linear baseline."""
    unexplained_variance_ratio = "1 - nvl(regr_r2(y, unix_date(ds)), 0)"
    line_rmse = F.expr(
        f"sqrt(greatest(var_pop(y) * ({unexplained_variance_ratio}), 0)) AS line_rmse"
    )
    return compute_accuracy_metrics(
        forecasts_df.filter("NOT is_future"), keys, [line_rmse]
    ).withColumnRenamed("n_pairs", "n_months")


def compute_error_by_lead_time(pairs_df: DataFrame) -> DataFrame:
    """Compute bias, error and interval coverage per metric and lead time (months since ``issued_on``)."""
    signed_error = F.col("yhat") - F.col("y")
    has_interval = is_finite("yhat_lower") & is_finite("yhat_upper")
    is_covered = F.col("y").between(
        F.col("yhat_lower") - EPSILON, F.col("yhat_upper") + EPSILON
    )
    return (
        pairs_df.filter("issued_on IS NOT NULL")
        .groupBy(
            "metric",
            (month_index("ds") - month_index("issued_on")).alias("lead_months"),
        )
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg(signed_error).alias("bias"),
            F.avg(F.abs(signed_error)).alias("mae"),
            F.avg(_absolute_percent_error("yhat")).alias("mape"),
            F.count_if(has_interval).alias("n_intervals"),
            percent(
                F.count_if(has_interval & is_covered), F.count_if(has_interval)
            ).alias("coverage_pct"),
        )
    )


def backtest(
    series_df: DataFrame,
    keys: Sequence[str],
    horizon: int = HORIZON_MONTHS,
    model: ForecastModel = FORECAST_MODEL,
) -> DataFrame:
    """Hold out the last ``horizon`` months and predict them from earlier data, with and without changepoints."""
    splits_df = _build_train_test_splits(series_df, keys, [horizon], horizon)
    piecewise_models_df, linear_models_df = (
        fit_packed(splits_df.withColumn("variant", F.lit(name)), variant)
        for name, variant in (
            ("with_changepoints", model),
            ("without_changepoints", replace(model, changepoints=())),
        )
    )
    return predict_at(
        piecewise_models_df.unionByName(linear_models_df), F.col("held_out")
    ).select(
        *keys,
        "variant",
        "ds",
        F.col("n_months").alias("n_train"),
        "y",
        "baseline",
        "yhat",
        _absolute_percent_error("yhat").alias("ape"),
    )


def tune_changepoint_prior(
    series_df: DataFrame,
    keys: Sequence[str],
    scales: Sequence[float] = (0.005, 0.05, 0.5),
    months_back: Sequence[int] = (6, 12, 18),
    horizon: int = HORIZON_MONTHS,
    model: ForecastModel = FORECAST_MODEL,
) -> DataFrame:
    """Compute holdout MAPE per series and prior scale across several cutoffs, and flag the best scale."""
    trials_df = _build_train_test_splits(
        series_df, keys, months_back, horizon
    ).withColumn("prior_scale", F.explode(F.lit([float(scale) for scale in scales])))
    models_df = fit_packed(trials_df, model, F.col("prior_scale"))
    rank_window = Window.partitionBy(*keys).orderBy(
        F.asc_nulls_last("mape"), "prior_scale"
    )
    return (
        predict_at(models_df, F.col("held_out"))
        .groupBy(*keys, "prior_scale")
        .agg(
            F.expr("count_if(ds = held_out[0].ds) AS n_cutoffs"),
            F.count("*").alias("n_test"),
            # Scales with identical predictions must tie, so sum each group's few errors in sorted order.
            _deterministic_mean(_absolute_percent_error("yhat")).alias("mape"),
            _deterministic_mean(_absolute_percent_error("baseline")).alias(
                "baseline_mape"
            ),
        )
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
    )


def _build_train_test_splits(
    series_df: DataFrame, keys: Sequence[str], months_back: Sequence[int], horizon: int
) -> DataFrame:
    """Split each series at each cutoff into training ``history`` and ``held_out`` test points.

    ``baseline`` is the training mean. Cutoffs are relative to the latest month across all series.
    """
    packed_df = materialize(pack(series_df, keys))
    latest_month = max_subquery(packed_df, F.array_max("history.ds"))
    return (
        packed_df.withColumn("months_back", F.explode(F.lit(list(months_back))))
        .withColumn("cutoff", F.add_months(latest_month, -F.col("months_back")))
        .selectExpr(
            *keys,
            "filter(history, point -> point.ds <= cutoff) AS history",
            f"filter(history, point -> point.ds > cutoff AND point.ds <= add_months(cutoff, {horizon})) AS held_out",
        )
        .filter(f"size(history) >= {MIN_TRAINING_MONTHS} AND size(held_out) > 0")
        .withColumn("baseline", _array_mean(F.col("history.y")))
    )


def _absolute_percent_error(prediction_col: str) -> Column:
    return F.expr(f"abs(try_divide(y - {prediction_col}, y)) * 100")


def _array_mean(values: Column) -> Column:
    return F.try_divide(
        F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x), F.size(values)
    )


def _deterministic_mean(value: Column) -> Column:
    return _array_mean(F.sort_array(F.collect_list(value)))
