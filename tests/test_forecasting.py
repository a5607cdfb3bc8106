"""Tests for the forecast model: synthetic series, invariants, and accuracy on held-out months."""

from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    create_df,
    make_raw_line,
    month,
    run_reference_sql_as_pandas,
    run_reference_sql,
    create_raw_df,
    collect_sorted_tuples,
)
from waitline.forecasting import evaluation, outlook
from waitline.operators.cleaning import process
from waitline.queries import forecasts
from waitline.schemas import TOTAL_COLUMNS
from waitline.settings import FORECAST_MODEL
from waitline.sources.inputs import get_input_path
from waitline.sources.warehouse import Warehouse

EDGE_CASE_SERIES = {
    "single": {5: 7.0},
    "pair": {5: 7.0, 9: 3.0},
    "zero": dict.fromkeys(range(40), 0.0),
    "flat": dict.fromkeys(range(60), 92.0),
    "negative": {n: -5.0 * n for n in range(30)},
    "spike": {n: 1e12 if n == 33 else 1.0 for n in range(70)},
    "wild": {n: (-1) ** (n // 5) * 10.0 ** (n % 7) for n in range(24, 49)},
    "januaries": {12 * n: float(n % 3) for n in range(-20, 6)},
    "holes": {0: 1.0, 1: None, 2: float("nan"), 3: float("inf"), 4: 5.0},
    None: {n: float(n) for n in range(3)},
}


def create_series_df(spark, series):
    rows = [
        (name, month(month_index), y)
        for name, points in series.items()
        for month_index, y in points.items()
    ]
    return create_df(spark, rows, "name string, ds date, y double")


def generate_synthetic_series(month_index):
    """Return one month's (value, trend) for a growing waiting list with a January 2021 changepoint and winter peaks."""
    day = month(month_index)
    trend = (
        1000 + 0.2 * (day - month(0)).days + 0.5 * max((day - date(2021, 1, 1)).days, 0)
    )
    return (
        trend * (1 + 0.08 * np.cos(2 * np.pi * (day - date(1970, 1, 1)).days / 365.25)),
        trend,
    )


def compare_rmse_to_linear_fit(forecast_pdf, keys):
    """Return the in-sample model RMSE, linear-fit RMSE and maximum absolute actual value for each series."""

    def compute_metrics(history):
        days = history.ds.map(date.toordinal).to_numpy(float)
        linear_fit = np.polynomial.Polynomial.fit(days, history.y, 1)(days)
        rmse = [
            np.sqrt(np.mean((history.y - fitted) ** 2))
            for fitted in (history.yhat, linear_fit)
        ]
        return pd.Series([*rmse, history.y.abs().max()], ["model", "line", "scale"])

    history = forecast_pdf[~forecast_pdf.is_future]
    return history.groupby(list(keys), dropna=False)[["ds", "y", "yhat"]].apply(
        compute_metrics
    )


@pytest.fixture(scope="module")
def all_series(spark, medium_dir):
    return forecasts.forecast_all_series(spark, medium_dir).toPandas()


@pytest.fixture(scope="module")
def national(spark, medium_dir):
    return forecasts.forecast_national(spark, medium_dir).toPandas()


def test_changepoints_improve_accuracy_when_trend_changes(spark):
    series_df = create_series_df(
        spark, {"planted": {n: generate_synthetic_series(n)[0] for n in range(72)}}
    )
    metrics = collect_by_key(
        evaluation.compute_accuracy_metrics(
            evaluation.backtest(series_df, ["name"]), ["variant"]
        ),
        "variant",
    )
    assert (
        metrics["with_changepoints"].mape
        < 0.1
        < 2
        < metrics["without_changepoints"].mape
    )


def test_detected_and_configured_changepoints_give_same_forecast(
    spark, medium_dir, national
):
    detected_pdf = forecasts.forecast_with_discovered_breaks(
        spark, medium_dir
    ).toPandas()
    assert detected_pdf.breaks_discovered.all()
    frames = (detected_pdf[national.columns], national)
    pd.testing.assert_frame_equal(
        *(pdf.set_index(["metric", "ds"]).sort_index() for pdf in frames)
    )


@pytest.mark.parametrize("bend", [0.03, 0.0])
def test_forecast_uses_detected_changepoint_or_logs_fallback(spark, caplog, bend):
    rng = np.random.default_rng(0)
    n = np.arange(-72, 0)
    waiting_lists = (
        5000 * (1 + bend * np.maximum(n + 30, 0)) * rng.normal(1, 0.005, (60, 72))
    )
    rows = [
        (f"P{k}", month(month_index - 72), int(total), int(total), 0, 0)
        for (k, month_index), total in np.ndenumerate(waiting_lists)
    ]
    lines_df = create_df(
        spark,
        rows,
        f"provider_code string, period_date date, {' long, '.join(TOTAL_COLUMNS)} long",
    )
    result = (
        outlook.forecast_with_detected_changepoints(lines_df)
        .where("metric = 'waiting_list'")
        .orderBy("ds")
        .tail(1)[0]
    )
    assert result.changepoints == (
        [month(-30)] if bend else list(FORECAST_MODEL.changepoints)
    )
    assert (
        result.breaks_discovered == bool(bend) == ("no clear break" not in caplog.text)
    )
    assert result.yhat == pytest.approx(60 * 5000 * (1 + bend * 35), rel=0.01)


def test_declining_long_wait_forecast_is_floored_at_zero(spark):
    raw_lines = [
        make_raw_line(period=month(n), total=900, over_52=max(200 - 10 * n, 0))
        for n in range(24)
    ]
    forecast_pdf = (
        outlook.forecast_long_waits(process(create_raw_df(spark, raw_lines[:18])))
        .where("is_future")
        .orderBy("ds")
        .toPandas()
    )
    np.testing.assert_allclose(
        forecast_pdf.yhat,
        [int(line["over_52_weeks"]) for line in raw_lines[18:]],
        atol=0.5,
    )
    assert (forecast_pdf.yhat_lower >= 0).all()


def test_scenario_model_predictions_match_reference_curves(spark, medium_dir, tmp_path):
    predictions_df = forecasts.forecast_from_models(spark, medium_dir, tmp_path)
    assert_same_rows(
        predictions_df.drop("yhat_lower", "yhat_upper"),
        run_reference_sql(medium_dir, "scenario_curves"),
    )

    models_pdf = pd.read_parquet(get_input_path(medium_dir, "scenario_models"))
    joined_pdf = predictions_df.toPandas().merge(models_pdf, on="model_id")
    interval_margin = np.minimum(
        joined_pdf.yhat_upper - joined_pdf.yhat, joined_pdf.yhat - joined_pdf.yhat_lower
    )
    assert (interval_margin > 1.9 * joined_pdf.sigma * joined_pdf.y_scale).all()
    unusable_df = Warehouse.open(spark, tmp_path).table("unusable_models").read()
    assert (
        set(collect_by_key(unusable_df, "model_id"))
        == set(models_pdf.model_id) - set(joined_pdf.model_id)
        != set()
    )


def test_computes_accuracy_metrics(spark):
    actuals_df = create_series_df(spark, {"a": {0: 100.0, 1: 200.0}, "b": {0: 0.0}})
    predictions_df = create_series_df(
        spark, {"a": {0: 90.0, 1: 205.0, 2: 1.0}, "b": {0: 0.5}}
    ).withColumnRenamed("y", "yhat")
    metrics_df = evaluation.compute_accuracy_metrics(
        evaluation.join_actuals(predictions_df, actuals_df, ["name"]), ["name"]
    )
    assert collect_sorted_tuples(
        metrics_df, "name", "n_pairs", "mape", "rmse", "mae"
    ) == [("a", 2, 6.25, 7, 7), ("b", 1, None, 0, 0)]


def test_held_out_values_do_not_leak_into_training(spark):
    series_df = create_series_df(
        spark,
        {
            **EDGE_CASE_SERIES,
            "planted": {n: generate_synthetic_series(n)[0] for n in range(72)},
        },
    )
    perturbed_df = series_df.withColumn(
        "y", F.when(F.col("ds") > month(65), 1.0).otherwise(F.col("y"))
    )
    columns = ("name", "variant", "ds", "yhat")
    original_rows, perturbed_rows = (
        collect_sorted_tuples(evaluation.backtest(df, ["name"]), *columns)
        for df in (series_df, perturbed_df)
    )
    assert original_rows == perturbed_rows and len(original_rows) == 2 * (6 + 4)


def test_backtest_outperforms_training_mean_baseline(spark, medium_dir, tmp_path):
    backtest_pdf = forecasts.forecast_backtest(spark, medium_dir, tmp_path).toPandas()
    for _, group in backtest_pdf[backtest_pdf.variant == "with_changepoints"].groupby(
        "metric"
    ):
        assert (
            group.ape.median()
            < ((group.y - group.baseline) / group.y).abs().median() * 100
        )
    accuracy_df = Warehouse.open(spark, tmp_path).table("backtest_accuracy").read()
    assert accuracy_df.agg(F.sum("n_pairs")).first()[0] == len(backtest_pdf)


def test_tuning_selects_one_best_prior_that_outperforms_baseline(spark, medium_dir):
    trials = forecasts.forecast_prior_tuning(spark, medium_dir).toPandas()
    best_trials = (
        trials.sort_values(["mape", "prior_scale"]).groupby("provider_code").head(1)
    )
    assert (
        best_trials.is_best.all()
        and trials.is_best.sum() == len(best_trials) == len(trials) / 3
    )
    assert best_trials.mape.median() < best_trials.baseline_mape.median()

    monthly_pdf = run_reference_sql_as_pandas(medium_dir, "provider_monthly").assign(
        n=lambda pdf: pdf.month.map(lambda d: d.year * 12 + d.month)
    )
    expected = {}
    for provider, months_ago in (monthly_pdf.n.max() - monthly_pdf.n).groupby(
        monthly_pdf.provider_code
    ):
        test_counts = [
            months_ago.between(cutoff - 6, cutoff - 1).sum()
            for cutoff in (6, 12, 18)
            if (months_ago >= cutoff).sum() >= 24
        ]
        if sum(test_counts):
            expected[provider] = (np.count_nonzero(test_counts), sum(test_counts))
    assert {
        row.provider_code: (row.n_cutoffs, row.n_test)
        for row in best_trials.itertuples()
    } == expected


def test_target_months_are_consistent_with_published_forecasts(
    spark, medium_dir, all_series, national
):
    published_pdf = pd.concat([all_series[all_series.level == "provider"], national])
    rates_pdf = published_pdf.query("metric == 'rtt_rate' and is_future").sort_values(
        "ds"
    )
    yhat_paths = (
        rates_pdf.fillna({"provider_code": ""}).groupby("provider_code").yhat.agg(list)
    )
    rows = forecasts.forecast_target_month(spark, medium_dir).collect()
    assert {row.level for row in rows} == {"national", "provider"}
    for row in rows:
        assert (
            len(row.yhat_path) == 24
            and row.yhat_path[:6] == yhat_paths[row.provider_code or ""]
        )
        on_target_steps = [
            step
            for step, pct in enumerate([row.current_pct, *row.yhat_path])
            if pct >= 92
        ]
        assert (row.months_to_target, row.on_track) == (
            (on_target_steps[0], on_target_steps[0] <= 14)
            if on_target_steps
            else (None, False)
        )


def test_reconciled_forecasts_sum_to_national_and_preserve_proportions(
    spark, medium_dir, national
):
    reconciled_pdf = forecasts.forecast_reconciled(spark, medium_dir).toPandas()
    national_yhat = (
        national.query("metric == 'waiting_list' and is_future").sort_values("ds").yhat
    )
    np.testing.assert_allclose(reconciled_pdf.groupby("ds").yhat.sum(), national_yhat)
    base_shares = reconciled_pdf.base_yhat / reconciled_pdf.groupby(
        "ds"
    ).base_yhat.transform("sum")
    np.testing.assert_allclose(
        reconciled_pdf.yhat / reconciled_pdf.national_yhat, base_shares
    )


def test_reconciled_forecast_is_flat_with_one_month_of_history(spark):
    processed_df = process(
        create_raw_df(
            spark, [make_raw_line("A", total=30), make_raw_line("B", total=10)]
        )
    )
    reconciled_df = outlook.reconcile_waiting_list_forecasts(processed_df, horizon=1)
    assert collect_sorted_tuples(
        reconciled_df, "provider_code", "national_yhat", "yhat"
    ) == [("A", 40.0, 30.0), ("B", 40.0, 10.0)]
