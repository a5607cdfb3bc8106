"""Risk scores from 0 to 100, combining the gap to the standard with the percentile ranks of
waiting list size, waits over 52 weeks and backlog growth."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitline.functions.labels import UNSCORED, risk_band
from waitline.functions.numbers import clip, growth_percent, percent, round_half_even
from waitline.operators import extra_columns
from waitline.operators.cleaning import with_measures
from waitline.operators.ranking import add_approx_percentiles, add_percentiles
from waitline.operators.rollups import (
    max_subquery,
    aggregate_monthly_totals,
    add_performance_metrics,
)
from waitline.operators.snapshot import prefilter_snapshot_lines, latest_snapshot
from waitline.operators.trajectory import project_recovery_trajectory
from waitline.schemas import SERVICE_KEYS
from waitline.settings import RISK_MODEL, RiskModel
from waitline.sources.scratch import materialize
from waitline.sources.splits import small_tasks

SCORE_INPUT_COLUMNS = ("total_waiting", "over_52_weeks", "pct_within_18wk")
SCORE_COLUMNS = (
    "score_rtt",
    "score_backlog",
    "score_52wk",
    "score_growth",
    "composite_risk_score",
    "risk_band",
)


def score_snapshot(snapshot: DataFrame, model: RiskModel = RISK_MODEL) -> DataFrame:
    """Add risk scores to a per-provider snapshot of :data:`SCORE_INPUT_COLUMNS` and ``backlog_mom_pct``.

    The composite score and risk band are null for providers with null growth.
    """
    with small_tasks(snapshot):
        ranked = add_percentiles(
            materialize(snapshot),
            ["provider_code"],
            _get_percentile_measures("backlog_mom_pct"),
        )
    return _add_scores(ranked, model)


def compute_risk_scores(
    processed: DataFrame, model: RiskModel = RISK_MODEL
) -> DataFrame:
    """Score every provider in the data using its last non-null metrics."""
    scored = score_snapshot(latest_snapshot(processed, SCORE_INPUT_COLUMNS), model)
    return scored.select("provider_code", *SCORE_COLUMNS)


def score_cells(cells: DataFrame, model: RiskModel = RISK_MODEL) -> DataFrame:
    """Return each provider's last non-null metrics and scores from counts per period, specialty and stage."""
    cell_metrics = with_measures(cells, model.standard)
    snapshot_columns = ["period_date", *SCORE_INPUT_COLUMNS]
    return score_snapshot(
        latest_snapshot(
            prefilter_snapshot_lines(cell_metrics, snapshot_columns), snapshot_columns
        ),
        model,
    )


def build_risk_table(processed: DataFrame, model: RiskModel = RISK_MODEL) -> DataFrame:
    """Return one row per provider with its last non-null values, risk scores and months to target."""
    excluded_columns = {
        "row_id",
        "record_no",
        "provider_code",
        *extra_columns.get_extra_column_names(processed.schema).values(),
    }
    snapshot_columns = [
        name for name in processed.columns if name not in excluded_columns
    ]
    trajectory = project_recovery_trajectory(processed, model.standard).select(
        "provider_code", "months_to_92pct", "on_track_by_mar_2025"
    )
    scored = score_snapshot(
        latest_snapshot(
            prefilter_snapshot_lines(processed, snapshot_columns), snapshot_columns
        ),
        model,
    )
    return scored.join(trajectory, "provider_code", "left")


def compute_monthly_metrics(
    monthly: DataFrame,
    keys: Sequence[str] = ("provider_code",),
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return the monthly scoring inputs: totals and ``growth_pct`` since the previous reported month.

    Columns listed in ``carried`` are passed through unchanged.
    """
    previous_total = F.lag("total_waiting").over(
        Window.partitionBy(*keys).orderBy("month")
    )
    growth = growth_percent("total_waiting", previous_total).alias("growth_pct")
    return monthly.select(*keys, "month", *SCORE_INPUT_COLUMNS, growth, *carried)


def score_months(metrics: DataFrame, model: RiskModel = RISK_MODEL) -> DataFrame:
    """Add risk scores to the output of :func:`compute_monthly_metrics`, ranking providers within each month."""
    with small_tasks(metrics):
        ranked = add_percentiles(
            materialize(metrics),
            ["provider_code"],
            _get_percentile_measures("growth_pct"),
            ["month"],
        )
    return _add_scores(ranked, model)


def risk_history(monthly: DataFrame, model: RiskModel = RISK_MODEL) -> DataFrame:
    """Score every provider in every month using provider-level totals, with no look-ahead."""
    return score_months(compute_monthly_metrics(monthly), model)


def estimate_service_risk(
    processed: DataFrame, model: RiskModel = RISK_MODEL
) -> DataFrame:
    """Score every service in every month using approximate percentiles from quantile sketches."""
    totals = aggregate_monthly_totals(
        processed.filter("specialty_code IS NOT NULL"), *SERVICE_KEYS
    )
    metrics = materialize(
        compute_monthly_metrics(add_performance_metrics(totals), SERVICE_KEYS)
    )
    return _add_scores(
        add_approx_percentiles(
            metrics, _get_percentile_measures("growth_pct"), ["month"]
        ),
        model,
    )


def count_band_transitions(history: DataFrame) -> DataFrame:
    """Count risk band transitions between consecutive calendar months.

    A provider that did not report is ``ABSENT``. Each reported month emits an incoming transition and,
    if the next month is missing, an outgoing one. This avoids a cross join of providers and months.
    """
    provider_window = Window.partitionBy("provider_code").orderBy("month")
    absent = F.lit("ABSENT")
    band = F.coalesce("risk_band", F.lit(UNSCORED))
    next_month = F.add_months("month", 1)
    has_previous_month = F.lag("month").over(provider_window) == F.add_months(
        "month", -1
    )
    states = history.select(
        "month",
        band.alias("band"),
        F.when(has_previous_month, F.lag(band).over(provider_window))
        .otherwise(absent)
        .alias("band_before"),
        F.lead("month")
        .over(provider_window)
        .eqNullSafe(next_month)
        .alias("reports_again"),
    )
    incoming = (F.col("month"), F.col("band_before"), F.col("band"))
    outgoing = (F.when(~F.col("reports_again"), next_month), F.col("band"), absent)
    transitions = states.select(
        F.stack(F.lit(2), *incoming, *outgoing).alias("month", "from_band", "to_band")
    )
    first_month = history.agg(F.min("month")).scalar()
    from_band_window = Window.partitionBy("month", "from_band")
    return (
        transitions.filter(
            (F.col("month") > first_month) & (F.col("month") <= max_subquery(history))
        )
        .groupBy("month", "from_band", "to_band")
        .agg(F.count("*").alias("provider_count"))
        .withColumn(
            "share_of_from_pct",
            percent("provider_count", F.sum("provider_count").over(from_band_window)),
        )
    )


def diff_scores(old_history: DataFrame, new_history: DataFrame) -> DataFrame:
    """Return the provider-months that were added, removed or rescored between two risk histories."""

    def select_scores(history: DataFrame, side: str) -> DataFrame:
        return history.selectExpr(
            "provider_code",
            "month",
            f"true AS is_{side}",
            f"composite_risk_score AS {side}_score",
            f"risk_band AS {side}_band",
        )

    change_type = (
        F.when(F.col("is_old").isNull(), "added")
        .when(F.col("is_new").isNull(), "removed")
        .when(~F.col("old_score").eqNullSafe(F.col("new_score")), "changed")
    )
    return (
        select_scores(old_history, "old")
        .join(select_scores(new_history, "new"), ["provider_code", "month"], "full")
        .withColumn("change_type", change_type)
        .filter("change_type IS NOT NULL")
        .select(
            "provider_code",
            "month",
            "change_type",
            "old_score",
            "new_score",
            "old_band",
            "new_band",
        )
    )


def _get_percentile_measures(growth_column: str) -> dict[str, Column]:
    """Return the measures scored by percentile rank. Negative growth is clipped to zero."""
    return {
        "backlog_percentile": F.col("total_waiting"),
        "long_wait_percentile": F.col("over_52_weeks"),
        "growth_percentile": clip(growth_column, 0.0),
    }


def _add_scores(ranked: DataFrame, model: RiskModel) -> DataFrame:
    target = model.standard.target_pct
    gap_points = (target - F.col("pct_within_18wk")) / target * model.performance_points
    component_scores = {
        "score_rtt": clip(gap_points, 0.0, model.performance_points),
        "score_backlog": round_half_even(
            F.col("backlog_percentile") * model.backlog_points
        ),
        "score_52wk": round_half_even(
            F.col("long_wait_percentile") * model.long_wait_points
        ),
        "score_growth": round_half_even(
            F.col("growth_percentile") * model.growth_points
        ),
    }
    composite = clip(round_half_even(F.expr(" + ".join(component_scores))), 0.0, 100.0)
    return (
        ranked.withColumns(component_scores)
        .withColumn("composite_risk_score", composite)
        .withColumn("risk_band", risk_band("composite_risk_score", model))
        .drop("backlog_percentile", "long_wait_percentile", "growth_percentile")
    )
