"""Provider improvement rates and projected time to reach the standard."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from waitline.functions.months import calendar_month_window, month_index
from waitline.functions.numbers import EPSILON, snap_to_zero
from waitline.operators.rollups import max_subquery
from waitline.settings import STANDARD, Standard
from waitline.sources.scratch import materialize

# Sentinel value of months_to_92pct for providers that are not improving.
NOT_IMPROVING_SENTINEL = 999.0


def compute_improvement_rates(processed: DataFrame) -> DataFrame:
    """Return the unweighted mean rate, its delta and a three-period moving average of deltas per provider and period.

    Deltas are between reported periods, not calendar months. Rates are summed as whole hundredths, which
    is exact in any order. This matters because the sign of a tiny delta determines whether a provider is improving.
    """
    provider_window = _provider_window()
    delta = F.col("mean_step")
    rolling_delta_sum = (
        F.lag(delta, 2).over(provider_window)
        + F.lag(delta).over(provider_window)
        + delta
    )
    return (
        processed.filter("provider_code IS NOT NULL AND period_date IS NOT NULL")
        .groupBy("provider_code", "period_date")
        .agg(
            snap_to_zero(F.expr("avg(rint(pct_within_18wk * 100)) / 100")).alias(
                "mean_pct"
            )
        )
        .withColumn(
            "mean_step",
            snap_to_zero(F.col("mean_pct") - F.lag("mean_pct").over(provider_window)),
        )
        .withColumn("improvement_rate", snap_to_zero(rolling_delta_sum / 3))
    )


def project_recovery_trajectory(
    processed: DataFrame, standard: Standard = STANDARD
) -> DataFrame:
    """Return each provider's gap to target in its latest period and the projected months to close it."""
    return (
        _compute_projections(processed, standard)
        .withColumn("next_period", F.lead("period_date").over(_provider_window()))
        .filter("next_period IS NULL")
        .selectExpr(
            "provider_code",
            "period_date",
            "mean_pct AS pct_within_18wk",
            "improvement_rate",
            "gap_to_target",
            "months_to_92pct",
            "on_track AS on_track_by_mar_2025",
        )
    )


def backtest_trajectory(
    processed: DataFrame, standard: Standard = STANDARD
) -> DataFrame:
    """Backtest :func:`project_recovery_trajectory` for each past period, adding the ``outcome`` by its deadline.

    Periods whose deadline is after the latest month in the dataset cannot be evaluated yet and are excluded.
    """
    follow_up_window = calendar_month_window(
        "provider_code", month="period_date"
    ).rangeBetween(1, standard.deadline_months)
    meets_target = F.col("mean_pct") >= standard.target_pct - EPSILON
    month = month_index("period_date")
    met_by_deadline = F.col("months_taken").isNotNull()
    outcome = (
        F.when(meets_target, "already_met")
        .when(F.col("periods_observed") == 0, "unobserved")
        .when(
            F.col("on_track"),
            F.when(met_by_deadline, "met_as_predicted").otherwise("false_hope"),
        )
        .otherwise(
            F.when(met_by_deadline, "met_unexpectedly").otherwise("missed_as_predicted")
        )
    )
    with_actuals = materialize(
        _compute_projections(processed, standard).select(
            "provider_code",
            "period_date",
            "mean_pct",
            "months_to_92pct",
            "on_track",
            F.count("*").over(follow_up_window).cast("int").alias("periods_observed"),
            (F.min(F.when(meets_target, month)).over(follow_up_window) - month).alias(
                "months_taken"
            ),
        )
    )
    deadline_reached = month + standard.deadline_months <= max_subquery(
        with_actuals, month
    )
    return with_actuals.filter(deadline_reached).withColumn("outcome", outcome)


def _compute_projections(processed: DataFrame, standard: Standard) -> DataFrame:
    """Extend :func:`compute_improvement_rates` with each period's gap to target, months to target and on-track flag."""
    shortfall = standard.target_pct - F.col("mean_pct")
    months_to_target = F.rint(
        F.round(F.col("gap_to_target") / F.col("improvement_rate"), 6)
    )
    return (
        compute_improvement_rates(processed)
        .withColumn(
            "gap_to_target", F.when(shortfall < EPSILON, 0.0).otherwise(shortfall)
        )
        .withColumn(
            "months_to_92pct",
            F.when(F.col("improvement_rate") > 0, months_to_target).otherwise(
                NOT_IMPROVING_SENTINEL
            ),
        )
        .withColumn("on_track", F.col("months_to_92pct") <= standard.deadline_months)
    )


def _provider_window() -> WindowSpec:
    return Window.partitionBy("provider_code").orderBy("period_date")
