"""Attribute each month's change in the national 18-week rate to individual services."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitline.functions.numbers import percent, try_sum_columns
from waitline.operators.rollups import aggregate_monthly_totals
from waitline.schemas import SERVICE_KEYS
from waitline.sources.scratch import materialize

_EPSILON = 1e-15


def attribute_rate_change(processed_df: DataFrame) -> DataFrame:
    """Decompose the national rate change into three effects per month and service, in percentage points.

    A service present in both months has a ``performance_effect`` (its rate change weighted by its
    previous share of the waiting list) and a ``volume_effect`` (its change in share times its rate
    minus the previous national rate). A service that ``entered`` or ``left`` has a
    ``coverage_effect`` instead. Each month's effects sum to the national change. The previous month
    is the latest earlier month with any reported data.
    """
    count_cols = ("total_waiting", "within_18_weeks")
    services_df = materialize(
        aggregate_monthly_totals(processed_df, *SERVICE_KEYS).select(
            *SERVICE_KEYS, "month", *count_cols
        )
    )
    rate = percent("within_18_weeks", "total_waiting")
    month_window = Window.orderBy("month")
    national_df = materialize(
        services_df.groupBy("month")
        .agg(*try_sum_columns(*count_cols))
        .select(
            "month",
            F.col("total_waiting").alias("national_total"),
            F.lag("month").over(month_window).alias("previous_month"),
            F.lead("month").over(month_window).alias("next_month"),
            F.lag(rate).over(month_window).alias("old_national_rate"),
        )
    )
    # Emit each row for its own month and as the next month's baseline, so a single groupBy pairs them.
    paired_df = (
        services_df.join(F.broadcast(national_df), "month")
        .withColumns(
            {"share": F.col("total_waiting") / F.col("national_total"), "rate": rate}
        )
        .selectExpr(
            *SERVICE_KEYS,
            """stack(2, month, share, rate, NULL, NULL,
                        next_month, NULL, NULL, share, rate) AS (month, share, rate, old_share, old_rate)""",
        )
        .groupBy("month", *SERVICE_KEYS)
        .agg(*try_sum_columns("share", "rate", "old_share", "old_rate"))
    )
    presence = (
        F.when(F.isnull("old_share"), "entered")
        .when(F.isnull("share"), "left")
        .otherwise("both")
    )
    coverage_sql = """CASE WHEN old_share IS NULL THEN share * (rate - old_national_rate)
                       WHEN share IS NULL THEN old_share * (old_national_rate - old_rate) END"""
    return paired_df.join(
        F.broadcast(national_df.filter("previous_month IS NOT NULL")), "month"
    ).select(
        "month",
        "previous_month",
        *SERVICE_KEYS,
        presence.alias("presence"),
        _effect_or_zero("old_share * (rate - old_rate)").alias("performance_effect"),
        _effect_or_zero("(share - old_share) * (rate - old_national_rate)").alias(
            "volume_effect"
        ),
        _effect_or_zero(coverage_sql).alias("coverage_effect"),
    )


def _effect_or_zero(sql_expr: str) -> Column:
    """Evaluate the SQL expression, returning 0 if it is null or within floating-point tolerance of zero."""
    return F.when(F.abs(F.expr(sql_expr)) > _EPSILON, F.expr(sql_expr)).otherwise(0.0)
