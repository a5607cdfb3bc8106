"""Seasonality, anomaly and changepoint detection for waiting lists.

Every window partition here has at most one row per month, so its size is bounded by the number of months.
``monthly`` is the output of :func:`waitline.operators.rollups.provider_monthly`.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from waitline.functions.months import (
    calendar_month_window,
    is_winter,
    month_index,
    lag_months,
)
from waitline.functions.numbers import EPSILON, approx_median, growth_percent
from waitline.operators.rollups import aggregate_monthly_totals
from waitline.schemas import SERVICE_KEYS
from waitline.sources.scratch import materialize

# The median absolute deviation of a normal distribution, in standard deviations.
MAD_IN_SIGMAS = 0.6745


def compute_seasonal_profile(monthly: DataFrame) -> DataFrame:
    """Compute the seasonal index per provider and month of the year.

    The index is the mean ratio of the waiting list to its centred 12-month moving average. A month
    is included only if the six calendar months on each side were also reported.
    """
    centred_window = calendar_month_window("provider_code").rangeBetween(-6, 6)
    total = F.col("total_waiting").cast("double")
    endpoint_sum = F.first(total).over(centred_window) + F.last(total).over(
        centred_window
    )
    moving_avg = (F.sum(total).over(centred_window) - endpoint_sum / 2) / 12
    return (
        monthly.withColumn(
            "ratio",
            F.when(F.count(total).over(centred_window) == 13, total / moving_avg),
        )
        .filter("ratio IS NOT NULL")
        .groupBy("provider_code", F.month("month").alias("month_of_year"))
        .agg(
            F.count("*").cast("int").alias("n_years"),
            F.avg("ratio").alias("seasonal_index"),
            F.bool_or(is_winter("month")).alias("is_winter"),
        )
    )


def detect_backlog_anomalies(
    processed: DataFrame, threshold: float = 3.5, min_changes: int = 12
) -> DataFrame:
    """Detect month-over-month waiting list changes that are outliers for their service.

    Uses a robust z-score based on the median and the median absolute deviation (MAD), which the
    outliers themselves do not inflate.
    """
    by_service = Window.partitionBy(*SERVICE_KEYS)
    ordered_window = by_service.orderBy("month")
    has_prev_month = F.lag("month").over(ordered_window) == F.add_months("month", -1)
    growth = growth_percent(
        "total_waiting", F.lag("total_waiting").over(ordered_window)
    )
    deviation = F.col("growth_pct") - F.col("median_growth")
    return (
        aggregate_monthly_totals(
            processed.filter("specialty_code IS NOT NULL"), *SERVICE_KEYS
        )
        .select(
            *SERVICE_KEYS,
            F.col("month").alias("ds"),
            F.when(has_prev_month, growth).alias("growth_pct"),
        )
        .filter("growth_pct IS NOT NULL")
        .withColumns(
            {
                "changes": F.count("*").over(by_service),
                "median_growth": F.median("growth_pct").over(by_service),
            }
        )
        .withColumn("mad", F.median(F.abs(deviation)).over(by_service))
        .withColumn("robust_z", F.try_divide(MAD_IN_SIGMAS * deviation, "mad"))
        .filter(
            f"changes >= {min_changes} AND mad >= {EPSILON} AND abs(robust_z) > {threshold}"
        )
        .drop("changes")
    )


def detect_trend_breaks(
    monthly: DataFrame, min_months: int = 24, min_segment_months: int = 6
) -> DataFrame:
    """Find each provider's best breakpoint for a continuous two-segment linear regression of its waiting list.

    A breakpoint at month c adds the hinge term ``max(x - c, 0)`` to the linear model. The reduction
    in error follows from the linear residuals and five sums over the later months, so one running
    window evaluates all candidates without refitting. A candidate needs at least
    ``min_segment_months`` reported months on each side.
    """
    by_provider = Window.partitionBy("provider_code")
    later_rows = by_provider.orderBy(F.desc("month")).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def rmse_sql(sse_col: str) -> str:
        return f"if(sqrt({sse_col} / n_months) < largest * 1e-6, 0, sqrt({sse_col} / n_months))"

    candidates = (
        _fit_linear_trends(monthly, min_months)
        .withColumns(
            _sum_over_window(
                later_rows,
                n_later="1",
                x_later="x",
                xx_later="x * x",
                r_later="r",
                xr_later="x * r",
            )
        )
        .filter(
            f"n_later >= {min_segment_months} AND n_months - n_later > {min_segment_months}"
        )
        .selectExpr(
            "*",
            "x_later - x * n_later AS hinge_sum",
            "xx_later - x * x_later AS hinge_x",
            "xr_later - x * r_later AS hinge_r",
        )
        .withColumn(
            "bend",
            F.expr(
                "hinge_r / (hinge_x - x * hinge_sum - pow(hinge_sum, 2) / n_months - pow(hinge_x, 2) / xx)"
            ),
        )
        .withColumn("bent_error", F.expr("greatest(line_error - bend * hinge_r, 0)"))
    )
    return (
        candidates.withColumn(
            "place", F.row_number().over(by_provider.orderBy("bent_error", "month"))
        )
        .filter("place = 1")
        .selectExpr(
            "provider_code",
            "n_months",
            "month AS break_month",
            "slope - bend * hinge_x / xx AS slope_before",
            "slope - bend * hinge_x / xx + bend AS slope_after",
            f"{rmse_sql('bent_error')} AS bent_rmse",
            f"{rmse_sql('line_error')} AS line_rmse",
        )
    )


def detect_shared_breaks(
    monthly: DataFrame,
    span: int = 3,
    min_agreement_pct: float = 65.0,
    min_z: float = 3.0,
    min_change_pct: float = 0.4,
) -> DataFrame:
    """Detect candidate changepoints: months in which most providers' growth changes in the same direction.

    A provider's growth change (``bend``) is its mean seasonally adjusted growth over the ``span``
    months after, minus that over the ``span`` months before. Providers are weighted equally, so a
    single large provider cannot cause a changepoint. A month qualifies if enough providers agree on
    the direction, a sign test is significant, and the median change is both at least
    ``min_change_pct`` in magnitude and a local extremum in that direction.
    """
    month_window = calendar_month_window("provider_code")
    pre_window = month_window.rangeBetween(1 - span, 0)
    post_window = month_window.rangeBetween(1, span)
    is_complete = (
        F.count("*").over(month_window.rangeBetween(1 - span, span)) == 2 * span
    )
    growth_change = F.when(
        is_complete,
        F.avg("growth").over(post_window) - F.avg("growth").over(pre_window),
    )
    changes = (
        _compute_deseasonalised_growth(monthly)
        .withColumn("bend", growth_change)
        .filter("bend IS NOT NULL")
    )
    month_stats = (
        changes.groupBy("month")
        .agg(
            F.count("*").alias("providers_assessed"),
            F.count_if(F.col("bend") > EPSILON).alias("up"),
            F.count_if(F.col("bend") < -EPSILON).alias("down"),
            approx_median("bend").alias("typical"),
        )
        .selectExpr(
            "*",
            "greatest(up, down) * 100D / providers_assessed AS agreement_pct",
            "abs(up - down) / sqrt(providers_assessed) AS sign_test_z",
        )
    )
    # Only one row per calendar month remains, so an unpartitioned window is safe.
    peak_window = calendar_month_window().rangeBetween(1 - span, span - 1)
    peak = F.when(F.expr("up > down"), F.max("typical").over(peak_window)).otherwise(
        F.min("typical").over(peak_window)
    )
    return (
        month_stats.withColumn("is_peak", F.col("typical") == peak)
        .filter(
            f"is_peak AND agreement_pct >= {min_agreement_pct} AND sign_test_z >= {min_z}"
        )
        .filter(F.abs("typical") * 100 >= min_change_pct)
        .selectExpr(
            "month AS break_month",
            "if(up > down, 'up', 'down') AS direction",
            "typical * 100 AS median_growth_change_pct",
            "providers_assessed",
            "greatest(up, down) AS providers_agreeing",
            "agreement_pct",
            "sign_test_z",
        )
    )


def _fit_linear_trends(monthly: DataFrame, min_months: int) -> DataFrame:
    """Fit a least-squares line per provider, adding ``slope``, ``line_error``, centred time ``x`` and residual ``r``."""
    by_provider = Window.partitionBy("provider_code")
    month_idx = month_index("month")
    return (
        monthly.select(
            "provider_code",
            "month",
            F.count("*").over(by_provider).alias("n_months"),
            F.max("total_waiting").over(by_provider).alias("largest"),
            (month_idx - F.avg(month_idx).over(by_provider)).alias("x"),
            (F.col("total_waiting") - F.avg("total_waiting").over(by_provider)).alias(
                "y"
            ),
        )
        .filter(F.col("n_months") >= min_months)
        .withColumns(_sum_over_window(by_provider, xx="x * x", xy="x * y"))
        .selectExpr("*", "xy / xx AS slope", "y - xy / xx * x AS r")
        .withColumns(_sum_over_window(by_provider, line_error="r * r"))
    )


def _sum_over_window(window: WindowSpec, **exprs: str) -> dict[str, Column]:
    return {name: F.sum(F.expr(expr)).over(window) for name, expr in exprs.items()}


def _compute_deseasonalised_growth(monthly: DataFrame) -> DataFrame:
    """Compute each provider's monthly log ``growth`` with the seasonal component removed.

    The seasonal component is the median across providers, then across years. Per-provider estimates
    are unreliable: with so few and such noisy years, the disrupted ones bias them all in the same
    direction. The component is re-estimated after detrending with a centred two-year rolling median,
    so that a lasting change in growth rate is not mistaken for seasonality.
    """
    prev_total = lag_months("total_waiting", 1, calendar_month_window("provider_code"))
    growth = materialize(
        monthly.select(
            "provider_code",
            "month",
            F.month("month").alias("month_of_year"),
            F.log(F.col("total_waiting") / prev_total).alias("growth"),
        ).filter("growth IS NOT NULL")
    )
    initial_seasonality = F.median("typical").over(Window.partitionBy("month_of_year"))
    trend = F.percentile("beyond_guess", 0.5).over(
        calendar_month_window().rangeBetween(-12, 12)
    )
    seasonality = (
        growth.groupBy("month", "month_of_year")
        .agg(approx_median("growth").alias("typical"))
        .withColumn("beyond_guess", F.col("typical") - initial_seasonality)
        .withColumn("beyond_pace", F.col("typical") - trend)
        .groupBy("month_of_year")
        .agg(F.median("beyond_pace").alias("usual"))
    )
    return growth.join(F.broadcast(seasonality), "month_of_year").selectExpr(
        "provider_code", "month", "growth - usual AS growth"
    )
