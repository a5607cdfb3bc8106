"""Tables for the executive summary, the heatmap and the risk matrix.

All of them are built from the output of :func:`waitline.operators.rollups.provider_monthly`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitline.functions.labels import UNSCORED, size_band
from waitline.functions.numbers import percent, try_sum_columns
from waitline.operators.rollups import filter_latest_month
from waitline.settings import STANDARD, Standard
from waitline.sources.scratch import materialize


def compute_headline_figures(
    monthly: DataFrame, standard: Standard = STANDARD
) -> DataFrame:
    """Return one summary row with the provider count, the peak waiting list and latest-month performance.

    Performance covers the best and worst providers and how many are below the standard. Ties are
    broken by earliest month and lowest provider code. Providers with a null rate cannot be best
    or worst. Empty input produces no row.
    """
    monthly = materialize(
        monthly.select("provider_code", "month", "total_waiting", "pct_within_18wk")
    )
    rate_filter = "FILTER (WHERE pct_within_18wk IS NOT NULL)"
    monthly_stats = monthly.groupBy("month").agg(
        F.try_sum("total_waiting").alias("waiting"),
        F.count("*").alias("reporting"),
        F.count_if(F.col("pct_within_18wk") < standard.target_pct).alias("below"),
        F.expr(
            f"min(struct(-pct_within_18wk, provider_code, pct_within_18wk)) {rate_filter} AS best"
        ),
        F.expr(f"min(struct(pct_within_18wk, provider_code)) {rate_filter} AS worst"),
    )
    peak_and_latest = monthly_stats.agg(
        F.expr("min(struct(-waiting, month, waiting)) AS peak"),
        F.expr("max(struct(month, reporting, below, best, worst)) AS latest"),
    )
    return (
        peak_and_latest.filter("latest IS NOT NULL")
        .withColumn(
            "providers_analysed",
            monthly.agg(F.count_distinct("provider_code")).scalar(),
        )
        .selectExpr(
            "providers_analysed",
            "peak.month AS peak_month",
            "peak.waiting AS peak_waiting",
            "latest.month AS latest_month",
            "latest.reporting AS providers_reporting",
            "latest.below AS providers_below_target",
            "latest.below * 100D / latest.reporting AS share_below_target_pct",
            "latest.best.provider_code AS best_provider",
            "latest.best.pct_within_18wk AS best_pct",
            "latest.worst.provider_code AS worst_provider",
            "latest.worst.pct_within_18wk AS worst_pct",
        )
    )


def build_provider_heatmap(monthly: DataFrame) -> DataFrame:
    """Pivot to one row per provider and year, with twelve monthly rates and the volume-weighted yearly rate."""
    rate_by_month = (
        F.expr(
            f"max(if(month(month) = {month_number}, pct_within_18wk, NULL)) AS m{month_number:02d}"
        )
        for month_number in range(1, 13)
    )
    return monthly.groupBy("provider_code", F.year("month").alias("period_year")).agg(
        *rate_by_month,
        F.count("pct_within_18wk").cast("int").alias("months_reported"),
        percent(F.try_sum("within_18_weeks"), F.try_sum("total_waiting")).alias(
            "year_pct"
        ),
    )


def build_risk_matrix(monthly: DataFrame, scores: DataFrame) -> DataFrame:
    """Aggregate the latest month's providers and waits by risk band, size band and status (at most 36 rows)."""
    return (
        filter_latest_month(monthly)
        .join(
            scores.select("provider_code", "composite_risk_score", "risk_band"),
            "provider_code",
            "left",
        )
        .groupBy(
            F.coalesce("risk_band", F.lit(UNSCORED)).alias("risk_band"),
            size_band("total_waiting").alias("trust_size_band"),
            "performance_status",
        )
        .agg(
            F.count("*").alias("provider_count"),
            *try_sum_columns("total_waiting", "over_52_weeks"),
            F.avg("composite_risk_score").alias("mean_risk_score"),
        )
        .withColumn(
            "share_of_waiting_pct",
            percent(
                "total_waiting", F.try_sum("total_waiting").over(Window.partitionBy())
            ),
        )
    )
