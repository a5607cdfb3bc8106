"""Long-wait analysis by specialty."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitline.functions.months import calendar_month_window, lag_months
from waitline.functions.numbers import percent
from waitline.operators.partitioning import broadcast_if_small
from waitline.operators.rollups import aggregate_monthly_totals
from waitline.schemas import COUNT_COLUMNS, SERVICE_KEYS
from waitline.sources.scratch import materialize


def compute_specialty_trend(processed: DataFrame) -> DataFrame:
    """Rank specialties by share of waits over 18 weeks per month and stage, and add the previous month's rank."""
    keys = ("rtt_part", "specialty_code")
    rank_window = Window.partitionBy("month", "rtt_part").orderBy(
        F.desc("pct_over_18wk")
    )
    return (
        aggregate_monthly_totals(
            processed.filter("rtt_part IS NOT NULL AND specialty_code IS NOT NULL"),
            *keys
        )
        .select(
            "month",
            *keys,
            *COUNT_COLUMNS,
            percent("over_18_weeks", "total_waiting").alias("pct_over_18wk")
        )
        .withColumn("worst_rank", F.rank().over(rank_window))
        .withColumn(
            "prev_month_rank", lag_months("worst_rank", 1, calendar_month_window(*keys))
        )
    )


def get_worst_specialties(processed: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` specialties with the most waits over 18 weeks per provider and month."""
    rank_window = Window.partitionBy("provider_code", "month").orderBy(
        F.desc("over_18_weeks"), "specialty_code"
    )
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    provider_long_waits = F.try_sum("over_18_weeks").over(total_window)
    return (
        aggregate_monthly_totals(
            processed.filter("specialty_code IS NOT NULL"), *SERVICE_KEYS
        )
        .filter("over_18_weeks > 0")
        .select(
            "provider_code",
            "month",
            F.row_number().over(rank_window).alias("priority"),
            "specialty_code",
            "total_waiting",
            "over_18_weeks",
            percent("over_18_weeks", "total_waiting").alias("pct_over_18wk"),
            percent("over_18_weeks", provider_long_waits).alias(
                "share_of_provider_pct"
            ),
        )
        .filter(F.col("priority") <= top_n)
    )


def compute_mix_adjusted_performance(processed: DataFrame) -> DataFrame:
    """Compare each provider's observed long waits with those expected for its specialty mix at national rates.

    A ratio above 1 means more long waits than expected. Lines with a null specialty code are
    grouped as one specialty.
    """
    service_totals = materialize(
        aggregate_monthly_totals(processed, *SERVICE_KEYS).select(
            *SERVICE_KEYS, "month", "total_waiting", "over_18_weeks"
        )
    )
    national_rates = service_totals.groupBy(
        F.col("month").alias("national_month"),
        F.col("specialty_code").alias("national_specialty"),
    ).agg(F.expr("try_sum(over_18_weeks) / try_sum(total_waiting) AS national_share"))
    expected = F.col("expected_over_18")
    join_condition = F.expr(
        "month = national_month AND specialty_code <=> national_specialty"
    )
    return (
        service_totals.join(broadcast_if_small(national_rates), join_condition)
        .groupBy("provider_code", "month")
        .agg(
            F.try_sum("total_waiting").alias("total_waiting"),
            F.try_sum("over_18_weeks").alias("observed_over_18"),
            F.expr("sum(total_waiting * national_share) AS expected_over_18"),
        )
        .withColumn(
            "observed_to_expected",
            F.when(expected > 0, F.col("observed_over_18") / expected),
        )
    )
