"""Approximate aggregates using mergeable sketches, whose size is bounded regardless of row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitline.functions.months import calendar_month_window
from waitline.operators.rollups import filter_dated_lines


def estimate_rate_quantiles(processed: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of line-level 18-week rates per specialty and year.

    A null year marks the rollup across all years. The relative rank error is at most about ``1 / accuracy``.
    """
    group_keys = ["specialty_code", "period_year"]
    return (
        processed.filter("specialty_code IS NOT NULL AND period_date IS NOT NULL")
        .groupingSets([group_keys, ["specialty_code"]], *group_keys)
        .agg(
            F.count("*").alias("row_count"),
            F.percentile_approx("pct_within_18wk", [0.1, 0.5, 0.9], accuracy).alias(
                "rates"
            ),
        )
        .selectExpr(
            *group_keys,
            "row_count",
            "rates[0] AS p10",
            "rates[1] AS p50",
            "rates[2] AS p90",
        )
    )


def active_providers(
    processed: DataFrame, months: int = 12, sketch_bits: int = 14
) -> DataFrame:
    """Estimate rolling distinct counts of active and long-wait (over 52 weeks) providers per specialty and month.

    Theta sketches are built once per month and unioned over the trailing ``months``. Counts are
    exact up to ``2 ** sketch_bits`` providers; above that, the error is about 0.8% at the default size.
    """
    provider_hash = F.xxhash64("provider_code")
    sketch_inputs = {
        "active_providers": provider_hash,
        "long_wait_providers": F.when(F.col("over_52_weeks") > 0, provider_hash),
    }
    monthly_sketches = (
        filter_dated_lines(processed.filter("specialty_code IS NOT NULL"))
        .groupBy("specialty_code", "month")
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.theta_sketch_agg(column, sketch_bits).alias(name)
                for name, column in sketch_inputs.items()
            ),
        )
    )
    trailing_window = calendar_month_window("specialty_code").rangeBetween(
        1 - months, 0
    )
    return monthly_sketches.select(
        "specialty_code",
        "month",
        F.sum("row_count").over(trailing_window).alias("row_count"),
        *(
            F.theta_sketch_estimate(
                F.theta_union_agg(name, sketch_bits).over(trailing_window)
            ).alias(name)
            for name in sketch_inputs
        ),
    )
