"""Monthly aggregates of the processed lines.

Most reports build on these. Partial aggregation before the shuffle avoids skew, even if one provider
accounts for a third of all lines, and per-provider windows are bounded by the number of months.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitline.functions.labels import performance_status
from waitline.functions.numbers import rounded_percent, try_sum_columns
from waitline.schemas import TOTAL_COLUMNS
from waitline.settings import STANDARD, Standard
from waitline.sources.scratch import materialize


def filter_dated_lines(lines: DataFrame) -> DataFrame:
    """Drop lines with a null ``period_date`` and add ``month``, the date truncated to the month."""
    return lines.filter("period_date IS NOT NULL").withColumn(
        "month", F.trunc("period_date", "month")
    )


def aggregate_monthly_totals(processed: DataFrame, *keys: str) -> DataFrame:
    """Return the row count and the sums of the four count columns per key and reported month."""
    return (
        filter_dated_lines(processed)
        .groupBy(*keys, "month")
        .agg(F.count("*").alias("row_count"), *try_sum_columns(*TOTAL_COLUMNS))
    )


def add_performance_metrics(
    totals: DataFrame, standard: Standard = STANDARD
) -> DataFrame:
    """Add volume-weighted rates and ``performance_status`` to aggregated counts."""
    return totals.withColumns(
        {
            "pct_within_18wk": rounded_percent("within_18_weeks", "total_waiting"),
            "pct_over_52wk": rounded_percent("over_52_weeks", "total_waiting"),
        }
    ).withColumn("performance_status", performance_status("pct_within_18wk", standard))


def provider_monthly(processed: DataFrame, standard: Standard = STANDARD) -> DataFrame:
    """Return totals and performance metrics per provider and reported month."""
    return add_performance_metrics(
        aggregate_monthly_totals(processed, "provider_code"), standard
    )


def max_subquery(df: DataFrame, column: Column | str = "month") -> Column:
    """Return the global maximum of a column as a scalar subquery."""
    return df.agg(F.max(column)).scalar()


def filter_latest_month(monthly: DataFrame) -> DataFrame:
    """Filter to the latest month in the dataset. Keys with no data for that month are excluded."""
    monthly = materialize(monthly)
    return monthly.filter(F.col("month") == max_subquery(monthly))
