"""Reports that need a point-in-time lookup of a provider's official name, type or region."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitline.functions.numbers import percent, rounded_percent, try_sum_columns
from waitline.operators.cleaning import (
    is_regional_total,
    process,
    with_clean_counts,
    with_period,
)
from waitline.operators.partitioning import join_lookup_table
from waitline.operators.rollups import filter_dated_lines, aggregate_monthly_totals
from waitline.schemas import COUNT_COLUMNS
from waitline.sources.scratch import stage_to_parquet
from waitline.sources.splits import small_tasks

UNKNOWN = "unknown"


def join_directory_as_of(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Left join each row to its provider's directory record valid on the first day of its month.

    Input rows must be distinct and have ``provider_code`` and ``month``. A null validity bound is
    open-ended. Overlapping records are resolved by latest ``valid_from``, then greatest
    ``record_id``; ``match_count`` is the number of matching records.

    Records that cover the same months are deduplicated before the join, so the fan-out per provider
    is bounded by the number of distinct month ranges, however many duplicates it has.
    """
    # Rounding both bounds up to a month boundary does not affect matches, as `month` is always a month start.
    validity_ranges = directory.groupBy(
        F.col("provider_code").alias("listed_code"),
        F.expr("last_day(valid_from - 1) AS after_day"),
        F.expr("last_day(valid_to - 1) AS until_day"),
    ).agg(
        F.count("*").alias("records"),
        F.max(
            F.struct(
                "valid_from",
                "record_id",
                "provider_name",
                "provider_type",
                "region_code",
            )
        ).alias("record"),
    )
    join_condition = F.expr(
        "provider_code = listed_code AND nvl(month > after_day, true) AND nvl(month <= until_day, true)"
    )
    return (
        df.join(validity_ranges, join_condition, "left")
        .groupBy(*df.columns)
        .agg(F.max("record").alias("record"), F.sum("records").alias("records"))
        .selectExpr(
            *df.columns,
            "record.record_id",
            "record.provider_name AS directory_name",
            "record.provider_type",
            "record.region_code",
            "nvl(records, 0) AS match_count",
        )
    )


def enrich_with_directory(processed: DataFrame, directory: DataFrame) -> DataFrame:
    """Return each provider's monthly waiting total with the directory record valid in that month."""
    totals = aggregate_monthly_totals(processed, "provider_code").select(
        "provider_code", "month", "total_waiting"
    )
    return join_directory_as_of(totals, directory)


def reconcile_regional_totals(raw: DataFrame, directory: DataFrame) -> DataFrame:
    """Compare each region's reported monthly total with the sum over its providers."""
    reported_totals = (
        filter_dated_lines(
            with_clean_counts(with_period(raw.filter(is_regional_total())))
        )
        .groupBy(F.col("provider_code").alias("region_code"), "month")
        .agg(F.try_sum("total_waiting").alias("reported_waiting"))
    )
    member_totals = (
        enrich_with_directory(process(raw), directory)
        .filter("region_code IS NOT NULL")
        .groupBy("region_code", "month")
        .agg(
            F.try_sum("total_waiting").alias("member_waiting"),
            F.count("*").alias("member_count"),
        )
    )
    return (
        reported_totals.join(member_totals, ["region_code", "month"], "full")
        .fillna({"member_count": 0})
        .withColumn("difference", F.try_subtract("reported_waiting", "member_waiting"))
        .withColumn("difference_pct", percent("difference", "member_waiting"))
    )


def build_regional_cube(
    processed: DataFrame, directory: DataFrame, specialty_codes: DataFrame
) -> DataFrame:
    """Aggregate monthly performance by region and specialty group, with both subtotals and the grand total.

    Per-provider subtotals across groups are computed first. Each provider then has one row per cube
    cell, so a row count gives the provider count without a distinct aggregate. This intermediate result
    has about half as many rows as the input, so the cube is computed eagerly, in small tasks.
    """
    specialty_groups = specialty_codes.select("specialty_code", "specialty_group")
    provider_month_keys = ["provider_code", "month"]
    group_keys = [*provider_month_keys, "specialty_group"]
    provider_totals = (
        join_lookup_table(
            filter_dated_lines(processed),
            specialty_groups,
            "specialty_code",
            scatter_by=["row_id"],
        )
        .fillna({"specialty_group": UNKNOWN})
        .groupingSets([group_keys, provider_month_keys], *group_keys)
        .agg(*try_sum_columns(*COUNT_COLUMNS))
    )
    national_keys = ["month", "specialty_group"]
    regional_keys = [*national_keys, "region_code"]
    cube = (
        join_directory_as_of(provider_totals, directory)
        .fillna({"region_code": UNKNOWN})
        .groupingSets([regional_keys, national_keys], *regional_keys)
        .agg(F.count("*").alias("provider_count"), *try_sum_columns(*COUNT_COLUMNS))
    )
    is_all_regions = F.col("region_code").isNull()
    is_all_groups = F.col("specialty_group").isNull()
    level = (
        F.when(is_all_regions & is_all_groups, "national")
        .when(is_all_groups, "region")
        .when(is_all_regions, "group")
        .otherwise("region_group")
    )
    within_18_weeks = F.try_subtract("total_waiting", "over_18_weeks")
    report = cube.select(
        "month",
        level.alias("level"),
        "region_code",
        "specialty_group",
        "provider_count",
        *COUNT_COLUMNS,
        rounded_percent(within_18_weeks, "total_waiting").alias("pct_within_18wk"),
    )
    with small_tasks(report):
        return stage_to_parquet(report)
