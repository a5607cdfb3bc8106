"""Data quality checks on the submitted data, and reconciliation of the cleaning step."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitline.functions.counts import (
    MAX_SUPPRESSED_COUNT,
    SUPPRESSION_MARKER,
    is_suppressed,
    parse_count,
)
from waitline.functions.months import parse_file_month
from waitline.functions.numbers import rounded_percent, try_sum_columns
from waitline.functions.text import normalize_for_matching
from waitline.operators.cleaning import (
    period_status,
    process,
    add_drop_reason,
    with_period,
)
from waitline.operators.partitioning import broadcast_if_small
from waitline.operators.rollups import filter_dated_lines
from waitline.operators.snapshot import get_arrival_order
from waitline.schemas import CELL_KEYS, COUNT_COLUMNS, TOTAL_COLUMNS
from waitline.settings import STANDARD, Standard

DROP_REASONS = ("unreadable_period", "no_provider", "regional_total", "no_waiting")


def profile_period_values(raw: DataFrame) -> DataFrame:
    """Return each distinct period string with its parsed date, status and row count."""
    period_counts = with_period(
        raw.groupBy("period").agg(F.count("*").alias("row_count"))
    )
    return period_counts.withColumn("status", period_status()).select(
        "period", "period_date", "period_year", "period_month", "status", "row_count"
    )


def reconcile_load(raw: DataFrame) -> DataFrame:
    """Reconcile row counts per source file: dropped rows by reason, and kept rows including undated and late ones.

    A row is late if its period is earlier than the month in the file name. ``late_rows`` is null
    for files whose name contains no month.
    """

    def count_rows_where(condition: str) -> Column:
        return F.expr(f"sum(if({condition}, lines, 0))")

    late_count = count_rows_where("drop_reason IS NULL AND period_date < file_month")
    return (
        add_drop_reason(raw)
        .groupBy("source_file", "period_date", "drop_reason")
        .agg(F.count("*").alias("lines"))
        .withColumn("file_month", parse_file_month("source_file"))
        .groupBy("source_file")
        .agg(
            F.sum("lines").alias("raw_rows"),
            *(
                count_rows_where(f"drop_reason = '{reason}'").alias(reason)
                for reason in DROP_REASONS
            ),
            count_rows_where("drop_reason IS NULL").alias("kept_rows"),
            count_rows_where("drop_reason IS NULL AND period_date IS NULL").alias(
                "undated_rows"
            ),
            F.when(F.max("file_month").isNotNull(), late_count).alias("late_rows"),
        )
    )


def compute_control_totals(processed: DataFrame) -> DataFrame:
    """Compute control totals per source file and period for validating a load of the processed table."""
    return processed.groupBy("source_file", "period_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("provider_code").alias("provider_count"),
        *try_sum_columns(*TOTAL_COLUMNS),
        F.count_if("meets_92_standard").alias("rows_meeting_standard"),
        F.count_if("is_pre_merger_code").alias("pre_merger_rows"),
    )


def compute_provider_quality(raw: DataFrame) -> DataFrame:
    """Count missing, suppressed, unparseable, negative and inconsistent values per provider code."""

    def count_cells_where(condition: str) -> Column:
        predicates = (
            condition.format(text=name, number=f"{name}_number")
            for name in COUNT_COLUMNS
        )
        return F.expr(" + ".join(f"count_if({predicate})" for predicate in predicates))

    def count_rows_exceeding(subset_col: str, total_col: str) -> Column:
        return F.expr(
            f"count_if(nvl({subset_col}_number, 0) > nvl({total_col}_number, 0))"
        )

    parsed = raw.withColumns(
        {f"{name}_number": parse_count(name) for name in COUNT_COLUMNS}
    )
    return parsed.groupBy("provider_code").agg(
        F.count("*").alias("row_count"),
        count_cells_where("{text} IS NULL").alias("missing_cells"),
        count_cells_where(f"contains({{text}}, '{SUPPRESSION_MARKER}')").alias(
            "suppressed_cells"
        ),
        count_cells_where("{text} IS NOT NULL AND {number} IS NULL").alias(
            "unreadable_cells"
        ),
        count_cells_where("{number} < 0").alias("negative_cells"),
        count_rows_exceeding("over_18_weeks", "total_waiting").alias(
            "over_18_above_total"
        ),
        count_rows_exceeding("over_52_weeks", "over_18_weeks").alias(
            "over_52_above_18"
        ),
    )


def find_duplicate_cells(processed: DataFrame) -> DataFrame:
    """Find duplicate ``CELL_KEYS`` and the amount that all but the latest row add to the total.

    The distinct counts of files and versions triple the shuffle, so a count by key hash first
    filters out the vast majority of keys, which have only one row.
    """
    arrival_order = F.struct(*map(F.expr, get_arrival_order(processed)))
    hashed = processed.withColumns(
        {"cell_hash": F.xxhash64(*CELL_KEYS), "arrival": arrival_order}
    )
    duplicate_hashes = (
        hashed.groupBy("cell_hash").count().filter("count > 1").drop("count")
    )
    return (
        hashed.join(broadcast_if_small(duplicate_hashes), "cell_hash", "left_semi")
        .groupBy(*CELL_KEYS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("source_file").alias("file_count"),
            F.count_distinct(*COUNT_COLUMNS).alias("version_count"),
            F.max("row_id").alias("last_row_id"),
            (F.try_sum("total_waiting") - F.max_by("total_waiting", "arrival")).alias(
                "excess_waiting"
            ),
        )
        .filter("row_count > 1")
    )


def compute_suppression_bounds(
    raw: DataFrame, standard: Standard = STANDARD
) -> DataFrame:
    """Compute lower and upper bounds on long waits per provider and month.

    The bounds treat every suppressed count as 0 and as ``MAX_SUPPRESSED_COUNT`` respectively. The
    verdict is ``UNCERTAIN`` if only one of them meets the standard.
    """
    flagged = raw.withColumns(
        {f"hidden_{weeks}": is_suppressed(f"over_{weeks}_weeks") for weeks in (18, 52)}
    )
    bounds = []
    for weeks in (18, 52):
        low = F.try_sum(f"over_{weeks}_weeks")
        high = F.try_add(low, F.count_if(f"hidden_{weeks}") * MAX_SUPPRESSED_COUNT)
        bounds += [low.alias(f"over_{weeks}_low"), high.alias(f"over_{weeks}_high")]
    total = F.col("total_waiting")
    verdict = (
        F.when(F.col("pct_low") >= standard.target_pct, "MEETS")
        .when(F.col("pct_high") < standard.target_pct, "MISSES")
        .otherwise("UNCERTAIN")
    )
    return (
        filter_dated_lines(process(flagged))
        .groupBy("provider_code", "month")
        .agg(*try_sum_columns("total_waiting"), *bounds)
        .withColumns(
            {
                "pct_low": rounded_percent(
                    F.try_subtract(total, "over_18_high"), total
                ),
                "pct_high": rounded_percent(
                    F.try_subtract(total, "over_18_low"), total
                ),
            }
        )
        .withColumn("verdict", verdict)
    )


def validate_specialty_codes(
    processed: DataFrame, specialty_codes: DataFrame
) -> DataFrame:
    """Validate each reported pair of specialty code and name against the official reference table."""
    reported_pairs = processed.groupBy("specialty_code", "specialty_name").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("provider_code").alias("provider_count"),
        *try_sum_columns("total_waiting"),
    )
    reference = specialty_codes.selectExpr(
        "specialty_code", "specialty_name AS listed_name"
    )
    status = (
        F.when(F.col("specialty_code").isNull(), "no_code")
        .when(F.col("listed_name").isNull(), "unknown_code")
        .when(F.col("specialty_name").isNull(), "no_name")
        .when(F.col("specialty_name") == F.col("listed_name"), "match")
        .when(
            normalize_for_matching("specialty_name")
            == normalize_for_matching("listed_name"),
            "spelling",
        )
        .otherwise("mismatch")
    )
    return reported_pairs.join(reference, "specialty_code", "left").select(
        "specialty_code",
        "specialty_name",
        "listed_name",
        status.alias("status"),
        "row_count",
        "provider_count",
        "total_waiting",
    )
