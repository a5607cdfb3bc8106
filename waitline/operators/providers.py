"""Provider-level time series operators.

``monthly`` is the output of :func:`waitline.operators.rollups.provider_monthly`.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from waitline.functions.months import calendar_month_window, month_index, lag_months
from waitline.functions.numbers import percent, round_half_away, rounded_percent
from waitline.operators.ranking import add_running_totals
from waitline.operators.rollups import (
    filter_dated_lines,
    max_subquery,
    filter_latest_month,
)
from waitline.schemas import COUNT_COLUMNS
from waitline.settings import STANDARD, Standard
from waitline.sources.scratch import materialize


def compute_provider_progress(monthly: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year changes, null if the comparison month was not reported."""
    month_window = calendar_month_window("provider_code")

    def change_over(column: str, months: int) -> Column:
        return F.col(column) - lag_months(column, months, month_window)

    return monthly.select(
        "provider_code",
        "month",
        "total_waiting",
        "pct_within_18wk",
        change_over("total_waiting", 1).alias("waiting_mom_change"),
        change_over("total_waiting", 12).alias("waiting_yoy_change"),
        round_half_away(change_over("pct_within_18wk", 1)).alias("rtt_pct_mom_change"),
        round_half_away(change_over("pct_within_18wk", 12)).alias("rtt_pct_yoy_change"),
    )


def find_breach_streaks(monthly: DataFrame, standard: Standard = STANDARD) -> DataFrame:
    """Find streaks of consecutive reported months below the standard. Unreported months do not end a streak."""
    meets_standard = F.col("pct_within_18wk") >= standard.target_pct
    return (
        monthly.withColumns(
            {
                "streak": F.count_if(meets_standard).over(_provider_window()),
                "is_last": F.lead("month").over(_provider_window()).isNull(),
            }
        )
        .filter(~meets_standard)
        .groupBy("provider_code", "streak")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count("*").cast("int").alias("months_in_breach"),
            F.min("pct_within_18wk").alias("worst_pct"),
            F.min_by("month", F.struct("pct_within_18wk", "month")).alias(
                "worst_month"
            ),
            F.bool_or("is_last").alias("is_current"),
        )
        .drop("streak")
    )


def find_reporting_gaps(monthly: DataFrame) -> DataFrame:
    """Find runs of months with no usable submission, from a provider's first month to the dataset's latest.

    A gap is open if the provider has not reported since.
    """
    monthly = materialize(monthly.select("provider_code", "month", "total_waiting"))
    next_report_month = F.lead("month").over(_provider_window())
    candidate_gaps = monthly.select(
        "provider_code",
        F.add_months("month", 1).alias("gap_start"),
        F.add_months(next_report_month, -1).alias("gap_end"),
        next_report_month.isNull().alias("is_open"),
        F.col("total_waiting").alias("waiting_before"),
        F.lead("total_waiting").over(_provider_window()).alias("waiting_after"),
    )
    return (
        candidate_gaps.withColumn(
            "gap_end", F.coalesce("gap_end", max_subquery(monthly))
        )
        .filter("gap_start <= gap_end")
        .select(
            "provider_code",
            "gap_start",
            "gap_end",
            (month_index("gap_end") - month_index("gap_start") + 1).alias(
                "months_missing"
            ),
            "is_open",
            "waiting_before",
            "waiting_after",
        )
    )


def build_name_history(processed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of provider names, with inclusive ``valid_from`` and exclusive ``valid_to``.

    Each month uses its most frequent name, so an occasional misspelling does not start a new version.
    """
    monthly_names = (
        filter_dated_lines(processed.filter("provider_name IS NOT NULL"))
        .groupBy("provider_code", "month", "provider_name")
        .agg(F.count("*").alias("lines"))
        .groupBy("provider_code", "month")
        .agg(
            F.expr("min(struct(-lines, provider_name)).provider_name AS provider_name")
        )
    )
    numbered = monthly_names.withColumns(
        {
            "name_before": F.lag("provider_name").over(_provider_window()),
            "position": F.row_number().over(_provider_window()),
            "past_the_end": F.count("*").over(Window.partitionBy("provider_code")) + 1,
        }
    )
    next_start = F.coalesce(F.lead("position").over(_provider_window()), "past_the_end")
    return numbered.filter("provider_name IS DISTINCT FROM name_before").select(
        "provider_code",
        "provider_name",
        F.col("month").alias("valid_from"),
        F.lead("month").over(_provider_window()).alias("valid_to"),
        (next_start - F.col("position")).cast("int").alias("months_reported"),
    )


def compute_long_wait_concentration(monthly: DataFrame) -> DataFrame:
    """Rank each month's providers by waits over 52 weeks, flagging the smallest set that accounts for 80%."""
    cumulative = add_running_totals(
        monthly.filter("over_52_weeks > 0").select(
            "month", "provider_code", "over_52_weeks"
        ),
        order=[F.desc("over_52_weeks"), F.asc("provider_code")],
        totals={
            "priority": F.lit(1),
            "cumulative_over_52": F.col("over_52_weeks").cast("decimal(19)"),
        },
        within=["month"],
    )
    preceding_total = F.col("cumulative_over_52") - F.col("over_52_weeks")
    month_total = F.col("cumulative_over_52_overall")
    return cumulative.select(
        "month",
        "provider_code",
        "over_52_weeks",
        "priority",
        F.col("cumulative_over_52").try_cast("bigint").alias("cumulative_over_52"),
        percent("cumulative_over_52", month_total).alias("cumulative_share_pct"),
        (preceding_total * 5 < month_total * 4).alias("in_first_80pct"),
    )


def compute_backlog_clearance(
    monthly: DataFrame, standard: Standard = STANDARD
) -> DataFrame:
    """Compute the minimum number of long waits each provider in the latest month must clear to meet the standard.

    The standard is evaluated on the reported rate, rounded to two decimals. Clearing a long wait also
    reduces the total, so the result is larger than the excess over the current allowance.
    ``clearance_pct`` expresses it as a percentage of the waiting list.
    """
    # Rates up to 0.005 below the target round up to it; at the exact boundary, floating-point rounding decides.
    max_total = F.expr(
        f"decimal_within * 20000 DIV {round(standard.target_pct * 200) - 1}"
    )
    is_below_target = (
        rounded_percent("within_18_weeks", max_total) < standard.target_pct
    )
    excess = F.col("total_waiting") - F.when(is_below_target, max_total - 1).otherwise(
        max_total
    )
    return (
        filter_latest_month(monthly)
        .withColumn(
            "decimal_within",
            F.greatest("within_18_weeks", F.lit(0)).cast("decimal(20)"),
        )
        .select(
            "provider_code",
            "month",
            "total_waiting",
            "over_18_weeks",
            "pct_within_18wk",
            F.greatest(excess, F.lit(0)).alias("waits_to_clear"),
        )
        .withColumn("clearance_pct", percent("waits_to_clear", "total_waiting"))
    )


def forward_fill_months(
    monthly: DataFrame, mergers: DataFrame, max_age_months: int = 6
) -> DataFrame:
    """Forward-fill missing months from each provider's last report, for at most ``max_age_months``.

    Filling extends to the dataset's latest month and stops when a recorded merger transfers the
    waiting list to a successor. Each report is exploded into the months it fills, which avoids a
    cross join of providers and months.
    """
    value_cols = [*COUNT_COLUMNS, "pct_within_18wk"]
    monthly = materialize(monthly.select("provider_code", "month", *value_cols))
    merger_months = mergers.filter("old_code <> successor_code").selectExpr(
        "old_code AS provider_code", "trunc(effective_date, 'month') AS handover"
    )
    fill_until = F.least(
        F.add_months("month", max_age_months),
        F.add_months(F.least("next_report", "handover"), -1),
        max_subquery(monthly),
    )
    return (
        monthly.withColumn("next_report", F.lead("month").over(_provider_window()))
        .join(merger_months, "provider_code", "left")
        .withColumns(
            {
                "source_month": F.col("month"),
                "last_month": F.greatest("month", fill_until),
            }
        )
        .withColumn(
            "month",
            F.expr("explode(sequence(source_month, last_month, INTERVAL 1 MONTH))"),
        )
        .selectExpr(
            "provider_code",
            "month",
            "month > source_month AS is_estimated",
            "source_month",
            *value_cols,
        )
    )


def _provider_window() -> WindowSpec:
    return Window.partitionBy("provider_code").orderBy("month")
