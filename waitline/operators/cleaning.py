"""Transform raw, all-string return lines into the typed and filtered lines used by all analysis.

Nothing here shuffles, except the merger lookup when the mapping is too large to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitline.functions.counts import clean_count
from waitline.functions.numbers import round_half_even
from waitline.functions.periods import parse_period
from waitline.functions.text import is_blank
from waitline.operators.partitioning import join_lookup_table
from waitline.schemas import COUNT_COLUMNS
from waitline.settings import STANDARD, Standard

# Codes with this prefix are regional totals, which duplicate the figures of the region's providers.
REGION_PREFIX = "Q"


def with_period(lines: DataFrame, period_formats: Sequence[str] = ()) -> DataFrame:
    """Add ``period_date``, ``period_year`` and ``period_month``, null if the period cannot be parsed."""
    return _with_column_no_pushdown(
        lines, "period_date", parse_period("period", period_formats)
    ).withColumns(
        {"period_year": F.year("period_date"), "period_month": F.month("period_date")}
    )


def period_status() -> Column:
    """Classify the period as ``ok``, ``missing`` or ``unreadable``. Requires :func:`with_period`."""
    return (
        F.when(F.col("period_date").isNotNull(), "ok")
        .when(is_blank("period"), "missing")
        .otherwise("unreadable")
    )


def with_clean_counts(lines: DataFrame) -> DataFrame:
    """Parse the count columns that are present as integers; suppressed counts become 0."""
    existing_columns = set(lines.columns)
    return lines.withColumns(
        {name: clean_count(name) for name in COUNT_COLUMNS if name in existing_columns}
    )


def with_measures(counted: DataFrame, standard: Standard = STANDARD) -> DataFrame:
    """Add performance metrics derived from each row's three counts and the standard.

    Percentages are null unless ``total_waiting`` is positive. Inconsistent counts are not corrected, so a
    percentage can fall outside 0 to 100. If the subtraction overflows, ``within_18_weeks`` and its rate are null.
    """
    total = F.col("total_waiting")
    within_18_weeks = F.try_subtract(total, F.col("over_18_weeks"))

    def pct_of_total(numerator: Column) -> Column:
        return F.when(total > 0, round_half_even(numerator / total * 100))

    pct_within = pct_of_total(within_18_weeks)
    return counted.withColumns(
        {
            "within_18_weeks": within_18_weeks,
            "pct_within_18wk": pct_within,
            "meets_92_standard": F.coalesce(
                pct_within >= standard.target_pct, F.lit(False)
            ),
            "pct_over_52wk": pct_of_total(F.col("over_52_weeks")),
        }
    )


def add_merger_flags(lines: DataFrame, mergers: DataFrame) -> DataFrame:
    """Flag rows with a retired provider code and add its direct successor, regardless of dates."""
    successors = mergers.selectExpr(
        "old_code AS provider_code", "successor_code AS successor_org_code"
    )
    salt_columns = ["row_id"] if "row_id" in lines.columns else lines.columns
    return join_lookup_table(lines, successors, "provider_code", salt_columns).select(
        *lines.columns,
        F.col("successor_org_code").isNotNull().alias("is_pre_merger_code"),
        "successor_org_code",
    )


def is_regional_total() -> Column:
    """Return whether a line is a regional total rather than a provider's return."""
    return F.col("provider_code").startswith(REGION_PREFIX)


def process(
    raw: DataFrame,
    mergers: DataFrame | None = None,
    standard: Standard = STANDARD,
    period_formats: Sequence[str] = (),
) -> DataFrame:
    """Filter raw lines to provider returns, parse their types and add metrics. Also supports streaming.

    Drops lines without a provider, regional totals, lines with nobody waiting and lines with an
    unparseable period. Undated and duplicate lines are kept, and other columns pass through.
    The two merger columns are added only if ``mergers`` is given.
    """
    providers = raw.filter(F.col("provider_code").isNotNull() & ~is_regional_total())
    parsed = with_period(providers, period_formats).filter(
        F.col("period_date").isNotNull() | is_blank("period")
    )
    valid = _with_column_no_pushdown(
        parsed, "total_waiting", clean_count("total_waiting")
    ).filter("total_waiting > 0")
    cleaned = valid.withColumns({name: clean_count(name) for name in COUNT_COLUMNS[1:]})
    processed = with_measures(cleaned, standard)
    return processed if mergers is None else add_merger_flags(processed, mergers)


def add_drop_reason(raw: DataFrame, period_formats: Sequence[str] = ()) -> DataFrame:
    """Add ``period_date`` and the first reason :func:`process` drops the line, or null if it is kept."""
    reason = (
        F.when(period_status() == "unreadable", "unreadable_period")
        .when(F.col("provider_code").isNull(), "no_provider")
        .when(is_regional_total(), "regional_total")
        .when(clean_count("total_waiting") <= 0, "no_waiting")
    )
    dated = with_period(raw, period_formats).drop("period_year", "period_month")
    return _with_column_no_pushdown(dated, "drop_reason", reason)


def get_dropped_lines(raw: DataFrame, period_formats: Sequence[str] = ()) -> DataFrame:
    """Return the lines that :func:`process` drops, unchanged, with their ``drop_reason``."""
    return (
        add_drop_reason(raw, period_formats)
        .filter("drop_reason IS NOT NULL")
        .drop("period_date")
    )


def _with_column_no_pushdown(
    lines: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column like ``withColumn``, but block predicate pushdown for an expensive expression.

    Spark pushes a filter below a projection by inlining the expression, so the text would be
    parsed again for every predicate. It does not push such filters below a generator.
    """
    return lines.withColumn(name, F.explode(F.array(expression)))
