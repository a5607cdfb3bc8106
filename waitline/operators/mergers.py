"""Operators that measure and adjust for the jumps that mergers cause in a successor's waiting list."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitline.functions.months import month_index
from waitline.functions.numbers import growth_percent, try_sum_columns
from waitline.operators.cleaning import with_measures, add_merger_flags
from waitline.operators.risk import compute_monthly_metrics, score_months
from waitline.operators.rollups import (
    max_subquery,
    aggregate_monthly_totals,
    add_performance_metrics,
)
from waitline.schemas import COUNT_COLUMNS, SERVICE_KEYS, TOTAL_COLUMNS
from waitline.settings import RISK_MODEL, RiskModel
from waitline.sources.scratch import materialize


def resolve_final_successors(mergers: DataFrame) -> DataFrame:
    """Resolve each retired code to its final successor, or flag it if its merger chain runs into a cycle.

    Uses pointer jumping: each iteration joins every unresolved path to the path that starts at its
    endpoint, doubling its length, so a chain of n mergers takes about log2(n) iterations. While any
    acyclic chain is unresolved, each iteration resolves at least one path. Paths that remain after
    an iteration with no progress are therefore in a cycle or lead into one.
    """
    retired_codes = mergers.selectExpr("old_code AS reached", "true AS is_open")
    paths = materialize(
        mergers.selectExpr(
            "old_code", "successor_code AS reached", "1L AS hops", "effective_date"
        )
        .join(retired_codes, "reached", "left")
        .fillna({"is_open": False})
    )
    prev_open_count = None
    open_count = paths.filter("is_open").count()
    while open_count and open_count != prev_open_count:
        next_paths = paths.selectExpr(
            "old_code AS reached",
            "struct(reached, hops, effective_date, is_open) AS onward",
        )
        extended_paths = (
            paths.filter("is_open")
            .join(next_paths, "reached")
            .selectExpr(
                "old_code",
                "onward.reached",
                "hops + onward.hops AS hops",
                "greatest(effective_date, onward.effective_date) AS effective_date",
                "onward.is_open",
            )
        )
        paths = materialize(
            paths.filter("NOT is_open").unionByName(extended_paths).hint("rebalance")
        )
        prev_open_count = open_count
        open_count = paths.filter("is_open").count()
    return paths.selectExpr(
        "old_code",
        "if(is_open, 'loop', 'resolved') AS status",
        "if(is_open, NULL, reached) AS final_code",
        "int(if(is_open, NULL, hops)) AS hops",
        "if(is_open, NULL, effective_date) AS completed_on",
    )


def compute_adjusted_series(processed: DataFrame, mergers: DataFrame) -> DataFrame:
    """Compute monthly metrics and growth per specialty, restating history under the direct successor's code."""
    series_keys = ("adjusted_code", "specialty_code")
    restated = (
        add_merger_flags(aggregate_monthly_totals(processed, *SERVICE_KEYS), mergers)
        .withColumn("adjusted_code", F.coalesce("successor_org_code", "provider_code"))
        .groupBy(*series_keys, "month")
        .agg(F.count("*").alias("code_count"), *try_sum_columns(*COUNT_COLUMNS))
    )
    prev_total = F.lag("total_waiting").over(
        Window.partitionBy(*series_keys).orderBy("month")
    )
    return with_measures(restated).select(
        *restated.columns,
        "within_18_weeks",
        "pct_within_18wk",
        "pct_over_52wk",
        "meets_92_standard",
        growth_percent("total_waiting", prev_total).alias("growth_pct"),
    )


def compute_adjusted_risk(
    processed: DataFrame, mergers: DataFrame, model: RiskModel = RISK_MODEL
) -> DataFrame:
    """Compute the latest month's risk score for each current organisation, aggregated with its predecessors."""
    final_codes = resolve_final_successors(mergers).selectExpr(
        "old_code AS provider_code", "final_code"
    )
    by_provider = materialize(
        aggregate_monthly_totals(processed, "provider_code")
        .join(final_codes, "provider_code", "left")
        .selectExpr(
            "nvl(final_code, provider_code) AS org_code",
            "provider_code",
            "month",
            *TOTAL_COLUMNS,
        )
    )
    by_org = by_provider.groupBy(F.col("org_code").alias("provider_code"), "month").agg(
        *try_sum_columns(*TOTAL_COLUMNS)
    )
    latest = compute_monthly_metrics(add_performance_metrics(by_org)).filter(
        F.col("month") == max_subquery(by_provider)
    )
    code_counts = by_provider.groupBy("org_code").agg(
        F.count_distinct("provider_code").alias("code_count")
    )
    return (
        score_months(latest, model)
        .withColumnRenamed("provider_code", "org_code")
        .join(code_counts, "org_code")
        .select(
            "org_code",
            "month",
            "code_count",
            "total_waiting",
            "growth_pct",
            "composite_risk_score",
            "risk_band",
        )
    )


def measure_discontinuities(monthly: DataFrame, mergers: DataFrame) -> DataFrame:
    """Compute each successor's growth in the merger month, both alone and combined with its predecessors."""
    event_keys = ["successor_code", "merger_month"]
    merger_events = _drop_self_mergers(mergers).withColumn(
        "merger_month", F.trunc("effective_date", "month")
    )
    predecessors = merger_events.selectExpr(
        *event_keys, "old_code AS provider_code", "false AS is_own"
    )
    successors = merger_events.selectExpr(
        *event_keys, "successor_code AS provider_code", "true AS is_own"
    )
    provider_months = (
        predecessors.unionByName(successors.distinct())
        .withColumn("is_after", F.explode(F.lit([False, True])))
        .withColumn("month", F.expr("add_months(merger_month, if(is_after, 0, -1))"))
    )
    filters = {
        "own_before": "is_own AND NOT is_after",
        "own_after": "is_own AND is_after",
        "combined_before": "NOT is_after",
        "combined_after": "is_after",
    }
    return (
        provider_months.join(monthly, ["provider_code", "month"], "left")
        .groupBy(*event_keys)
        .agg(
            F.expr("count_if(is_after AND NOT is_own) AS predecessor_count"),
            *(
                F.expr(f"try_sum(if({cond}, nvl(total_waiting, 0), 0)) AS {name}")
                for name, cond in filters.items()
            ),
        )
        .withColumns(
            {
                "raw_growth_pct": growth_percent("own_after", "own_before"),
                "adjusted_growth_pct": growth_percent(
                    "combined_after", "combined_before"
                ),
            }
        )
    )


def find_double_counts(monthly: DataFrame, mergers: DataFrame) -> DataFrame:
    """Find the months in which a retired code still reported, with its successor's total for comparison."""
    waiting_totals = materialize(
        monthly.select("provider_code", "month", "total_waiting")
    )
    return (
        waiting_totals.toDF("old_code", "month", "old_waiting")
        .join(_drop_self_mergers(mergers), "old_code")
        .filter("month >= effective_date")
        .join(
            waiting_totals.toDF("successor_code", "month", "successor_waiting"),
            ["successor_code", "month"],
            "left",
        )
        .select(
            "old_code",
            "month",
            "successor_code",
            "effective_date",
            (month_index("month") - month_index("effective_date")).alias(
                "months_since_merger"
            ),
            "old_waiting",
            "successor_waiting",
            F.col("successor_waiting").isNotNull().alias("both_reported"),
        )
    )


def _drop_self_mergers(mergers: DataFrame) -> DataFrame:
    return mergers.filter("old_code <> successor_code")
