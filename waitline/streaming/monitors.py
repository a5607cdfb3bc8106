"""Streaming metrics over raw lines: national totals, a provider status board and growth alerts.

Spark's state store holds the running sums and emits the full updated sum for each key that a
micro-batch changes. The sinks overwrite values rather than increment them, so replaying a batch is
idempotent. Every stream accepts ``period_formats`` in addition to the default formats.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waitline.functions.numbers import growth_percent, rounded_percent
from waitline.operators.cleaning import process
from waitline.operators.rollups import (
    filter_dated_lines,
    aggregate_monthly_totals,
    provider_monthly,
)
from waitline.settings import STANDARD, Standard
from waitline.sources.warehouse import Warehouse
from waitline.streaming.running import start

_MONTHLY_METRIC_COLUMNS = ("total_waiting", "pct_within_18wk", "performance_status")


def start_national_totals(
    warehouse: Warehouse,
    raw_stream: DataFrame,
    every: str | None = None,
    period_formats: Sequence[str] = (),
) -> StreamingQuery:
    """Maintain ``national_totals`` with one row per reported month."""
    totals_df = aggregate_monthly_totals(
        process(raw_stream, period_formats=period_formats)
    ).withColumn("pct_within_18wk", rounded_percent("within_18_weeks", "total_waiting"))

    def write_batch(all_months_df: DataFrame, _: int) -> None:
        warehouse.table("national_totals").overwrite(all_months_df.hint("rebalance"))

    return start(
        totals_df, warehouse, "national_totals", write_batch, "complete", every
    )


def start_provider_board(
    warehouse: Warehouse,
    raw_stream: DataFrame,
    standard: Standard = STANDARD,
    every: str | None = None,
    period_formats: Sequence[str] = (),
) -> StreamingQuery:
    """Maintain ``provider_board`` with each provider's latest month, its status and the previous status.

    A provider's two latest months are always either already on the board or updated by the
    micro-batch, so no history needs to be read.
    """
    board_table = warehouse.table("provider_board")
    monthly_df = provider_monthly(
        process(raw_stream, period_formats=period_formats), standard
    ).selectExpr("provider_code", "month", *_MONTHLY_METRIC_COLUMNS, "true AS is_fresh")

    def write_batch(updates_df: DataFrame, _: int) -> None:
        if board_table.is_ready():
            board_table.update(
                updates_df,
                lambda existing_df: _build_board_rows(
                    _unpack_board_months(existing_df).unionByName(updates_df)
                ),
                ["provider_code"],
            )
        else:
            board_table.overwrite(_build_board_rows(updates_df))

    return start(monthly_df, warehouse, "provider_board", write_batch, "update", every)


def start_growth_alerts(
    warehouse: Warehouse,
    raw_stream: DataFrame,
    mergers: DataFrame,
    min_growth_pct: int = 20,
    every: str | None = None,
    period_formats: Sequence[str] = (),
) -> StreamingQuery:
    """Maintain ``growth_alerts`` with months where a provider's waiting list grew by at least ``min_growth_pct``.

    Each line contributes to its own month's total and to the next month's baseline. A single state
    row therefore holds both values, and a late line for either month can create, update or delete
    the alert.
    """
    stacked_df = filter_dated_lines(
        process(raw_stream, period_formats=period_formats)
    ).selectExpr(
        "provider_code",
        "stack(2, month, total_waiting, NULL, add_months(month, 1), NULL, total_waiting) AS (month, own, base)",
    )
    comparisons_df = stacked_df.groupBy("provider_code", "month").agg(
        F.try_sum("own").alias("total_waiting"),
        F.try_sum("base").alias("previous_waiting"),
    )
    merger_months_df = mergers.selectExpr(
        "successor_code AS provider_code",
        "trunc(effective_date, 'month') AS month",
        "true AS merger_in_month",
    ).distinct()

    def write_batch(updates_df: DataFrame, _: int) -> None:
        key_columns = ["provider_code", "month"]
        enriched_df = (
            updates_df.withColumn(
                "growth_pct", growth_percent("total_waiting", "previous_waiting")
            )
            .join(merger_months_df, key_columns, "left")
            .fillna({"merger_in_month": False})
        )
        alert_condition = (
            f"total_waiting * 100BD >= previous_waiting * {100 + min_growth_pct}BD"
        )
        warehouse.table("growth_alerts").upsert(
            enriched_df, key_columns, keep=alert_condition
        )

    return start(
        comparisons_df, warehouse, "growth_alerts", write_batch, "update", every
    )


def _unpack_board_months(board_df: DataFrame) -> DataFrame:
    """Unpivot each board row into its latest month and, if present, its previous month.

    The previous month can never become the latest again, so only its status is needed.
    """
    metric_columns_sql = ", ".join(_MONTHLY_METRIC_COLUMNS)
    return board_df.selectExpr(
        "provider_code",
        f"stack(2, latest_month, {metric_columns_sql}, previous_month, NULL, NULL, previous_status) AS (month, {metric_columns_sql})",
        "false AS is_fresh",
    ).filter("month IS NOT NULL")


def _build_board_rows(monthly_df: DataFrame) -> DataFrame:
    """Build one board row per provider, preferring incoming metrics over stored ones for the same month."""
    latest_first_window = Window.partitionBy("provider_code").orderBy(
        F.desc("month"), F.desc("is_fresh")
    )
    return (
        monthly_df.withColumn("month_above", F.lag("month").over(latest_first_window))
        .filter("month IS DISTINCT FROM month_above")
        .withColumns(
            {
                "previous_month": F.lead("month").over(latest_first_window),
                "previous_status": F.lead("performance_status").over(
                    latest_first_window
                ),
            }
        )
        .filter("month_above IS NULL")
        .selectExpr(
            "provider_code",
            "month AS latest_month",
            *_MONTHLY_METRIC_COLUMNS,
            "previous_month",
            "previous_status",
            "nvl(previous_status <> performance_status, false) AS status_changed",
        )
    )
