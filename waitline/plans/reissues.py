"""Incremental jobs that apply reissued monthly data to the stored tables.

Each job is idempotent and rewrites only the partitions affected by a reissue.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitline.operators import revisions
from waitline.operators.cleaning import process
from waitline.plans.scoring import refresh_risk_history
from waitline.schemas import RAW_COLUMNS
from waitline.sources.inputs import get_known_mergers
from waitline.sources.scratch import materialize
from waitline.sources.splits import ensure_splittable, small_tasks
from waitline.sources.storage import read_json, write_json
from waitline.sources.tables import StoredTable
from waitline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """The expected monthly files, grouped by outcome: loaded, skipped or unavailable."""

    loaded: list[str]
    left_alone: list[str]
    not_on_offer: list[str]


def load_months(
    warehouse: Warehouse,
    offers: DataFrame,
    run_date: date,
    months: int = 12,
    force: bool = False,
) -> LoadReport:
    """Load the latest issue of each recently published month that is missing from ``rtt_raw``.

    With ``force``, existing months are also fully replaced. A month that is in neither the table
    nor ``offers`` is reported without failing the run.
    """
    raw_table = warehouse.table("rtt_raw").finish_update()
    reissued_lines = offers.selectExpr(
        *RAW_COLUMNS, "true AS from_reissue", "issued_at"
    )
    raw_table.create_if_absent(reissued_lines.drop("issued_at").schema)

    expected = _get_expected_files(warehouse, run_date, months)
    existing = _get_present_files(raw_table.read(), expected)
    available = _get_present_files(offers, expected)
    files_to_load = available if force else available - existing
    report = LoadReport(
        sorted(files_to_load),
        sorted(existing - files_to_load),
        sorted(expected - existing - available),
    )
    if files_to_load:
        new_lines = _materialize_latest_lines(reissued_lines, files_to_load)
        _replace_files(raw_table, files_to_load, new_lines, touched=new_lines)
    if report.not_on_offer:
        log.warning("Not on offer: %s", ", ".join(report.not_on_offer))
    log.info("Loaded %d of %d wanted months", len(files_to_load), months)
    return report


def rescore_reissued_months(
    warehouse: Warehouse,
    offers: DataFrame,
    run_date: date,
    months: int = 12,
    mergers: DataFrame | None = None,
) -> DataFrame:
    """Apply a forced reload to ``rtt_processed`` and ``risk_history``, and return the changed scores.

    The affected months are checkpointed first, so a retry after an interrupted run still rescores them all.
    """
    spark = warehouse.spark
    checkpoint_path = warehouse.progress_path("months_to_rescore.json")
    processed_table = warehouse.table("rtt_processed").finish_update()
    changed_months = set(read_json(spark, checkpoint_path) or [])
    if files := _get_present_files(
        offers, _get_expected_files(warehouse, run_date, months)
    ):
        new_lines = process(
            _materialize_latest_lines(offers, files),
            get_known_mergers(spark) if mergers is None else mergers,
        )
        old_lines = processed_table.read().filter(F.col("source_file").isin(files))
        periods = materialize(
            new_lines.select("period_date")
            .union(old_lines.select("period_date"))
            .distinct()
        )
        changed_months.update(
            periods.selectExpr(
                "collect_set(string(trunc(period_date, 'month')))"
            ).first()[0]
        )
        write_json(spark, checkpoint_path, sorted(changed_months))
        _replace_files(processed_table, files, new_lines, touched=periods)
    changes = refresh_risk_history(
        warehouse, [date.fromisoformat(month) for month in changed_months]
    )
    write_json(spark, checkpoint_path, None)
    return changes


def build_cells(warehouse: Warehouse, raw: DataFrame) -> None:
    """Rebuild ``rtt_cells`` from raw lines, with one row per period, provider, specialty and stage."""
    warehouse.table("rtt_cells").overwrite(
        revisions.aggregate_existing_cells(ensure_splittable(raw))
    )


def upsert_issues_into_cells(warehouse: Warehouse, offers: DataFrame) -> None:
    """Upsert reissued values into ``rtt_cells``, keeping the latest issue of each cell. No cells are deleted."""
    offers = ensure_splittable(offers)
    with small_tasks(offers):
        updates = materialize(revisions.aggregate_issued_cells(offers))
        warehouse.table("rtt_cells").update(
            updates, lambda cells: revisions.upsert_cells(cells, updates)
        )


def _get_expected_files(warehouse: Warehouse, run_date: date, months: int) -> set[str]:
    window = revisions.build_publication_window(warehouse.spark, run_date, months)
    return {row.source_file for row in window.take(months)}


def _get_present_files(lines: DataFrame, expected_files: set[str]) -> set[str]:
    matching_lines = lines.filter(F.col("source_file").isin(expected_files))
    return set(matching_lines.agg(F.collect_set("source_file")).first()[0])


def _materialize_latest_lines(offers: DataFrame, files: set[str]) -> DataFrame:
    latest_lines = revisions.newest_issues(
        offers.filter(F.col("source_file").isin(files))
    )
    with small_tasks(offers):
        return materialize(latest_lines.drop("issued_at"))


def _replace_files(
    table: StoredTable, files: set[str], new_lines: DataFrame, touched: DataFrame
) -> None:
    def replace_lines(existing_lines: DataFrame) -> DataFrame:
        retained_lines = existing_lines.filter(~F.col("source_file").isin(files))
        return retained_lines.unionByName(new_lines, allowMissingColumns=True)

    table.update(touched, replace_lines)
