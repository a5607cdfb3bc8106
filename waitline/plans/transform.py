"""Jobs that transform raw lines into the processed table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from waitline.operators.cleaning import get_dropped_lines, process
from waitline.plans.ingest import load_extracts
from waitline.settings import STANDARD, Standard
from waitline.sources.inputs import get_known_mergers
from waitline.sources.scratch import materialize
from waitline.sources.splits import ensure_splittable
from waitline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class UnreadablePeriodError(ValueError):
    """Raised in strict mode when a period cannot be parsed as a date."""


@dataclass(frozen=True)
class TransformResult:
    """The processed lines and the row counts of a transform run."""

    processed: DataFrame
    rows_read: int
    rows_kept: int
    unreadable_periods: int
    overflowing_lines: int


@dataclass(frozen=True)
class ReplayReport:
    """Row counts from replaying lines that were quarantined for an unparseable period."""

    recovered: int
    still_unreadable: int


def quarantine_dropped_lines(
    warehouse: Warehouse, raw: DataFrame, period_formats: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``rtt_quarantine`` with the unmodified raw lines that processing drops, plus their drop reason."""
    return (
        warehouse.table("rtt_quarantine")
        .overwrite(get_dropped_lines(raw, period_formats))
        .read()
    )


def transform(
    warehouse: Warehouse,
    raw: DataFrame | None = None,
    mergers: DataFrame | None = None,
    save: bool = True,
    strict: bool = False,
    standard: Standard = STANDARD,
    period_formats: Sequence[str] = (),
) -> TransformResult:
    """Process raw lines (``rtt_raw`` by default); with ``save``, overwrite ``rtt_processed``.

    Lines with an unparseable period are counted and quarantined. In ``strict`` mode they fail
    the run before the existing processed table is modified. ``period_formats`` are accepted
    in addition to the default formats.
    """
    raw = warehouse.table("rtt_raw").read().drop("from_reissue") if raw is None else raw
    dropped = (
        quarantine_dropped_lines(warehouse, raw, period_formats)
        if save
        else get_dropped_lines(raw, period_formats)
    )
    rows_dropped, unreadable_count, sample_period = dropped.selectExpr(
        "count(*)",
        "count_if(drop_reason = 'unreadable_period')",
        "min(period) FILTER (WHERE drop_reason = 'unreadable_period')",
    ).first()
    if unreadable_count:
        message = f"{unreadable_count} lines have an unreadable period, such as {sample_period!r}"
        if strict:
            raise UnreadablePeriodError(message)
        log.warning("%s; they are set aside", message)

    mergers = get_known_mergers(warehouse.spark) if mergers is None else mergers
    processed = process(
        ensure_splittable(raw) if save else raw, mergers, standard, period_formats
    )
    if save:
        processed = warehouse.table("rtt_processed").overwrite(processed).read()
    rows_kept, overflow_count = processed.selectExpr(
        "count(*)", "count_if(within_18_weeks IS NULL)"
    ).first()
    if overflow_count:
        log.warning(
            "%d lines have counts too large to subtract; their within_18_weeks is null",
            overflow_count,
        )
    log.info("Kept %d of %d lines", rows_kept, rows_kept + rows_dropped)
    return TransformResult(
        processed, rows_kept + rows_dropped, rows_kept, unreadable_count, overflow_count
    )


def transform_landing(
    warehouse: Warehouse,
    landing_dir: str,
    mergers: DataFrame | None = None,
    period_formats: Sequence[str] = (),
) -> TransformResult:
    """Overwrite ``rtt_processed`` directly from the landing directory, without writing a raw table."""
    lines, _ = load_extracts(warehouse, landing_dir)
    return transform(warehouse, lines, mergers, period_formats=period_formats)


def replay_quarantine(
    warehouse: Warehouse,
    period_formats: Sequence[str],
    mergers: DataFrame | None = None,
    standard: Standard = STANDARD,
) -> ReplayReport:
    """Move lines that parse with the extra ``period_formats`` from ``rtt_quarantine`` to ``rtt_processed``.

    Both tables end up matching a full rebuild with those formats. Lines are upserted by key
    before they are removed from quarantine, so an interrupted run is safe to retry.
    """
    quarantined = warehouse.table("rtt_quarantine").finish_update().read()
    unreadable_lines = quarantined.filter("drop_reason = 'unreadable_period'").drop(
        "drop_reason"
    )
    mergers = get_known_mergers(warehouse.spark) if mergers is None else mergers
    recovered = materialize(
        process(unreadable_lines, mergers, standard, period_formats)
    )
    key_columns = [
        name
        for name in ("row_id", "source_file", "record_no", "period")
        if name in recovered.columns
    ]
    warehouse.table("rtt_processed").upsert(recovered, key_columns)

    remaining = quarantine_dropped_lines(
        warehouse, quarantined.drop("drop_reason"), period_formats
    )
    report = ReplayReport(
        recovered.count(), remaining.filter("drop_reason = 'unreadable_period'").count()
    )
    log.info("Recovered %d lines", report.recovered)
    if report.still_unreadable:
        log.warning(
            "%d lines still have an unreadable period; they stay set aside",
            report.still_unreadable,
        )
    return report
