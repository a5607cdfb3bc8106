"""Ingestion queries for extract files, monthly reissues, the processed table and the monthly pipeline."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitline.functions.periods import parse_period
from waitline.operators import extra_columns, extracts, revisions
from waitline.operators.quality import compute_control_totals
from waitline.plans import ingest, reissues, transform
from waitline.plans.monthly import run_monthly_pipeline
from waitline.queries.common import RUN_DATE
from waitline.schemas import COUNT_COLUMNS, HEADER_COLUMNS, LINE_COLUMNS, SERVICE_KEYS
from waitline.settings import HORIZON_MONTHS
from waitline.sources.inputs import get_input_path, read_input
from waitline.sources.warehouse import Warehouse

# Matches values such as "1 March 2021" and "Winter 2021" (parsed as 1 January).
EXTRA_PERIOD_FORMATS = ("d MMMM yyyy", "'Winter' yyyy")


def extract_file_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report whether each file in the landing directory can be loaded, with the reason if it cannot."""
    audit = ingest.audit_landing(
        Warehouse.open(spark, output_dir), _get_landing_path(data_dir)
    )
    return audit.select(*extracts.AUDIT_COLUMNS)


def extract_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the header version and the missing and extra columns of each readable file."""
    parsed = extracts.parse_blocks(
        ingest.read_landing_blocks(spark, _get_landing_path(data_dir))
    )
    return extracts.build_header_report(extracts.audit_files(parsed))


def ingest_extract_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the landing directory into the raw table, handling header differences between files."""
    warehouse = Warehouse.open(spark, output_dir)
    ingest.ingest(warehouse, _get_landing_path(data_dir))
    return warehouse.table("rtt_raw").read().select(*LINE_COLUMNS)


def build_processed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the processed table used by all analysis: typed, filtered lines with derived metrics."""
    raw = read_input(spark, data_dir, "rtt_raw")
    mergers = read_input(spark, data_dir, "provider_mergers")
    return transform.transform(
        Warehouse.open(spark, output_dir), raw, mergers
    ).processed


def files_to_processed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the processed table directly from the landing directory and return its control totals."""
    mergers = read_input(spark, data_dir, "provider_mergers")
    result = transform.transform_landing(
        Warehouse.open(spark, output_dir), _get_landing_path(data_dir), mergers
    )
    return compute_control_totals(result.processed)


def extra_source_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the processed table from the landing directory and unpivot the extra columns found in source files."""
    mergers = read_input(spark, data_dir, "provider_mergers")
    processed = transform.transform_landing(
        Warehouse.open(spark, output_dir), _get_landing_path(data_dir), mergers
    ).processed
    return extra_columns.unpivot_extra_columns(
        processed,
        "source_file",
        "record_no",
        *SERVICE_KEYS,
        "period_date",
        "total_waiting"
    )


def recover_stray_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the records from files that ingestion ignores, flagging those already loaded."""
    lines = ingest.recover_ignored_files(
        Warehouse.open(spark, output_dir), _get_landing_path(data_dir)
    )
    return lines.selectExpr(
        "source_file AS file_path",
        "record_no",
        *HEADER_COLUMNS.values(),
        "already_held"
    )


def replay_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period_formats: Sequence[str] = EXTRA_PERIOD_FORMATS,
) -> DataFrame:
    """Reprocess quarantined lines with extra period formats and return the updated processed table."""
    warehouse = Warehouse.open(spark, output_dir)
    if not warehouse.table("rtt_processed").is_ready():
        build_processed(spark, data_dir, warehouse.root)
    transform.replay_quarantine(
        warehouse, period_formats, read_input(spark, data_dir, "provider_mergers")
    )
    is_recovered = F.col("period_date").isNotNull() & parse_period("period").isNull()
    output_columns = [
        "row_id",
        "period",
        *SERVICE_KEYS,
        "period_date",
        *COUNT_COLUMNS,
        "pct_within_18wk",
        "successor_org_code",
    ]
    return (
        warehouse.table("rtt_processed")
        .read()
        .select(*output_columns, is_recovered.alias("recovered"))
    )


def monthly_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Run the full pipeline, from landing files to views and forecasts, and return the intervention list."""
    mergers = read_input(spark, data_dir, "provider_mergers")
    return run_monthly_pipeline(
        Warehouse.open(spark, output_dir), _get_landing_path(data_dir), horizon, mergers
    )


def publication_window_coverage(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, months: int = 12
) -> DataFrame:
    """Report whether each recently published month is already loaded, available to load or missing."""
    return revisions.compute_window_coverage(
        revisions.build_publication_window(spark, run_date, months),
        read_input(spark, data_dir, "rtt_raw"),
        read_input(spark, data_dir, "rtt_reissues"),
    )


def load_new_months(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    months: int = 12,
    force: bool = False,
) -> DataFrame:
    """Load recently published months that are missing from the raw table and return the updated table."""
    warehouse = Warehouse.open(spark, output_dir)
    raw_table = warehouse.table("rtt_raw")
    if not raw_table.is_ready():
        ingest.overwrite_raw_table(warehouse, read_input(spark, data_dir, "rtt_raw"))
    reissues.load_months(
        warehouse, read_input(spark, data_dir, "rtt_reissues"), run_date, months, force
    )
    return raw_table.read()


def force_reload_months(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    months: int = 12,
) -> DataFrame:
    """Replace each recent month with its latest issue and return the updated raw table."""
    return load_new_months(spark, data_dir, output_dir, run_date, months, force=True)


def revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each loaded month against its latest issue, returning additions, removals and changes."""
    return revisions.diff_revisions(
        read_input(spark, data_dir, "rtt_raw"),
        read_input(spark, data_dir, "rtt_reissues"),
    )


def upsert_revised_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all reissues into ``rtt_cells``, keeping the latest issue of each cell, and return the table."""
    warehouse = Warehouse.open(spark, output_dir)
    cells_table = warehouse.table("rtt_cells")
    if not cells_table.is_ready():
        reissues.build_cells(warehouse, read_input(spark, data_dir, "rtt_raw"))
    reissues.upsert_issues_into_cells(
        warehouse, read_input(spark, data_dir, "rtt_reissues")
    )
    return cells_table.read()


def _get_landing_path(data_dir: str) -> str:
    return get_input_path(data_dir, "extract_files")
