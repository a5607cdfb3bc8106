"""Ingest extract files from the landing folder into the raw table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitline.operators import extra_columns
from waitline.operators.blocks import (
    split_files_into_blocks,
    group_lines_into_blocks,
    is_extract_file,
)
from waitline.operators.extracts import (
    audit_files,
    count_extra_headers,
    extract_lines,
    parse_blocks,
    rejected_files,
)
from waitline.operators.revisions import flag_existing_lines
from waitline.sources import landing as landings
from waitline.sources.scratch import materialize, stage_to_parquet
from waitline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class NoLoadableFilesError(FileNotFoundError):
    """Raised when the landing folder contains no readable extract files."""


@dataclass(frozen=True)
class IngestReport:
    """File and record counts for an ingest run."""

    files_loaded: int
    files_rejected: int
    files_ignored: int
    records_loaded: int


def read_landing_blocks(
    spark: SparkSession,
    landing: str,
    file_names: Sequence[str] | None = None,
    any_name: bool = False,
) -> DataFrame:
    """Read all files in a landing folder or archive, or only ``file_names``, as blocks of records.

    Unless ``any_name`` is set, files that do not match the extract naming pattern are marked as ignored.
    """
    blocks = split_files_into_blocks(
        landings.read_whole_files(spark, landing, file_names), any_name=any_name
    )
    if landings.is_archive(landing):
        return blocks
    empty_or_large_files = materialize(
        landings.list_files(spark, landing, file_names).filter(
            ~landings.is_read_whole()
        )
    )
    should_read = (is_extract_file() | any_name) & (F.col("byte_count") > 0)
    blocks = blocks.unionByName(
        build_placeholder_blocks(empty_or_large_files.filter(~should_read), any_name),
        allowMissingColumns=True,
    )
    if empty_or_large_files.filter(should_read).isEmpty():
        return blocks
    return blocks.unionByName(
        group_lines_into_blocks(
            landings.read_large_file_lines(spark, landing, file_names).filter(
                should_read
            )
        )
    )


def build_placeholder_blocks(listing: DataFrame, any_name: bool = False) -> DataFrame:
    """Build one placeholder block for each empty or ignored file in the listing."""
    fault = F.when(is_extract_file() | any_name, "empty").otherwise("ignored")
    return listing.select(
        "file_path", "byte_count", fault.alias("fault"), F.lit(True).alias("is_whole")
    )


def audit_landing(warehouse: Warehouse, landing: str) -> DataFrame:
    """Validate every file without loading it, and write ``file_audit`` and ``rejected_files``."""
    return _write_audit(
        warehouse, parse_blocks(read_landing_blocks(warehouse.spark, landing))
    )


def load_extracts(warehouse: Warehouse, landing: str) -> tuple[DataFrame, IngestReport]:
    """Audit the landing folder and return the lines of its readable files. Other files are skipped entirely.

    The ``extra_columns`` table maps each additional source column to its stored name.
    """
    lines, report = _load_blocks(
        warehouse, read_landing_blocks(warehouse.spark, landing)
    )
    if not report.files_loaded:
        reason = "can be read" if report.files_rejected else "is named RTT_*.csv"
        raise NoLoadableFilesError(f"No file in {landing} {reason}.")
    return lines, report


def load_named_files(
    warehouse: Warehouse, landing: str, file_names: str | Sequence[str]
) -> tuple[DataFrame, IngestReport]:
    """Load one or more files by path relative to the landing folder, ignoring the extract naming pattern.

    Unreadable files are skipped entirely. Writes the same report tables as :func:`load_extracts`,
    prefixed with ``named_``. The raw table is not modified.
    """
    spark = warehouse.spark
    file_names = {file_names} if isinstance(file_names, str) else set(file_names)
    hidden_names = (
        set()
        if landings.is_archive(landing)
        else set(filter(landings.is_hidden, file_names))
    )
    block_dfs = [
        read_landing_blocks(
            spark, landing, sorted(file_names - hidden_names), any_name=True
        )
    ]
    for name in hidden_names:
        staged_blocks = read_landing_blocks(
            spark,
            landings.stage_readable_copy(spark, f"{landing}/{name}"),
            any_name=True,
        )
        block_dfs.append(staged_blocks.withColumn("file_path", F.lit(name)))
    lines, report = _load_blocks(
        warehouse, reduce(DataFrame.unionByName, block_dfs), "named_"
    )
    if missing_count := len(file_names) - report.files_loaded - report.files_rejected:
        raise FileNotFoundError(
            f"{missing_count} of the named files are not in {landing}."
        )
    return lines, report


def recover_ignored_files(warehouse: Warehouse, landing: str) -> DataFrame:
    """Return the lines of files that ingest ignores, flagged ``already_held`` if they also appear in an extract.

    The raw table is not modified. Ignored files that cannot be read are recorded in ``named_rejected_files``.
    """
    parsed = stage_to_parquet(
        parse_blocks(read_landing_blocks(warehouse.spark, landing, any_name=True)),
        bulky=True,
    )
    ignored_blocks = parsed.filter(~is_extract_file())
    extract_blocks = parsed.filter(is_extract_file())
    _build_report(
        warehouse, _write_audit(warehouse, ignored_blocks, "named_"), "named_"
    )
    return flag_existing_lines(
        extract_lines(ignored_blocks, {}), extract_lines(extract_blocks, {})
    )


def ingest(warehouse: Warehouse, landing: str) -> IngestReport:
    """Rebuild ``rtt_raw`` from the landing folder."""
    lines, report = load_extracts(warehouse, landing)
    overwrite_raw_table(warehouse, lines)
    return report


def overwrite_raw_table(warehouse: Warehouse, raw_lines: DataFrame) -> None:
    """Overwrite ``rtt_raw`` with the given raw lines, such as historical data loaded elsewhere."""
    warehouse.table("rtt_raw").overwrite(
        raw_lines.selectExpr("*", "false AS from_reissue")
    )


def _load_blocks(
    warehouse: Warehouse, blocks: DataFrame, prefix: str = ""
) -> tuple[DataFrame, IngestReport]:
    parsed = stage_to_parquet(parse_blocks(blocks), bulky=True)
    audit = _write_audit(warehouse, parsed, prefix)
    extra_headers = count_extra_headers(audit)
    column_mapping = extra_columns.assign_column_names(extra_headers)
    warehouse.table(f"{prefix}extra_columns").overwrite(
        extra_columns.add_stored_names(extra_headers, column_mapping)
    )
    return extract_lines(parsed, column_mapping), _build_report(
        warehouse, audit, prefix
    )


def _write_audit(
    warehouse: Warehouse, parsed: DataFrame, prefix: str = ""
) -> DataFrame:
    audit = warehouse.table(f"{prefix}file_audit").overwrite(audit_files(parsed)).read()
    warehouse.table(f"{prefix}rejected_files").overwrite(rejected_files(audit))
    return audit


def _build_report(warehouse: Warehouse, audit: DataFrame, prefix: str) -> IngestReport:
    report = IngestReport(
        *audit.selectExpr(
            "count_if(status = 'loaded')",
            "count_if(status NOT IN ('loaded', 'ignored'))",
            "count_if(status = 'ignored')",
            "nvl(sum(record_count), 0)",
        ).first()
    )
    if report.files_rejected:
        log.warning(
            "Skipped %d files; see %s",
            report.files_rejected,
            warehouse.table(f"{prefix}rejected_files").path,
        )
    log.info(
        "Loading %d records from %d files", report.records_loaded, report.files_loaded
    )
    return report
