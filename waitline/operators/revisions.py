"""Compare published issues of the monthly files with existing data and upsert the revisions.

An issue is a file version identified by ``source_file`` and ``issued_at``. It may contain duplicate
lines with the same ``row_id``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitline.functions.months import monthly_file_name
from waitline.functions.numbers import try_sum_columns
from waitline.operators.cleaning import process
from waitline.operators.partitioning import broadcast_if_small
from waitline.schemas import CELL_KEYS, COUNT_COLUMNS, HEADER_COLUMNS, LINE_COLUMNS
from waitline.settings import PUBLICATION_LAG_MONTHS


def build_publication_window(
    spark: SparkSession,
    run_date: date,
    months: int = 12,
    lag_months: int = PUBLICATION_LAG_MONTHS,
) -> DataFrame:
    """Return the last ``months`` calendar months published by the run date, with their file names."""
    if months < 1:
        raise ValueError(f"At least one month must be wanted, not {months}.")
    month = F.add_months(F.lit(run_date.replace(day=1)), -F.col("id").cast("int"))
    return spark.range(lag_months, lag_months + months, numPartitions=1).select(
        month.alias("month"), monthly_file_name(month).alias("source_file")
    )


def filter_to_window(lines: DataFrame, publication_window: DataFrame) -> DataFrame:
    """Filter lines to the source files in :func:`build_publication_window`, regardless of reporting period."""
    window_files = publication_window.select("source_file")
    return _filter_to_files(lines, F.broadcast(window_files))


def newest_issues(issued_lines: DataFrame) -> DataFrame:
    """Return the lines of each file's latest issue, deduplicated by ``row_id``.

    Joins to the per-file maximum because a window function would put a whole month in one task.
    """
    latest_issues = issued_lines.groupBy("source_file").agg(
        F.max("issued_at").alias("issued_at")
    )
    latest_lines = issued_lines.join(
        broadcast_if_small(latest_issues), ["source_file", "issued_at"], "left_semi"
    )
    return latest_lines.dropDuplicates(["row_id"]).select(*issued_lines.columns)


def compute_window_coverage(
    publication_window: DataFrame, existing_lines: DataFrame, issued_lines: DataFrame
) -> DataFrame:
    """Label each month of :func:`build_publication_window` as ``held``, ``on_offer`` or ``missing``."""
    existing_counts = (
        filter_to_window(existing_lines, publication_window)
        .groupBy("source_file")
        .agg(F.count("*").alias("held_rows"))
    )
    issued_counts = (
        filter_to_window(issued_lines, publication_window)
        .groupBy("source_file", "issued_at")
        .agg(F.count_distinct("row_id").alias("lines"))
        .groupBy("source_file")
        .agg(
            F.count("*").alias("issue_count"),
            F.max_by("lines", "issued_at").alias("offered_rows"),
        )
    )
    status = F.when(F.col("held_rows") > 0, "held").when(
        F.col("issue_count") > 0, "on_offer"
    )
    return (
        publication_window.join(existing_counts, "source_file", "left")
        .join(issued_counts, "source_file", "left")
        .select("month", "source_file", "held_rows", "issue_count", "offered_rows")
        .fillna(0)
        .withColumn("status", status.otherwise("missing"))
    )


def diff_revisions(existing_lines: DataFrame, issued_lines: DataFrame) -> DataFrame:
    """Return the cells that the latest issue of each existing file would add, remove or change.

    Both sides are cleaned first to ignore formatting differences, then summed in a single aggregation.
    """
    existing_files, issued_files = (
        lines.select("source_file").distinct()
        for lines in (existing_lines, issued_lines)
    )
    common_files = broadcast_if_small(existing_files.join(issued_files, "source_file"))
    old_lines = _filter_to_files(existing_lines, common_files)
    new_lines = newest_issues(_filter_to_files(issued_lines, common_files))
    combined_lines = old_lines.selectExpr(*LINE_COLUMNS, "'old' AS side").unionByName(
        new_lines.selectExpr(*LINE_COLUMNS, "'new' AS side")
    )
    side_sums = {
        f"{side}_{column}": F.expr(f"try_sum(if(side = '{side}', {column}, NULL))")
        for column in COUNT_COLUMNS
        for side in ("old", "new")
    }
    change_type = (
        F.when(F.col("only_new"), "added")
        .when(F.col("only_old"), "removed")
        .when(
            F.expr(
                " OR ".join(
                    f"old_{column} IS DISTINCT FROM new_{column}"
                    for column in COUNT_COLUMNS
                )
            ),
            "changed",
        )
    )
    return (
        process(combined_lines)
        .groupBy("source_file", *CELL_KEYS)
        .agg(
            *(value.alias(name) for name, value in side_sums.items()),
            *(
                F.expr(f"every(side = '{side}') AS only_{side}")
                for side in ("old", "new")
            ),
        )
        .select("source_file", *CELL_KEYS, change_type.alias("change_type"), *side_sums)
        .filter("change_type IS NOT NULL")
    )


def aggregate_existing_cells(existing_lines: DataFrame) -> DataFrame:
    """Sum the counts of the existing lines per cell, as the baseline before any upsert."""
    cells = (
        process(existing_lines)
        .groupBy(*CELL_KEYS)
        .agg(*try_sum_columns(*COUNT_COLUMNS))
    )
    return cells.selectExpr(
        "*", "cast(NULL AS TIMESTAMP_NTZ) AS issued_at", "'kept' AS action"
    )


def aggregate_issued_cells(issued_lines: DataFrame) -> DataFrame:
    """Sum the counts per cell and issue time, using the schema of :func:`aggregate_existing_cells`."""
    deduplicated = (
        process(issued_lines)
        .select("row_id", *CELL_KEYS, *COUNT_COLUMNS, "issued_at")
        .distinct()
    )
    cells = deduplicated.groupBy(*CELL_KEYS, "issued_at").agg(
        *try_sum_columns(*COUNT_COLUMNS)
    )
    return cells.selectExpr(
        *CELL_KEYS, *COUNT_COLUMNS, "issued_at", "'inserted' AS action"
    )


def upsert_cells(existing_cells: DataFrame, issued_cells: DataFrame) -> DataFrame:
    """Upsert the latest issue of each cell, leaving cells that appear in no issue unchanged.

    The latest version is selected with ``max``, so merging whole issues is idempotent and order-independent.
    """
    merged = (
        existing_cells.unionByName(issued_cells)
        .groupBy(*CELL_KEYS)
        .agg(
            F.max(F.struct("issued_at", *COUNT_COLUMNS)).alias("newest"),
            F.bool_or(F.col("action") != "inserted").alias("was_held"),
        )
    )
    action = (
        F.when(F.col("newest.issued_at").isNull(), "kept")
        .when(F.col("was_held"), "updated")
        .otherwise("inserted")
    )
    latest_columns = (f"newest.{name}" for name in (*COUNT_COLUMNS, "issued_at"))
    return merged.select(*CELL_KEYS, *latest_columns, action.alias("action"))


def _filter_to_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    return lines.join(files, "source_file", "left_semi").select(*lines.columns)


def flag_existing_lines(lines: DataFrame, existing_lines: DataFrame) -> DataFrame:
    """Add ``already_held``, true if an existing line matches on all nine values (null-safe).

    Assumes ``lines`` is small. Existing lines are prefiltered by hash to minimize the shuffle.
    """
    join_key = F.struct(*HEADER_COLUMNS.values()).alias("values")
    hashes = broadcast_if_small(
        lines.select(F.xxhash64(join_key).alias("hash")).distinct()
    )
    candidates = (
        existing_lines.select(join_key, F.xxhash64(join_key).alias("hash"))
        .join(hashes, "hash", "left_semi")
        .distinct()
    )
    joined = lines.select("*", join_key).join(candidates, "values", "left")
    return joined.select(
        *lines.columns, F.col("hash").isNotNull().alias("already_held")
    )
