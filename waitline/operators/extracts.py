"""Validate and read monthly CSV extracts from the blocks produced by :mod:`waitline.operators.blocks`.

Blocks are parsed once. Both the audit and the lines are derived from the parsed blocks, so a job
that needs both materializes them first. Each file is mapped to the schema using its own header,
within a single Spark plan, regardless of how many distinct headers there are.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitline.functions import csv_text
from waitline.functions.text import strip_whitespace
from waitline.operators.extra_columns import map_to_columns
from waitline.operators.partitioning import broadcast_if_small
from waitline.schemas import HEADER_COLUMNS

# The 18-week and 52-week headers of each schema version. A file is assigned the first version
# whose 18-week header it contains, defaulting to the current version.
HEADER_VERSIONS = {
    "V1": ("Gt 18 Weeks", "Gt 52 Weeks"),
    "V2": (">=18 Weeks", ">=52 Weeks"),
    "V3": ("Gt18Weeks", "Gt52Weeks"),
}
CURRENT_HEADER_VERSION = "V3"

# Strings that senders use for a missing value.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
)

AUDIT_COLUMNS = ("file_path", "status", "byte_count", "record_count", "short_records")


def parse_blocks(blocks: DataFrame) -> DataFrame:
    """Replace each block's text with ``records`` (arrays of fields), record counts and a block-level ``status``."""
    header_width = F.size(csv_text.split_fields(F.col("header")))
    is_malformed = F.expr("exists(records, fields -> size(fields) > width)") | F.col(
        "is_open"
    )
    status = (
        F.when(F.col("header") == "", "empty")
        .when(is_malformed, "malformed")
        .otherwise("loaded")
    )
    return (
        blocks.withColumns(
            {
                "records": F.transform(
                    csv_text.split_records("block"), csv_text.split_fields
                ),
                "width": header_width,
                "is_open": csv_text.has_unclosed_quote(F.col("block")),
            }
        )
        .withColumns(
            {
                "status": F.coalesce("fault", status),
                "n_records": F.size("records"),
                "n_short": F.expr(
                    "size(filter(records, fields -> size(fields) < width))"
                ),
            }
        )
        .drop("block", "fault", "width", "is_open")
    )


def audit_files(parsed: DataFrame) -> DataFrame:
    """Aggregate parsed blocks to one row per file, with :data:`AUDIT_COLUMNS` and the ``header``.

    The status is the first match among ``ignored`` (not a top-level ``RTT_*.csv``),
    ``bad_encoding`` (not UTF-8), ``empty``, ``malformed`` (an unclosed quote, or a record with more
    fields than the header) and ``loaded``. Records are counted for loaded files only.
    """
    detail_exprs = {
        "record_count": "sum(n_records) - 1",
        "short_records": "sum(n_short)",
        "header": "header",
    }
    file_stats = (
        parsed.withColumn(
            "of_file", F.expr("if(status = 'malformed', 'loaded', status)")
        )
        .groupBy("file_path", "byte_count", "of_file", "header")
        .agg(
            F.expr("if(bool_or(status = 'malformed'), 'malformed', of_file) AS status"),
            *(F.expr(f"{sql} AS any_{name}") for name, sql in detail_exprs.items()),
        )
    )
    loaded_only_exprs = (
        f"if(status = 'loaded', any_{name}, NULL) AS {name}" for name in detail_exprs
    )
    return file_stats.selectExpr(
        "file_path", "status", "byte_count", *loaded_only_exprs
    )


def rejected_files(audit: DataFrame) -> DataFrame:
    """Return the files that match the extract naming pattern but cannot be loaded, with the reason."""
    rejected = audit.filter("status NOT IN ('loaded', 'ignored')")
    return rejected.selectExpr("file_path", "status AS reason", "byte_count")


def build_header_report(audit: DataFrame) -> DataFrame:
    """Report each loaded file's schema version and its missing and extra columns."""
    missing_headers = F.array_except(_expected_headers(), "headers")
    return _normalize_headers(audit.filter("status = 'loaded'")).select(
        "file_path",
        "schema_version",
        F.array_join(F.sort_array(missing_headers), "|").alias("missing_columns"),
        F.array_join(F.sort_array("extra_headers"), "|").alias("extra_columns"),
        (F.size(missing_headers) == 0).alias("is_complete"),
    )


def count_extra_headers(audit: DataFrame) -> DataFrame:
    """Return each ``column_name`` outside the expected nine, with the ``file_count`` of loaded files that have it."""
    names = _normalize_headers(audit.filter("status = 'loaded'")).select(
        F.explode("extra_headers").alias("column_name")
    )
    return names.groupBy("column_name").agg(F.count("*").alias("file_count"))


def extract_lines(
    parsed: DataFrame, stored_names: Mapping[str | None, str]
) -> DataFrame:
    """Return the raw lines of the files with audit status ``loaded``, leaving values as strings.

    A line is keyed by ``source_file`` and ``record_no``, which do not depend on when or how the
    file was loaded; its ``row_id`` is null. ``stored_names`` comes from
    :func:`waitline.operators.extra_columns.assign_column_names`. Records are not shuffled unless
    the block offsets of the split files are too large to broadcast.
    """
    whole_files = parsed.filter("is_whole AND status = 'loaded'").withColumn(
        "records_before", F.lit(0)
    )
    split_files = parsed.filter("NOT is_whole")
    valid_blocks = whole_files.unionByName(
        split_files.join(
            broadcast_if_small(_compute_block_offsets(split_files)),
            ["file_path", "block_number"],
        )
    )

    def find_header_indexes(headers: Column) -> Column:
        return F.transform(
            headers, lambda name: F.array_position("headers", name).cast("int") - 1
        )

    def field_sql(index_sql: str) -> str:
        value = f"get(fields, {index_sql})"
        return f"if({value} IN {NULL_MARKERS}, NULL, {value})"

    extras_sql = f"map_from_arrays(extra_headers, transform(extra_at, place -> {field_sql('place')}))"
    known_columns = (
        F.expr(field_sql(f"known_at[{index}]")).alias(name)
        for index, name in enumerate(HEADER_COLUMNS.values())
    )
    return (
        _normalize_headers(valid_blocks)
        .withColumns(
            {
                "known_at": find_header_indexes(_expected_headers()),
                "extra_at": find_header_indexes(F.col("extra_headers")),
            }
        )
        .select("*", F.posexplode("records").alias("position", "fields"))
        .withColumn("record_no", F.col("records_before") + F.col("position"))
        .filter("record_no > 0")
        .withColumn("extras", F.expr(f"if(size(extra_at) > 0, {extras_sql}, NULL)"))
        .select(
            F.lit(None).cast("bigint").alias("row_id"),
            *known_columns,
            F.col("file_path").alias("source_file"),
            "record_no",
            *map_to_columns(F.col("extras"), stored_names),
        )
    )


def _compute_block_offsets(blocks: DataFrame) -> DataFrame:
    """Compute ``records_before`` for each block of the valid files. The window only sees one small row per block."""
    file_window = Window.partitionBy("file_path")
    offsets = blocks.select(
        "file_path",
        "block_number",
        (
            F.sum("n_records").over(file_window.orderBy("block_number"))
            - F.col("n_records")
        ).alias("records_before"),
        F.bool_and(F.col("status") == "loaded").over(file_window).alias("is_sound"),
    )
    return offsets.filter("is_sound").drop("is_sound")


def _expected_headers() -> Column:
    return F.lit(list(HEADER_COLUMNS))


def _normalize_headers(df: DataFrame) -> DataFrame:
    """Parse ``header`` into ``schema_version``, ``headers`` renamed to the current version, and ``extra_headers``."""
    raw_headers = csv_text.split_fields(F.col("header"))
    trimmed_headers = F.transform(
        raw_headers, lambda name: strip_whitespace(F.btrim(name, F.lit("\ufeff")))
    )
    schema_version = F.coalesce(
        *(
            F.when(F.array_contains("headers", over_18), name)
            for name, (over_18, _) in HEADER_VERSIONS.items()
        ),
        F.lit(CURRENT_HEADER_VERSION),
    )
    rename_clauses = " ".join(
        f"WHEN schema_version = '{version}' AND name = '{old}' THEN '{new}'"
        for version, old_names in HEADER_VERSIONS.items()
        for old, new in zip(old_names, HEADER_VERSIONS[CURRENT_HEADER_VERSION])
        if old != new
    )
    return (
        df.withColumn("headers", trimmed_headers)
        .withColumn("schema_version", schema_version)
        .withColumn(
            "headers",
            F.expr(f"transform(headers, name -> CASE {rename_clauses} ELSE name END)"),
        )
        .withColumn("extra_headers", F.array_except("headers", _expected_headers()))
    )
