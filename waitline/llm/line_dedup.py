"""Boilerplate removal: drop lines that appear on many different sites.

A line repeated a million times on one site may be content, whereas a line shared by many sites is
typically a cookie notice or a licence. Distinct sites per line are estimated with HyperLogLog
sketches, which are built per task and merged by Spark, so very frequent lines cause no skew. Only
lines whose estimate is too close to the threshold are recounted exactly. Everything runs in the JVM.

Lines are split on line feeds and compared after trimming ASCII whitespace. Blank lines are never
removed. Rows with a null site do not contribute to the counts, but still have boilerplate removed.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitline.operators.partitioning import broadcast_if_small
from waitline.sources.scratch import stage_to_parquet

# Two hashes from different families, 96 bits in total: enough to avoid collisions at web scale.
_LINE_KEY = ["line_hash", "line_check"]
_SKETCH_MARGIN_STD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = 10,
    keep_first: bool = False,
    sketch_bits: int = 12,
) -> DataFrame:
    """Return ``doc_id``, the cleaned ``text``, the original ``n_lines`` and ``n_removed`` for each input row.

    A line is boilerplate if it occurs under at least ``min_sites`` distinct values of ``site_col``.
    With ``keep_first``, the document with the smallest id retains the line, so one copy of a widely
    syndicated article is preserved. Each sketch has ``2 ** sketch_bits`` registers.

    A null text stays null and has zero lines; a cleaned text may be empty. Rows with null or
    duplicate ids are all returned, each cleaned according to its own text.
    """
    texts = docs.select("doc_id", "text")
    joined, positions = _join_boilerplate_positions(
        texts, _cuts(docs, site_col, min_sites, keep_first, sketch_bits)
    )
    return joined.select(
        texts["doc_id"],
        _remove_lines_at(texts["text"], positions).alias("text"),
        F.coalesce(F.array_size(F.split(texts["text"], "\n")), F.lit(0))
        .cast("bigint")
        .alias("n_lines"),
        F.coalesce(F.array_size(positions), F.lit(0)).cast("bigint").alias("n_removed"),
    )


def strip_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = 10,
    keep_first: bool = False,
    sketch_bits: int = 12,
) -> DataFrame:
    """Clean ``text`` as :func:`remove_boilerplate` does, preserving all other columns."""
    joined, positions = _join_boilerplate_positions(
        docs, _cuts(docs, site_col, min_sites, keep_first, sketch_bits)
    )
    cleaned_row = F.struct(docs["*"]).withField(
        "text", _remove_lines_at(docs["text"], positions)
    )
    return joined.select(cleaned_row.alias("row")).select("row.*")


def _cuts(
    docs: DataFrame, site_col: str, min_sites: int, keep_first: bool, sketch_bits: int
) -> DataFrame:
    """Return the sorted ``positions`` of boilerplate lines for each ``doc_id`` and ``text_hash`` that has any."""
    texts = docs.select("doc_id", "text", F.col(site_col).cast("string").alias("site"))
    lines = (
        texts.withColumn("text_hash", F.xxhash64("text"))
        .select(
            "doc_id",
            "text_hash",
            "site",
            F.posexplode(F.split("text", "\n")).alias("position", "line"),
        )
        .withColumn("line", F.btrim("line", F.lit(" \t\r\v\f")))
        .filter("line <> ''")
        .withColumns({"line_hash": F.xxhash64("line"), "line_check": F.hash("line")})
    )
    lines = stage_to_parquet(lines.drop("line"))
    boilerplate_lines = lines.join(
        broadcast_if_small(_find_cross_site_lines(lines, min_sites, sketch_bits)),
        _LINE_KEY,
    )
    if keep_first:
        boilerplate_lines = boilerplate_lines.filter(
            "doc_id IS DISTINCT FROM first_doc_id"
        )
    return boilerplate_lines.groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_set("position")).alias("positions")
    )


def _find_cross_site_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return the key and smallest document id of each line that occurs on at least ``min_sites`` sites."""
    margin = max(
        1.0, min_sites * _SKETCH_MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    )
    # Hash the site first, because HLL sketches ignore empty strings.
    site_hash = F.when(F.col("site").isNotNull(), F.xxhash64("site"))
    approx_counts = stage_to_parquet(
        lines.groupBy(*_LINE_KEY)
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg(site_hash, sketch_bits)).alias(
                "n_sites"
            ),
            F.min("doc_id").alias("first_doc_id"),
        )
        .filter(F.col("n_sites") >= min_sites - margin)
    )
    is_above_margin = F.col("n_sites") > min_sites + margin
    exact_counts = (
        lines.join(
            broadcast_if_small(approx_counts.filter(~is_above_margin).drop("n_sites")),
            _LINE_KEY,
        )
        .groupBy(*_LINE_KEY, "first_doc_id")
        .agg(F.count_distinct("site").alias("n_sites"))
        .filter(F.col("n_sites") >= min_sites)
    )
    return (
        approx_counts.filter(is_above_margin).unionByName(exact_counts).drop("n_sites")
    )


def _join_boilerplate_positions(
    docs: DataFrame, positions_df: DataFrame
) -> tuple[DataFrame, Column]:
    """Left-join the positions onto ``docs``. Return the result and its positions column, null for clean rows."""
    positions_df = positions_df.select(
        F.struct("doc_id", "text_hash").alias("row_key"), "positions"
    )
    join_key = F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("text_hash"))
    # Use a shuffle hash join to avoid sorting the texts.
    return (
        docs.join(
            positions_df.hint("shuffle_hash"),
            join_key == positions_df["row_key"],
            "left",
        ),
        positions_df["positions"],
    )


def _remove_lines_at(text: Column, positions: Column) -> Column:
    """Remove the lines at the given positions, in time linear in the length of the text."""

    def filter_lines(lines: Column) -> Column:
        kept_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.transform(kept_positions, lambda position: F.get(lines, position))

    # Transforming a one-element array binds the lines to a variable, so the text is split once, not once per position.
    kept_lines = F.transform(F.array(F.split(text, "\n")), filter_lines)[0]
    return F.when(positions.isNull(), text).otherwise(F.array_join(kept_lines, "\n"))
