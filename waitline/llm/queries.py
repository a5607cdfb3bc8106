"""Corpus operators with default settings, each exposed as a function of a SparkSession and a data directory.

A data directory contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``NAME.parquet``.
Tokenizer files are loaded from the directory set by ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waitline.llm import (
    bpe,
    decontamination,
    html_templates,
    line_dedup,
    near_dedup,
    quality,
    substring_dedup,
    token_files,
    warc,
    warc_derivatives,
)
from waitline.llm.word_cache import resolve_tokenizer_path
from waitline.sources.inputs import get_input_path
from waitline.sources.scratch import create_scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

# DuckDB SQL equivalent of cross_site_lines, using exact counts instead of sketches.
CROSS_SITE_LINES_SQL = """
WITH split AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed FROM split
), judged AS (
    SELECT *, trimmed IN (
        SELECT trimmed FROM lines WHERE trimmed <> '' GROUP BY trimmed HAVING count(DISTINCT source) >= 10
    ) AS removed
    FROM lines
)
SELECT doc_id,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '') END AS text,
       count(line) AS n_lines,
       count(*) FILTER (removed) AS n_removed
FROM (SELECT doc_id FROM documents) LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(get_input_path(data_dir, table))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that each document contains with at most 20% of their words changed."""
    docs_df = read_table(spark, data_dir, "documents")
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs_df, benchmark_df).drop("matches")


def cross_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in ten or more sources from each document."""
    return line_dedup.remove_boilerplate(read_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    tokens_df = bpe.round_trip(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    return with_token_digests(tokens_df).drop("packed_ids")


def with_token_digests(tokens_df: DataFrame) -> DataFrame:
    """Add SHA-256 digests to the output of :func:`waitline.llm.bpe.round_trip` and drop the decoded text."""
    return tokens_df.select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "packed_ids",
    )


def binary_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read them back and return each document's offset and checksum."""
    output_dir = create_scratch_folder(spark)
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        resolve_tokenizer_path(BYTE_TOKENIZER),
    )
    return token_files.read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("packed_ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics, anomaly score and quality filter decision."""
    docs_df = read_table(spark, data_dir, "documents")
    scored_df = quality.score_quality(
        docs_df,
        quality.fit_quality_model(docs_df, read_table(spark, data_dir, "labels")),
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return scored_df.select(
        *leading_cols, *(name for name in scored_df.columns if name not in leading_cols)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is retained as the group's representative."""
    return near_dedup.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated passages of at least 400 bytes, and hash the remaining text.

    Words in repeated passages of more than 50 words are also counted, whether or not they are removed.
    ``has_repeats`` flags documents with either kind of repeat.
    """
    return substring_dedup.remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_words=51
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "n_repeated_words",
        "n_removed > 0 OR n_repeated_words > 0 AS has_repeats",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, excluding site template boilerplate."""
    return html_templates.extract_main_text(read_table(spark, data_dir, "pages"))


def build_derivative_index(responses_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the derivatives of WARC response records to an empty directory, then read them back as an index."""
    manifest = warc.write_archives(
        warc_derivatives.build_derivatives(responses_df), output_dir
    )
    return warc.read_archives(manifest).select(
        warc.extract_header_field("WARC-Type").alias("warc_type"),
        warc.extract_header_field("WARC-Record-ID").alias("record_id"),
        warc.extract_header_field("WARC-Refers-To").alias("refers_to"),
        warc.extract_header_field("WARC-Concurrent-To").alias("concurrent_to"),
        warc.extract_header_field("WARC-Target-URI").alias("url"),
        warc.extract_header_field("WARC-Date").alias("warc_date"),
        warc.extract_header_field("WARC-Source-Payload-Digest").alias(
            "source_payload_digest"
        ),
        warc.extract_header_field("WARC-Block-Digest").alias("block_digest"),
        F.length("block").cast("bigint").alias("n_bytes"),
        F.col("block").cast("string").alias("content"),
        "fault",
    )
