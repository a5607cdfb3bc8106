"""Corpus pipeline from raw documents to training token ids: filter, deduplicate, decontaminate, tokenize.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the
last preserve the schema of ``documents``. Null and empty texts are dropped in the first stage and
duplicate rows in the third. Empty input produces an empty result.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitline.llm import bpe, decontamination, line_dedup, near_dedup, quality
from waitline.llm.queries import WORD_TOKENIZER, read_table, with_token_digests
from waitline.llm.word_cache import resolve_tokenizer_path
from waitline.sources.scratch import stage_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules (including null and empty texts) or are isolation forest outliers."""
    return quality.drop_low_quality(
        docs, quality.fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources and recompute ``n_chars``.

    Each shared line is kept in its first document so that a widely copied article is not lost entirely.
    Documents whose resulting text is blank or null are dropped.
    """
    stripped_df = line_dedup.strip_boilerplate(docs, keep_first=True)
    return stripped_df.filter(F.col("text").rlike(r"\S")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. Texts without words never match."""
    return near_dedup.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or one of its long lines. Null and empty texts never match."""
    benchmark_df = decontamination.add_long_lines_as_items(
        read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, benchmark_df)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ids, with digests of the ids and the decoded text. Null texts have no tokens."""
    return with_token_digests(
        bpe.round_trip(docs, resolve_tokenizer_path(WORD_TOKENIZER))
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result under ``spark.checkpoint.dir``.

    A stage's intermediate tables can be as large as its input, so they are deleted as soon as it finishes.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
