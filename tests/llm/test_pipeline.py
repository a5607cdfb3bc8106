"""End-to-end pipeline tests on a synthetic corpus with one test case for each stage."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_documents_df,
    replace_random_words,
    generate_text,
)
from waitline.llm.queries import WORD_TOKENIZER
from waitline.llm.word_cache import resolve_tokenizer_path

BENCHMARK_QUESTION = generate_text("question", 30)


def write_input_tables(spark, data_dir, rows):
    docs = create_documents_df(spark, rows, with_clashing_columns=True).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    docs.selectExpr("doc_id", "int(doc_id < 900) AS quality").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.range(1).select(
        F.col("id").alias("item_id"), F.lit(BENCHMARK_QUESTION).alias("text")
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return docs


def test_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    clean_texts = {n: generate_text(n, 200) for n in range(80)}
    footer = generate_text("footer", 8)
    shared_article = generate_text("story", 200)
    rows = [
        (n, f"{text}\n{footer}", f"site{n % 12}") for n, text in clean_texts.items()
    ]
    rows += [
        (100, clean_texts[1]),
        (101, replace_random_words(clean_texts[2], 2, 0)),
        (
            102,
            f"{generate_text(102, 200)} {replace_random_words(BENCHMARK_QUESTION, 2, 0)}",
        ),
    ]
    rows += [(200 + n, shared_article, f"site{n}") for n in range(12)]
    rows += [
        (900 + n, generate_text(900 + n, 200).upper().replace(" ", "### "))
        for n in range(5)
    ] + [(910, "Too short.")]
    write_input_tables(spark, tmp_path, rows)

    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(WORD_TOKENIZER)))
    expected = clean_texts | {0: f"{clean_texts[0]}\n{footer}", 200: shared_article}
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {
        row.doc_id: np.frombuffer(row.packed_ids, "<u4").tolist() for row in result
    } == {doc_id: tokenizer.encode(text).ids for doc_id, text in expected.items()}


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    docs = write_input_tables(spark, tmp_path, EDGE_CASE_ROWS)
    id_counts = Counter((row[0],) for row in EDGE_CASE_ROWS)
    expected = {
        "quality_rules": Counter(
            (row[0],) for row in EDGE_CASE_ROWS if len(row[1] or "") > 100
        ),
        "line_dedup": Counter(
            (row[0],) for row in EDGE_CASE_ROWS if (row[1] or "").strip()
        ),
        "near_dedup": id_counts - Counter([(5,)]),
        "decontamination": id_counts,
        "bpe": id_counts,
    }
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, str(tmp_path))
        assert Counter((row.doc_id,) for row in result.collect()) == expected[name]
        assert name == "bpe" or result.dtypes == docs.dtypes


def test_handles_empty_input(spark, tmp_path):
    write_input_tables(spark, tmp_path, [])
    assert not collect_row_counts(corpus_pipeline.run(spark, str(tmp_path)))
