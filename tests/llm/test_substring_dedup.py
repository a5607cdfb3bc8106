"""Test suffix arrays against naive sorting, and substring deduplication against brute-force window counts."""

import re
from collections import Counter
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_documents_df,
    generate_text,
)
from waitline.llm import queries, substring_dedup
from waitline.llm.substring_dedup import remove_repeated_passages
from waitline.llm.suffix_array import compute_permuted_lcp, build_suffix_array


def brute_force_substring_dedup(rows, window_size):
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    window_counts = Counter(
        hash(text[start : start + window_size])
        for _, text in texts
        for start in range(len(text) - window_size + 1)
    )
    result = Counter()
    for doc_id, text in texts:
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window_size + 1):
            if window_counts[hash(text[start : start + window_size])] > 1:
                removed_mask[start : start + window_size] = True
        n_spans = sum(is_removed for is_removed, _ in groupby(removed_mask.tolist()))
        result[
            doc_id,
            len(text),
            int(removed_mask.sum()),
            n_spans,
            np.frombuffer(text, np.uint8)[~removed_mask].tobytes(),
        ] += 1
    return result


def brute_force_repeated_word_counts(rows, window_size):
    words_by_doc = [re.findall(r"[^\x20\x09-\x0D]+", row[1] or "") for row in rows]
    windows_by_doc = [
        [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        for words in words_by_doc
    ]
    window_counts = Counter(
        window for doc_windows in windows_by_doc for window in doc_windows
    )
    return [
        len(
            {
                start + offset
                for start, window in enumerate(doc_windows)
                if window_counts[window] > 1
                for offset in range(window_size)
            }
        )
        for doc_windows in windows_by_doc
    ]


def summary(result_df):
    return collect_row_counts(
        result_df.selectExpr("doc_id", "n_bytes", "n_removed", "size(spans)", "kept")
    )


@settings(deadline=None)
@given(st.text("abc", max_size=60), st.integers(1, 4))
def test_suffix_array_and_lcp_on_short_texts(pattern, repeats):
    text = pattern.encode() * repeats
    symbols = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(symbols)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    predecessors, lcp = compute_permuted_lcp(symbols, suffix_array)
    assert lcp.tolist() == [
        len(commonprefix([text[start:], text[prev_start:]]))
        for start, prev_start in enumerate(predecessors)
    ]


@pytest.mark.parametrize(
    "text",
    [
        generate_text(1, 900).encode() * 2,
        b"a" * 3000,
        b"ab" * 2000 + b"a",
        Random(0).randbytes(9000),
    ],
    ids=len,
)
def test_suffix_array_on_long_texts(text):
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_dedup_handles_min_length_overlaps_and_document_boundaries(spark):
    long_passage, short_passage, split_passage = (
        generate_text(seed, 200).encode("ascii", "ignore").decode()[:400]
        for seed in range(3)
    )
    texts = [
        f"<{long_passage}>",
        f"[{long_passage}]",
        f"<{short_passage[1:]}>",
        f"[{short_passage[1:]}]",
        split_passage,
        split_passage[:200],
        split_passage[200:],
    ]
    rows = list(
        enumerate(
            [*texts, "x" * 400, "y" * 401, "ab " * 9000 + "end", "\0" * 399, "\0" * 399]
        )
    )
    result = summary(remove_repeated_passages(create_documents_df(spark, rows)))
    assert result == brute_force_substring_dedup(rows, 400)
    assert [row[2] for row in sorted(result)] == [
        400,
        400,
        0,
        0,
        0,
        0,
        0,
        0,
        401,
        27000,
        0,
        0,
    ]


def test_finds_duplicates_adjacent_to_frequent_passage_across_salted_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "_SHARD_BYTES", 1)
    rng = Random(0)
    passage = "a passage that is on every page"
    contexts = ["".join(rng.choices("abc", k=20)) for _ in range(300)]
    rows = [(n, contexts[n] + passage + contexts[-1 - n]) for n in range(150)]
    assert summary(
        remove_repeated_passages(create_documents_df(spark, rows), 36, crowd=4)
    ) == brute_force_substring_dedup(rows, 36)


def test_dedup_handles_edge_case_rows(spark, no_docs):
    rows = [
        *EDGE_CASE_ROWS,
        (None, LONG_TEXT[4000:30000]),
        (0, generate_text(7, 120)[:500]),
    ]
    docs_df = create_documents_df(spark, rows, with_clashing_columns=True)
    assert summary(remove_repeated_passages(docs_df)) == brute_force_substring_dedup(
        rows, 400
    )
    assert remove_repeated_passages(no_docs).count() == 0


def test_repeated_passages_query_matches_brute_force(spark, small_dir):
    rows = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = Counter(
        (*row[:4], sha256(row[4]).hexdigest(), n_words, row[2] > 0 or n_words > 0)
        for row, n_words in zip(
            brute_force_substring_dedup(rows, 400),
            brute_force_repeated_word_counts(rows, 51),
            strict=True,
        )
    )
    assert collect_row_counts(queries.repeated_passages(spark, small_dir)) == expected


def test_reports_duplicates_over_fifty_words_even_if_too_short_to_remove(
    spark, tmp_path
):
    long_passage = [f"a{n}" for n in range(51)]
    short_passage = [f"b{n}" for n in range(50)]
    texts = [
        " ".join(["before", *long_passage]),
        "\t\n".join([*long_passage, "after"]),
        " ".join(short_passage),
        " ".join([*short_passage, "end"]),
    ]
    rows = list(enumerate([*texts, "y" * 401, generate_text(1, 300), None]))
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = sorted(queries.repeated_passages(spark, str(tmp_path)).collect())
    assert [row.n_removed for row in result] == [0, 0, 0, 0, 401, 0, 0]
    assert [row.n_repeated_words for row in result] == [51, 51, 0, 0, 0, 0, 0]
    assert [row.has_repeats for row in result] == [
        True,
        True,
        False,
        False,
        True,
        False,
        False,
    ]


def test_counts_repeated_words_adjacent_to_frequent_passage_across_salted_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "_SHARD_BYTES", 1)
    rng = Random(0)
    passage = generate_text(0, 31).split()
    contexts = [rng.choices(["a", "aa", "é"], k=20) for _ in range(300)]
    rows = [(n, " ".join(contexts[n] + passage + contexts[-1 - n])) for n in range(150)]
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows), crowd=4, min_words=36
    )
    assert collect_row_counts(result_df, "doc_id", "n_repeated_words") == Counter(
        enumerate(brute_force_repeated_word_counts(rows, 36))
    )


def test_counts_repeated_words_in_edge_case_rows(spark, no_docs):
    split_passage = generate_text("halved", 60).split()
    texts = [
        LONG_TEXT[4000:90000],
        "ab " * 9000 + "end",
        "x " * 51,
        "\0 " * 52,
        "y\u00a0" * 52,
    ]
    texts += map(" ".join, [split_passage, split_passage[:30], split_passage[30:]])
    rows = [*EDGE_CASE_ROWS, *((None, text) for text in texts)]
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows, with_clashing_columns=True), min_words=51
    )
    assert collect_row_counts(result_df, "doc_id", "n_repeated_words") == Counter(
        zip((row[0] for row in rows), brute_force_repeated_word_counts(rows, 51))
    )
    assert summary(result_df) == brute_force_substring_dedup(rows, 400)
    assert remove_repeated_passages(no_docs, min_words=51).count() == 0
