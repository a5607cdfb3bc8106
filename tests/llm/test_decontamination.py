"""Tests for pigeonhole matching, checked against a dynamic-programming edit distance reference."""

from collections import Counter
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_documents_df,
    replace_random_words,
    generate_text,
)
from waitline.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    find_contamination,
    substring_distance,
    add_long_lines_as_items,
    tokenize_words,
)


def reference_substring_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def create_benchmark_df(spark, rows):
    return create_documents_df(spark, rows).selectExpr("doc_id AS item_id", "text")


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert substring_distance(pattern, text) == reference_substring_distance(
        pattern, text
    )


def test_index_finds_all_matches_within_edit_budget():
    rng, n_matches = Random(1), 0
    for _ in range(300):
        items = [
            (item_id, " ".join(rng.choices("abc", k=rng.randint(1, 16))))
            for item_id in range(4)
        ]
        text = " ".join(rng.choices("abc", k=rng.randint(0, 90)))
        expected = set()
        for item_id, item_text in items:
            words = item_text.split()
            if (distance := reference_substring_distance(words, text.split())) <= len(
                words
            ) * 30 // 100:
                expected.add((item_id, distance, len(words)))
        assert set(BenchmarkIndex(items, 30).matches(text)) == expected
        n_matches += len(expected)
    assert 300 < n_matches < 1100


def test_tokenize_words_ignores_case_and_punctuation_and_splits_unspaced_scripts():
    assert tokenize_words("Straße,  NO_2!\n漢字x") == [
        "strasse",
        "no",
        "2",
        "漢",
        "字",
        "x",
    ]


def test_finds_contamination_within_edit_budget_regardless_of_block_size(spark):
    question = generate_text("question", 40)
    other_item = generate_text("other", 20)
    uppercased = question.upper().replace(" ", "\n")
    snippets = [
        uppercased,
        replace_random_words(question, 8, 1),
        replace_random_words(question, 9, 1),
        f"{other_item} {question}",
    ]
    docs = create_documents_df(
        spark,
        [
            (n, f"{generate_text(n, 50)} {text} {generate_text(-n - 1, 50)}")
            for n, text in enumerate(snippets)
        ],
    )
    benchmark_df = create_benchmark_df(
        spark, [(7, question), (8, other_item), (9, generate_text("unused", 30))]
    )
    for block_chars in (10**6, 300):
        result = (
            find_contamination(docs, benchmark_df, block_chars=block_chars)
            .orderBy("doc_id")
            .collect()
        )
        assert [(row.item_ids, row.min_distance) for row in result] == [
            ([7], 0),
            ([7], 8),
            ([], None),
            ([7, 8], 0),
        ]


def test_long_lines_match_only_when_added_as_items(spark):
    lines = [generate_text(1, 15), "Yes.", generate_text(2, 30)]
    docs = create_documents_df(spark, [(1, lines[0]), (2, "Yes.")])
    benchmark_df = create_benchmark_df(spark, [(1, "\n".join(lines))])
    assert drop_contaminated(docs, benchmark_df).count() == 2
    assert collect_row_counts(
        drop_contaminated(docs, add_long_lines_as_items(benchmark_df)), "doc_id"
    ) == {(2,): 1}


def test_handles_edge_case_rows_and_benchmark_items(spark, odd_docs, no_docs):
    suffix = LONG_TEXT[-200:].partition(" ")[2]
    benchmark_df = create_benchmark_df(
        spark,
        [(1, None), (2, "?!"), (3, suffix), (3, suffix), (None, generate_text(7, 120))],
    )
    result = find_contamination(odd_docs, benchmark_df).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert {row.doc_id: row.item_ids for row in result if row.contaminated} == {
        4: [3],
        None: [None],
    }
    for block_chars in (10**6, 700):
        clean_df = drop_contaminated(odd_docs, benchmark_df, block_chars=block_chars)
        assert (
            clean_df.columns == odd_docs.columns
            and clean_df.count() == len(EDGE_CASE_ROWS) - 2
        )
    assert find_contamination(no_docs, benchmark_df).count() == 0
    assert drop_contaminated(odd_docs, create_benchmark_df(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )
