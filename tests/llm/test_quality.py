"""Tests for text statistics against a reference implementation, and the isolation forest on held-out documents."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_documents_df,
    generate_text,
)
from waitline.llm import queries
from waitline.llm.isolation_forest import IsolationForest
from waitline.llm.quality import (
    QualityModel,
    drop_low_quality,
    fit_quality_model,
    score_quality,
    compute_text_statistics,
)

# Transformations that turn clean text into low-quality examples.
TEXT_CORRUPTIONS = [
    lambda text: text.replace(" ", " | "),
    lambda text: text.replace(" ", "#### "),
    str.upper,
]


def reference_text_statistics(text):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for offset in range(3)
    }
    n_dup_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        n_dup_lines,
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def mixed(spark):
    texts = ((n, generate_text(n, 100 + n % 200)) for n in range(900))
    return create_documents_df(
        spark,
        [
            (n, TEXT_CORRUPTIONS[n // 10 % 3](text) if n % 10 == 0 else text)
            for n, text in texts
        ],
    )


@pytest.fixture(scope="module")
def model(mixed):
    return fit_quality_model(
        mixed,
        mixed.filter("doc_id < 500").selectExpr(
            "doc_id", "int(doc_id % 10 > 0) AS quality"
        ),
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            ["a ", "b ", "a\n", "é", "#", "\n", "\r", "\x0b", "\xa0", "\x1c", "🙂"]
        ),
        max_size=40,
    )
)
def test_text_statistics_match_reference(parts):
    assert compute_text_statistics("".join(parts).encode())[
        :5
    ] == reference_text_statistics("".join(parts))


def test_base_rules_at_boundary_values(spark):
    def make_text(start, stop):
        return " ".join(f"w{n}" for n in range(start, stop))

    texts = [
        make_text(0, 49),
        make_text(0, 50),
        f"{make_text(0, 75)} {make_text(0, 25)}",
        f"{make_text(0, 74)} {make_text(0, 25)}",
    ]
    result = (
        score_quality(
            create_documents_df(spark, list(enumerate(texts))), QualityModel()
        )
        .orderBy("doc_id")
        .collect()
    )
    assert (
        [row.base_failed for row in result]
        == [not row.kept for row in result]
        == [True, False, False, True]
    )


def test_outliers_have_highest_anomaly_scores():
    points = np.vstack(
        [np.random.default_rng(0).normal(size=(500, 3)), [[9, 9, 0], [0, -9, 9]]]
    )
    scores = IsolationForest.fit(points, trees=50).score(points)
    assert set(np.argsort(scores)[-2:]) == {500, 501} and np.median(scores) < 0.5
    assert IsolationForest.fit(np.ones((9, 2)), trees=3).score(
        np.ones((1, 2))
    ) == pytest.approx(0.5)


def test_anomaly_score_increases_beyond_training_range():
    forest = IsolationForest.fit(
        np.random.default_rng(0).uniform(size=(300, 2)), trees=50
    )
    assert (
        np.diff(forest.score(np.array([[x, 0.5] for x in (0.5, 1, 2, 20)]))) > 0
    ).all()


def test_drops_corrupted_and_keeps_clean_held_out_documents(mixed, model):
    held_out_df = score_quality(mixed.filter("doc_id >= 500"), model).filter(
        "NOT base_failed"
    )
    confusion_matrix = collect_row_counts(
        held_out_df.selectExpr("doc_id % 10 > 0", "kept")
    )
    assert (
        confusion_matrix[True, False] == confusion_matrix[False, True] == 0
        and confusion_matrix[False, False] >= 25
    )


def test_threshold_is_calibrated_from_labels(mixed, model):
    lenient_model = fit_quality_model(
        mixed, mixed.selectExpr("doc_id", "1 AS quality"), max_fit_rows=300, trees=20
    )
    assert lenient_model.threshold > model.threshold
    assert score_quality(mixed, lenient_model).filter("kept = base_failed").count() == 0


def test_handles_edge_case_rows_and_labels(spark, odd_docs, no_docs, model):
    result = collect_row_counts(score_quality(odd_docs, model), "doc_id", "kept")
    assert result == Counter(
        (doc_id, len((text or "").split()) >= 50) for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert collect_row_counts(drop_low_quality(odd_docs, model), "kept") == {
        ("own",): 6
    }
    labels_df = spark.sql(
        "VALUES (NULL, 1), (4, NULL), (5, 1), (5, 0), (6, 1), (99, 0) AS t(doc_id, quality)"
    )
    assert fit_quality_model(odd_docs, labels_df, trees=5).forest.sample_size == 2
    assert fit_quality_model(no_docs, labels_df).forest is None
    assert score_quality(no_docs, model).count() == 0


def test_query_rejects_documents_labelled_low_quality(spark, medium_dir):
    scored_df = queries.quality_verdicts(spark, medium_dir).filter("NOT base_failed")
    confusion_matrix = collect_row_counts(
        scored_df.join(queries.read_table(spark, medium_dir, "labels"), "doc_id"),
        "quality",
        "kept",
    )
    assert (
        confusion_matrix[0, False] >= 9 * confusion_matrix[0, True]
        and confusion_matrix[1, True] >= 20 * confusion_matrix[1, False]
    )
