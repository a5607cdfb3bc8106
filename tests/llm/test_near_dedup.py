"""Tests for the Chosen Path similarity join, checked against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_documents_df,
    replace_random_words,
    generate_text,
)
from waitline.llm import near_dedup, queries
from waitline.llm.chosen_paths import ChosenPathLSH, compute_minhash_signature
from waitline.llm.components import connected_components
from waitline.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups


def brute_force_duplicate_groups(rows):
    shingle_sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets.items(), 2):
        n_shared = len(shingles_a & shingles_b)
        if (
            n_shared
            and 100 * n_shared >= 75 * (len(shingles_a) + len(shingles_b) - n_shared)
            and groups[a] is not groups[b]
        ):
            merged_group = groups[a] | groups[b]
            groups |= dict.fromkeys(merged_group, merged_group)
    return Counter(
        (n, len(shingle_sets[n]), min(groups[n]), n == min(groups[n]))
        for n in shingle_sets
    )


def test_similarity_threshold_short_texts_and_transitive_matches(spark):
    words = [f"w{n}" for n in range(400)]
    texts = [
        " ".join(words[:44]),
        " ".join(words[:34]),
        " ".join(words[100:145]),
        " ".join(words[100:134]),
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(200, 300, 10)]
    texts += [
        "Two words",
        "two\t\x0bWORDS ",
        "words two",
        "É b",
        "é b",
        "a\xa0b",
        "",
        "",
        None,
    ]
    rows = list(enumerate(texts))
    result = collect_row_counts(
        find_near_duplicate_groups(create_documents_df(spark, rows))
    )
    assert result == brute_force_duplicate_groups(rows)
    assert {
        (1, 30, 0, False),
        (3, 30, 3, True),
        (13, 96, 4, False),
        (15, 1, 14, False),
    } <= set(result)


def test_large_cluster_with_outliers_is_split_and_compared_in_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "_BLOCK_SHINGLES", 20 * near_dedup._MIN_WEIGHT)
    base_text = generate_text("crowd", 300)
    texts = [replace_random_words(base_text, 1, n) for n in range(90)] + [
        replace_random_words(base_text, 6 + n % 8, n) for n in range(90, 140)
    ]
    texts += [base_text] * 20 + [generate_text(n, 80) for n in range(20)]
    Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    expected = brute_force_duplicate_groups(rows)
    assert (
        collect_row_counts(
            find_near_duplicate_groups(
                create_documents_df(spark, rows), ChosenPathLSH(node_limit=4)
            )
        )
        == expected
    )
    assert 30 < sum(is_kept for *_, is_kept in expected) < 65


def test_lsh_reaches_target_recall_at_similarity_threshold():
    lsh = ChosenPathLSH()
    rng = np.random.default_rng(0)
    n_pairs = 1000
    shingle_hashes = rng.integers(0, 2**64, (n_pairs, 200), np.uint64)
    signatures = np.array(
        [
            compute_minhash_signature(doc_hashes)
            for pair in shingle_hashes
            for doc_hashes in (pair[:175], pair[25:])
        ]
    )
    roots = lsh.roots()
    doc_indices = np.repeat(np.arange(len(signatures)), len(roots))
    nodes, doc_indices = lsh.descend(
        np.tile(roots, len(signatures)), doc_indices, signatures, lsh.depths[-1]
    )
    nodes_by_doc = np.split(nodes, np.flatnonzero(np.diff(doc_indices)) + 1)
    shares_node = np.array(
        [
            bool(set(a.tolist()) & set(b.tolist()))
            for a, b in zip(nodes_by_doc[::2], nodes_by_doc[1::2])
        ]
    )
    meets_min_agreement = (signatures[::2] == signatures[1::2]).sum(
        axis=1
    ) >= lsh.min_agreement
    assert (shares_node & meets_min_agreement).mean() >= lsh.recall - 0.007


def test_distinct_single_shingle_texts_have_few_minhash_collisions():
    a, b = (
        compute_minhash_signature(np.array([high_bits << 48 | 0xABCD << 32], np.uint64))
        for high_bits in (1, 2)
    )
    assert (a == b).sum() <= 1


def test_connected_components_on_long_shuffled_chain(spark):
    ids = Random(0).sample(range(200), 200)
    edges_df = spark.createDataFrame(
        [*zip(ids, ids[1:]), (500, 501), (501, 500), (7, 7)], "a bigint, b bigint"
    )
    assert collect_row_counts(connected_components(edges_df)) == Counter(
        [*((n, 0) for n in range(1, 200)), (501, 500)]
    )


def test_handles_edge_case_rows(spark):
    extra_rows = [
        (40, replace_random_words(LONG_TEXT, 300, 1)),
        (41, generate_text(66, 120)),
        (42, generate_text(7, 120)),
    ]
    docs = create_documents_df(
        spark, EDGE_CASE_ROWS + extra_rows, with_clashing_columns=True
    )
    groups = collect_row_counts(
        find_near_duplicate_groups(docs), "doc_id", "component_id", "kept"
    )
    representatives = Counter((row[0], row[0], True) for row in EDGE_CASE_ROWS)
    assert groups == representatives + Counter(
        [(40, 4, False), (41, 6, False), (42, 42, True)]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == Counter(
        {row[:2] for row in EDGE_CASE_ROWS} | {extra_rows[2]}
    )


def test_handles_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).count() == 0


def test_query_matches_brute_force(spark, small_dir):
    rows = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_row_counts(
        queries.near_duplicates(spark, small_dir)
    ) == brute_force_duplicate_groups(rows)
