"""Tests for cross-site boilerplate removal, using handcrafted rows and a reference SQL query."""

from collections import Counter

import duckdb

from tests.llm.corpus import EDGE_CASE_ROWS, collect_row_counts, create_documents_df
from waitline.llm import queries
from waitline.llm.line_dedup import remove_boilerplate, strip_boilerplate


def test_threshold_counts_distinct_sites_not_occurrences(spark):
    rows = [
        (n, f"own {n}\n\n  notice\r\nmotto\nmotto", site)
        for n, site in enumerate(["a", "b", ""])
    ]
    rows += [(n, "local\ntwo sites", "a") for n in range(3, 30)] + [
        (30, "two sites", "b")
    ]
    rows += [(31, "two sites\nnotice", None), (32, "notice", "a")]
    result = {
        row.doc_id: row[1:]
        for row in remove_boilerplate(
            create_documents_df(spark, rows), min_sites=3
        ).collect()
    }
    assert result[0] == ("own 0\n", 5, 3)
    assert result[3] == ("local\ntwo sites", 2, 0)
    assert result[31] == ("two sites", 2, 1)
    assert result[32] == ("", 1, 1)


def test_threshold_is_exact_with_low_precision_sketches(spark):
    site_counts = [5, 280, 295, 298, 299, 300, 301, 302, 305, 320, 900]
    rows = [
        (
            site,
            "\n".join(f"on {n} sites" for n in site_counts if site < n),
            f"site{site}",
        )
        for site in range(900)
    ]
    cleaned_df = remove_boilerplate(
        create_documents_df(spark, rows), min_sites=300, sketch_bits=6
    )
    assert cleaned_df.filter("doc_id = 0").first().text.split("\n") == [
        f"on {n} sites" for n in site_counts if n < 300
    ]


def test_keep_first_retains_shared_line_in_first_document(spark):
    docs = create_documents_df(
        spark, [(n, f"story\nby {n}", f"site{n}") for n in (3, 2, 4)]
    )
    stripped_df = strip_boilerplate(docs, min_sites=3, keep_first=True)
    assert set(collect_row_counts(stripped_df, "doc_id", "text")) == {
        (2, "story\nby 2"),
        (3, "by 3"),
        (4, "by 4"),
    }


def test_handles_document_with_many_lines(spark):
    unique_lines = [str(n) for n in range(150_000)]
    docs = create_documents_df(
        spark, [(1, "\nnotice\n".join(unique_lines), "a"), (2, "notice", "b")]
    )
    assert remove_boilerplate(docs, min_sites=2).filter(
        "doc_id = 1"
    ).first().text == "\n".join(unique_lines)


def test_handles_edge_case_rows(spark, no_docs):
    rows = [
        (doc_id, text and f"notice\n{text}", site)
        for doc_id, text, site in EDGE_CASE_ROWS
    ]
    docs = create_documents_df(spark, rows, with_clashing_columns=True)
    stripped_df = strip_boilerplate(docs, min_sites=3)
    assert stripped_df.columns == docs.columns
    assert collect_row_counts(
        stripped_df, "doc_id", "text", "source", "positions"
    ) == Counter((*row, "own") for row in EDGE_CASE_ROWS)
    row_counts = collect_row_counts(
        remove_boilerplate(docs, min_sites=3), "doc_id", "n_lines", "n_removed"
    )
    assert (
        row_counts[1, 0, 0]
        == row_counts[2, 1, 0]
        == row_counts[4, 81, 1]
        == row_counts[None, 2, 1]
        == 1
    )
    assert remove_boilerplate(no_docs).count() == 0


def test_query_uses_no_python_udfs_and_matches_reference_sql(spark, small_dir):
    result = queries.cross_site_lines(spark, small_dir)
    assert "Python" not in result._jdf.queryExecution().toString()
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small_dir}/documents.parquet").create_view("documents")
        expected = Counter(conn.sql(queries.CROSS_SITE_LINES_SQL).fetchall())
    assert collect_row_counts(result) == expected and any(row[-1] for row in expected)
