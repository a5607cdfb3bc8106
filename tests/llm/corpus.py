"""Synthetic documents for the tests."""

from collections import Counter
from random import Random

import pyarrow as pa
from pyspark.sql import functions as F

CLASHING_COLUMNS = """kept spans ids n_words n_lines n_rows positions row row_key text_hash line site tokens matches
    verdict component_id id_key text_key runs host salt members count""".split()

_SYLLABLES = "ka lo mi ru ste fan dor el ü qua bré ti on ez".split()


def generate_text(seed, n_words):
    """Generate sentences of random pseudo-words. Texts from different seeds have almost no overlap."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        word.title() + "." if rng.random() < 0.1 else word for word in words
    )


def replace_random_words(text, n_changes, seed):
    """Return the text with ``n_changes`` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for position in Random(seed).sample(range(len(words)), n_changes):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


LONG_TEXT = "\n".join(generate_text(f"long {line}", 500) for line in range(80))
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \n\t\n", ""),
    (4, LONG_TEXT, "a"),
    (5, generate_text(5, 120), "b"),
    (5, generate_text(5, 120), "b"),
    (6, generate_text(6, 120), "c"),
    (6, generate_text(66, 120), "d"),
    (None, generate_text(7, 120), "e"),
    (None, None, None),
    (-(2**63), "one", "f"),
]


def create_documents_df(spark, rows, with_clashing_columns=False):
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "source": pa.array(
            [row[2] if len(row) > 2 else "site" for row in rows], pa.string()
        ),
    }
    docs = spark.createDataFrame(pa.table(columns)).coalesce(3)
    return (
        docs.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("own")))
        if with_clashing_columns
        else docs
    )


def collect_row_counts(df, *columns):
    """Collect the given columns (all by default) into a Counter of row tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))
