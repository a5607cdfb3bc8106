"""Quality filtering: two fixed rules, followed by an isolation forest over text statistics.

Hand-tuned limits on symbols, capitals or word length do not transfer between corpora. The forest
learns which combinations are anomalous in this corpus, and labelled documents calibrate the threshold.

Texts are split into words on ASCII whitespace. A null text has no words, so it fails the fixed rules.
The result depends only on the text, so duplicate rows get the same result, with or without a ``doc_id``.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitline.llm.isolation_forest import IsolationForest
from waitline.llm.tasks import (
    collect_bounded_sample,
    bytes_or_empty,
    batch_by_size,
    map_rows,
    prepare_workers,
    values_of,
)
from waitline.operators.partitioning import broadcast_if_small
from waitline.sources.scratch import stage_to_parquet

_SYMBOLS = b"#*$%&|<>"
_WHITESPACE_BYTES = string.whitespace.encode()
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# One mask row per byte class: whitespace and UTF-8 continuation bytes, symbols, capitals, punctuation.
_BYTE_CLASSES = np.array(
    [
        [byte in class_bytes for byte in range(256)]
        for class_bytes in (
            _WHITESPACE_BYTES + _CONTINUATION_BYTES,
            _SYMBOLS,
            string.ascii_uppercase.encode(),
            string.punctuation.encode(),
        )
    ],
    np.int64,
)
_SCORE_BINS = 1000


class TextStatistics(NamedTuple):
    """Counts used for quality filtering. Fields are scalars for one text, or arrays for a batch."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_capitals: int
    n_punctuation: int


@dataclass(frozen=True)
class BaseRules:
    """Fixed rules that reject a text if it is too short or has too many words in repeated trigrams."""

    min_words: int = 50
    max_repeat_pct: int = 50

    def failed(self, stats: TextStatistics) -> np.ndarray:
        """Return whether each text fails either rule."""
        return (stats.n_words < self.min_words) | (
            100 * stats.n_repeat_words > self.max_repeat_pct * stats.n_words
        )


@dataclass(frozen=True)
class QualityModel:
    """A model that rejects texts scoring at or above ``threshold``. Without a forest, every text scores 0."""

    rules: BaseRules = BaseRules()
    forest: IsolationForest | None = None
    threshold: float = 1.0

    def score(self, stats: TextStatistics) -> np.ndarray:
        """Return each text's anomaly score."""
        return (
            self.forest.score(_compute_ratio_features(stats))
            if self.forest
            else np.zeros(len(stats.n_words))
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    rules: BaseRules = BaseRules(),
    max_fit_rows: int = 20_000,
    trees: int = 100,
) -> QualityModel:
    """Fit a model on the documents that appear in ``labels`` (``doc_id``, ``quality`` 0 or 1) and pass the fixed rules.

    The forest is trained on at most ``max_fit_rows`` good documents, sampled by hash. Low-quality
    documents are excluded because they form large clusters that the forest would treat as normal. The
    threshold minimises misclassifications across both classes. Null labels are ignored, and conflicting
    labels resolve to the lower one. With fewer than two good documents, only the fixed rules apply.
    """
    doc_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("min(int(quality)) > 0 AS good"))
    )
    labelled_docs = docs.select("doc_id", bytes_or_empty("text").alias("text")).join(
        broadcast_if_small(doc_labels), "doc_id"
    )

    def build_examples(rows: Iterator[tuple]) -> Iterator[tuple]:
        rows_with_stats = (
            (doc_id, is_good, compute_text_statistics(text))
            for doc_id, text, is_good in rows
        )
        return (
            (doc_id, is_good, list(stats))
            for doc_id, is_good, stats in rows_with_stats
            if not rules.failed(stats)
        )

    examples = stage_to_parquet(
        map_rows(
            labelled_docs,
            build_examples,
            "doc_id bigint, good boolean, counts array<bigint>",
        )
    )
    sample = collect_bounded_sample(examples.filter("good"), max_fit_rows)
    if len(sample) < 2:
        return QualityModel(rules)
    forest = IsolationForest.fit(
        _compute_ratio_features(_stack_statistics([row.counts for row in sample])),
        trees,
    )
    return QualityModel(
        rules, forest, _calibrate_threshold(examples, QualityModel(rules, forest))
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, the :class:`TextStatistics` fields, ``base_failed``, ``kept`` and ``anomaly_score`` per row."""
    return docs.select(
        "doc_id", _build_verdict_column(docs, model).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as kept, preserving all columns. Requires no shuffle."""
    return docs.filter(_build_verdict_column(docs, model)["kept"])


def compute_text_statistics(text: bytes) -> TextStatistics:
    """Compute the statistics of one UTF-8 text. Blank lines are not counted."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n_skipped_bytes, n_symbols, n_capitals, n_punctuation = (
        _BYTE_CLASSES @ byte_counts
    ).tolist()
    return TextStatistics(
        n_words=len(words),
        word_chars=len(text) - n_skipped_bytes,
        n_symbols=n_symbols,
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_words_in_repeated_trigrams(words),
        n_lines=len(lines),
        n_capitals=n_capitals,
        n_punctuation=n_punctuation,
    )


def _count_words_in_repeated_trigrams(words: list[bytes]) -> int:
    n_words = len(words)
    if n_words < 4:
        return 0
    word_ids = np.fromiter(map({}.setdefault, words, count()), np.int64, n_words)
    bigrams = word_ids[:-2] * n_words + word_ids[1:-1]
    if n_words**3 >= 2**63:
        bigrams = np.unique(bigrams, return_inverse=True)[1]
    trigrams = bigrams * n_words + word_ids[2:]
    order = np.argsort(trigrams)
    duplicate_indices = np.flatnonzero(trigrams[order[1:]] == trigrams[order[:-1]])
    is_repeated = np.zeros(n_words, bool)
    is_repeated[
        np.concatenate([order[duplicate_indices], order[duplicate_indices + 1]])[
            :, None
        ]
        + np.arange(3)
    ] = True
    return int(np.count_nonzero(is_repeated))


def _stack_statistics(stats: list) -> TextStatistics:
    return TextStatistics(
        *np.array(stats, np.int64).reshape(-1, len(TextStatistics._fields)).T
    )


def _compute_ratio_features(stats: TextStatistics) -> np.ndarray:
    """Build the forest's feature matrix. All features are ratios, so length alone does not make a text anomalous."""
    n_words = np.maximum(stats.n_words, 1)
    n_chars = np.maximum(stats.word_chars, 1)
    return np.column_stack(
        [
            stats.word_chars / n_words,
            stats.n_symbols / n_words,
            stats.n_repeat_words / n_words,
            stats.n_dup_lines / np.maximum(stats.n_lines, 1),
            stats.n_capitals / n_chars,
            stats.n_punctuation / n_chars,
        ]
    )


def _calibrate_threshold(examples: DataFrame, model: QualityModel) -> float:
    """Return the median of the thresholds that minimise misclassifications, using a per-label score histogram."""

    def bin_scores(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in batch_by_size(rows, lambda row: 1, 4096):
            is_good, stats = zip(*batch)
            yield from zip(
                is_good,
                (model.score(_stack_statistics(stats)) * _SCORE_BINS)
                .astype(int)
                .tolist(),
            )

    binned_scores = map_rows(
        examples.select("good", "counts"), bin_scores, "good boolean, step int"
    )
    errors = np.zeros(_SCORE_BINS + 1, np.int64)
    for is_good, score_bin, n_examples in (
        binned_scores.groupBy("good", "step").count().collect()
    ):
        errors[
            slice(score_bin + 1) if is_good else slice(score_bin + 1, None)
        ] += n_examples
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] / _SCORE_BINS)


def _build_verdict_column(docs: DataFrame, model: QualityModel) -> Column:
    prepare_workers(docs.sparkSession)
    stats_schema = ", ".join(f"{name} bigint" for name in TextStatistics._fields)

    @F.arrow_udf(
        f"{stats_schema}, base_failed boolean, kept boolean, anomaly_score double"
    )
    def score_texts(texts: pa.Array) -> pa.Array:
        stats = _stack_statistics(
            [compute_text_statistics(text) for text in values_of(texts)]
        )
        failed = model.rules.failed(stats)
        scores = model.score(stats)
        return pa.StructArray.from_arrays(
            [*stats, failed, ~failed & (scores < model.threshold), scores],
            [*TextStatistics._fields, "base_failed", "kept", "anomaly_score"],
        )

    return score_texts(bytes_or_empty("text"))
