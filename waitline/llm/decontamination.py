"""Detect benchmark items in training documents using approximate matching.

An item of n words may occur with up to k = floor(n * max_error_pct / 100) word substitutions,
insertions or deletions. If it is split into k + 1 segments, at least one must then match exactly. One
Aho-Corasick pass finds the segments of all items, and Myers' bit-parallel edit distance verifies the
words around each hit. No occurrence within the edit budget is missed.

Words are runs of letters and digits, or single Chinese and Japanese characters. Case, punctuation
and whitespace are ignored. Null texts and items have no words, and an item without words matches
nothing.
"""

import math
import re
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from functools import cached_property, reduce

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitline.llm.tasks import prepare_workers, text_or_empty, values_of
from waitline.sources.scratch import stage_to_parquet

_CJK_RANGES = "぀-ヿ㐀-鿿"
_CJK_CHARACTER_PATTERN = re.compile(f"[{_CJK_RANGES}]")
_WORD_PATTERN = re.compile(r"[^\W_]+")
_MATCHES_TYPE = pa.list_(
    pa.struct(
        [("item_id", pa.int64()), ("distance", pa.int32()), ("n_words", pa.int32())]
    )
)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    max_error_pct: int = 20,
    block_chars: int = 4_000_000,
) -> DataFrame:
    """Check every row's ``text`` against all ``items`` (``item_id``, ``text``).

    Returns one row per input row, including null and duplicate ids: ``doc_id``, ``contaminated``, the
    sorted ``item_ids`` found, ``min_distance`` (null if none), and ``matches`` with each item's
    minimum edit ``distance`` and its ``n_words``. Duplicate items are reported once.

    Items are broadcast in blocks of about ``block_chars`` characters, with one pass over the
    documents per block. With a single block, the documents are not shuffled.
    """
    checked_docs, matches = _with_matches(
        docs.select("doc_id", "text"), items, max_error_pct, block_chars
    )
    return checked_docs.select("doc_id", matches.alias("matches")).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "array_distinct(matches.item_id) AS item_ids",
        "array_min(matches.distance) AS min_distance",
        "matches",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    max_error_pct: int = 20,
    block_chars: int = 4_000_000,
) -> DataFrame:
    """Return the rows for which :func:`find_contamination` finds no match, keeping all columns."""
    checked_docs, matches = _with_matches(docs, items, max_error_pct, block_chars)
    return checked_docs.filter(F.size(matches) == 0).select(docs["*"])


def add_long_lines_as_items(items: DataFrame, min_words: int = 13) -> DataFrame:
    """Return the items plus each of their lines with at least ``min_words`` words, under the same ``item_id``.

    Use this after removing lines from the documents: the remaining lines of a quoted item still leak it.
    """
    lines = items.filter(F.col("text").contains("\n")).select(
        "item_id", F.explode(F.split("text", "\n")).alias("text")
    )
    return items.select("item_id", "text").unionByName(
        lines.filter(F.regexp_count("text", F.lit(r"\S+")) >= min_words)
    )


def tokenize_words(text: str) -> list[str]:
    """Split a text into the case-folded words used for matching."""
    return _WORD_PATTERN.findall(
        _CJK_CHARACTER_PATTERN.sub(r" \g<0> ", text.casefold())
    )


def substring_distance(pattern: Sequence[Hashable], text: Iterable[Hashable]) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of the text (Myers, 1999).

    Each column of the distance matrix is stored as two bit vectors, marking its positive and negative
    vertical deltas. Python's arbitrary-precision integers allow patterns of any length.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << len(pattern) - 1
    vertical_pos, vertical_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diagonal_zero = (
            ((match_mask & vertical_pos) + vertical_pos ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        distance += bool(horizontal_pos & last_bit) - bool(horizontal_neg & last_bit)
        min_distance = min(min_distance, distance)
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & full_mask
        vertical_neg = diagonal_zero & horizontal_pos << 1 & full_mask
    return min_distance


class BenchmarkIndex:
    """Index of benchmark item segments. It is serialized as plain text; each worker builds the automaton lazily."""

    def __init__(self, items: Sequence[tuple[int | None, str]], max_error_pct: int):
        self._items = items
        self._max_error_pct = max_error_pct

    def matches(self, text: str) -> list[tuple[int | None, int, int]]:
        """Return the id, edit distance and word count of every item that matches within its edit budget."""
        words, results = tokenize_words(text), []
        for item_index, starts in self._implied_starts(words).items():
            item_id, item_text = self._items[item_index]
            pattern = tokenize_words(item_text)
            max_edits = self._budget(pattern)
            windows = _find_candidate_windows(starts, len(pattern), max_edits)
            distance = min(
                substring_distance(pattern, words[start:stop])
                for start, stop in windows
            )
            if distance <= max_edits:
                results.append((item_id, distance, len(pattern)))
        return results

    def _budget(self, words: list[str]) -> int:
        return len(words) * self._max_error_pct // 100

    def _implied_starts(self, words: list[str]) -> dict[int, set[int]]:
        """Map each item with a matching segment to the word offsets at which the item would start."""
        starts = defaultdict(set)
        if not len(self._automaton):
            return starts
        padded_text = f" {' '.join(words)} "
        char_offset = 0
        word_offset = 0
        for match_end, postings in self._automaton.iter(padded_text):
            word_offset += padded_text.count(" ", char_offset, match_end)
            char_offset = match_end
            for item_index, segment_end in postings:
                starts[item_index].add(word_offset - segment_end)
        return starts

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        postings_by_segment = defaultdict(list)
        for item_index, (_, text) in enumerate(self._items):
            if words := tokenize_words(text):
                n_segments = self._budget(words) + 1
                boundaries = [
                    len(words) * i // n_segments for i in range(n_segments + 1)
                ]
                for start, end in zip(boundaries, boundaries[1:]):
                    postings_by_segment[f" {' '.join(words[start:end])} "].append(
                        (item_index, end)
                    )
        automaton = ahocorasick.Automaton()
        for segment, postings in postings_by_segment.items():
            automaton.add_word(segment, postings)
        automaton.make_automaton()
        return automaton


def _find_candidate_windows(
    starts: set[int], length: int, max_edits: int
) -> Iterator[tuple[int, int]]:
    """Yield the windows that could contain a match, merging overlapping ones so no word is checked twice."""
    first, *rest = sorted(starts)
    last = first
    for start in rest:
        if start - last > length + 2 * max_edits:
            yield max(first - max_edits, 0), last + length + max_edits
            first = start
        last = start
    yield max(first - max_edits, 0), last + length + max_edits


def _with_matches(
    docs: DataFrame, items: DataFrame, max_error_pct: int, block_chars: int
) -> tuple[DataFrame, Column]:
    """Return the documents and their matches column. Only the last block is still in memory when it is evaluated."""
    if not 0 <= max_error_pct < 100:
        raise ValueError("max_error_pct must be at least 0 and below 100.")
    prepare_workers(docs.sparkSession)
    items = items.select(
        F.col("item_id").cast("bigint"), text_or_empty("text").alias("text")
    )
    n_blocks = max(
        1,
        math.ceil(
            (items.agg(F.sum(F.length("text") + 1)).first()[0] or 0) / block_chars
        ),
    )

    def broadcast_index(block: int) -> Broadcast:
        block_items = (
            items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
            )
            .distinct()
            .collect()
        )
        return docs.sparkSession.sparkContext.broadcast(
            BenchmarkIndex([*map(tuple, block_items)], max_error_pct)
        )

    digest = F.unhex(F.md5(text_or_empty("text")))
    block_matches = []
    for index in map(broadcast_index, range(n_blocks - 1)):
        block_matches.append(
            stage_to_parquet(
                docs.select(
                    digest.alias("digest"),
                    F.explode(_build_matches_column(index)).alias("match"),
                )
            )
        )
        index.destroy()
    matches = _build_matches_column(broadcast_index(n_blocks - 1))
    if block_matches:
        staged_matches = (
            reduce(DataFrame.union, block_matches)
            .groupBy("digest")
            .agg(F.collect_set("match").alias("matches"))
        )
        staged_matches = stage_to_parquet(staged_matches)
        docs = docs.join(staged_matches, digest == staged_matches["digest"], "left")
        matches = F.concat(matches, F.coalesce(staged_matches["matches"], F.array()))
    return docs, F.sort_array(F.array_distinct(matches))


def _build_matches_column(index: Broadcast) -> Column:
    @F.arrow_udf("array<struct<item_id: bigint, distance: int, n_words: int>>")
    def find_matches(texts: pa.Array) -> pa.Array:
        return pa.array(
            [index.value.matches(text) for text in values_of(texts)], _MATCHES_TYPE
        )

    return find_matches(text_or_empty("text"))
