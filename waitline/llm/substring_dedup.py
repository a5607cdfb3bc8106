"""Exact substring deduplication: use suffix arrays to remove long passages that repeat in the corpus.

A *window* is a substring of ``min_length`` bytes. A suffix array over the whole corpus would not fit
on one machine, so windows are partitioned into small shards that co-locate identical windows:

1. A window's *anchor* is its minimizer, the minimum hash of its long substrings. Identical windows have
   the same anchor, and adjacent ones usually do. Windows whose anchor occurs once cannot be duplicates.
2. The remaining windows are routed to the shard of one text chunk that contains their anchor. Anchors
   along a shared passage pick the same chunk, so the passage is shuffled as one contiguous *piece*.
3. A suffix array is built per shard; adjacent suffixes with a long enough common prefix are duplicates.
   Identical pieces are duplicates in full, so only one copy is sorted.
4. A hot anchor is salted across multiple shards. These shards also emit a 128-bit fingerprint for each
   distinct window, and a window emitted by two or more of them is also a duplicate.

Running the same steps on words instead of bytes finds multi-word repeats that are too short to remove
or that differ in whitespace.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from waitline.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from waitline.llm.tasks import (
    bytes_or_empty,
    batch_by_size,
    map_groups,
    map_rows,
    prepare_workers,
    iter_rows,
)
from waitline.operators.partitioning import join_skewed_summary
from waitline.sources.scratch import stage_to_parquet, stage_result

# Composite key: the ID (unique in valid input) plus a hash that distinguishes rows with null or duplicate IDs.
_ROW_KEY = ["id_key", "text_key"]
_KEY_SCHEMA = "id_key bigint, text_key int"

_PLACE_WINDOWS = 4096
_SHARD_BYTES = 1 << 19
_HASH_BATCH_SIZE = 1 << 15
_HASH_BASE = 0x9E3779B97F4A7C15


class _WindowUnit(NamedTuple):
    """The unit (byte or word) in which window lengths and offsets are measured.

    ``hashes`` and ``symbols`` map each unit of the split texts to an integer. Hashes are consistent
    across tasks but may collide; symbols are small and collision-free, but valid only within one call.
    """

    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    hashes: Callable[[Iterable[Sequence]], np.ndarray]
    symbols: Callable[[Iterable[Sequence]], np.ndarray]


def _byte_values(texts: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(texts), np.uint8)


def _byte_symbols(texts: Iterable[bytes]) -> np.ndarray:
    return _byte_values(texts).astype(np.int16)


def _word_hashes(texts: Iterable[list[bytes]]) -> np.ndarray:
    return np.fromiter(map(crc32, chain.from_iterable(texts)), np.uint32)


def _word_symbols(texts: Iterable[list[bytes]]) -> np.ndarray:
    return (
        pa.array(list(chain.from_iterable(texts)), pa.large_binary())
        .dictionary_encode()
        .indices.to_numpy()
    )


_BYTE_UNIT = _WindowUnit(bytes, bytes, _byte_values, _byte_symbols)
_WORD_UNIT = _WindowUnit(bytes.split, b" ".join, _word_hashes, _word_symbols)


def remove_repeated_passages(
    docs_df: DataFrame,
    min_length: int = 400,
    crowd: int = 128,
    min_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also occurs at another position.

    Texts are compared as UTF-8 bytes, and matches never cross document boundaries. All occurrences are
    removed, including overlapping ones and those within a single document. ``crowd`` is the skew
    threshold: anchors with more occurrences are salted. It affects performance, not the result.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans``
    (``start``, exclusive ``stop``) and the ``kept`` bytes, which may begin or end mid-character.
    Null text is treated as empty. IDs may be null or duplicated; a duplicate row counts as another
    occurrence of its text.

    If ``min_words`` is set, a second pass adds ``n_repeated_words``: the number of words covered by a
    sequence of ``min_words`` words that also occurs at another position, ignoring differences in ASCII
    whitespace. This pass does not remove any text.
    """
    texts = docs_df.select(
        F.col("doc_id").cast("bigint"), bytes_or_empty("text").alias("text")
    ).withColumns(
        {
            "id_key": F.coalesce("doc_id", F.lit(0)),
            "text_key": F.hash(F.isnull("doc_id"), "text"),
        }
    )

    def with_spans(
        df: DataFrame, output_col: str, unit: _WindowUnit, window_length: int
    ) -> DataFrame:
        spans_df = stage_result(
            docs_df.sparkSession,
            lambda: _find_repeated_spans(texts, unit, window_length, crowd),
        )
        return df.join(
            spans_df.withColumnRenamed("spans", output_col).hint("shuffle_hash"),
            _ROW_KEY,
            "left",
        )

    def remove_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, byte_spans, *word_span_lists in rows:
            removed_spans = list(_merged(byte_spans or []))
            boundaries = [
                0,
                *(offset for span in removed_spans for offset in span),
                len(text),
            ]
            kept_bytes = b"".join(
                text[start:stop]
                for start, stop in zip(boundaries[::2], boundaries[1::2])
            )
            word_counts = (
                sum(stop - start for start, stop in _merged(spans or []))
                for spans in word_span_lists
            )
            yield doc_id, len(text), len(text) - len(
                kept_bytes
            ), removed_spans, kept_bytes, *word_counts

    annotated_df = with_spans(texts, "byte_spans", _BYTE_UNIT, min_length)
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, spans array<struct<start: int, stop: int>>, kept binary"
    if min_words is not None:
        annotated_df = with_spans(annotated_df, "word_spans", _WORD_UNIT, min_words)
        schema += ", n_repeated_words bigint"
    return map_rows(annotated_df.drop(*_ROW_KEY), remove_spans, schema)


def _find_repeated_spans(
    texts: DataFrame, unit: _WindowUnit, min_length: int, crowd: int
) -> DataFrame:
    """Return the ``spans`` covered by duplicate windows for each row that has any. Spans may overlap."""
    routes_df = stage_to_parquet(
        _assign_runs_to_shards(
            stage_to_parquet(_find_anchored_runs(texts, unit, min_length)), crowd
        )
    )
    candidates_df = stage_to_parquet(
        _search_shards(_pieces(texts, routes_df, unit, min_length), unit, min_length)
    )
    fingerprinted_df = candidates_df.filter("fingerprint IS NOT NULL")
    duplicate_keys_df = (
        fingerprinted_df.groupBy("fingerprint").count().filter("count > 1")
    )
    repeats_df = candidates_df.filter("fingerprint IS NULL").unionByName(
        join_skewed_summary(
            fingerprinted_df, duplicate_keys_df, "fingerprint", "left_semi"
        )
    )
    return repeats_df.groupBy(*_ROW_KEY).agg(
        F.collect_set(F.array("start", "stop")).alias("spans")
    )


def _find_anchored_runs(
    texts: DataFrame, unit: _WindowUnit, min_length: int
) -> DataFrame:
    """Find runs of consecutive windows, from ``start`` to exclusive ``stop``, that share an ``anchor``.

    A run has ``weight`` 2 if its anchor occurs in it more than once, as in periodic text.
    """
    prepare_workers(texts.sparkSession)

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _AnchorFinder(unit, min_length)
        split_rows = (
            (id_key, text_key, unit.split(text))
            for id_key, text_key, text in iter_rows(batches)
        )
        chunks = (
            (
                id_key,
                text_key,
                start,
                text[start : start + _PLACE_WINDOWS + min_length - 1],
            )
            for id_key, text_key, text in split_rows
            for start in range(0, len(text) - min_length + 1, _PLACE_WINDOWS)
        )
        runs = map(
            finder.runs,
            batch_by_size(chunks, lambda chunk: len(chunk[3]), _HASH_BATCH_SIZE),
        )
        for run_batches in batch_by_size(
            runs, lambda columns: len(columns[0]), 1 << 15
        ):
            columns = [np.concatenate(column) for column in zip(*run_batches)]
            yield pa.record_batch(
                columns, [*_ROW_KEY, "start", "stop", "anchor", "weight"]
            )

    schema = f"{_KEY_SCHEMA}, start int, stop int, anchor bigint, weight tinyint"
    return texts.select(*_ROW_KEY, "text").mapInArrow(find_runs, schema)


class _AnchorFinder:
    """Finds anchors using polynomial hashes of fixed-length substrings, computed from prefix sums.

    Hash collisions add work but do not affect correctness.
    """

    def __init__(self, unit: _WindowUnit, min_length: int):
        self._unit = unit
        self._min_length = min_length
        self._choices = 1 << max((min_length // 3).bit_length() - 1, 0)
        capacity = _HASH_BATCH_SIZE + _PLACE_WINDOWS + min_length
        self._powers = np.cumprod(np.full(capacity, _HASH_BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(capacity, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        ) * np.uint64(_HASH_BASE)

    def runs(self, chunks: list[tuple]) -> list[np.ndarray]:
        """Compute the columns of :func:`_find_anchored_runs` for text chunks that are at least one window long."""
        id_keys, text_keys, starts, texts = zip(*chunks)
        unit_hashes = self._unit.hashes(texts)
        prefix_sums = np.zeros(len(unit_hashes) + 1, np.uint64)
        np.cumsum(self._powers[: len(unit_hashes)] * unit_hashes, out=prefix_sums[1:])
        width = self._min_length - self._choices + 1
        min_hashes = hashes = (
            (prefix_sums[width:] - prefix_sums[:-width])
            * self._inverse_powers[: len(prefix_sums) - width]
        ).view(np.int64)
        for power in range(self._choices.bit_length() - 1):
            min_hashes = np.minimum(
                min_hashes[: -(1 << power)], min_hashes[1 << power :]
            )

        chunk_ends = np.cumsum([len(text) for text in texts])
        chunk_starts = np.append(0, chunk_ends[:-1])
        window_stops = chunk_ends - self._min_length + 1
        is_boundary = np.concatenate(
            [[True], min_hashes[1:] != min_hashes[:-1], [True]]
        )
        is_boundary[chunk_starts] = is_boundary[window_stops] = True
        boundaries = np.flatnonzero(is_boundary)
        anchor_repeats = np.logical_or.reduceat(
            (hashes[: len(min_hashes)] == min_hashes) & ~is_boundary[1:],
            boundaries[:-1],
        )
        chunk_indices = np.searchsorted(chunk_ends, boundaries[:-1], side="right")
        valid_runs = np.flatnonzero(boundaries[:-1] < window_stops[chunk_indices])
        chunk_indices = chunk_indices[valid_runs]
        offsets = (np.array(starts) - chunk_starts)[chunk_indices]
        return [
            np.array(id_keys, np.int64)[chunk_indices],
            np.array(text_keys, np.int32)[chunk_indices],
            (boundaries[valid_runs] + offsets).astype(np.int32),
            (boundaries[valid_runs + 1] + offsets).astype(np.int32),
            min_hashes[boundaries[valid_runs]],
            anchor_repeats[valid_runs] + np.int8(1),
        ]


def _assign_runs_to_shards(runs_df: DataFrame, crowd: int) -> DataFrame:
    """Assign each run with a shared anchor to a shard, and collect the sorted ``runs`` for each row.

    Runs are flattened as start, stop, home (the shard key) and salt. The salt is 0 unless the anchor is hot.
    """
    chunk_id = F.xxhash64(*_ROW_KEY, F.expr(f"start div {_PLACE_WINDOWS}"))
    shared_anchors_df = (
        runs_df.groupBy("anchor")
        .agg(F.sum("weight").alias("n"), F.min(chunk_id).alias("home"))
        .filter("n > 1")
    )
    # Round up to a power of two so that anchors along the same passage usually get the same salt count.
    n_salts = f"shiftleft(1L, int(ceil(log2(n / {crowd}))))"
    salt = F.expr(f"if(n > {crowd}, 1 + pmod(xxhash64(place), {n_salts}), 0)")
    return (
        join_skewed_summary(runs_df, shared_anchors_df, "anchor")
        .withColumn("place", chunk_id)
        .groupBy(*_ROW_KEY)
        .agg(
            F.flatten(
                F.sort_array(F.collect_set(F.array("start", "stop", "home", salt)))
            ).alias("runs")
        )
    )


def _pieces(
    texts: DataFrame, routes_df: DataFrame, unit: _WindowUnit, min_length: int
) -> DataFrame:
    """Extract the bytes of the routed windows, merging adjacent runs for the same shard into one piece.

    Each window belongs to at most one piece.
    """

    def extract_pieces(rows: Iterator[tuple]) -> Iterator[tuple]:
        for id_key, text_key, text, runs in rows:
            merged_runs = []
            for start, stop, *shard_key in zip(
                runs[::4], runs[1::4], runs[2::4], runs[3::4]
            ):
                if merged_runs and merged_runs[-1][1:] == [start, *shard_key]:
                    merged_runs[-1][1] = stop
                else:
                    merged_runs.append([start, stop, *shard_key])
            units = unit.split(text)
            for start, stop, home_shard, salt in merged_runs:
                yield home_shard, salt, salt > 0, id_key, text_key, start, unit.join(
                    units[start : stop + min_length - 1]
                )

    routed_df = texts.join(routes_df.hint("shuffle_hash"), _ROW_KEY).select(
        *_ROW_KEY, "text", "runs"
    )
    return map_rows(
        routed_df,
        extract_pieces,
        f"home bigint, salt bigint, salted boolean, {_KEY_SCHEMA}, start int, piece binary",
    )


def _search_shards(pieces: DataFrame, unit: _WindowUnit, min_length: int) -> DataFrame:
    """Find duplicate spans within each shard.

    Spans with a ``fingerprint`` are only candidates: they are duplicates if another shard emits the same one.
    """

    def search_partition(groups: Iterator[Iterator[tuple]]) -> Iterator[tuple]:
        for shard in batch_by_size(
            map(_cap_duplicate_pieces, groups),
            lambda group: sum(len(p[-1]) for p in group),
            _SHARD_BYTES,
        ):
            yield from _search_shard(
                [piece for group in shard for piece in group], unit, min_length
            )

    return map_groups(
        pieces,
        ["home", "salt"],
        search_partition,
        f"{_KEY_SCHEMA}, start int, stop int, fingerprint binary",
    )


def _cap_duplicate_pieces(pieces: Iterable[tuple]) -> list[tuple]:
    """Keep at most two copies of each piece. Duplicate rows share a key and a result, so two are enough."""
    return [
        piece for piece, count in Counter(pieces).items() for _ in range(min(count, 2))
    ]


def _search_shard(
    pieces: list[tuple], unit: _WindowUnit, min_length: int
) -> Iterator[tuple]:
    locations_by_piece = defaultdict(list)
    for *location, piece in pieces:
        locations_by_piece[piece].append(location)
    texts = list(map(unit.split, locations_by_piece))
    for text, locations in zip(texts, locations_by_piece.values()):
        if len(locations) > 1:
            yield from (
                (id_key, text_key, start, start + len(text), None)
                for _, id_key, text_key, start in locations
            )

    # max() selects a salted location if there is one, so the piece's window fingerprints are still emitted.
    is_salted, id_keys, text_keys, starts = zip(*map(max, locations_by_piece.values()))
    sizes = np.array([len(text) + 1 for text in texts])
    ends = np.cumsum(sizes)
    raw_symbols = unit.symbols(texts)
    symbols = np.insert(raw_symbols, np.cumsum(sizes - 1), raw_symbols.max() + 1)

    predecessors, lcp = compute_permuted_lcp(symbols, build_suffix_array(symbols))
    is_window = np.repeat(ends, sizes) - np.arange(len(symbols)) > min_length
    matches_predecessor = is_window & (lcp >= min_length)
    is_duplicate = matches_predecessor.copy()
    is_duplicate[predecessors[matches_predecessor]] = True

    offsets = (np.array(starts) - (ends - sizes)).tolist()
    run_starts, run_stops = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    for piece_idx, position, stop in zip(
        np.searchsorted(ends, run_starts, side="right").tolist(),
        run_starts.tolist(),
        run_stops.tolist(),
    ):
        yield id_keys[piece_idx], text_keys[piece_idx], offsets[
            piece_idx
        ] + position, offsets[piece_idx] + stop - 1 + min_length, None
    distinct_starts = np.flatnonzero(
        np.repeat(is_salted, sizes) & is_window & ~matches_predecessor
    )
    for piece_idx, position in zip(
        np.searchsorted(ends, distinct_starts, side="right").tolist(),
        distinct_starts.tolist(),
    ):
        start = offsets[piece_idx] + position
        local_start = start - starts[piece_idx]
        window = unit.join(texts[piece_idx][local_start : local_start + min_length])
        yield id_keys[piece_idx], text_keys[
            piece_idx
        ], start, start + min_length, xxh3_128_digest(window)


def _merged(spans: list[list[int]]) -> Iterator[tuple[int, int]]:
    """Merge overlapping or adjacent spans into maximal intervals."""
    current = None
    for start, stop in sorted(spans):
        if current and start > current[1]:
            yield current
            current = None
        current = (current[0], max(current[1], stop)) if current else (start, stop)
    if current:
        yield current
