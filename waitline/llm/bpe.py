"""Byte-pair encoding and decoding with the vocabulary and merges of a ``tokenizer.json`` file.

This module implements merging and decoding. Normalisation and pre-tokenization are delegated to the
steps declared in the file, so the Unicode tables match those used to build the vocabulary.

All three operators work row by row without a shuffle: every input row produces one output row,
including rows with null or duplicate ids. A null text is treated as empty and has no token ids.
"""

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import chain
from os import PathLike
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from waitline.llm.tasks import map_rows, text_or_empty
from waitline.llm.word_cache import (
    CachedEncoder,
    BoundedCache,
    pre_tokenize,
    build_latin_fast_path,
)

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
_REMOVED_SYMBOL = -1


def encode(docs: DataFrame, tokenizer_path: str | PathLike) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each document's ``text``. No BOS or EOS token is added."""
    codec = _broadcast_codec(docs, tokenizer_path)

    def encode_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (doc_id, codec.value.encode(text).astype(np.int32)) for doc_id, text in rows
        )

    return map_rows(_select_texts(docs), encode_rows, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, tokenizer_path: str | PathLike) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``ids``. Null and out-of-vocabulary token ids are skipped."""
    codec = _broadcast_codec(encoded, tokenizer_path)

    def decode_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((doc_id, codec.value.decode(ids or [])) for doc_id, ids in rows)

    return map_rows(
        encoded.selectExpr("bigint(doc_id)", "array_compact(ids)"),
        decode_rows,
        "doc_id bigint, text string",
    )


def round_trip(docs: DataFrame, tokenizer_path: str | PathLike) -> DataFrame:
    """Encode and decode each ``text`` in one pass, to show the text as a model will see it.

    Returns ``doc_id``, ``n_tokens``, ``packed_ids`` (little-endian unsigned 32-bit) and ``decoded``.
    """
    codec = _broadcast_codec(docs, tokenizer_path)

    def round_trip_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            ids = codec.value.encode(text)
            yield doc_id, len(ids), ids.tobytes(), codec.value.decode(ids)

    return map_rows(
        _select_texts(docs),
        round_trip_rows,
        "doc_id bigint, n_tokens bigint, packed_ids binary, decoded string",
    )


def merge_symbols(
    symbols: Sequence[int], ranks: Sequence[Mapping[int, int]], merged: Sequence[int]
) -> list[int]:
    """Merge adjacent symbols, lowest rank first and leftmost on ties, until no mergeable pair remains.

    ``ranks[left][right]`` is a pair's rank, and ``merged[rank]`` is the resulting symbol; the last
    entry of ``ranks`` must be empty. Symbols are stored in a doubly linked list and candidate merges in
    a heap, so a word of n symbols takes O(n log n) time. A merge invalidates the heap entries of its
    neighbours; these stale entries stay in the heap and are skipped when popped.
    """
    symbols = [_REMOVED_SYMBOL, *symbols, _REMOVED_SYMBOL]
    size = len(symbols)
    prev_pos = list(range(-1, size - 1))
    next_pos = list(range(1, size + 1))
    # Pack each entry into one integer, rank * size + position, which compares faster than a tuple.
    heap = [
        rank * size + left
        for left in range(1, size - 2)
        if (rank := ranks[symbols[left]].get(symbols[left + 1])) is not None
    ]
    heapify(heap)
    while heap:
        rank, left = divmod(heappop(heap), size)
        right = next_pos[left]
        if ranks[symbols[left]].get(symbols[right]) != rank:
            continue
        symbols[left] = symbol = merged[rank]
        symbols[right] = _REMOVED_SYMBOL
        next_pos[left] = successor = next_pos[right]
        prev_pos[successor] = left
        if (rank := ranks[symbols[prev_pos[left]]].get(symbol)) is not None:
            heappush(heap, rank * size + prev_pos[left])
        if (rank := ranks[symbol].get(symbols[successor])) is not None:
            heappush(heap, rank * size + left)
    return [symbol for symbol in symbols if symbol != _REMOVED_SYMBOL]


class BytePairCodec:
    """BPE encoder and decoder built from a tokenizer's JSON definition."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        self._ids = vocab = model["vocab"]
        self._ranks = [{} for _ in range(max(vocab.values()) + 2)]
        self._merged = []
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._ranks[vocab[left]][vocab[right]] = rank
            self._merged.append(vocab[left + right])
        self._word_end = model.get("end_of_word_suffix") or ""
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._decodes_to_bytes = spec["decoder"] is not None
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self._text_steps = Tokenizer.from_str(
            json.dumps({**spec, "model": empty_model, "added_tokens": []})
        )

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of a text. A special token that appears literally is mapped to its id."""
        return self._cached_encoder(text)

    def decode(self, ids: Sequence[int]) -> str:
        """Decode ids to text. Tokens are concatenated as bytes for a byte-level decoder, else joined with spaces."""
        ids = np.asarray(ids, np.int64)
        pieces = self._pieces[ids[(ids >= 0) & (ids < len(self._pieces))]].tolist()
        return (
            b"".join(pieces).decode(errors="replace")
            if self._decodes_to_bytes
            else " ".join(pieces)
        )

    @cached_property
    def _cached_encoder(self) -> CachedEncoder:
        word_cache = BoundedCache(self._encode_word, capacity=100_000)
        can_use_fast_path, translation_table = build_latin_fast_path(
            self._text_steps, self._special_ids
        )

        def encode_text(text: str) -> Sequence[int]:
            if can_use_fast_path(text):
                return self._encode_word(text.translate(translation_table))
            ids = []
            for part in self._special.split(text):
                if part in self._special_ids:
                    ids.append(self._special_ids[part])
                else:
                    ids += chain.from_iterable(
                        map(
                            word_cache.__getitem__, pre_tokenize(self._text_steps, part)
                        )
                    )
            return ids

        return CachedEncoder(encode_text)

    def _encode_word(self, word: str) -> tuple[int, ...]:
        vocab = self._ids
        symbols = [
            vocab[char]
            for char in (*word[:-1], word[-1:] + self._word_end)
            if char in vocab
        ]
        return tuple(merge_symbols(symbols, self._ranks, self._merged))

    @cached_property
    def _pieces(self) -> np.ndarray:
        vocab = self._ids | self._special_ids
        pieces = sorted(vocab, key=vocab.get)
        if self._decodes_to_bytes:
            char_to_byte = _build_byte_alphabet()
            pieces = [
                (
                    bytes(map(char_to_byte.get, piece))
                    if set(piece) <= char_to_byte.keys()
                    else piece.encode()
                )
                for piece in pieces
            ]
        return np.array(pieces, object)


def _build_byte_alphabet() -> dict[str, int]:
    """Map byte-level vocabulary characters to bytes. Space and non-printable bytes use code points from 256 up."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    if model["type"] != "BPE":
        raise ValueError(f"A {model['type']} tokenizer is not a byte-pair encoding.")
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    unsupported += [
        option
        for option in _UNSUPPORTED_TOKEN_OPTIONS
        if any(token[option] for token in added_tokens)
    ]
    if not spec["pre_tokenizer"]:
        unsupported.append("no pre_tokenizer")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"decoder {spec['decoder']['type']}")
    ids = {*model["vocab"].values(), *(token["id"] for token in added_tokens)}
    if ids != set(range(len(ids))):
        unsupported.append("gaps between ids")
    if unsupported:
        raise ValueError(f"Unsupported in a tokenizer file: {', '.join(unsupported)}.")


def _broadcast_codec(df: DataFrame, tokenizer_path: str | PathLike) -> Broadcast:
    """Broadcast the codec, which holds the full vocabulary, so workers reuse it and its word cache across tasks."""
    return df.sparkSession.sparkContext.broadcast(
        BytePairCodec(Path(tokenizer_path).read_text("utf-8"))
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        docs["doc_id"].cast("bigint"), text_or_empty("text").alias("text")
    )
