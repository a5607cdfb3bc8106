"""Store a tokenized corpus as compact binary files, in ascending ``doc_id`` order.

Token ids are replaced by their frequency rank in the corpus, so the 256 most frequent take one
byte, and the ranks are encoded with :mod:`waitline.llm.vbyte`. All integers are little-endian.

``ids_by_rank.u32``
    Lookup table from rank to token id, starting at rank 0.
``*.svb``
    Shards, each a sequence of blocks. A block contains a header (``SVB1``, document count, token
    count, data size in bytes and the CRC-32 of the block body), one index entry per document (id as
    int64, a has-id flag byte and token count as uint32), the control bytes and the data bytes.
``manifest``
    A Parquet table listing each shard and the offset of its first token. It is written last, and
    only the shards it lists belong to the corpus.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import cached_property
from itertools import groupby
from os import PathLike
from pathlib import Path

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from waitline.llm import vbyte
from waitline.llm.shared_files import (
    make_attempt_file_name,
    create_output_dir,
    qualify_path,
    open_input_stream,
    open_output_stream,
)
from waitline.llm.tasks import batch_by_size, map_rows, text_or_empty
from waitline.llm.word_cache import TOKEN_ID_DTYPE, CachedEncoder, build_cached_encoder
from waitline.operators.ranking import add_running_totals
from waitline.sources.scratch import stage_to_parquet
from waitline.sources.storage import write_bytes

_BLOCK_HEADER = struct.Struct("<4sIQQI")
_MAGIC = b"SVB1"
_INDEX_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_RANK_TABLE_FILE = "ids_by_rank.u32"


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_path: str | PathLike,
    eos_id: int = 0,
    block_tokens: int = 1 << 17,
    blocks_per_shard: int = 256,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, write the files to an empty directory and return the manifest.

    Ranks are based on exact counts over all documents, with ties broken by token id. Null or empty
    text produces only the EOS token. Rows are not deduplicated: duplicate ``doc_id`` values are
    written consecutively, and nulls sort first. Documents are never split, so a long one produces
    an oversized block. Empty input produces no shards.
    """
    spark = docs_df.sparkSession
    output_dir = create_output_dir(spark, output_dir)
    encoder = _DocumentEncoder(Path(tokenizer_path).read_text("utf-8"), eos_id)
    tokenized_df = stage_to_parquet(_tokenize_documents(docs_df, encoder))
    ids_by_rank = np.argsort(
        -_count_token_ids(tokenized_df, encoder.n_ids, block_tokens), kind="stable"
    )
    write_bytes(
        spark,
        f"{output_dir}/{_RANK_TABLE_FILE}",
        ids_by_rank.astype(TOKEN_ID_DTYPE).tobytes(),
    )
    ranks_by_id = np.argsort(ids_by_rank).astype(TOKEN_ID_DTYPE)

    def write_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        blocks = enumerate(_iter_blocks(rows, block_tokens))
        for shard_number, shard_blocks in groupby(
            blocks, key=lambda indexed_block: indexed_block[0] // blocks_per_shard
        ):
            file_name = make_attempt_file_name(shard_number, ".svb")
            n_docs = 0
            n_tokens = 0
            n_bytes = 0
            with open_output_stream(f"{output_dir}/{file_name}") as file:
                for _, (index_entries, ids) in shard_blocks:
                    n_bytes += file.write(_pack_block(index_entries, ranks_by_id[ids]))
                    n_docs, n_tokens = n_docs + len(index_entries), n_tokens + len(ids)
            yield file_name, n_docs, n_tokens, n_bytes

    sorted_df = tokenized_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "ids"
    )
    shards_df = stage_to_parquet(
        map_rows(
            sorted_df,
            write_shards,
            "file string, n_docs bigint, n_tokens bigint, n_bytes bigint",
        )
    )
    offsets_df = add_running_totals(
        shards_df, [F.col("file")], {"stop": F.col("n_tokens")}
    )
    offsets_df.selectExpr(*shards_df.columns, "stop - n_tokens AS start").write.parquet(
        f"{output_dir}/manifest"
    )
    return spark.read.parquet(f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``packed_ids``.

    Token ids are packed as little-endian uint32. A corrupt or truncated shard fails the read.
    """
    input_dir = qualify_path(spark, input_dir)
    shards_df = spark.read.parquet(f"{input_dir}/manifest").select(
        "file", "start", "n_tokens"
    )

    def read_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        for file_name, shard_start, n_tokens in rows:
            offset = shard_start
            for doc_id, ids in read_shard(input_dir, file_name):
                yield doc_id, offset, len(ids), ids.tobytes()
                offset += len(ids)
            if offset - shard_start != n_tokens:
                raise ValueError(
                    f"{file_name} holds {offset - shard_start} tokens instead of {n_tokens}."
                )

    repartitioned_df = shards_df.repartition(max(1, shards_df.count()))
    return map_rows(
        repartitioned_df,
        read_shards,
        "doc_id bigint, start bigint, n_tokens bigint, packed_ids binary",
    )


def read_shard(
    input_dir: str, file_name: str
) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield each document's id and token ids from one shard. Runs without Spark, so a training loop can call it."""
    with open_input_stream(f"{input_dir}/{_RANK_TABLE_FILE}") as file:
        ids_by_rank = np.frombuffer(file.read(), TOKEN_ID_DTYPE)
    with open_input_stream(f"{input_dir}/{file_name}") as file:
        while header := file.read(_BLOCK_HEADER.size):
            if len(header) < _BLOCK_HEADER.size or not header.startswith(_MAGIC):
                raise ValueError(f"{file_name} is damaged.")
            _, n_docs, n_tokens, n_data_bytes, checksum = _BLOCK_HEADER.unpack(header)
            index, control, data = map(
                file.read,
                (
                    n_docs * _INDEX_ENTRY_DTYPE.itemsize,
                    vbyte.count_control_bytes(n_tokens),
                    n_data_bytes,
                ),
            )
            if zlib.crc32(index + control + data) != checksum:
                raise ValueError(f"{file_name} is damaged.")
            ids, offset = ids_by_rank[vbyte.unpack(control, data, n_tokens)], 0
            for doc_id, has_id, length in np.frombuffer(
                index, _INDEX_ENTRY_DTYPE
            ).tolist():
                yield doc_id if has_id else None, ids[offset : offset + length]
                offset += length


class _DocumentEncoder:
    """Broadcastable document encoder. Each worker loads the tokenizer lazily and reuses its own word cache."""

    def __init__(self, tokenizer_json: str, eos_id: int):
        self._definition = tokenizer_json
        self._end = np.array([eos_id], TOKEN_ID_DTYPE)
        self.n_ids = (
            max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
        )

    def __call__(self, text: str) -> np.ndarray:
        return np.concatenate([self._encode(text), self._end])

    @cached_property
    def _encode(self) -> CachedEncoder:
        return build_cached_encoder(self._definition)


def _tokenize_documents(docs_df: DataFrame, encoder: _DocumentEncoder) -> DataFrame:
    """Return ``doc_id`` and token ``ids``, compressed by byte plane for staging until the ranks are computed."""
    broadcast_encoder = docs_df.sparkSession.sparkContext.broadcast(encoder)

    def tokenize(rows: Iterator[tuple]) -> Iterator[tuple]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for doc_id, text in rows:
            yield doc_id, compress(
                broadcast_encoder.value(text).view(np.uint8).reshape(-1, 4).T.tobytes()
            )

    texts_df = docs_df.select(
        F.col("doc_id").cast("bigint"), text_or_empty("text").alias("text")
    )
    return map_rows(texts_df, tokenize, "doc_id bigint, ids binary")


def _iter_blocks(
    rows: Iterator[tuple], block_tokens: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batch whole documents into blocks and yield each block's index entries and token ids."""
    decompress = zstandard.ZstdDecompressor().decompress
    byte_planes = (
        (doc_id, np.frombuffer(decompress(ids), np.uint8).reshape(4, -1))
        for doc_id, ids in rows
    )
    for block in batch_by_size(
        byte_planes, lambda document: document[1].shape[1], block_tokens
    ):
        index_entries = np.array(
            [(doc_id or 0, doc_id is not None, ids.shape[1]) for doc_id, ids in block],
            _INDEX_ENTRY_DTYPE,
        )
        yield index_entries, np.column_stack(
            list(np.hstack([ids for _, ids in block]))
        ).view(TOKEN_ID_DTYPE).ravel()


def _count_token_ids(
    tokenized_df: DataFrame, vocab_size: int, block_tokens: int
) -> np.ndarray:
    """Count occurrences of each token id. Tasks pre-aggregate, and the vocabulary size bounds the collected result."""

    def count_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts = np.zeros(vocab_size, np.int64)
        for _, ids in _iter_blocks(rows, block_tokens):
            counts += np.bincount(ids, minlength=vocab_size)
        return zip(np.flatnonzero(counts).tolist(), counts[counts > 0].tolist())

    counts_table = (
        map_rows(tokenized_df, count_partition, "id int, n bigint")
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    totals = np.zeros(vocab_size, np.int64)
    totals[counts_table["id"].to_numpy()] = counts_table["n"].to_numpy()
    return totals


def _pack_block(index_entries: np.ndarray, ranks: np.ndarray) -> bytes:
    control, data = vbyte.pack(ranks)
    body = index_entries.tobytes() + control + data
    return (
        _BLOCK_HEADER.pack(
            _MAGIC, len(index_entries), len(ranks), len(data), zlib.crc32(body)
        )
        + body
    )
