"""Test byte-pair encoding and token files against the tokenizers library."""

import json
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_documents_df,
    generate_text,
)
from waitline.llm import bpe, queries, vbyte
from waitline.llm.token_files import read_shard, read_token_files, write_token_files
from waitline.llm.word_cache import (
    CachedEncoder,
    BoundedCache,
    build_cached_encoder,
    build_latin_fast_path,
    resolve_tokenizer_path,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    "\x1c",
    "\x85",
    "\0",
    "'s",
    "'",
    "It",
    "the",
    "ΟΔΟΣ",
    "İ",
    "é",
]
EDGE_CASE_FRAGMENTS += [
    "́",
    "12",
    "漢字",
    "🙂",
    "...",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
]
EDGE_CASE_FRAGMENTS += [" Straße", " ÿµª", " ÉA", " so", ",", "!?"]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=14
).map("".join)


def load_reference_tokenizer(name):
    return Tokenizer.from_file(str(resolve_tokenizer_path(name)))


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def test_merges_apply_by_rank_then_left_to_right_and_skip_stale_entries():
    a, b, aa, ab, aaaa = range(5)
    assert bpe.merge_symbols(
        [a] * 5, [{a: 0}, {}, {aa: 1}, {}, {}, {}], [aa, aaaa]
    ) == [aaaa, a]
    assert bpe.merge_symbols([a, a, b], [{a: 1, b: 0}, {}, {}, {}, {}], [ab, aa]) == [
        a,
        ab,
    ]
    assert bpe.merge_symbols([], [{}], []) == []


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def test_codec_matches_reference_tokenizer(name):
    codec = bpe.BytePairCodec(resolve_tokenizer_path(name).read_text())
    tokenizer = load_reference_tokenizer(name)

    @settings(deadline=None, max_examples=400)
    @given(TEXT_STRATEGY)
    def assert_matches_reference(text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert codec.encode(text).tolist() == ids
        assert codec.decode(ids) == tokenizer.decode(ids, skip_special_tokens=False)

    assert_matches_reference()
    assert codec.encode("ab" * 20_000).tolist() == tokenizer.encode("ab" * 20_000).ids


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def test_cached_word_encoding_matches_full_text_encoding(name):
    encode = build_cached_encoder(resolve_tokenizer_path(name).read_text())
    tokenizer = load_reference_tokenizer(name)

    @settings(deadline=None, max_examples=400)
    @given(TEXT_STRATEGY)
    def assert_matches_reference(text):
        assert (
            encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )

    assert_matches_reference()
    is_fast_path_word, _ = build_latin_fast_path(tokenizer, ["<|endoftext|>"])
    assert (
        is_fast_path_word("Straße")
        and is_fast_path_word(" café")
        and not is_fast_path_word("it's")
    )


def test_cached_encoder_handles_added_token_inside_latin_word():
    tokenizer = load_reference_tokenizer(queries.BYTE_TOKENIZER)
    tokenizer.add_tokens(["kalo"])
    text = "A mikaloru,\nkalo"
    assert (
        build_cached_encoder(tokenizer.to_str())(text).tolist()
        == tokenizer.encode(text).ids
    )


def test_rejects_unsupported_tokenizer():
    spec = json.loads(resolve_tokenizer_path(queries.WORD_TOKENIZER).read_text())
    spec["model"]["byte_fallback"] = True
    with pytest.raises(ValueError, match="byte_fallback"):
        bpe.BytePairCodec(json.dumps(spec))


def test_cache_is_bounded_and_bypassed_for_multi_word_tokens():
    cache = BoundedCache(len, capacity=8)
    assert (
        [cache[str(n)] for n in range(100)] == [1] * 10 + [2] * 90
        and len(cache) <= 8
        and "0" in cache
    )
    assert CachedEncoder(lambda text: [len(text)])("two words").tolist() == [9]


def test_encode_and_decode_handle_edge_case_rows(spark, odd_docs, no_docs):
    tokenizer_path = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    assert collect_row_counts(
        bpe.decode(bpe.encode(odd_docs, tokenizer_path), tokenizer_path)
    ) == Counter((row[0], row[1] or "") for row in EDGE_CASE_ROWS)
    assert bpe.round_trip(no_docs, tokenizer_path).count() == 0
    invalid_ids_df = spark.sql(
        "VALUES (1, NULL), (2, array(64, NULL, -1, 999999)) AS t(doc_id, ids)"
    )
    assert set(collect_row_counts(bpe.decode(invalid_ids_df, tokenizer_path))) == {
        (1, ""),
        (2, "a"),
    }


def test_round_trip_query_matches_reference_tokenizer(spark, small_dir):
    tokenizer = load_reference_tokenizer(queries.WORD_TOKENIZER)
    expected = Counter()
    for row in queries.read_table(spark, small_dir, "documents").collect():
        ids = tokenizer.encode(row.text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        expected[
            row.doc_id,
            len(ids),
            sha256(pack_token_ids(ids)).hexdigest(),
            sha256(decoded).hexdigest(),
        ] += 1
    assert collect_row_counts(queries.bpe_round_trip(spark, small_dir)) == expected


def test_vbyte_separates_control_and_data_bytes():
    control, data = vbyte.pack(np.array([255, 256, 1 << 16, 1 << 24, 0]))
    assert control == bytes([0b11100100, 0]) and data == bytes(
        [255, 0, 1, 0, 0, 1, 0, 0, 0, 1, 0]
    )
    with pytest.raises(ValueError):
        vbyte.unpack(control, data[:-1], 5)


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1)))
def test_vbyte_round_trip(numbers):
    assert (
        vbyte.unpack(*vbyte.pack(np.array(numbers)), len(numbers)).tolist() == numbers
    )


def test_shards_store_documents_in_order_with_frequency_ranked_ids(spark, tmp_path):
    rows = [((n * 37) % 101 - 50, generate_text(n, n)) for n in range(101)]
    output_dir = tmp_path / "with space"
    tokenizer_path = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    tokenizer = load_reference_tokenizer(queries.BYTE_TOKENIZER)
    manifest_df = write_token_files(
        create_documents_df(spark, rows),
        output_dir,
        tokenizer_path,
        50256,
        block_tokens=900,
        blocks_per_shard=3,
    )
    token_stream, expected = [], Counter()
    for doc_id, text in sorted(rows):
        ids = [*tokenizer.encode(text).ids, 50256]
        expected[doc_id, len(token_stream), len(ids), pack_token_ids(ids)] += 1
        token_stream += ids
    # Simulate a partial shard left behind by a lost executor.
    (output_dir / "0000000-00000-000000000000.svb").write_bytes(b"SVB1")
    assert collect_row_counts(read_token_files(spark, output_dir)) == expected

    token_counts = Counter(token_stream)
    shards = manifest_df.collect()
    ids_by_rank = np.fromfile(output_dir / "ids_by_rank.u32", "<u4")[
        : len(token_counts)
    ].tolist()
    assert ids_by_rank == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )
    assert len(shards) > 3 and sum(shard.n_bytes for shard in shards) < 1.5 * len(
        token_stream
    )

    corrupt_shard_path = output_dir / shards[0].file
    corrupt_shard_path.write_bytes(corrupt_shard_path.read_bytes()[:-1])
    with pytest.raises(ValueError, match="damaged"):
        list(read_shard(str(output_dir), corrupt_shard_path.name))
    with pytest.raises(FileExistsError):
        write_token_files(create_documents_df(spark, rows), output_dir, tokenizer_path)


def test_token_files_handle_edge_case_rows(spark, odd_docs, no_docs, tmp_path):
    tokenizer_path = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    tokenizer = load_reference_tokenizer(queries.BYTE_TOKENIZER)
    write_token_files(odd_docs, tmp_path / "odd", tokenizer_path)
    expected = Counter(
        (row[0], pack_token_ids([*tokenizer.encode(row[1] or "").ids, 0]))
        for row in EDGE_CASE_ROWS
    )
    assert (
        collect_row_counts(
            read_token_files(spark, tmp_path / "odd"), "doc_id", "packed_ids"
        )
        == expected
    )
    assert write_token_files(no_docs, tmp_path / "none", tokenizer_path).count() == 0
    assert read_token_files(spark, tmp_path / "none").count() == 0


def test_token_file_query_matches_reference_tokenizer(spark, small_dir):
    tokenizer = load_reference_tokenizer(queries.BYTE_TOKENIZER)
    offset = 0
    expected = Counter()
    for row in (
        queries.read_table(spark, small_dir, "documents").orderBy("doc_id").collect()
    ):
        ids = [*tokenizer.encode(row.text, add_special_tokens=False).ids, 0]
        expected[row.doc_id, offset, len(ids), zlib.crc32(pack_token_ids(ids))] += 1
        offset += len(ids)
    assert collect_row_counts(queries.binary_token_files(spark, small_dir)) == expected
