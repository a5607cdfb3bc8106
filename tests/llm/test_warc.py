"""Test WARC archives and derived records using synthetic valid and corrupt responses."""

import gzip
import hashlib
import json
import zlib
from collections import Counter

import pytest

from tests.llm.corpus import LONG_TEXT, collect_row_counts
from waitline.llm import queries, warc
from waitline.llm.warc_derivatives import build_derivatives, derive_records

SAMPLE_HTML = (
    "<title>Caf&eacute;</title><p>Crème <a href='/a?x=1&amp;y=2'>brûlée</a><p>Fin"
)


def make_response_record(
    body, *http_headers, status="200 OK", kind="response", number=1, payload_digest=None
):
    block = "\r\n".join([f"HTTP/1.1 {status}", *http_headers, "", ""]).encode() + body
    fields = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", f"<urn:example:{number}>"),
        ("WARC-Date", "2024-05-06T07:08:09Z"),
        ("WARC-Target-URI", f"http://site.example/{number}"),
        ("WARC-IP-Address", "192.0.2.1"),
        ("WARC-Payload-Digest", payload_digest),
    ]
    return warc.make_header(fields, block), block


def get_derived_records(record, limit=10**6):
    return [
        (dict(warc.parse_fields(header)), block)
        for _, header, block in derive_records(*record, limit)
    ]


def create_records_df(spark, rows):
    df = spark.createDataFrame(rows, "header string, block binary").coalesce(2)
    return df.selectExpr("*", "string(NULL) AS series", "1 AS path", "2 AS fault")


def test_derived_records_are_linked_and_preserve_source_headers_and_digests():
    digest = f"sha256:{hashlib.sha256(SAMPLE_HTML.encode()).hexdigest()}"
    source = make_response_record(
        SAMPLE_HTML.encode(),
        "Set-Cookie: a",
        "Set-Cookie: b,",
        " c",
        payload_digest=digest,
    )
    (metadata_fields, metadata), (conversion_fields, text) = get_derived_records(source)
    assert text.decode() == "Crème brûlée\nFin"
    assert (metadata_fields["WARC-Type"], conversion_fields["WARC-Type"]) == (
        "metadata",
        "conversion",
    )
    assert (
        metadata_fields["WARC-Concurrent-To"]
        == conversion_fields["WARC-Record-ID"]
        != metadata_fields["WARC-Record-ID"]
    )
    assert conversion_fields["WARC-Concurrent-To"] == metadata_fields["WARC-Record-ID"]
    for fields, block in get_derived_records(source):
        assert (
            fields["WARC-Refers-To"] == "<urn:example:1>"
            and fields["WARC-Date"] == "2024-05-06T07:08:09Z"
        )
        assert fields["WARC-Source-Payload-Digest"] == digest
        assert warc.verify_digest(fields["WARC-Source-Block-Digest"], source[1])
        assert warc.verify_digest(fields["WARC-Block-Digest"], block) and int(
            fields["Content-Length"]
        ) == len(block)
    assert json.loads(metadata) == {
        "warc_headers": [list(field) for field in warc.parse_fields(source[0])],
        "block_digest_holds": True,
        "payload_digest_holds": True,
        "http_status": 200,
        "http_headers": [["Set-Cookie", "a"], ["Set-Cookie", "b, c"]],
        "title": "Café",
        "links": [{"url": "/a?x=1&y=2", "text": "brûlée"}],
    }
    tampered_metadata = json.loads(
        get_derived_records((source[0], source[1] + b"!"))[0][1]
    )
    assert (
        tampered_metadata["block_digest_holds"]
        is tampered_metadata["payload_digest_holds"]
        is False
    )


@pytest.mark.parametrize(
    ("body", "field"),
    [
        ("Crème".encode("latin-1"), "Content-Type: text/html; charset=ISO-8859-1"),
        (
            "<meta charset=cp1252>Crème".encode("cp1252"),
            "Content-Type: text/html; charset=unheard-of",
        ),
        ("Crème".encode("utf-16"), "Content-Type: text/plain"),
        (gzip.compress("Crème".encode()), "Content-Encoding: gzip"),
        (zlib.compress("Crème".encode(), wbits=-15), "content-encoding: deflate"),
        (b"3\r\nCr\xc3\r\n3;x\r\n\xa8me\r\n0\r\n\r\n", "Transfer-Encoding: chunked"),
    ],
    ids=[
        "header charset",
        "page charset",
        "byte-order mark",
        "gzip",
        "deflate",
        "chunked",
    ],
)
def test_decodes_response_body(body, field):
    assert (
        get_derived_records(make_response_record(body, field))[1][1].decode() == "Crème"
    )


def test_unconvertible_response_yields_metadata_with_reason():
    sources_by_reason = {
        "not a successful HTTP response": make_response_record(
            b"gone", status="404 Not Found"
        ),
        "not text": make_response_record(b"\x89PNG", "Content-Type: image/png"),
        "damaged gzip content": make_response_record(
            b"\xff\xff", "Content-Encoding: gzip"
        ),
        "inflates to over 100 bytes": make_response_record(
            gzip.compress(bytes(101)), "Content-Encoding: gzip"
        ),
    }
    for reason, source in sources_by_reason.items():
        [(fields, metadata)] = get_derived_records(source, limit=100)
        assert (
            json.loads(metadata)["not_converted"] == reason
            and "WARC-Concurrent-To" not in fields
        )
    assert get_derived_records(make_response_record(b"", kind="request")) == []


def test_make_header_prevents_crlf_injection():
    header = warc.make_header([("WARC-Target-URI", "a\r\nWARC-Type: x")], b"")
    assert warc.parse_fields(header)[0] == ("WARC-Target-URI", "a%0D%0AWARC-Type: x")


def test_archive_write_read_round_trip(spark, tmp_path):
    rows = [
        make_response_record(b"\r\n\r\nWARC/1.1\r\n" * n + bytes(range(256)), number=n)
        for n in range(12)
    ]
    manifest_df = warc.write_archives(
        create_records_df(spark, rows), tmp_path, file_bytes=1500
    )
    assert manifest_df.count() > 2
    assert collect_row_counts(
        warc.read_archives(manifest_df), "header", "block"
    ) == Counter(rows)
    first_member = zlib.decompressobj(31).decompress(
        min(tmp_path.glob("*.warc.gz")).read_bytes()
    )
    assert first_member == rows[0][0].encode() + b"\r\n\r\n" + rows[0][1] + b"\r\n\r\n"


def test_corrupt_files_yield_valid_records_and_an_error_row(spark, tmp_path):
    header, block = make_response_record(b"text")
    record = b"%s\r\n\r\n%s\r\n\r\n" % (header.encode(), block)
    files = {
        "plain": record * 2,
        "cut": (record * 2)[:-6],
        "junk": record + b"junk",
        "empty": b"",
    }
    files["cut.gz"] = (gzip.compress(record) * 2)[:-40]
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    paths_df = spark.createDataFrame(
        [(str(tmp_path / name),) for name in [*files, "plain"]] + [(None,)],
        "path string",
    )
    actual = collect_row_counts(
        warc.read_archives(paths_df).selectExpr(
            "substring_index(path, '/', -1)", "record_no", "fault IS NULL"
        )
    )
    expected = [
        (name, n, n == 1 or name == "plain")
        for name in files.keys() - {"empty"}
        for n in (1, 2)
    ]
    assert actual == Counter(expected)


def test_derivatives_handle_edge_case_rows(spark, tmp_path):
    long_page = make_response_record(LONG_TEXT.replace("\n", "<p>").encode())
    empty_page = make_response_record(b"", number=2)
    rows = [
        long_page,
        empty_page,
        empty_page,
        (None, b"x"),
        ("", None),
        ("WARC/1.0\r\nWARC-Type: response", None),
    ]
    index_df = queries.build_derivative_index(
        create_records_df(spark, rows), tmp_path / "odd"
    )
    assert collect_row_counts(
        index_df.filter("warc_type = 'conversion'"), "content"
    ) == {(LONG_TEXT,): 1, ("",): 2}
    source_counts = collect_row_counts(
        index_df.filter("warc_type = 'metadata'"), "refers_to"
    )
    assert source_counts == {
        ("<urn:example:1>",): 1,
        ("<urn:example:2>",): 2,
        (None,): 1,
    }
    assert build_derivatives(create_records_df(spark, [])).count() == 0
    assert (
        queries.build_derivative_index(
            create_records_df(spark, []), tmp_path / "none"
        ).count()
        == 0
    )
