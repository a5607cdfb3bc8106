"""Read and write web archives (WARC, ISO 28500).

A record is stored in a DataFrame as a ``header`` (the text from the version line to the last field)
and a binary ``block``. This is lossless, and :func:`extract_header_field` parses fields in the JVM.
"""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitline.llm.shared_files import (
    make_attempt_file_name,
    create_output_dir,
    open_input_stream,
    open_output_stream,
)
from waitline.llm.tasks import map_rows

_LINE_BREAK_PATTERN = re.compile(r"[\r\n]")
_CONTENT_LENGTH_PATTERN = re.compile(
    r"\ncontent-length:[ \t]*([0-9]{1,10})\b", re.IGNORECASE
)
_MANIFEST_SCHEMA = "path string, series string, n_records bigint, n_bytes bigint"
_DIGEST_ALGORITHMS = frozenset(["md5", "sha1", "sha256", "sha512"])


def extract_header_field(name: str) -> Column:
    """Extract the first value of a field from the ``header`` column, or null if it is missing or empty."""
    return F.nullif(
        F.regexp_extract("header", rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1),
        F.lit(""),
    )


def write_archives(
    records_df: DataFrame,
    output_dir: str,
    file_bytes: int = 1 << 30,
    compression_level: int = 3,
) -> DataFrame:
    """Write ``header`` and ``block`` to an empty directory, split by ``series`` into ``*.SERIES.gz`` files.

    Each record is a separate gzip member, which allows random access by offset. A task rolls over
    to new files after ``file_bytes`` of block data. Rows with a null header are dropped. A null
    block is written as empty, and a null series defaults to ``warc``.

    Returns the directory's ``manifest`` table: ``path``, ``series``, ``n_records`` and ``n_bytes``.
    It is written last, and only the files it lists belong to the archive.
    """
    spark = records_df.sparkSession
    output_dir = create_output_dir(spark, output_dir)

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for file_number, file_rows in groupby(
            _assign_file_numbers(rows, file_bytes), key=lambda row: row[0]
        ):
            streams, manifest_entries = {}, {}
            with ExitStack() as stack:
                for _, series, header, block in file_rows:
                    if series not in streams:
                        path = f"{output_dir}/{make_attempt_file_name(file_number, f'.{series}.gz')}"
                        streams[series] = stack.enter_context(open_output_stream(path))
                        manifest_entries[series] = [path, series, 0, 0]
                    gzip_member = zlib.compress(
                        b"%s\r\n\r\n%s\r\n\r\n" % (header, block),
                        compression_level,
                        wbits=31,
                    )
                    manifest_entries[series][2] += 1
                    manifest_entries[series][3] += streams[series].write(gzip_member)
            yield from map(tuple, manifest_entries.values())

    valid_df = records_df.filter("header IS NOT NULL").selectExpr(
        "regexp_replace(coalesce(series, 'warc'), '[^A-Za-z0-9.]', '_')",
        "binary(header)",
        "coalesce(block, X'')",
    )
    manifest_df = map_rows(
        valid_df.toDF("series", "header", "block"), write_partition, _MANIFEST_SCHEMA
    )
    manifest_df.write.parquet(f"{output_dir}/manifest")
    return spark.read.parquet(f"{output_dir}/manifest")


def read_archives(files_df: DataFrame) -> DataFrame:
    """Stream records from the plain or gzipped files listed in the ``path`` column, one task per file.

    Returns ``path``, ``record_no`` (1-based), ``header``, ``block`` and ``fault``. A corrupt or
    truncated file yields its readable records, followed by one row with the error in ``fault``. A
    file that cannot be opened fails the read. Paths are deduplicated and nulls are ignored.
    """

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (path,) in rows:
            with open_input_stream(path) as file:
                record_no = 0
                try:
                    for record_no, (header, block) in enumerate(
                        _iter_records(_open_decompressed(file)), 1
                    ):
                        yield path, record_no, header, block, None
                except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
                    yield path, record_no + 1, None, None, str(error)

    paths_df = files_df.select("path").filter("path IS NOT NULL").distinct()
    schema = "path string, record_no bigint, header string, block binary, fault string"
    return map_rows(
        paths_df.repartition(max(1, paths_df.count())), read_partition, schema
    )


def make_header(fields: Iterable[tuple[str, str | None]], block: bytes) -> str:
    """Build a header from the non-null fields plus the block's digest and length. Line breaks are percent-encoded."""
    fields = [
        *fields,
        ("WARC-Block-Digest", compute_digest(block)),
        ("Content-Length", str(len(block))),
    ]
    lines = (
        f"{name}: {_LINE_BREAK_PATTERN.sub(_percent_encode, value)}"
        for name, value in fields
        if value is not None
    )
    return "\r\n".join(["WARC/1.1", *lines])


def parse_fields(header: str) -> list[tuple[str, str]]:
    """Parse a WARC or HTTP header into ordered name-value pairs, skipping the first line and joining folded lines."""
    fields = []
    for line in header.split("\n")[1:]:
        if line[:1] in (" ", "\t") and fields:
            fields[-1] = fields[-1][0], f"{fields[-1][1]} {line.strip()}"
        elif ":" in line:
            name, _, value = line.partition(":")
            fields.append((name.strip(), value.strip()))
    return fields


def compute_digest(data: bytes) -> str:
    """Return the digest in the conventional WARC format, ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def verify_digest(expected_digest: str | None, data: bytes) -> bool | None:
    """Check data against a base32 or hex ``algorithm:value`` digest. Return None if it is missing or unsupported."""
    algorithm, _, value = (
        (expected_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    digest = hashlib.new(algorithm, data).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def _percent_encode(character: re.Match) -> str:
    return f"%{ord(character[0]):02X}"


def _assign_file_numbers(rows: Iterator[tuple], file_bytes: int) -> Iterator[tuple]:
    total_bytes = 0
    for row in rows:
        yield total_bytes // file_bytes, *row
        total_bytes += len(row[-1])


def _open_decompressed(file: io.RawIOBase) -> io.BufferedIOBase:
    buffered = io.BufferedReader(file, 1 << 20)
    return (
        gzip.GzipFile(fileobj=buffered)
        if buffered.peek(2)[:2] == b"\x1f\x8b"
        else buffered
    )


def _iter_records(file: io.BufferedIOBase) -> Iterator[tuple[str, bytes]]:
    while line := file.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("A record does not begin with a WARC version.")
        header_lines = [line]
        while (line := file.readline()).strip(b"\r\n"):
            header_lines.append(line)
        header = b"".join(header_lines).decode(errors="replace").rstrip("\r\n")
        if not (length_match := _CONTENT_LENGTH_PATTERN.search(header)):
            raise ValueError("A record has no Content-Length.")
        block = file.read(int(length_match[1]))
        if len(block) < int(length_match[1]):
            raise ValueError("The file ends within a record.")
        yield header, block
