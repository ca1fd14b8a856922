"""Executor-side WARC I/O: rewrite a file with one gzip member per record and read members back."""

import gzip
import hashlib
import io
import json
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

from pyarrow.fs import FileSystem

ARCHIVE_SUFFIX, INDEX_SUFFIX = ".warc.gz", ".idx"
# A header ends with an empty line, and a record ends with two CRLFs.
LINE_END = b"\r\n"
RECORD_END = 2 * LINE_END

_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 1 << 20
# Treat longer headers as unterminated to avoid reading the rest of the file into memory.
MAX_HEADER_BYTES = 64 << 20


class CorruptArchiveError(ValueError):
    """Raised when a file is not a valid sequence of WARC records."""


def normalize_file(source_uri: str, output_dir: str, level: int) -> dict:
    """Decompress a gzip file in a single pass and write each record as a separate gzip member.

    A JSON Lines index with one entry per record is written next to the new archive. Only one
    compressed record is held in memory at a time. Output names and contents are deterministic and
    each file is written atomically, so task retries are idempotent.
    """
    archive_name = hashlib.sha256(source_uri.encode()).hexdigest()[:32] + ARCHIVE_SUFFIX
    target_uri = f"{output_dir}/{archive_name}"
    fs, path = _resolve_filesystem(source_uri)
    record_count, error = 0, None
    with (
        fs.open_input_stream(path, compression=None) as compressed,
        _atomic_write(target_uri + INDEX_SUFFIX) as index,
        _atomic_write(target_uri) as archive,
    ):
        try:
            for fields, member in _members(
                gzip.GzipFile(fileobj=compressed, mode="rb"), level
            ):
                entry = {
                    "archive": archive_name,
                    "offset": archive.tell(),
                    "length": len(member),
                    "record_type": fields.get("warc-type"),
                    "record_id": fields.get("warc-record-id"),
                    "url": _strip_angle_brackets(fields.get("warc-target-uri")),
                }
                archive.write(member)
                index.write(json.dumps(entry).encode() + b"\n")
                record_count += 1
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            error = str(exc)
    return {
        "source": source_uri,
        "archive": archive_name,
        "records": record_count,
        "error": error,
    }


def read_members(
    archive_uri: str, byte_ranges: Iterable[tuple[int, int]]
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and content block of the record at each (offset, length) range."""
    fs, path = _resolve_filesystem(archive_uri)
    with io.BufferedReader(
        _SeekableAdapter(fs.open_input_file(path)), _CHUNK_BYTES
    ) as file:
        for offset, length in byte_ranges:
            file.seek(offset)
            record = io.BytesIO(zlib.decompress(file.read(length), _GZIP_FORMAT))
            fields = _parse_header_fields(_read_header(record))
            yield fields, record.read(int(fields["content-length"]))


class _SeekableAdapter(io.RawIOBase):
    """Adapt an Arrow file for buffered I/O so adjacent members share a single remote read."""

    def __init__(self, file):
        self.readinto = file.readinto
        self.seek = file.seek
        self.tell = file.tell
        self.readable = file.readable
        self.seekable = file.seekable
        self.close = file.close


def _members(stream: BinaryIO, level: int) -> Iterator[tuple[dict[str, str], bytes]]:
    while header := _read_header(stream):
        fields = _parse_header_fields(header)
        if not re.fullmatch("[0-9]{1,20}", fields.get("content-length", "")):
            raise CorruptArchiveError("a record has no length")
        compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
        parts = [compressor.compress(header)]
        remaining = int(fields["content-length"])
        while remaining:
            chunk = stream.read(min(remaining, _CHUNK_BYTES))
            if not chunk:
                raise CorruptArchiveError("the last record is cut short")
            parts.append(compressor.compress(chunk))
            remaining -= len(chunk)
        yield fields, b"".join(
            [*parts, compressor.compress(RECORD_END), compressor.flush()]
        )


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record header, including its terminating blank line. Return ``b""`` at EOF."""
    while (line := stream.readline(_CHUNK_BYTES)).isspace():
        pass
    if line and not line.startswith(b"WARC/"):
        raise CorruptArchiveError("a record does not begin with a WARC version")
    lines, size = [line], len(line)
    while line and not (
        len(lines) > 1 and lines[-2].endswith(b"\n") and line in (LINE_END, b"\n")
    ):
        if not (line := stream.readline(_CHUNK_BYTES)):
            raise CorruptArchiveError("the last header is cut short")
        if (size := size + len(line)) > MAX_HEADER_BYTES:
            raise CorruptArchiveError("a header does not end")
        lines.append(line)
    return b"".join(lines)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a header into a dict with lowercase keys, unfolding indented continuation lines."""
    unfolded = re.sub(
        r"\n[ \t]+", " ", header.decode(errors="replace").replace("\r\n", "\n")
    )
    pairs = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {
        name.strip().lower(): value.strip(" \t")
        for name, colon, value in pairs
        if colon
    }


def _strip_angle_brackets(uri: str | None) -> str | None:
    """Strip the angle brackets that some crawlers put around URIs, as specified in WARC 1.0."""
    return uri[1:-1] if uri and uri.startswith("<") and uri.endswith(">") else uri


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe="%/:@"))


@contextmanager
def _atomic_write(uri: str) -> Iterator[BinaryIO]:
    """Open a hidden temporary file for writing and rename it to ``uri`` on success."""
    fs, path = _resolve_filesystem(uri)
    parent_dir, _, name = path.rpartition("/")
    temp_path = f"{parent_dir}/.{name}.{uuid4().hex}.draft"
    stream = fs.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        with suppress(OSError):
            fs.delete_file(temp_path)
        raise
    fs.move(temp_path, path)
