"""Write web pages as WARC records and make single-stream gzip archives seekable.

A single gzip stream is not splittable, so one task must read it from the start. After
:func:`normalize_archives`, the index gives any number of tasks random access to its records.
"""

import datetime
import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.llm.documents import checkpoint_table
from tallyworks.llm.shards import SHARD_BYTES, Columns, map_shards
from tallyworks.llm.warc_files import (
    INDEX_SUFFIX,
    RECORD_END,
    normalize_file,
    read_members,
)
from tallyworks.operators.joins import join_lookup
from tallyworks.session import get_shuffle_partitions
from tallyworks.storage.files import create_folder

# Standard WARC profile for revisit records identified by payload digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_RANGE_BYTES = 1 << 20

_MANIFEST_SCHEMA = "source string, archive string, records long, error string"
_INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string, url string"
_CONTENT_SCHEMA = "fields map<string, string>, http_header string, payload binary"
_CRLF = "\r\n"
# Some servers terminate header lines with a bare LF instead of CRLF.
_HTTP_HEADER_END = re.compile(rb"\n\r?\n")


def build_warc_records(
    pages: DataFrame,
    min_revisit_bytes: int = 1000,
    fetched_at: datetime.datetime | None = None,
) -> DataFrame:
    """Build one WARC ``record`` per row from the ``page_id``, ``url`` and ``html`` columns.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: rows with the largest ``page_id`` become response
    records, and the rest become revisit records that refer to them and have no payload. Null IDs
    sort lowest. Null IDs and URLs are omitted from the header, and line breaks in URLs are
    percent-encoded. Page IDs and payload sizes are stored in ``Page-*`` header fields.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    page_id = F.col("page_id").cast("long")
    size = F.octet_length("html")
    hashed = pages.select(
        page_id, "url", html.alias("html"), F.sha1(html).alias("digest")
    )
    url = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    duplicates = (
        hashed.where(size >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max(page_id).alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    joined = join_lookup(
        hashed, checkpoint_table(duplicates, "shared-payloads"), "digest", "left"
    )

    original_id = F.nullif(F.col("original"), page_id)
    is_revisit = original_id.isNotNull()
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": size},
    )
    block = F.concat(http_header, F.when(is_revisit, "").otherwise(F.col("html")))
    timestamp = (fetched_at or datetime.datetime.now()).astimezone(datetime.UTC)
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": f"{timestamp:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(original_id)),
        "Page-ID": page_id,
        "Page-Bytes": size,
        "Page-Refers-To": original_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(block),
    }
    return joined.select(
        F.concat(_format_header("WARC/1.1", fields), block).alias("record")
    )


def write_archives(records: DataFrame, output_dir: str) -> None:
    """Write each partition of ``records`` as a single gzip stream in a new directory."""
    writer = records.select("record").write.option("zlib.compress.level", "BEST_SPEED")
    writer.text(output_dir, compression="gzip", lineSep=RECORD_END.decode())


def normalize_archives(
    spark: SparkSession, source: str, output_dir: str, level: int = 3
) -> DataFrame:
    """Rewrite and index each ``.gz`` archive under ``source`` with one gzip member per record.

    Files are streamed in parallel. Returns a manifest with one row per file: ``source``, the new
    ``archive``, its ``records`` count, and an ``error`` if the source is corrupt. Records before
    the corruption are preserved. ``level`` is the gzip compression level.
    """
    files = spark.read.load(
        source, "binaryFile", pathGlobFilter="*.gz", recursiveFileLookup=True
    )
    normalize = partial(_normalize_files, create_folder(spark, output_dir), level)
    return checkpoint_table(
        map_shards(files.select("_metadata.file_path"), normalize, _MANIFEST_SCHEMA),
        "archives",
    )


def read_archives(
    spark: SparkSession, path: str, predicate: Column | None = None
) -> DataFrame:
    """Read a directory of normalised archives, optionally filtering the index by ``predicate``.

    Index entries have ``archive``, ``offset``, ``length``, ``record_type``, ``record_id`` and
    ``url`` columns. Each record also has its header ``fields`` (with lowercase keys),
    ``http_header`` if its block is an HTTP message, and ``payload``. Only the selected gzip members
    are decompressed.
    """
    index = spark.read.json(path, _INDEX_SCHEMA, pathGlobFilter="*" + INDEX_SUFFIX)
    entries = index.withColumn("index_uri", F.col("_metadata.file_path"))
    entries = entries if predicate is None else entries.where(predicate)
    schema = StructType.fromDDL(f"{_INDEX_SCHEMA}, {_CONTENT_SCHEMA}")
    # An index is far smaller than its archive, so partition by archive byte range to spread the work.
    range_id = F.floor(F.col("offset") / READ_RANGE_BYTES)
    partitioned = entries.repartition(
        get_shuffle_partitions(spark), "archive", range_id
    )
    sorted_entries = partitioned.sortWithinPartitions("index_uri", "offset")
    return sorted_entries.mapInArrow(
        partial(_fetch_records, to_arrow_schema(schema)), schema
    )


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value)) for name, value in fields.items()
    )
    return F.concat_ws(_CRLF, F.lit(first_line), *lines, F.lit(_CRLF))


def _record_id(page_id: Column) -> Column:
    """Derive a deterministic UUID from the page and payload so revisit records can recompute it."""
    md5 = F.md5(F.concat_ws(" ", F.coalesce(page_id.cast("string"), "url"), "digest"))
    return F.regexp_replace(
        md5, "^(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _normalize_files(output_dir: str, level: int, files: pa.RecordBatch) -> Columns:
    results = [normalize_file(uri, output_dir, level) for uri in files[0].to_pylist()]
    return pa.RecordBatch.from_pylist(results)


def _fetch_records(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for batch in batches:
        for index_uri, group in groupby(
            batch.to_pylist(), lambda entry: entry["index_uri"]
        ):
            entries = list(group)
            byte_ranges = ((entry["offset"], entry["length"]) for entry in entries)
            members = read_members(index_uri.removesuffix(INDEX_SUFFIX), byte_ranges)
            for (fields, block), entry in zip(members, entries):
                records.append(entry | _parse_content(fields, block))
                buffered_bytes += len(block) + entry["length"]
                if buffered_bytes >= SHARD_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)


def _parse_content(fields: dict[str, str], block: bytes) -> dict:
    if not fields.get("content-type", "").lower().startswith("application/http"):
        return {"fields": fields, "payload": block}
    header, *payload = _HTTP_HEADER_END.split(block, maxsplit=1)
    http_header = header.decode("latin-1").removesuffix("\r")
    return {"fields": fields, "http_header": http_header, "payload": b"".join(payload)}
