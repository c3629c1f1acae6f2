"""Read and write WARC 1.1 web archives compressed with a Zstandard dictionary (``.warc.zst``).

Each record is a separate Zstandard frame, which allows random access. Individual records are too short to compress
well, but they share headers and site markup. A dictionary is therefore trained on a sample of the records and stored
in a skippable frame at the start of each file, so every file is self-contained.

The directory's manifest indexes the records with the columns ``page_id``, ``file``, ``offset`` and ``length``.
"""

import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    make_valid_utf8,
    min_by,
    sha2,
    when,
)

from tillbeat.llm.corpus import bounded_sample, read_corpus, sanitize_text
from tillbeat.llm.shared_files import (
    SharedFolder,
    resolve_uri,
    manifest_path,
    unique_stem,
    resolve_output_uri,
)
from tillbeat.llm.tasks import SLICE_BYTES, Batches, map_batches, slice_batches
from tillbeat.operators.skew import Crowding
from tillbeat.sources.scratch import WorkingTables, new_scratch_path

# Constants defined by the WARC and WARC-Zstandard specifications.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_FRAME_HEADER = struct.Struct("<II")
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_DEFAULT_URL = "about:blank"
_INVALID_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)

ARCHIVED_PAGES_SQL = """
WITH digests AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), firsts AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN min(page_id) OVER (PARTITION BY payload_digest) END AS first_id
    FROM digests
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN nullif(first_id, page_id) IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM firsts
"""


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or a record doesn't match its headers."""


@dataclass(frozen=True)
class WarcSettings:
    """WARC writer settings. ``date`` is the capture time of all records; the default is a placeholder for unknown.

    The dictionary is trained on at most ``sample_records`` records of at most ``sample_record_bytes`` each.
    """

    date: str = "1970-01-01T00:00:00Z"
    min_revisit_bytes: int = 100
    level: int = 6
    file_bytes: int = 1 << 30
    dictionary_bytes: int = 110 << 10
    sample_records: int = 1000
    sample_record_bytes: int = 128 << 10


def write_warc(
    pages: DataFrame, output_dir: str, settings: WarcSettings = WarcSettings()
) -> None:
    """Write one record per row of ``pages`` to ``output_dir``, with the UTF-8 encoded ``html`` as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest ``page_id`` becomes a
    ``response`` and the others become ``revisit`` records, which reference it and omit the payload. Rows tied for the
    smallest id, such as duplicate rows, are all responses. A row with a null id is never referenced. Null HTML becomes
    an empty payload, a null URL is written as ``about:blank``, and spaces and control characters in URLs are
    percent-encoded. Payloads are never truncated, other columns are ignored, and empty input produces an empty
    manifest and no archive.
    """
    spark = pages.sparkSession
    output_uri = resolve_output_uri(spark, output_dir)
    rows = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    dictionary = spark.sparkContext.broadcast(_train_dictionary(rows, settings))

    with WorkingTables() as scratch:
        is_large = F.length("payload") >= settings.min_revisit_bytes
        digests = scratch.store(rows.withColumn("is_large", is_large).drop("payload"))
        original = min_by(
            F.struct("page_id", "url"),
            when(isnotnull("page_id"), F.struct("page_id", "url")),
        )
        payloads = (
            digests.filter("is_large")
            .groupBy("digest")
            .agg(original.alias("original"), count("*").alias("rows"))
        )
        originals = scratch.store(payloads.filter("rows > 1").drop("rows"))
        joined = Crowding.measure(digests, ["digest"]).join(
            rows, originals, ["digest"], "left"
        )
        index = map_batches(
            joined,
            partial(_write_archives, output_uri, dictionary, settings),
            _INDEX_SCHEMA,
        )
        index.write.parquet(manifest_path(output_dir))


def _train_dictionary(df: DataFrame, settings: WarcSettings) -> bytes:
    """Train a Zstandard dictionary on a sample of the records. Return empty bytes if there is too little data."""
    # Null out large payloads rather than filtering them, so rows can be counted without reading the payloads.
    masked = df.withColumn(
        "payload",
        when(F.length("payload") <= settings.sample_record_bytes, col("payload")),
    )
    sample = (
        bounded_sample(masked, "page_id", settings.sample_records)
        .dropna(subset="payload")
        .toArrow()
        .to_pylist()
    )
    records = [_build_page_record(settings.date, **row) for row in sample]
    dict_size = min(settings.dictionary_bytes, max(sum(map(len, records)) // 16, 1024))
    # The trainer requires at least eight samples.
    records *= 8 if len(records) < 8 else 1
    try:
        return zstandard.train_dictionary(
            dict_size, records, k=256, d=8, level=settings.level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _serialize_record(headers: dict[str, object], block: bytes) -> bytes:
    fields = {**headers, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block)


def _record_id(*key_parts: object) -> str:
    """Derive a deterministic id from the record's content, so a revisit can reference its original without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _encode_target_uri(url: str | None) -> str:
    return _INVALID_URL_CHARS.sub(lambda match: quote(match[0]), url or _DEFAULT_URL)


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: dict | None = None,
) -> bytes:
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(date, page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None or original["page_id"] == page_id:
        return _serialize_record(headers, http_header + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            date, original["page_id"], original["url"], digest
        ),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _serialize_record(headers | revisit_headers, http_header)


def _build_warcinfo_record(date: str, file_name: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: tillbeat\r\nformat: WARC File Format 1.1\r\n"
    )


def _write_archives(
    address: str, dictionary: Broadcast, settings: WarcSettings, batches: Batches
) -> Batches:
    """Stream a partition's rows into files of about ``file_bytes`` and yield their index entries."""
    dict_data = dictionary.value
    dict_frame = (
        _FRAME_HEADER.pack(DICTIONARY_FRAME_MAGIC, len(dict_data)) + dict_data
        if dict_data
        else b""
    )
    compress = zstandard.ZstdCompressor(
        settings.level, _load_zstd_dictionary(dict_data), write_checksum=True
    ).compress
    rows = chain.from_iterable(
        batch.to_pylist() for batch in slice_batches(batches, "payload")
    )
    for first_row in rows:
        file_name = f"{unique_stem(TaskContext.get().partitionId())}.warc.zst"
        entries = []
        with SharedFolder(address).create(file_name) as file:
            offset = file.write(
                dict_frame + compress(_build_warcinfo_record(settings.date, file_name))
            )
            for row in chain([first_row], rows):
                length = file.write(compress(_build_page_record(settings.date, **row)))
                entries.append(
                    {
                        "page_id": row["page_id"],
                        "file": file_name,
                        "offset": offset,
                        "length": length,
                    }
                )
                offset += length
                if offset >= settings.file_bytes:
                    break
                if len(entries) == 10_000:
                    yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)
                    entries = []
        yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)


def _load_zstd_dictionary(dict_data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dict_data) if dict_data else None


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the page records that ``write_warc`` wrote to ``input_dir``, streaming each file in a single task.

    The output columns are ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest``, ``payload_bytes``
    and ``payload``. A revisit has a null payload but keeps the original's digest and size. Corrupt files raise an error.
    """
    files = spark.read.parquet(manifest_path(input_dir)).groupBy("file").count()
    partitioned_files = files.repartition(max(files.count(), 1))
    return map_batches(
        partitioned_files,
        partial(_read_archives, resolve_uri(spark, input_dir)),
        _RECORD_SCHEMA,
    )


def read_record(address: str, file_name: str, offset: int, length: int) -> dict:
    """Read the record for one manifest entry, with the same fields as ``read_warc``. No Spark session is required."""
    with SharedFolder(address).open(file_name) as archive:
        decompressor = _create_decompressor(archive)
        return next(
            _iter_page_records(
                io.BytesIO(decompressor.decompress(archive.read_at(length, offset)))
            )
        )


def _read_archives(address: str, batches: Batches) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        records = []
        buffered_bytes = 0
        remaining_records = entry["count"]
        with SharedFolder(address).open(entry["file"]) as archive:
            stream = _create_decompressor(archive).stream_reader(
                archive, read_across_frames=True, closefd=False
            )
            for record in _iter_page_records(io.BufferedReader(stream)):
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
                records.append(record)
                buffered_bytes += len(record["payload"] or b"") + 256
                remaining_records -= 1
        if remaining_records:
            raise CorruptArchiveError(
                f"{entry['file']} doesn't hold the {entry['count']} records of its index"
            )
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _create_decompressor(archive: pa.NativeFile) -> zstandard.ZstdDecompressor:
    """Create a decompressor using the dictionary frame, if any, and leave the file positioned at its first record."""
    magic, size = _FRAME_HEADER.unpack(archive.read(_FRAME_HEADER.size))
    if magic != DICTIONARY_FRAME_MAGIC:
        archive.seek(0)
        return zstandard.ZstdDecompressor()
    return zstandard.ZstdDecompressor(_load_zstd_dictionary(archive.read(size)))


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Skip the start line and parse header fields up to the next blank line. Return an empty dict at EOF."""
    fields = {}
    stream.readline()
    while line := stream.readline().removesuffix(b"\r\n"):
        name, _, value = line.decode().partition(": ")
        fields[name] = value
    return fields


def _iter_page_records(stream: BinaryIO) -> Iterator[dict]:
    while headers := _read_headers(stream):
        block = io.BytesIO(stream.read(int(headers["Content-Length"])))
        if stream.read(4) != b"\r\n\r\n":
            raise CorruptArchiveError(
                f"record {headers['WARC-Record-ID']} is cut short"
            )
        if headers["WARC-Type"] not in ("response", "revisit"):
            continue
        size = int(_read_headers(block)["Content-Length"])
        digest = headers["WARC-Payload-Digest"].partition(":")[2]
        payload = block.read() if headers["WARC-Type"] == "response" else None
        if payload is not None and (
            len(payload),
            hashlib.sha256(payload).hexdigest(),
        ) != (size, digest):
            raise CorruptArchiveError(
                f"the payload of record {headers['WARC-Record-ID']} doesn't match its digest"
            )
        page_id, refers_to = (
            int(headers[name]) if name in headers else None
            for name in ("Page-ID", "Refers-To-Page-ID")
        )
        yield {
            "page_id": page_id,
            "url": headers["WARC-Target-URI"],
            "record_type": headers["WARC-Type"],
            "refers_to": refers_to,
            "payload_digest": digest,
            "payload_bytes": size,
            "payload": payload,
        }


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with payload deduplication, then read the archives back and return each record's metadata."""
    archive_dir = new_scratch_path(spark, "warc")
    write_warc(read_corpus(spark, data_dir, "pages"), archive_dir)
    return read_warc(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
