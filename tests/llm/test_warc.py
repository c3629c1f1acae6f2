"""Test WARC files by reading them with tillbeat and directly with Zstandard. All pages and corruption are synthetic."""

import hashlib
import struct
from pathlib import Path

import duckdb
import pytest
import zstandard

from tests.helpers import row_multiset
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_pages_df,
    prose,
    with_conflicting_columns,
)
from tillbeat.llm.corpus import read_corpus
from tillbeat.llm.warc import (
    ARCHIVED_PAGES_SQL,
    WarcSettings,
    archived_pages,
    read_record,
    read_warc,
    write_warc,
)

WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 5
EDGE_CASE_PAGES = [
    *(
        (n, f"http://example.org/{n}", html)
        for n, html in enumerate([*EDGE_CASE_TEXTS, WARC_LIKE_PAYLOAD] * 2, -3)
    ),
    *((n, None, "é" * 50) for n in (102, 101, 101, None)),
    *(
        (n, "http://example.org/a b\r\nWARC-Type: x\u2028", "x" * 99)
        for n in (110, 111)
    ),
    *[(None, "", prose(1))] * 2,
    (120, "http://example.org/long", prose(2, 400_000)),
]


def expected_records(pages_df):
    connection = duckdb.connect()
    connection.register("pages", pages_df.toArrow())
    return row_multiset(connection.execute(ARCHIVED_PAGES_SQL).fetchall())


def test_archived_sample_pages_match_duckdb(spark, sample_dir):
    assert row_multiset(archived_pages(spark, sample_dir)) == expected_records(
        read_corpus(spark, sample_dir, "pages")
    )


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_PAGES, EDGE_CASE_PAGES[:1], []], ids=["odd", "one", "none"]
)
def test_records_and_payloads_round_trip(scattered, output_dir, rows):
    pages_df = make_pages_df(scattered, rows)
    write_warc(
        with_conflicting_columns(pages_df), output_dir, WarcSettings(file_bytes=3000)
    )
    records_df = read_warc(scattered, output_dir)
    assert row_multiset(
        records_df.select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        )
    ) == expected_records(pages_df)
    assert {row.payload for row in records_df.collect()} - {None} == {
        (html or "").encode() for *_, html in rows
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    warc_dir = tmp_path_factory.mktemp("warc")
    menu = "".join(
        f'<li><a href="/{word}">{word}</a></li>' for word in prose(0, 30).split()
    )
    rows = [
        (n, f"http://example.org/{n}", f"<ul>{menu}</ul><p>{prose(n % 150, 20)}</p>")
        for n in range(200)
    ]
    write_warc(make_pages_df(spark, rows).coalesce(1), str(warc_dir))
    return (
        warc_dir,
        {
            entry.page_id: entry
            for entry in spark.read.parquet(str(warc_dir / "manifest")).collect()
        },
        rows,
    )


def test_file_has_dictionary_frame_then_one_frame_per_record(archive):
    warc_dir, index, _ = archive
    (content,) = [file.read_bytes() for file in warc_dir.glob("*.warc.zst")]
    magic, dict_size = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(content[8 : 8 + dict_size])
    )
    frames = {
        page_id: content[entry.offset :][: entry.length]
        for page_id, entry in index.items()
    }
    records = {
        page_id: decompressor.decompress(frame) for page_id, frame in frames.items()
    }
    assert all(
        record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        for record in records.values()
    )
    assert sum(map(len, frames.values())) < 0.5 * sum(
        len(zstandard.compress(record, 6)) for record in records.values()
    )

    def get_header(page_id, name):
        return records[page_id].partition(name + b": ")[2].partition(b"\r\n")[0]

    assert (
        get_header(157, b"WARC-Refers-To")
        == get_header(7, b"WARC-Record-ID")
        != get_header(157, b"WARC-Record-ID")
    )
    assert b"<p>" not in records[157]


def test_read_record_supports_random_access(archive):
    warc_dir, index, rows = archive
    record = read_record(str(warc_dir), *index[42][1:])
    assert (record["page_id"], record["url"], record["payload"].decode()) == rows[42]
    assert record["payload_digest"] == hashlib.sha256(record["payload"]).hexdigest()


def test_truncated_file_raises_corrupt_archive_error(spark, output_dir):
    write_warc(
        make_pages_df(spark, [(n, None, prose(n)) for n in range(20)]).coalesce(1),
        output_dir,
    )
    (file,) = Path(output_dir).glob("*.warc.zst")
    file.write_bytes(file.read_bytes()[:-100])
    with pytest.raises(Exception, match="CorruptArchiveError"):
        read_warc(spark, output_dir).collect()
