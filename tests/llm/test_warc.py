"""Tests for WARC bundles: lossless round trips, the file format and random access to records."""

import base64
import hashlib
import io
import shutil
from datetime import datetime

import pyarrow as pa
import pytest
import zstandard
from pyspark.sql.functions import timestamp_seconds

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    assert_matches_sql,
    generate_prose,
    with_clashing_columns,
    without_broadcasts,
)
from wattlake.llm import queries, queries_sql, warc
from wattlake.llm.seekable import CorruptArchiveError, SeekableReader, SeekableWriter


def make_pages_df(spark, rows):
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return with_clashing_columns(pages_df)


def digest(html: str) -> str:
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """Write an archive of 200 distinct pages split across many small frames and bundles."""
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    pages_df = make_pages_df(
        spark, [(n, f"https://example.org/{n}", generate_prose(n)) for n in range(200)]
    )
    timestamped_df = pages_df.coalesce(2).withColumn(
        "seen", timestamp_seconds("page_id")
    )
    warc.write_archive(
        warc.to_records(timestamped_df, "seen"), str(archive_dir), 5_000, 15_000
    )
    return archive_dir


def test_pages_round_trip_with_duplicate_payloads_as_revisits_of_min_id(
    spark, tmp_path
):
    # This synthetic page body and URL imitate WARC record headers.
    header_like_html = "é😀\r\n\r\nWARC/1.1\r\n\r\n"
    url = "http://a.example/ x\r\nWARC-Type: revisit"
    long_html = generate_prose(1, 400_000)
    pages = [
        (5, url, header_like_html),
        (3, None, header_like_html),
        (7, "", None),
        (8, "u", ""),
        (9, "u", long_html),
    ]
    pages += [
        (None, "u", header_like_html),
        (8, "u", ""),
        (-1, "u", "x"),
        (-1, "u", "x"),
    ]
    with without_broadcasts(spark):
        warc.write_archive(
            warc.to_records(make_pages_df(spark, pages)), str(tmp_path / "a")
        )
    records_df = warc.parse_records(warc.read_archive(spark, str(tmp_path / "a")))
    original_ids = {5: 3, None: 3, 8: 7}
    assert_same_rows(
        records_df.select(*records_df.columns[:5], "html"),
        [
            (n, len(html.encode()), digest(html))
            + (
                ("revisit", original_ids[n], None)
                if n in original_ids
                else ("response", None, html)
            )
            for n, html in ((page[0], page[2] or "") for page in pages)
        ],
    )
    by_id = {row.page_id: row for row in records_df.drop("html").collect()}
    assert by_id[5].refers_to_record == by_id[3].record_id
    assert by_id[5].url == "http://a.example/%20x%0D%0AWARC-Type:%20revisit"
    assert by_id[3].url == by_id[7].url == warc.UNKNOWN_URI


def test_empty_input_produces_empty_archive(spark, tmp_path):
    warc.write_archive(warc.to_records(make_pages_df(spark, [])), str(tmp_path / "a"))
    assert warc.parse_records(warc.read_archive(spark, str(tmp_path / "a"))).isEmpty()


def test_standard_zstd_decoder_reads_bundles_as_well_formed_records(archive):
    bundles = list((archive / "bundles").glob("*.warc.zst"))
    html_by_id = {}
    for bundle in bundles:
        decoder = zstandard.ZstdDecompressor()
        stream = io.BufferedReader(
            decoder.stream_reader(bundle.read_bytes(), read_across_frames=1)
        )
        while version := stream.readline():
            lines = iter(stream.readline, b"\r\n")
            headers = dict(line.decode().rstrip().split(": ", 1) for line in lines)
            block = stream.read(int(headers["Content-Length"]))
            assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
            html_by_id[int(headers["Page-ID"])] = block.partition(b"\r\n\r\n")[
                2
            ].decode()
    assert len(bundles) > 2 and html_by_id == {n: generate_prose(n) for n in range(200)}


def test_single_record_lookup_reads_only_its_frame(spark, archive, tmp_path):
    archive_copy = shutil.copytree(archive, tmp_path / "copy")
    target_df = warc.parse_records(warc.read_archive(spark, str(archive))).where(
        "page_id = 61"
    )
    entry = spark.read.parquet(f"{archive}/index").join(target_df, "record_id").first()
    for bundle in (archive_copy / "bundles").iterdir():
        frames = bundle.read_bytes().split(zstandard.FRAME_HEADER)[1:]
        target_mask = [
            (bundle.name, n) == (entry.bundle, entry.frame) for n in range(len(frames))
        ]
        magic_numbers = [
            zstandard.FRAME_HEADER if is_target else b"torn"
            for is_target in target_mask
        ]
        bundle.write_bytes(
            b"".join(magic + frame for magic, frame in zip(magic_numbers, frames))
        )
    record_df = warc.parse_records(
        warc.read_archive(spark, str(archive_copy), target_df)
    )
    assert collect_rows(record_df, "html", "fetched_at") == [
        (generate_prose(61), datetime(1970, 1, 1, 0, 1, 1))
    ]


def test_ignores_orphan_bundles_from_failed_attempt(spark, archive, tmp_path):
    archive_copy = shutil.copytree(archive, tmp_path / "copy")
    shutil.copy(
        next((archive_copy / "bundles").iterdir()),
        archive_copy / "bundles" / "lost.warc.zst",
    )
    assert warc.read_archive(spark, str(archive_copy)).count() == 200


def test_detects_corrupt_frame_or_seek_table():
    stream = pa.BufferOutputStream()
    writer = SeekableWriter(stream)
    frame_indices = [
        writer.add_frame(content) for content in (b"first frame", b"second")
    ]
    writer.finish()
    data = stream.getvalue().to_pybytes()
    corrupt_reader = SeekableReader(pa.BufferReader(data.replace(b"first", b"worst")))
    assert frame_indices == [0, 1] and corrupt_reader.frame(1) == b"second"
    with pytest.raises(CorruptArchiveError):
        corrupt_reader.frame(0)
    for truncated in (data[:-1], b""):
        with pytest.raises(CorruptArchiveError):
            SeekableReader(pa.BufferReader(truncated))


def test_archive_pages_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.archive_pages(spark, data_dir), data_dir, queries_sql.ARCHIVE_PAGES
    )
