"""WARC 1.1 archives stored as seekable Zstandard bundles, with an index for random access.

Archive directory layout::

    bundles/<name>.warc.zst   whole records grouped into independent frames, plus a seek table
    index/                    Parquet: record id -> bundle, frame, offset in that frame, length

Each task attempt writes uniquely named bundles, and Spark commits the index rows of only one
attempt. The index therefore acts as the manifest: files orphaned by a lost executor are never read.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    convert_timezone,
    length,
    lit,
    lpad,
    md5,
    nullif,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    sha1,
    sha2,
    split,
    str_to_map,
    struct,
    substring,
    substring_index,
    translate,
    when,
)

from wattlake.llm.arrays import sizes_to_offsets
from wattlake.llm.bloom import join_sparse
from wattlake.llm.documents import text_or_empty
from wattlake.llm.seekable import SeekableReader, SeekableWriter
from wattlake.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    slice_batch,
    small_batches,
)
from wattlake.operators.skew import with_group_totals
from wattlake.operators.stages import evaluated_once
from wattlake.session import (
    ensure_checkpointed,
    create_no_overwrite_writer,
    get_shuffle_partitions,
)
from wattlake.sources.paths import resolve_arrow_uri

INDEX_SCHEMA = (
    "record_id string, bundle string, frame int, offset bigint, length bigint"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
UNKNOWN_URI = "about:blank"

_CRLF = "\r\n"
_BLANK_LINE = _CRLF * 2
# The base32hex digits produced by Spark's ``conv``, and the standard RFC 4648 base32 alphabet.
_BASE32HEX_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def _hex_to_base32(sha1_hex: Column) -> Column:
    """Convert a hex SHA-1 digest to base32, 10 hex digits (40 bits, 8 base32 digits) at a time."""
    groups = [
        conv(substring(sha1_hex, start, 10), 16, 32) for start in range(1, 41, 10)
    ]
    return translate(
        concat(*(lpad(group, 8, "0") for group in groups)),
        _BASE32HEX_ALPHABET,
        _BASE32_ALPHABET,
    )


def _format_uuid_urn(md5_hex: Column) -> Column:
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5_hex, pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _head(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block, omitting fields with null values."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat(concat_ws(_CRLF, lit(first_line), *lines), lit(_BLANK_LINE))


def _build_captures(pages: DataFrame, fetched_at: str | None) -> DataFrame:
    uri = coalesce(nullif(col("url").cast("string"), lit("")), lit(UNKNOWN_URI))
    for character in " \t\r\n":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    date = lit(UNKNOWN_DATE)
    if fetched_at:
        utc = convert_timezone(None, lit("UTC"), col(fetched_at).cast("timestamp_ntz"))
        iso_timestamp = concat(
            replace(utc.cast("string"), lit(" "), lit("T")), lit("Z")
        )
        date = coalesce(iso_timestamp, date)
    captures = pages.select(
        "page_id", uri.alias("uri"), date.alias("date"), text_or_empty("html")
    )
    # SHA-1 has known collisions, so payloads are deduplicated by SHA-256.
    return evaluated_once(captures, content=sha2("html", 256)).withColumn(
        "capture", md5(concat_ws(" ", "page_id", "uri", "date", "content"))
    )


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Map each duplicate capture (``revisit``) to its ``original`` without shuffling payloads."""
    sort_key = struct(
        col("page_id").isNull().alias("anonymous"), "page_id", "capture", "uri", "date"
    )
    duplicates = with_group_totals(
        ensure_checkpointed(captures.drop("html")),
        ["content"],
        "capture",
        F.min(sort_key).alias("original"),
        having=col("count") > 1,
    )
    revisits = duplicates.where(col("capture") != col("original.capture"))
    return ensure_checkpointed(
        revisits.selectExpr("capture AS revisit", "original").distinct()
    )


def to_records(pages: DataFrame, fetched_at: str | None = None) -> DataFrame:
    """Convert each ``page_id``, ``url``, ``html`` row to a ``record_id`` and binary ``record``.

    Among pages with identical payloads, the one with the smallest id (nulls last) becomes a
    response and the rest become revisits of it. Null html becomes an empty payload, and a null or
    empty url becomes ``UNKNOWN_URI``. The date comes from the column named by ``fetched_at`` and
    defaults to ``UNKNOWN_DATE``. Duplicate rows produce duplicate records. Other columns are
    ignored, and pages are never split. Empty input produces no records, which is a valid archive.
    """
    captures = _build_captures(pages, fetched_at)
    joined, unmatched = join_sparse(
        captures, col("capture"), _find_revisits(captures), "left"
    )
    with_originals = joined.unionByName(unmatched, allowMissingColumns=True)
    is_revisit = col("original").isNotNull()
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length("html"),
    }
    blocks = evaluated_once(
        with_originals,
        record_id=_format_uuid_urn(col("capture")),
        sha1=sha1("html"),
        block=concat(
            _head("HTTP/1.1 200 OK", http_fields),
            when(is_revisit, "").otherwise(col("html")),
        ),
    )
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": col("date"),
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": _format_uuid_urn(col("original.capture")),
        "WARC-Refers-To-Target-URI": col("original.uri"),
        "WARC-Refers-To-Date": col("original.date"),
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": col("original.page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length("block"),
    }
    record = concat(_head("WARC/1.1", warc_fields), "block", lit(_BLANK_LINE))
    return blocks.select("record_id", record.cast("binary").alias("record"))


def _iter_frames(batches: Batches, frame_bytes: int) -> Iterator[list[dict]]:
    frame, size = [], 0
    for chunk in chain.from_iterable(slice_batch(batch, "record") for batch in batches):
        for row in chunk.to_pylist():
            frame.append(row)
            size += len(row["record"])
            if size >= frame_bytes:
                yield frame
                frame, size = [], 0
    if frame:
        yield frame


def _build_index_rows(frame: list[dict], bundle: str, frame_number: int) -> Columns:
    lengths = [len(row["record"]) for row in frame]
    return {
        "record_id": [row["record_id"] for row in frame],
        "bundle": [bundle] * len(frame),
        "frame": [frame_number] * len(frame),
        "offset": sizes_to_offsets(lengths)[:-1],
        "length": lengths,
    }


def write_archive(
    records: DataFrame,
    folder: str,
    frame_bytes: int = 1 << 20,
    bundle_bytes: int = 1 << 30,
) -> None:
    """Write records to a new archive. Each task buffers one frame at a time.

    A frame is flushed once its records reach ``frame_bytes``, and a bundle rolls over once its
    compressed size reaches ``bundle_bytes``. Records are never split, regardless of size.
    """
    bundles_uri = resolve_arrow_uri(records.sparkSession, f"{folder}/bundles")

    def write_partition(batches: Batches) -> Iterator[Columns]:
        fs, path = pyarrow.fs.FileSystem.from_uri(bundles_uri)
        frames = _iter_frames(batches, frame_bytes)
        for first_frame in frames:
            fs.create_dir(path)
            bundle = f"{uuid.uuid4().hex}.warc.zst"
            with fs.open_output_stream(f"{path}/{bundle}", compression=None) as stream:
                writer = SeekableWriter(stream)
                for frame in chain([first_frame], frames):
                    frame_number = writer.add_frame(
                        b"".join(row["record"] for row in frame)
                    )
                    yield _build_index_rows(frame, bundle, frame_number)
                    if stream.tell() >= bundle_bytes:
                        break
                writer.finish()

    index = map_partitions(
        records.select("record_id", "record"), write_partition, INDEX_SCHEMA
    )
    with small_batches(records.sparkSession):
        create_no_overwrite_writer(index).parquet(f"{folder}/index")


def _read_indexed_records(
    path: str, fs: pyarrow.fs.FileSystem, entries: Iterable[dict]
):
    for bundle, bundle_entries in groupby(entries, itemgetter("bundle")):
        with fs.open_input_file(f"{path}/{bundle}") as file:
            reader = SeekableReader(file)
            for frame_number, frame_entries in groupby(
                bundle_entries, itemgetter("frame")
            ):
                content = reader.frame(frame_number)
                byte_ranges = map(itemgetter("offset", "length"), frame_entries)
                yield {
                    "record": [
                        content[start : start + size] for start, size in byte_ranges
                    ]
                }


def read_archive(
    spark: SparkSession, folder: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read each binary ``record``, or only those whose ``record_id`` is in ``record_ids``.

    Each task handles a contiguous index range and reads only the frames with requested records.
    """
    bundles_uri = resolve_arrow_uri(spark, f"{folder}/bundles")
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    if record_ids is not None:
        index = index.join(record_ids.select("record_id"), "record_id", "left_semi")

    def read_partition(batches: Batches) -> Iterator[Columns]:
        fs, path = pyarrow.fs.FileSystem.from_uri(bundles_uri)
        return _read_indexed_records(
            path, fs, (row for batch in batches for row in batch.to_pylist())
        )

    sort_cols = "bundle", "frame", "offset"
    # Index rows are far smaller than their records, so Spark must not coalesce partitions by size.
    entries = index.drop("record_id").repartitionByRange(
        get_shuffle_partitions(spark), *sort_cols
    )
    return map_partitions(
        entries.sortWithinPartitions(*sort_cols), read_partition, "record binary"
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse records produced by ``to_records`` into columns. ``html`` is null for revisits.

    ``payload_bytes`` and ``payload_digest`` describe the full payload for both record types. The
    job fails if a response's payload does not match its declared digest.
    """
    parts = evaluated_once(
        records.select("record"),
        record=split(col("record").cast("string"), _BLANK_LINE, 3),
    )
    warc, http = (str_to_map(col("record")[i], lit(_CRLF), lit(": ")) for i in (0, 1))
    payload = col("record")[2].cast("binary")
    payload = substring(payload, lit(1), length(payload) - len(_BLANK_LINE))
    fields = evaluated_once(
        parts, warc=warc, http=http, payload=payload, sha1=sha1(payload)
    )
    header = col("warc").getItem
    is_response = header("WARC-Type") == "response"
    digest = substring_index(header("WARC-Payload-Digest"), ":", -1)
    digest_error = raise_error(
        concat(lit("wrong payload digest in "), header("WARC-Record-ID"))
    )
    return fields.select(
        header("Page-ID").cast("bigint").alias("page_id"),
        col("http")["Content-Length"].cast("bigint").alias("payload_bytes"),
        when(is_response & (digest != _hex_to_base32(col("sha1"))), digest_error)
        .otherwise(digest)
        .alias("payload_digest"),
        header("WARC-Type").alias("record_type"),
        header("Refers-To-Page-ID").cast("bigint").alias("refers_to"),
        header("WARC-Record-ID").alias("record_id"),
        header("WARC-Refers-To").alias("refers_to_record"),
        header("WARC-Target-URI").alias("url"),
        header("WARC-Date").cast("timestamp").alias("fetched_at"),
        when(is_response, col("payload").cast("string")).alias("html"),
    )
