"""Read WARC archives and write pages as WARC 1.1, deduplicating payloads with revisit records.

Each record is a separate gzip member, so it can be fetched by offset and length. I/O goes through
Spark's built-in reader and writer, so archives work on any file system Spark supports, and failed
or retried tasks leave no partial output.
"""

import gzip
import hashlib
import itertools
import re
import zlib
from collections.abc import Iterable, Iterator
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tilltune.llm.tasks import prepare_executors
from tilltune.operators.joins import keyed_join
from tilltune.sources.files import list_names, rename
from tilltune.sources.scratch import materialize, releases_scratch

_CRLF = "\r\n"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Standard WARC profile URI for a revisit record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_UNKNOWN_URL = "about:blank"
_RECORD_HEADER_PATTERN = re.compile(rb"WARC/\d+\.\d+\r\n(.*?)\r\n\r\n", re.DOTALL)
_RECORD_SCHEMA = """archive string, offset long, length long, headers map<string, string>,
    payload_bytes long, payload_digest string, payload binary"""
_BATCH_RECORDS, _BATCH_BYTES = 1000, 4 << 20
# Magic bytes at the start of each gzip member and each uncompressed record.
_GZIP_MARK = b"\x1f\x8b\x08"
_PLAIN_MARK = b"WARC/"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_PASSTHROUGH_CODEC = "org.apache.hadoop.io.compress.PassthroughCodec"


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or contains data that is not a valid WARC record."""


@releases_scratch
def write_warc(
    pages: DataFrame,
    folder: str,
    fetched_at: Column | None = None,
    min_revisit_bytes: int = 100,
) -> None:
    """Write a record for each row of `pages` (`page_id`, `url`, `html`) to *.warc.gz files in a new folder.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: all rows with the lowest page ID
    (nulls last) become response records, and the rest become revisit records. The extension fields
    Page-ID, Refers-To-Page-ID and Payload-Length store the IDs and the full payload size.

    A null `html` becomes an empty payload, a null or empty `url` becomes about:blank, and whitespace and
    control characters in a URL become %20. `fetched_at` is a timezone-naive timestamp interpreted as UTC
    and defaults to the Unix epoch when omitted or null. Other columns are ignored.
    """
    prepare_executors(pages.sparkSession)
    captures = _build_captures(pages, lit(None) if fetched_at is None else fetched_at)
    original = F.min(
        struct(col("page_id").isNull(), "page_id", "record_id", "url", "date")
    ).alias("original")
    originals = materialize(
        captures.where(col("bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(original, count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    revisit_target = when(
        ~col("page_id").eqNullSafe(col("original.page_id")), col("original")
    )
    records = keyed_join(captures, originals, ["digest"], "left").withColumn(
        "original", revisit_target
    )
    members = records.select(_serialize_record().alias("record")).mapInArrow(
        _gzip_members, "member binary"
    )
    members.select(col("member").cast("string")).write.text(
        folder, compression="none", lineSep="\0"
    )
    for file_idx, name in enumerate(list_names(pages.sparkSession, folder)):
        rename(
            pages.sparkSession,
            f"{folder}/{name}",
            f"{folder}/pages-{file_idx:06d}.warc.gz",
        )


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the *.warc and *.warc.gz files in a folder, returning one row per record.

    Files are streamed, so they can be any size; a task buffers only a few megabytes of records at a time.
    `offset` and `length` locate the record, or its gzip member, in the file named by `archive`.
    `payload_bytes` and `payload_digest` (hex SHA-256) are computed from the payload; for revisit records
    they come from the headers and describe the full payload. If `payloads` is False, `payload` is null.
    A corrupt archive fails the job with a `CorruptArchiveError` that includes the file name.
    """
    prepare_executors(spark)
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for (path, file_size), file_rows in itertools.groupby(rows, itemgetter(0, 1)):
            records = _parse_archive(
                unquote(path.rpartition("/")[2]),
                file_size,
                map(itemgetter(2), file_rows),
                payloads,
            )
            yield from (
                pa.RecordBatch.from_pylist(record_batch, schema)
                for record_batch in _batch_records(records)
            )

    chunks = _read_delimited_chunks(spark, folder, ".warc.gz", _GZIP_MARK).union(
        _read_delimited_chunks(spark, folder, ".warc", _PLAIN_MARK)
    )
    get_header = col("headers").getItem
    revisit_columns = {
        "payload_bytes": get_header("payload-length").try_cast("long"),
        "payload_digest": regexp_replace(
            get_header("warc-payload-digest"), "^sha256:", ""
        ),
    }
    is_revisit = get_header("warc-type") == "revisit"
    return chunks.mapInArrow(parse_partition, _RECORD_SCHEMA).select(
        get_header("page-id").try_cast("long").alias("page_id"),
        get_header("warc-target-uri").alias("url"),
        get_header("warc-date").try_cast("timestamp_ntz").alias("fetched_at"),
        get_header("warc-type").alias("record_type"),
        get_header("warc-record-id").alias("record_id"),
        get_header("refers-to-page-id").try_cast("long").alias("refers_to"),
        *(
            when(is_revisit, value).otherwise(col(name)).alias(name)
            for name, value in revisit_columns.items()
        ),
        "payload",
        "archive",
        "offset",
        "length",
    )


def _build_captures(pages: DataFrame, fetched_at: Column) -> DataFrame:
    payload = coalesce("html", lit(""))
    warc_date = concat(
        translate(fetched_at.cast("timestamp_ntz").cast("string"), " ", "T"), lit("Z")
    )
    url = when(
        col("url") != "", regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    ).otherwise(_UNKNOWN_URL)
    # Use a deterministic, name-based UUID so that revisit references stay valid across task retries.
    record_hash = md5(concat_ws(" ", "page_id", "url", "date", "digest"))
    record_id = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return pages.select(
        "page_id",
        url.alias("url"),
        coalesce(warc_date, lit(_UNKNOWN_DATE)).alias("date"),
        payload.alias("payload"),
        octet_length(payload).alias("bytes"),
        sha2(payload, 256).alias("digest"),
    ).withColumn("record_id", record_id)


def _serialize_record() -> Column:
    is_revisit = col("original").isNotNull()
    http_header = format_string(_HTTP_HEADER_TEMPLATE, "bytes")
    body = when(is_revisit, "").otherwise(col("payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": col("date"),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": col("original.url"),
        "WARC-Refers-To-Date": col("original.date"),
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": col("original.page_id"),
        "Payload-Length": col("bytes"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header) + octet_length(body),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    separator = lit(_CRLF * 2)
    return concat(
        concat_ws(_CRLF, lit("WARC/1.1"), *lines),
        separator,
        http_header,
        body,
        separator,
    ).cast("binary")


def _gzip_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gzip each record and strip the trailing zero byte, which the text writer restores as the line separator.

    That byte is the most significant byte of the uncompressed size. If it is non-zero, an empty member is appended first.
    """
    for batch in batches:
        members = (
            gzip.compress(record.as_py(), compresslevel=3, mtime=0)
            for record in batch["record"]
        )
        zero_terminated = (
            member + gzip.compress(b"", mtime=0) if member[-1] else member
            for member in members
        )
        yield pa.record_batch(
            {
                "member": pa.array(
                    [member[:-1] for member in zero_terminated], pa.binary()
                )
            }
        )


def _read_delimited_chunks(
    spark: SparkSession, folder: str, suffix: str, delimiter: bytes
) -> DataFrame:
    """Split files on `delimiter` into (path, file size, chunk) rows. Each file is read in order by a single task.

    Hadoop's passthrough codec disables decompression and input splits, which preserves byte offsets.
    """
    options = {
        "pathGlobFilter": f"*{suffix}",
        "io.compression.codecs": _PASSTHROUGH_CODEC,
        # This option's key differs between Hadoop's shaded and unshaded clients.
        getattr(spark._jvm, _PASSTHROUGH_CODEC).OPT_EXTENSION: suffix,
        "encoding": "ISO-8859-1",
        "lineSep": delimiter.decode("ISO-8859-1"),
    }
    chunks = spark.read.options(**options).text(folder)
    return chunks.select(
        "_metadata.file_path", "_metadata.file_size", col("value").cast("binary")
    )


def _restore_delimiters(
    chunks: Iterable[bytes], delimiter: bytes, remaining_bytes: int
) -> Iterator[bytes]:
    """Yield the original file bytes, using the file size to determine whether the last chunk had a delimiter."""
    for chunk in chunks:
        yield (chunk + delimiter)[:remaining_bytes]
        remaining_bytes -= len(chunk) + len(delimiter)


def _batch_records(records: Iterable[dict]) -> Iterator[list[dict]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record["payload"] or b"")
        if len(batch) >= _BATCH_RECORDS or batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _parse_archive(
    file_name: str, file_size: int, split_chunks: Iterable[bytes], payloads: bool
) -> Iterator[dict]:
    is_compressed = file_name.endswith(".gz")
    chunks = _restore_delimiters(
        split_chunks, _GZIP_MARK if is_compressed else _PLAIN_MARK, file_size
    )
    try:
        for member_range, content in (
            _decompress_members(chunks) if is_compressed else [(None, chunks)]
        ):
            for record_range, headers, block in _split_records(content):
                is_http = headers.get("content-type", "").startswith("application/http")
                payload = block.partition(b"\r\n\r\n")[2] if is_http else block
                yield {
                    "archive": file_name,
                    "offset": (member_range or record_range).start,
                    "length": len(member_range or record_range),
                    "headers": headers,
                    "payload_bytes": len(payload),
                    "payload_digest": hashlib.sha256(payload).hexdigest(),
                    "payload": payload if payloads else None,
                }
    except (ValueError, zlib.error) as error:
        raise CorruptArchiveError(f"{file_name}: {error}") from error


def _decompress_members(chunks: Iterable[bytes]) -> Iterator[tuple[range, list[bytes]]]:
    """Yield the byte range and decompressed chunks of each gzip member."""
    start = 0
    end = 0
    parts = []
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    for chunk in chunks:
        while chunk:
            parts.append(decompressor.decompress(chunk))
            end += len(chunk) - len(decompressor.unused_data)
            chunk = decompressor.unused_data
            if decompressor.eof:
                yield range(start, end), parts
                start = end
                parts = []
                decompressor = zlib.decompressobj(_GZIP_WBITS)
    if start < end:
        raise ValueError(f"the gzip member at byte {start} is cut off")


def _split_records(
    chunks: Iterable[bytes],
) -> Iterator[tuple[range, dict[str, str], bytes]]:
    """Yield the byte range, headers and content block of each record, regardless of chunk boundaries."""
    start, buffer = 0, bytearray()
    for chunk in chunks:
        buffer += chunk
        while header_match := _RECORD_HEADER_PATTERN.match(buffer):
            headers = _parse_headers(header_match[1].decode(errors="replace"))
            end = header_match.end() + int(headers.get("content-length", -1))
            if len(buffer) < end + 4:
                break
            if end < header_match.end() or buffer[end : end + 4] != b"\r\n\r\n":
                raise ValueError(
                    f"the record at byte {start} does not end where its length says"
                )
            yield range(start, start + end + 4), headers, bytes(
                buffer[header_match.end() : end]
            )
            start += end + 4
            del buffer[: end + 4]
        if not _PLAIN_MARK.startswith(buffer[: len(_PLAIN_MARK)]):
            raise ValueError(f"no record starts at byte {start}")
    if buffer:
        raise ValueError(f"the record at byte {start} is cut off")


def _parse_headers(header_text: str) -> dict[str, str]:
    """Parse headers into a dict keyed by lowercase name, unfolding continuation lines."""
    fields = (
        line.partition(":")
        for line in re.sub(r"\r\n[ \t]+", " ", header_text).split(_CRLF)
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}
