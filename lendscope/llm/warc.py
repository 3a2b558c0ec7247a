"""Read and write WARC 1.1 records (ISO 28500) as a content-addressed archive or as standard WARC files.

A records DataFrame has the columns ``header`` (the exact bytes before the payload, including the HTTP header),
``payload`` and ``inline``. ``inline`` is false for revisit records, which reference a payload without repeating it.

An archive is a directory of two Parquet tables. ``payloads`` holds deduplicated payloads keyed by SHA-256, and
``headers`` holds each record's header with that digest. Joining them reconstructs the records byte for byte.
"""

import gzip
import io
import posixpath
import re
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    expr,
    get,
    isnull,
    lit,
    lpad,
    md5,
    octet_length,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    struct,
    substring,
    substring_index,
    translate,
    unhex,
    when,
)

from lendscope import storage
from lendscope.llm.frames import attach, to_utf8_bytes, clean_text
from lendscope.llm.selection import find_new_contents

# Constants defined by the WARC format.
LINE_END = "\r\n"
RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base32 alphabets of Spark's ``conv`` and RFC 4648, respectively.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

# Extension fields linking records to source rows: the record's page id and, for a revisit, the original response's.
PAGE_FIELD = "WARC-Page-ID"
ORIGINAL_PAGE_FIELD = "WARC-Refers-To-Page-ID"

UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=UTC)
BYTES_PER_BATCH = 16 << 20

_HEADERS_SCHEMA = "header binary, inline boolean, digest binary"
_PAYLOADS_SCHEMA = "digest binary, payload binary"


def build_page_records(
    pages: DataFrame,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime = UNKNOWN_DATE,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Build one WARC record per row, with the UTF-8 encoded page as its payload. Null pages and URLs become empty.

    Among duplicate payloads of at least ``min_revisit_bytes``, the row with the smallest id becomes a response record
    and the rest become revisit records. Null ids sort last, and rows tied for the smallest id all become responses.
    Line breaks in URLs are percent-encoded. Other columns are ignored.
    """
    df = pages.select(key, _escape_newlines(clean_text(url)), to_utf8_bytes(html)).toDF(
        "id", "url", "payload"
    )
    df = df.withColumn("digest", _digest("payload"))
    payload_groups = df.filter(octet_length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    payload_groups = payload_groups.agg(
        F.min(struct(isnull("id"), "id", "url")).alias("first"), count("*").alias("n")
    )
    df = attach(
        df,
        storage.materialize(payload_groups.filter("n > 1").drop("n")),
        digest=col("digest"),
    )
    df = df.withColumns(
        {"inline": expr("first IS NULL OR id <=> first.id"), "sha1": F.sha1("payload")}
    )

    warc_date = lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    is_revisit = ~col("inline")
    payload_size = octet_length("payload")
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": payload_size,
        },
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("id"), col("url")),
        "WARC-Date": warc_date,
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(
            is_revisit, _record_id(col("first.id"), col("first.url"))
        ),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("first.url")),
        "WARC-Refers-To-Date": when(is_revisit, warc_date),
        PAGE_FIELD: _escape_newlines(col("id").cast("string")),
        ORIGINAL_PAGE_FIELD: when(
            is_revisit, _escape_newlines(col("first.id").cast("string"))
        ),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(payload_size),
    }
    return df.select(
        concat(_format_header("WARC/1.1", fields), http_header)
        .cast("binary")
        .alias("header"),
        "payload",
        "inline",
    )


def write_archive(records: DataFrame, archive_dir: str) -> None:
    """Append records to the archive in ``archive_dir``, creating it if needed. Existing payloads are skipped.

    Payloads are written before the headers that reference them, so a failed run leaves no dangling references. New
    payloads with the same digest are deduplicated only if their bytes also match.

    Raises:
        ValueError: if two different payloads have the same digest.
    """
    spark = records.sparkSession
    headers_path = posixpath.join(archive_dir, "headers")
    payloads_path = posixpath.join(archive_dir, "payloads")
    filled = records.withColumn("payload", coalesce("payload", lit(b"")))
    hashed = filled.withColumn("digest", _digest("payload"))
    headers = storage.materialize(hashed.select("header", "inline", "digest"))

    reader = spark.read.schema(_PAYLOADS_SCHEMA)
    existing = (
        reader.parquet(payloads_path)
        if storage.exists(spark, payloads_path)
        else headers.limit(0)
    )
    new_payloads = find_new_contents(
        hashed.select("digest", "payload"), headers, existing
    )
    new_payloads.write.parquet(payloads_path, "append", compression="zstd")
    if (
        not reader.parquet(payloads_path)
        .groupBy("digest")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        raise ValueError(f"{payloads_path} holds two payloads under one digest")
    headers.write.parquet(headers_path, "append", compression="zstd")


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read an archive's records and verify each payload's digest. A missing or corrupt payload fails the job."""
    headers = spark.read.schema(_HEADERS_SCHEMA).parquet(
        posixpath.join(archive_dir, "headers")
    )
    payloads = spark.read.schema(_PAYLOADS_SCHEMA).parquet(
        posixpath.join(archive_dir, "payloads")
    )
    integrity_error = raise_error(
        concat(lit("missing or damaged payload "), F.hex("digest"))
    )
    verified_payload = when(
        _digest("payload") == col("digest"), col("payload")
    ).otherwise(integrity_error)
    return attach(headers, payloads, digest=col("digest")).select(
        "header", verified_payload.alias("payload"), "inline"
    )


def record_bytes() -> Column:
    """Serialize a record to its WARC file representation, including the terminator."""
    return concat(_record_without_terminator(), lit(RECORD_END.encode()))


def header_field(name: str) -> Column:
    """Extract a field's value from the WARC section of a record's header, or null if it is absent."""
    warc_header = substring_index(col("header").cast("string"), RECORD_END, 1)
    return get(
        regexp_extract_all(
            warc_header, lit(rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)"), 1
        ),
        0,
    )


def base32(sha1: Column) -> Column:
    """Convert a 40-character hex SHA-1 digest to the 32-character base32 encoding used by WARC."""
    chunks = [
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    ]
    return translate(concat(*chunks), CONV_DIGITS, BASE32_DIGITS)


def write_warc_files(
    records: DataFrame, output_dir: str, *, compression: str = "gzip"
) -> None:
    """Write one WARC file per partition to a new directory, using Spark's default part file names."""
    records.select(_record_without_terminator().cast("string")).write.text(
        output_dir, compression=compression, lineSep=RECORD_END
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records verbatim from plain or gzipped WARC files. Revisit records have an empty payload.

    Each task holds one raw file in memory at a time and decompresses it record by record. A corrupt file fails the job.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(
        _parse_warc_files, "header binary, payload binary"
    ).withColumn("inline", lit(True))


def _digest(payload_col: str) -> Column:
    return unhex(sha2(payload_col, 256))


def _escape_newlines(value: Column) -> Column:
    return replace(replace(value, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header, including its terminating blank line. Null fields are omitted."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws(LINE_END, lit(first_line), *lines, lit(LINE_END))


def _record_id(key: Column, url: Column) -> Column:
    """Build a deterministic, name-based UUID so that reruns produce identical records."""
    name_hash = md5(concat_ws(" ", key.cast("string"), url, F.hex("digest")))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _record_without_terminator() -> Column:
    return when(col("inline"), concat("header", "payload")).otherwise(col("header"))


def _parse_warc_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for content in (value.as_py() for batch in batches for value in batch["content"]):
        stream = (
            gzip.open(io.BytesIO(content))
            if content.startswith(b"\x1f\x8b")
            else io.BytesIO(content)
        )
        while record := _next_record(stream):
            records.append(record)
            buffered_bytes += len(record["header"]) + len(record["payload"])
            if buffered_bytes >= BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(records)
                records, buffered_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records)


def _next_record(stream: io.BufferedIOBase) -> dict[str, bytes] | None:
    terminator, warc_header = RECORD_END.encode(), b""
    while not warc_header.endswith(terminator) and (line := stream.readline()):
        warc_header += line
    if not warc_header:
        return None
    length_match = re.search(rb"(?i)\r\nContent-Length:\s*(\d+)", warc_header)
    if not warc_header.startswith(b"WARC/") or not length_match:
        raise ValueError("not a WARC record")
    block = stream.read(int(length_match[1]))
    if stream.read(len(terminator)) != terminator:
        raise ValueError("a WARC record is cut off or states a wrong length")
    is_http = re.search(rb"(?i)\r\nContent-Type:\s*application/http", warc_header)
    payload_offset = (
        block.index(terminator) + len(terminator)
        if is_http and terminator in block
        else 0
    )
    return {
        "header": warc_header + block[:payload_offset],
        "payload": block[payload_offset:],
    }
