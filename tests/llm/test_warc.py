"""Test that archives and WARC files round-trip losslessly. All pages are synthetic."""

import base64
import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from lendscope import storage
from lendscope.llm import queries, warc
from tests.llm.corpus import EDGE_CASE_TEXTS, PAGES_SCHEMA, with_conflicting_columns
from tests.support import collect_sorted_rows

# The last page has a body that mimics a WARC record and a URL that attempts header injection.
ROWS = [
    *(
        (n, f"http://example.org/{n}", text)
        for n, text in enumerate(EDGE_CASE_TEXTS, 10)
    ),
    *((n, None, "<p>same</p>") for n in (4, 2, 2, None, 3, 3)),
    (
        5,
        "http://example.org/\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ),
]


def build_expected_records(rows) -> list[tuple]:
    first_id_by_html = {}
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        first_id_by_html.setdefault(html or "", page_id)
    records = []
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        payload = (html or "").encode()
        first_id = first_id_by_html[html or ""]
        type_and_reference = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        records.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        )
    return records


def collect_record_bytes(records) -> list[bytes]:
    return sorted(
        bytes(row[0]) for row in records.select(warc.record_bytes()).collect()
    )


@pytest.fixture
def pages(spark):
    return with_conflicting_columns(storage.create_local_df(spark, ROWS, PAGES_SCHEMA))


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_pages_are_archived_as_responses_and_revisits(spark, tmp_path, rows, any_size):
    storage.create_local_df(spark, rows, PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert collect_sorted_rows(
        queries.archived_pages(spark, str(tmp_path))
    ) == build_expected_records(rows)


def test_record_bytes_round_trip_through_warc_files_and_archive(spark, pages, tmp_path):
    records = warc.build_page_records(pages)
    warc.write_warc_files(records, str(tmp_path / "files"))
    decompressed = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "files").glob("part-*")
    )
    original = collect_record_bytes(records)
    assert len(decompressed) == sum(map(len, original)) and all(
        record in decompressed for record in original
    )
    warc.write_archive(
        warc.read_warc_files(spark, str(tmp_path / "files")), str(tmp_path / "archive")
    )
    assert (
        collect_record_bytes(warc.read_archive(spark, str(tmp_path / "archive")))
        == original
    )


def test_revisits_refer_to_original_response_and_skip_small_payloads(pages):
    field_names = ("WARC-Type", "WARC-Record-ID", "WARC-Refers-To", warc.PAGE_FIELD)
    headers = collect_sorted_rows(
        warc.build_page_records(pages, min_revisit_bytes=1).select(
            *map(warc.header_field, field_names)
        )
    )
    assert {
        page_id for record_type, _, _, page_id in headers if record_type == "revisit"
    } == {"3", "4", None}
    assert {refers_to for _, _, refers_to, _ in headers if refers_to} == {
        record_id for _, record_id, _, page_id in headers if page_id == "2"
    }


def test_payloads_are_deduplicated_across_writes(spark, pages, tmp_path):
    for batch in (pages.filter("page_id < 13"), pages):
        warc.write_archive(warc.build_page_records(batch), str(tmp_path))
    stored = pq.read_table(tmp_path / "payloads")["payload"].to_pylist()
    assert sorted(stored) == sorted({(html or "").encode() for _, _, html in ROWS})


def test_detects_corrupt_payload_and_truncated_file(spark, tmp_path):
    # Both the archive and the file are corrupted on purpose.
    tables = {
        "headers": {"header": [b"h"], "inline": [True]},
        "payloads": {"payload": [b"altered"]},
    }
    for name, columns in tables.items():
        pq.write_table(
            pa.table({**columns, "digest": [hashlib.sha256(b"original").digest()]}),
            tmp_path / name,
        )
    with pytest.raises(PySparkException, match="damaged payload"):
        warc.read_archive(spark, str(tmp_path)).collect()
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort")
    with pytest.raises(PySparkException, match="cut off"):
        warc.read_warc_files(spark, str(tmp_path / "cut.warc")).collect()
