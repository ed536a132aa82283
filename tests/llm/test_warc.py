import base64
import gzip
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from airlag.llm import warc
from tests.llm.corpus import by_id, generate_text, table


def make_warc_record(record_id: int, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID:\r\n <urn:x:{record_id}>\r\ncontent-length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_pages_round_trip_through_archives(spark, tmp_path):
    # The pages are synthetic. The third page's HTML imitates a WARC record, and its URL imitates a header.
    rows = [
        (1, "http://a.example/", "<p>é😀</p>"),
        (7, None, "<p>é😀</p>"),
        (
            -3,
            "http://b.example/\r\nWARC-Type: revisit",
            "\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n",
        ),
        (4, "", None),
        (5, "http://c.example/", ""),
        (6, "http://d.example/", generate_text(1, 300_000)),
    ]
    pages_df = table(
        spark,
        [*rows, rows[0], (None, "no id", "x")],
        "page_id long, url string, html string",
    )
    warc.write_archives(
        pages_df, f"{tmp_path}/whole", "2020-01-01T00:00:00Z", min_revisit_bytes=1
    )
    warc.normalise_archives(
        spark, f"{tmp_path}/whole", output_dir := f"{tmp_path}/with blank"
    )
    records_df = warc.fetch_records(warc.read_index(spark, output_dir), output_dir)
    actual = by_id(
        records_df.select(
            warc.parse_page_id("record_id"),
            warc.parse_page_id("refers_to").alias("response"),
            "*",
        )
    )

    assert {i: row.response for i, row in actual.items()} == {
        1: 7,
        7: None,
        -3: None,
        4: None,
        5: None,
        6: None,
    }
    for page_id, _, html in rows:
        payload, row = (html or "").encode(), actual[page_id]
        assert (row.record_type, row.payload) == (
            ("revisit", b"") if page_id == 1 else ("response", payload)
        )
        assert (
            row.payload_digest
            == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
    assert (actual[7].target_uri, actual[-3].target_uri) == (
        "about:blank",
        "http://b.example/%0D%0AWARC-Type: revisit",
    )


def test_writes_one_gzip_member_per_record_and_reports_corruption(spark, tmp_path):
    records = [
        make_warc_record(record_id, bytes(range(256)) * record_id)
        for record_id in range(5)
    ]
    uncompressed = b"".join(records)
    # The last three files are intentionally corrupt.
    test_files = {
        "whole": (gzip.compress(uncompressed), 5),
        "members": (b"".join(map(gzip.compress, records)), 5),
        "empty": (gzip.compress(b""), 0),
        "cut": (gzip.compress(uncompressed[:-100]), 4),
        "junk": (gzip.compress(records[0] + b"junk\r\n"), 1),
        "plain": (uncompressed, 0),
    }
    (source_dir := tmp_path / "source").mkdir()
    for name, (content, _) in test_files.items():
        (source_dir / f"{name}.warc.gz").write_bytes(content)
    reports = warc.normalise_archives(
        spark, str(source_dir), output_dir := str(tmp_path / "seekable")
    ).collect()

    assert len(reports) == len(test_files)
    for report in reports:
        name, archive = (
            report.archive.partition("-")[0],
            tmp_path / "seekable" / report.archive,
        )
        entries = map(
            json.loads,
            archive.with_name(report.archive + warc.INDEX_SUFFIX)
            .read_text()
            .splitlines(),
        )
        members = [
            archive.read_bytes()[entry["offset"] :][: entry["length"]]
            for entry in entries
        ]
        assert b"".join(members) == archive.read_bytes()
        assert list(map(gzip.decompress, members)) == records[: test_files[name][1]]
        assert (report.records, report.error is None) == (
            len(members),
            name in ("whole", "members", "empty"),
        )

    filtered_index_df = warc.read_index(spark, output_dir).filter(
        F.col("record_id") == "<urn:x:4>"
    )
    assert [
        row.payload
        for row in warc.fetch_records(filtered_index_df, output_dir).collect()
    ] == [bytes(range(256)) * 4] * 2
    with pytest.raises(FileExistsError):
        warc.normalise_archives(spark, str(source_dir), output_dir)
