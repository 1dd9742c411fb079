"""Archives of made-up pages, read back and exported as WARC files."""

from __future__ import annotations

import base64
import datetime as dt
import glob
import gzip
import hashlib

from tripmart.llm.warc_archive import export_warc, original_records, read_captures, write_archive

PAGES = [(5, "http://a/", "same é"), (3, "http://b/", "same é"), (9, None, "same é"), (1, "http://c/\r\nx y", "own\r\n\r\nWARC/1.1\r\n"),
         (2, "http://d/", None), (4, "http://e/", ""), (7, "http://f/", "x" * 400_000), (None, "http://g/", "same é")]


def archive(spark, tmp_path, rows=PAGES, **options):
    pages = spark.createDataFrame([(*r, "clash", 1) for r in rows], "page_id long, url string, html string, sha256 string, head int")
    write_archive(pages.repartition(3), f"{tmp_path}/archive", **options)
    return read_captures(spark, f"{tmp_path}/archive")


def parsed(content: bytes) -> list[tuple[dict, bytes]]:
    """The headers and block of each record of a WARC file."""
    records, at = [], 0
    while at < len(content):
        assert content.startswith(b"WARC/1.1\r\n", at)
        end = content.index(b"\r\n\r\n", at)
        headers = dict(line.split(": ", 1) for line in content[at:end].decode().split("\r\n")[1:])
        start, at = end + 4, end + 4 + int(headers["Content-Length"])
        records.append((headers, content[start:at]))
        assert content[at:at + 4] == b"\r\n\r\n"
        at += 4
    return records


def test_captures_come_back_whole(spark, tmp_path):
    rows = {r["id"]: r for r in archive(spark, tmp_path).collect()}
    assert {i: (bytes(r["payload"]).decode(), r["record_type"], r["refers_to"]) for i, r in rows.items()} == {
        3: ("same é", "response", None), 5: ("same é", "revisit", "3"), 9: ("same é", "revisit", "3"), None: ("same é", "revisit", "3"),
        1: (PAGES[3][2], "response", None), 2: ("", "response", None), 4: ("", "revisit", "2"), 7: ("x" * 400_000, "response", None)}
    for row in rows.values():
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(row["payload"]).digest()).decode()
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 4


def test_small_payloads_are_all_responses(spark, tmp_path):
    rows = archive(spark, tmp_path, least_bytes=7).collect()
    assert {r["id"] for r in rows if r["record_type"] == "revisit"} == {5, 9, None}
    rows = archive(spark, tmp_path / "larger", least_bytes=8).collect()
    assert all(r["record_type"] == "response" and r["refers_to"] is None for r in rows)


def test_exported_files_are_warc(spark, tmp_path):
    captures = archive(spark, tmp_path, archived_at=dt.datetime(2024, 5, 6, tzinfo=dt.UTC))
    export_warc(captures, f"{tmp_path}/files")
    records = [r for f in glob.glob(f"{tmp_path}/files/*.gz") for r in parsed(gzip.open(f).read())]
    payloads = {h["WARC-Record-ID"]: block.split(b"\r\n\r\n", 1)[1].decode() for h, block in records if h["WARC-Type"] == "response"}
    assert payloads == {"<urn:capture:3>": "same é", "<urn:capture:1>": PAGES[3][2], "<urn:capture:2>": "", "<urn:capture:7>": "x" * 400_000}
    assert len(records) == len(PAGES) and {h["WARC-Date"] for h, _ in records} == {"2024-05-06T00:00:00Z"}
    assert {h.get("WARC-Target-URI") for h, _ in records} >= {None, "http://c/%0D%0Ax%20y"}
    assert original_records(captures).count() == len(PAGES)


def test_one_payload_for_nearly_all_pages(spark, tmp_path):
    rows = archive(spark, tmp_path, [(i, "http://a/", "hot" if i % 50 else f"p{i}") for i in range(2000)]).collect()
    assert len({r["id"] for r in rows}) == len(rows) == 2000
    assert all(r["refers_to"] == ("1" if r["id"] % 50 and r["id"] > 1 else None) for r in rows)


def test_empty_table(spark, tmp_path):
    assert archive(spark, tmp_path, [PAGES[0]]).limit(0).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    write_archive(pages, f"{tmp_path}/none")
    assert read_captures(spark, f"{tmp_path}/none").count() == 0
