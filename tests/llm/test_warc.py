"""WARC archives: exact round trips over chunks, copies and odd pages."""

from __future__ import annotations

import base64
import hashlib

from ratecraft.llm.warc import archived_pages, described_pages, payload_chunks, read_warc, with_revisits, write_warc
from tests.conftest import data_dir


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_round_trip_in_small_chunks(spark, scratch):
    rows = [(5, "http://a.example/x y", "é" * 40), (3, "u", "é" * 40), (9, None, None), (8, "v", ""), (7, "w", "\r\n\r\nWARC/1.1\r\n"),
            (6, "big", "0123456789" * 700), (None, "n", "lone"), (7, "w", "\r\n\r\nWARC/1.1\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 size", "2 first").repartition(3)
    write_warc(payload_chunks(with_revisits(described_pages(pages)), 16), f"file://{scratch}/w")
    chunks = read_warc(spark, f"file://{scratch}/w", rows_at_once=5).collect()
    last = sorted((str(c.page_id), c.record_type, c.refers_to, c.bytes_so_far, c.digest_so_far) for c in chunks if c.last)
    refers = {5: 3, 9: 8}
    payload = lambda html: (html or "").encode()
    assert last == sorted(
        (str(i), "revisit" if i in refers else "response", refers.get(i), len(payload(h)), sha1(payload(h))) for i, _, h in rows
    )
    big = sorted((c.chunk, c.data) for c in chunks if c.page_id == 6)
    assert b"".join(bytes(data) for _, data in big) == b"0123456789" * 700


def test_short_payloads_are_never_revisits(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    assert {r.record_type for r in with_revisits(described_pages(pages), 3).collect()} == {"response"}


def test_one_payload_on_most_pages(spark):
    rows = [(i, "u", "same" if i % 5 else f"page {i // 10}") for i in range(3, 6000)] + [(None, "u", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    first: dict[str, int] = {}
    for page_id, _, html in rows[:-1]:
        first.setdefault(html, page_id)
    found = with_revisits(described_pages(pages)).select("page_id", "record_type", "refers_to").collect()
    want = {i: ("response", None) if first[html] == i else ("revisit", first[html]) for i, _, html in rows}
    assert len(found) == len(rows) and {r.page_id: (r.record_type, r.refers_to) for r in found} == want


def test_all_pages_and_an_empty_table(spark, scratch):
    folder = data_dir("sf0.01")
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    want, first = {}, {}
    for row in pages.orderBy("page_id").collect():
        payload = (row.html or "").encode()
        kept = first.setdefault(payload, row.page_id)
        want[row.page_id] = (len(payload), sha1(payload), *(("response", None) if kept == row.page_id else ("revisit", kept)))
    assert {r[0]: tuple(r[1:]) for r in archived_pages(spark, folder).collect()} == want
    write_warc(payload_chunks(with_revisits(described_pages(pages.limit(0)))), f"{scratch}/none")
    assert read_warc(spark, f"{scratch}/none").count() == 0
