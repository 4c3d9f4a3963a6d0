"""Archives give back every page, and their index is in order."""

from __future__ import annotations

import datetime
import hashlib
import random

from blotter.llm import archives


def test_round_trip(spark):
    draw = random.Random(2)
    long = "<p>é中 \r\n\r\nWARC/1.1\r\n</p>" * 30  # looks like the start of a record
    when = lambda i: datetime.datetime(2024, 1, 1) + datetime.timedelta(hours=draw.randrange(99), microseconds=i)
    pages = [(i, f"http://{'www.' * (i % 2)}Site{i % 7}.example.org/a?i={i % 3}", draw.choice([long, "short", "", None, f"{i}" * 120]), when(i))
             for i in range(1, 400)]
    pages += [(400, None, long, None), (401, "http://a.example.org/x\r\ny", long + "\r\n\r\n", when(1)), (0, "no address", "é" * 50, when(2)),
              (402, "http://b.example.org", "é" * 50, when(3)), (403, "http://b.example.org", "é" * 3_000_000, when(4))]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, fetched_at timestamp_ntz")
    got = archives.archive_pages(table.repartition(5)).collect()

    payloads = {i: (html or "").encode() for i, _, html, _ in pages}
    firsts = {}
    for i in sorted(payloads):
        firsts.setdefault(payloads[i], i)
    want = {i: (len(p), hashlib.sha256(p).hexdigest(), *(("revisit", firsts[p]) if len(p) >= 100 and firsts[p] != i else ("response", None)))
            for i, p in payloads.items()}
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == want
    assert len(got) == len(pages)
    times = {i: t for i, _, _, t in pages}
    assert all(r.captured_at == times[r.page_id] for r in got if times[r.page_id])

    order = [(r.url_key, r.captured_at, r.page_id) for r in got]
    assert order == sorted(order)
    assert "org,example,site1,www)/a?i=1" in {r.url_key for r in got}
    for r in got:  # each record lies where the index says
        with open(r.file.removeprefix("file:"), "rb") as archive:
            archive.seek(r.offset)
            record = archive.read(r.length)
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        if r.record_type == "response":
            assert record[:-4].endswith(b"\r\n\r\n" + payloads[r.page_id])


def test_merging_runs():
    draw = random.Random(3)
    for count in range(9):
        runs = [sorted(draw.choices(range(20), k=draw.randrange(15))) for _ in range(count)]
        got = [(runs[r][i], r, i) for r, i in archives.merge_runs(runs)]
        assert got == sorted((key, r, i) for r, run in enumerate(runs) for i, key in enumerate(run))


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string, extra int")
    assert archives.archive_pages(pages).count() == 0
