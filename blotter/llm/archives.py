"""Captured pages in WARC archives, with an index in the order of their addresses.

Every task writes one archive.  Reading the archives back gives sorted runs of
captures; these are dealt by key ranges, and each range merges the runs it gets
with a loser tree.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import storage
from blotter.llm import corpus

#: Payloads of fewer bytes are stored again, however often they occur.
LEAST_SHARED = 100
#: Captures merged by one task, about.
RANGE_ROWS = 100_000
#: Pages with the same payload are dealt to this many tasks.
SALTS = 32

_DATE = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
_BREAK = "\r\n\r\n"
_INFO = "software: blotter\r\nformat: WARC File Format 1.1\r\n"
INDEX_COLUMNS = ("url_key", "captured_at", "page_id", "url", "record_type", "refers_to",
                 "payload_bytes", "payload_digest", "file", "offset", "length")


def _start(archive: str) -> str:
    """How every record of an archive but the first begins; no payload can hold it by chance."""
    return f"WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:{archive}>\r\n"


def url_key(url: Column) -> Column:
    """The address with its host reversed, so that pages of one site sort together."""
    rest = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(rest, r"^([^/?#]*)", 1))
    turned = F.concat_ws(",", F.reverse(F.split(host, r"\.")))
    return F.coalesce(F.concat(turned, F.lit(")"), F.regexp_replace(rest, r"^[^/?#]*", "")), F.lit(""))


def _with_originals(pages: DataFrame) -> DataFrame:
    """``pages`` with the payload's ``digest`` and, for a copy, the page it ``refers_to``."""
    html = F.encode("html", "UTF-8")
    rows = pages.withColumn("digest", F.sha2(html, 256))
    firsts = (rows.where(F.octet_length("html") >= LEAST_SHARED).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    # Once stored, its size decides how Spark joins it; pages only move when it is large.
    firsts = corpus.stored(firsts, "originals").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    rows = rows.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int"))
    return (rows.join(firsts, ["digest", "salt"], "left")
            .withColumn("refers_to", F.when(F.col("page_id") != F.col("first"), F.col("first"))))


def write_archives(pages: DataFrame, folder: str) -> str:
    """Write one WARC record for each page below ``folder``; return the name of this set of archives.

    ``pages`` needs ``page_id`` (a whole number), ``url`` and ``html``; ``fetched_at``, in UTC,
    is the time of writing where it is missing or null.  Of pages with equal payloads
    of at least 100 bytes, that with the smallest id is a ``response``; the others are
    a ``revisit`` of it, without the payload.
    """
    archive, now = str(uuid.uuid4()), datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    fetched = F.col("fetched_at").cast("timestamp_ntz") if "fetched_at" in pages.columns else F.lit(None)
    pages = _with_originals(pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), F.regexp_replace(F.col("url"), r"[\r\n]+", "%0A").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
        F.date_format(F.coalesce(fetched, F.lit(now).cast("timestamp_ntz")), _DATE).alias("date")))
    start = _start(archive)
    first = (f"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:{archive}>\r\n"
             f"WARC-Date: {now.isoformat(timespec='microseconds')}Z\r\nContent-Type: application/warc-fields\r\n"
             f"Content-Length: {len(_INFO)}{_BREAK}{_INFO}{_BREAK}").encode()

    def record(page: dict, payload: bytes, offset: int) -> bytes:
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}{_BREAK}".encode()
        kind, more = "response", ""
        if page["refers_to"] is not None:
            kind, payload = "revisit", b""
            more = (f"WARC-Refers-To: <urn:page:{page['refers_to']}>\r\n"
                    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n")
        target = "" if page["url"] is None else f"WARC-Target-URI: {page['url']}\r\n"
        fields = (f"{start}WARC-Type: {kind}\r\nWARC-Record-ID: <urn:page:{'' if page['page_id'] is None else page['page_id']}>\r\n"
                  f"WARC-Date: {page['date']}\r\n{target}{more}WARC-Payload-Digest: sha256:{page['digest']}\r\nRecord-Offset: {offset}\r\n"
                  f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(http) + len(payload)}{_BREAK}")
        return b"".join([fields.encode(), http, payload, _BREAK.encode()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset, waiting = len(first), [first]
        for block in corpus.blocks(batches, "html"):
            payloads = block.column("html").cast(pa.binary()).to_pylist()
            for page, payload in zip(block.drop_columns(["html"]).to_pylist(), payloads):
                waiting.append(record(page, payload, offset))
                offset += len(waiting[-1])
            # The writer ends every row with a line break, which is the last byte of a record.
            yield pa.RecordBatch.from_arrays([pa.array([r[:-1] for r in waiting], pa.binary())], ["value"])
            waiting = []

    columns = ["page_id", "url", "html", "date", "digest", "refers_to"]
    records = pages.select(*columns).mapInArrow(run, "value binary").select(F.col("value").cast("string").alias("value"))
    records.write.option("lineSep", "\n").option("maxRecordsPerFile", 0).text(folder)
    return archive


def read_archives(spark: SparkSession, folder: str, archive: str) -> DataFrame:
    """The index entry of every capture in the archives that :func:`write_archives` wrote.

    Sizes and digests are those of the payloads as read; a revisit has them from
    its own fields.  ``file``, ``offset`` and ``length`` say where the record lies.
    """
    start = _start(archive)
    records = spark.read.option("lineSep", _BREAK + start).text(folder).select("value", F.col("_metadata.file_path").alias("file"))
    part = F.split("value", _BREAK, 3)
    records = records.where(~F.startswith("value", F.lit("WARC/1.1"))).select(
        "file", part[0].alias("fields"), part[1].alias("http"), F.encode(part[2], "UTF-8").alias("rest"))

    def field(name: str, source: str = "fields") -> Column:
        return F.regexp_extract(source, rf"(?:^|\n){name}: ([^\r]*)", 1)

    size = field("Content-Length", "http").cast("bigint")
    payload = F.substring(F.col("rest"), F.lit(1), size.cast("int"))
    response = field("WARC-Type") == "response"
    url = F.when(F.contains("fields", F.lit("\nWARC-Target-URI: ")), field("WARC-Target-URI"))
    page = lambda name: F.expr("try_cast({} as bigint)".format(
        rf"regexp_extract(fields, '(?:^|\\n){name}: <urn:page:([^>]*)', 1)"))
    return records.select(
        url_key(url).alias("url_key"), F.to_timestamp_ntz(field("WARC-Date"), F.lit(_DATE)).alias("captured_at"),
        page("WARC-Record-ID").alias("page_id"), url.alias("url"), field("WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
        F.when(response, F.octet_length(payload).cast("bigint")).otherwise(size).alias("payload_bytes"),
        F.when(response, F.sha2(payload, 256)).otherwise(F.substring(field("WARC-Payload-Digest"), 8, 64)).alias("payload_digest"),
        "file", field("Record-Offset").cast("bigint").alias("offset"),
        (F.lit(len(start) + 2 * len(_BREAK)) + F.octet_length("fields") + field("Content-Length").cast("bigint")).alias("length"))


def merge_runs(runs: Sequence[Sequence]) -> Iterator[tuple[int, int]]:
    """Run and place of every key of sorted ``runs``, in order, by a tree of losers.

    Each inner node keeps the run that lost there, so the next key is found by
    playing one path again.  Of equal keys, that of the earlier run comes first.
    """
    count, at = len(runs), [0] * len(runs)

    def wins(a: int, b: int) -> bool:
        if at[a] == len(runs[a]) or at[b] == len(runs[b]):
            return at[b] == len(runs[b])
        own, other = runs[a][at[a]], runs[b][at[b]]
        return own < other or own == other and a < b

    losers: list[int | None] = [None] * max(count, 1)

    def play(run: int) -> int | None:
        node = (run + count) // 2
        while node:
            if losers[node] is None:  # the other side has not played yet
                losers[node] = run
                return None
            if wins(losers[node], run):
                losers[node], run = run, losers[node]
            node //= 2
        return run

    winner = None
    for run in range(count):
        winner = play(run)
    while winner is not None and at[winner] < len(runs[winner]):
        yield winner, at[winner]
        at[winner] += 1
        winner = play(winner)


def merge_index(entries: DataFrame) -> DataFrame:
    """All captures in the order of address, time and page, across and within partitions.

    Captures are stored in runs, each sorted by the task that read it.  A range
    of keys then receives a stretch of every run and merges them; a much captured
    address fills as many ranges as it needs.
    """
    keys = ["url_key", "captured_at", "page_id"]
    runs = corpus.stored(entries.select(*INDEX_COLUMNS).sortWithinPartitions(*keys), "capture-runs")
    ranges = max(1, -(-runs.count() // RANGE_ROWS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [*batches]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        ids = [-1 << 63 if i is None else i for i in table.column("page_id").to_pylist()]
        own = [*zip(table.column("url_key").to_pylist(), table.column("captured_at").cast(pa.int64()).to_pylist(), ids)]
        # A stretch of a run ends where the next key is smaller.
        starts = [0, *(i for i in range(1, len(own)) if own[i] < own[i - 1]), len(own)]
        order = [starts[r] + i for r, i in merge_runs([own[a:b] for a, b in zip(starts, starts[1:])])]
        yield from table.take(pa.array(order)).to_batches(10_000)

    return runs.repartitionByRange(ranges, *keys).mapInArrow(run, runs.schema)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to WARC archives, read them back, and return the merged index.

    See :func:`write_archives` for the columns of ``pages``; others are ignored.
    Null pages are stored with an empty payload, pages without an address come first,
    and an empty table gives an empty index.  The archives stay in the shared
    checkpoint folder, where ``file`` points.
    """
    folder = storage.run_folder(pages.sparkSession, "archives")
    return merge_index(read_archives(pages.sparkSession, folder, write_archives(pages, folder)))


def archive_report(pages: DataFrame) -> DataFrame:
    """How each page is kept in the archives, in the order of the index."""
    return archive_pages(pages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                                       "url_key", "captured_at", "offset", "length")
