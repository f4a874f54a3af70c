"""Web archives: write pages as WARC records, read them back, and index them by URL and time.

Records with equal payloads are stored once; later ones refer to the first. Reading an
archive file gives its captures sorted by URL key and time, a locally sorted run. An
external merge then puts all runs in one global order: the key space is cut into ranges
of bounded size, and each range merges its pieces of the runs with a loser tree.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.llm.common import as_batch, read_corpus, settle
from sifter.session import shared_root

FILE_RECORDS = 20_000    # records in one archive file, at most
RANGE_CAPTURES = 250_000  # captures that one merging task holds, about
_LINE = "\r\n"
_BLOCK_END = _LINE * 2   # ends a record, and each header

_CAPTURE = pa.schema([("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
                      ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
_RUN = pa.schema([*_CAPTURE, ("run", pa.string()), ("place", pa.int64())])
_CAPTURE_SQL = ("url_key string, captured_at string, page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                "payload_digest string")


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in base 32, upper case: every five hexadecimal digits make four characters."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write a WARC record per page into compressed archive files in a new ``folder``.

    ``pages``: ``page_id``, ``url``, ``html`` (null: empty) and, if there is one, ``captured_at`` (text; else
    all records carry the argument). Of pages with equal payloads of ``least_bytes`` or more, that with the
    smallest id is a response and the others are revisits that refer to it; rows repeating that id are
    responses too. An existing folder is not touched and is an error.
    """
    time = F.coalesce(F.col("captured_at").cast("string"), F.lit(captured_at)) if "captured_at" in pages.columns else F.lit(captured_at)
    own = pages.select(F.col("page_id").cast("long").alias("page_id"), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", "").alias("url"),
                       time.alias("time"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    own = own.withColumn("digest", base32_sha1(F.col("html"))).withColumn("bytes", F.octet_length("html"))
    first = (own.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
             .where("copies > 1 and first is not null").select("digest", "first"))
    known = own.join(first, "digest", "left").withColumn("revisit", F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first")))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}Content-Length: "), "bytes", F.lit(_BLOCK_END))
    block = F.concat(http, F.when(F.col("revisit"), "").otherwise(F.col("html")))
    named = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    fields = {
        "WARC-Type": F.when(F.col("revisit"), "revisit").otherwise("response"), "WARC-Record-ID": named("page_id"), "WARC-Date": F.col("time"),
        "WARC-Target-URI": F.col("url"), "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Refers-To": F.when(F.col("revisit"), named("first")),
        "WARC-Profile": F.when(F.col("revisit"), "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"),
        "Content-Type": F.lit("application/http; msgtype=response"), "Content-Length": F.octet_length(block).cast("string")}
    header = F.concat_ws(_LINE, F.lit("WARC/1.0"), *[F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()])
    (known.select(F.concat(header, F.lit(_BLOCK_END), block).alias("value"))
     .write.option("lineSep", _BLOCK_END).option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(folder))


def url_key(url: str) -> str:
    """A key that sorts captures of a site together: host labels from the last to the first, then path and query."""
    try:
        parts = urlsplit(url.strip())
        host = re.sub(r"^www\d*\.", "", (parts.hostname or "").lower())
    except ValueError:  # not a URL: it sorts as it stands
        return url
    return ",".join(reversed(host.split("."))) + ")" + (parts.path.rstrip("/") or "/").lower() + (f"?{parts.query}" if parts.query else "")


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an open archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def _page(name: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(found[1]) if found else None


def _capture(fields: dict[str, str], block: bytes) -> tuple:
    http, _, _ = block.partition(_BLOCK_END.encode())
    size = re.search(rb"(?i)content-length:\s*(\d+)", http)
    return (url_key(fields.get("warc-target-uri", "")), fields.get("warc-date", ""), _page(fields["warc-record-id"]),
            fields.get("warc-target-uri", ""), fields["warc-type"], _page(fields.get("warc-refers-to")), int(size[1]) if size else 0,
            fields["warc-payload-digest"].removeprefix("sha1:"))


def _order(capture: tuple) -> tuple:
    """Captures sort by URL key, time and page; those without a page id come first."""
    return capture[0], capture[1], capture[2] is not None, capture[2] or 0


def read_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The captures in a folder of archives; those of a file are a sorted run: ``run`` (the file), ``place`` in it."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                with gzip.open(io.BytesIO(content.as_buffer())) as stream:
                    captures = sorted((_capture(*record) for record in read_records(stream)), key=_order)
                if captures:
                    columns = dict(zip(_CAPTURE.names, map(list, zip(*captures))))
                    yield as_batch(columns | {"run": [path.as_py()] * len(captures), "place": range(len(captures))}, _RUN)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path", "content")
    return files.mapInArrow(runs, f"{_CAPTURE_SQL}, run string, place long")


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each step replays one path from leaf to root.

    Inner nodes hold the loser of their match, and the overall winner stands above the root.
    """
    count = len(runs)
    iterators = [iter(run) for run in runs]
    heads = [next(i, None) for i in iterators]
    ranks = [None if h is None else (_order(h), n) for n, h in enumerate(heads)]
    wins = lambda a, b: ranks[b] is None or (ranks[a] is not None and ranks[a] < ranks[b])
    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        left, right = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (left, right) if wins(left, right) else (right, left)
    winner = winners[1] if count > 1 else 0
    while count and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        ranks[winner] = None if heads[winner] is None else (_order(heads[winner]), winner)
        node = (winner + count) // 2
        while node:
            if wins(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def capture_index(runs: DataFrame) -> DataFrame:
    """All captures of some runs in one global order: by URL key, time and page id.

    A URL captured very often is cut between ranges by time, so no task holds more than its share.
    """

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: dict[str, list[tuple]] = defaultdict(list)
        for batch in batches:
            for *capture, run, place in zip(*(batch.column(name).to_pylist() for name in _RUN.names)):
                pieces[run].append((place, tuple(capture)))
        ordered = merge_runs([[capture for _, capture in sorted(piece, key=lambda row: row[0])] for _, piece in sorted(pieces.items())])
        while rows := [row for _, row in zip(range(10_000), ordered)]:
            yield as_batch(dict(zip(_CAPTURE.names, map(list, zip(*rows)))), _CAPTURE)

    kept = settle(runs)
    ranges = kept.count() // RANGE_CAPTURES + kept.sparkSession.sparkContext.defaultParallelism
    return kept.repartitionByRange(ranges, "url_key", "captured_at", "page_id").mapInArrow(merged, _CAPTURE_SQL)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages in the shared folder, read the archives back and return the merged index of captures."""
    folder = f"{shared_root(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(read_corpus(spark, root, "pages"), folder)
    return capture_index(read_runs(spark, folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "url")
