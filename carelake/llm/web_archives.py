"""Web captures in WARC archives: writing them, reading them back, and one history over all archives.

A page whose payload was captured before is written as a revisit, which names the capture that holds it. An
archive is read into one run of captures, sorted by page and time. Runs are dealt out by ranges of that
order, and each range merges its part of all runs with a loser tree, so the ranges together are in order.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.tables import read, settled
from carelake.plans.workspace import new_run_dir

SMALLEST_SHARED = 100  # bytes; smaller payloads are written each time

_RANGE = 500_000  # captures that one task merges, about
_END = "\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL = re.compile(r"(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?(.*)", re.IGNORECASE | re.DOTALL)

CAPTURE = (
    "url_key string, captured_at timestamp, capture_id string, url string, record_type string, refers_to string, "
    "payload_bytes long, payload_digest string, archive string, offset long"
)


def _first_holders(pages: DataFrame) -> DataFrame:
    """Captures whose payload a page of smaller id holds, and that page's id as ``first``."""
    large = pages.where(F.octet_length("body") >= SMALLEST_SHARED).select("capture", "id", "digest")
    shared = large.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first != last")
    return large.join(shared, "digest").where("id != first").select("capture", "first").distinct()


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines; a field without a value is left out."""
    return F.concat_ws("\r\n", *[F.concat(F.lit(f"{name}: "), value) for name, value in fields])


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html", time_col: str | None = None,
    captured_at: dt.datetime = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc),
) -> None:
    """Write one WARC record per page into compressed archives in a new folder, one for each task.

    The payload is the text in UTF-8, nothing for null. Of equal payloads of at least 100 bytes, that of the
    smallest id is written; the others become revisits. Repeated rows with that id are all written. A page without
    a time in ``time_col`` is dated ``captured_at``. Ids are numbers or texts and not null.
    """
    at = F.coalesce(F.col(time_col) if time_col else F.lit(None), F.lit(captured_at)).cast("timestamp")
    body = F.coalesce(F.col(body_col).cast("binary"), F.lit("").cast("binary"))
    own = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), at.alias("at"), body.alias("body"))
    own = own.withColumn("digest", F.sha2("body", 256)).withColumn("capture", F.concat_ws(" ", "digest", "id"))
    first = F.col("first").cast("string")

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("body").cast("string"), F.lit(_END))
    text = F.when(first.isNull(), F.concat(http, F.col("body").cast("string"))).otherwise(http)
    header = _lines(
        ("WARC-Type", F.when(first.isNull(), "response").otherwise("revisit")),
        ("WARC-Record-ID", F.concat(F.lit("<urn:capture:"), F.url_encode(F.col("id").cast("string")), F.lit(">"))),
        ("WARC-Date", F.date_format(F.to_utc_timestamp("at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")),
        ("WARC-Target-URI", F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("WARC-Refers-To", F.concat(F.lit("<urn:capture:"), F.url_encode(first), F.lit(">"))),
        ("WARC-Profile", F.when(first.isNotNull(), _SAME_PAYLOAD)),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", F.octet_length("text").cast("string")),
    )
    records = own.join(_first_holders(own), "capture", "left").withColumn("text", text)
    # Records end with two empty lines, which is what separates the rows of a text file here.
    records.select(F.concat(F.lit("WARC/1.1\r\n"), header, F.lit(_END), "text")).write.option("lineSep", _END).option("compression", "gzip").text(folder)


def _headers(stream: BinaryIO) -> dict[str, str]:
    """Header fields up to the next empty line, names in lower case; nothing at the end of the archive."""
    fields: dict[str, str] = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def url_key(url: str | None) -> str:
    """An address with its host names in reverse, so that pages of one site are neighbours."""
    found = _URL.fullmatch(url or "")
    if not found:
        return url or ""
    host = found[1].lower().removeprefix("www.")
    return ",".join(reversed(host.split("."))) + ")" + (found[2] or "/")


def records(content: bytes) -> Iterator[tuple[int, dict[str, str], dict[str, str], bytes]]:
    """Offset, WARC header, HTTP header and payload of every record in an archive, compressed or not."""
    raw = io.BytesIO(content)
    stream = gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw
    while True:
        at = stream.tell()
        line = stream.readline()
        if not line:
            return
        if not line.strip():
            continue
        header = _headers(stream)
        block = stream.read(int(header["content-length"]))
        if len(block) < int(header["content-length"]):
            raise ValueError(f"archive ends within the record at {at}")
        http, payload = {}, block
        if header.get("content-type", "").startswith("application/http"):
            part = io.BytesIO(block)
            part.readline()
            http = _headers(part)
            payload = part.read()
        yield at, header, http, payload


def _run(archive: str, content: bytes) -> pd.DataFrame:
    """The captures of one archive in order, without their payloads."""
    rows = []
    for at, header, http, payload in records(content):
        kind = header["warc-type"]
        if kind not in ("response", "revisit", "resource"):
            continue
        url, time = header.get("warc-target-uri"), pd.Timestamp(header["warc-date"]).tz_convert("UTC")
        own = header["warc-record-id"], url, kind, header.get("warc-refers-to")
        if kind == "revisit":
            known = int(http.get("content-length", 0)), header.get("warc-payload-digest", "").partition(":")[2]
        else:
            known = len(payload), hashlib.sha256(payload).hexdigest()
        rows.append((url_key(url), time, *own, *known, archive, at))
    rows.sort(key=_order)
    return pd.DataFrame(rows, columns=[c.split()[0] for c in CAPTURE.split(", ")])


def _order(row: tuple) -> tuple:
    return row[0], row[1], row[2]


class LoserTree:
    """Merges sorted runs. Each inner node keeps the loser of its match, so a new row plays one match a level."""

    def __init__(self, runs: list[Iterator[tuple]]) -> None:
        self.runs = runs
        self.heads = [self._next(i) for i in range(len(runs))]
        self.losers = [0] * len(runs)
        winners = [0] * len(runs) + list(range(len(runs)))
        for node in range(len(runs) - 1, 0, -1):
            a, b = winners[2 * node], winners[2 * node + 1]
            winners[node], self.losers[node] = (b, a) if self.heads[b] < self.heads[a] else (a, b)
        self.winner = winners[1] if len(runs) > 1 else 0

    def _next(self, run: int) -> tuple:
        """The next row under its key; a run that has ended loses every match."""
        row = next(self.runs[run], None)
        return (True, (), run, None) if row is None else (False, _order(row), run, row)

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and not self.heads[self.winner][0]:
            champion = self.winner
            yield self.heads[champion][3]
            self.heads[champion] = self._next(champion)
            node = (champion + len(self.runs)) // 2
            while node:
                if self.heads[self.losers[node]] < self.heads[champion]:
                    champion, self.losers[node] = self.losers[node], champion
                node //= 2
            self.winner = champion


def capture_history(spark: SparkSession, folder: str) -> DataFrame:
    """All captures in the archives of a folder, ordered by page, time and id over all partitions.

    The digest and size of a payload are worked out from the archive; a revisit has those of its own header.
    ``offset`` is where the record starts in the uncompressed archive. Archives without records give no rows.
    """

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"], strict=True):
                run = _run(archive, content)
                yield run.assign(place=range(len(run)))

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if parts:
            rows = pd.concat(parts).sort_values(["archive", "place"]).drop(columns="place")  # as the runs were
            merged = LoserTree([run.itertuples(index=False, name=None) for _, run in rows.groupby("archive", sort=False)])
            yield pd.DataFrame(list(merged), columns=rows.columns)

    archives = spark.read.format("binaryFile").load(folder).select("path", "content")
    found = settled(archives.mapInPandas(runs, f"{CAPTURE}, place long"))
    ranges = 1 + found.count() // _RANGE
    return found.repartitionByRange(ranges, "url_key", "captured_at", "capture_id").mapInPandas(merge, CAPTURE)


def page_captures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written to archives and read back, in the order of their histories."""
    folder = new_run_dir(spark, "archives")
    pages = read(spark, sf_dir, "pages")
    write_archives(pages, folder)
    page = [F.url_decode(F.regexp_extract(c, "^<urn:capture:(.*)>$", 1)).cast(pages.schema["page_id"].dataType) for c in ("capture_id", "refers_to")]
    return capture_history(spark, folder).select(
        page[0].alias("page_id"), "payload_bytes", "payload_digest", "record_type", page[1].alias("refers_to"), "url_key", "captured_at"
    )
