"""Web archives: exact round trips, and one order over all archives."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from carelake.llm.web_archives import LoserTree, capture_history, records, url_key, write_archives

PAGES = "page_id long, url string, html string, at timestamp, digest string, id int"  # the last two clash with names used inside


@pytest.fixture(scope="module")
def pages():
    draw = random.Random(4)
    same = "<p>é" + "x" * 100 + "\r\n\r\nWARC/1.1\r\n"  # made up: a payload that looks like the start of a record
    bodies = [same, None, "", "short", "short", same, "y" * 99, "y" * 99, "z" * 100, "z" * 100, "\x00\n\r", "long " * 400_000]
    urls = ["http://www.example.com/b?q=1", "https://example.com", None, "not a url", "http://a.example.com:80/x\r\ny", "http://[::1", "//example.com/b?q=1"]
    return [(draw.randrange(2**40) if i else 9, draw.choice(urls), body) for i, body in enumerate(bodies * 3)]


def test_round_trip(spark, pages, tmp_path):
    rows = [(*p, None, "x", 1) for p in pages]
    write_archives(spark.createDataFrame(rows, PAGES), str(tmp_path / "new"), time_col="at")
    got = capture_history(spark, str(tmp_path / "new")).collect()
    lowest = {}
    for i, _, body in pages:
        payload = (body or "").encode()
        lowest[payload] = min(lowest.get(payload, i), i) if len(payload) >= 100 else i
    want = []
    for i, url, body in pages:
        payload = (body or "").encode()
        first = lowest[payload] if len(payload) >= 100 else i
        kind = ("response", None) if first == i else ("revisit", f"<urn:capture:{first}>")
        shown = url and url.replace("\r", "%0D").replace("\n", "%0A")
        want.append((f"<urn:capture:{i}>", shown, *kind, len(payload), hashlib.sha256(payload).hexdigest()))
    assert sorted((r[2:8] for r in got), key=str) == sorted(want, key=str)


def test_history_is_in_order_over_several_crawls(spark, pages, tmp_path):
    for day in (3, 1, 2):
        rows = [(*p, dt.datetime(2026, 1, day, i % 5), "x", 1) for i, p in enumerate(pages)]
        write_archives(spark.createDataFrame(rows, PAGES), str(tmp_path / str(day)), time_col="at")
    got = capture_history(spark, str(tmp_path / "*")).collect()
    keys = [(r.url_key, r.captured_at, r.capture_id) for r in got]
    assert len(keys) == 3 * len(pages) and len({r.archive for r in got}) >= 3
    assert keys == sorted(keys)


def test_payloads_are_in_the_archives(spark, pages, tmp_path):
    write_archives(spark.createDataFrame([(*p, None, "x", 1) for p in pages], PAGES), str(tmp_path / "new"))
    found = {}
    for file in (tmp_path / "new").glob("*.gz"):
        data = gzip.decompress(file.read_bytes())
        for at, header, _, payload in records(data):
            assert data[at:].startswith(b"WARC/1.1\r\n")
            if header["warc-type"] == "response":
                found[payload] = found.get(payload, 0) + 1
    assert set(found) == {(body or "").encode() for _, _, body in pages}
    assert all(n == 1 for payload, n in found.items() if len(payload) >= 100)


def test_cut_archive_is_an_error():
    with pytest.raises(ValueError, match="ends within"):
        list(records(b"WARC/1.1\r\nContent-Length: 10\r\n\r\nabc"))


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGES), str(tmp_path / "new"))
    assert capture_history(spark, str(tmp_path / "new")).agg(F.count("*")).first()[0] == 0


@pytest.mark.parametrize("runs", [0, 1, 2, 3, 7, 16])
def test_loser_tree_equals_a_heap_merge(runs):
    draw = random.Random(runs)
    lists = [sorted((str(draw.randrange(9)), draw.randrange(9), str(i), n) for n in range(draw.randrange(12))) for i in range(runs)]
    assert list(LoserTree([iter(x) for x in lists])) == list(heapq.merge(*lists, key=lambda r: r[:3]))


def test_pages_of_one_site_are_neighbours():
    assert url_key("https://user@WWW.Example.com:8080/a?b#c") == "com,example)/a?b#c"
    assert url_key("//news.example.com") == "com,example,news)/"
    assert url_key(None) == ""
