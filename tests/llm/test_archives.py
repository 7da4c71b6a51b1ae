"""Pages that go through archive files come back whole."""

from __future__ import annotations

import gzip
import hashlib
import re
from collections import defaultdict

import pytest

from recontab.llm import archives
from recontab.llm.archives import chunked, http_payload, read_archives, unchunked, write_archives


def test_chunked_framing():
    for payload in (b"", b"x", b"\r\n0\r\n\r\n", bytes(range(256)) * 1000):
        assert unchunked(chunked(payload)) == payload
    assert unchunked(b"3;name=value\r\nabc\r\n0\r\nTrailer: 1\r\n\r\n") == b"abc"
    assert http_payload(b"HTTP/1.1 200 OK\r\nServer: s\r\n\r\nplain") == b"plain"
    for cut in (b"5\r\nabc", b"3\r\nabc\r\n"):
        with pytest.raises(ValueError):
            unchunked(cut)


def test_segmented_pages_round_trip(spark, scratch):
    """Small files cut most records into segments."""
    large, small = "<p>é</p>" * 900, "<p>same</p>"
    pages = [(1, "http://a.test/1", large), (2, "http://a.test/a b", large), (3, None, large + "x"), (4, "", None),
             (5, "u", ""), (6, "u", small), (7, "u", small), (None, "u", "no id"), (8, "u", "long " * 20_000), (2, "u", large)]
    files = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), scratch, 3000)
    assert files.count() > 30
    got = defaultdict(list)
    for r in read_archives(spark, scratch).collect():
        got[r["page_id"]].append(r)
    assert sum(map(len, got.values())) == len(pages)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        for r in got[page_id]:
            assert (r["digest"], r["payload_bytes"]) == (hashlib.sha1(payload).hexdigest(), len(payload))
            if page_id == 1:  # the larger page_id has the same payload
                assert (r["record_type"], r["refers_to"], r["payload"]) == ("revisit", 2, None)
            else:
                assert (r["record_type"], r["refers_to"], bytes(r["payload"])) == ("response", None, payload)


def test_fields_that_the_standard_asks_for(spark, scratch):
    text = "<p>same</p>" * 300
    write_archives(spark.createDataFrame([(1, "http://a.test/1", text), (2, "http://a.test/2", text)],
                                         "page_id long, url string, html string").coalesce(1), scratch, 2000)
    found = defaultdict(set)
    for r in spark.read.format("binaryFile").load(f"{scratch}/archives").collect():
        for head in re.findall(r"WARC/1\.1\r\n(.*?)\r\n\r\n", gzip.decompress(bytes(r["content"])).decode(), re.S):
            fields = dict(line.split(": ", 1) for line in head.split("\r\n"))
            assert {"WARC-Record-ID", "WARC-Date", "Content-Length", "WARC-Target-URI"} <= set(fields)
            found[fields["WARC-Type"]] |= set(fields)
    assert set(found) == {"response", "revisit", "continuation"}
    assert {"WARC-Profile", "WARC-Refers-To-Target-URI", "WARC-Refers-To-Date"} <= found["revisit"]
    assert {"WARC-Segment-Number", "WARC-Segment-Origin-ID", "WARC-Segment-Total-Length"} <= found["continuation"]


def test_missing_segment_gives_no_payload(spark, scratch):
    write_archives(spark.createDataFrame([(1, "u", "x" * 5000)], "page_id long, url string, html string"), scratch, 2000)
    whole = spark.read.format("binaryFile").load(f"{scratch}/archives").orderBy("path").collect()
    kept = [r for k, r in enumerate(whole) if k != 1]
    for r in kept:
        archives.write_file(f"{scratch}/partial/archives", r["path"].split("/")[-1], bytes(r["content"]))
    assert [(r["payload"], r["payload_bytes"]) for r in read_archives(spark, f"{scratch}/partial").collect()] == [(None, None)]


def test_no_pages(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch)
    assert read_archives(spark, scratch).count() == 0
