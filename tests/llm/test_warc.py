"""Archives written and read back, whole payloads against plain digests."""

from __future__ import annotations

import gzip
import hashlib
from collections import defaultdict
from pathlib import Path

import pytest

from cohortlens.llm import warc

CAPTURES = "id long, url string, payload string, digest string"


def test_archives_give_back_every_payload(spark, tmp_path):
    """The payloads are made up, some of them to look like parts of an archive."""
    long = "é\r\n\r\nWARC/1.1\r\n" * 400
    rows = [(1, "http://a/1", long), (2, "http://a/2\r\nX: y", long), (9, None, long), (3, "u", None), (4, "u", ""), (5, "u", "short"),
            (6, "u", "short"), (7, "u", "one line " * 3000), (-8, "u", "\n" * 1000), (None, "u", long), (10, "u", "x\r\n"), (11, "u", "y" * 1000),
            (11, "u", "y" * 1000)]
    df = spark.createDataFrame([(*r, "own") for r in rows], CAPTURES)
    warc.write_archives(df, str(tmp_path / "out"), segment_bytes=1000)
    found = defaultdict(list)
    for r in warc.read_archives(spark, str(tmp_path / "out"), chunk_bytes=300).collect():
        assert len(r.data) <= 300
        found[r.record_id, r.record_type].append(r)
    texts = defaultdict(list)
    for i, _, payload in rows:
        texts[i].append((payload or "").encode())
    name = lambda i: f"<{warc.ID}{'' if i is None else i}>"
    assert set(found) == {(name(i), "revisit" if i in (1, 2) else "response") for i in texts}
    for i, payloads in texts.items():
        parts = found[name(i), "revisit" if i in (1, 2) else "response"]
        last = [r for r in parts if r.last]
        assert [(r.payload_bytes, r.payload_digest) for r in last] == [(len(p), hashlib.sha1(p).hexdigest()) for p in payloads]
        if i in (1, 2):
            assert [r.refers_to for r in parts] == [name(9)]
        else:
            assert b"".join(r.data for r in parts) == b"".join(payloads)
            if len(payloads) == 1:
                assert [r.chunk for r in parts] == list(range(len(parts)))


def test_no_captures(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], CAPTURES), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_records_of_other_writers():
    record = lambda head, body: f"WARC/1.0\r\n{head}\r\nContent-Length: {len(body)}\r\n\r\n{body}\r\n\r\n".encode()
    data = record("WARC-Type: warcinfo\r\nWARC-Record-ID: <a>", "software: x\r\n\r\n") + record("WARC-Type: metadata\r\nWARC-Record-ID: <b>", "")
    for size in (1, 7, 1000):
        blocks = (data[i : i + size] for i in range(0, len(data), size))
        assert [(r[0], r[1], r[5], r[8]) for r in warc.chunks(blocks)] == [("<a>", "warcinfo", b"software: x\r\n\r\n", True), ("<b>", "metadata", b"", True)]
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.chunks(iter([data[:120]])))


def test_archives_are_plain_text_heads_and_payloads(spark, tmp_path):
    df = spark.createDataFrame([(5, "http://a/", "<p>x</p>", "own")], CAPTURES)
    warc.write_archives(df, str(tmp_path / "out"))
    text = b"".join(gzip.open(p).read() for p in Path(tmp_path / "out").glob("*.gz")).decode()
    digest = __import__("base64").b32encode(hashlib.sha1(b"<p>x</p>").digest()).decode()
    assert text.startswith("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:capture:5>\r\n") and text.endswith("\r\n\r\n<p>x</p>\r\n\r\n")
    assert f"WARC-Payload-Digest: sha1:{digest}\r\n" in text
