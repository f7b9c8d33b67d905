"""WARC archives by round trip, and the vector join against brute force.  All rows are made up for the tests."""

import base64
import gzip
import hashlib
import tempfile

import numpy as np

from intake.llm import embedding_join, warc


def test_archives_give_back_every_page(spark):
    long = "".join(f"line {k} é\r\n" for k in range(20_000))
    rows = [(1, "http://a.test/", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "http://a b.test/", long), (4, "u", None), (5, "u", ""), (6, "u", long), (7, "u", "WARC/1.1\r\n\r\n0\r\n\r\n"),
            (8, "u", long + "!"), (8, "u", long + "!")]
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archive"
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = sorted((int(r.record_id[10:-1]), r) for r in warc.read_archive(spark, path).collect())
    assert [k for k, _ in found] == [r[0] for r in rows]
    last = {(html or ""): k for k, _, html in rows}
    for (page, _, html), (_, got) in zip(rows, found):
        body = (html or "").encode()
        response = last[html or ""] == page
        assert got.complete and got.payload_bytes == len(body)
        assert got.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert (got.record_type, got.refers_to) == (("response", None) if response else ("revisit", f"<urn:page:{last[html or '']}>"))
        assert got.payload == (body if response else None)


def test_archives_of_other_writers(spark):
    def record(kind, name, block, **more):
        head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:{name}>", "Content-Length": len(block)} | {k.replace("_", "-"): v for k, v in more.items()}
        return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"

    http = b"HTTP/1.1 200 OK\r\n"
    chunked = http + b"transfer-encoding: chunked\r\n\r\n5\r\nhello\r\n0\r\n\r\n"
    part = {"WARC_Segment_Origin_ID": "<urn:split>", "WARC_Segment_Number": 2, "WARC_Segment_Total_Length": len(chunked)}
    lost = {"WARC_Segment_Origin_ID": "<urn:lost>", "WARC_Segment_Number": 2, "WARC_Segment_Total_Length": 900}
    records = [record("warcinfo", "info", b"software: x\r\n"), record("request", "ask", b"GET / HTTP/1.1\r\n\r\n"),
               record("response", "plain", http + b"Content-Length: 5\r\n\r\nhello"), record("response", "chunked", chunked),
               record("response", "split", chunked[:50], WARC_Segment_Number=1, WARC_Payload_Digest="sha1:X"), record("continuation", "rest", chunked[50:], **part),
               record("continuation", "end", b"the end\r\n0\r\n\r\n", **lost), record("response", "cut", chunked[:-9]), record("revisit", "again", http + b"\r\n")]
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/other.warc.gz"
    with open(path, "wb") as out:
        out.write(b"".join(map(gzip.compress, records)))
    got = {r.record_id[5:-1]: (r.payload, r.complete) for r in warc.read_archive(spark, path).collect()}
    whole, broken = (b"hello", True), (None, False)
    assert got == {"plain": whole, "chunked": whole, "split": whole, "end": broken, "cut": broken, "again": (None, True)}


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_join, "CHUNK", 40)  # many cells and chunks
    draw = np.random.default_rng(0)
    rows = draw.normal(size=(300, 6))
    rows[100:200] = rows[draw.integers(0, 20, 100)] + draw.normal(size=(100, 6)) * 0.3
    rows[200:210] = rows[0]
    vectors = [(k, [float(x) for x in r]) for k, r in enumerate(rows)]
    odd = [(300, None), (301, [0.0] * 6), (302, [1.0, None] * 3), (303, [float("nan")] * 6), (304, [float("inf")] * 6), (305, []), (306, [1.0, 2.0])]
    got = {r.id: (r.n_links, r.component) for r in embedding_join.near_duplicates(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>"), 0.9).collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    labels = np.arange(300)
    for _ in range(300):
        labels = np.where(near, labels, 999).min(1)
    assert got == {k: (int(near[k].sum()) - 1, int(labels[k])) for k in range(300)} | {k: (0, k) for k, _ in odd}
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert embedding_join.near_duplicates(empty, 0.9).count() == 0
