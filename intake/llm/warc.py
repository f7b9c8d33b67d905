"""Web pages as WARC archives, written and read with segmented records and chunked HTTP bodies.

Archives are text files to Spark, one record after the other, so they can lie in any
store that Spark reaches.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CHUNK_BYTES = 16_384
SEGMENT_BYTES = 65_536
FILE_RECORDS = 2_000  # so a file holds at most 130 MB before compression
BATCH_BYTES = 16_000_000

HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
RECORD = ("record_id string, origin_id string, record_type string, uri string, refers_to string, payload_digest string, "
          "segment int, total_length long, block binary")
PAGES = ("response", "revisit", "continuation")  # the types of record that hold pages
FIELDS = [f.split()[0] for f in RECORD.split(", ")]


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archive(pages: DataFrame, path: str, id: str = "page_id", url: str = "url", payload: str = "html",
                  min_revisit_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write a record for each page to gzip files below ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, that with
    the largest id is the response, and the others are revisits that refer to it.
    Responses longer than ``segment_bytes`` go on in continuation records.  A null
    payload is an empty one; a null url is left out.
    """

    @F.arrow_udf("struct<n: long, digest: string>")
    def digest(payloads: pa.Array) -> pa.Array:
        values = [p or b"" for p in payloads.cast(pa.binary()).to_pylist()]
        return pa.StructArray.from_arrays([pa.array(map(len, values), pa.int64()), pa.array(map(sha1_base32, values), pa.string())],
                                          names=["n", "digest"])

    @F.arrow_udf("array<binary>")
    def records(ids: pa.Array, urls: pa.Array, payloads: pa.Array, digests: pa.Array, responses: pa.Array) -> pa.Array:
        rows = zip(ids.to_pylist(), urls.to_pylist(), payloads.cast(pa.binary()).to_pylist(), digests.to_pylist(), responses.to_pylist())
        return pa.array([_records(page, uri, body or b"", sha1, None if other == page else other, segment_bytes)
                         for page, uri, body, sha1, other in rows], pa.list_(pa.binary()))

    own = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), F.col(payload).alias("payload"))
    own = own.withColumn("d", digest.asNondeterministic()("payload")).select("id", "url", "payload", "d.*")
    first = own.where(F.col("n") >= min_revisit_bytes).groupBy("digest").agg(F.max("id").alias("response"))
    record = records.asNondeterministic()("id", "url", "payload", "digest", F.coalesce("response", "id"))
    lines = own.join(first, "digest", "left").select(F.explode(record).alias("r")).select(F.col("r").cast("string"))
    lines.write.option("maxRecordsPerFile", FILE_RECORDS).option("compression", "gzip").text(path)


def _records(page: int, uri: str | None, payload: bytes, digest: str, response: int | None, segment_bytes: int) -> list[bytes]:
    """The page's records, each without its last line feed, which Spark's writer adds."""
    name = "" if page is None else page
    head = {"WARC-Record-ID": f"<urn:page:{name}>", "WARC-Target-URI": uri and "".join(uri.split()), "WARC-Payload-Digest": f"sha1:{digest}",
            "Content-Type": "application/http; msgtype=response"}
    if response is not None:
        block = HTTP + b"Content-Length: %d\r\n\r\n" % len(payload)
        return [_record({"WARC-Type": "revisit", "WARC-Refers-To": f"<urn:page:{response}>",
                         "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"} | head, block)]
    chunks = [payload[k:k + CHUNK_BYTES] for k in range(0, len(payload), CHUNK_BYTES)]
    block = b"".join([HTTP, b"Transfer-Encoding: chunked\r\n\r\n", *(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks), b"0\r\n\r\n"])
    if len(block) <= segment_bytes:
        return [_record({"WARC-Type": "response"} | head, block)]
    parts = [block[k:k + segment_bytes] for k in range(0, len(block), segment_bytes)]
    found = [_record({"WARC-Type": "response", "WARC-Segment-Number": 1} | head, parts[0])]
    for number, part in enumerate(parts[1:], 2):
        own = {"WARC-Type": "continuation", "WARC-Segment-Number": number, "WARC-Segment-Origin-ID": head["WARC-Record-ID"]}
        own |= {"WARC-Record-ID": f"<urn:page:{name}:{number}>", "WARC-Payload-Digest": head["WARC-Payload-Digest"]}
        found.append(_record(own | ({"WARC-Segment-Total-Length": len(block)} if number == len(parts) else {}), part))
    return found


def _record(head: dict, block: bytes) -> bytes:
    lines = [f"{k}: {v}\r\n" for k, v in (head | {"WARC-Date": "1970-01-01T00:00:00Z", "Content-Length": len(block)}).items() if v is not None]
    return "".join(["WARC/1.1\r\n", *lines, "\r\n"]).encode() + block + b"\r\n\r"


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The pages of the archives below ``path``, one row for each response and revisit.

    Returns record_id, record_type, uri, refers_to, payload, payload_bytes,
    payload_digest and complete.  Segments of a record are grouped by the record
    where they begin, put in order, and checked against the total length; a record
    with missing segments has no payload and is not ``complete``.  A revisit has
    no payload of its own; its length and digest are those of the payload it had, if stated.
    Records of other types, such as requests, are passed over.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    records = files.mapInArrow(_parse, RECORD)
    whole = records.where("segment is null").withColumn("total_length", F.octet_length("block")).select("*", F.lit(1).alias("copies"), F.array("block").alias("blocks"))
    order = F.sort_array(F.collect_list(F.struct("segment", "total_length", "block", *FIELDS[:1], *FIELDS[2:5])))
    # Only the first segment must state the digest.
    digest = F.coalesce("payload_digest", F.max("payload_digest").over(Window.partitionBy("origin_id")))
    parts = records.where("segment is not null").withColumn("payload_digest", digest).groupBy("origin_id", "payload_digest").agg(order.alias("s"))
    # Repeated rows of a page have written equal segments as often.
    copies = F.size(F.filter("s", lambda x: x.segment == 1))
    once = F.filter("s", lambda x, k: (k == 0) | (F.get("s", F.greatest(k - 1, F.lit(0))).segment != x.segment))
    joined = (parts.select("origin_id", "payload_digest", copies.alias("copies"), once.alias("s"))
              .select(*[F.get("s", F.lit(0))[c].alias(c) for c in ("record_id", "record_type", "uri", "refers_to")], "payload_digest", "copies",
                      F.array_max("s.total_length").alias("total_length"), F.col("s.block").alias("blocks")))
    columns = joined.columns
    bodies = whole.select(columns).union(joined).withColumn("body", _body()("record_type", "payload_digest", "total_length", "blocks"))
    return (bodies.withColumn("copy", F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1)))))
            .select("record_id", "record_type", "uri", "refers_to", "body.*"))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of whole files, framed by their stated lengths."""
    schema = pa.schema([(f.split()[0], {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[f.split()[1]])
                        for f in RECORD.split(", ")])
    rows, size = [], 0
    for batch in batches:
        for content in batch.column(0):
            stream = gzip.open(io.BytesIO(content.as_buffer()))
            while stream.readline():  # the version
                head = {}
                while (line := stream.readline().strip()):
                    key, _, value = line.decode().partition(":")
                    head[key.lower()] = value.strip()
                block = stream.read(int(head["content-length"]))
                stream.read(4)
                if head["warc-type"] not in PAGES:
                    continue
                number, total = head.get("warc-segment-number"), head.get("warc-segment-total-length")
                rows.append((head["warc-record-id"], head.get("warc-segment-origin-id", head["warc-record-id"]), head["warc-type"],
                             head.get("warc-target-uri"), head.get("warc-refers-to"), head.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                             number and int(number), total and int(total), block))
                size += len(block)
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _body():
    @F.arrow_udf("struct<payload: binary, payload_bytes: long, payload_digest: string, complete: boolean>")
    def body(kinds: pa.Array, digests: pa.Array, totals: pa.Array, blocks: pa.Array) -> pa.Array:
        found = []
        for kind, digest, total, parts in zip(*(x.to_pylist() for x in (kinds, digests, totals, blocks))):
            block = b"".join(parts)
            if kind == "revisit":
                length = http_fields(block.partition(b"\r\n\r\n")[0]).get(b"content-length")
                found.append((None, length and int(length), digest, True))
                continue
            payload = http_payload(block) if total == len(block) else None
            found.append((None, None, digest, False) if payload is None else (payload, len(payload), sha1_base32(payload), True))
        columns = zip(*found) if found else [()] * 4
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.string(), pa.bool_()))],
                                          names=["payload", "payload_bytes", "payload_digest", "complete"])

    return body.asNondeterministic()


def http_fields(head: bytes) -> dict[bytes, bytes]:
    """The header fields of an HTTP message, by their names in lower case."""
    fields = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def http_payload(block: bytes) -> bytes | None:
    """The body of an HTTP message, None if it is chunked and breaks off."""
    head, _, body = block.partition(b"\r\n\r\n")
    if http_fields(head).get(b"transfer-encoding", b"").lower() != b"chunked":
        return body
    try:
        return unchunk(body)
    except ValueError:
        return None


def unchunk(framed: bytes) -> bytes:
    """The body of a chunked HTTP message: each chunk follows its length in hexadecimal."""
    parts, at = [], 0
    while True:
        end = framed.index(b"\r\n", at)
        length = int(framed[at:end].partition(b";")[0], 16)
        if not length:
            return b"".join(parts)
        parts.append(framed[end + 2:end + 2 + length])
        at = end + 4 + length
