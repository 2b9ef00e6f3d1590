"""WARC archives written and read with Spark: revisits, segmented records and chunked transfer framing.

An archive is a folder of text files whose records end as the format asks, so Spark's
text writer and reader handle it in parallel and one record at a time. A payload goes
out as an HTTP response with chunked framing. A block longer than `segment_bytes` is cut
into a first segment and continuation records; the reader puts them together by origin
and segment number and checks the total length.
"""

from __future__ import annotations

import base64
import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "WARC/1.1"
SEGMENT_BYTES = 1 << 18
CHUNK_BYTES = 1 << 14
DATE = "2020-01-01T00:00:00Z"
_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"


def digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as in WARC payload digests."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """HTTP chunked framing. Chunks are cut inside any text that looks like the start of a record, so readers can split on it."""
    cuts, at = [], 0
    for mark in [m.start() + 4 for m in re.finditer(VERSION.encode(), payload)] + [len(payload)]:
        while at < mark:
            upto = min(at + size, mark)
            while upto < len(payload) and payload[upto] & 0xC0 == 0x80:  # whole characters only: the files are UTF-8
                upto += 1
            cuts.append(payload[at:upto])
            at = upto
    return b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in cuts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """Payload of a chunked body; None if the framing is broken or stops early."""
    out, at = [], 0
    while (line := body.find(b"\r\n", at)) > 0:
        try:
            size = int(body[at:line].split(b";")[0], 16)
        except ValueError:
            return None
        if size == 0:
            return b"".join(out)
        out.append(body[line + 2 : line + 2 + size])
        at = line + 2 + size + 2
        if len(out[-1]) < size or body[at - 2 : at] != b"\r\n":
            return None
    return None


def _record(fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"{VERSION}\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n"


def _records(uid: str, source: int | None, url: str, payload: bytes, sha: str, refers_to: int | None, segment_bytes: int) -> list[bytes]:
    """The record of one page, or its segments."""
    common = {"WARC-Record-ID": f"<urn:uuid:{uid}>", "WARC-Date": DATE, "WARC-Target-URI": re.sub(r"\s", "%20", url), "WARC-Payload-Digest": f"sha1:{sha}", "WARC-Source-Row": source}
    if refers_to is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        return [_record({"WARC-Type": "revisit", **common, "WARC-Profile": profile, "WARC-Refers-To-Row": refers_to}, _HEAD + b"Content-Length: %d\r\n\r\n" % len(payload))]
    block = _HEAD + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= segment_bytes:
        return [_record({"WARC-Type": "response", **common}, block)]
    out, at = [], 0
    while at < len(block):
        upto = at + segment_bytes
        while upto < len(block) and block[upto] & 0xC0 == 0x80:
            upto += 1
        n, last = len(out) + 1, upto >= len(block)
        more = {"WARC-Segment-Number": n, "WARC-Segment-Total-Length": len(block) if last else None}
        if n == 1:
            out.append(_record({"WARC-Type": "response", **common, **more}, block[at:upto]))
        else:
            own = {**common, "WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uid}:{n}>", "WARC-Segment-Origin-ID": f"<urn:uuid:{uid}>"}
            out.append(_record({**own, **more}, block[at:upto]))
        at = upto
    return out


def write_archive(pages: DataFrame, path: str, row_id: str, url: str, payload: str, revisit_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write a record for each row of `pages` into gzipped files under `path`.

    Of rows with equal payloads of `revisit_bytes` or more, the one with the smallest row id is
    a response and the others are revisits that name it. Null payloads and addresses are empty.
    Rows without an id are responses of their own. Rows that repeat the smallest id are responses too.
    """
    rows = pages.select(F.col(row_id).cast("long").alias("row"), F.coalesce(url, F.lit("")).alias("url"), F.coalesce(payload, F.lit("")).alias("payload"))
    sha = F.sha1(F.col("payload").cast("binary"))
    repeated = (
        rows.where(F.octet_length("payload") >= revisit_bytes)
        .groupBy(sha.alias("of"))
        .agg(F.min("row").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    rows = rows.withColumn("sha", sha).join(repeated, F.col("sha") == F.col("of"), "left")
    refers_to = F.when(F.col("row") != F.col("first"), F.col("first"))

    @F.arrow_udf("array<binary>")
    def records(uid: pa.Array, row: pa.Array, url: pa.Array, payload: pa.Array, sha: pa.Array, refers_to: pa.Array) -> pa.Array:
        base32 = lambda x: base64.b32encode(bytes.fromhex(x)).decode()
        columns = zip(*(c.to_pylist() for c in (uid, row, url, payload, sha, refers_to)))
        return pa.array([_records(u, r, a, p.encode(), base32(s), f, segment_bytes) for u, r, a, p, s, f in columns], pa.list_(pa.binary()))

    made = rows.select(F.explode(records(F.expr("uuid()"), "row", "url", "payload", "sha", refers_to)).alias("record"))
    made.select(F.col("record").cast("string")).write.option("lineSep", "\r\n").option("compression", "gzip").text(path)


def _header(name: str) -> F.Column:
    got = F.regexp_extract("head", rf"(?im)^{name}:[ \t]*(.*?)[ \t]*\r?$", 1)
    return F.when(got != "", got)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row for each whole record: type, url, row ids, digest, length and payload.

    `payload` is null for revisits. `complete` is false where segments are missing, the total
    length differs, the framing is broken or the payload hasn't the digest that its header states.
    """
    # A record starts on a line of its own, so a header line may end in the version. The first record of a file still has its own start.
    raw = spark.read.option("lineSep", f"\r\n{VERSION}\r\n").text(path)
    start = F.when(F.startswith("value", F.lit(f"{VERSION}\r\n")), len(VERSION) + 3).otherwise(1)
    raw = raw.select(F.substring("value", start, F.length("value")).alias("value")).where("value != ''")
    ends = F.instr("value", "\r\n\r\n")
    parts = raw.select(F.substring("value", F.lit(1), ends + 1).alias("head"), F.col("value").cast("binary").alias("record"))
    parts = parts.select(
        F.coalesce(_header("WARC-Segment-Origin-ID"), _header("WARC-Record-ID")).alias("origin"),
        _header("WARC-Segment-Number").try_cast("int").alias("segment"),
        _header("WARC-Segment-Total-Length").try_cast("long").alias("total"),
        _header("WARC-Type").alias("type"),
        _header("WARC-Target-URI").alias("url"),
        _header("WARC-Source-Row").try_cast("long").alias("row"),
        _header("WARC-Refers-To-Row").try_cast("long").alias("refers_to"),
        F.regexp_replace(_header("WARC-Payload-Digest"), "^sha1:", "").alias("digest"),
        F.expr("substring(record, octet_length(head) + 3, try_cast(regexp_extract(head, '(?im)^Content-Length:[ ]*([0-9]+)', 1) as int))").alias("block"),
    )
    whole = parts.where("segment is null").select("type", "url", "row", "refers_to", "digest", F.lit(True).alias("joined"), "block")
    first = lambda c: F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c)
    segments = (
        parts.where("segment is not null")
        .groupBy("origin")
        .agg(*map(first, ("type", "url", "row", "refers_to", "digest")), F.max("total").alias("total"), F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"))
        .withColumn("block", F.expr("aggregate(parts, x'', (a, p) -> a || p.block)"))
        .withColumn("joined", F.expr("total <=> octet_length(block) and parts[size(parts) - 1].segment = size(parts)"))
        .select("type", "url", "row", "refers_to", "digest", "joined", "block")
    )

    @F.arrow_udf("payload binary, length long, digest string")
    def payloads(blocks: pa.Array) -> pa.Array:
        out = []
        for block in blocks.to_pylist():
            head, _, body = (block or b"").partition(b"\r\n\r\n")
            body = unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body
            stated = re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)
            length = int(stated[1]) if stated and not body else None if body is None else len(body)
            out.append({"payload": body, "length": length, "digest": None if body is None else digest(body)})
        return pa.array(out, pa.struct([("payload", pa.binary()), ("length", pa.int64()), ("digest", pa.string())]))

    is_revisit = F.col("type") == "revisit"
    return whole.unionByName(segments).withColumn("got", payloads("block")).select(
        F.col("type"), "url", "row", "refers_to", "digest", F.col("got.length").alias("length"), F.when(~is_revisit, F.col("got.payload")).alias("payload"),
        (F.col("joined") & (is_revisit | F.col("got.digest").eqNullSafe(F.col("digest")))).alias("complete"),
    )
