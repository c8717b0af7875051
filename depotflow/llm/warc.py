"""Write web pages as WARC archives and read them back, putting segmented records together again."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_BYTES = 32_768
CHUNK_BYTES = 8_192
FILE_RECORDS = 2_000
REVISIT_BYTES = 1_000  # shorter payloads are always written out
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """HTTP/1.1 chunked framing of a payload."""
    parts = [payload[i:i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(framed: bytes) -> bytes:
    """The payload of chunked framing; chunk extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        end = framed.index(b"\r\n", at)
        size = int(framed[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(framed[end + 2:end + 2 + size])
        at = end + 2 + size + 2
        if len(parts[-1]) < size or framed[at - 2:at] != b"\r\n":
            raise ValueError("a chunk is cut short")


def body(block: bytes) -> bytes:
    """The payload of an HTTP response, without its header and framing."""
    head, _, rest = block.partition(b"\r\n\r\n")
    return unchunked(rest) if re.search(rb"(?im)^transfer-encoding:\s*chunked\s*$", head) else rest


def record(fields: dict, block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return ("WARC/1.1\r\n" + "\r\n".join([*lines, f"Content-Length: {len(block)}"]) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def records(archive: bytes) -> Iterator[tuple[dict, bytes]]:
    """Header fields and block of each record of an uncompressed archive."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        version, *lines = archive[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no record at byte {at}")
        fields = dict(line.split(": ", 1) for line in lines)
        at = end + 4 + int(fields["Content-Length"])
        yield fields, archive[end + 4:at]
        at += 4


def page_records(page: dict, date: str, new_id, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page: a revisit, a response, or a response and its continuations."""
    revisit = page["refers_to"] is not None
    block = HTTP_HEAD + (b"" if revisit else chunked(page["payload"]))
    digest = "sha1:" + base64.b32encode(bytes.fromhex(page["digest"])).decode()
    url = page["url"] and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"])
    first = new_id()
    n = -(-len(block) // segment_bytes)
    for k in range(n):
        part = block[k * segment_bytes:(k + 1) * segment_bytes]
        fields = {"WARC-Type": "continuation" if k else "revisit" if revisit else "response",
                  "WARC-Record-ID": new_id() if k else first, "WARC-Date": date, "WARC-Target-URI": url or None}
        if not k:
            fields |= {"Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": digest,
                       "WARC-Profile": PROFILE if revisit else None, "Page-ID": page["page_id"], "Refers-To-Page-ID": page["refers_to"]}
        if n > 1:
            fields |= {"WARC-Segment-Number": k + 1, "WARC-Segment-Origin-ID": first if k else None,
                       "WARC-Segment-Total-Length": len(block) if k == n - 1 else None}
        yield record(fields, part)


def write_archives(pages: DataFrame, folder: str, date: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", segment_bytes: int = SEGMENT_BYTES, file_records: int = FILE_RECORDS) -> None:
    """Write every page as a record of gzip-compressed WARC 1.1 files in ``folder``.

    Of pages with equal payloads of at least 1000 bytes the one with the largest
    id is a response and the others are revisits of it; rows that tie for the
    largest id, and rows without an id, are responses.  Blocks longer than
    ``segment_bytes`` are segmented.  A null page is an empty payload, a null
    URL has no target field, white space in URLs is percent-encoded, repeated
    rows are written each, other columns are ignored.  ``date`` is the
    capture time in the form 2024-01-31T00:00:00Z.
    """
    run = uuid.uuid4()
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.encode(html_col, "utf-8"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    known = rows.filter(F.col("page_id").isNotNull() & (F.length("payload") >= REVISIT_BYTES)).select("page_id", "digest")
    kept = known.groupBy("digest").agg(F.max("page_id").alias("refers_to"))
    revisits = known.distinct().join(kept, "digest").filter("page_id < refers_to")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, made = TaskContext.get().partitionId(), 0

        def new_id() -> str:
            nonlocal made
            made += 1
            return f"<urn:uuid:{uuid.uuid5(run, f'{task}/{made}')}>"

        for frame in frames:
            for low in range(0, len(frame), 256):
                part = frame.iloc[low:low + 256].astype(object)
                part = part.where(part.notna(), None)
                yield pd.DataFrame({"record": [r for page in part.to_dict("records")
                                               for r in page_records(page, date, new_id, segment_bytes)]})

    # The text writer ends each row with the separator, here the last byte of the record.  Ids pass
    # through Python as text, since pandas turns columns with nulls into inexact numbers.
    (rows.join(revisits, ["page_id", "digest"], "left")
     .withColumns({name: F.col(name).cast("string") for name in ("page_id", "refers_to")}).mapInPandas(write, "record binary")
     .select(F.expr("substring(record, 1, length(record) - 1)").cast("string").alias("value"))
     .write.option("lineSep", "\n").option("compression", "gzip").option("maxRecordsPerFile", file_records).text(folder))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The pages of the archives in ``folder``, from their response and revisit records.

    Columns ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_digest`` (SHA-1 in lower-case hex) and ``payload``, which is null
    for revisits.  Segments are brought together by the id of their first
    record, wherever they lie, ordered by number and checked against the total
    length; a missing segment or a payload that contradicts its digest is an error.
    """
    fields = ("record_id string, record_type string, page_id long, url string, refers_to long, digest string, "
              "segment int, total long, block binary")
    names = [f.split()[0] for f in fields.split(", ")]

    def parse(segmented: bool):
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for content in frame["content"]:
                    out = []
                    for f, block in records(gzip.decompress(content)):
                        if f["WARC-Type"] not in ("response", "revisit", "continuation") or ("WARC-Segment-Number" in f) != segmented:
                            continue
                        digest = f.get("WARC-Payload-Digest")
                        out.append((f.get("WARC-Segment-Origin-ID", f["WARC-Record-ID"]), f["WARC-Type"], f.get("Page-ID"),
                                    f.get("WARC-Target-URI"), f.get("Refers-To-Page-ID"),
                                    digest and base64.b32decode(digest[5:]).hex(), f.get("WARC-Segment-Number"),
                                    f.get("WARC-Segment-Total-Length"), block))
                        if len(out) == 256:
                            yield typed(out)
                            out = []
                    yield typed(out)
        return run

    def typed(rows: list[tuple]) -> pd.DataFrame:
        frame = pd.DataFrame(rows, columns=names)
        for name in ("page_id", "refers_to", "segment", "total"):
            frame[name] = pd.Series([None if v is None else int(v) for v in frame[name]], dtype="Int64")
        return frame

    def unwrap(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            payloads = []
            for kind, digest, block in zip(frame["record_type"], frame["digest"], frame["block"]):
                payload = body(block) if kind == "response" else None
                if payload is not None and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError("a payload contradicts its digest")
                payloads.append(payload)
            frame["payload"] = payloads
            yield frame.drop(columns="block")

    files = spark.read.format("binaryFile").load(folder).select("content")
    whole = files.mapInPandas(parse(False), fields).drop("segment", "total")
    parts = F.sort_array(F.collect_list(F.struct("segment", "block")))  # as large as one record
    joined = (files.mapInPandas(parse(True), fields).groupBy("record_id")
              .agg(*[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c)
                     for c in ("record_type", "page_id", "url", "refers_to", "digest")],
                   F.max("total").alias("total"), parts.alias("parts"))
              .withColumn("block", F.expr("aggregate(parts, X'', (whole, part) -> concat(whole, part.block))"))
              .withColumn("block", F.when((F.length("block") == F.col("total")) & (F.element_at("parts", -1)["segment"] == F.size("parts")),
                                          F.col("block")).otherwise(F.raise_error(F.lit("a segmented record is incomplete"))))
              .drop("parts", "total"))
    return (whole.unionByName(joined)
            .mapInPandas(unwrap, "record_id string, record_type string, page_id long, url string, refers_to long, digest string, payload binary")
            .select("page_id", "url", "record_type", "refers_to", F.col("digest").alias("payload_digest"), "payload"))
