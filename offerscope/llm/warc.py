"""Web archives: pages as WARC records, one gzip member each, and a sequential reader of them.

Spark's own text writer and binary reader move the bytes, so archives can lie
in any store that Spark reaches and a failed task leaves no half file. A row is a
piece of an archive: members one after the other, up to a number of bytes. The
writer ends each row with one byte. That byte is the end of the last gzip
member: the high byte of the record's length, 0 below 16 MB. Longer records
are followed by it as padding, which gzip readers skip.
"""

import base64
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerscope.llm.common import columns, utf8

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes of an archive that are decompressed at a time.
WINDOW = 1 << 16
ROWS = 1000
#: Bytes of an archive, which a reader's task holds whole, and pieces in which it is written.
ARCHIVE, PIECES = 128 << 20, 32


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as archives write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def member(page, url: str | None, payload: bytes, first, date: str) -> bytes:
    """One record as a gzip member: a response, or a revisit of page ``first`` if that is another one."""
    again = page != first
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if again else http + payload
    fields = {
        "WARC-Type": "revisit" if again else "response", "WARC-Record-ID": f"<urn:page:{page}>", "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%"), "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}", "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    } | ({"WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": PROFILE} if again else {})
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    zipper = zlib.compressobj(6, zlib.DEFLATED, 31)
    return zipper.compress(head.encode()) + zipper.compress(block) + zipper.compress(b"\r\n\r\n") + zipper.flush()


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z", archive_bytes: int = ARCHIVE,
                   id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write one record per page to archives in the new folder ``path``.

    The payload is the page in UTF-8; null counts as empty. Of pages with equal
    payloads of ``min_revisit_bytes`` or more, the one with the largest id is
    the response; the others only refer to it. Ids must be unique. Archives
    have up to ``archive_bytes``, and more only as each piece ends with the
    record that fills it.
    """
    rows = pages.select(pages[id].alias("id"), pages[url].alias("url"), utf8(html).alias("payload"))
    # Only ids meet by payload, so that many copies of one page don't gather in one task.
    hashed = rows.filter(F.length("payload") >= min_revisit_bytes).select("id", F.sha1("payload").alias("hash"))
    firsts = hashed.groupBy("hash").agg(F.max("id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    copies = hashed.join(firsts, "hash").groupBy("id").agg(F.max("first").alias("first"))
    rows = rows.join(copies, "id", "left").withColumn("first", F.coalesce("first", "id"))

    def piece(members: list[bytes]) -> pa.RecordBatch:
        joined = b"".join(members)
        return pa.RecordBatch.from_arrays([pa.array([joined[:-1] if joined[-1] == 0 else joined], pa.binary())], ["members"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in columns(batch, "id", "url", "payload", "first"):
                held.append(member(*row, date))
                size += len(held[-1])
                if size >= archive_bytes // PIECES:
                    yield piece(held)
                    held, size = [], 0
        if held:
            yield piece(held)

    pieces = rows.select("id", "url", "payload", "first").mapInArrow(packed, "members binary")
    pieces.select(F.col("members").cast("string")).write.option("lineSep", "\0").option("maxRecordsPerFile", PIECES).text(path)


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes, str | None]]:
    """Each record's header fields (lower-case names), block and fault (null: none).

    A record whose bytes can't be followed ends the archive, with its fault.
    """
    view, at = memoryview(archive), 0
    while at < len(view):
        if view[at] == 0:  # padding between members
            at += 1
            continue
        unzip, got, head, length = zlib.decompressobj(31), bytearray(), None, 0
        fields: dict[str, str] = {}
        try:
            while not unzip.eof:
                if at >= len(view):
                    raise ValueError("the archive ends within a record")
                got += unzip.decompress(view[at:at + WINDOW])
                at = min(at + WINDOW, len(view)) - len(unzip.unused_data)
                if head is None and (end := got.find(b"\r\n\r\n")) >= 0:
                    head = end + 4
                    lines = got[:end].decode("utf-8", "replace").split("\r\n")
                    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
                    length = int(fields.get("content-length", ""))
            if head is None or len(got) != head + length + 4 or got[-4:] != b"\r\n\r\n":
                raise ValueError("the record's length differs from its Content-Length")
        except (ValueError, zlib.error) as e:
            yield fields, b"", str(e)
            return
        block = bytes(memoryview(got)[head:head + length])
        stated = fields.get("warc-block-digest")
        yield fields, block, None if stated in (None, f"sha1:{digest(block)}") else "the block differs from its digest"


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives below ``path``, one row each.

    Columns: ``record_id``, ``record_type``, ``refers_to`` and ``url`` as the
    record states them, ``payload_bytes`` and ``payload_digest`` (of the full
    payload, for revisits as stated), ``payload`` (null for revisits, or
    without ``payloads``) and ``fault``: why a record can't be trusted, else
    null. A task holds one archive at a time.
    """
    schema = "record_id string, record_type string, refers_to string, url string, payload_bytes long, payload_digest string, payload binary, fault string"
    names = [x.split()[0] for x in schema.split(", ")]
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary(), pa.string()]

    def parsed(archive: bytes) -> Iterator[tuple]:
        for fields, block, fault in records(archive):
            http, _, payload = block.partition(b"\r\n\r\n")
            full = fields.get("warc-type") != "revisit"
            stated = fields.get("warc-payload-digest", "").removeprefix("sha1:")
            sizes = [x.partition(b":")[2] for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
            found = digest(payload) if full else stated
            if fault is None and stated and found != stated:
                fault = "the payload differs from its digest"
            yield (fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-refers-to"), fields.get("warc-target-uri"),
                   len(payload) if full else int(sizes[0]) if sizes else None, found, payload if full and payloads else None, fault)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows, held = [], 0
                for row in parsed(batch.column(0)[i].as_py()):
                    rows.append(row)
                    held += len(row[6] or b"")
                    if len(rows) == ROWS or held > (8 << 20):
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, schema)
