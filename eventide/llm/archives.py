"""Converting legacy ARC web archives to WARC.

An ARC file opens with a version block that names the fields of every later
header line; the last field is the length of what follows. The converter
follows those lengths and gives each record what WARC asks for and ARC lacks:
an identifier, an ISO time, a type, and digests. Records whose payload another
record has already become revisits.

Archives are written through Spark's own file writer, one gzip member per
record, so they work with any storage that Spark reaches and a lost executor
leaves no half-written file behind.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.text import looked_up, stored
from eventide.session import scratch_path
from eventide.sources.tables import read_table

#: Fields of a header line, by version of the ARC format.
ARC_FIELDS = {
    1: "URL IP-address Archive-date Content-type Archive-length",
    2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
#: An archive is closed once it holds this many bytes.
ARCHIVE_BYTES = 8 << 20
#: Pages carry no crawl time, so their archives are dated by this one.
NO_DATE = "19700101000000"
RECORDS = (
    "record_id string, type string, uri string, date string, content_type string, "
    "head string, payload_digest string, payload_bytes long, refers_to string"
)
#: A gzip member without content stands between records, where the writer puts line ends.
BREAK = gzip.compress(b"", 1, mtime=0)


def arc_archive(name: str, version: int, documents: Iterable[tuple[str, str, bytes]], date: str = NO_DATE) -> bytes:
    """An ARC file of (url, content type, content)."""
    about = f"{version} 0 Eventide\n{ARC_FIELDS[version]}\n".encode()
    parts = [f"filedesc://{name} 0.0.0.0 {date} text/plain {'200 - - 0 ' + name + ' ' if version == 2 else ''}{len(about)}\n".encode(), about, b"\n"]
    offset = sum(map(len, parts))
    for url, kind, content in documents:
        middle = f"200 - - {offset} {name} " if version == 2 else ""
        line = f"{url} 0.0.0.0 {date} {kind} {middle}{len(content)}\n".encode()
        parts += [line, content, b"\n"]
        offset += len(line) + len(content) + 1
    return b"".join(parts)


def parse_arc(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, header fields, content) of every record after the version block.

    URLs may hold spaces, so header lines are read from the right.
    """
    end = content.index(b"\n")
    about = content[end + 1 : end + 1 + int(content[:end].rsplit(b" ", 1)[1])]
    fields = about.split(b"\n")[1].decode().split()
    at = end + 1 + len(about)
    while at < len(content):
        if content[at] in b"\r\n":
            at += 1
            continue
        end = content.index(b"\n", at)
        header = dict(zip(fields, content[at:end].decode("utf-8", "replace").rstrip("\r").rsplit(" ", len(fields) - 1), strict=True))
        length = int(header["Archive-length"])
        if end + 1 + length > len(content):
            raise ValueError(f"the record at {at} is cut short")
        yield at, header, content[end + 1 : end + 1 + length]
        at = end + 1 + length


def sha1(payload: bytes | memoryview) -> str:
    """The digest in the form WARC uses: upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _split_http(content: bytes) -> tuple[bytes, memoryview]:
    """HTTP head, with its empty line, and payload. Other content is all payload."""
    end = content.find(b"\r\n\r\n") + 4 if content.startswith(b"HTTP/") else 0
    return content[: max(end, 0)], memoryview(content)[max(end, 0) :]


def _member(headers: dict[str, object], block: bytes) -> bytes:
    """One WARC record as a gzip member."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    text = f"WARC/1.0\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return packer.compress(text) + packer.compress(block) + packer.compress(b"\r\n\r\n") + packer.flush()


def convert_arc(archives: DataFrame) -> DataFrame:
    """WARC records of ARC files given as (path, content), such as the ``binaryFile`` source reads.

    Besides the fields of a record there is ``member``, the whole record ready
    to be written. Answers of web servers become responses, everything else
    resources. A file that ends inside a record raises an error.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows = []
                for offset, header, block in parse_arc(gzip.decompress(raw) if (raw := content.as_py())[:2] == b"\x1f\x8b" else raw):
                    head, payload = _split_http(block)
                    identity = hashlib.sha1(f"{path} {offset} {header['URL']}".encode()).digest()[:16]
                    d = header["Archive-date"].ljust(14, "0")
                    row = {
                        "record_id": f"<urn:uuid:{uuid.UUID(bytes=identity, version=5)}>",
                        "type": "response" if head else "resource",
                        "uri": header["URL"],
                        "date": f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z",
                        "content_type": "application/http; msgtype=response" if head else header["Content-type"],
                        "head": head.decode("latin-1"),
                        "payload_digest": sha1(payload),
                        "payload_bytes": len(payload),
                        "refers_to": None,
                    }
                    named = _headers(row) | ({"WARC-Block-Digest": f"sha1:{sha1(block)}"} if head else {})
                    rows.append(row | {"member": _member(named, block)})
                yield from pa.Table.from_pylist(rows, _arrow(f"{RECORDS}, member binary")).to_batches()

    return archives.select("path", "content").mapInArrow(convert, f"{RECORDS}, member binary")


def _headers(row: dict) -> dict[str, object]:
    return {
        "WARC-Type": row["type"],
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": row["date"],
        "WARC-Target-URI": row["uri"],
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
        "WARC-Refers-To": row["refers_to"],
        "Content-Type": row["content_type"],
    }


def _arrow(schema: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))])


def mark_revisits(records: DataFrame, rank: Column, least_bytes: int = 0) -> DataFrame:
    """Turn records into revisits of the one of equal payload with the highest rank.

    Payloads of fewer than ``least_bytes`` stay as they are. Null ranks come
    last; ties go to the greater record id. ``records`` is read twice, so it
    should be a stored table. Only repeated payloads are joined by digest.
    """
    slim = records.filter(F.col("payload_bytes") >= least_bytes).select("record_id", "payload_digest", rank.alias("rank"))
    order = F.struct(F.col("rank").isNotNull(), "rank", "record_id")
    first = slim.groupBy("payload_digest").agg(F.max(order).alias("first"), F.count("*").alias("copies")).filter("copies > 1")
    revisits = (
        slim.join(first.select("payload_digest", F.col("first.record_id").alias("response")), "payload_digest")
        .filter("record_id <> response")
        .select("record_id", "response")
    )
    # Once written, their size is known, and the payloads need not move if it is small.
    revisits = stored(revisits, "revisits")
    joined = records.drop("refers_to").join(revisits, "record_id", "left").withColumnRenamed("response", "refers_to")
    kind = F.when(F.col("refers_to").isNotNull(), "revisit").otherwise(F.col("type"))
    member = F.when(F.col("refers_to").isNull(), F.col("member"))
    return joined.withColumns({"type": kind, "member": member}).select(*records.columns)


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as WARC files, each record a gzip member of its own.

    A revisit keeps the HTTP head and says how long the payload was.
    """

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for row in batch.to_pylist():
                if row["member"] is None:
                    named = _headers(row) | {
                        "WARC-Profile": "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest",
                        "X-Payload-Length": row["payload_bytes"],
                    }
                    row["member"] = _member(named, row["head"].encode("latin-1"))
                made.append(row["member"])
            yield pa.record_batch([pa.array(made, pa.binary())], ["member"])

    lines = records.mapInArrow(members, "member binary").select(F.col("member").cast("string"))
    lines.write.option("encoding", "ISO-8859-1").option("lineSep", BREAK.decode("latin-1")).text(path)


def parse_warc(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The records of a decompressed WARC file, by their declared lengths."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record starts with {line[:40]!r}")
        named = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            named[name.lower()] = value.strip()
        length = int(named["content-length"])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError("the last record is cut short")
        head, payload = _split_http(block)
        revisit = named["warc-type"] == "revisit"
        yield {
            "record_id": named["warc-record-id"],
            "type": named["warc-type"],
            "uri": named.get("warc-target-uri"),
            "date": named["warc-date"],
            "content_type": named.get("content-type"),
            "head": head.decode("latin-1"),
            "payload_digest": named["warc-payload-digest"].removeprefix("sha1:") if revisit else sha1(payload),
            "payload_bytes": int(named["x-payload-length"]) if revisit else len(payload),
            "refers_to": named.get("warc-refers-to"),
            "payload": None if revisit else bytes(payload),
        }


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of a folder of WARC files, with or without their payloads.

    A response's digest and length are taken from its payload, not from its header.
    """
    schema = f"{RECORDS}, payload binary" if payloads else RECORDS

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows, held = [], 0
                for row in parse_warc(gzip.GzipFile(fileobj=io.BytesIO(content.as_py()))):
                    rows.append(row)
                    held += len(row["payload"] or b"") if payloads else 500
                    if held > ARCHIVE_BYTES:
                        yield from pa.Table.from_pylist(rows, _arrow(schema)).to_batches()
                        rows, held = [], 0
                yield from pa.Table.from_pylist(rows, _arrow(schema)).to_batches()

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, schema)


def page_archives(pages: DataFrame) -> DataFrame:
    """ARC files (path, content) of (page_id, url, html), of versions 1 and 2 by turns.

    The page's id travels in an HTTP header. A null page is empty, a null url is ``-``.
    """

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, made = [], 0, 0
        part = TaskContext.get().partitionId()

        def close() -> pa.RecordBatch:
            name = f"pages-{part:05d}-{made:05d}.arc"
            return pa.record_batch([pa.array([name]), pa.array([arc_archive(name, 1 + made % 2, held)], pa.binary())], ["path", "content"])

        for batch in batches:
            for page_id, url, html in zip(*(column.to_pylist() for column in batch.columns)):
                name = "" if page_id is None else f"X-Page-Id: {page_id}\r\n"
                head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n{name}\r\n".encode()
                held.append((re.sub(r"[\r\n]", "", url or "") or "-", "text/html", head + (html or b"")))
                size += len(held[-1][2])
                if size > ARCHIVE_BYTES:
                    yield close()
                    held, size, made = [], 0, made + 1
        if held:
            yield close()

    return pages.select("page_id", "url", F.col("html").cast("binary")).mapInArrow(archives, "path string, content binary")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its WARC record tells it, after a round through ARC and WARC files."""
    page_id = F.regexp_extract("head", "X-Page-Id: (-?[0-9]+)", 1).try_cast("long")
    records = stored(convert_arc(page_archives(read_table(spark, folder, "pages"))), "arc-records")
    path = scratch_path(spark, "warc")
    write_warc(mark_revisits(records, page_id), path)
    found = stored(read_warc(spark, path, payloads=False).withColumn("page_id", page_id), "warc-records")
    is_revisit = F.col("refers_to").isNotNull()
    responses = found.filter(~is_revisit).select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("response"))
    revisits = looked_up(found.filter(is_revisit), responses, "refers_to")
    return found.filter(~is_revisit).withColumn("response", F.lit(None).cast("long")).unionByName(revisits).select(
        "page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"), F.col("response").alias("refers_to"), "record_id", "uri", "date"
    )
