"""Web archives in ZIP packages: WARC records that can be read one by one without unpacking.

A package holds an archive of WARC records and an index, both stored uncompressed in the ZIP, while every
record is compressed on its own. A reader finds the members through the central directory, takes the place
of a record from the index and reads just that range.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubscope.llm.stored import stored

#: Payloads from this many bytes on are written once; later records refer to it.
MIN_SHARED_BYTES = 1000
RECORDS = "archive/data.warc.gz"
INDEX = "indexes/index.cdxj"
_ROWS = 1000


def _record(page: dict) -> bytes:
    """One WARC record; a revisit holds the headers of the response without its payload."""
    response = page["refers_to"] is None
    body = (page["html"] or "").encode("utf-8", "surrogatepass") if response else b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n".encode()
    digest = base64.b32encode(bytes.fromhex(page["payload_digest"])).decode()
    url = " ".join((page["url"] or "about:blank").split()).replace(" ", "%20")
    head = ["WARC/1.1", f"WARC-Type: {'response' if response else 'revisit'}", f"WARC-Record-ID: <urn:page:{page['page_id']}>",
            f"WARC-Target-URI: {url}", "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}"]
    if not response:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{page['refers_to']}>"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(http) + len(body)}"]
    return "\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + http + body + b"\r\n\r\n"


def _written(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        part, draft, index, at = TaskContext.get().partitionId(), f"{root}/draft-{uuid.uuid4().hex}", [], 0
        with store.open_output_stream(draft) as sink, zipfile.ZipFile(sink, "w", zipfile.ZIP_STORED) as package:
            with package.open(zipfile.ZipInfo(RECORDS), "w", force_zip64=True) as member:
                for batch in batches:
                    for low in range(0, len(batch), _ROWS):
                        for page in batch.slice(low, _ROWS).to_pylist():
                            data = gzip.compress(_record(page), 1, mtime=0)
                            member.write(data)
                            index.append(f"{page['page_id']} {json.dumps({'offset': at, 'length': len(data)})}\n")
                            at += len(data)
            with package.open(zipfile.ZipInfo(INDEX), "w", force_zip64=True) as member:
                member.write("".join(index).encode())
        if index:
            store.move(draft, f"{root}/part-{part:06d}.wacz")
            yield pa.record_batch([pa.array([f"part-{part:06d}.wacz"]), pa.array([len(index)], pa.int64())], names=["file", "records"])
        else:
            store.delete_file(draft)
    return run


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) and return the packages.

    Of records with equal payloads of at least 1000 bytes, the one with the largest ``page_id`` is a response
    and the others revisit it. Shorter payloads are always responses. A null page has an empty payload. Rows
    that repeat the largest id are all responses.
    """
    html = F.coalesce("html", F.lit(""))
    marked = pages.select(F.col("page_id").cast("long"), "url", "html", F.octet_length(html).cast("long").alias("payload_bytes"),
                          F.sha1(html).alias("payload_digest"))
    shared = (marked.filter(F.col("payload_bytes") >= MIN_SHARED_BYTES).groupBy("payload_digest")
              .agg(F.max("page_id").alias("first"), F.count("*").alias("copies")).filter("copies > 1").drop("copies"))
    refers = F.when((F.col("payload_bytes") >= MIN_SHARED_BYTES) & (F.col("first") != F.col("page_id")), F.col("first"))
    records = marked.join(shared, "payload_digest", "left").withColumn("refers_to", refers).drop("first")
    return stored(records.mapInArrow(_written(folder), "file string, records long"), "packages")


@dataclass
class Member:
    """A stored file inside a package: where its bytes begin and how many there are."""

    begin: int
    size: int


def package_members(source) -> dict[str, Member]:
    """Stored members by name, from the central directory at the end of a package (ZIP or ZIP64)."""
    source.seek(0, 2)
    size = source.tell()
    tail_at = max(0, size - 65_557 - 20)
    source.seek(tail_at)
    tail = source.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no end of central directory: not a ZIP package")
    count, length, begin = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        source.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        count, length, begin = struct.unpack_from("<QQQ", source.read(56), 32)
    source.seek(begin)
    directory, at, found = source.read(length), 0, {}
    for _ in range(count):
        if directory[at:at + 4] != b"PK\x01\x02":
            raise ValueError("broken central directory")
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode("utf-8")
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            tag, n = struct.unpack_from("<HH", extra)
            if tag == 1:  # ZIP64: only the numbers that did not fit, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + n:]
        if method == 0:
            source.seek(header + 26)
            names = sum(struct.unpack("<HH", source.read(4)))
            found[name] = Member(header + 30 + names, full)
        at += 46 + name_size + extra_size + comment_size
    return found


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "surrogatepass").split("\r\n")[1:]
    return {k.lower(): v for k, v in (line.split(": ", 1) for line in lines if ": " in line)}


def read_record(data: bytes) -> dict:
    """The facts of one compressed record: ids, type and payload.

    Size and digest of a response are measured on its payload; a revisit has none, so its headers give them.
    """
    head, block = gzip.decompress(data).split(b"\r\n\r\n", 1)
    head = _headers(head)
    http, payload = block[:int(head["content-length"])].split(b"\r\n\r\n", 1)

    def page(text: str | None) -> int | None:
        name = text and text.rpartition(":")[2].rstrip(">")
        return int(name) if name and name != "None" else None

    if head["warc-type"] == "response":
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    else:
        size = int(_headers(http)["content-length"])
        digest = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()
    return {"page_id": page(head["warc-record-id"]), "url": head["warc-target-uri"], "record_type": head["warc-type"],
            "payload_bytes": size, "payload": payload, "payload_digest": digest, "refers_to": page(head.get("warc-refers-to"))}


def _read(folder: str):
    columns = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(),
               "refers_to": pa.int64(), "url": pa.string(), "payload": pa.binary()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_file(f"{root}/{name}") as source:
                    members = package_members(source)
                    source.seek(members[INDEX].begin)
                    lines = source.read(members[INDEX].size).decode().splitlines()
                    for low in range(0, len(lines), _ROWS):
                        rows = []
                        for line in lines[low:low + _ROWS]:
                            place = json.loads(line.partition(" ")[2])
                            source.seek(members[RECORDS].begin + place["offset"])
                            rows.append(read_record(source.read(place["length"])))
                        yield pa.record_batch([pa.array([r[k] for r in rows], t) for k, t in columns.items()], names=list(columns))
    return run


def read_archives(packages: DataFrame, folder: str) -> DataFrame:
    """Every record of the packages named in column ``file``, read by its range.

    ``payload`` is empty for revisits; their size and digest are those of the full payload.
    """
    # An explicit count: Spark would take the short list of names for little work and give it to one task.
    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return packages.select("file").repartition(tasks, "file").mapInArrow(
        _read(folder), "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
                       "url string, payload binary")
