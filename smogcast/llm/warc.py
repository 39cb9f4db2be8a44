"""Writing and reading web archives (WARC files).

Every record is a gzip member of its own. Of the records with equal payloads of a certain length, one is
a full response and the others are revisits that refer to it and hold headers only. The reader goes
through a file from start to end: it inflates a little at a time, frames each record by its content
length and checks the payload against its digest, so it holds one record, never a file.

Archives lie in a folder that all executors share (any URI that pyarrow's file systems open). A task
writes under a name of its own and reports it, so what a lost or repeated task leaves behind is not read.

A null html is an empty payload. Rows equal in page id and payload are all responses if theirs is the
largest id of the payload. A null page id is smaller than any other. Other columns take no part.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.llm.common import as_uri, read_table, stored
from smogcast.session import state_dir

REVISIT_BYTES = 1000
CHUNK = 1 << 18
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def _base32(digest: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()


def _hex(digest: str) -> str:
    return base64.b32decode(digest.removeprefix("sha1:")).hex()


def format_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, length: int) -> bytes:
    """One gzip member. With ``refers_to`` the block has the HTTP headers of the payload, not the payload."""
    revisit = refers_to is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode() + (b"" if revisit else payload)
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest}')}>",
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": _base32(digest),
        "WARC-Page-ID": page_id,
        "WARC-Refers-To-Page-ID": refers_to,
        "WARC-Profile": _PROFILE if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def _members(stream) -> Iterator[bytes]:
    """Each gzip member of the stream, inflated as its bytes come in."""
    inflate, parts, rest = zlib.decompressobj(31), [], b""
    while data := rest or stream.read(CHUNK):
        parts.append(inflate.decompress(data))
        rest = inflate.unused_data
        if inflate.eof:
            yield b"".join(parts)
            inflate, parts = zlib.decompressobj(31), []
    if parts:
        raise ValueError("the archive ends within a record")


def _headers(block: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = block.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    return dict(line.split(": ", 1) for line in lines[1:]), rest


def read_records(stream) -> Iterator[dict]:
    """The records of an archive in their order, with lengths and digests checked."""
    for member in _members(stream):
        head, rest = _headers(member)
        length = int(head["Content-Length"])
        block = rest[:length]
        if len(block) != length or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"{head['WARC-Record-ID']}: the block does not have its stated length")
        http, payload = _headers(block)
        digest = _hex(head["WARC-Payload-Digest"])
        size = int(http["Content-Length"])
        if head["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
            raise ValueError(f"{head['WARC-Record-ID']}: the payload does not match its digest")
        number = lambda name: int(head[name]) if name in head else None
        yield {"page_id": number("WARC-Page-ID"), "url": head.get("WARC-Target-URI"), "payload_bytes": size, "payload_digest": digest,
               "record_type": head["WARC-Type"], "refers_to": number("WARC-Refers-To-Page-ID"),
               "payload": payload if head["WARC-Type"] == "response" else None}


def _write_files(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    files, root = fs.FileSystem.from_uri(folder)
    path, out, n = f"{root}/pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz", None, 0
    for batch in batches:
        for page_id, url, html, digest, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "digest", "refers_to"))):
            out = out or files.open_output_stream(path, compression=None)
            payload = (html.as_py() or "").encode()
            out.write(format_record(page_id.as_py(), url.as_py(), payload, digest.as_py(), refers_to.as_py(), len(payload)))
            n += 1
    if out:
        out.close()
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Write ``page_id, url, html`` to archives in ``folder``; returns ``path, records`` of each file."""
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"),
                         F.sha1(html).alias("digest"), F.octet_length(html).alias("length"))
    kept = (
        pages.where(F.col("length") >= revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n"))
        .where("n > 1").select(F.col("digest").alias("same"), "kept")
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept")).alias("refers_to")
    records = pages.join(kept, pages["digest"] == kept["same"], "left").select("page_id", "url", "html", "digest", refers_to)
    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root)
    return stored(records.mapInArrow(partial(_write_files, folder=folder), "path string, records long"), "warc-files")


def _read_files(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    files, _ = fs.FileSystem.from_uri(folder)
    for batch in batches:
        for path in batch.column("path").to_pylist():
            rows, held = [], 0
            with files.open_input_stream(path, compression=None) as stream:
                for record in read_records(stream):
                    rows.append(record)
                    held += len(record["payload"] or b"") + 200
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The records of the archives named in ``path``, one file after another, many files at a time."""
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    n = max(1, archives.count())
    return archives.select("path").repartition(n).mapInArrow(partial(_read_files, folder=folder), schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then list what the archives hold."""
    folder = as_uri(state_dir(spark, "warc"))
    archives = write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(archives, folder).drop("payload", "url")
