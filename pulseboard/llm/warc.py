"""WARC archives: write pages as gzip members, read them back as a stream.

``write_archives`` stores one WARC record per page, each in a gzip member of
its own. A page whose payload equals that of another page is stored as a
``revisit`` that refers to the page holding the payload.

``read_archives`` reads archives sequentially: zlib inflates one member after
the other in small steps, ``Content-Length`` frames the record, and the SHA-1
digest of every stored payload is compared with the one in its header. Only one
record is in memory at a time.

Defined results: a null ``html`` is an empty payload; a null ``url`` leaves the
target URI out; a null ``page_id`` comes back as null and is never referred to;
pages that repeat an id and its payload are all responses; other columns of the
input are ignored; an empty input makes an empty manifest and no records.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.files import locate, new_file

MANIFEST_SCHEMA = "path string, records long, bytes long"
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, "
                 "payload_bytes long, payload_digest string, html string")
CHUNK = 1 << 18


def mark_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Add ``payload_bytes``, ``payload_digest`` and ``refers_to`` to the pages.

    Among pages with equal payloads of at least ``min_bytes``, the largest
    ``page_id`` keeps the payload; ``refers_to`` of the others names it. Equal
    payloads are counted by digest with map-side aggregation, and only digests
    that occur more than once are joined back.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        payload.alias("html"), F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.sha1(payload.cast("binary")).alias("payload_digest"))
    shared = (pages.where((F.col("payload_bytes") >= min_bytes) & F.col("page_id").isNotNull())
              .groupBy("payload_digest").agg(F.max("page_id").alias("keeper"),
                                             F.min("page_id").alias("least"))
              .where("keeper > least").select("payload_digest", "keeper"))
    joined = pages.join(shared, "payload_digest", "left")
    refers = F.when((F.col("payload_bytes") >= min_bytes)
                    & (F.col("page_id") < F.col("keeper")), F.col("keeper"))
    return joined.select("page_id", "url", "html", "payload_bytes", "payload_digest",
                         refers.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, captured_at: str,
                   max_file_bytes: int = 1 << 28, level: int = 6) -> DataFrame:
    """Write marked pages as ``.warc.gz`` files; return the manifest of finished files.

    The manifest is lazy: save it before reading, so that the files are written once.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, records, size = None, None, 0, 0

        def done() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pylist([{"path": path, "records": records, "bytes": size}])

        for batch in batches:
            columns = [batch.column(i) for i in range(6)]
            for i in range(batch.num_rows):
                if out is None:
                    path, out = new_file(folder, ".warc.gz")
                    records = size = 0
                member = zlib.compressobj(level, wbits=31)
                record = render_record(*(c[i].as_py() for c in columns), captured_at)
                data = member.compress(record) + member.flush()
                out.write(data)
                records, size = records + 1, size + len(data)
                if size >= max_file_bytes:
                    yield done()
                    out = None
        if out is not None:
            yield done()

    columns = ["page_id", "url", "html", "payload_bytes", "payload_digest", "refers_to"]
    return pages.select(*columns).mapInArrow(write, MANIFEST_SCHEMA)


def record_name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def render_record(page_id: int | None, url: str | None, html: str, payload_bytes: int,
                  digest: str, refers_to: int | None, captured_at: str) -> bytes:
    """One WARC/1.1 record. A revisit keeps the HTTP header but not the payload."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"
            f"Content-Length: {payload_bytes}\r\n\r\n").encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {record_name(page_id)}", f"WARC-Date: {captured_at}"]
    if url is not None:
        clean = re.sub(r"[%\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
        head.append(f"WARC-Target-URI: {clean}")
    block = http
    if refers_to is None:
        block += html.encode()
    else:
        head += [f"WARC-Refers-To: {record_name(refers_to)}", "WARC-Profile: "
                 "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += [f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def inflate_members(stream) -> Iterator[bytes]:
    """The content of each gzip member in turn, inflated step by step."""
    raw = stream.read(CHUNK)
    while raw:
        member, parts = zlib.decompressobj(wbits=31), []
        while not member.eof:
            if not raw:
                raise ValueError("the archive ends inside a gzip member")
            parts.append(member.decompress(raw))
            raw = member.unused_data if member.eof else stream.read(CHUNK)
        yield b"".join(parts)
        raw = raw or stream.read(CHUNK)


def header_fields(block: bytes) -> dict[str, str]:
    lines = block.decode().split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}


def page_of(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def parse_record(record: bytes, with_html: bool) -> dict:
    """Frame a record by its lengths and verify the digest of a stored payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = header_fields(head)
    length = int(fields["content-length"])
    if not head.startswith(b"WARC/1.1\r\n") or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {fields.get('warc-record-id')} is not framed by its length")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(header_fields(http)["content-length"])
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    stored = fields["warc-type"] == "response"
    if stored and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"the payload of {fields['warc-record-id']} does not match its digest")
    url = fields.get("warc-target-uri")
    if url is not None:
        url = re.sub(r"%([0-9A-F]{2})", lambda m: chr(int(m[1], 16)), url)
    return {"page_id": page_of(fields["warc-record-id"]), "url": url,
            "record_type": fields["warc-type"], "refers_to": page_of(fields.get("warc-refers-to")),
            "payload_bytes": size, "payload_digest": digest,
            "html": payload.decode() if stored and with_html else None}


def read_archives(manifest: DataFrame, with_html: bool = True, batch_bytes: int = 1 << 23,
                  files_per_task: int = 1) -> DataFrame:
    """One row per record of the archives that the saved manifest names.

    The ``html`` of a revisit is null, as it lies in the record it refers to.
    """
    schema = ("page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest",
              "html")
    kinds = pa.schema(list(zip(schema, [pa.int64(), pa.string(), pa.string(), pa.int64(),
                                        pa.int64(), pa.string(), pa.string()])))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                system, path = locate(uri)
                rows, size = [], 0
                with system.open_input_stream(path, compression=None) as stream:
                    for record in inflate_members(stream):
                        rows.append(parse_record(record, with_html))
                        size += len(record) if with_html else 200
                        if size >= batch_bytes:
                            yield pa.RecordBatch.from_pylist(rows, schema=kinds)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    tasks = max(1, -(-manifest.count() // files_per_task))
    return manifest.select("path").repartition(tasks).mapInArrow(read, RECORD_SCHEMA)
