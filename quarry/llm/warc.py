"""Write web pages to WARC archives and read archives back record by record.

Archives hold one gzip member per record. The reader is sequential: it inflates a
member piece by piece, takes the header, then exactly ``Content-Length`` bytes, and
checks the digests, so it never holds more than one record. A page whose payload an
earlier page already has is stored as a revisit record that names that page.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import new_run_dir, write_table

CHUNK = 1 << 16
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("archive string, record_id string, url string, record_type string, refers_to string, "
                 "payload_bytes bigint, payload_digest string, payload binary")


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def storage(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and path of a folder or file that all workers share."""
    if path.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(path)


def record(page: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One gzip member: a response with its payload, or a revisit without it."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
            ).encode()
    block = http if refers_to else http + payload
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<urn:page:{quote(page)}>",
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
              "WARC-Block-Digest": f"sha1:{digest(block)}", "WARC-Payload-Digest": f"sha1:{digest(payload)}"}
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    if refers_to:
        fields |= {"WARC-Refers-To": f"<urn:page:{quote(refers_to)}>", "WARC-Profile": IDENTICAL}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an open archive, in order.

    Raises ValueError where a member is cut off, the framing is wrong or a digest differs.
    """
    raw = b""
    while raw or (raw := stream.read(CHUNK)):
        inflater, data, headers, need = zlib.decompressobj(31), bytearray(), None, None
        while not inflater.eof:
            if not raw and not (raw := stream.read(CHUNK)):
                raise ValueError("the archive ends inside a record")
            data += inflater.decompress(raw, CHUNK)
            raw = inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            if headers is None and (end := data.find(b"\r\n\r\n")) >= 0:
                version, *lines = data[:end].decode().split("\r\n")
                if not version.startswith("WARC/"):
                    raise ValueError(f"not a WARC record: {version[:40]}")
                headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
                need = int(headers["content-length"])
                del data[: end + 4]
            if need is not None and len(data) > need + 4:
                raise ValueError("a record is longer than its Content-Length")
        if need is None or data[need:] != b"\r\n\r\n":
            raise ValueError("a record does not end where its Content-Length says")
        block = bytes(data[:need])
        if headers.get("warc-block-digest", digest_field := f"sha1:{digest(block)}") != digest_field:
            raise ValueError(f"block digest differs in {headers.get('warc-record-id')}")
        yield headers, block


def parsed(headers: dict[str, str], block: bytes) -> dict:
    """Payload, its size and digest, and the ids of one page record."""
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = headers["warc-type"] == "revisit"
    sizes = [int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    if not revisit and (sizes != [len(payload)] or headers["warc-payload-digest"] != f"sha1:{digest(payload)}"):
        raise ValueError(f"payload differs in {headers['warc-record-id']}")
    name = "<urn:page:"
    return {"record_id": headers["warc-record-id"][len(name): -1], "url": headers.get("warc-target-uri"),
            "record_type": headers["warc-type"], "refers_to": headers.get("warc-refers-to", name + ">")[len(name): -1] or None,
            "payload_bytes": sizes[0], "payload_digest": headers["warc-payload-digest"].removeprefix("sha1:"),
            "payload": None if revisit else payload}


def write_archives(pages: DataFrame, folder: str, revisit_from_bytes: int = 0, archive_bytes: int = 1 << 30,
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write each page as a record below ``folder``; returns the manifest (``archive``, ``records``).

    A NULL html is an empty payload. Among pages of one payload of at least
    ``revisit_from_bytes`` bytes, those with the smallest id are responses and the rest
    revisits. A page without an id is a revisit where another page with its payload has
    one. Archives are named after the task attempt, and only those of finished attempts
    are in the manifest, so a lost executor leaves no half-written archive in use.
    """
    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                          F.encode(F.coalesce(F.col(html_col).cast("string"), F.lit("")), "UTF-8").alias("payload"))
    source = source.withColumn("sha", F.sha1("payload"))
    originals = source.groupBy("sha").agg(F.min("id").alias("original"))
    revisit = (F.octet_length("payload") >= revisit_from_bytes) & ~F.col("id").eqNullSafe(F.col("original"))
    rows = source.join(originals, "sha").select(
        F.col("id").cast("string").alias("id"), "url", "payload",
        F.when(revisit, F.col("original").cast("string")).alias("refers_to"))

    def run(batches):
        task = TaskContext.get()
        files, base = storage(folder)
        name = f"pages-{task.partitionId():06d}-{task.taskAttemptId()}"
        out, path, count, number = None, None, 0, 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    path = f"{base}/{name}-{number:04d}.warc.gz"
                    out, count, number = files.open_output_stream(path, compression=None), 0, number + 1
                out.write(record(row["id"] or "", row["url"], row["payload"], row["refers_to"]))
                count += 1
                if out.tell() >= archive_bytes:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"archive": [path.rpartition("/")[2]], "records": [count]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [path.rpartition("/")[2]], "records": [count]})

    files, base = storage(folder)
    files.create_dir(base, recursive=True)
    return write_table(rows.mapInArrow(run, "archive string, records bigint"), f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives that the manifest of ``folder`` names; one task reads an archive at a time."""
    manifest = spark.read.parquet(f"{folder}/manifest")

    def run(batches):
        files, base = storage(folder)
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                rows, held = [], 0
                with files.open_input_stream(f"{base}/{archive}", compression=None) as stream:
                    for headers, block in read_records(stream):
                        row = {"archive": archive} | parsed(headers, block)
                        if not with_payload:
                            row["payload"] = None
                        rows.append(row)
                        held += len(row["payload"] or b"") + 300
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([(n, {"bigint": pa.int64(), "binary": pa.binary()}.get(t, pa.string()))
                        for n, t in (c.split() for c in RECORD_SCHEMA.split(", "))])
    return manifest.repartition(max(1, manifest.count())).mapInArrow(run, RECORD_SCHEMA)


def archive_round_trip(spark: SparkSession, pages: DataFrame, revisit_from_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to fresh archives in the shared folder and return the records read back, without payloads."""
    folder = f"{new_run_dir(spark, 'warc')}/archives"
    write_archives(pages, folder, revisit_from_bytes)
    return read_archives(spark, folder, with_payload=False)
