"""WARC archives, written and read as a stream of payload chunks.

A payload of any size travels as rows (record, chunk number, bytes), so no
task holds more than a chunk of it, and digests are carried from chunk to
chunk.  Payloads that were stored before become revisit records.  Every record
is a gzip member of its own, so a reader can start at any of them.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.common import read_table
from ratecraft.session import run_dir, written

CHUNK_BYTES = 1 << 20
GZIP_LEVEL = 3
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
CHUNKS = (
    "page_id long, url string, record_type string, refers_to long, chunk int, data binary, "
    "bytes_so_far long, digest_so_far string, last boolean"
)


def base32(digest) -> str:
    return base64.b32encode(digest.digest()).decode()


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def described_pages(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) as (page_id, url, payload, size, digest); a null html is empty."""

    @F.arrow_udf("string")
    def payload_digest(payloads: pa.Array) -> pa.Array:
        found = []
        for payload in payloads:
            digest, view = hashlib.sha1(), memoryview(payload.as_buffer())
            for start in range(0, len(view), CHUNK_BYTES):
                digest.update(view[start : start + CHUNK_BYTES])
            found.append(base32(digest))
        return pa.array(found, pa.string())

    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    rows = pages.select("page_id", "url", payload)
    return rows.select("*", F.octet_length("payload").cast("long").alias("size"), payload_digest("payload").alias("digest"))


def with_revisits(described: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Adds ``record_type`` and ``refers_to``.

    Of equal payloads of ``least_bytes`` or more, the smallest page_id is the
    response and the others revisit it; shorter ones are all responses.  Rows
    that repeat that page_id are responses too.  Payloads that make up over a
    thousandth of all rows, so fewer than a thousand of them, are looked up in
    a broadcast table, and their rows are spread over all tasks.
    """
    copies = described.groupBy(F.col("size").alias("__size"), F.col("digest").alias("__digest"))
    copies = written(copies.agg(F.min("page_id").alias("first"), F.count("*").alias("rows")), "payload-copies")
    total = copies.agg(F.sum("rows")).first()[0] or 0
    frequent = copies.filter(F.col("rows") * 1000 > total).select(
        F.col("__size").alias("__frequent_size"), F.col("__digest").alias("__frequent"), F.col("first").alias("__frequent_first")
    )
    same = (F.col("size") == F.col("__frequent_size")) & (F.col("digest") == F.col("__frequent"))
    rows = described.join(F.broadcast(frequent), same, "left")
    spread = F.concat_ws(":", "digest", F.xxhash64("page_id", "url").cast("string"))  # equals no digest
    rows = rows.withColumn("__key", F.when(F.col("__frequent").isNull(), F.col("digest")).otherwise(spread))
    rows = rows.join(copies, (F.col("size") == F.col("__size")) & (F.col("__key") == F.col("__digest")), "left")
    rows = rows.withColumn("first", F.coalesce("__frequent_first", "first"))
    revisit = (F.col("size") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("first"))
    revisit = F.coalesce(revisit & F.col("first").isNotNull(), F.lit(False))
    return rows.select(
        *described.columns,
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("first")).alias("refers_to"),
    )


def payload_chunks(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per chunk, a record's chunks in order; revisits and empty payloads have one empty chunk."""
    stored = F.when(F.col("record_type") == "response", F.col("size")).otherwise(0)
    chunks = F.greatest(F.ceil(stored / chunk_bytes), F.lit(1)).cast("int")
    rows = records.withColumn("chunks", chunks).withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    data = F.when(stored > 0, F.substring("payload", F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes)))
    return rows.select(
        "page_id", "url", "size", "digest", "record_type", "refers_to", "chunk", "chunks", F.coalesce(data, F.lit(b"")).alias("data")
    )


def _record_head(row: dict) -> bytes:
    http = HTTP_HEAD.format(size=row["size"]).encode()
    stored = row["size"] if row["record_type"] == "response" else 0
    fields = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": "".join((row["url"] or "").split()),
        "WARC-Page-ID": "" if row["page_id"] is None else row["page_id"],
        "WARC-Payload-Digest": f"sha1:{row['digest']}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http) + stored,
    }
    if row["record_type"] == "revisit":
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To-Page-ID"] = row["refers_to"]
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + http


def write_warc(chunks: DataFrame, path: str) -> None:
    """Writes an archive per task under ``path``, and ``path/manifest``, the table of finished archives.

    A task that is run again writes a new file; only the manifest says which
    files count.  ``path`` is a folder or URI that all executors reach.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _open(path)
        store.create_dir(f"{folder}/archives", recursive=True)
        name, records, out = f"archives/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for row in batch.to_pylist():
                out = out or store.open_output_stream(f"{folder}/{name}", compression=None)
                if row["chunk"] == 0:
                    record = gzip.GzipFile(fileobj=out, mode="wb", compresslevel=GZIP_LEVEL, mtime=0)
                    record.write(_record_head(row))
                    records += 1
                record.write(row["data"])
                if row["chunk"] == row["chunks"] - 1:
                    record.write(b"\r\n\r\n")
                    record.close()
        if out:
            out.close()
            yield pa.record_batch({"archive": [name], "records": [records]})

    chunks.mapInArrow(write, "archive string, records long").write.parquet(f"{path}/manifest")


def _fields(source) -> dict[str, str]:
    fields = {}
    while line := source.readline().strip():
        name, _, value = line.decode().partition(":")
        fields[name] = value.strip()
    return fields


def archive_chunks(source, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """Chunk rows of one open archive; the last chunk of a record has the whole payload's size and digest."""
    number = lambda text: int(text) if text else None
    while source.readline():
        head = _fields(source)
        source.readline()
        left = size = int(_fields(source)["Content-Length"])
        row = {
            "page_id": number(head["WARC-Page-ID"]),
            "url": head["WARC-Target-URI"],
            "record_type": head["WARC-Type"],
            "refers_to": number(head.get("WARC-Refers-To-Page-ID")),
        }
        if row["record_type"] == "revisit":
            stored = head["WARC-Payload-Digest"].removeprefix("sha1:")
            yield row | {"chunk": 0, "data": b"", "bytes_so_far": size, "digest_so_far": stored, "last": True}
        else:
            digest, chunk = hashlib.sha1(), 0
            while left or not chunk:
                data = source.read(min(left, chunk_bytes))
                if left and not data:
                    raise EOFError("the archive ends inside a record")
                digest.update(data)
                left -= len(data)
                yield row | {"chunk": chunk, "data": data, "bytes_so_far": size - left, "digest_so_far": base32(digest), "last": not left}
                chunk += 1
        source.readline(), source.readline()


def read_warc(spark: SparkSession, path: str, rows_at_once: int = 64) -> DataFrame:
    """Payload chunks of all archives that ``write_warc`` finished under ``path``, a task per archive."""
    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("chunk", pa.int32()),
         ("data", pa.binary()), ("bytes_so_far", pa.int64()), ("digest_so_far", pa.string()), ("last", pa.bool_())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _open(path)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                held: list[dict] = []
                packed = store.open_input_stream(f"{folder}/{name}", compression=None)
                with packed, io.BufferedReader(gzip.GzipFile(fileobj=packed), CHUNK_BYTES) as source:
                    for row in archive_chunks(source):
                        held.append(row)
                        if len(held) == rows_at_once:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held = []
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema)

    archives = spark.read.parquet(f"{path}/manifest").select("archive")
    return archives.repartition(max(1, archives.count()), "archive").mapInArrow(read, CHUNKS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives every page, reads the archives back, and reports each record."""
    path = run_dir(spark, "warc")
    records = with_revisits(described_pages(read_table(spark, data_dir, "pages")))
    write_warc(payload_chunks(records), path)
    return read_warc(spark, path).filter("last").select(
        "page_id",
        F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
