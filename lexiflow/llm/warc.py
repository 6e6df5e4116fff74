"""Write web pages to WARC archives and read archives as a table of chunks.

Each task streams its pages into one gzip-compressed archive, one gzip member
per record, so that any WARC tool can read it.  A page whose payload equals
that of another page becomes a ``revisit`` record without the payload.

Archives are read as rows of (record, chunk number, chunk): a payload of any
length passes through in pieces of CHUNK_BYTES, and no task holds a whole
record.  Every chunk carries the SHA-1 of the payload up to its end; the digest
in the last chunk is the payload's own.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.session import materialize, new_run_dir

CHUNK_BYTES = 1 << 20
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = pa.schema([
    ("archive", pa.string()), ("record_no", pa.int64()), ("page_id", pa.int64()), ("record_type", pa.string()),
    ("refers_to", pa.int64()), ("url", pa.string()), ("declared_digest", pa.string()), ("chunk_no", pa.int64()),
    ("chunk", pa.binary()), ("running_digest", pa.string())])


# Spark's names of file systems and the names by which tasks open them.
SCHEMES = {"file": "file", "hdfs": "hdfs", "viewfs": "viewfs", "s3": "s3", "s3a": "s3", "gs": "gs", "abfs": "abfs", "abfss": "abfss"}


def cluster_path(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme; without one it lies in the cluster's default file system, as for Spark's readers."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not re.match(r"\w+:", path):
        store = where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        path = where.makeQualified(store.getUri(), store.getWorkingDirectory()).toString()
    scheme, rest = path.split(":", 1)
    if scheme not in SCHEMES:
        raise ValueError(f"cannot keep archives in {path}: use one of {', '.join(SCHEMES)}")
    return f"file:///{rest.lstrip('/')}" if scheme == "file" else path


def _open(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, rest = path.split(":", 1)
    return pyarrow.fs.FileSystem.from_uri(f"{SCHEMES[scheme]}:{rest}")


def _digest(sha1) -> str:
    return base64.b32encode(sha1.digest()).decode()


def _headers(page_id, url, refers_to, digest: str, date: str, length: int, payload: int) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload}\r\n\r\n"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + length}
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        fields |= {"WARC-Profile": IDENTICAL, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + f"\r\n{http}").encode()


def _write(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open(folder)
        store.create_dir(base, recursive=True)
        # A repeated task writes another file; only files named by tasks that ended well are read.
        name, records = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in batches:
                columns = [batch.column(c) for c in ("page_id", "url", "refers_to", "html")]
                for page_id, url, refers_to, html in zip(*columns):
                    payload = memoryview(html.as_buffer() or b"") if html.is_valid else memoryview(b"")
                    digest = _digest(hashlib.sha1(payload))
                    refers_to = refers_to.as_py()
                    body = payload if refers_to is None else payload[:0]
                    member = zlib.compressobj(3, wbits=31)
                    out.write(member.compress(_headers(
                        page_id.as_py(), url.as_py(), refers_to, digest, date, len(body), len(payload))))
                    for i in range(0, len(body), CHUNK_BYTES):
                        out.write(member.compress(body[i:i + CHUNK_BYTES]))
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
                    records += 1
        yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [records]})
    return write


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html); returns (archive, records).

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes the
    one with the largest page_id is written in full; the others revisit it.  A
    null html is an empty payload.  ``folder`` must be one that all executors reach.  Pages without a page_id can revisit others
    but are never referred to.
    """
    folder = cluster_path(pages.sparkSession, folder)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digests = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes"))
    digests = materialize(digests.where(F.col("bytes") >= least_revisit_bytes), "payload-digests")
    latest = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = (digests.join(latest, "digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
                .select(F.col("page_id").alias("id"), "refers_to").distinct())
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.join(revisits, F.col("page_id").eqNullSafe(F.col("id")), "left").select(
        "page_id", "url", "refers_to", payload.alias("html"))
    return materialize(rows.mapInArrow(_write(folder, date), "archive string, records long"), "archives")


def _records(archive: str) -> Iterator[dict]:
    """The chunks of an archive in order, as rows of CHUNKS."""
    store, path = _open(archive)
    number = re.compile(r"<urn:page:(-?\d+)>")
    with store.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
        record_no = 0
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                continue  # the blank lines between records
            fields = {}
            while (line := stream.readline().decode().rstrip("\r\n")):
                name, _, value = line.partition(":")
                fields[name.lower()] = value.strip()
            left = int(fields["content-length"])
            if fields.get("content-type", "").startswith("application/http"):
                while left > 0:
                    line = stream.readline()
                    left -= len(line)
                    if line in (b"\r\n", b"\n"):
                        break
            page = number.match(fields.get("warc-record-id", ""))
            refers = number.match(fields.get("warc-refers-to", ""))
            row = {"archive": archive, "record_no": record_no, "page_id": page and int(page[1]),
                   "record_type": fields.get("warc-type"), "refers_to": refers and int(refers[1]),
                   "url": fields.get("warc-target-uri"),
                   "declared_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None}
            sha1, chunk_no = hashlib.sha1(), 0
            while left > 0 or chunk_no == 0:  # an empty payload is one empty chunk
                chunk = stream.read(min(left, CHUNK_BYTES))
                if left and not chunk:
                    raise ValueError(f"{archive} ends within record {record_no}")
                left -= len(chunk)
                sha1.update(chunk)
                yield row | {"chunk_no": chunk_no, "chunk": chunk, "running_digest": _digest(sha1)}
                chunk_no += 1
            record_no += 1


def read_chunks(archives: DataFrame) -> DataFrame:
    """The payloads of WARC archives (column ``archive``: paths) as a table of chunks.

    Fields a record lacks are null.  An archive that breaks off within a record
    is an error, not a shorter result.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                rows, size = [], 0
                for row in _records(archive):
                    rows.append(row)
                    size += len(row["chunk"]) + 300
                    if size > 4 * CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, CHUNKS)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, CHUNKS)

    root = cluster_path(archives.sparkSession, "/").rstrip("/")
    path = F.when(F.col("archive").rlike(r"^\w+:"), F.col("archive")).otherwise(F.concat(F.lit(root), F.col("archive")))
    spread = archives.select(path.alias("archive")).repartition(max(1, archives.count()))
    return spread.mapInArrow(read, "archive string, record_no long, page_id long, record_type string, refers_to long, "
                                   "url string, declared_digest string, chunk_no long, chunk binary, running_digest string")


def read_records(archives: DataFrame) -> DataFrame:
    """One row per record: page_id, payload_bytes, payload_digest, record_type, refers_to.

    A revisit has the size and digest of the payload it refers to.
    """
    chunks = read_chunks(archives).withColumn("bytes", F.octet_length("chunk").cast("long")).drop("chunk")
    records = materialize(chunks.groupBy("archive", "record_no").agg(
        F.first("page_id").alias("page_id"), F.sum("bytes").alias("payload_bytes"),
        F.max_by("running_digest", "chunk_no").alias("payload_digest"), F.first("record_type").alias("record_type"),
        F.first("refers_to").alias("refers_to")), "records")
    named = records.where(F.col("record_type") == "revisit").select("refers_to").distinct()
    full = (records.where(F.col("record_type") == "response").withColumnRenamed("refers_to", "none")
            .join(named, F.col("page_id") == F.col("refers_to"), "left_semi").groupBy(F.col("page_id").alias("refers_to"))
            .agg(F.first("payload_bytes").alias("full_bytes"), F.first("payload_digest").alias("full_digest")))
    return records.join(full, "refers_to", "left").select(
        "page_id", F.coalesce("full_bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("full_digest", "payload_digest").alias("payload_digest"), "record_type", "refers_to")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder and describe what is read back."""
    pages = spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet")
    return read_records(write_archives(pages, new_run_dir(spark, "warc")))
