"""Write pages as WARC archives with an index, and read records back by byte range.

Every task writes one archive of gzip members, a member for each record, under a name
of its own, and returns the index rows of what it wrote. The index lists only archives
of tasks that finished, so a repeated task leaves at most an unlisted file behind.
Readers take any part of the index: its rows are dealt out by archive and place, and
records close to each other are fetched with a single read.

Archives lie in any store that Arrow's file systems open; the folder is a URI or an
absolute path that all executors reach.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsync.sources.storage import write_version

#: Shorter payloads are always stored, never referred to.
LEAST_SHARED_BYTES = 100
#: Records at most so far apart are fetched together, up to so many bytes.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20
#: Part of an archive, compressed, whose records one task reads.
SPLIT_BYTES = 16 << 20

INDEX = "key string, url string, archive string, offset long, length long, digest string, record_type string, refers_to string"
RECORD = "key string, record_type string, refers_to string, payload binary"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(key: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record. A page without a url is named by its record id."""
    own = f"urn:record:{key or ''}"
    # A url may hold anything, but a header line only printable ASCII.
    target = quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else own
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = b"" if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{own}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha256:{digest}",
        *([] if refers_to is None else [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <urn:record:{refers_to}>"]),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[str | None, str, str | None, bytes | None]:
    """Key, type, key referred to and payload of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    key = fields["WARC-Record-ID"][len("<urn:record:") : -1] or None
    refers_to = fields["WARC-Refers-To"][len("<urn:record:") : -1] if "WARC-Refers-To" in fields else None
    block = rest[: int(fields["Content-Length"])]
    return key, fields["WARC-Type"], refers_to, None if refers_to is not None else block.partition(b"\r\n\r\n")[2]


def write_archives(df: DataFrame, folder: str, key_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write a record for every row and return the index, itself a table in ``folder``.

    Of rows with equal payloads of ``LEAST_SHARED_BYTES`` or more, the one with the
    smallest key holds the payload and the others refer to it. A null payload is empty.
    """
    spark = df.sparkSession
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = df.select(F.col(key_col).alias("key"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    shared = rows.filter((F.octet_length("payload") >= LEAST_SHARED_BYTES) & F.col("key").isNotNull())
    shared = shared.groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    # Written first, so that Spark knows its size when it plans the join with the payloads.
    shared = spark.read.parquet(write_version(shared, f"{folder}/shared_payloads"))
    rows = rows.join(shared, "digest", "left").withColumn("refers_to", F.when(F.col("first") != F.col("key"), F.col("first")))
    rows = rows.select(F.col("key").cast("string"), "url", "payload", "digest", F.col("refers_to").cast("string"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{top}/archives", recursive=True)
        name, offset, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            out = out or store.open_output_stream(f"{top}/archives/{name}", compression=None)
            found = []
            for key, url, payload, digest, refers_to in zip(*batch.columns, strict=True):
                key, url, digest, refers_to = key.as_py(), url.as_py(), digest.as_py(), refers_to.as_py()
                data = gzip.compress(record(key, url, payload.as_py(), digest, refers_to, date), 6, mtime=0)
                out.write(data)
                found.append((key, url, name, offset, len(data), digest, "response" if refers_to is None else "revisit", refers_to))
                offset += len(data)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), INDEX_TYPES, strict=True)], names=INDEX_NAMES)
        if out:
            out.close()

    return spark.read.parquet(write_version(rows.mapInArrow(write, INDEX), f"{folder}/index"))


INDEX_NAMES = [c.split()[0] for c in INDEX.split(", ")]
INDEX_TYPES = [pa.int64() if c.endswith("long") else pa.string() for c in INDEX.split(", ")]


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Key, type, key referred to and payload of the records that ``index`` lists."""
    places = index.select("archive", "offset", "length")
    split = F.floor(F.col("offset") / SPLIT_BYTES)
    # Index rows are small however much they stand for, so the bytes set the number of tasks.
    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // SPLIT_BYTES
    places = places.repartition(tasks, "archive", split).sortWithinPartitions("archive", "offset")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start, end, members in joined_reads(zip(*(c.to_pylist() for c in batch.columns), strict=True)):
                with store.open_input_file(f"{top}/archives/{name}") as f:
                    data = f.read_at(end - start, start)
                found = [parse(gzip.decompress(data[a - start : a - start + n])) for a, n in members]
                columns = zip(zip(*found, strict=True), (pa.string(), pa.string(), pa.string(), pa.binary()), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], names=["key", "record_type", "refers_to", "payload"])

    return places.mapInArrow(fetch, RECORD)


def joined_reads(places: Iterator[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Archive, start, end and members of each read for sorted (archive, offset, length)."""
    now: tuple | None = None
    for archive, offset, length in places:
        if now and now[0] == archive and offset - now[2] <= GAP_BYTES and offset + length - now[1] <= READ_BYTES:
            now = (archive, now[1], max(now[2], offset + length), [*now[3], (offset, length)])
        else:
            if now:
                yield now
            now = (archive, offset, offset + length, [(offset, length)])
    if now:
        yield now


def summarize(records: DataFrame, folder: str) -> DataFrame:
    """Size and digest of the full payload of each record; a revisit's are those of the
    record it refers to. They are written to ``folder`` first, so that archives are read once."""
    own = records.select("key", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("bytes"), F.sha2("payload", 256).alias("digest"))
    own = records.sparkSession.read.parquet(write_version(own, f"{folder}/summary"))
    responses = own.filter("refers_to is null")
    first = responses.select(F.col("key").alias("refers_to"), F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"))
    revisits = own.filter("refers_to is not null").select("key", "record_type", "refers_to").join(first.dropDuplicates(["refers_to"]), "refers_to", "left")
    columns = ["key", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return responses.toDF("key", "record_type", "refers_to", "payload_bytes", "payload_digest").select(columns).union(revisits.select(columns))
