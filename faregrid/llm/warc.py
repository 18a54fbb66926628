"""WARC archives of web pages: a deterministic sharded writer and a reader.

Pages are put in order of page_id and cut into shards of about equal bytes; a
task writes whole shards and starts a new file once one has reached its
compressed size.  Headers, digests and record ids follow from the pages alone, so
the same pages give the same files.  A payload that an earlier page already has
is written as a revisit of that page.

A file is written under a temporary name and then renamed, so a task that runs
again replaces it with the same bytes.  The manifest is written last and lists
the files that belong to the archive; readers open no others.
"""

from __future__ import annotations

import gzip
import hashlib
import math
import re
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faregrid.llm.common import map_batches, stored
from faregrid.sources import storage

#: Payloads from this size on are written once.
REVISIT_BYTES = 100
#: Payload bytes of a shard, and compressed bytes after which a file ends.
SHARD_BYTES = 64 << 20
FILE_BYTES = 8 << 20
#: Beyond this number of shards, a task writes several.
MOST_TASKS = 20_000

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, shard int, records long, bytes long, sha256 string"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def record(page: dict, date: str) -> bytes:
    """A page as one WARC record, compressed on its own."""
    payload = page["payload"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name = lambda key: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{key} {page["digest"]}')}>"
    revisit = page["refers_to"] is not None
    block = http if revisit else http + payload
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"] or "about:blank")
    head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": name(page["page_id"]), "WARC-Date": date, "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha256:{page['digest']}", "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}"}
    if page["page_id"] is not None:
        head["Page-ID"] = page["page_id"]
    if revisit:
        head |= {"WARC-Profile": PROFILE, "WARC-Refers-To": name(page["refers_to"]), "Refers-To-Page-ID": page["refers_to"]}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    packer = zlib.compressobj(wbits=31)
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


class _File:
    """One archive file in the making."""

    def __init__(self, folder: str, shard: int, number: int):
        self.fs, self.folder = pafs.FileSystem.from_uri(folder)
        self.shard, self.name = shard, f"part-{shard:06d}-{number:04d}.warc.gz"
        self.temporary = f"{self.folder}/_writing-{self.name}-{uuid.uuid4().hex}"
        self.out, self.digest, self.records, self.bytes = self.fs.open_output_stream(self.temporary, compression=None), hashlib.sha256(), 0, 0

    def add(self, data: bytes) -> None:
        self.out.write(data)
        self.digest.update(data)
        self.records += 1
        self.bytes += len(data)

    def commit(self) -> pa.RecordBatch:
        self.out.close()
        self.fs.move(self.temporary, f"{self.folder}/{self.name}")
        row = {"file": self.name, "shard": self.shard, "records": self.records, "bytes": self.bytes, "sha256": self.digest.hexdigest()}
        return pa.RecordBatch.from_pylist([row], pa.schema([("file", pa.string()), ("shard", pa.int32()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())]))


def _write(folder: str, file_bytes: int, date: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, number, revisit = None, 0, {}
        for batch in batches:
            for row in range(batch.num_rows):
                page = batch.slice(row, 1).to_pylist()[0]
                if page["payload"] is None:
                    revisit = page
                    continue
                if (page["page_id"], page["digest"]) == (revisit.get("page_id"), revisit.get("digest")):
                    page["refers_to"] = revisit["refers_to"]
                if file and (file.shard != page["shard"] or file.bytes >= file_bytes):
                    number = number + 1 if file.shard == page["shard"] else 0
                    yield file.commit()
                    file = None
                file = file or _File(folder, page["shard"], number)
                file.add(record(page, date))
        if file:
            yield file.commit()

    return run


def _headers(source) -> dict[str, str]:
    lines = iter(lambda: source.readline().rstrip(b"\r\n"), b"")
    return dict(line.decode().split(": ", 1) for line in lines if b": " in line)


def _read(folder: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = pafs.FileSystem.from_uri(folder)
        names = [x.split() for x in RECORDS.split(", ")]
        kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
        schema = pa.schema([(name, kinds[kind]) for name, kind in names])
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, held = [], 0
                with store.open_input_stream(f"{base}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as source:
                    while source.readline():
                        head = _headers(source)
                        http = _headers(source)
                        digest = head["WARC-Payload-Digest"].removeprefix("sha256:")
                        size, payload = int(http["Content-Length"]), None
                        if head["WARC-Type"] == "response":
                            payload = source.read(size)
                            if hashlib.sha256(payload).hexdigest() != digest:
                                raise ValueError(f"{name}: the payload of {head['WARC-Record-ID']} doesn't match its digest")
                        source.read(4)
                        number = lambda key: int(head[key]) if key in head else None
                        rows.append(dict(zip(schema.names, (number("Page-ID"), head["WARC-Target-URI"], size, digest, head["WARC-Type"], number("Refers-To-Page-ID"), payload))))
                        held += len(payload or b"")
                        if held > 8 << 20 or len(rows) >= 5000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def _with_shard(pages: DataFrame, sizes: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """``pages`` with their shard, and the number of shards.

    A shard is a range of page_id that holds about ``shard_bytes``, however ids are
    spread.  An id with more than that, such as a missing one, has shards of its own
    by digest.  Both depend on the pages alone, so a second run cuts the same shards.
    """
    ids = sizes.groupBy("page_id").agg(F.sum(F.col("payload_bytes") + 500).alias("size"))
    ids = stored(ids.repartitionByRange("page_id").withColumn("part", F.spark_partition_id()), "page-sizes")
    parts = ids.groupBy("part").agg(F.sum("size").alias("held"))
    before = parts.select("part", (F.sum("held").over(Window.orderBy("part")) - F.col("held")).alias("before"))
    end = F.col("before") + F.sum("size").over(Window.partitionBy("part").orderBy("page_id"))
    ends = ids.join(F.broadcast(before), "part").withColumn("shard", F.floor((end - F.col("size")) / shard_bytes))
    starts = {float(r.start) for r in ends.where("page_id is not null").groupBy("shard").agg(F.min("page_id").alias("start")).collect()}
    pages = Bucketizer(splits=[-math.inf, *sorted(starts or {0.0}), math.inf], inputCol="page_id", outputCol="range", handleInvalid="keep").transform(pages)
    # No more ids than shards can be this large.
    large = [(r.page_id, -(-r.size // shard_bytes)) for r in ids.where(F.col("size") > shard_bytes).orderBy("page_id").collect()]
    count, rows = len(starts) + 3, []
    for page_id, own in large:
        rows.append((page_id, count, own))
        count += own
    large = F.broadcast(pages.sparkSession.createDataFrame(rows, "large_id long, first int, own int"))
    apart = F.col("first") + F.pmod(F.xxhash64("digest"), "own").cast("int")
    placed = pages.join(large, F.col("page_id").eqNullSafe(F.col("large_id")), "left")
    return placed.withColumn("shard", F.coalesce(apart, F.col("range").cast("int"), F.lit(0))).drop("range", "large_id", "first", "own"), count


def write_archive(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files to a new folder that all executors reach; returns the manifest.

    Of pages with equal payloads of at least ``REVISIT_BYTES`` bytes, the one with
    the smallest page_id is a response and the others revisit it; rows that repeat
    that page_id are responses too.  Null html is an empty payload; a null url is
    written as about:blank.  Pages without page_id come first, or in
    shards of their own if they are many.  Other columns are ignored; an empty table gives an empty archive.
    """
    pages = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    pages = pages.withColumns({"digest": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload").cast("long")})
    sizes = stored(pages.select("page_id", "digest", "payload_bytes"), "page-digests")
    first = sizes.where(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = sizes.join(first, "digest").where("page_id is null or page_id > refers_to").select("page_id", "digest", "refers_to").distinct()
    # Payloads are shuffled once: what a page revisits comes to its shard as a row of its own, ahead of it.
    both = pages.withColumn("refers_to", F.lit(None).cast("long")).unionByName(revisits, allowMissingColumns=True)
    placed, shards = _with_shard(both, sizes, shard_bytes)
    ordered = placed.repartitionById(min(shards, MOST_TASKS), "shard").sortWithinPartitions("shard", "page_id", "digest", F.col("refers_to").asc_nulls_last(), "url")
    pafs.FileSystem.from_uri(folder)[0].create_dir(pafs.FileSystem.from_uri(folder)[1])
    map_batches(ordered, _write(folder, file_bytes, date), MANIFEST).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive; payload is null for revisits, whose size and digest are those of the full payload."""
    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").select("file")
    return map_batches(files.repartition(spark.sparkContext.defaultParallelism * 4, "file"), _read(folder), RECORDS)


def warc_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and read the records back."""
    target = storage.run_root(spark, "warc")
    write_archive(spark.read.parquet(f"{folder}/pages.parquet"), target)
    return read_archive(spark, target).drop("payload", "url")
