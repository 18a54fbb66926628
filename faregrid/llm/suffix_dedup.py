"""Removal of byte passages that occur earlier in the corpus, by bucket refinement of suffixes.

A suffix array of the corpus would put equal passages side by side.  Only
suffixes that agree on their first ``length`` bytes matter here, so buckets of
suffixes are refined up to that depth and never sorted within:

1. Each suffix starts in the bucket of a ``GRAM``-byte sequence, the one with the
   least bucket identifier within its first ``length`` bytes.  Neighbouring
   suffixes share it, so a run of them is one row.  Buckets with a single run are
   done: no other suffix can agree with theirs.
2. The others are refined by the identifiers of all later offsets of the run.  A
   run that agrees with an earlier one as a whole repeats it.
3. Buckets in which different runs are left are refined suffix by suffix.  The
   identifier of a suffix at depth 2h comes from two identifiers at depth h, its
   own and that of the suffix h bytes later, which are reused from 1 up to
   ``length`` bytes.

Identifiers are hashes, equal for equal bytes on all machines.  A bucket's different
runs are refined together in one task; a bucket with more than ``TOGETHER`` of them
is dealt out to all tasks by the identifiers of its suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.llm.common import covered, documents, map_batches, mix, signed, sliding_min, stored, utf8, with_order_id

LENGTH = 100
GRAM = 32
#: Most different runs of a bucket that one task refines.
TOGETHER = 50_000

_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_LEFT = np.uint64(0x9E3779B97F4A7C15)
_RIGHT = np.uint64(0xC2B2AE3D27D4EB4F)
_SHIFT = np.uint64(32)


def _pair(ids: np.ndarray, offset: int) -> np.ndarray:
    """Identifiers of suffixes from their own and those ``offset`` bytes later."""
    later = ids[offset:]
    out = ids[: len(later)] * _LEFT + (later ^ (later >> _SHIFT)) * _RIGHT
    return out ^ (out >> _SHIFT)


def bucket_ids(text: bytes, depth: int, ids: np.ndarray | None = None, known: int = 1) -> np.ndarray:
    """Identifiers of all suffixes at a depth, from those at depth ``known`` if given."""
    ids = _BYTES[np.frombuffer(text, np.uint8)] if ids is None else ids
    while 2 * known <= depth:
        ids, known = _pair(ids, known), 2 * known
    return _pair(ids, depth - known) if known < depth else ids


def runs(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and first bucket of the runs of suffixes that share the same gram at the same place."""
    grams = bucket_ids(text, GRAM)
    buckets = sliding_min(grams, length - GRAM + 1)
    passed = grams[: len(buckets) - 1] == buckets[:-1]
    starts = np.concatenate([[0], np.flatnonzero((buckets[1:] != buckets[:-1]) | passed) + 1])
    return starts, np.append(starts[1:], len(buckets)), buckets[starts]


def _first_buckets(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(runs(x, length)[2], return_counts=True) if len(x) >= length else (np.empty(0, np.uint64), np.empty(0, np.int64)) for x in utf8(batch.column("text"))]
            ids = np.repeat(batch.column("id").to_numpy(), [len(x) for x, _ in found])
            yield pa.RecordBatch.from_arrays([signed(np.concatenate([x for x, _ in found])), pa.array(np.concatenate([n for _, n in found]).astype(np.int32)), pa.array(ids)], ["bucket", "n", "id"])

    return run


def _runs(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i, text in enumerate(utf8(batch.column("text"))):
                if len(text) < length:
                    continue
                starts, ends, buckets = runs(text, length)
                shared = np.flatnonzero(np.isin(buckets.view(np.int64), batch.column("buckets")[i].values.to_numpy()))
                parts = [text[a : b + length - 1] for a, b in zip(starts[shared], ends[shared])]
                out.append((np.full(len(parts), i), buckets[shared], starts[shared], ends[shared] + length - 1, parts))
            if out:
                rows = np.concatenate([x[0] for x in out])
                parts = [p for x in out for p in x[4]]
                keys = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
                yield pa.RecordBatch.from_arrays([batch.column("id").take(rows), batch.column("row").take(rows), *(pa.array(np.concatenate([x[i] for x in out]).astype(np.int32)) for i in (2, 3)), signed(np.concatenate([x[1] for x in out])), signed(keys), pa.array(parts, pa.binary())], ["id", "row", "start", "end", "bucket", "run", "part"])

    return run


def _suffixes(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (batch.slice(i, 2000) for i in range(0, batch.num_rows, 2000)):
                found = [bucket_ids(x, length) for x in utf8(chunk.column("part"))]
                sizes = [len(x) for x in found]
                rows = np.repeat(np.arange(len(found)), sizes)
                starts = np.concatenate([np.arange(a, a + n, dtype=np.int32) for a, n in zip(chunk.column("start").to_numpy(), sizes)])
                yield pa.RecordBatch.from_arrays([chunk.column("id").take(pa.array(rows)), chunk.column("row").take(pa.array(rows)), pa.array(starts), signed(np.concatenate(found))], ["id", "row", "start", "suffix"])

    return run


def _refined(length: int):
    """The suffixes of each bucket that have an earlier equal one in it, as spans; buckets come whole, the earliest run first."""

    def spans(table: pa.Table) -> pa.RecordBatch:
        parts = table.column("part").to_pylist()
        sizes = np.array([len(x) for x in parts])
        counts = sizes - length + 1
        rows = np.repeat(np.arange(len(parts)), counts)
        offsets = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
        ids = bucket_ids(b"".join(parts), length)[np.repeat(np.cumsum(sizes) - sizes, counts) + offsets]
        again = np.ones(len(ids), bool)
        again[np.unique(ids, return_index=True)[1]] = False
        found = np.flatnonzero(again)
        new = np.append(True, (found[1:] != found[:-1] + 1) | (rows[found[1:]] != rows[found[:-1]]))[: len(found)]
        first, last = found[new], found[np.append(new[1:], True)[: len(found)]]
        starts = table.column("start").to_numpy()[rows[first]]
        take = pa.array(rows[first])
        arrays = [table.column(c).combine_chunks().take(take) for c in ("id", "row")]
        return pa.RecordBatch.from_arrays([*arrays, pa.array((starts + offsets[first]).astype(np.int32)), pa.array((starts + offsets[last] + length).astype(np.int32))], ["id", "row", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            buckets = table.column("bucket").to_numpy()
            whole = int(np.searchsorted(buckets, buckets[-1])) if len(buckets) else 0
            held = table.slice(whole)
            if whole:
                yield spans(table.slice(0, whole))
        if held is not None and held.num_rows:
            yield spans(held)

    return run


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, spans, kept = [], [], [], []
        for text, starts, ends in zip(utf8(batch.column("text")), batch.column("starts"), batch.column("ends")):
            gone = np.zeros(len(text), bool)
            if starts.is_valid:
                gone = covered(starts.values.to_numpy(), ends.values.to_numpy(), len(text))
            sizes.append(len(text))
            removed.append(int(gone.sum()))
            spans.append(int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum()))
            kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes() if removed[-1] else text)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, length: int = LENGTH, together: int = TOGETHER) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_removed, n_spans and the kept bytes.

    Removed is each byte of the UTF-8 text in a string of ``length`` bytes that
    also starts earlier: in a document with a smaller doc_id, or before in the
    same one.  Strings are judged on the texts as given and don't cross
    documents; a cut may fall within a character, so ``kept`` is binary.  Null
    counts as empty; short texts lose nothing.  Rows equal in doc_id and text count
    as one document; different texts under one doc_id follow each other in a fixed
    order; rows without doc_id come last.  Other columns are ignored.
    """
    docs = with_order_id(docs, F.xxhash64("text").alias("row"))
    first = map_batches(docs.select("id", "text"), _first_buckets(length), "bucket long, n int, id long")
    shared = first.join(first.groupBy("bucket").agg(F.sum("n").alias("all")).where("all > 1").select("bucket"), "bucket")
    shared = shared.groupBy("id").agg(F.collect_list("bucket").alias("buckets"))
    place = F.struct("id", "row", "start")
    found = stored(map_batches(docs.select("id", "row", "text").join(shared, "id"), _runs(length), "id long, row long, start int, end int, bucket long, run long, part binary"), "suffix-runs")
    different = found.groupBy("run").agg(F.min(place).alias("first"), F.first("bucket").alias("bucket"), F.first("part").alias("part"))
    different = stored(different.select("run", "first.*", "bucket", "part"), "different-runs")
    first = different.select("run", place.alias("first"))
    repeated = found.join(first, "run").where(place > F.col("first")).select("id", "row", "start", "end")
    sizes = different.groupBy("bucket").agg(F.count("*").alias("n"))
    several = different.join(sizes.where(f"n between 2 and {together}").select("bucket"), "bucket").select("bucket", "id", "row", "start", "part")
    ordered = several.repartition("bucket").sortWithinPartitions("bucket", "id", "row", "start")
    refined = map_batches(ordered, _refined(length), "id long, row long, start int, end int")
    many = different.join(sizes.where(f"n > {together}").select("bucket"), "bucket").select("id", "row", "start", "part")
    suffixes = map_batches(many, _suffixes(length), "id long, row long, start int, suffix long")
    again = suffixes.join(suffixes.groupBy("suffix").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1"), "suffix").where(place > F.col("first"))
    spans = repeated.union(refined).union(again.select("id", "row", "start", (F.col("start") + length).alias("end")))
    spans = stored(spans.groupBy("id", "row").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "repeated-spans")
    texts = docs.join(spans, ["id", "row"], "left").select("doc_id", "text", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends"))
    return map_batches(texts, _kept, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 100-byte strings seen earlier, as counts and a digest."""
    return without_repeats(documents(spark, folder)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
