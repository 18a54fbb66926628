"""Search for benchmark items inside documents, by size-partitioned MinHash containment.

An item is found in a document that holds at least ``SHARE`` of its word
shingles, however long the document is.  Their Jaccard similarity says little
there, so sketches are laid out for containment: items are partitioned by their
number of shingles, and an item's sketch has just so many of its least shingle
hashes that a document which holds the item must hold one of them.  Documents
look up all their shingles in the sketches of all partitions; what they hit is
verified with all shingles of the item.

Items are a stated set of queries.  They are read in blocks of bounded size, each
of which goes to all tasks and meets every document where it lies; documents
are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.llm.common import documents, few_rows, map_batches, mix, ngrams, signed, stored, word_hashes

WORDS = 5
SHARE = 80
#: Shingles of items that are sent to the tasks at once: 8 MB.
BLOCK_SHINGLES = 1_000_000

_WORD = re.compile(r"\w+")


def normal_words(text: str | None) -> np.ndarray:
    """Hashed words without regard to case and punctuation."""
    return word_hashes(_WORD.findall((text or "").lower()))


class Items:
    """The sketches of a block of items, and their shingles for verification."""

    def __init__(self, ids: list, sizes: list[int], shingles: list[np.ndarray], share: int):
        self.ids, self.shingles, self.share = ids, shingles, share
        self.short = sorted({n for n in sizes if n < WORDS})
        sketches = [x[np.argsort(mix(x))[: len(x) - -(-share * len(x) // 100) + 1]] for x in shingles]
        keys = np.concatenate([*sketches, np.empty(0, np.uint64)])
        order = np.argsort(keys)
        self.keys, self.items = keys[order], np.repeat(np.arange(len(ids)), [len(x) for x in sketches])[order]

    def found(self, text: str | None) -> list[tuple[int, int]]:
        """Items in a text, as (index, number of its shingles there)."""
        words = normal_words(text)
        own = np.unique(np.concatenate([ngrams(words, WORDS), *(ngrams(words, n) for n in self.short if n < len(words))]))
        starts, ends = np.searchsorted(self.keys, own), np.searchsorted(self.keys, own, "right")
        met = np.flatnonzero(starts < ends)
        out = []
        for i in sorted({int(i) for k in met for i in self.items[starts[k] : ends[k]]}):
            count = int(np.isin(self.shingles[i], own, assume_unique=True).sum())
            if 100 * count >= self.share * len(self.shingles[i]):
                out.append((int(i), count))
        return out


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [normal_words(x) for x in batch.column("text").to_pylist()]
        sets = [signed(np.unique(ngrams(x, WORDS))) for x in words]
        yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array([len(x) for x in words], pa.int32()), pa.array([x.to_pylist() for x in sets], pa.list_(pa.int64()))], ["item_id", "words", "shingles"])


def item_blocks(items: DataFrame, share: int) -> Iterator[Items]:
    """The items in blocks of about ``BLOCK_SHINGLES`` shingles; those without words are never found."""
    items = stored(map_batches(items.select("item_id", "text"), _shingles, f"item_id {items.schema['item_id'].dataType.simpleString()}, words int, shingles array<long>").where("words > 0"), "item-shingles")
    blocks = -(-(items.agg(F.sum(F.size("shingles"))).first()[0] or 0) // BLOCK_SHINGLES)
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "shingles"), F.lit(blocks)) == k).orderBy("item_id").collect()
        yield Items([r.item_id for r in rows], [r.words for r in rows], [np.array(r.shingles, np.int64).view(np.uint64) for r in rows], share)


def _pairs(block: Items, kind: pa.DataType) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            found = [(row, *hit) for row, text in enumerate(batch.column("text").to_pylist()) for hit in block.found(text)]
            if found:
                rows, items, counts = zip(*found)
                sizes = [len(block.shingles[i]) for i in items]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)), pa.array([block.ids[i] for i in items], kind), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())], ["doc_id", "item_id", "n_shingles", "n_found"])

    return run


def _clean(block: Items) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            yield batch.filter(pa.array([not block.found(text) for text in batch.column("text").to_pylist()], pa.bool_()))

    return run


def contained_items(docs: DataFrame, items: DataFrame, share: int = SHARE) -> DataFrame:
    """(doc_id, item_id, n_shingles, n_found, containment) for every item found in a document.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    ignored.  Words are compared without case and punctuation.  An item of fewer
    than five words is found as its whole sequence.  Null and empty texts hold
    nothing and are found nowhere; repeated rows are reported each.
    """
    kind = items.schema["item_id"].dataType.simpleString()
    schema = f"doc_id long, item_id {kind}, n_shingles long, n_found long"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(items, share):
        found = found.union(map_batches(docs.select("doc_id", "text"), _pairs(block, pa.int64() if kind == "bigint" else None), schema))
    return found.withColumn("containment", F.col("n_found") / F.col("n_shingles"))


def without_items(docs: DataFrame, items: DataFrame, share: int = SHARE) -> DataFrame:
    """The rows of ``docs``, with all their columns, in which no item is found."""
    for block in item_blocks(items, share):
        docs = map_batches(docs, _clean(block), docs.schema)
    return docs


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return contained_items(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
