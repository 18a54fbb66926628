"""Removal of word passages that an earlier document already has, by seed and extend.

Every window of ``WINDOW`` words names one of the short word sequences in it,
the one with the least hash, as its seed.  Equal windows have equal seeds, and
neighbouring windows mostly share theirs, so seeds are few.  Documents are
joined on seeds; one that occurs in a single document ends there.  Around a seed
that several documents have, matches are extended to both sides: each window
that the seed anchors is compared with those of all earlier documents, and the
windows found merge to maximal repeats.

Windows meet by their hash and only the first document of each is kept while
they are combined, so no pairs of documents arise, however many share a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.llm.common import covered, documents, map_batches, ngrams, signed, sliding_min, stored, utf8, with_order_id, word_hashes

WINDOW = 13
SEED = 5


def window_seeds(hashes: np.ndarray, window: int) -> np.ndarray:
    """The seed of every window of the words."""
    return sliding_min(ngrams(hashes, SEED), window - SEED + 1)


def _seeds(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(window_seeds(word_hashes(words), window)) if len(words := x.split()) >= window else np.empty(0, np.uint64) for x in utf8(batch.column("text"))]
            ids = np.repeat(batch.column("id").to_numpy(), [len(x) for x in found])
            yield pa.RecordBatch.from_arrays([signed(np.concatenate(found)), pa.array(ids)], ["item", "id"])

    return run


def _windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds, found = batch.column("items"), []
            for i, text in enumerate(utf8(batch.column("text"))):
                hashes = word_hashes(text.split())
                if len(hashes) < window:
                    found.append(np.empty(0, np.uint64))
                    continue
                shared = np.isin(window_seeds(hashes, window).view(np.int64), seeds[i].values.to_numpy())
                found.append(np.unique(ngrams(hashes, window)[shared]))
            ids = np.repeat(batch.column("id").to_numpy(), [len(x) for x in found])
            yield pa.RecordBatch.from_arrays([signed(np.concatenate(found)), pa.array(ids)], ["item", "id"])

    return run


def _kept(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repeats, counts, removed, kept = batch.column("items"), [], [], []
            for i, text in enumerate(utf8(batch.column("text"))):
                words = text.split()
                gone = 0
                if repeats[i].is_valid and len(words) >= window:
                    starts = np.flatnonzero(np.isin(ngrams(word_hashes(words), window).view(np.int64), repeats[i].values.to_numpy()))
                    mask = covered(starts, starts + window, len(words))
                    gone = int(mask.sum())
                    text = b" ".join([words[j] for j in np.flatnonzero(~mask)])
                else:
                    text = b" ".join(words)
                counts.append(len(words))
                removed.append(gone)
                kept.append(text)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return run


def _in_several(items: DataFrame, later_only: bool) -> DataFrame:
    """(id, items): per document its items that other documents have too; ``later_only``: that an earlier one has."""
    spread = items.groupBy("item").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("item", "first")
    found = items.join(spread, "item")
    return (found.where("id > first") if later_only else found).groupBy("id").agg(F.collect_list("item").alias("items"))


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, n_removed and the kept text.

    Removed is each word in a run of ``window`` words that also starts in a
    document with a smaller doc_id; runs are judged on the texts as given.  Kept
    words are joined by single spaces.  Words are separated by ASCII white space.
    Null, empty and short texts lose nothing.  Rows that repeat a doc_id count as
    one document, so they lose nothing to each other; rows without doc_id come
    after all others.  Other columns are ignored.
    """
    docs = with_order_id(docs)
    seeds = _in_several(map_batches(docs.select("id", "text"), _seeds(window), "item long, id long"), later_only=False)
    windows = map_batches(docs.select("id", "text").join(seeds, "id"), _windows(window), "item long, id long")
    repeats = stored(_in_several(stored(windows, "shared-windows"), later_only=True), "repeated-windows")
    return map_batches(docs.join(repeats, "id", "left"), _kept(window), "doc_id long, n_words long, n_removed long, kept string")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 13-word passages of earlier ones, as counts and a digest."""
    return without_repeats(documents(spark, folder)).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
