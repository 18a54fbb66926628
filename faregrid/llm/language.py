"""Language identification by the nearest centroid of character n-grams.

A text is a vector of its two- and three-byte sequences within and around words,
weighted by TF-IDF over all texts with a known language and normalised.  Each
language has several centroids, as its texts fall into clusters: prose, lists,
short notes.  A text has the language of the centroid with the greatest cosine.
Texts farther from their centroid than nearly all texts that it was made from are
marked as rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.llm.common import documents, map_batches

#: Size of the hashed vectors.
SIZE = 4096
#: About how many texts of each language its clusters are fitted on.
SAMPLE = 1000
CLUSTERS = 4
#: Share of a language's own texts that its limit of distance rejects.
REJECTED = 0.002
UNKNOWN = "und"

_OTHER = bytes(x if x >= 128 or chr(x).isalpha() else 32 for x in range(256))


def counts(text: str | None) -> np.ndarray:
    """How often each hashed sequence of two and three bytes occurs in the lower-cased words."""
    letters = np.frombuffer(b" " + b" ".join((text or "").lower().encode().translate(_OTHER).split()) + b" ", np.uint8).astype(np.uint32)
    two = letters[:-1] * np.uint32(0x9E3779B1) + letters[1:] * np.uint32(0x85EBCA77)
    three = two[:-1] * np.uint32(0xC2B2AE3D) + letters[2:] * np.uint32(0x27D4EB2F)
    return np.bincount(np.concatenate([two >> np.uint32(20), three >> np.uint32(20)]), minlength=SIZE)


def vectors(texts: list, idf: np.ndarray) -> np.ndarray:
    """Normalised TF-IDF vectors, one row for each text."""
    found = np.log1p(np.array([counts(x) for x in texts], np.float32).reshape(-1, SIZE)) * idf
    return found / np.maximum(1e-9, np.linalg.norm(found, axis=1, keepdims=True))


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each sequence occurs; place -1 counts the texts."""
    total = np.zeros(SIZE + 1, np.int64)
    for batch in batches:
        for text in batch.column("text").to_pylist():
            total[:SIZE] += counts(text) > 0
            total[SIZE] += 1
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(SIZE + 1), pa.int32()), pa.array(total)], ["place", "n"])


def clusters(found: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Centroids of normalised rows by cosine; each starts from the row farthest from those before."""
    centres = found.mean(0, keepdims=True)
    while len(centres) < min(CLUSTERS, len(found)):
        centres = np.vstack([centres, found[np.argmin((found @ centres.T).max(1))]])
    for _ in range(rounds):
        nearest = (found @ centres.T).argmax(1)
        centres = np.array([found[nearest == k].mean(0) if (nearest == k).any() else centres[k] for k in range(len(centres))])
        centres /= np.maximum(1e-9, np.linalg.norm(centres, axis=1, keepdims=True))
    return centres.astype(np.float32)


def _fit(idf: np.ndarray) -> Callable:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found = vectors(sorted(rows["text"]), idf)
        centres = clusters(found)
        limit = float(np.quantile((found @ centres.T).max(1), REJECTED))
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centre": [x.tobytes() for x in centres], "least": limit})

    return run


def _predict(idf: np.ndarray, centres: np.ndarray, names: list[str], least: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 500) for b in batches for i in range(0, b.num_rows, 500)):
            texts = batch.column("text").to_pylist()
            known = [bool(names) and x is not None and any(map(str.isalpha, x)) for x in texts]
            near = vectors(texts, idf) @ centres.T if names else np.zeros((len(texts), 1))
            best = near.argmax(1)
            scores = np.where(known, np.clip(near.max(1), 0, 1), 0.0)
            langs = [names[k] if ok else UNKNOWN for k, ok in zip(best, known)]
            far = ~np.array(known) | (scores < least[best])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(langs), pa.array(scores.astype(float)), pa.array(far)], ["doc_id", "held_out", "lang_pred", "score", "rejected"])

    return run


def with_language(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, lang, held_out): doc_id, held_out, lang_pred, score and rejected.

    Rows that aren't held out and have a text and a language are learned from.
    ``lang_pred`` is one of their languages, or ``und`` where the text is null or
    has no letter, with score 0; else ``score`` is the cosine to the centroid, at
    least 0.  Without rows to learn from, all are ``und``.  Other columns are ignored.
    """
    known = docs.where("not held_out and lang is not null and text is not null").select("doc_id", "text", "lang")
    held = np.zeros(SIZE + 1)
    for place, n in map_batches(known.select("text"), _held, "place int, n long").groupBy("place").agg(F.sum("n")).collect():
        held[place] = n
    idf = np.log((1 + held[SIZE]) / (1 + held[:SIZE])).astype(np.float32) + np.float32(0.1)
    sizes = known.groupBy("lang").agg(F.count("*").alias("texts"))
    # By text alone, so ids have no part in it; copies are drawn together and count once.
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    some = known.join(F.broadcast(sizes), "lang").where(draw < SAMPLE / F.col("texts")).select("lang", "text").distinct()
    found = some.groupBy("lang").applyInPandas(_fit(idf), "lang string, centre binary, least double").orderBy("lang", "centre").collect()
    centres = np.array([np.frombuffer(x.centre, np.float32) for x in found]).reshape(-1, SIZE)
    names, least = [x.lang for x in found], np.array([x.least for x in found] or [0.0])
    return map_batches(docs.select("doc_id", "held_out", "text"), _predict(idf, centres, names, least), "doc_id long, held_out boolean, lang_pred string, score double, rejected boolean")


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    return with_language(documents(spark, folder).withColumn("held_out", F.coalesce(part == 2, F.lit(False))))
