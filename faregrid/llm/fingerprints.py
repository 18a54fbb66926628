"""Document fingerprints from closed syncmers, in DataFrame operations only.

A text is a sequence of words (in scripts without spaces, of characters).  Of all
runs of ``K`` words those are anchors whose least inner run of ``S`` words is the
first or the last one.  Whether a run is an anchor depends on its own words
alone, not on its surroundings, so an edit changes only the anchors that it
touches.  The fingerprint holds the ``KEPT`` least anchor hashes; two of them
estimate which share of all anchors the texts have in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from faregrid.llm.common import documents, with_order_id

K = 5
S = 2
KEPT = 128
#: Words; characters of scripts that are written without spaces count as words.
TOKEN = r"[^\x00-\x20　-鿿가-힯]+|[　-鿿가-힯]"
#: Ids in a range of documents that are put in order together.
RANGE = 4096


def anchors(text: Column) -> Column:
    """The least ``KEPT`` anchor hashes of 32 bits, sorted; a text of fewer than ``K`` words has one for the whole."""

    def of_words(h: Column) -> Column:
        return F.transform(F.array(F.zip_with(h, F.slice(h, 2, F.greatest(F.size(h), F.lit(1))), lambda a, b: F.xxhash64(a, b))), lambda inner: chosen(h, inner))[0]

    def chosen(h: Column, inner: Column) -> Column:
        ends = lambda i: (F.get(inner, i), F.get(inner, i + (K - S)))
        least = lambda i: F.least(*(F.get(inner, i + j) for j in range(K - S + 1)))
        at = F.filter(F.sequence(F.lit(0), F.size(h) - K), lambda i: least(i) == F.least(*ends(i)))
        return F.transform(at, lambda i: F.xxhash64(*(F.get(h, i + j) for j in range(K))))

    hashes = F.transform(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0)), lambda w: F.xxhash64(w))
    every = F.transform(F.array(hashes), lambda h: F.when(F.size(h) >= K, of_words(h)).when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<bigint>")))[0]
    return F.slice(F.sort_array(F.array_distinct(F.transform(every, lambda x: F.shiftrightunsigned(x, 32)))), 1, KEPT)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common anchors, from 0 to 1; 1 for two texts without any."""
    both = F.slice(F.sort_array(F.array_union(a, b)), 1, KEPT)
    return F.when(F.size(both) == 0, 1.0).otherwise(F.size(F.array_intersect(both, F.array_intersect(a, b))) / F.size(both))


def as_text(fingerprint: Column) -> Column:
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 8, "0")), "")


def in_order(docs: DataFrame) -> tuple[DataFrame, WindowSpec]:
    """Documents in ranges, and the order in which each is followed by the next one by descending id, the last by the first.

    Ranges of ids are ordered on their own; the first document of each is also
    sent to the range above as a guest, where it follows the last.
    """
    docs = with_order_id(docs).withColumn("text", F.coalesce("text", F.lit(""))).withColumn("range", F.floor(F.col("id") / RANGE))
    down = Window.orderBy(F.desc("range"))
    tops = docs.groupBy("range").agg(F.max("id").alias("top"))
    tops = tops.select(F.col("top").alias("id"), F.coalesce(F.lag("range").over(down), F.min("range").over(Window.partitionBy())).alias("above"))
    guests = docs.join(tops, "id").select("doc_id", "text", "id", F.col("above").alias("range"), F.lit(True).alias("guest"))
    order = Window.partitionBy("range").orderBy("guest", F.desc("id"), F.xxhash64("text"))
    both = docs.withColumn("guest", F.lit(False)).select("doc_id", "text", "id", "range", "guest").union(guests)
    return both, order


def fingerprints(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its fingerprint, and how it holds against an edit and the next document.

    The edited text has its last third replaced by as many characters from the
    start of the next document by descending doc_id (after the last: the first).
    Null counts as an empty text, whose fingerprint is empty.  Rows without doc_id
    come first in that order, rows that repeat one in a fixed order.
    """
    both, order = in_order(docs)
    third = F.floor(F.length("text") / 3).cast("int")
    found = both.withColumn("follower", F.lead("text").over(order))
    found = found.withColumn("own", anchors(F.col("text"))).withColumn("following", F.lead("own").over(order)).where("not guest")
    found = found.withColumn("edited", F.concat(F.substring("text", F.lit(1), F.length("text") - third), F.substring("follower", F.lit(1), third)))
    found = found.withColumn("changed", anchors(F.col("edited")))
    return found.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return fingerprints(documents(spark, folder))
