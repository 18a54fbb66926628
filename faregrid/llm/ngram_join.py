"""Exact similarity join of documents on word n-grams.

Two documents link when their sets of n-grams have a Jaccard similarity of at
least a threshold.  Candidates come from a partition of the universe of
n-grams:

* Sets fall into size bands; a band fixes a number of segments, and every
  n-gram hashes into one segment.  Two similar sets differ in at most H
  n-grams, so among H + 1 segments they agree on one completely.
* Every set is indexed by its subset in each segment.  In bands of small sets,
  where subsets would be tiny and common, there are half as many segments and
  the subsets' one-deletion neighbourhoods are indexed too; then a segment with
  one difference still matches.
* A band has more segments than needed.  A probing set leaves out as many of
  its most frequent subsets as it may, by their measured frequency, so
  passages that very many documents share cost next to nothing.

Sets that share a used subset are candidates for a link.  Subsets shared by the same
sets count as one comparison:

* Every set is first compared exactly with those of its largest comparison, which
  connects most copies.
* A set leaves out fewer subsets than it may, so two similar sets have several used ones in
  common.  Where few pairs come into question they are counted, and those that are not connected
  yet and have enough subsets in common are compared exactly.  Chance matches rarely do.
* Other comparisons that are not all connected yet are made whole, in blocks of bounded size.

Nothing is connected without a verified link, and only the links that connect a
comparison leave it, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faregrid.llm.common import LAST_ID, components, documents, few_rows, groups, map_batches, mix, ngrams, signed, stored, utf8, word_hashes

#: N-grams in a block of a comparison; two blocks are compared in one task.
BLOCK_NGRAMS = 1_000_000
#: Comparisons with up to this many pairs to look at are counted by pairs.
FEW = 1 << 14


def gram_set(text: bytes, n: int) -> np.ndarray:
    """Distinct hashed n-grams of the lower-cased words (A-Z only), sorted."""
    return np.unique(ngrams(word_hashes(text.lower().split()), n))


def set_key(grams: np.ndarray) -> int:
    """One signed 64-bit value that stands for the whole set."""
    return int((mix(grams).sum(dtype=np.uint64) ^ np.uint64(len(grams))).view(np.int64))


class Bands:
    """Size bands and segments for a similarity of ``percent`` / 100."""

    def __init__(self, percent: int):
        self.percent = percent
        self.starts = [1]
        while self.starts[-1] < 2**31:
            self.starts.append(self.starts[-1] * 100 // percent + 1)

    def differences(self, total: int) -> int:
        """Most n-grams in which two similar sets of together ``total`` n-grams differ."""
        return (100 - self.percent) * total // (100 + self.percent)

    def of(self, size: int) -> int:
        return int(np.searchsorted(self.starts, size, "right")) - 1

    def plan(self, band: int) -> tuple[int, bool]:
        """Segments of a band, and whether they have one-deletion neighbourhoods; 0: similar sets are equal."""
        top = self.starts[band + 1] - 1
        need = self.differences(top + top * 100 // self.percent) + 1
        if need == 1:
            return 0, False
        return ((need + 1) // 2, True) if need <= 4 else (need + 1 + need // 4, False)

    def spare(self, size: int, band: int) -> int:
        """Segments of a band that a probing set of ``size`` n-grams may leave out."""
        segments, neighbours = self.plan(band)
        return 0 if neighbours else segments - self.differences(size + min(size, self.starts[band + 1] - 1)) - 1

    def subsets(self, grams: np.ndarray, band: int) -> np.ndarray:
        """Hashes of a set's subsets in the segments of a band, with their neighbourhoods where the band has them."""
        segments, neighbours = self.plan(band)
        mixed = mix(grams)
        where = ((grams >> np.uint64(33)) % np.uint64(segments)).astype(np.int64)
        sums = np.zeros(segments, np.uint64)
        np.add.at(sums, where, mixed)
        salt = mix(np.arange(segments, dtype=np.uint64) + np.uint64(band << 32) + np.uint64(1))
        if neighbours:
            return np.unique(np.concatenate([mix(sums ^ salt), mix((sums[where] - mixed) ^ salt[where])]))
        return mix(sums ^ salt)


def _sets(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            sets = [gram_set(x, n) for x in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row"), pa.array([len(x) for x in sets], pa.int64()), pa.array([set_key(x) for x in sets], pa.int64())], ["doc_id", "row", "n_shingles", "key"])

    return run


def _subsets(n: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, seen = Bands(percent), set()
        for batch in few_rows(batches):
            out: list[tuple] = []
            for text in utf8(batch.column("text")):
                grams = gram_set(text, n)
                if not len(grams) or (key := set_key(grams)) in seen:
                    continue
                seen.add(key)
                own = bands.of(len(grams))
                for band in (own, own - 1):
                    if band >= 0 and bands.plan(band)[0] and (band == own or bands.starts[own] * 100 > len(grams) * percent):
                        hashes = bands.subsets(grams, band)
                        out.append((hashes, key, band, bands.spare(len(grams), band), band == own))
            if out:
                lengths = [len(x[0]) for x in out]
                column = lambda i, kind: pa.array(np.repeat(np.array([x[i] for x in out], kind), lengths))
                yield pa.RecordBatch.from_arrays([signed(np.concatenate([x[0] for x in out])), column(1, np.int64), column(2, np.int16), column(3, np.int32), column(4, np.int8)], ["subset", "key", "band", "spare", "own"])

    return run


def _links(n: int, percent: int):
    """Links that connect the members of two blocks, given one pair of blocks as one run of ``task``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, "task"):
            found = linked([gram_set(x, n) for x in utf8(table.column("text").combine_chunks())], percent)
            ids = table.column("row").to_numpy()
            if found:
                a, b = np.array(found).T
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    return run


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between sets.

    Sets come in order of size.  A link needs a common n-gram among the rarest
    ones of the larger set, so only sets that hold one of these are compared,
    and only while they aren't connected yet.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    if len(order) < 2 or not sizes[-1]:
        return []
    _, grams, counts = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(len(order)), sizes)
    holders = owners[np.argsort(grams, kind="stable")]
    ends = np.cumsum(counts)
    own = np.split(grams, np.cumsum(sizes)[:-1])
    root, found, marks = np.arange(len(order)), [], np.zeros(len(counts), bool)
    for i, grams in enumerate(own):
        least = -(-percent * len(grams) // 100)
        if not len(grams):
            continue
        rare = grams[np.argsort(counts[grams], kind="stable")[: len(grams) - least + 1]]
        near = np.unique(np.concatenate([holders[ends[g] - counts[g] : ends[g]] for g in rare]))
        near = near[(near < i) & (sizes[near] >= least)]
        marks[grams] = True
        for j in near:
            if root[j] != root[i]:
                common = int(np.count_nonzero(marks[own[j]]))
                if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    root[root == root[j]] = root[i]
                    found.append((order[j], order[i]))
        marks[grams] = False
    return found


def comparisons(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """(task, members, pairs, times, key, used, common): the sets of each comparison, and the number of subsets that it stands for.

    ``used`` tells sets that look for partners there from those that are only found.
    Two sets with a link are in comparisons that stand for at least ``common`` subsets together, by the smaller number of the two.
    """
    least, most = F.min("key"), F.max("key")
    subsets = map_batches(docs.select("text"), _subsets(n, percent), "subset long, key long, band short, spare int, own byte")
    same = Window.partitionBy("subset")
    shared = subsets.withColumns({"first": least.over(same), "last": most.over(same), "owners": F.sum("own").over(same)})
    shared = stored(shared.where("first < last and owners > 0").drop("first", "last"), "shared-subsets")
    frequent = Window.partitionBy("key", "band").orderBy(F.desc("owners"), "subset")
    used = shared.withColumn("rank", F.row_number().over(frequent)).where("rank > 3 * spare DIV 4").select("subset", "key")
    common = shared.groupBy("key").agg(F.min(F.expr("spare - 3 * spare DIV 4 + 1")).alias("common"))
    probed = used.withColumn("used", F.lit(1)).union(shared.where("own = 1").select("subset", "key", F.lit(0)))
    members = stored(probed.groupBy("subset", "key").agg(F.max("used").alias("used")).join(used.select("subset").distinct(), "subset", "left_semi"), "candidate-subsets")
    # Subsets of the same sets have the same sum of hashes.
    sums = members.groupBy("subset").agg(F.count("*").alias("members"), F.sum("used").alias("probes"), F.sum(F.xxhash64("key", "used").cast("decimal(38,0)")).cast("string").alias("sum"))
    once = sums.where("members > 1").groupBy(F.xxhash64("members", "sum").alias("task")).agg(
        F.min("subset").alias("subset"), F.first("members").alias("members"), F.first(F.expr("members * probes")).alias("pairs"), F.count("*").alias("times")
    )
    return members.join(once, "subset").select("task", "members", "pairs", "times", "key", "used").join(common, "key")


def verified(docs: DataFrame, tasks: DataFrame, n: int, percent: int) -> DataFrame:
    """The links (a, b) that connect the texts (row) of each ``task``."""
    texts = docs.select("row", "text").dropDuplicates(["row"]).join(tasks, "row").select("task", "row", "text")
    return map_batches(texts.repartition("task").sortWithinPartitions("task"), _links(n, percent), "a long, b long")


def similar_pairs(places: DataFrame) -> DataFrame:
    """(task, row): the pairs in comparisons of few pairs that have enough subsets in common, each as a task of its own.

    A pair with fewer either has no link or is also in a comparison of many pairs.
    """
    sets = places.where(F.col("pairs") <= FEW).groupBy("task", "times").agg(F.collect_list(F.struct("row", "common", "group", "used")).alias("sets"))
    others = "filter(sets, b -> b.group != a.group AND (b.used = 0 OR a.row < b.row))"
    pair = "struct(least(a.row, b.row) AS a, greatest(a.row, b.row) AS b, least(a.common, b.common) AS common)"
    pairs = F.expr(f"flatten(transform(filter(sets, a -> a.used = 1), a -> transform({others}, b -> {pair})))")
    pairs = sets.select("times", F.explode(pairs).alias("pair")).groupBy("pair").agg(F.sum("times").alias("times")).where("times >= pair.common")
    return pairs.select(F.xxhash64("pair.a", "pair.b").alias("task"), F.explode(F.array("pair.a", "pair.b")).alias("row"))


def in_blocks(places: DataFrame, pairs: bool) -> DataFrame:
    """(task, row): comparisons cut into blocks by hash where they are too large, alone or every two together."""
    blocks = places.groupBy("task").agg(F.ceil(F.sum("size") / BLOCK_NGRAMS).cast("int").alias("blocks"))
    placed = places.join(blocks, "task").withColumn("own", F.pmod(F.xxhash64("row"), "blocks").cast("int"))
    others = F.when(F.col("blocks") == 1, F.array("own")).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own")))
    placed = placed.select("task", "row", "own", (F.explode(others) if pairs else F.col("own")).alias("other"))
    return placed.select(F.xxhash64("task", F.least("own", "other"), F.greatest("own", "other")).alias("task"), "row")


def grouped(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per row of ``docs``: doc_id, row, n_shingles, group and component_id.

    ``row`` is the hash of the text.  One text stands for all with the same set, and
    links are between these texts, so neither missing nor shared ids matter.
    ``group`` is null for texts without words.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("row"))
    sets = stored(map_batches(docs, _sets(n), "doc_id long, row long, n_shingles long, key long"), "gram-sets")
    first = sets.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("first_id"), F.min("row").alias("row"), F.first("n_shingles").alias("size"))
    places = stored(comparisons(docs, n, percent).join(first.select("key", "row", "size"), "key").drop("key"), "comparisons")
    largest = places.groupBy("row").agg(F.max(F.struct("members", "task", "size")).alias("most")).select("row", "most.task", "most.size")
    early = stored(verified(docs, in_blocks(largest, pairs=False), n, percent), "first-links")
    known = components(early, "first-groups").withColumnRenamed("node", "row")
    places = places.join(known, "row", "left").withColumn("group", F.coalesce("component", "row"))
    many = places.where(F.col("pairs") > FEW)
    apart = many.groupBy("task").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a < b").select("task")
    tasks = stored(similar_pairs(places).union(in_blocks(many.join(apart, "task", "left_semi"), pairs=True)), "open-comparisons")
    late = verified(docs, tasks, n, percent)
    links = components(early.union(late), "links").withColumnRenamed("node", "row")
    named = first.join(links, "row", "left").select("key", "first_id", F.coalesce("component", "row").alias("group"))
    least = stored(named.groupBy("group").agg(F.min("first_id").alias("component_id")), "least-ids")
    return sets.join(named.join(least, "group").select("key", "group", "component_id"), "key", "left").select(
        "doc_id", "row", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("group")).alias("group"), F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, row, n_shingles and component_id.

    ``n_shingles`` is the number of distinct n-grams; a text of fewer than n
    words has its whole sequence as one, an empty or null text has none and
    links with nothing.  ``component_id`` is the smallest doc_id that links
    reach, the row's own included; null if none of these rows has one.  Repeated
    rows get the same result each.  ``row`` is the hash of the text.  Other columns
    are ignored.
    """
    return grouped(docs, n, percent).drop("group")


def one_of_each(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each group of similar documents.

    It is the one with the smallest doc_id, null being last, then with the smallest
    hash of the text, then of the whole row.  Texts without words are in no group;
    of these, only repeats with the same doc_id go.
    """
    number = F.coalesce("doc_id", F.lit(LAST_ID)).alias("_id")
    rows = grouped(docs, n, percent).select("group", number, F.col("row").alias("_row"))
    alone = F.when(F.col("group").isNull(), F.struct("_id", "_row"))
    stay = rows.groupBy("group", alone.alias("alone")).agg(F.min(F.struct("_id", "_row")).alias("least")).select("least.*")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    # Repeats are combined before the shuffle, however many there are.
    once = docs.groupBy(number, F.xxhash64("text").alias("_row")).agg(F.min_by(F.struct(*columns), F.xxhash64(*columns)).alias("_whole"))
    return once.join(stay, ["_id", "_row"], "left_semi").select("_whole.*")


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return similar_documents(documents(spark, folder), n=4, percent=85).drop("row")
