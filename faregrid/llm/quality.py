"""A quality classifier for documents that learns from weak labels.

Labellers are simple rules that overlap: symbols between the words, words in
capitals, repeated phrases, repeated lines, and passages full of insults.  Which
words insult, in any language, is learned from rows marked as toxic; a single one in
a long text is no cause for rejection.  None is right on its own.  Expectation
maximisation over all documents estimates how often each fires on good and on bad
ones, from nothing but which labellers fire together.  The posteriors that follow
are the labels of a linear scorer over hashed words and the labellers' findings.

Rules need counts alone: how many documents have which combination of votes.  The
scorer learns from a sample of bounded size, in equal parts good and bad.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.llm.common import documents, few_rows, map_batches, ngrams, stored, word_hashes

#: Most documents that the scorer learns from, of each kind.
SAMPLE = 4000
#: Most marked rows from which typical word beginnings are taken.
MARKED = 20_000
#: An insulting passage has at least one insult in so many words; a passage has PASSAGE words, or is the whole of a shorter text.
INSULT_EVERY, PASSAGE = 50, 100
#: How many times as often toxic texts use an insult as others do.
TYPICAL = 20
#: Greatest share of fit documents on which a labeller is taken to fire.
FALSE_ALARMS = 0.005
#: Size of the scorer's hashed vocabulary.
WORDS = 1 << 16

#: What counts as an insult where no marked rows teach any.
INSULTS = frozenset(b"clown disgusting dumb fool idiot jerk loser moron pathetic pig scum stupid trash ugly vermin worthless".split())
_SYMBOLS = b"#$%&*|!^~<>{}@"
_CAPITALS, _SMALL = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
_NO_LETTER = bytes(x if x >= 128 or chr(x).isalpha() else 32 for x in range(256))
#: Kinds of unfit documents, each by the labellers that look for it.
KINDS = {"symbols": ("symbols", "capitals"), "repeats": ("phrases", "lines"), "insults": ("insults",)}
LABELLERS = tuple(x for kind in KINDS.values() for x in kind)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_NO_LETTER).split()


def beginnings(word: bytes) -> set[bytes]:
    """The first bytes of a word, in the two lengths that tell most."""
    return {word[:6], word[:9]}


def insulting(words: list[bytes], typical: frozenset[bytes]) -> bool:
    """Whether insults make up enough of any passage."""
    insults = {w for w in set(words) if w[:6] in typical or w[:9] in typical}
    if not insults:
        return False
    places = np.array([i for i, w in enumerate(words) if w in insults])
    size = min(PASSAGE, len(words))
    least = -(-size // INSULT_EVERY)
    return bool((places[least - 1 :] - places[: max(0, len(places) - least + 1)] < size).any())


def _distinct(x: np.ndarray) -> np.ndarray:
    x = np.sort(x)
    return x[np.append(True, x[1:] != x[:-1])] if len(x) else x


class Document:
    """What labellers and scorer look at in a text."""

    def __init__(self, text: str | None, typical: frozenset[bytes]):
        text = text or ""
        given, lines = text.encode(), text.split("\n")
        count = lambda letters: len(given) - len(given.translate(None, letters))
        words = words_of(text.lower().encode())
        hashes = word_hashes(words)
        self.hashes, phrases, capitals = _distinct(hashes), ngrams(hashes, 3), count(_CAPITALS)
        self.votes = (
            count(_SYMBOLS) > 0.4 * len(words) + 2,
            capitals > 0.4 * (capitals + count(_SMALL)) + 5,
            len(phrases) > 10 and len(_distinct(phrases)) < 0.7 * len(phrases),
            len(lines) > 3 and len(set(lines)) < 0.6 * len(lines),
            insulting(words, typical),
        )

    @property
    def pattern(self) -> int:
        return sum(1 << i for i, vote in enumerate(self.votes) if vote)

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Places and values: hashed words of together length 1, and each labeller's finding as 1."""
        own = np.unique(self.hashes % np.uint64(WORDS)).astype(np.int64)
        fired = WORDS + np.flatnonzero(self.votes)
        return np.concatenate([own, fired]), np.concatenate([np.full(len(own), 1 / max(1, len(own)) ** 0.5), np.ones(len(fired))])


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each text has each beginning; the empty one counts all words."""
    for batch in few_rows(batches):
        found = []
        for text in batch.column("text").to_pylist():
            words = words_of((text or "").lower().encode())
            times = Counter({b"": len(words)})
            for word, n in Counter(words).items():
                times.update(dict.fromkeys(beginnings(word), n))
            found.append(times)
        rows = pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found]), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array([w for x in found for w in x], pa.binary()), pa.array([n for x in found for n in x.values()], pa.int64()), batch.column("toxic").take(rows)], ["beginning", "times", "toxic"])


def typical_beginnings(docs: DataFrame, marks: DataFrame) -> frozenset[bytes]:
    """Beginnings of words that rows marked toxic use far more often than others; from at most about ``MARKED`` marked rows.

    Rates count, not mere presence, so an insult that many clean texts mention once is still learned.
    """
    share = min(1.0, MARKED / max(1, marks.count()))
    some = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    # The sample has a fixed bound, so it may go to every task.
    texts = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("text", "toxic")
    counts = map_batches(texts, _beginnings, "beginning binary, times long, toxic int").groupBy("beginning")
    counts = stored(counts.agg(F.sum("toxic").alias("texts"), F.sum(F.col("times") * F.col("toxic")).alias("bad"), F.sum(F.col("times") * (1 - F.col("toxic"))).alias("good")), "word-beginnings")
    words = counts.where("beginning = X''").first()
    if not words or not words.bad:
        return frozenset()
    often = F.col("bad") * float(words.good) >= TYPICAL * F.col("good") * float(words.bad)
    clear = counts.where("beginning != X'' and texts >= 5").where(often).orderBy(F.desc("texts"), "beginning").limit(5000)
    return frozenset(bytes(r.beginning) for r in clear.collect())


def _patterns(typical: frozenset[bytes]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            patterns = [Document(x, typical).pattern for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(patterns, pa.int32())], ["row", "pattern"])

    return run


def label_model(counts: dict[int, int], rounds: int = 100) -> np.ndarray:
    """The probability of being unfit for every combination of votes, by expectation maximisation.

    Documents are fit or of one of the ``KINDS`` of unfit ones, and every class has
    a rate at which each labeller fires.  The start believes each labeller about
    the kind it looks for, and fit documents set it off at ``FALSE_ALARMS`` at most;
    else a kind that a single labeller finds would pass for fit.
    """
    patterns = np.arange(1 << len(LABELLERS))
    votes = (patterns[:, None] >> np.arange(len(LABELLERS)) & 1).astype(float)
    weights = np.array([counts.get(int(p), 0) for p in patterns], float)
    looks = np.array([[name in kind for name in LABELLERS] for kind in KINDS.values()], float)
    classes = np.column_stack([np.where(votes.any(1), 0.1, 5.0), votes @ looks.T + 0.01])
    classes /= classes.sum(1, keepdims=True)
    before = np.vstack([np.full(len(LABELLERS), 0.001), 0.01 + 0.6 * looks])
    for _ in range(rounds):
        sizes = weights @ classes
        fires = ((weights[:, None] * classes).T @ votes + before) / (sizes + 1)[:, None]
        fires[0] = np.minimum(fires[0], FALSE_ALARMS)
        like = (sizes + 0.1) * np.exp(votes @ np.log(fires).T + (1 - votes) @ np.log1p(-fires).T)
        classes = like / like.sum(1, keepdims=True)
    return 1 - classes[:, 0]


def _examples(typical: frozenset[bytes], bad: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            docs = [Document(x, typical) for x in batch.column("text").to_pylist()]
            found = [x.features() for x in docs]
            labels = pa.array([float(bad[x.pattern]) for x in docs], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("row"), labels, pa.array([x.tolist() for x, _ in found], pa.list_(pa.int64())), pa.array([x.tolist() for _, x in found], pa.list_(pa.float64()))], ["row", "label", "places", "amounts"])

    return run


def train(examples: list, rounds: int = 8, rate: float = 0.5) -> np.ndarray:
    """Weights of a logistic scorer, by gradient steps that shrink with each weight's past ones; the last weight is the offset."""
    weights, past = np.zeros(WORDS + len(LABELLERS) + 1), np.full(WORDS + len(LABELLERS) + 1, 1e-2)
    for _ in range(rounds):
        for label, places, values in examples:
            step = (1 / (1 + np.exp(-np.clip(weights[places] @ values, -30, 30))) - label) * values + 1e-5 * weights[places]
            past[places] += step**2
            weights[places] -= rate * step / np.sqrt(past[places])
    return weights


def _score(typical: frozenset[bytes], weights: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            scores = []
            for text in batch.column("text").to_pylist():
                places, values = Document(text, typical).features()
                scores.append(1 / (1 + np.exp(np.clip(weights[places] @ values + weights[-1], -30, 30))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "fitness"])

    return run


def with_fitness(docs: DataFrame, marks: DataFrame | None = None) -> DataFrame:
    """``docs`` with ``fitness``: the probability, from 0 to 1, that the text is fit for training.

    ``docs`` has doc_id and text; ``marks``, if given, has doc_id and toxic (0 or
    1) for some of them.  Null and empty texts give no cause for rejection.
    Repeated rows get the same fitness.  A column named fitness is replaced.
    """
    docs = docs.drop("fitness")
    typical = (marks is not None and typical_beginnings(docs, marks)) or frozenset(b for w in INSULTS for b in beginnings(w))
    keyed = docs.select("text", F.xxhash64("doc_id", "text").alias("row"))
    patterns = stored(map_batches(keyed, _patterns(typical), "row long, pattern int"), "votes")
    counts = dict(patterns.groupBy("pattern").count().collect())
    bad = label_model(counts)
    unfit = F.col("pattern").isin([p for p in counts if bad[p] >= 0.5])
    sizes = [sum(n for p, n in counts.items() if (bad[p] >= 0.5) == kind) for kind in (False, True)]
    share = F.when(unfit, SAMPLE / max(1, sizes[True])).otherwise(SAMPLE / max(1, sizes[False]))
    # About 2 * SAMPLE rows, whatever the size of the corpus.
    drawn = patterns.where(F.pmod(F.xxhash64("row"), F.lit(1 << 30)) < share * (1 << 30)).select("row").distinct()
    rows = map_batches(keyed.join(F.broadcast(drawn), "row").dropDuplicates(["row"]), _examples(typical, bad), "row long, label double, places array<long>, amounts array<double>").orderBy("row").collect()
    offset = WORDS + len(LABELLERS)
    examples = [(x.label, np.array([*x.places, offset]), np.array([*x.amounts, 1.0])) for x in rows]
    return map_batches(docs, _score(typical, train(examples)), _with(docs, "fitness double"))


def _with(docs: DataFrame, column: str) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), column])


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Fitness of every document and whether it is kept."""
    scored = with_fitness(documents(spark, folder).select("doc_id", "text"), spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.select("doc_id", "fitness", (F.col("fitness") >= 0.5).alias("keep"))
