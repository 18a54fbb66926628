"""Passages that repeat themselves at a fixed distance, such as one phrase forty times over.

A run is a stretch of words in which words one period apart are equal, at least four
periods and six words long, and as long as possible.  Its period is its smallest one.

Periods are searched by octaves, those from 2^k to 2^(k+1) together.  For each octave a
text is cut into overlapping tiles of a width that grows with the periods, and every
tile is solved alone: at each boundary, 2^k words apart, hashes of the words that
follow tell which period the text can have there.  How far that period then reaches
from the boundary, forwards and backwards, are the values of the two Z-functions of the
boundary; they are read off for this one period instead of being computed for all.

So tiles yield fragments of runs.  Neighbouring tiles overlap by more than a period, hence
fragments of one run do too, and those of different runs with equal period don't.
Fragments are grouped by text and period and stitched where they overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregrid.llm.common import covered, map_batches, mix, stored, utf8

#: Periods and words that a run has at least.
PERIODS = 4
WORDS = 6
#: Words in a tile, or as many periods where these are long.
TILE = 1 << 16
TILE_PERIODS = 32
#: Odd factor of the rolling hash, and its inverse modulo 2^64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    """base^0 to base^(n - 1) modulo 2^64."""
    return _powers(base, 1 << n.bit_length())[:n]


def equal_from(words: np.ndarray, a: int, b: int) -> int:
    """How many words from a on equal those from b on, a being before b."""
    done, size = 0, 64
    while b + done < len(words):
        right = words[b + done : b + done + size]
        differ = right != words[a + done : a + done + len(right)]
        if differ.any():
            return done + int(differ.argmax())
        done, size = done + len(right), 2 * size
    return done


def repeats(words: np.ndarray, size: int) -> bool:
    """Whether the first ``size`` words consist of equal parts."""
    part, rest = 2, size
    while rest > 1:
        if part * part > rest:
            part = rest
        if rest % part == 0:
            step = size // part
            if np.array_equal(words[: size - step], words[step:size]):
                return True
            while rest % part == 0:
                rest //= part
        part += 1
    return False


def solve(words: np.ndarray, first: int, last: int, octave: int) -> Iterator[tuple[int, int, int]]:
    """(period, start, end) of the runs in a tile that its boundaries meet, as far as they lie in the tile.

    Boundaries lie 2^octave words apart from ``first`` to before ``last``.  A run holds at least
    three periods more than one period, so after some boundary the next 2^(octave + 1)
    words come again one period later, and only its period can be the first one for which
    they do.
    """
    step = 1 << octave
    size = 2 * step
    factors = powers(_BASE, len(words))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words.astype(np.uint64) + np.uint64(1)) * factors, dtype=np.uint64)])
    hashes = ((sums[size:] - sums[:-size]) * powers(_INVERSE, len(words) - size + 1))[first:]
    count = min(-(-(last - first) // step), (len(hashes) - 1) // step)
    if count <= 0:
        return
    table = np.zeros((count + 1) * step, np.uint64)
    known = hashes[: len(table)]
    table[: len(known)] = known
    table = table.reshape(-1, step)
    again = table[1:] == table[:-1, :1]
    again.reshape(-1)[max(0, len(known) - step) :] = False
    met = np.flatnonzero(again.any(axis=1))
    periods = step + again[met].argmax(axis=1)
    reached = {}
    for at, period in zip((first + met * step).tolist(), periods.tolist()):
        if at + size + period <= reached.get(period, 0):
            continue
        end = at + period + equal_from(words, at, at + period)
        reached = {period: end}
        if end - at - period < size or repeats(words[at:], period):
            continue
        start = at - equal_from(words[: at + period][::-1], 0, period)
        if end - start >= max(WORDS, PERIODS * period):
            yield period, start, end


def fragments(words: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """For each text, (period, start, end) of its runs or parts of them, found tile by tile.

    ``words`` are the texts' words as numbers from 0, one text after the other.  In every octave the
    texts that are long enough for it lie side by side, each closed by a number of its own,
    which no run can hold.
    """
    ends, found, octave = np.cumsum(lengths), [], 0
    while len(long := np.flatnonzero(lengths >= PERIODS << octave)):
        step = 1 << octave
        overlap, width = max(2 * PERIODS * step, -(-WORDS // step) * step), max(TILE, TILE_PERIODS * step)
        starts = np.cumsum([0, *(lengths[long] + 1)])
        line = np.concatenate([x for i in long for x in (words[ends[i] - lengths[i] : ends[i]], [-1 - i])])
        for core in range(0, len(line), width):
            low = max(0, core - overlap)
            for period, start, end in solve(line[low : core + width + overlap], core - low, core + width - low, octave):
                text = int(np.searchsorted(starts, low + start, "right")) - 1
                found.append((int(long[text]), period, low + start - int(starts[text]), low + end - int(starts[text])))
        octave += 1
    texts, *parts = np.array(sorted(found), np.int64).reshape(-1, 4).T
    cuts = np.searchsorted(texts, np.arange(len(lengths) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(cuts), pa.StructArray.from_arrays([pa.array(x) for x in parts], ["period", "start", "end"]))


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pc.ascii_trim_whitespace(batch.column("text"))
        words = pc.ascii_split_whitespace(pc.if_else(pc.equal(texts, ""), pa.scalar(None, texts.type), texts))
        lengths = np.asarray(words.value_lengths().fill_null(0))
        numbers = np.asarray(words.flatten().dictionary_encode().indices).astype(np.int64)
        joined = pc.binary_join(words, " ").fill_null("")
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), joined, pa.array(lengths, pa.int64()), fragments(numbers, lengths)], ["doc_id", "text", "n_words", "fragments"])


def stitched(found: DataFrame) -> DataFrame:
    """(key, runs) from the fragments (key, period, start, end) of runs: each run once, with start, length and period."""
    earlier = Window.partitionBy("key", "period").orderBy("start", "end")
    before = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("start") > before - F.col("period"), F.lit(True)).cast("int")
    parts = found.distinct().withColumn("new", new).withColumn("run", F.sum("new").over(earlier))
    runs = parts.groupBy("key", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    run = F.struct("start", (F.col("end") - F.col("start")).alias("length"), "period")
    return runs.groupBy("key").agg(F.sort_array(F.collect_list(run)).alias("runs"))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, runs in zip(utf8(batch.column("text")), batch.column("runs").to_pylist()):
            words = text.split()
            drop = covered(np.array([r["start"] + r["period"] for r in runs]), np.array([r["start"] + r["length"] for r in runs]), len(words))
            texts.append(b" ".join(words[i] for i in np.flatnonzero(~drop)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), batch.column("n_words"), batch.column("runs")], ["doc_id", "text", "n_words", "runs"])


RUNS = "array<struct<start: long, length: long, period: long>>"


def without_repetitions(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) with its runs, and its text with one period left of each.

    ``n_words`` counts the words of the whole text, which white space separates; ``runs``
    lists start (a word number from 0), length and period in words, by start and then period.
    A word stays unless a run holds it after the run's first period; what stays is
    joined by single spaces.  Null and empty texts have no words and become empty;
    repeated rows give the same result each, an empty table none.  Other columns are ignored.
    """
    tiled = map_batches(docs.select("doc_id", "text"), _tiles, "doc_id long, text string, n_words long, fragments array<struct<period: long, start: long, end: long>>")
    plain = tiled.where("size(fragments) = 0").select("doc_id", "text", "n_words", F.array().cast(RUNS).alias("runs"))
    # Equal texts have equal runs, so a text's digest stands for it and copies need no id.
    found = stored(tiled.where("size(fragments) > 0").withColumn("key", F.unhex(F.md5("text"))), "run-fragments")
    runs = stitched(found.select("key", F.explode("fragments").alias("f")).select("key", "f.*"))
    joined = found.select("key", "doc_id", "text", "n_words").join(runs, "key").drop("key")
    return plain.union(map_batches(joined, _collapse, f"doc_id long, text string, n_words long, runs {RUNS}"))


def most_repeated(runs: str) -> Column:
    """The run with the most periods in a column of runs, the first one among equals; null without runs."""
    more = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    return F.reduce(runs, F.get(F.col(runs), F.lit(0)), lambda best, run: F.when(more(best, run), run).otherwise(best))
