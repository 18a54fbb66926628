"""Texts to the ids of a SentencePiece byte-pair model and back.

A byte-pair model merges the best neighbours again and again.  What comes out is
also fixed by a local rule: a sequence of pieces is the encoding exactly if no two
neighbours in it would have merged across their border.  So every prefix of a text
has one last piece, and a table of these is filled from left to right: an automaton
gives the pieces that end at a position, and the one that is compatible with the last
piece before it is right.  Read backwards, the table gives the ids, in time
linear in the length of the text.

Where no piece has the two characters on both sides of a place, texts can be cut.
So they fall into words that are encoded alone, and common words are remembered.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.llm.common import documents, map_batches

SPACE = "▁"
#: Words, and pairs of pieces, that a task remembers.
REMEMBERED = 500_000
#: Rows that a task turns into Python objects together.
ROWS = 256
#: Longer words are not remembered.
LONG = 48


def words_of(names: Iterable[str]) -> re.Pattern:
    """What matches, one after the other, the parts of a text that no piece crosses.

    Characters that are neighbours in some piece belong to one class, and a part has
    characters of one class with the spaces before them.
    """
    classes: dict[str, set[str]] = {}
    for name in names:
        word = name.lstrip(SPACE)
        if SPACE in word:
            return re.compile(".+", re.DOTALL)
        joined = set(word).union(*(classes.get(x, ()) for x in word))
        if len(name) > 1 and word and classes.get(word[0]) != joined:
            classes.update(dict.fromkeys(joined, joined))
    kinds = {id(x): "".join(sorted(x)) for x in classes.values()}.values()
    return re.compile("|".join([*(f"{SPACE}*[{re.escape(x)}]+" for x in kinds), f"{SPACE}+", "."]), re.DOTALL)


class Pieces:
    """The pieces of a model, with the merges from which each comes."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.model.get_piece_size()
        names = [self.model.id_to_piece(i) for i in range(size)]
        special = [self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i) for i in range(size)]
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(self.model.is_byte(i) for i in self.bytes):
            raise ValueError("the model has no pieces for single bytes")
        self.ids = {name: i for i, name in enumerate(names) if not special[i]}
        self.scores = {name: self.model.get_score(i) for name, i in self.ids.items()}
        self.split = words_of(self.ids)
        self.controls = {i for i in range(size) if self.model.is_control(i)}
        self.leading = [name[:1] == SPACE for name in names]
        self.surface = [" ⁇ ".encode() if special[i] else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
        for b, i in enumerate(self.bytes):
            self.surface[i] = bytes([b])
        self.automaton = ahocorasick.Automaton()
        for name in self.ids:
            self.automaton.add_word(name, name)
        self.automaton.make_automaton()
        self.history: dict[str, list[tuple[float, str, str]] | None] = {}
        self.fitting: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}

    def merges(self, piece: str) -> list[tuple[float, str, str]] | None:
        """The merges that make a piece from its characters: score, and the first and last symbol after it.

        None if merging the characters does not end in this piece.
        """
        if piece not in self.history:
            symbols, steps = list(piece), []
            while len(symbols) > 1:
                scores = [self.scores.get(a + b, -np.inf) for a, b in zip(symbols, symbols[1:])]
                best = max(range(len(scores)), key=scores.__getitem__)
                if scores[best] == -np.inf:
                    break
                symbols[best : best + 2] = [symbols[best] + symbols[best + 1]]
                steps.append((scores[best], symbols[0], symbols[-1]))
            self.history[piece] = steps if len(symbols) == 1 else None
        return self.history[piece]

    def fit(self, left: str, right: str) -> bool:
        """Whether two pieces, the first of which may be empty, stay apart when their characters are merged together.

        Both sides merge on their own, the better score first and the left side
        first among equals, unless a merge across the border is better at some time.
        """
        before, after = self.merges(left), self.merges(right)
        if after is None or not left:
            return after is not None
        end, start, i, j = left[-1], right[0], 0, 0
        while True:
            across = self.scores.get(end + start)
            a = before[i][0] if i < len(before) else None
            b = after[j][0] if j < len(after) else None
            if across is not None and (a is None or across > a) and (b is None or across >= b):
                return False
            if a is None and b is None:
                return True
            if b is None or (a is not None and a >= b):
                end, i = before[i][2], i + 1
            else:
                start, j = after[j][1], j + 1

    def last_pieces(self, word: str) -> list[str]:
        """For each prefix of a word, the last piece of its encoding.  A character that no piece has stays alone."""
        last, done, fitting = ["", *word], -1, self.fitting
        for end, piece in self.automaton.iter(word):
            if end != done:
                pair = last[end + 1 - len(piece)], piece
                fits = fitting.get(pair)
                if fits is None:
                    fits = fitting[pair] = self.fit(*pair)
                if fits:
                    last[end + 1], done = piece, end
        return last

    def word(self, word: str) -> bytes:
        """The ids of a word, as 32-bit integers."""
        last, at, ids = self.last_pieces(word), len(word), array("i")
        while at:
            piece = last[at]
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self.bytes[b] for b in reversed(piece.encode()))
            at -= len(piece)
        ids.reverse()
        return ids.tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text, as 32-bit integers."""
        text = self.model.normalize(text)
        if not text:
            return b""
        out, known = [], self.words
        for word in self.split.findall(text):
            ids = known.get(word)
            if ids is None:
                ids = self.word(word)
                if len(word) <= LONG:
                    known[word] = ids
            out.append(ids)
        for memory in (known, self.fitting):
            if len(memory) > REMEMBERED:
                memory.clear()
        return b"".join(out)

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that are no UTF-8 become a replacement character each."""
        runs = [[]]
        for i in ids:
            if i in self.controls:
                runs.append([])
            else:
                runs[-1].append(i)
        runs = [x for x in runs if x]
        if not runs:
            return ""
        parts = [b"".join(map(self.surface.__getitem__, x)) for x in runs]
        if self.leading[runs[0][0]]:
            parts[0] = parts[0][1:]
        return "".join(x.decode(errors="each-byte") for x in parts)


codecs.register_error("each-byte", lambda e: ("�", e.start + 1))


@lru_cache(1)
def pieces(model: bytes) -> Pieces:
    return Pieces(model)


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def _encode(model: bytes) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pieces(model)
        for batch in _slices(batches):
            ids = [known.encode(x or "") for x in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), tokens], ["doc_id", "ids"])

    return run


def _decode(model: bytes) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pieces(model)
        for batch in _slices(batches):
            texts = [None if x is None else known.decode(x) for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return run


def _model(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encoded(docs: DataFrame, model: str | None = None) -> DataFrame:
    """doc_id and ``ids`` of each row of ``docs`` (doc_id, text), without begin or end ids.

    They are those of the sentencepiece library for the byte-pair model in the
    file ``model``, by default the one in the folder that TOKENIZER_DIR names.  The
    caller's machine reads it.  The model needs pieces for single bytes and may not
    have symbols of the user's own.  Null and empty texts have no ids; repeated rows
    are encoded each, an empty table gives none.  Other columns are ignored.
    """
    return map_batches(docs.select("doc_id", "text"), _encode(_model(model)), "doc_id long, ids array<int>")


def decoded(tokens: DataFrame, model: str | None = None) -> DataFrame:
    """doc_id, ids and their ``text`` for each row of ``tokens`` (doc_id, ids); null ids give a null text."""
    return map_batches(tokens.select("doc_id", "ids"), _decode(_model(model)), "doc_id long, ids array<int>, text string")


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded and decoded again: number and digest of the ids, digest of the text."""
    numbers = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded(encoded(documents(spark, folder))).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(numbers.cast("binary"), 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")
    )
