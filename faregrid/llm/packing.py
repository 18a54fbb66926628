"""Packed token matrices: documents as token ids in rows of equal length, almost without padding.

Tokenised documents are packed where they are read.  A task gathers a bounded
number of tokens, cuts documents longer than a row into pieces, and places the
pieces by best-fit decreasing: the longest first, each into the row whose free
space it fills best.  A segment tree over the amounts of free space finds that
row in a number of steps logarithmic in the row length.

Every matrix comes with the cumulative lengths of its segments, for attention that
stays within a document, and with positions that start again at each segment.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from faregrid.llm.common import documents, few_rows, map_batches

#: Tokens in a row, and rows in a matrix.
ROW = 2048
ROWS = 256
#: Tokens that a task packs together.
GATHERED = 8_000_000
#: Words whose ids a task remembers.
REMEMBERED = 500_000

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space next to a space may belong to one token with it; elsewhere a space starts a token.
_JOINED = re.compile(r"\s | \s| $")


@lru_cache(1)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = map(bytes.split, ranks.splitlines())
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


class Tokens:
    """Token ids as little-endian bytes.  Words come again and again, so their ids are remembered."""

    def __init__(self, ranks: bytes):
        self.encoding = encoding(ranks)
        #: The first free id fills the end of rows.
        self.padding = self.encoding.max_token_value + 1
        self.kind = np.dtype("<u2" if self.padding < 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), self.kind).tobytes()

    def of(self, text: str) -> bytes:
        if _JOINED.search(text):
            return self._ids(text)
        first, *rest = text.split(" ")
        known, out = self.known, [self._ids(first)]
        for word in rest:
            ids = known.get(word)
            if ids is None:
                ids = known[word] = self._ids(" " + word)
            out.append(ids)
        if len(known) > REMEMBERED:
            known.clear()
        return b"".join(out)


class FreeSpace:
    """Rows by their free space, in a segment tree that counts them."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.counts, self.rows = [0] * (2 * self.leaves), [[] for _ in range(size + 1)]

    def _add(self, space: int, by: int) -> None:
        node = space + self.leaves
        while node:
            self.counts[node] += by
            node >>= 1

    def put(self, row: int, space: int) -> None:
        self.rows[space].append(row)
        self._add(space, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """A row with the smallest free space of at least ``least``, and that space."""
        node = least + self.leaves
        while not self.counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
            if node & (node - 1) == 0:
                return None
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        space = node - self.leaves
        self._add(space, -1)
        return self.rows[space].pop(), space


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """The indices of ``lengths`` by rows of ``size``, longest first."""
    free, rows = FreeSpace(size), []
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        row, space = free.take(lengths[i]) or (len(rows), size)
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        if space > lengths[i]:
            free.put(row, space - lengths[i])
    return rows


SCHEMA = "rows int, ids binary, cumulative_lengths array<int>, positions binary, doc_ids array<long>, pieces array<int>"
_SCHEMA = pa.schema([("rows", pa.int32()), ("ids", pa.binary()), ("cumulative_lengths", pa.list_(pa.int32())), ("positions", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("pieces", pa.list_(pa.int32()))])


def matrices(docs: list[tuple[int | None, bytes]], size: int, kind: np.dtype, padding: int) -> Iterator[pa.RecordBatch]:
    """The packed matrices of tokenised documents."""
    pieces = [(doc, k, tokens[at : at + size * kind.itemsize]) for doc, tokens in docs for k, at in enumerate(range(0, len(tokens), size * kind.itemsize))]
    packed = best_fit([len(x) // kind.itemsize for _, _, x in pieces], size)
    for start in range(0, len(packed), ROWS):
        rows, ids, lengths, names, numbers = packed[start : start + ROWS], [], [], [], []
        for row in rows:
            left = size
            for i in row:
                doc, k, tokens = pieces[i]
                ids.append(tokens)
                lengths.append(len(tokens) // kind.itemsize)
                names.append(doc)
                numbers.append(k)
                left -= lengths[-1]
            if left:
                ids.append(np.full(left, padding, kind).tobytes())
                lengths.append(left)
                names.append(None)
                numbers.append(-1)
        ends = np.cumsum([0, *lengths])
        positions = np.arange(ends[-1]) - np.repeat(ends[:-1], lengths)
        row = {"rows": len(rows), "ids": b"".join(ids), "cumulative_lengths": ends.tolist(), "positions": positions.astype("<u2" if size <= 1 << 16 else "<u4").tobytes(), "doc_ids": names, "pieces": numbers}
        yield pa.RecordBatch.from_pylist([row], _SCHEMA)


def _pack(ranks: bytes, size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = Tokens(ranks)
        held, total = [], 0
        for batch in few_rows(batches):
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                held.append((doc, tokens.of(text or "")))
                total += len(held[-1][1]) // tokens.kind.itemsize
                if total >= GATHERED:
                    yield from matrices(held, size, tokens.kind, tokens.padding)
                    held, total = [], 0
        yield from matrices(held, size, tokens.kind, tokens.padding)

    return run


def packed(docs: DataFrame, vocabulary: str | None = None, size: int = ROW) -> DataFrame:
    """The texts of ``docs`` (doc_id, text) as packed matrices, one in each row.

    ``ids`` holds ``rows`` rows of ``size`` token ids, 16 bits each if the
    vocabulary allows, else 32; ``positions`` has the same shape.  Segment i lies
    between ``cumulative_lengths`` i and i + 1 and is piece ``pieces[i]`` of document
    ``doc_ids[i]``; the pieces of a document in order are all its tokens.  Padding
    is a segment of piece -1.  Null and empty texts have no tokens and so no
    segment; repeated rows are packed each.  Other columns are ignored.

    ``vocabulary`` is a file of byte-pair ranks, by default the one in the folder
    that TOKENIZER_DIR names.  The caller's machine reads it.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        return map_batches(docs.select("doc_id", "text"), _pack(file.read(), size), SCHEMA)


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed matrices of token ids."""
    return packed(documents(spark, folder))
