"""Periodic runs against a plain search over all periods."""

from __future__ import annotations

import random

import pytest
from faregrid.llm import periodic_runs


def plain(words):
    """All runs (start, length, period) by trying every period at every word."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            size = end + period - start
            if size >= max(6, 4 * period) and not any(words[start : end + period - d] == words[start + d : end + period] for d in range(1, period)):
                found.append((start, size, period))
            start = end + 1
    return sorted(found)


def collapsed(words, runs):
    drop = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in drop)


@pytest.mark.parametrize("tile, periods", [(1 << 16, 32), (1, 1), (4, 2)])
def test_runs_are_those_of_a_plain_search(documents, monkeypatch, tile, periods):
    # Small tiles cut even these short texts into many fragments.
    monkeypatch.setattr(periodic_runs, "TILE", tile)
    monkeypatch.setattr(periodic_runs, "TILE_PERIODS", periods)
    rng, texts = random.Random(tile), ["", None, " \n", "a", "a a a a a", "b a a a a a a", "x " * 3000]
    for _ in range(120):
        words = []
        while rng.random() < 0.8:
            part = [rng.choice("ab" if rng.random() < 0.6 else "abcdefgh") for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 13]))]
            words += part * rng.choice([1, 1, 2, 4, 5, 9]) + part[: rng.randint(0, len(part))]
        texts.append(rng.choice([" ", "\t\n", "  "]).join(words[:300]))
    rows = [(i, x) for i, x in enumerate(texts)] + [(None, texts[9]), (9, texts[9])]
    found = periodic_runs.without_repetitions(documents(*rows)).withColumn("most", periodic_runs.most_repeated("runs")).collect()
    assert len(found) == len(rows)
    for r in found:
        words = (texts[9 if r.doc_id is None else r.doc_id] or "").split()
        runs = plain(words) if len(words) < 1000 else [(0, 3000, 1)]
        assert [tuple(x) for x in r.runs] == runs and r.n_words == len(words)
        assert r.text == collapsed(words, runs)
        best = min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=None)
        assert (r.most and tuple(r.most)) == best


def test_no_documents(documents):
    assert periodic_runs.without_repetitions(documents((1, "a")).where("doc_id > 1")).count() == 0
