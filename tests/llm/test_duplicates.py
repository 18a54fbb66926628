"""Similarity join and passage removal against brute force, on made-up texts with nulls, ties and repeats."""

from __future__ import annotations

import hashlib
import random

import pytest
from faregrid.llm import ngram_join, substring_dedup, suffix_dedup

LAST = 2**63 - 1


def made_up(seed: int, letters: str = "abcdefgh", n: int = 60) -> list[tuple]:
    """Texts that share passages, copies with a few changed words, and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(letters) for _ in range(rng.randint(1, 6)))
    base = [[word() for _ in range(rng.choice((3, 8, 20, 60, 200)))] for _ in range(12)]
    rows = [(900, None), (901, ""), (902, " \t\n"), (903, "One"), (904, "one"), (None, "no id here"), (905, "xy " * 300), (906, "xy " * 299)]
    for i in range(n):
        text = list(rng.choice(base))
        for _ in range(rng.choice((0, 0, 1, 2, 9))):
            text[rng.randrange(len(text))] = word()
        text = text + rng.choice(base)[:30] if rng.random() < 0.3 else text
        rows.append((rng.randrange(10**6), rng.choice((" ", "  ", "\n")).join(text)))
    return rows + rows[-3:]


@pytest.mark.parametrize("n, percent", [(3, 70), (4, 85), (5, 80)])
def test_similar_documents_are_those_of_all_pairs(documents, n, percent):
    rows = made_up(n)
    sets = []
    for _, text in rows:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i : i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    found = ngram_join.similar_documents(documents(*rows), n, percent).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(str((rows[i][0], len(sets[i]), least[group[i]])) for i in range(len(rows)))


def test_groups_over_many_blocks_stay_whole(documents, monkeypatch):
    groups = lambda: sorted(map(str, ngram_join.similar_documents(documents(*made_up(2)), n=3, percent=70).collect()))
    whole = groups()
    monkeypatch.setattr(ngram_join, "BLOCK_NGRAMS", 100)
    monkeypatch.setattr(ngram_join, "FEW", 20)
    assert groups() == whole


def test_segments_leave_no_similar_pair_out():
    rng = random.Random(5)
    bands = ngram_join.Bands(80)
    import numpy as np

    for size in (5, 9, 14, 30, 77, 300):
        a = np.array(rng.sample(range(2**60), size), np.uint64)
        changed = bands.differences(2 * size) // 2
        b = np.concatenate([a[changed:], np.array(rng.sample(range(2**61, 2**62), changed), np.uint64)])
        band = bands.of(size)
        if bands.plan(band)[0]:
            common = set(bands.subsets(a, band).tolist()) & set(bands.subsets(b, band).tolist())
            assert len(common) > bands.spare(size, band)


def test_one_document_of_each_group_stays(documents, words):
    rows = [(3, words(0, 90)), (1, words(0, 90)), (2, words(0, 91)), (4, words(500, 40)), (5, None), (None, words(0, 90))]
    assert sorted(str(r.doc_id) for r in ngram_join.one_of_each(documents(*rows)).collect()) == ["1", "4", "5"]


def test_repeats_go_and_shared_ids_do_no_harm(documents, words):
    twice = [(1, words(0, 90)), (1, words(0, 90)), (2, words(0, 91))]
    nameless = [(None, words(200, 60))] * 3 + [(None, words(200, 61))]
    shared = [(7, words(400, 50)), (7, words(600, 50)), (6, words(400, 50))]
    kept = ngram_join.one_of_each(documents(*twice, *nameless, *shared)).collect()
    found = sorted((str(r.doc_id), r.text.split()[0]) for r in kept)
    assert found == [("1", "w0"), ("6", "w400"), ("7", "w600"), ("None", "w200")]


def test_word_passages_of_earlier_documents_go(documents):
    rows = made_up(2)
    key = lambda i: LAST if i is None else i
    first: dict = {}
    for i, text in rows:
        w = (text or "").encode().split()
        for j in range(len(w) - 12):
            first[tuple(w[j : j + 13])] = min(key(i), first.get(tuple(w[j : j + 13]), LAST))
    want = []
    for i, text in rows:
        w = (text or "").encode().split()
        gone = {k for j in range(len(w) - 12) if first[tuple(w[j : j + 13])] < key(i) for k in range(j, j + 13)}
        want.append((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    found = substring_dedup.without_repeats(documents(*rows)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))
    assert sum(x[2] for x in want) > 0


def test_byte_passages_seen_earlier_go(documents):
    rows = made_up(3, "aé")
    seen: dict = {}
    want = []
    for i, text in sorted(set(rows), key=lambda r: LAST if r[0] is None else r[0]):
        b, gone = (text or "").encode(), set()
        for j in range(len(b) - 99):
            if seen.setdefault(b[j : j + 100], (i, j)) != (i, j):
                gone.update(range(j, j + 100))
        spans = sum(k - 1 not in gone for k in gone)
        kept = bytes(x for k, x in enumerate(b) if k not in gone)
        want += [(i, len(b), len(gone), spans, hashlib.sha256(kept).hexdigest())] * rows.count((i, text))
    for together in (50_000, 1):
        found = suffix_dedup.without_repeats(documents(*rows), together=together).collect()
        assert sorted(str((*r[:4], hashlib.sha256(r.kept).hexdigest())) for r in found) == sorted(map(str, want))


def test_empty_tables(documents):
    none = documents((1, "x")).where("doc_id = 2")
    for operator in (ngram_join.similar_documents, ngram_join.one_of_each, substring_dedup.without_repeats, suffix_dedup.without_repeats):
        assert operator(none).count() == 0
