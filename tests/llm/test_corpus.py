"""Decontamination, archives, mixing, fingerprints, packing, quality and language on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from faregrid.llm import decontamination, fingerprints, language, ngram_join, packing, quality, source_mix, warc


@pytest.mark.parametrize("function", [ngram_join._subsets(5, 80), quality._beginnings, quality._examples(frozenset(), np.zeros(32))], ids=["subsets", "beginnings", "examples"])
def test_large_batches_of_texts_take_no_more_memory(words, function):
    def peak(n):
        texts = [words(200 * i, 200) for i in range(n)]
        batch = pa.RecordBatch.from_pydict({"text": texts, "toxic": [0] * n, "row": list(range(n))})
        tracemalloc.start()
        try:
            for _ in function(iter([batch])):
                pass
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    peak(10)
    assert peak(4000) < 2.5 * peak(500)


def test_items_are_found_inside_long_documents(spark, documents, words):
    items = spark.createDataFrame([(1, words(0, 40)), (2, words(100, 30)), (3, "Three short words"), (4, None), (5, "")], "item_id long, text string")
    changed = words(0, 40).replace("w39", "x").upper().replace(" ", ", ")
    rows = [(1, f"{words(1000, 3000)} {changed} {words(5000, 3000)}"), (2, words(100, 15)), (3, "before three short words after"), (4, None), (5, ""), (6, words(0, 40)), (6, words(0, 40))]
    found = decontamination.contained_items(documents(*rows), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (3, 3), (6, 1), (6, 1)]
    assert sorted(r.doc_id for r in decontamination.without_items(documents(*rows), items).collect()) == [2, 4, 5]
    assert decontamination.contained_items(documents(*rows), items.where("item_id > 9")).count() == 0


def test_archives_give_back_all_pages(spark, workdir):
    long = "<p>é</p>" * 40
    rows = [(5, "http://a/ b", long), (2, None, long), (9, "http://c", long), (3, "http://d", "short"), (4, "http://e", "short"), (7, "http://f", None), (None, "http://g", long)]
    rows += [(100 + i, f"http://h/{i}", f"{i} " * 5000) for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = []
    for name in "ab":
        manifest = warc.write_archive(pages.repartition(4), f"{workdir}/{name}", shard_bytes=200_000, file_bytes=3000)
        archives.append(sorted(map(tuple, manifest.collect())))
        assert not [x for x in os.listdir(f"{workdir}/{name}") if x.startswith("_writing")]
    assert archives[0] == archives[1] and len(archives[0]) > 5
    found = {r.page_id: r for r in warc.read_archive(spark, f"{workdir}/a").collect()}
    assert {i: (bytes(r.payload).decode() if r.payload is not None else None, r.refers_to) for i, r in found.items()} == {i: (None, 2) if text == long and i != 2 else (text or "", None) for i, _, text in rows}
    assert all(found[i].payload_digest == hashlib.sha256((text or "").encode()).hexdigest() for i, _, text in rows)


def test_archive_shards_stay_even_with_odd_ids(spark, workdir):
    rows = [(i, None, f"{i} " * 500, "x") for i in range(60)] + [(2**60, None, "far", "x")] + [(None, None, f"n{i} " * 500, "x") for i in range(60)] + [(7, None, "7 " * 500, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string")
    manifest = warc.write_archive(pages, f"{workdir}/odd", shard_bytes=10_000).collect()
    assert sum(r.records for r in manifest) == len(rows) and len({r.shard for r in manifest}) > 12 and max(r.records for r in manifest) < 25
    found = warc.read_archive(spark, f"{workdir}/odd").collect()
    assert sorted(bytes(r.payload).decode() for r in found) == sorted(html for _, _, html, _ in rows)
    warc.write_archive(pages.limit(0), f"{workdir}/empty")
    assert warc.read_archive(spark, f"{workdir}/empty").count() == 0


def test_sources_come_near_their_targets(documents, words):
    rng = random.Random(4)
    rows = [(i, words(0, rng.randint(0, 300)), None, rng.choice(["a", "a", "a", "b", "c", "d", None])) for i in range(600)] + [(-1, None, None, "a"), (-2, "x", None, "e")]
    found = source_mix.mixed_words(documents(*rows), shard=5000).collect()
    sources = dict((r[0], r[3]) for r in rows)
    sizes, taken, targets = {}, {}, {}
    for r in found:
        s = sources[r.doc_id]
        sizes[s], taken[s], targets[s] = sizes.get(s, 0) + r["size"], taken.get(s, 0) + r.taken, r.target
        assert 0 <= r.taken <= 3 * r["size"]
    # By hand: sources in order have weights 5, 2, 1, 5, 2, 1, and what exceeds three times a source goes to the others.
    weights, want, rest = dict(zip(["a", "b", "c", "d", "e", None], (5, 2, 1, 5, 2, 1))), {}, sum(sizes.values())
    while over := [s for s in weights if s not in want and rest * weights[s] / sum(w for t, w in weights.items() if t not in want) > 3 * sizes[s]]:
        for s in over:
            want[s] = 3 * sizes[s]
        rest = sum(sizes.values()) - sum(want.values())
    want |= {s: rest * weights[s] / sum(w for t, w in weights.items() if t not in want) for s in weights if s not in want}
    assert targets == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 64 + 0.01 * want[s] for s in want if s != "e")
    again = source_mix.mixed_words(documents(*reversed(rows)), shard=5000).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, found))
    assert source_mix.mixed_documents(documents(*rows)).columns == ["doc_id", "text", "lang", "source", "row"]


def test_quotas_are_those_of_the_highest_quotients(spark):
    rng = random.Random(8)
    targets = {f"s{i}": rng.random() ** 4 * 3000 for i in range(25)}
    found = source_mix.block_quotas(spark.createDataFrame([(s, 1, t) for s, t in targets.items()], "source string, source_size long, target double"), 100).collect()
    seats = dict.fromkeys(targets, 0)
    for _ in range(round(sum(targets.values()) / 100)):
        seats[max(seats, key=lambda s: targets[s] / (2 * seats[s] + 1))] += 1
    assert {r.source: r.blocks for r in found} == seats


def test_fingerprints_follow_edits(documents, words):
    rows = [(i, words(1000 * i, 400)) for i in range(9000, 9010)] + [(8, None), (9, ""), (10, "One"), (11, words(9000_000, 400)), (None, "last")]
    found = {r.doc_id: r for r in fingerprints.fingerprints(documents(*rows)).collect()}
    order = [None, *sorted((i for i, _ in rows if i is not None), reverse=True)]
    texts = {i: t or "" for i, t in rows}
    for i, after in zip(order, order[1:] + order[:1]):
        third = len(texts[i]) // 3
        edited = texts[i][: len(texts[i]) - third] + texts[after][:third]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert found[11].fingerprint == found[9000].fingerprint and found[8].fingerprint == ""
    assert all(0.3 < found[i].near_edited < 0.7 and found[i].near_next == 0 for i in range(9001, 9010))


def test_packed_tokens_give_back_the_texts(documents, words):
    rng = random.Random(2)
    rows = [(i, words(rng.randint(0, 99), rng.randint(1, 90)) + rng.choice(["", " ", "\n  x", " 　é"])) for i in range(80)] + [(80, words(0, 900)), (81, None), (82, "")]
    parts: dict = {}
    for r in packing.packed(documents(*rows), size=64).collect():
        ids, positions, ends = np.frombuffer(r.ids, "<u2"), np.frombuffer(r.positions, "<u2"), r.cumulative_lengths
        assert len(ids) == len(positions) == 64 * r.rows == ends[-1]
        for a, b, doc, piece in zip(ends, ends[1:], r.doc_ids, r.pieces):
            assert positions[a:b].tolist() == list(range(b - a)) and a // 64 == (b - 1) // 64
            if piece >= 0:
                parts[doc, piece] = ids[a:b].tolist()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        encoding = packing.encoding(file.read())
    for doc, text in rows:
        ids = [x for (i, _), piece in sorted(parts.items()) if i == doc for x in piece]
        assert ids == encoding.encode_ordinary(text or "")


def test_best_fit_is_that_of_a_plain_search():
    rng = random.Random(3)
    lengths = [rng.randint(1, 50) for _ in range(300)]
    space: list[int] = []
    for n in sorted(lengths, reverse=True):
        fits = [s for s in space if s >= n]
        if fits:
            space[space.index(min(fits))] -= n
        else:
            space.append(50 - n)
    rows = packing.best_fit(lengths, 50)
    assert sorted(50 - sum(lengths[i] for i in row) for row in rows) == sorted(space)


def test_unfit_documents_are_told_from_fit_ones(spark, documents):
    """Prose and junk are made up from random syllables."""
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choice(["ba", "ko", "ri", "te", "su"]) for _ in range(rng.randint(1, 4))) for _ in range(n))
    good = [(i, prose(100)) for i in range(300)] + [(900, None), (901, ""), (902, "ok")]
    bad = [(1000 + i, " ".join(w + "###" for w in prose(80).split())) for i in range(30)]
    bad += [(2000 + i, " ".join(w + "!!" for w in prose(80).upper().split())) for i in range(30)]
    bad += [(3000 + i, "\n".join([prose(9)] * 9)) for i in range(30)] + [(4000 + i, prose(50) + " stupid idiot " + prose(50)) for i in range(30)]
    found = {r.doc_id: r.fitness for r in quality.with_fitness(documents(*good, *bad)).collect()}
    assert sum(found[i] >= 0.5 for i, _ in good) >= 0.98 * len(good)
    assert sum(found[i] < 0.5 for i, _ in bad) >= 0.95 * len(bad)


def test_insults_count_by_their_share_in_every_language(spark, documents):
    """Texts, marks and the insults "zubrak" and "molvek" are made up for the test."""
    rng = random.Random(8)
    prose = lambda n: ["".join(rng.choice(["ba", "ko", "ri", "te", "su"]) for _ in range(rng.randint(1, 4))) for _ in range(n)]

    def text(n, *insults):
        words = prose(n)
        for insult in insults:
            words.insert(n // 2 + rng.randrange(20), insult)
        return " ".join(words)

    plain = [(i, text(100)) for i in range(200)]
    mention = [(1000 + i, text(600, rng.choice(["pig", "fool", "ugly", "trash", "zubrak"]))) for i in range(60)]
    toxic = [(2000 + i, text(rng.choice([80, 600]), *["zubrak", "molvek"] * 2)) for i in range(60)]
    marks = [(i, int(i >= 2000)) for i, _ in plain + mention + toxic if i % 2]
    found = {r.doc_id: r.fitness for r in quality.with_fitness(documents(*plain, *mention, *toxic), spark.createDataFrame(marks, "doc_id long, toxic int")).collect()}
    assert all(found[i] >= 0.5 for i, _ in plain + mention)
    assert all(found[i] < 0.5 for i, _ in toxic)


def test_languages_of_unseen_texts(documents):
    """Each made-up language has syllables of its own."""
    rng = random.Random(7)
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["ß", "urg", "schn"], "cc": ["é", "oux", "gne"]}
    text = lambda lang, n: " ".join("".join(rng.choice(syllables[lang]) for _ in range(3)) for _ in range(n))
    rows = [(i, text(lang, rng.randint(1, 60)), lang, None) for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    rows += [(900, None, "aa", None), (901, "12 !", "aa", None), (902, text("aa", 9), None, None), (903, "½ ²", "aa", None)]
    learn = lambda rows: {r.doc_id: r for r in language.with_language(documents(*rows).selectExpr("*", "coalesce(doc_id % 5 = 0, false) held_out")).collect()}
    found, renumbered = learn(rows), learn([(r[0] + 5000, *r[1:]) for r in rows])
    assert all(renumbered[i + 5000].lang_pred == r.lang_pred for i, r in found.items())
    unseen = [r for r in rows[:180] if r[0] % 5 == 0]
    assert sum(found[i].lang_pred == lang for i, _, lang, _ in unseen) >= 0.97 * len(unseen)
    assert found[900].lang_pred == found[901].lang_pred == found[903].lang_pred == "und" and found[902].lang_pred == "aa"
    assert {r.lang_pred for r in language.with_language(documents((1, "x")).selectExpr("*", "false held_out")).collect()} == {"und"}
