"""Encoding with a SentencePiece model against the library itself."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
from faregrid.llm import pieces


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


TEXTS = ["", " ", "   ", "a  b", " a ", "▁a ▁", "\ta\r\nb\n\n", "\x00", "<s> </s> <unk> <0x0A>", "Zażółć 日本語 😀 ①", " " * 37 + "y" + " " * 9, "a" * 3000, "ha " * 999, "20000.5 - x_1"]


def test_ids_and_texts_are_those_of_the_library(library):
    own, rng = pieces.pieces(library.serialized_model_proto()), random.Random(3)
    names = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.get_piece_size())]
    made = ["".join(rng.choice(names) if rng.random() < 0.7 else rng.choice("  ab\n\té一😀①.") for _ in range(rng.randint(1, 9))) for _ in range(4000)]
    for text in TEXTS + made:
        ids = np.frombuffer(own.encode(text), np.int32).tolist()
        assert ids == library.encode(text), text
        assert own.decode(ids) == text.replace("▁", " ")
    for _ in range(3000):
        ids = [rng.choice([rng.randint(0, 300), rng.randint(0, 31999)]) for _ in range(rng.randint(0, 8))]
        assert own.decode(ids) == library.decode(ids), ids


def test_tables_are_encoded_and_decoded(spark, documents, library):
    rows = [(i, x) for i, x in enumerate(TEXTS)] + [(None, "no id"), (3, "same id"), (3, "same id"), (99, None)]
    found = pieces.decoded(pieces.encoded(documents(*rows))).collect()
    assert sorted(((r.doc_id, r.ids, r.text) for r in found), key=str) == sorted(((i, library.encode(x or ""), (x or "").replace("▁", " ")) for i, x in rows), key=str)
    assert pieces.encoded(documents(*rows).where("doc_id > 100")).count() == 0
    assert pieces.decoded(spark.createDataFrame([(1, None)], "doc_id long, ids array<int>")).first().text is None
