"""Packing: every id lands in exactly one place, and windows fill up."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm.packing import pack, padding, token_pieces, window_patterns


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


TEXTS = [
    None, "", " ", "One two, three's 42!", "a\x1cb\x85c d　e", "e ́x <|endoftext|>y", "ΑΣ ΑΣ. İ",
    "line\r\none\ttwo\n\n\nthree", "word " * 5000, "x" * 3000, "🙂🙂 ﬁn",
    "ciónmente, Ñandú naïve. \u1112\u1161\u11ab \u212bngström \u01c5 J\u030co 日本,",
]


def test_pieces_hold_the_tokenizers_ids(spark, tokenizer_json):
    docs = spark.createDataFrame([(i, t, "a", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, length string, start int")
    found = {}
    for r in token_pieces(docs, tokenizer_json, capacity=64).orderBy("doc_id", "start").collect():
        ids = np.frombuffer(r.ids, dtype="<u4").tolist()
        assert r.length == len(ids) <= 64 and r.start == len(found.setdefault(r.doc_id, []))
        found[r.doc_id] += ids
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert found == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(TEXTS)}


def test_sequences_are_gapless_and_nearly_full(spark):
    rng = random.Random(3)
    lengths = [rng.choice([64, rng.randint(1, 64)]) for _ in range(3000)] + [7] * 1500
    pieces = spark.createDataFrame([(i % 50, n, None) for i, n in enumerate(lengths)], "doc_id long, length long, offset_ string")
    rows = pack(pieces, 64).collect()
    assert sorted((r.doc_id, r.length) for r in rows) == sorted((i % 50, n) for i, n in enumerate(lengths))
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    totals = []
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        totals.append(end)
    assert max(totals) <= 64
    assert sum(padding(t, 64) for t in totals) < 0.02 * sum(lengths)


def test_a_window_is_filled_as_well_as_any_choice_can():
    assert window_patterns({50: 1, 30: 1, 14: 1, 7: 2, 1: 1}, 64)[0] == ({50: 1, 14: 1}, 1)
    assert window_patterns({3: 40}, 10) == [({3: 3}, 13), ({3: 1}, 1)]
    assert window_patterns({}, 10) == []


def test_an_empty_table_stays_empty(spark):
    assert pack(spark.createDataFrame([], "doc_id long, length long"), 8).collect() == []
