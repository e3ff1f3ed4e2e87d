"""Byte-pair encoding: the same ids and texts as the tokenizer's own library gives."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm.bpe import PairMerges, decode_ids, encode_texts
from ledgerline.llm.queries import tokenizer_rules, token_digests


@pytest.fixture(scope="module")
def rules():
    return tokenizer_rules()


# Made up: odd spacing, marks, letters outside ASCII, control tokens and very long runs.
TEXTS = [
    None, "", " ", "\n", "One two, three's 42!", "a\x1cb\x85c d　e\r\nf", "e ́x <|endoftext|>y<|startoftext|>",
    "ΑΣ ΑΣ. İ ß ẞ K Å", "x" * 40_000, "ab" * 9_000 + "c", "🙂🙂 ﬁn 日本, ciónmente. Ñandú naïve", "word " * 5000, ",.", "<|ENDOFTEXT|>",
]


def test_ids_and_texts_equal_the_librarys(spark, rules):
    docs = spark.createDataFrame([(i, t, "a", 1) for i, t in enumerate(TEXTS)] + [(None, "a b", None, 2)] * 2, "doc_id long, text string, ids string, id int")
    found = decode_ids(encode_texts(docs, rules), rules).collect()
    assert len(found) == len(TEXTS) + 2
    library = Tokenizer.from_str(rules)
    for row in found:
        ids = library.encode("a b" if row.doc_id is None else TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == ids
        assert row.text == library.decode(ids, skip_special_tokens=False)


def test_unknown_ids_and_nulls_decode_to_nothing(spark, rules):
    rows = [(1, np.array([320, 4_000_000, 320], dtype="<u4").tobytes()), (2, None)]
    found = {r.doc_id: r.text for r in decode_ids(spark.createDataFrame(rows, "doc_id long, ids binary"), rules).collect()}
    assert found == {1: "a</w> a</w>", 2: ""}


def merged_by_scanning(word, ranks):
    parts = list(word)
    while found := [(ranks[pair], i) for i, pair in enumerate(zip(parts, parts[1:])) if pair in ranks]:
        i = min(found)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def test_the_leftmost_lowest_pair_merges_first():
    rng = random.Random(5)
    vocabulary, merges = {"a": 0, "b": 1, "c": 2}, []
    while len(merges) < 60:
        left, right = rng.choice(list(vocabulary)), rng.choice(list(vocabulary))
        if left + right not in vocabulary:
            vocabulary[left + right] = len(vocabulary)
            merges.append([left, right])
    words = ["".join(rng.choices("abc", k=rng.randint(1, 70))) for _ in range(2000)]
    ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
    for word, ids in zip(words, PairMerges(vocabulary, merges, "", "abc").merge(words)):
        assert np.frombuffer(ids, dtype="<u4").tolist() == [vocabulary[part] for part in merged_by_scanning(word, ranks)]


def test_every_document_has_a_digest(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = token_digests(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(len(r.ids_sha256) == len(r.decoded_sha256) == 64 and r.n_tokens >= 0 for r in rows)


def test_an_empty_table_stays_empty(spark, rules):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), rules).collect() == []
