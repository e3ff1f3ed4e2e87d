"""The shingle join against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from ledgerline.llm import ngram_join
from ledgerline.llm.ngram_join import Similarity, allocate, band_of, keep_one_of_each, signatures, similarity_classes

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(docs, similarity):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for doc, text in docs:
        words = WORDS.findall((text or "").translate(lower))
        n = similarity.words
        sets[doc] = {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    component, links = {d: d for d in sets}, dict.fromkeys(sets, 0)
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= similarity.percent * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                old, new = sorted((component[a], component[b]))[::-1]
                component = {d: new if c == old else c for d, c in component.items()}
    return {d: (len(s), component[d], links[d]) for d, s in sets.items()}


def made_up_corpus(seed):
    """Texts of made-up words: families of edited copies, odd texts, chance overlaps."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    docs = [None, "", " \t\n", "one", "ONE", "one two", "One  two\n", "É é", "é é", "a\x0bb c d e", "a b c d e"]
    for length in (5, 8, 9, 12, 20, 40, 90, 200, 700):
        for _ in range(3):
            base = rng.choices(vocabulary, k=length)
            for _ in range(rng.choice([1, 5, 12])):
                copy = list(base)
                for _ in range(rng.randint(0, max(1, length // 25))):
                    copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
                if rng.random() < 0.3:
                    copy = copy[: -max(1, length // 12)]
                docs.append(" ".join(copy))
    rng.shuffle(docs)
    return list(enumerate(docs))


@pytest.mark.parametrize("similarity", [Similarity(4, 85), Similarity(5, 80), Similarity(1, 60)])
def test_links_and_classes_equal_those_of_all_pairs(spark, similarity):
    docs = made_up_corpus(similarity.percent)
    rows = similarity_classes(spark.createDataFrame(docs, "doc_id long, text string"), similarity).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in rows} == brute_force(docs, similarity)


def test_one_deletion_segments_and_block_pairs_lose_no_link(spark, monkeypatch):
    allocate = ngram_join.allocate
    monkeypatch.setattr(ngram_join, "allocate", lambda similarity, band, sets: allocate(similarity, band, 10**9))
    monkeypatch.setattr(ngram_join, "FAMILY_BLOCK", 3)
    monkeypatch.setattr(ngram_join, "BUCKET_BLOCK", 4)
    assert ngram_join.allocate(Similarity(4, 85), 10, 0)[0] > 0
    docs = made_up_corpus(7)
    rows = similarity_classes(spark.createDataFrame(docs, "doc_id long, text string"), Similarity(4, 85)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in rows} == brute_force(docs, Similarity(4, 85))


def test_odd_rows(spark):
    text = "some words that are long enough to count here"
    docs = spark.createDataFrame(
        [(3, text, 1, "x"), (1, text, 2, None), (None, text, 3, "y"), (None, "alone", 4, "z"), (7, None, 5, "z"), (7, "", 6, "z")],
        "doc_id long, text string, key int, size string",
    )
    found = sorted(map(tuple, similarity_classes(docs).collect()), key=str)
    assert found == sorted([(3, 5, 1, 2), (1, 5, 1, 2), (None, 5, 1, 2), (None, 1, None, 0), (7, 0, 7, 0), (7, 0, 7, 0)], key=str)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.key for r in kept.collect()) == [2, 3, 4, 5, 6]
    assert similarity_classes(docs.limit(0)).collect() == []


@pytest.mark.parametrize("percent, small, large", [(85, 17, 20), (85, 23, 27), (80, 16, 20), (80, 40, 50), (60, 3, 5)])
def test_sets_at_the_threshold_share_a_signature(percent, small, large):
    """Pairs whose larger set lies above the size band of the smaller one."""
    similarity, rng = Similarity(4, percent), np.random.default_rng(1)
    plan = {band: allocate(similarity, band, 1000) for band in range(band_of(large) + 1)}
    for _ in range(1000):
        shingles = rng.integers(0, 2**64, large, dtype=np.uint64)
        a, b = dict(signatures(shingles[:small], similarity, plan)), dict(signatures(shingles, similarity, plan))
        assert np.intersect1d(a[band_of(small)], b[band_of(small)]).size
