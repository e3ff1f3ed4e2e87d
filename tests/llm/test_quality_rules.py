"""Measures against plain Python, and the guarantee of the learned cutoffs."""

import math
import random
import re

import pytest

from ledgerline.llm.quality_rules import binomial_tail, joined_strata, judge, measure, provable

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines), len(lines) - len(set(lines)), len(covered))


def test_measures(spark):
    rng = random.Random(5)
    texts = [None, "", " \n ", "a", "a a a", "a a a a", "a b c a b c", "é𝄞 | <x>\n\né𝄞 | <x>\n é𝄞 | <x>", "a\x0bb\x1cc d", "x\r\nx\r\ny", "ab c d a bc d"]
    texts += ["".join(rng.choice(["a", "b", "cd", "#"]) + rng.choice([" ", "\n", "  "]) for _ in range(n)) for n in (7, 30, 200, 600)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    found = {r.doc_id: tuple(r)[1:] for r in measure(docs).collect()}
    assert found == {i: plain_measures(t) for i, t in enumerate(texts)}


@pytest.mark.parametrize("n, k, p", [(10, 0, 0.3), (50, 7, 0.1), (400, 3, 0.02), (300, 290, 0.9), (5, 5, 0.2)])
def test_binomial_tail(n, k, p):
    exact = sum(math.comb(n, j) * p**j * (1 - p) ** (n - j) for j in range(k + 1))
    assert binomial_tail(n, k, p) == pytest.approx(exact, rel=1e-9)


def test_cutoffs_reject_bad_texts_and_hardly_any_good_one(spark):
    rng = random.Random(2)
    rows = []
    for i in range(3000):
        words = [f"w{rng.randrange(5000)}" + ("#" if i % 6 == 0 or rng.random() < 0.01 else "") for _ in range(60)]
        rows.append((i, " ".join(words)))
    rows += [(None, "too short"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 6 > 0) for i in range(0, 3000)] + [(7, None), (7, True)], "doc_id long, good boolean")
    kept = {(r.doc_id, r.n_words): r.kept for r in judge(docs, labels, max_false_rejection=0.03).collect()}
    assert len(kept) == 3002 and not kept[None, 2] and not kept[5, 0]
    assert not any(kept[i, 60] for i in range(0, 3000, 6))
    good = [kept[i, 60] for i in range(3000) if i % 6]
    assert sum(good) >= 0.97 * len(good)
    unlabelled = judge(docs, labels.limit(0)).where("kept").count()
    assert unlabelled == 3000
    assert judge(docs.limit(0), labels).collect() == []


def test_some_hundred_good_texts_prove_cutoffs_at_the_usual_risk(spark):
    """Two strata with 750 and 500 good texts, and bad texts that only their symbols give away."""
    rng = random.Random(3)
    rows = []
    for i in range(1500):
        words = [f"w{rng.randrange(5000)}" + ("#" if i % 6 == 0 and k % 3 == 0 else "") for k in range(60 if i < 900 else 250)]
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 6 > 0) for i in range(1500)], "doc_id long, good boolean")
    kept = {r.doc_id: r.kept for r in judge(docs, labels).collect()}
    assert not any(kept[i] for i in range(0, 1500, 6))
    assert sum(kept[i] for i in range(1500) if i % 6) >= 0.99 * 1250


def test_joined_rules_keep_the_allowed_rate():
    """Cutoffs at the top of three independent measures reject more than allowed in few of many draws."""
    rng = random.Random(8)
    n, risk, doubt = 200, 0.05, 0.1
    share = provable(n, risk, doubt) // 3
    assert share > 0 and provable(10, risk, doubt) == 0
    failed = 0
    for _ in range(1000):
        limits = [sorted(rng.random() for _ in range(n))[-share] for _ in range(3)]
        failed += 1 - math.prod(limits) > risk
    assert failed <= 1.3 * doubt * 1000


def test_small_strata_join_their_neighbour():
    assert joined_strata([734, 1221, 189], 0.01, 0.05) == [[0], [1, 2]]
    assert joined_strata([5000, 5000, 5000], 0.01, 0.05) == [[0], [1], [2]]
    assert joined_strata([0, 3, 0], 0.01, 0.05) == [[0, 1, 2]]
