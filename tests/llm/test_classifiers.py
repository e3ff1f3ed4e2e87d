"""Toxicity and quality scores: exact search, held-out accuracy, odd rows."""

import math
import random

import pytest

from ledgerline.llm import quality_classifier, toxicity
from ledgerline.llm.toxicity import BlockMaxIndex, without_copies


def test_block_max_search_equals_all_cosines():
    rng = random.Random(4)
    def vector():
        weights = {f"t{min(rng.randrange(1, 40), rng.randrange(1, 40))}": rng.random() + 0.1 for _ in range(rng.randint(1, 6))}
        length = math.sqrt(sum(w * w for w in weights.values()))
        return {t: w / length for t, w in weights.items()}

    vectors = [vector() for _ in range(700)] + [{"t1": 1.0}] * 90
    index = BlockMaxIndex(vectors)
    for query in [vector() for _ in range(60)] + [{"t1": 1.0}, {"unknown": 1.0}]:
        every = [(-round(sum(w * v.get(t, 0.0) for t, w in query.items()), 12), i) for i, v in enumerate(vectors)]
        assert index.nearest(query, 9) == sorted(x for x in every if x[0] < 0)[:9]


def made_up_texts(spark, bad_word):
    """Random made-up words; every fourth text also has the given ones."""
    rng = random.Random(6)
    rows = []
    for i in range(900):
        words = [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.randrange(300)}" for _ in range(rng.randint(20, 80))]
        if i % 4 == 0:
            words += rng.sample(bad_word, 2) * 2
        rng.shuffle(words)
        rows.append((i, " ".join(words)))
    return rows


@pytest.mark.parametrize("module, marks, label", [(toxicity, ["grumwort", "Zankblatt", "flegelig"], 1), (quality_classifier, ["$$$", "%%%", "###"], 0)])
def test_held_out_texts(spark, module, marks, label):
    rows = made_up_texts(spark, marks)
    odd = [(None, "ba1 ce2"), (5000, None), (5000, ""), (5001, "x" * 200_000)]
    docs = spark.createDataFrame([(*r, "en", 1) for r in rows + odd], "doc_id long, text string, label string, id int")
    known = [(i, label if i % 4 == 0 else 1 - label) for i, _ in rows if i % 3]
    labels = spark.createDataFrame(known + [(None, 1), (3, None), (1, 1 - label)], "id long, label int")
    found = [(r.doc_id, r.score) for r in module.score(docs, labels).collect()]
    assert len(found) == len(rows) + len(odd) and all(0 <= s <= 1 for _, s in found)
    held = {i: s for i, s in found if i is not None and i < 900 and i % 3 == 0}
    right = sum((s >= 0.6) == ((i % 4 == 0) == (label == 1)) for i, s in held.items())
    assert right >= 0.97 * len(held)
    assert module.score(docs.limit(0), labels).collect() == []
    alone = {s for _, s in ((r.doc_id, r.score) for r in module.score(docs, labels.limit(0)).collect())}
    assert len(alone) == 1


def test_toxic_rows_go_and_others_stay_as_they_are(spark):
    rows = made_up_texts(spark, ["grumwort", "zankblatt", "flegelig"]) + [(None, None)]
    docs = spark.createDataFrame([(i, t, None if i is None else i % 7 or None) for i, t in rows], "doc_id long, text string, n_chars long")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows if i is not None], "id long, label int")
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.schema == docs.schema
    assert sorted(map(str, kept.collect())) == sorted(str(r) for r in docs.collect() if r.doc_id is None or r.doc_id % 4)


def test_only_near_copies_of_kept_examples_with_the_same_label_go():
    first = list(range(8))
    passage, copy, other = [0, *range(11, 18)], [*range(6), 26, 27], [0, 1, 2, 3, 34, 35, 26, 27]
    examples = [(1, 1, first), (2, 1, passage), (3, 1, copy), (4, 0, first), (5, 1, other), (6, 0, []), (7, 0, [])]
    assert [example for example, _ in without_copies(examples)] == [1, 2, 4, 5, 6, 7]
