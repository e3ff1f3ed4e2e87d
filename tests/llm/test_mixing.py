"""Capped water-filling against the round-by-round redistribution it stands for."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.mixing import mix, mixed_documents, source_targets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def redistribute(sizes, weights, budget, max_epochs):
    target, open_, left = {}, {s for s in sizes if weights[s] > 0}, budget
    target = {s: 0.0 for s in sizes}
    while open_:
        total = sum(weights[s] for s in open_)
        over = {s for s in open_ if left * weights[s] / total >= max_epochs * sizes[s]}
        if not over:
            return target | {s: left * weights[s] / total for s in open_}
        for s in over:
            target[s] = max_epochs * sizes[s]
            left -= target[s]
        open_ -= over
    return target


@pytest.mark.parametrize("ratio", [0.2, 1.5, 5.0])
def test_targets(spark, ratio):
    sizes = {"a": 1000, "b": 10, "c": 300, "d": 0, "é": 90, None: 50, "zero": 70}
    weights = {"a": 1.0, "b": 3.0, "c": 2.0, "d": 1.0, "é": 3.0, None: 1.0, "zero": 0.0}
    table = spark.createDataFrame([(s, sizes[s], weights[s]) for s in sizes], "source string, source_size long, weight double")
    found = {r.source: r.target for r in source_targets(table, ratio, 2.0).collect()}
    assert found == pytest.approx(redistribute(sizes, weights, ratio * sum(sizes.values()), 2.0))


def documents(spark):
    rows = [(i, f"src{i % 7 % 4}" if i % 5 else None, " x  ya\n" * (i % 40) or None, i, "size") for i in range(600)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string, weight int, target string")


def test_taken_words_meet_the_targets_and_rows_match_them(spark):
    docs = documents(spark)
    def weigh(sizes):
        return sizes.withColumn("weight", F.when(F.col("source") == "src1", 5).otherwise(1))
    mixture = mix(docs, weigh, 1.5, 2.0, seed=4, keep_rows=True).persist()
    rows = mixture.collect()
    taken, target = defaultdict(int), {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert len(rows) == 600 and all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sorted(map(str, mix(docs.repartition(5), weigh, 1.5, 2.0, seed=4, keep_rows=True).collect())) == sorted(map(str, rows))

    repeated = defaultdict(int)
    made = mixed_documents(mixture)
    assert made.columns == docs.columns
    for r in made.collect():
        repeated[r.doc_id] += len(WORD.findall(r.text or ""))
    assert {r.doc_id: r.taken for r in rows if r.taken} == {d: n for d, n in repeated.items() if n}


def test_an_empty_table(spark):
    assert mix(documents(spark).limit(0), lambda s: s.withColumn("weight", F.lit(1))).collect() == []
