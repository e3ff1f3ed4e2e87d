"""Spelling variants against a comparison of all pairs."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.spelling import letter_runs, spelling_variants


def near(a, b):
    """Whether one inserted, deleted or replaced letter separates two different words."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def by_all_pairs(occurrences, min_length, min_count, ratio):
    counts = {w: n for w, n in Counter(w for w in occurrences if w and len(w) >= min_length).items() if n >= min_count}
    found = {}
    for word, n in counts.items():
        around = sorted((-counts[w], w) for w in counts if near(w, word))
        form = around[0][1] if around and -around[0][0] >= ratio * n else None
        found[word] = form, n, len(around), counts[form] if form else None
    rows = {}
    for word, (form, *rest) in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        rows[word] = (form, root, *rest)
    return rows


def variants(frame, **options):
    rows = spelling_variants(frame, **options).collect()
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("min_length,letters", [(4, "abé"), (3, "abijqrzà"), (1, "ab")])
def test_variants_equal_those_of_all_pairs(spark, min_length, letters):
    rng = random.Random(min_length)
    occurrences = [None, "", "c" * 3000 + "d", "c" * 3000 + "e"] * 2
    for _ in range(500):
        word = "".join(rng.choices(letters, k=rng.randint(1, 9)))
        occurrences += [word] * rng.choice([1, 2, 2, 3, 5, 12, 30, 80, 300])
    frame = spark.createDataFrame([(w, 1, "x") for w in occurrences], "word string, id int, key string")
    assert variants(frame, min_length=min_length, ratio=3) == by_all_pairs(occurrences, min_length, 2, 3)


def test_forms_are_followed_to_the_last(spark):
    # Made up: each spelling is ten times as frequent as the one before it.
    counts = {"seperatlyy": 2, "seperatly": 20, "seperately": 200, "separately": 2000, "unrelated": 5}
    frame = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)], "word string")
    found = variants(frame)
    assert {w: r[1] for w, r in found.items()} == {w: "separately" if w != "unrelated" else w for w in counts}
    assert found["seperatly"] == ("seperately", "separately", 20, 2, 200)


def test_runs_of_letters_are_taken_whole(spark):
    text = "Café-MÜNCHEN's ab12cd ÀÉĀx 中"
    row = spark.range(1).select(letter_runs(F.lit(text)).alias("all"), letter_runs(F.lit(text), 4).alias("long"), letter_runs(F.lit(None).cast("string")).alias("none")).first()
    assert row["all"] == ["café", "mÜnchen", "s", "ab", "cd", "ÀÉ", "x"]
    assert row["long"] == ["café", "mÜnchen"] and not row["none"]


def test_an_empty_table_has_no_variants(spark):
    assert variants(spark.createDataFrame([], "word string")) == {}
