"""Binary code search against a full sort."""

import random

from pyspark.sql import functions as F

from ledgerline.llm import code_search
from ledgerline.llm.code_search import nearest_codes, sign_code


def test_nearest_codes_equal_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr(code_search, "BLOCK", 500)
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(20)]
    rows = []
    for i in range(1500):
        code = rng.choice(centres) if i % 3 else rng.getrandbits(64)
        for _ in range(rng.randint(0, 6)):
            code ^= 1 << rng.randrange(64)
        rows.append((i, code))
    rows += [(2000 + i, centres[0]) for i in range(300)]
    signed = [(i, c - (1 << 64) if c >> 63 else c) for i, c in rows]
    codes = spark.createDataFrame(signed + signed[:5] + [(None, 1), (9999, None)], "id long, code long")
    found = {}
    for r in nearest_codes(codes, codes.where("id % 100 = 0"), k=7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.distance, r.id))
    want = {q: sorted(((c ^ d).bit_count(), i) for i, d in rows if i != q)[:7] for q, c in rows if q % 100 == 0}
    assert found == want


def test_few_rows_and_sign_codes(spark):
    vectors = spark.createDataFrame([(1, [0.5, -1.0, 2.0]), (2, [0.5, 0.0, -2.0]), (3, None)], "id long, v array<float>")
    codes = vectors.select("id", sign_code(F.col("v")).alias("code"))
    assert [r.code for r in codes.orderBy("id").collect()] == [0b101, 0b100, None]
    assert [tuple(r) for r in nearest_codes(codes, codes.where("id = 1")).collect()] == [(1, 1, 2, 1)]
    assert nearest_codes(codes.limit(0), codes).collect() == []
    wide = spark.createDataFrame([(1, [1.0] * 64)], "id long, v array<float>")
    assert wide.select(sign_code(F.col("v"))).first()[0] == -1
