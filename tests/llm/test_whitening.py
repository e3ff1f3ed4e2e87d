"""Whitening: components against another solver, and rows against a computation in one place."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm.whitening import components, fixed_point, whitened_components

SPECTRA = {
    "spread": np.linspace(0.1, 7, 40) ** 3,
    "repeated": [3.0, 1, 1, 1, 2, 2],
    "one at the mean": [1.0, 2, 3],
    "tiny and large": 10.0 ** -np.arange(12),
    "close together": [1000.0] + [1 + 1e-9 * i for i in range(9)],
    "singular": [0.0, 0, 0, 5],
    "nothing": [0.0, 0, 0],
}


@pytest.mark.parametrize("name", SPECTRA)
def test_components_equal_those_of_another_solver(name):
    values = np.array(SPECTRA[name])
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values),) * 2))
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = components(matrix)
    size = max(values.max(), 1e-300)
    assert np.abs(found - np.linalg.eigvalsh(matrix)[::-1]).max() < 1e-13 * size
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13 * size


def test_rows_equal_a_computation_in_one_place(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((500, 12)) @ rng.standard_normal((12, 12)) * 300).astype(int) + 100_000
    vectors[7] = vectors[8]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(900, None, "x"), (901, [1, None] * 6, "x"), (902, [1, 2], "x"), (903, [], "x")]
    frame = spark.createDataFrame(rows, "id long, vector array<long>, component string").repartition(7)
    found = whitened_components(frame, keep=5).collect()
    assert sorted((r.id, r.component) for r in found) == [(i, c) for i in range(500) for c in range(1, 6)]

    n, sums = len(vectors), vectors.sum(axis=0)
    centred = vectors - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ directions[:, :-6:-1] / np.sqrt(values[:-6:-1])
    table = np.zeros((500, 5))
    for r in found:
        table[r.id, r.component - 1] = r.whitened
        assert r.n == n and r.deviation == sum((n * int(x) - int(s)) ** 2 for x, s in zip(vectors[r.id], sums))
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-9 and r.identity_error < 1e-9
    signs = np.sign((table * expected).sum(axis=0))
    assert np.abs(table * signs - expected).max() < 1e-8


def test_a_deviation_beyond_a_long_is_null(spark):
    frame = spark.createDataFrame([(1, [0, 1]), (2, [4_000_000_000, 2]), (3, [2_000_000_000, 1])], "id long, vector array<long>")
    found = {r.id: r.deviation for r in whitened_components(frame).collect()}
    assert found == {1: None, 2: None, 3: 1}


def test_nothing_to_whiten_gives_no_rows(spark):
    schema = "id string, vector array<long>"
    for rows in ([], [("a", None)], [("a", [])], [("a", [1, 2])] * 3):
        assert whitened_components(spark.createDataFrame(rows, schema)).collect() == []


def test_entries_become_whole_steps_or_the_vector_is_null(spark):
    rows = [([0.5, -0.0001, 1.0],), ([float("nan")],), ([float("-inf")],), ([None, 1.0],), (None,), ([],)]
    found = spark.createDataFrame(rows, "v array<float>").select(fixed_point(F.col("v")).alias("v")).collect()
    assert [r.v for r in found] == [[512, -1, 1024], None, None, None, None, []]
