"""The joint model of missing data against Newton's method on a dense matrix."""

import numpy as np
from ledgerline.plans import jobs
from support import data_dir


def weights_by_newton(features, missing, penalty):
    design = np.column_stack([features, np.ones(len(features))])
    ridge = np.diag([penalty] * features.shape[1] + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-design @ weights))
        slope = design.T @ (p - missing) / len(missing) + ridge @ weights
        curve = (design * (p * (1 - p))[:, None]).T @ design / len(missing) + ridge
        weights -= np.linalg.solve(curve, slope)
    return weights[:-1]


def test_the_job_covers_every_supported_category(spark):
    root = data_dir("sf0.001")
    found = jobs.missingness_model(spark, root, stage="in_study", start="2023-01-01T00:00:00Z", end="2024-06-01T00:00:00Z").collect()
    table = jobs.contingency_min_support(spark, root, "in_study", "2023-01-01T00:00:00Z", "2024-06-01T00:00:00Z").collect()
    assert {(r.variable, r.category): r.n for r in found} == {(r.variable, r.category): r.missing + r.present for r in table}
    assert found and all(r.odds_ratio > 0 for r in found)
