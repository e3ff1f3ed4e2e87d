"""A text quality classifier: support vectors on naive Bayes features.

A text is the set of its byte trigrams. Each indicator is scaled by the log ratio of how often
the trigram occurs in good and in bad texts, and a linear model on these features is fitted
with the hinge loss by dual coordinate descent. A logistic curve, fitted on texts that the
model has not seen, turns margins into probabilities. Fitting uses a bounded sample of the
labelled texts; scoring covers every text in whole, with a model of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ledgerline.llm.labelled import labelled_sample

FEATURES = 1 << 16


def trigrams(text: str | None) -> np.ndarray:
    """The distinct hashed byte trigrams of a text; none for texts of fewer than three bytes."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint32)
    codes = data[:-2] | data[1:-1] << 8 | data[2:] << 16
    seen = np.zeros(FEATURES, dtype=bool)
    seen[codes * np.uint32(0x9E3779B1) >> 16] = True
    return np.flatnonzero(seen).astype(np.uint16)


@dataclass
class Model:
    """``ratios``: the log-count ratios. ``weights``: by trigram, its ratio already multiplied in."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, grams: np.ndarray) -> float:
        length = np.sqrt(np.sum(self.ratios[grams] ** 2)) or 1.0
        return float(np.sum(self.weights[grams]) / length + self.bias)

    def score(self, grams: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(grams) + self.shift, -30, 30))))


def descend(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, passes: int = 30) -> Model:
    """Fit ratios and weights: each step solves the dual problem for one text exactly."""
    counts = {1: np.ones(FEATURES), -1: np.ones(FEATURES)}
    for grams, label in zip(rows, labels):
        counts[int(label)][grams] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[-1] / counts[-1].sum())
    features = [ratios[grams] / (np.linalg.norm(ratios[grams]) or 1.0) for grams in rows]
    norms = [float(x @ x) + 1.0 for x in features]
    weights, bias, alpha = np.zeros(FEATURES), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(passes):
        moved = 0.0
        for i in order.permutation(len(rows)):
            gradient = labels[i] * (features[i] @ weights[rows[i]] + bias) - 1
            step = min(max(alpha[i] - gradient / norms[i], 0.0), cost) - alpha[i]
            if step:
                alpha[i] += step
                weights[rows[i]] += step * labels[i] * features[i]
                bias += step * labels[i]
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return Model(ratios, weights * ratios, bias)


def calibrate(model: Model, rows: list[np.ndarray], labels: np.ndarray) -> Model:
    """Fit the logistic curve from margins to labels by Newton's method, with smoothed targets."""
    good = int((labels > 0).sum())
    targets = np.where(labels > 0, (good + 1) / (good + 2), 1 / (len(labels) - good + 2))
    design = np.column_stack([[model.margin(grams) for grams in rows], np.ones(len(rows))])
    curve = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ curve, -30, 30)))
        slope = design.T @ (p - targets) + 1e-3 * (curve - [1, 0])
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2), slope)
        curve -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    model.slope, model.shift = max(float(curve[0]), 1e-3), float(curve[1])
    return model


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = 6000) -> Model:
    """Fit on ``docs(id, text)`` and ``labels(id, label)``, label 1 for good and 0 for bad texts.

    Every fifth text only serves the calibration. With labels of one kind only, or none, every
    text gets the smoothed share of good labels.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"grams": [trigrams(t).tobytes() for t in frame["text"]], "label": frame["label"]})

    sample = labelled_sample(docs, labels, max_labelled).mapInPandas(run, "grams binary, label int").collect()
    sample.sort(key=lambda r: (bytes(r["grams"]), r["label"]))
    rows = [np.frombuffer(r["grams"], dtype=np.uint16) for r in sample]
    signs = np.array([1 if r["label"] else -1 for r in sample])
    if len(set(signs.tolist())) < 2:
        share = ((signs > 0).sum() + 1) / (len(signs) + 2)
        return Model(np.zeros(FEATURES), np.zeros(FEATURES), 0.0, 1.0, float(np.log(share / (1 - share))))
    held = np.arange(len(rows)) % 5 == 4
    if len(set(signs[~held].tolist())) < 2 or not held.any():
        held = np.zeros(len(rows), dtype=bool)
    model = descend([x for x, h in zip(rows, held) if not h], signs[~held])
    seen = held if held.any() else ~held
    return calibrate(model, [x for x, s in zip(rows, seen) if s], signs[seen])


def score(docs: DataFrame, labels: DataFrame, max_labelled: int = 6000, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, score)``: the probability that each text is good. Null texts count as empty.

    ``labels`` is ``(id, label)``; rows with null or repeated ids are scored like any others.
    """
    texts = docs.selectExpr(f"`{id_column}` as id", f"`{text_column}` as text")
    model = fit(texts, labels, max_labelled)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"id": frame["id"], "score": [model.score(trigrams(t)) for t in frame["text"]]})

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInPandas(run, f"id {kind}, score double").withColumnRenamed("id", id_column)
