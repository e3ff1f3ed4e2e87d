"""Toxicity by the nearest labelled examples.

Texts are TF-IDF vectors over the words and word beginnings that tell toxic examples from clean
ones. The labelled examples form an inverted index whose posting lists are cut into blocks, each with its largest
weight; a search adds up these maxima and skips every block that cannot hold one of the k
nearest, so the cosine ranking is exact. The neighbours vote, weighted by similarity, and the
vote is calibrated on the examples themselves, each judged by the others. The neighbours are
returned as evidence.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.labelled import labelled_sample
from ledgerline.llm.shingles import mix, shingle_sets
from ledgerline.session import shared_dir

WORD = re.compile(r"\w+")
#: Letters of a word's beginning.
START = 5
LEVELS = 3
NEIGHBOURS = 15
BLOCK = 64
#: Log-likelihood ratio from which a term of mostly toxic texts counts as telling.
TELLING = 20.0
#: Minimum hashes of an example, and how many of them near copies have in common; one of each is used.
COPY_KEYS = 8
COPY_SHARED = 6
#: Rows whose texts are held at once while toxic ones are dropped.
ROWS_AT_ONCE = 512


def terms_of(text: str | None) -> dict[str, int]:
    """The text's lower-case words with their counts, and the beginnings of longer words.

    A beginning that occurs n times gives a term for each of the levels 1 to n, up to ``LEVELS``,
    since what is chance once may tell something when it recurs.
    """
    words = Counter(WORD.findall((text or "").lower()))
    starts: Counter[str] = Counter()
    for word, n in words.items():
        if len(word) > START:
            starts[word[:START]] += n
    return words | {f"{start}*{level}": 1 for start, n in starts.items() for level in range(1, min(n, LEVELS) + 1)}


def without_copies(examples: list[tuple[int, int, list[int]]]) -> list[tuple[int, int]]:
    """``(example, label)`` of those ``(example, label, keys)`` that are no near copy of an earlier kept one with their label."""
    chosen: list[tuple[int, int]] = []
    holders: dict[tuple[int, int, int], list[int]] = {}
    for example, label, keys in examples:
        marks = [(label, place, key) for place, key in enumerate(keys)]
        shared = Counter(i for mark in marks for i in holders.get(mark, ()))
        if max(shared.values(), default=0) < COPY_SHARED:
            for mark in marks:
                holders.setdefault(mark, []).append(len(chosen))
            chosen.append((example, label))
    return chosen


class BlockMaxIndex:
    """Exact cosine search over sparse unit vectors, given as ``{term: weight}``."""

    def __init__(self, vectors: list[dict[str, float]]):
        self.size = len(vectors)
        self.blocks = -(-self.size // BLOCK)
        lists: dict[str, list[tuple[int, float]]] = {}
        for i, vector in enumerate(vectors):
            for term, weight in vector.items():
                lists.setdefault(term, []).append((i, weight))
        self.postings = {}
        for term, pairs in lists.items():
            at, weights = np.array([p[0] for p in pairs]), np.array([p[1] for p in pairs])
            starts = np.searchsorted(at, np.arange(self.blocks + 1) * BLOCK)
            maxima = np.zeros(self.blocks)
            np.maximum.at(maxima, at // BLOCK, weights)
            self.postings[term] = (at, weights, starts, maxima)

    def nearest(self, vector: dict[str, float], k: int, without: int = -1) -> list[tuple[float, int]]:
        """The k vectors of highest positive cosine, as ``(-cosine, number)`` in order; ties by number."""
        terms = [(weight, *self.postings[term]) for term, weight in vector.items() if term in self.postings]
        if not terms:
            return []
        bounds = sum(weight * maxima for weight, _, _, _, maxima in terms)
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(best) == k and bounds[block] < -best[-1][0] - 1e-12:
                break
            sums = np.zeros(BLOCK)
            for weight, at, weights, starts, _ in terms:
                part = slice(starts[block], starts[block + 1])
                sums[at[part] - block * BLOCK] += weight * weights[part]
            found = [(-round(float(sums[i]), 12), int(block) * BLOCK + int(i)) for i in np.flatnonzero(sums)]
            best = sorted(best + [x for x in found if x[1] != without])[:k]
        return best


@dataclass
class Examples:
    """The fitted index. ``rate`` is the score of texts without any telling word."""

    rarity: dict[str, float]
    index: BlockMaxIndex
    labels: list[int]
    rate: float
    slope: float = 1.0
    shift: float = 0.0

    def vector(self, counts: dict[str, int]) -> dict[str, float]:
        weights = {w: (1 + math.log(n)) * self.rarity[w] for w, n in counts.items()}
        length = math.sqrt(sum(x * x for x in weights.values()))
        return {w: x / length for w, x in weights.items()}

    def words(self, text: str | None) -> dict[str, int]:
        return {w: n for w, n in terms_of(text).items() if w in self.rarity}

    def vote(self, near: list[tuple[float, int]]) -> float:
        """The similarity-weighted share of toxic neighbours, drawn towards ``rate`` when there are few."""
        weight = 0.5 - sum(similarity for similarity, _ in near)
        return (0.5 * self.rate - sum(s for s, i in near if self.labels[i])) / weight

    def judge(self, text: str | None) -> tuple[float, list[tuple[float, int]]]:
        """A text's score, and its nearest examples."""
        counts = self.words(text)
        near = self.index.nearest(self.vector(counts), NEIGHBOURS) if counts else []
        return self.score(near), near

    def score(self, near: list[tuple[float, int]]) -> float:
        if not near:
            return self.rate
        vote = min(max(self.vote(near), 1e-6), 1 - 1e-6)
        return 1 / (1 + math.exp(-(self.slope * math.log(vote / (1 - vote)) + self.shift)))


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = 6000) -> Examples:
    """Build the example index from ``docs(id, text)`` and ``labels(id, label)``, label 1 for toxic."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seeds = mix(np.arange(1, COPY_KEYS + 1, dtype=np.uint64))
        for frame in frames:
            rows = []
            for text, label, shingles in zip(frame["text"], frame["label"], shingle_sets(frame["text"].tolist(), 5)):
                keys = [int(mix(shingles ^ s).min().view(np.int64)) for s in seeds] if len(shingles) else []
                counts = terms_of(text)
                rows.append((label, keys, list(counts), list(counts.values())))
            yield pd.DataFrame(rows, columns=["label", "keys", "words", "counts"])

    shared_dir(docs.sparkSession)
    sample = labelled_sample(docs, labels, max_labelled).mapInPandas(
        run, "label int, keys array<long>, words array<string>, counts array<int>"
    ).withColumn("example", F.xxhash64("keys", "words", "counts", "label")).checkpoint()
    chosen = without_copies(sorted(sample.select("example", "label", "keys").distinct().collect()))
    total, toxic = len(chosen), sum(label for _, label in chosen)
    table = docs.sparkSession.createDataFrame([(x,) for x, _ in chosen], "example long")
    used = sample.dropDuplicates(["example"]).join(F.broadcast(table), "example")
    terms = used.select("example", "label", F.explode(F.map_from_arrays("words", "counts")).alias("word", "n"))
    spread = terms.groupBy("word").agg(F.count("*").alias("texts"), F.sum("label").alias("toxic")).where("texts > 2")
    rarity = {}
    if 0 < toxic < total:
        def part(count: Column, expected: Column) -> Column:
            return F.when(count > 0, count * F.log(count / expected)).otherwise(0.0)

        share = toxic / total
        without, toxic_without = total - F.col("texts"), toxic - F.col("toxic")
        ratio = 2 * (
            part(F.col("toxic"), F.col("texts") * share) + part(F.col("texts") - F.col("toxic"), F.col("texts") * (1 - share))
            + part(toxic_without, without * share) + part(without - toxic_without, without * (1 - share))
        )
        telling = spread.where(ratio >= TELLING).where(2 * F.col("toxic") > F.col("texts"))
        rarity = {r["word"]: math.log(1 + total / r["texts"]) for r in telling.collect()}
    words = docs.sparkSession.createDataFrame([(w,) for w in rarity], "word string")
    held: dict[int, dict[str, int]] = {}
    for row in terms.join(F.broadcast(words), "word").collect():
        held.setdefault(row["example"], {})[row["word"]] = row["n"]
    silent = [label for example, label in chosen if example not in held]
    rate = (sum(silent) + 0.1) / (len(silent) + 1)
    examples = Examples(rarity, BlockMaxIndex([]), [label for example, label in chosen if example in held], rate)
    vectors = [examples.vector(held[example]) for example, _ in chosen if example in held]
    examples.index = BlockMaxIndex(vectors)
    return _calibrated(examples, vectors)


def _calibrated(examples: Examples, vectors: list[dict[str, float]]) -> Examples:
    """Fit the curve from votes to labels on the examples, each judged by its neighbours only."""
    near = [examples.index.nearest(vector, NEIGHBOURS, without=i) for i, vector in enumerate(vectors)]
    votes = np.array([min(max(examples.vote(n), 1e-6), 1 - 1e-6) for n in near if n])
    labels = np.array([label for n, label in zip(near, examples.labels) if n])
    if len(votes):
        toxic = labels.sum()
        targets = np.where(labels > 0, (toxic + 1) / (toxic + 2), 1 / (len(labels) - toxic + 2))
        design, curve = np.column_stack([np.log(votes / (1 - votes)), np.ones(len(votes))]), np.array([1.0, 0.0])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(design @ curve, -30, 30)))
            slope = design.T @ (p - targets) + 0.1 * (curve - [1, 0])
            curve -= np.clip(np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), slope), -1, 1)
        examples.slope, examples.shift = max(float(curve[0]), 0.05), float(curve[1])
    return examples


def score(docs: DataFrame, labels: DataFrame, max_labelled: int = 6000, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, score, evidence)`` for every whole text: the probability that it is toxic.

    ``labels`` is ``(id, label)``. ``evidence`` lists the nearest examples as similarity and label,
    nearest first; it is empty for texts without telling words (null and empty ones too), which get
    the rate of such examples. Rows with null or repeated ids are scored like any others. Without
    usable labels every score is low.
    """
    texts = docs.selectExpr(f"`{id_column}` as id", f"`{text_column}` as text")
    examples = fit(texts, labels, max_labelled)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame["text"]:
                value, near = examples.judge(text)
                rows.append((value, [{"similarity": -s, "label": examples.labels[i]} for s, i in near]))
            yield pd.concat([frame[["id"]], pd.DataFrame(rows, columns=["score", "evidence"])], axis=1)

    kind = texts.schema["id"].dataType.simpleString()
    scored = texts.mapInPandas(run, f"id {kind}, score double, evidence array<struct<similarity: double, label: int>>")
    return scored.withColumnRenamed("id", id_column)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, max_labelled: int = 6000, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, unchanged and in place."""
    examples = fit(docs.selectExpr(f"`{id_column}` as id", f"`{text_column}` as text"), labels, max_labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                kept = [examples.judge(text)[0] < threshold for text in part.column(text_column).to_pylist()]
                yield part.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
