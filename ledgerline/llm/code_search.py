"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code is cut into segments, each with a table of its own. If a search has looked up all
segment values within radii r1, r2, ..., it has seen every code within a Hamming distance of
r1 + r2 + ... + (segments - 1). So the radii grow, one segment at a time, until the k-th best
verified distance is covered. Codes are dealt into blocks of bounded size; each query searches
every block, and the best of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.grouped import whole_groups
from ledgerline.session import shared_dir

BITS = 64
BLOCK = 16_384
_SALTS = 64


def sign_code(vector: Column) -> Column:
    """A code of up to 64 bits from a vector: one bit for each positive component."""
    return F.aggregate(vector, F.lit(0).cast("long"), lambda code, x: F.shiftleft(code, 1).bitwiseOR((x > 0).cast("long")))


@lru_cache
def _flips(bits: int, radius: int) -> np.ndarray:
    """All numbers of ``bits`` bits with ``radius`` ones."""
    every = np.arange(1 << bits, dtype=np.uint64)
    return every[np.bitwise_count(every) == radius]


class MultiIndex:
    """Segment tables over distinct codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        width = min(16, max(4, int(np.log2(len(codes) + 1))))
        cuts = np.linspace(0, BITS, -(-BITS // width) + 1).astype(int)
        self.tables = []
        for low, high in zip(cuts[:-1], cuts[1:]):
            values = self._segment(codes, low, high)
            order = np.argsort(values, kind="stable")
            starts = np.searchsorted(values[order], np.arange((1 << high - low) + 1, dtype=np.uint64))
            self.tables.append((low, high, order, starts))

    @staticmethod
    def _segment(codes: np.ndarray, low: int, high: int) -> np.ndarray:
        return codes >> np.uint64(low) & np.uint64((1 << int(high - low)) - 1)

    def nearest(self, code: np.uint64, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """``(rows, distances)`` of all codes up to the distance at which ``weights`` sums to k, or of all."""
        seen = np.zeros(len(self.codes), dtype=bool)
        at_distance = np.zeros(BITS + 1, dtype=np.int64)
        covered = -1
        for radius in range(max(high - low for low, high, _, _ in self.tables) + 1):
            for low, high, order, starts in self.tables:
                if radius <= high - low:
                    values = self._segment(code, low, high) ^ _flips(int(high - low), radius)
                    first, last = starts[values], starts[values + np.uint64(1)]
                    full = last > first
                    found = [order[a:b] for a, b in zip(first[full], last[full])]
                    if found:
                        rows = np.concatenate(found)
                        rows = rows[~seen[rows]]
                        seen[rows] = True
                        distance = np.bitwise_count(self.codes[rows] ^ code)
                        at_distance += np.bincount(distance, weights=weights[rows], minlength=BITS + 1).astype(np.int64)
                covered += 1
                if at_distance[: covered + 1].sum() >= k:
                    break
            else:
                continue
            break
        rows = np.flatnonzero(seen)
        distance = np.bitwise_count(self.codes[rows] ^ code).astype(np.int64)
        enough = int(np.argmax(np.cumsum(at_distance) >= k)) if at_distance.sum() >= k else BITS
        return rows[distance <= enough], distance[distance <= enough]


def _smallest_ids(rows: DataFrame, keep: int) -> DataFrame:
    """``(code, ids)``: the ``keep`` smallest ids of every code, in two steps so that a common code is spread."""
    salted = Window.partitionBy("code", F.pmod(F.xxhash64("id"), F.lit(_SALTS))).orderBy("id")
    few = rows.withColumn("n", F.row_number().over(salted)).where(F.col("n") <= keep)
    few = few.withColumn("n", F.row_number().over(Window.partitionBy("code").orderBy("id"))).where(F.col("n") <= keep)
    return few.groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids"))


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, id, distance)``: the k rows of ``codes(id, code)`` nearest to each query.

    Nearer codes come first, equal distances by smaller id; a query never finds its own id. Rows with
    a null id or code take no part, repeated rows count once. Fewer than k other rows give them all.
    """
    shared_dir(codes.sparkSession)
    usable = codes.select("id", "code").dropna()
    classes = _smallest_ids(usable.distinct(), k + 1).checkpoint()
    blocks = classes.count() // BLOCK + 1
    asked = queries.select("id", "code").dropna().distinct()
    stored = classes.select(F.pmod(F.xxhash64("code"), F.lit(blocks)).cast("int").alias("block"), F.lit(0).alias("query"), "code", "ids")
    searched = asked.select("code").distinct().select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(1).alias("query"), "code", F.array().cast("array<long>").alias("ids")
    )

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for piece in whole_groups(frames, ["block"]):
            for _, frame in piece.groupby("group"):
                rows, wanted = frame[frame["query"] == 0], frame[frame["query"] == 1]
                if not len(rows) or not len(wanted):
                    continue
                index, ids = MultiIndex(rows["code"].to_numpy().view(np.uint64)), rows["ids"].tolist()
                weights = np.array([len(x) for x in ids])
                for code in wanted["code"].to_numpy():
                    at, distance = index.nearest(np.int64(code).view(np.uint64), weights, k + 1)
                    best = sorted((int(d), int(i)) for a, d in zip(at, distance) for i in ids[a])[: k + 1]
                    yield pd.DataFrame(best, columns=["distance", "id"]).assign(code=code)

    dealt = stored.unionByName(searched).repartition("block").sortWithinPartitions("block")
    near = dealt.mapInPandas(run, "distance int, id long, code long")
    near = near.withColumn("n", F.row_number().over(Window.partitionBy("code").orderBy("distance", "id"))).where(F.col("n") <= k + 1)
    found = asked.withColumnRenamed("id", "query_id").join(near.drop("n"), "code").where("id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id", "code").orderBy("distance", "id"))
    return found.select("query_id", rank.alias("rank"), "id", "distance").where(F.col("rank") <= k)
