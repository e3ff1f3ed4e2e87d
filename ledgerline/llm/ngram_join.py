"""Exact Jaccard self-join of texts on their word shingles, by universe partitioning.

Two sets of at least the wanted similarity differ in at most H elements, H growing with
their sizes. The universe of shingles is hashed into segments, more than H of them, so two
such sets agree on a whole segment. Every set indexes one signature per segment subset; in
size bands where segments would be too small to tell texts apart, some segments are made
twice as large and are indexed with their one-deletion neighbourhood, which tolerates one
difference and so counts twice. ``allocate`` picks the mix of both by cost per band.

Copies never multiply: equal sets are one class from the start. Within a signature's bucket,
pairs are first screened by parity sketches, whose bits can differ in no more places than the
sets have differing elements, so no link is lost. What passes forms small families, and the
families are compared exactly, shingle by shingle, in blocks. Only spanning links leave a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import components, local_roots
from ledgerline.llm.grouped import whole_groups
from ledgerline.llm.shingles import mix, shingle_sets
from ledgerline.session import shared_dir

BAND_RATIO = 1.5
#: Segments beyond the number that the largest sets of a band need, as a share of it. Each
#: set then indexes its fullest segments only, which are the most telling.
SPARE_SEGMENTS = 0.15
#: Assumed chance that a shingle of one text stands in an unrelated text of like size.
CHANCE_SHARED = 0.1
#: Texts compared with each other in one step; larger groups are compared block by block.
BUCKET_BLOCK = 2048
FAMILY_BLOCK = 512
_U = np.uint64


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity of at least ``percent`` / 100 on shingles of ``words`` words."""

    words: int = 5
    percent: int = 80

    def differing(self, total: int) -> int:
        """The most elements in which two linked sets with ``total`` elements together differ."""
        return total * (100 - self.percent) // (100 + self.percent)

    def largest_partner(self, size: int) -> int:
        return size * 100 // self.percent

    def smallest_partner(self, size: int) -> int:
        return -(-size * self.percent // 100)


def band_of(size: int) -> int:
    return int(math.log(size) / math.log(BAND_RATIO) + 1e-9)


def allocate(similarity: Similarity, band: int, sets: int) -> tuple[int, int]:
    """``(deletion segments, exact segments)`` of a band that holds ``sets`` sets.

    The cost of an allocation is the signatures a set indexes plus the chance matches each
    brings: a signature over L shingles meets ``sets * CHANCE_SHARED ** L`` strangers.
    """
    top = int(BAND_RATIO ** (band + 1)) + 1
    limit = similarity.differing(top + similarity.largest_partner(top))
    best: tuple[float, int, int] | None = None
    for deletions in range(0, limit // 2 + 2):
        exact = max(0, limit + 1 - 2 * deletions)
        exact += math.ceil(exact * SPARE_SEGMENTS)
        load = top / (2 * deletions + exact)
        variants = deletions * (2 * load + 1)
        cost = exact * (1 + sets * CHANCE_SHARED**load) + variants * (1 + sets * CHANCE_SHARED ** max(0.0, 2 * load - 1))
        if best is None or cost < best[0]:
            best = (cost, deletions, exact)
        if deletions > 64:
            break
    return best[1], best[2]


def signatures(shingles: np.ndarray, similarity: Similarity, plan: dict[int, tuple[int, int]]) -> Iterator[tuple[int, np.ndarray]]:
    """``(band, signatures)`` of one set for each band in which a linked set can be the smaller one."""
    size = len(shingles)
    if not size or not similarity.differing(size + similarity.largest_partner(size)):
        return  # only equal sets link
    for band in range(band_of(max(1, similarity.smallest_partner(size))), band_of(size) + 1):
        if band not in plan:
            continue
        deletions, exact = plan[band]
        spread = mix(shingles ^ _U(band + 1))
        slot = ((spread >> _U(32)) * _U(2 * deletions + exact) >> _U(32)).astype(np.int64)
        segment = np.where(slot < 2 * deletions, slot // 2, slot - deletions)
        sums = np.zeros(deletions + exact, dtype=np.uint64)
        np.add.at(sums, segment, spread)
        salts = mix(np.arange(len(sums), dtype=np.uint64) + _U(band << 40))
        found = []
        if exact:
            # In its own band the set can be the smaller one, and its partner may lie above the band.
            partner = similarity.largest_partner(size) if band == band_of(size) else size
            keep = similarity.differing(size + partner) - 2 * deletions + 1
            loads = np.bincount(segment, minlength=len(sums))[deletions:]
            whole = mix(sums[deletions:] + salts[deletions:])
            found.append(whole[np.lexsort((whole, -loads))[: max(0, keep)]])
        if deletions:
            inside = segment < deletions
            found.append(mix(sums[:deletions] + salts[:deletions]))
            found.append(mix(sums[segment[inside]] - spread[inside] + salts[segment[inside]]))
        yield band, np.unique(np.concatenate(found))


def sketch_words(similarity: Similarity, size: int) -> int:
    """64-bit words of the parity sketch for sets of ``size``: about four bits per allowed difference."""
    bits = 4 * similarity.differing(size + similarity.largest_partner(size))
    return 1 << max(0, math.ceil(math.log2(max(128, bits) / 64)))


def parity_sketch(shingles: np.ndarray, words: int) -> np.ndarray:
    """Bit i is the parity of the number of shingles that hash to i."""
    bits = np.bincount((mix(shingles) & _U(64 * words - 1)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(bits.astype(np.uint8), bitorder="little").view(np.uint64)


def fold(sketch: np.ndarray, words: int) -> np.ndarray:
    """The sketch of the same set with fewer words."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, words), axis=0)


def _set_key(shingles: np.ndarray) -> int:
    total = np.sum(mix(shingles + _U(1)), dtype=np.uint64) + _U(len(shingles))
    return int(mix(np.array([total])).view(np.int64)[0])


def _profiles(docs: DataFrame, similarity: Similarity) -> DataFrame:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for shingles in shingle_sets(frame.pop("text").tolist(), similarity.words):
                sketch = parity_sketch(shingles, sketch_words(similarity, len(shingles))) if len(shingles) else shingles
                rows.append((len(shingles), _set_key(shingles), sketch.tobytes()))
            yield pd.concat([frame, pd.DataFrame(rows, columns=["size", "key", "sketch"])], axis=1)

    return docs.mapInPandas(run, f"id {docs.schema['id'].dataType.simpleString()}, size long, key long, sketch binary")


def _bucket_rows(texts: DataFrame, similarity: Similarity, plan: dict[int, tuple[int, int]]) -> DataFrame:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()  # copies within a task index once
        for frame in frames:
            parts = []
            for shingles in shingle_sets(frame["text"].tolist(), similarity.words):
                if (key := _set_key(shingles)) in seen:
                    continue
                seen.add(key)
                for band, found in signatures(shingles, similarity, plan):
                    parts.append((key, band, found))
            if parts:
                lengths = [len(x[2]) for x in parts]
                yield pd.DataFrame({
                    "signature": np.concatenate([x[2] for x in parts]).view(np.int64),
                    "key": np.repeat(np.array([x[0] for x in parts], dtype=np.int64), lengths),
                    "band": np.repeat(np.array([x[1] for x in parts], dtype=np.int32), lengths),
                })

    return texts.mapInPandas(run, "signature long, key long, band int")


def _blocks(rows: DataFrame, group: str, order: list[str], block: int) -> DataFrame:
    """Groups of two or more rows, with large ones dealt out as pairs of blocks ``(low, high)``."""
    members = Window.partitionBy(group)
    dealt = rows.withColumn("members", F.count("*").over(members)).where("members > 1")
    dealt = dealt.withColumn("own", F.floor((F.row_number().over(members.orderBy(*order)) - 1) / block).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.floor((F.col("members") - 1) / block).cast("int")))
    dealt = dealt.select("*", other.alias("other"))
    return dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("members", "other")


def _screened(buckets: DataFrame, similarity: Similarity) -> DataFrame:
    """Spanning edges among the sets of each bucket whose sketches allow a link."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for piece in whole_groups(frames, ["signature", "low", "high"]):
            for band, frame in piece.groupby("band"):
                words = sketch_words(similarity, max(1, int(BAND_RATIO ** int(band))))
                sketches = [np.frombuffer(x, dtype=np.uint64) for x in frame["sketch"]]
                words = min(words, min(len(x) for x in sketches))
                bits = np.stack([fold(x, words) for x in sketches])
                group, size, keys = (frame[c].to_numpy() for c in ("group", "size", "key"))
                left, right = [], []
                for step in range(1, int(np.bincount(group).max())):
                    at = np.flatnonzero(group[step:] == group[:-step])
                    total = size[at] + size[at + step]
                    apart = np.bitwise_count(bits[at] ^ bits[at + step]).sum(axis=1, dtype=np.int64)
                    at = at[apart * (100 + similarity.percent) <= total * (100 - similarity.percent)]
                    left.append(at)
                    right.append(at + step)
                if left:
                    roots = local_roots(np.concatenate(left), np.concatenate(right), len(keys))
                    linked = np.flatnonzero(roots != np.arange(len(keys)))
                    yield pd.DataFrame({"u": keys[linked], "v": keys[roots[linked]]}).drop_duplicates()

    return buckets.mapInPandas(run, "u long, v long")


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets with each other."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, element, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = holders > 1
    order = np.cumsum(shared) - 1
    keep = shared[element]
    owner, element = owner[keep], order[element[keep]]
    counts = np.zeros((len(sets), len(sets)), dtype=np.float32)
    by_element = np.argsort(element, kind="stable")
    owner, element = owner[by_element], element[by_element]
    for start in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(element, [start, start + 4096])
        dense = np.zeros((len(sets), 4096), dtype=np.float32)
        dense[owner[a:b], element[a:b] - start] = 1
        counts += dense @ dense.T
    return counts.astype(np.int64)


def _compared(members: DataFrame, similarity: Similarity) -> DataFrame:
    """For every set of a family: a set it is joined with, and the texts it links to, by block pair."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for piece in whole_groups(frames, ["family", "low", "high"]):
            for _, frame in piece.groupby("group"):
                sets = [np.frombuffer(x, dtype=np.uint64) for x in frame["shingles"]]
                size, own, keys, copies = (frame[c].to_numpy() for c in ("size", "own", "key", "copies"))
                common = _shared_counts(sets)
                linked = 100 * common >= similarity.percent * (size[:, None] + size[None, :] - common)
                np.fill_diagonal(linked, False)
                if frame["low"].iloc[0] != frame["high"].iloc[0]:
                    linked &= own[:, None] != own[None, :]
                roots = local_roots(*np.nonzero(np.triu(linked)), len(keys))
                yield pd.DataFrame({"u": keys, "v": keys[roots], "links": linked @ copies})

    return members.mapInPandas(run, "u long, v long, links long")


def similarity_classes(docs: DataFrame, similarity: Similarity = Similarity(), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``(id, n_shingles, component_id, n_links)``.

    ``component_id`` is the smallest id reachable over links, the document's own included;
    ``n_links`` counts the other documents it links to directly. Texts without words (null,
    empty, blank) have no shingles and link with nothing. Rows without an id keep a row; they
    take the component of an equal text that has an id, else a null one. Rows that repeat an id
    are separate documents. Only the id and the text column are read, so other columns may have
    any names. Sets count as equal when their 64-bit hashes are.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    profiles = _profiles(texts, similarity).checkpoint()
    classes = (
        profiles.where("size > 0")
        .groupBy("key")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("size").alias("size"))
    ).checkpoint()
    band = F.floor(F.log(F.col("size").cast("double")) / math.log(BAND_RATIO) + 1e-9)
    plan = {int(r["band"]): allocate(similarity, int(r["band"]), r["count"]) for r in classes.groupBy(band.alias("band")).count().collect()}

    sketches = profiles.where("size > 0").groupBy("key").agg(F.first("sketch").alias("sketch"), F.first("size").alias("size"))
    # Dealt by signature once, which serves both the removal of repeated rows and the blocks.
    rows = _bucket_rows(texts, similarity, plan).repartition("signature").distinct()
    buckets = _blocks(rows, "signature", ["key"], BUCKET_BLOCK)
    buckets = buckets.join(sketches, "key").repartition("signature", "low", "high").sortWithinPartitions("signature", "low", "high")
    families = components(_screened(buckets, similarity)).withColumnsRenamed({"node": "key", "root": "family"})

    chosen = families.join(classes, "key").checkpoint()
    def sets_of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = list(shingle_sets(frame.pop("text").tolist(), similarity.words))
            found = frame.assign(shingles=[x.tobytes() for x in sets])
            yield found[[_set_key(x) == key for x, key in zip(sets, found["key"])]]

    wanted = texts.join(chosen.withColumnRenamed("first_id", "id"), "id").select("key", "family", "size", "copies", "text")
    members = wanted.mapInPandas(sets_of, "key long, family long, size long, copies long, shingles binary").dropDuplicates(["key"])
    members = _blocks(members, "family", ["size", "key"], FAMILY_BLOCK)
    members = members.repartition("family", "low", "high").sortWithinPartitions("family", "low", "high")
    compared = _compared(members, similarity).checkpoint()

    roots = components(compared.select("u", "v")).withColumnsRenamed({"node": "key", "root": "component"})
    links = compared.groupBy(F.col("u").alias("key")).agg(F.sum("links").alias("links"))
    resolved = classes.join(roots, "key", "left").join(links, "key", "left").withColumn("component", F.coalesce("component", "key"))
    lowest = resolved.groupBy("component").agg(F.min("first_id").alias("component_id"))
    resolved = resolved.join(lowest, "component").select(
        "key", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return profiles.join(resolved, "key", "left").select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def keep_one_of_each(docs: DataFrame, similarity: Similarity = Similarity(), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` without near duplicates: each class keeps its document of smallest id.

    Rows without an id and texts without words are kept; rows that repeat an id stay or go
    together.
    """
    classes = similarity_classes(docs, similarity, id_column, text_column)
    dropped = classes.where(f"{id_column} <> component_id").select(id_column).distinct()
    return docs.join(dropped, id_column, "left_anti").select(docs.columns)
