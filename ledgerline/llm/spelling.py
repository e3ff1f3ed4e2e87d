"""Spelling variants: words one letter apart, and the common form of each.

Letters are hashed to a few symbols. If two words differ by one letter, so do their reduced
words at most, and there are few different one-letter edits over so small an alphabet: the
neighbourhood of every reduced word is written out and joined with the reduced vocabulary, and
the levenshtein distance of the original words settles each match. Reduced words are compared by
a 64-bit hash from which that of a neighbour follows in one step, so a word of any length has
keys in proportion to its letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shingles import mix
from ledgerline.session import shared_dir

#: Symbols that letters are hashed to. Fewer make shorter neighbourhoods but more words that look alike.
SYMBOLS = 8
#: Letters whose neighbourhoods are held at once.
LETTERS_AT_ONCE = 1 << 16
_BASE = 0x9E3779B97F4A7C15


def letter_runs(text: Column, least: int = 1) -> Column:
    """The unbroken runs of at least so many Latin letters in a text, with A-Z lower-cased; none in a null text."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.regexp_extract_all(F.translate(text, capitals, capitals.lower()), F.lit(f"[a-z\u00C0-\u00FF]{{{least},}}"), 0)


class ReducedWords:
    """The reduced forms of a batch of words, as hashes, with those of their neighbours."""

    values = mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64))
    inverse = np.uint64(pow(_BASE, -1, 1 << 64))

    def __init__(self, words: list[str]):
        sizes = np.array([len(word) for word in words])
        self.symbols = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4") % SYMBOLS
        self.firsts, self.ends = np.cumsum(sizes) - sizes, np.cumsum(sizes)
        self.owner = np.repeat(np.arange(len(words)), sizes)
        self.place = np.arange(len(self.symbols)) - self.firsts[self.owner]
        powers = np.full(max(sizes), _BASE, dtype=np.uint64)
        powers[0] = 1
        self.weights = np.cumprod(powers, dtype=np.uint64)[self.place]
        self.terms = self.values[self.symbols] * self.weights
        self.sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(self.terms, dtype=np.uint64)])
        self.keys = self.sums[self.ends] - self.sums[self.firsts]

    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """``(word number, key)`` of all words one symbol away, each pair from one side only.

        The longer word lists the shorter one; of two equally long ones, that with the smaller
        symbol lists the other.
        """
        # Leaving out any of a row of equal symbols gives the same word, so only the first counts.
        apart = np.ones(len(self.symbols), dtype=bool)
        apart[1:] = (self.symbols[1:] != self.symbols[:-1]) | (self.place[1:] == 0)
        at = np.flatnonzero(apart)
        word = self.owner[at]
        before, behind = self.sums[at] - self.sums[self.firsts[word]], self.sums[self.ends[word]] - self.sums[at + 1]
        words, keys = [word], [before + behind * self.inverse]
        for symbol in range(1, SYMBOLS):
            at = np.flatnonzero(self.symbols < symbol)
            words.append(self.owner[at])
            keys.append(self.keys[self.owner[at]] - self.terms[at] + self.values[symbol] * self.weights[at])
        return np.concatenate(words), np.concatenate(keys)


def _batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The frames cut so that the letters of a piece, or those of its only word, are few."""
    for frame in frames:
        if len(frame):
            batch = frame["word"].str.len().cumsum() // LETTERS_AT_ONCE
            yield from (part for _, part in frame.groupby(batch.to_numpy()))


def _with_key(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in _batches(frames):
        yield part.assign(key=ReducedWords(part["word"].tolist()).keys.view(np.int64))


def _neighbourhoods(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in _batches(frames):
        words, keys = ReducedWords(part["word"].tolist()).neighbours()
        yield pd.DataFrame({"id": part["id"].to_numpy()[words], "key": keys.view(np.int64), "same": False})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs of words of ``vocabulary(id, word, n, key)`` at a distance of one letter, each pair once.

    The pair is ``id, word, n`` and ``other_id, other, other_n``.
    """
    own = vocabulary.select("id", "key", F.lit(True).alias("same"))
    keys = own.unionByName(vocabulary.select("id", "word").mapInPandas(_neighbourhoods, own.schema))
    reduced = vocabulary.select("key", F.col("id").alias("other_id"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    # Words with equal reduced forms meet twice, and each meets itself.
    alike = keys.join(reduced, "key").where(~F.col("same") | (F.col("id") < F.col("other_id"))).drop("key", "same")
    return alike.join(vocabulary.drop("key"), "id").where(F.levenshtein("word", "other", 1) == 1)


def spelling_variants(words: DataFrame, word_column: str = "word", min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word that occurs at least ``min_count`` times.

    ``words`` has one row per occurrence; null words and those of under ``min_length`` letters are
    left out. ``n`` counts a word's occurrences and ``n_near`` the words that differ from it by one
    inserted, deleted or replaced letter. Of these the most frequent, or the first in code point
    order of several, is the ``form`` if it is at least ``ratio`` times as frequent, and else null.
    ``root`` is where following the forms ends. The vocabulary is written to the session's shared folder.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent as its variants")
    shared_dir(words.sparkSession)
    counted = words.select(F.col(word_column).alias("word")).where(F.char_length("word") >= max(min_length, 1))
    counted = counted.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    vocabulary = counted.select(F.monotonically_increasing_id().alias("id"), "word", "n")
    vocabulary = vocabulary.mapInPandas(_with_key, "id long, word string, n long, key long").checkpoint()

    def end(id: str, near: str, n: str) -> Column:
        return F.struct(F.col(id).alias("id"), F.struct((-F.col(n)).alias("less"), F.col(near).alias("word")).alias("near"))

    ends = near_words(vocabulary).select(F.inline(F.array(end("id", "other", "other_n"), end("other_id", "word", "n"))))
    nearest = ends.groupBy("id").agg(F.count("*").alias("n_near"), F.min("near").alias("near"))
    common = -F.col("near.less") >= ratio * F.col("n")
    found = vocabulary.join(nearest, "id", "left").select(
        "word",
        F.when(common, F.col("near.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("near.less")).alias("form_n"),
    ).checkpoint()
    roots = _roots(found, ratio)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(found: DataFrame, ratio: int) -> DataFrame:
    """``(word, root)`` of the words that have a form."""
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    least, most = found.agg(F.min("n"), F.max("n")).first()
    # Each form is ``ratio`` times as frequent as the word before it, which bounds the steps; every pass doubles them.
    steps = 1
    while least and least * ratio ** (steps + 1) <= most:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
        steps *= 2
    return roots
