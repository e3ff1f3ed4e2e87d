"""Packing token pieces into fixed windows by minimum bin slack.

Documents are tokenised, cut at the window length, and their last pieces are combined so that
windows fill up. Only the number of pieces of each length matters for that: a subset-sum
dynamic program over the remaining lengths finds the multiset that leaves the least slack,
and the pattern is used as often as the remaining counts allow. The histogram has one entry
per length up to the window's, however many documents there are, and so has a bounded number
of patterns; the pieces then look up their places in a distributed join.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from unicodedata import normalize

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import shared_dir

#: Distinct words whose ids a task remembers before it starts afresh.
CACHED_WORDS = 500_000
#: Pieces of one length numbered within one task.
NUMBERED_TOGETHER = 250_000
_ROWS_A_PIECE = 256


class WordEncoder(dict):
    """Token ids by word, for byte-level tokenizers that lower-case text and split letters from all else.

    Ids are little-endian unsigned 32-bit numbers. Capitals and a closing comma or full stop make
    no words of their own. A word of lower-case letters has nothing to normalise or split, so it
    goes straight to the merges, which takes a quarter of the time.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        # Byte-level vocabularies write most bytes as themselves, and the others, in order, as later characters.
        alphabet = sorted(map(ord, ByteLevel.alphabet()))
        self.letters = dict(zip(sorted(set(range(256)) - set(alphabet)), (c for c in alphabet if c > 255)))

    def __missing__(self, word: str) -> bytes:
        stem, end = (word[:-1], word[-1]) if word[-1] in ",." else (word, "")
        if end and stem.isalpha():
            found = self[stem] + self[end]
        elif word.isalpha() and "Σ" not in word:  # whose lower case depends on its place
            plain = normalize("NFC", word).lower()
            if plain == word:
                letters = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
                found = array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()
            else:
                found = self[plain]
        else:
            found = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
            self[""] = b""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, start, length, ids, doc_tokens)``: every document's ids in pieces of at most ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit numbers; each document ends with ``end_id``.
    ``tokenizer_json`` is the content of a tokenizer file whose splitting never crosses white
    space. Null texts count as empty and give one piece with the end id; rows with null or
    repeated ids are packed like any others.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Made anew by each task, since a worker process outlives its tasks and would hold the words for good.
        encoder, end = WordEncoder(tokenizer_json), array("I", [end_id]).tobytes()
        for frame in frames:
            for at in range(0, len(frame), _ROWS_A_PIECE):
                part, rows = frame.iloc[at : at + _ROWS_A_PIECE], []
                for doc, text in zip(part["id"], part["text"]):
                    ids = encoder.encode(text or "") + end
                    for start in range(0, len(ids), 4 * capacity):
                        piece = ids[start : start + 4 * capacity]
                        rows.append((doc, start // 4, len(piece) // 4, piece, len(ids) // 4))
                yield pd.DataFrame(rows, columns=["id", "start", "length", "ids", "doc_tokens"], dtype=object)

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    pieces = source.mapInPandas(run, f"id {kind}, start long, length long, ids binary, doc_tokens long")
    return pieces.withColumnRenamed("id", id_column)


def padding(total: int, capacity: int) -> int:
    """Slots left empty in a sequence of ``total`` tokens; one whose length is a power of two needs none."""
    return 0 if total & (total - 1) == 0 else capacity - total


def fullest_window(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to combine so that a window has the least padding.

    The longest remaining piece is always in. A bitset holds the sums reachable with the lengths
    looked at so far; the sets after each length are kept to trace the chosen sum back.
    """
    longest = max(counts)
    room, reachable, steps = capacity - longest, 1, []
    mask = (1 << room + 1) - 1
    for length in sorted(counts, reverse=True):
        most = min(counts[length] - (length == longest), room // length)
        steps.append((length, most, reachable))
        block = 1
        while most > 0:  # multiples in blocks of 1, 2, 4, ... and the rest
            block = min(block, most)
            reachable |= reachable << block * length & mask
            most -= block
            block *= 2
        if reachable >> room & 1:
            break
    sums = [s for s in range(room + 1) if reachable >> s & 1]
    left = min(sums, key=lambda s: (padding(longest + s, capacity), -s))
    chosen = {longest: 1}
    for length, most, before in reversed(steps):
        taken = next(k for k in range(most + 1) if left >= k * length and before >> left - k * length & 1)
        if taken:
            chosen[length] = chosen.get(length, 0) + taken
            left -= taken * length
    return chosen


def window_patterns(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """``(pieces by length, number of windows)`` until all pieces are placed."""
    counts, patterns = dict(counts), []
    while counts:
        pattern = fullest_window(counts, capacity)
        times = min(counts[length] // taken for length, taken in pattern.items())
        patterns.append((pattern, times))
        for length, taken in pattern.items():
            counts[length] -= taken * times
            if not counts[length]:
                del counts[length]
    return patterns


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: the sequence each piece is in, and where.

    Needs a ``length`` from 1 to ``capacity`` and orders equal lengths by the other columns'
    hash. Sequences have no gaps. An empty table stays empty. ``pieces`` is written once to the
    session's shared folder.
    """
    spark = pieces.sparkSession
    shared_dir(spark)
    columns = pieces.columns
    pieces = pieces.withColumn("order_", F.xxhash64(*columns)).checkpoint()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places, used, sequence = [], dict.fromkeys(counts, 0), 0
    for pattern, times in window_patterns(counts, capacity):
        offset = 0
        for length, taken in pattern.items():
            places.append((length, used[length], used[length] + taken * times, taken, sequence, offset))
            used[length] += taken * times
            offset += taken * length
        sequence += times
    table = spark.createDataFrame(places, "length long, first long, past long, taken long, sequence long, base long")

    slots = max(counts.values(), default=0) // NUMBERED_TOGETHER + 1
    dealt = pieces.withColumn("slot_", F.pmod("order_", F.lit(slots)))
    before = dealt.groupBy("length", "slot_").count().select(
        "length", "slot_",
        (F.sum("count").over(Window.partitionBy("length").orderBy("slot_")) - F.col("count")).alias("before_"),
    )
    own = F.row_number().over(Window.partitionBy("length", "slot_").orderBy("order_")) - 1
    ranked = dealt.withColumn("own_", own).join(before, ["length", "slot_"]).withColumn("rank_", F.col("own_") + F.col("before_"))
    placed = ranked.alias("p").join(
        F.broadcast(table).alias("t"),
        (F.col("p.length") == F.col("t.length")) & (F.col("rank_") >= F.col("first")) & (F.col("rank_") < F.col("past")),
    )
    nth = F.col("rank_") - F.col("first")
    return placed.select(
        *[F.col(f"p.`{c}`") for c in columns],
        (F.col("sequence") + F.floor(nth / F.col("taken"))).alias("sequence_id"),
        (F.col("base") + nth % F.col("taken") * F.col("p.length")).alias("offset"),
    )
