"""Byte-pair encoding of whole texts, and back.

A word starts as single letters, and the pair of neighbours that the tokenizer ranks lowest is
merged until no pair has a rank. A segment tree over the ranks of all adjacent pairs has the
leftmost lowest one at its root, and a merge changes three leaves, so a word of n letters takes
n log n steps. New words of a batch are merged side by side, one row of a matrix each.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distinct words whose ids a task remembers before it starts afresh.
REMEMBERED_WORDS = 400_000
#: Tree nodes built at once.
NODES_AT_ONCE = 1 << 20
#: Texts encoded together.
TEXTS_AT_ONCE = 256
_NO_PAIR = 1 << 62
#: On each line, a word in which only capitals need changing and the stop or comma after it, or anything else.
_PLAIN = re.compile("(?m)^(?:([A-Za-zÀ-ÖØ-öø-ÿ]*)([.,]?)|.+)$")


class PairMerges:
    """The merges of a tokenizer, applied to many words at once."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]], ending: str, letters: Iterable[str]):
        ranked = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(merges)}
        pairs = sorted((a << 32 | b, rank) for (a, b), (rank, _) in ranked.items())
        self.pairs = np.array([pair for pair, _ in pairs] + [_NO_PAIR])
        self.ranks = np.array([rank for _, rank in pairs] + [_NO_PAIR])
        self.products = np.zeros(len(merges), dtype=np.int64)
        for rank, product in ranked.values():
            self.products[rank] = product
        self.inner, self.last = np.zeros((2, max(map(ord, letters)) + 1), dtype=np.int64)
        for letter in letters:
            self.inner[ord(letter)], self.last[ord(letter)] = vocabulary[letter], vocabulary[letter + ending]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids; a large number where it has none or an id is -1."""
        pairs = left << 32 | right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.ranks[at], _NO_PAIR)

    def merge(self, words: list[str]) -> list[bytes]:
        """The ids of each word, given in byte letters, as little-endian unsigned 32-bit numbers."""
        sizes = np.array([len(word) for word in words])
        ids = self.inner[codes := np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4")]
        ends = np.cumsum(sizes)
        ids[ends - 1] = self.last[codes[ends - 1]]
        widths = 1 << np.ceil(np.log2(np.maximum(sizes, 2))).astype(int)
        found: list[bytes] = [b""] * len(words)
        for width in np.unique(widths):
            same = np.flatnonzero(widths == width)
            for first in range(0, len(same), step := max(1, NODES_AT_ONCE // int(width))):
                rows = same[first : first + step]
                places = np.arange(width)
                inside = places < sizes[rows, None]
                parts = np.full((len(rows), width + 1), -1)
                parts[:, :-1][inside] = ids[((ends - sizes)[rows, None] + places)[inside]]
                self._merge_rows(parts, int(width))
                left = parts >= 0
                cuts = np.cumsum(left.sum(axis=1))
                flat = parts[left].astype("<u4")
                for row, start, end in zip(rows, [0, *cuts[:-1]], cuts):
                    found[row] = flat[start:end].tobytes()
        return found

    def _merge_rows(self, parts: np.ndarray, width: int) -> None:
        """Merge each row of ids in place. Rows end in -1, which also replaces merged ids."""
        def leaf(left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
            # The place breaks ties between equal ranks to the left.
            rank = self.rank(left, right)
            return np.where(rank < _NO_PAIR, rank * width + place, _NO_PAIR)

        places = np.arange(width)
        tree = np.empty((len(parts), 2 * width), dtype=np.int64)
        tree[:, width:] = leaf(parts[:, :-1], parts[:, 1:], places)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        after = np.tile(np.arange(1, width + 2), (len(parts), 1))
        before = np.tile(np.arange(-1, width), (len(parts), 1))
        rows = np.arange(len(parts))
        while len(rows := rows[tree[rows, 1] < _NO_PAIR]):
            rank, place = np.divmod(tree[rows, 1], width)
            gone = after[rows, place]
            past = after[rows, gone]
            parts[rows, place], parts[rows, gone] = self.products[rank], -1
            after[rows, place], before[rows, np.minimum(past, width)] = past, place
            earlier = before[rows, place]
            earlier = np.where(earlier < 0, gone, earlier)
            changed = np.stack([gone, place, earlier])
            right = np.stack([np.full(len(rows), -1), parts[rows, np.minimum(past, width)], parts[rows, place]])
            tree[rows, width + changed] = leaf(parts[rows, changed], right, changed)
            node = width + changed
            while node[0, 0] > 1:
                node >>= 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])


class Encoder:
    """Token ids of texts by the content of a tokenizer file.

    The tokenizer has byte-pair merges over byte letters, never splits across a space, and finds
    its special tokens in the text as written.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        rules, alphabet = json.loads(tokenizer_json), sorted(ByteLevel.alphabet())
        model, self.special = rules["model"], {token["content"]: token["id"] for token in rules["added_tokens"]}
        self.merges = PairMerges(model["vocab"], model["merges"], model["end_of_word_suffix"] or "", alphabet)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special_tokens = re.compile("|".join(f"({re.escape(token)})" for token in self.special) or "(?!)")
        # Most bytes stand for themselves in the alphabet, and the others, in order, as later letters.
        own, later = {ord(x) for x in alphabet if ord(x) < 256}, [ord(x) for x in alphabet if ord(x) > 255]
        self.letters = dict(zip(sorted(set(range(256)) - own), later))
        del self.letters[ord("\n")]  # stands between words here, and never in one
        self.special_ids = {token: np.array(number, dtype="<u4").tobytes() for token, number in self.special.items()} | {"": b""}
        self.known: dict[str, bytes] = {"": b""}

    def parts(self, word: str) -> list[str]:
        """What the tokenizer splits a word without spaces into: pieces in byte letters, and special tokens."""
        found = []
        for part in filter(None, self.special_tokens.split(word)):
            if part in self.special:
                found.append(part)
            else:
                normal = self.tokenizer.normalizer.normalize_str(part)
                found += [letters for letters, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]
        return found

    def learn(self, words: list[str]) -> None:
        """Remember the ids of words without spaces or line breaks."""
        lines = "\n".join(words)
        stems, ends = zip(*_PLAIN.findall(lines))
        stems = "\n".join(stems).lower().encode().decode("latin-1").translate(self.letters).split("\n")
        odd = {word: self.parts(word) for word, stem, end in zip(words, stems, ends) if not stem and word != end}
        pieces = list({*stems, *ends, *(part for parts in odd.values() for part in parts)}.difference(self.special, [""]))
        ids = dict(zip(pieces, self.merges.merge(pieces))) | self.special_ids
        self.known |= {word: ids[stem] + ids[end] for word, stem, end in zip(words, stems, ends)}
        self.known |= {word: b"".join(map(ids.__getitem__, parts)) for word, parts in odd.items()}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids, as little-endian unsigned 32-bit numbers."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {"": b""}
        split = [(text or "").replace("\n", " ").split(" ") for text in texts]
        if new := set().union(*split).difference(self.known):
            self.learn(list(new))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def token_names(tokenizer_json: str) -> dict[int, str]:
    """Each id's token as the vocabulary writes it."""
    rules = json.loads(tokenizer_json)
    return {number: token for token, number in rules["model"]["vocab"].items()} | {t["id"]: t["content"] for t in rules["added_tokens"]}


def encode_texts(docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, ids)`` for every whole text: its token ids as little-endian unsigned 32-bit numbers.

    ``tokenizer_json`` is the content of a tokenizer file as ``Encoder`` takes it. Null and empty
    texts have no ids. Rows with null or repeated document ids are encoded like any others.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(tokenizer_json)
        for frame in frames:
            for first in range(0, len(frame), TEXTS_AT_ONCE):
                part = frame.iloc[first : first + TEXTS_AT_ONCE]
                yield pd.DataFrame({"id": part["id"], "ids": encoder.encode(part["text"].tolist())})

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInPandas(run, f"id {kind}, ids binary").withColumnRenamed("id", id_column)


def decode_ids(encoded: DataFrame, tokenizer_json: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """``(id, ids, text)``: the tokens as the vocabulary writes them, with a space between.

    Numbers that stand for no token are left out; null and empty ids give an empty text.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name = token_names(tokenizer_json).get
        for frame in frames:
            for first in range(0, len(frame), TEXTS_AT_ONCE):
                part = frame.iloc[first : first + TEXTS_AT_ONCE]
                numbers = (np.frombuffer(ids or b"", dtype="<u4").tolist() for ids in part["ids"])
                yield part.assign(text=[" ".join(filter(None, map(name, row))) for row in numbers])

    source = encoded.select(F.col(id_column).alias("id"), F.col(ids_column).alias("ids"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInPandas(run, f"id {kind}, ids binary, text string").withColumnsRenamed({"id": id_column, "ids": ids_column})
