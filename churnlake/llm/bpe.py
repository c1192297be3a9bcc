"""Byte-level BPE in batches: encode texts to subword ids and decode them again.

The vocabulary is a tokenizer file of the ``tokenizers`` library.  Texts are cut at
spaces into pieces; each distinct piece is encoded once per worker and then looked up.
New pieces are merged together: the symbols of all their words lie in one flat array,
every round finds the lowest-ranked pair of each word by binary search over the sorted
pair keys, and merges it everywhere in that word.

Missing and empty texts have no ids.  The special token's text gives its id, as in the
library's default.  Every row gives one row, repeated rows included; other columns of the
input are ignored.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

from churnlake.llm.words import slices

SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_INNER_SPACE = re.compile(r"\s \s")
_BEFORE_WORD = re.compile(r"(?= \S)")
MAX_PIECES = 500_000
_NONE = np.iinfo(np.int64).max


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    letter = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [letter[b] for b in range(256)]


class _Numbered(dict):
    """Numbers keys in order of arrival and lists those not yet encoded."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        self.new.append(key)
        return number


class _Lists:
    """Lists of ids in one array, taken by number."""

    def __init__(self):
        self.ids, self.start = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def add(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.ids = np.concatenate([self.ids, ids])
        self.start = np.concatenate([self.start, self.start[-1] + np.cumsum(sizes)])

    def take(self, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start = self.start[number]
        sizes = self.start[number + 1] - start
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(start - ends + sizes, sizes) + np.arange(sizes.sum())], sizes


def _ends(lists: list[list]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int64)


class ByteBPE:
    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, letters = spec["model"]["vocab"], _byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max(max(vocab.values()), *self.special.values()) + 1
        kind = np.uint32 if self.size ** 2 < 1 << 32 else np.uint64
        self.byte_ids = np.array([vocab[x] for x in letters], kind)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], kind)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], kind)[order]
        of_letter = {x: b for b, x in enumerate(letters)}
        self.bytes = [b""] * self.size
        for token, number in vocab.items():
            self.bytes[number] = bytes(of_letter[x] for x in token)
        for token, number in self.special.items():
            self.bytes[number] = token.encode()
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._forget()

    def _forget(self) -> None:
        self.pieces = _Numbered()
        self.words = _Numbered()
        self.piece_ids, self.word_ids = _Lists(), _Lists()

    def _look_up(self, left: np.ndarray, right: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of symbol pairs; ``joined`` is false where two words meet."""
        pair = left * self.keys.dtype.type(self.size) + right
        found = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        return np.where(joined & (self.keys[found] == pair), self.ranks[found], _NONE), self.merged[found]

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and the number of ids of each word."""
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words), dtype=np.int32), [len(w) for w in words])
        rank, into = self._look_up(symbols, np.append(symbols[1:], symbols[:1]), np.append(word[1:] == word[:-1], False)[:len(word)])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            begins = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, begins), np.diff(begins, append=len(word)))
            gone = lowest == _NONE
            if gone.any():
                done.append((word[gone], symbols[gone]))
                symbols, word, rank, into, lowest = (x[~gone] for x in (symbols, word, rank, into, lowest))
            at = np.flatnonzero(rank == lowest)
            # A run such as "aaa" holds overlapping pairs: take every other one from its left end.
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
            symbols[at] = into[at]
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            symbols, word, rank, into = (x[stays] for x in (symbols, word, rank, into))
            at -= np.arange(len(at))
            changed = np.concatenate([at, at[at > 0] - 1])
            after = np.minimum(changed + 1, len(symbols) - 1)
            rank[changed], into[changed] = self._look_up(
                symbols[changed], symbols[after], (word[changed] == word[after]) & (after > changed))
        if not done:
            return np.zeros(0, np.uint32), np.zeros(len(words), np.int64)
        of, ids = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(of, kind="stable")
        return ids[order].astype(np.uint32), np.bincount(of, minlength=len(words))

    def _cut(self, text: str) -> list[str | tuple[str]]:
        """Pieces that never share a subword; a bare string stands for itself after a space."""
        if self._special and self._special.search(text):
            return [piece for part in self._special.split(text) if part
                    for piece in ([(part,)] if part in self.special else self._cut(part))]
        if _INNER_SPACE.search(text):
            return [(piece,) for piece in _BEFORE_WORD.split(text) if piece]
        pieces: list[str | tuple[str]] = text.split(" ")
        pieces[0] = (pieces[0],)
        return pieces

    def _encode_new(self) -> None:
        """Encode the pieces met for the first time, from their words' ids."""
        texts = [p[0] if isinstance(p, tuple) else " " + p for p in self.pieces.new]
        parts = [[t] if t in self.special else SPLIT.findall(t) for t in texts]
        number = np.fromiter(map(self.words.__getitem__, chain.from_iterable(parts)), np.int64)
        plain = [b"" if w in self.special else w.encode("utf-8", "surrogatepass") for w in self.words.new]
        ids, sizes = self.merge(plain)
        for i in [i for i, w in enumerate(self.words.new) if w in self.special]:
            ids = np.insert(ids, sizes[:i].sum(), self.special[self.words.new[i]])
            sizes[i] = 1
        self.word_ids.add(ids, sizes)
        ids, sizes = self.word_ids.take(number)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        self.piece_ids.add(ids, np.diff(ends[_ends(parts)]))
        self.pieces.new, self.words.new = [], []

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin (one more entry: the end)."""
        if len(self.pieces) > MAX_PIECES:
            self._forget()
        cut = [self._cut(t) if t else [] for t in texts]
        number = np.fromiter(map(self.pieces.__getitem__, chain.from_iterable(cut)), np.int64)
        if self.pieces.new:
            self._encode_new()
        ids, sizes = self.piece_ids.take(number)
        return ids, np.concatenate([[0], np.cumsum(sizes)])[_ends(cut)]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load(path: str) -> ByteBPE:
    """The encoder of a vocabulary file, loaded once in each Python worker."""
    return ByteBPE(path)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every text; return the number of ids and hashes of ids and decoded text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = load(vocabulary)
        decimal = [str(i) for i in range(bpe.size)]
        for batch in batches:
            for part in slices(texts := batch["text"].tolist()):
                ids, begin = bpe.encode(texts[part])
                each = [ids[a:b] for a, b in zip(begin[:-1], begin[1:])]
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[part],
                    "n_tokens": np.diff(begin),
                    "ids_sha256": [hashlib.sha256(",".join(map(decimal.__getitem__, x.tolist())).encode()).hexdigest()
                                   for x in each],
                    "decoded_sha256": [hashlib.sha256(bpe.decode(x).encode()).hexdigest() for x in each],
                })

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip of all documents through the 50k byte-level vocabulary."""
    return token_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), default_vocabulary())
