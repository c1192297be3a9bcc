"""Remove long passages that occur earlier in the corpus (relative Lempel-Ziv parsing).

The reference is all text that comes earlier: smaller doc_id, or the same document further
left.  Its phrases of ``span`` words are indexed in reference blocks spread over the cluster.
Each document is parsed greedily into factors: a factor starts at a phrase that some block
knows from earlier text and follows that text word by word as long as both agree.  Where another
text holds the next phrase still earlier, a new factor follows that one; phrases across a factor's
boundary are looked up like all others.  Factors hold ``span`` words at least and are removed;
whatever lies between them stays.  ``repeated_spans`` tells where each factor was copied from.

Most phrases are unique, so a phrase is looked up only if its anchor, the short run of words
in it with the smallest hash, occurs twice in the corpus.  Equal phrases have equal anchors,
so this loses nothing.

Missing and empty texts have no words.  Rows without a doc_id come first; a passage shared by
rows of one doc_id stays in exactly one of them.  Repeated rows give repeated results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from churnlake.llm import exchange
from churnlake.llm.words import Words, sequence_hashes, split_words

SPAN = 20
ANCHOR_WORDS = 8
_KEY = np.dtype([("key", "<u8")])
_PHRASE = np.dtype([("key", "<u8"), ("doc", "<i8"), ("at", "<i4")])  # with its document and place there
_FACTOR = np.dtype([("start", "<i8"), ("end", "<i8"), ("doc", "<i8"), ("at", "<i4")])
_FIRST = np.iinfo(np.int64).min


def _anchors(hashes: np.ndarray, first: np.ndarray, span: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of every phrase, its anchor's hash, and the anchor's place."""
    at, short = sequence_hashes(hashes, first, width)
    value = np.full(len(hashes), np.iinfo(np.uint64).max)
    value[at] = short
    phrase = np.flatnonzero(np.repeat(first[1:], np.diff(first)) - np.arange(len(hashes)) >= span)
    place, reach, choices = np.arange(len(hashes)), 1, span - width + 1
    while reach < choices:  # minima of runs, each step up to twice as long
        step = min(reach, choices - reach)
        other = np.minimum(np.arange(len(value)) + step, len(value) - 1)
        better = value[other] < value
        value, place = np.where(better, value[other], value), np.where(better, place[other], place)
        reach += step
    return phrase, value[phrase], place[phrase]


def _is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), bool)
    known = np.sort(known)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _repeated(entries: np.ndarray, chunk: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchors that occur twice; the lowest bit says that one chunk holds two."""
    key = entries["key"] >> np.uint64(1)
    _, group, size = np.unique(key, return_inverse=True, return_counts=True)
    twice = np.bincount(group, entries["key"] & np.uint64(1)) > 0
    at = np.flatnonzero((size > 1)[group] | twice[group])
    return at, key[at]


def _taken(entries: np.ndarray, chunk: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each phrase occurs first, for all chunks but the one that holds it there."""
    order = np.lexsort((chunk, entries["doc"], entries["key"]))
    ordered = entries[order]
    first = np.append(True, ordered["key"][1:] != ordered["key"][:-1])
    source = np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
    earliest = np.empty(len(order), np.int64)
    earliest[order] = order[source]
    at = np.flatnonzero(earliest != np.arange(len(order)))
    return at, entries[earliest[at]]


def _phrases(rows: pd.DataFrame, words: Words, start: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Phrases with their document and place, from the starts of their words in the chunk."""
    out = np.zeros(len(start), _PHRASE)
    text = words.text_of_word()[start]
    owner = rows["doc_id"].fillna(_FIRST).to_numpy(np.int64) if rows["doc_id"].hasnans else rows["doc_id"].to_numpy()
    out["key"], out["doc"], out["at"] = key, owner[text], start - words.first[text]
    return out


def factors(start: np.ndarray, source: np.ndarray, span: int) -> np.ndarray:
    """Factors from the starts of known phrases and the places of these phrases in earlier text."""
    out = np.zeros(0, _FACTOR)
    if len(start):
        follows = (np.diff(start) == 1) & (np.diff(source["at"]) == 1) & (source["doc"][1:] == source["doc"][:-1])
        first, last = np.flatnonzero(np.append(True, ~follows)), np.flatnonzero(np.append(~follows, True))
        out = np.zeros(len(first), _FACTOR)
        out["start"], out["end"] = start[first], start[last] + span
        out["doc"], out["at"] = source["doc"][first], source["at"][first]
    return out


def _covered(words: Words, found: np.ndarray) -> np.ndarray:
    """Which words lie in a factor."""
    change = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(change, found["start"], 1)
    np.add.at(change, found["end"], -1)
    return np.cumsum(change)[:-1] > 0


def earlier_passages(docs: DataFrame, work: Callable[[pd.DataFrame, Words, np.ndarray], pd.DataFrame], schema: StructType | str,
                     span: int = SPAN) -> DataFrame:
    """Parse all documents; ``work`` gets a chunk's rows, its words and their factors."""
    width = min(ANCHOR_WORDS, span)
    stored = exchange.chunks(docs)
    blocks = exchange.block_count(docs)

    def ask_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk, data in zip(batch["chunk"], batch["data"]):
                words = split_words(exchange.load_chunk(data)["text"].tolist())
                _, anchor, place = _anchors(words.hashes(), words.first, span, width)
                distinct = np.unique(place, return_index=True)[1]
                key, size = np.unique(anchor[distinct] >> np.uint64(1), return_counts=True)
                yield exchange.to_blocks(chunk, (key << np.uint64(1) | (size > 1)).view(_KEY), blocks)

    def ask_phrases(chunk: int, rows: pd.DataFrame, repeated: np.ndarray) -> pd.DataFrame:
        words = split_words(rows["text"].tolist())
        hashes = words.hashes()
        at, anchor, _ = _anchors(hashes, words.first, span, width)
        at = at[_is_in(anchor >> np.uint64(1), repeated["key"])]
        starts, phrase = sequence_hashes(hashes, words.first, span)
        entries = _phrases(rows, words, at, phrase[np.searchsorted(starts, at)])
        return exchange.to_blocks(chunk, entries[np.sort(np.unique(entries["key"], return_index=True)[1])], blocks)

    def parse(chunk: int, rows: pd.DataFrame, taken: np.ndarray) -> pd.DataFrame:
        words = split_words(rows["text"].tolist())
        starts, phrase = sequence_hashes(words.hashes(), words.first, span)
        own = _phrases(rows, words, starts, phrase)
        _, first, group = np.unique(phrase, return_index=True, return_inverse=True)
        source, known = own[first[group]], first[group] != np.arange(len(own))
        if len(taken):
            taken = taken[np.argsort(taken["key"])]
            place = np.minimum(np.searchsorted(taken["key"], phrase[first]), len(taken) - 1)
            elsewhere = (taken["key"][place] == phrase[first])[group]
            source[elsewhere], known = taken[place[group[elsewhere]]], known | elsewhere
        return work(rows, words, factors(starts[known], source[known], span))

    anchors = stored.mapInPandas(ask_anchors, exchange.REQUESTS)
    repeated = exchange.answer(anchors, _KEY, _repeated)
    phrases = exchange.with_answers(stored, repeated, _KEY, ask_phrases, exchange.REQUESTS)
    return exchange.with_answers(stored, exchange.answer(phrases, _PHRASE, _taken), _PHRASE, parse, schema)


def removal_digests(docs: DataFrame, span: int = SPAN) -> DataFrame:
    """Per document: words, removed words, and the SHA-256 of the words that stay."""

    def digest(rows: pd.DataFrame, words: Words, found: np.ndarray) -> pd.DataFrame:
        covered = _covered(words, found)
        size = np.diff(words.first)
        removed = np.diff(np.append(0, np.cumsum(covered))[words.first])
        hashed = []
        for text, begin, end, gone in zip(rows["text"], words.first[:-1], words.first[1:], removed):
            own = (text or "").encode("utf-8", "surrogatepass").split()
            kept = compress(own, ~covered[begin:end]) if gone else own
            hashed.append(hashlib.sha256(b" ".join(kept)).hexdigest())
        return pd.DataFrame({"doc_id": rows["doc_id"], "n_words": size, "n_removed": removed, "kept_sha256": hashed})

    return earlier_passages(docs.select("doc_id", "text"), digest, "doc_id long, n_words long, n_removed long, kept_sha256 string", span)


def repeated_spans(docs: DataFrame, span: int = SPAN) -> DataFrame:
    """One row per factor: its first word and length in the document, and the place it repeats.

    ``source_id`` is null where the source has no doc_id.
    """

    def spans(rows: pd.DataFrame, words: Words, found: np.ndarray) -> pd.DataFrame:
        text = words.text_of_word()[found["start"]]
        source = pd.Series(found["doc"], dtype="Int64")
        return pd.DataFrame({
            "doc_id": rows["doc_id"].iloc[text].array, "start": found["start"] - words.first[text],
            "n_words": found["end"] - found["start"], "source_id": source.mask(source == _FIRST), "source_start": found["at"]})

    return earlier_passages(docs.select("doc_id", "text"), spans,
                            "doc_id long, start long, n_words long, source_id long, source_start long", span)


def without_repeats(docs: DataFrame, span: int = SPAN) -> DataFrame:
    """Documents with the repeated passages cut out of their text; all else stays as it is."""

    def cut(rows: pd.DataFrame, words: Words, found: np.ndarray) -> pd.DataFrame:
        covered = _covered(words, found)
        removed = np.diff(np.append(0, np.cumsum(covered))[words.first])
        kept = []
        for i, text in enumerate(rows["text"]):
            if removed[i]:
                own = range(words.first[i], words.first[i + 1])
                last = own[-1]
                # A word stays with the white space behind it.
                text = b"".join(words.data[words.start[w]:words.start[w + 1] if w < last else words.end[w]].tobytes()
                                for w in own if not covered[w]).decode("utf-8", "surrogatepass")
            kept.append(text)
        return rows.assign(text=kept)

    return earlier_passages(docs, cut, docs.schema, span)


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all documents without their repeated 20-word passages."""
    return removal_digests(spark.read.parquet(f"{data_dir}/documents.parquet"))
