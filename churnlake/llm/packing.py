"""Pack tokenised documents into fixed-length training sequences.

A document's ids end with an end token.  Only documents longer than a sequence are cut:
into full sequences, after a first piece that holds the rest.  Pieces are dealt evenly to
groups; each group is packed by itself, first by best fit and then by a local search that
moves pieces, or swaps one for one or two for one, between underfull sequences.  Every step
raises the sum of squared fills, so sequences empty out and the search ends.

Missing and empty texts are a single end token.  Repeated rows are packed as often as they
occur.  An empty table gives an empty result; other columns of the input are ignored.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.bpe import default_vocabulary, load
from churnlake.llm.words import slices
from churnlake.session import work_dir

END_TOKEN = 2
CAPACITY = 1024
GROUP_PIECES = 4096


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of each piece of a document of ``length`` ids (one at least)."""
    first = length % capacity or capacity
    return [(0, first), *((at, capacity) for at in range(first, length, capacity))]


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Longest piece first, each into the fullest sequence that still has room for it."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []  # (room, bin), sorted
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = bisect_left(open_bins, (lengths[item], -1))
        if at < len(open_bins):
            room, number = open_bins.pop(at)
        else:
            room, number = capacity, len(bins)
            bins.append([])
        bins[number].append(item)
        if room > lengths[item]:
            insort(open_bins, (room - lengths[item], number))
    return bins


def _exchange(source: list[int], target: list[int], room: int, lengths: list[int]) -> tuple[list[int], list[int]] | None:
    """What to give and take so that the target gains most without overflowing.

    One piece moves, one is swapped for a shorter one, or one for two shorter ones.
    """
    best, found = 0, None
    ordered = sorted(target, key=lengths.__getitem__)
    sizes = [lengths[i] for i in ordered]
    for given in source:
        size = lengths[given]
        if best < size <= room:
            best, found = size, ([given], [])
        at = bisect_left(sizes, size - room)  # the shortest piece whose return makes room
        if at < len(sizes) and best < size - sizes[at]:
            best, found = size - sizes[at], ([given], [ordered[at]])
        low, high = 0, len(sizes) - 1
        while low < high:
            back = sizes[low] + sizes[high]
            if size - back > room:
                low += 1
                continue
            if best < size - back:
                best, found = size - back, ([given], [ordered[low], ordered[high]])
            high -= 1
    return found


def local_search(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Exchange pieces between underfull sequences, fuller ones gaining, until no exchange helps."""
    bins = [list(b) for b in bins]
    fill = [sum(lengths[i] for i in b) for b in bins]
    least = -(-sum(fill) // capacity)
    version = [0] * len(bins)
    tried: dict[tuple[int, int], tuple[int, int]] = {}
    moved = True
    while moved and sum(map(bool, bins)) > least:
        moved = False
        underfull = sorted((n for n in range(len(bins)) if bins[n] and fill[n] < capacity), key=fill.__getitem__)
        for number, source in enumerate(underfull):
            for target in reversed(underfull[number + 1:]):
                state = version[source], version[target]
                if not bins[source] or not fill[source] <= fill[target] < capacity or tried.get((source, target)) == state:
                    continue
                tried[source, target] = state
                if step := _exchange(bins[source], bins[target], capacity - fill[target], lengths):
                    given, back = step
                    bins[source] = [i for i in bins[source] if i not in given] + back
                    bins[target] = [i for i in bins[target] if i not in back] + given
                    gain = sum(lengths[i] for i in given) - sum(lengths[i] for i in back)
                    fill[source], fill[target], moved = fill[source] - gain, fill[target] + gain, True
                    version[source] += 1
                    version[target] += 1
    return [b for b in bins if b]


def pack(lengths: list[int], capacity: int = CAPACITY) -> list[list[int]]:
    """Sequences as lists of piece numbers."""
    return local_search(best_fit(lengths, capacity), lengths, capacity)


def document_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: its place in the document's ids, its length and their CRC-32."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = load(vocabulary)
        for batch in batches:
            texts, names = batch["text"].tolist(), batch["doc_id"]
            for part in slices(texts):
                ids, begin = bpe.encode(texts[part])
                rows = []
                for number, (a, b) in enumerate(zip(begin[:-1], begin[1:])):
                    own = np.append(ids[a:b], END_TOKEN).astype("<u4")
                    rows += [(part.start + number, piece, at, size, zlib.crc32(own[at:at + size].tobytes()))
                             for piece, (at, size) in enumerate(cut(len(own), capacity))]
                out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
                yield out.assign(doc_id=names.iloc[out["doc_id"]].array)

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY,
                   group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give every piece a sequence and a place in it."""
    work_dir(docs.sparkSession)
    pieces = document_pieces(docs, vocabulary, capacity).checkpoint()
    groups = max(1, -(-pieces.count() // group_pieces))

    def run(key: tuple[int], group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].tolist()
        sequence, offset = [0] * len(group), [0] * len(group)
        for number, items in enumerate(pack(lengths, capacity)):
            at = 0
            for item in items:
                sequence[item], offset[item] = key[0] << 32 | number, at
                at += lengths[item]
        return group.drop(columns="pack_group").assign(sequence_id=sequence, offset=offset)

    dealt = pieces.withColumn("pack_group", F.monotonically_increasing_id() % groups)
    return dealt.groupBy("pack_group").applyInPandas(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents, encoded with the 50k byte-level vocabulary, into 1,024-token sequences."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), default_vocabulary())
