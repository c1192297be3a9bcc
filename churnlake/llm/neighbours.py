"""Join documents whose word shingles overlap, by a matrix of tokens and document groups.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold.

* A document's sketch is its smallest shingle hashes.  An index of all sketches tells which of
  them other documents share, how rare each is, and its leader: the smallest set that holds it.
* A linked document shares so many sketch shingles with its partner that those it shares with the
  whole corpus must reach the same number; most documents end here.  The others join the groups of
  the leaders of their rarest shared shingles, as many as it takes to meet every partner.
  With 64 random hashes the chance to miss a pair is below ``RISK``, like that of a hash collision.
* Within a group, similar documents form small subgroups whose shingle unions bound what a
  document can share with any member.  Only subgroups that reach the threshold are opened, and
  whole shingle sets are compared there.

Equal sets count as one.  A group too large for one task is cut into blocks, and each is compared with
one of them.  Near copies come together that way.  Documents that stay outside the group's main
component are compared with all blocks.  Where they fill more than a block, as those with the same
boilerplate around different texts do, the group's members are first placed once more, now by their whole
shingle sets: boilerplate below the threshold no longer brings them together.

Missing texts and texts without words have no shingles and link with nothing.  Rows without a
doc_id take part; a component without any doc_id gets none.  Repeated rows give repeated results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil, comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm import exchange
from churnlake.llm.components import components, smallest_linked
from churnlake.llm.words import mix, sequence_hashes, split_words

SHINGLE_WORDS = 5
PERCENT = 75
SKETCH = 64
RISK = 1e-10
BLOCK = 256
SUBGROUP = 32
SHARDS = 64
_CELLS = 1 << 23
_SHARED = np.dtype([("key", "<u8"), ("leader", "<i8"), ("size", "<i4")])


def shingle_sets(texts: list[str | None], size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text with fewer words is one shingle."""
    words = split_words(texts, lower=True)
    hashes, counts = words.hashes(), np.diff(words.first)
    at, shingle = sequence_hashes(hashes, words.first, size)
    ends = np.searchsorted(at, words.first)
    sets = [np.unique(shingle[a:b]) for a, b in zip(ends[:-1], ends[1:])]
    for few in range(1, size):
        short = np.flatnonzero(counts == few)
        if len(short):
            at, shingle = sequence_hashes(hashes, words.first, few)
            for i, value in zip(short, shingle[np.searchsorted(at, words.first[short])]):
                sets[i] = np.array([value])
    return sets


def set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """One 63-bit number for each distinct set."""
    sums = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64)
    return (mix(sums + np.array([len(s) for s in sets], np.uint64)) >> np.uint64(1)).astype(np.int64)


@lru_cache
def least_shared(percent: int, sketch: int, risk: float = RISK) -> int:
    """Sketch shingles that a linked pair shares at least, but for a chance of ``risk``."""
    p, below = percent / 100, 0.0
    for k in range(sketch + 1):
        below += comb(sketch, k) * p ** k * (1 - p) ** (sketch - k)
        if below > risk:
            return max(k, 1)
    return sketch


def _required(size: int, percent: int, sketch: int | None) -> int:
    whole = ceil(size * percent / 100)
    return whole if sketch is None or size * 100 <= sketch * percent else min(whole, least_shared(percent, sketch))


def _shared(entries: np.ndarray, chunk: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leader and frequency of every sketch shingle that two different sets hold."""
    order = np.argsort(entries["key"], kind="stable")
    ordered = entries[order]
    begin = np.flatnonzero(np.append(True, ordered["key"][1:] != ordered["key"][:-1]))
    size = np.add.reduceat(ordered["size"], begin)
    low, high = np.minimum.reduceat(ordered["leader"], begin), np.maximum.reduceat(ordered["leader"], begin)
    several = (low != high) | (np.maximum.reduceat(ordered["size"], begin) > 1)
    group = np.repeat(np.arange(len(begin)), np.diff(begin, append=len(ordered)))
    out = np.zeros(len(entries), _SHARED)
    keep = np.zeros(len(entries), bool)
    out["key"][order], out["leader"][order], out["size"][order] = ordered["key"], low[group], size[group]
    keep[order] = several[group]
    at = np.flatnonzero(keep)
    return at, out[at]


def similar_pairs(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """Pairs of positions whose sets reach the threshold, by way of subgroups' shingle unions."""
    size = np.array([len(s) for s in sets])
    order = np.lexsort((size, [s[0] if len(s) else 0 for s in sets]))  # a common smallest hash: similar sets
    tokens, owner = np.concatenate([np.zeros(0, np.uint64), *sets]), np.repeat(np.arange(len(sets)), size)
    pairs = []
    for begin in range(0, len(order), SUBGROUP):
        group = order[begin:begin + SUBGROUP]
        union = np.unique(np.concatenate([sets[i] for i in group]))
        if not len(union):
            continue
        column = np.minimum(np.searchsorted(union, tokens), len(union) - 1)
        held = union[column] == tokens
        overlap = np.bincount(owner[held], minlength=len(sets))
        least, most = size[group].min(), size[group].max()
        opened = np.flatnonzero((overlap * 100 >= percent * size) & (size > 0)
                                & (most * 100 >= percent * size) & (size * 100 >= percent * least))
        members = np.zeros((len(group), len(union)), np.float32)
        for row, i in enumerate(group):
            members[row, np.searchsorted(union, sets[i])] = 1
        step = max(1, _CELLS // len(union))
        for part in (opened[i:i + step] for i in range(0, len(opened), step)):
            row = np.full(len(sets), -1)
            row[part] = np.arange(len(part))
            mine = held & (row[owner] >= 0)
            held_by = np.zeros((len(part), len(union)), np.float32)
            held_by[row[owner[mine]], column[mine]] = 1
            common = np.rint(held_by @ members.T).astype(np.int64)
            a, b = np.nonzero(common * 100 >= percent * (size[part][:, None] + size[group][None, :] - common))
            pairs.append(np.stack([part[a], group[b]], 1))
    pairs = np.concatenate(pairs) if pairs else np.zeros((0, 2), np.int64)
    return pairs[pairs[:, 0] < pairs[:, 1]]


def _link_blocks(members: DataFrame, size: int, percent: int) -> DataFrame:
    def run(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["set_id"].to_numpy()
        root = smallest_linked(similar_pairs(shingle_sets(group["text"].tolist(), size), percent), len(ids))
        linked = root != np.arange(len(ids))
        return pd.DataFrame({"node": ids[linked], "other": ids[root[linked]]})

    return members.groupBy("leader", "block").applyInPandas(run, "node long, other long")


def _for_every_shard(groups: DataFrame) -> DataFrame:
    """Repeat what is known of each group, so that a join deals its members to many tasks."""
    return groups.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(SHARDS - 1))))


def _link_groups(members: DataFrame, size: int, percent: int, place_again: bool = True) -> DataFrame:
    """Component of every set that links with another one; ``members`` holds leader, set_id and text."""
    large = (members.groupBy("leader").count().filter(F.col("count") > BLOCK)
             .select("leader", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    members = (members.withColumn("shard", F.pmod(F.xxhash64("set_id"), F.lit(SHARDS)).cast("int"))
               .join(_for_every_shard(large), ["leader", "shard"], "left")
               .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
               .withColumn("own", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))).checkpoint()
    first = members.withColumn("block", F.explode(F.when(F.col("own") == 0, F.sequence(F.lit(0), F.col("blocks") - 1))
                                                  .otherwise(F.array("own"))))
    edges = _link_blocks(first, size, percent).checkpoint()
    found = components(edges)
    split = members.filter("blocks > 1")
    if split.isEmpty():
        return found
    labelled = (split.join(found.withColumnRenamed("node", "set_id"), "set_id", "left")
                .withColumn("component", F.coalesce("component", "set_id")))
    unconnected = (labelled.groupBy("leader", "component").count().groupBy("leader")
                   .agg(F.max_by("component", F.struct("count", "component")).alias("main"),
                        F.ceil((F.sum("count") - F.max("count")) / BLOCK).cast("int").alias("batches"))
                   .filter("batches > 0").checkpoint())
    left = labelled.join(_for_every_shard(unconnected), ["leader", "shard"])
    direct = left.filter("batches = 1") if place_again else left
    # A task compares one block with one batch of the documents outside.
    batch = F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("batches")).cast("int")
    as_member = F.transform(F.sequence(F.lit(0), F.col("batches") - 1), lambda b: F.col("own") * F.col("batches") + b)
    outside = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b * F.col("batches") + F.col("batch"))
    links = found.toDF("node", "other").union(_link_blocks(direct.withColumn("batch", batch).withColumn("block", F.explode(
        F.when(F.col("component") != F.col("main"), F.array_union(as_member, outside)).otherwise(as_member))), size, percent))
    if place_again and not unconnected.filter("batches > 1").isEmpty():
        texts = left.filter("batches > 1").groupBy(F.col("set_id").alias("doc_id")).agg(F.first("text").alias("text"))
        links = links.union(_link_groups(_members(_place(texts, size, percent, None)), size, percent, place_again=False))
    return components(links)


def _place(docs: DataFrame, size: int, percent: int, sketch: int | None) -> DataFrame:
    """Shingle count, set and groups (``leaders``) of every document, with its text if it joins any.

    Groups come from the smallest ``sketch`` shingles of each set, or from all if that is None.
    """
    stored = exchange.chunks(docs.select("doc_id", "text"))
    blocks, packed = exchange.block_count(docs), sketch is None

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk, data in zip(batch["chunk"], batch["data"]):
                sets = shingle_sets(exchange.load_chunk(data)["text"].tolist(), size)
                ids, index = np.unique(set_ids(sets), return_index=True)
                small = [sets[i][:sketch] for i in index]
                tokens, owner = np.concatenate(small), np.repeat(ids, [len(s) for s in small])
                key, at, count = np.unique(tokens, return_index=True, return_counts=True)  # the first one: the leader
                entries = np.zeros(len(key), _SHARED)
                entries["key"], entries["leader"], entries["size"] = key, owner[at], count
                yield exchange.to_blocks(chunk, entries, blocks, exchange.pack if packed else np.ndarray.tobytes)

    def choose_groups(chunk: int, rows: pd.DataFrame, shared: np.ndarray) -> pd.DataFrame:
        shared = np.sort(shared, order="key")
        sets = shingle_sets(rows["text"].tolist(), size)
        ids = set_ids(sets)
        first = np.zeros(len(ids), bool)
        first[np.unique(ids, return_index=True)[1]] = True
        leaders = []
        for own, is_first in zip(sets, first):
            groups = None
            if is_first and len(own) and len(shared):
                at = np.minimum(np.searchsorted(shared["key"], own[:sketch]), len(shared) - 1)
                known = shared[at[shared["key"][at] == own[:sketch]]]
                extra = len(known) - _required(len(own), percent, sketch)
                if extra >= 0:
                    groups = np.unique(known[np.lexsort((known["key"], known["size"]))[:extra + 1]]["leader"])
            leaders.append(groups)
        return pd.DataFrame({"doc_id": rows["doc_id"], "n_shingles": [len(s) for s in sets], "set_id": ids,
                             "leaders": leaders, "text": rows["text"].where([x is not None for x in leaders], None)})

    requests = stored.mapInPandas(ask, exchange.REQUESTS)
    return exchange.with_answers(stored, exchange.answer(requests, _SHARED, _shared, packed), _SHARED, choose_groups,
                                 "doc_id long, n_shingles long, set_id long, leaders array<long>, text string", packed).checkpoint()


def _members(placed: DataFrame) -> DataFrame:
    return (placed.filter("leaders is not null").select(F.explode("leaders").alias("leader"), "set_id", "text")
            .groupBy("leader", "set_id").agg(F.first("text").alias("text")))


def similar_documents(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT,
                      sketch: int = SKETCH) -> DataFrame:
    """Shingle count and component (its smallest doc_id) of every document."""
    placed = _place(docs, size, percent, sketch)
    found = _link_groups(_members(placed), size, percent)
    sets = (placed.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("least"))
            .join(found.withColumnRenamed("node", "set_id"), "set_id", "left")
            .withColumn("component", F.coalesce("component", "set_id")))
    named = sets.groupBy("component").agg(F.min("least").alias("component_id"))
    sets = sets.join(named, "component").select("set_id", "component_id")
    with_words = placed.filter("n_shingles > 0").join(sets, "set_id")
    without = placed.filter("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", "n_shingles", "component_id"]
    return with_words.select(columns).union(without.select(columns))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents: five-word shingles, similarity 0.75 or more."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
