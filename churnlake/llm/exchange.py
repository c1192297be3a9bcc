"""Look up values of a whole corpus in an index that Spark spreads over its tasks.

Documents are stored in chunks of about a megabyte of text.  A chunk asks each block of the
index about its distinct values only, and the block answers the chunk.  A value that
a third of all documents hold therefore costs one entry per chunk, not one per document,
and no task ever receives all documents that share a value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from churnlake.llm.words import slices
from churnlake.session import work_dir

CHUNK_CHARS = 1 << 20
BLOCKS_PER_PARTITION = 4


def _store(rows: pd.DataFrame) -> bytes:
    batch = pa.RecordBatch.from_pandas(rows, preserve_index=False)
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return out.getvalue().to_pybytes()


def load_chunk(data: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(data).read_pandas()


def chunks(docs: DataFrame, limit: int = CHUNK_CHARS,
           extend: Callable[[pd.DataFrame], pd.DataFrame] = lambda rows: rows) -> DataFrame:
    """Store all rows as compressed chunks, each sorted by doc_id (nulls first); ``extend`` can add columns."""
    work_dir(docs.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch["text"].tolist(), limit):
                rows = batch.iloc[part].sort_values("doc_id", na_position="first", kind="stable")
                yield pd.DataFrame({"chunk": [number], "data": [_store(extend(rows))]})
                number += 1

    return docs.mapInPandas(run, "chunk long, data binary").checkpoint()


def block_count(df: DataFrame) -> int:
    return BLOCKS_PER_PARTITION * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def pack(values: np.ndarray) -> bytes:
    """Compress a structured array with a field ``key``, best in runs of rising keys: differences, byte by byte."""
    columns = [np.diff(values[n], prepend=values[n].dtype.type(0)) if n == "key" else values[n] for n in values.dtype.names]
    planes = np.concatenate([np.ascontiguousarray(c).view(np.uint8).reshape(len(values), -1).T for c in columns])
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, kind: np.dtype) -> np.ndarray:
    out = np.zeros(int.from_bytes(data[:8], "little"), kind)
    planes = np.frombuffer(pa.decompress(data[8:], out.nbytes, "zstd", asbytes=True), np.uint8).reshape(kind.itemsize, -1)
    for name, (field, at) in kind.fields.items():
        column = np.ascontiguousarray(planes[at:at + field.itemsize].T).view(field).ravel()
        out[name] = np.cumsum(column, dtype=field) if name == "key" else column
    return out


def to_blocks(chunk: int, values: np.ndarray, blocks: int, store: Callable[[np.ndarray], bytes] = np.ndarray.tobytes) -> pd.DataFrame:
    """Requests of a chunk: a structured array with a uint64 field ``key``, split by block."""
    block = (values["key"] >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
    order = np.argsort(block, kind="stable")
    ends = np.searchsorted(block[order], np.arange(blocks + 1))
    values = values[order]
    used = np.flatnonzero(np.diff(ends))
    return pd.DataFrame({"chunk": chunk, "block": used.astype(np.int32),
                         "data": [store(values[ends[b]:ends[b + 1]]) for b in used]})


REQUESTS = "chunk long, block int, data binary"


def answer(requests: DataFrame, kind: np.dtype, index: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
           packed: bool = False) -> DataFrame:
    """Run ``index`` on each block and send its answers back to the chunks that asked.

    ``index`` gets all entries of a block and the number of the chunk each came from; it
    returns the positions of the entries to answer and an array with their answers.
    ``packed``: requests were stored by ``pack``, and so are the answers.  A chunk that asked with rising
    keys gets its answers in that order, so answers to all entries need no keys.
    """

    def run(group: pd.DataFrame) -> pd.DataFrame:
        parts = [unpack(d, kind) if packed else np.frombuffer(d, kind) for d in group["data"]]
        source = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        names = group["chunk"].to_numpy()
        at, answers = index(np.concatenate(parts), names[source])
        ends = np.searchsorted(source[at], np.arange(len(parts) + 1))
        used = np.flatnonzero(np.diff(ends))
        store = pack if packed else np.ndarray.tobytes
        return pd.DataFrame({"chunk": names[used], "block": group["block"].iloc[0],
                             "data": [store(answers[ends[i]:ends[i + 1]]) for i in used]})

    return requests.groupBy("block").applyInPandas(run, REQUESTS)


def with_answers(stored: DataFrame, answers: DataFrame, kind: np.dtype,
                 work: Callable[[int, pd.DataFrame, np.ndarray], pd.DataFrame], schema: StructType | str,
                 packed: bool = False) -> DataFrame:
    """Bring the answers of all blocks to their chunk and run ``work`` on both."""

    def run(key: tuple[int], left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = right.sort_values("block")["data"]
        answers = (np.concatenate([np.zeros(0, kind), *(unpack(d, kind) for d in found)]) if packed
                   else np.frombuffer(b"".join(found), kind))
        return work(key[0], load_chunk(left["data"].iloc[0]), answers)

    return stored.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(run, schema)
