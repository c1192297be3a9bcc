r"""Phrases of two to four words that occur together more often than their parts suggest.

At every word the columns ``w1`` to ``w4`` hold it and the words that follow in its piece of text,
padded with null.  Only these longest windows are counted; a ROLLUP adds them up to the counts
of all shorter phrases, since a phrase is the prefix of the windows that begin with it.

A window ends early where no phrase of the needed frequency can go on.  To know this, ``CELLS`` hash values of
word sequences are counted first.  A cell counts at least as much as any sequence in it, so a cell below
the limit rules them all out and never loses a phrase.  What travels to the tasks is one bit per
cell, whatever the size of the corpus; a corpus that fills most cells only gains less.

Letters A-Z are lower-cased.  Text is cut at ``.,;:!?`` and line breaks into pieces, those at spaces and tabs
into words.  All counts are per language; a missing one is ``und``.  Missing and empty texts have
no words, repeated rows count each time, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.exchange import pack, unpack
from churnlake.llm.words import mix, slices
from churnlake.session import work_dir

LONGEST = 4
LEAST = 30
CELLS = 1 << 28
INSIDE_PERCENT = 80
_BLOCK = 1 << 20
_MERGED_TASKS = 64
_COUNT = np.dtype([("key", np.uint32), ("times", np.uint32)])
_COUNTS = "part int, block int, data binary"
_MARKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", b"\n" * 10 + b" ")


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray, pa.Array]]:
    """Language, word numbers and words of some texts; number -1 parts the pieces."""
    rows = batch.to_pandas()
    for lang, texts in rows.groupby("lang")["text"]:
        texts = texts.tolist()
        for part in slices(texts):
            joined = "\n".join(texts[part]).encode("utf-8", "surrogatepass").lower().translate(_MARKS)
            coded = pa.array((joined + b"\n").replace(b"\n", b" \n ").split(b" "), pa.binary()).dictionary_encode()
            numbers, words = coded.indices.to_numpy(), coded.dictionary
            blank, mark = (words.index(pa.scalar(x, pa.binary())).as_py() for x in (b"", b"\n"))
            numbers = numbers[numbers != blank]
            yield lang, np.where(numbers == mark, -1, numbers), words


def _cells(lang: str, numbers: np.ndarray, words: pa.Array, cells: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Where words stand, and the cells of the sequences of 1 to 4 words that begin there; -1 where the piece ends."""
    seed = pd.util.hash_array(np.array([lang], object), categorize=False)[0]
    hashes = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False) ^ seed
    begin = np.flatnonzero(numbers >= 0)
    padded = np.append(numbers, [-1] * LONGEST)
    whole, sequence, out = np.ones(len(begin), bool), np.zeros(len(begin), np.uint64), []
    for step in range(LONGEST):
        word = padded[begin + step]
        whole = whole & (word >= 0)
        sequence = mix(sequence * np.uint64(3) + hashes[word])
        out.append(np.where(whole, (sequence % np.uint64(cells)).astype(np.int64), -1))
    return begin, out


def _full_cells(texts: DataFrame, least: int, cells: int) -> np.ndarray:
    """One bit per cell: whether its sequences occur ``least`` times together."""

    def rows(part: int, cell: np.ndarray, times: np.ndarray) -> pd.DataFrame:
        values = np.zeros(len(cell), _COUNT)
        values["key"], values["times"] = cell % _BLOCK, times
        blocks, starts = np.unique(cell // _BLOCK, return_index=True)
        return pd.DataFrame({"part": part, "block": blocks, "data": [pack(v) for v in np.split(values, starts[1:])] if len(cell) else []})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("data", pa.binary())])
        for batch in batches:
            for piece in _pieces(batch):
                found = np.concatenate(_cells(*piece, cells)[1])
                yield pa.RecordBatch.from_pandas(rows(part, *np.unique(found[found >= 0], return_counts=True)), schema, False)

    def total(group: pd.DataFrame) -> np.ndarray:
        sums = np.zeros(_BLOCK)
        for data in group["data"]:
            values = unpack(data, _COUNT)
            sums[values["key"]] += values["times"]
        return np.minimum(sums, least)

    def merge(key: tuple[int, int], group: pd.DataFrame) -> pd.DataFrame:
        sums = total(group)
        cell = np.flatnonzero(sums)
        return rows(key[0], cell + int(key[1]) * _BLOCK, sums[cell])

    def close(key: tuple[int], group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"block": [key[0]], "bits": [np.packbits(total(group) >= least, bitorder="little").tobytes()]})

    parts = texts.rdd.getNumPartitions()
    counted = texts.mapInArrow(count, _COUNTS)
    while parts > _MERGED_TASKS:  # no task merges the counts of more than this many others
        counted = (counted.withColumn("part", F.expr(f"cast(part div {_MERGED_TASKS} as int)"))
                   .groupBy("part", "block").applyInPandas(merge, _COUNTS))
        parts = -(-parts // _MERGED_TASKS)
    bits = np.zeros((-(-cells // _BLOCK), _BLOCK // 8), np.uint8)
    for row in counted.groupBy("block").applyInPandas(close, "block int, bits binary").collect():  # one bit per cell
        bits[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def _windows(lang: str, numbers: np.ndarray, words: pa.Array, bits: np.ndarray, cells: int) -> pa.RecordBatch:
    """Distinct longest windows with their counts; one without words counts all that begin no phrase."""
    begin, sequences = _cells(lang, numbers, words, cells)
    padded = np.append(numbers, [-1] * LONGEST)
    alive, code, columns = np.ones(len(begin), bool), np.zeros(len(begin), np.int64), []
    for step, cell in enumerate(sequences):
        alive = alive & (cell >= 0) & (bits[cell >> 3] >> (cell & 7) & 1 > 0)
        columns.append(np.where(alive, padded[begin + step], -1))
        code = np.unique(code * (len(words) + 1) + columns[-1] + 1, return_inverse=True)[1]
    _, first, times = np.unique(code, return_index=True, return_counts=True)
    names = words.cast(pa.string())
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(first), pa.string()), *(names.take(pa.array(c[first], mask=c[first] < 0)) for c in columns), pa.array(times)],
        ["lang", *(f"w{i}" for i in range(1, LONGEST + 1)), "times"])


def phrase_counts(docs: DataFrame, least: int = LEAST, cells: int = CELLS) -> DataFrame:
    """Columns lang, words (array) and f of all phrases up to four words that occur ``least`` times.

    One more row per language, with no words, holds the number of all its words.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").filter("text is not null")
    bits = spark.sparkContext.broadcast(_full_cells(texts, least, cells))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in _pieces(batch):
                yield _windows(*piece, bits.value, cells)

    windows = texts.mapInArrow(count, "lang string, w1 string, w2 string, w3 string, w4 string, times long")
    return spark.sql(f"""
        select lang, words, f from (
            select lang, filter(array(w1, w2, w3, w4), w -> w is not null) as words, sum(times) as f,
                   {LONGEST} - bit_count(grouping_id()) as length
            from {{windows}} group by lang, rollup(w1, w2, w3, w4))
        where size(words) = length and (length = 0 or f >= {least})""", windows=windows)


def collocations(docs: DataFrame, most: int = 2000, least: int = LEAST, cells: int = CELLS) -> DataFrame:
    """Each language's best ``most`` phrases by how often their parts occur together.

    Cutting a phrase of frequency a into parts of frequencies l and r scores floor(2000000 * a / (l + r)); its
    lowest-scoring cut counts.  A phrase that lies inside a longer one at least 80 % as frequent is left out.
    """
    spark = docs.sparkSession
    work_dir(spark)
    counts = phrase_counts(docs, least, cells).checkpoint()
    views = {"counts": counts}
    return spark.sql(f"""
        with phrases as (select lang, array_join(words, ' ') as phrase, words, f from {{counts}} where size(words) > 0),
        candidates as (select * from phrases where size(words) > 1),
        cuts as (select lang, phrase, f as a, k, array_join(slice(words, 1, k), ' ') as head,
                        array_join(slice(words, k + 1, {LONGEST}), ' ') as tail
                 from candidates lateral view explode(sequence(1, size(words) - 1)) as k),
        scored as (select cuts.lang, cuts.phrase, a,
                          min(struct(cast(2000000 * cast(a as decimal(20, 0)) div (l.f + r.f) as bigint) as score, k, l.f as l, r.f as r)) as cut
                   from cuts join phrases l on l.lang = cuts.lang and l.phrase = head
                             join phrases r on r.lang = cuts.lang and r.phrase = tail
                   group by cuts.lang, cuts.phrase, a),
        inner_parts as (select lang, array_join(slice(words, at, n), ' ') as phrase, f from candidates
                        lateral view explode(sequence(2, greatest(size(words) - 1, 2))) as n
                        lateral view explode(sequence(1, greatest(size(words) - n + 1, 1))) as at
                        where size(words) > n),
        covered as (select lang, phrase, max(f) as longer from inner_parts group by lang, phrase),
        total as (select lang, f as n from {{counts}} where size(words) = 0),
        ranked as (select s.lang, row_number() over (partition by s.lang order by cut.score desc, a desc, s.phrase) as rank,
                          s.phrase, a, cut.l as l, cut.r as r, cut.score as score
                   from scored s left join covered c on c.lang = s.lang and c.phrase = s.phrase
                   where longer is null or cast(longer as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {INSIDE_PERCENT})
        select ranked.lang, rank, phrase, a, l, r, n, score from ranked join total on total.lang = ranked.lang
        where rank <= {most}""", **views)


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 2,000 phrases of each language of the corpus."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
