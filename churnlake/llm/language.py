"""Language of texts by interpolated Kneser-Ney models of characters.

Letters are folded to lower case and everything else to single spaces.  One model per
language predicts each letter from the three before it.  The models share sorted arrays of
n-gram keys; beside each key stands its probability in every language.  A text gets the language with
the lowest cross-entropy per letter.  It is accepted if that is no higher than what texts of
the language reach, by a limit calibrated on documents that the models have not seen.

The models learn from about ``SAMPLE_DOCS`` documents per language.  Missing texts and texts without
letters are ``und`` with score 0 and not accepted; so is everything if no document has a language.
Equal cross-entropies go to the alphabetically first language.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.scoring import fold
from churnlake.llm.words import slices

FOLDS, HELD_OUT_FOLD = 5, 0
SAMPLE_DOCS = 600
ORDER = 4
DISCOUNT = 0.75
SLACK = 20.0  # nats by which a text may exceed the limit in all: short texts vary more
UNKNOWN = "und"
_LETTER = np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool)


def letters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all texts in a row, each led by a space, and where each begins (and the last ends)."""
    raw = [(" " + (t or "").lower()).encode("utf-32-le", "surrogatepass") for t in texts]
    code = np.frombuffer(b"".join(raw), "<u4")
    begin = np.append(0, np.cumsum([len(r) // 4 for r in raw]))
    code = np.where(_LETTER[code], code, 32)
    code = np.where(code > 0xFFFF, code & 0x7FFF | 0x4000, code).astype(np.uint64)  # rare scripts share codes of common ones
    keep = np.ones(len(code), bool)
    keep[1:] = (code[1:] != 32) | (code[:-1] != 32)
    keep[begin[:-1]] = True
    return code[keep], np.append(0, np.cumsum(keep))[begin]


def keys(code: np.ndarray, order: int) -> np.ndarray:
    """Each code with the ``order`` - 1 before it, 16 bits each, the latest lowest."""
    key = code.copy()
    for back in range(1, order):
        key[back:] |= code[:-back] << np.uint64(16 * back)
        key[:back] |= np.uint64(32 << 16 * back)
    return key


def _sum_by(group: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    names, of = np.unique(group, return_inverse=True)
    return names, np.bincount(of, value)


@dataclass
class Models:
    """Per order: sorted keys with log probabilities by language, sorted contexts with back-off weights."""

    languages: list[str]
    tables: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    limit: np.ndarray

    def _log(self, key: np.ndarray, order: int) -> np.ndarray:
        if not order:
            return np.full((len(key), len(self.languages)), np.log(1 / 65536), np.float32)
        known, chance, contexts, weight = self.tables[order - 1]
        at = np.minimum(np.searchsorted(known, key), len(known) - 1)
        out = chance[at]
        missed = np.flatnonzero(known[at] != key)
        if len(missed):
            context = key[missed] >> np.uint64(16)
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            back = np.where((contexts[at] == context)[:, None], weight[at], 0)
            shorter = key[missed] & np.uint64((1 << 16 * (order - 1)) - 1)
            out[missed] = back + self._log(shorter, order - 1)
        return out

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per letter in every language, and the number of letters (spaces between words count)."""
        code, begin = letters(texts)
        size = np.diff(begin) - 1
        sums = np.add.reduceat(self._log(keys(code, ORDER), ORDER), begin[:-1], dtype=np.float64)
        has = np.diff(np.append(0, np.cumsum(code != 32))[begin]) > 0
        return -sums / np.maximum(size, 1)[:, None], np.where(has, size, 0)

    def choose(self, texts: list[str | None]) -> pd.DataFrame:
        """The likeliest language of each text, its probability, and whether it is accepted."""
        n, names = len(texts), np.array([*self.languages, UNKNOWN], object)
        best, score, accepted = np.full(n, len(names) - 1), np.zeros(n), np.zeros(n, bool)
        if self.languages:
            entropy, size = self.entropies(texts)
            least, has = entropy.argmin(1), size > 0
            lowest = entropy[np.arange(n), least]
            chance = 1 / np.exp((lowest[:, None] - entropy) * np.minimum(size, 100)[:, None]).sum(1)
            best[has], score[has] = least[has], chance[has]
            accepted = has & (lowest <= self.limit[least] + SLACK / np.maximum(size, 1))
        return pd.DataFrame({"lang_pred": names[best], "score": score, "accepted": accepted})


def _one_language(key: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Interpolated Kneser-Ney probabilities of the n-grams of one language, shortest order first."""
    counts = [np.unique(key, return_counts=True)]
    for order in range(ORDER - 1, 0, -1):  # lower orders count in how many different contexts a key occurs
        longer = counts[0][0] & np.uint64((1 << 16 * order) - 1)
        counts.insert(0, np.unique(longer, return_counts=True))
    tables = []
    for order, (names, count) in enumerate(counts, 1):
        contexts, total = _sum_by(names >> np.uint64(16), count)
        kinds = _sum_by(names >> np.uint64(16), np.ones(len(names)))[1]
        weight = DISCOUNT * kinds / total
        if order == 1:
            lower = np.full(len(names), 1 / 65536)
        else:
            before = tables[-1]
            lower = before[1][np.searchsorted(before[0], names & np.uint64((1 << 16 * (order - 1)) - 1))]
        at = np.searchsorted(contexts, names >> np.uint64(16))
        tables.append((names, (count - DISCOUNT) / total[at] + weight[at] * lower, contexts, weight))
    return tables


def fit(texts: dict[str, list[str]]) -> Models:
    """Fit one model per language; every fourth text calibrates the limit of rejection."""
    languages = sorted(texts)
    own = []
    for name in languages:
        code, begin = letters([t for i, t in enumerate(texts[name]) if i % 4 or len(texts[name]) < 4])
        inner = np.ones(len(code), bool)
        inner[begin[:-1]] = False
        key = keys(code, ORDER)
        own.append(_one_language(key[inner] if inner.any() else key))
    models = Models(languages, [], np.full(len(languages), np.inf))
    for order in range(1, ORDER + 1 if languages else 1):
        known = np.unique(np.concatenate([t[order - 1][0] for t in own]))
        contexts = np.unique(np.concatenate([t[order - 1][2] for t in own]))
        chance = np.zeros((len(known), len(own)), np.float32)
        weight = np.zeros((len(contexts), len(own)), np.float32)
        for i, tables in enumerate(own):
            names, p, places, back = tables[order - 1]
            weight[np.searchsorted(contexts, places), i] = np.log(back)
            at = np.searchsorted(known, names)
            chance[at, i] = np.log(p)
            other = np.ones(len(known), bool)
            other[at] = False
            place = np.searchsorted(contexts, known[other] >> np.uint64(16))
            shorter = known[other] & np.uint64((1 << 16 * (order - 1)) - 1)
            chance[other, i] = weight[place, i] + models._log(shorter, order - 1)[:, i]
        models.tables.append((known, chance, contexts, weight))
    for i, name in enumerate(languages):
        entropy, size = models.entropies(texts[name][::4])
        usual = entropy[size > 0, i]
        if len(usual):
            models.limit[i] = np.quantile(usual, 0.99) + 1.0  # one nat above nearly all texts of the language
    return models


def train(docs: DataFrame, folds: int = FOLDS, held_out_fold: int = HELD_OUT_FOLD, sample_docs: int = SAMPLE_DOCS) -> Models:
    """Fit to a share of each language's documents outside the held-out fold."""
    usable = docs.filter("lang is not null and text is not null").filter(fold(F.col("doc_id"), folds) != held_out_fold)
    share = usable.groupBy("lang").agg(F.least(F.lit(1.0), sample_docs / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 20)) / (1 << 20)
    sample = usable.select("doc_id", "lang", "text").join(F.broadcast(share), "lang").filter(draw < F.col("share"))
    rows = sample.select("lang", "text", "doc_id").toPandas().sort_values(["lang", "doc_id", "text"])
    return fit({name: group["text"].tolist() for name, group in rows.groupby("lang")})


def language(docs: DataFrame, models: Models) -> Column:
    """Language, score and acceptance of the text, as a struct column of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.choose(texts[part]) for texts in [batch.tolist()] for part in slices(texts, 1 << 20)]
            yield pd.concat(found, ignore_index=True)

    return run("text")


def identified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of all documents, learnt from four fifths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = docs.select("doc_id", language(docs, train(docs)).alias("found"))
    return found.select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD).alias("held_out"), "found.*")
