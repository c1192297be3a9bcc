"""Rebuild conversations from messages that quote what they answer.

Lines led by ``>`` marks are quotes, one mark per level.  Texts are normalised (case, white space and
punctuation do not count) and hashed, whole and by passage: each sentence of a paragraph and each line.
A message answers the earlier message whose own text is its whole first-level quote, followed by the
same quotes over as many levels as possible.  Where the quote is trimmed, it answers the message that
wrote most of its passages; a passage counts less the more messages hold it.  Where nothing of a level
is known, the next deeper one decides.  Messages are then numbered by their distance from the start of
the conversation, and their quotes are dropped.

Identical messages with identical quotes are told apart by order only: answers go to the first.
Messages without quotes, with quotes of unknown text, or with missing text start a conversation.
Rows without a message_id take no part; repeated rows stay repeated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.session import work_dir

_MARKS = re.compile(r"^\s*((?:>\s?)*)")
_NOISE = re.compile(r"[\W_]+")
_PARAGRAPH = re.compile(r"\n\s*\n")
_SENTENCE = re.compile(r"(?<=[.!?])\s+|(?<=[。！？])")


def levels(text: str | None) -> list[str]:
    """The text at each quote level; the first is the message's own."""
    found: list[list[str]] = [[]]
    for line in (text or "").split("\n"):
        marks = _MARKS.match(line)
        level = marks[1].count(">")
        found += [[] for _ in range(level + 1 - len(found))]
        found[level].append(line[marks.end():] if level else line)
    return ["\n".join(x).strip("\n") for x in found]


def _hash(text: str) -> int:
    """0 if nothing is left of the text."""
    plain = _NOISE.sub(" ", text.lower()).strip()
    return _digest(plain.encode("utf-8", "replace")) if plain else 0


def _digest(data: bytes) -> int:
    return int.from_bytes(blake2b(data, digest_size=8).digest(), "little", signed=True)


def _key(*parts: int) -> int:
    return _digest(b"".join(p.to_bytes(8, "little", signed=True) for p in parts))


def _passages(text: str) -> set[int]:
    found = {_hash(line) for line in text.split("\n")}
    for paragraph in _PARAGRAPH.split(text):
        found.update(_hash(sentence) for sentence in _SENTENCE.split(paragraph))
    return found - {0}


def _keys(parts: list[str]) -> dict[int, int]:
    """What identifies a text and the quotes below it, each with its rank: whole texts over more levels first."""
    if not parts or not (own := _hash(parts[0])):
        return {}
    below = _hash(parts[1]) if len(parts) > 1 else 0
    keys = {key: 0 for p in _passages(parts[0]) for key in (_key(1, p), _key(2, p, below))}
    chain = _key(3, own)
    keys[chain] = rank = 2
    for part in parts[1:]:
        chain = _key(chain, _hash(part))
        rank += 2
        keys[chain] = rank
    keys[_key(4, chain)] = rank + 1  # and no more quotes
    return keys


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        parts = [levels(t) for t in batch["text"]]
        asked = []
        for p in parts:
            keys = {k: -level for level in range(len(p) - 1, 1, -1) for k in _keys(p[level:])}
            asked.append(keys | _keys(p[1:]))
        yield pd.DataFrame({
            "message_id": batch["message_id"], "text": [p[0] if t is not None else None for p, t in zip(parts, batch["text"])],
            "held": [list(_keys(p)) for p in parts],
            "asked": [[{"key": k, "rank": r} for k, r in keys.items()] for keys in asked]})


def conversations(messages: DataFrame) -> DataFrame:
    """Columns conversation_id (its first message), position, message_id, answers and text without quotes."""
    work_dir(messages.sparkSession)
    parsed = messages.filter("message_id is not null").select("message_id", "text").mapInPandas(
        _parse, "message_id long, text string, held array<long>, asked array<struct<key: long, rank: int>>").checkpoint()
    # One entry per distinct key, whatever the number of messages that share it.
    sources = (parsed.select("message_id", F.explode("held").alias("key")).groupBy("key")
               .agg(F.min("message_id").alias("source"), F.count("*").alias("holders")))
    votes = (parsed.select("message_id", F.inline("asked")).join(sources, "key").filter("source < message_id")
             .groupBy("message_id", "source").agg(F.max("rank").alias("rank"), F.sum(1 / F.col("holders")).alias("share")))
    answers = votes.groupBy("message_id").agg(F.max(F.struct("rank", "share", -F.col("source"), "source"))["source"].alias("answers"))
    linked = parsed.select("message_id", "text").join(answers, "message_id", "left").select("message_id", "answers", "text").checkpoint()
    # Follow the answers, doubling the distance each time; a start of a conversation points to itself.
    steps = (linked.groupBy("message_id").agg(F.min("answers").alias("answers"))
             .select("message_id", F.coalesce("answers", "message_id").alias("to"),
                     F.col("answers").isNotNull().cast("long").alias("position")))
    done = None
    while True:
        steps = steps.checkpoint()
        total = steps.agg(F.coalesce(F.sum("position"), F.lit(0))).first()[0]
        if total == done:
            break
        done = total
        further = steps.select(F.col("message_id").alias("to"), F.col("to").alias("next"), F.col("position").alias("more"))
        steps = steps.join(further, "to").select("message_id", F.col("next").alias("to"),
                                                 (F.col("position") + F.col("more")).alias("position"))
    return (linked.join(steps, "message_id")
            .select(F.col("to").alias("conversation_id"), "position", "message_id", "answers", "text"))
