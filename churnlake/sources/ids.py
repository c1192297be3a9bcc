"""Stable 64-bit surrogate keys for user ids.

A user's key is xxhash64(msno, salt) with salt 0 for almost every user.
Collisions are rare but possible; a colliding newcomer probes salts 1, 2, ...
until its key is free.  Existing keys are never changed, so extending the
mapping with new users leaves every earlier assignment as it was, and the
same input always yields the same mapping (among newcomers competing for a
key, the lowest msno wins).  Each probing round is one join on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_ROUNDS = 64


def _candidate(salt_col: str = "_salt"):
    return F.xxhash64(F.col("msno"), F.col(salt_col))


def extend_mapping(existing: DataFrame | None, users: DataFrame) -> DataFrame:
    """(msno, user_id) for existing users unchanged plus keys for new users."""
    ids = users.select("msno").filter(F.col("msno").isNotNull()).distinct()
    if existing is None:
        existing = ids.sparkSession.createDataFrame([], "msno string, user_id bigint")
    existing = existing.select("msno", "user_id")
    pending = ids.join(existing.select("msno"), on="msno", how="left_anti").withColumn("_salt", F.lit(0))
    assigned = existing
    for _ in range(MAX_ROUNDS):
        cand = pending.withColumn("user_id", _candidate())
        taken = assigned.select("user_id").withColumn("_taken", F.lit(True))
        cand = cand.join(taken, on="user_id", how="left")
        winner = F.row_number().over(Window.partitionBy("user_id").orderBy("msno")) == 1
        cand = cand.withColumn("_ok", F.col("_taken").isNull() & winner).checkpoint(eager=True)
        assigned = assigned.unionByName(cand.filter("_ok").select("msno", "user_id"))
        pending = cand.filter(~F.col("_ok")).select("msno", (F.col("_salt") + 1).alias("_salt"))
        if pending.isEmpty():
            return assigned
    raise RuntimeError("could not assign collision-free user ids")
