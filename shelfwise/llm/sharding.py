"""Stable assignment of documents to shards by jump consistent hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key among ``shards``.

    A key jumps through ever larger shard numbers, drawn from a generator
    that it seeds, and stays at the last below ``shards``. One more shard
    therefore moves a key only if its next jump is exactly that shard.
    """
    keys = keys.astype(np.uint64)
    shard, jump = np.full(len(keys), -1, np.int64), np.zeros(len(keys), np.int64)
    moving = np.flatnonzero(jump < shards)
    while len(moving):
        shard[moving] = jump[moving]
        keys[moving] = keys[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        drawn = (keys[moving] >> np.uint64(33)).astype(np.float64) + 1
        jump[moving] = ((shard[moving] + 1) * (2.0**31 / drawn)).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of ``key``; null is a key like any other."""
    @pandas_udf("int")
    def shard(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64).view(np.uint64), shards), dtype="int32")
    return shard(F.xxhash64(key))


def assign_shards(docs: DataFrame, key: str = "doc_id", shards: int = 16) -> DataFrame:
    """``docs`` with the column ``shard``, decided by ``key`` and ``shards`` alone.

    No shuffle is needed, repeated keys share a shard, and going from n to
    n + 1 shards moves about one key in n + 1, each into the new shard. A
    column already named ``shard`` is replaced; an empty table stays empty.
    """
    return docs.withColumn("shard", shard_of(F.col(key), shards))
