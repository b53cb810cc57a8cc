"""Sharding by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized table. The shards take
turns, each claiming the first free slot it prefers, so they own equally many slots, and when a shard
comes or goes few slots change hands. A row's key hashes to a slot, and the slot names the shard.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLOTS = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def lookup_table(shards: tuple[str, ...], slots: int = SLOTS) -> list[int]:
    """The number of the shard that owns each slot. ``slots`` is a prime well above the shard count."""
    if not 0 < len(shards) <= slots or len(set(shards)) < len(shards):
        raise ValueError("shards need distinct names, and no more of them than slots")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    at = [int.from_bytes(d[:8], "big") % slots for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    owner, left = [-1] * slots, slots
    while True:
        for shard in range(len(shards)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            owner[at[shard]] = shard
            left -= 1
            if not left:
                return owner


def place_in_shards(docs: DataFrame, shards: tuple[str, ...] = SHARDS, key: str = "doc_id", slots: int = SLOTS, name: str = "shard") -> DataFrame:
    """``docs`` with the name of each row's shard in column ``name``, which replaces one of that name.

    Rows with equal keys share a shard. Rows without a key are spread by their other values. All rows
    and columns stay; an empty table stays empty. The table of ``slots`` short rows is broadcast: its
    size is fixed by the argument, whatever the data.
    """
    spark = docs.sparkSession
    owners = F.split(F.lit(",".join(map(str, lookup_table(shards, slots)))), ",")
    names = F.split(F.lit("\n".join(shards)), "\n")
    table = spark.range(1).select(F.posexplode(owners).alias("_slot", "_owner")).select("_slot", F.element_at(names, F.col("_owner").cast("int") + 1).alias("_shard"))
    others = [F.col(f"`{f.name}`") for f in docs.schema if f.name != key and not isinstance(f.dataType, (T.MapType, T.VariantType))]
    hashed = F.when(F.col(f"`{key}`").isNotNull(), F.xxhash64(f"`{key}`")).otherwise(F.xxhash64(*others, F.lit(0)))
    slot = F.pmod(hashed, F.lit(slots)).cast("int")
    kept = [F.col(f"`{c}`") for c in docs.columns if c != name]
    return docs.join(F.broadcast(table), slot == F.col("_slot")).select(*kept, F.col("_shard").alias(name))
