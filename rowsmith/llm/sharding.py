"""Place documents on shards through a permutation-filled lookup table.

Every shard has a preference order over the slots of a prime-sized table, drawn from
its name. The shards take turns, each claiming its most wanted slot that is still
free, until the table is full. So all shards own equally many slots, give or take
one, and a shard that comes or goes moves few others' slots. A document's key hashes
to a slot; the table is broadcast, which makes a placement one lookup.

The table's size is fixed by its parameter, never by the data. Documents without a
key are placed by their text, so they spread too. Rows that agree in key (without
one, in text) share a shard.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.sources.tables import read_table

#: A prime, and a thousand times the usual number of shards: shares then differ by a thousandth.
SLOTS = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """For each slot, the index of the shard that owns it. ``slots`` is a prime of at least as many as there are shards."""
    if not 0 < len(shards) <= slots or len(set(shards)) < len(shards) or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("shards must be different, at least one, and no more than a prime number of slots")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    wanted = [int.from_bytes(d[:8], "big") % slots for d in digests]
    steps = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    owner = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while owner[wanted[shard]] >= 0:
            wanted[shard] = (wanted[shard] + steps[shard]) % slots
        owner[wanted[shard]] = shard
    return owner


def slot_table(spark: SparkSession, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """(slot, shard) for every slot."""
    owners = F.from_json(F.lit(json.dumps(fill_slots(shards, slots))), "array<int>")
    names = F.from_json(F.lit(json.dumps(list(shards))), "array<string>")
    table = spark.range(1).select(F.posexplode(owners).alias("slot", "owner"), names.alias("names"))
    return table.select("slot", F.get("names", F.col("owner")).alias("shard"))


def place(docs: DataFrame, key: Column, otherwise: Column, shards: Sequence[str] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """doc (the row as a struct), slot and shard; ``otherwise`` places rows whose key is null."""
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    hashed = F.when(key.isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(F.coalesce(otherwise, F.lit(""))))
    rows = docs.select(own.alias("doc"), F.pmod(hashed, F.lit(slots)).cast("int").alias("slot"))
    return rows.join(F.broadcast(slot_table(docs.sparkSession, shards, slots)), "slot").select("doc", "slot", "shard")


def write_shards(docs: DataFrame, path: str, key: Column, otherwise: Column, shards: Sequence[str] = SHARDS, files: int = 1) -> None:
    """Write a new folder with one subfolder for each shard, of up to ``files`` files each. The folders are named by
    the shard, as ``shard=NAME``; a column of that name in the table is stored as ``shard_``."""
    placed = place(docs, key, otherwise, shards).repartition("shard", F.pmod("slot", F.lit(files)))
    columns = [F.col(f"doc.`{c}`").alias("shard_" if c == "shard" else c) for c in docs.columns]
    placed.select(*columns, "shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Slot and shard of every document in table ``documents``."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return place(docs, F.col("doc_id"), F.col("text")).select("doc.doc_id", "slot", "shard")
