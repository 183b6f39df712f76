"""Shards of near-equal size through fixed virtual slots.

Records are hashed into thousands of slots, and a small map says which shard
holds which slot. The hash never changes; only the map does. It is
made from the bytes in each slot, is stored with a version number, and is edited when
shards are added or drift apart, so that few slots move.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 8192


def slot_of(*identity: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record; ``identity`` should differ between records."""
    return F.pmod(F.xxhash64(*identity), F.lit(slots)).cast("int")


@dataclass(frozen=True)
class SlotMap:
    """``shard_of[slot]``, the number of shards, and the version, which grows with each edit."""

    shard_of: tuple[int, ...]
    shards: int
    version: int = 1

    def loads(self, slot_bytes: dict[int, int]) -> list[int]:
        total = [0] * self.shards
        for slot, shard in enumerate(self.shard_of):
            total[shard] += slot_bytes.get(slot, 0)
        return total


def new_map(slot_bytes: dict[int, int], shards: int, slots: int = SLOTS) -> SlotMap:
    """Place slots by falling size, each on the shard with the fewest bytes so far."""
    shard_of, loads = [0] * slots, [(0, 0, shard) for shard in range(shards)]
    for slot in sorted(range(slots), key=lambda s: (-slot_bytes.get(s, 0), s)):
        load, count, shard = loads[0]
        shard_of[slot] = shard
        heapq.heapreplace(loads, (load + slot_bytes.get(slot, 0), count + 1, shard))
    return SlotMap(tuple(shard_of), shards)


def rebalance(old: SlotMap, slot_bytes: dict[int, int], shards: int | None = None, tolerance: float = 0.01) -> SlotMap:
    """The next version of a map: slots move from the fullest to the emptiest shard until all are near the mean.

    ``shards`` may be larger than before; new shards start empty. A
    slot moves only if that brings the two shards closer together, so most stay.
    """
    shard_of, shards = list(old.shard_of), shards or old.shards
    if shards < old.shards:
        raise ValueError("a map can't lose shards by rebalancing; make a new one")
    wider = replace(old, shards=shards)
    loads = wider.loads(slot_bytes)
    held: list[set[int]] = [set() for _ in range(shards)]
    for slot, shard in enumerate(shard_of):
        held[shard].add(slot)
    mean = sum(loads) / shards
    while True:
        full, empty = max(range(shards), key=loads.__getitem__), min(range(shards), key=loads.__getitem__)
        gap = loads[full] - loads[empty]
        fitting = [s for s in held[full] if 0 < slot_bytes.get(s, 0) < gap]
        if gap <= tolerance * mean or not fitting:
            return SlotMap(tuple(shard_of), shards, old.version + 1)
        slot = min(fitting, key=lambda s: (abs(gap - 2 * slot_bytes[s]), s))
        held[full].remove(slot)
        held[empty].add(slot)
        loads[full] -= slot_bytes[slot]
        loads[empty] += slot_bytes[slot]
        shard_of[slot] = empty


def map_table(spark: SparkSession, slot_map: SlotMap) -> DataFrame:
    """The map as a table (version, shards, slot, shard) of one row per slot."""
    rows = [(slot_map.version, slot_map.shards, slot, shard) for slot, shard in enumerate(slot_map.shard_of)]
    return spark.createDataFrame(rows, "version int, shards int, slot int, shard int")


def save_map(spark: SparkSession, slot_map: SlotMap, path: str) -> None:
    """Add this version to the map table at ``path``; earlier versions stay."""
    map_table(spark, slot_map).coalesce(1).write.mode("append").parquet(path)


def load_map(spark: SparkSession, path: str, version: int | None = None) -> SlotMap:
    """A stored version of the map, by default the newest."""
    table = spark.read.parquet(path)
    version = version or table.agg(F.max("version")).first()[0]
    rows = sorted(table.filter(F.col("version") == version).select("slot", "shard", "shards").collect())
    return SlotMap(tuple(r["shard"] for r in rows), rows[0]["shards"], version)


def slot_statistics(records: DataFrame, slot_col: str, size_col: str) -> dict[int, tuple[int, int]]:
    """``{slot: (records, bytes)}``; one entry per slot at most, however many records there are."""
    found = records.groupBy(slot_col).agg(F.count(F.lit(1)), F.sum(size_col)).collect()
    return {slot: (n, size or 0) for slot, n, size in found}


def place_in_shards(records: DataFrame, slot_map: SlotMap, slot_rows: dict[int, int], slot_col: str, identity: list[str]) -> DataFrame:
    """Add ``shard``, and ``place``: 0, 1, 2, ... within each shard.

    A shard's slots follow each other, and records are numbered within their slot, so no task sees a
    whole shard. ``slot_rows`` has the number of records in each slot.
    """
    filled, plan = [0] * slot_map.shards, []
    for slot, shard in enumerate(slot_map.shard_of):
        plan.append((slot, shard, filled[shard]))
        filled[shard] += slot_rows.get(slot, 0)
    table = F.broadcast(records.sparkSession.createDataFrame(plan, "_mapped int, shard int, _before bigint"))
    within = F.row_number().over(Window.partitionBy(slot_col).orderBy(*identity))
    kept = records.drop("shard", "place")
    return (kept.withColumn("_within", within).join(table, F.col(slot_col) == F.col("_mapped"))
            .withColumn("place", (F.col("_before") + F.col("_within") - 1).cast("bigint")).select(*kept.columns, "shard", "place"))
