"""Shards of nearly equal bytes, through a fixed number of virtual slots.

A record's slot is a hash of the record and never changes.  A small table maps
slots to shards.  Rebalancing edits that table and writes it as a new version, so
only the records of the slots that move change shards.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.llm.tables import stored
from churnkit.session import work_dir

SLOTS = 4096


def rebalanced(shard_of: list[int], load: list[int], shards: int) -> list[int]:
    """Edit a slot-to-shard list so that shards get nearly equal loads, moving few slots.

    Slots of shards that no longer exist move to the lightest shard.  Then the
    heaviest shard gives the lightest one the slot nearest to half their
    difference, as long as that brings them closer.
    """
    shard_of, total = list(shard_of), [0] * shards
    for slot, shard in enumerate(shard_of):
        if shard < shards:
            total[shard] += load[slot]
    for slot in sorted((s for s, shard in enumerate(shard_of) if shard >= shards), key=lambda s: -load[s]):
        shard_of[slot] = total.index(min(total))
        total[shard_of[slot]] += load[slot]
    members = [[s for s, shard in enumerate(shard_of) if shard == k] for k in range(shards)]
    while True:
        high, low = total.index(max(total)), total.index(min(total))
        gap = total[high] - total[low]
        movable = [s for s in members[high] if 0 < load[s] < gap]
        if not movable:
            return shard_of
        slot = min(movable, key=lambda s: abs(2 * load[s] - gap))
        members[high].remove(slot)
        members[low].append(slot)
        shard_of[slot] = low
        total[high] -= load[slot]
        total[low] += load[slot]


def write_slot_map(spark: SparkSession, folder: str, version: int, shard_of: list[int]) -> DataFrame:
    """Write one version of the map, (slot, shard), and read it back; an existing version is never changed."""
    path = f"{folder}/version={version}"
    rows = F.from_json(F.lit(json.dumps(shard_of)), "array<int>")
    spark.range(1).select(F.posexplode(rows).alias("virtual_slot", "shard")).write.parquet(path)
    return spark.read.parquet(path)


def read_slot_map(spark: SparkSession, folder: str, version: int) -> list[int]:
    """One version of the map, as a list with the shard of each slot."""
    return [r.shard for r in spark.read.parquet(f"{folder}/version={version}").orderBy("virtual_slot").collect()]


def slot_loads(records: DataFrame, slots: int) -> list[int]:
    """The bytes in each virtual slot; a slot without records has none."""
    load = [0] * slots
    for row in records.groupBy("virtual_slot").agg(F.sum("size").alias("size")).collect():
        load[row.virtual_slot] = row.size
    return load


def sized_records(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """(doc_id, size, text_crc32, virtual_slot) for each document.

    ``size`` is the text's UTF-8 bytes plus one; a null text has none.  The slot hashes the
    record's id together with size and checksum, so rows that share an id still spread.
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    records = docs.select("doc_id", (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    return records.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "size", "text_crc32"), F.lit(slots)).cast("int"))


def shard_by_bytes(docs: DataFrame, maps: str, shards: int = 16, slots: int = SLOTS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot, virtual_slot): every row in a shard, shards nearly equal in bytes.

    ``maps`` is the folder for the map's versions; this writes version 0.  ``slot`` is
    the row's place in its shard, from 0 without gaps, in the order of virtual slot,
    then doc_id.  Repeated rows each get a place of their own.  Columns other than doc_id and text are ignored.
    """
    records = stored(sized_records(docs, slots), "records")
    start = [slot % shards for slot in range(slots)]
    return in_shards(records, write_slot_map(docs.sparkSession, maps, 0, rebalanced(start, slot_loads(records, slots), shards)))


def rebalance_slot_map(docs: DataFrame, maps: str, version: int, shards: int) -> DataFrame:
    """Edit one version of the map for the documents and shards of today, and write the result as the next version.

    Only the records of slots that move change shards; ``in_shards`` places records by the new map.
    """
    shard_of = read_slot_map(docs.sparkSession, maps, version)
    load = slot_loads(sized_records(docs, len(shard_of)), len(shard_of))
    return write_slot_map(docs.sparkSession, maps, version + 1, rebalanced(shard_of, load, shards))


def in_shards(records: DataFrame, shard_of: DataFrame) -> DataFrame:
    """Stored records with their shard by a version of the map, and their place in it."""
    counts = records.groupBy("virtual_slot").agg(F.count("*").alias("n")).join(shard_of, "virtual_slot")
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("virtual_slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"))
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "size", "text_crc32"))
    placed = records.withColumn("place", place).join(F.broadcast(begins), "virtual_slot")  # at most one row for each slot
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("begin") + F.col("place") - 1).alias("slot"), "virtual_slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    found = shard_by_bytes(spark.read.parquet(f"{folder}/documents.parquet"), work_dir(spark, f"llm/slot-map-{spark.sql('SELECT uuid()').first()[0]}"))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
