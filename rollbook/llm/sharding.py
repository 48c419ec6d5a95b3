"""Byte-balanced shards through fixed virtual slots.

Every record is hashed into one of a few thousand virtual slots. The bytes per
slot decide a small slot-to-shard map, which is stored with a version number and
edited when shards are added, so that a change of layout moves whole slots
and nothing else. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.session import fresh_dir, table_path

SLOTS = 4096


def with_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """doc_id, size (UTF-8 bytes of the text plus 1), text_crc32 and the virtual slot of each row.

    The slot hashes the ID with the text's checksum, so that rows that share an ID
    (or have none) still spread. A null text counts as empty.
    """
    raw = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = docs.select("doc_id", (F.octet_length(raw) + F.lit(1)).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"))
    return rows.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int"))


def slot_sizes(rows: DataFrame) -> DataFrame:
    """Bytes and rows of each virtual slot that has any."""
    return rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))


def assign_slots(sizes: DataFrame, shards: int) -> DataFrame:
    """A new slot-to-shard map: largest slots first, each to the shard with the fewest bytes so far.

    ``sizes`` has at most one row per virtual slot, so the ordered list is a bounded array.
    """
    ordered = sizes.agg(F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot", "rows")), asc=False).alias("slots"))

    def place(state, slot):
        least = F.array_position(state["loads"], F.array_min(state["loads"]))
        loads = F.transform(state["loads"], lambda load, i: load + F.when(i + 1 == least, slot["bytes"]).otherwise(F.lit(0).cast("long")))
        return F.struct(loads.alias("loads"), F.concat(state["chosen"], F.array((least - 1).cast("int"))).alias("chosen"))

    start = F.struct(
        F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"),
        F.array().cast("array<int>").alias("chosen"),
    )
    chosen = F.aggregate("slots", start, place, lambda state: state["chosen"])
    return ordered.select(F.explode(F.arrays_zip("slots", chosen.alias("shard"))).alias("x")).select(
        "x.slots.virtual_slot", "x.slots.bytes", "x.slots.rows", "x.shard"
    )


def add_shard(slot_map: DataFrame, shards: int) -> DataFrame:
    """The map edited for one more shard: every old shard hands over slots up to its fair share, no other slot moves."""
    running = F.sum("bytes").over(Window.partitionBy("shard").orderBy("bytes", "virtual_slot"))
    total = F.sum("bytes").over(Window.partitionBy("shard"))
    moved = running * (shards + 1) <= total
    return slot_map.withColumn("shard", F.when(moved, F.lit(shards)).otherwise(F.col("shard")).cast("int"))


def save_map(slot_map: DataFrame, folder: str, version: int) -> DataFrame:
    """Store one version of the map (an existing version is never overwritten) and return the stored rows."""
    path = f"{folder}/version={version}"
    slot_map.coalesce(1).write.parquet(path)
    return slot_map.sparkSession.read.parquet(path)


def place_rows(rows: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Shard and gap-free place (``slot``) of every row.

    Rows are numbered inside their virtual slot; the map's running row counts turn
    that into a place within the shard, so no shard is ever sorted as a whole.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    firsts = slot_map.select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    inside = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "size", "text_crc32"))
    return (
        rows.withColumn("inside", inside)
        .join(F.broadcast(firsts), "virtual_slot")
        .withColumn("slot", (F.col("first") + F.col("inside") - 1).cast("long"))
    )


def shard_documents(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """Put every document into one of ``shards`` shards of near-equal bytes.

    Returns doc_id, size, text_crc32, law (``bytes``), shard, slot (place in the shard,
    gap-free from 0) and grown_shard (null under this law). Null texts have size 1; repeated
    rows and null IDs are placed like any other row; an empty table gives no rows.
    The map is broadcast: it never has more rows than there are virtual slots.
    """
    rows = with_slots(spark.read.parquet(table_path(root, "documents")))
    slot_map = save_map(assign_slots(slot_sizes(rows), shards), fresh_dir(spark, "slot-map"), 1)
    return place_rows(rows, slot_map).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
