"""Spread documents over shards through a fixed set of virtual slots.

A document's slot is a hash of its id and never changes.  Which shard holds a
slot is written in a small table with a version number.  A first map gives the
largest slots out first, each to the shard with the fewest bytes; a new version
moves only the slots that an overfull shard has to give away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Virtual slots.  They bound the map, so it may be broadcast.
SLOTS = 4096


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_sizes(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``virtual_slot, bytes, rows`` of a table with ``virtual_slot, size``.

    Slots without rows are there too, so that a map has a place for later rows.
    """
    every = docs.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    found = docs.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    return every.join(found, "virtual_slot", "left").fillna(0, ["bytes", "rows"])


def _deal(slots: Column, loads: Column) -> Column:
    """A shard for each slot in turn: the one with the fewest bytes so far."""
    start = F.struct(loads.alias("loads"), F.array().cast("array<int>").alias("shards"))

    def step(done: Column, slot: Column) -> Column:
        least = (F.array_position(done["loads"], F.array_min(done["loads"])) - 1).cast("int")
        return F.struct(
            F.transform(done["loads"], lambda x, i: F.when(i == least, x + slot["bytes"]).otherwise(x)).alias("loads"),
            F.concat(done["shards"], F.array(least)).alias("shards"),
        )

    return F.aggregate(slots, start, step, lambda done: done["shards"])


def shard_map(sizes: DataFrame, shards: int, old: DataFrame | None = None) -> DataFrame:
    """``virtual_slot, shard`` with near equal bytes in each shard.

    With ``old``, the map in force, every slot stays where it is unless its
    shard is beyond the mean or gone; only the rest is dealt out anew.  Empty
    slots weigh nothing and are spread evenly by their number.  The whole map is one row of at most ``SLOTS`` entries while it is made.
    """
    empty = F.when(F.col("bytes") == 0, F.col("virtual_slot") % shards)
    if old is None:
        placed = sizes.select("virtual_slot", "bytes", empty.alias("shard"))
    else:
        room = sizes.agg(F.sum("bytes") / shards).first()[0] or 0.0
        upto = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot"))
        placed = sizes.join(F.broadcast(old.select("virtual_slot", "shard")), "virtual_slot", "left").select(
            "virtual_slot", "bytes", F.when((F.col("shard") < shards) & ((upto <= room) | (F.col("bytes") == 0)), F.col("shard")).otherwise(empty).alias("shard")
        )
    whole = placed.agg(F.collect_list(F.struct("virtual_slot", "bytes", "shard")).alias("slots"))
    stay, move = F.filter("slots", lambda s: s["shard"].isNotNull()), F.filter("slots", lambda s: s["shard"].isNull())
    loads = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda i: F.aggregate(
            F.filter(stay, lambda s: s["shard"] == i), F.lit(0).cast("long"), lambda total, s: total + s["bytes"]
        ),
    )
    largest_first = F.array_sort(F.transform(move, lambda s: F.struct((-s["bytes"]).alias("less"), s["virtual_slot"].alias("virtual_slot"), s["bytes"].alias("bytes"))))
    dealt = whole.select(stay.alias("stay"), loads.alias("loads"), largest_first.alias("move")).select(
        "stay", "move", _deal(F.col("move"), F.col("loads")).alias("shards")
    )
    moved = F.transform("move", lambda s, i: F.struct(s["virtual_slot"].alias("virtual_slot"), F.get("shards", i).alias("shard")))
    stayed = F.transform("stay", lambda s: F.struct(s["virtual_slot"].alias("virtual_slot"), s["shard"].alias("shard")))
    return dealt.select(F.explode(F.concat(stayed, moved)).alias("entry")).select("entry.*")


def store_map(entries: DataFrame, path: str, version: int) -> None:
    """Store a map under its version; earlier versions stay readable."""
    entries.coalesce(1).write.mode("errorifexists").parquet(f"{path.rstrip('/')}/version={version}")


def read_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{path.rstrip('/')}/version={version}")


def place(docs: DataFrame, entries: DataFrame, key: str) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard from 0.

    ``docs`` has ``virtual_slot``.  Rows are numbered within a virtual slot,
    after those of the shard's earlier slots, so no task sorts a whole shard.
    A row whose slot isn't on the map is an error, never left out.  An empty
    table gives no rows, and rows with equal or null keys each get a place.
    """
    rows = docs.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("rows")).join(F.broadcast(entries), "virtual_slot", "left")
    lost = F.raise_error(F.concat(F.lit("no shard for virtual slot "), F.coalesce(F.col("virtual_slot").cast("string"), F.lit("null"))))
    rows = rows.withColumn("shard", F.coalesce("shard", lost.cast("int")))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("virtual_slot")) - F.col("rows")
    starts = rows.select("virtual_slot", "shard", before.alias("_start"))
    order = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(key))
    return (
        docs.withColumn("_order", order)
        .join(F.broadcast(starts), "virtual_slot")
        .withColumn("slot", F.col("_start") + F.col("_order") - 1)
        .drop("_start", "_order")
    )
