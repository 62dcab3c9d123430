"""Shards with equally many documents that keep equal texts together.

Balanced label propagation: documents with equal texts are linked.  In every
round, a group's documents want to move to the shard where most of their
neighbours are, and a shard admits as many as its quota has room for.  The few
groups that take up much of a shard get their place before all others.  Groups
that found no shard with room, and then documents without links, line up and fill
the gaps exactly: such a group is cut only where a gap ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketry.llm.common import durable, running_sum, unit_hash

ROUNDS = 6
HEAVY = 20  # a group over this part of a shard is heavy


def shard(docs: DataFrame, shards: int = 40) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every document.

    Shards hold equally many documents, give or take one; ``slot`` numbers a
    shard's documents from 0 without gaps.  ``size`` is the text's bytes and 16
    more; a null text counts as empty.  Placement depends on ids and texts only.
    Repeated rows and null ids are placed like any others.
    """
    text = F.coalesce("text", F.lit(""))
    rows = durable(docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"), unit_hash("doc_id", text).alias("draw"),
    ))
    total = rows.count()
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    rows = rows.withColumn("group", F.xxhash64("text_hash", "text_crc32", "size"))
    sizes = durable(rows.groupBy("group").agg(F.count("*").alias("n")).where("n > 1"))
    heavy, free = _place_heavy(sizes, quota)
    light = sizes.where(F.col("n") * HEAVY <= min(quota)).withColumnRenamed("group", "_group")
    shares = F.array(*[F.lit(sum(free[: s + 1]) / max(1, sum(free))) for s in range(shards - 1)])
    start = F.size(F.filter(shares, lambda share: share <= F.col("draw")))
    votes = rows.join(light, F.col("group") == F.col("_group")).withColumn("shard", start)
    homes = _propagate(durable(votes.groupBy("group", "shard").agg(F.count("*").alias("here"), F.max("n").alias("n"))), free)
    homes = durable(homes.union(heavy).select(F.col("group").alias("_group"), F.col("shard").alias("home")))

    # Groups without a home stand in line one after the other.
    waiting = sizes.join(homes, F.col("group") == F.col("_group"), "left_anti").withColumn("turn", unit_hash("group")).withColumn("all", F.lit(0))
    waiting = durable(running_sum(durable(waiting), "all", "turn", "n", "last"))
    in_line = waiting.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    known = homes.withColumn("before", F.lit(None).cast("long")).union(waiting.select("group", F.lit(None).cast("int"), F.col("last") - F.col("n")))
    placed = durable(rows.join(known, F.col("group") == F.col("_group"), "left").drop("_group", "text_hash").withColumn("one", F.lit(1)))
    taken = {r["home"]: r["count"] for r in placed.where("home is not null").groupBy("home").count().collect()}
    ends, filled = [], 0
    for s in range(shards):
        filled += quota[s] - taken.get(s, 0)
        ends.append(filled)
    copies = running_sum(placed.where("before is not null"), "group", "draw", "one", "nth").withColumn("place", F.col("before") + F.col("nth"))
    single = placed.where("home is null and before is null").withColumn("all", F.lit(0))
    single = running_sum(single, "all", "draw", "one", "nth").withColumn("place", F.lit(in_line) + F.col("nth"))
    rest = copies.select("doc_id", "size", "text_crc32", "draw", "place").union(single.select("doc_id", "size", "text_crc32", "draw", "place"))
    gap = F.size(F.filter(F.array(*[F.lit(e) for e in ends]), lambda e: e < F.col("place")))
    columns = ["doc_id", "size", "text_crc32", "draw"]
    full = durable(placed.where("home is not null").select(*columns, F.col("home").alias("shard")).union(rest.select(*columns, gap.alias("shard"))))
    slots = running_sum(full.withColumn("one", F.lit(1)), "shard", "draw", "one", "slot")
    return slots.select("doc_id", "size", "text_crc32", "shard", (F.col("slot") - 1).cast("long").alias("slot"))


def _place_heavy(sizes: DataFrame, quota: list[int]) -> tuple[DataFrame, list[int]]:
    """``(group, shard)`` for the heavy groups that fit, largest first, and the room they leave in each shard."""
    least, free, homes = min(quota), list(quota), []
    heavy = sizes.where((F.col("n") * HEAVY > least) & (F.col("n") <= least))
    for r in heavy.orderBy(F.desc("n"), "group").collect():  # fewer than HEAVY + 1 a shard
        fits = [s for s, room in enumerate(free) if room >= r["n"]]
        if fits:
            home = min(fits, key=lambda s: (free[s], s))
            free[home] -= r["n"]
            homes.append((r["group"], home))
    return sizes.sparkSession.createDataFrame(homes, "group long, shard int"), free


def _propagate(votes: DataFrame, quota: list[int]) -> DataFrame:
    """``(group, shard)`` for the groups that found a common shard.

    ``votes`` has how many of a group's ``n`` documents are ``here``, in a shard.
    """
    settled = None
    for _ in range(ROUNDS):
        load = {r["shard"]: r["load"] for r in votes.groupBy("shard").agg(F.sum("here").alias("load")).collect()}
        free = F.array(*[F.lit(int(q - load.get(s, 0))) for s, q in enumerate(quota)])
        room = F.element_at(free, F.col("shard") + 1)
        fits = (F.col("n") - F.col("here") <= room).cast("int")
        best = Window.partitionBy("group").orderBy(F.desc(fits), F.desc("here"), F.xxhash64("group", "shard"))
        wishes = votes.withColumn("_place", F.row_number().over(best)).where("_place = 1").drop("_place")
        wishes = durable(wishes.withColumn("moves", F.col("n") - F.col("here")).withColumn("turn", unit_hash("group")))
        queue = running_sum(wishes, "shard", "turn", "moves", "moved")
        admitted = queue.where((F.col("moves") == 0) | (F.col("moved") <= room))
        settled = durable(admitted.select(F.col("group").alias("_group"), F.col("shard").alias("_shard")))
        joined = votes.join(settled, F.col("group") == F.col("_group"), "left")
        stay = joined.where("_group is null").select(*votes.columns)
        move = wishes.join(settled, F.col("group") == F.col("_group")).select("group", "shard", F.col("n").alias("here"), "n")
        votes = durable(stay.union(move))
        if not votes.where("here < n").limit(1).count():
            break
    found = running_sum(durable(votes.where("here = n").withColumn("turn", unit_hash("group"))), "shard", "turn", "n", "filled")
    most = F.element_at(F.array(*[F.lit(q) for q in quota]), F.col("shard") + 1)
    return found.where(F.col("filled") <= most).select("group", "shard")
