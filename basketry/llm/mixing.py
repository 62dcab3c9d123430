"""Mixing sources to target weights, in whole documents.

A source's budget first takes all its documents as often as it can (complete
epochs).  What remains is sampled by Efraimidis and Spirakis: a document's key
is a uniform draw to the power of one over its weight, and the highest keys win
until their sizes fill the budget.  Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketry.llm.common import durable, running_sum, unit_hash, word_count

MOST_BROADCAST = 50_000


def writing_quality(text: Column, words: Column) -> Column:
    """A weight in [0.25, 1]: lower, the further the mean word length is from that of ordinary prose."""
    mean = F.octet_length(text) / F.greatest(words, F.lit(1))
    return F.coalesce(F.greatest(F.lit(0.25), 1 - F.abs(mean - 6.5) / 13), F.lit(0.25))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_epochs: int) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``.

    Sources by code point, null last, take the weights in turn and share the
    sum of all sizes by them.  No target exceeds ``most_epochs`` times its
    source's size; what that leaves over goes to the others by weight.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    known = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))
    # The share per weight at which a source reaches its limit decides the order in which limits bind.
    known = known.withColumn("limit", F.col("source_size") * float(most_epochs)).withColumn("full_at", F.col("limit") / F.col("weight"))
    order = Window.orderBy("full_at", F.asc_nulls_last("source"))
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    known = known.withColumn("level", left / F.sum("weight").over(after))
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return known.select("source", "source_size", F.least("limit", F.col("weight") * F.coalesce(level, F.lit(0.0))).alias("target"))


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_epochs: int = 3, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Decide how often each document is taken.

    Returns the documents' ``(doc_id, source, size, draw)`` and, per source,
    ``(source, source_size, target, epochs, cut)``: a document is taken
    ``epochs`` times, and once more if its ``draw`` is at most ``cut``.  ``size``
    counts words.  Draws depend on id, text and seed only, so reruns agree and
    repeated rows share their fate.  Null texts have size 0 and a source of
    size 0 is not taken.  Sizes come within half a document of the target, or
    one with repeated rows at the cut.
    """
    sized = docs.select("doc_id", "source", "text").withColumn("size", word_count(F.col("text")))
    base = durable(sized.select("doc_id", "source", "size", draw(seed, F.col("size")).alias("draw")))
    targets = source_targets(base.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_epochs)
    targets = durable(targets.withColumn("epochs", F.coalesce(F.floor(F.col("target") / F.when(F.col("source_size") > 0, F.col("source_size"))), F.lit(0)).cast("int")))
    running = running_sum(base.select("source", "size", "draw"), "source", "draw", "size", "taken")
    rest = targets.select(F.col("source").alias("_source"), (F.col("target") - F.col("epochs") * F.col("source_size")).alias("rest"))
    inside = running.join(rest, F.col("source").eqNullSafe(F.col("_source"))).where(F.col("taken") - F.col("size") / 2 < F.col("rest"))
    cuts = inside.groupBy("source").agg(F.max("draw").alias("cut")).withColumnRenamed("source", "_source")
    plan = targets.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    return base, durable(plan.withColumn("cut", F.coalesce("cut", F.lit(-1.0))))


def draw(seed: int, size: Column) -> Column:
    """One less the sampling key of a document: the smallest draws win."""
    uniform = unit_hash("doc_id", "text", F.lit(seed))
    return 1 - F.pow(uniform, 1 / writing_quality(F.col("text"), size))


def with_times(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``times`` (how often a document is taken) to rows with ``source`` and ``draw``."""
    plan = plan.withColumnRenamed("source", "_source")
    if plan.count() <= MOST_BROADCAST:
        plan = F.broadcast(plan)
    times = F.col("epochs") + (F.col("draw") <= F.col("cut")).cast("int")
    return docs.join(plan, F.col("source").eqNullSafe(F.col("_source"))).withColumn("times", times).drop("_source", "epochs", "cut")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_epochs: int = 3, seed: int = 0) -> DataFrame:
    """The mix itself: each document as many times as it is taken; same columns."""
    _, plan = mix_sources(docs, weights, most_epochs, seed)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    drawn = docs.select(row, F.col("source"), draw(seed, word_count(F.col("text"))).alias("draw"))
    taken = with_times(drawn, plan).where("times > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("times"))))
    return taken.select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns])
