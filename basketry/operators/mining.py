"""Frequent itemsets, association rules, rule interest and top-k reports.

Frequent itemsets are found size by size.  The few frequent items of each basket
become bits that stay cached (see ``basketry.operators.bits``), and one small
job per size counts the candidates.  Where these are too many to hand to every
task, MLlib's FP-Growth mines instead.  Everything after mining is DataFrame work:
rules are an equi-join of each itemset, minus one item, back to the itemsets;
interest and lift join each rule to its consequent's frequency.

Conventions: a basket's items are its distinct values as exact text; ``N``
counts every basket, empty ones included; an itemset is frequent when
``freq >= ceil(min_support * N)`` computed in doubles; arrays are sorted
ascending by code point.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketry.operators import bits

ITEMSET_SCHEMA = "items array<string>, freq bigint"
# Itemsets of one size that are handed to every task to be counted.
MOST_CANDIDATES = 200_000
# Rules that are handed to every task at a time when they are applied.
MOST_RULES = 1_000_000
RULE_SCHEMA = "antecedent array<string>, consequent array<string>, confidence double"


def mining_items(baskets: DataFrame, items_col: str = "items") -> DataFrame:
    """One ``items`` array per basket: the distinct items, null items dropped."""
    return baskets.select(F.array_distinct(F.array_compact(F.col(items_col))).alias("items"))


@dataclass
class Patterns:
    """The result of one mining run over a basket table.

    ``itemsets`` is checkpointed, so rules, interest and reports reuse it
    without mining again.
    """

    itemsets: DataFrame
    n_baskets: int
    min_support: float

    def rules(self, min_confidence: float) -> DataFrame:
        return association_rules(self.itemsets, min_confidence)

    def scored_rules(self, min_confidence: float) -> DataFrame:
        return rule_interest(self.rules(min_confidence), self.itemsets, self.n_baskets)

    def rules_with_lift(self, min_confidence: float) -> DataFrame:
        return rule_lift(self.rules(min_confidence), self.itemsets, self.n_baskets)


def mine(baskets: DataFrame, min_support: float, items_col: str = "items") -> Patterns:
    """Mine every frequent itemset of a basket table."""
    items = mining_items(baskets, items_col).persist()
    n_baskets = items.count()
    least = max(1, math.ceil(float(min_support) * n_baskets))
    itemsets = _by_size(items, least)
    if itemsets is None:
        model = FPGrowth(itemsCol="items", minSupport=float(min_support)).fit(items)
        itemsets = model.freqItemsets.select(
            F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("freq")
        ).checkpoint()
    items.unpersist()
    return Patterns(itemsets=itemsets, n_baskets=n_baskets, min_support=float(min_support))


def _by_size(items: DataFrame, least: int) -> DataFrame | None:
    """All itemsets that ``least`` baskets hold, or None if a size has over ``MOST_CANDIDATES`` to count."""
    spark = items.sparkSession
    singles = items.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("freq")).filter(F.col("freq") >= least)
    # Their number is at most the mean basket size divided by the minimum support.
    found = singles.limit(MOST_CANDIDATES + 1).collect()
    if len(found) > MOST_CANDIDATES:
        return None
    found.sort()
    names = pa.array([r["item"] for r in found], pa.string())
    size = bits.step(len(names))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), size):
                held = bits.pack(batch.column("items")[at : at + size], names)
                yield pa.RecordBatch.from_arrays([pa.array([held.tobytes()], pa.binary())], ["held"])

    held = items.mapInArrow(pack, "held binary").persist()
    frequent = {(i,): r["freq"] for i, r in enumerate(found)}
    layer = sorted(frequent)
    while layer:
        sets = next_size(layer, MOST_CANDIDATES)
        if len(sets) > MOST_CANDIDATES:
            held.unpersist()
            return None
        counts = _count(held, np.array(sets, np.int32), len(names)) if sets else []
        layer = [s for s, n in zip(sets, counts) if n >= least]
        frequent |= {s: int(n) for s, n in zip(sets, counts) if n >= least}
    held.unpersist()
    ends = np.append(0, np.cumsum([len(s) for s in frequent]))
    members = names.take(pa.array([i for s in frequent for i in s], pa.int64()))
    columns = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), members), pa.array(frequent.values(), pa.int64())]
    return spark.createDataFrame(pa.Table.from_arrays(columns, ["items", "freq"]), ITEMSET_SCHEMA)


def next_size(layer: list[tuple[int, ...]], most: float = math.inf) -> list[tuple[int, ...]]:
    """The itemsets one item larger whose parts are all in ``layer``, which is in order; stops beyond ``most``."""
    known = set(layer)
    sets = []
    for _, same in itertools.groupby(layer, lambda s: s[:-1]):
        for a, b in itertools.combinations(list(same), 2):
            new = (*a, b[-1])
            if all(new[:i] + new[i + 1 :] in known for i in range(len(a) - 1)):
                sets.append(new)
                if len(sets) > most:
                    return sets
    return sets


def _count(held: DataFrame, sets: np.ndarray, n_items: int) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(sets), np.int64)
        for batch in batches:
            for block in batch.column("held"):
                total += bits.count(np.frombuffer(block.as_buffer(), np.uint64).reshape(n_items, -1), sets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array(total[some])], ["at", "n"])

    counts = np.zeros(len(sets), np.int64)
    summed = held.mapInArrow(count, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    counts[summed["at"].to_numpy()] = summed["n"].to_numpy()
    return counts


def frequent_itemsets(baskets: DataFrame, min_support: float, items_col: str = "items") -> DataFrame:
    """``(items, freq)`` for every frequent itemset, items sorted."""
    return mine(baskets, min_support, items_col).itemsets


def association_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Rules with a single-item consequent: ``(antecedent, consequent, confidence)``.

    Each itemset ``F`` of two or more items yields one candidate per member
    ``c``: antecedent ``F - {c}``, which is frequent too, so an equi-join on the
    antecedent array finds its frequency.  Confidence is
    ``freq(F) / freq(antecedent)`` in doubles, kept when at least the threshold.
    """
    candidates = itemsets.filter(F.size("items") >= 2).select(
        F.col("freq").alias("union_freq"),
        "items",
        F.explode("items").alias("c"),
    )
    candidates = candidates.select(
        F.array_remove("items", F.col("c")).alias("antecedent"),
        F.array("c").alias("consequent"),
        "union_freq",
    )
    antecedents = itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("ante_freq"))
    return (
        candidates.join(antecedents, "antecedent")
        .select(
            "antecedent",
            "consequent",
            (F.col("union_freq").cast("double") / F.col("ante_freq").cast("double")).alias("confidence"),
        )
        .filter(F.col("confidence") >= F.lit(float(min_confidence)))
    )


def _singletons(itemsets: DataFrame) -> DataFrame:
    """Frequent single items.  Their number is at most the mean basket size
    divided by the minimum support, so this side stays small."""
    return itemsets.filter(F.size("items") == 1).select(
        F.col("items").alias("consequent"), F.col("freq").alias("consequent_freq")
    )


def rule_interest(rules: DataFrame, itemsets: DataFrame, n_baskets: int) -> DataFrame:
    """Each rule plus ``items`` (the consequent), ``freq`` (its frequency) and
    ``interest = abs(confidence - freq / N)``; negative associations score too."""
    n = F.lit(float(n_baskets))
    return rules.join(_singletons(itemsets), "consequent").select(
        "antecedent",
        "consequent",
        "confidence",
        F.col("consequent").alias("items"),
        F.col("consequent_freq").alias("freq"),
        F.abs(F.col("confidence") - F.col("consequent_freq").cast("double") / n).alias("interest"),
    )


def rule_counts(rules: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Each rule plus ``whole_freq``, the baskets that hold both its sides, and ``consequent_freq``."""
    whole = itemsets.select(F.col("items").alias("whole"), F.col("freq").alias("whole_freq"))
    with_union = rules.withColumn(
        "whole", F.array_sort(F.concat("antecedent", "consequent"))
    ).join(whole, "whole")
    return with_union.join(_singletons(itemsets), "consequent").drop("whole")


def rule_lift(rules: DataFrame, itemsets: DataFrame, n_baskets: int, *more: str) -> DataFrame:
    """Each rule plus ``support = freq(antecedent + consequent) / N`` and
    ``lift = confidence / (freq(consequent) / N)``; ``more`` names counts to keep."""
    n = F.lit(float(n_baskets))
    return rule_counts(rules, itemsets).select(
        "antecedent",
        "consequent",
        "confidence",
        (F.col("whole_freq").cast("double") / n).alias("support"),
        (F.col("confidence") / (F.col("consequent_freq").cast("double") / n)).alias("lift"),
        *more,
    )


def top_ranked(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows in a total order, with ``rank`` 1..n.

    ``orderBy().limit()`` plans as a top-k (each task keeps only its best ``n``),
    and the rank is added after the limit, over at most ``n`` rows.
    """
    top = df.orderBy(*order).limit(int(n))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *[c for c in df.columns])


def top_itemsets(itemsets: DataFrame, n: int) -> DataFrame:
    """Top n by item count, then frequency, both descending; ties by items."""
    return top_ranked(
        itemsets, n, [F.size("items").desc(), F.col("freq").desc(), F.col("items").asc()]
    )


def top_rules(rules: DataFrame, n: int) -> DataFrame:
    """Top n by antecedent size, then confidence, both descending."""
    return top_ranked(
        rules,
        n,
        [
            F.size("antecedent").desc(),
            F.col("confidence").desc(),
            F.col("antecedent").asc(),
            F.col("consequent").asc(),
        ],
    )


def top_interest(scored: DataFrame, n: int) -> DataFrame:
    """Top n by antecedent size, then interest, both descending."""
    return top_ranked(
        scored,
        n,
        [
            F.size("antecedent").desc(),
            F.col("interest").desc(),
            F.col("antecedent").asc(),
            F.col("consequent").asc(),
        ],
    )


def top_lift(rules: DataFrame, itemsets: DataFrame, n_baskets: int, n: int) -> DataFrame:
    """Top n by lift, then confidence, both descending.

    Lifts are compared as quotients of whole numbers to 24 decimals, so equal
    ones tie however their doubles were rounded."""
    counted = rule_lift(rules, itemsets, n_baskets, "whole_freq", "consequent_freq")
    whole = lambda column: column.cast("decimal(19,0)")
    antecedent_freq = F.round(F.col("whole_freq") / F.col("confidence"))
    exact = whole(F.col("whole_freq")) * whole(F.lit(10**18)) / (whole(antecedent_freq) * whole(F.col("consequent_freq")))
    order = [exact.desc(), F.col("confidence").desc(), F.col("antecedent").asc(), F.col("consequent").asc()]
    return top_ranked(counted, n, order).drop("whole_freq", "consequent_freq")


def without_implied(rules: DataFrame) -> DataFrame:
    """The rules that no other makes needless for prediction: those whose
    antecedent contains no smaller antecedent of the same consequent.

    An antecedent's subsets hold its first item or a later one, so a rule is
    compared only with those that begin with one of its own items."""
    smaller = rules.select(
        F.col("consequent").alias("_then"), F.get("antecedent", 0).alias("_begin"), F.col("antecedent").alias("_part")
    )
    begins = rules.select("antecedent", "consequent", F.explode("antecedent").alias("_item"))
    implied = begins.join(
        smaller,
        (F.col("consequent") == F.col("_then")) & (F.col("_item") == F.col("_begin"))
        & (F.size("_part") < F.size("antecedent")) & (F.size(F.array_except("_part", "antecedent")) == 0),
        "left_semi",
    )
    return rules.join(implied.select("antecedent", "consequent").distinct(), ["antecedent", "consequent"], "left_anti")


def predict_from_rules(baskets: DataFrame, rules: DataFrame, keys: list[str], items_col: str = "items") -> DataFrame:
    """Apply rules to baskets: ``prediction`` is the sorted distinct consequents
    of every rule whose antecedent lies wholly in the basket, minus its items.

    Rules that a smaller antecedent implies are left out.  The others go to
    every task, up to ``MOST_RULES`` at a time, and are applied to all of its
    baskets at once.  Baskets with no firing rule get an empty prediction.
    ``keys`` and the items come back with it; more columns need a join.
    """
    needed = without_implied(rules.checkpoint()).select("antecedent", F.get("consequent", 0).alias("then")).checkpoint()
    rounds = max(1, math.ceil(needed.count() / MOST_RULES * 1.1))
    goals = [r.then for r in needed.select("then").distinct().collect()]  # frequent single items
    found = baskets.select(*keys, F.col(items_col), F.array().cast("array<string>").alias("prediction"))
    for part in range(rounds):
        if part:
            found = found.checkpoint()
        some = needed.filter(F.pmod(F.xxhash64("antecedent", "then"), F.lit(rounds)) == part).toArrow()
        if len(some):
            found = found.mapInArrow(_predictor(some, goals, items_col), found.schema)
    return found


def _predictor(rules: pa.Table, goals: list[str], items_col: str):
    antecedents, then = rules["antecedent"].combine_chunks(), rules["then"].combine_chunks()
    names = pa.array(sorted({*antecedents.flatten().to_pylist(), *goals}), pa.string())
    codes, sizes = pc.index_in(antecedents.flatten(), names).to_numpy(), pc.list_value_length(antecedents).to_numpy()
    starts, goal = np.cumsum(sizes) - sizes, pc.index_in(then, names).to_numpy()
    # Rules of one size, in the order of their consequents.
    order = {k: at[np.argsort(goal[at], kind="stable")] for k in np.unique(sizes) for at in [np.flatnonzero(sizes == k)]}
    by_size = [(codes[starts[at][:, None] + np.arange(k)], goal[at]) for k, at in order.items()]

    def predict(part: pa.RecordBatch) -> pa.RecordBatch:
        held = bits.pack(part.column(items_col), names)
        new = bits.pack(part.column("prediction"), names)
        for sets, goals in by_size:
            for some in bits.parts(len(sets), held):
                first = np.flatnonzero(np.diff(goals[some], prepend=-1))
                new[goals[some][first]] |= np.bitwise_or.reduceat(bits.holders(held, sets[some]), first, axis=0)
        found = bits.unpack(new & ~held, names, len(part))
        return part.set_column(part.schema.get_field_index("prediction"), "prediction", found)

    size = bits.step(len(names))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), size):
                yield predict(batch.slice(at, size))

    return run
