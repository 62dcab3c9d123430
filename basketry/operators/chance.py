"""Which association rules are more than chance.

If a rule's two sides had nothing to do with each other, the baskets of its
antecedent would be a random draw from all baskets, and the number of them that
hold the consequent would follow the hypergeometric distribution.  Each rule is
tested against it exactly, and the tests are corrected for their number.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType
from pyspark.sql.window import Window

from basketry.operators import mining


def chance_of(drawn: int, held: int, total: int, found: int) -> float:
    """The two-sided probability of a count as unusual as ``found`` among
    ``drawn`` of ``total`` baskets, ``held`` of which have the item.

    Every count's probability follows from its neighbour's, so those of all
    counts that double precision can tell from nothing are built up from the
    likeliest one, and both tails are sums."""
    mean = drawn * held / total
    spread = math.sqrt(mean * (1 - held / total) * (1 - (drawn - 1) / max(1, total - 1)))
    least, most = max(0, drawn + held - total), min(drawn, held)
    low, high = max(least, math.floor(mean - 45 * spread) - 400), min(most, math.ceil(mean + 45 * spread) + 400)
    at = np.arange(low, high, dtype=np.float64)
    up = (held - at) * (drawn - at) / ((at + 1) * (total - held - drawn + at + 1))
    top = min(high, max(low, int((drawn + 1) * (held + 1) / (total + 2)))) - low
    parts = np.concatenate([np.cumprod(1 / up[:top][::-1])[::-1], [1.0], np.cumprod(up[top:])])
    cut = found - low
    below, above = parts[: max(0, cut + 1)].sum(), parts[max(0, cut) :].sum()
    return float(min(1.0, 2 * min(below, above) / parts.sum()))


@F.arrow_udf(DoubleType())
def _chances(drawn: pa.Array, held: pa.Array, total: pa.Array, found: pa.Array) -> pa.Array:
    return pa.array([chance_of(*row) for row in zip(*[c.to_pylist() for c in (drawn, held, total, found)])], pa.float64())


def step_up(tests: DataFrame, p: str = "p_value", q: str = "q_value") -> DataFrame:
    """Add ``q``: the share of false findings to expect if this test and all with
    a smaller ``p`` are accepted (Benjamini and Hochberg).

    Equal values are counted first; then values are numbered by ranges, and only
    each range's total and least result are compared across ranges."""
    parts = int(tests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = tests.groupBy(F.col(p).alias("_p")).agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    ranged = values.repartitionByRange(parts, "_p").withColumn("_part", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.orderBy("_part").rowsBetween(1, Window.unboundedFollowing)
    offsets = ranged.groupBy("_part").agg(F.sum("_n").alias("_all")).select("_part", F.coalesce(F.sum("_all").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_part").orderBy("_p")
    rank = F.col("_before") + F.sum("_n").over(within.rowsBetween(Window.unboundedPreceding, 0))
    total = ranged.agg(F.sum("_n")).first()[0]
    found = ranged.join(F.broadcast(offsets), "_part").withColumn("_q", F.col("_p") * F.lit(total) / rank).checkpoint()
    beyond = found.groupBy("_part").agg(F.min("_q").alias("_least")).select("_part", F.min("_least").over(later).alias("_beyond"))
    least = F.least(F.min("_q").over(within.rowsBetween(0, Window.unboundedFollowing)), "_beyond")
    known = found.join(F.broadcast(beyond), "_part").select("_p", least.alias(q))
    return tests.join(known, F.col(p) == F.col("_p")).drop("_p")


def rule_tests(patterns: mining.Patterns, false_share: float = 0.05) -> DataFrame:
    """Every rule between frequent itemsets with ``p_value``, ``q_value`` and
    whether it is ``significant``: findings up to that ``q_value`` are false in
    ``false_share`` of cases at most.  Rules that make the consequent rarer count too."""
    counted = mining.rule_counts(patterns.rules(0.0), patterns.itemsets)
    antecedent_freq = F.round(F.col("whole_freq") / F.col("confidence")).cast("bigint")
    tested = counted.select(
        "antecedent", "consequent", "confidence",
        _chances(antecedent_freq, "consequent_freq", F.lit(patterns.n_baskets).cast("bigint"), "whole_freq").alias("p_value"),
    ).checkpoint()
    return step_up(tested).withColumn("significant", F.col("q_value") <= false_share)
