"""Frequent-pattern jobs over the distribution lines.

Baskets are plants; items are the distinct region codes on a line, exact text.
Mining runs once per job through ``basketry.operators.mining.mine`` and its
checkpointed itemsets feed rules, interest, lift and the top-k reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import counting, mining
from basketry.plans.baskets import baskets, lines
from basketry.sources.lines import parse_baskets

MIN_SUPPORT = 0.1
MIN_CONFIDENCE = 0.3


def patterns(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT) -> mining.Patterns:
    return mining.mine(baskets(spark, data_dir), min_support)


def frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Every itemset of region codes meeting the support threshold."""
    return patterns(spark, data_dir, min_support).itemsets


def closed_itemsets(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """The frequent itemsets from which the frequency of every other one follows."""
    return counting.closed(frequent_itemsets(spark, data_dir, min_support))


def most_frequent_itemsets(spark: SparkSession, data_dir: str, n: int = 100, min_size: int = 3) -> DataFrame:
    """The ``n`` most frequent combinations of ``min_size`` regions or more, without a support threshold."""
    return counting.most_frequent(baskets(spark, data_dir), n, min_size)


def itemset_report(
    spark: SparkSession, data_dir: str, n: int = 15, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Top ``n`` itemsets by size, then frequency."""
    return mining.top_itemsets(frequent_itemsets(spark, data_dir, min_support), n)


def association_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """All rules with a single-item consequent above the confidence threshold."""
    return patterns(spark, data_dir, min_support).rules(min_confidence)


def rule_report(
    spark: SparkSession,
    data_dir: str,
    n: int = 15,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Top ``n`` rules by antecedent size, then confidence."""
    return mining.top_rules(association_rules(spark, data_dir, min_support, min_confidence), n)


def rule_interest(
    spark: SparkSession,
    data_dir: str,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Every rule scored by ``abs(confidence - base rate of the consequent)``."""
    return patterns(spark, data_dir, min_support).scored_rules(min_confidence)


def interest_report(
    spark: SparkSession,
    data_dir: str,
    n: int = 15,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Top ``n`` rules by antecedent size, then interest."""
    return mining.top_interest(rule_interest(spark, data_dir, min_support, min_confidence), n)


def rules_with_lift(
    spark: SparkSession,
    data_dir: str,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Every rule with its support and lift."""
    return patterns(spark, data_dir, min_support).rules_with_lift(min_confidence)


def region_rule_lift_report(
    spark: SparkSession,
    data_dir: str,
    n: int = 15,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Top ``n`` rules by lift: the regions that share most plants beyond chance."""
    mined = patterns(spark, data_dir, min_support)
    return mining.top_lift(mined.rules(min_confidence), mined.itemsets, mined.n_baskets, n)


def rule_predictions(
    spark: SparkSession,
    data_dir: str,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Per basket, the regions that mined rules predict but the line lacks."""
    b = baskets(spark, data_dir)
    mined = mining.mine(b, min_support)
    predicted = mining.predict_from_rules(b, mined.rules(min_confidence), ["source_file", "id", "plant"])
    return predicted.select("source_file", "id", "plant", "prediction")


def sampled_itemsets(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.25,
    min_support: float = MIN_SUPPORT,
    seed: int = 7,
) -> DataFrame:
    """Itemsets mined on a Bernoulli sample of baskets, with estimated supports.

    ``freq`` is the count in the sample and ``support`` the estimate
    ``freq / sampled baskets``; ``est_freq`` scales it to all baskets.
    Sampling is the point of this job: lines are drawn by a hash of their file
    and number while they are read, so every run draws the same ones and all
    later cost falls with the fraction.
    """
    raw = lines(spark, data_dir)
    draw = F.pmod(F.xxhash64("source_file", "line_no", F.lit(int(seed))), F.lit(1_000_000))
    sample = parse_baskets(raw.filter(draw < F.lit(round(float(fraction) * 1_000_000))))
    mined = mining.mine(sample, min_support)
    n_sample = max(mined.n_baskets, 1)
    return mined.itemsets.select(
        "items",
        "freq",
        (F.col("freq").cast("double") / F.lit(float(n_sample))).alias("support"),
        (F.col("freq").cast("double") / F.lit(float(fraction))).alias("est_freq"),
    )
