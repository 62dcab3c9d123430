"""Jobs over the shared order tables: brand baskets, nation part vectors and
customer brand profiles.

* Brand baskets: an order is a basket and the brands of its parts are its
  items, so mining answers "which brand combinations change the chance of
  another brand?".
* Nation part vectors: a nation is a point whose 0/1 coordinates are the parts
  its suppliers ship; nations are few, so distances come from a Gram block.
* Customer brand profiles: a customer is a point whose coordinates are the
  brands it bought; customers are many and brands few, so each customer holds
  its brand indices and the small per-cluster totals travel with each pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import chance
from basketry.operators import kmeans as km
from basketry.operators import mining
from basketry.operators import similarity as sim
from basketry.sources.tables import read_table

BRAND_SUPPORT = 0.0035
BRAND_CONFIDENCE = 0.15
BRAND_TOP = 15
CUSTOMER_K = 3
CUSTOMER_SEED = 123


def order_brand_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``(l_orderkey, p_brand)`` pairs, nulls dropped."""
    lineitem = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_partkey")
    part = read_table(spark, data_dir, "part").select("p_partkey", "p_brand")
    return (
        lineitem.join(part, lineitem["l_partkey"] == part["p_partkey"])
        .select("l_orderkey", "p_brand")
        .filter(F.col("l_orderkey").isNotNull() & F.col("p_brand").isNotNull())
        .distinct()
    )


def order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One basket per order: ``(l_orderkey, items)``, the order's distinct brands."""
    return order_brand_pairs(spark, data_dir).groupBy("l_orderkey").agg(
        F.collect_list("p_brand").alias("items")
    )


def brand_patterns(spark: SparkSession, data_dir: str, min_support: float = BRAND_SUPPORT) -> mining.Patterns:
    return mining.mine(order_baskets(spark, data_dir), min_support)


def order_brand_itemsets(spark: SparkSession, data_dir: str, min_support: float = BRAND_SUPPORT) -> DataFrame:
    """Frequent brand combinations per order."""
    return brand_patterns(spark, data_dir, min_support).itemsets


def order_brand_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float = BRAND_SUPPORT,
    min_confidence: float = BRAND_CONFIDENCE,
) -> DataFrame:
    """Brand association rules with a single-brand consequent."""
    return brand_patterns(spark, data_dir, min_support).rules(min_confidence)


def order_brand_rule_tests(
    spark: SparkSession, data_dir: str, min_support: float = BRAND_SUPPORT, false_share: float = 0.05
) -> DataFrame:
    """Which brand rules are more than chance, given how many are tested at once."""
    return chance.rule_tests(brand_patterns(spark, data_dir, min_support), false_share)


def order_brand_interest(
    spark: SparkSession,
    data_dir: str,
    n: int = BRAND_TOP,
    min_support: float = BRAND_SUPPORT,
    min_confidence: float = BRAND_CONFIDENCE,
) -> DataFrame:
    """Top ``n`` brand rules by antecedent size, then interest."""
    scored = brand_patterns(spark, data_dir, min_support).scored_rules(min_confidence)
    return mining.top_interest(scored, n)


def nation_part_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared distance between the 0/1 part vectors of every pair of nations."""
    lineitem = read_table(spark, data_dir, "lineitem").select("l_partkey", "l_suppkey")
    supplier = read_table(spark, data_dir, "supplier").select("s_suppkey", "s_nationkey")
    nation = read_table(spark, data_dir, "nation").select("n_nationkey", "n_name")
    names = [
        r.n_name
        for r in nation.filter(F.col("n_name").isNotNull()).select("n_name").distinct().orderBy("n_name").collect()
    ]
    pairs = (
        lineitem.join(supplier, lineitem["l_suppkey"] == supplier["s_suppkey"])
        .join(F.broadcast(nation), supplier["s_nationkey"] == nation["n_nationkey"])
        .select(F.col("n_name").alias("nation"), F.col("l_partkey").alias("part"))
        .filter(F.col("nation").isNotNull() & F.col("part").isNotNull())
        .distinct()
    )
    g = sim.gram(pairs, names, point_col="nation", feature_col="part")
    return sim.squared_distances(g, "nation").filter(F.col("nation_a") < F.col("nation_b"))


# ---------------------------------------------------------------------------
# Customer brand profiles


def customer_brand_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``(entity = o_custkey, feature = p_brand)`` pairs, nulls dropped."""
    lineitem = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_partkey")
    orders = read_table(spark, data_dir, "orders").select("o_orderkey", "o_custkey")
    part = read_table(spark, data_dir, "part").select("p_partkey", "p_brand")
    return (
        lineitem.join(orders, lineitem["l_orderkey"] == orders["o_orderkey"])
        .join(part, lineitem["l_partkey"] == part["p_partkey"])
        .select(F.col("o_custkey").alias("entity"), F.col("p_brand").alias("feature"))
        .filter(F.col("entity").isNotNull() & F.col("feature").isNotNull())
        .distinct()
    )


def customer_space(spark: SparkSession, data_dir: str, k: int = CUSTOMER_K):
    """Customers as points; brands are few, so centroids travel with the plan
    unless ``k x brands`` exceeds the bound, in which case totals are joined."""
    incidence = customer_brand_incidence(spark, data_dir).checkpoint()
    space = km.point_space(incidence, incidence.select("entity").distinct(), k)
    return space, space.entities()


def _customer_seeds(points: DataFrame, k: int, seed: int) -> DataFrame:
    return km.hash_seeds(points, "entity", k, seed).select(F.lit(0).alias("run"), "cid", "entity")


def customer_brand_seeds(
    spark: SparkSession, data_dir: str, k: int = CUSTOMER_K, seed: int = CUSTOMER_SEED
) -> DataFrame:
    """The ``k`` customers first by ``md5('<seed>:<o_custkey>')``."""
    points = customer_brand_incidence(spark, data_dir).select("entity").distinct()
    return km.hash_seeds(points, "entity", k, seed).select(
        "cid", F.col("entity").alias("o_custkey")
    )


def customer_brand_first_pass(
    spark: SparkSession, data_dir: str, k: int = CUSTOMER_K, seed: int = CUSTOMER_SEED
) -> DataFrame:
    """Every customer's nearest seed customer by brand profile."""
    space, points = customer_space(spark, data_dir, k)
    first = km.first_pass(space, _customer_seeds(points, k, seed))
    return first.select(F.col("entity").alias("o_custkey"), "cid")


def customer_brand_kmeans_result(
    spark: SparkSession,
    data_dir: str,
    k: int = CUSTOMER_K,
    seed: int = CUSTOMER_SEED,
    max_iter: int = 100,
    state_dir: str | None = None,
) -> km.KMeansResult:
    space, points = customer_space(spark, data_dir, k)
    return km.fit(space, _customer_seeds(points, k, seed), max_iter=max_iter, state_dir=state_dir)


def customer_brand_kmeans5(
    spark: SparkSession, data_dir: str, k: int = CUSTOMER_K, seed: int = CUSTOMER_SEED
) -> DataFrame:
    """Customers clustered by brand profile, stopped after at most five passes."""
    result = customer_brand_kmeans_result(spark, data_dir, k, seed, max_iter=5)
    return result.assignment.select(F.col("entity").alias("o_custkey"), "cid")


def customer_brand_kmeans(
    spark: SparkSession, data_dir: str, k: int = CUSTOMER_K, seed: int = CUSTOMER_SEED, max_iter: int = 100
) -> DataFrame:
    """Customers clustered by brand profile to convergence, with the pass count."""
    result = customer_brand_kmeans_result(spark, data_dir, k, seed, max_iter=max_iter)
    return result.assignment.join(F.broadcast(result.status.select("run", "passes")), "run").select(
        F.col("entity").alias("o_custkey"), "cid", "passes"
    )
