"""A Merkle manifest of a dataset, with a proof for every row.

Rows are the leaves of one hash tree per group, and the groups' roots are the
leaves of one more tree.  A proof is what lies beside a row's way to the root.
Proofs are found by pointer jumping: every inner node starts with the segment
beside the step to its parent; joining the nodes to themselves appends the
segments of the node each has reached, which doubles the way behind it, until
all have reached the root.  Rows then take the way of the node above them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import durable, numbered

MOST_BROADCAST = 20_000
PATH = "array<struct<left:binary,right:binary>>"
KEY = "struct<tree:long,level:int,at:long>"


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def leaf_digest(*fields: Column | str) -> Column:
    """SHA-256 of a row: each field as its length in UTF-8 bytes, ``:`` and value, or ``-`` if null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def _hex(data: Column) -> Column:
    return F.lower(F.hex(data))


def proof_digest(path: Column) -> Column:
    """One digest of all siblings in a proof, from the leaf up and left to right."""
    return digest(F.array_join(F.transform(path, lambda s: _hex(F.concat(s["left"], s["right"]))), ""))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(path, leaf, lambda held, s: digest(F.concat(_hex(s["left"]), held, _hex(s["right"]))))


def _beside(digests: Column, at: Column) -> Column:
    """The siblings to either side of the child that is number ``at`` (from 0)."""
    joined = lambda part: F.unhex(F.array_join(part, ""))
    at = at.cast("int")
    return F.struct(joined(F.slice(digests, 1, at)).alias("left"), joined(F.slice(digests, at + 2, F.size(digests))).alias("right"))


def _limited(df: DataFrame) -> DataFrame:
    """Marked for broadcast if it is small; hot keys meet only small tables here."""
    return F.broadcast(df) if df.count() <= MOST_BROADCAST else df


def _runs(nodes: DataFrame, fanout: int) -> DataFrame:
    """``(tree, at, n, children, digest)`` for each run of ``fanout`` nodes ``(tree, at, n, key, digest)``.

    ``n`` is the number of nodes in the tree.  A tree of one node has its digest unchanged.
    """
    child = F.struct("at", "key", "digest")
    runs = nodes.groupBy("tree", F.expr(f"at div {fanout}").alias("at")).agg(F.first("n").alias("n"), F.sort_array(F.collect_list(child)).alias("children"))
    hashed = F.when(F.col("n") > 1, digest(F.array_join("children.digest", ""))).otherwise(F.col("children")[0]["digest"])
    return durable(runs.select("tree", "at", F.ceil(F.col("n") / fanout).alias("n"), "children", hashed.alias("digest")))


def _climb(nodes: DataFrame, level: int, fanout: int) -> tuple[list[DataFrame], DataFrame, int]:
    """Build the trees over ``nodes`` level by level.

    Returns the steps ``(key, up, path)`` from each node to its parent, the
    highest node of each tree, and the level above the highest tree.
    """
    steps, tops = [], []
    while True:
        tops.append(nodes.where("n = 1"))
        rest = nodes.where("n > 1")
        if rest.isEmpty():
            return steps, reduce(DataFrame.union, tops), level + 1
        level += 1
        runs = _runs(rest, fanout).withColumn("key", F.struct("tree", F.lit(level).alias("level"), "at").cast(KEY))
        children = runs.select(F.posexplode("children").alias("place", "child"), "children", F.col("key").alias("up"))
        steps.append(children.select("child.key", "up", F.array(_beside(F.col("children.digest"), F.col("place"))).cast(PATH).alias("path")))
        nodes = runs.select("tree", "at", "n", "key", "digest")


def merkle_proofs(rows: DataFrame, group: str = "source", order: str = "doc_id", leaf: str = "leaf", fanout: int = 16) -> DataFrame:
    """Prove that each row belongs to the dataset.

    ``rows`` has the digest of each row in ``leaf``, made by ``leaf_digest``.
    Within a group, leaves ascend by ``order``; every ``fanout`` consecutive
    nodes are hashed into one until one is left, the group's subroot.  Subroots,
    by group, are hashed likewise into the root.

    Returns ``row`` (the input's columns as they were), ``leaf``, ``subroot``,
    ``root`` and ``path``: per level the siblings left and right of the way up,
    as joined digests, for ``proof_digest`` and ``folded``.

    Null groups and null orders come first.  Rows that are equal in group and
    order follow each other by digest, so repeated rows don't change the root.
    An empty table gives an empty result.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")
    leaves = rows.select(row, F.col(f"`{group}`").alias("group"), F.col(f"`{order}`").alias("order"), F.col(f"`{leaf}`").alias("digest"))
    leaves = numbered(leaves, [F.asc_nulls_first("group"), F.asc_nulls_first("order"), F.col("digest")]).drop("order")
    groups = leaves.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    groups = durable(numbered(groups, [F.col("first")], "tree").withColumnRenamed("group", "_group"))
    n_groups = groups.count()
    placed = leaves.join(_limited(groups), F.col("group").eqNullSafe(F.col("_group")))
    placed = placed.select("row", "digest", "tree", "n", (F.col("place") - F.col("first")).alias("at"))

    # The lowest runs stand for their leaves, so that only one node in ``fanout`` jumps.
    runs = _runs(placed.withColumn("key", F.lit(None).cast(KEY)), fanout)
    lowest = runs.withColumn("key", F.struct("tree", F.lit(1).alias("level"), "at").cast(KEY))
    steps, tops, level = _climb(lowest.select("tree", "at", "n", "key", "digest"), 1, fanout)
    tops = durable(tops)
    subroots = tops.select(F.lit(-1).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(n_groups).cast("long").alias("n"), "key", "digest")
    upper, top, level = _climb(subroots, level, fanout)
    end = top.select("key", F.lit(None).cast(KEY).alias("up"), F.array().cast(PATH).alias("path"))
    root = top.select("digest").first()
    ways = _jump(reduce(DataFrame.union, [*steps, *upper, end]), level)

    named = lowest.select("tree", F.col("at").alias("run"), "children.digest", F.col("key").alias("_key"))
    named = named.join(_limited(tops.select(F.col("tree").alias("_tree"), F.col("digest").alias("subroot"))), F.col("tree") == F.col("_tree"))
    above = named.join(ways, F.col("_key") == F.col("key")).select(F.col("tree").alias("_tree"), "run", F.col("digest").alias("digests"), "subroot", "path")
    found = placed.join(above, (F.col("tree") == F.col("_tree")) & (F.expr(f"at div {fanout}") == F.col("run")))
    first = F.when(F.col("n") > 1, F.array(_beside(F.col("digests"), F.col("at") % fanout))).otherwise(F.array()).cast(PATH)
    return found.select("row", F.col("digest").alias("leaf"), "subroot", F.lit(root and root[0]).alias("root"), F.concat(first, "path").alias("path"))


def _jump(ways: DataFrame, levels: int) -> DataFrame:
    """Complete the ways ``(key, up, path)``: ``up`` is where a way has come to, null at the root.

    Many ways meet in few nodes only once these lie far up, where there are few in all.
    """
    behind = 1
    while behind < levels:
        ways = durable(ways)
        # What lies this far above any other node is the only part that the others need.
        reached = ways.where(F.col("key.level") > behind).select(F.col("key").alias("_key"), F.col("up").alias("_up"), F.col("path").alias("_path"))
        going = ways.where("up is not null").join(_limited(reached), F.col("up") == F.col("_key"))
        ways = ways.where("up is null").union(going.select("key", F.col("_up").alias("up"), F.concat("path", "_path").alias("path")))
        behind *= 2
    return ways
