"""Structure in a table of distances: a tree, classes around medoids, and axes.

Distances come as one row for each ordered pair of points ``(a, b, dist2)``,
zeros included, as ``basketry.operators.similarity`` makes them.  Every scan of
the pairs is a Spark job; between scans the driver holds a few values per point.
The number of points is that of a declared universe, which is small because
the table has a row for each pair.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketry.operators.similarity import MAX_GRAM_POINTS

STEP_SCHEMA = "step int, a string, b string, dist2 bigint, classes int, members array<string>"


def _bounded(points: list[str]) -> list[str]:
    if len(points) > MAX_GRAM_POINTS:
        raise ValueError(f"{len(points)} points exceed the bound of a full table of pairs, {MAX_GRAM_POINTS}")
    return points


def spanning_tree(distances: DataFrame, points: list[str]) -> DataFrame:
    """Join all points into the tree of the least total distance.

    Returns one row per link ``(step, a, b, dist2, classes, members)``, nearest
    first: ``members`` are all points that the links up to this one join with
    ``a`` and ``b``, and ``classes`` is the number of separate classes then left.

    Borůvka's rounds: each class takes its shortest link to any other, all at
    once, so at most half the classes remain after a round.  Equal distances are
    ordered by name, which makes the tree unique.
    """
    spark = distances.sparkSession
    pairs = distances.filter(F.col("a") < F.col("b")).select("a", "b", "dist2").checkpoint()
    group = {p: p for p in _bounded(points)}
    kept: set[tuple[int, str, str]] = set()
    while len(set(group.values())) > 1:
        groups = F.broadcast(spark.createDataFrame(list(group.items()), "p string, g string"))
        ends = pairs.join(groups.select(F.col("p").alias("a"), F.col("g").alias("ga")), "a")
        ends = ends.join(groups.select(F.col("p").alias("b"), F.col("g").alias("gb")), "b").filter(F.col("ga") != F.col("gb"))
        sides = ends.select(F.explode(F.array("ga", "gb")).alias("g"), F.struct("dist2", "a", "b").alias("link"))
        shortest = {tuple(r.link) for r in sides.groupBy("g").agg(F.min("link").alias("link")).collect()}
        if not shortest:
            raise ValueError("distances between some points are missing")
        kept |= shortest
        for _, a, b in shortest:
            old, new = group[a], group[b]
            group = {p: new if g == old else g for p, g in group.items()}
    joined = {p: [p] for p in points}
    steps = []
    for step, (dist2, a, b) in enumerate(sorted(kept), 1):
        members = sorted(joined[a] + joined[b])
        joined |= dict.fromkeys(members, members)
        steps.append((step, a, b, dist2, len(points) - step, members))
    return spark.createDataFrame(steps, STEP_SCHEMA)


def cut_tree(steps: DataFrame, points: DataFrame, classes: int) -> DataFrame:
    """``(entity, cid)``: the tree's classes once only ``classes`` are left.

    ``points`` has every point as ``entity``."""
    joined = steps.filter(F.col("classes") >= classes).select("step", F.explode("members").alias("entity"))
    last = joined.groupBy("entity").agg(F.max("step").alias("cid"))
    # Points that no link has joined yet are classes of their own, numbered below all steps.
    alone = F.dense_rank().over(Window.orderBy("entity"))
    return points.select("entity").join(last, "entity", "left").withColumn("cid", F.coalesce("cid", -alone).cast("int"))


def medoid_classes(distances: DataFrame, seeds: list[str]) -> DataFrame:
    """Classes around points of their own: ``(entity, medoid, dist2)``.

    From the seeds on, the swap of one medoid for another point that lowers the
    total distance to the nearest medoid the most is made, until none lowers it.
    One scan finds the totals of all swaps: a point counts its distance to the
    new medoid or to its nearest, or, where that one goes, to its second nearest.
    Ties go to the lowest name removed, then added.  Medoids keep their own
    class; others join the nearest, ties to the lowest name.
    """
    pairs = distances.select("a", "b", "dist2").checkpoint()
    medoids = set(seeds)
    while True:
        held = sorted(medoids)
        to_medoids = pairs.filter(F.col("b").isin(held)).groupBy("a")
        near = to_medoids.agg(F.array_sort(F.collect_list(F.struct("dist2", "b"))).alias("near")).select(
            "a", F.col("near")[0]["b"].alias("nearest"), F.col("near")[0]["dist2"].alias("first"), F.get("near", 1)["dist2"].alias("second")
        )
        others = pairs.filter(~F.col("b").isin(held)).join(F.broadcast(near), "a")
        kept = F.least("dist2", "first")
        # A single medoid has no second nearest: then only the new one counts.
        gone = F.least("dist2", "second") - kept
        sums = others.groupBy("b", "nearest").agg(F.sum(kept).alias("kept"), F.sum(gone).alias("gone"))
        swaps = sums.groupBy("b").agg(F.sum("kept").alias("kept"), F.map_from_entries(F.collect_list(F.struct("nearest", "gone"))).alias("gone"))
        swaps = swaps.select("b", "kept", "gone", F.explode(F.array(*[F.lit(m) for m in held])).alias("out"))
        total = F.col("kept") + F.coalesce(F.col("gone")[F.col("out")], F.lit(0))
        best = swaps.agg(F.min(F.struct(total.alias("total"), "out", "b")).alias("best")).first().best
        if best is None or best.total >= near.agg(F.sum("first")).first()[0]:
            break
        medoids = medoids - {best.out} | {best.b}
    own = F.when(F.col("a") == F.col("b"), -1).otherwise(F.col("dist2"))
    nearest = pairs.filter(F.col("b").isin(held)).groupBy("a").agg(F.min(F.struct(own.alias("own"), "b", "dist2")).alias("m"))
    return nearest.select(F.col("a").alias("entity"), F.col("m.b").alias("medoid"), F.col("m.dist2").alias("dist2"))


def coordinates(distances: DataFrame, points: list[str], axes: int) -> DataFrame:
    """``(entity, axis, coordinate, share)``: the points along the directions in which they vary most.

    Squared distances, less the mean of their row and column, are the products
    of the points' centred vectors, and the eigenvectors of this table are the
    principal components' coordinates.  ``share`` is an axis's part of all
    variance; axes without any are left out.  The point that lies furthest out
    on an axis has a positive coordinate, ties to the lowest name.
    """
    index = {p: i for i, p in enumerate(sorted(_bounded(points)))}
    held = distances.select("a", "b", "dist2").toArrow().to_pandas()
    table = np.zeros((len(index), len(index)))
    table[held["a"].map(index), held["b"].map(index)] = held["dist2"]
    means = table.mean(axis=0, keepdims=True)
    products = -(table - means - means.T + means.mean()) / 2
    values, vectors = np.linalg.eigh(products)
    rows = []
    for axis in range(1, min(axes, len(index)) + 1):
        if values[-axis] <= 1e-12 * max(1.0, np.trace(products)):
            break
        along = vectors[:, -axis] * np.sqrt(values[-axis])
        furthest = np.flatnonzero(np.abs(along) >= np.abs(along).max() * (1 - 1e-9))[0]
        along = along * np.sign(along[furthest])
        rows += [(p, axis, float(along[i]), float(values[-axis] / np.trace(products))) for p, i in index.items()]
    return distances.sparkSession.createDataFrame(rows, "entity string, axis int, coordinate double, share double")
