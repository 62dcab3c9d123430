"""Pairwise statistics between points of a presence table.

For a small set of points (declared regions, nations) every pairwise quantity
follows from the Gram matrix ``G = X^T X`` of the 0/1 matrix ``X`` (features by
points): ``G[a, b]`` is the number of features both points have, and the
diagonal holds each point's size.  Squared distance, Jaccard similarity and
shared counts are arithmetic on ``G``.

``G`` is computed the way a distributed matrix product is: features are
grouped so each row of ``X`` is complete, every task multiplies its own rows
into one partial ``E x E`` block with numpy, and Spark sums the blocks.  Only
blocks are shuffled, never pairs of points per feature, and no task holds more
than its input split plus one block.  A larger set of points is counted in
tiles: a task holds the block of one pair of tiles at a time.  Where only some
pairs are asked for, a join-based plan computes just their overlaps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Largest point set whose E x E block a task accumulates (about 128 MB of longs).
MAX_GRAM_POINTS = 4096

GRAM_SCHEMA = "a int, b int, shared bigint"


def _partial_gram(n_points: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros((n_points, n_points), dtype=np.int64)
        chunk = max(1, 4_000_000 // n_points)
        for batch in batches:
            for start in range(0, len(batch), chunk):
                part = batch["idx"].iloc[start:start + chunk]
                lens = part.map(len).to_numpy()
                if lens.sum() == 0:
                    continue
                rows = np.repeat(np.arange(len(part)), lens)
                cols = np.concatenate(part.to_numpy()).astype(np.int64)
                x = np.zeros((len(part), n_points), dtype=np.float64)
                x[rows, cols] = 1.0
                acc += np.rint(x.T @ x).astype(np.int64)
        a, b = np.nonzero(acc)
        yield pd.DataFrame({"a": a.astype(np.int32), "b": b.astype(np.int32), "shared": acc[a, b]})

    return run


def _one_hot(lists: pd.Series, width: int) -> np.ndarray:
    """One 0/1 row for each list of column numbers."""
    x = np.zeros((len(lists), width))
    lens = lists.map(len).to_numpy()
    if lens.sum():
        x[np.repeat(np.arange(len(lists)), lens), np.concatenate(lists.to_numpy()).astype(np.int64)] = 1.0
    return x


def _tile_blocks(tile: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, acc = None, np.zeros((tile, tile), dtype=np.int64)

        def block() -> pd.DataFrame:
            a, b = np.nonzero(acc)
            return pd.DataFrame({"a": a + held[0] * tile, "b": b + held[1] * tile, "shared": acc[a, b]})

        for batch in batches:
            for key, rows in batch.groupby(["low", "high"], sort=True):
                if held is not None and key != held:
                    yield block()
                    acc[:] = 0
                held = key
                for start in range(0, len(rows), 1024):
                    part = rows.iloc[start:start + 1024]
                    acc += np.rint(_one_hot(part["left"], tile).T @ _one_hot(part["right"], tile)).astype(np.int64)
        if held is not None:
            yield block()

    return run


def shared_counts(pairs: DataFrame, tile: int = MAX_GRAM_POINTS // 2, point_col: str = "region", feature_col: str = "plant") -> DataFrame:
    """``(point_a, point_b, shared)`` for each pair ``a <= b`` of any number of
    points; pairs sharing nothing are left out.

    ``pairs`` holds distinct ``(point, feature)`` rows.  Points are numbered by
    name and fall into tiles of ``tile``.  A feature goes once to every pair of
    tiles it has points in; rows arrive sorted by that pair, so a task keeps one
    block.  Points are a small table beside their pairs, so one task numbers them.
    """
    a, b = f"{point_col}_a", f"{point_col}_b"
    number = (F.row_number().over(Window.orderBy(point_col)) - 1).alias("_at")
    index = pairs.select(point_col).filter(F.col(point_col).isNotNull()).distinct().select(point_col, number).checkpoint()
    n_points = index.count()
    tile = max(1, min(tile, n_points))  # a block is no wider than the points need
    tiles = -(-n_points // tile)
    placed = pairs.join(index, point_col).groupBy(feature_col, F.floor(F.col("_at") / tile).alias("tile"))
    whole = placed.agg(F.collect_list(F.col("_at") % tile).alias("members")).groupBy(feature_col)
    whole = whole.agg(F.array_sort(F.collect_list(F.struct("tile", "members"))).alias("held"))
    met = whole.select(feature_col, "held", F.posexplode("held").alias("_i", "x"))
    met = met.select(feature_col, "x", F.explode(F.slice("held", F.col("_i") + 1, F.size("held"))).alias("y"))
    met = met.select(
        F.col("x.tile").alias("low"), F.col("y.tile").alias("high"), F.col("x.members").alias("left"),
        F.col("y.members").alias("right"), F.xxhash64(feature_col).alias("_spread"),
    )
    if tiles > 1:
        tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        share = F.pmod("_spread", F.lit(-(-2 * tasks // (tiles * (tiles + 1)))))
        met = met.repartition(tasks, "low", "high", share).sortWithinPartitions("low", "high")
    blocks = met.drop("_spread").mapInPandas(_tile_blocks(tile), "a long, b long, shared bigint").filter("a <= b")
    summed = blocks.groupBy("a", "b").agg(F.sum("shared").alias("shared"))
    named = summed.join(index.select(F.col("_at").alias("a"), F.col(point_col).alias(a)), "a")
    return named.join(index.select(F.col("_at").alias("b"), F.col(point_col).alias(b)), "b").select(a, b, "shared")


def _changed_blocks(names: list[str]):
    n = len(names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc, known, chunk = np.zeros((n, n), dtype=np.int64), pa.array(names, pa.string()), max(1, 4_000_000 // max(1, n))
        for batch in batches:
            for sign, column in ((-1, "before"), (1, "items")):
                for start in range(0, batch.num_rows, chunk):
                    lists = batch.column(column)[start:start + chunk]
                    at = pc.index_in(lists.flatten(), known).to_numpy()
                    if len(at):
                        x = np.zeros((len(lists), n))
                        x[np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy()), at] = 1.0
                        acc += sign * np.rint(x.T @ x).astype(np.int64)
        a, b = np.nonzero(np.triu(acc))
        yield pa.RecordBatch.from_arrays([known.take(pa.array(a)), known.take(pa.array(b)), pa.array(acc[a, b])], ["region_a", "region_b", "shared"])

    return run


def changed_counts(changes: DataFrame, most: int = MAX_GRAM_POINTS // 2) -> DataFrame:
    """``(region_a, region_b, shared)``: by how much changed baskets change the
    shared counts of regions ``a <= b``; a pair may have several rows.

    ``changes`` has each plant's regions ``before`` and now (``items``).  Up to
    ``most`` regions, each task counts its own baskets as they are and only
    blocks are shuffled; more regions are counted in tiles.
    """
    regions = changes.select(F.explode(F.array_union("before", "items")).alias("region")).distinct()
    names = sorted(r.region for r in regions.limit(most + 1).collect())
    if len(names) <= most:
        return changes.select("before", "items").mapInArrow(_changed_blocks(names), "region_a string, region_b string, shared bigint")
    side = lambda items: shared_counts(changes.select("plant", F.explode(items).alias("region")))
    return side("items").unionByName(side("before").withColumn("shared", -F.col("shared")))


def gram(pairs: DataFrame, points: list[str], point_col: str = "region", feature_col: str = "plant") -> DataFrame:
    """``(point_a, point_b, shared)`` for every ordered pair of the given points,
    zeros and the diagonal included.

    ``pairs`` holds distinct ``(point, feature)`` rows; rows of other points
    are ignored.
    """
    spark = pairs.sparkSession
    if len(points) > MAX_GRAM_POINTS:
        asked = spark.createDataFrame([(p,) for p in points], f"{point_col} string")
        return whole_gram(shared_counts(pairs.join(asked, point_col, "left_semi"), point_col=point_col, feature_col=feature_col), points, point_col)
    n = len(points)
    index = spark.createDataFrame(
        [(p, i) for i, p in enumerate(points)], f"{point_col} string, idx int"
    )
    rows = (
        pairs.join(F.broadcast(index), point_col)
        .groupBy(feature_col)
        .agg(F.collect_list("idx").alias("idx"))
        .select("idx")
    )
    blocks = rows.mapInPandas(_partial_gram(n), GRAM_SCHEMA)
    summed = blocks.groupBy("a", "b").agg(F.sum("shared").alias("shared"))
    grid = spark.range(n * n).select(
        (F.col("id") / n).cast("int").alias("a"), (F.col("id") % n).cast("int").alias("b")
    )
    names = F.array(*[F.lit(p) for p in points])
    return grid.join(summed, ["a", "b"], "left").select(
        F.get(names, F.col("a")).alias(f"{point_col}_a"),
        F.get(names, F.col("b")).alias(f"{point_col}_b"),
        F.coalesce("shared", F.lit(0)).cast("bigint").alias("shared"),
    )


def whole_gram(shared: DataFrame, points: list[str], point_col: str = "region") -> DataFrame:
    """The result of ``gram`` from stored counts ``(a, b, shared)`` of unordered pairs, each point with itself included."""
    a, b = f"{point_col}_a", f"{point_col}_b"
    names = shared.sparkSession.createDataFrame([(p,) for p in points], f"{a} string")
    both = shared.unionByName(shared.filter(F.col(a) != F.col(b)).select(F.col(b).alias(a), F.col(a).alias(b), "shared"))
    grid = names.crossJoin(names.withColumnRenamed(a, b))  # as many cells as the result has
    return grid.join(both, [a, b], "left").select(a, b, F.coalesce("shared", F.lit(0)).cast("bigint").alias("shared"))


def with_sizes(g: DataFrame, point_col: str = "region") -> DataFrame:
    """Attach each side's size (the diagonal of the Gram matrix)."""
    a, b = f"{point_col}_a", f"{point_col}_b"
    diag = g.filter(F.col(a) == F.col(b)).select(F.col(a).alias("_p"), F.col("shared").alias("_size"))
    return (
        g.join(F.broadcast(diag.withColumnRenamed("_p", a).withColumnRenamed("_size", "size_a")), a)
        .join(F.broadcast(diag.withColumnRenamed("_p", b).withColumnRenamed("_size", "size_b")), b)
    )


def pair_counts(g: DataFrame, point_col: str = "region") -> DataFrame:
    """Unordered pairs ``a < b``: shared, only_a and only_b counts."""
    a, b = f"{point_col}_a", f"{point_col}_b"
    return with_sizes(g, point_col).filter(F.col(a) < F.col(b)).select(
        a,
        b,
        "shared",
        (F.col("size_a") - F.col("shared")).alias("only_a"),
        (F.col("size_b") - F.col("shared")).alias("only_b"),
    )


def squared_distances(g: DataFrame, point_col: str = "region") -> DataFrame:
    """Ordered pairs with ``dist2 = |a| + |b| - 2 |a & b|`` (Hamming distance)."""
    a, b = f"{point_col}_a", f"{point_col}_b"
    return with_sizes(g, point_col).select(
        a, b, (F.col("size_a") + F.col("size_b") - 2 * F.col("shared")).cast("bigint").alias("dist2")
    )


def jaccard(g: DataFrame, point_col: str = "region") -> DataFrame:
    """Unordered pairs with ``shared / union``; null when both are empty."""
    a, b = f"{point_col}_a", f"{point_col}_b"
    union = F.col("size_a") + F.col("size_b") - F.col("shared")
    return with_sizes(g, point_col).filter(F.col(a) < F.col(b)).select(
        a,
        b,
        F.when(union > 0, F.col("shared").cast("double") / union.cast("double")).alias("jaccard"),
    )


def overlaps_by_join(pairs: DataFrame, wanted: DataFrame, point_col: str = "region", feature_col: str = "plant") -> DataFrame:
    """``(a, b, shared)`` for the requested point pairs only, by joins.

    Used when the point set is too large for a Gram block: each requested
    pair meets the features of its first point, and a semi-join keeps those
    the second point also has.
    """
    left = wanted.select(F.col("a"), F.col("b")).distinct()
    first = left.join(pairs.select(F.col(point_col).alias("a"), F.col(feature_col).alias("_f")), "a")
    second = pairs.select(F.col(point_col).alias("b"), F.col(feature_col).alias("_f"))
    shared = first.join(second, ["b", "_f"], "left_semi").groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("shared")
    )
    return left.join(shared, ["a", "b"], "left").select(
        "a", "b", F.coalesce("shared", F.lit(0)).cast("bigint").alias("shared")
    )


def probe_distances(pairs: DataFrame, probes: DataFrame, point_col: str = "region") -> DataFrame:
    """Squared distance between two arbitrary points per probe row.

    ``probes`` has ``(pair_id, a, b)``.  A point with no features is the zero
    vector; a null side gives a null distance.  The overlap comes from a Gram
    block over the probed points when they are few, otherwise from joins.
    """
    sizes = pairs.groupBy(point_col).agg(F.count(F.lit(1)).alias("_size"))
    asked = probes.filter(F.col("a").isNotNull() & F.col("b").isNotNull())
    wanted = asked.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
    names = wanted.select(F.col("a").alias("p")).union(wanted.select(F.col("b").alias("p"))).distinct()
    n_points = names.count()
    if n_points <= MAX_GRAM_POINTS:
        points = [r.p for r in names.collect()]
        g = gram(pairs, points, point_col).select(
            F.col(f"{point_col}_a").alias("a"), F.col(f"{point_col}_b").alias("b"), "shared"
        )
        shared = g.join(wanted, ["a", "b"], "left_semi")
    else:
        shared = overlaps_by_join(pairs, wanted, point_col)
    size_a = sizes.select(F.col(point_col).alias("_ka"), F.col("_size").alias("_sa"))
    size_b = sizes.select(F.col(point_col).alias("_kb"), F.col("_size").alias("_sb"))
    lo, hi = F.least("a", "b"), F.greatest("a", "b")
    out = (
        probes.withColumn("_lo", lo)
        .withColumn("_hi", hi)
        .join(shared.select(F.col("a").alias("_lo"), F.col("b").alias("_hi"), "shared"), ["_lo", "_hi"], "left")
        .join(size_a, F.col("a") == F.col("_ka"), "left")
        .join(size_b, F.col("b") == F.col("_kb"), "left")
    )
    dist = (
        F.coalesce("_sa", F.lit(0))
        + F.coalesce("_sb", F.lit(0))
        - 2 * F.coalesce("shared", F.lit(0))
    )
    return out.select(
        "pair_id",
        "a",
        "b",
        F.when(F.col("a").isNull() | F.col("b").isNull(), F.lit(None)).otherwise(dist).cast("bigint").alias("dist2"),
    )
