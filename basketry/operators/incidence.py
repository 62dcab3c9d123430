"""Baskets transposed into presence data: incidence rows, universes, vectors.

Mining sees a basket (a plant) as a set of items (regions).  Clustering sees the
transpose: each region is a point whose 0/1 coordinates are the plants.  The
long form ``(region, plant)`` holds only the ones; zeros are implicit and are
produced only by the operators whose output is defined to contain them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketry.operators import bits
from basketry.operators.indexing import dense_index

# A declared universe is a dimension table; joins broadcast it only after its
# size has been checked against this bound.
MAX_UNIVERSE = 100_000


def basket_incidence(baskets: DataFrame, items_col: str = "items") -> DataFrame:
    """One row per basket and distinct item: ``(source_file, id, plant, item)``."""
    return baskets.select(
        "source_file", "id", "plant", F.explode(F.array_distinct(F.col(items_col))).alias("item")
    )


def item_universe(baskets: DataFrame, items_col: str = "items") -> DataFrame:
    """Distinct observed items with the number of baskets holding each."""
    return (
        baskets.select(F.explode(F.array_distinct(F.col(items_col))).alias("item"))
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("baskets"))
    )


def checked_universe(universe: DataFrame, code_col: str = "code") -> DataFrame:
    """The declared codes, broadcast after checking that they are few."""
    n = universe.count()
    if n > MAX_UNIVERSE:
        raise ValueError(f"declared universe has {n} codes, above {MAX_UNIVERSE}")
    return F.broadcast(universe)


def restrict_universe(pairs: DataFrame, universe: DataFrame, code_col: str = "code") -> DataFrame:
    """Presence pairs whose region is a declared code (exact text)."""
    codes = checked_universe(universe.select(F.col(code_col).alias("region")))
    return pairs.join(codes, "region", "left_semi")


def undeclared_items(item_counts: DataFrame, universe: DataFrame, code_col: str = "code") -> DataFrame:
    """Observed items that are not declared codes, with their counts."""
    codes = checked_universe(universe.select(F.col(code_col).alias("item")))
    return item_counts.join(codes, "item", "left_anti")


def empty_declared(item_counts: DataFrame, universe: DataFrame, code_col: str = "code") -> DataFrame:
    """Declared codes that no basket lists: they cluster as all-zero vectors."""
    observed = item_counts.select(F.col("item").alias(code_col))
    return universe.join(observed, code_col, "left_anti")


def duplicate_names(baskets: DataFrame) -> DataFrame:
    """Plant names heading two or more baskets, with their file count and
    whether their distinct item sets disagree."""
    return (
        baskets.select(
            "plant", "source_file", F.array_sort(F.array_distinct("items")).alias("item_set")
        )
        .groupBy("plant")
        .agg(
            F.count(F.lit(1)).alias("baskets"),
            F.countDistinct("source_file").alias("files"),
            (F.min("item_set") != F.max("item_set")).alias("conflicting"),
        )
        .filter(F.col("baskets") >= 2)
    )


def size_histogram(baskets: DataFrame, items_col: str = "items") -> DataFrame:
    """Number of baskets by count of distinct items."""
    return (
        baskets.select(F.size(F.array_distinct(F.col(items_col))).cast("int").alias("size"))
        .groupBy("size")
        .agg(F.count(F.lit(1)).alias("baskets"))
    )


def _held(pairs: DataFrame, features: DataFrame) -> DataFrame:
    """``(plant, _held)``: every plant with its regions, none for a plant without any."""
    held = pairs.groupBy("plant").agg(F.collect_set("region").alias("_held"))
    return features.join(held, "plant", "left").select(
        "plant", F.coalesce("_held", F.array().cast("array<string>")).alias("_held")
    )


def presence_matrix(pairs: DataFrame, regions: list[str], features: DataFrame) -> DataFrame:
    """Every ``(region, plant, present)`` cell for the given regions, zeros included.

    Rows are grouped by plant (at most one entry per region each), and each
    plant row is expanded over the region list in place, so no join with the
    region table is needed and every plant is handled in one task.
    """
    code_array = F.array(*[F.lit(r) for r in regions])
    return _held(pairs, features).select(
        "plant", F.explode(code_array).alias("region"), "_held"
    ).select(
        "region",
        "plant",
        F.array_contains("_held", F.col("region")).cast("int").alias("present"),
    )


def _region_rows(
    pairs: DataFrame, regions: list[str], features: DataFrame, named: bool, build: Callable[[pa.Array | None, np.ndarray], pa.Array], column: str
) -> DataFrame:
    """One row per region, built from the presence (0 or 1) of all plants in
    code-point order and, if ``named``, their names.

    A row is as wide as the number of plants.  So plants travel in sorted
    blocks, as bits and compressed names, and a task holds one region at a time.
    """
    codes = pa.array(regions, pa.string())
    size = bits.step(len(regions))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                some = batch.slice(start, size)
                held = bits.pack(some.column("_held"), codes)
                names = pa.BufferOutputStream()
                if named:
                    with pa.ipc.new_stream(names, pa.schema([("plant", pa.string())]), options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                        out.write_batch(pa.RecordBatch.from_arrays([some.column("plant")], ["plant"]))
                same = lambda value, kind: pa.repeat(pa.scalar(value, kind), len(codes))
                yield pa.RecordBatch.from_arrays(
                    [
                        codes, same(some.column("plant")[0].as_py(), pa.string()), same(some.num_rows, pa.int32()),
                        pa.array([row.tobytes() for row in held], pa.binary()), same(names.getvalue().to_pybytes(), pa.binary()),
                    ],
                    ["region", "first", "n", "held", "names"],
                )

    def join(blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by("first")
        present = [np.unpackbits(np.frombuffer(b.as_buffer(), np.uint8), count=n) for b, n in zip(blocks["held"], blocks["n"].to_pylist())]
        plants = pa.concat_arrays([c for b in blocks["names"] for c in pa.ipc.open_stream(b.as_buffer()).read_all()["plant"].chunks]) if named else None
        return pa.table({"region": blocks["region"].slice(0, 1), column: build(plants, np.concatenate(present).astype(np.int32))})

    parts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    plants = _held(pairs, features).repartitionByRange(parts, "plant").sortWithinPartitions("plant")
    blocks = plants.mapInArrow(cut, "region string, first string, n int, held binary, names binary")
    kind = "map<string,int>" if named else "array<int>"
    return blocks.repartition(parts, "region").groupBy("region").applyInArrow(join, f"region string, {column} {kind}")


def presence_maps(pairs: DataFrame, regions: list[str], features: DataFrame) -> DataFrame:
    """One ``plant -> 0/1`` map per region over all plants, in code-point order."""
    entries = lambda plants, present: pa.MapArray.from_arrays(pa.array([0, len(present)], pa.int32()), plants, pa.array(present))
    return _region_rows(pairs, regions, features, True, entries, "presence")


def sparse_vectors(pairs: DataFrame, regions: DataFrame, features: DataFrame) -> DataFrame:
    """``(region, indices, d)``: ascending coordinates of each region's plants,
    coordinates being the plants sorted by code point and numbered from 0."""
    index, d = dense_index(features, "plant", "idx")
    held = (
        pairs.join(index, "plant")
        .groupBy("region")
        .agg(F.array_sort(F.collect_list(F.col("idx").cast("int"))).alias("indices"))
    )
    return regions.join(held, "region", "left").select(
        "region",
        F.coalesce("indices", F.array().cast("array<int>")).alias("indices"),
        F.lit(d).cast("bigint").alias("d"),
    )


def dense_vectors(pairs: DataFrame, regions: list[str], features: DataFrame) -> DataFrame:
    """``(region, vector)``: one 0/1 entry per plant in code-point order."""
    vector = lambda _, present: pa.ListArray.from_arrays(pa.array([0, len(present)], pa.int32()), pa.array(present))
    return _region_rows(pairs, regions, features, False, vector, "vector")


def seed_vectors(pairs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Initial centroids: each seed's plant set, ``n = 1``."""
    held = pairs.join(F.broadcast(seeds.select(F.col("code").alias("region"))), "region").groupBy(
        "region"
    ).agg(F.array_sort(F.collect_list("plant")).alias("plants"))
    return seeds.join(held, seeds["code"] == held["region"], "left").select(
        seeds["cid"].cast("int").alias("cid"),
        seeds["code"],
        F.lit(1).cast("bigint").alias("n"),
        F.coalesce("plants", F.array().cast("array<string>")).alias("plants"),
    )


def rank_within(df: DataFrame, partition: str, order: list, n: int) -> DataFrame:
    """Top ``n`` rows per group with ``rank`` 1..n."""
    w = Window.partitionBy(partition).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)


def leading_rows(df: DataFrame, partition: str, order: dict[str, bool], n: int) -> DataFrame:
    """The rows that may be among the first ``n`` of their group: each task's own first ``n``.

    ``order`` maps columns without nulls to whether they ascend.  A task keeps
    only ``n`` rows per group while it reads, so it sorts no more than a batch."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = None
        for batch in batches:
            rows = batch if first is None else pd.concat([first, batch])
            first = rows.sort_values(list(order), ascending=list(order.values())).groupby(partition, sort=False).head(n)
        if first is not None:
            yield first

    return df.mapInPandas(cut, df.schema)
