"""Nearest vectors by inner product along Hilbert curves.

Each curve orders all vectors by the Hilbert key of a random, shifted projection
and cuts the order into blocks of equal size.  A query is compared with the
blocks around its own place on every curve, and the results merge into exact
scores.  How many curves and blocks that takes is measured: a bounded sample of
queries is answered exactly, and the cheapest setting that finds the wanted
share of those answers is used for all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketry.llm.common import durable, unit_hash
from basketry.llm.cosine_links import usable

CURVES, DIMENSIONS, BITS = 8, 6, 10
BLOCK_ROWS, MOST_BLOCKS = 4096, 100_000
SAMPLE_QUERIES = 256


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places of grid cells ``(rows, dimensions)`` on the Hilbert curve through a cube of ``2**bits`` cells a side."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    bit = 1 << (bits - 1)
    while bit > 1:  # undo the turns of the larger cubes, from the outside in
        low = bit - 1
        for i in range(n):
            upper = (x[i] & bit) != 0
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flips, bit = np.zeros_like(x[0]), 1 << (bits - 1)
    while bit > 1:
        flips ^= np.where((x[-1] & bit) != 0, bit - 1, 0)
        bit >>= 1
    x ^= flips
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> b) & 1)
    return key


def curve_keys(x: np.ndarray, longest: float, as_query: bool) -> np.ndarray:
    """Keys of vectors on every curve: ``(rows, curves)``.

    One more component gives all stored vectors the length of the longest, and
    queries are stretched to it, so that a larger inner product is a smaller distance.
    """
    squares = (x * x).sum(axis=1)
    rest = np.zeros(len(x)) if as_query else np.sqrt(np.maximum(0, longest**2 - squares))
    points = np.column_stack([x * (longest / np.sqrt(squares))[:, None] if as_query else x, rest]) / longest
    out = []
    for curve in range(CURVES):
        rng = np.random.default_rng(curve)
        axes = np.linalg.qr(rng.normal(size=(points.shape[1], min(DIMENSIONS, points.shape[1]))))[0]
        shift = rng.uniform(0, 1, axes.shape[1])
        spread = 8 / math.sqrt(points.shape[1])  # projections of unit vectors rarely leave four deviations
        cells = ((points @ axes) / spread + 0.5 + shift) / 2 * (1 << BITS)
        out.append(hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1), BITS))
    return np.stack(out, axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _best(queries: np.ndarray, of: np.ndarray, rows: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` rows of largest inner product with each query: (query, first, score), ties to smaller ids."""
    order = np.argsort(first, kind="stable")
    rows, first, out = rows[order], first[order], []
    for at in range(0, len(queries), 256):
        scores = queries[at : at + 256] @ rows.T
        if len(first) > k:
            least = np.partition(scores, len(first) - k, axis=1)[:, len(first) - k]
            i, j = np.nonzero(scores >= least[:, None])
        else:
            i, j = np.nonzero(np.ones_like(scores, bool))
        place = np.lexsort((j, -scores[i, j], i))
        i, j = i[place], j[place]
        top = np.arange(len(i)) - np.searchsorted(i, i) < k
        out.append((of[at + i[top]], first[j[top]], scores[i[top], j[top]]))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (of[:0], first[:0], np.zeros(0))


def _top(rows: DataFrame, k: int) -> DataFrame:
    """Each query's best ``k`` of ``(query, first, score)``, found more than once or not."""
    once = rows.groupBy("query", "first").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "first")
    return once.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= k).drop("_place")


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.95) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row that ``is_query`` marks, the ``k`` other
    rows with the largest inner product, nearest first, ties to the smaller id.

    ``vectors`` has ``vec_id`` and ``embedding``.  Scores are inner products in
    double precision; ``recall`` is the share of true neighbours that the search
    must find on its sample.  Equal vectors are stored once, with as many of
    their ids as a result can hold.  Vectors of several lengths are searched
    length by length, each among its own.  Rows without an id or whose vector is
    null, empty, all zero or holds a null or non-finite component take no part.
    Queries with fewer than ``k`` candidates get them all, and an empty table
    gives an empty result.
    """
    live = vectors.select("vec_id", F.col("embedding").alias("vector"), is_query.alias("asks")).where(usable("vector") & F.col("vec_id").isNotNull())
    found = live.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    for size in sorted(r.size for r in live.select(F.size("vector").alias("size")).distinct().collect()):
        found = found.union(_nearest(live.where(F.size("vector") == size), k, recall))
    return found


def _nearest(live: DataFrame, k: int, recall: float) -> DataFrame:
    """The search among usable vectors ``(vec_id, vector, asks)`` of one length."""
    kind = live.schema["vector"].dataType.simpleString()
    few = Window.partitionBy("vector").orderBy("vec_id")
    some = live.withColumn("_n", F.row_number().over(few)).where(F.col("_n") <= k + 1)
    stored = some.groupBy("vector").agg(F.min("vec_id").alias("first"), F.sort_array(F.collect_list("vec_id")).alias("ids"))
    asked = live.where("asks").groupBy("vector").agg(F.lit(True).alias("asks"))
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    classes = durable(stored.join(asked, "vector", "left").withColumn("square", square))
    n, longest = classes.agg(F.count("*"), F.sqrt(F.max("square"))).first()
    blocks = max(1, min(MOST_BLOCKS, math.ceil(n / BLOCK_ROWS)))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vector"))
            yield pa.RecordBatch.from_pydict({
                "first": batch.column("first"), "vector": batch.column("vector"), "asks": batch.column("asks").is_valid(),
                "keys": pa.array(list(curve_keys(x, longest, False))), "from_keys": pa.array(list(curve_keys(x, longest, True))),
            })

    keyed = durable(classes.select("first", "vector", "asks").mapInArrow(
        keys, f"first long, vector {kind}, asks boolean, keys array<bigint>, from_keys array<bigint>"
    ))
    cuts = [i / blocks for i in range(1, blocks)]
    if cuts:
        edges = keyed.agg(*[F.percentile_approx(F.col("keys")[c], cuts, 10 * blocks).alias(str(c)) for c in range(CURVES)]).first()
        edges = [np.array(e) for e in edges]
    else:
        edges = [np.zeros(0, np.int64)] * CURVES
    curves, reach = _setting(keyed, edges, k, recall, blocks)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asks = np.flatnonzero(batch.column("asks"))
            at, to = (np.array(batch.column(c).to_pylist(), np.int64).reshape(-1, CURVES) for c in ("keys", "from_keys"))
            for c in range(curves):
                own = np.searchsorted(edges[c], at[:, c], side="right")
                yield _placed(batch, np.arange(len(own)), c, own, False)
                middle = np.searchsorted(edges[c], to[asks, c], side="right")
                for step in range(-reach, reach + 1):
                    inside = (middle + step >= 0) & (middle + step < blocks)
                    yield _placed(batch, asks[inside], c, (middle + step)[inside], True)

    def compare(table: pa.Table) -> pa.Table:
        x, first, asks = _matrix(table["vector"].combine_chunks()), table["first"].to_numpy(), table["asks"].to_numpy()
        query, found, score = _best(x[asks], first[asks], x[~asks], first[~asks], k + 1)
        return pa.table({"query": query, "first": found, "score": score})

    placed = keyed.mapInArrow(place, f"curve int, block int, first long, vector {kind}, asks boolean")
    found = _top(placed.groupBy("curve", "block").applyInArrow(compare, "query long, first long, score double"), k + 1)
    ids = classes.select(F.col("first").alias("_first"), "ids")
    near = found.join(ids, F.col("first") == F.col("_first")).select("query", "score", F.explode("ids").alias("id"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    near = near.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= k + 1).select("query", "score", "id")
    asking = live.where("asks").select("vec_id", F.col("vector").alias("_vector")).join(classes, F.col("_vector") == F.col("vector"))
    pairs = asking.select(F.col("vec_id").alias("query_id"), "first").join(near, F.col("first") == F.col("query")).where("id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return pairs.select("query_id", rank.alias("rank"), F.col("id").alias("vec_id"), "score").where(F.col("rank") <= k)


def _placed(batch: pa.RecordBatch, rows: np.ndarray, curve: int, block: np.ndarray, asks: bool) -> pa.RecordBatch:
    part = batch.take(pa.array(rows))
    return pa.RecordBatch.from_pydict({
        "curve": pa.array(np.full(len(rows), curve, np.int32)), "block": pa.array(block.astype(np.int32)),
        "first": part.column("first"), "vector": part.column("vector"), "asks": pa.array(np.full(len(rows), asks)),
    })


def _setting(keyed: DataFrame, edges: list[np.ndarray], k: int, recall: float, blocks: int) -> tuple[int, int]:
    """The cheapest number of curves and of blocks to each side that finds enough of a sample's true neighbours."""
    if blocks == 1:
        return 1, 0
    sample = keyed.where("asks").orderBy(unit_hash("first"), "first").limit(SAMPLE_QUERIES).select("first", "vector", "from_keys").toPandas()
    if not len(sample):
        return 1, 0
    queries, of = np.array(sample["vector"].tolist(), np.float64), sample["first"].to_numpy()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                query, found, score = _best(queries, of, _matrix(batch.column("vector")), batch.column("first").to_numpy(), k)
                yield pa.RecordBatch.from_pydict({"query": query, "first": found, "score": score})

    truth = _top(keyed.select("first", "vector").mapInArrow(scan, "query long, first long, score double"), k)
    places = keyed.select(F.col("first").alias("_first"), "keys")
    truth = truth.join(places, F.col("first") == F.col("_first")).select("query", "keys").toPandas()  # k rows a sampled query
    start = dict(zip(of.tolist(), sample["from_keys"]))
    a, b = np.array([start[q] for q in truth["query"]]), np.array(truth["keys"].tolist())
    away = np.stack([np.abs(np.searchsorted(e, a[:, c], "right") - np.searchsorted(e, b[:, c], "right")) for c, e in enumerate(edges)], axis=1)
    options = [(c * min(blocks, 2 * r + 1), c, r) for c in range(1, CURVES + 1) for r in sorted(set(away[:, :c].min(axis=1).tolist())) if (away[:, :c].min(axis=1) <= r).mean() >= recall]
    return min(options)[1:]
