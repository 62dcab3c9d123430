"""Links between vectors of one label with a high cosine, by cross-polytope hashing.

A table of hashes rotates all vectors by random signs and fast Hadamard
transforms and names each one's nearest signed axes.  Vectors live in the bucket
of their nearest axes and visit those of the runners-up; every pair that meets
is verified with its exact cosine.  As many tables are used as the wanted recall
asks for at the threshold, measured on random pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import components, durable, piece_pairs, spanning_links

VISITS = 3
BUCKET_ROWS = 512


def usable(vector: str) -> Column:
    """True for vectors with a direction: finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def directions(column: pa.Array, size: int) -> np.ndarray:
    """Equally long vectors, scaled to length one in double precision."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def nearest_axes(x: np.ndarray, table: int, parts: int, most: int = VISITS + 1) -> np.ndarray:
    """For each of ``parts`` rotations, a vector's nearest signed axes: ``(rows, parts, most)``."""
    width = 1 << max(0, (x.shape[1] - 1).bit_length())
    out = []
    for part in range(parts):
        rng = np.random.default_rng([table, part])
        y = np.zeros((len(x), width))
        y[:, : x.shape[1]] = x
        for _ in range(3):
            y = y * rng.choice((-1.0, 1.0), width)
            half = 1
            while half < width:
                pairs = y.reshape(len(x), -1, 2, half)
                y = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), width)
                half *= 2
            y /= math.sqrt(width)
        axes = np.argsort(-np.abs(y), axis=1, kind="stable")[:, : min(most, width)]
        out.append(2 * axes + (np.take_along_axis(y, axes, axis=1) < 0))
    return np.stack(out, axis=1)


def buckets(axes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The home bucket of each row and those it visits: one axis replaced by a runner-up."""
    base = 2 << max(0, (size - 1).bit_length())
    scale = base ** np.arange(axes.shape[1], dtype=np.int64)
    home = axes[:, :, 0] @ scale
    moves = (axes[:, :, 1:] - axes[:, :, :1]) * scale[None, :, None]
    return home, home[:, None] + moves.reshape(len(axes), -1)


def tables_for(size: int, parts: int, cosine: float, recall: float) -> int:
    """How many tables bring pairs at exactly this cosine together with the wanted probability."""
    rng = np.random.default_rng(size)
    x = rng.normal(size=(2000, size))
    x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
    side = rng.normal(size=x.shape)
    side -= (side * x).sum(axis=1, keepdims=True) * x
    length = np.sqrt((side * side).sum(axis=1, keepdims=True))
    y = cosine * x + math.sqrt(1 - cosine**2) * np.divide(side, length, out=np.zeros_like(side), where=length > 1e-9)
    (a, va), (b, vb) = (buckets(nearest_axes(v, 0, parts), size) for v in (x, y))
    met = (a == b) | (va == b[:, None]).any(axis=1) | (vb == a[:, None]).any(axis=1)
    missed = 1 - met.mean()
    return 2 if missed <= 0.01 else max(2, math.ceil(math.log(1 - recall) / math.log(missed)))


def _compare(table: pa.Table, cosine: float) -> pa.Table:
    """Links found in one task: how many vectors each class gains, and links that connect them.

    A pair may meet in several buckets; it counts in the first, by table and bucket.
    """
    size = table["bucket"][0].as_py()["size"]
    now, code = (table["bucket"][0].as_py()[n] for n in ("hash", "code"))
    x = directions(table["vector"].combine_chunks(), size)
    first, weight = table["first"].to_numpy(), table["n"].to_numpy()
    home, piece = table["home"].to_numpy(), table["piece"].to_numpy()
    low, high = table["low"][0].as_py(), table["high"][0].as_py()
    lives = np.array(table["lives"].to_pylist(), np.int64)
    visits = np.array(table["visits"].to_pylist(), np.int64).reshape(*lives.shape, -1)
    gained, links = np.zeros(len(x), np.int64), []
    if low == high:
        order = np.argsort(~home, kind="stable")
        sides = [(order[: home.sum()], order)]
    else:
        a, b = np.flatnonzero(piece == low), np.flatnonzero(piece == high)
        sides = [(a[home[a]], b), (b[home[b]], a[~home[a]])]
    for left, right in sides:
        close: list[np.ndarray] = []
        for at in range(0, len(left), 256):
            block = left[at : at + 256]
            i, j = np.nonzero(x[block] @ x[right].T >= cosine)
            if low == high:  # each pair of home rows once, and no row with itself
                once = j > i + at
                i, j = i[once], j[once]
            p, q = block[i], right[j]
            same, until = lives[p, : now + 1] == lives[q, : now + 1], slice(0, now + 1)
            at_q = same | (visits[p, until] == lives[q, until, None]).any(axis=2)
            at_p = same | (visits[q, until] == lives[p, until, None]).any(axis=2)
            earlier = (at_p | at_q)[:, :now].any(axis=1)
            earlier |= (at_p[:, now] & (lives[p][:, now] < code)) | (at_q[:, now] & (lives[q][:, now] < code))
            np.add.at(gained, p[~earlier], weight[q[~earlier]])
            np.add.at(gained, q[~earlier], weight[p[~earlier]])
            close += np.split(j, np.searchsorted(i, np.arange(1, len(block))))
        rows = right if low == high else np.append(left, right)
        offset = 0 if low == high else len(left)
        links += [(int(first[rows[i]]), int(first[rows[j]])) for i, j in spanning_links(close.__getitem__, len(left), offset, len(rows))]
    some = np.flatnonzero(gained)
    a = [*first[some].tolist(), *[a for a, _ in links]]
    b = [*[None] * len(some), *[b for _, b in links]]
    return pa.table({
        "a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()),
        "links": pa.array([*gained[some].tolist(), *[0] * len(links)], pa.int64()),
    })


def vector_links(vectors: DataFrame, cosine: float = 0.93, recall: float = 0.9999) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors``
    (``vec_id``, ``embedding``, ``label``).

    Vectors link if their labels are equal and their cosine, in double
    precision, is at least ``cosine``.  ``n_links`` counts the other vectors
    linked directly, ``component_id`` is the smallest id that links reach, and
    ``kept`` marks the vectors that bear it.  Equal vectors are hashed once.

    Rows without a label, an id or a direction (null, empty, all zero, or with a
    null or non-finite component) link with nothing.  Vectors of different
    length never link.  Repeated rows count as vectors of their own.
    """
    rows = vectors.select("vec_id", F.col("embedding").alias("vector"), "label")
    rows = rows.withColumn("usable", usable("vector") & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    live = rows.where("usable").select("vec_id", "vector", "label")
    classes = durable(live.groupBy("label", "vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("n")))
    shapes = classes.groupBy("label", F.size("vector").alias("size")).count()
    plan = {}
    for r in shapes.groupBy("size").agg(F.max("count").alias("most")).collect():  # one row for each vector length
        base = 2 << max(0, (r["size"] - 1).bit_length())
        parts = max(1, math.ceil(math.log(r["most"] / BUCKET_ROWS) / math.log(base)))
        plan[r["size"]] = parts, tables_for(r["size"], parts, cosine, recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                parts, tables = plan[size]
                x = directions(part.column("vector"), size)
                found = [buckets(nearest_axes(x, t, parts), size) for t in range(tables)]
                lives = np.stack([h for h, _ in found], axis=1)
                visits = np.stack([v for _, v in found], axis=1)
                for t in range(tables):
                    for i, code in enumerate([lives[:, t], *visits[:, t].T]):
                        yield pa.RecordBatch.from_pydict({
                            "bucket": pa.StructArray.from_arrays(
                                [part.column("label").cast(pa.string()), pa.array(np.full(len(x), size, np.int32)), pa.array(np.full(len(x), t, np.int32)), pa.array(code)],
                                ["label", "size", "hash", "code"],
                            ),
                            "first": part.column("first"), "n": part.column("n"), "vector": part.column("vector"),
                            "home": pa.array(np.full(len(x), i == 0)),
                            "lives": pa.array(list(lives)), "visits": pa.array(list(visits.reshape(len(x), -1))),
                        })

    kind = classes.schema["vector"].dataType.simpleString()
    placed = classes.mapInArrow(
        place, f"bucket struct<label:string,size:int,hash:int,code:bigint>, first long, n long, vector {kind}, home boolean, lives array<bigint>, visits array<bigint>"
    )
    tasks = piece_pairs(placed, "bucket", F.xxhash64("first"))
    found = durable(tasks.groupBy("bucket", "low", "high").applyInArrow(lambda t: _compare(t, cosine), "a long, b long, links long"))
    named = components(found.where("b is not null").select("a", "b"))
    counts = found.where("b is null").groupBy(F.col("a").alias("_counted")).agg(F.sum("links").alias("links"))
    known = (
        classes.join(counts, F.col("first") == F.col("_counted"), "left").join(named, F.col("first") == F.col("node"), "left")
        .select(
            F.col("label").alias("_label"), F.col("vector").alias("_vector"),
            (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"),
        )
    )
    linked = live.join(known, (F.col("label") == F.col("_label")) & (F.col("vector") == F.col("_vector")))
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.select("vec_id", "n_links", "component_id").union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
