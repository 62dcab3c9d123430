"""Near-duplicate documents by SimHash fingerprints, found with vantage-point trees.

A level of a tree compares the distance to its vantage point with half the
bits, and a fingerprint so near the boundary that a partner may lie beyond it
also visits the other side.  The leaves are the shards that tasks search for
pairs.  Visits multiply with the levels, so larger tables use several trees, each
over its own range of bits: two fingerprints that differ in few bits differ in at
most their share of them within one of the ranges, which brings the boundary
closer, until no partner lies beyond it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import components, durable, piece_pairs, spanning_links

BITS = 64
LEAF_ROWS = 4096
TASK_ROWS = 16 * LEAF_ROWS  # visitors included
SHINGLE_BLOCK = 1 << 15


def fingerprint(text: bytes, words: int) -> int:
    """Bit by bit, what more than half of the text's shingles have set in their hash."""
    parts = text.lower().split()
    if not parts:
        return 0
    data = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    n = max(1, len(parts) - words + 1)
    starts = np.append(0, ends[: n - 1] + 1).tolist()
    ends = ends[len(parts) - n :].tolist()
    bits = np.zeros(64, np.int64)
    for at in range(0, n, SHINGLE_BLOCK):
        block = [xxhash.xxh64_intdigest(data[a:b], 42) for a, b in zip(starts[at : at + SHINGLE_BLOCK], ends[at : at + SHINGLE_BLOCK])]
        hashes = np.array(block, "<u8").view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(hashes, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``(doc_id, text_hash, bits)``: the SimHash of every whole text over shingles of ``words`` words.

    A-Z count as lower case and words end at ASCII white space.  A text with
    fewer words is one shingle; without words (or null) its fingerprint is 0.
    """

    def take(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in tables:
            texts = t.column("text").cast(pa.binary())
            bits = np.array([fingerprint(x.as_py() or b"", words) for x in texts], np.uint64).view(np.int64)
            ids = t.column("doc_id").cast(pa.int64())
            yield pa.RecordBatch.from_arrays([ids, t.column("text_hash"), pa.array(bits)], ["doc_id", "text_hash", "bits"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(take, "doc_id long, text_hash long, bits long")


def trees_for(levels: int, distance: int) -> int:
    """How many trees, each over an equal range of bits, give fingerprints the fewest rows.

    With one tree more than ``distance`` there are no visits: that number
    bounds the rows of a fingerprint, however large the table.
    """

    def rows(trees: int) -> float:
        width, radius = BITS // trees, distance // trees
        half = (width + 1) // 2
        near = sum(math.comb(width, away) for away in range(max(0, half - radius), half)) / 2**width
        return trees * (1 + ((1 + 2 * near) ** levels - 1) / 2)

    return min(range(1, distance + 2), key=rows)


def leaves(bits: np.ndarray, levels: int, distance: int) -> tuple[np.ndarray, ...]:
    """Where fingerprints live and visit: arrays ``(index, leaf, home)``."""
    trees = trees_for(levels, distance)
    radius = distance // trees
    points = np.random.default_rng(64).integers(0, 1 << 63, (trees, BITS), np.uint64) << np.uint64(1)
    out = []
    for tree in range(trees):
        low, high = BITS * tree // trees, BITS * (tree + 1) // trees
        mask = np.uint64((1 << high) - (1 << low))
        half = (high - low + 1) // 2
        at, leaf, home = np.arange(len(bits)), np.zeros(len(bits), np.int64), np.ones(len(bits), bool)
        for level in range(levels):
            away = np.bitwise_count((bits[at] ^ points[tree, level]) & mask).astype(np.int64)
            inside = away < half
            # Of two home rows on either side, only the inner one needs to visit.
            visits = (inside & (away >= half - radius)) | (~inside & ~home & (away < half + radius))
            leaf = leaf * 2 + inside
            at = np.append(at, at[visits])
            leaf = np.append(leaf, leaf[visits] ^ 1)
            home = np.append(home, np.zeros(visits.sum(), bool))
        out.append((at, leaf * trees + tree, home))
    return tuple(np.concatenate(x) for x in zip(*out))


def _links(table: pa.Table, distance: int) -> pa.Table:
    """Links that connect all fingerprints of a task that lie within the distance."""
    bits = table["bits"].to_numpy().view(np.uint64)
    home, piece = table["home"].to_numpy(), table["piece"].to_numpy()
    low, high = table["low"][0].as_py(), table["high"][0].as_py()
    if low == high:
        order = np.argsort(~home, kind="stable")
        pairs = [(order[: home.sum()], order)]
    else:  # visitors meet the other piece's home rows only
        a, b = np.flatnonzero(piece == low), np.flatnonzero(piece == high)
        pairs = [(a[home[a]], b), (b[home[b]], a[~home[a]])]
    out = []
    for left, right in pairs:
        if not len(left) or not len(right):
            continue
        x, y = bits[left], bits[right]
        own = low == high
        rows = np.append(left, right) if not own else right
        offset = 0 if own else len(left)
        near = lambda i: np.flatnonzero(np.bitwise_count(y ^ x[i]) <= distance)
        out += [(int(bits[rows[i]].view(np.int64)), int(bits[rows[j]].view(np.int64))) for i, j in spanning_links(near, len(left), offset, len(rows))]
    return pa.table({"a": pa.array([a for a, _ in out], pa.int64()), "b": pa.array([b for _, b in out], pa.int64())})


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """``(doc_id, text_hash, bits, component_id, group)`` for every document.

    Documents link when their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest ``doc_id`` that links reach, and ``group``
    the smallest fingerprint, which tells groups apart even if ids repeat.  Equal
    fingerprints, those of texts without words among them, link as well.  Rows
    with a null id take part without giving a component its name; repeated
    rows come out as often as they came in, and an empty table gives none.
    """
    found = durable(fingerprints(docs, words))
    return found.join(_groups(found, distance), F.col("bits") == F.col("_of")).select(*found.columns, "component_id", "group")


def _groups(found: DataFrame, distance: int) -> DataFrame:
    """``(_of, component_id, group)`` for every distinct fingerprint of ``(doc_id, bits)``."""
    classes = durable(found.groupBy("bits").agg(F.min("doc_id").alias("first")))
    levels = max(0, math.ceil(math.log2(max(1, classes.count()) / LEAF_ROWS)))

    def place(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in tables:
            bits = t.column("bits").to_numpy()
            at, leaf, home = leaves(bits.view(np.uint64), levels, distance)
            yield pa.RecordBatch.from_arrays([pa.array(bits[at]), pa.array(leaf), pa.array(home)], ["bits", "leaf", "home"])

    placed = classes.select("bits").mapInArrow(place, "bits long, leaf long, home boolean")
    tasks = piece_pairs(placed, "leaf", F.xxhash64("bits"), TASK_ROWS)
    links = tasks.groupBy("leaf", "low", "high").applyInArrow(lambda t: _links(t, distance), "a long, b long")
    grouped = durable(components(links).join(classes, F.col("node") == F.col("bits")).select("bits", "component", "first"))
    names = grouped.groupBy("component").agg(F.min("first").alias("name"))
    linked = grouped.join(names, "component").select(F.col("bits").alias("_bits"), "name", "component")
    return classes.join(linked, F.col("bits") == F.col("_bits"), "left").select(
        F.col("bits").alias("_of"), F.coalesce("name", "first").alias("component_id"), F.coalesce("component", "bits").alias("group")
    )


def without_near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """One document of each group of near duplicates, one with the smallest id; same columns.

    Where texts of one group share that id, the text with the smallest hash
    stays, and of its repeated rows one.  A group whose ids are all null keeps
    one document too.
    """
    found = near_duplicates(docs, words, distance).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    texts = found.groupBy("group", "text_hash", "doc_id").agg(F.count("*").alias("n"))
    first = durable(texts.groupBy("group").agg(F.min(F.struct("text_hash", "doc_id", "n")).alias("first")).select("first.*"))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text")
    )
    kept = rows.join(first, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_text") == F.col("text_hash")), "left_semi")
    if first.where("n > 1").limit(1).count():
        kept = kept.dropDuplicates(["_id", "_text"])
    return kept.select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns])
