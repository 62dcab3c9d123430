"""Shared steps of the corpus operators: text batches, packed arrays, durable
intermediate tables, distributed running sums and connected components."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketry.session import checkpoint_root, table_path

BATCH_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def durable(df: DataFrame) -> DataFrame:
    """The rows, saved in the session's shared checkpoint folder.

    Cuts the lineage, so a lost executor costs a re-read and not a rerun.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def text_batches(docs: DataFrame, batch_bytes: int = BATCH_BYTES) -> tuple[DataFrame, int]:
    """Rows ``(row, key, batch)``: whole documents dealt into batches of about
    ``batch_bytes`` of text, and the number of batches.

    ``row`` holds every column of ``docs``, so no column name can clash; ``key``
    is the same for repeated rows and no others.  Equal texts share a batch,
    unless they are over a thousandth of all rows: those are spread out.  The
    exchange has a fixed shape, so a plan that reads the result several times
    shuffles the texts once.
    """
    spark = docs.sparkSession
    texts = durable(
        docs.groupBy(F.xxhash64("text").alias("hash")).agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("size"))
    )
    rows, size = texts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("size"), F.lit(0))).first()
    common = [r[0] for r in texts.where((F.col("n") > 1) & (F.col("n") * 1000 > rows)).select("hash").collect()]
    n = max(1, math.ceil(size / batch_bytes))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    hash_ = F.xxhash64("row.text")
    dealt = docs.select(row).withColumn("key", F.xxhash64("row.doc_id", "row.text"))
    batch = F.pmod(F.when(hash_.isin(common), F.col("key")).otherwise(hash_), F.lit(n)).cast("int")
    return dealt.withColumn("batch", batch).repartition(parts, "batch"), n


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=~values[:1]) != 0]


def word_count(text: Column) -> Column:
    """How many runs of anything but ASCII white space a text has (null: none)."""
    space = F.array(*[F.lit(c) for c in " \t\n\x0b\x0c\r"])
    parts = F.size(F.split(text, "[\\x20\\x09-\\x0D]+"))
    edges = [F.array_contains(space, F.substring(text, at, 1)).cast("int") for at in (1, -1)]
    return F.when(F.octet_length(text) > 0, parts - edges[0] - edges[1]).otherwise(0).cast("long")


def pack_planes(values: np.ndarray) -> bytes:
    """Small non-negative whole numbers as the byte planes of uint64."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    """Ascending uint64 values as byte planes of their differences: the high
    planes are nearly all zero, and the shuffle's codec removes them."""
    return pack_planes(np.diff(values, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack_planes(data), dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble uint64 values so that any of their bits can pick a bucket."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def bucket_edges(values: np.ndarray, n_buckets: int, bits: int = 64) -> np.ndarray:
    """Where each of ``n_buckets`` equal ranges of ``bits``-wide hashes begins in sorted values,
    closed by their number."""
    starts = np.array([(b << bits) // n_buckets for b in range(n_buckets)], np.uint64)
    return np.append(np.searchsorted(values, starts), len(values))


def running_sum(df: DataFrame, group: str, order: str, amount: str, out: str, rows_per_bin: int = 1_000) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over a group's rows up to and
    including this one, by ascending ``order`` (a double in [0, 1), ties must
    be broken by the caller through distinct values or are summed in any order).

    No task holds a whole group: rows fall into equal ranges of ``order``, only
    the ranges' totals are summed across a group, and rows are sorted within a
    range.  The number of ranges grows with the rows.
    """
    n = max(1, math.ceil(df.count() / rows_per_bin))
    binned = df.withColumn("_bin", F.floor(F.col(order) * n))
    totals = binned.groupBy(group, "_bin").agg(F.sum(amount).alias("_total"))
    before = Window.partitionBy(group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col(group).alias("_group"), F.col("_bin").alias("_of"),
        F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"),
    )
    within = Window.partitionBy(group, "_bin").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    summed = binned.withColumn("_within", F.sum(amount).over(within))
    joined = summed.join(offsets, summed[group].eqNullSafe(offsets["_group"]) & (F.col("_bin") == F.col("_of")))
    return joined.withColumn(out, F.col("_within") + F.col("_offset")).select(*df.columns, out)


def numbered(df: DataFrame, order: list[Column], out: str = "place") -> DataFrame:
    """The rows with ``out``: 0, 1, ... by ``order``.  Rows that are equal in it follow one another.

    Rows are dealt by ranges and sorted within each; one count per range gives
    the offsets.  Finding the ranges reads the rows once more, so they are
    saved first.  The input's own order parts equal rows, so no range is held
    together by them.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = durable(df.withColumn("_at", F.monotonically_increasing_id())).repartitionByRange(parts, *order, "_at").sortWithinPartitions(*order, "_at")
    local = durable(keyed.withColumn("_part", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = local.groupBy("_part").agg(F.count("*").alias("_rows")).select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    return local.join(F.broadcast(offsets), "_part").withColumn(out, F.col("_before") + F.col("_at")).select(*df.columns, out)


def unit_hash(*cols: Column | str) -> Column:
    """A double in [0, 1) drawn from the columns' values: the same on every run."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11).cast("double") / F.lit(float(1 << 53))


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``, where the
    component is the smallest node that links reach.

    Each round links every node's larger neighbours, then its smaller ones, to
    the smallest node it knows, so the number of links never grows and long
    chains halve.  Ends when a round changes nothing.
    """
    links = durable(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    seen = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        least = least.select(F.col("a").alias("node"), F.least("a", "least").alias("least"))
        large = links.join(least, F.col("b") == F.col("node")).select("a", F.col("least").alias("b")).distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (
            large.join(lower.withColumnRenamed("a", "node"), F.col("a") == F.col("node"))
            .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
            .select("e.*").where("a <> b").distinct()
        )
        links = durable(small)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state


def piece_pairs(rows: DataFrame, group: str, spread: Column, most: int = 2048) -> DataFrame:
    """Split large groups so that all their pairs can still be compared.

    A group of more than ``most`` rows falls into pieces by ``spread`` (a
    long).  Every pair of pieces, and every piece with itself, is a task of its
    own: rows come out once for each task of their piece, with the columns
    ``piece``, ``low`` and ``high``.  Small groups come out unchanged as one task.
    """
    sizes = rows.groupBy(group).agg(F.ceil(F.count("*") / most).cast("int").alias("_pieces"))
    large = sizes.where("_pieces > 1").withColumnRenamed(group, "_group")
    known = rows.join(large, F.col(group) == F.col("_group"), "left").withColumn("_pieces", F.coalesce("_pieces", F.lit(1)))
    placed = known.withColumn("piece", F.pmod(spread, "_pieces").cast("int"))
    dealt = placed.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1)))
    return dealt.select(*rows.columns, "piece", F.least("piece", "_other").alias("low"), F.greatest("piece", "_other").alias("high"))


def spanning_links(near, n_left: int, offset: int, n: int) -> list[tuple[int, int]]:
    """Links that connect whatever a closeness table connects, at most one per row and fewer than rows.

    ``near(i)`` gives the rows of the right side close to row ``i`` of the left
    side; right rows are numbered from ``offset`` on, among ``n`` rows in all.
    """
    group = np.arange(n)
    links = []
    for i in range(n_left):
        close = near(i) + offset
        others = close[group[close] != group[i]]
        while len(others):
            links.append((i, int(others[0])))
            group[group == group[others[0]]] = group[i]
            others = others[group[others] != group[i]]
    return links
