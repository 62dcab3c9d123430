"""Counting given itemsets, and what exact counts make possible.

A basket table is read once however many itemsets are asked for (see
``basketry.operators.bits``).  On this rest

* itemset counts that stay current while baskets change (``update_counts``),
* the most frequent itemsets without a support threshold (``most_frequent``),
* closed itemsets (``closed``), which need no counting at all.

Itemsets are ascending arrays, as in ``basketry.operators.mining``.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators import bits, mining

# Itemsets that one scan counts.
MOST_SHARED = 500_000


def baskets_less(baskets: DataFrame, gone: DataFrame | None = None) -> DataFrame:
    """``(items, times)``: baskets count once, those in ``gone`` minus once."""
    one = lambda df, times: df.select(F.array_distinct(F.array_compact("items")).alias("items"), F.lit(times).alias("times"))
    return one(baskets, 1) if gone is None else one(baskets, 1).unionByName(one(gone, -1))


def count_small(baskets: DataFrame) -> DataFrame:
    """``(items, freq)`` of the empty itemset, held by every basket, and of all single items."""
    sets = F.concat(F.array(F.array().cast("array<string>")), F.transform("items", lambda i: F.array(i)))
    return baskets.select(F.explode(sets).alias("items"), "times").groupBy("items").agg(F.sum("times").alias("freq"))


def count_itemsets(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """``(items, freq)`` for each of the given itemsets of one item or more, zeros included."""
    asked = itemsets.select("items").checkpoint()
    rounds = max(1, math.ceil(asked.count() / MOST_SHARED * 1.1))
    sums = []
    for part in range(rounds):
        sets = asked.filter(F.pmod(F.xxhash64("items"), F.lit(rounds)) == part).toArrow()["items"].combine_chunks()
        counted = baskets.select("items", "times").mapInArrow(_counter(sets), "items array<string>, freq bigint")
        sums.append(counted.groupBy("items").agg(F.sum("freq").alias("freq")))
    found = sums[0]
    for more in sums[1:]:
        found = found.unionByName(more)
    return asked.join(found, "items", "left").select("items", F.coalesce("freq", F.lit(0)).alias("freq"))


def _counter(sets: pa.ListArray):
    names = pc.unique(sets.flatten())
    codes, sizes = pc.index_in(sets.flatten(), names).to_numpy(), pc.list_value_length(sets).to_numpy()
    starts = np.cumsum(sizes) - sizes
    by_size = {int(k): np.flatnonzero(sizes == k) for k in np.unique(sizes)}
    members = {k: codes[starts[at][:, None] + np.arange(k)] for k, at in by_size.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, size = np.zeros(len(sets), np.int64), bits.step(len(names))
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for sign in (1, -1):
                items = table.filter(pc.equal(table["times"], sign))["items"].combine_chunks()
                for at in range(0, len(items) if len(names) else 0, size):
                    held = bits.pack(items[at : at + size], names)
                    for k, where in by_size.items():
                        total[where] += sign * bits.count(held, members[k])
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([sets.take(pa.array(some)), pa.array(total[some])], ["items", "freq"])

    return run


def candidates(frequent: DataFrame) -> DataFrame:
    """``(items, bound)``: itemsets of two or more items that lack just one of
    being frequent by themselves, as all their parts are.  None can be more
    frequent than ``bound``, the rarest part.

    Two itemsets that differ in the last item only make one candidate."""
    size = F.size("items")
    ends = frequent.filter(size > 0).select("items", F.slice("items", 1, size - 1).alias("start"), F.element_at("items", -1).alias("last"))
    more = ends.select("start", F.col("last").alias("next"))
    joined = ends.join(more, "start").filter(F.col("last") < F.col("next")).select(F.concat("items", F.array("next")).alias("items"))
    parts = joined.select("items", F.explode("items").alias("item")).select("items", F.array_remove("items", F.col("item")).alias("part"))
    known = frequent.select(F.col("items").alias("part"), "freq")
    found = parts.join(known, "part").groupBy("items").agg(F.count(F.lit(1)).alias("parts"), F.min("freq").alias("bound"))
    return found.filter(F.col("parts") == size).select("items", "bound")


def least_frequency(n_baskets: int, min_support: float) -> int:
    return max(1, math.ceil(min_support * n_baskets))


def _n_baskets(counts: DataFrame) -> int:
    row = counts.filter(F.size("items") == 0).first()
    return row.freq if row else 0


def frequent(counts: DataFrame, min_support: float) -> DataFrame:
    """The frequent itemsets among counts that ``update_counts`` keeps."""
    return counts.filter((F.size("items") > 0) & (F.col("freq") >= least_frequency(_n_baskets(counts), min_support)))


def update_counts(counts: DataFrame, changes: DataFrame, baskets: DataFrame, min_support: float) -> DataFrame:
    """Bring the stored counts up to date after some baskets changed.

    ``counts`` ``(items, freq)`` holds the frequent itemsets and their border:
    the itemsets that are not frequent although all their parts are, besides all
    single items and the number of baskets (as the empty itemset).  ``changes``
    has each changed basket ``before`` and after (``items``), empty where there
    is none, and ``baskets`` are all baskets after the change.

    The changed baskets alone correct the stored counts.  All baskets are read
    only for itemsets beyond the border, when something on it becomes frequent.
    The result holds the same frequent itemsets as mining everything again.
    """
    held = lambda items: changes.select(F.col(items).alias("items")).filter(F.size("items") > 0)
    change = baskets_less(held("items"), held("before")).checkpoint()
    more = count_small(change)
    if not counts.isEmpty():
        more = more.unionByName(count_itemsets(change, counts.filter(F.size("items") > 1)))
    known = counts.unionByName(more).groupBy("items").agg(F.sum("freq").alias("freq")).filter("freq > 0").checkpoint()
    everything = baskets_less(baskets)
    while True:
        often = frequent(known, min_support)
        reach = candidates(often).checkpoint()
        new = reach.join(known, "items", "left_anti").checkpoint()
        if new.isEmpty():
            break
        known = known.unionByName(count_itemsets(everything, new)).checkpoint()
    border = known.join(reach, "items", "left_semi").unionByName(known.filter(F.size("items") <= 1))
    return often.filter(F.size("items") > 1).unionByName(border).dropDuplicates(["items"])


def closed(itemsets: DataFrame) -> DataFrame:
    """The frequent itemsets that no further item leaves as frequent.

    Every other frequent itemset has the highest frequency among the closed ones
    that contain it.  An itemset that isn't closed has a superset of one more
    item and the same frequency, so it is enough to look one size up."""
    larger = itemsets.filter(F.size("items") > 1).select("freq", "items", F.explode("items").alias("item"))
    parts = larger.select(F.array_remove("items", F.col("item")).alias("items"), "freq")
    return itemsets.join(parts, ["items", "freq"], "left_anti")


def most_frequent(baskets: DataFrame, n: int, min_size: int) -> DataFrame:
    """The ``n`` most frequent itemsets of ``min_size`` items or more, with ``rank``.

    No support threshold is asked for: it rises to the ``n``-th best frequency
    found so far.  Sizes are worked through upwards, and within a size the
    itemsets that may be the most frequent are counted first, so that few others
    are counted at all.  Ties go to larger itemsets, then by items.
    """
    everything = baskets_less(baskets).checkpoint()
    known = count_small(everything).filter(F.size("items") == 1).checkpoint()
    best, least, size = known.filter(F.size("items") >= min_size), 1, 1

    def rise() -> int:
        top = best.orderBy(F.desc("freq")).limit(n).agg(F.count(F.lit(1)).alias("n"), F.min("freq").alias("least")).first()
        return max(least, top.least) if top.n == n else least

    if min_size > 1:
        # Any n itemsets of the least size give a first threshold: take those of the commonest items.
        common = next(k for k in itertools.count(min_size) if math.comb(k, min_size) >= 2 * n)
        items = sorted(r["items"][0] for r in known.orderBy(F.desc("freq"), "items").limit(common).collect())
        trial = [(list(c),) for c in itertools.combinations(items, min_size)]
        best = count_itemsets(everything, baskets.sparkSession.createDataFrame(trial, "items array<string>")).filter("freq > 0").checkpoint()
        least, best = rise(), best.limit(0)
    while True:
        size += 1
        reach = candidates(known.filter(F.col("freq") >= least)).filter(F.size("items") == size).checkpoint()
        if reach.isEmpty():
            break
        first = reach.orderBy(F.desc("bound"), "items").limit(10 * n).checkpoint()
        counted = count_itemsets(everything, first).checkpoint()
        if size >= min_size:
            best = best.unionByName(counted.filter("freq > 0"))
            least = rise()
        rest = reach.filter(F.col("bound") >= least).join(first, "items", "left_anti")
        known = counted.unionByName(count_itemsets(everything, rest)).filter(F.col("freq") >= least).checkpoint()
        if size >= min_size:
            best = best.join(counted, "items", "left_anti").unionByName(known).filter(F.col("freq") >= least).checkpoint()
            least = rise()
    return mining.top_ranked(best.select("items", "freq"), n, [F.desc("freq"), F.desc(F.size("items")), F.asc("items")])


def _held_at(spans: pa.ListArray, times: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each time, which of the flattened spans hold then."""
    at, until = (spans.flatten().field(c).to_numpy() for c in ("at", "until"))
    for time in range(times):
        yield time, np.flatnonzero((at <= time) & (until > time))


def _rows(spans: pa.ListArray) -> np.ndarray:
    """The basket of each flattened span."""
    return np.repeat(np.arange(len(spans)), pc.list_value_length(spans).to_numpy())


def frequent_over_time(baskets: DataFrame, times: int, min_support: float) -> DataFrame:
    """The frequent itemsets at each of ``times`` points in time: ``(at, items, freq, baskets, freq_before)``.

    ``baskets`` has ``spans`` of ``(item, at, until)``: a basket holds the item from
    time ``at`` until before ``until``, and exists while it holds any.  Each basket
    is read once and becomes bits, one for each item and time, so that an itemset
    is counted at all times together.  ``freq_before`` is its frequency one time
    earlier, frequent or not.
    """
    spark = baskets.sparkSession
    baskets = baskets.select("spans").persist()

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(times, np.int64)
        for batch in batches:
            spans = batch.column("spans")
            row = _rows(spans)
            for time, some in _held_at(spans, times):
                total[time] += len(np.unique(row[some]))
        yield pa.RecordBatch.from_arrays([pa.array(range(times), pa.int32()), pa.array(total)], ["at", "n"])

    n = np.zeros(times, np.int64)
    for row in baskets.mapInArrow(tally, "at int, n bigint").groupBy("at").agg(F.sum("n").alias("n")).collect():
        n[row["at"]] = row["n"]
    least = np.array([least_frequency(int(x), min_support) for x in n])
    came = baskets.select(F.explode("spans.item").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    # An item that came fewer times than this was never frequent.
    names = pa.array(sorted(r["item"] for r in came.filter(F.col("n") >= int(least.min())).collect()), pa.string())
    size = bits.step(len(names) * times)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), size):
                spans = batch.column("spans")[start : start + size]
                row, item = _rows(spans), pc.index_in(spans.flatten().field("item"), names).fill_null(-1).to_numpy()
                held = np.zeros((len(names) + 1, times, -(-len(spans) // 64) * 64), bool)  # the last row takes all other items
                for time, some in _held_at(spans, times):
                    held[item[some], time, row[some]] = True
                yield pa.RecordBatch.from_arrays([pa.array([np.packbits(held[:-1], axis=2).tobytes()], pa.binary())], ["held"])

    held = baskets.mapInArrow(pack, "held binary").persist()
    columns = [f"n{time}" for time in range(times)]

    def count(sets: np.ndarray) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(sets), times), np.int64)
            for batch in batches:
                for block in batch.column("held"):
                    words = np.frombuffer(block.as_buffer(), np.uint64).reshape(len(names), -1)
                    for some in bits.parts(len(sets), words):
                        found = np.bitwise_count(bits.holders(words, sets[some])).reshape(len(some), times, -1)
                        total[some] += found.sum(axis=2, dtype=np.int64)
            which = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(which, pa.int32()), *map(pa.array, total[which].T.copy())], ["which", *columns])

        found = held.mapInArrow(run, ", ".join(["which int", *[f"{c} bigint" for c in columns]]))
        summed = found.groupBy("which").agg(*[F.sum(c).alias(c) for c in columns]).toArrow()
        counts = np.zeros((times, len(sets)), np.int64)
        for time, c in enumerate(columns):
            counts[time, summed["which"].to_numpy()] = summed[c].to_numpy()
        return counts

    rows, sets = [], [(i,) for i in range(len(names))]
    while sets:
        layer = []
        for at in range(0, len(sets), mining.MOST_CANDIDATES):
            some = sets[at : at + mining.MOST_CANDIDATES]
            counts = count(np.array(some, np.int32))
            often = counts >= least[:, None]
            layer += [some[i] for i in np.flatnonzero(often.any(axis=0))]
            for time, i in zip(*np.nonzero(often)):
                before = int(counts[time - 1, i]) if time else None
                rows.append((int(time), [names[j].as_py() for j in some[i]], int(counts[time, i]), int(n[time]), before))
        sets = mining.next_size(layer)
    held.unpersist()
    baskets.unpersist()
    return spark.createDataFrame(rows, "at int, items array<string>, freq bigint, baskets bigint, freq_before bigint")
