"""Benchmark passages in training texts: found, reported and cut.

A benchmark item is known by its windows of consecutive words.  Their hashes
travel to every task as one set; a task hashes the windows of its texts, looks
them up, and compares the words of every hit with the item's own, so a chance
equality of hashes finds nothing.  Texts are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import durable

MOST_SHARED = 500_000
CHUNK_BYTES, BLOCK_WORDS = 4 << 20, 1 << 16
FOUND = "struct<n_words:long,n_hit:long,items:array<string>,spans:array<struct<start:long,length:long>>>"

# Digits, ASCII letters and everything beyond ASCII make up words.
IS_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64) * IS_WORD
VALUES[ord("A") : ord("Z") + 1] = VALUES[ord("a") : ord("z") + 1]
PLACES = np.random.default_rng(12).integers(1, 1 << 63, 64, np.uint64) | np.uint64(1)
NEXT = np.uint64(0x9E3779B97F4A7C15)


def windows(text: Column, words: int) -> Column:
    """The distinct runs of ``words`` words of a text, lower-cased and joined by
    a space; all words, if there are fewer; nothing for a text without words."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = F.regexp_extract_all(lower, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))
    at = F.sequence(F.lit(1), F.greatest(F.size(found) - (words - 1), F.lit(1)))
    runs = F.transform(at, lambda i: F.array_join(F.slice(found, i, words), " "))
    return F.when(F.size(found) > 0, F.array_distinct(runs))


def find_benchmark(docs: DataFrame, benchmark: DataFrame, words: int = 10, most_shared: int = MOST_SHARED) -> DataFrame:
    """Where the texts of ``docs`` repeat items of ``benchmark`` (``item_id``, ``text``).

    A word is hit if it lies in any occurrence of an item's window of ``words``
    words; an item of fewer words is one window.  Returns ``row`` (the input's
    columns as they were) and ``found``: ``n_words``, ``n_hit``, ``items`` (ids
    of the items with occurring windows, as sorted strings) and ``spans`` (runs
    of hit words, by first byte from 0 and number of bytes in UTF-8).

    At most ``most_shared`` pairs of a window and its item travel to the tasks
    at a time.  A larger benchmark is looked up in as many rounds as it takes,
    each of which writes what it found before the next one begins.

    A null text has no words.  Repeated rows are judged alike, items without an
    id are named by an empty string, and repeated items count once.  An empty
    benchmark is found nowhere; an empty table gives an empty result.
    """
    known = durable(
        benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.explode(windows(F.col("text"), words)).alias("window"))
        .distinct()
    )
    rounds = max(1, math.ceil(known.count() / most_shared * 1.1))
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.lit(None).cast(FOUND).alias("found"))
    for part in range(rounds):
        if part:
            found = durable(found)
        share = known.where(F.pmod(F.xxhash64("item", "window"), F.lit(rounds)) == part).toArrow()  # bounded by most_shared
        found = found.select("row", _search(docs, WindowSet(share, words))(F.col("row.text"), F.col("found")).alias("found"))
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, words: int = 10, whole: bool = False) -> DataFrame:
    """The documents without the passages that repeat the benchmark; same columns.

    With ``whole``, documents that hold such a passage go altogether.
    Otherwise only the passages are cut, from their first word to their last.
    """
    found = find_benchmark(docs, benchmark, words)
    if whole:
        found = found.where("found.n_hit = 0")
    data, spans = F.encode("row.text", "UTF-8"), F.col("found.spans")
    # What lies before each span, and after the last one.
    starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["start"] + s["length"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.octet_length("row.text").cast("long")))
    pieces = F.transform(F.arrays_zip(starts.alias("a"), ends.alias("b")), lambda p: F.decode(F.substring(data, (p["a"] + 1).cast("int"), (p["b"] - p["a"]).cast("int")), "UTF-8"))
    text = F.when(F.size(spans) > 0, F.array_join(pieces, "")).otherwise(F.col("row.text"))
    return found.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


class Words:
    """Where the words of several texts lie in their joined bytes, and a hash of each word."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        inside = IS_WORD[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        self.data, self.starts, self.ends = data, np.flatnonzero(first), np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(self.starts, offsets)  # each text's first word
        self.doc_ends = np.repeat(self.bounds[1:], np.diff(self.bounds))
        self.hashes = np.empty(len(self.starts), np.uint64)
        for at in range(0, len(self.starts), BLOCK_WORDS):
            begin = self.starts[at : at + BLOCK_WORDS]
            here = data[begin[0] : self.ends[min(at + BLOCK_WORDS, len(self.ends)) - 1]]
            begin = begin - begin[0]
            place = np.arange(len(here)) - np.repeat(begin, np.diff(begin, append=len(here)))
            self.hashes[at : at + len(begin)] = np.add.reduceat(VALUES[here] * PLACES[place & 63], begin)

    def window_hashes(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For 1, 2, ... words: the first words of all windows of that length, and the windows' hashes."""
        hashes, at = self.hashes, np.arange(len(self.hashes))
        for n in range(1, longest + 1):
            if n > 1:
                fits = at + n <= self.doc_ends[at]
                at = at[fits]
                hashes = hashes[fits] * NEXT + self.hashes[at + n - 1]
            yield n, at, hashes

    def text(self, at: int, n: int) -> bytes:
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.starts[at : at + n], self.ends[at : at + n])).lower()


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of texts, and where each one begins, closed by their number."""
    held = pa.concat_arrays([texts.cast(pa.large_binary()).fill_null(b"")])
    _, offsets, data = held.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(held) + 1, held.offset * 8) if len(held) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class WindowSet:
    """Benchmark windows by hash, with the ids of the items that hold each."""

    def __init__(self, pairs: pa.Table, words: int):
        self.items: dict[bytes, list[str]] = {}
        for item, window in zip(pairs["item"].to_pylist(), pairs["window"].to_pylist()):
            self.items.setdefault(window.encode(), []).append(item)
        self.longest, self.hashes = words, {}
        held = Words(*_bytes(pa.array(self.items, pa.binary())))
        sizes = np.diff(held.bounds)
        for n, at, hashes in held.window_hashes(words):
            whole = hashes[sizes[np.searchsorted(held.bounds, at, "right") - 1] == n]
            if len(whole):
                self.hashes[n] = np.unique(whole)
        # One flag for each value of the hashes' highest bits turns nearly all other windows away.
        self.bits = np.uint64(64 - min(24, max(10, len(self.items).bit_length() + 5)))
        self.flags = {n: np.bincount((h >> self.bits).astype(np.int64), minlength=1 << int(64 - self.bits)) > 0 for n, h in self.hashes.items()}

    def hits(self, words: Words) -> Iterator[tuple[int, int, list[str]]]:
        """First word, number of words and items of every occurrence."""
        for n, at, hashes in words.window_hashes(max(self.hashes, default=0)):
            if n in self.hashes:
                likely = np.flatnonzero(self.flags[n][(hashes >> self.bits).astype(np.int64)])
                likely = likely[np.isin(hashes[likely], self.hashes[n])]
                for first in at[likely].tolist():
                    items = self.items.get(words.text(first, n))
                    if items:
                        yield first, n, items


def _search(docs: DataFrame, known: WindowSet):
    shared = docs.sparkSession.sparkContext.broadcast(known)

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        sizes = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        cuts = np.unique(np.searchsorted(sizes, np.arange(CHUNK_BYTES, sizes[-1] if len(sizes) else 0, CHUNK_BYTES), "right"))
        edges = [0, *[c for c in cuts.tolist() if 0 < c < len(texts)], len(texts)]
        return pa.concat_arrays([_found(texts[a:b], before[a:b], shared.value) for a, b in zip(edges, edges[1:])])

    return search


def _found(texts: pa.Array, before: pa.Array, known: WindowSet) -> pa.Array:
    data, offsets = _bytes(texts)
    words = Words(data, offsets)
    change = np.zeros(len(words.starts) + 1, np.int64)  # windows that begin less those that end
    items: dict[int, set[str]] = {}
    for at, n, ids in known.hits(words):
        change[at] += 1
        change[at + n] -= 1
        items.setdefault(int(np.searchsorted(words.bounds, at, "right")) - 1, set()).update(ids)
    if before.null_count < len(before):
        for doc, found in enumerate(before.to_pylist()):
            items.setdefault(doc, set()).update(found["items"])
            for span in found["spans"]:
                at = offsets[doc] + span["start"]
                change[np.searchsorted(words.starts, at)] += 1
                change[np.searchsorted(words.starts, at + span["length"])] -= 1
    hit = np.cumsum(change[:-1]) > 0
    total = np.append(0, np.cumsum(hit))
    first, last = hit.copy(), hit.copy()
    inner = words.bounds[(words.bounds > 0) & (words.bounds < len(hit))]
    first[1:] &= ~hit[:-1]
    last[:-1] &= ~hit[1:]
    first[inner], last[inner - 1] = hit[inner], hit[inner - 1]
    first, last = np.flatnonzero(first), np.flatnonzero(last)
    spans = pa.StructArray.from_arrays([
        pa.array(words.starts[first] - np.repeat(offsets[:-1], np.diff(np.searchsorted(first, words.bounds))), pa.int64()),
        pa.array(words.ends[last] - words.starts[first], pa.int64()),
    ], ["start", "length"])
    return pa.StructArray.from_arrays([
        pa.array(np.diff(words.bounds), pa.int64()), pa.array(np.diff(total[words.bounds]), pa.int64()),
        pa.array([sorted(items.get(i, ())) for i in range(len(texts))], pa.list_(pa.string())),
        pa.ListArray.from_arrays(pa.array(np.searchsorted(first, words.bounds), pa.int32()), spans),
    ], ["n_words", "n_hit", "items", "spans"])
