"""Stupid-backoff scores of documents against the rest of the corpus.

The n-gram counts form a table partitioned by n-gram hash.  Batches of
documents send each distinct n-gram once, with its count, to the table's
partitions; these add the counts up and answer every batch in the order it
asked.  Back at the batch, the counts are joined to the n-grams of every
document and the scores are summed per document.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import (
    bucket_edges, mix, pack_planes, pack_sorted, sorted_distinct, text_batches, unpack_planes, unpack_sorted, word_count,
)


def backoff_scores(docs: DataFrame, order: int = 3, backoff: float = 0.4) -> DataFrame:
    """``(doc_id, n_words, log_score, mean_log_score)`` for every document.

    A word scores the share of its context's occurrences that it follows,
    counted in all other documents; if they never hold the n-gram, the context
    loses its first word at the price of ``backoff``.  A word that no other
    document holds scores as if seen once, one price further.  ``log_score``
    sums the natural logarithms and ``mean_log_score`` divides by the words.

    N-grams are told apart by hashes wide enough that about one in a million
    meets a count that isn't its own, whatever the size of the corpus.

    Words are separated by ASCII white space, as written.  A null or empty text
    has no words, sum 0 and a null mean.  Repeated rows count as documents of
    their own; an empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    total = docs.agg(F.coalesce(F.sum(word_count(F.col("text"))), F.lit(0))).first()[0]
    batched, n = text_batches(docs)
    buckets = max(1, math.ceil(n / 2))
    bits = min(64, 21 + (total * order).bit_length())

    def ask(table: pa.Table) -> pa.Table:
        return _ask(table, order, buckets, bits)

    def score(table: pa.Table, counts: pa.Table) -> pa.Table:
        return _score(table, counts, order, bits, buckets, backoff, max(1, total))

    asked = batched.groupBy("batch").applyInArrow(ask, "batch int, bucket int, size int, grams binary, counts binary")
    counts = asked.groupBy("bucket", "size").applyInArrow(_add_up, "batch int, bucket int, size int, counts binary")
    return batched.groupBy("batch").cogroup(counts.groupBy("batch")).applyInArrow(
        score, "doc_id long, n_words long, log_score double, mean_log_score double"
    )


def _grams(table: pa.Table, order: int, bits: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Words per document, and for each n-gram size the hash of the one that ends at
    every word of the batch (0 where the document has too few words before it)."""
    row = table["row"].combine_chunks()
    row = row.chunk(0) if isinstance(row, pa.ChunkedArray) else row
    sizes, parts = [], []
    for text in row.field("text").cast(pa.binary()).to_pylist():
        words = text.split() if text else ()
        sizes.append(len(words))
        parts.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
    sizes = np.array(sizes, np.int64)
    words = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grams = [mix(words) | np.uint64(1)]
    for n in range(1, order):
        longer = np.zeros(len(words), np.uint64)
        longer[1:] = mix(grams[-1][:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]) | np.uint64(1)
        longer[place < n] = 0
        grams.append(longer)
    return sizes, [np.where(g == 0, g, g >> np.uint64(64 - bits) | np.uint64(1)) for g in grams]


def _ask(table: pa.Table, order: int, buckets: int, bits: int) -> pa.Table:
    """The batch's distinct n-grams and their counts, by bucket."""
    batch = table["batch"][0].as_py()
    out = []
    for n, grams in enumerate(_grams(table, order, bits)[1], 1):
        known, counts = np.unique(np.sort(grams[grams != 0]), return_counts=True)
        edges = bucket_edges(known, buckets, bits)
        for b in np.flatnonzero(np.diff(edges)):
            part = slice(edges[b], edges[b + 1])
            out.append((batch, int(b), n, pack_sorted(known[part]), pack_planes(counts[part])))
    names = ("batch", "bucket", "size", "grams", "counts")
    columns = list(zip(*out)) if out else [()] * 5
    return pa.table({c: pa.array(v, pa.int32() if i < 3 else pa.binary()) for i, (c, v) in enumerate(zip(names, columns))})


def _add_up(table: pa.Table) -> pa.Table:
    """For each batch's n-grams, in the order sent, their counts in the whole corpus."""
    grams = [unpack_sorted(g) for g in table["grams"].to_pylist()]
    counts = np.concatenate([unpack_planes(c) for c in table["counts"].to_pylist()])
    every = np.concatenate(grams)
    order = np.argsort(every, kind="stable")
    first = np.flatnonzero(np.diff(every[order], prepend=~every[order[:1]]))
    totals = np.empty(len(every), np.uint64)
    totals[order] = np.repeat(np.add.reduceat(counts[order], first), np.diff(np.append(first, len(every))))
    parts = np.split(totals, np.cumsum([len(g) for g in grams])[:-1])
    return pa.table({
        "batch": table["batch"], "bucket": table["bucket"], "size": table["size"],
        "counts": pa.array([pack_planes(p) for p in parts], pa.binary()),
    })


def _elsewhere(grams: np.ndarray, doc: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """How often other documents hold each word's n-gram: its total without the document's own."""
    held = np.flatnonzero(totals > 1)  # the rest is only here
    own = mix(grams[held] ^ (doc[held] * np.uint64(0xD6E8FEB86659FD93)))
    order = np.argsort(own, kind="stable")
    first = np.flatnonzero(np.diff(own[order], prepend=~own[order[:1]]))
    times = np.diff(np.append(first, len(own)))
    out = np.zeros(len(grams), np.int64)
    out[held[order]] = totals[held[order]].astype(np.int64) - np.repeat(times, times)
    return out


def _score(table: pa.Table, counts: pa.Table, order: int, bits: int, buckets: int, backoff: float, total: int) -> pa.Table:
    sizes, grams = _grams(table, order, bits)
    doc = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    answers = {(s, b): c for s, b, c in zip(*(counts[n].to_pylist() for n in ("size", "bucket", "counts")))}
    seen = []
    for n, own in enumerate(grams, 1):
        known = sorted_distinct(own[own != 0])
        totals = np.concatenate([np.zeros(0, np.uint64), *[unpack_planes(answers[n, b]) for b in range(buckets) if (n, b) in answers]])
        every = np.zeros(len(own), np.uint64)
        every[own != 0] = totals[np.searchsorted(known, own[own != 0])]
        seen.append(_elsewhere(own, doc, every))
    scores = np.where(seen[0] > 0, np.maximum(seen[0], 1) / total, backoff / total) * backoff ** (order - 1)
    for n in range(1, order):
        context = np.append(0, seen[n - 1][:-1]) if len(doc) else seen[n - 1]
        found = (seen[n] > 0) & (context > 0)
        scores[found] = seen[n][found] / context[found] * backoff ** (order - 1 - n)
    sums = np.bincount(doc.astype(np.int64), np.log(scores), len(sizes)) if len(sizes) else np.zeros(0)
    with np.errstate(invalid="ignore", divide="ignore"):
        means = sums / sizes
    row = table["row"].combine_chunks()
    row = row.chunk(0) if isinstance(row, pa.ChunkedArray) else row
    return pa.table({
        "doc_id": row.field("doc_id").cast(pa.int64()), "n_words": sizes, "log_score": sums,
        "mean_log_score": pa.array(means, mask=sizes == 0),
    })
