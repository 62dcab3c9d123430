"""Importance resampling: documents drawn the more likely, the more their word
sequences resemble a target's.

Sequences count by the CRC-32 of their text, dealt into buckets.  A document's
words are joined by single separators and read once: the running CRC is kept at
every word's end, and the CRC of any sequence follows from two of these by
shifting the earlier one over the sequence's length, which is linear over GF(2),
and cancelling it.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import numbered

WORD, NO_WORD, SEPARATED = re.compile(rb"[0-9a-z\x80-\xff]+"), re.compile(rb"[^0-9a-z\x80-\xff]"), re.compile(rb" ?[^ ]+")
PIECE_BYTES = 1 << 20
SPACE = np.uint32(zlib.crc32(b" "))


def _zero_byte_tables() -> list[np.ndarray]:
    """How a CRC changes over 1, 2, 4, ... bytes, by the value of each of its own four bytes."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = (step >> 1) ^ np.where(step & 1, np.uint32(0xEDB88320), np.uint32(0))
    crcs = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    tables = [step[crcs & 255] ^ (crcs >> 8)]
    for _ in range(31):
        tables.append(_apply(tables[-1], tables[-1]))
    return tables


def _apply(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return table[0][crcs & 255] ^ table[1][crcs >> 8 & 255] ^ table[2][crcs >> 16 & 255] ^ table[3][crcs >> 24]


TABLES = _zero_byte_tables()


def shift(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The part that a prefix with each CRC has in the CRC of a text that goes on for ``lengths`` bytes."""
    crcs = crcs.copy()
    for k in range(int(lengths.max(initial=0)).bit_length()):
        some = np.flatnonzero(lengths >> k & 1)
        crcs[some] = _apply(TABLES[k], crcs[some])
    return crcs


def prefix_crcs(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """For each word of a text, where it ends in the joined words and the CRC of all up to there."""
    data = (text or "").encode().lower()
    crcs, lengths, at, crc = [], [], 0, 0
    while at < len(data):
        cut = NO_WORD.search(data, at + PIECE_BYTES)
        end = cut.start() if cut else len(data)
        words = b" ".join(WORD.findall(data[at:end]))
        if words:
            pieces = SEPARATED.findall(b" " + words if crcs else words)
            crcs.append(np.array(list(accumulate(pieces, lambda c, p: zlib.crc32(p, c), initial=crc)), np.uint32)[1:])
            lengths.append(np.fromiter(map(len, pieces), np.int64, len(pieces)))
            crc = int(crcs[-1][-1])
        at = end
    if not crcs:
        return np.zeros(0, np.int64), np.zeros(0, np.uint32)
    return np.cumsum(np.concatenate(lengths)), np.concatenate(crcs)


def features(text: str | None, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words, and the buckets of all runs of 1 to ``longest`` words."""
    ends, after = prefix_crcs(text)
    starts = np.append(0, ends[:-1] + 1)[: len(ends)]
    before = np.append(np.uint32(0), shift(after[:-1], np.ones(max(0, len(after) - 1), np.int64)) ^ SPACE)[: len(after)]
    found = [after[n:] ^ shift(before[: len(before) - n], ends[n:] - starts[: len(starts) - n]) for n in range(min(longest, len(ends)))]
    return len(ends), np.concatenate(found) % np.uint32(buckets) if found else np.zeros(0, np.uint32)


def feature_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How often each bucket occurs in the column ``text``: one sum per task, then per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                held += np.bincount(features(text.as_py(), longest, buckets)[1], minlength=buckets)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array(held[some], pa.int64())], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def gains(docs: DataFrame, target: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """By bucket: a thousand times the log of how much commoner it is in the target, with one added to each count."""
    s, t = (feature_counts(texts, longest, buckets).tolist() for texts in (docs, target))
    all_s, all_t = sum(s) + buckets, sum(t) + buckets
    return np.array([math.floor(1000 * math.log((b + 1) * all_s / ((a + 1) * all_t))) for a, b in zip(s, t)], np.int64)


def importance_draw(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000, least_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Draw ``percent`` of the documents, without replacement, by importance.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``.  Returns
    ``doc_id``, ``text_hash``, ``n_words``, ``n_features`` (runs of 1 to
    ``longest`` words), ``weight`` (their mean gain), ``score`` (weight plus
    Gumbel noise that the id and ``seed`` decide) and ``rank`` (1, 2, ... by
    score, ties to smaller ids; null: not drawn).  Only documents of
    ``least_words`` words or more are drawn, and the percentage is of these.

    A null text has no words and weight 0.  Rows without an id draw as an empty
    id and lose ties.  Repeated rows are drawn one by one and follow one another.
    Without a target all weights follow from ``docs`` alone; an empty table gives an
    empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(gains(docs, target, longest, buckets))

    @F.arrow_udf("struct<n_words:long,n_features:long,weight:long>")
    def weigh(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            n_words, found = features(text.as_py(), longest, buckets)
            rows.append((n_words, len(found), int(shared.value[found].sum()) // len(found) if len(found) else 0))
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], ["n_words", "n_features", "weight"])

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(draw, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    weighed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), weigh("text").alias("found"))
    scored = weighed.select("doc_id", "text_hash", "found.*", (F.col("found.weight") + noise).alias("score"))
    may = F.col("n_words") >= least_words
    placed = numbered(scored, [F.desc(may), F.desc("score"), F.asc_nulls_last("doc_id"), F.col("text_hash")])
    drawn = placed.agg(F.count_if(may)).first()[0] * percent // 100
    return placed.withColumn("rank", F.when(F.col("place") < drawn, F.col("place") + 1)).drop("place")


def resembling_documents(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The documents that ``importance_draw`` draws; same columns.  Rows that
    repeat a drawn one in id and text stay too."""
    drawn = importance_draw(docs, target, **options).where("rank is not null").select(F.col("doc_id").alias("_id"), "text_hash")
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("row.text") == F.col("text_hash"))
    return row.join(drawn, same, "left_semi").select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns])
