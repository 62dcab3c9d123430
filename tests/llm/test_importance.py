"""Weights, scores and ranks equal a plain computation over every word sequence."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from basketry.llm import importance
from basketry.llm.importance import features, importance_draw, resembling_documents


def plain_features(text: str | None, longest: int, buckets: int) -> list[int]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return [zlib.crc32(r.encode()) % buckets for r in runs]


def plain_draw(docs, target, percent, longest, buckets, least, seed):
    s, t = (Counter(f for text in texts for f in plain_features(text, longest, buckets)) for texts in ([d[1] for d in docs], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows = []
    for doc_id, text in docs:
        found = plain_features(text, longest, buckets)
        weight = math.floor(sum(map(gain, found)) / len(found)) if found else 0
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(plain_features(text, 1, 9)), len(found), weight, score))
    may = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    ranks = [(*r, i + 1 if i < len(may) * percent // 100 else None) for i, r in enumerate(may)]
    return sorted(ranks + [(*r, None) for r in rows if r[1] < least], key=repr)


def invented(seed: int) -> list[tuple]:
    rng = random.Random(seed)  # invented texts
    words = ["".join(rng.choice("abcDEé日") for _ in range(rng.randint(1, 9))) for _ in range(60)] + ["x" * 300, "7"]
    text = lambda: "".join(rng.choice(words) + rng.choice([" ", "\n", ". ", "--", "\u007f"]) for _ in range(rng.randint(0, 50)))
    docs = [(i * 7 % 401, text()) for i in range(200)]
    return docs + [(1001, None), (1002, ""), (1003, " ?"), (1004, docs[0][1]), (1004, docs[0][1]), (None, docs[1][1] * 3)]


@pytest.mark.parametrize("longest, percent", [(1, 10), (3, 45)])
def test_equals_plain_computation(spark, longest, percent):
    docs = invented(longest)
    target = [t for _, t in invented(9)[:15]] + [None, ""]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, weight int").repartition(3)
    bench = spark.createDataFrame([(t,) for t in target], "text string")
    options = {"percent": percent, "longest": longest, "buckets": 97, "least_words": 20}
    got = [(r.doc_id, r.n_words, r.n_features, r.weight, r.score, r["rank"]) for r in importance_draw(df, bench, **options).collect()]
    expected = plain_draw(docs, target, percent, longest, 97, 20, 2024)
    assert sorted(got, key=repr) == expected
    drawn = resembling_documents(df, bench, **options)
    assert drawn.columns == df.columns
    assert {r.doc_id for r in drawn.collect()} == {r[0] for r in expected if r[-1]}


def test_long_texts_are_read_in_pieces(monkeypatch):
    text = " ".join(t or "" for _, t in invented(4))
    whole = features(text, 2, 1009)
    monkeypatch.setattr(importance, "PIECE_BYTES", 50)
    pieces = features(text, 2, 1009)
    assert whole[0] == pieces[0] and (whole[1] == pieces[1]).all()
    assert whole[1].tolist() == plain_features(text, 2, 1009)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "word " * 30), (2, None)], "doc_id long, text string")
    assert importance_draw(docs.limit(0), docs).collect() == []
    assert {r["rank"] for r in importance_draw(docs, docs.limit(0), percent=100).collect()} == {1, None}
