"""Backoff scores equal a word-by-word computation from plain counters."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from basketry.llm.backoff_scores import backoff_scores


def plain_scores(texts, order=3, backoff=0.4):
    def grams(words):
        return Counter(tuple(words[i : i + n]) for n in range(1, order + 1) for i in range(len(words) - n + 1))

    docs = [(t or "").split() for t in texts]
    total = sum(map(len, docs))
    every = Counter()
    for d in docs:
        every.update(grams(d))
    out = []
    for words in docs:
        own, score = grams(words), 0.0
        left = lambda g: every[g] - own[g]
        for i in range(len(words)):
            price = 1.0
            for n in range(min(order, i + 1), 0, -1):
                gram = tuple(words[i - n + 1 : i + 1])
                if left(gram):
                    score += math.log(left(gram) / (left(gram[:-1]) if n > 1 else total) * backoff ** (order - n))
                    break
            else:
                score += math.log(backoff**order / total)
        out.append((len(words), score))
    return out


def test_scores_equal_plain_counting(spark):
    rng = random.Random(5)  # invented words
    texts = [" ".join(rng.choice("a b c dd ee f".split()) for _ in range(rng.randint(0, 60))) for _ in range(40)]
    texts += [None, "", "only-here", texts[0], texts[0], "  a\tb  "]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    got = {r.doc_id: r for r in backoff_scores(df).collect()}
    assert len(got) == len(texts)
    for i, (n, score) in enumerate(plain_scores(texts)):
        assert got[i].n_words == n
        assert got[i].log_score == pytest.approx(score)
        assert got[i].mean_log_score == (pytest.approx(score / n) if n else None)
    assert backoff_scores(df.limit(0)).collect() == []
