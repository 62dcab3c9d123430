"""Toxicity learned from some rows holds on others, and its likelihoods equal a plain computation."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from basketry.llm.common import unit_hash
from basketry.llm.toxicity import expressions, fit, toxicity, without_toxic


def invented(n):
    """Invented ordinary texts; toxic ones hold two made-up insults."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "ter", "son", "du"]) for _ in range(rng.randint(1, 4)))
    rows = []
    for i in range(n):
        words = [word() for _ in range(rng.randint(20, 200))]
        toxic = int(i % 5 == 0)
        for _ in range(2 * toxic):
            words.insert(rng.randint(0, len(words)), "zgrub" + rng.choice(["", "a", "ing", "heit"]))
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    rows = invented(1500)
    docs = spark.createDataFrame([(i, t, "s") for i, t, _ in rows] + [(9000, None, "s"), (9001, "", "s"), (None, "zgrub zgrub", "s")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows if i < 1000] + [(None, 1), (5, None), (6, 0)], "doc_id long, toxic int")
    model = fit(docs, labels)
    scored = {r.doc_id: r.p for r in docs.select("doc_id", toxicity(model, docs).alias("p")).collect()}
    assert all(0 <= p <= 1 for p in scored.values())
    unseen = [(scored[i] >= 0.5) == bool(x) for i, _, x in rows if i >= 1000]
    assert sum(unseen) / len(unseen) > 0.97
    assert scored[9000] == scored[9001] < 0.5 < scored[None]
    kept = without_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, p in scored.items() if p < 0.5}


def plain_likelihood(texts, others, word):
    """The chance of a word (of at most 20 ASCII letters) in ``texts``, where ``others`` are of the other kind."""
    def follows(texts):
        return {(a, b) for t in texts for a, b in zip(["", *t.split()], t.split())}

    def counts(pairs, unit):
        out = {}
        for _, w in pairs:
            out[unit(w)] = out.get(unit(w), 0) + 1
        return out

    def discounted(own, key, below):
        once, twice = (list(own.values()).count(n) for n in (1, 2))
        d = min(0.95, max(0.05, once / max(1, once + 2 * twice)))
        return (max(own.get(key, 0) - d, 0) + d * len(own) * below) / sum(own.values())

    word_stem = lambda w: w[:4]
    (own, other), (own_stems, other_stems) = ([counts(follows(t), unit) for t in (texts, others)] for unit in (str, word_stem))
    of_stem = discounted(own_stems, word_stem(word), ((word_stem(word) in own_stems) + (word_stem(word) in other_stems)) / (len(own_stems) + len(other_stems)))
    if word not in own and word not in other:
        return of_stem if word_stem(word) in own_stems or word_stem(word) in other_stems else 1.0
    alike = sum(word_stem(w) == word_stem(word) for w in [*own, *other])
    return discounted(own, word, of_stem * ((word in own) + (word in other)) / alike)


def test_likelihoods_equal_a_plain_computation(spark):
    rows = invented(120)
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit(docs, docs.select("doc_id", "toxic"))
    taught = {r.doc_id for r in docs.where(unit_hash("doc_id", F.lit("part")) >= 0.25).select("doc_id").collect()}
    kinds = [[t for i, t, toxic in rows if toxic == kind and i in taught] for kind in (0, 1)]
    text = " ".join([*rows[5][1].split()[:30], "zgrub", "zgrubling", "nothingalike"])
    got = model.log_likelihoods(text)
    assert got.shape == (2, 33)
    for kind in (0, 1):
        expected = [math.log(plain_likelihood(kinds[kind], kinds[1 - kind], w)) for w in text.split()]
        assert got[kind].tolist() == pytest.approx(expected)
    difference = got[1] - got[0]
    assert model.features(text) == pytest.approx((difference.mean(), max(difference[i : i + 4].sum() for i in range(30)) / 4))
    assert model.features("") == (0, 0)


def test_without_labels_all_texts_stay(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    scores = [r.p for r in docs.select(toxicity(fit(docs, labels), docs).alias("p")).collect()]
    assert scores[0] == scores[1] < 0.5
    assert without_toxic(docs, labels).count() == 2
    assert without_toxic(docs.limit(0), labels).collect() == []


def test_whole_words_and_unspaced_runs_count(spark):
    """Invented texts: words that only differ after their first letters, and clauses without spaces."""
    rng = random.Random(5)
    plain = [["mother", "retail", "house", "green"], ["今日は天気がいい", "我们明天去公园玩", "図書館で本を読む"]]
    toxic = [["motherzgrub", "retazgrub"], ["今日は天気が坏蛋だ", "我们明天去坏蛋家"]]
    rows = []
    for i in range(800):
        words = [rng.choice(plain[i % 2]) for _ in range(20)]
        if i % 4 < 2:
            words[rng.randrange(20)] = rng.choice(toxic[i % 2])
        rows.append((i, " ".join(words), int(i % 4 < 2)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit(docs.where("doc_id < 600"), docs.select("doc_id", "toxic"))
    assert all((model.score(text) >= 0.5) == bool(label) for _, text, label in rows[600:])
    assert model.score("green house mother motherzgrub house") > 0.5 > model.score("green house mother retail house")
    assert model.score("図書館で坏蛋と本を読む") > 0.5 > model.score("図書館で天気と本を読む")


def test_every_letter_is_read():
    text = "Ein Donaudampfschifffahrtskapitän เขาไปโรงเรียนทุกวัน हिन्दी 我是idiot嗎"
    read = "".join(expressions(text))
    assert set(text.lower()) - {" "} <= set(read)
    assert "idiot" in expressions(text) and "हिन्दी" in expressions(text)
    assert any(e.startswith("kapi") for e in expressions(text))
