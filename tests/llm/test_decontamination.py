"""Benchmark passages are found exactly where a comparison of all windows finds them."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from basketry.llm.decontamination import find_benchmark, without_benchmark

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def by_all_windows(docs: list[tuple], items: list[tuple], size: int) -> list[tuple]:
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    known: dict[tuple, set] = {}
    for item, text in items:
        words = WORD.findall(lower(text))
        for i in range(max(1, len(words) - size + 1) if words else 0):
            known.setdefault(tuple(words[i : i + size]), set()).add(str(item))
    out = []
    for doc_id, text in docs:
        found = list(WORD.finditer(lower(text)))
        words = [m[0] for m in found]
        hit, ids = set(), set()
        for n in {len(k) for k in known}:
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in known:
                    hit.update(range(i, i + n))
                    ids |= known[tuple(words[i : i + n])]
        kept, at = "", 0
        for i in sorted(hit):
            if i - 1 not in hit:
                kept, at = kept + (text or "")[at : found[i].start()], found[i].end()
            at = found[i].end()
        out.append((doc_id, len(words), len(hit), tuple(sorted(ids)), None if text is None else kept + text[at:]))
    return sorted(out, key=repr)


def invented(seed: int) -> tuple[list[tuple], list[tuple]]:
    """Invented texts of few different words, so that windows recur, and benchmark items cut from them."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["Aé", "b", "C3", "dd", "e", "日本", "Ünt", "g" * 80])
    text = lambda n: "".join(word() + rng.choice([" ", ", ", "\n", "_", "--"]) for _ in range(n))
    docs = [(i, text(rng.randint(0, 60))) for i in range(150)]
    items = [(i, " ".join(WORD.findall(docs[i * 7][1])[: rng.randint(0, 25)])) for i in range(20)]
    items += [(90, None), (91, ""), (92, "..."), (93, items[0][1]), (93, items[0][1]), (94, "c3 b")]
    docs += [(200, None), (201, ""), (202, "?!"), (203, docs[0][1]), (203, docs[0][1]), (204, items[3][1].upper()), (205, "c3")]
    return docs, items


@pytest.mark.parametrize("seed, most", [(1, 500_000), (2, 500_000), (3, 60)])
def test_equals_comparison_of_all_windows(spark, seed, most):
    docs, items = invented(seed)
    expected = by_all_windows(docs, items, 5)
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, found string").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark(df, bench, 5, most).select("row.doc_id", "found.*").collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found), key=repr) == [e[:4] for e in expected]
    if most > 60:
        kept = without_benchmark(df, bench, 5)
        assert kept.columns == df.columns
        assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr) == sorted(((e[0], e[4]) for e in expected), key=repr)
        clean = without_benchmark(df, bench, 5, whole=True).select("doc_id").collect()
        assert sorted(r.doc_id for r in clean) == sorted(e[0] for e in expected if not e[2])


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    bench = spark.createDataFrame([(None, "two")], "item_id long, text string")
    assert find_benchmark(docs.limit(0), bench).collect() == []
    assert find_benchmark(docs, bench.limit(0)).select("found.n_words", "found.n_hit").first() == (3, 0)
    assert find_benchmark(docs, bench).select("found.items").first()[0] == [""]
    assert without_benchmark(docs, bench).select(F.col("text")).first()[0] == "one  three"
