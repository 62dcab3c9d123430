"""Repeated strings are cut exactly as a comparison of every position says."""

from __future__ import annotations

import random

import pytest

from basketry.llm.suffix_dedup import remove_repeats, without_repeats
from basketry.llm.suffixes import Run, front_code, merge_runs


def by_every_position(docs: list[tuple], length: int) -> dict:
    first: dict[bytes, int] = {}
    for doc_id, text in docs:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            w = data[i : i + length]
            first[w] = min(first.get(w, doc_id), doc_id)
    out = {}
    for doc_id, text in docs:
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - length + 1):
            if first[data[i : i + length]] < doc_id:
                gone.update(range(i, i + length))
        spans = sum(1 for i in gone if i - 1 not in gone)
        out[doc_id] = (len(data), len(gone), spans, bytes(b for i, b in enumerate(data) if i not in gone))
    return out


def invented_docs(seed: int) -> list[tuple]:
    """Invented texts that share passages, with copies and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    passages = [" ".join(word() for _ in range(rng.randint(5, 60))) for _ in range(8)]
    docs = []
    for i in range(120):
        parts = [" ".join(word() for _ in range(rng.randint(0, 40))) for _ in range(3)]
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passages)
            cut = rng.randint(0, len(p) // 2)
            parts.insert(rng.randint(0, len(parts)), p[cut:])
        docs.append((i * 3 % 127, " ".join(parts)))
    docs += [(200, None), (201, ""), (202, "a" * 400), (203, "a" * 90), (204, docs[5][1]), (205, docs[5][1]), (206, "ab" * 99)]
    return docs


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_comparison_of_every_position(spark, seed):
    docs = invented_docs(seed)
    df = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, batch string")
    rows = remove_repeats(df, 50).collect()
    got = {r["row"]["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows}
    assert len(rows) == len(docs)
    assert got == by_every_position(docs, 50)


def test_documents_keep_their_columns_and_null_ids_come_last(spark):
    text = "one passage that is long enough to be found in two of the documents here"
    docs = spark.createDataFrame(
        [(None, text + " é", "b"), (1, text, "a"), (1, text, "a"), (3, None, None)], "doc_id long, text string, key string"
    )
    out = without_repeats(docs)
    assert out.columns == docs.columns
    got = sorted(map(tuple, out.collect()), key=repr)
    assert [g[1] for g in got if g[0] == 1] == [text, text]
    assert (3, None, None) in got and [g[1] for g in got if g[0] is None] == [" é"]
    assert remove_repeats(docs.limit(0)).collect() == []


def test_merge_shares_prefixes():
    rng = random.Random(3)
    runs = [sorted(bytes(rng.choice(b"ab") for _ in range(rng.randint(1, 12))) for _ in range(n)) for n in (50, 1, 33, 7, 20)]
    merged = list(merge_runs([Run(i, *front_code(r)) for i, r in enumerate(runs)]))
    assert [m[2] for m in merged] == sorted(s for r in runs for s in r)
    before = b""
    for run, at, suffix, lcp in merged:
        assert runs[run][at] == suffix
        same = next((i for i, (x, y) in enumerate(zip(before, suffix)) if x != y), min(len(before), len(suffix)))
        assert lcp == same or before == b""
        before = suffix
