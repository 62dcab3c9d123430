"""Links, counts and components equal a comparison of all vectors."""

from __future__ import annotations

import numpy as np

from basketry.llm.cosine_links import tables_for, vector_links


def by_all_pairs(rows, cosine):
    ok = {}
    for i, v, label in rows:
        if v is not None and label is not None and all(c is not None and np.isfinite(c) for c in v) and any(v):
            x = np.array(v, np.float64)
            ok[i] = (x / np.sqrt(x @ x), label)
    links = {i: [j for j in ok if j != i and i in ok and ok[i][1] == ok[j][1] and ok[i][0] @ ok[j][0] >= cosine] for i, _, _ in rows}
    name = {}
    for i in sorted(links):
        if i not in name:
            todo = [i]
            while todo:
                k = todo.pop()
                if k not in name:
                    name[k] = i
                    todo += links[k]
    return {i: (len(links[i]), name[i], name[i] == i) for i in links}


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    rows = []
    for i in range(500):
        v = centres[i % 30] + rng.normal(size=16) * rng.choice([0.0, 0.1, 0.2, 0.35])
        rows.append((int(i * 13 % 503), [float(c) for c in v.astype(np.float32)], int(i % 30 % 3)))
    rows += [(600, None, 1), (601, [0.0] * 16, 1), (602, [float("nan")] + [1.0] * 15, 1), (603, rows[0][1], None), (604, [None] * 16, 2)]
    df = spark.createDataFrame([(*r, 5) for r in rows], "vec_id long, embedding array<float>, label int, first int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_links(df).collect()}
    assert got == by_all_pairs(rows, 0.93)
    assert vector_links(df.limit(0)).collect() == []


def test_large_buckets_are_compared_in_pieces(spark, monkeypatch):
    import basketry.llm.cosine_links as cosine

    pieces = cosine.piece_pairs
    monkeypatch.setattr(cosine, "piece_pairs", lambda rows, group, spread: pieces(rows, group, spread, most=9))
    rng = np.random.default_rng(3)
    centre = rng.normal(size=8)
    rows = [(i, [float(c) for c in centre + rng.normal(size=8) * 0.25], 1) for i in range(90)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_links(df).collect()}
    assert got == by_all_pairs(rows, 0.93)


def test_tables_reach_the_recall():
    assert tables_for(64, 2, 0.93, 0.9999) > tables_for(64, 1, 0.93, 0.9999) >= 2
