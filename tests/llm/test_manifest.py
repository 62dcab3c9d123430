"""Trees, proofs and folded roots equal those of a tree built in memory."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from basketry.llm.manifest import folded, leaf_digest, merkle_proofs, proof_digest


def h(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def level_up(nodes: list, fanout: int, proofs: dict) -> list:
    """``nodes`` are (digest, leaves below); adds each leaf's siblings to its proof."""
    out = []
    for i in range(0, len(nodes), fanout):
        run = nodes[i : i + fanout]
        for j, (_, below) in enumerate(run):
            for leaf in below:
                proofs[leaf] += "".join(d for k, (d, _) in enumerate(run) if k != j)
        out.append((h("".join(d for d, _ in run)), [leaf for _, below in run for leaf in below]))
    return out


def in_memory(rows: list[tuple], fanout: int) -> tuple[str, dict]:
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    digests = {i: h("".join(map(field, r))) for i, r in enumerate(rows)}
    proofs, subroots, below = {i: "" for i in digests}, {}, []
    for source in sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted((i for i, r in enumerate(rows) if r[1] == source), key=lambda i: (rows[i][0] is not None, rows[i][0] or 0, digests[i]))
        nodes = [(digests[i], [i]) for i in own]
        while len(nodes) > 1:
            nodes = level_up(nodes, fanout, proofs)
        subroots |= {i: nodes[0][0] for i in own}
        below += nodes
    while len(below) > 1:
        below = level_up(below, fanout, proofs)
    return below[0][0], {i: (digests[i], subroots[i], h(proofs[i])) for i in digests}


@pytest.mark.parametrize("fanout, sizes", [(2, [37, 1, 2, 8, 3]), (16, [300, 16, 17, 1]), (16, [5]), (3, [1]), (2, [1] * 9)])
def test_equals_tree_in_memory(spark, fanout, sizes):
    rng = random.Random(len(sizes))  # invented texts
    sources = [None, "a", "é", "Z", "", "b", "c", "d", "e"]
    rows = [(n * 1000 + i * 3, sources[n], rng.choice([None, "", "text é", "x" * 40])) for n, size in enumerate(sizes) for i in range(size)]
    rng.shuffle(rows)
    root, expected = in_memory(rows, fanout)
    df = spark.createDataFrame(rows, "doc_id long, source string, key string").repartition(3)
    got = merkle_proofs(df.withColumn("leaf", leaf_digest("doc_id", "source", "key")), fanout=fanout)
    got = got.select("row.doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof"), folded(F.col("leaf"), F.col("path")).alias("folded"), folded(F.lit("0" * 64), F.col("path")).alias("forged"))
    found = {r.doc_id: r for r in got.collect()}
    assert len(found) == len(rows)
    for i, row in enumerate(rows):
        r = found[row[0]]
        assert (r.leaf, r.subroot, r.proof) == expected[i]
        assert r.root == r.folded == root
        assert r.forged != root


def test_odd_rows(spark):
    rows = [(None, "a", "t"), (1, "a", "t"), (1, "a", "t"), (1, "a", None), (2, None, "t")]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("leaf", leaf_digest("doc_id", "source", "text"))
    root, _ = in_memory(rows, 16)
    got = merkle_proofs(df).select("root", folded(F.col("leaf"), F.col("path"))).collect()
    assert [tuple(r) for r in got] == [(root, root)] * 5
    assert merkle_proofs(df.limit(0)).collect() == []
