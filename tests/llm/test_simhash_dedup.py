"""Fingerprints and their groups equal a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from basketry.llm.simhash_dedup import fingerprint, leaves, near_duplicates, without_near_duplicates


def groups_by_all_pairs(bits: dict[int, int], distance: int) -> dict[int, int]:
    name = {d: d for d in bits}
    for a in bits:
        for b in bits:
            if (bits[a] ^ bits[b]).bit_count() <= distance and name[a] != name[b]:
                low, high = sorted((name[a], name[b]))
                name = {d: low if n == high else n for d, n in name.items()}
    return name


def test_fingerprint_counts_every_shingle():
    words = "The cat SAT on the Mat the cat sat on".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(b"The cat SAT\ton the\nMat  the cat sat on ", 4) == expected
    assert fingerprint(b"Two words", 4) == xxhash.xxh64_intdigest("two words", 42)
    assert fingerprint(b" \n", 4) == 0


@pytest.mark.parametrize(("levels", "distance"), [(0, 4), (3, 4), (9, 4), (2, 9), (5, 9), (8, 1)])
def test_every_near_pair_meets_in_a_leaf(levels, distance):
    rng = np.random.default_rng(levels)
    bits = rng.integers(0, 1 << 63, 300, np.uint64)
    near = bits.copy()
    for _ in range(distance):
        near ^= np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64)
    every = np.append(bits, near)
    at, leaf, home = leaves(every, levels, distance)
    homes, visits = {}, {}
    for i, l, h in zip(at.tolist(), leaf.tolist(), home.tolist()):
        (homes if h else visits).setdefault(i, set()).add(l)
    for i in range(300):
        x, y = homes[i], homes[i + 300]
        assert x & y or x & visits.get(i + 300, set()) or y & visits.get(i, set())


def test_rows_per_fingerprint_stay_bounded_as_the_table_grows():
    bits = np.random.default_rng(3).integers(0, 1 << 63, 2000, np.uint64)
    rows = [len(leaves(bits, levels, 4)[0]) / len(bits) for levels in range(21)]  # up to 4 billion fingerprints
    assert rows[0] == 1 and max(rows) <= 5.5 and set(rows[5:]) == {5.0}


def test_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(1)  # invented texts: chains of small edits, copies and odd rows
    docs, text = [], None
    for i in range(150):
        if i % 10 == 0:
            text = [f"w{rng.integers(0, 10**6)}" for _ in range(120)]
        elif i % 3:
            text = list(text)
            text[rng.integers(0, 120)] = f"w{rng.integers(0, 10**6)}"
        docs.append((i * 7 % 151, " ".join(text)))
    docs += [(400, None), (401, ""), (402, "short"), (403, "SHORT")]
    df = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, bits int")
    got = {r.doc_id: r for r in near_duplicates(df).collect()}
    bits = {d: fingerprint((t or "").encode(), 4) for d, t in docs}
    assert {d: r.bits & (1 << 64) - 1 for d, r in got.items()} == bits
    names = groups_by_all_pairs(bits, 4)
    assert {d: r.component_id for d, r in got.items()} == names
    kept = without_near_duplicates(df.union(df.limit(3)))
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(names.values()))
    assert near_duplicates(df.limit(0)).collect() == []


def test_one_text_of_each_group_stays_if_ids_repeat(spark):
    rows = [(3, "one two three four five"), (5, "ONE two three four five"), (5, "six seven eight nine ten"), (5, "alone among other words here")]
    rows += [(5, "six seven eight nine ten"), (None, "no id at all"), (None, "no id at all"), (None, "one two three four five")]
    df = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, group string")
    kept = without_near_duplicates(df)
    assert kept.columns == df.columns
    expected = [(3, rows[0][1]), (5, rows[2][1]), (5, rows[3][1]), (None, "no id at all")]
    assert sorted([(r.doc_id, r.text) for r in kept.collect()], key=str) == sorted(expected, key=str)


def test_large_groups_are_compared_in_pieces(spark, monkeypatch):
    monkeypatch.setattr("basketry.llm.simhash_dedup.TASK_ROWS", 7)
    base = [f"w{i}" for i in range(300)]
    docs = [(i, " ".join([*base[:i], "edited", *base[i + 1 :]])) for i in range(60)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    bits = {d: fingerprint(t.encode(), 4) for d, t in docs}
    assert {r.doc_id: r.component_id for r in near_duplicates(df).collect()} == groups_by_all_pairs(bits, 4)
