"""The corpus jobs over a small data folder: every column against a plain computation."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from basketry.llm import queries

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def tokenizers() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def invented() -> dict[str, tuple[str, list[tuple]]]:
    """Invented documents: ordinary and insulting ones, copies, near copies, shared passages and odd rows."""
    rng = random.Random(21)
    words = ["".join(rng.choice("abcdefghiklmnorstu") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words).capitalize() if rng.random() < 0.1 else rng.choice(words) for _ in range(n))
    passage, texts, toxic = prose(60), [], []
    for i in range(160):
        toxic.append(int(i % 4 == 0))
        text = prose(rng.randint(30, 90))
        if toxic[-1]:
            text = re.sub(r"\b(\w+ \w+ \w+)\b", r"\1 zorgface", text, count=8)
        texts.append(text + (" " + passage if i % 9 == 1 else ""))
    texts += [texts[2], texts[2], texts[3] + " end", None, "", " \n", "é 日本 <s> !", "Word"]
    sources = ["web", "Books", None, "é"]
    docs = [(i * 3, t, "xx", sources[rng.choice([0, 0, 0, 1, 2, 3])], None if t is None else len(t)) for i, t in enumerate(texts)]
    bench = [(7, " ".join(texts[5].split()[3:25])), (8, prose(30)), (10, "word"), (11, None)]
    vectors = np.random.default_rng(3).normal(size=(90, 8)).astype(np.float32).tolist()
    vectors += [vectors[0], [v * 1.01 + 0.01 for v in vectors[1]], [0.0] * 8, None]
    return {
        "documents": (DOCUMENTS, docs),
        "labels": ("doc_id long, quality int, toxic int", [(d[0], 1, t) for d, t in zip(docs, toxic)]),
        "benchmark": ("item_id long, text string", bench),
        "embeddings": ("vec_id long, embedding array<float>, label string", [(i, v, "ab"[i // 80 % 2] if i < 90 else "a") for i, v in enumerate(vectors)]),
    }


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    for name, (schema, rows) in invented().items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


DOCS = {d[0]: d for d in invented()["documents"][1]}


def by_id(df, key: str = "doc_id") -> dict:
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_benchmark_passages(spark, data):
    items = {i: WORDS.findall(lower(t)) for i, t in invented()["benchmark"][1]}
    windows = [(str(i), w[a : a + 10]) for i, w in items.items() if w for a in range(max(1, len(w) - 9))]
    got = by_id(queries.benchmark_passages(spark, data))
    assert got.keys() == DOCS.keys() and any(r.contaminated for r in got.values())
    for doc_id, (_, text, *_) in DOCS.items():
        words = WORDS.findall(lower(text))
        found = [(item, at, len(w)) for item, w in windows for at in range(len(words) - len(w) + 1) if words[at : at + len(w)] == w]
        hit, ids = {i for _, at, n in found for i in range(at, at + n)}, sorted({i for i, *_ in found})
        assert tuple(got[doc_id]) == (doc_id, len(words), len(hit), len(ids), sha(",".join(ids)), bool(hit))


def test_benchmark_like_documents(spark, data):
    got = by_id(queries.benchmark_like_documents(spark, data))
    assert got.keys() == DOCS.keys()
    enough = [r for r in got.values() if len(WORDS.findall(lower(DOCS[r.doc_id][1]))) >= 20]
    best = sorted(enough, key=lambda r: (-r.score, r.doc_id))[: len(enough) // 10]
    assert {r.doc_id: r["rank"] for r in got.values() if r["rank"]} == {r.doc_id: i + 1 for i, r in enumerate(best)}


def test_dataset_manifest(spark, data):
    got = by_id(queries.dataset_manifest(spark, data))
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    for doc_id, (_, text, lang, source, n) in DOCS.items():
        r = got[doc_id]
        assert r.leaf == sha("".join(map(field, (doc_id, source, lang, n, text))))
        changed = zlib.crc32(str(doc_id).encode()) % 5 == 0 and text is not None and lower(text) != text
        assert r.verified == (not changed) == (r.folded_root == r.root)
    assert len({r.root for r in got.values()}) == 1 and len({r.subroot for r in got.values()}) == 4


def test_near_documents(spark, data):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(d[1]) for i, d in DOCS.items()}
    group = {i: i for i in DOCS}
    for i in sorted(DOCS):
        for j in sorted(DOCS):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = by_id(queries.near_documents(spark, data))
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{prints[i]:016x}", group[i]) for i in DOCS}


def test_repeated_strings(spark, data):
    first, got = {}, by_id(queries.repeated_strings(spark, data))
    for doc_id in sorted(DOCS):
        text = (DOCS[doc_id][1] or "").encode()
        gone = {j for i in range(len(text) - 49) if first.setdefault(text[i : i + 50], doc_id) < doc_id for j in range(i, i + 50)}
        spans = sum(i - 1 not in gone for i in gone)
        assert tuple(got[doc_id]) == (doc_id, len(text), len(gone), spans, sha(bytes(b for i, b in enumerate(text) if i not in gone)))


def test_tokens_and_ids(spark, data):
    from tokenizers import Tokenizer

    folder = tokenizers()
    count, encode = (Tokenizer.from_file(f"{folder}/{name}") for name in ("byte_bpe_50k.json", "word_bpe_49k.json"))
    tokens, ids = by_id(queries.document_tokens(spark, data, folder)), by_id(queries.document_ids(spark, data, folder))
    for doc_id, (_, text, *_) in DOCS.items():
        n = len(count.encode(text or "", add_special_tokens=False).ids)
        assert tuple(tokens[doc_id]) == (doc_id, len((text or "").encode()), n, n > 1024)
        found = encode.encode(text or "", add_special_tokens=False).ids
        assert tuple(ids[doc_id]) == (doc_id, len(found), sha(" ".join(map(str, found))), sha(encode.decode(found, skip_special_tokens=False)))


def test_toxic_documents(spark, data):
    got = by_id(queries.toxic_documents(spark, data))
    assert got.keys() == DOCS.keys()
    toxic = {i for i, _, t in invented()["labels"][1] if t}
    for i, r in got.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)
    held_out = [i for i in got if got[i].held_out]
    assert np.mean([got[i].predicted == (i in toxic) for i in held_out]) > 0.9


def test_even_shards_and_source_mix(spark, data):
    shards, mix = by_id(queries.even_shards(spark, data)), by_id(queries.source_mix(spark, data))
    assert shards.keys() == mix.keys() == DOCS.keys()
    members = {}
    for i, (_, text, _, source, _) in DOCS.items():
        r = shards[i]
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len((text or "").encode()) + 16, zlib.crc32((text or "").encode()), "rows", None)
        members.setdefault(r.shard, []).append(r.slot)
        words = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        assert mix[i]["size"] == words and mix[i].taken <= 3 * words and (not words or mix[i].taken % words == 0)
        own = [d[0] for d in DOCS.values() if d[3] == source]
        assert mix[i].source_size == sum(mix[j]["size"] for j in own)
        assert abs(sum(mix[j].taken for j in own) - mix[i].target) <= 150
    assert sorted(members) == list(range(40)) and all(sorted(s) == list(range(len(s))) for s in members.values())
    assert max(map(len, members.values())) - min(map(len, members.values())) <= 1


def test_vectors(spark, data):
    rows = {i: (np.array(v, np.float32).astype(np.float64), label) for i, v, label in invented()["embeddings"][1] if v and any(v)}
    near = {i: [j for j, (w, other) in rows.items() if j != i and other == label and v @ w / np.sqrt(v @ v * (w @ w)) >= 0.93] for i, (v, label) in rows.items()}
    links = by_id(queries.near_vectors(spark, data), "vec_id")
    assert len(links) == 94
    for i, r in links.items():
        reached, todo = {i}, [i]
        while todo:
            new = set(near.get(todo.pop(), [])) - reached
            reached, todo = reached | new, todo + list(new)
        assert (r.n_links, r.component_id, r.kept) == (len(near.get(i, [])), min(reached), min(reached) == i)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in queries.nearest_vectors(spark, data).collect()}
    for q in (i for i in rows if i % 20 == 0):
        best = sorted((-float(rows[q][0] @ v), i) for i, (v, _) in rows.items() if i != q)[:20]
        assert [got[q, n + 1][0] for n in range(20)] == [i for _, i in best]
        assert [got[q, n + 1][1] for n in range(20)] == pytest.approx([-s for s, _ in best], abs=1e-12)


def test_language_scores_cover_all_documents(spark, data):
    assert by_id(queries.language_scores(spark, data)).keys() == DOCS.keys()


def test_pipeline(spark, data, tmp_path):
    """The chain keeps clean documents, drops toxic ones and copies, and takes odd, repeated and no rows."""
    tokenizers()
    out = corpus_pipeline.run(spark, data)
    kept, toxic = {r.doc_id for r in out.collect()}, {i for i, _, t in invented()["labels"][1] if t}
    assert "ids" in out.columns and not kept & toxic and len(kept & {6, 480, 483}) <= 1
    docs = spark.read.parquet(f"{data}/documents.parquet")
    for name, rows in (("none", docs.limit(0)), ("odd", docs.union(docs.limit(20)).selectExpr("nullif(doc_id, 9) doc_id", "text", "lang", "source", "n_chars", "'x' key", "1 size"))):
        rows.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.read.parquet(f"{data}/labels.parquet").limit(0 if name == "none" else 1000).write.parquet(f"{tmp_path}/{name}/labels.parquet")
        assert (corpus_pipeline.run(spark, f"{tmp_path}/{name}").count() > 0) == (name == "odd")
