"""Removal of long strings that an earlier document already holds.

Documents are dealt into batches.  Batches first send the hashes of their
anchors (see ``suffixes``) to find the grams that more than one document holds.
Around those they cut suffixes, sort them, and exchange the sorted runs front
coded; each task merges the runs of its share of grams with a tree of losers
and finds the strings that also start in a document with a smaller id.  The
spans go back to the batches, which cut them out of the texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketry.llm.common import bucket_edges, pack_sorted, sorted_distinct, text_batches, unpack_sorted
from basketry.llm.suffixes import Run, anchor_runs, front_code, gram_bytes, merge_runs

CHUNK_BYTES = 256 << 10
NO_ID = np.iinfo(np.int64).max
SPAN = np.dtype([("doc", "<u4"), ("start", "<u4"), ("end", "<u4")])


def remove_repeats(docs: DataFrame, length: int = 50, as_text: bool = False) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts
    in a document with a smaller ``doc_id``.

    ``docs`` has ``doc_id``, ``text`` and any other columns.  The result has
    ``row`` (the input's columns as they were), ``kept`` (the remaining bytes),
    ``n_bytes``, ``n_removed`` and ``n_spans`` (separate cuts).  Matches never
    cross documents and are judged on the input, so a string's first holder
    keeps it whole.  With ``as_text``, ``kept`` is a string, without the
    characters of which a cut left only some bytes.

    A null text counts as empty; a null id counts as larger than any other.
    Repeated rows with one id don't remove each other, and texts shorter than
    ``length`` stay whole.  An empty table gives an empty result.
    """
    if not 16 <= length <= 120:
        raise ValueError("length must be between 16 and 120 bytes")
    batched, n = text_batches(docs)
    buckets = max(1, math.ceil(n / 2))
    row_type = batched.schema["row"].dataType

    def ask(table: pa.Table) -> pa.Table:
        return _ask(table, length, buckets)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        return _cut_suffixes(table, answers, length, buckets)

    def merge(table: pa.Table) -> pa.Table:
        return _merge(table, length)

    asked = batched.groupBy("batch").applyInArrow(ask, "batch int, bucket int, hashes binary, shared binary")
    answers = asked.groupBy("bucket").applyInArrow(_answer, "batch int, bucket int, shared binary")
    runs = batched.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(
        cut, "bucket int, batch int, shared binary, sizes binary, rest binary, places binary, ready binary"
    )
    spans = runs.groupBy("bucket").applyInArrow(merge, "batch int, spans binary")
    def remove(table: pa.Table, found: pa.Table) -> pa.Table:
        return _remove(table, found, length, as_text)

    out = StructType().add("row", row_type)
    for name, kind in (("kept", "string" if as_text else "binary"), ("n_bytes", "long"), ("n_removed", "long"), ("n_spans", "long")):
        out.add(name, kind)
    return batched.groupBy("batch").cogroup(spans.groupBy("batch")).applyInArrow(remove, out)


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """The documents with repeated strings cut from ``text``, same columns.

    Documents of which nothing is left go, unless they had no text to begin with.
    """
    found = remove_repeats(docs, length, as_text=True).where("n_removed = 0 or n_removed < n_bytes")
    text = F.when(F.col("row.text").isNotNull(), F.col("kept"))
    return found.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def _documents(table: pa.Table) -> tuple[list[bytes], np.ndarray, np.ndarray, list[int]]:
    """A batch's texts by id, the ids, the input positions, and which documents
    are whole copies of one with a smaller id.  Only the documents decide the order."""
    row = table["row"].combine_chunks()
    row = row.chunk(0) if isinstance(row, pa.ChunkedArray) else row
    ids = row.field("doc_id").cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False)
    order = np.lexsort((table["key"].to_numpy(), ids))
    texts = row.field("text").cast(pa.binary()).fill_null(b"").take(pa.array(order)).to_pylist()
    ids = ids[order]
    owners: dict[bytes, int] = {}
    copies = [d for d, (text, id_) in enumerate(zip(texts, ids.tolist())) if owners.setdefault(text, id_) != id_]
    return texts, ids, order, copies


def _chunks(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK_BYTES or i == len(texts) - 1:
            yield first, texts[first : i + 1]
            first, size = i + 1, 0


def _anchors(texts: list[bytes], copies: list[int], length: int) -> tuple[np.ndarray, ...]:
    """Anchor runs of all texts but the copies: (doc, anchor, first, last, gram_hash)."""
    texts = list(texts)
    for d in copies:
        texts[d] = b""
    parts = [(first, anchor_runs(chunk, length)) for first, chunk in _chunks(texts)]
    if not parts:
        return anchor_runs([], length)
    return (
        np.concatenate([first + runs[0] for first, runs in parts]).astype(np.int32),
        *[np.concatenate([runs[i] for _, runs in parts]).astype(np.int32) for i in (1, 2, 3)],
        np.concatenate([runs[4] for _, runs in parts]),
    )


def _ask(table: pa.Table, length: int, buckets: int) -> pa.Table:
    """A batch's distinct gram hashes by bucket, and which of them several of its own documents hold."""
    texts, ids, _, copies = _documents(table)
    doc, _, _, _, grams = _anchors(texts, copies, length)
    order = np.argsort(grams, kind="stable")  # ids ascend with doc, so the first and last are the extremes
    grams, owner = grams[order], ids[doc[order]]
    first = np.flatnonzero(np.diff(grams, prepend=~grams[:1]))
    shared = owner[first] != owner[np.append(first[1:], len(grams)) - 1] if len(first) else np.zeros(0, bool)
    grams = grams[first]
    edges = bucket_edges(grams, buckets)
    used = np.flatnonzero(np.diff(edges))
    batch = table["batch"][0].as_py()
    return pa.table({
        "batch": pa.array([batch] * len(used), pa.int32()),
        "bucket": pa.array(used, pa.int32()),
        "hashes": pa.array([pack_sorted(grams[edges[b] : edges[b + 1]]) for b in used], pa.binary()),
        "shared": pa.array([np.packbits(shared[edges[b] : edges[b + 1]]).tobytes() for b in used], pa.binary()),
    })


def _answer(table: pa.Table) -> pa.Table:
    """For each batch's hashes, in the order sent, whether more than one document holds them."""
    hashes = [unpack_sorted(x) for x in table["hashes"].to_pylist()]
    flags = [np.unpackbits(np.frombuffer(x, np.uint8), count=len(h)) for x, h in zip(table["shared"].to_pylist(), hashes)]
    grams = np.concatenate(hashes)
    order = np.argsort(grams, kind="stable")
    first = np.flatnonzero(np.diff(grams[order], prepend=~grams[order[:1]]))
    weight = np.add.reduceat(1 + np.concatenate(flags)[order].astype(np.int64), first)
    found = np.empty(len(grams), bool)
    found[order] = np.repeat(weight > 1, np.diff(np.append(first, len(grams))))
    ends = np.cumsum([len(h) for h in hashes])[:-1]
    return pa.table({
        "batch": table["batch"], "bucket": table["bucket"],
        "shared": pa.array([np.packbits(x).tobytes() for x in np.split(found, ends)], pa.binary()),
    })


def _cut_suffixes(table: pa.Table, answers: pa.Table, length: int, buckets: int) -> pa.Table:
    """Sorted, front-coded runs of a batch's suffixes at shared grams, by bucket.

    A suffix is what its strings cover after the anchor, then what they cover
    before it, backwards.  If the batch holds equal ones, only those of the
    smallest id are sent; the others are repeats already (``ready``).
    """
    names = ("bucket", "batch", "shared", "sizes", "rest", "places", "ready")
    if not table.num_rows:
        return pa.table({n: pa.array([], pa.int32() if n in names[:2] else pa.binary()) for n in names})
    texts, ids, _, copies = _documents(table)
    doc, anchor, first, last, grams = _anchors(texts, copies, length)
    known = sorted_distinct(grams)
    edges = bucket_edges(known, buckets)
    shared = np.zeros(len(known), bool)
    for bucket, bits in zip(answers["bucket"].to_pylist(), answers["shared"].to_pylist()):
        begin, end = edges[bucket], edges[bucket + 1]
        shared[begin:end] = np.unpackbits(np.frombuffer(bits, np.uint8), count=end - begin)
    at = np.searchsorted(known, grams)
    hit = np.flatnonzero(shared[at])
    target = np.searchsorted(edges, at[hit], side="right") - 1
    owners: dict[tuple[bytes, int], int] = {}
    sent: dict[int, list[tuple[bytes, int, int, int]]] = {}
    ready = []
    rows = zip(doc[hit].tolist(), anchor[hit].tolist(), first[hit].tolist(), last[hit].tolist(), target.tolist())
    id_of = ids.tolist()
    for d, a, f, l, bucket in rows:  # by ascending id
        text = texts[d]
        after = text[a : l + length]
        suffix = (after + text[f:a][::-1], len(after))
        if owners.setdefault(suffix, id_of[d]) != id_of[d]:
            ready.append((d, f, l + length))
        else:
            sent.setdefault(bucket, []).append((*suffix, d, a))
    place = np.dtype([("after", "u1"), ("doc", "<u4"), ("anchor", "<u4"), ("id", "<i8")])
    out = []
    batch = table["batch"][0].as_py()
    for bucket, entries in sent.items():
        entries.sort()
        places = np.array([(n, d, a, id_of[d]) for _, n, d, a in entries], place)
        out.append((bucket, batch, *front_code([e[0] for e in entries]), _planes(places), None))
    if ready:
        out.append((batch % buckets, batch, None, None, None, None, _joined(np.array(ready, SPAN)).tobytes()))
    columns = list(zip(*out)) if out else [()] * 7
    return pa.table({n: pa.array(c, pa.int32() if n in names[:2] else pa.binary()) for n, c in zip(names, columns)})


def _planes(places: np.ndarray) -> bytes:
    return b"".join(np.ascontiguousarray(places[n]).tobytes() for n in places.dtype.names)


def _places(data: bytes) -> tuple[np.ndarray, ...]:
    n = len(data) // 17
    return (
        np.frombuffer(data, "u1", n), np.frombuffer(data, "<u4", n, n),
        np.frombuffer(data, "<u4", n, 5 * n), np.frombuffer(data, "<i8", n, 9 * n),
    )


def _joined(spans: np.ndarray) -> np.ndarray:
    """Spans by document and start, those that overlap or touch made one."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort((spans["start"], spans["doc"]))]
    base = spans["doc"].astype(np.int64) << 32
    reach = np.maximum.accumulate(base + spans["end"])
    new = np.append(True, (base + spans["start"])[1:] > reach[:-1])
    first = np.flatnonzero(new)
    out = spans[first].copy()
    out["end"] = (reach[np.append(first[1:], len(spans)) - 1] & 0xFFFFFFFF).astype(np.uint32)
    return out


def _merge(table: pa.Table, length: int) -> pa.Table:
    """Merge a bucket's runs and return each batch's repeated spans."""
    found: dict[int, list[tuple[int, int, int]]] = {}
    whole: list[tuple[int, bytes]] = []
    runs, batches, places = [], [], []
    for r in table.to_pylist():
        if r["ready"] is not None:
            whole.append((r["batch"], r["ready"]))
        else:
            runs.append(Run(len(runs), r["shared"], r["sizes"], r["rest"]))
            batches.append(found.setdefault(r["batch"], []))
            places.append([x.tolist() for x in _places(r["places"])])
    gram = gram_bytes(length)
    marks = [bytes([back]) for back in range(length)]
    group: dict[tuple[bytes, int], list[tuple[int, int, int]]] = {}  # suffix -> (id, run, position)

    def settle() -> None:
        """Report the holders of the group's strings but the first of each."""
        owners = {suffix: min(holders)[0] for suffix, holders in group.items()}
        strings = {}
        oldest: dict[bytes, int] = {}  # a string and its anchor's place in it -> smallest id
        if len(group) > 1:
            for (suffix, after), owner in owners.items():
                strings[suffix, after] = own = [
                    suffix[: length - back] + suffix[after : after + back] + marks[back]
                    for back in range(length - after, len(suffix) - after + 1)
                ]
                for string in own:
                    if oldest.get(string, NO_ID) >= owner:
                        oldest[string] = owner
        for key, holders in group.items():
            suffix, after = key
            owner = owners[key]
            partly = [length - after + i for i, x in enumerate(strings.get(key, ())) if oldest[x] < owner]
            if len(holders) == 1 and not partly:
                continue
            for id_, run, at in holders:
                _, docs, anchors, _ = places[run]
                if id_ > owner:
                    batches[run].append((docs[at], anchors[at] - len(suffix) + after, anchors[at] + after))
                else:
                    batches[run].extend((docs[at], anchors[at] - b, anchors[at] - b + length) for b in partly)

    for run, at, suffix, lcp in merge_runs(runs):
        if lcp < gram and group:
            if len(group) > 1 or len(next(iter(group.values()))) > 1:
                settle()
            group = {}
        group.setdefault((suffix, places[run][0][at]), []).append((places[run][3][at], run, at))
    if group:
        settle()
    out = [(b, _joined(np.array(s, SPAN)).tobytes()) for b, s in found.items() if s] + whole
    return pa.table({"batch": pa.array([b for b, _ in out], pa.int32()), "spans": pa.array([s for _, s in out], pa.binary())})


def _remove(table: pa.Table, found: pa.Table, length: int, as_text: bool) -> pa.Table:
    """The batch's rows, with the bytes outside the found spans."""
    texts, _, order, copies = _documents(table)
    whole = np.array([(d, 0, len(texts[d])) for d in copies if len(texts[d]) >= length], SPAN)
    spans = _joined(np.concatenate([whole, np.frombuffer(b"".join(found["spans"].to_pylist()), SPAN)]))
    edges = np.searchsorted(spans["doc"], np.arange(len(texts) + 1))
    kept, removed, counts = [b""] * len(texts), np.zeros(len(texts), np.int64), np.diff(edges)
    for d, text in enumerate(texts):
        own = spans[edges[d] : edges[d + 1]]
        if len(own):
            removed[d] = int((own["end"].astype(np.int64) - own["start"]).sum())
            starts = [0, *own["end"].tolist()]
            text = b"".join(text[a:b] for a, b in zip(starts, [*own["start"].tolist(), len(text)]))
        kept[d] = text
    sizes = np.array([len(k) for k in kept], np.int64) + removed
    remaining = pa.array([k.decode(errors="ignore") for k in kept], pa.string()) if as_text else pa.array(kept, pa.binary())
    return pa.table({
        "row": table["row"].take(pa.array(order)), "kept": remaining,
        "n_bytes": sizes, "n_removed": removed, "n_spans": counts.astype(np.int64),
    })
