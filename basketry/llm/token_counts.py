"""Token counts of whole texts under a byte-level BPE vocabulary, without building tokens.

Texts fall into pre-tokens.  Those not met before are held as one flat array of
symbols, and every round merges each pre-token's lowest-ranked pair, wherever it
stands in it, in all pre-tokens at once.  What is left is counted.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
from pyspark.sql import DataFrame

CHUNK_CHARS = 1 << 20
KNOWN_PIECES = 400_000
NEVER = np.iinfo(np.int64).max

# The split pattern of byte-level BPE vocabularies with this pre-tokenizer.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_model(path: str) -> str:
    """A tokenizer's JSON file, read once by the caller and sent along with the work."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class Counter:
    """Counts a text's tokens; pre-tokens keep their count between texts."""

    def __init__(self, model: str) -> None:
        data = json.loads(model)
        vocab, merges = data["model"]["vocab"], data["model"]["merges"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        left, right, made = (np.array([vocab[x] for x in c], np.int64) for c in (*zip(*pairs), [a + b for a, b in pairs]))
        keys = (left << 32) | right
        self._order = np.argsort(keys, kind="stable")
        self._keys, self._made = keys[self._order], made
        self._bytes = np.array([vocab[c] for c in byte_letters()], np.int64)
        special = [regex.escape(t["content"]) for t in data["added_tokens"]]
        self._special = regex.compile("|".join(sorted(special, key=len, reverse=True)) if special else r"(?!)")
        self._pieces = regex.compile(PIECES)
        self._known: dict[str, int] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left << 32) | right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._order[at], NEVER)

    def merged(self, pieces: list[str]) -> np.ndarray:
        """How many symbols each pre-token keeps once no pair can merge."""
        data = [p.encode() for p in pieces]
        sizes = np.array([len(d) for d in data], np.int64)
        counts = sizes.copy()
        symbols = self._bytes[np.frombuffer(b"".join(data), np.uint8)]
        owner = np.repeat(np.arange(len(data)), sizes)
        ranks = np.full(len(symbols), NEVER)  # of the pair that begins at each symbol
        inner = np.flatnonzero(owner[:-1] == owner[1:])
        ranks[inner] = self._ranks(symbols[inner], symbols[inner + 1])
        while len(symbols):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            least = np.minimum.reduceat(ranks, first)
            live = least != NEVER
            spans = np.diff(np.append(first, len(owner)))
            counts[owner[first]] = spans
            keep = np.repeat(live, spans)  # finished pre-tokens leave the arrays
            symbols, owner, ranks = symbols[keep], owner[keep], ranks[keep]
            if not len(symbols):
                break
            merge = np.flatnonzero(ranks == np.repeat(least[live], spans[live]))
            run = np.flatnonzero(np.diff(merge, prepend=-2) != 1)  # of a, a, a only every other pair merges
            place = np.arange(len(merge)) - np.repeat(run, np.diff(np.append(run, len(merge))))
            merge = merge[place % 2 == 0]
            symbols[merge] = self._made[ranks[merge]]
            keep = np.ones(len(symbols), bool)
            keep[merge + 1] = False
            at = np.cumsum(keep)[merge] - 1
            symbols, owner, ranks = symbols[keep], owner[keep], ranks[keep]
            changed = np.unique(np.append(at, at[at > 0] - 1))
            ranks[changed] = NEVER
            changed = changed[changed + 1 < len(symbols)]
            changed = changed[owner[changed] == owner[changed + 1]]
            ranks[changed] = self._ranks(symbols[changed], symbols[changed + 1])
        return counts

    def count(self, texts: list[str]) -> list[int]:
        parts, specials = [], []
        for text in texts:
            pieces = self._special.split(text)
            specials.append(len(pieces) - 1)
            found = self._pieces.findall(pieces[0])
            for piece in pieces[1:]:
                found += self._pieces.findall(piece)
            parts.append(found)
        new = list(set().union(*parts).difference(self._known))
        if len(self._known) + len(new) > KNOWN_PIECES:
            self._known = {}
            new = list(set().union(*parts))
        self._known.update(zip(new, self.merged(new).tolist()))
        known = self._known.__getitem__
        return [n + sum(map(known, found)) for n, found in zip(specials, parts)]


@functools.lru_cache(maxsize=2)
def _counter(model: str) -> Counter:
    return Counter(model)


def in_chunks(texts: list[str], chars: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """Runs of whole texts of about ``chars`` characters together."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size >= chars:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def token_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every whole text.

    ``model_path`` is a byte-level BPE vocabulary in the tokenizers library's
    JSON form; the counts are that library's, without added begin or end tokens
    and with special tokens inside a text recognised.  A null text counts as
    empty.  Characters newer than the library's Unicode tables may split
    differently.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_model(model_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            sizes = batch.column("text").cast(pa.binary()).fill_null(b"")
            tokens = [n for chunk in in_chunks(texts) for n in counter.count(chunk)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").cast(pa.int64()),
                "n_bytes": pa.compute.binary_length(sizes).cast(pa.int64()), "n_tokens": pa.array(tokens, pa.int64()),
            })

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
