"""Exact BPE encoding with word ends in linear time, and decoding.

An automaton finds the longest token that starts at each place of a word.  The
encoder strings such tokens together; two neighbours are right only if merging
their text on its own would give the same two, which their merge histories
tell.  If a token doesn't fit, the next shorter one is tried, and when none is
left the encoder steps back one token.
"""

from __future__ import annotations

import functools
import json
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from basketry.llm.token_counts import byte_letters, in_chunks, read_model

KNOWN_WORDS = 300_000

# The split pattern of lower-case word vocabularies with this pre-tokenizer.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class Codec:
    """Encodes texts with a vocabulary whose tokens mark the end of words."""

    def __init__(self, model: str) -> None:
        data = json.loads(model)
        vocab: dict[str, int] = data["model"]["vocab"]
        end = data["model"]["end_of_word_suffix"]
        # A word's last letter and its end mark count as one letter of their own.
        closed = lambda t: t[: -len(end) - 1] + chr(ord(t[-len(end) - 1]) + 1024) if t.endswith(end) and len(t) > len(end) else t
        letters = byte_letters()
        self._open = {b: c for b, c in enumerate(letters)}
        self._close = {b: chr(ord(c) + 1024) for b, c in enumerate(letters)}
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in data["model"]["merges"]]
        self._merge = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(pairs)}
        parts = {vocab[a + b]: (vocab[a], vocab[b], rank) for rank, (a, b) in enumerate(pairs)}
        texts = {closed(t): i for t, i in vocab.items() if i in parts or len(closed(t)) == 1}
        self._size = {i: len(t) for t, i in texts.items()}
        self._shorter = {
            i: next((texts[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in texts), None) for t, i in texts.items()
        }
        self._first, self._last = ({i: self._edge(i, parts, side) for i in self._size} for side in (0, 1))
        self._longest = ahocorasick.Automaton()
        for text, i in texts.items():
            self._longest.add_word(text[::-1], i)
        self._longest.make_automaton()
        special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self._special = special
        self._split = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")" if special else r"(?!)")
        self._words = regex.compile(WORDS)
        self._fits: dict[tuple[int, int], bool] = {}
        self._known: dict[str, bytes] = {}

    @staticmethod
    def _edge(token: int, parts: dict, side: int) -> list[tuple[int, float]]:
        """What stood at a token's edge while it was merged: each symbol with the rank that ended it."""
        out, until = [], float("inf")
        while True:
            out.append((token, until))
            if token not in parts:
                return out[::-1]
            until, token = parts[token][2], parts[token][side]

    def fits(self, a: int, b: int) -> bool:
        """True if no merge across their boundary comes before those that complete the two tokens."""
        known = self._fits.get((a, b))
        if known is None:
            left, right, i, j, known = self._last[a], self._first[b], 0, 0, True
            while True:
                (x, x_until), (y, y_until) = left[i], right[j]
                rank = self._merge.get((x, y))
                if rank is not None and rank < x_until and rank <= y_until:
                    known = False
                    break
                if i == len(left) - 1 and j == len(right) - 1:
                    break
                if x_until <= y_until:
                    i += 1
                else:
                    j += 1
            if len(self._fits) >= KNOWN_WORDS:
                self._fits = {}
            self._fits[a, b] = known
        return known

    def word(self, word: str) -> list[int]:
        """The ids of one word."""
        data = word.encode()
        text = "".join([self._open[b] for b in data[:-1]]) + self._close[data[-1]]
        n = len(text)
        longest: list[int | None] = [None] * n
        for end, token in self._longest.iter(text[::-1]):
            start = n - 1 - end
            if longest[start] is None or self._size[token] > self._size[longest[start]]:
                longest[start] = token
        tokens: list[int] = []
        dead = bytearray(n + 1)  # places from which no split of the rest can begin
        at, token = 0, longest[0]
        while at < n:
            while token is not None and (dead[at + self._size[token]] or (tokens and not self.fits(tokens[-1], token))):
                token = self._shorter[token]
            if token is None:
                dead[at] = 1
                token = tokens.pop()
                at -= self._size[token]
                token = self._shorter[token]
            else:
                tokens.append(token)
                at += self._size[token]
                token = longest[at] if at < n else None
        return tokens

    def encode(self, text: str) -> np.ndarray:
        """The ids of one text."""
        if len(self._known) > KNOWN_WORDS:
            self._known = {}
        out, known = [], self._known
        for part in self._split.split(text):
            if part in self._special:
                out.append(np.int32(self._special[part]).tobytes())
                continue
            lower = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            words = self._words.findall(lower)
            for word in set(words).difference(known):
                known[word] = np.array(self.word(word), "<i4").tobytes()
            out.append(b"".join(map(known.__getitem__, words)))
        return np.frombuffer(b"".join(out), "<i4")


@functools.lru_cache(maxsize=2)
def _codec(model: str) -> Codec:
    return Codec(model)


@functools.lru_cache(maxsize=2)
def _token_table(model: str) -> pa.LargeBinaryArray:
    """All tokens' bytes, each followed by a space, in one buffer with an offset for each id."""
    data = json.loads(model)
    names = data["model"]["vocab"] | {t["content"]: t["id"] for t in data["added_tokens"]}
    texts = [b""] * (max(names.values()) + 1)
    for name, i in names.items():
        texts[i] = name.encode() + b" "
    return pa.array(texts, pa.large_binary())


def decode_ids(ids: np.ndarray, table: pa.LargeBinaryArray) -> bytes:
    """The ids' tokens, joined by single spaces."""
    if not len(ids):
        return b""
    _, offsets, letters = table.take(pa.array(ids)).buffers()  # the tokens' bytes lie one after the other
    end = int(np.frombuffer(offsets, np.int64, len(ids) + 1)[-1])
    return letters.slice(0, end - 1).to_pybytes()


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """``(doc_id, ids)``: the token ids of every whole text.

    ``model_path`` is a lower-case BPE vocabulary with word ends in the
    tokenizers library's JSON form.  The ids are that library's, without added
    begin or end tokens; special tokens inside a text are recognised.  A null or
    empty text has no ids.  Characters newer than the library's Unicode tables
    may split differently.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_model(model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64())
            texts, at = [t or "" for t in batch.column("text").to_pylist()], 0
            for chunk in in_chunks(texts):
                found = [codec.encode(t) for t in chunk]
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([ids.slice(at, len(chunk)), lists], ["doc_id", "ids"])
                at += len(chunk)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """``(doc_id, ids, text)``: ``encode``'s rows with the text that the ids stand for.

    Tokens are joined by single spaces and keep their end-of-word marks and
    byte letters, as the vocabulary names no decoder.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(read_model(model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _token_table(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                lists = part.column("ids")
                ends = np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
                ids = lists.flatten().to_numpy()
                texts = [decode_ids(ids[a:b], table) for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
