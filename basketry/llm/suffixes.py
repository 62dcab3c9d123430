"""Sampled suffixes of texts, their sorted runs and the merge of such runs.

Sorting a suffix for every byte costs many times the text.  Two equal strings
of ``length`` bytes hold the same lowest-hashed gram at the same place, so it is
enough to sort the suffixes that begin at such grams (anchors), about one byte
in fourteen, each with the few bytes before it that its strings reach back to.
"""

from __future__ import annotations

import os

import numpy as np

from basketry.llm.common import mix

_HIGH, _LOW = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)


def gram_bytes(length: int) -> int:
    return 8 * max(1, length // 16)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def anchor_runs(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """The strings of ``length`` bytes inside the texts, as runs that share an anchor.

    Arrays ``(doc, anchor, first, last, gram_hash)``: the text's index, and the
    anchor's and the run's first and last starting positions in that text.
    Equal strings have equal grams and reach equally far back from their anchor.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    begins = np.concatenate([[0], np.cumsum(sizes)])
    data = b"".join(texts)
    gram = gram_bytes(length)
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    grams = len(data) - gram + 1
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    value = np.zeros(grams, np.uint64)
    for at in range(0, gram, 8):
        value = (value ^ words[at : at + grams]) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
    marks = (value & _HIGH) | np.arange(grams, dtype=np.uint64)  # ties go to the left
    anchor = (_sliding_min(marks, length - gram + 1) & _LOW).astype(np.int64)
    inside = np.ones(len(anchor) + 1, bool)
    for end in begins[1:-1]:  # strings that would cross into the next text
        inside[max(0, end - length + 1) : end] = False
    starts = np.flatnonzero(inside[:-1])
    if not len(starts):
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    anchor = anchor[starts]
    new = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = starts[np.append(new[1:], len(starts)) - 1]
    doc = np.searchsorted(begins, starts[new], side="right") - 1
    base = begins[doc]
    return doc, anchor[new] - base, starts[new] - base, last - base, mix(value[anchor[new]])


def _shared(a: bytes, b: bytes, known: int) -> int:
    """How many leading bytes two strings share, given that they share ``known``."""
    most = min(len(a), len(b))
    differ = int.from_bytes(a[known:most]) ^ int.from_bytes(b[known:most])
    return most - (differ.bit_length() + 7) // 8


def front_code(suffixes: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Ascending suffixes of at most 255 bytes as the length each shares with the
    one before it, its remaining length, and the remaining bytes."""
    shared, rest, before = bytearray(), [], b""
    for suffix in suffixes:
        n = _shared(before, suffix, 0)
        shared.append(n)
        rest.append(suffix[n:])
        before = suffix
    return bytes(shared), bytes(map(len, rest)), b"".join(rest)


class Run:
    """One front-coded run, read suffix by suffix."""

    __slots__ = ("shared", "sizes", "rest", "at", "offset", "suffix", "lcp", "index")

    def __init__(self, index: int, shared: bytes, sizes: bytes, rest: bytes) -> None:
        self.index, self.shared, self.sizes, self.rest = index, shared, sizes, rest
        self.at, self.offset, self.suffix, self.lcp = -1, 0, b"", 0
        self.step()

    def step(self) -> None:
        """Move to the next suffix; ``lcp`` is what it shares with the one just left."""
        self.at += 1
        if self.at == len(self.shared):
            self.suffix = None
            return
        self.lcp = self.shared[self.at]
        end = self.offset + self.sizes[self.at]
        self.suffix = self.suffix[: self.lcp] + self.rest[self.offset : end]
        self.offset = end


def merge_runs(runs: list[Run]):
    """Yield ``(run index, position in run, suffix, lcp)`` in ascending order,
    ``lcp`` being what a suffix shares with the one yielded before it.

    A tree of losers in which every entry knows how much it shares with the
    last winner that passed it.  Of two entries the one sharing more comes
    first, without a look at their bytes; only equal counts compare bytes, and
    then from that count onwards.
    """
    size = 1
    while size < len(runs):
        size *= 2
    losers: list[Run | None] = [None] * size

    def play(a: Run | None, b: Run | None) -> tuple[Run | None, Run | None]:
        if a is None or a.suffix is None:
            return b, a
        if b is None or b.suffix is None:
            return a, b
        if a.lcp != b.lcp:
            return (a, b) if a.lcp > b.lcp else (b, a)
        n = _shared(a.suffix, b.suffix, a.lcp)
        if a.suffix[n:] <= b.suffix[n:]:
            b.lcp = n
            return a, b
        a.lcp = n
        return b, a

    level: list[Run | None] = [*runs, *[None] * (size - len(runs))]
    node = size
    while len(level) > 1:
        node //= 2
        pairs = [play(level[i], level[i + 1]) for i in range(0, len(level), 2)]
        for i, (_, loser) in enumerate(pairs):
            losers[node + i] = loser
        level = [winner for winner, _ in pairs]
    top = level[0] if level else None
    while top is not None and top.suffix is not None:
        yield top.index, top.at, top.suffix, top.lcp
        node = (top.index + size) // 2
        top.step()
        while node:
            top, losers[node] = play(top, losers[node])
            node //= 2
