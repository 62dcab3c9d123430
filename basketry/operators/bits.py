"""Baskets as bits: one for each basket and item, packed by item.

An itemset's baskets are the AND of its items' bits, 64 baskets at a time, so
many itemsets are counted, or many rules applied, in one pass over the baskets.
Itemsets are rows of item numbers here.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Cells of the item-by-basket matrix that a task fills at a time, and words of bits that it combines at a time.
MOST_CELLS = 1 << 26
MOST_WORDS = 1 << 20


def step(n_items: int) -> int:
    """How many baskets to pack at a time."""
    return max(64, MOST_CELLS // max(1, n_items))


def pack(items: pa.ListArray, names: pa.Array) -> np.ndarray:
    """The bits of some baskets, one row for each of ``names``; other items are ignored."""
    row = np.repeat(np.arange(len(items)), pc.list_value_length(items).fill_null(0).to_numpy())
    item = pc.index_in(items.flatten(), names)
    known = item.is_valid().to_numpy(zero_copy_only=False)
    held = np.zeros((len(names), -(-len(items) // 64) * 64), bool)
    held[item.drop_null().to_numpy(), row[known]] = True
    return np.packbits(held, axis=1).view(np.uint64)


def unpack(bits: np.ndarray, names: pa.Array, n: int) -> pa.ListArray:
    """The items of ``n`` baskets in the order of ``names``."""
    held = np.unpackbits(np.ascontiguousarray(bits).view(np.uint8), axis=1, count=n).T
    item = np.nonzero(held)[1]
    ends = np.append(0, np.cumsum(held.sum(axis=1, dtype=np.int64)))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), names.take(pa.array(item)))


def parts(n_sets: int, bits: np.ndarray) -> list[np.ndarray]:
    """Places of itemsets, as many at a time as may be combined at once."""
    return np.array_split(np.arange(n_sets), max(1, -(-n_sets * bits.shape[1] // MOST_WORDS)))


def holders(bits: np.ndarray, sets: np.ndarray) -> np.ndarray:
    """The bits of the baskets that hold each of some itemsets of one size."""
    held = bits[sets[:, 0]]
    for column in sets.T[1:]:
        held &= bits[column]
    return held


def count(bits: np.ndarray, sets: np.ndarray) -> np.ndarray:
    """How many baskets hold each of some itemsets of one size."""
    counted = [np.bitwise_count(holders(bits, sets[some])).sum(axis=1, dtype=np.int64) for some in parts(len(sets), bits)]
    return np.concatenate(counted)
