"""Words of whole Arrow text columns, found and hashed with array operations.

A slice of a column is joined into one byte array.  Word hashes are
differences of a running polynomial sum over its bytes, so their cost does not
depend on the number or length of the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; the arrays beside them take some 40 times that.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 5
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """64-bit values scrambled one to one, so that every bit depends on all."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of an odd 64-bit base, and of its inverse."""
    known = _powers.get(seed)
    if known is None or len(known[0]) <= n:
        base = (_BASE + 8 * 0x632BE59BD9B4E019 * seed) % 2**64
        size = max(n, SLICE_BYTES) + 1
        pair = []
        for factor in (base, pow(base, -1, 2**64)):
            run = np.full(size, factor, np.uint64)
            run[0] = 1
            pair.append(np.cumprod(run, dtype=np.uint64))
        known = _powers[seed] = (pair[0], pair[1])
    return known


def window_keys(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A hash of ``values[start:end]`` for each start and end."""
    up, down = powers(len(values), seed)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """256 flags that are set for the bytes in the given ranges, ends included."""
    flags = np.zeros(256, bool)
    for low, high in ranges:
        flags[low : high + 1] = True
    return flags


#: Space and the control characters from tab to carriage return.
SPACES = byte_class((0x20, 0x20), (0x09, 0x0D))
#: Every ASCII character but letters and digits.
NOT_ALPHANUMERIC = byte_class((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

_AS_IS = mix(np.arange(1, 257, dtype=np.uint64))
_LOWERED = _AS_IS.copy()
_LOWERED[65:91] = _AS_IS[97:123]


@dataclass
class Words:
    """The words of several texts: those of text i are ``first[i]`` to ``first[i + 1]``."""

    raw: np.ndarray
    values: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def keys(self, seed: int = 0) -> np.ndarray:
        return window_keys(self.values, self.start, self.end, seed)

    def prefix_keys(self, size: int) -> np.ndarray:
        """Hashes of the words' first ``size`` bytes, or of the whole word if it is shorter."""
        return window_keys(self.values, self.start, np.minimum(self.end, self.start + size))


def find_words(texts: pa.Array, separators: np.ndarray = SPACES, lower: bool = False) -> Words:
    """The runs of bytes that are no separators; ``lower`` equates A-Z with a-z."""
    parts = texts.cast(pa.binary()).to_pylist()
    raw = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
    begin = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(p) + 1 for p in parts], out=begin[1:])
    inside = np.zeros(len(raw) + 1, bool)
    inside[1:] = ~separators[raw]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    return Words(raw, (_LOWERED if lower else _AS_IS)[raw], np.searchsorted(start, begin), start, end)


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Rows of the batches, about ``most`` text bytes at a time, with their texts (null as empty)."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "")
        total = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, before + most, "right")))
            yield batch.slice(at, to - at), texts.slice(at, to - at)
            at = to


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows of sorted batches, cut between groups of equal keys only, with the edges of these groups."""
    held: list[pa.RecordBatch] = []
    last = None

    def cut() -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(held).combine_chunks()
        columns = [table.column(k).to_numpy() for k in keys]
        inner = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        return table, np.concatenate([[0], inner, [len(table)]])

    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        new = np.flatnonzero(np.any([c != c[-1] for c in columns], axis=0))
        begin = int(new[-1]) + 1 if len(new) else 0  # where the batch's last group begins
        if held and (begin or tuple(c[0] for c in columns) != last):
            if begin:
                held.append(batch.slice(0, begin))
            yield cut()
            held = []
        elif begin:
            held = [batch.slice(0, begin)]
            yield cut()
            held = []
        held.append(batch.slice(begin))
        last = tuple(c[-1] for c in columns)
    if held:
        yield cut()


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The runs of rows with equal keys, from batches that are sorted by them."""
    for table, edges in whole_groups(batches, keys):
        for low, high in zip(edges[:-1], edges[1:]):
            yield table.slice(low, high - low)
