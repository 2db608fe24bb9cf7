"""A count-min sketch that finds hashes which occur twice or more.

Every task sketches its own hashes, the sketches are merged cell by cell, and
the cells counted twice or more become a bitmap of bounded size.  A sketch never
counts too low, so no repeated hash is missed; of the others some pass as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .text import mix

#: Rows of the sketch, and the most cells a row may have (as a power of two).
#: The bitmap that all tasks get takes ROWS * 2**MOST_BITS / 8 bytes, 96 MB.
#: Beyond some hundred million hashes the cells fill up, and more of the
#: hashes that occur once pass too.
ROWS = 3
MOST_BITS = 28
#: Cells of a row that are merged together (as a power of two).
PART_BITS = 22
#: Hashes that a task sketches before it hands the sketch on.
SKETCHED = 1 << 21

def _cells(values: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (mix(values + np.uint64(row)) >> np.uint64(64 - bits)).astype(np.int64)


def pack_cells(cells: np.ndarray) -> bytes:
    """Ascending numbers as steps of one byte each; a step of 255 goes on in the next byte."""
    carry, rest = np.divmod(np.diff(cells, prepend=0), 255)
    out = np.full(len(cells) + int(carry.sum()), 255, np.uint8)
    out[np.cumsum(carry + 1) - 1] = rest
    return out.tobytes()


def unpack_cells(packed: bytes) -> np.ndarray:
    steps = np.frombuffer(packed, np.uint8)
    return np.cumsum(steps, dtype=np.int64)[steps != 255]


def _sketch(hashes: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], bits: int) -> Callable:
    part_bits = min(bits, PART_BITS)

    def packed(values: np.ndarray) -> Iterator[pa.RecordBatch]:
        out: dict[str, list] = {"row": [], "part": [], "once": [], "again": []}
        for row in range(ROWS):
            cells = np.sort(_cells(values, row, bits))
            new = np.append(True, cells[1:] != cells[:-1])
            once, again = cells[new], np.unique(cells[~new])
            for part in range(1 << (bits - part_bits)):
                low, high = part << part_bits, (part + 1) << part_bits
                out["row"].append(row)
                out["part"].append(part)
                for name, c in (("once", once), ("again", again)):
                    a, b = np.searchsorted(c, (low, high))
                    out[name].append(pack_cells(c[a:b] - low))
        yield pa.RecordBatch.from_pydict(out, pa.schema(
            [("row", pa.int32()), ("part", pa.int32()), ("once", pa.binary()), ("again", pa.binary())]
        ))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for some in hashes(batches):
            held.append(some)
            n += len(some)
            if n >= SKETCHED:
                yield from packed(np.concatenate(held))
                held, n = [], 0
        if n:
            yield from packed(np.concatenate(held))

    return run


def _merge(part_bits: int) -> Callable:
    """Bitmaps of the cells that the sketches, sorted by part, count twice or more."""

    def bitmap(key: tuple, again: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [{"row": key[0], "part": key[1], "bitmap": np.packbits(again, bitorder="little").tobytes()}],
            pa.schema([("row", pa.int32()), ("part", pa.int32()), ("bitmap", pa.binary())]),
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for x in batch.to_pylist():
                key = x["row"], x["part"]
                if key != last:
                    if last:
                        yield bitmap(last, again)
                    seen, again = np.zeros(1 << part_bits, bool), np.zeros(1 << part_bits, bool)
                    last = key
                once = unpack_cells(x["once"])
                again[once[seen[once]]] = True
                again[unpack_cells(x["again"])] = True
                seen[once] = True
        if last:
            yield bitmap(last, again)

    return run


def repeated(rows: DataFrame, hashes: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], about: int) -> np.ndarray:
    """Bitmaps of the cells in which ``hashes`` of all ``rows`` fall twice or more.

    ``hashes`` turns batches into arrays of unsigned 64-bit numbers; ``about``
    is their expected number, which decides the size of the sketch.
    """
    bits = min(MOST_BITS, max(16, (2 * about).bit_length()))
    part_bits = min(bits, PART_BITS)
    merged = (
        rows.mapInArrow(_sketch(hashes, bits), "row int, part int, once binary, again binary")
        .repartition("row", "part")
        .sortWithinPartitions("row", "part")
        .mapInArrow(_merge(part_bits), "row int, part int, bitmap binary")
    )
    marks = np.zeros((ROWS, (1 << bits) // 8), np.uint8)
    width = (1 << part_bits) // 8
    for batch in merged.toArrow().to_batches():  # at most ROWS * 2**MOST_BITS bits
        for row, part, bitmap in zip(*(batch.column(i) for i in range(3))):
            at = part.as_py() * width
            marks[row.as_py(), at : at + width] = np.frombuffer(bitmap.as_buffer(), np.uint8)
    return marks


def marked(marks: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Indices of the hashes that may occur twice or more."""
    bits = (8 * marks.shape[1]).bit_length() - 1
    keep = np.arange(len(values))
    for row in range(ROWS):
        cells = _cells(values[keep], row, bits)
        keep = keep[(marks[row][cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1]
    return keep


#: Bits of a filter of ids.
ID_BITS = 21


def _id_cells(ids: np.ndarray) -> np.ndarray:
    return (mix(ids.view(np.uint64)) >> np.uint64(64 - ID_BITS)).astype(np.int64)


def id_filter(ids: DataFrame) -> np.ndarray:
    """Flags that are set for all ``id`` of a table, for use with ``maybe_in``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = np.zeros(1 << ID_BITS, bool)
        for batch in batches:
            flags[_id_cells(batch.column("id").to_numpy(zero_copy_only=False))] = True
        yield pa.RecordBatch.from_pydict({"cell": np.flatnonzero(flags)})

    flags = np.zeros(1 << ID_BITS, bool)
    cells = ids.select("id").mapInArrow(run, "cell long").distinct().toArrow()  # at most 2**ID_BITS rows
    flags[cells.column("cell").to_numpy()] = True
    return flags


def maybe_in(flags: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """Whether each row's ``id`` may be in the filtered table; if not, it surely isn't."""
    return flags[_id_cells(batch.column("id").to_numpy(zero_copy_only=False))]
