"""Removal of word passages that also occur earlier in the collection.

A window is a fixed number of consecutive words.  Most windows occur once, so a
count-min sketch goes first: every task sketches its own texts, the sketches
are merged cell by cell, and the cells counted twice or more become a bitmap
of bounded size.  Windows that overlap mostly share their anchor, the part of
them with the smallest hash, and equal windows have equal anchors, so only these
are sketched: one for about every five windows.  A sketch never counts too low, so a
second pass over the texts loses no repeated window when it keeps only those
whose anchor has all its cells set.  These are grouped exactly, by 96 bits of
hash, to find each one's first place.  They travel packed, thousands to a row, with
equal bytes of the numbers side by side, where compression finds them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sketch import id_filter, marked, maybe_in, repeated
from .storage import stored
from .text import Words, find_words, mix, sorted_groups, text_slices, window_keys

#: Stands for a null id, which comes after all others.
LAST_ID = 2**63 - 1
#: Windows that a task compares before it hands on the first of each.
COMPARED = 1 << 18
#: Most windows of a bucket, about, if all were repeated.
BUCKET_WINDOWS = 1 << 20
#: Groups of texts in which repeats are put together (as a power of two).
TEXT_GROUP_BITS = 10
WINDOW = ["key_a", "key_b", "ids", "places", "gone"]


def _anchor_words(words: int) -> int:
    """Words of an anchor; longer ones are rarer by chance, shorter ones are shared by more windows."""
    return -(-3 * words // 5)


def _windows(found: Words, keys: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of the first word of every window that lies in one text, the hash of its anchor, and all anchors once."""
    last = np.repeat(found.first[1:], np.diff(found.first))
    start = np.flatnonzero(np.arange(len(keys)) + words <= last)
    if not len(start):
        return start, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    size = _anchor_words(words)
    begin = np.arange(len(keys) - size + 1)
    parts = window_keys(keys, begin, begin + size)
    least = parts[start]
    for step in range(1, words - size + 1):
        least = np.minimum(least, parts[start + step])
    chosen = np.zeros(len(parts), bool)
    for step in range(words - size + 1):
        chosen[start[parts[start + step] == least] + step] = True
    return start, least, parts[chosen]


def _anchors(words: int) -> Callable:
    """The anchors of all windows, each place once however many windows share it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, texts in text_slices(batches):
            found = find_words(texts)
            yield _windows(found, found.keys(), words)[2]

    return run


def _later(a: np.ndarray, b: np.ndarray, ids: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether each window, told by two hashes, also stands at an earlier place among those given."""
    order = np.lexsort((places, ids, b, a))
    same = np.append(False, (a[order][1:] == a[order][:-1]) & (b[order][1:] == b[order][:-1]))[: len(a)]
    # The same place may come twice, from repeated rows; it isn't earlier than itself.
    first = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
    later = np.zeros(len(a), bool)
    later[order] = (ids[first] != ids[order]) | (places[first] != places[order])
    return later


def _packed(key: str, bucket: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each bucket, with the bytes of its values: the lowest of all, then the next ones.

    Only the first column keeps high bytes that are zero in all its values, so its length tells their number.
    """
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    edges = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(bucket))
    packed = {}
    for name, values in columns.items():
        size = -(-int(values.view(np.uint64).max()).bit_length() // 8) if packed else 8
        parts = values[order].view(np.uint8).reshape(-1, 8)[:, : max(size, 1)]
        packed[name] = [parts[low:high].T.tobytes() for low, high in zip(edges[:-1], edges[1:])]
    return pa.RecordBatch.from_pydict({key: bucket[edges[:-1]], **packed})


def _unpacked(rows: pa.Table | pa.RecordBatch, columns: list[str]) -> Iterator[np.ndarray]:
    edges = np.cumsum([0, *(len(p) // 8 for p in rows.column(columns[0]).to_pylist())])
    for name in columns:
        values = np.zeros((edges[-1], 8), np.uint8)
        for part, low, high in zip(rows.column(name).to_pylist(), edges[:-1], edges[1:]):
            found = np.frombuffer(part, np.uint8).reshape(-1, high - low)
            values[low:high, : len(found)] = found.T
        yield values.view(np.int64).ravel()


def _repeated_windows(words: int, marks, buckets: int) -> Callable:
    """The windows that may be repeated: both hashes, id and place, packed by buckets of the first hash.

    Of equal windows that a task meets together only the first goes on.  For the
    others the answer is known; runs of them are one entry without hashes, with their number
    as ``gone``.
    """

    def reduced(parts: list[list[np.ndarray]]) -> pa.RecordBatch:
        a, b, ids, places = (np.concatenate(x) for x in zip(*parts))
        gone = _later(a, b, ids, places)
        runs = np.flatnonzero(gone)
        runs = runs[np.lexsort((places[runs], ids[runs]))]
        begin = np.flatnonzero(np.append(True, (np.diff(places[runs]) != 1) | (np.diff(ids[runs]) != 0))[: len(runs)])
        length = np.diff(np.append(begin, len(runs)))
        rows = np.concatenate([np.flatnonzero(~gone), runs[begin]])
        number = np.concatenate([np.zeros(len(rows) - len(begin), np.int64), length])
        # Entries that are settled need not meet others of their window, so they go with their text.
        key = np.where(number > 0, mix(ids[rows].view(np.uint64)), a[rows].view(np.uint64))
        hashes = (np.where(number > 0, 0, x[rows]) for x in (a, b))
        return _packed(
            "bucket", (key & np.uint64(buckets - 1)).astype(np.int64), dict(zip(WINDOW, (*hashes, ids[rows], places[rows], number)))
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for rows, texts in text_slices(batches):
            found = find_words(texts)
            keys = found.keys()
            start, anchors, _ = _windows(found, keys, words)
            start = start[marked(marks.value, anchors)]
            if not len(start):
                continue
            keys = window_keys(keys, start, start + words)
            of = np.searchsorted(found.first, start, "right") - 1
            second = window_keys(found.keys(1), start, start + words, 1) >> np.uint64(32)
            version = rows.column("version").to_numpy().astype(np.int64)[of]
            ids = rows.column("id").to_numpy(zero_copy_only=False)[of]
            places = (version << 32) + (start - found.first[of])
            held.append([keys.view(np.int64), second.view(np.int64), ids, places])
            n += len(start)
            if n >= COMPARED:
                yield reduced(held)
                held, n = [], 0
        if n:
            yield reduced(held)

    return run


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The later places of each window, from whole buckets of windows, packed by groups of texts."""
    for bucket in sorted_groups(batches, ["bucket"]):
        a, b, ids, places, gone = _unpacked(bucket, WINDOW)
        out = gone > 0
        rest = np.flatnonzero(~out)
        out[rest] = _later(a[rest], b[rest], ids[rest], places[rest])
        if out.any():
            columns = {"ids": ids[out], "places": places[out], "gone": gone[out]}
            group = mix(ids[out].view(np.uint64)) >> np.uint64(64 - TEXT_GROUP_BITS)
            yield _packed("texts", group.astype(np.int64), columns)


def _ranges(words: int) -> Callable:
    """A row for each text, with the first and next-after-last words of what goes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["texts"]):
            ids, places, gone = _unpacked(group, WINDOW[2:])
            order = np.lexsort((places, ids))
            ids, places, gone = ids[order], places[order], gone[order]
            version, begin = places >> 32, places & 0xFFFFFFFF
            text = np.cumsum(np.append(False, (np.diff(ids) != 0) | (np.diff(version) != 0)))
            # Texts are set apart by more than any has words, so no range reaches into the next one.
            apart = text << 33
            end = np.maximum.accumulate(begin + apart + np.maximum(gone, 1) - 1 + words)
            new = np.append(True, begin[1:] + apart[1:] > end[:-1])
            last = np.append(new[1:], True)
            first = np.flatnonzero(np.append(True, np.diff(text[new]) != 0))
            edges = pa.array(np.append(first, new.sum()), pa.int32())
            lists = (pa.ListArray.from_arrays(edges, pa.array(x)) for x in (begin[new], (end - apart)[last]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[new][first]), pa.array(version[new][first], pa.int32()), *lists], ["id", "version", "begins", "ends"]
            )

    return run


def _some_texts(flags, wanted: bool) -> Callable:
    """The texts that may have something to remove, or all others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in text_slices(batches):
            yield rows.filter(pa.array(maybe_in(flags.value, rows) == wanted))

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, _ in text_slices(batches):
        out: dict[str, list] = {"n_words": [], "n_removed": [], "kept": []}
        for text, begins, ends in zip(*(rows.column(c).to_pylist() for c in ("text", "begins", "ends"))):
            kept = (text or "").encode().split()
            n = len(kept)
            for begin, end in zip(reversed(begins or []), reversed(ends or [])):
                del kept[begin:end]
            out["n_words"].append(n)
            out["n_removed"].append(n - len(kept))
            out["kept"].append(b" ".join(kept).decode())
        yield pa.RecordBatch.from_arrays([rows.column("own_id"), *map(pa.array, out.values())], ["id", *out])


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 20) -> DataFrame:
    """Every text without the passages that occur earlier: id, ``n_words``, ``n_removed`` and ``kept``.

    Words are runs of anything but spaces, tabs and line ends, taken as they
    are.  A word goes when a window of ``words`` words around it also starts
    at an earlier place: in a document with a smaller id, or earlier in the
    same one.  Windows are judged on the input, not on what is left.  ``kept``
    joins the remaining words by single spaces.

    A null text has no words.  Texts shorter than a window stay whole.  Rows
    that are equal in id and text count as one document and are treated
    alike; different texts under one id are ordered by a hash.  A null id is
    like one that is larger than all others.  Other columns are not looked at.
    An empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(LAST_ID)).alias("id"),
        F.col(id_column).cast("long").alias("own_id"),
        F.col(text_column).alias("text"),
        F.bitwise_not(F.hash(text_column)).bitwiseAND(F.lit(2**31 - 1)).alias("version"),
    )
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A word takes about six bytes, and anchors are as far apart as chance puts the smallest of their hashes.
    marks = repeated(texts.select("text"), _anchors(words), size // 3 // (words - _anchor_words(words) + 2))
    buckets = 1 << max(6, (size // 6 // BUCKET_WINDOWS).bit_length())
    windows = texts.drop("own_id").mapInArrow(
        _repeated_windows(words, spark.sparkContext.broadcast(marks), buckets),
        "bucket long, key_a binary, key_b binary, ids binary, places binary, gone binary",
    )
    # A task hands on one entry of each window at most, so no window has many.
    # Buckets are dealt to as many tasks, whose memory then doesn't depend on the session's settings.
    repeats = windows.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(
        _repeats, "texts long, ids binary, places binary, gone binary"
    )
    later = repeats.repartition("texts").sortWithinPartitions("texts").mapInArrow(
        _ranges(words), "id long, version int, begins array<long>, ends array<long>"
    )
    later = stored(later, "passages")
    # Most texts stay whole; only the others are moved to what they lose.
    flags = spark.sparkContext.broadcast(id_filter(later))
    fields = "id long, own_id long, text string, version int"
    touched = texts.mapInArrow(_some_texts(flags, True), fields).join(later, ["id", "version"], "left")
    whole = texts.mapInArrow(_some_texts(flags, False), fields)
    none = F.lit(None).cast("array<long>")
    return (
        touched.select("own_id", "text", "begins", "ends")
        .union(whole.select("own_id", "text", none, none))
        .mapInArrow(_cut, "id long, n_words long, n_removed long, kept string")
        .withColumnRenamed("id", id_column)
    )
