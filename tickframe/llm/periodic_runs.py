"""Runs of words that repeat with a fixed period, found and collapsed.

A run is a stretch of words in which each equals the one a period earlier, such as a
line that a broken page prints fifty times.  Most text has none, so each text is first
split: a word that occurs less often in a segment than a run needs repeats can't be
part of a run there, and cuts the segment in two.  The halves are judged anew by
their own counts until nothing changes.

What survives is scanned for lags.  A run of four periods or more covers one of the
words at 0, q, 2q and so on, for its period q, together with the three periods that
follow.  Hashes of word windows therefore test a lag at one word in q only, and a
segment of n words takes about n log n comparisons.  Stretches found this way are then
measured word by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import find_words, text_slices, window_keys

#: Windows that are compared at once.
COMPARED = 1 << 19


def frequent_segments(values: np.ndarray, segment: np.ndarray, repeats: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that are left by splitting, and the segment of each.

    ``segment`` ascends.  A segment that shrank is looked at again; one that
    didn't is stable.
    """
    place = np.arange(len(values))
    stable: list[tuple[np.ndarray, np.ndarray]] = []
    while len(place):
        order = np.lexsort((values[place], segment))
        word, own = values[place[order]], segment[order]
        edges = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (own[1:] != own[:-1]), [True]]))
        often = np.empty(len(place), bool)
        often[order] = np.repeat(np.diff(edges) >= repeats, np.diff(edges))
        shrunk = np.zeros(segment[-1] + 1, bool)
        shrunk[segment[~often]] = True
        done = ~shrunk[segment]
        stable.append((place[done], segment[done]))
        place, segment = place[often & ~done], segment[often & ~done]
        new = np.concatenate([[True], (np.diff(place) != 1) | (np.diff(segment) != 0)])[: len(place)]
        length = np.diff(np.append(np.flatnonzero(new), len(place)))
        keep = np.repeat(length >= least, length)
        place, segment = place[keep], (np.cumsum(new) - 1)[keep]
    place = np.concatenate([p for p, _ in stable]) if stable else place
    order = np.argsort(place)
    place = place[order]
    # Segments that touched were cut apart by another text, so a run can't cross their edge.
    owner = np.concatenate([s + (i << 40) for i, (_, s) in enumerate(stable)])[order] if stable else segment
    return place, np.cumsum(np.concatenate([[0], (np.diff(place) != 1) | (np.diff(owner) != 0)]))[: len(place)]


def _equal_words(values: np.ndarray, begin: int, end: int, lag: int, step: int) -> int:
    """How many words from ``begin`` on, forwards or backwards, equal the one ``lag`` later."""
    total, size = 0, 64
    room = end - lag - begin if step > 0 else begin + 1
    while total < room:
        size = min(2 * size, room - total)
        at = begin + step * (total + np.arange(size))
        other = np.flatnonzero(values[at] != values[at + lag])
        if len(other):
            return total + int(other[0])
        total += size
    return total


def periodic_runs(values: np.ndarray, repeats: int, least: int) -> np.ndarray:
    """All runs in one segment as rows of start, length and smallest period."""
    n = len(values)
    longest = n // repeats
    lags = np.arange(1, longest + 1)
    tested = (n - 3 * lags) // lags + 1
    hits = []
    for group in np.split(lags, np.flatnonzero(np.diff(np.cumsum(tested) // COMPARED)) + 1):
        count = tested[group - 1]
        lag = np.repeat(group, count)
        at = (np.arange(len(lag)) - np.repeat(np.cumsum(count) - count, count)) * lag
        same = (values[at] == values[at + lag]) & (values[at] == values[at + 2 * lag])
        at, lag = at[same], lag[same]
        same = window_keys(values, at, at + 2 * lag) == window_keys(values, at + lag, at + 3 * lag)
        at, lag = at[same], lag[same]
        first = np.concatenate([[True], (np.diff(at) != lag[1:]) | (np.diff(lag) != 0)])[: len(at)]
        hits.append(np.column_stack([lag[first], at[first]]))
    reach = np.zeros(n, np.int64)
    runs = []
    for lag, at in np.concatenate(hits).tolist() if hits else []:
        if reach[at] >= at + 3 * lag:
            continue  # inside a stretch with a period that divides this one
        start = at - _equal_words(values, at - 1, n, lag, -1) if at else 0
        end = at + lag + _equal_words(values, at, n, lag, 1)
        reach[start:end] = np.maximum(reach[start:end], end)
        if end - start >= max(least, repeats * lag):
            runs.append((start, end - start, lag))
    return np.array(sorted(runs), np.int64).reshape(-1, 3)


def _collapse(repeats: int, least: int) -> Callable:
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            found = find_words(texts)
            first = found.first
            text_of = np.repeat(np.arange(len(rows)), np.diff(first))
            _, values = np.unique(found.keys(), return_inverse=True)
            values = values.astype(np.uint64)
            place, segment = frequent_segments(values, text_of, repeats, least)
            edges = np.flatnonzero(np.concatenate([[True], np.diff(segment) != 0, [True]])) if len(place) else np.zeros(1, np.int64)
            runs: list[list[dict]] = [[] for _ in range(len(rows))]
            gone = np.zeros(len(text_of) + 1, np.int64)
            for low, high in zip(edges[:-1], edges[1:]):
                base = int(place[low])
                text = int(text_of[base])
                for start, length, period in periodic_runs(values[base : base + high - low], repeats, least).tolist():
                    runs[text].append({"start": base + start - int(first[text]), "length": length, "period": period})
                    gone[base + start + period] += 1
                    gone[base + start + length] -= 1
            kept = np.cumsum(gone[:-1]) == 0
            collapsed = []
            for text, (low, high) in zip(texts.cast(pa.binary()).to_pylist(), zip(first[:-1], first[1:])):
                words = text.split()
                collapsed.append(b" ".join(words if kept[low:high].all() else compress(words, kept[low:high].tolist())).decode())
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(np.diff(first)), pa.array(runs, pa.list_(run_type)), pa.array(collapsed, pa.string())],
                ["id", "n_words", "runs", "collapsed"],
            )

    return run


def collapse_runs(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", repeats: int = 4, least: int = 6
) -> DataFrame:
    """Periodic runs of every text and what is left without them: id, ``n_words``, ``runs`` and ``collapsed``.

    Words are runs of anything but spaces, tabs and line ends, taken as they are and
    numbered from 0.  A run is a stretch of at least ``least`` words and ``repeats``
    (4 or more) times its smallest period that no neighbouring word extends; ``runs``
    lists all by start, then period.  ``collapsed`` joins by single spaces the words
    that are in no run, or in the first period of all runs that they are in.

    A null or blank text has no words, no runs and an empty ``collapsed``.  Rows with a
    null id and repeated rows are each judged by their own text.  Other columns
    are not looked at.  An empty table gives an empty result.
    """
    if repeats < 4:
        raise ValueError("repeats must be 4 or more, or runs of different periods could hide each other")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    fields = f"id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return rows.mapInArrow(_collapse(repeats, least), fields).withColumnRenamed("id", id_column)
