"""Groups of texts whose sets of word shingles are similar.

Two texts are linked when the Jaccard similarity of their shingle sets reaches
a threshold, and grouped when links connect them.  No link between different
texts is lost:

* Equal sets are collapsed to one representative first.
* Linked sets share at least one of their rarest shingles (as many as could
  be missing from the other set, plus one).  Each of these shingles is a cell
  that holds the sets to compare.  Shingles that a sketch shows to occur once
  come first; no other set has them, so they need no cell, and most sets have
  enough of them to need no cell at all.  Hashed counts over all texts order the
  others.  Both only decide the order, so a collision costs time, never a link.
* Shingles are hashed into groups, and the counts of a set's groups make a
  point.  The sum of the smaller coordinates of two points is at least the
  overlap of their sets.  An R-tree over a cell's points finds those whose
  bound reaches the overlap that the threshold needs.  Sets of many shingles
  have a second point over more groups, because a few groups can't tell long
  texts apart; it is only used for the pairs that the tree lets through.
* The surviving pairs are verified on the shingles themselves.

The groups only need connections, not every pair.  One set of each cell, its
pivot, is compared with the others first; afterwards only sets that are still in
different groups are searched.  A group of thousands of near copies therefore
takes work in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .links import components, split_cells
from .sketch import id_filter, marked, maybe_in, repeated
from .storage import stored
from .text import SPACES, find_words, mix, text_slices, whole_groups, window_keys

#: Groups that shingles are hashed into: the dimensions of the R-tree.
GROUPS = 128
#: A group count as stored that stands for this many or more.
MANY = 255
#: One in this many shingles is looked up in the sketch of those that occur once.
SKETCH_SHARE = 4
#: Bins of the hashed shingle counts that order shingles by rarity.
BINS = 1 << 20
#: Most sets that one search task holds of a cell; larger cells are split.
CELL_ROWS = 4096
#: Different pivots that the cells of a group of similar sets have, about.
PIVOTS = 8
#: Pivots that a cell gets at once when its sets are still in several groups.
MORE_PIVOTS = 16
#: Cells get new pivots as long as more than one in this many pairs with the last ones are links.
FRUITFUL = 10
#: They also have to link one in this many sets, as a turn takes the time of many small steps.
WORTHWHILE = 100
#: Sets that are compared with the pivots of their cells at once.
PIVOT_ROWS = 1024
#: Points in a leaf of the R-tree.
LEAF = 32
SET_KEY = ["n", "set_a", "set_b"]


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a short text is one shingle."""
    found = find_words(texts, SPACES, lower=True)
    keys, first = found.keys(), found.first
    size = np.diff(first)
    start = np.arange(len(keys))
    end = np.minimum(start + words, np.repeat(first[1:], size))
    shingles = window_keys(keys, start, end)
    for low, n in zip(first, size):
        yield np.unique(shingles[low : low + max(n - words + 1, min(n, 1))])


def _set_key(shingles: np.ndarray) -> tuple[int, int, int]:
    """Size and two independent sums that tell sets apart."""
    sums = shingles.sum(dtype=np.uint64), mix(shingles + np.uint64(1)).sum(dtype=np.uint64)
    return len(shingles), int(sums[0].view(np.int64)), int(sums[1].view(np.int64))


def _bins(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(44)).astype(np.int64)


def _count_bins(words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BINS, np.int64)
        for _, texts in text_slices(batches):
            total += np.bincount(_bins(np.concatenate(list(shingle_sets(texts, words)))), minlength=BINS)
        # Only bins well above the usual count matter for the order.
        often = np.flatnonzero(total > 4 * total.mean() + 8)
        yield pa.RecordBatch.from_pydict({"bin": often, "n": total[often]})

    return run


def _looked_up(shingles: np.ndarray) -> int:
    """How many of the sorted shingles, from the first, the sketch has."""
    return int(np.searchsorted(shingles, np.uint64(2**64 // SKETCH_SHARE)))


def _some_shingles(words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, texts in text_slices(batches):
            yield np.concatenate([s[: _looked_up(s)] for s in shingle_sets(texts, words)])

    return run


def _group_counts(shingles: np.ndarray, groups: int) -> bytes:
    """Shingles in each group, a power of two; group g of fewer groups is the sum of those that are g modulo their number."""
    group = (shingles >> np.uint64(8)) & np.uint64(groups - 1)
    return np.bincount(group.astype(np.int64), minlength=groups).clip(max=MANY).astype(np.uint8).tobytes()


def _cells(shingles: np.ndarray, percent: int, ranks: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """The shingles of which a linked set has at least one, without those that no other text has."""
    # A linked set shares at least ceil(n * percent / 100) of the n shingles.
    n = len(shingles)
    routes = n - -(-n * percent // 100) + 1 if n else 0
    known = _looked_up(shingles)
    shared = np.append(marked(marks, shingles[:known]), np.arange(known, n))
    routes -= n - len(shared)
    if routes <= 0:
        return shingles[:0]
    shared = shingles[shared]
    return shared[np.argsort(ranks[_bins(shared)], kind="stable")[:routes]]


def _profile(words: int, percent: int, ranks: np.ndarray, marks) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            out: dict[str, list] = {name: [] for name in _PROFILE}
            for s in shingle_sets(texts, words):
                n = len(s)
                for name, value in zip(SET_KEY, _set_key(s)):
                    out[name].append(value)
                cells = _cells(s, percent, ranks, marks.value)
                more = 1 << (n // 2).bit_length()
                out["counts"].append(_group_counts(s, GROUPS) if len(cells) else None)
                out["fine"].append(_group_counts(s, more) if len(cells) and more > GROUPS else None)
                out["cells"].append(cells.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), *(pa.array(out[k], t) for k, t in _PROFILE.items())], ["id", *_PROFILE]
            )

    return run


_PROFILE = {
    "n": pa.int64(),
    "set_a": pa.int64(),
    "set_b": pa.int64(),
    "counts": pa.binary(),
    "fine": pa.binary(),
    "cells": pa.list_(pa.int64()),
}


def _cell_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        yield batch.column("cells").flatten().to_numpy(zero_copy_only=False).view(np.uint64)


def _repeated_cells(marks) -> Callable:
    """One row for each cell of a set that other sets may have too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column("cells")
            of = np.repeat(np.arange(len(cells)), np.diff(cells.offsets.to_numpy()))
            cells = cells.flatten().to_numpy(zero_copy_only=False)
            keep = marked(marks.value, cells.view(np.uint64))
            rows = batch.select(["set", "n"]).take(pa.array(of[keep]))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(cells[keep])], ["set", "n", "cell"])

    return run


def _sets(words: int, flags) -> Callable:
    """The shingle sets of the texts whose id passes the filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = (batch.filter(pa.array(maybe_in(flags.value, batch))) for batch in batches)
        for _, texts in text_slices(wanted):
            sets = [s for s in shingle_sets(texts, words) if len(s)]
            keys = np.array([_set_key(s) for s in sets], np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, keys.T), pa.array([s.tobytes() for s in sets], pa.binary())], [*SET_KEY, "shingles"]
            )

    return run


def _points(column: pa.ChunkedArray | pa.Array | list[bytes], groups: int = GROUPS) -> np.ndarray:
    """Group counts as stored, one row for each set; ``MANY`` sets no bound."""
    parts = column if isinstance(column, list) else column.to_pylist()
    points = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, groups).astype(np.int64)
    points[points == MANY] = 1 << 40
    return points


def _fine_overlap(x: bytes, y: bytes) -> int:
    """Sum of the smaller counts over as many groups as both have."""
    groups = min(len(x), len(y))
    return int(np.minimum(*(_points([c], groups).sum(axis=0) for c in (x, y))).sum())


def _bound(percent: int) -> Callable:
    """Keep the pairs whose summed smaller counts allow enough overlap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            need = percent * (batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy())
            overlap = np.minimum(*(_points(batch.column(c)) for c in ("counts_a", "counts_b"))).sum(axis=1)
            keep = (100 + percent) * overlap >= need
            fine_a, fine_b = batch.column("fine_a"), batch.column("fine_b")
            for row in np.flatnonzero(keep):
                x, y = fine_a[row].as_py(), fine_b[row].as_py()
                if x and y:
                    keep[row] = (100 + percent) * _fine_overlap(x, y) >= need[row]
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run


def _pivot_pairs(percent: int) -> Callable:
    """Each set with those pivots of its cell that are in other groups, where the group counts allow enough overlap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, PIVOT_ROWS):
                rows = batch.slice(low, PIVOT_ROWS)
                pivots = rows.column("pivots")
                x = np.repeat(np.arange(len(rows)), np.diff(pivots.offsets.to_numpy()))
                pivots = pivots.flatten()
                sets, n, group = (rows.column(c).to_numpy()[x] for c in ("set", "n", "component"))
                other, m, their = (pivots.field(c).to_numpy() for c in ("set", "n", "component"))
                y = np.flatnonzero((group != their) & (100 * np.minimum(n, m) >= percent * np.maximum(n, m)))
                if not len(y):
                    continue
                overlap = np.minimum(_points(rows.column("counts"))[x[y]], _points(pivots.field("counts").take(pa.array(y)))).sum(axis=1)
                y = y[(100 + percent) * overlap >= percent * (n[y] + m[y])]
                pairs = np.unique(np.sort(np.column_stack([sets[y], other[y]]), axis=1), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return run


class CountTree:
    """An R-tree over points of group counts, searched by an overlap bound.

    A node keeps the largest count of its points in each group and their
    smallest set size.  A search leaves out a node when even these corners
    could not reach the overlap that the threshold asks for.
    """

    def __init__(self, counts: np.ndarray, sizes: np.ndarray, percent: int) -> None:
        self.counts, self.sizes, self.percent = counts, sizes, percent
        self.root = self._node(np.arange(len(counts)))

    def _node(self, rows: np.ndarray) -> tuple:
        counts = self.counts[rows]
        corner, least = counts.max(axis=0), self.sizes[rows].min()
        if len(rows) <= LEAF:
            return corner, least, rows, ()
        spread = np.append(np.ptp(counts, axis=0), np.ptp(self.sizes[rows]))
        widest = int(spread.argmax())
        order = np.argsort(self.sizes[rows] if widest == GROUPS else counts[:, widest], kind="stable")
        half = len(rows) // 2
        return corner, least, rows, (self._node(rows[order[:half]]), self._node(rows[order[half:]]))

    def _reaches(self, overlap: np.ndarray, size: int, other: np.ndarray) -> np.ndarray:
        return (100 + self.percent) * overlap >= self.percent * (size + other)

    def search(self, counts: np.ndarray, size: int) -> np.ndarray:
        """The points whose overlap with the given one may be large enough."""
        found, todo = [], [self.root]
        while todo:
            corner, least, rows, parts = todo.pop()
            if not self._reaches(np.minimum(corner, counts).sum(), size, least):
                continue
            if parts:
                todo += parts
                continue
            overlap = np.minimum(self.counts[rows], counts).sum(axis=1)
            found.append(rows[self._reaches(overlap, size, self.sizes[rows])])
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def _search(percent: int) -> Callable:
    """Pairs to verify within the parts of each cell.

    A row belongs to block ``own`` of its cell; the part (``i``, ``j``) has
    the rows of both blocks.  Rows of one group are never paired.  A part that
    fills one leaf at most needs no tree; such parts are compared together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in whole_groups(batches, ["cell", "i", "j"]):
            ids, sizes, groups, own, i, j = (table.column(c).to_numpy() for c in ("id", "n", "component", "own", "i", "j"))
            counts = _points(table.column("counts"))
            a, b = [], []

            def paired(x: np.ndarray, y: np.ndarray) -> None:
                far = (groups[x] != groups[y]) & ((i[x] == j[x]) | (own[x] != own[y]))
                a.append(np.minimum(ids[x], ids[y])[far])
                b.append(np.maximum(ids[x], ids[y])[far])

            rows = np.diff(edges)
            end = np.repeat(np.where(rows <= LEAF, edges[1:], 0), rows)
            for step in range(1, LEAF):
                x = np.flatnonzero(np.arange(len(ids)) + step < end)
                if not len(x):
                    break
                small, large = np.minimum(sizes[x], sizes[x + step]), np.maximum(sizes[x], sizes[x + step])
                x = x[(groups[x] != groups[x + step]) & (100 * small >= percent * large)]
                overlap = np.minimum(counts[x], counts[x + step]).sum(axis=1)
                x = x[(100 + percent) * overlap >= percent * (sizes[x] + sizes[x + step])]
                paired(x, x + step)
            for low, high in zip(edges[:-1][rows > LEAF], edges[1:][rows > LEAF]):
                base = low + np.flatnonzero(own[low:high] == i[low])
                if not len(base):
                    continue
                tree = CountTree(counts[base], sizes[base], percent)
                for row in low + np.flatnonzero(own[low:high] == j[low]):
                    near = base[tree.search(counts[row], sizes[row])]
                    near = near[(near < row) | (i[low] != j[low])]
                    paired(near, np.full(len(near), row))
            if a:
                pairs = np.unique(np.column_stack([np.concatenate(a), np.concatenate(b)]), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return run


def _verify(percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_x"), batch.column("set_y")):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                at = np.searchsorted(y, x)
                same = int((y[np.minimum(at, len(y) - 1)] == x).sum())
                keep.append(100 * same >= percent * (len(x) + len(y) - same))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def near_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """The group of every text: id, ``n_shingles`` and ``component_id``.

    Words are runs of anything but spaces, with A-Z lower-cased; a shingle is
    ``words`` consecutive ones, and a text with fewer is one shingle.  Texts
    link when their distinct shingles have a Jaccard similarity of at least
    ``percent`` / 100.  ``component_id`` is the smallest id that links reach.

    A null or blank text has no shingles and is linked with nothing.  Ids are
    whole numbers; a null id is never the smallest of a group that has others.
    Rows that repeat an id stay, each judged by its own text.
    Other columns are not looked at.  An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    # Arrow turns whole numbers with a null among them into floats, which the filter of ids can't find.
    known = F.coalesce("id", F.lit(0))
    ranks = np.zeros(BINS, np.uint8)
    counts = texts.select("text").mapInArrow(_count_bins(words), "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n"))
    for row in counts.toArrow().to_pylist():  # at most one row for each bin
        ranks[row["bin"]] = row["n"].bit_length()
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A word takes about six bytes.  Fewer cells than usual are enough, as a shingle taken for a repeated one costs little.
    once = repeated(texts.select("text"), _some_shingles(words), size // 6 // SKETCH_SHARE // 2)
    once = texts.sparkSession.sparkContext.broadcast(once)
    profile = stored(
        texts.mapInArrow(
            _profile(words, percent, ranks, once), "id long, n long, set_a long, set_b long, counts binary, fine binary, cells array<long>"
        ),
        "text-profiles",
    )
    # Sets without cells are linked with no other.
    some = profile.where(F.size("cells") > 0).withColumn("set", F.xxhash64(*SET_KEY))
    points = stored(some.select("set", "n", "counts", "fine", "cells").dropDuplicates(["set"]), "text-points")
    # Many cells have a single set; the sketch takes them out before anything is moved.
    n_sets, routes = points.agg(F.count("*"), F.coalesce(F.sum(F.size("cells")), F.lit(0))).first()
    marks = texts.sparkSession.sparkContext.broadcast(repeated(points.select("cells"), _cell_hashes, routes))
    points, cells = points.drop("cells"), points.select("set", "n", "cells").mapInArrow(_repeated_cells(marks), "set long, n long, cell long")
    shared = (
        cells.groupBy("cell")
        .agg(
            F.min(F.struct(F.xxhash64("set", F.pmod("cell", F.lit(PIVOTS))), "set", "n")).alias("pivot"),
            F.min("set").alias("low"),
            F.max("set").alias("high"),
        )
        .where("low < high")
        .select("cell", "pivot")
    )
    cells = stored(cells.join(shared, "cell").distinct(), "text-cells")

    def possible(pairs: DataFrame) -> DataFrame:
        """The pairs whose group counts allow enough overlap."""
        a, b = (points.withColumnsRenamed({"set": x} | {c: f"{c}_{x}" for c in ("n", "counts", "fine")}) for x in "ab")
        return stored(pairs.join(a, "a").join(b, "b").mapInArrow(_bound(percent), "a long, b long"), "text-pairs")

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs whose shingles are similar enough; only their texts are read again."""
        if pairs.isEmpty():
            return pairs
        needed = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
        ids = some.join(needed, "set", "left_semi").groupBy("set").agg(F.min(known).alias("id"))
        flags = texts.sparkSession.sparkContext.broadcast(id_filter(ids))
        sets = stored(
            texts.select(known.alias("id"), "text")
            .mapInArrow(_sets(words, flags), "n long, set_a long, set_b long, shingles binary")
            .select(F.xxhash64(*SET_KEY).alias("set"), "shingles")
            .join(needed, "set", "left_semi")
            .dropDuplicates(["set"]),
            "text-sets",
        )
        x = sets.select(F.col("set").alias("a"), F.col("shingles").alias("set_x"))
        y = sets.select(F.col("set").alias("b"), F.col("shingles").alias("set_y"))
        return stored(pairs.join(x, "a").join(y, "b").mapInArrow(_verify(percent), "a long, b long"), "text-links")

    stars = (
        cells.where(f"set != pivot.set and 100 * least(n, pivot.n) >= {percent} * greatest(n, pivot.n)")
        .select(F.least("pivot.set", "set").alias("a"), F.greatest("pivot.set", "set").alias("b"))
        .distinct()
    )
    tried = possible(stars)
    links = verified(tried)
    # Cells with the same pivot are searched as one, or similar sets would meet in each of them.
    merged = cells.select(F.col("pivot.set").alias("cell"), "set", "n").distinct()
    turn, fruitful = 0, True
    while True:
        groups = components(links).withColumnsRenamed({"node": "set"})
        grouped = merged.join(groups, "set", "left").withColumn("component", F.coalesce("component", "set"))
        turn += 1
        open_cells = stored(
            grouped.groupBy("cell")
            .agg(
                F.min("component").alias("low"),
                F.max("component").alias("high"),
                F.count("*").alias("rows"),
                F.array_distinct(F.array(*(
                    F.min(F.struct(F.xxhash64("set", F.lit(turn * MORE_PIVOTS + i)), "set", "n", "component"))
                    for i in range(MORE_PIVOTS)
                ))).alias("pivots"),
            )
            .where("low < high"),
            "open-cells",
        )
        if not fruitful or open_cells.isEmpty():
            break
        # Sets that missed their cell's pivot by little meet others before all are searched for each other.
        # The bound comes before pairs are made, as sets with all pivots of their cells are many pairs.
        counted = points.select("set", "counts")
        pivots = (
            open_cells.select("cell", F.explode("pivots").alias("pivot"))
            .select("cell", "pivot.set", "pivot.n", "pivot.component")
            .join(counted, "set")
            .groupBy("cell")
            .agg(F.collect_list(F.struct("set", "n", "component", "counts")).alias("pivots"))
        )
        stars = (
            grouped.join(open_cells.select("cell"), "cell", "left_semi")
            .join(counted, "set")
            .join(pivots, "cell")
            .select("set", "n", "component", "counts", "pivots")
            .mapInArrow(_pivot_pairs(percent), "a long, b long")
            .distinct()
            .join(tried, ["a", "b"], "left_anti")
        )
        stars = possible(stars)
        found = verified(stars)
        n_found = found.count()
        tried = tried.union(stars)
        if not n_found:  # groups and open cells stay as they are
            break
        fruitful = n_found * FRUITFUL > stars.count() and n_found * WORTHWHILE > n_sets
        links = links.union(found)
    if not open_cells.isEmpty():
        parts = split_cells(
            grouped.join(open_cells.select("cell", "rows"), "cell").join(points.select("set", "counts"), "set").withColumnRenamed("set", "id"), "cell", "id", "rows", CELL_ROWS
        )
        rest = parts.mapInArrow(_search(percent), "a long, b long").distinct().join(tried, ["a", "b"], "left_anti")
        found = verified(possible(rest))
        if not found.isEmpty():
            groups = components(links.union(found)).withColumnsRenamed({"node": "set"})
    members = (
        profile.withColumn("set", F.when(F.col("n") > 0, F.xxhash64(*SET_KEY)))
        .join(groups, "set", "left")
        .select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "set").alias("component"))
    )
    lowest = members.where("component is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    return members.join(lowest, "component", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )
