"""Groups of vectors that point almost the same way.

Each pass hashes every vector to a string of random signs and sorts all vectors
by it.  Vectors with a small angle between them often have a long common
prefix, so each is compared with its next neighbours in the sorted order only.
The more vectors there are, the longer that prefix has to be, so the passes grow
with their number.  Verified pairs of all passes together connect the groups.  A group found this
way is then compared within itself, so that a vector's number of links is exact
however many there are.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .links import components, split_cells
from .storage import stored
from .text import sorted_groups

#: Neighbours that each vector is compared with in a pass.
NEIGHBOURS = 16
#: Share of the pairs right at the threshold that all passes together find.
RECALL = 0.99
#: Vectors of one group that a task compares at once.
GROUP_ROWS = 2048


def usable_vectors(df: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is there, has no null or non-finite component, and isn't all zero."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return df.where(F.col(column).isNotNull() & finite & F.exists(column, lambda x: x != 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def unit_rows(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def sign_strings(x: np.ndarray, seed: int) -> np.ndarray:
    """63 signs of random projections of each row, as one number."""
    planes = np.random.default_rng([seed, x.shape[1]]).standard_normal((x.shape[1], 63))
    return (x @ planes > 0) @ (1 << np.arange(62, -1, -1, dtype=np.int64))


def passes_needed(rows: int, least: float) -> int:
    """Passes that find ``RECALL`` of the pairs with a cosine of ``least`` among evenly spread vectors.

    Neighbours in the sorted order share the first log2(rows / NEIGHBOURS) signs,
    and each sign of a pair is equal with a chance of 1 - angle / pi.
    """
    equal = 1 - math.acos(max(-1.0, min(1.0, least))) / math.pi
    found = equal ** max(0.0, math.log2(max(rows, 1) / NEIGHBOURS))
    return 1 if found >= RECALL else math.ceil(math.log(1 - RECALL) / math.log1p(-found))


def _passes(count: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("size").to_numpy()
            for n in np.unique(size):
                rows = batch.filter(pa.array(size == n))
                x = unit_rows(matrix(rows.column("vector")))
                for p in range(count):
                    strings = pa.array(sign_strings(x, p))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(x), p, np.int32)), strings, *(rows.column(c) for c in ("size", "id", "vector"))],
                        ["pass", "string", "size", "id", "vector"],
                    )

    return run


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n items the smallest that the links connect it with."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _neighbours(least: float) -> Callable:
    """Links between sorted neighbours, reduced to those that connect them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: pa.Table | None = None
        for batch in batches:
            both = pa.Table.from_batches([batch])
            if before is not None:
                both = pa.concat_tables([before, both])
            order, size = both.column("pass").to_numpy(), both.column("size").to_numpy()
            ids = both.column("id").to_numpy()
            for p, n in sorted(set(zip(order.tolist(), size.tolist()))):
                rows = np.flatnonzero((order == p) & (size == n))
                x = unit_rows(matrix(both.column("vector").take(pa.array(rows))))
                a, b = [], []
                for step in range(1, min(NEIGHBOURS, len(rows) - 1) + 1):
                    near = np.flatnonzero((x[step:] * x[:-step]).sum(axis=1) >= least)
                    a.append(near)
                    b.append(near + step)
                if a and sum(map(len, a)):
                    root = _roots(len(rows), np.concatenate(a), np.concatenate(b))
                    own = np.flatnonzero(root != np.arange(len(rows)))
                    yield pa.RecordBatch.from_pydict({"a": ids[rows[own]], "b": ids[rows[root[own]]]})
            before = both.slice(max(0, len(both) - NEIGHBOURS))

    return run


def _count_links(least: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, ["component", "i", "j"]):
            size, own, ids, copies = (table.column(c).to_numpy() for c in ("size", "own", "id", "copies"))
            i, j = table.column("i")[0].as_py(), table.column("j")[0].as_py()
            for n in np.unique(size):
                a, b = (np.flatnonzero((size == n) & (own == block)) for block in (i, j))
                x, y = (unit_rows(matrix(table.column("vector").take(pa.array(r)))) if len(r) else None for r in (a, b))
                if x is None or y is None:
                    continue
                near = x @ y.T >= least
                if i == j:
                    np.fill_diagonal(near, False)
                yield pa.RecordBatch.from_pydict({"id": ids[a], "links": near @ copies[b]})
                if i != j:
                    yield pa.RecordBatch.from_pydict({"id": ids[b], "links": copies[a] @ near})

    return run


def near_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", least: float = 0.9) -> DataFrame:
    """The group of every vector: id, ``n_links``, ``component_id`` and ``kept``.

    Vectors link when their cosine is at least ``least``.  ``n_links`` counts
    the others linked directly, ``component_id`` is the smallest id that links
    reach, and ``kept`` marks that one row of each group.

    Equal vectors are compared once and counted as often as they occur.
    Vectors that are null, zero or hold a null or non-finite component link with
    nothing, and vectors of different lengths not with each other.  Other
    columns are not looked at.  An empty table gives an empty result.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    key = [F.xxhash64("vector").alias("key_a"), F.hash("vector").alias("key_b")]
    usable = stored(usable_vectors(rows, "vector").select("*", *key), "vectors")
    classes = stored(
        usable.groupBy("key_a", "key_b").agg(
            F.min("id").alias("rep"), F.count("*").alias("copies"), F.first("vector").alias("vector")
        ),
        "vector-classes",
    )
    distinct = classes.select(F.col("rep").alias("id"), "vector", F.size("vector").alias("size"), "copies")
    kind = vectors.schema[vector_column].dataType.simpleString()
    count = passes_needed(classes.count(), least)
    passes = stored(
        distinct.mapInArrow(_passes(count), f"pass int, string long, size int, id long, vector {kind}"), "vector-passes"
    )
    links = (
        passes.repartitionByRange("pass", "size", "string")
        .sortWithinPartitions("pass", "size", "string", "id")
        .mapInArrow(_neighbours(least), "a long, b long")
    )
    groups = stored(components(links), "vector-groups")
    grouped = distinct.join(groups.withColumnRenamed("node", "id"), "id")
    counted = (
        split_cells(
            grouped.join(groups.groupBy("component").agg(F.count("*").alias("rows")), "component"),
            "component", "id", "rows", GROUP_ROWS,
        )
        .mapInArrow(_count_links(least), "id long, links long")
        .groupBy("id")
        .agg(F.sum("links").alias("links"))
    )
    found = (
        classes.select("key_a", "key_b", "copies", F.col("rep").alias("node"))
        .join(groups, "node", "left")
        .join(counted.withColumnRenamed("id", "node"), "node", "left")
        .select(
            "key_a", "key_b",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    result = rows.select("id", *key).join(found, ["key_a", "key_b"], "left")
    component = F.coalesce("component", "id")
    return result.select(
        F.col("id").alias(id_column),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )
