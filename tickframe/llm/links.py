"""Groups of items that are joined by links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored

#: Links that a task puts together at once.
HELD = 1 << 21


def _roots(hi: np.ndarray, lo: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes that the links join to a smaller one, and the smallest node that each can reach."""
    nodes, at = np.unique(np.concatenate([hi, lo]), return_inverse=True)
    x, y = at[: len(hi)], at[len(hi) :]
    root = np.arange(len(nodes))
    while True:
        a, b = root[x], root[y]
        apart = a != b
        if not apart.any():
            joined = root != np.arange(len(nodes))
            return nodes[joined], nodes[root[joined]]
        x, y, a, b = x[apart], y[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]


def _shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of a task, with each node linked to the smallest one that it reaches by them."""
    hi, lo = np.zeros(0, np.int64), np.zeros(0, np.int64)
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        held.append(tuple(batch.column(c).to_numpy() for c in ("hi", "lo")))
        if sum(len(x) for x, _ in held) >= HELD:
            hi, lo = _roots(*map(np.concatenate, zip((hi, lo), *held)))
            held = []
            if len(hi) > HELD:
                yield pa.RecordBatch.from_arrays([pa.array(hi), pa.array(lo)], ["hi", "lo"])
                hi, lo = hi[:0], lo[:0]
    hi, lo = _roots(*map(np.concatenate, zip((hi, lo), *held)))
    yield pa.RecordBatch.from_arrays([pa.array(hi), pa.array(lo)], ["hi", "lo"])


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that can be reached from it.

    ``links`` has columns ``a`` and ``b``.  Nodes without links, or linked
    with themselves only, are not in the result; an empty table gives none.

    Every task first shortens the paths within its own links, once as they come and
    once with as many links as it can hold, which settles small tables without a
    shuffle.  Otherwise each round links larger neighbours of every node, then its
    smaller ones, to the smallest neighbour, until each group is a star around
    its smallest node.  The rounds grow with the logarithm of the longest path, and a node
    with very many links is only ever reduced to a minimum and joined.
    """

    def shortened(edges: DataFrame) -> DataFrame:
        return stored(edges.mapInArrow(_shortened, "hi long, lo long"), "links")

    edges = shortened(links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).where("hi > lo"))
    tasks = -(-edges.count() // HELD)
    edges = shortened(edges.coalesce(max(tasks, 1)))
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo") % 2**31)).first()
        if tasks <= 1 or state == before or not state[0]:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                edges.select("lo", "lo").distinct()
            )
        before = state
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        lowest = larger.groupBy("hi").agg(F.min("lo").alias("m"))
        smaller = larger.join(lowest, "hi").where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        edges = stored(smaller.union(lowest.select("hi", F.col("m").alias("lo"))).distinct(), "links")


def split_cells(rows: DataFrame, cell: str, item: str, count: str, most: int) -> DataFrame:
    """Rows of each cell dealt into parts that hold all its pairs of rows.

    Cells of more than ``most`` rows (``count`` has their number) are split
    into blocks by a hash of ``item``; the part (``i``, ``j``) holds blocks i
    and j, and ``own`` is the row's own block.  The result is partitioned and
    sorted by cell and part.
    """
    blocks = F.ceil(F.col(count) / most).cast("int")
    return (
        rows.withColumn("own", F.pmod(F.xxhash64(item), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("i", F.least("own", "other"))
        .withColumn("j", F.greatest("own", "other"))
        .drop("other", count)
        .repartition(cell, "i", "j")
        .sortWithinPartitions(cell, "i", "j")
    )
