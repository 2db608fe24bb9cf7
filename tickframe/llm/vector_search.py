"""Nearest vectors through a forest of hash prefixes.

Each tree gives every vector a long string of random signs and keeps the
strings sorted.  A query descends to its longest matching prefix in each tree by
binary search.  Then it ascends in all trees together, one prefix length at a
time, until the matching ranges hold enough candidates; these are scored on the
original vectors.

Vectors and queries are dealt into blocks, and each pair of blocks is one unit
of work with a forest of its own, so no task holds more than a block of each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .near_vectors import matrix, usable_vectors
from .text import sorted_groups

#: Vectors and queries in a block.
BLOCK_ROWS = 16384
BLOCK_QUERIES = 1024
#: Fewest entries that the matching ranges of a query hold.
LEAST_ENTRIES = 2048


class PrefixForest:
    """Sorted arrays of sign strings over the rows of a matrix.

    Rows get one more coordinate that makes them equally long, so that a
    larger inner product means a smaller angle to a query.
    """

    def __init__(self, x: np.ndarray, trees: int, bits: int = 32, seed: int = 7) -> None:
        self.x, self.bits = x, bits
        norm = (x * x).sum(axis=1)
        self.longest = float(np.sqrt(norm.max()))
        self.planes = np.random.default_rng(seed).standard_normal((trees, x.shape[1] + 1, bits))
        strings = self._strings(np.column_stack([x, np.sqrt(np.maximum(norm.max() - norm, 0))]))
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.strings = np.take_along_axis(strings, self.order, axis=1)
        self.single = x.astype(np.float32)

    def _strings(self, x: np.ndarray) -> np.ndarray:
        weights = 1 << np.arange(self.bits - 1, -1, -1, dtype=np.int64)
        return np.array([(x @ p > 0) @ weights for p in self.planes])

    def candidates(self, queries: np.ndarray, enough: float) -> Iterator[np.ndarray]:
        """For each query the rows in its matching ranges, of at least ``enough`` entries in all."""
        own = self._strings(np.column_stack([queries, np.zeros(len(queries))]))
        low = np.zeros((len(own), len(queries)), np.int64)
        high = low.copy()
        todo = np.arange(len(queries))
        for free in range(self.bits + 1):  # from whole strings up to the root
            start = own[:, todo] >> free << free
            for t, sorted_strings in enumerate(self.strings):
                low[t, todo] = np.searchsorted(sorted_strings, start[t])
                high[t, todo] = np.searchsorted(sorted_strings, start[t] + (1 << free))
            todo = todo[(high[:, todo] - low[:, todo]).sum(axis=0) < enough]
            if not len(todo):
                break
        for q in range(len(queries)):
            found = np.zeros(len(self.x), bool)
            for t, order in enumerate(self.order):
                found[order[low[t, q] : high[t, q]]] = True
            yield np.flatnonzero(found)


def _distinct(at: np.ndarray, ids: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Of the rows ``at`` that are equal in id and vector only one."""
    if len(np.unique(ids[at])) == len(at):
        return at
    return np.array(list({(ids[i], x[i].tobytes()): i for i in at}.values()))


def _search(k: int, trees: int, share: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, ["i", "j", "size"]):
            asked = table.column("asks").to_numpy()
            rows, queries = np.flatnonzero(~asked), np.flatnonzero(asked)
            if not len(rows) or not len(queries):
                continue
            ids, x = table.column("id").to_numpy(), matrix(table.column("vector"))
            rows, queries = _distinct(rows, ids, x), _distinct(queries, ids, x)
            forest = PrefixForest(x[rows], trees)
            out = []
            for q, near in zip(queries, forest.candidates(x[queries], max(LEAST_ENTRIES, share * len(rows)))):
                near = near[ids[rows[near]] != ids[q]]
                if len(near) > k:  # single precision leaves a margin to the exact order
                    rough = forest.single[near] @ x[q].astype(np.float32)
                    margin = 1e-5 * forest.longest * np.linalg.norm(x[q])
                    near = near[rough >= np.partition(rough, -k)[-k] - margin]
                score = (forest.x[near] * x[q]).sum(axis=1)
                best = np.lexsort((ids[rows[near]], -score))[:k]
                out.append((np.full(len(best), ids[q]), ids[rows[near[best]]], score[best]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "id", "score"]
            )

    return run


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    k: int = 20,
    trees: int = 64,
    share: float = 0.6,
) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id``, ``rank``, id and ``score``.

    Nearest means the largest inner product; ties go to the smaller id.  A
    query's own id is never among its neighbours.  ``share`` says how many
    entries the matching ranges of all trees must hold, as a share of the
    vectors: collections with clear neighbours need little, vectors that
    spread evenly in all directions most of them.

    Vectors and queries that are null, zero or hold a null or non-finite
    component take no part; those of another length than the query are no
    candidates.  Rows that repeat both id and vector count once, as queries and
    as neighbours.  Other columns are not looked at.  Empty tables give an
    empty result.
    """

    def usable(df: DataFrame, asks: bool, block: int) -> tuple[DataFrame, int]:
        df = usable_vectors(df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")), "vector")
        blocks = max(1, -(-df.count() // block))
        return df.select("*", F.size("vector").alias("size"), F.lit(asks).alias("asks"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("own")), blocks

    rows, row_blocks = usable(vectors, False, BLOCK_ROWS)
    asked, query_blocks = usable(queries, True, BLOCK_QUERIES)

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    both = rows.select("*", F.col("own").alias("i"), every(query_blocks).alias("j")).unionByName(
        asked.select("*", every(row_blocks).alias("i"), F.col("own").alias("j"))
    )
    found = (
        both.drop("own")
        .repartition("i", "j")
        .sortWithinPartitions("i", "j", "size")
        .mapInArrow(_search(k, trees, share), "query_id long, id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_column), "score")
    )
