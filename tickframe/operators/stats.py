"""Exact quantiles that stay distributed.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer.  Here values are first counted per column and value
(map-side, so a value repeated on a third of the rows becomes one row), then
ordered inside value blocks cut at sketched quantiles, and cumulative counts
are stitched across blocks through the per-block totals.  Only the rows that
straddle the wanted ranks reach the final step, where quantiles are linear
interpolations at rank ``p * (count - 1)``, as in pandas and DuckDB.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Value blocks per key for ordering; each block is ordered by one task.
BLOCKS = 64


def value_counts(long: DataFrame, key: str = "column_name", value: str = "v") -> DataFrame:
    """``key, v, _c``: how often each non-null value occurs per key.

    Counted map-side first, so repeats shrink before the shuffle; every
    statistic below is computed from this one table, which Spark reuses.
    """
    return (
        long.filter(F.col(value).isNotNull())
        .groupBy(key, F.col(value).alias("v"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )


def summarize(
    counts: DataFrame,
    probabilities: Sequence[float],
    key: str = "column_name",
    blocks: int = BLOCKS,
) -> DataFrame:
    """``key, count, mean, std, min, max, q`` from a ``value_counts`` table.

    ``q`` is the array of exact quantiles.  Block edges are sketched over
    distinct values, so each of the ``blocks`` blocks of a key holds about an
    equal share of its distinct values and is ordered by one task.  Count,
    mean, min and max ride on the edge aggregation; squared deviations from
    that mean (a two-pass sample variance) ride on the per-block totals, so
    the moments add no stage of their own.
    """
    edges = counts.groupBy(key).agg(
        F.percentile_approx("v", [i / blocks for i in range(1, blocks)], 10 * blocks).alias("_edges"),
        F.sum("_c").alias("_n"),
        (F.sum(F.col("v") * F.col("_c")) / F.sum("_c")).alias("_mean"),
        F.min("v").alias("_min"),
        F.max("v").alias("_max"),
    )
    blocked = counts.join(edges, key).withColumn(
        "_b", F.size(F.filter("_edges", lambda e: e < F.col("v")))
    )
    sums = blocked.groupBy(key, "_b").agg(
        F.sum("_c").alias("_bs"),
        F.sum(F.col("_c") * F.pow(F.col("v") - F.col("_mean"), 2)).alias("_bm2"),
    )
    per_key = Window.partitionBy(key)
    before = per_key.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = sums.select(
        key, "_b",
        F.coalesce(F.sum("_bs").over(before), F.lit(0)).alias("_carry"),
        F.sum("_bm2").over(per_key).alias("_m2"),
    )
    upto = Window.partitionBy(key, "_b").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    cum = blocked.join(carry, [key, "_b"]).withColumn("_cum", F.sum("_c").over(upto) + F.col("_carry"))
    # Rank r (0-based) holds the value whose cumulative range [cum - c, cum) contains r.
    ranks = []
    for p in probabilities:
        pos = F.lit(p) * (F.col("_n") - 1)
        ranks += [F.floor(pos), F.ceil(pos)]
    wanted = cum.withColumn("_ranks", F.array_distinct(F.array(*[r.cast("long") for r in ranks])))
    inside = F.filter("_ranks", lambda r: (r >= F.col("_cum") - F.col("_c")) & (r < F.col("_cum")))
    hits = wanted.select(key, "v", "_n", "_mean", "_min", "_max", "_m2", F.explode(inside).alias("_r"))
    at = hits.groupBy(key, "_n", "_mean", "_min", "_max", "_m2").agg(
        F.map_from_entries(F.collect_list(F.struct("_r", "v"))).alias("_at")
    )
    qs = []
    for p in probabilities:
        pos = F.lit(p) * (F.col("_n") - 1)
        lo, hi = F.floor(pos).cast("long"), F.ceil(pos).cast("long")
        v_lo, v_hi = F.col("_at")[lo], F.col("_at")[hi]
        qs.append(v_lo + (pos - lo) * (v_hi - v_lo))
    std = F.when(F.col("_n") > 1, F.sqrt(F.col("_m2") / (F.col("_n") - 1)))
    return at.select(
        key,
        F.col("_n").alias("count"),
        F.col("_mean").alias("mean"),
        std.alias("std"),
        F.col("_min").alias("min"),
        F.col("_max").alias("max"),
        F.array(*qs).alias("q"),
    )


def exact_quantiles(
    long: DataFrame,
    probabilities: Sequence[float],
    key: str = "column_name",
    value: str = "v",
    blocks: int = BLOCKS,
) -> DataFrame:
    """``key, q`` with ``q`` the array of exact quantiles of ``value`` per key.

    Nulls are ignored.  Keys without values give no row.
    """
    return summarize(value_counts(long, key, value), probabilities, key, blocks).select(key, "q")
