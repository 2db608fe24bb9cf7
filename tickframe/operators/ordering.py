"""Order-dependent primitives that stay parallel when a key is huge or absent.

A plain ``Window.partitionBy(keys).orderBy(t)`` sends every row of a key to
one task.  When one instrument holds a third of all ticks, or when a panel has
no key at all, that task holds a third of the data (or all of it).  The
functions here split each key's ordered rows into *blocks* - a coarse,
monotone function of the order such as the hour or the day - do the ordered
work inside ``(keys, block)`` partitions, and stitch blocks together through a
small per-block summary table:

* ``with_position``: count rows per block, prefix-sum the counts over the
  summary, add ``row_number`` inside the block.
* ``previous_value``: ``lag`` inside the block; the first row of a block takes
  the last value of the nearest earlier non-empty block from the summary.
* ``forward_fill``: last non-null value inside the block, else the last
  non-null value carried through the summary.
* ``trailing_range``: range frames of bounded width; rows near a block's end
  are copied into the next block so every frame is complete, then dropped.

Blocks must be monotone in the order: every row of block ``b`` sorts before
every row of block ``b + 1`` within the same key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_block"


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def with_block(df: DataFrame, block: Column | str) -> DataFrame:
    """Attach the block column used by the functions below."""
    expr = F.col(block) if isinstance(block, str) else block
    return df.withColumn(BLOCK, expr)


def block_offsets(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per ``(keys, block)``: rows before the block and rows in the whole key.

    Works on the block summary only, so its windows are small even for a
    keyless panel.
    """
    counts = df.groupBy(*keys, BLOCK).agg(F.count(F.lit(1)).alias("_n_block"))
    ordered = Window.partitionBy(*keys).orderBy(BLOCK)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    return counts.select(
        *keys,
        BLOCK,
        F.coalesce(F.sum("_n_block").over(before), F.lit(0)).cast("long").alias("_offset"),
        F.sum("_n_block").over(whole).cast("long").alias("_n_key"),
    )


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column | str,
    pos_col: str = "pos",
    total_col: str | None = None,
) -> DataFrame:
    """Zero-based position of each row in ``order`` within its key.

    ``total_col``, when given, also receives the number of rows of the key.
    """
    blocked = with_block(df, block)
    offsets = block_offsets(blocked, keys)
    in_block = Window.partitionBy(*keys, BLOCK).orderBy(*_cols(order))
    out = blocked.join(offsets, [*keys, BLOCK]).withColumn(
        pos_col, (F.row_number().over(in_block) - 1 + F.col("_offset")).cast("long")
    )
    if total_col:
        out = out.withColumnRenamed("_n_key", total_col)
    else:
        out = out.drop("_n_key")
    return out.drop(BLOCK, "_offset")


def running_count(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column | str,
    indicator: Column,
    out_col: str,
    inclusive: bool = False,
) -> DataFrame:
    """Number of earlier rows of the key (and this one, if ``inclusive``) where
    ``indicator`` holds, in ``order``.

    This numbers the segments of a log that markers divide: a refresh or an
    end-of-batch row increments the count for every row after it.
    """
    blocked = with_block(df, block).withColumn("_hit", F.when(indicator, 1).otherwise(0))
    sums = blocked.groupBy(*keys, BLOCK).agg(F.sum("_hit").alias("_hits"))
    before = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = sums.select(*keys, BLOCK, F.coalesce(F.sum("_hits").over(before), F.lit(0)).alias("_carry"))
    end = 0 if inclusive else -1
    upto = Window.partitionBy(*keys, BLOCK).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, end)
    return (
        blocked.join(carry, [*keys, BLOCK])
        .withColumn(out_col, (F.coalesce(F.sum("_hit").over(upto), F.lit(0)) + F.col("_carry")).cast("long"))
        .drop(BLOCK, "_hit", "_carry")
    )


def previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column | str,
    value: str,
    out_col: str,
) -> DataFrame:
    """``out_col`` = ``value`` of the previous row of the same key in ``order``.

    The first row of each key gets null.  A null ``value`` on the previous row
    gives null, as ``lag`` does.
    """
    blocked = with_block(df, block)
    order_key = F.struct(*_cols(order))
    last_of_block = blocked.groupBy(*keys, BLOCK).agg(
        F.max_by(F.struct(F.col(value).alias("v")), order_key).alias("_last")
    )
    carry = last_of_block.select(
        *keys,
        BLOCK,
        F.lag("_last").over(Window.partitionBy(*keys).orderBy(BLOCK)).alias("_carry"),
    )
    in_block = Window.partitionBy(*keys, BLOCK).orderBy(*_cols(order))
    prev = F.lag(F.struct(F.col(value).alias("v"))).over(in_block)
    return (
        blocked.join(carry, [*keys, BLOCK])
        .withColumn("_lag_in_block", prev)
        .withColumn(
            out_col,
            F.when(F.col("_lag_in_block").isNotNull(), F.col("_lag_in_block.v")).otherwise(F.col("_carry.v")),
        )
        .drop(BLOCK, "_lag_in_block", "_carry")
    )


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column | str,
    values: Sequence[str],
) -> DataFrame:
    """Replace nulls in ``values`` by the last earlier non-null value of the key.

    Leading nulls stay null.  There is no limit on the gap length.
    """
    blocked = with_block(df, block)
    order_key = F.struct(*_cols(order))
    summary = blocked.groupBy(*keys, BLOCK).agg(
        *[
            F.max_by(F.col(v), F.when(F.col(v).isNotNull(), order_key)).alias(f"_last_{v}")
            for v in values
        ]
    )
    earlier = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys,
        BLOCK,
        *[F.last(f"_last_{v}", ignorenulls=True).over(earlier).alias(f"_carry_{v}") for v in values],
    )
    upto = (
        Window.partitionBy(*keys, BLOCK)
        .orderBy(*_cols(order))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    out = blocked.join(carry, [*keys, BLOCK])
    for v in values:
        out = out.withColumn(
            v, F.coalesce(F.last(F.col(v), ignorenulls=True).over(upto), F.col(f"_carry_{v}"))
        )
    return out.drop(BLOCK, *[f"_carry_{v}" for v in values])


def range_frame(
    df: DataFrame,
    keys: Sequence[str],
    order_value: str,
    lower: int,
    upper: int,
    block_width: int,
    aggregates: dict[str, Column],
) -> DataFrame:
    """Aggregates over rows of the same key with ``order_value`` in ``[v + lower, v + upper]``.

    ``order_value`` is numeric (epoch seconds, or a dense position, in which
    case the frame is a row frame).  Rows are blocked by
    ``floor(v / block_width)``.  A row is also copied into every other block
    whose rows' frames reach it, so each frame lies wholly within its own
    block; copies are dropped after the window.  The number of copies per row
    is about ``(upper - lower) / block_width + 1``.
    """
    if lower > upper or block_width <= 0:
        raise ValueError("need lower <= upper and a positive block width")
    v = F.col(order_value)
    width = F.lit(block_width)
    home = F.floor(v / width).cast("long")
    first = F.floor((v - F.lit(upper)) / width).cast("long")
    last = F.floor((v - F.lit(lower)) / width).cast("long")
    blocks = F.sequence(F.least(first, home), F.greatest(last, home))
    spread = df.withColumn(BLOCK, F.explode(blocks)).withColumn("_is_copy", F.col(BLOCK) != home)
    frame = Window.partitionBy(*keys, BLOCK).orderBy(v).rangeBetween(lower, upper)
    for name, agg in aggregates.items():
        spread = spread.withColumn(name, agg.over(frame))
    return spread.filter(~F.col("_is_copy")).drop("_is_copy", BLOCK)


def trailing_range(
    df: DataFrame,
    keys: Sequence[str],
    order_value: str,
    width: int,
    block_width: int,
    aggregates: dict[str, Column],
) -> DataFrame:
    """Aggregates over rows of the same key with ``order_value`` in ``[v - width, v]``."""
    return range_frame(df, keys, order_value, -width, 0, block_width, aggregates)


def as_of(
    probes: DataFrame, rows: DataFrame, keys: Sequence[str], time: str, value: str, block_seconds: int = 3600
) -> DataFrame:
    """Each probe with the ``value`` in force at its time: that of the latest row of the same key at or before it.

    ``time`` holds epoch seconds on both sides, and a row has a non-null value.  Probes and rows
    are sorted together in blocks of time, and only a block's last value is carried to later
    ones, so a busy key is spread over many tasks.  A probe before all rows gets null.
    """
    marked = rows.select(*keys, time, value, F.lit(0).alias("_probe")).unionByName(
        probes.withColumn("_probe", F.lit(1)), allowMissingColumns=True
    )
    filled = forward_fill(marked, keys, [time, "_probe"], F.floor(F.col(time) / F.lit(block_seconds)), [value])
    return filled.filter(F.col("_probe") == 1).select(*probes.columns, value)
