"""SQL expressions over the arrays of a row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that are summed one after another; longer arrays are summed by blocks.
BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _sums_from(start: Column, numbers: Column) -> Column:
    state = F.struct(start.alias("total"), F.array().cast("array<long>").alias("sums"))
    return F.aggregate(
        numbers,
        state,
        lambda s, x: F.struct((s["total"] + x).alias("total"), F.concat(s["sums"], F.array(s["total"])).alias("sums")),
        lambda s: s["sums"],
    )


def earlier_sums(numbers: Column) -> Column:
    """For each number of an array, the sum of those before it.

    Appending to an array copies it, so the sums are built for blocks first and
    within each block then.  An array of 100,000 numbers takes about 100 times
    as long as one of 1,000.  An empty array gives an empty one.
    """
    zero = F.lit(0).cast("long")

    def by_blocks(numbers: Column) -> Column:
        count = F.greatest(F.lit(0), F.size(numbers) - 1)
        blocks = F.transform(
            F.sequence(F.lit(0), F.floor(count / BLOCK).cast("int")), lambda b: F.slice(numbers, b * BLOCK + 1, F.lit(BLOCK))
        )
        return let(blocks, lambda blocks: F.flatten(F.zip_with(
            blocks,
            _sums_from(zero, F.transform(blocks, lambda block: F.aggregate(block, zero, lambda a, b: a + b))),
            lambda block, start: _sums_from(start, block),
        )))

    return let(numbers.cast("array<long>"), by_blocks)
