"""Training sequences cut from an ordered panel.

The panel arrives as one row per time with ``pos`` (0..n-1), ``date_time``,
``features`` (an array in a fixed column order) and ``label``.  Operators:

* ``chronological_split``: contiguous named splits cut at ``floor(n * cum)``,
  the cumulative fractions summed in double precision.
* ``fit_scaler`` / ``standardize``: training mean and sample std per column.
* ``sliding_windows``: every complete run of ``L = input_width + shift`` rows
  starting each ``stride`` rows.  Rows are gathered in position blocks, with
  the needed rows copied across block edges, and each window is a slice of
  its block, so no task ever holds more than one block plus one window of rows.
* ``split_inputs_labels``, ``unnest_windows``, ``batch_windows``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordering import with_position

DEFAULT_SPLITS = (("train", 0.6), ("val", 0.2), ("test", 0.2))


def split_column(pos: str, n: str, splits: Sequence[tuple[str, float]] = DEFAULT_SPLITS):
    """The split name of a row from its position and the row count.

    Split ``i`` ends at ``floor(n * (f_0 + ... + f_i))``; the cumulative sum
    is taken in Python floats, so 0.7 + 0.2 cuts where a literal 0.9 would
    not.  The last split takes the remainder.
    """
    names = [s for s, _ in splits]
    expr = None
    cum = 0.0
    for name, frac in splits[:-1]:
        cum += frac
        cond = F.col(pos) < F.floor(F.col(n) * F.lit(cum))
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    last = F.lit(names[-1])
    return last if expr is None else expr.otherwise(last)


def panel_rows(
    panel_long: DataFrame, value: str, label_ticker: str, time_col: str = "date_time"
) -> DataFrame:
    """Long panel to one row per time: ``features`` in ascending ticker order and ``label``.

    Adds ``pos`` (0..n-1 in time order) and ``n``; positions are computed in
    day blocks so the keyless order does not pass through one task.
    """
    per_time = panel_long.groupBy(time_col).agg(
        F.array_sort(F.collect_list(F.struct(F.col("ticker"), F.col(value).alias("v")))).alias("_cells")
    )
    rows = per_time.select(
        time_col,
        F.transform("_cells", lambda c: c["v"]).alias("features"),
        F.filter("_cells", lambda c: c["ticker"] == F.lit(label_ticker))[0]["v"].alias("label"),
    )
    return with_position(rows, [], [time_col], F.to_date(time_col), "pos", "n")


def chronological_split(rows: DataFrame, splits: Sequence[tuple[str, float]] = DEFAULT_SPLITS) -> DataFrame:
    """Tag each positioned row (``pos``, ``n``) with its split name."""
    return rows.withColumn("split", split_column("pos", "n", splits))


def fit_scaler(long: DataFrame, value: str, column: str = "ticker") -> DataFrame:
    """Mean and sample std of ``value`` per ``column`` over training rows only."""
    train = long.filter(F.col("split") == "train")
    return train.groupBy(column).agg(F.avg(value).alias("mean"), F.stddev_samp(value).alias("std"))


def standardize(long: DataFrame, scaler: DataFrame, value: str, column: str = "ticker", out: str = "z") -> DataFrame:
    """``(value - mean) / std`` with the training statistics; a zero std gives null.

    The scaler has one row per column name, so the join is cheap whichever
    side Spark broadcasts.
    """
    return long.join(scaler, column, "left").withColumn(
        out, F.try_divide(F.col(value) - F.col("mean"), F.col("std"))
    ).drop("mean", "std")


def sliding_windows(
    rows: DataFrame,
    input_width: int,
    label_width: int,
    shift: int,
    stride: int = 1,
    within: str | None = None,
    block_rows: int = 4096,
    allow_overlap: bool = False,
) -> DataFrame:
    """Every complete window of ``L = input_width + shift`` consecutive rows.

    ``rows`` carries ``pos``, ``date_time``, ``features`` and ``label``.
    Windows start at positions divisible by ``stride``.  With ``within``
    (a column such as ``split``), a window must lie inside one value of it.
    Output: ``window_id`` (position of the first row) and ``steps``, the
    window's rows in order.
    """
    if min(input_width, label_width, shift, stride) <= 0:
        raise ValueError("widths, shift and stride must be positive")
    if label_width > shift and not allow_overlap:
        raise ValueError("label_width must not exceed shift unless allow_overlap")
    length = input_width + shift
    step_fields = [F.col("pos"), F.col("date_time"), F.col("features"), F.col("label")]
    if within:
        step_fields.append(F.col(within).alias("_within"))
    size = F.lit(max(block_rows, length))
    first = F.greatest(F.lit(0), F.floor((F.col("pos") - (length - 1)) / size))
    blocks = (
        rows.select(F.explode(F.sequence(first, F.floor(F.col("pos") / size))).alias("_block"), F.struct(*step_fields).alias("_step"))
        .groupBy("_block")
        .agg(F.array_sort(F.collect_list("_step")).alias("_steps"))
    )
    starts = F.sequence(F.lit(0), F.size("_steps") - length)
    each = blocks.filter(F.size("_steps") >= length).select("_block", "_steps", F.explode(starts).alias("_i"))
    start, end = F.col("_steps")[F.col("_i")], F.col("_steps")[F.col("_i") + (length - 1)]
    ok = (F.floor(start["pos"] / size) == F.col("_block")) & (start["pos"] % stride == 0) & (end["pos"] - start["pos"] == length - 1)
    if within:
        ok = ok & (start["_within"] == end["_within"])
    keep = [start["pos"].alias("window_id"), F.slice("_steps", F.col("_i") + 1, length).alias("steps")]
    if within:
        keep.insert(0, start["_within"].alias(within))
    return each.filter(ok).select(*keep)


def split_inputs_labels(windows: DataFrame, input_width: int, label_width: int, shift: int) -> DataFrame:
    """Inputs are the first ``input_width`` steps (all features); labels are the
    last ``label_width`` steps (the label column), each with their times."""
    length = input_width + shift
    ins = F.slice("steps", 1, input_width)
    labs = F.slice("steps", length - label_width + 1, label_width)
    return windows.withColumns(
        {
            "input_times": F.transform(ins, lambda s: s["date_time"]),
            "inputs": F.transform(ins, lambda s: s["features"]),
            "label_times": F.transform(labs, lambda s: s["date_time"]),
            "labels": F.transform(labs, lambda s: F.array(s["label"])),
        }
    ).drop("steps")


def unnest_windows(windows: DataFrame, max_n_items: int | None = None) -> DataFrame:
    """Windows back to rows: one per window, part (``input``/``label``) and step."""
    w = windows
    if max_n_items is not None:
        first = with_position(w, [], ["window_id"], F.floor(F.col("window_id") / F.lit(1 << 16)), "_k")
        w = first.filter(F.col("_k") < max_n_items).drop("_k")
    inputs = w.select(
        "window_id",
        F.lit("input").alias("part"),
        F.posexplode(F.arrays_zip(F.col("input_times").alias("t"), F.col("inputs").alias("v"))).alias("step", "x"),
    )
    labels = w.select(
        "window_id",
        F.lit("label").alias("part"),
        F.posexplode(F.arrays_zip(F.col("label_times").alias("t"), F.col("labels").alias("v"))).alias("step", "x"),
    )
    return inputs.unionByName(labels).select(
        "window_id", "part", F.col("step").cast("int").alias("step"), F.col("x.t").alias("date_time"),
        F.col("x.v").alias("values"),
    )


def batch_windows(windows: DataFrame, batch_size: int = 32, seed: int | None = None) -> DataFrame:
    """Batch number and slot of each window: the k-th window (in ``window_id``
    order, or in a seeded hash order when ``seed`` is given) gets batch
    ``k // batch_size`` and slot ``k % batch_size``."""
    w = windows.select("window_id")
    if seed is None:
        order, block = ["window_id"], F.floor(F.col("window_id") / F.lit(1 << 16))
    else:
        w = w.withColumn("_h", F.xxhash64(F.lit(seed), "window_id"))
        order, block = ["_h", "window_id"], F.floor(F.col("_h") / F.lit(float(1 << 48)))
    ranked = with_position(w, [], order, block, "_k")
    return ranked.select(
        "window_id",
        F.floor(F.col("_k") / batch_size).cast("long").alias("batch"),
        (F.col("_k") % batch_size).cast("int").alias("slot"),
    )


def window_count(n_rows: int, length: int, stride: int = 1) -> int:
    """Number of complete windows in ``n_rows`` rows."""
    return 0 if n_rows < length else math.floor((n_rows - length) / stride) + 1
