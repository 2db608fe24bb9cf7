"""Panels: bar closes aligned across tickers on time.

Panels stay long (``date_time, ticker, ...``) until the last step; a wide form
needs its ticker list, which callers pass explicitly (a universe is small,
its bars are not).  Ordered steps per ticker are blocked by calendar day.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ordering import forward_fill, previous_value, range_frame


def ticker_bar_counts(bars: DataFrame) -> list[tuple[str, int]]:
    """Bars per ticker, most bars first, ties by name (one row per ticker)."""
    rows = bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("n")).collect()
    return sorted(((r["ticker"], r["n"]) for r in rows), key=lambda x: (-x[1], x[0]))


def pivot_closes(bars: DataFrame) -> DataFrame:
    """One row per time with a ``ticker -> close`` map of the tickers that have a bar.

    Identical repeated rows count once.  Two different closes for one ticker
    and time make the job fail (duplicate map key).
    """
    return (
        bars.groupBy("date_time")
        .agg(F.map_from_entries(F.collect_set(F.struct("ticker", "close"))).alias("closes"))
        .withColumn("n_tickers", F.size("closes"))
    )


def pivot_wide(long: DataFrame, index: str, column: str, value: str, names: Sequence[str]) -> DataFrame:
    """Long to wide with one column per name in ``names`` (the given order)."""
    return long.groupBy(index).pivot(column, list(names)).agg(F.first(value))


def price_return_panel(bars: DataFrame, tickers: Sequence[str], anchor: str) -> DataFrame:
    """Closes on the anchor's times, forward-filled, with per-ticker returns.

    Only times at which ``anchor`` has a bar are kept.  There, each ticker's
    missing close takes its last earlier close among kept times (leading gaps
    stay null), and ``ret`` is the close over the previous kept close, minus
    one.  Times where any ticker lacks a close or a return are dropped.
    Output is long: ``date_time, ticker, close, ret``.
    """
    closes = bars.select("date_time", "ticker", "close")
    times = closes.filter(F.col("ticker") == anchor).select("date_time").distinct()
    grid = times.select("date_time", F.explode(F.array(*[F.lit(t) for t in tickers])).alias("ticker"))
    cells = grid.join(closes, ["date_time", "ticker"], "left")
    day = F.to_date("date_time")
    filled = forward_fill(cells, ["ticker"], ["date_time"], day, ["close"])
    with_prev = previous_value(filled, ["ticker"], ["date_time"], day, "close", "_prev")
    rets = with_prev.withColumn("ret", F.try_divide(F.col("close"), F.col("_prev")) - F.lit(1.0))
    ok = F.col("close").isNotNull() & F.col("ret").isNotNull()
    n_ok = F.sum(F.when(ok, 1).otherwise(0)).over(Window.partitionBy("date_time"))
    return rets.withColumn("_n_ok", n_ok).filter(F.col("_n_ok") == len(tickers)).select(
        "date_time", "ticker", "close", "ret"
    )


def complete_returns(rets: DataFrame, n_tickers: int) -> DataFrame:
    """Keep times at which every one of ``n_tickers`` tickers has a non-null return."""
    good = rets.filter(F.col("ret").isNotNull())
    n = F.count(F.lit(1)).over(Window.partitionBy("date_time"))
    return good.withColumn("_n", n).filter(F.col("_n") == n_tickers).drop("_n")


def align_pair(bars: DataFrame, a: str, b: str, how: str = "outer") -> DataFrame:
    """Closes of tickers ``a`` and ``b`` side by side on time (``outer`` or ``inner``)."""
    if how not in ("outer", "inner"):
        raise ValueError("how must be 'outer' or 'inner'")
    left = bars.filter(F.col("ticker") == a).select("date_time", F.col("close").alias("close_a"))
    right = bars.filter(F.col("ticker") == b).select("date_time", F.col("close").alias("close_b"))
    joined = left.join(right, "date_time", "full" if how == "outer" else "inner")
    return joined.select(
        "date_time", F.lit(a).alias("ticker_a"), "close_a", F.lit(b).alias("ticker_b"), "close_b"
    )


def forward_sums(
    panel: DataFrame, keys: Sequence[str], pos_col: str, value: str, horizons: Sequence[int], block_rows: int = 4096
) -> DataFrame:
    """``fwd_<k>`` = sum of ``value`` over the next ``k`` rows of the key; null unless all exist.

    Rows are addressed by a dense position, so the frame ``[pos + 1, pos + k]``
    is a row frame; it is computed in position blocks (see ``range_frame``).
    """
    out = panel
    for k in horizons:
        out = range_frame(
            out,
            keys,
            pos_col,
            1,
            k,
            max(block_rows, k),
            {f"_sum_{k}": F.sum(value), f"_cnt_{k}": F.count(F.lit(1))},
        )
        out = out.withColumn(f"fwd_{k}", F.when(F.col(f"_cnt_{k}") == k, F.col(f"_sum_{k}"))).drop(
            f"_sum_{k}", f"_cnt_{k}"
        )
    return out


def wide_return_panel(bars: DataFrame, tickers: Sequence[str], anchor: str) -> DataFrame:
    """The research panel in wide form: one row per complete anchor time with
    ``closes`` and ``rets`` arrays in ``tickers`` order.

    Bars are gathered per time (one shuffle), times without an anchor bar are
    dropped, and the fill and the previous close run as window functions over
    day partitions, one column per ticker, with each day's starting values
    carried from a per-day summary.  A day of bars bounds every window
    partition, and completeness is a check within the row.
    """
    per_time = bars.groupBy("date_time").agg(
        F.map_from_entries(F.collect_list(F.struct("ticker", "close"))).alias("_m")
    )
    idx = list(range(len(tickers)))
    rows = per_time.filter(F.map_contains_key("_m", anchor)).select(
        "date_time",
        F.to_date("date_time").alias("_day"),
        *[F.col("_m")[t].alias(f"_c{i}") for i, t in zip(idx, tickers)],
    )
    summary = rows.groupBy("_day").agg(
        *[F.max_by(f"_c{i}", F.when(F.col(f"_c{i}").isNotNull(), F.col("date_time"))).alias(f"_l{i}") for i in idx]
    )
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select("_day", *[F.last(f"_l{i}", ignorenulls=True).over(earlier).alias(f"_k{i}") for i in idx])
    in_day = Window.partitionBy("_day").orderBy("date_time")
    upto = in_day.rowsBetween(Window.unboundedPreceding, 0)
    filled = rows.join(carry, "_day").select(
        "_day",
        "date_time",
        *[F.coalesce(F.last(f"_c{i}", ignorenulls=True).over(upto), F.col(f"_k{i}")).alias(f"_f{i}") for i in idx],
        *[F.col(f"_k{i}") for i in idx],
    )
    rets = filled.select(
        "date_time",
        *[F.col(f"_f{i}") for i in idx],
        *[
            (F.try_divide(F.col(f"_f{i}"), F.coalesce(F.lag(f"_f{i}").over(in_day), F.col(f"_k{i}"))) - F.lit(1.0)).alias(
                f"_r{i}"
            )
            for i in idx
        ],
    )
    complete = F.lit(True)
    for i in idx:
        complete = complete & F.col(f"_f{i}").isNotNull() & F.col(f"_r{i}").isNotNull()
    return rets.filter(complete).select(
        "date_time",
        F.array(*[F.col(f"_f{i}") for i in idx]).alias("closes"),
        F.array(*[F.col(f"_r{i}") for i in idx]).alias("rets"),
    )


def wide_to_long(wide: DataFrame, tickers: Sequence[str], arrays: Sequence[str]) -> DataFrame:
    """One row per time and ticker from per-time arrays in ``tickers`` order."""
    names = F.array(*[F.lit(t) for t in tickers])
    zipped = F.arrays_zip(names.alias("ticker"), *[F.col(a).alias(a) for a in arrays])
    return wide.select("date_time", F.explode(zipped).alias("_x")).select(
        "date_time", F.col("_x.ticker").alias("ticker"), *[F.col(f"_x.{a}").alias(a) for a in arrays]
    )


def co_moments(wide: DataFrame, tickers: Sequence[str]) -> DataFrame:
    """For each pair of tickers, sums over the times of a wide return panel that have no nulls.

    ``sxy``, ``sxx`` and ``syy`` are sums of products of the deviations from the means, ``sdd`` of the
    squared deviations of the difference.  Each task adds up its own times, so the panel isn't
    joined with itself and only sums are moved.  Also ``n`` and, for each ticker of the pair, whether
    its returns ever change (``varies_a``, ``varies_b``).
    """
    cells = wide.select(F.posexplode("rets").alias("i", "ret")).groupBy("i")
    stats = {r["i"]: r for r in cells.agg(F.avg("ret").alias("mean"), (F.min("ret") < F.max("ret")).alias("varies")).collect()}
    means = np.array([stats[i]["mean"] for i in range(len(tickers))]) if stats else np.zeros(len(tickers))
    a, b = np.triu_indices(len(tickers), 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, products, gaps = 0, np.zeros((len(means), len(means))), np.zeros(len(a))
        for batch in batches:
            x = batch.column("rets").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1) - means
            n += len(x)
            products += x.T @ x
            for i in range(len(means) - 1):
                gaps[a == i] += ((x[:, [i]] - x[:, i + 1 :]) ** 2).sum(axis=0)
        squares = np.diag(products)
        yield pa.RecordBatch.from_pydict(
            {"a": a, "b": b, "n": np.full(len(a), n), "sxy": products[a, b], "sxx": squares[a], "syy": squares[b], "sdd": gaps}
        )

    sums = wide.select("rets").mapInArrow(run, "a long, b long, n long, sxy double, sxx double, syy double, sdd double")
    names, varies = F.array(*map(F.lit, tickers)), F.array(*[F.lit(bool(stats and stats[i]["varies"])) for i in range(len(tickers))])
    return sums.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ("n", "sxy", "sxx", "syy", "sdd")]).select(
        F.get(names, F.col("a")).alias("ticker_a"), F.get(names, F.col("b")).alias("ticker_b"),
        "n", "sxy", "sxx", "syy", "sdd", F.get(varies, F.col("a")).alias("varies_a"), F.get(varies, F.col("b")).alias("varies_b"),
    )
