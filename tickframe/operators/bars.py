"""Bars from ticks, and returns from bars.

``ohlc_bars`` is a plain keyed aggregation, so Spark runs it as a partial
aggregation before the shuffle: however hot an instrument is, each task only
ships one partial row per (key, window) it saw.  ``window()`` keeps the same
operator usable on a watermarked stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ordering import previous_value

TRADE_KINDS = ("last", "all_last")


def finite(c: Column | str) -> Column:
    """The value with NaN turned into null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def trade_ticks(ticks: DataFrame, require_price: bool = True) -> DataFrame:
    """Trade ticks (kinds ``last`` and ``all_last``) that carry an exchange time.

    With ``require_price`` the price must also be present and not NaN.
    ``event_time`` is the exchange time as a timestamp.
    """
    cond = F.col("kind").isin(*TRADE_KINDS) & F.col("in_time").isNotNull()
    if require_price:
        cond = cond & F.col("price").isNotNull() & ~F.isnan("price")
    return ticks.filter(cond).withColumn("event_time", F.timestamp_seconds("in_time"))


def ohlc_bars(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    price_col: str,
    seq_col: str,
    window: str = "60 seconds",
) -> DataFrame:
    """Open, high, low and close per key and tumbling window.

    Open and close are the prices of the first and last row in
    ``(time_col, seq_col)`` order, so a repeated callback (same time and price,
    new seq) cannot change them.  ``date_time`` is the latest time seen in the
    window, not the window edge.  Windows are aligned to the epoch.
    """
    order = F.struct(F.col(time_col), F.col(seq_col))
    price = F.col(price_col)
    return (
        df.groupBy(*keys, F.window(time_col, window).alias("w"))
        .agg(
            F.min_by(price, order).alias("open"),
            F.max(price).alias("high"),
            F.min(price).alias("low"),
            F.max_by(price, order).alias("close"),
            F.max(time_col).alias("date_time"),
        )
        .select(
            *keys,
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "open",
            "high",
            "low",
            "close",
            "date_time",
        )
    )


def period_returns(
    bars: DataFrame,
    keys: Sequence[str],
    time_col: str,
    price_col: str = "close",
    out_col: str = "ret",
    keep_first: bool = False,
    block: Column | None = None,
) -> DataFrame:
    """``price / previous price - 1`` per key in time order, across gaps.

    A zero previous price gives null.  Unless ``keep_first``, each key's first
    row (which has no previous price) is dropped.  Blocks default to the
    calendar day of ``time_col``.
    """
    blk = block if block is not None else F.to_date(F.col(time_col))
    out = previous_value(bars, keys, [time_col], blk, price_col, "_prev_price")
    if not keep_first:
        out = out.filter(F.col("_prev_price").isNotNull())
    return out.withColumn(out_col, F.try_divide(F.col(price_col), F.col("_prev_price")) - F.lit(1.0)).drop(
        "_prev_price"
    )


def last_tick_per_second(ticks: DataFrame) -> DataFrame:
    """Last trade price per request and second.

    Input rows are ``last`` ticks (tick type 1) with an exchange time.  Within
    a second, the later arrival (greater ``seq``) overwrites the earlier one.
    NaN prices become null, and a second whose last price is null is kept.
    """
    trades = ticks.filter(
        (F.col("kind") == "last") & (F.col("tick_type") == 1) & F.col("in_time").isNotNull()
    )
    return trades.groupBy("req_id", F.timestamp_seconds("in_time").alias("second")).agg(
        F.max_by(F.struct(finite("price").alias("p")), F.col("seq"))["p"].alias("price")
    )


def bucket_means(
    df: DataFrame,
    keys: Sequence[str],
    epoch_col: str,
    value_col: str,
    seconds: int,
    out_col: str = "mid",
) -> DataFrame:
    """Mean of ``value_col`` per key and ``seconds``-wide bucket aligned to the epoch."""
    start = F.floor(F.col(epoch_col) / F.lit(seconds)) * F.lit(seconds)
    return df.groupBy(*keys, start.cast("long").alias("_bucket_s")).agg(F.avg(value_col).alias(out_col))


def fill_bucket_grid(
    means: DataFrame, keys: Sequence[str], seconds: int, out_col: str = "mid", chunk_seconds: int = 86_400
) -> DataFrame:
    """Add the empty buckets between each key's first and last bucket, with null means.

    The grid is generated per key from its own first and last bucket, never
    as a cross product.  A long span is first cut into ``chunk_seconds``
    pieces that are spread over tasks, so one long-lived key does not make a
    single task generate its whole grid.
    """
    spans = means.groupBy(*keys).agg(F.min("_bucket_s").alias("_lo"), F.max("_bucket_s").alias("_hi"))
    step = (chunk_seconds // seconds) * seconds
    pieces = spans.select(
        *keys, "_hi", F.explode(F.sequence("_lo", "_hi", F.lit(step).cast("long"))).alias("_from")
    ).repartition(*keys, "_from")
    grid = pieces.select(
        *keys,
        F.explode(
            F.sequence("_from", F.least(F.col("_from") + F.lit(step - seconds), F.col("_hi")), F.lit(seconds).cast("long"))
        ).alias("_bucket_s"),
    )
    return grid.join(means, [*keys, "_bucket_s"], "left").select(
        *keys, F.timestamp_seconds("_bucket_s").alias("bucket_start"), out_col
    )


def missing_ranges(bars: DataFrame, tickers: list[str], seconds: int = 5) -> DataFrame:
    """Longest runs of absent bars per ticker and day, each as one row.

    A bar fills the slot of ``seconds`` it lies in.  A day's slots run from the first to the last that any
    ticker fills, and all ``tickers`` are expected to fill them.  Only neighbouring bars are
    compared; a marker just outside the day stands for its edges, so the slots themselves are never listed.
    """
    width = F.lit(seconds)
    slot = (F.floor(F.unix_seconds("date_time") / width) * width).alias("slot")
    filled = bars.select("ticker", "date", slot).distinct()
    days = filled.groupBy("date").agg(F.min("slot").alias("first"), F.max("slot").alias("last"))
    outside = days.select("date", F.explode(F.array(F.col("first") - width, F.col("last") + width)).alias("slot"))
    edges = outside.select(F.explode(F.array(*map(F.lit, tickers))).alias("ticker"), "date", "slot")
    following = F.lead("slot").over(Window.partitionBy("ticker", "date").orderBy("slot"))
    gaps = filled.union(edges).withColumn("next", following).filter(F.col("next") - F.col("slot") > width)
    return gaps.select(
        "ticker",
        "date",
        F.timestamp_seconds(F.col("slot") + width).alias("gap_start"),
        F.timestamp_seconds("next").alias("gap_end"),
        F.floor((F.col("next") - F.col("slot") - width) / width).alias("missing_bars"),
    )
