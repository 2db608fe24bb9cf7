"""Trading signals computed as table jobs: trailing extrema, breakouts, pair spreads.

Trailing frames are bounded in time, so they are computed inside hour blocks
(see ``ordering.trailing_range``) and a hot instrument is spread over as many
tasks as it has hours.  Pair spreads work per day, and a day of 3-second
buckets is at most 28,800 rows, so a day is a safe unit of work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .bars import bucket_means, fill_bucket_grid, finite
from .ordering import as_of, trailing_range

HOUR = 3600


def trailing_extrema(
    df: DataFrame, keys: list[str], epoch_col: str, price_col: str, seconds: int = 300
) -> DataFrame:
    """Least and greatest price over ``[t - seconds, t]`` of the same key, both ends included."""
    return trailing_range(
        df,
        keys,
        epoch_col,
        seconds,
        max(HOUR, seconds),
        {"trail_min": F.min(price_col), "trail_max": F.max(price_col)},
    )


def tick_extrema(
    df: DataFrame, keys: list[str], epoch_col: str, price_col: str, seconds: int = 300
) -> DataFrame:
    """``trailing_extrema`` for rows of which many share a second.

    The extrema of each second are found first and the trailing ones over seconds, so the
    cost of a row doesn't grow with the number of rows in its trailing window.
    """
    by_second = df.groupBy(*keys, epoch_col).agg(F.min(price_col).alias("_low"), F.max(price_col).alias("_high"))
    trailed = trailing_range(
        by_second, keys, epoch_col, seconds, max(HOUR, seconds), {"trail_min": F.min("_low"), "trail_max": F.max("_high")}
    )
    return df.join(trailed.drop("_low", "_high"), [*keys, epoch_col])


def signal_outcomes(signals: DataFrame, per_second: DataFrame, horizons: tuple[int, ...] = (60, 300)) -> DataFrame:
    """Each signal with the price in force some seconds later and the return in its direction.

    ``price_<h>`` is the request's latest price at or before the signal's second plus ``h``; null if
    its prices end before that.  ``ret_<h>`` is positive for a gain: a rise after ``BUY``, a fall
    after ``SELL``.  Every signal is judged on its own; costs are ignored.
    """
    prices = per_second.filter(F.col("price").isNotNull()).select(
        "req_id", F.unix_seconds("second").alias("_at"), F.col("price").alias("_later")
    )
    ends = prices.groupBy("req_id").agg(F.max("_at").alias("_end"))
    probes = signals.select("req_id", "second", "signal", "price", F.explode(F.array(*map(F.lit, horizons))).alias("_h")).withColumn(
        "_at", F.unix_seconds("second") + F.col("_h")
    )
    found = as_of(probes, prices, ["req_id"], "_at", "_later").join(ends, "req_id")
    later = F.when(F.col("_at") <= F.col("_end"), F.col("_later"))
    by_signal = found.groupBy("req_id", "second", "signal", "price").agg(
        *[F.max(F.when(F.col("_h") == h, later)).alias(f"price_{h}") for h in horizons]
    )
    side = F.when(F.col("signal") == "BUY", 1.0).otherwise(-1.0)
    columns = [c for h in horizons for c in (
        F.col(f"price_{h}"), (side * (F.try_divide(F.col(f"price_{h}"), F.col("price")) - 1)).alias(f"ret_{h}")
    )]
    return by_signal.select("req_id", "second", "signal", "price", *columns)


def breakout_signals(
    per_second: DataFrame,
    lookback: int = 300,
    drop: float = 0.95,
    rise: float = 1.05,
    first_only: bool = False,
) -> DataFrame:
    """Breakout signals on per-second last prices.

    ``SELL`` when the price is below ``drop`` times the trailing high,
    otherwise ``BUY`` when it is above ``rise`` times the trailing low.  Rows
    are judged only once the request has ``lookback`` seconds of history.
    ``first_only`` keeps each request's first signal, as a live loop that
    stops at its first trade would.
    """
    rows = per_second.filter(F.col("price").isNotNull()).withColumn("_s", F.unix_seconds("second"))
    starts = rows.groupBy("req_id").agg(F.min("_s").alias("_first_s"))
    trailed = trailing_extrema(rows, ["req_id"], "_s", "price", lookback)
    signal = F.when(F.col("price") < F.lit(drop) * F.col("trail_max"), "SELL").when(
        F.col("price") > F.lit(rise) * F.col("trail_min"), "BUY"
    )
    judged = (
        trailed.join(starts, "req_id")
        .filter(F.col("_s") >= F.col("_first_s") + F.lit(lookback))
        .withColumn("signal", signal)
        .filter(F.col("signal").isNotNull())
        .select("req_id", "second", "price", "trail_max", "trail_min", "signal")
    )
    if first_only:
        first = judged.groupBy("req_id").agg(F.min_by(F.struct(*judged.columns), F.col("second")).alias("r"))
        judged = first.select("r.*")
    return judged


def midpoint_ticks(ticks: DataFrame) -> DataFrame:
    """Midpoint ticks with a usable midpoint (repeated callbacks count)."""
    return ticks.filter(
        (F.col("kind") == "midpoint") & F.col("mid_point").isNotNull() & ~F.isnan("mid_point")
    ).withColumn("mid_point", finite("mid_point"))


def resample_midpoints(mids: DataFrame, seconds: int = 3) -> DataFrame:
    """Mean midpoint per request and bucket, with empty buckets in between as nulls."""
    means = bucket_means(mids, ["req_id"], "in_time", "mid_point", seconds)
    return fill_bucket_grid(means, ["req_id"], seconds)


def daily_pairs(mids: DataFrame) -> DataFrame:
    """Per UTC day, the two requests with the most midpoint ticks (ties: lower id)."""
    counts = mids.groupBy(F.to_date(F.timestamp_seconds("in_time")).alias("day"), "req_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return pairs_from_counts(counts)


def pairs_from_counts(counts: DataFrame) -> DataFrame:
    """The day's pair from per-day tick counts ``(day, req_id, n)``.

    Leg ``a`` has more ticks.  Days with fewer than two requests give no pair.
    The ranking runs on the count table, one row per request and day.
    """
    ranked = counts.withColumn(
        "rk", F.row_number().over(Window.partitionBy("day").orderBy(F.desc("n"), F.asc("req_id")))
    ).filter(F.col("rk") <= 2)
    return ranked.groupBy("day").agg(
        F.max(F.when(F.col("rk") == 1, F.col("req_id"))).alias("req_a"),
        F.max(F.when(F.col("rk") == 2, F.col("req_id"))).alias("req_b"),
    ).filter(F.col("req_b").isNotNull())


def pair_spread(buckets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Spread of bucket returns between the two legs of each day's pair.

    On the union of both legs' buckets of the day, each leg's null mids are
    filled from its last earlier mid, returns are taken bucket to bucket, and
    ``spread = ret_a - ret_b``.  Rows without a spread are dropped.  The
    spread's sample standard deviation over the day is subtracted as
    ``spread_minus_std``.
    """
    b = buckets.withColumn("day", F.to_date("bucket_start"))
    leg_a = b.join(pairs.select("day", F.col("req_a").alias("req_id"), "req_b"), ["day", "req_id"]).select(
        "day", F.col("req_id").alias("req_a"), "req_b", "bucket_start", F.col("mid").alias("mid_a")
    )
    leg_b = b.join(pairs.select("day", "req_a", F.col("req_b").alias("req_id")), ["day", "req_id"]).select(
        "day", "req_a", F.col("req_id").alias("req_b"), "bucket_start", F.col("mid").alias("mid_b")
    )
    joined = leg_a.join(leg_b, ["day", "req_a", "req_b", "bucket_start"], "full")
    upto = Window.partitionBy("day").orderBy("bucket_start").rowsBetween(Window.unboundedPreceding, 0)
    in_day = Window.partitionBy("day").orderBy("bucket_start")
    filled = joined.withColumn("mid_a", F.last("mid_a", ignorenulls=True).over(upto)).withColumn(
        "mid_b", F.last("mid_b", ignorenulls=True).over(upto)
    )
    rets = filled.withColumn(
        "spread",
        (F.try_divide(F.col("mid_a"), F.lag("mid_a").over(in_day)) - 1)
        - (F.try_divide(F.col("mid_b"), F.lag("mid_b").over(in_day)) - 1),
    ).filter(F.col("spread").isNotNull())
    stds = rets.groupBy("day").agg(F.stddev_samp("spread").alias("spread_std"))
    return rets.join(stds, "day").select(
        "day",
        "req_a",
        "req_b",
        "bucket_start",
        "spread",
        "spread_std",
        (F.col("spread") - F.col("spread_std")).alias("spread_minus_std"),
    )
