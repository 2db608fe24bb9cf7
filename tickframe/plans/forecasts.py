"""Forecast jobs with chosen tickers, inputs, labels and model."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import cyclical_time_features
from ..operators import panel as P
from ..operators.lagged import LeastSquares, lagged_windows
from ..operators.ordering import with_position
from ..operators.sequences import chronological_split
from ..session import fresh_path
from .bars import normalized_broker_bars

TIME_FEATURES = ("day_sin", "day_cos", "year_sin", "year_cos")


def horizon(label: str) -> int:
    """Rows until a label is known: k for ``fwd_k``, otherwise none."""
    found = re.fullmatch(r"fwd_(\d+)", label.rpartition(":")[2])
    return int(found[1]) if found else 0


def feature_rows(bars: DataFrame, tickers: Sequence[str], anchor: str, columns: Sequence[str]) -> DataFrame:
    """One row for each complete time of the return panel with the named columns as doubles, and ``pos``.

    A name is a time feature (``day_sin``, ...) or ``ticker:value`` with the value ``close``,
    ``ret`` or ``fwd_k``, the sum of the next k returns.  Times that lack any value are left out.
    """
    tickers = list(tickers)
    panel = P.wide_return_panel(bars.filter(F.col("ticker").isin(tickers)), tickers, anchor)
    by_day = F.to_date("date_time")
    times = dict(zip(TIME_FEATURES, cyclical_time_features("date_time")))
    sums = sorted({c for c in columns if horizon(c)})
    if sums:
        panel = with_position(panel, [], ["date_time"], by_day, "pos")
        for name in sums:
            k = horizon(name)
            one = panel.withColumn("_ret", F.col("rets")[tickers.index(name.rpartition(":")[0])])
            panel = P.forward_sums(one, [], "pos", "_ret", [k]).withColumnRenamed(f"fwd_{k}", name).drop("_ret")

    def value(name: str) -> Column:
        if name in times:
            return times[name]
        ticker, _, kind = name.rpartition(":")
        if ticker not in tickers or kind not in ("close", "ret") and name not in sums:
            raise ValueError(f"unknown column {name!r}")
        return F.col(f"`{name}`") if name in sums else F.col({"close": "closes", "ret": "rets"}[kind])[tickers.index(ticker)]

    rows = panel.select("date_time", F.array(*map(value, columns)).alias("values"))
    rows = rows.filter(F.forall("values", lambda v: v.isNotNull()))
    return with_position(rows, [], ["date_time"], by_day, "pos", "n")


def standardized(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``values`` by mean and sample standard deviation of the training split, and these statistics.

    A column that never changes in training becomes 0.
    """
    train = rows.filter("split = 'train'").select(F.posexplode("values").alias("column", "value"))
    stats = train.groupBy("column").agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"))
    # One row for all columns, which every row of the panel is matched with.
    scale = stats.agg(F.array_sort(F.collect_list(F.struct("column", "mean", "std"))).alias("_scale"))
    z = F.transform("values", lambda v, i: F.coalesce(F.try_divide(v - F.get("_scale", i)["mean"], F.get("_scale", i)["std"]), F.lit(0.0)))
    return rows.join(F.broadcast(scale)).withColumn("values", z).drop("_scale"), stats


def forecast(
    spark: SparkSession,
    data_dir: str,
    tickers: Sequence[str],
    anchor: str,
    inputs: Sequence[str],
    labels: Sequence[str],
    model=None,
    steps: int = 1500,
    path: str | None = None,
) -> DataFrame:
    """Forecasts of all ``labels`` one bar ahead, from the ``steps`` bars before: one row for each window and label.

    Columns are named as in ``feature_rows``.  ``model`` is fitted on the windows of the
    training split only; ``operators.lagged`` says what it needs to offer, and least squares
    is the default.  ``actual``, ``baseline`` (the latest value of the label known by then) and
    ``prediction`` are in standardized units.  The panel, the scaler statistics and the
    fitted model are kept in ``path``.  Without training windows the result is empty.
    """
    root = path or fresh_path(spark, "forecasts")
    feature_rows(normalized_broker_bars(spark, data_dir), tickers, anchor, [*inputs, *labels]).write.parquet(f"{root}/panel")
    z, stats = standardized(chronological_split(spark.read.parquet(f"{root}/panel")))
    names = spark.createDataFrame(list(enumerate([*inputs, *labels])), "column int, name string")
    stats.join(names, "column").write.parquet(f"{root}/scaler")
    n = len(inputs)
    z.select(
        "pos", "date_time", "split", F.slice("values", 1, n).alias("inputs"), F.slice("values", n + 1, len(labels)).alias("labels")
    ).write.parquet(f"{root}/rows")
    windows = lagged_windows(spark.read.parquet(f"{root}/rows"), steps, [horizon(x) for x in labels])
    train = windows.filter("split = 'train'")
    fields = "window_id long, label string, split string, date_time timestamp, actual double, baseline double, prediction double"
    if train.isEmpty():
        return spark.createDataFrame([], fields)
    fitted = (model or LeastSquares()).fit(train)
    fitted.save(f"{root}/model")
    each = F.arrays_zip(
        F.array(*map(F.lit, labels)).alias("label"), F.col("labels").alias("actual"), "baseline", F.col("predictions").alias("prediction")
    )
    scored = fitted.transform(windows).select("window_id", "split", "date_time", F.explode(each).alias("x"))
    return scored.select("window_id", "x.label", "split", "date_time", "x.actual", "x.baseline", "x.prediction")


def multi_label_forecast(spark: SparkSession, data_dir: str, model=None, steps: int = 1500) -> DataFrame:
    """The volatility future's next return and its returns over one and five minutes, forecast together."""
    tickers = ("qrl", "btc", "vx")
    inputs = ("btc:close", *(f"{t}:ret" for t in tickers), "day_sin", "day_cos")
    labels = ("vx:ret", "vx:fwd_12", "vx:fwd_60")
    found = forecast(spark, data_dir, tickers, "qrl", inputs, labels, model, steps)
    return found.withColumn("label", F.substring_index("label", ":", -1))
