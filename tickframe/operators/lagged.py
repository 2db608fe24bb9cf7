"""Forecasts from long windows that are never stored.

A window is ``steps`` consecutive rows of a panel, followed by the row to forecast.
Windows overlap almost wholly, so writing them out multiplies the panel by their
length.  Here a window is described by *pooled lags* instead: the latest steps on
their own, older ones as means over stretches that double in length, back to the first
step.  All are taken relative to the mean of the window, because the level of a price in
training says little about a later one.  Running sums give all of them at once, and the panel is only cut into blocks of
positions with one window's rows repeated at each edge.

``LeastSquares`` fits all labels from one pass that adds up the products of these
columns.  Any other model can take its place: it needs ``fit(windows)``, which returns an
object with ``transform(windows)`` (adds ``predictions``, one value for each label) and
``save(path)``.  ``EachLabel`` makes one from an MLlib estimator.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Positions that a task handles together.
BLOCK_ROWS = 16_384
#: Latest steps that are columns of their own.
SINGLE_STEPS = 12


def pooled_lags(steps: int, single: int = SINGLE_STEPS) -> list[tuple[int, int]]:
    """Stretches ``(near, far)`` of steps before the forecast row that cover all ``steps``: near + 1 to far."""
    lags = [(i, i + 1) for i in range(min(single, steps))]
    while lags[-1][1] < steps:
        near = lags[-1][1]
        lags.append((near, min(2 * near, steps)))
    return lags


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(rows, -1)


def _lists(x: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(x.ravel()))


def _windows(steps: int, horizons: Sequence[int], names: list[str]) -> Callable:
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("pos")
        pos, block = rows.column("pos").to_numpy(), rows.column("block")[0].as_py()
        split = rows.column("split").combine_chunks().dictionary_encode().indices.to_numpy()
        inputs, labels = (_matrix(rows.column(c), len(rows)) for c in ("inputs", "labels"))
        at = np.flatnonzero((pos // BLOCK_ROWS == block) & (np.arange(len(pos)) >= steps))
        at = at[split[at] == split[at - steps]]
        total = np.vstack([np.zeros(inputs.shape[1]), np.cumsum(inputs, axis=0)])
        mean = (total[at] - total[at - steps]) / steps
        features = np.hstack([(total[at - near] - total[at - far]) / (far - near) - mean for near, far in pooled_lags(steps)])
        # The latest value of a label that is known at the last input step.
        known = np.column_stack([labels[at - 1 - h, k] for k, h in enumerate(horizons)])
        kept = rows.select(["split", "date_time"]).take(pa.array(at))
        return pa.Table.from_arrays(
            [kept.column(0), pa.array(pos[at] - steps), kept.column(1), *map(_lists, (features, labels[at], known))], names
        )

    return run


def lagged_windows(rows: DataFrame, steps: int, horizons: Sequence[int]) -> DataFrame:
    """Every window of ``steps`` rows and the row after it that lies in one split.

    ``rows`` has ``pos`` (0, 1, ... in time order), ``date_time``, ``split`` and the arrays
    ``inputs`` and ``labels`` without nulls.  ``horizons`` says for each label how many rows pass
    until it is known, less than ``steps``.  Result: ``split``, ``window_id`` (position of the
    first row), ``date_time`` of the row to forecast, ``features``, ``labels`` and
    ``baseline``, the latest known value of each label.
    """
    if not all(0 <= h < steps for h in horizons):
        raise ValueError("a label must be known within the window")
    size = F.lit(BLOCK_ROWS)
    blocks = F.sequence(F.floor(F.col("pos") / size), F.floor((F.col("pos") + steps) / size))
    fields = "split string, window_id long, date_time timestamp, features array<double>, labels array<double>, baseline array<double>"
    names = [f.split()[0] for f in fields.split(", ")]
    return (
        rows.select("pos", "date_time", "split", "inputs", "labels", F.explode(blocks).alias("block"))
        .groupBy("block")
        .applyInArrow(_windows(steps, list(horizons), names), fields)
    )


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the products of all features and labels, as one row for each pair of columns."""
    total = None
    for batch in batches:
        if batch.num_rows:
            features, labels = (_matrix(batch.column(c), batch.num_rows) for c in ("features", "labels"))
            x = np.hstack([np.ones((len(features), 1)), features])
            sums = x.T @ np.hstack([x, labels])
            total = sums if total is None else total + sums
    if total is not None:
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_pydict({"i": i.ravel(), "j": j.ravel(), "total": total.ravel()})


class LeastSquares:
    """Linear forecasts of all labels, with a penalty on large weights."""

    def __init__(self, penalty: float = 1.0) -> None:
        self.penalty = penalty

    def fit(self, windows: DataFrame) -> LinearForecast:
        sums = windows.select("features", "labels").mapInArrow(_products, "i long, j long, total double")
        cells = sums.groupBy("i", "j").agg(F.sum("total").alias("total")).toArrow()  # as many rows as pairs of columns
        i, j, total = (cells.column(c).to_numpy() for c in ("i", "j", "total"))
        products = np.zeros((i.max() + 1, j.max() + 1))
        products[i, j] = total
        n = len(products)
        penalty = self.penalty * products[0, 0] * np.eye(n)
        penalty[0, 0] = 0
        return LinearForecast(np.linalg.solve(products[:, :n] + penalty, products[:, n:]), windows.sparkSession)


class LinearForecast:
    """Weights of every feature (the constant first) for every label."""

    def __init__(self, weights: np.ndarray, spark) -> None:
        self.weights, self.spark = weights, spark

    def transform(self, windows: DataFrame) -> DataFrame:
        weights = self.weights

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    predictions = weights[0] + _matrix(batch.column("features"), batch.num_rows) @ weights[1:]
                    yield batch.append_column("predictions", _lists(predictions))

        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in windows.schema)
        return windows.mapInArrow(run, f"{fields}, predictions array<double>")

    def save(self, path: str) -> None:
        rows = [(i, [float(w) for w in row]) for i, row in enumerate(self.weights)]
        self.spark.createDataFrame(rows, "feature int, weights array<double>").write.parquet(path)


class EachLabel:
    """A model for every label from one MLlib estimator, which reads ``features`` and ``label``."""

    def __init__(self, estimator, labels: int) -> None:
        self.estimator, self.labels = estimator, labels

    def fit(self, windows: DataFrame) -> EachLabel:
        rows = windows.select(array_to_vector("features").alias("features"), "labels")
        fitted = EachLabel(self.estimator, self.labels)
        fitted.models = [self.estimator.fit(rows.withColumn("label", F.col("labels")[k])) for k in range(self.labels)]
        return fitted

    def transform(self, windows: DataFrame) -> DataFrame:
        rows = windows.withColumnRenamed("features", "_lags").withColumn("features", array_to_vector("_lags"))
        for k, model in enumerate(self.models):
            rows = model.transform(rows).withColumnRenamed("prediction", f"_p{k}")
        values = [F.col(f"_p{k}") for k in range(self.labels)]
        return rows.select(*[c for c in windows.columns if c != "features"], F.col("_lags").alias("features"), F.array(*values).alias("predictions"))

    def save(self, path: str) -> None:
        for k, model in enumerate(self.models):
            model.write().save(f"{path}/label={k}")
