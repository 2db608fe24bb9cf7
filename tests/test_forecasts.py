"""Forecasts from pooled lags against windows cut one by one, and the job with several labels."""

import datetime as dt

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression

from tickframe.operators import lagged
from tickframe.plans import forecasts


def made_up_rows(n=260, seed=1):
    rng = np.random.default_rng(seed)
    inputs, labels = rng.normal(size=(n, 2)), rng.normal(size=(n, 2))
    labels[3:, 0] += 2 * inputs[2:-1, 0] - inputs[:-3, 1]  # one and three steps before
    return inputs, labels


def panel(spark, inputs, labels):
    start = dt.datetime(2030, 1, 7, tzinfo=dt.UTC)
    rows = [
        (i, start + dt.timedelta(seconds=5 * i), "train" if i < 150 else "val" if i < 200 else "test", x.tolist(), y.tolist())
        for i, (x, y) in enumerate(zip(inputs, labels))
    ]
    return spark.createDataFrame(rows, "pos long, date_time timestamp, split string, inputs array<double>, labels array<double>").repartition(5)


@pytest.mark.parametrize("block", [64, 16_384])
def test_windows(spark, monkeypatch, block):
    monkeypatch.setattr(lagged, "BLOCK_ROWS", block)
    inputs, labels = made_up_rows()
    found = {r["window_id"]: r for r in lagged.lagged_windows(panel(spark, inputs, labels), 30, [0, 12]).collect()}
    starts = [i for low, high in ((0, 150), (150, 200), (200, 260)) for i in range(low, high - 30)]
    assert sorted(found) == starts
    for i in starts:
        steps = inputs[i : i + 30]
        pooled = [steps[30 - far : 30 - near].mean(axis=0) - steps.mean(axis=0) for near, far in lagged.pooled_lags(30)]
        assert np.allclose(found[i]["features"], np.concatenate(pooled))
        assert found[i]["labels"] == labels[i + 30].tolist()
        assert found[i]["baseline"] == [labels[i + 29, 0], labels[i + 17, 1]]


def test_least_squares_agrees_with_a_direct_solution(spark):
    inputs, labels = made_up_rows()
    windows = lagged.lagged_windows(panel(spark, inputs, labels), 30, [0, 0]).where("split = 'train'")
    rows = windows.collect()
    x, y = np.array([[1, *r["features"]] for r in rows]), np.array([r["labels"] for r in rows])
    penalty = 0.01 * len(x) * np.diag([0, *np.ones(x.shape[1] - 1)])
    model = lagged.LeastSquares(penalty=0.01).fit(windows)
    assert np.allclose(model.weights, np.linalg.solve(x.T @ x + penalty, x.T @ y))
    scored = {r["window_id"]: r["predictions"] for r in model.transform(windows).collect()}
    assert np.allclose([scored[r["window_id"]] for r in rows], x @ model.weights)


def test_another_model_can_take_its_place(spark):
    windows = lagged.lagged_windows(panel(spark, *made_up_rows()), 30, [0, 0])
    model = lagged.EachLabel(LinearRegression(regParam=0.01), 2).fit(windows.where("split = 'train'"))
    for r in model.transform(windows.where("split = 'test'")).collect():
        assert len(r["predictions"]) == len(r["labels"]) == 2 and len(r["features"]) == 2 * len(lagged.pooled_lags(30))


def test_several_labels_beat_the_latest_known_value(spark, sf01):
    found = forecasts.multi_label_forecast(spark, sf01, steps=300).toPandas()
    assert set(found.label) == {"ret", "fwd_12", "fwd_60"} and not found.duplicated(["window_id", "label"]).any()
    for _, part in found[found.label == "ret"].groupby("split"):
        assert len(part) >= 100
        assert ((part.prediction - part.actual) ** 2).mean() < ((part.baseline - part.actual) ** 2).mean()


def test_no_windows_give_no_rows(spark, sf0001):
    assert forecasts.multi_label_forecast(spark, sf0001).count() == 0
