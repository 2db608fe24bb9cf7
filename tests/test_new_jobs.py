"""Ordered edits, fetching and nested paths on small made-up rows."""

import datetime as dt

import pandas as pd
import pytest

from tickframe.functions.nested import flatten_paths
from tickframe.operators import signals
from tickframe.operators.tables import Edit, apply_edits
from tickframe.plans import bars
from tickframe.session import fresh_path
from tickframe.sources.bars import fetch_chunks


def test_edits_apply_in_order(spark):
    rows = [(1, "a", 1.0), (1, "A", 2.0), (2, "b", None), (3, "b", 4.0), (3, "b", 4.0), (None, None, None)]
    df = spark.createDataFrame(rows, "k int, name string, x double")
    edits = [
        Edit({"name": "b"}, {"x": "7"}),
        Edit({"x": 7.0, "k": 2}, {"name": "c", "k": 9}, single=True),  # sees the edit before
        Edit({"name": "b"}, {"x": 0}, single=True),  # two rows are left, so it is refused
        Edit({"name": "c"}, {"x": float("nan")}),  # needs the count of the second edit
        Edit({"name": "zz"}, {"x": 5}, single=True),
        Edit({"name": None}, {"x": 5}),
    ]
    table, report = apply_edits(df, edits)
    assert report == [(3, False), (1, False), (2, True), (1, False), (0, True), (0, False)]
    assert sorted(map(str, map(tuple, table.collect()))) == sorted(
        map(str, [(1, "a", 1.0), (1, "A", 2.0), (9, "c", None), (3, "b", 7.0), (3, "b", 7.0), (None, None, None)])
    )
    assert apply_edits(df, [])[1] == []


def test_chunks_are_fetched_by_the_callers_function(spark, sf001):
    def request(chunk):
        """A made-up exchange with one candle a chunk, and a broken one."""
        start = int(pd.Timestamp(chunk["chunk_start"]).timestamp())
        return pd.DataFrame([{
            "page_id": start, "product": chunk["product"], "fetched_at": pd.Timestamp("2030-02-01"),
            "candles": [[start, 1.0, 4.0, 2.0, 3.0, 9.0], [start + 60, 1.0, None, 2.0, 3.0, 9.0], [start + 60]],
        }])

    schema = "page_id long, product string, fetched_at timestamp, candles array<array<double>>"
    plan = bars.backfill_plan(spark, sf001, dt.date(2030, 1, 7), dt.date(2030, 1, 8))
    path = fresh_path(spark, "test-fetch")
    for _ in range(2):
        found = bars.load_fetched_candles(plan, lambda p: fetch_chunks(p, request, schema, n_tasks=2, pause_s=0.01), path)
        assert found.count() == plan.count() > 0
    row = found.first()
    assert (row["open"], row["high"], row["low"], row["close"], row["volume"]) == (2.0, 4.0, 1.0, 3.0, 9.0)


def test_missing_paths_are_named(spark):
    df = spark.sql("SELECT named_struct('b', named_struct('c', 1)) AS a UNION ALL SELECT NULL")
    assert sorted(map(str, flatten_paths(df, ["a.b.c"]).collect())) == ["Row(a.b.c=1)", "Row(a.b.c=None)"]
    for path in ("a.b.C", "a.b.c.d", "x"):
        with pytest.raises(ValueError, match=path):
            flatten_paths(df, [path])


def test_prices_in_force_later(spark):
    def at(s):
        return dt.datetime(2030, 1, 7, 15, tzinfo=dt.UTC) + dt.timedelta(seconds=s)

    prices = spark.createDataFrame([(1, at(0), 10.0), (1, at(50), 11.0), (1, at(7200), None), (1, at(300), 8.0), (2, at(0), 5.0)], "req_id long, second timestamp, price double")
    picked = spark.createDataFrame(
        [(1, at(0), 10.0, "BUY"), (1, at(50), 11.0, "SELL"), (2, at(0), 5.0, "BUY")], "req_id long, second timestamp, price double, signal string"
    )
    found = {(r["req_id"], r["signal"]): r for r in signals.signal_outcomes(picked, prices).collect()}
    assert (found[1, "BUY"]["price_60"], found[1, "BUY"]["price_300"]) == (11.0, 8.0)
    assert found[1, "BUY"]["ret_300"] == pytest.approx(-0.2) and found[1, "SELL"]["price_300"] is None
    assert found[1, "SELL"]["price_60"] == 11.0 and found[1, "SELL"]["ret_60"] == 0
    assert found[2, "BUY"]["price_60"] is None
