"""Small exact cases and brute-force checks of the operators, on rows built here."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickframe.operators import bars as B
from tickframe.operators import broker as BK
from tickframe.operators import ordering as O
from tickframe.operators import panel as P
from tickframe.operators import sequences as Q
from tickframe.operators import tables as TB

T0 = dt.datetime(2030, 1, 7, 14, 30)


def ts(s):
    return T0 + dt.timedelta(seconds=s)


def test_ohlc_of_one_bucket(spark):
    df = spark.createDataFrame(
        [(1, ts(0), 1, 10.0), (1, ts(10), 2, 12.0), (1, ts(20), 3, 9.0), (1, ts(30), 4, 11.0)],
        "k long, t timestamp, seq long, p double",
    )
    r = B.ohlc_bars(df, ["k"], "t", "p", "seq").collect()[0]
    assert (r.open, r.high, r.low, r.close, r.date_time) == (10.0, 12.0, 9.0, 11.0, ts(30))


def test_repeated_callback_keeps_open_and_close(spark):
    # The second row repeats the first callback with a new seq.
    df = spark.createDataFrame(
        [(1, ts(0), 1, 10.0), (1, ts(0), 5, 10.0), (1, ts(30), 2, 11.0)], "k long, t timestamp, seq long, p double"
    )
    r = B.ohlc_bars(df, ["k"], "t", "p", "seq").collect()[0]
    assert (r.open, r.close) == (10.0, 11.0)


@pytest.mark.parametrize("block_size", [1, 2, 100])
def test_fill_and_lag_across_blocks(spark, block_size):
    # 1, null, 2, 0, 3 padded then differenced gives null, 0, 1, -1, null.
    vals = [1.0, None, 2.0, 0.0, 3.0]
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(vals)], "k int, t long, v double")
    blk = F.floor(F.col("t") / block_size)
    filled = O.forward_fill(df, ["k"], ["t"], blk, ["v"])
    prev = O.previous_value(filled, ["k"], ["t"], blk, "v", "prev")
    out = prev.withColumn("r", F.try_divide(F.col("v"), F.col("prev")) - 1).orderBy("t").collect()
    assert [r.r for r in out] == [None, 0.0, 1.0, -1.0, None]


@pytest.mark.parametrize("block_size", [1, 3, 1000])
def test_positions_match_row_number(spark, block_size):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 3), rnd.randint(0, 50), i) for i in range(400)]
    df = spark.createDataFrame(rows, "k int, t long, seq long")
    got = O.with_position(df, ["k"], ["t", "seq"], F.floor(F.col("t") / block_size), "pos", "n")
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("k").orderBy("t", "seq")) - 1)
    g = {(r.seq): (r.pos, r.n) for r in got.collect()}
    counts = {}
    for k, _, _ in rows:
        counts[k] = counts.get(k, 0) + 1
    for r in want.collect():
        assert g[r.seq] == (r.pos, counts[r.k])


@pytest.mark.parametrize("block_width", [7, 50, 1000])
def test_range_frames_match_brute_force(spark, block_width):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 2), rnd.randint(0, 200), float(rnd.randint(1, 99)), i) for i in range(300)]
    df = spark.createDataFrame(rows, "k int, t long, p double, seq long")
    out = O.range_frame(df, ["k"], "t", -30, 5, block_width, {"lo": F.min("p"), "hi": F.max("p"), "n": F.count("p")})
    got = {r.seq: (r.lo, r.hi, r.n) for r in out.collect()}
    assert len(got) == len(rows)
    for k, t, _, seq in rows:
        frame = [p for k2, t2, p, _ in rows if k2 == k and t - 30 <= t2 <= t + 5]
        assert got[seq] == (min(frame), max(frame), len(frame))


def test_forward_sums_need_every_row(spark):
    df = spark.createDataFrame([(0, i, float(v)) for i, v in enumerate([1, 2, 3, 4])], "k int, pos long, r double")
    out = P.forward_sums(df, ["k"], "pos", "r", [2], block_rows=1).orderBy("pos").collect()
    assert [r.fwd_2 for r in out] == [5.0, 7.0, None, None]


def test_running_count_numbers_segments(spark):
    kinds = ["open", "refresh", "status", "open", "refresh", "refresh", "status"]
    df = spark.createDataFrame([(i, k) for i, k in enumerate(kinds)], "seq long, kind string")
    out = O.running_count(df, [], ["seq"], F.floor(F.col("seq") / 2), F.col("kind") == "refresh", "seg")
    assert [r.seg for r in out.orderBy("seq").collect()] == [0, 0, 1, 1, 1, 2, 3]


@pytest.mark.parametrize("n,splits,want", [
    (4, Q.DEFAULT_SPLITS, {"train": 2, "val": 1, "test": 1}),
    (100, (("train", 0.7), ("val", 0.2), ("test", 0.1)), {"train": 70, "val": 19, "test": 11}),
])
def test_chronological_split_sizes(spark, n, splits, want):
    df = spark.range(n).select(F.col("id").alias("pos"), F.lit(n).alias("n"))
    got = {r.split: r["count"] for r in Q.chronological_split(df, splits).groupBy("split").count().collect()}
    assert got == want


def _rows(spark, n, features=2):
    data = [(i, ts(5 * i), [float(i), float(10 * i)][:features], float(i)) for i in range(n)]
    return spark.createDataFrame(data, "pos long, date_time timestamp, features array<double>, label double")


@pytest.mark.parametrize("block_rows", [1, 4, 4096])
def test_sliding_windows_five_rows_length_three(spark, block_rows):
    w = Q.sliding_windows(_rows(spark, 5), 2, 1, 1, block_rows=block_rows)
    got = {r.window_id: [s.pos for s in r.steps] for r in w.collect()}
    assert got == {0: [0, 1, 2], 1: [1, 2, 3], 2: [2, 3, 4]}


def test_sliding_windows_stride_and_split_boundaries(spark):
    rows = _rows(spark, 12).withColumn("split", F.when(F.col("pos") < 7, "train").otherwise("val"))
    w = Q.sliding_windows(rows, 2, 1, 1, stride=2, within="split", block_rows=3)
    assert sorted(r.window_id for r in w.collect()) == [0, 2, 4, 8]


def test_split_inputs_and_labels(spark):
    w = Q.sliding_windows(_rows(spark, 4), 2, 1, 1)
    cut = {r.window_id: r for r in Q.split_inputs_labels(w, 2, 1, 1).collect()}
    assert cut[0].inputs == [[0.0, 0.0], [1.0, 10.0]]
    assert cut[0].labels == [[2.0]]
    assert cut[1].label_times == [ts(15)]


def test_label_width_may_not_exceed_shift(spark):
    with pytest.raises(ValueError):
        Q.sliding_windows(_rows(spark, 6), 2, 2, 1)


def test_batches_of_windows(spark):
    w = spark.range(70).select((F.col("id") * 3).alias("window_id"))
    got = {r.window_id: (r.batch, r.slot) for r in Q.batch_windows(w, 32).collect()}
    assert got[0] == (0, 0) and got[3 * 31] == (0, 31) and got[3 * 32] == (1, 0) and got[3 * 69] == (2, 5)


KEYS = ["k"]
VALS = ["a", "b"]


def _upsert(spark, mode, src_vals=None):
    target = spark.createDataFrame([("k", 1.0, 2.0, 0)], "k string, a double, b double, load long")
    source = spark.createDataFrame([("k", None, 3.0, 1)], "k string, a double, b double, load long")
    r = TB.fold_upsert(target, source, KEYS, VALS, "load", mode, src_vals).collect()[0]
    return (r.a, r.b)


def test_upsert_modes_on_one_key(spark):
    assert _upsert(spark, "ignore") == (1.0, 2.0)
    assert _upsert(spark, "replace") == (None, 3.0)
    assert _upsert(spark, "partial") == (1.0, 3.0)
    assert _upsert(spark, "full") == (None, 3.0)
    assert _upsert(spark, "full", ["a"]) == (None, None)


def test_replace_matches_whole_key_tuples(spark):
    target = spark.createDataFrame(
        [("d1", "x", 1.0, 0), ("d1", "y", 2.0, 0), ("d2", "y", 3.0, 0)], "d string, s string, v double, load long"
    )
    source = spark.createDataFrame([("d1", "x", 9.0, 1), ("d2", "y", 8.0, 1)], "d string, s string, v double, load long")
    got = {(r.d, r.s): r.v for r in TB.fold_upsert(target, source, ["d", "s"], ["v"], "load", "replace").collect()}
    assert got == {("d1", "x"): 9.0, ("d1", "y"): 2.0, ("d2", "y"): 8.0}


def test_upsert_replays_are_idempotent(spark):
    target = spark.createDataFrame([("k", 1.0, None, 0)], "k string, a double, b double, load long")
    src = spark.createDataFrame([("k", None, 5.0, 1), ("j", 2.0, None, 1)], "k string, a double, b double, load long")
    once = TB.fold_upsert(target, src, KEYS, VALS, "load", "partial")
    twice = TB.fold_upsert(once.withColumn("load", F.lit(0)), src, KEYS, VALS, "load", "partial")
    assert sorted(once.collect()) == sorted(twice.collect())


def test_stamp_keeps_old_stamp_when_nothing_changes(spark):
    target = spark.createDataFrame([("k", 1.0, 2.0, 0)], "k string, a double, b double, load long")
    src = spark.createDataFrame(
        [("k", 1.0, None, 1), ("k", 5.0, None, 2), ("k", None, None, 3)], "k string, a double, b double, load long"
    )
    r = TB.fold_partial_with_stamp(target, src, KEYS, VALS, "load", "stamp").collect()[0]
    assert (r.a, r.b, r.stamp) == (5.0, 2.0, 2)


def test_criteria(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "s string, n int")
    assert df.filter(TB.criteria_predicate({})).count() == 3
    assert df.filter(TB.criteria_predicate({"s": []})).count() == 0
    assert df.filter(TB.criteria_predicate({"s": ["a", None]})).count() == 1
    assert df.filter(TB.criteria_predicate({"s": "b", "n": None})).count() == 1


def _order_events(spark, rows):
    cols = (
        "seq long, kind string, perm_id long, client_id long, order_id long, account string, action string, "
        "order_type string, total_quantity double, cash_qty double, lmt_price double, aux_price double, "
        "status string, filled double, remaining double, avg_fill_price double, parent_id long, "
        "last_fill_price double, why_held string, mkt_cap_price double, con_id long"
    )
    full = []
    for seq, kind, perm, status, filled in rows:
        full.append(
            (seq, kind, perm, 1, 7, "AC1" if kind == "open" else None, "BUY" if kind == "open" else None, "LMT" if kind == "open" else None,
             10.0, None, 1.5, None, status, filled, None, None, None, None, None, None, None)
        )
    return spark.createDataFrame(full, cols)


def test_order_reopened_after_a_fill_clears_fill_fields(spark):
    ev = _order_events(spark, [(1, "open", 9, "Submitted", None), (2, "status", 9, "Filled", 5.0), (3, "open", 9, "PreSubmitted", None)])
    r = BK.order_state(ev).collect()[0]
    assert (r.status, r.filled, r.last_seq, r.orphan) == ("PreSubmitted", None, 3, False)


def test_refresh_starts_a_new_segment_and_orphans_are_kept(spark):
    ev = _order_events(
        spark,
        [(1, "open", 9, "Submitted", None), (2, "refresh", None, None, None), (3, "status", 9, "Filled", 5.0), (4, "status", 0, "X", 1.0)],
    )
    got = {(r.segment, r.perm_id): r for r in BK.order_state(ev).collect()}
    assert set(got) == {(0, 9), (1, 9)}
    assert got[(1, 9)].orphan and got[(1, 9)].filled == 5.0 and got[(1, 9)].account is None


def test_account_snapshots(spark):
    cols = (
        "seq long, kind string, req_id long, account string, key string, value string, currency string, "
        "con_id long, position double, market_price double, market_value double, average_cost double, "
        "unrealized_pnl double, realized_pnl double"
    )
    n = [None] * 7

    def ev(seq, kind, account=None, key=None, value=None, currency=None, con_id=None):
        return (seq, kind, None, account, key, value, currency, con_id, *([1.0] * 6 if kind == "portfolio" else n[:6]))

    rows = [
        ev(1, "account_time", value="10:00"), ev(2, "value", key="Cash", value="1", currency="USD"),
        ev(3, "value", key="Cash", value="2", currency="USD"), ev(4, "portfolio", con_id=5),
        ev(5, "account_end", account="A"),
        ev(6, "account_time", value="10:00"), ev(7, "value", key="Cash", value="3", currency="USD"),
        ev(8, "account_end", account="A"),
        ev(9, "value", key="Cash", value="4", currency="USD"), ev(10, "account_end", account="A"),
        ev(11, "account_time", value="11:00"),
    ]
    got = BK.account_snapshots(spark.createDataFrame(rows, cols)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.account_time, r.account, r.end_seq, r.n_values, r["values"]) == ("10:00", "A", 8, 1, {"Cash|USD": "3"})
    assert r.portfolio == []


def test_scaler_ignores_validation_and_test_rows(spark):
    rows = [(f"t{i}", "a", float(i), "train" if i < 6 else ("val" if i < 8 else "test")) for i in range(10)]
    df = spark.createDataFrame(rows, "date_time string, ticker string, ret double, split string")
    changed = df.withColumn("ret", F.when(F.col("split") == "train", F.col("ret")).otherwise(F.lit(1e9)))
    a = Q.fit_scaler(df, "ret").collect()
    b = Q.fit_scaler(changed, "ret").collect()
    assert a == b


def test_splits_are_disjoint_and_complete(spark):
    df = spark.range(97).select(F.col("id").alias("pos"), F.lit(97).alias("n"))
    got = Q.chronological_split(df).collect()
    assert len(got) == 97 and {r.split for r in got} == {"train", "val", "test"}
    order = [r.split for r in sorted(got, key=lambda r: r.pos)]
    assert order == sorted(order, key=["train", "val", "test"].index)


@pytest.mark.parametrize("parts", [1, 7])
def test_bars_and_positions_ignore_partitioning(spark, parts):
    rnd = random.Random(11)
    rows = [(rnd.randint(0, 2), rnd.randint(0, 600), i, float(rnd.randint(1, 50))) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, s long, seq long, p double").withColumn("t", F.timestamp_seconds("s"))
    base = sorted(B.ohlc_bars(df.coalesce(1), ["k"], "t", "p", "seq").collect())
    assert sorted(B.ohlc_bars(df.repartition(parts), ["k"], "t", "p", "seq").collect()) == base
    pos = O.with_position(df.repartition(parts), ["k"], ["s", "seq"], F.floor(F.col("s") / 60), "pos")
    again = O.with_position(df.coalesce(1), ["k"], ["s", "seq"], F.floor(F.col("s") / 60), "pos")
    assert sorted((r.seq, r.pos) for r in pos.collect()) == sorted((r.seq, r.pos) for r in again.collect())


def test_exact_quantiles_match_numpy_with_heavy_repeats(spark):
    import numpy as np

    from tickframe.operators.stats import exact_quantiles

    rnd = random.Random(2)
    # One value repeated on a third of the rows, the rest spread out.
    vals = [5.0] * 300 + [rnd.uniform(-100, 100) for _ in range(600)]
    other = [float(i) for i in range(7)]
    rows = [("a", v) for v in vals] + [("b", v) for v in other] + [("c", None)]
    df = spark.createDataFrame(rows, "column_name string, v double")
    got = {r.column_name: r.q for r in exact_quantiles(df, [0.25, 0.5, 0.75]).collect()}
    assert set(got) == {"a", "b"}
    for k, xs in (("a", vals), ("b", other)):
        want = np.quantile(np.array(xs), [0.25, 0.5, 0.75])
        assert got[k] == pytest.approx(list(want), rel=1e-12, abs=1e-12)
