"""Jobs without a SQL statement, checked against brute force in Python or by round trips."""

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F
from tickframe.plans import bars as BR
from tickframe.plans import broker as BK
from tickframe.plans import prices as PR
from tickframe.session import fresh_path

SMALL = {"input_width": 20, "label_width": 1, "shift": 1, "stride": 1}


def _panel_of_noise(spark, n, names=("a", "b")):
    """Standardized returns made up for the test, as the rows that windows are cut from."""
    values = np.random.default_rng(3).normal(size=(n, len(names)))
    split = ["train" if i < 0.6 * n else "val" if i < 0.8 * n else "test" for i in range(n)]
    start = dt.datetime(2030, 1, 7)
    rows = [(i, start + dt.timedelta(seconds=5 * i), split[i], values[i].tolist(), float(values[i][0])) for i in range(n)]
    schema = "pos long, date_time timestamp, split string, features array<double>, label double"
    return spark.createDataFrame(rows, schema), values, np.array(split)


def test_account_snapshots_brute_force(spark, sf001):
    ev = spark.read.parquet(f"{sf001}/account_events.parquet").toPandas().sort_values("seq")
    ev = ev[ev.kind.isin(["account_time", "value", "portfolio", "account_end"])]
    batches, cur = [], []
    for row in ev.itertuples():
        cur.append(row)
        if row.kind == "account_end":
            batches.append(cur)
            cur = []
    want = {}
    for b in batches:
        times = [r.value for r in b if r.kind == "account_time"]
        if not times:
            continue
        vals = {}
        for r in b:
            if r.kind == "value":
                vals[f"{r.key or ''}|{r.currency or ''}"] = r.value
        want[times[-1]] = (b[-1].account, b[-1].seq, len(vals), vals, [r.seq for r in b if r.kind == "portfolio"])
    got = {r.account_time: r for r in BK.account_snapshots(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, (acct, end, n, vals, _) in want.items():
        r = got[k]
        assert (r.account, r.end_seq, r.n_values, dict(r["values"])) == (acct, end, n, vals)


def test_append_prices_checked_brute_force(spark, sf001):
    loads = spark.read.parquet(f"{sf001}/price_loads.parquet").toPandas()
    snap = loads[loads.load_id % 1_000_000 == 0]
    keys = snap.groupby(["date", "asset_id"]).size()
    table = {k for k, n in keys.items() if n == 1}
    want = {}
    for lid, g in sorted(loads[loads.load_id % 1_000_000 != 0].groupby("load_id"), key=lambda x: x[0]):
        ks = list(zip(g["date"], g["asset_id"]))
        if len(set(ks)) != len(ks) or any(k in table for k in ks):
            want[lid] = -1
        else:
            want[lid] = len(ks)
            table.update(ks)
    got = {r.load_id: r.result for r in PR.append_prices_checked(spark, sf001).collect()}
    assert got == want


def test_decoded_messages_brute_force(spark, odd):
    raw = spark.read.parquet(f"{odd}/bar_messages.parquet").toPandas().drop_duplicates("message_id")
    fields = ["date_time", "open", "high", "low", "close", "volume", "bar_count", "average", "ticker"]
    ok = set()
    for row in raw.itertuples():
        try:
            o = json.loads(bytes(row.data).decode("utf-8"))
        except (ValueError, UnicodeDecodeError):
            continue
        if isinstance(o, dict) and all(o.get(f) is not None for f in fields):
            ok.add(row.message_id)
    got = {r.message_id for r in BR.decode_bar_messages(spark, odd).collect()}
    assert got == ok


def test_backfill_twice_leaves_the_table_unchanged(spark, sf001):
    path = fresh_path(spark, "tests/bars")
    first = sorted(BR.backfill_broker_bars(spark, sf001, path).collect())
    second = sorted(BR.backfill_broker_bars(spark, sf001, path).collect())
    assert first == second
    assert len(first) == BR.normalized_broker_bars(spark, sf001).count()


def test_load_bar_table_modes(spark, sf001):
    name = "bars_" + fresh_path(spark, "t").rsplit("/", 1)[-1]
    n = BR.normalized_broker_bars(spark, sf001).count()
    r1 = BR.load_bar_table(spark, sf001, "truncate", name).collect()[0]
    r2 = BR.load_bar_table(spark, sf001, "append", name).collect()[0]
    r3 = BR.load_bar_table(spark, sf001, "truncate", name).collect()[0]
    assert (r1.rows_loaded, r1.table_rows) == (n, n)
    assert (r2.rows_loaded, r2.table_rows) == (n, 2 * n)
    assert (r3.rows_loaded, r3.table_rows) == (n, n)


def test_published_messages_round_trip(spark, sf001):
    msgs = BR.publish_bar_messages(spark, sf001).collect()
    assert len(msgs) == BR.normalized_broker_bars(spark, sf001).count()
    for m in msgs:
        o = json.loads(m.message)
        assert set(o) == {"date_time", "open", "high", "low", "close", "volume", "bar_count", "average", "ticker"}
        assert o["ticker"] == m.ticker
        assert o["date_time"] == m.date_time.strftime("%Y-%m-%d %H:%M:%S")


def test_profile_column_types(spark, sf001):
    prof = {r.column_name: r for r in BK.profile_column_types(spark, sf001, "profiled_" + fresh_path(spark, "t").rsplit("/", 1)[-1]).collect()}
    ev = spark.read.parquet(f"{sf001}/order_events.parquet")
    assert set(prof) == set(ev.columns)
    assert prof["seq"].nullability == "NOT NULL" and prof["seq"].sql_type == "BIGINT(20)"
    assert prof["lmt_price"].sql_type == "DOUBLE"
    avg = ev.select(F.avg(F.coalesce(F.length("why_held"), F.lit(0)))).first()[0]
    assert prof["why_held"].avg_len == pytest.approx(avg)


def test_truncating_load_replaces_other_days(spark, sf0001):
    BR.backfill_broker_bars(spark, sf0001).count()
    row = BR.load_bar_table(spark, sf0001, "truncate").first()
    assert row.table_rows == row.rows_loaded
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"


def test_messages_in_loose_json_are_rejected(spark):
    from tickframe.sources.messages import decode_bar_messages

    # Payloads made up for the test.
    good = (
        '{"date_time": "2030-01-07 14:30:00", "open": 1, "high": 1, "low": 1, "close": 1, "volume": 1,'
        ' "bar_count": 1, "average": 1, "ticker": "x"}'
    )
    data = [good.encode(), good.replace('"', "'").encode(), good.replace('"x"', '"\u00e9"').encode("latin-1")]
    rows = [(str(i), None, bytearray(d)) for i, d in enumerate(data)]
    bars, bad = decode_bar_messages(spark.createDataFrame(rows, "message_id string, publish_time timestamp, data binary"))
    assert [r.message_id for r in bars.collect()] == ["0"] and bad.count() == 2


def test_bar_messages_take_whole_counts_and_refuse_trailing_text(spark):
    from tickframe.sources.messages import decode_bar_messages

    # Made-up payloads: a valid one in several spellings.
    bar = (
        '{"date_time": "2030-01-07 14:30:00", "open": 1, "high": 2, "low": 1, "close": 2, "volume": 3,'
        ' "bar_count": %s, "average": 1.5, "ticker": "ES"}'
    )
    texts = {"plain": bar % 12, "decimal": bar % "12.0", "half": bar % 12.5, "text after": bar % 12 + " x", "two": f"{bar % 1}, {bar % 2}"}
    rows = [(name, None, bytearray(text.encode())) for name, text in texts.items()]
    bars, bad = decode_bar_messages(spark.createDataFrame(rows, "message_id string, publish_time timestamp, data binary"))
    assert {r.message_id: r.bar_count for r in bars.collect()} == {"plain": 12, "decimal": 12}
    assert {r.message_id for r in bad.collect()} == {"half", "text after", "two"}
