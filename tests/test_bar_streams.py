"""Bar message streams: any order of arrival, restarts and repeated micro-batches."""

import datetime as dt
import json
import random

import pytest

from tickframe.plans import bars
from tickframe.schemas import TABLES
from tickframe.session import fresh_path, use_utc
from tickframe.sources.bars import write_bars
from tickframe.sources.messages import decode_bar_messages
from tickframe.streaming import bar_messages as BM

START = dt.datetime(2030, 1, 7, 23, 59, tzinfo=dt.UTC)


def message(i, at, close, published, ticker="abc", **more):
    """A made-up bar message."""
    body = {"date_time": at.strftime("%Y-%m-%d %H:%M:%S"), "open": 1, "high": 2.5, "low": 1, "close": close, "volume": 3,
            "bar_count": 2, "average": 1.5, "ticker": ticker, **more}
    return (str(i), START + dt.timedelta(seconds=published), bytearray(json.dumps(body).encode()))


@pytest.fixture(scope="module")
def messages():
    """Two days of bars, most corrected once or more, some with equal publish times, and unusable ones."""
    rng = random.Random(3)
    rows = [
        message(i, START + dt.timedelta(seconds=5 * rng.randrange(40)), float(i), rng.randrange(6), rng.choice(["abc", "Abc", "x "]))
        for i in range(200)
    ]
    rows += [("bad-1", START, bytearray(b"{")), ("bad-2", START, bytearray(b"")), rows[0], rows[1]]
    rng.shuffle(rows)
    return rows


def expected(rows):
    best = {}
    for key, published, data in rows:
        if key.startswith("bad"):
            continue
        bar = json.loads(data)
        at = bar["ticker"], bar["date_time"]
        best[at] = max(best.get(at, ()), (published, key, bar["close"]))
    return sorted((*at, close) for at, (_, _, close) in best.items())


def loaded(spark, table):
    return sorted(
        (r["ticker"], r["date_time"].astimezone(dt.UTC).strftime("%Y-%m-%d %H:%M:%S"), r["close"])
        for r in BM.read_loaded_bars(spark, table).collect()
    )


def add(spark, rows, path):
    spark.createDataFrame(rows, TABLES["bar_messages"]).coalesce(1).write.mode("append").parquet(path)


def test_loading_depends_on_neither_order_nor_batches(spark, messages):
    use_utc(spark)
    for parts in (1, 3):
        rows = messages if parts == 1 else messages[::-1]
        root = fresh_path(spark, "test-bar-loader")
        for i in range(parts):
            add(spark, rows[i::parts], f"{root}/in")
        BM.start_bar_loader(spark, f"{root}/in", f"{root}/table", f"{root}/checkpoint").awaitTermination()
        assert loaded(spark, f"{root}/table") == expected(messages)
    add(spark, messages, f"{root}/in")  # all of them again, after a restart
    BM.start_bar_loader(spark, f"{root}/in", f"{root}/table", f"{root}/checkpoint").awaitTermination()
    assert loaded(spark, f"{root}/table") == expected(messages)
    assert sorted(r["message_id"] for r in BM.read_rejected(spark, f"{root}/table").collect()) == ["bad-1", "bad-2"]


def test_a_repeated_micro_batch_changes_nothing(spark, messages):
    root = fresh_path(spark, "test-bar-loader")
    load = BM.bar_loader(root)
    batches = [spark.createDataFrame(messages[i::3], TABLES["bar_messages"]) for i in range(3)]
    for number in (0, 1, 1, 2, 2):
        load(batches[number], number)
    assert loaded(spark, root) == expected(messages)


def test_published_messages_are_counted_across_a_restart(spark, sf0001):
    stored = bars.normalized_broker_bars(spark, sf0001)
    tickers = sorted(r["ticker"] for r in stored.select("ticker").distinct().collect())
    root = fresh_path(spark, "test-publishing")
    for some in (tickers[:1], tickers[1:]):
        write_bars(stored.where(stored["ticker"].isin(some)), f"{root}/bars")
        BM.start_counted_publishing(spark, f"{root}/bars", f"{root}/sink", f"{root}/checkpoint", 4).awaitTermination()
    found = BM.published_counts(spark, f"{root}/sink").collect()
    assert {(r["ticker"], r["date"]): r["messages"] for r in found} == {
        (r["ticker"], r["date"]): r["count"] for r in stored.groupBy("ticker", "date").count().collect()
    }
    assert all(sum(r["batches"].values()) == r["messages"] and min(r["batches"].values()) > 0 for r in found)
    assert len({b for r in found for b in r["batches"]}) > 1


def test_text_after_a_message_is_refused(spark):
    good = bytes(message("0", START, 1.0, 0)[2]).decode()
    texts = [good, f" {good}\n", good + "] x", good + "} x", good + ", {}", good + "x", f"[{good}]", "null", good + "]", good + "}"]
    rows = [(str(i), START, bytearray(t.encode())) for i, t in enumerate(texts)]
    valid, bad = decode_bar_messages(spark.createDataFrame(rows, TABLES["bar_messages"]))
    assert sorted(r["message_id"] for r in valid.collect()) == ["0", "1"]
    assert bad.count() == len(texts) - 2
    assert valid._jdf.queryExecution().optimizedPlan().toString().count("from_json") <= 3
