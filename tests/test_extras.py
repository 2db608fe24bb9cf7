"""Cascades, checked appends, path flattening, executor-side fetching and bar publishing."""

import json

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tickframe.functions.nested import flatten_paths
from tickframe.operators import tables as TB
from tickframe.plans import bars as BR
from tickframe.session import fresh_path
from tickframe.sources import bars as SB
from tickframe.sources.messages import bar_messages
from tickframe.streaming import live


def test_cascade_update_renames_only_mapped_keys(spark):
    child = spark.createDataFrame([(1, 10), (2, 11), (3, None)], "seq long, con_id long")
    key_map = spark.createDataFrame([(10, 20)], "old long, new long")
    got = sorted(TB.cascade_update(child, key_map, "con_id", "old", "new").collect())
    assert [(r.seq, r.con_id) for r in got] == [(1, 20), (2, 11), (3, None)]


def test_cascade_delete_keeps_nulls_and_unknown_keys(spark):
    child = spark.createDataFrame([(1, 10), (2, 11), (3, None)], "seq long, con_id long")
    gone = spark.createDataFrame([(10,), (None,)], "con_id long")
    assert sorted(r.seq for r in TB.cascade_delete(child, gone, "con_id", "con_id").collect()) == [2, 3]


def test_append_checked(spark):
    table = spark.createDataFrame([("a", 1)], "k string, v long")
    assert TB.append_checked(table, spark.createDataFrame([("b", 2)], "k string, v long"), ["k"])
    assert not TB.append_checked(table, spark.createDataFrame([("a", 2)], "k string, v long"), ["k"])
    assert not TB.append_checked(table, spark.createDataFrame([("c", 2), ("c", 3)], "k string, v long"), ["k"])


def test_flatten_paths(spark, sf001):
    inst = spark.read.parquet(f"{sf001}/instruments.parquet")
    out = flatten_paths(inst, ["con_id", "contract.symbol"])
    assert out.columns == ["con_id", "contract.symbol"]
    with pytest.raises(AnalysisException):
        flatten_paths(inst, ["contract.nothing"]).collect()


def test_fetched_pages_normalize_like_stored_pages(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/candle_pages.parquet")
    stored = pages.toPandas()
    plan = pages.select("page_id")

    # A stand-in for the remote candle service: it answers from the stored pages.
    def fetch(row):
        return stored[stored.page_id == row["page_id"]]

    fetched = SB.fetch_chunks(plan, fetch, pages.schema, n_tasks=3)
    got, _ = SB.normalize_candles(fetched)
    want, _ = SB.normalize_candles(pages)
    assert sorted(got.collect()) == sorted(want.collect())


def test_publish_stream_resumes_without_repeats(spark, sf001):
    table = fresh_path(spark, "tests/published_bars")
    BR.backfill_broker_bars(spark, sf001, table)
    root = fresh_path(spark, "tests/publish")
    q = live.start_publish_bars(spark, table, f"{root}/sink", f"{root}/ckpt", files_per_batch=1)
    q.awaitTermination()
    q = live.start_publish_bars(spark, table, f"{root}/sink", f"{root}/ckpt", files_per_batch=1)
    q.awaitTermination()
    sent = spark.read.parquet(f"{root}/sink")
    want = bar_messages(BR.normalized_broker_bars(spark, sf001))
    assert sent.count() == want.count()
    a = {(r.ticker, r.date_time): json.loads(r.message) for r in sent.collect()}
    b = {(r.ticker, r.date_time): json.loads(r.message) for r in want.collect()}
    assert a == b


def test_dry_run_judges_repeats_within_one_load(spark):
    target = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "k string, v double")
    source = spark.createDataFrame(
        [(1, "a", 3.0), (2, "a", None), (1, "b", 2.0), (1, "c", 5.0), (2, "d", 1.0), (2, "d", 1.0)], "load long, k string, v double"
    )
    got = {r.k: (r.action, r.old_v, r.new_v) for r in TB.classify_partial(target, source, ["k"], ["v"], "load").collect()}
    assert got == {
        "a": ("update", 1.0, 3.0),
        "b": ("unchanged", 2.0, 2.0),
        "c": ("insert", None, 5.0),
        "d": ("rejected", None, None),
    }


def test_pair_spread_after_a_final_recomputation_follows_later_batches(spark):
    root = fresh_path(spark, "tests/pair_spread")
    write = live.pair_spread_batch_writer(root)
    fields = live.TABLES["ticks"]

    def ticks(low, high):
        rows = spark.range(low, high).select(
            F.col("id").alias("seq"),
            (F.col("id") % 2 + 1).alias("req_id"),
            F.lit("midpoint").alias("kind"),
            (F.col("id") * 2 + 1_700_000_000).alias("in_time"),
            (F.col("id") % 7 + 100.0).alias("mid_point"),
        )
        known = set(rows.columns)
        return rows.select(*[(F.col(f.name) if f.name in known else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields])

    write(ticks(0, 20), 0)
    live.recompute_pair_spread(spark, root)
    before = live.read_pair_spread(spark, root).count()
    write(ticks(20, 40), 1)
    assert live.read_pair_spread(spark, root).count() > before > 0
