"""Structured Streaming jobs: live bars, last prices, order state, breakouts, spreads.

Each job reads a directory of Parquet files as a stream (the file source; a
Kafka source plugs in the same way), applies the same operators as its batch
twin, and writes to a checkpointed sink, so a restarted job neither loses nor
repeats input.

* ``tick_bars``: watermarked one-minute OHLC bars, appended once per window
  after it closes.
* ``bar_message_ohlc``: decoded bar messages, de-duplicated by id, 10-second
  OHLC windows on payload time, one JSON line per closed window.
* ``last_prices``: stateless filter and stream-static join, JSON messages out.
* ``order_state``: per micro-batch partial folds merged into the order table
  (``foreachBatch``); only the refresh segments a batch touches get a new
  version, closed segments are never rewritten.
* ``breakouts``: per-request state in ``applyInPandasWithState`` holding the
  trailing five minutes of finalized seconds.
* ``pair_spread``: a bucket table maintained per micro-batch, with the pair
  spread recomputed from it every few batches and at the end.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..operators import bars as B
from ..operators import broker as BK
from ..operators import signals as S
from ..schemas import BARS, TABLES
from ..sources.messages import bar_messages, decode_bar_messages


def read_stream(spark: SparkSession, table: str, path: str, files_per_batch: int | None = 1) -> DataFrame:
    """A recorded table's files as a stream, with the table's declared schema.

    Without ``files_per_batch``, a micro-batch takes all files that have arrived.
    """
    reader = spark.readStream.schema(TABLES[table]).option("recursiveFileLookup", "true")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def tick_bars(ticks: DataFrame, requests: DataFrame, lateness: str = "1 day", window: str = "60 seconds") -> DataFrame:
    """Streaming one-minute trade bars per request, with the request's symbol."""
    trades = B.trade_ticks(ticks).withWatermark("event_time", lateness)
    bars = B.ohlc_bars(trades, ["req_id"], "event_time", "price", "seq", window)
    symbols = BK.request_param(requests, "symbol")
    return bars.join(symbols, "req_id", "left").select(
        "req_id", "symbol", "window_start", "window_end", "open", "high", "low", "close", "date_time"
    )


def start_tick_bars(
    spark: SparkSession,
    ticks_path: str,
    requests: DataFrame,
    sink: str,
    checkpoint: str,
    lateness: str = "1 day",
    available_now: bool = True,
    files_per_batch: int | None = 1,
) -> StreamingQuery:
    """Run ``tick_bars`` into an append-only Parquet sink."""
    bars = tick_bars(read_stream(spark, "ticks", ticks_path, files_per_batch), requests, lateness)
    w = bars.writeStream.outputMode("append").format("parquet").option("path", sink)
    return _start(w, checkpoint, available_now)


def bar_message_ohlc(messages: DataFrame, lateness: str = "3 hours", window: str = "10 seconds") -> DataFrame:
    """Streaming 10-second OHLC of bar closes per ticker on payload time.

    Redelivered copies of a message (same id) are dropped with state bounded
    by the payload-time watermark.  Open and close are the
    closes of the first and last message in (payload time, numeric id) order.
    """
    rows, _ = decode_bar_messages(messages)
    unique = rows.withWatermark("date_time", lateness).dropDuplicatesWithinWatermark(["message_id"])
    keyed = unique.withColumn("_id", F.col("message_id").try_cast("decimal(38,0)"))
    order = F.struct(F.col("date_time"), F.col("_id"))
    return (
        keyed.groupBy("ticker", F.window("date_time", window).alias("w"))
        .agg(
            F.min_by("close", order).alias("open"),
            F.max("close").alias("high"),
            F.min("close").alias("low"),
            F.max_by("close", order).alias("close"),
            F.max("date_time").alias("date_time"),
        )
        .select(
            "ticker",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "open", "high", "low", "close", "date_time",
        )
    )


def bar_message_quarantine(messages: DataFrame, lateness: str = "3 hours") -> DataFrame:
    """The rejected messages of a bar-message stream, with reasons, each id once."""
    _, bad = decode_bar_messages(messages)
    return bad.withWatermark("publish_time", lateness).dropDuplicatesWithinWatermark(["message_id"])


def start_bar_message_ohlc(
    spark: SparkSession, messages_path: str, sink: str, checkpoint: str, lateness: str = "3 hours",
    available_now: bool = True,
    files_per_batch: int | None = 1,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Run ``bar_message_ohlc`` to JSON lines (one per closed window) and the
    quarantine of malformed messages to a second sink."""
    messages = read_stream(spark, "bar_messages", messages_path, files_per_batch)
    w = bar_message_ohlc(messages, lateness).writeStream.outputMode("append").format("json").option("path", sink)
    bars = _start(w, checkpoint, available_now)
    qw = bar_message_quarantine(messages, lateness).writeStream.outputMode("append").format("parquet").option(
        "path", sink + "_quarantine"
    )
    bad = _start(qw, checkpoint + "_quarantine", available_now)
    return bars, bad


def last_prices(ticks: DataFrame, requests: DataFrame) -> DataFrame:
    """Every level-1 LAST price tick as a message naming its instrument."""
    picked = ticks.filter((F.col("kind") == "price") & (F.col("tick_type") == 4))
    symbols = BK.request_param(requests, "symbol", "ticker")
    out = picked.join(symbols, "req_id", "left").select(
        "seq", "ticker", F.lit("LAST").alias("tick_type"), B.finite("price").alias("value")
    )
    body = F.struct("ticker", "tick_type", "value")
    return out.withColumn("message", F.to_json(body, {"ignoreNullFields": "false"}))


def start_last_prices(
    spark: SparkSession, ticks_path: str, requests: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
    files_per_batch: int | None = 1,
) -> StreamingQuery:
    w = last_prices(read_stream(spark, "ticks", ticks_path, files_per_batch), requests).writeStream.outputMode("append")
    return _start(w.format("parquet").option("path", sink), checkpoint, available_now)


def order_state_batch_writer(table_root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps the order table current.

    Each micro-batch (callbacks in ``seq`` order, after all earlier batches)
    is segmented by refreshes, continuing the refresh count kept in
    ``<table_root>/meta``, and folded into partial states per
    ``(segment, perm_id)``.  A refresh closes a segment for good, so only the
    segments a batch touches are merged with their stored partials; they are
    written in one job as a new version ``<table_root>/parts/v=<batch>-<unique>``
    partitioned by segment.  A segment's current state is its newest version.
    Closed segments are never rewritten, a stored version is never
    overwritten, and a replayed batch id reads the versions of earlier
    batches only, so it recomputes the same result.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        meta = _latest_version(spark, f"{table_root}/meta", batch_id)
        refreshes_before = spark.read.parquet(meta).first()["refreshes"] if meta else 0
        seg = BK.order_segments(batch).withColumn("segment", F.col("segment") + F.lit(refreshes_before))
        n_refresh = batch.filter(F.col("kind") == "refresh").count()
        new = BK.order_partials(seg)
        touched = {r["segment"] for r in new.select("segment").distinct().collect()}
        current = {k: v for k, v in _segment_versions(spark, table_root, batch_id).items() if k in touched}
        merged = new
        if current:
            stored = spark.read.option("basePath", f"{table_root}/parts").parquet(
                *[f"{table_root}/parts/{v}/segment={k}" for k, v in current.items()]
            ).drop("v").withColumn("segment", F.col("segment").cast("long"))
            merged = BK.merge_order_partials(stored, new)
        merged.write.mode("errorifexists").partitionBy("segment").parquet(
            _version_path(f"{table_root}/parts", batch_id)
        )
        spark.createDataFrame([(refreshes_before + n_refresh,)], "refreshes long").write.mode("errorifexists").parquet(
            _version_path(f"{table_root}/meta", batch_id)
        )

    return write


def _segment_versions(spark: SparkSession, table_root: str, before: int) -> dict[int, str]:
    """Per segment, the newest complete version folder (of batches before ``before``) holding it."""
    root = f"{table_root}/parts"
    latest: dict[int, str] = {}
    for v in _children(spark, root, "v="):
        if int(v[2:14]) >= before or not _exists(spark, f"{root}/{v}/_SUCCESS"):
            continue
        for d in _children(spark, f"{root}/{v}", "segment="):
            latest[int(d.split("=", 1)[1])] = v
    return latest


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _version_path(root: str, batch_id: int) -> str:
    """A new version folder for a batch; a replayed batch gets another folder."""
    return f"{root}/v={batch_id:012d}-{uuid.uuid4().hex}"


def _latest_version(spark: SparkSession, root: str, before: int) -> str | None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return None
    names = sorted(
        s.getPath().getName() for s in fs.listStatus(path) if s.getPath().getName().startswith("v=")
    )
    names = [
        n for n in names if int(n[2:14]) < before and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root}/{n}/_SUCCESS"))
    ]
    return f"{root}/{names[-1]}" if names else None


def _children(spark: SparkSession, root: str, prefix: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(path) if s.getPath().getName().startswith(prefix))


def read_order_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The current order table kept by ``start_order_state``: the newest
    version of every segment, read in one scan."""
    current = _segment_versions(spark, table_root, 1 << 62)
    if not current:
        raise FileNotFoundError(table_root)
    paths = [f"{table_root}/parts/{v}/segment={k}" for k, v in sorted(current.items())]
    stored = spark.read.option("basePath", f"{table_root}/parts").parquet(*paths).drop("v")
    stored = stored.withColumn("segment", F.col("segment").cast("long"))
    return BK.finish_order_partials(stored).select(*BK.ORDER_STATE_COLUMNS)


def start_order_state(
    spark: SparkSession, events_path: str, table_root: str, checkpoint: str, available_now: bool = True,
    files_per_batch: int | None = 1,
) -> StreamingQuery:
    events = read_stream(spark, "order_events", events_path, files_per_batch)
    w = events.writeStream.foreachBatch(order_state_batch_writer(table_root))
    return _start(w, checkpoint, available_now)


BREAKOUT_OUT = "req_id long, second timestamp, price double, trail_max double, trail_min double, signal string"
BREAKOUT_STATE = (
    "first_s long, pending_s array<long>, pending_seq array<long>, pending_p array<double>, "
    "done_s array<long>, done_p array<double>"
)


def _breakout_fn(lookback: int, drop: float, rise: float):
    """State per request: the first finalized second, the per-second last
    trades not yet below the watermark (second, seq, price), and the
    finalized seconds of the last ``lookback`` seconds (second, price)."""

    def fn(key, batches, state: GroupState):
        req_id = int(key[0])
        pending: dict[int, tuple[int, float | None]] = {}
        done: list[tuple[int, float]] = []
        first_s = None
        if state.exists:
            first_s, ps, pq, pp, ds, dp = state.get
            pending = {int(a): (int(b), None if c is None else float(c)) for a, b, c in zip(ps, pq, pp)}
            done = [(int(a), float(b)) for a, b in zip(ds, dp)]
        for pdf in batches:
            for s, seq, price in zip(pdf["_s"], pdf["seq"], pdf["price"]):
                s, seq = int(s), int(seq)
                p = None if price is None or pd.isna(price) else float(price)
                cur = pending.get(s)
                if cur is None or seq > cur[0]:
                    pending[s] = (seq, p)
        if state.hasTimedOut:
            wm = max(pending) + 1 if pending else None
        else:
            wm = state.getCurrentWatermarkMs() // 1000
        out = []
        if wm is not None:
            for s in sorted(x for x in pending if x < wm):
                _, p = pending.pop(s)
                if p is None:
                    continue
                if first_s is None:
                    first_s = s
                done = [(t, q) for t, q in done if t >= s - lookback]
                done.append((s, p))
                hi = max(q for _, q in done)
                lo = min(q for _, q in done)
                if s >= first_s + lookback:
                    sig = "SELL" if p < drop * hi else ("BUY" if p > rise * lo else None)
                    if sig:
                        out.append((req_id, pd.Timestamp(s, unit="s"), p, hi, lo, sig))
        # A request's first second stays for good: the warm-up doesn't start again after a quiet spell.
        keys = sorted(pending)
        state.update(
            (
                first_s,
                keys,
                [pending[k][0] for k in keys],
                [pending[k][1] for k in keys],
                [t for t, _ in done],
                [q for _, q in done],
            )
        )
        if pending:
            state.setTimeoutTimestamp((max(pending) + 1) * 1000 + 1)
        yield pd.DataFrame(out, columns=["req_id", "second", "price", "trail_max", "trail_min", "signal"])

    return fn


def breakouts(ticks: DataFrame, lateness: str = "1 day", lookback: int = 300, drop: float = 0.95, rise: float = 1.05) -> DataFrame:
    """Streaming breakout signals per request on per-second last trades.

    Ticks wait in state until the watermark passes their second (a later
    arrival in the same second may still overwrite), then each finalized
    second is judged against the trailing ``lookback`` seconds of finalized
    prices, exactly as the batch job does.
    """
    trades = ticks.filter(
        (F.col("kind") == "last") & (F.col("tick_type") == 1) & F.col("in_time").isNotNull()
    ).select("req_id", "seq", F.col("in_time").alias("_s"), "price", F.timestamp_seconds("in_time").alias("event_time"))
    return (
        trades.withWatermark("event_time", lateness)
        .groupBy("req_id")
        .applyInPandasWithState(
            _breakout_fn(lookback, drop, rise), BREAKOUT_OUT, BREAKOUT_STATE, "append", GroupStateTimeout.EventTimeTimeout
        )
    )


def start_breakouts(
    spark: SparkSession, ticks_path: str, sink: str, checkpoint: str, lateness: str = "1 day", available_now: bool = True,
    files_per_batch: int | None = 1,
) -> StreamingQuery:
    w = breakouts(read_stream(spark, "ticks", ticks_path, files_per_batch), lateness).writeStream.outputMode("append")
    return _start(w.format("parquet").option("path", sink), checkpoint, available_now)


def pair_spread_batch_writer(table_root: str, every: int = 1, seconds: int = 3) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that maintains 3-second midpoint buckets
    (sum and count per request and bucket) and recomputes the pair spread
    from them every ``every`` batches into ``<table_root>/spread``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        mids = S.midpoint_ticks(batch)
        start = F.floor(F.col("in_time") / F.lit(seconds)) * F.lit(seconds)
        part = mids.groupBy("req_id", start.cast("long").alias("_bucket_s")).agg(
            F.sum("mid_point").alias("s"), F.count(F.lit(1)).alias("n")
        )
        prev = _latest_version(spark, f"{table_root}/buckets", batch_id)
        if prev is not None:
            part = part.unionByName(spark.read.parquet(prev)).groupBy("req_id", "_bucket_s").agg(
                F.sum("s").alias("s"), F.sum("n").alias("n")
            )
        part.write.mode("errorifexists").parquet(_version_path(f"{table_root}/buckets", batch_id))
        if batch_id % every == 0:
            recompute_pair_spread(spark, table_root, seconds)

    return write


def spread_from_buckets(buckets: DataFrame, seconds: int = 3) -> DataFrame:
    """The pair spread from a bucket table of midpoint sums and counts."""
    means = buckets.select("req_id", "_bucket_s", (F.col("s") / F.col("n")).alias("mid"))
    grid = B.fill_bucket_grid(means, ["req_id"], seconds)
    counts = buckets.groupBy(F.to_date(F.timestamp_seconds("_bucket_s")).alias("day"), "req_id").agg(
        F.sum("n").alias("n")
    )
    return S.pair_spread(grid, S.pairs_from_counts(counts))


def recompute_pair_spread(spark: SparkSession, table_root: str, seconds: int = 3) -> None:
    """Recompute the spread over all buckets so far into a new spread version.

    It has the number of the bucket version that it was computed from, so it
    gives way to the spread of any later batch.
    """
    latest = _latest_version(spark, f"{table_root}/buckets", 1 << 62)
    if latest is None:
        return
    version = int(latest.rsplit("/v=", 1)[1][:12])
    out = spread_from_buckets(spark.read.parquet(latest), seconds)
    out.write.mode("errorifexists").parquet(_version_path(f"{table_root}/spread", version))


def read_pair_spread(spark: SparkSession, table_root: str) -> DataFrame:
    """The latest recomputed pair spread."""
    latest = _latest_version(spark, f"{table_root}/spread", 1 << 62)
    if latest is None:
        raise FileNotFoundError(table_root)
    return spark.read.parquet(latest)


def start_pair_spread(
    spark: SparkSession, ticks_path: str, table_root: str, checkpoint: str, every: int = 1, available_now: bool = True,
    files_per_batch: int | None = 1,
) -> StreamingQuery:
    ticks = read_stream(spark, "ticks", ticks_path, files_per_batch)
    w = ticks.writeStream.foreachBatch(pair_spread_batch_writer(table_root, every))
    return _start(w, checkpoint, available_now)


def start_publish_bars(
    spark: SparkSession, bar_table: str, sink: str, checkpoint: str, files_per_batch: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Send stored bars as one JSON message per bar to a message sink.

    The bar table (partitioned by date and ticker) is read as a stream, so
    files are published in arrival order and the checkpoint records which
    ones were sent: a restart resumes without resending or skipping bars.
    """
    bars = (
        spark.readStream.schema(BARS)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("basePath", bar_table)
        .parquet(bar_table)
    )
    w = bar_messages(bars).writeStream.outputMode("append").format("parquet").option("path", sink)
    return _start(w, checkpoint, available_now)
