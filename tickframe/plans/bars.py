"""Bar ingestion jobs: broker files, exchange candles, real-time bars, the bar table.

``normalized_broker_bars`` is the shared first step of every research job: it
reads the downloaded broker bar rows with their declared schema and returns
one typed bar per ticker and time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.identifiers import compact_ticker
from ..functions.time import format_times
from ..operators import bars as B
from ..operators import broker
from ..operators import panel as P
from ..schemas import BAR_COLUMNS, BARS
from ..session import fresh_path, use_utc
from ..sources import bars as src
from ..sources.messages import decode_bar_messages as decode
from ..sources.tables import read_table
from ..streaming.bar_messages import published_counts, start_counted_publishing
from ..streaming.live import start_publish_bars


def normalized_broker_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker bar rows as typed bars, one per ticker and bar time."""
    use_utc(spark)
    bars, _ = src.normalize_broker_bars(read_table(spark, data_dir, "broker_bars"))
    return bars


BROKER_BARS_SQL = """
WITH p AS (
  SELECT *, string_split(regexp_replace(file_name, '\\.parquet$', ''), '_') AS parts,
         try_strptime(date, '%Y%m%d  %H:%M:%S') AS dt
  FROM broker_bars
), ok AS (
  SELECT *, parts[4] AS ticker FROM p
  WHERE len(parts) = 6 AND file_name LIKE '%.parquet' AND dt IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, dt
              ORDER BY file_name DESC, close DESC, open DESC, high DESC, low DESC, volume DESC,
                       barCount DESC, average DESC) AS rn
  FROM ok
)
SELECT CAST(dt AS TIMESTAMP) AT TIME ZONE 'UTC' AS date_time, open, high, low, close,
       CAST(volume AS DOUBLE) AS volume, barCount AS bar_count, average, ticker, CAST(dt AS DATE) AS date
FROM r WHERE rn = 1
"""


def backfill_broker_bars(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Load downloaded broker bar files into the bar table and return the table.

    Rows whose time or file name does not parse are written to a quarantine
    location.  The table is partitioned by date and ticker; loading the same
    files again replaces the same partitions and leaves the table unchanged.
    """
    use_utc(spark)
    bars, bad = src.normalize_broker_bars(read_table(spark, data_dir, "broker_bars"))
    path = table_path or fresh_path(spark, "bar_table")
    src.write_quarantine(bad, "broker_bars")
    src.write_bars(bars, path)
    return src.read_bar_table(spark, path)


def candle_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    bars, _ = src.normalize_candles(read_table(spark, data_dir, "candle_pages"))
    return bars


def backfill_candles(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Load exchange candle pages into the bar table and return the table.

    Boundary candles shared by adjacent pages and pages fetched twice are
    reduced to one candle per ticker and time; malformed candles are
    quarantined.
    """
    use_utc(spark)
    bars, bad = src.normalize_candles(read_table(spark, data_dir, "candle_pages"))
    path = table_path or fresh_path(spark, "bar_table")
    src.write_quarantine(bad, "candle_pages")
    src.write_bars(bars, path)
    return src.read_bar_table(spark, path)


BACKFILL_CANDLES_SQL = """
WITH e AS (
  SELECT page_id, product, fetched_at, unnest(candles) AS c FROM candle_pages
), ok AS (
  SELECT *, lower(replace(product, '-', '')) AS ticker, CAST(c[1] AS BIGINT) AS s FROM e
  WHERE len(c) >= 6 AND c[1] IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, s ORDER BY fetched_at DESC, page_id DESC) AS rn FROM ok
)
SELECT to_timestamp(s) AS date_time, c[4] AS open, c[3] AS high, c[2] AS low, c[5] AS close,
       c[6] AS volume, CAST(NULL AS BIGINT) AS bar_count, CAST(NULL AS DOUBLE) AS average, ticker,
       CAST(to_timestamp(s) AS DATE) AS date
FROM r WHERE rn = 1
"""


def load_bar_table(
    spark: SparkSession, data_dir: str, mode: str = "truncate", table_name: str | None = None
) -> DataFrame:
    """Create the day-partitioned bar table if absent and load normalized broker bars.

    ``mode`` is ``append`` or ``truncate``.  Returns one row: the mode, the
    rows this load wrote and the rows in the table after it.
    """
    if mode not in ("append", "truncate"):
        raise ValueError("mode must be 'append' or 'truncate'")
    bars = normalized_broker_bars(spark, data_dir)
    name = table_name or "bars_" + fresh_path(spark, "x").rsplit("/", 1)[-1]
    location = fresh_path(spark, "tables/" + name)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BARS.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet PARTITIONED BY (date) LOCATION '{location}'"
    )
    staged = bars.select(*BAR_COLUMNS)
    rows_loaded = staged.count()
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "static")  # truncating replaces every day of the table
    try:
        staged.write.insertInto(name, overwrite=(mode == "truncate"))
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)
    table_rows = spark.table(name).count()
    schema = "mode string, rows_loaded bigint, table_rows bigint"
    return spark.createDataFrame([(mode, rows_loaded, table_rows)], schema)


def batch_returns_matrix(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Per-ticker bar returns kept at times where every ticker has one.

    Writes the wide matrix (one column per ticker) as Parquet and returns the
    long form ``date_time, ticker, ret``.
    """
    bars = normalized_broker_bars(spark, data_dir)
    tickers = sorted(t for t, _ in P.ticker_bar_counts(bars))
    rets = B.period_returns(bars.select("ticker", "date_time", "close"), ["ticker"], "date_time", "close")
    long = P.complete_returns(rets, len(tickers)).select("date_time", "ticker", "ret")
    path = out_path or fresh_path(spark, "returns_matrix")
    P.pivot_wide(long, "date_time", "ticker", "ret", tickers).write.mode("errorifexists").parquet(path)
    return long


BATCH_RETURNS_MATRIX_SQL = f"""
WITH b AS ({BROKER_BARS_SQL}),
r AS (
  SELECT date_time, ticker,
         close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY date_time), 0) - 1 AS ret
  FROM b
), k AS (SELECT * FROM r WHERE ret IS NOT NULL),
c AS (SELECT date_time FROM k GROUP BY date_time HAVING count(*) = (SELECT count(DISTINCT ticker) FROM b))
SELECT date_time, ticker, ret FROM k WHERE date_time IN (SELECT date_time FROM c)
"""


def publish_bar_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars sent to a message sink, one JSON message per bar.

    The bars are first written as a bar table, which the stream then reads.
    """
    root = fresh_path(spark, "published_bars")
    src.write_bars(normalized_broker_bars(spark, data_dir), f"{root}/bars")
    start_publish_bars(spark, f"{root}/bars", f"{root}/sink", f"{root}/checkpoint", files_per_batch=1000).awaitTermination()
    return spark.read.schema("ticker string, date_time timestamp, message string").parquet(f"{root}/sink")


def bar_file_catalog(spark: SparkSession, data_dir: str, tickers: list[str] | None = None) -> DataFrame:
    """Bar files by the metadata in their names, with row counts.

    Files whose names don't follow the scheme are written to a quarantine
    table in the shared folder, with their row counts.
    """
    use_utc(spark)
    raw = read_table(spark, data_dir, "broker_bars", ["file_name"])
    counts = raw.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_rows"))
    parsed = counts.withColumn("m", src.parse_bar_file_name("file_name"))
    rejected = parsed.filter(~F.coalesce(F.col("m.valid"), F.lit(False))).select("file_name", "n_rows")
    rejected.write.parquet(fresh_path(spark, "quarantine/bar_files"))
    meta = parsed.filter(F.col("m.valid"))
    if tickers is not None:
        meta = meta.filter(F.col("m.ticker").isin(list(tickers)))
    return meta.select(
        "file_name", "m.source", "m.bar_size", "m.data_type", "m.ticker", "m.start_date", "m.end_date", "n_rows"
    )


BAR_FILE_CATALOG_SQL = """
WITH c AS (SELECT file_name, count(*) AS n_rows FROM broker_bars GROUP BY file_name),
p AS (SELECT *, string_split(regexp_replace(file_name, '\\.parquet$', ''), '_') AS parts FROM c)
SELECT file_name, parts[1] AS source, parts[2] AS bar_size, parts[3] AS data_type, parts[4] AS ticker,
       CAST(try_strptime(parts[5], '%Y%m%d') AS DATE) AS start_date,
       CAST(try_strptime(parts[6], '%Y%m%d') AS DATE) AS end_date, n_rows
FROM p WHERE len(parts) = 6 AND file_name LIKE '%.parquet'
"""


def dedupe_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``(date_time, close, ticker)`` triples of the broker bar rows."""
    use_utc(spark)
    parsed = src.parse_broker_rows(read_table(spark, data_dir, "broker_bars", ["file_name", "date", "close"]))
    return parsed.filter(F.col("_reason").isNull()).select("date_time", "close", "ticker").distinct()


DEDUPE_BARS_SQL = """
WITH p AS (
  SELECT *, string_split(regexp_replace(file_name, '\\.parquet$', ''), '_') AS parts,
         try_strptime(date, '%Y%m%d  %H:%M:%S') AS dt FROM broker_bars
)
SELECT DISTINCT CAST(dt AS TIMESTAMP) AT TIME ZONE 'UTC' AS date_time, close, parts[4] AS ticker
FROM p WHERE len(parts) = 6 AND file_name LIKE '%.parquet' AND dt IS NOT NULL
"""


def backfill_plan(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = dt.date(2030, 1, 7),
    end: dt.date = dt.date(2030, 1, 10),
    interval_s: int = 60,
    bars_per_request: int = 300,
) -> DataFrame:
    """Candle requests for every crypto instrument: days cut into chunks of
    ``bars_per_request`` intervals from midnight UTC, the last one clipped."""
    use_utc(spark)
    inst = read_table(spark, data_dir, "instruments", ["con_id", "contract"])
    products = (
        inst.filter(F.col("contract.secType") == "CRYPTO")
        .select(F.col("contract.symbol").alias("product"))
        .distinct()
    )
    chunk = interval_s * bars_per_request
    start_s = int(dt.datetime(start.year, start.month, start.day, tzinfo=dt.UTC).timestamp())
    end_s = int(dt.datetime(end.year, end.month, end.day, tzinfo=dt.UTC).timestamp())
    days = products.select("product", F.explode(F.sequence(F.lit(start_s), F.lit(end_s - 1), F.lit(86400))).alias("_d"))
    chunks = days.select(
        "product", "_d", F.explode(F.sequence(F.col("_d"), F.col("_d") + 86399, F.lit(chunk))).alias("_c")
    )
    name = F.concat(
        F.lit(f"cb_{interval_s}secs_trades_"),
        compact_ticker("product"),
        F.lit(f"_{start.strftime('%Y%m%d')}_{end.strftime('%Y%m%d')}.parquet"),
    )
    return chunks.select(
        "product",
        F.timestamp_seconds("_c").alias("chunk_start"),
        F.timestamp_seconds(F.least(F.col("_c") + chunk, F.col("_d") + 86400)).alias("chunk_end"),
        F.timestamp_seconds("_d").cast("date").alias("day"),
        F.lit("1 D").alias("duration"),
        name.alias("file_name"),
    )


BACKFILL_PLAN_SQL = """
WITH p AS (SELECT DISTINCT contract.symbol AS product FROM instruments WHERE contract.secType = 'CRYPTO'),
d AS (SELECT product, unnest(range(epoch(TIMESTAMP '2030-01-07')::BIGINT, epoch(TIMESTAMP '2030-01-10')::BIGINT, 86400)) AS d FROM p),
c AS (SELECT product, d, unnest(range(d, d + 86400, 18000)) AS c FROM d)
SELECT product, to_timestamp(c) AS chunk_start, to_timestamp(least(c + 18000, d + 86400)) AS chunk_end,
       CAST(to_timestamp(d) AS DATE) AS day, '1 D' AS duration,
       'cb_60secs_trades_' || lower(replace(product, '-', '')) || '_20300107_20300110.parquet' AS file_name
FROM c
"""


def backfill_gaps(spark: SparkSession, data_dir: str, seconds: int = 5) -> DataFrame:
    """Ranges of missing bars per ticker and day, to fetch again.

    A day is expected from the first to the last bar that any ticker has on it.
    """
    bars = normalized_broker_bars(spark, data_dir)
    return B.missing_ranges(bars, [t for t, _ in P.ticker_bar_counts(bars)], seconds)


BACKFILL_GAPS_SQL = f"""
WITH b AS (SELECT DISTINCT ticker, date, CAST(epoch(date_time) AS BIGINT) // 5 * 5 AS s FROM ({BROKER_BARS_SQL})),
d AS (SELECT date, unnest(range(min(s), max(s) + 5, 5)) AS s FROM b GROUP BY date),
e AS (SELECT t.ticker, d.date, d.s FROM d CROSS JOIN (SELECT DISTINCT ticker FROM b) t),
m AS (SELECT ticker, date, s FROM e ANTI JOIN b USING (ticker, date, s)),
g AS (SELECT *, s - 5 * row_number() OVER (PARTITION BY ticker, date ORDER BY s) AS run FROM m)
SELECT ticker, date, to_timestamp(min(s)) AS gap_start, to_timestamp(max(s) + 5) AS gap_end, count(*) AS missing_bars
FROM g GROUP BY ticker, date, run
"""


def candle_pages_source(pages: DataFrame, interval_s: int = 60) -> Callable[[DataFrame], DataFrame]:
    """A fetch function that answers planned chunks from recorded candle pages."""
    candles = pages.filter(F.col("granularity") == interval_s).select(
        "page_id", "product", "granularity", "fetched_at", F.explode("candles").alias("_c")
    )

    def fetch(plan: DataFrame) -> DataFrame:
        chunks = plan.select("product", "day", F.unix_seconds("chunk_start").alias("start_s"), F.unix_seconds("chunk_end").alias("end_s"))
        at = F.get("_c", F.lit(0))
        found = candles.withColumn("day", F.timestamp_seconds(at.cast("long")).cast("date")).join(chunks, ["product", "day"])
        return found.filter((at >= F.col("start_s")) & (at < F.col("end_s"))).select(
            "page_id", "product", "granularity", "start_s", "end_s", "fetched_at", F.array("_c").alias("candles")
        )

    return fetch


def load_fetched_candles(plan: DataFrame, fetch: Callable[[DataFrame], DataFrame], table_path: str) -> DataFrame:
    """Fetch the planned chunks, load their bars and return the bar table.

    ``fetch`` turns the plan into candle pages.  For a remote service,
    ``lambda plan: sources.bars.fetch_chunks(plan, request, schema, n_tasks, pause_s)`` calls
    ``request`` for every chunk on the executors.  Candles without six numbers
    are quarantined.  Loading the same chunks again leaves the table unchanged.
    """
    spark = plan.sparkSession
    fetched = fresh_path(spark, "fetched_candles")
    fetch(plan).write.parquet(fetched)  # a chunk is fetched once, however often its candles are read
    pages = spark.read.parquet(fetched)

    def whole(candle: Column) -> Column:
        return (F.size(candle) >= 6) & F.forall(F.slice(candle, 1, 6), lambda v: v.isNotNull() & ~F.isnan(v))

    usable = pages.withColumn("candles", F.filter("candles", whole))
    rest = pages.withColumn("candles", F.filter("candles", lambda c: ~F.coalesce(whole(c), F.lit(False))))
    src.write_quarantine(rest.filter(F.size("candles") > 0), "fetched_candles")
    bars, _ = src.normalize_candles(usable)
    src.write_bars(bars, table_path)
    return src.read_bar_table(spark, table_path)


def backfill_fetch(
    spark: SparkSession, data_dir: str, fetch: Callable[[DataFrame], DataFrame] | None = None, table_path: str | None = None
) -> DataFrame:
    """Bars of all crypto products on all days that candle pages start on, fetched chunk by chunk.

    Without a ``fetch`` function of the caller, the recorded pages answer.
    """
    use_utc(spark)
    pages = read_table(spark, data_dir, "candle_pages")
    path = table_path or fresh_path(spark, "bar_table")
    first, last = pages.select(F.timestamp_seconds("start_s").cast("date").alias("d")).agg(F.min("d"), F.max("d")).first()
    if first is None:
        return spark.createDataFrame([], BARS).select(*BAR_COLUMNS)
    plan = backfill_plan(spark, data_dir, first, last + dt.timedelta(days=1))
    return load_fetched_candles(plan, fetch or candle_pages_source(pages), path)


BACKFILL_FETCH_SQL = """
WITH e AS (
  SELECT page_id, product, fetched_at, unnest(candles) AS c FROM candle_pages
  WHERE granularity = 60 AND product IN (SELECT contract.symbol FROM instruments WHERE contract.secType = 'CRYPTO')
), ok AS (
  SELECT *, lower(replace(product, '-', '')) AS ticker, CAST(c[1] AS BIGINT) AS s FROM e
  WHERE len(c) >= 6 AND len(list_filter(c[1:6], lambda v: v IS NOT NULL)) = 6
    AND CAST(to_timestamp(c[1]) AS DATE) BETWEEN (SELECT CAST(to_timestamp(min(start_s)) AS DATE) FROM candle_pages)
                                             AND (SELECT CAST(to_timestamp(max(start_s)) AS DATE) FROM candle_pages)
), r AS (SELECT *, row_number() OVER (PARTITION BY ticker, s ORDER BY fetched_at DESC, page_id DESC, c[5] DESC) AS rn FROM ok)
SELECT to_timestamp(s) AS date_time, c[4] AS open, c[3] AS high, c[2] AS low, c[5] AS close, c[6] AS volume,
       CAST(NULL AS BIGINT) AS bar_count, CAST(NULL AS DOUBLE) AS average, ticker, CAST(to_timestamp(s) AS DATE) AS date
FROM r WHERE rn = 1
"""


def publish_bar_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored bar table replayed as a stream of messages, counted per ticker, day and micro-batch."""
    root = fresh_path(spark, "bar_stream")
    src.write_bars(normalized_broker_bars(spark, data_dir), f"{root}/bars")
    start_counted_publishing(spark, f"{root}/bars", f"{root}/sink", f"{root}/checkpoint").awaitTermination()
    return published_counts(spark, f"{root}/sink")


def realtime_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real-time 5-second bars in the bar schema with ticker and bar kind."""
    use_utc(spark)
    rt = read_table(spark, data_dir, "realtime_bars")
    info = broker.request_info(read_table(spark, data_dir, "requests", ["seq", "req_id", "func_name", "func_param"]))
    return src.normalize_realtime_bars(rt, info)


NORMALIZE_REALTIME_BARS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY req_id, in_time
              ORDER BY count DESC, close_px DESC, open_px DESC, high_px DESC, low_px DESC, volume DESC, wap DESC) AS rn
  FROM realtime_bars
), q AS (SELECT req_id, arg_min_null(func_param, seq) AS fp FROM requests GROUP BY req_id)
SELECT r.req_id, to_timestamp(in_time) AS date_time, open_px AS open, high_px AS high, low_px AS low,
       close_px AS close, CAST(volume AS DOUBLE) AS volume, count AS bar_count, wap AS average,
       lower(replace(q.fp['symbol'], '-', '')) AS ticker, q.fp['what_to_show'] AS what_to_show,
       CAST(to_timestamp(in_time) AS DATE) AS date
FROM r LEFT JOIN q USING (req_id) WHERE rn = 1
"""


def union_bar_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker, candle and real-time bars in one set, matched by column name."""
    broker_bars = normalized_broker_bars(spark, data_dir).withColumn("source", F.lit("broker"))
    candles = candle_bars(spark, data_dir).withColumn("source", F.lit("candles"))
    rt = realtime_bars(spark, data_dir).withColumn("source", F.lit("realtime"))
    cols = ["source", "req_id", "what_to_show", *BAR_COLUMNS]
    out = broker_bars.unionByName(candles, allowMissingColumns=True).unionByName(rt, allowMissingColumns=True)
    return out.select(*cols)


def period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close-to-close returns per ticker, continuous across days and gaps."""
    bars = normalized_broker_bars(spark, data_dir).select("ticker", "date_time", "close")
    return B.period_returns(bars, ["ticker"], "date_time", "close").select("ticker", "date_time", "ret")


PERIOD_RETURNS_SQL = f"""
WITH b AS ({BROKER_BARS_SQL}),
r AS (SELECT ticker, date_time, close, lag(close) OVER (PARTITION BY ticker ORDER BY date_time) AS prev FROM b)
SELECT ticker, date_time, close / nullif(prev, 0) - 1 AS ret FROM r WHERE prev IS NOT NULL
"""


def format_price_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price loads with dates and timestamps rendered as text."""
    use_utc(spark)
    return format_times(read_table(spark, data_dir, "price_loads"))


FORMAT_TIMES_SQL = """
SELECT load_id, strftime(date, '%Y-%m-%d') AS date, asset_id, mid, nav FROM price_loads
"""

BACKFILL_BROKER_BARS_SQL = BROKER_BARS_SQL

UNION_BAR_SOURCES_SQL = f"""
SELECT 'broker' AS source, NULL::BIGINT AS req_id, NULL::VARCHAR AS what_to_show, date_time, open, high, low, close,
       volume, bar_count, average, ticker, date FROM ({BROKER_BARS_SQL})
UNION ALL
SELECT 'candles', NULL, NULL, date_time, open, high, low, close, volume, bar_count, average, ticker, date
FROM ({BACKFILL_CANDLES_SQL})
UNION ALL
SELECT 'realtime', req_id, what_to_show, date_time, open, high, low, close, volume, bar_count, average, ticker, date
FROM ({NORMALIZE_REALTIME_BARS_SQL})
"""


def decode_bar_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar messages decoded into typed bars; malformed or incomplete ones quarantined.

    Redelivered messages (same id) count once.
    """
    use_utc(spark)
    messages = read_table(spark, data_dir, "bar_messages").dropDuplicates(["message_id"])
    rows, bad = decode(messages)
    src.write_quarantine(bad, "bar_messages")
    return rows.select(
        "message_id", "publish_time", "date_time", "ticker", "open", "high", "low", "close", "volume",
        "bar_count", "average",
    )


def bar_message_windows(spark: SparkSession, data_dir: str, window: str = "10 seconds") -> DataFrame:
    """Batch form of the streamed message OHLC: decoded bar messages (each id
    once), closes aggregated into 10-second windows per ticker on payload time."""
    rows = decode_bar_messages(spark, data_dir).withColumn(
        "_id", F.col("message_id").try_cast("decimal(38,0)")
    )
    out = B.ohlc_bars(rows, ["ticker"], "date_time", "close", "_id", window)
    return out
