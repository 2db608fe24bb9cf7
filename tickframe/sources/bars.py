"""Bar sources: broker bar files, exchange candle pages, real-time bars.

Each normalizer returns ``(bars, quarantine)``: typed rows in the bar schema,
and the rows that did not parse with a ``reason``.  Writers put bars in a
table partitioned by ``date`` and ``ticker`` with dynamic partition
overwrite, so loading the same files again replaces exactly the partitions
they touch and leaves the table unchanged.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.identifiers import compact_ticker
from ..schemas import BAR_COLUMNS, BARS
from ..session import fresh_path

BROKER_TIME_FORMAT = "yyyyMMdd  HH:mm:ss"
NAME_PARTS = ["source", "bar_size", "data_type", "ticker", "start_date", "end_date"]


def parse_bar_file_name(file_name: Column | str) -> Column:
    """Metadata in a bar file name ``source_barsize_type_ticker_start_end.parquet``.

    Returns a struct of the six parts (dates parsed as ``yyyyMMdd``) plus
    ``valid``: the base name ends in ``.parquet`` and has exactly six parts.
    """
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    base = F.regexp_extract(name, r"([^/]*)$", 1)
    stem = F.regexp_replace(base, r"\.parquet$", "")
    parts = F.split(stem, "_")
    ok = base.endswith(F.lit(".parquet")) & (F.size(parts) == 6)
    return F.struct(
        *[F.when(ok, parts[i]).alias(n) for i, n in enumerate(NAME_PARTS[:4])],
        F.when(ok, F.try_to_timestamp(parts[4], F.lit("yyyyMMdd")).cast("date")).alias("start_date"),
        F.when(ok, F.try_to_timestamp(parts[5], F.lit("yyyyMMdd")).cast("date")).alias("end_date"),
        ok.alias("valid"),
    )


def parse_broker_rows(raw: DataFrame) -> DataFrame:
    """Broker bar rows with ``ticker`` and ``date_time`` parsed; nothing dropped.

    ``_reason`` is null for a usable row, otherwise why it cannot be used.
    """
    meta = parse_bar_file_name("file_name")
    t = F.try_to_timestamp(F.col("date"), F.lit(BROKER_TIME_FORMAT))
    return (
        raw.withColumn("_meta", meta)
        .withColumn("ticker", F.col("_meta.ticker"))
        .withColumn("date_time", t)
        .withColumn(
            "_reason",
            F.when(~F.col("_meta.valid"), F.lit("file name does not parse")).when(
                F.col("date_time").isNull(), F.lit("date does not parse")
            ),
        )
        .drop("_meta")
    )


def normalize_broker_bars(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Broker bar file rows to the bar table: one row per ticker and bar time.

    Identical repeated rows collapse.  Rows that still conflict keep the one
    from the file whose name sorts last, then the greatest close.
    """
    parsed = parse_broker_rows(raw)
    good = parsed.filter(F.col("_reason").isNull())
    bad = parsed.filter(F.col("_reason").isNotNull()).select(
        "file_name", "date", F.col("_reason").alias("reason")
    )
    pick = F.max(
        F.struct(
            "file_name", "close", "open", "high", "low", "volume", "barCount", "average"
        )
    ).alias("r")
    bars = good.groupBy("ticker", "date_time").agg(pick).select(
        "date_time",
        F.col("r.open").alias("open"),
        F.col("r.high").alias("high"),
        F.col("r.low").alias("low"),
        F.col("r.close").alias("close"),
        F.col("r.volume").cast("double").alias("volume"),
        F.col("r.barCount").alias("bar_count"),
        F.col("r.average").alias("average"),
        "ticker",
        F.to_date("date_time").alias("date"),
    )
    return bars, bad


def normalize_candles(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Exchange candle pages to the bar table.

    Each candle is ``[epoch_s, low, high, open, close, volume]``.  Adjacent
    pages share a boundary candle and a page may be fetched twice; per ticker
    and time the candle of the latest fetch (then the greatest page id and close) wins.
    Candles with fewer than six numbers go to quarantine.
    """
    exploded = pages.select(
        "page_id", "product", "fetched_at", F.posexplode("candles").alias("i", "c")
    )
    ok = F.col("c").isNotNull() & (F.size("c") >= 6) & F.col("c")[0].isNotNull()
    good = exploded.filter(ok)
    bad = exploded.filter(~ok | F.col("c").isNull()).select(
        "page_id", "product", "i", "c", F.lit("candle has fewer than six numbers").alias("reason")
    )
    c = F.col("c")
    rows = good.select(
        compact_ticker("product").alias("ticker"),
        F.timestamp_seconds(c[0].cast("long")).alias("date_time"),
        F.struct("fetched_at", "page_id", c[4].alias("close")).alias("_rank"),
        F.struct(c[3].alias("open"), c[2].alias("high"), c[1].alias("low"), c[4].alias("close"), c[5].alias("volume")).alias(
            "_v"
        ),
    )
    bars = rows.groupBy("ticker", "date_time").agg(F.max_by("_v", "_rank").alias("v")).select(
        "date_time",
        "v.open",
        "v.high",
        "v.low",
        "v.close",
        "v.volume",
        F.lit(None).cast("long").alias("bar_count"),
        F.lit(None).cast("double").alias("average"),
        "ticker",
        F.to_date("date_time").alias("date"),
    )
    return bars, bad


def normalize_realtime_bars(rt: DataFrame, requests_info: DataFrame) -> DataFrame:
    """Real-time 5-second bars in the bar schema, with ticker and bar kind.

    ``requests_info`` has one row per request (``req_id, func_param``).
    Repeated bars collapse; conflicting ones keep the greatest count, then the
    greatest close.
    """
    pick = F.max(F.struct("count", "close_px", "open_px", "high_px", "low_px", "volume", "wap")).alias("r")
    one = rt.groupBy("req_id", F.timestamp_seconds("in_time").alias("date_time")).agg(pick)
    info = requests_info.select(
        "req_id",
        compact_ticker(F.col("func_param")["symbol"]).alias("ticker"),
        F.col("func_param")["what_to_show"].alias("what_to_show"),
    )
    return one.join(info, "req_id", "left").select(
        "req_id",
        "date_time",
        F.col("r.open_px").alias("open"),
        F.col("r.high_px").alias("high"),
        F.col("r.low_px").alias("low"),
        F.col("r.close_px").alias("close"),
        F.col("r.volume").cast("double").alias("volume"),
        F.col("r.count").alias("bar_count"),
        F.col("r.wap").alias("average"),
        "ticker",
        "what_to_show",
        F.to_date("date_time").alias("date"),
    )


def write_bars(bars: DataFrame, path: str) -> None:
    """Write bars partitioned by date and ticker, replacing only touched partitions."""
    (
        bars.select(*BAR_COLUMNS)
        .repartition("date", "ticker")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date", "ticker")
        .parquet(path)
    )


def read_bar_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a bar table written by ``write_bars`` with the bar schema."""
    return spark.read.schema(BARS).parquet(path).select(*BAR_COLUMNS)


def write_quarantine(rows: DataFrame, name: str) -> str:
    """Append rejected rows to a fresh quarantine location and return it."""
    path = fresh_path(rows.sparkSession, f"quarantine/{name}")
    rows.write.mode("append").parquet(path)
    return path


def fetch_chunks(plan: DataFrame, fetch, schema: str, n_tasks: int | None = None, pause_s: float = 0) -> DataFrame:
    """Run ``fetch`` for every planned request on the executors.

    ``fetch(row: dict) -> pandas.DataFrame`` returns the rows of one request
    (for candles: ``page_id, product, granularity, start_s, end_s,
    fetched_at, candles``), matching ``schema``.  The plan is spread over
    ``n_tasks`` tasks, which caps how many requests run at once against the
    remote service, and a task waits ``pause_s`` seconds between two of them; the rows then go through the same normalizer as stored
    pages, so a repeated backfill of the same chunks gives the same bars.
    """


    def run(batches):
        first = True
        for pdf in batches:
            for request in pdf.to_dict("records"):
                if not first:
                    time.sleep(pause_s)
                first = False
                rows = fetch(request)
                if rows is not None and len(rows):
                    yield rows

    spread = plan.repartition(n_tasks) if n_tasks else plan
    return spread.mapInPandas(run, schema)
