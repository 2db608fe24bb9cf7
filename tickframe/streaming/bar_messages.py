"""Bars as streams of messages: loading published ones into a table, and publishing a stored table.

Both jobs write one folder for every micro-batch and never change an earlier one, so a
micro-batch that is repeated after a failure leaves nothing half done and counts once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..schemas import BAR_COLUMNS, BARS
from ..sources.messages import bar_messages, decode_bar_messages
from .live import _children, _exists, _latest_version, _start, _version_path, read_stream

RANK = ["publish_time", "message_id"]
NEVER = 1 << 40


def _current_days(spark: SparkSession, table: str, before: int = NEVER) -> dict:
    """The folder that holds each day of the table, after all micro-batches before the given one."""
    latest = _latest_version(spark, f"{table}/current", before)
    return {r["date"]: r["path"] for r in spark.read.parquet(latest).collect()} if latest else {}


def bar_loader(table: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that merges published bars into a bar table.

    For each ticker and time the latest publication wins, then the greatest message id.  These are
    stored with the bars, so messages may arrive in any order.  Only the days that a
    micro-batch touches are written again; a small table, written last, names the folder of
    each day.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows, bad = decode_bar_messages(batch)
        bad.write.mode("append").parquet(f"{table}/rejected")
        columns = [c for c in BAR_COLUMNS if c != "date"] + RANK
        staged = _version_path(f"{table}/staged", batch_id)
        rows.select(*columns, F.to_date("date_time").alias("date")).write.parquet(staged)
        new = spark.read.parquet(staged)
        days = [r["date"] for r in new.select("date").distinct().collect()]  # calendar days of one micro-batch
        if not days:
            return
        current = _current_days(spark, table, batch_id)
        old = [current[d] for d in days if d in current]
        if old:
            schema = new.drop("date").schema
            new = new.unionByName(spark.read.schema(schema).parquet(*old).withColumn("date", F.to_date("date_time")))
        rest = [c for c in columns if c not in ("ticker", "date_time")]
        merged = new.groupBy("date", "ticker", "date_time").agg(F.max_by(F.struct(*rest), F.struct(*RANK)).alias("r"))
        path = _version_path(f"{table}/days", batch_id)
        merged.select("date", "ticker", "date_time", "r.*").repartition("date").write.partitionBy("date").parquet(path)
        current |= {d: f"{path}/date={d.isoformat()}" for d in days}
        spark.createDataFrame(sorted(current.items()), "date date, path string").coalesce(1).write.parquet(
            _version_path(f"{table}/current", batch_id)
        )

    return load


def start_bar_loader(
    spark: SparkSession, messages: str, table: str, checkpoint: str, files_per_batch: int | None = 1, available_now: bool = True
) -> StreamingQuery:
    """Keep the bar table ``table`` current with the bar messages that arrive in the folder ``messages``."""
    stream = read_stream(spark, "bar_messages", messages, files_per_batch)
    return _start(stream.writeStream.foreachBatch(bar_loader(table)), checkpoint, available_now)


def read_loaded_bars(spark: SparkSession, table: str) -> DataFrame:
    """The bars that ``start_bar_loader`` has loaded so far, one for each ticker and time."""
    days = _current_days(spark, table)
    if not days:
        return spark.createDataFrame([], BARS).select(*BAR_COLUMNS)
    stored = spark.read.schema(BARS).parquet(*days.values())
    return stored.withColumn("date", F.to_date("date_time")).select(*BAR_COLUMNS)


def read_rejected(spark: SparkSession, table: str) -> DataFrame:
    """Messages that were no usable bars, each once, with the reason."""
    return spark.read.parquet(f"{table}/rejected").dropDuplicates(["message_id"])


def start_counted_publishing(
    spark: SparkSession, bar_table: str, sink: str, checkpoint: str, files_per_batch: int = 100, available_now: bool = True
) -> StreamingQuery:
    """Send each stored bar once, as a JSON message, and keep which micro-batch sent it."""

    def send(batch: DataFrame, batch_id: int) -> None:
        if batch_id not in _sent(batch.sparkSession, sink):
            bar_messages(batch).write.parquet(_version_path(sink, batch_id))

    bars = spark.readStream.schema(BARS).option("maxFilesPerTrigger", files_per_batch).option("basePath", bar_table).parquet(bar_table)
    return _start(bars.writeStream.foreachBatch(send), checkpoint, available_now)


def _sent(spark: SparkSession, sink: str) -> dict[int, str]:
    """The complete folder of every micro-batch."""
    folders = [f"{sink}/{name}" for name in _children(spark, sink, "v=") if _exists(spark, f"{sink}/{name}/_SUCCESS")]
    return {int(f.rsplit("/v=", 1)[1][:12]): f for f in folders}


def published_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Messages in the sink per ticker and day, in all and by micro-batch."""
    sent = list(_sent(spark, sink).values())
    schema = "ticker string, date_time timestamp, message string"
    messages = spark.read.schema(schema).parquet(*sent) if sent else spark.createDataFrame([], schema)
    batch = F.regexp_extract(F.input_file_name(), r"/v=(\d+)-", 1).cast("long")
    by_batch = messages.select("ticker", F.to_date("date_time").alias("date"), batch.alias("batch")).groupBy("ticker", "date", "batch").agg(
        F.count(F.lit(1)).alias("n")
    )
    return by_batch.groupBy("ticker", "date").agg(
        F.sum("n").alias("messages"), F.map_from_entries(F.collect_list(F.struct("batch", "n"))).alias("batches")
    )
