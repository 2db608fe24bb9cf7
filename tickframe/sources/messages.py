"""Bar messages: UTF-8 JSON payloads of one 5-second bar each.

``decode_bar_messages`` is a pure column transformation, so the same code runs
on a batch table and on a stream.  Redelivered copies (same message id) are
collapsed by the caller: ``dropDuplicates`` in batch, a watermarked
de-duplication on a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

MESSAGE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
NUMBER_FIELDS = ["open", "high", "low", "close", "volume", "average"]
PAYLOAD = StructType(
    [StructField("date_time", StringType())]
    + [StructField(n, DoubleType()) for n in ["open", "high", "low", "close", "volume"]]
    + [StructField("bar_count", DoubleType()), StructField("average", DoubleType()), StructField("ticker", StringType())]
)
WRAPPED = StructType([StructField("bar", PAYLOAD)])
STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
BAR_FIELDS = ["open", "high", "low", "close", "volume", "bar_count", "average"]


def decode_bar_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed bars from message payloads, and the rejected messages with a reason.

    A payload is valid when it is a JSON object holding every bar field, with
    numbers where numbers belong and a ``yyyy-MM-dd HH:mm:ss`` time (UTC).
    ``bar_count`` must be whole, but may be written as 12.0.  Extra keys are
    ignored; text after the object is not.
    """
    text = F.col("data").cast("string")
    # Text after the object can close one of these wrappings, but not both.
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(PAYLOAD), STRICT)
    whole = F.from_json(F.concat(F.lit('{"bar":'), text, F.lit("}")), WRAPPED, STRICT)["bar"]
    alone = F.is_valid_utf8(text) & (F.size(items) == 1) & whole["open"].isNotNull()
    # Exploding a single item keeps the parsed message, where a plain column would be parsed again for every field.
    parsed = messages.withColumn("_j", F.explode(F.array(F.when(alone, items[0])))).withColumn(
        "_t", F.try_to_timestamp(F.col("_j.date_time"), F.lit(MESSAGE_TIME_FORMAT))
    )
    present = [F.col(f"_j.{f.name}").isNotNull() for f in PAYLOAD.fields]
    any_present = present[0]
    all_present = present[0]
    for p in present[1:]:
        any_present = any_present | p
        all_present = all_present & p
    reason = (
        F.when(F.col("_j").isNull() | ~any_present, F.lit("not a JSON object with bar fields"))
        .when(~all_present, F.lit("missing or non-numeric field"))
        .when(F.col("_j.bar_count") % 1 != 0, F.lit("bar_count is not whole"))
        .when(F.col("_t").isNull(), F.lit("time does not parse"))
    )
    tagged = parsed.withColumn("_reason", reason)
    rows = tagged.filter(F.col("_reason").isNull()).select(
        "message_id",
        "publish_time",
        F.col("_t").alias("date_time"),
        F.col("_j.ticker").alias("ticker"),
        *[F.col(f"_j.{c}").cast("long" if c == "bar_count" else "double").alias(c) for c in BAR_FIELDS],
    )
    bad = tagged.filter(F.col("_reason").isNotNull()).select(
        "message_id", "publish_time", F.col("_reason").alias("reason")
    )
    return rows, bad


def bar_messages(bars: DataFrame) -> DataFrame:
    """One JSON message per bar, without the calendar date, time as text."""
    body = F.struct(
        F.date_format("date_time", "yyyy-MM-dd HH:mm:ss").alias("date_time"),
        "open", "high", "low", "close", "volume", "bar_count", "average", "ticker",
    )
    return bars.select("ticker", "date_time", F.to_json(body, {"ignoreNullFields": "false"}).alias("message"))
