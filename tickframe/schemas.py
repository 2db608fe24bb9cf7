"""Declared schemas of the recorded tables and of the bar table.

Readers pass these to ``spark.read.schema(...)`` so that no job infers types
from file footers or values, and so that every job sees the same types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, D, T = StringType(), LongType(), DoubleType(), TimestampType()

CONTRACT = _schema(
    ("conId", L), ("symbol", S), ("secType", S), ("lastTradeDateOrContractMonth", S),
    ("multiplier", S), ("exchange", S), ("currency", S), ("localSymbol", S),
)

TABLES: dict[str, StructType] = {
    "instruments": _schema(
        ("con_id", L), ("contract", CONTRACT), ("marketName", S), ("contractMonth", S),
        ("minTick", D), ("priceMagnifier", L), ("underConId", L), ("longName", S),
        ("category", S), ("underSymbol", S), ("underSecType", S), ("realExpirationDate", S),
    ),
    "requests": _schema(
        ("seq", L), ("req_id", L), ("func_name", S), ("func_param", MapType(S, S)),
        ("req_timestamp", T), ("req_status", S),
    ),
    "ticks": _schema(
        ("seq", L), ("req_id", L), ("kind", S), ("tick_type", IntegerType()), ("in_time", L),
        ("recv_time", T), ("price", D), ("size", L), ("value", S), ("exchange", S),
        ("special_conditions", S), ("bid_price", D), ("ask_price", D), ("bid_size", L),
        ("ask_size", L), ("mid_point", D),
    ),
    "realtime_bars": _schema(
        ("req_id", L), ("in_time", L), ("open_px", D), ("high_px", D), ("low_px", D),
        ("close_px", D), ("volume", L), ("wap", D), ("count", L),
    ),
    "broker_bars": _schema(
        ("file_name", S), ("date", S), ("open", D), ("high", D), ("low", D), ("close", D),
        ("volume", L), ("barCount", L), ("average", D),
    ),
    "candle_pages": _schema(
        ("page_id", L), ("product", S), ("granularity", L), ("start_s", L), ("end_s", L),
        ("fetched_at", T), ("candles", ArrayType(ArrayType(D))),
    ),
    "bar_messages": _schema(("message_id", S), ("publish_time", T), ("data", BinaryType())),
    "order_events": _schema(
        ("seq", L), ("kind", S), ("perm_id", L), ("client_id", L), ("order_id", L),
        ("account", S), ("action", S), ("order_type", S), ("total_quantity", D),
        ("cash_qty", D), ("lmt_price", D), ("aux_price", D), ("status", S), ("filled", D),
        ("remaining", D), ("avg_fill_price", D), ("parent_id", L), ("last_fill_price", D),
        ("why_held", S), ("mkt_cap_price", D), ("con_id", L),
    ),
    "account_events": _schema(
        ("seq", L), ("kind", S), ("req_id", L), ("account", S), ("key", S), ("value", S),
        ("currency", S), ("con_id", L), ("position", D), ("market_price", D),
        ("market_value", D), ("average_cost", D), ("unrealized_pnl", D), ("realized_pnl", D),
    ),
    "pnl_updates": _schema(
        ("req_id", L), ("pos", L), ("daily_pnl", D), ("unrealized_pnl", D),
        ("realized_pnl", D), ("value", D), ("pnl_timestamp", T),
    ),
    "price_loads": _schema(
        ("load_id", L), ("date", DateType()), ("asset_id", S), ("mid", D), ("nav", D),
    ),
    "raw_lines": _schema(("file_name", S), ("line_no", L), ("line", S)),
}

# The normalized bar table: one row per ticker and bar start time.
BARS = _schema(
    ("date_time", T), ("open", D), ("high", D), ("low", D), ("close", D), ("volume", D),
    ("bar_count", L), ("average", D), ("ticker", S), ("date", DateType()),
)

BAR_COLUMNS = [f.name for f in BARS.fields]

BOOLEAN = BooleanType()
