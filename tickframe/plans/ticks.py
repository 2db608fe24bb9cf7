"""Jobs over recorded tick callbacks: bars, returns, positions, signals, spreads.

Every job reads the ``ticks`` table (and the ``requests`` log where it needs
a symbol) from a data folder and returns a DataFrame.  The ``*_SQL``
constants state the same results in plain SQL over tables registered under
their own names; the tests compare each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import bars as B
from ..operators import broker
from ..operators import signals as S
from ..operators.ordering import BLOCK, block_offsets, with_block, with_position
from ..session import use_utc
from ..sources.tables import read_table

TICK_COLUMNS_FOR_TRADES = ["seq", "req_id", "kind", "in_time", "price"]


def _ticks(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "ticks", columns)


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "requests", ["seq", "req_id", "func_name", "func_param"])


def trade_bars(ticks: DataFrame, requests: DataFrame, window: str = "60 seconds") -> DataFrame:
    """One-minute OHLC trade bars per request, with the request's symbol."""
    trades = B.trade_ticks(ticks)
    bars = B.ohlc_bars(trades, ["req_id"], "event_time", "price", "seq", window)
    symbols = broker.request_param(requests, "symbol")
    return bars.join(symbols, "req_id", "left").select(
        "req_id", "symbol", "window_start", "window_end", "open", "high", "low", "close", "date_time"
    )


def tick_ohlc_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute OHLC bars per tick request, stamped with the latest trade time."""
    return trade_bars(_ticks(spark, data_dir, TICK_COLUMNS_FOR_TRADES), _requests(spark, data_dir))


TICK_OHLC_BARS_SQL = """
WITH t AS (
  SELECT req_id, seq, in_time, price FROM ticks
  WHERE kind IN ('last', 'all_last') AND in_time IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
), s AS (
  SELECT req_id, arg_min_null(func_param['symbol'], seq) AS symbol FROM requests GROUP BY req_id
), b AS (
  SELECT req_id, (in_time // 60) * 60 AS ws,
         first(price ORDER BY in_time, seq) AS open, max(price) AS high, min(price) AS low,
         first(price ORDER BY in_time DESC, seq DESC) AS close, max(in_time) AS last_t
  FROM t GROUP BY req_id, (in_time // 60) * 60
)
SELECT b.req_id, s.symbol, to_timestamp(ws) AS window_start, to_timestamp(ws + 60) AS window_end,
       open, high, low, close, to_timestamp(last_t) AS date_time
FROM b LEFT JOIN s USING (req_id)
"""


def tick_bar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: one-minute trade bars per request, then close-to-close returns.

    Returns run per request in bar order across gaps; each request's first
    bar has no previous close and is dropped.  Bars are blocked by day for
    the ordered step, so a long-lived request is not one task.
    """
    bars = tick_ohlc_bars(spark, data_dir)
    rets = B.period_returns(bars, ["req_id"], "window_start", "close")
    return rets.select("req_id", "symbol", "window_start", "close", "ret")


TICK_BAR_RETURNS_SQL = f"""
WITH bars AS ({TICK_OHLC_BARS_SQL}),
r AS (
  SELECT req_id, symbol, window_start, close,
         lag(close) OVER (PARTITION BY req_id ORDER BY window_start) AS prev
  FROM bars
)
SELECT req_id, symbol, window_start, close, CASE WHEN prev = 0 THEN NULL ELSE close / prev - 1 END AS ret
FROM r WHERE prev IS NOT NULL
"""


def history_coverage(spark: SparkSession, data_dir: str, warm_up_seconds: int = 300) -> DataFrame:
    """First and last trade time per request, trade count, and warm-up coverage."""
    ticks = _ticks(spark, data_dir, ["req_id", "kind", "in_time"])
    trades = ticks.filter(F.col("kind").isin(*B.TRADE_KINDS) & F.col("in_time").isNotNull())
    cover = trades.groupBy("req_id").agg(
        F.min("in_time").alias("_lo"), F.max("in_time").alias("_hi"), F.count(F.lit(1)).alias("n_trades")
    )
    symbols = broker.request_param(_requests(spark, data_dir), "symbol")
    return cover.join(symbols, "req_id", "left").select(
        "req_id",
        "symbol",
        F.timestamp_seconds("_lo").alias("first_time"),
        F.timestamp_seconds("_hi").alias("last_time"),
        "n_trades",
        ((F.col("_hi") - F.col("_lo")) >= warm_up_seconds).alias("warm"),
    )


HISTORY_COVERAGE_SQL = """
WITH s AS (SELECT req_id, arg_min_null(func_param['symbol'], seq) AS symbol FROM requests GROUP BY req_id)
SELECT t.req_id, s.symbol, to_timestamp(min(in_time)) AS first_time, to_timestamp(max(in_time)) AS last_time,
       count(*) AS n_trades, max(in_time) - min(in_time) >= 300 AS warm
FROM ticks t LEFT JOIN s USING (req_id)
WHERE kind IN ('last', 'all_last') AND in_time IS NOT NULL
GROUP BY t.req_id, s.symbol
"""


def _trade_positions(ticks: DataFrame) -> DataFrame:
    trades = B.trade_ticks(ticks, require_price=False)
    hour = F.floor(F.col("in_time") / F.lit(3600))
    return with_position(trades, ["req_id"], ["in_time", "seq"], hour)


def tick_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based position of every trade within its request's time order."""
    ticks = _ticks(spark, data_dir, ["seq", "req_id", "kind", "in_time"])
    return _trade_positions(ticks).select("seq", "req_id", "pos")


TICK_POSITIONS_SQL = """
SELECT seq, req_id, row_number() OVER (PARTITION BY req_id ORDER BY in_time, seq) - 1 AS pos
FROM ticks WHERE kind IN ('last', 'all_last') AND in_time IS NOT NULL
"""


def head_by_time(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """First ``n`` trade ticks of every request in event-time order.

    Hours that start at or beyond position ``n`` are dropped before any row
    is ranked, so the cost does not grow with the length of a request.
    """
    ticks = _ticks(spark, data_dir, ["seq", "req_id", "kind", "in_time", "price", "size"])
    trades = B.trade_ticks(ticks, require_price=False)
    hour = F.floor(F.col("in_time") / F.lit(3600))
    blocked = with_block(trades, hour)
    early = block_offsets(blocked, ["req_id"]).filter(F.col("_offset") < n).drop("_n_key")
    rank = Window.partitionBy("req_id", BLOCK).orderBy("in_time", "seq")
    ranked = blocked.join(early, ["req_id", BLOCK]).withColumn(
        "pos", (F.row_number().over(rank) - 1 + F.col("_offset")).cast("int")
    )
    return ranked.filter(F.col("pos") < n).select(
        "req_id", "seq", "pos", "event_time", B.finite("price").alias("price"), "size"
    )


HEAD_BY_TIME_SQL = """
SELECT req_id, seq, pos, to_timestamp(in_time) AS event_time,
       CASE WHEN isnan(price) THEN NULL ELSE price END AS price, size
FROM (SELECT *, row_number() OVER (PARTITION BY req_id ORDER BY in_time, seq) - 1 AS pos
      FROM ticks WHERE kind IN ('last', 'all_last') AND in_time IS NOT NULL)
WHERE pos < 100
"""


def trailing_extrema(spark: SparkSession, data_dir: str, seconds: int = 300) -> DataFrame:
    """Least and greatest trade price over the trailing five minutes at every trade."""
    trades = B.trade_ticks(_ticks(spark, data_dir, TICK_COLUMNS_FOR_TRADES))
    out = S.tick_extrema(trades, ["req_id"], "in_time", "price", seconds)
    return out.select("seq", "req_id", "event_time", "price", "trail_min", "trail_max")


TRAILING_EXTREMA_SQL = """
SELECT seq, req_id, to_timestamp(in_time) AS event_time, price,
       min(price) OVER w AS trail_min, max(price) OVER w AS trail_max
FROM ticks
WHERE kind IN ('last', 'all_last') AND in_time IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
WINDOW w AS (PARTITION BY req_id ORDER BY in_time RANGE BETWEEN 300 PRECEDING AND CURRENT ROW)
"""


def last_tick_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last trade price per request and second; a later arrival overwrites."""
    ticks = _ticks(spark, data_dir, ["seq", "req_id", "kind", "tick_type", "in_time", "price"])
    return B.last_tick_per_second(ticks)


LAST_TICK_PER_SECOND_SQL = """
SELECT req_id, to_timestamp(in_time) AS second,
       arg_max_null(CASE WHEN isnan(price) THEN NULL ELSE price END, seq) AS price
FROM ticks WHERE kind = 'last' AND tick_type = 1 AND in_time IS NOT NULL
GROUP BY req_id, in_time
"""


def breakout_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """SELL/BUY breakout signals on per-second last trades after a 5-minute warm-up."""
    return S.breakout_signals(last_tick_per_second(spark, data_dir))


BREAKOUT_SIGNALS_SQL = f"""
WITH p AS (SELECT * FROM ({LAST_TICK_PER_SECOND_SQL}) WHERE price IS NOT NULL),
w AS (
  SELECT req_id, second, price,
         max(price) OVER x AS trail_max, min(price) OVER x AS trail_min,
         min(second) OVER (PARTITION BY req_id) AS first_second
  FROM p
  WINDOW x AS (PARTITION BY req_id ORDER BY epoch(second) RANGE BETWEEN 300 PRECEDING AND CURRENT ROW)
)
SELECT req_id, second, price, trail_max, trail_min,
       CASE WHEN price < 0.95 * trail_max THEN 'SELL' WHEN price > 1.05 * trail_min THEN 'BUY' END AS signal
FROM w
WHERE epoch(second) >= epoch(first_second) + 300
  AND (price < 0.95 * trail_max OR price > 1.05 * trail_min)
"""


def breakout_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every breakout signal with the return in its direction one and five minutes later."""
    per_second = last_tick_per_second(spark, data_dir)
    return S.signal_outcomes(S.breakout_signals(per_second), per_second)


_OUTCOME = """(SELECT p.price FROM p WHERE p.req_id = s.req_id AND epoch(p.second) <= epoch(s.second) + {h}
         AND epoch(s.second) + {h} <= (SELECT max(epoch(second)) FROM p WHERE p.req_id = s.req_id)
        ORDER BY p.second DESC LIMIT 1)"""

BREAKOUT_OUTCOMES_SQL = f"""
WITH p AS (SELECT * FROM ({LAST_TICK_PER_SECOND_SQL}) WHERE price IS NOT NULL),
o AS (
  SELECT req_id, second, signal, price, {_OUTCOME.format(h=60)} AS price_60, {_OUTCOME.format(h=300)} AS price_300
  FROM ({BREAKOUT_SIGNALS_SQL}) s
)
SELECT req_id, second, signal, price,
       price_60, CASE signal WHEN 'BUY' THEN 1 ELSE -1 END * (price_60 / nullif(price, 0) - 1) AS ret_60,
       price_300, CASE signal WHEN 'BUY' THEN 1 ELSE -1 END * (price_300 / nullif(price, 0) - 1) AS ret_300
FROM o
"""


def attach_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tick with the symbol of its own request."""
    ticks = _ticks(spark, data_dir, ["seq", "req_id"])
    return broker.attach_symbol(ticks, _requests(spark, data_dir)).select("seq", "req_id", "symbol")


ATTACH_SYMBOL_SQL = """
SELECT t.seq, t.req_id, s.symbol FROM ticks t
LEFT JOIN (SELECT req_id, arg_min_null(func_param['symbol'], seq) AS symbol FROM requests GROUP BY req_id) s
USING (req_id)
"""


def decode_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level-1 price, size and string ticks with tick-type names."""
    cols = ["seq", "req_id", "kind", "tick_type", "recv_time", "price", "size", "value"]
    return broker.decode_ticks(_ticks(spark, data_dir, cols))


DECODE_TICKS_SQL = """
SELECT seq, req_id, kind, tick_type,
       CASE tick_type WHEN 0 THEN 'BID_SIZE' WHEN 1 THEN 'BID' WHEN 2 THEN 'ASK' WHEN 3 THEN 'ASK_SIZE'
         WHEN 4 THEN 'LAST' WHEN 5 THEN 'LAST_SIZE' WHEN 6 THEN 'HIGH' WHEN 7 THEN 'LOW'
         WHEN 8 THEN 'VOLUME' WHEN 9 THEN 'CLOSE' WHEN 45 THEN 'LAST_TIMESTAMP' WHEN 84 THEN 'LAST_EXCH'
         ELSE 'UNKNOWN' END AS tick_name,
       recv_time, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, size, value
FROM ticks WHERE kind IN ('price', 'size', 'string')
"""


def unify_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live and historical trade, quote and midpoint ticks in one table."""
    cols = [
        "seq", "req_id", "kind", "in_time", "price", "size", "bid_price", "ask_price",
        "bid_size", "ask_size", "mid_point", "exchange", "special_conditions",
    ]
    return broker.unify_ticks(_ticks(spark, data_dir, cols), _requests(spark, data_dir))


UNIFY_TICKS_SQL = """
WITH r AS (SELECT req_id, arg_min_null(func_name, seq) AS func_name FROM requests GROUP BY req_id)
SELECT seq, t.req_id,
       CASE WHEN r.func_name IS NULL THEN NULL WHEN r.func_name = 'req_historical_ticks' THEN 'historical'
            ELSE 'live' END AS source,
       kind, to_timestamp(in_time) AS event_time,
       CASE WHEN isnan(price) THEN NULL ELSE price END AS price, size,
       CASE WHEN isnan(bid_price) THEN NULL ELSE bid_price END AS bid_price,
       CASE WHEN isnan(ask_price) THEN NULL ELSE ask_price END AS ask_price,
       bid_size, ask_size, CASE WHEN isnan(mid_point) THEN NULL ELSE mid_point END AS mid_point,
       exchange, special_conditions
FROM ticks t LEFT JOIN r USING (req_id)
WHERE kind IN ('last', 'all_last', 'bid_ask', 'midpoint')
"""


def resample_midpoints(spark: SparkSession, data_dir: str, seconds: int = 3) -> DataFrame:
    """Mean midpoint per request in 3-second buckets, with empty buckets as nulls."""
    mids = S.midpoint_ticks(_ticks(spark, data_dir, ["req_id", "kind", "in_time", "mid_point"]))
    return S.resample_midpoints(mids, seconds)


RESAMPLE_MIDPOINTS_SQL = """
WITH m AS (
  SELECT req_id, (in_time // 3) * 3 AS b, avg(mid_point) AS mid FROM ticks
  WHERE kind = 'midpoint' AND mid_point IS NOT NULL AND NOT isnan(mid_point)
  GROUP BY req_id, (in_time // 3) * 3
), g AS (
  SELECT req_id, unnest(range(min(b), max(b) + 1, 3)) AS b FROM m GROUP BY req_id
)
SELECT g.req_id, to_timestamp(g.b) AS bucket_start, m.mid FROM g LEFT JOIN m USING (req_id, b)
"""


def pair_spread(spark: SparkSession, data_dir: str, seconds: int = 3) -> DataFrame:
    """Daily pair spread of the two busiest midpoint requests, less its sample std."""
    mids = S.midpoint_ticks(_ticks(spark, data_dir, ["req_id", "kind", "in_time", "mid_point"]))
    return S.pair_spread(S.resample_midpoints(mids, seconds), S.daily_pairs(mids))


PAIR_SPREAD_SQL = f"""
WITH buckets AS ({RESAMPLE_MIDPOINTS_SQL}),
mids AS (
  SELECT req_id, CAST(to_timestamp(in_time) AS DATE) AS day FROM ticks
  WHERE kind = 'midpoint' AND mid_point IS NOT NULL AND NOT isnan(mid_point)
), counts AS (
  SELECT day, req_id, count(*) AS n,
         row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, req_id) AS rk
  FROM mids GROUP BY day, req_id
), pairs AS (
  SELECT day, max(CASE WHEN rk = 1 THEN req_id END) AS req_a, max(CASE WHEN rk = 2 THEN req_id END) AS req_b
  FROM counts WHERE rk <= 2 GROUP BY day HAVING count(*) = 2
), la AS (
  SELECT p.day, p.req_a, p.req_b, b.bucket_start, b.mid AS mid_a
  FROM pairs p JOIN buckets b ON b.req_id = p.req_a AND CAST(b.bucket_start AS DATE) = p.day
), lb AS (
  SELECT p.day, p.req_a, p.req_b, b.bucket_start, b.mid AS mid_b
  FROM pairs p JOIN buckets b ON b.req_id = p.req_b AND CAST(b.bucket_start AS DATE) = p.day
), j AS (
  SELECT coalesce(la.day, lb.day) AS day, coalesce(la.req_a, lb.req_a) AS req_a,
         coalesce(la.req_b, lb.req_b) AS req_b, coalesce(la.bucket_start, lb.bucket_start) AS bucket_start,
         mid_a, mid_b
  FROM la FULL JOIN lb ON la.day = lb.day AND la.bucket_start = lb.bucket_start
), f AS (
  SELECT day, req_a, req_b, bucket_start,
         last_value(mid_a IGNORE NULLS) OVER (PARTITION BY day ORDER BY bucket_start
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mid_a,
         last_value(mid_b IGNORE NULLS) OVER (PARTITION BY day ORDER BY bucket_start
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mid_b
  FROM j
), r AS (
  SELECT day, req_a, req_b, bucket_start,
         (mid_a / nullif(lag(mid_a) OVER (PARTITION BY day ORDER BY bucket_start), 0) - 1)
         - (mid_b / nullif(lag(mid_b) OVER (PARTITION BY day ORDER BY bucket_start), 0) - 1) AS spread
  FROM f
), k AS (SELECT * FROM r WHERE spread IS NOT NULL)
SELECT day, req_a, req_b, bucket_start, spread, stddev_samp(spread) OVER (PARTITION BY day) AS spread_std,
       spread - stddev_samp(spread) OVER (PARTITION BY day) AS spread_minus_std
FROM k
"""
