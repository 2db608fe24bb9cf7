"""Jobs over recorded broker callbacks: orders, accounts, positions, PnL, requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import broker as BK
from ..operators import tables as TB
from ..session import use_utc
from ..sources.tables import read_table


def _read(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name, columns)


def order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every order by permanent id within each refresh segment."""
    return BK.order_state(_read(spark, data_dir, "order_events")).select(*BK.ORDER_STATE_COLUMNS)


ORDER_STATE_SQL = """
WITH e AS (
  SELECT *, coalesce(sum(CASE WHEN kind = 'refresh' THEN 1 ELSE 0 END) OVER (ORDER BY seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS segment
  FROM order_events
), v AS (SELECT * FROM e WHERE kind IN ('open', 'status') AND perm_id IS NOT NULL AND perm_id <> 0),
o AS (
  SELECT segment, perm_id, arg_max(struct_pack(seq, account, action, order_type, total_quantity, cash_qty, lmt_price,
         aux_price, status, client_id, order_id), seq) AS o
  FROM v WHERE kind = 'open' GROUP BY segment, perm_id
), s AS (
  SELECT segment, perm_id, arg_max(struct_pack(seq, status, filled, remaining, avg_fill_price, parent_id,
         last_fill_price, client_id, order_id, why_held, mkt_cap_price), seq) AS s
  FROM v WHERE kind = 'status' GROUP BY segment, perm_id
), k AS (SELECT DISTINCT segment, perm_id FROM v),
j AS (
  SELECT k.segment, k.perm_id, o.o, s.s,
         s.s IS NOT NULL AND (o.o IS NULL OR s.s.seq > o.o.seq) AS has_s
  FROM k LEFT JOIN o USING (segment, perm_id) LEFT JOIN s USING (segment, perm_id)
)
SELECT segment, perm_id,
  CASE WHEN has_s THEN s.client_id ELSE o.client_id END AS client_id,
  CASE WHEN has_s THEN s.order_id ELSE o.order_id END AS order_id,
  o.account AS account, o.action AS action, o.order_type AS order_type, o.total_quantity AS total_quantity,
  o.cash_qty AS cash_qty, o.lmt_price AS lmt_price, o.aux_price AS aux_price,
  CASE WHEN has_s THEN s.status ELSE o.status END AS status,
  CASE WHEN has_s THEN s.filled END AS filled, CASE WHEN has_s THEN s.remaining END AS remaining,
  CASE WHEN has_s THEN s.avg_fill_price END AS avg_fill_price, CASE WHEN has_s THEN s.parent_id END AS parent_id,
  CASE WHEN has_s THEN s.last_fill_price END AS last_fill_price, CASE WHEN has_s THEN s.why_held END AS why_held,
  CASE WHEN has_s THEN s.mkt_cap_price END AS mkt_cap_price,
  o IS NULL AS orphan, CASE WHEN has_s THEN s.seq ELSE o.seq END AS last_seq
FROM j
"""


def account_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account values and portfolio rows per completed download, keyed by account time."""
    return BK.account_snapshots(_read(spark, data_dir, "account_events"))


def position_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position rows numbered by the completed position list they belong to."""
    return BK.position_snapshots(_read(spark, data_dir, "account_events"))


POSITION_SNAPSHOTS_SQL = """
WITH e AS (
  SELECT *, coalesce(sum(CASE WHEN kind = 'position_end' THEN 1 ELSE 0 END) OVER (ORDER BY seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 1 AS snapshot
  FROM account_events WHERE kind IN ('position', 'position_end')
)
SELECT snapshot, seq, account, con_id, position, average_cost FROM e
WHERE kind = 'position' AND snapshot <= (SELECT count(*) FROM account_events WHERE kind = 'position_end')
"""


def reconcile_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported position, net filled quantity and their difference per account and instrument."""
    orders = _read(spark, data_dir, "order_events", ["seq", "kind", "perm_id", "account", "con_id", "action", "filled"])
    return BK.reconcile_positions(position_snapshots(spark, data_dir), orders)


RECONCILE_POSITIONS_SQL = f"""
WITH r AS (
  SELECT account, con_id, arg_max_null(CASE WHEN isnan(position) THEN NULL ELSE position END, seq) AS reported
  FROM ({POSITION_SNAPSHOTS_SQL}) WHERE account IS NOT NULL AND con_id IS NOT NULL GROUP BY ALL),
v AS (SELECT * FROM order_events WHERE perm_id IS NOT NULL AND perm_id <> 0),
o AS (SELECT perm_id, arg_max(struct_pack(account, con_id, action), seq) AS o FROM v WHERE kind = 'open' GROUP BY perm_id),
s AS (SELECT perm_id, arg_max_null(filled, seq) AS filled FROM v WHERE kind = 'status' GROUP BY perm_id),
t AS (
  SELECT o.account AS account, o.con_id AS con_id, sum(CASE o.action WHEN 'BUY' THEN filled ELSE -filled END) AS traded
  FROM o JOIN s USING (perm_id)
  WHERE o.action IN ('BUY', 'SELL') AND filled IS NOT NULL AND NOT isnan(filled) AND o.account IS NOT NULL AND o.con_id IS NOT NULL
  GROUP BY ALL)
SELECT account, con_id, reported, traded, coalesce(traded, 0) - coalesce(reported, 0) AS difference
FROM r FULL JOIN t USING (account, con_id)
"""


def account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary rows of account-summary requests that completed."""
    return BK.account_summary(_read(spark, data_dir, "account_events"))


ACCOUNT_SUMMARY_SQL = """
SELECT s.seq, s.req_id, s.account, s.key AS tag, s.value, s.currency FROM account_events s
WHERE s.kind = 'summary' AND EXISTS (
  SELECT 1 FROM account_events e WHERE e.kind = 'summary_end' AND e.req_id = s.req_id AND e.seq > s.seq)
"""


def pnl_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """PnL updates with account, contract and level from their request, latest marked."""
    requests = _read(spark, data_dir, "requests", ["seq", "req_id", "func_name", "func_param"])
    return BK.pnl_history(_read(spark, data_dir, "pnl_updates"), requests)


PNL_HISTORY_SQL = """
WITH q AS (SELECT req_id, arg_min_null(func_name, seq) AS fn, arg_min_null(func_param, seq) AS fp FROM requests GROUP BY req_id)
SELECT p.req_id, q.fp['account'] AS account,
       CASE WHEN q.fn = 'req_pnl_single' THEN TRY_CAST(q.fp['con_id'] AS BIGINT) END AS con_id,
       CASE WHEN q.fn = 'req_pnl_single' THEN 'position' WHEN q.fn = 'req_pnl' THEN 'account' END AS level,
       pnl_timestamp,
       CASE WHEN isnan(daily_pnl) THEN NULL ELSE daily_pnl END AS daily_pnl,
       CASE WHEN isnan(unrealized_pnl) THEN NULL ELSE unrealized_pnl END AS unrealized_pnl,
       CASE WHEN isnan(realized_pnl) THEN NULL ELSE realized_pnl END AS realized_pnl,
       pos, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
       pnl_timestamp = max(pnl_timestamp) OVER (PARTITION BY p.req_id) AS is_latest
FROM pnl_updates p LEFT JOIN q USING (req_id)
"""


def request_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest status of every request and the number of responses it received."""
    requests = _read(spark, data_dir, "requests", ["seq", "req_id", "func_name", "req_status"])
    responses = [
        read_table(spark, data_dir, name, ["req_id"])
        for name in ("ticks", "realtime_bars", "pnl_updates", "account_events")
    ]
    return BK.request_status(requests, responses)


REQUEST_STATUS_SQL = """
WITH r AS (
  SELECT req_id, arg_max_null(func_name, seq) AS func_name, arg_max_null(req_status, seq) AS status,
         max(seq) AS last_seq, count(*) AS n_status
  FROM requests GROUP BY req_id
), x AS (
  SELECT req_id FROM ticks UNION ALL SELECT req_id FROM realtime_bars
  UNION ALL SELECT req_id FROM pnl_updates UNION ALL SELECT req_id FROM account_events
), c AS (SELECT req_id, count(*) AS n FROM x GROUP BY req_id)
SELECT r.req_id, func_name, status, last_seq, n_status, coalesce(c.n, 0) AS n_responses
FROM r LEFT JOIN c USING (req_id)
"""


def filter_by_value_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order opens whose account and contract each appear among reported positions."""
    opens = _read(spark, data_dir, "order_events", ["seq", "kind", "account", "con_id"]).filter(F.col("kind") == "open")
    positions = _read(spark, data_dir, "account_events", ["kind", "account", "con_id"]).filter(
        F.col("kind") == "position"
    )
    kept = opens
    for c in ("account", "con_id"):
        values = positions.select(c).filter(F.col(c).isNotNull()).distinct()
        kept = kept.join(values, c, "left_semi")
    return kept.select("seq", "account", "con_id")


FILTER_BY_VALUE_SETS_SQL = """
SELECT seq, account, con_id FROM order_events
WHERE kind = 'open'
  AND account IN (SELECT account FROM account_events WHERE kind = 'position' AND account IS NOT NULL)
  AND con_id IN (SELECT con_id FROM account_events WHERE kind = 'position' AND con_id IS NOT NULL)
"""


def profile_column_types(spark: SparkSession, data_dir: str, table_name: str | None = None) -> DataFrame:
    """SQL types for the order-event columns, sized by mean text length.

    Also creates a catalog table with the profiled types if it is absent.
    """
    events = _read(spark, data_dir, "order_events")
    profile = TB.profile_column_types(events, ["seq"])
    rows = profile.collect()
    by_name = {r["column_name"]: r["sql_type"] for r in rows}
    cols = ", ".join(f"`{c}` {TB.spark_type_for(by_name[c])}" for c in events.columns)
    name = table_name or "order_events_profiled"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet")
    return profile.select("column_name", "sql_type", "avg_len", "nullability")
