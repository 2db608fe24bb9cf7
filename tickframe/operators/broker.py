"""Broker callback logs folded into state tables.

A trading client receives callbacks (ticks, order updates, account values,
positions, PnL) and keeps the latest state in memory.  Here the same folds run
over recorded callback tables ordered by their arrival number ``seq``, as
keyed aggregations (``max_by`` over ``seq``), which Spark combines map-side
before any shuffle.  Marker-delimited batches (end of an account download,
end of a position list, a refresh of open orders) are numbered with a blocked
running count over ``seq`` so the log never has to pass through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .bars import finite
from .ordering import running_count

# Arrival numbers are blocked in runs of this many values for ordered scans.
SEQ_BLOCK = 1 << 16

# Level-1 tick type codes and their names, as the broker defines them.
TICK_TYPE_NAMES = {
    0: "BID_SIZE",
    1: "BID",
    2: "ASK",
    3: "ASK_SIZE",
    4: "LAST",
    5: "LAST_SIZE",
    6: "HIGH",
    7: "LOW",
    8: "VOLUME",
    9: "CLOSE",
    45: "LAST_TIMESTAMP",
    84: "LAST_EXCH",
}


def seq_block(col: str = "seq") -> Column:
    return F.floor(F.col(col) / F.lit(SEQ_BLOCK)).cast("long")


def request_info(requests: DataFrame) -> DataFrame:
    """Per request id, the function name and parameters of its first log row.

    Columns: ``req_id, func_name, func_param``.  The request log is reduced
    map-side to one row per id, so later joins see one row per request.
    """
    first = F.min_by(F.struct("func_name", "func_param"), F.col("seq"))
    return requests.groupBy("req_id").agg(first.alias("_r")).select(
        "req_id", F.col("_r.func_name").alias("func_name"), F.col("_r.func_param").alias("func_param")
    )


def request_param(requests: DataFrame, name: str, alias: str | None = None) -> DataFrame:
    """Per request id, one parameter of its first log row (``req_id, <alias>``)."""
    return request_info(requests).select("req_id", F.col("func_param")[name].alias(alias or name))


def attach_symbol(ticks: DataFrame, requests: DataFrame) -> DataFrame:
    """Every tick with the symbol of its own request (null without a request)."""
    symbols = request_param(requests, "symbol")
    return ticks.join(symbols, "req_id", "left")


def tick_name(code: Column | str) -> Column:
    """The name of a level-1 tick type code, ``UNKNOWN`` for other codes."""
    names = F.create_map(*[x for k, v in TICK_TYPE_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(names, F.col(code) if isinstance(code, str) else code), F.lit("UNKNOWN"))


def decode_ticks(ticks: DataFrame) -> DataFrame:
    """Level-1 price, size and string ticks with their tick-type names."""
    return ticks.filter(F.col("kind").isin("price", "size", "string")).select(
        "seq",
        "req_id",
        "kind",
        "tick_type",
        tick_name("tick_type").alias("tick_name"),
        "recv_time",
        finite("price").alias("price"),
        "size",
        "value",
    )


def unify_ticks(ticks: DataFrame, requests: DataFrame) -> DataFrame:
    """Live and historical trade, quote and midpoint ticks in one table.

    ``source`` comes from the request that produced the tick: historical when
    it was a historical-ticks request, live for any other request.
    """
    info = request_info(requests).select(
        "req_id",
        F.when(F.col("func_name") == "req_historical_ticks", "historical").otherwise("live").alias("source"),
    )
    picked = ticks.filter(F.col("kind").isin("last", "all_last", "bid_ask", "midpoint"))
    return picked.join(info, "req_id", "left").select(
        "seq",
        "req_id",
        "source",
        "kind",
        F.timestamp_seconds("in_time").alias("event_time"),
        finite("price").alias("price"),
        "size",
        finite("bid_price").alias("bid_price"),
        finite("ask_price").alias("ask_price"),
        "bid_size",
        "ask_size",
        finite("mid_point").alias("mid_point"),
        "exchange",
        "special_conditions",
    )


OPEN_FIELDS = ["account", "action", "order_type", "total_quantity", "cash_qty", "lmt_price", "aux_price"]
STATUS_FIELDS = [
    "status",
    "filled",
    "remaining",
    "avg_fill_price",
    "parent_id",
    "last_fill_price",
    "client_id",
    "order_id",
    "why_held",
    "mkt_cap_price",
]
FILL_FIELDS = [f for f in STATUS_FIELDS if f not in ("status", "client_id", "order_id")]
ORDER_STATE_COLUMNS = [
    "segment",
    "perm_id",
    "client_id",
    "order_id",
    *OPEN_FIELDS,
    *[f for f in STATUS_FIELDS if f not in ("client_id", "order_id")],
    "orphan",
    "last_seq",
]


def order_segments(events: DataFrame) -> DataFrame:
    """Number each order callback by the refreshes before it (``segment``)."""
    return running_count(events, [], ["seq"], seq_block(), F.col("kind") == "refresh", "segment")


def order_partials(events: DataFrame) -> DataFrame:
    """Per ``(segment, perm_id)``: the last open event ``o`` and the last status
    event ``s`` (each a struct with its ``seq``), from segmented callbacks.

    Partials of disjoint slices of the log merge with ``merge_order_partials``,
    which is what keeps a streamed order table current.  Id 0 is not an order.
    """
    valid = events.filter(
        F.col("kind").isin("open", "status") & F.col("perm_id").isNotNull() & (F.col("perm_id") != 0)
    )
    open_rec = F.struct(F.col("seq").alias("seq"), *[F.col(c) for c in [*OPEN_FIELDS, "status", "client_id", "order_id"]])
    status_rec = F.struct(F.col("seq").alias("seq"), *[F.col(c) for c in STATUS_FIELDS])
    is_open = F.col("kind") == "open"
    is_status = F.col("kind") == "status"
    return valid.groupBy("segment", "perm_id").agg(
        F.max_by(F.when(is_open, open_rec), F.when(is_open, F.col("seq"))).alias("o"),
        F.max_by(F.when(is_status, status_rec), F.when(is_status, F.col("seq"))).alias("s"),
    )


def merge_order_partials(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two partial order tables: per key, the later open and the later status."""
    both = a.select("segment", "perm_id", "o", "s").unionByName(b.select("segment", "perm_id", "o", "s"))
    return both.groupBy("segment", "perm_id").agg(
        F.max_by("o", F.col("o.seq")).alias("o"), F.max_by("s", F.col("s.seq")).alias("s")
    )


def finish_order_partials(partials: DataFrame) -> DataFrame:
    """Order state from partials: the open event's record overlaid with the
    statuses that came after it; statuses without an open are ``orphan``."""
    has_s = F.col("s").isNotNull() & (F.col("o").isNull() | (F.col("s.seq") > F.col("o.seq")))
    from_status = {f: F.when(has_s, F.col(f"s.{f}")) for f in STATUS_FIELDS}
    for f in ("status", "client_id", "order_id"):
        from_status[f] = F.when(has_s, F.col(f"s.{f}")).otherwise(F.col(f"o.{f}"))
    return partials.select(
        "segment",
        "perm_id",
        from_status["client_id"].alias("client_id"),
        from_status["order_id"].alias("order_id"),
        *[F.col(f"o.{f}").alias(f) for f in OPEN_FIELDS],
        *[from_status[f].alias(f) for f in STATUS_FIELDS if f not in ("client_id", "order_id")],
        F.col("o").isNull().alias("orphan"),
        F.when(has_s, F.col("s.seq")).otherwise(F.col("o.seq")).alias("last_seq"),
    )


def fold_order_state(events: DataFrame) -> DataFrame:
    """Current state per ``(segment, perm_id)`` from segmented order callbacks.

    The segment's last open event replaces the order's record; status events
    after it overlay the fill fields.
    """
    return finish_order_partials(order_partials(events))


def order_state(order_events: DataFrame) -> DataFrame:
    """Current state of every order by permanent id, per refresh segment."""
    return fold_order_state(order_segments(order_events))


PORTFOLIO_FIELDS = [
    "con_id",
    "position",
    "market_price",
    "market_value",
    "average_cost",
    "unrealized_pnl",
    "realized_pnl",
]


def account_snapshots(account_events: DataFrame) -> DataFrame:
    """Account values and portfolio rows per completed account download.

    A batch runs up to and including an ``account_end`` row; an unfinished
    tail is dropped, as is a batch that never reported its account time.  A
    repeated account time keeps only the batch that ended last.  Values are
    keyed ``key|currency`` with the last reported value winning.
    """
    counted = account_events.filter(F.col("kind").isin("account_time", "value", "portfolio", "account_end"))
    batched = running_count(counted, [], ["seq"], seq_block(), F.col("kind") == "account_end", "batch")
    ends = batched.filter(F.col("kind") == "account_end").select(
        "batch", F.col("account").alias("end_account"), F.col("seq").alias("end_seq")
    )
    body = batched.join(ends, "batch")
    kind = F.col("kind")
    value_rows = (
        body.filter(kind == "value")
        .withColumn("name", F.concat(F.coalesce("key", F.lit("")), F.lit("|"), F.coalesce("currency", F.lit(""))))
        .groupBy("batch", "name")
        .agg(F.max_by("value", "seq").alias("value"))
        .groupBy("batch")
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_values"),
            F.map_from_entries(
                F.collect_list(F.struct("name", "value"))
            ).alias("values"),
        )
    )
    heads = body.groupBy("batch", "end_account", "end_seq").agg(
        F.max_by(F.when(kind == "account_time", F.col("value")), F.when(kind == "account_time", F.col("seq"))).alias(
            "account_time"
        ),
        F.sort_array(
            F.collect_list(F.when(kind == "portfolio", F.struct(F.col("seq"), *[F.col(c) for c in PORTFOLIO_FIELDS])))
        ).alias("_portfolio"),
    )
    snapshots = (
        heads.filter(F.col("account_time").isNotNull())
        .join(value_rows, "batch", "left")
        .select(
            "account_time",
            F.col("end_account").alias("account"),
            "end_seq",
            F.coalesce("n_values", F.lit(0)).alias("n_values"),
            F.coalesce("values", F.create_map().cast("map<string,string>")).alias("values"),
            F.transform("_portfolio", lambda r: F.struct(*[r[c].alias(c) for c in PORTFOLIO_FIELDS])).alias(
                "portfolio"
            ),
        )
    )
    latest = snapshots.groupBy("account_time").agg(
        F.max_by(F.struct(*[c for c in snapshots.columns if c != "account_time"]), F.col("end_seq")).alias("s")
    )
    return latest.select("account_time", "s.*")


def position_snapshots(account_events: DataFrame) -> DataFrame:
    """Position rows numbered by the position list they belong to.

    List ``k`` (from 1) holds the rows before the ``k``-th end marker; rows
    after the last end marker are dropped.
    """
    counted = account_events.filter(F.col("kind").isin("position", "position_end"))
    numbered = running_count(counted, [], ["seq"], seq_block(), F.col("kind") == "position_end", "_ends_before")
    closing = numbered.filter(F.col("kind") == "position_end").select(
        (F.col("_ends_before") + 1).alias("snapshot")
    )
    rows = numbered.filter(F.col("kind") == "position").withColumn("snapshot", F.col("_ends_before") + 1)
    closed = rows.join(closing, "snapshot", "left_semi")
    return closed.select("snapshot", "seq", "account", "con_id", "position", "average_cost")


def account_summary(account_events: DataFrame) -> DataFrame:
    """Summary rows of requests whose end marker arrived after them."""
    ends = (
        account_events.filter(F.col("kind") == "summary_end")
        .groupBy("req_id")
        .agg(F.max("seq").alias("_end_seq"))
    )
    rows = account_events.filter(F.col("kind") == "summary")
    return rows.join(ends, "req_id").filter(F.col("seq") < F.col("_end_seq")).select(
        "seq", "req_id", "account", F.col("key").alias("tag"), "value", "currency"
    )


def pnl_history(pnl_updates: DataFrame, requests: DataFrame) -> DataFrame:
    """PnL updates with account, contract and level from their request.

    ``is_latest`` marks the update(s) with the greatest time of their request.
    """
    info = request_info(requests).select(
        "req_id",
        F.col("func_param")["account"].alias("account"),
        F.when(F.col("func_name") == "req_pnl_single", F.col("func_param")["con_id"].try_cast("long")).alias("con_id"),
        F.when(F.col("func_name") == "req_pnl_single", "position")
        .when(F.col("func_name") == "req_pnl", "account")
        .alias("level"),
    )
    latest = pnl_updates.groupBy("req_id").agg(F.max("pnl_timestamp").alias("_latest"))
    return (
        pnl_updates.join(info, "req_id", "left")
        .join(latest, "req_id")
        .select(
            "req_id",
            "account",
            "con_id",
            "level",
            "pnl_timestamp",
            finite("daily_pnl").alias("daily_pnl"),
            finite("unrealized_pnl").alias("unrealized_pnl"),
            finite("realized_pnl").alias("realized_pnl"),
            "pos",
            finite("value").alias("value"),
            (F.col("pnl_timestamp") == F.col("_latest")).alias("is_latest"),
        )
    )


def request_status(requests: DataFrame, responses: list[DataFrame]) -> DataFrame:
    """Latest status per request and the number of responses it received.

    ``responses`` are callback tables with a ``req_id`` column; their rows are
    counted per request (repeats included) after a map-side partial count.
    """
    status = requests.groupBy("req_id").agg(
        F.max_by(F.struct("req_status", "func_name"), F.col("seq")).alias("_last"),
        F.max("seq").alias("last_seq"),
        F.count(F.lit(1)).alias("n_status"),
    )
    counts = None
    for r in responses:
        part = r.groupBy("req_id").agg(F.count(F.lit(1)).alias("n"))
        counts = part if counts is None else counts.unionByName(part)
    totals = counts.groupBy("req_id").agg(F.sum("n").alias("n_responses"))
    return status.join(totals, "req_id", "left").select(
        "req_id",
        F.col("_last.func_name").alias("func_name"),
        F.col("_last.req_status").alias("status"),
        "last_seq",
        "n_status",
        F.coalesce("n_responses", F.lit(0)).cast("long").alias("n_responses"),
    )


def reconcile_positions(positions: DataFrame, orders: DataFrame) -> DataFrame:
    """Reported positions beside the net quantity of filled orders, per account and instrument.

    ``positions`` holds completed position lists, of which the latest row counts.  An order is described
    by its latest ``open`` row and its quantity by its latest ``status`` row; orders that lack either,
    have no usable quantity or neither buy nor sell are left out.  A side without anything
    is null, and counts as 0 in ``difference``.
    """
    keys = ["account", "con_id"]
    reported = positions.groupBy(*keys).agg(finite(F.max_by("position", "seq")).alias("reported"))
    latest = orders.filter(F.col("kind").isin("open", "status") & (F.col("perm_id") != 0)).groupBy("perm_id").agg(
        F.max_by(F.struct(*keys, "action"), F.when(F.col("kind") == "open", F.col("seq"))).alias("o"),
        finite(F.max_by("filled", F.when(F.col("kind") == "status", F.col("seq")))).alias("filled"),
    )
    side = F.when(F.col("o.action") == "BUY", 1).when(F.col("o.action") == "SELL", -1)
    traded = latest.select("o.account", "o.con_id", (side * F.col("filled")).alias("q")).dropna().groupBy(*keys).agg(F.sum("q").alias("traded"))
    zero = F.lit(0.0)
    return (
        reported.dropna(subset=keys)
        .join(traded, keys, "full")
        .withColumn("difference", F.coalesce("traded", zero) - F.coalesce("reported", zero))
    )
