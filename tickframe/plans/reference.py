"""Instrument reference-data jobs: front contracts, universes, identifiers,
key checks, cascades, criteria filters and updates.

The instrument table is small and fixed in size (a contract master), so its
windows and joins are cheap; the order and account logs it is checked against
are reduced by key before they meet it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.identifiers import compact_ticker, snake_case_columns
from ..functions.nested import flatten_paths
from ..operators import tables as TB
from ..session import use_utc
from ..sources.tables import read_table

# Nearest-expiry futures kept per market for the backfill universes.
FRONT_COUNTS = {"VX": 5, "BTC": 3}


def _instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "instruments")


def front_contracts_of(instruments: DataFrame, counts: dict[str, int] = FRONT_COUNTS) -> DataFrame:
    """The ``n`` nearest-expiry futures per market (expiry compared as text)."""
    fut = instruments.dropDuplicates().filter(
        (F.col("contract.secType") == "FUT") & F.col("marketName").isin(list(counts))
    )
    rank = F.row_number().over(
        Window.partitionBy("marketName").orderBy(F.col("contract.lastTradeDateOrContractMonth"), F.col("con_id"))
    )
    limit = F.create_map(*[x for k, v in counts.items() for x in (F.lit(k), F.lit(v))])[F.col("marketName")]
    return (
        fut.withColumn("rank", rank)
        .filter(F.col("rank") <= limit)
        .select(
            F.col("marketName").alias("market"),
            F.col("rank").cast("int").alias("rank"),
            "con_id",
            F.col("contract.localSymbol").alias("local_symbol"),
            F.col("contract.lastTradeDateOrContractMonth").alias("last_trade"),
        )
    )


def front_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest VX and three nearest BTC futures; expired ones are not removed."""
    return front_contracts_of(_instruments(spark, data_dir))


FRONT_CONTRACTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM instruments WHERE contract.secType = 'FUT' AND marketName IN ('VX', 'BTC')),
r AS (SELECT *, row_number() OVER (PARTITION BY marketName ORDER BY contract.lastTradeDateOrContractMonth, con_id) AS rk FROM d)
SELECT marketName AS market, CAST(rk AS INTEGER) AS rank, con_id, contract.localSymbol AS local_symbol,
       contract.lastTradeDateOrContractMonth AS last_trade
FROM r WHERE rk <= CASE marketName WHEN 'VX' THEN 5 ELSE 3 END
"""


def security_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill groups: 'vol' (indices and front VX futures) and 'btc' (front BTC futures)."""
    inst = _instruments(spark, data_dir)
    front = front_contracts_of(inst)
    indices = inst.dropDuplicates().filter(F.col("contract.secType") == "IND").select(
        F.lit("vol").alias("group_name"),
        F.lower("contract.localSymbol").alias("member_key"),
        "con_id",
        F.col("contract.secType").alias("sec_type"),
    )
    fut = front.select(
        F.when(F.col("market") == "VX", "vol").otherwise("btc").alias("group_name"),
        F.lower("local_symbol").alias("member_key"),
        "con_id",
        F.lit("FUT").alias("sec_type"),
    )
    return indices.unionByName(fut)


SECURITY_UNIVERSE_SQL = f"""
SELECT DISTINCT 'vol' AS group_name, lower(contract.localSymbol) AS member_key, con_id, contract.secType AS sec_type
FROM instruments WHERE contract.secType = 'IND'
UNION ALL
SELECT CASE WHEN market = 'VX' THEN 'vol' ELSE 'btc' END, lower(local_symbol), con_id, 'FUT' FROM ({FRONT_CONTRACTS_SQL})
"""


def normalize_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct instruments with a compact ticker and snake_case attribute names."""
    inst = _instruments(spark, data_dir).dropDuplicates()
    picked = inst.select(
        "con_id",
        compact_ticker("contract.symbol").alias("ticker"),
        "marketName", "contractMonth", "minTick", "priceMagnifier", "underConId", "longName",
        "underSecType", "realExpirationDate",
    )
    return snake_case_columns(picked)


NORMALIZE_IDENTIFIERS_SQL = """
SELECT DISTINCT con_id, lower(replace(contract.symbol, '-', '')) AS ticker, marketName AS market_name,
       contractMonth AS contract_month, minTick AS min_tick, priceMagnifier AS price_magnifier,
       underConId AS under_con_id, longName AS long_name, underSecType AS under_sec_type,
       realExpirationDate AS real_expiration_date
FROM (SELECT DISTINCT * FROM instruments)
"""


def _key_counts(df: DataFrame, table: str, check: str, key: F.Column, cond=None) -> DataFrame:
    d = df if cond is None else df.filter(cond)
    return d.groupBy(key.alias("key_value")).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check"), "key_value", "n"
    )


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or duplicate primary keys and orphan foreign keys, one row per bad value."""
    inst = _instruments(spark, data_dir).select("con_id")
    loads = read_table(spark, data_dir, "price_loads", ["load_id", "date", "asset_id"])
    nulls = _key_counts(inst, "instruments", "null_key", F.lit(None).cast("string"), F.col("con_id").isNull())
    dups = _key_counts(inst.filter(F.col("con_id").isNotNull()), "instruments", "duplicate_key", F.col("con_id").cast("string")).filter(
        F.col("n") > 1
    )
    pk = F.concat_ws("|", F.col("load_id").cast("string"), F.date_format("date", "yyyy-MM-dd"), F.col("asset_id"))
    load_dups = _key_counts(loads, "price_loads", "duplicate_key", pk).filter(F.col("n") > 1)
    parents = inst.filter(F.col("con_id").isNotNull()).distinct()
    out = nulls.filter(F.col("n") > 0).unionByName(dups).unionByName(load_dups)
    for child in ("order_events", "account_events"):
        refs = read_table(spark, data_dir, child, ["con_id"]).filter(F.col("con_id").isNotNull())
        orphans = refs.join(parents, "con_id", "left_anti")
        out = out.unionByName(_key_counts(orphans, child, "orphan_fk", F.col("con_id").cast("string")))
    return out


CHECK_KEYS_SQL = """
SELECT 'instruments' AS table_name, 'null_key' AS "check", NULL::VARCHAR AS key_value, count(*) AS n
FROM instruments WHERE con_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'instruments', 'duplicate_key', CAST(con_id AS VARCHAR), count(*) FROM instruments
WHERE con_id IS NOT NULL GROUP BY con_id HAVING count(*) > 1
UNION ALL
SELECT 'price_loads', 'duplicate_key', CAST(load_id AS VARCHAR) || '|' || strftime(date, '%Y-%m-%d') || '|' || asset_id, count(*)
FROM price_loads GROUP BY load_id, date, asset_id HAVING count(*) > 1
UNION ALL
SELECT 'order_events', 'orphan_fk', CAST(con_id AS VARCHAR), count(*) FROM order_events
WHERE con_id IS NOT NULL AND con_id NOT IN (SELECT con_id FROM instruments WHERE con_id IS NOT NULL) GROUP BY con_id
UNION ALL
SELECT 'account_events', 'orphan_fk', CAST(con_id AS VARCHAR), count(*) FROM account_events
WHERE con_id IS NOT NULL AND con_id NOT IN (SELECT con_id FROM instruments WHERE con_id IS NOT NULL) GROUP BY con_id
"""


def cascade_keys(spark: SparkSession, data_dir: str, as_of: str = "20300107") -> DataFrame:
    """Order events left after deleting futures that expired before ``as_of``
    and every order event that references them."""
    inst = _instruments(spark, data_dir)
    deleted = inst.filter(
        (F.col("contract.secType") == "FUT") & (F.col("realExpirationDate") < F.lit(as_of))
    ).select("con_id").distinct()
    events = read_table(spark, data_dir, "order_events", ["seq", "kind", "con_id"])
    return TB.cascade_delete(events, deleted, "con_id", "con_id").select("seq", "kind", "con_id")


CASCADE_KEYS_SQL = """
SELECT seq, kind, con_id FROM order_events
WHERE con_id IS NULL OR con_id NOT IN (
  SELECT con_id FROM instruments WHERE contract.secType = 'FUT' AND realExpirationDate < '20300107' AND con_id IS NOT NULL)
"""


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """minTick set to 0.01 on euro-denominated stocks; every row returned."""
    inst = _instruments(spark, data_dir).select(
        "con_id",
        F.col("contract.secType").alias("sec_type"),
        F.col("contract.currency").alias("currency"),
        F.col("minTick").alias("min_tick"),
    )
    return TB.update_where(inst, "min_tick", 0.01, {"sec_type": "STK", "currency": "EUR"})


UPDATE_WHERE_SQL = """
SELECT con_id, contract.secType AS sec_type, contract.currency AS currency,
       CASE WHEN contract.secType = 'STK' AND contract.currency = 'EUR' THEN 0.01 ELSE minTick END AS min_tick
FROM instruments
"""


def update_single_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report of setting the multiplier of the single 'VX CONT' contract to 500."""
    inst = _instruments(spark, data_dir).select("contract")
    flat = inst.select(F.col("contract.localSymbol").alias("localSymbol"), F.col("contract.multiplier").alias("multiplier"))
    dtype = inst.schema["contract"].dataType["multiplier"].dataType
    return TB.single_value_report(flat, F.col("multiplier"), 500, {"localSymbol": "VX CONT"}, dtype)


UPDATE_SINGLE_VALUE_SQL = """
WITH m AS (SELECT contract.multiplier AS v FROM instruments WHERE contract.localSymbol = 'VX CONT')
SELECT count(*) AS matches, count(*) = 1 AND (max(v) IS DISTINCT FROM '500') AS applied,
       CASE WHEN count(*) = 1 THEN max(v) END AS old_value, '500' AS new_value
FROM m
"""


def filter_by_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Futures on CFE or CME (a null in the list never matches; no currency criterion)."""
    inst = _instruments(spark, data_dir).select(
        "con_id",
        F.col("contract.symbol").alias("symbol"),
        F.col("contract.localSymbol").alias("local_symbol"),
        F.col("contract.exchange").alias("exchange"),
        F.col("contract.secType").alias("secType"),
        F.col("contract.currency").alias("currency"),
    )
    crit = {"secType": "FUT", "exchange": ["CFE", "CME", None], "currency": None}
    return inst.filter(TB.criteria_predicate(crit)).select("con_id", "symbol", "local_symbol", "exchange")


FILTER_BY_CRITERIA_SQL = """
SELECT con_id, contract.symbol AS symbol, contract.localSymbol AS local_symbol, contract.exchange AS exchange
FROM instruments WHERE contract.secType = 'FUT' AND contract.exchange IN ('CFE', 'CME')
"""


# Contract attributes reported by the futures summary, as dotted paths.
SUMMARY_PATHS = [
    "con_id", "contract.symbol", "contract.secType", "contract.lastTradeDateOrContractMonth",
    "contract.multiplier", "contract.exchange", "contract.currency", "contract.localSymbol",
    "marketName", "contractMonth", "minTick", "priceMagnifier", "underConId", "longName",
    "category", "underSymbol", "underSecType", "realExpirationDate",
]


def futures_summary_of(
    instruments: DataFrame, symbol: str | None = None, exchange: str | None = None, sec_type: str = "both"
) -> DataFrame:
    """Futures contracts (``FUT``, ``CONTFUT`` or both) matching a symbol and an
    exchange, each distinct contract once, with its attributes flattened."""
    types = {"FUT": ["FUT"], "CONTFUT": ["CONTFUT"], "both": ["FUT", "CONTFUT"]}[sec_type]
    crit = {"contract.secType": types, "contract.symbol": symbol, "contract.exchange": exchange}
    picked = instruments.dropDuplicates().filter(TB.criteria_predicate(crit))
    return flatten_paths(picked, SUMMARY_PATHS)


def futures_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened summary of every futures and continuous-futures contract."""
    return futures_summary_of(_instruments(spark, data_dir))


FUTURES_SUMMARY_SQL = """
SELECT DISTINCT con_id, contract.symbol AS "contract.symbol", contract.secType AS "contract.secType",
       contract.lastTradeDateOrContractMonth AS "contract.lastTradeDateOrContractMonth",
       contract.multiplier AS "contract.multiplier", contract.exchange AS "contract.exchange",
       contract.currency AS "contract.currency", contract.localSymbol AS "contract.localSymbol",
       marketName, contractMonth, minTick, priceMagnifier, underConId, longName, category, underSymbol,
       underSecType, realExpirationDate
FROM (SELECT DISTINCT * FROM instruments) WHERE contract.secType IN ('FUT', 'CONTFUT')
"""


DETAIL_PATHS = (
    "marketName", "minTick", "contract.conId", "contract.symbol", "contract.secType", "contract.localSymbol",
    "contract.deltaNeutralContract.conId", "contract.deltaNeutralContract.delta", "contract.deltaNeutralContract.price",
)


def flatten_details(spark: SparkSession, data_dir: str, paths: Sequence[str] = DETAIL_PATHS) -> DataFrame:
    """Nested contract records with one column for each dotted path, named with ``_`` for each dot."""
    records = read_table(spark, data_dir, "contract_details")
    flat = flatten_paths(records, ["record_id", *(f"details.{p}" for p in paths)])
    return flat.toDF("record_id", *(p.replace(".", "_") for p in paths))


FLATTEN_DETAILS_SQL = """
SELECT record_id, details.marketName AS marketName, details.minTick AS minTick, details.contract.conId AS contract_conId,
       details.contract.symbol AS contract_symbol, details.contract.secType AS contract_secType,
       details.contract.localSymbol AS contract_localSymbol,
       details.contract.deltaNeutralContract.conId AS contract_deltaNeutralContract_conId,
       details.contract.deltaNeutralContract.delta AS contract_deltaNeutralContract_delta,
       details.contract.deltaNeutralContract.price AS contract_deltaNeutralContract_price
FROM contract_details
"""
