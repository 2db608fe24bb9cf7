"""Keyed daily-price table jobs over batches of price loads.

A load whose id is a multiple of 1,000,000 is a full snapshot of its assets;
other loads carry changes and new keys and are applied in ascending id.  The
key is ``(date, asset_id)``, matched exactly.  Within any load, every row of a
key that occurs more than once is quarantined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import tables as TB
from ..session import fresh_path, use_utc
from ..sources.bars import write_quarantine
from ..sources.tables import read_table

KEYS = ["date", "asset_id"]
VALUES = ["mid", "nav"]
SNAPSHOT_EVERY = 1_000_000


def is_snapshot(load_id: str = "load_id"):
    return (F.col(load_id) % SNAPSHOT_EVERY) == 0


def _loads(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "price_loads")


def target_and_sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(target, sources, quarantined)`` with repeated keys removed from every load."""
    good, bad = TB.split_repeated(_loads(spark, data_dir), ["load_id"], KEYS)
    return good.filter(is_snapshot()), good.filter(~is_snapshot()), bad


def _write_and_switch(df: DataFrame, name: str) -> DataFrame:
    """Write the new table to a fresh location and read it back from there."""
    path = fresh_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def upsert_prices(spark: SparkSession, data_dir: str, mode: str, write: bool = True) -> DataFrame:
    """Replay every change load onto the snapshots with upsert ``mode``.

    Quarantined rows are kept aside; the new table is written to a fresh
    location and returned from there.  Mode ``full`` applies each load
    projected to ``(date, asset_id, mid)``, so ``nav`` becomes null for every
    key a load touches.
    """
    target, sources, bad = target_and_sources(spark, data_dir)
    src_vals = ["mid"] if mode == "full" else VALUES
    out = TB.fold_upsert(target, sources, KEYS, VALUES, "load_id", mode, src_vals)
    if not write:
        return out
    write_quarantine(bad, "price_loads")
    return _write_and_switch(out, f"tables/prices_{mode}")


def upsert_prices_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed price upsert where existing rows win."""
    return upsert_prices(spark, data_dir, "ignore")


def upsert_prices_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed price upsert that deletes matching rows and inserts every incoming row."""
    return upsert_prices(spark, data_dir, "replace")


def upsert_prices_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed price upsert from partial snapshots: only non-null values overwrite."""
    return upsert_prices(spark, data_dir, "partial")


def upsert_prices_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed price upsert from full snapshots of ``(date, asset_id, mid)``."""
    return upsert_prices(spark, data_dir, "full")


_CLEAN_SQL = """
WITH c AS (SELECT *, count(*) OVER (PARTITION BY load_id, date, asset_id) AS k FROM price_loads),
g AS (SELECT * FROM c WHERE k = 1),
o AS (SELECT *, CASE WHEN load_id % 1000000 = 0 THEN 0 ELSE 1 END AS src FROM g)
"""

UPSERT_PRICES_IGNORE_SQL = _CLEAN_SQL + """
SELECT date, asset_id, arg_min_null(mid, (src, load_id)) AS mid, arg_min_null(nav, (src, load_id)) AS nav
FROM o GROUP BY date, asset_id
"""

UPSERT_PRICES_REPLACE_SQL = _CLEAN_SQL + """
SELECT date, asset_id, arg_max_null(mid, (src, load_id)) AS mid, arg_max_null(nav, (src, load_id)) AS nav
FROM o GROUP BY date, asset_id
"""

UPSERT_PRICES_PARTIAL_SQL = _CLEAN_SQL + """
SELECT date, asset_id, arg_max(mid, (src, load_id)) AS mid, arg_max(nav, (src, load_id)) AS nav
FROM o GROUP BY date, asset_id
"""

UPSERT_PRICES_FULL_SQL = _CLEAN_SQL + """
SELECT date, asset_id, arg_max_null(mid, (src, load_id)) AS mid,
       CASE WHEN max(src) = 1 THEN NULL ELSE arg_max_null(nav, (src, load_id)) END AS nav
FROM o GROUP BY date, asset_id
"""


def stamp_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial upsert that stamps each row with the load that last inserted or changed it.

    Rows of repeated keys go to a quarantine table in the shared folder.
    """
    target, sources, bad = target_and_sources(spark, data_dir)
    write_quarantine(bad, "price_loads")
    out = TB.fold_partial_with_stamp(target, sources, KEYS, VALUES, "load_id", "stamped_by")
    return _write_and_switch(out, "tables/prices_stamped")


STAMP_CHANGES_SQL = _CLEAN_SQL + """
, s AS (
  SELECT date, asset_id, load_id,
         last_value(mid IGNORE NULLS) OVER w AS mid, last_value(nav IGNORE NULLS) OVER w AS nav,
         row_number() OVER (PARTITION BY date, asset_id ORDER BY src, load_id) AS k
  FROM o WINDOW w AS (PARTITION BY date, asset_id ORDER BY src, load_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), m AS (
  SELECT *, k = 1 OR (mid IS DISTINCT FROM lag(mid) OVER x) OR (nav IS DISTINCT FROM lag(nav) OVER x) AS changed
  FROM s WINDOW x AS (PARTITION BY date, asset_id ORDER BY k)
)
SELECT date, asset_id, arg_max_null(mid, k) AS mid, arg_max_null(nav, k) AS nav,
       max(CASE WHEN changed THEN load_id END) AS stamped_by
FROM m GROUP BY date, asset_id
"""


def upsert_prices_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which keys of the first change loads would be inserted, updated or left
    unchanged by a partial upsert, with before and after values.

    The price table is not touched.  The number of keys per action is written
    as a small report in the shared folder.
    """
    loads = _loads(spark, data_dir)
    target, _ = TB.split_repeated(loads.filter(is_snapshot()), [], KEYS)
    source = loads.filter((F.col("load_id") % SNAPSHOT_EVERY) == 1)
    report = _write_and_switch(TB.classify_partial(target, source, KEYS, VALUES, "load_id"), "reports/price_changes")
    dry_run_counts(report).write.parquet(fresh_path(spark, "reports/price_change_counts"))
    return report


def dry_run_counts(report: DataFrame) -> DataFrame:
    """Number of keys per dry-run action."""
    return report.groupBy("action").agg(F.count(F.lit(1)).alias("n"))


UPSERT_PRICES_DRY_RUN_SQL = """
WITH t0 AS (SELECT *, count(*) OVER (PARTITION BY date, asset_id) AS k FROM price_loads WHERE load_id % 1000000 = 0),
t AS (SELECT date, asset_id, mid AS old_mid, nav AS old_nav FROM t0 WHERE k = 1),
s0 AS (SELECT *, count(*) OVER (PARTITION BY load_id, date, asset_id) AS k FROM price_loads WHERE load_id % 1000000 = 1),
s1 AS (
  SELECT date, asset_id, max(k) AS k, arg_max(mid, load_id) AS mid, arg_max(nav, load_id) AS nav
  FROM s0 GROUP BY date, asset_id
),
good AS (
  SELECT s.date, s.asset_id, t.old_mid, t.old_nav, t.date IS NOT NULL AS found,
         CASE WHEN t.date IS NOT NULL THEN coalesce(s.mid, t.old_mid) ELSE s.mid END AS new_mid,
         CASE WHEN t.date IS NOT NULL THEN coalesce(s.nav, t.old_nav) ELSE s.nav END AS new_nav
  FROM s1 s LEFT JOIN t USING (date, asset_id) WHERE s.k = 1
)
SELECT date, asset_id,
       CASE WHEN NOT found THEN 'insert'
            WHEN new_mid IS NOT DISTINCT FROM old_mid AND new_nav IS NOT DISTINCT FROM old_nav THEN 'unchanged'
            ELSE 'update' END AS action,
       old_mid, old_nav, new_mid, new_nav
FROM good
UNION ALL
SELECT date, asset_id, 'rejected', NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM s1 WHERE k > 1
"""


def partition_by_existence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incoming price row with whether its key already exists in the snapshots."""
    loads = _loads(spark, data_dir)
    incoming = loads.filter(~is_snapshot()).select("load_id", *KEYS)
    return TB.exists_in(incoming, loads.filter(is_snapshot()), KEYS).select("load_id", *KEYS, "exists")


PARTITION_BY_EXISTENCE_SQL = """
WITH t AS (SELECT DISTINCT date, asset_id FROM price_loads WHERE load_id % 1000000 = 0)
SELECT p.load_id, p.date, p.asset_id, t.date IS NOT NULL AS exists
FROM price_loads p LEFT JOIN t ON p.date = t.date AND p.asset_id = t.asset_id
WHERE p.load_id % 1000000 <> 0
"""


def append_prices_checked(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Append change loads one at a time, skipping a load whose keys repeat or exist.

    The table starts as the snapshot rows without repeated keys.  Each load
    is checked against the table as it stands after the loads before it;
    an accepted load is appended and reports its row count, a skipped load
    reports -1 and leaves the table unchanged.  Loads are batches that
    arrive in order, so the check runs once per load.
    """
    loads = _loads(spark, data_dir)
    path = table_path or fresh_path(spark, "tables/prices_appended")
    start, _ = TB.split_repeated(loads.filter(is_snapshot()), [], KEYS)
    start.select(*KEYS, *VALUES).write.mode("errorifexists").parquet(path)
    changes = loads.filter(~is_snapshot())
    per_load = changes.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct(*KEYS).alias("n_keys")
    ).orderBy("load_id").collect()
    results = []
    for r in per_load:
        batch = changes.filter(F.col("load_id") == r["load_id"]).select(*KEYS, *VALUES)
        ok = r["n"] == r["n_keys"]
        if ok:
            table = spark.read.parquet(path).select(*KEYS)
            ok = batch.join(table, KEYS, "left_semi").limit(1).count() == 0
        if ok:
            batch.write.mode("append").parquet(path)
        results.append((r["load_id"], r["n"] if ok else -1))
    return spark.createDataFrame(results, "load_id bigint, result bigint")


#: A load without usable prices, and a corrected quote.
PRICE_EDITS = (
    TB.Edit({"load_id": 3}, {"mid": float("nan"), "nav": float("nan")}),
    TB.Edit({"load_id": 0, "date": "2030-01-07", "asset_id": "ast0000000003"}, {"mid": "101.25", "nav": "101.5"}, single=True),
)


def correct_prices(spark: SparkSession, data_dir: str, edits: Sequence[TB.Edit] = PRICE_EDITS) -> DataFrame:
    """All stored prices after a list of edits.

    How many rows each edit matched and whether it was refused is kept in the shared folder.
    """
    table, report = TB.apply_edits(_loads(spark, data_dir), edits)
    rows = [(i, n, refused) for i, (n, refused) in enumerate(report, 1)]
    spark.createDataFrame(rows, "edit int, matches long, refused boolean").write.parquet(fresh_path(spark, "price_edits"))
    return table


CORRECT_PRICES_SQL = """
WITH a AS (
  SELECT load_id, date, asset_id, CASE WHEN load_id = 3 THEN NULL ELSE mid END AS mid, CASE WHEN load_id = 3 THEN NULL ELSE nav END AS nav
  FROM price_loads
), b AS (
  SELECT *, coalesce(load_id = 0 AND date = DATE '2030-01-07' AND asset_id = 'ast0000000003', false) AS hit FROM a
), c AS (SELECT *, hit AND count(*) FILTER (hit) OVER () = 1 AS set FROM b)
SELECT load_id, date, asset_id, CASE WHEN set THEN 101.25 ELSE mid END AS mid, CASE WHEN set THEN 101.5 ELSE nav END AS nav FROM c
"""
