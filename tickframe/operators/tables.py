"""Keyed-table maintenance: upserts, key checks, criteria updates, profiling.

Parquet tables cannot be updated in place, so every operation computes the
new table as a DataFrame; callers write it to a fresh location and then
switch readers to it.  Keys always match as whole tuples (never column by
column), and a key repeated within one incoming batch is quarantined rather
than applied.

Upserts of a sequence of batches are computed in one pass: every mode is a
fold over each key's occurrences in batch order, and each fold is a keyed
aggregation (``min_by`` / ``max_by`` / last non-null), so a replay of many
batches costs one shuffle by key instead of one job per batch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

MODES = ("ignore", "replace", "partial", "full")


def repeated_keys(df: DataFrame, batch: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Rows tagged ``_repeated``: their key occurs more than once in their batch.

    Counts are reduced map-side and joined back, so a key repeated on a large
    share of the rows never gathers in one window partition.
    """
    cols = [*batch, *keys]
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return df.join(counts, cols).withColumn("_repeated", F.col("_n") > 1).drop("_n")


def split_repeated(df: DataFrame, batch: Sequence[str], keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``(applicable, quarantined)``: rows whose key is unique in their batch, and the rest."""
    tagged = repeated_keys(df, batch, keys)
    return (
        tagged.filter(~F.col("_repeated")).drop("_repeated"),
        tagged.filter(F.col("_repeated")).drop("_repeated"),
    )


def fold_upsert(
    target: DataFrame,
    sources: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    order: str,
    mode: str,
    source_values: Sequence[str] | None = None,
) -> DataFrame:
    """Apply ``sources`` to ``target`` batch by batch in ``order``, in one pass.

    ``target`` and ``sources`` have ``keys``, ``values`` and the batch column
    ``order``; keys are unique within each batch.  Modes:

    * ``ignore``: existing rows win, new keys are inserted.
    * ``replace``: an incoming row replaces the current row, nulls included.
    * ``partial``: only non-null incoming values overwrite.
    * ``full``: incoming values overwrite, nulls included; value columns not
      in ``source_values`` become null for every key a source touches.

    Every mode inserts new keys and leaves untouched target rows alone.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    src_vals = list(source_values) if source_values is not None else list(values)
    t = target.select(*keys, *values, F.lit(0).alias("_src"), F.col(order).alias("_ord"))
    s = sources.select(
        *keys,
        *[F.col(v) if v in src_vals else F.lit(None).cast(target.schema[v].dataType).alias(v) for v in values],
        F.lit(1).alias("_src"),
        F.col(order).alias("_ord"),
    )
    seq = F.struct("_src", "_ord")
    both = t.unionByName(s)
    row = F.struct(*[F.col(v) for v in values])
    if mode == "ignore":
        agg = [F.min_by(row, seq).alias("_r")]
    elif mode == "replace":
        agg = [F.max_by(row, seq).alias("_r")]
    elif mode == "partial":
        agg = [F.max_by(F.col(v), F.when(F.col(v).isNotNull(), seq)).alias(v) for v in values]
    else:
        agg = [F.max_by(row, seq).alias("_r"), F.max("_src").alias("_touched")]
    out = both.groupBy(*keys).agg(*agg)
    if mode in ("ignore", "replace"):
        return out.select(*keys, *[F.col(f"_r.{v}").alias(v) for v in values])
    if mode == "partial":
        return out.select(*keys, *values)
    cols = []
    for v in values:
        c = F.col(f"_r.{v}")
        if v not in src_vals:
            c = F.when(F.col("_touched") == 1, F.lit(None).cast(target.schema[v].dataType)).otherwise(c)
        cols.append(c.alias(v))
    return out.select(*keys, *cols)


def fold_partial_with_stamp(
    target: DataFrame, sources: DataFrame, keys: Sequence[str], values: Sequence[str], order: str, stamp: str
) -> DataFrame:
    """Partial upsert that records in ``stamp`` the batch that last inserted the
    key or changed any value (null-safe); a batch that changes nothing keeps
    the old stamp.

    Each key's occurrences (at most one per batch) are scanned in batch order
    with window functions partitioned by key.
    """
    t = target.select(*keys, *values, F.lit(0).alias("_src"), F.col(order).alias("_ord"))
    s = sources.select(*keys, *values, F.lit(1).alias("_src"), F.col(order).alias("_ord"))
    both = t.unionByName(s)
    w = Window.partitionBy(*keys).orderBy("_src", "_ord")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    state = both.select(
        *keys,
        "_src",
        "_ord",
        *[F.last(v, ignorenulls=True).over(upto).alias(v) for v in values],
        F.row_number().over(w).alias("_k"),
    )
    changed = F.col("_k") == 1
    for v in values:
        changed = changed | ~F.col(v).eqNullSafe(F.lag(v).over(w))
    marked = state.withColumn("_changed", changed)
    return marked.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("_k")).alias("_r"),
        F.max_by(F.col("_ord"), F.when(F.col("_changed"), F.col("_k"))).alias(stamp),
    ).select(*keys, *[F.col(f"_r.{v}").alias(v) for v in values], stamp)


def classify_partial(
    target: DataFrame, source: DataFrame, keys: Sequence[str], values: Sequence[str], order: str
) -> DataFrame:
    """Dry run of a partial upsert: one row per distinct source key with
    ``action`` (``rejected``, ``insert``, ``update``, ``unchanged``) and the
    old and new values.  Nothing is written.

    A key is rejected when one batch (column ``order``) has it more than once.
    A key of several batches gets their last non-null values.
    """
    per_batch = source.groupBy(order, *keys).agg(F.count(F.lit(1)).alias("_n"), *[F.max(v).alias(v) for v in values])
    per_key = per_batch.groupBy(*keys).agg(
        F.max("_n").alias("_n"), *[F.max_by(v, F.when(F.col(v).isNotNull(), F.col(order))).alias(v) for v in values]
    )
    rejected = per_key.filter("_n > 1").select(*keys).withColumn("action", F.lit("rejected"))
    good = per_key.filter("_n = 1").drop("_n")
    old = target.select(*keys, *[F.col(v).alias(f"old_{v}") for v in values]).withColumn("_found", F.lit(True))
    j = good.join(old, list(keys), "left")
    new_cols = {f"new_{v}": F.when(F.col("_found"), F.coalesce(F.col(v), F.col(f"old_{v}"))).otherwise(F.col(v)) for v in values}
    j = j.withColumns(new_cols)
    same = None
    for v in values:
        eq = F.col(f"new_{v}").eqNullSafe(F.col(f"old_{v}"))
        same = eq if same is None else same & eq
    action = F.when(F.col("_found").isNull(), "insert").when(same, "unchanged").otherwise("update")
    applied = j.select(
        *keys,
        action.alias("action"),
        *[F.col(f"old_{v}") for v in values],
        *[F.col(f"new_{v}") for v in values],
    )
    empty = [F.lit(None).cast("double").alias(f"{p}_{v}") for p in ("old", "new") for v in values]
    return applied.unionByName(rejected.select(*keys, "action", *empty))


def exists_in(incoming: DataFrame, target_keys: DataFrame, keys: Sequence[str], out: str = "exists") -> DataFrame:
    """Every incoming row with ``out`` telling whether its whole key tuple is in the target."""
    marks = target_keys.select(*keys).distinct().withColumn("_hit", F.lit(True))
    return incoming.join(marks, list(keys), "left").withColumn(out, F.coalesce("_hit", F.lit(False))).drop("_hit")


def criteria_predicate(criteria: Mapping[str, Any]) -> Column:
    """AND of criteria: text is equality, a collection is membership (nulls in
    it never match, an empty one matches nothing), ``None`` is ignored; no
    criteria match every row."""
    pred = F.lit(True)
    for name, want in criteria.items():
        if want is None:
            continue
        col = F.col(name)
        if isinstance(want, list | tuple | set | frozenset):
            vals = [v for v in want if v is not None]
            cond = col.isin(vals) if vals else F.lit(False)
        else:
            cond = col == F.lit(want)
        pred = pred & F.coalesce(cond, F.lit(False))
    return pred


def update_where(df: DataFrame, column: str, value: Any, criteria: Mapping[str, Any]) -> DataFrame:
    """Set ``column`` to ``value`` (NaN stored as null) on rows matching ``criteria``."""
    v = None if isinstance(value, float) and value != value else value
    new = F.lit(v).cast(df.schema[column].dataType)
    return df.withColumn(column, F.when(criteria_predicate(criteria), new).otherwise(F.col(column)))


def single_value_report(df: DataFrame, column: Column, value: Any, criteria: Mapping[str, Any], data_type) -> DataFrame:
    """Whether a single-row update would apply: ``matches``, ``applied``,
    ``old_value`` (only with exactly one match) and ``new_value`` (cast to the
    column's type)."""
    new = F.lit(value).cast(data_type)
    m = criteria_predicate(criteria)
    rep = df.agg(
        F.count_if(m).alias("matches"),
        F.max_by(column, F.when(m, F.lit(1))).alias("_old"),
    )
    return rep.select(
        "matches",
        ((F.col("matches") == 1) & ~F.col("_old").eqNullSafe(new)).alias("applied"),
        F.when(F.col("matches") == 1, F.col("_old")).alias("old_value"),
        new.alias("new_value"),
    )


@dataclass(frozen=True)
class Edit:
    """New ``values`` for the rows that match all ``criteria``; with ``single`` only if exactly one row does."""

    criteria: Mapping[str, Any]
    values: Mapping[str, Any]
    single: bool = False


def apply_edits(df: DataFrame, edits: Sequence[Edit]) -> tuple[DataFrame, list[tuple[int, bool]]]:
    """Apply ``edits`` in order, each to the result of the one before.

    Returns the table with all its rows, and for each edit how many rows matched and whether it was
    refused.  Criteria compare exactly and never match a null.  New values are cast to the type of
    their column, NaN is stored as null.

    The table is read once to count the matches of all edits.  Only a single-row edit that sets
    a column which a later edit looks at needs its count first, and starts another reading.
    """

    def typed(name: str, value: Any) -> Column:
        value = None if isinstance(value, float) and value != value else value
        return F.lit(value).cast(df.schema[name].dataType)

    def matches(edit: Edit) -> Column:
        hits = [F.coalesce(F.col(c) == typed(c, v), F.lit(False)) for c, v in edit.criteria.items()]
        return reduce(Column.__and__, hits, F.lit(True))

    def changed(rows: DataFrame, hit: Column, edit: Edit) -> DataFrame:
        return rows.withColumns({c: F.when(hit, typed(c, v)).otherwise(F.col(c)) for c, v in edit.values.items()})

    report: list[tuple[int, bool]] = []
    done = df
    while len(report) < len(edits):
        counted, unsure, marks = done, set(), []
        for i, edit in enumerate(edits[len(report) :]):
            if unsure & edit.criteria.keys():
                break
            marks.append(f"_edit_{i}")
            counted = counted.withColumn(marks[-1], matches(edit))
            if edit.single:
                unsure |= edit.values.keys()
            else:
                counted = changed(counted, F.col(marks[-1]), edit)
        found = counted.agg(*[F.count_if(m).alias(m) for m in marks]).first()
        for mark in marks:
            edit = edits[len(report)]
            refused = edit.single and found[mark] != 1
            report.append((found[mark], refused))
            if not refused:
                done = changed(done.withColumn("_hit", matches(edit)), F.col("_hit"), edit).drop("_hit")
    return done, report


SQL_TYPES = {
    DoubleType: "DOUBLE",
    FloatType: "DOUBLE",
    LongType: "BIGINT(20)",
    IntegerType: "BIGINT(20)",
    ShortType: "BIGINT(20)",
    DateType: "DATE",
    TimestampType: "DATETIME",
    TimestampNTZType: "DATETIME",
    BooleanType: "TINYINT(4)",
}


def profile_column_types(df: DataFrame, primary_key: Sequence[str]) -> DataFrame:
    """One row per column: SQL type, mean text length (null counts 0) and nullability.

    Text columns get ``VARCHAR(100)`` under a mean of 50 characters,
    ``VARCHAR(255)`` under 100, else ``TEXT``.  All lengths come from one
    aggregation pass.
    """
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    lens = df.agg(*[F.avg(F.coalesce(F.length(c), F.lit(0))).alias(c) for c in strings]) if strings else None
    fixed = []
    for f in df.schema.fields:
        if isinstance(f.dataType, StringType):
            continue
        sql = next((t for k, t in SQL_TYPES.items() if isinstance(f.dataType, k)), "TEXT")
        fixed.append((f.name, sql))
    spark = df.sparkSession
    null_kind = F.when(F.col("column_name").isin(list(primary_key)), "NOT NULL").otherwise("DEFAULT NULL")
    parts = []
    if lens is not None:
        stack = ", ".join(f"'{c}', `{c}`" for c in strings)
        text = lens.selectExpr(f"stack({len(strings)}, {stack}) as (column_name, avg_len)").select(
            "column_name",
            F.when(F.col("avg_len") < 50, "VARCHAR(100)").when(F.col("avg_len") < 100, "VARCHAR(255)").otherwise("TEXT").alias(
                "sql_type"
            ),
            F.col("avg_len").cast("double").alias("avg_len"),
        )
        parts.append(text)
    if fixed:
        parts.append(
            spark.createDataFrame(fixed, "column_name string, sql_type string").withColumn(
                "avg_len", F.lit(None).cast("double")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("nullability", null_kind)


def create_table_ddl(table: str, columns: Sequence[tuple[str, str, str]], primary_key: Sequence[str]) -> str:
    """``CREATE TABLE IF NOT EXISTS`` text for a SQL database from profiled columns."""
    body = [f"  `{n}` {t} {nn}" for n, t, nn in columns]
    if primary_key:
        body.append("  PRIMARY KEY (" + ", ".join(f"`{k}`" for k in primary_key) + ")")
    return f"CREATE TABLE IF NOT EXISTS `{table}` (\n" + ",\n".join(body) + "\n)"


def spark_type_for(sql_type: str) -> str:
    """A Spark column type for a profiled SQL type."""
    t = sql_type.upper()
    if t.startswith("VARCHAR"):
        return t
    return {"TEXT": "STRING", "BIGINT(20)": "BIGINT", "DATETIME": "TIMESTAMP", "TINYINT(4)": "BOOLEAN"}.get(t, t)


def cascade_delete(child: DataFrame, deleted: DataFrame, fk: str, parent_key: str) -> DataFrame:
    """Child rows left after deleting the parents in ``deleted``: rows whose
    foreign key names a deleted parent go; null keys and other keys stay."""
    gone = deleted.select(F.col(parent_key).alias(fk)).filter(F.col(fk).isNotNull()).distinct()
    return child.join(gone, fk, "left_anti")


def cascade_update(child: DataFrame, key_map: DataFrame, fk: str, old_key: str, new_key: str) -> DataFrame:
    """Child rows with foreign keys renamed by ``key_map`` (old to new key);
    keys absent from the map keep their value.  The map has one row per old
    key, so the join never multiplies child rows."""
    m = key_map.select(F.col(old_key).alias(fk), F.col(new_key).alias("_new_key")).dropDuplicates([fk])
    cols = [F.coalesce("_new_key", F.col(fk)).alias(fk) if c == fk else F.col(c) for c in child.columns]
    return child.join(m, fk, "left").select(*cols)


def append_checked(table: DataFrame, batch: DataFrame, keys: Sequence[str]) -> bool:
    """Whether ``batch`` may be appended: its keys are unique within it and
    none is already in ``table``.  Two small guard jobs, each stopping at the
    first offending key."""
    repeated = batch.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).count() > 0
    if repeated:
        return False
    return batch.select(*keys).join(table.select(*keys), list(keys), "left_semi").limit(1).count() == 0
